"""Convert chat logs with tool calls into ordered, validated, canonical JSON using only Spark SQL.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. An assistant message may have ``tool_calls``, each with an
``id``, a tool ``name``, JSON ``arguments`` and the call ids it ``depends_on``. A result has the role ``tool`` and
references its call by ``tool_call_id``; it may appear anywhere in the conversation.

Calls and results are hash-joined on conversation and call id. Events are sorted topologically: a call comes after its
message and the results of its dependencies, and before its own result. Turns are chronological, so only the calls
within a message need sorting, and a dependency on a later message is a validation error.

Invalid events are not dropped. Each event's validation errors are listed in ``faults`` for the caller to filter on.
No step collects a whole conversation, so conversations can be arbitrarily long.

Texts and arguments make up most of a log but don't affect ordering. Linking therefore runs on message metadata
only, and the payloads are shuffled just once, in the final join with the ordered events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.functions.sql import array, case_when, literal
from starmart.llm.json_schema import violations
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.sources.scratch import release_shuffle_files, spool

MESSAGE_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>",
    "tool_call_id": "string",
}

# Events are numbered within chunks of this many turns, then offset by the event count of the preceding chunks.
_TURNS_PER_CHUNK = 1024

_MESSAGE_KEY = ["conversation", "message"]
_CALL_KEY = ["conversation", "call_id"]

# Kahn's algorithm over the calls of one message. Each round releases the calls with no pending dependencies, and the
# result is the indexes of all released calls. Calls that are never released are in a cycle or depend on one.
_TOPOLOGICAL_ORDER_EXPR = """aggregate(
    tool_calls,
    struct(
        CAST(array() AS array<int>) AS released,
        transform(tool_calls, (call, n) -> struct(n, call.id AS id, array_compact(call.depends_on) AS waits))
            AS pending,
        true AS moving),
    (state, round) -> if(NOT state.moving, state, transform(
        array(filter(state.pending, call -> arrays_overlap(call.waits, state.pending.id) IS NOT TRUE).n),
        ready -> struct(
            concat(state.released, ready) AS released,
            filter(state.pending, call -> NOT array_contains(ready, call.n)) AS pending,
            size(ready) > 0 AS moving))[0])
).released"""


def _fault_array(**conditions: str) -> str:
    return f"array_compact({array(f'if({condition}, {literal(fault)}, NULL)' for fault, condition in conditions.items())})"


def _event_sort_key(message: str, step: str, result: str = "NULL") -> str:
    """Return SQL for an event's sort key: its message, its ``step`` among that message's calls, then its result key."""
    return f"struct({message} AS message, int({step}) AS step, if(false, {message}, {result}) AS result)"


def _hash_join(rows: DataFrame, table: DataFrame) -> DataFrame:
    return lookup_join(rows, table.hint("shuffle_hash"), _CALL_KEY)


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """Add null-safe join keys to messages. The keys are structs, whose null fields compare as equal.

    The casts match the key types to those read back from files, so that joins preserve partitioning.
    """
    message_key = f"struct(nvl(turn, {(1 << 63) - 1}), xxhash64(to_json(struct(*))))"
    return messages.select(*MESSAGE_COLUMNS).selectExpr(
        "CAST(struct(conv_id) AS struct<conv_id: bigint>) AS conversation",
        f"CAST({message_key} AS struct<turn: bigint, content: bigint>) AS message",
        "nvl(role, 'unknown') AS role",
        "nvl(text, '') AS text",
        "tool_calls",
        "tool_call_id",
    )


def _extract_message_metadata(keyed_messages: DataFrame) -> DataFrame:
    """Select the columns needed to link calls and results, and deduplicate the messages."""
    calls_expr = "transform(tool_calls, call -> struct(call.id AS id, call.name AS name, call.depends_on AS depends_on))"
    return keyed_messages.selectExpr(
        *_MESSAGE_KEY,
        "role = 'tool' AS is_result",
        "text <> '' OR size(tool_calls) > 0 IS NOT TRUE AS has_content",
        "tool_call_id AS call_id",
        f"{calls_expr} AS tool_calls",
    ).distinct()


def _explode_calls(metadata: DataFrame) -> DataFrame:
    """Return one row per call, with its sort key ``place`` and its original ``call_index`` in the message.

    Calls blocked by a dependency cycle come last, in their original order.
    """
    with_call_order = with_columns(
        metadata.filter("size(tool_calls) > 0"), released=_TOPOLOGICAL_ORDER_EXPR
    )
    order_expr = "array_union(released, sequence(0, size(tool_calls) - 1))"
    indexed_calls_expr = (
        f"transform({order_expr}, n -> struct(n, tool_calls[n] AS call))"
    )
    calls = with_call_order.selectExpr(
        *_MESSAGE_KEY,
        "size(released) AS free",
        f"posexplode({indexed_calls_expr}) AS (step, logged)",
    )
    return calls.selectExpr(
        "conversation",
        f"{_event_sort_key('message', 'step')} AS place",
        "logged.n AS call_index",
        "logged.call.id AS call_id",
        "logged.call.name AS name",
        "array_distinct(array_compact(logged.call.depends_on)) AS depends_on",
        "step >= free AS blocked",
    )


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and the first result for each conversation and call id."""
    return aggregate_by(
        calls.unionByName(results, allowMissingColumns=True),
        _CALL_KEY,
        call_place="min(place)",
        call_name="min_by(name, place)",
        first_result="min(message)",
    )


def _dependency_faults(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Find calls that depend on an unknown call id, or on one that first appears in a later message."""
    dependencies = _hash_join(
        calls.selectExpr("conversation", "place", "explode(depends_on) AS call_id"),
        links,
    )
    unmet_dependencies = dependencies.filter(
        "call_place IS NULL OR call_place.message > place.message"
    )
    return aggregate_by(
        unmet_dependencies,
        ["conversation", "place"],
        unknown="any(call_place IS NULL)",
        later="count(call_place) > 0",
    )


def _call_events(calls: DataFrame, links: DataFrame) -> DataFrame:
    unmet_dependencies = spool(_dependency_faults(calls, links), "unmet-dependencies")
    faults_expr = _fault_array(
        missing_id="call_id IS NULL",
        duplicate_call="call_place <> place",
        unanswered="first_result IS NULL",
        cyclic_dependency="blocked",
        unknown_dependency="unknown",
        later_dependency="later",
    )
    return lookup_join(
        _hash_join(calls, links), unmet_dependencies, ["conversation", "place"]
    ).selectExpr(
        "conversation",
        "place.message",
        "place",
        "'call' AS kind",
        "call_index",
        f"{faults_expr} AS faults",
    )


def _result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    """Build result events that sort directly after their calls. An orphan result keeps its logged position."""
    sort_key = _event_sort_key(
        "nvl(call_place.message, message)", "nvl(call_place.step, -1)", "message"
    )
    faults_expr = _fault_array(
        orphan_result="call_place IS NULL", duplicate_result="first_result <> message"
    )
    return _hash_join(results, links).selectExpr(
        *_MESSAGE_KEY,
        f"{sort_key} AS place",
        "'result' AS kind",
        "call_name",
        f"{faults_expr} AS faults",
    )


def _build_events(metadata: DataFrame) -> DataFrame:
    """Return every message, call and result with its sort key ``place``, linking ``faults`` and source message key."""
    calls = spool(_explode_calls(metadata), "tool-calls")
    results = metadata.filter("is_result").select(*_CALL_KEY, "message")
    links = spool(_links(calls, results), "call-links")
    message_events = metadata.filter("has_content AND NOT is_result").selectExpr(
        *_MESSAGE_KEY,
        f"{_event_sort_key('message', '-1')} AS place",
        "'message' AS kind",
        "array() AS faults",
    )
    tool_events = _call_events(calls, links).unionByName(
        _result_events(results, links), allowMissingColumns=True
    )
    return tool_events.unionByName(message_events, allowMissingColumns=True)


def _assign_positions(events: DataFrame) -> DataFrame:
    """Replace each event's sort key ``place`` with its zero-based ``position`` in the conversation."""
    chunk_keys = ["conversation", "stretch"]
    events = with_columns(events, stretch=f"place.message.turn div {_TURNS_PER_CHUNK}")
    ranked = with_columns(
        events,
        position="row_number() OVER (PARTITION BY conversation, stretch ORDER BY place) - 1L",
    )
    ranked = spool(ranked.drop("place"), "chat-events")
    chunk_offsets = aggregate_by(ranked, chunk_keys, events="count(1)").selectExpr(
        *chunk_keys,
        "sum(events) OVER (PARTITION BY conversation ORDER BY stretch) - events AS events_before",
    )
    nonzero_offsets = spool(
        chunk_offsets.filter("events_before > 0"), "later-stretches"
    )
    return with_columns(
        lookup_join(ranked, nonzero_offsets, chunk_keys),
        position="position + nvl(events_before, 0)",
    )


def _serialise_events(
    events: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Validate call arguments and serialise each event as JSON. ``events`` must already be joined to its messages."""
    # Spark's parser stops after the first value. Wrapping in an array exposes trailing text as an error or extra element.
    wrapped_arguments = (
        "CAST(try_parse_json(concat('[', call.arguments, ',0]')) AS array<variant>)"
    )
    parsed = with_columns(
        with_columns(events, call="tool_calls[call_index]"), enclosed=wrapped_arguments
    )
    parsed = with_columns(
        parsed,
        arguments="if(size(enclosed) = 2, enclosed[0], NULL)",
        depends_on="array_sort(array_distinct(array_compact(call.depends_on)))",
    )
    validation_cases = (
        (f"call.name = {literal(name)}", violations("arguments", schema))
        for name, schema in tool_schemas.items()
    )
    schema_faults = case_when(validation_cases, array([literal("unknown_tool")]))
    fields_by_kind = {
        "call": """'arguments', coalesce(arguments, CAST(call.arguments AS variant)),
            'depends_on', if(size(depends_on) > 0, depends_on, NULL),
            'id', call.id, 'name', call.name, 'role', 'tool_call'""",
        "result": "'content', text, 'id', tool_call_id, 'name', call_name, 'role', 'tool'",
        "message": "'content', text, 'role', role",
    }
    json_cases = (
        (f"kind = {literal(kind)}", f"to_json(named_struct({fields}))")
        for kind, fields in fields_by_kind.items()
    )
    parse_faults = _fault_array(malformed_arguments="arguments IS NULL")
    return parsed.selectExpr(
        "conversation.conv_id",
        "position",
        "kind",
        "if(kind = 'result', tool_call_id, call.id) AS call_id",
        f"if(kind = 'call', concat(faults, {parse_faults}, {schema_faults}), faults) AS faults",
        f"{case_when(json_cases)} AS json",
    )


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per message, call and result: ``conv_id``, ``position``, ``kind``, ``call_id``, ``faults``, ``json``.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. The output JSON has sorted keys at every
    level, no whitespace and no redundant escapes or decimal zeros. A number with an exponent is written as a double,
    and arguments that aren't valid JSON are kept as a string.

    Duplicate rows are removed. Rows with a null ``conv_id`` form one conversation, a null turn sorts last, and messages
    with the same turn are ordered by content hash. A null text defaults to empty and a null role to ``unknown``.
    A duplicate call id resolves to its first call. Columns outside ``MESSAGE_COLUMNS`` are ignored. ``messages`` is
    read twice, so it must be deterministic.
    """
    spark = messages.sparkSession
    keyed_messages = _add_message_keys(messages)
    events = _build_events(
        spool(_extract_message_metadata(keyed_messages), "chat-outline")
    )
    release_shuffle_files(spark)
    events = _assign_positions(events)
    release_shuffle_files(spark)
    return _serialise_events(
        keyed_messages.dropDuplicates(_MESSAGE_KEY).join(events, _MESSAGE_KEY),
        tool_schemas,
    )


def build_chat_records(events: DataFrame, events_per_record: int = 512) -> DataFrame:
    """Build one canonical JSON record per conversation, with counts. Long conversations are split by ``part``."""
    parts = aggregate_by(
        events,
        ["conv_id", f"position div {events_per_record} AS part"],
        n_events="count(1)",
        n_calls="count_if(kind = 'call')",
        n_faults="count_if(size(faults) > 0)",
        faults="array_join(array_sort(array_distinct(flatten(collect_set(faults)))), ',')",
        events="array_join(sort_array(collect_list(struct(position, json))).json, ',')",
    )
    return with_columns(parts, json="""concat('{"messages":[', events, ']}')""").drop(
        "events"
    )
