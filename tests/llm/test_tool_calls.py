"""Tests for tool call linking. All messages, tool calls and results are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from starmart.functions.sql import to_ddl
from starmart.llm import tool_calls
from starmart.llm.json_schema import violations
from starmart.llm.tool_calls import MESSAGE_COLUMNS, build_chat_records, link_tool_calls
from starmart.sources.scratch import spool
from tests.llm.corpora import uses_python_udf, with_conflicting_columns

TOOLS = {"look": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def make_tool_call(call_id, *depends_on, name="look", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_tool_call_message(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_response(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def link(spark, messages):
    return link_tool_calls(
        with_conflicting_columns(
            spark.createDataFrame(messages, to_ddl(MESSAGE_COLUMNS))
        ),
        TOOLS,
    )


def group_by_conversation(events_df):
    conversations = {}
    for event in sorted(events_df.collect(), key=lambda event: event.position):
        conversations.setdefault(event.conv_id, []).append(event)
    assert all(
        [event.position for event in events] == list(range(len(events)))
        for events in conversations.values()
    )
    return conversations


def test_results_follow_their_calls_in_canonical_json(spark):
    messages = [
        make_message(1, 0, 'Two "things", café?'),
        make_tool_call_message(
            1,
            1,
            make_tool_call("b", "a"),
            make_tool_call(
                "a", arguments='{ "z": [1.50, {"y": null, "x": "\\u00e9"}], "n": 2.0 }'
            ),
        ),
        make_tool_response(1, 2, "b", "second"),
        make_message(1, 3, "Done.", "assistant"),
        make_tool_response(1, 4, "a", "first\n"),
    ]
    records_df = build_chat_records(link(spark, messages))
    expected = [
        {"role": "user", "content": 'Two "things", café?'},
        {
            "role": "tool_call",
            "id": "a",
            "name": "look",
            "arguments": {"z": [1.5, {"y": None, "x": "é"}], "n": 2},
        },
        {"role": "tool", "id": "a", "name": "look", "content": "first\n"},
        {
            "role": "tool_call",
            "id": "b",
            "name": "look",
            "arguments": {},
            "depends_on": ["a"],
        },
        {"role": "tool", "id": "b", "name": "look", "content": "second"},
        {"role": "assistant", "content": "Done."},
    ]
    canonical_json = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert records_df.collect() == [
        (1, 0, 6, 2, 0, "", canonical_json)
    ] and not uses_python_udf(records_df)


def test_random_dependencies_are_topologically_sorted(spark, many_partitions):
    rng = random.Random(0)
    messages = []
    dependencies = {}
    for conv_id in range(30):
        call_ids = [f"c{n}" for n in range(rng.randint(1, 12))]
        dependencies[conv_id] = {
            call_id: rng.sample(call_ids[:n], min(n, rng.randint(0, 3)))
            for n, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        messages.append(
            make_tool_call_message(
                conv_id,
                0,
                *(
                    make_tool_call(call_id, *dependencies[conv_id][call_id])
                    for call_id in call_ids
                ),
            )
        )
        messages += [
            make_tool_response(conv_id, rng.randint(1, 5), call_id)
            for call_id in call_ids
        ]
    for conv_id, events in group_by_conversation(link(spark, messages)).items():
        positions = {(event.kind, event.call_id): event.position for event in events}
        assert len(positions) == 2 * len(dependencies[conv_id]) and not any(
            event.faults for event in events
        )
        for call_id, depends_on in dependencies[conv_id].items():
            assert positions["result", call_id] == positions["call", call_id] + 1
            assert all(
                positions["result", dependency] < positions["call", call_id]
                for dependency in depends_on
            )


def test_reports_each_fault_type_without_dropping_events(spark):
    cases = {
        "unanswered": [make_tool_call_message(1, 0, make_tool_call("a"))],
        "orphan_result": [make_tool_response(2, 0, "a")],
        "duplicate_call": [
            make_tool_call_message(3, 0, make_tool_call("a")),
            make_tool_response(3, 1, "a"),
            make_tool_call_message(3, 2, make_tool_call("a")),
        ],
        "duplicate_result": [
            make_tool_call_message(4, 0, make_tool_call("a")),
            make_tool_response(4, 1, "a"),
            make_tool_response(4, 2, "a"),
        ],
        "cyclic_dependency": [
            make_tool_call_message(5, 0, make_tool_call("a", "a"), make_tool_call("b")),
            make_tool_response(5, 1, "a"),
            make_tool_response(5, 1, "b"),
        ],
        "unknown_dependency": [
            make_tool_call_message(6, 0, make_tool_call("a", "nobody")),
            make_tool_response(6, 1, "a"),
        ],
        "later_dependency": [
            make_tool_call_message(7, 0, make_tool_call("a", "b")),
            make_tool_response(7, 1, "a"),
            make_tool_call_message(7, 2, make_tool_call("b")),
            make_tool_response(7, 3, "b"),
        ],
        "malformed_arguments": [
            make_tool_call_message(8, 0, make_tool_call("a", arguments="{} and more")),
            make_tool_response(8, 1, "a"),
        ],
        "unknown_tool": [
            make_tool_call_message(9, 0, make_tool_call("a", name="leap")),
            make_tool_response(9, 1, "a"),
        ],
        "$.n: type": [
            make_tool_call_message(10, 0, make_tool_call("a", arguments='{"n": "1"}')),
            make_tool_response(10, 1, "a"),
        ],
    }
    conversations = group_by_conversation(
        link(spark, [message for messages in cases.values() for message in messages])
    )
    for expected_fault, messages in cases.items():
        events = conversations[messages[0][0]]
        assert [fault for event in events for fault in event.faults] == [expected_fault]
        assert len(events) == sum(len(message[4] or [None]) for message in messages)


def test_handles_edge_case_messages(spark):
    long_text = "word " * 100_000
    messages = [
        make_message(None, None, None, None),
        make_message(None, 5, long_text),
        make_message(None, 5, long_text),
        make_message(None, 5, ""),
        make_tool_call_message(
            1,
            0,
            None,
            (None, None, None, None),
            make_tool_call("a", None),
            text="Let me see.",
        ),
        make_tool_response(1, None, None, None),
    ]
    conversations = group_by_conversation(link(spark, messages))
    assert sorted(
        json.loads(event.json)["content"] for event in conversations[None][:2]
    ) == ["", long_text]
    assert [event.json for event in conversations[None][2:]] == [
        '{"content":"","role":"unknown"}'
    ]
    null_call_faults = [
        "missing_id",
        "unanswered",
        "malformed_arguments",
        "unknown_tool",
    ]
    assert [event.faults for event in conversations[1]] == [
        [],
        null_call_faults,
        null_call_faults,
        ["unanswered"],
        ["orphan_result"],
    ]
    assert build_chat_records(link(spark, [])).count() == 0


def test_splits_long_conversation_into_ordered_parts(spark, many_partitions):
    turns = range(-2000, 7000, 3)
    parts = sorted(
        build_chat_records(
            link(spark, [make_message(1, turn, str(turn)) for turn in turns]), 700
        ).collect()
    )
    assert [part.n_events for part in parts] == [700, 700, 700, 700, 200]
    assert [
        int(message["content"])
        for part in parts
        for message in json.loads(part.json)["messages"]
    ] == list(turns)


def test_links_results_to_calls_across_distant_turns(spark, many_partitions):
    messages = [
        make_tool_response(1, -5000, "b"),
        make_message(1, 0, "Go."),
        make_tool_call_message(1, 3000, make_tool_call("b", "a"), make_tool_call("a")),
        make_tool_response(1, 9000, "a"),
    ]
    events = group_by_conversation(
        link(spark, [*messages, make_message(1, 6000, "Well?")] * 3)
    )[1]
    assert [event.call_id for event in events] == [None, "a", "a", "b", "b", None]
    assert not any(event.faults for event in events)


def test_text_and_arguments_are_not_spooled(spark, monkeypatch):
    spooled_dfs = []
    monkeypatch.setattr(
        tool_calls,
        "spool",
        lambda df, label: spooled_dfs.append(spool(df, label)) or spooled_dfs[-1],
    )
    messages = [
        make_message(1, 0, "bulky"),
        make_tool_call_message(1, 1, make_tool_call("a", arguments='{"q": "bulky"}')),
        make_tool_response(1, 2, "a", "bulky"),
    ]
    assert ["bulky" in event.json for event in link(spark, messages).collect()] == [
        True
    ] * 3
    assert spooled_dfs and not any("bulky" in str(df.collect()) for df in spooled_dfs)


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["name"],
        "additionalProperties": False,
        "properties": {
            "name": {
                "type": ["string", "null"],
                "minLength": 2,
                "maxLength": 4,
                "pattern": "^[a-z]+$",
            },
            "count": {"type": "integer", "minimum": 1, "maximum": 9},
            "mode": {"enum": ["fast", 2, None]},
            "rows": {
                "maxItems": 2,
                "items": {"type": "array", "items": {"required": ["x"]}},
            },
        },
    }
    expected = {
        '{"name": "ab", "count": 9.0, "mode": 2, "rows": [[{"x": null}], []]}': [],
        '{"name": null, "mode": null}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$: requires name", "$: extra property"],
        '{"name": "A"}': ["$.name: pattern", "$.name: minLength"],
        '{"name": "abcde", "count": 10}': ["$.name: maxLength", "$.count: maximum"],
        '{"name": 5, "count": 0.5}': [
            "$.name: type",
            "$.count: type",
            "$.count: minimum",
        ],
        '{"name": "ab", "count": "many", "mode": "2"}': [
            "$.count: type",
            "$.mode: enum",
        ],
        '{"name": "ab", "rows": [1, 2, [{}]]}': [
            "$.rows: maxItems",
            "$.rows[]: type",
            "$.rows[][]: requires x",
        ],
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(df.selectExpr("text", violations("parse_json(text)", schema)).collect())
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations("value", {"properties": {"a": {"oneOf": []}}})
