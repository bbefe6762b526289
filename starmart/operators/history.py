"""Build SCD Type 2 versions from row history and look them up with as-of joins.

A history has at most one row per key and day, so window and array sizes are bounded by the date range
rather than the table size: ten years of history is fewer than 4,000 rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions.dates import OPEN_END_DATE
from starmart.functions.sql import any_differs, comma_separated, struct
from starmart.functions.text import to_yn_flag
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.scd import MIN_VERSION_DAYS
from starmart.operators.skew import materialise_distinct_keys, lookup_join

# Bucket width in days for as-of joins, and also the version count above which a key's history is bucketed.
_BLOCK_DAYS = 32


def add_scd2_columns(versions_df: DataFrame, key: str) -> DataFrame:
    """Add ``version_no``, ``expiry_date`` and ``current_flag`` to rows that have an ``effective_date``."""
    window = f"OVER (PARTITION BY {key} ORDER BY effective_date)"
    next_effective_date = f"lead(effective_date) {window}"
    return with_columns(
        versions_df,
        version_no=f"row_number() {window}",
        expiry_date=f"coalesce(date_sub({next_effective_date}, 1), {OPEN_END_DATE})",
        current_flag=to_yn_flag(f"{next_effective_date} IS NULL"),
    )


def build_versions_from_changes(
    history_df: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal ``attributes`` into one version, effective from the first ``date_col``.

    Rows are deduplicated by an aggregation first, so duplicates cannot skew a window partition.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY {date_col})"
    is_changed = any_differs(
        (column, f"lag({column}) {window}") for column in attributes
    )
    deduplicated_df = history_df.selectExpr(key, date_col, *attributes).distinct()
    flagged_df = deduplicated_df.selectExpr(
        key,
        *attributes,
        f"{date_col} AS effective_date",
        f"row_number() {window} = 1 OR {is_changed} AS _starts",
    )
    return add_scd2_columns(flagged_df.filter("_starts").drop("_starts"), key)


def replay_scd2_syncs(
    source_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Replay daily SCD Type 2 syncs over a history of valid source rows in a single pass.

    Each row is present in the source from ``offered_from`` through ``offered_until``. A key's first row becomes
    a version on its ``first_effective_date``. A later row that differs from the then-current version becomes
    a new version on the first day in that interval on which the current version is old enough to expire.

    Returns accepted rows with their ``effective_date``, and rows whose interval ended too early with a null
    ``effective_date``. Each outcome depends on the previous one, so a key's rows are folded in order.
    """
    record_struct = f"struct(offered_from, offered_until, first_effective_date, struct({comma_separated(attributes)}) AS attributes)"
    histories_df = aggregate_by(
        source_df, key, offers=f"sort_array(collect_list({record_struct}))"
    )

    # The fold emits one outcome per source row: an effective date, "same" or "refused". Outcomes accumulate
    # in a string, which is much cheaper to append to than an array.
    def build_state(current_index: str, effective_date: str, outcome: str) -> str:
        return struct(
            current=current_index,
            since=effective_date,
            verdicts=f"concat_ws(',', state.verdicts, {outcome})",
        )

    earliest_date = (
        f"greatest(offers[n].offered_from, date_add(state.since, {MIN_VERSION_DAYS}))"
    )
    first_date = "offers[0].first_effective_date"
    outcomes_expr = f"""
        aggregate(
            sequence(0, size(offers) - 1),
            {struct(current=0, since="date(NULL)", verdicts="string(NULL)")},
            (state, n) -> CASE
                WHEN n = 0 THEN {build_state("n", first_date, f"string({first_date})")}
                WHEN offers[n].attributes = offers[state.current].attributes
                    THEN {build_state("state.current", "state.since", "'same'")}
                WHEN {earliest_date} <= offers[n].offered_until THEN {build_state("n", earliest_date, f"string({earliest_date})")}
                ELSE {build_state("state.current", "state.since", "'refused'")}
            END,
            state -> split(state.verdicts, ','))"""
    zipped_expr = f"zip_with(offers, {outcomes_expr}, (offer, verdict) -> {struct(offer='offer', verdict='verdict')})"
    changes_df = histories_df.selectExpr(key, f"inline({zipped_expr})").filter(
        "verdict <> 'same'"
    )
    return changes_df.selectExpr(
        key,
        "offer.attributes.*",
        "offer.offered_from",
        "date(nullif(verdict, 'refused')) AS effective_date",
    )


def join_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, date_col: str, how: str = "left"
) -> DataFrame:
    """Join each row to the version of its key that was valid on its ``date_col``.

    A key's first version also matches all earlier dates, because events can predate an entity's first
    record. Long histories are split into date buckets and the bucket is added to the join key, so a hot
    key with many versions avoids comparing every row with every version. All other histories use a
    single bucket.
    """
    key_stats_df = aggregate_by(
        versions_df,
        key,
        _length="count(1)",
        _cut_from="min(expiry_date)",
        _cut_until="max(effective_date)",
    )
    bucket_bounds_df = materialise_distinct_keys(
        key_stats_df.filter(f"_length > {_BLOCK_DAYS}").drop("_length")
    )

    def add_bucket_bounds(input_df: DataFrame) -> DataFrame:
        return lookup_join(input_df, bucket_bounds_df, key)

    def bucket_expr(date_expr: str) -> str:
        return f"coalesce(datediff(least(greatest({date_expr}, _cut_from), _cut_until), _cut_from) div {_BLOCK_DAYS}, 0)"

    flagged_df = with_columns(
        versions_df,
        _is_first=f"row_number() OVER (PARTITION BY {key} ORDER BY effective_date) = 1",
    )
    explode_buckets = f"explode(sequence({bucket_expr('effective_date')}, {bucket_expr('expiry_date')})) AS _block"
    bucketed_versions_df = add_bucket_bounds(flagged_df).selectExpr(
        *flagged_df.columns, explode_buckets
    )
    bucketed_df = add_bucket_bounds(df).selectExpr(
        *df.columns, f"{bucket_expr(date_col)} AS _block"
    )
    join_condition = (
        f"(_is_first OR {date_col} >= effective_date) AND {date_col} <= expiry_date"
    )
    return lookup_join(
        bucketed_df, bucketed_versions_df, [key, "_block"], how, join_condition
    ).drop("_block", "_is_first")
