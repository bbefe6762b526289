"""Row numbers, ranks, n-tiles and surrogate keys for tables of any size.

An unpartitioned window runs in a single task, as does a skewed window partition. These operators instead
range-partition and sort the table, number each partition independently, and offset the numbers by the row
counts of the preceding partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.sql import (
    Names,
    as_list,
    comma_separated,
    case_when,
    literal,
    inline_structs,
    struct,
    value_at,
)
from starmart.operators.merge import find_new_rows
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.sources.scratch import checkpoint

Ordering = Sequence[str | Column]


def _sorted_ranges(rows: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition and sort rows, adding the partition id ``_range`` and an id ``_tick`` consecutive within it.

    Spark samples the data to choose range boundaries. Checkpointing fixes them, so a task retried after
    an executor failure sees the same rows as the first attempt.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _tick="monotonically_increasing_id()",
        )
    )


def _assign_range_row_numbers(
    partitioned_df: DataFrame, kind: str, name: str, first: int
) -> tuple[DataFrame, Counter]:
    """Convert ``_tick`` to row numbers that restart for each ``kind``, collecting one count per partition and kind."""
    segments = aggregate_by(
        partitioned_df,
        ["_range", f"{kind} AS kind"],
        start="min(_tick)",
        size="count(1)",
    ).collect()
    partition_offsets = [0] * (
        1 + max((segment._range for segment in segments), default=0)
    )
    counts, group_offsets = Counter(), {}
    for segment in sorted(segments, key=lambda segment: segment.start):
        rows_before = counts.total()
        partition_offsets[segment._range] = first + rows_before - segment.start
        group_offsets.setdefault(
            f"{kind} <=> {literal(segment.kind)}", literal(rows_before)
        )
        counts[segment.kind] += segment.size
    row_number_expr = f"_tick + {value_at('_range', partition_offsets)} - {case_when(group_offsets.items(), '0')}"
    return (
        with_columns(partitioned_df, **{name: row_number_expr}).drop("_range", "_tick"),
        counts,
    )


def add_row_numbers(
    rows: DataFrame, order_by: Ordering, name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``. They are deterministic if ``order_by`` has no ties."""
    numbered_df, _ = _assign_range_row_numbers(
        _sorted_ranges(rows, order_by), "true", name, first
    )
    return numbered_df


def add_row_numbers_by_group(
    rows: DataFrame, kind: str, order_by: Ordering, name: str, first: int = 1
) -> tuple[DataFrame, Counter]:
    """Number rows within each value of the low-cardinality column ``kind``, and also return the group counts."""
    return _assign_range_row_numbers(
        _sorted_ranges(rows, [kind, *order_by]), kind, name, first
    )


def next_surrogate_key(existing_df: DataFrame, key: str, first: int | None = 1) -> int:
    """Return the greater of ``first`` and the maximum existing ``key`` plus one, or 1 if neither exists."""
    max_key_row = existing_df.selectExpr(key).orderBy(F.desc(key)).first()
    candidates = [first, max_key_row[0] + 1 if max_key_row else None]
    return max((value for value in candidates if value is not None), default=1)


def keys_for_new_rows(
    source_df: DataFrame,
    existing_df: DataFrame,
    natural_key: Names,
    key: str,
    first: int,
) -> DataFrame:
    """Return the source rows not in ``existing_df``, with consecutive surrogate keys in natural key order.

    New keys continue from the maximum existing key, so previously assigned keys never change.
    """
    new_df = find_new_rows(source_df, existing_df, natural_key)
    return add_row_numbers(
        new_df, as_list(natural_key), key, next_surrogate_key(existing_df, key, first)
    )


def _ntile_expr(position: str, rows: int, num_tiles: int) -> str:
    """Return SQL for the tile of the row at ``position``. Tile sizes differ by at most one, larger tiles first."""
    tile_size, num_large_tiles = divmod(rows, num_tiles)
    large_tile_index = f"({position} - 1) div {tile_size + 1}"
    small_tile_index = f"({position} - 1 - {num_large_tiles}) div {max(tile_size, 1)}"
    return f"int(if({position} <= {num_large_tiles * (tile_size + 1)}, {large_tile_index}, {small_tile_index}) + 1)"


def ntile(rows: DataFrame, order_by: Ordering, num_tiles: int, name: str) -> DataFrame:
    """Compute SQL ``NTILE`` over the whole table. The result is sorted by ``order_by``."""
    numbered_df, counts = _assign_range_row_numbers(
        _sorted_ranges(rows, order_by), "true", name, first=1
    )
    return with_columns(
        numbered_df, **{name: _ntile_expr(name, counts.total(), num_tiles)}
    )


def ntiles(
    rows: DataFrame, key: str, scores: Mapping[str, str], num_tiles: int
) -> DataFrame:
    """Compute several ``NTILE`` columns in one sort. ``scores`` maps each to a numeric expression, sorted ascending.

    ``key`` uniquely identifies a row and breaks ties.
    """
    unpivot_expr = inline_structs(
        struct(_scale=literal(name), _score=score) for name, score in scores.items()
    )
    numbered_df, counts = add_row_numbers_by_group(
        rows.selectExpr("*", unpivot_expr), "_scale", ["_score", key], "_position"
    )
    tile_expr = _ntile_expr("_position", counts.total() // len(scores), num_tiles)
    tile_columns = {
        name: f"max(if(_scale = {literal(name)}, {tile_expr}, NULL))" for name in scores
    }
    return aggregate_by(numbered_df, rows.columns, **tile_columns)


def rank_within_group(
    rows: DataFrame, group: Names, measure: str, tie_breaker: str
) -> DataFrame:
    """Add ``rnk``, ``dense_rnk`` and ``row_num`` by descending ``measure`` in groups of any size.

    Only the row number uses ``tie_breaker``, ascending with nulls last. A large group is split into one
    segment per range partition. Each segment is ranked locally, then offset using statistics from the
    preceding segments, which also detect ties that span a partition boundary.
    """
    order_by = [*as_list(group), F.desc(measure), F.asc_nulls_last(tie_breaker)]
    segment_window = (
        f"PARTITION BY _range, {comma_separated(group)} ORDER BY {measure} DESC"
    )
    local_ranks_df = _sorted_ranges(rows, order_by).selectExpr(
        "*",
        f"struct({comma_separated(group)}) AS _group",
        f"rank() OVER ({segment_window}) AS rnk",
        f"dense_rank() OVER ({segment_window}) AS dense_rnk",
    )
    segments_df = aggregate_by(
        local_ranks_df,
        ["_group", "_range"],
        size="count(1)",
        levels="max(dense_rnk)",
        first_tick="min(_tick)",
        last_rank="max(rnk)",
        top=f"min_by({measure}, _tick)",
        bottom=f"max_by({measure}, _tick)",
    )
    group_window = "OVER (PARTITION BY _group ORDER BY _range)"
    segments_df = with_columns(
        segments_df,
        rows_before=f"sum(size) {group_window} - size",
        mid_tie=f"row_number() {group_window} > 1 AND lag(bottom) {group_window} <=> top",
    )
    segments_df = with_columns(
        segments_df,
        bottom_rank="min(rows_before + last_rank) OVER (PARTITION BY _group, bottom)",
    )
    offsets_df = segments_df.selectExpr(
        "_group",
        "_range",
        "rows_before AS _rows_before",
        "first_tick AS _first_tick",
        f"sum(levels - int(mid_tie)) {group_window} - levels AS _levels_before",
        f"if(mid_tie, lag(bottom_rank) {group_window}, rows_before + 1) AS _top_rank",
    )
    return lookup_join(
        local_ranks_df, offsets_df, ["_group", "_range"], "inner"
    ).selectExpr(
        *rows.columns,
        "if(rnk = 1, _top_rank, _rows_before + rnk) AS rnk",
        "_levels_before + dense_rnk AS dense_rnk",
        "_rows_before + _tick - _first_tick + 1 AS row_num",
    )


def top_n_rows(
    rows: DataFrame, measure: str, tie_breaker: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows by ``measure``, numbered in ``place``. Each task keeps only its local top N."""
    top_df = rows.orderBy(F.desc(measure), F.asc_nulls_last(tie_breaker)).limit(count)
    return with_columns(
        top_df,
        place=f"row_number() OVER (ORDER BY {measure} DESC, {tie_breaker} NULLS LAST)",
    )


def top_n_per_group(
    rows: DataFrame, group: Names, measure: str, count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per group, including ties. Other rows are pruned before the shuffle."""
    rank_expr = (
        f"rank() OVER (PARTITION BY {comma_separated(group)} ORDER BY {measure} DESC)"
    )
    return with_columns(rows, _rank=rank_expr).filter(f"_rank <= {count}").drop("_rank")
