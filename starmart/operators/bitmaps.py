"""Pack integer ids into 64-bit bitmaps, so that a large dimension can be broadcast and joined without a shuffle.

Results are exact for any ids, but sparse ids compress less well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import fits_broadcast, lookup_join
from starmart.sources.scratch import checkpoint

# Broadcast limit for bitmaps, enough for the keys of 130 million consecutive ids. Above it, joins use a shuffle.
BROADCAST_BYTES = 2**27

_BLOCK_BYTES, _RUN_BYTES = 56, 8


def bitmap_block(key: str) -> str:
    """Return SQL for the index of the bitmap block that contains an id."""
    return f"shiftright({key}, 6)"


def bitmap_bit_mask(key: str) -> str:
    """Return SQL for the bit mask of an id within its block."""
    return f"shiftleft(1L, int({key} & 63))"


def is_in_bitmap(key: str) -> str:
    """Return the join condition that matches a row to the bitmap containing its id."""
    return f"_block = {bitmap_block(key)} AND (_ids & {bitmap_bit_mask(key)}) <> 0"


def build_id_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """Aggregate ``key`` into one bitmap ``_ids`` per non-empty ``_block``. Both columns are null for a null id."""
    return aggregate_by(
        rows, f"{bitmap_block(key)} AS _block", _ids=f"bit_or({bitmap_bit_mask(key)})"
    )


def count_distinct_ids(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return a single row with the distinct count of ``key``. Null counts as a value."""
    return build_id_bitmaps(rows, key).selectExpr(
        f"coalesce(sum(coalesce(bit_count(_ids), 1)), 0) AS {name}"
    )


def can_broadcast_bitmaps(blocks: int, n_runs: int = 0) -> bool:
    """Return whether ``blocks`` bitmaps with ``n_runs`` key runs in total fit within ``BROADCAST_BYTES``."""
    return _BLOCK_BYTES * blocks + _RUN_BYTES * n_runs <= BROADCAST_BYTES


def _run_length_encode_keys(keys: DataFrame, id_col: str, key: str) -> DataFrame:
    """Build bitmaps of ``id_col`` with run-length encoded keys, storing one base per run of consecutive keys.

    ``_starts`` marks the ids that begin a run. A key is its run's entry in ``_bases`` plus the id's rank in ``_ids``.
    """
    group_exprs = [
        f"{bitmap_block(id_col)} AS _block",
        f"{key} - ({id_col} & 63) AS origin",
    ]
    partial_bitmaps = aggregate_by(
        keys.dropna(), group_exprs, ids=f"bit_or({bitmap_bit_mask(id_col)})"
    )
    blocks = aggregate_by(
        partial_bitmaps,
        "_block",
        _ids="bit_or(ids)",
        parts="collect_list(struct(ids, origin))",
    )
    with_positions = with_columns(
        blocks, places="filter(sequence(0, 63), p -> getbit(_ids, p) = 1)"
    )
    origin_expr = "filter(parts, part -> getbit(part.ids, p) = 1)[0].origin"
    with_bases = with_columns(
        with_positions, bases=f"transform(places, (p, n) -> {origin_expr} + p - n - 1)"
    )
    is_run_start = "NOT bases[n] <=> get(bases, n - 1)"
    run_starts_expr = f"aggregate(filter(places, (p, n) -> {is_run_start}), 0L, (bits, p) -> bits | shiftleft(1L, p))"
    return with_bases.selectExpr(
        "_block",
        "_ids",
        f"{run_starts_expr} AS _starts",
        f"filter(bases, (b, n) -> {is_run_start}) AS _bases",
    )


def lookup_keys(
    rows: DataFrame, keys: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Look up surrogate keys with a left or inner :func:`~starmart.operators.skew.lookup_join`.

    ``keys`` has two bigint columns: the id ``on`` and its key. Surrogate keys are assigned in id order, so they
    compress well. Falls back to a regular join if the table is still too large to broadcast when compressed, or
    contains nulls or duplicate ids.
    """
    (key,), n_keys = keys.drop(on).columns, keys.count()
    if fits_broadcast(keys, n_keys):
        return lookup_join(rows, F.broadcast(keys), on, how)
    encoded_keys = checkpoint(_run_length_encode_keys(keys, on, key))
    n_blocks, n_runs, n_ids = encoded_keys.selectExpr(
        "count(1)", "sum(size(_bases))", "sum(bit_count(_ids))"
    ).first()
    if n_ids != n_keys or not can_broadcast_bitmaps(n_blocks, n_runs):
        return lookup_join(rows, keys, on, how)

    def bit_rank(bitmap: str) -> str:
        return f"bit_count(shiftleft({bitmap}, 63 - int({on} & 63)))"

    joined_df = rows.join(F.broadcast(encoded_keys), F.expr(is_in_bitmap(on)), how)
    return joined_df.selectExpr(
        *rows.columns,
        f"get(_bases, {bit_rank('_starts')} - 1) + {bit_rank('_ids')} AS {key}",
    )
