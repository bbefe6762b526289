"""Operations on a small subset of a large table that avoid shuffling the remaining rows.

Results are exact for a subset of any size, but the savings shrink as it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sql import comma_separated
from starmart.operators.bitmaps import (
    can_broadcast_bitmaps,
    build_id_bitmaps,
    is_in_bitmap,
)
from starmart.operators.rows import with_columns, get_latest_rows, aggregate_by
from starmart.operators.skew import materialise_distinct_keys, lookup_join
from starmart.sources.scratch import checkpoint

# Bloom filter size in 64-bit words. The false positive rate is under 1% at a million keys, and 25% at ten million.
FILTER_WORDS = 2**19


def split_by_keys(
    rows: DataFrame, keys: DataFrame, words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` with a Bloom filter on ``keys`` into possible matches and definite non-matches. Null-safe.

    ``rows`` is not shuffled, and the broadcast filter has at most ``words`` rows regardless of the number of keys.
    """
    column_types = dict(rows.dtypes)
    hash_expr = f"xxhash64({comma_separated(f'try_cast({key} AS {column_types[key]})' for key in keys.columns)})"
    word_index = f"pmod(shiftright({hash_expr}, 18), {words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = F.broadcast(
        checkpoint(
            aggregate_by(keys, f"{word_index} AS _word", _bits=f"bit_or({bit_mask})")
        )
    )
    might_contain = F.expr(f"_word = {word_index} AND (_bits | {bit_mask}) = _bits")
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``. A Bloom pre-filter limits the shuffle if ``keys`` is too large to broadcast."""
    candidates_df, _ = split_by_keys(rows, keys)
    return lookup_join(candidates_df, keys, keys.columns, "left_semi")


def _duplicate_id_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """Return bitmaps of all duplicated values of the integer ``key``, possibly with false positives from their blocks.

    Ids are aggregated in blocks of 64. A block with duplicates returns all its ids, except in two cases where
    the duplicates can be identified exactly: the ids with an even row count account for all its extra rows,
    or the bit positions of the extra rows have zero variance and so belong to a single id.
    """
    bit_position = f"({key} & 63)"
    even_count_ids = "seen & ~odd"
    bit_mask = f"shiftleft(1L, int({bit_position}))"
    moments = {
        "size": "count(1)",
        "linear": f"sum({bit_position})",
        "squared": f"sum({bit_position} * {bit_position})",
    }
    blocks_df = aggregate_by(
        rows,
        f"shiftright({key}, 6) AS block",
        seen=f"bit_or({bit_mask})",
        odd=f"bit_xor({bit_mask})",
        **moments,
    )
    duplicate_stats_df = with_columns(
        blocks_df.filter("block IS NULL OR size > bit_count(seen)"),
        size="size - bit_count(seen)",
        linear="linear - aggregate(sequence(0, 63), 0, (s, p) -> s + getbit(seen, p) * p)",
        squared="squared - aggregate(sequence(0, 63), 0, (s, p) -> s + getbit(seen, p) * p * p)",
    )
    mean = "(linear div nullif(size, 0))"
    fallback_ids = f"if(linear = {mean} * size AND squared = {mean} * linear, shiftleft(1L, int({mean})), seen)"
    return duplicate_stats_df.selectExpr(
        "block AS _block",
        f"if(size = bit_count({even_count_ids}), {even_count_ids}, {fallback_ids}) AS _ids",
    )


def _split_by_bitmaps(
    rows: DataFrame, bitmaps_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` like :func:`split_by_keys`, using the ids in ``bitmaps_df``.

    A Bloom filter's false positive rate rises as it fills, so it is only a fallback for a null id or too many bitmaps.
    """
    bitmaps_df = checkpoint(bitmaps_df)
    block_count, non_null_block_count = bitmaps_df.selectExpr(
        "count(1)", "count(_block)"
    ).first()
    if block_count == non_null_block_count and can_broadcast_bitmaps(block_count):
        broadcast_df = F.broadcast(bitmaps_df)
        join_condition = F.expr(is_in_bitmap(key))
        return rows.join(broadcast_df, join_condition, "left_semi"), rows.join(
            broadcast_df, join_condition, "left_anti"
        )
    bit_positions = "explode_outer(filter(sequence(0, 63), place -> getbit(_ids, place) = 1)) AS place"
    ids_df = bitmaps_df.selectExpr("_block", bit_positions).selectExpr(
        f"shiftleft(_block, 6) | place AS {key}"
    )
    return split_by_keys(rows, ids_df)


def latest_in_place(rows: DataFrame, key: str, version_column: str) -> DataFrame:
    """Deduplicate like :func:`~starmart.operators.rows.get_latest_rows`, but avoid shuffling rows with a unique key.

    ``key`` must be an integer column.
    """
    candidates_df, unique_df = _split_by_bitmaps(
        rows, _duplicate_id_bitmaps(rows, key), key
    )
    return unique_df.unionByName(get_latest_rows(candidates_df, key, version_column))


def flag_existing_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_column: str,
    key_source_df: DataFrame,
) -> DataFrame:
    """Add ``flag_column``, true if the row's integer ``key`` exists in ``lookup_df``.

    The lookup keys are broadcast as bitmaps. If those are too large, only the keys missing from ``lookup_df`` are
    joined. They are taken from ``key_source_df``, which must contain every key of ``rows`` and should be cheap to read.
    """
    bitmaps_df = checkpoint(build_id_bitmaps(lookup_df, key))
    if can_broadcast_bitmaps(bitmaps_df.count()):
        joined_df = rows.join(
            F.broadcast(bitmaps_df), F.expr(is_in_bitmap(key)), "left"
        )
        return joined_df.selectExpr(*rows.columns, f"_ids IS NOT NULL AS {flag_column}")
    missing_keys_df = (
        key_source_df.select(key)
        .distinct()
        .join(lookup_df.select(key), key, "left_anti")
    )
    joined_df = lookup_join(
        rows,
        materialise_distinct_keys(missing_keys_df).selectExpr(key, "true AS _absent"),
        key,
    )
    return joined_df.selectExpr(
        *rows.columns, f"{key} IS NOT NULL AND _absent IS NULL AS {flag_column}"
    )
