"""Joins and per-group aggregations that tolerate data skew, where one key has a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sql import (
    Names,
    all_of,
    as_list,
    comma_separated,
    quote_identifier,
)
from starmart.operators.rows import with_columns, aggregate_by
from starmart.sources.scratch import checkpoint

# A group with more rows than this is treated as hot and distributed across multiple tasks.
HOT_GROUP_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_GROUP = 40
_SMALL_HOT_KEY_LIMIT = 50_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    where: str = "true",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join a large DataFrame ``rows`` to ``lookup_df``, which has one or a few rows per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions at
    run time (AQE). It only splits them when both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A table that was just grouped or deduplicated by the join key doesn't
    qualify, so a plain join would leave a hot key in one task. Joining on temporary copies of the key, which
    the planner cannot trace back to the original columns, always satisfies both conditions.

    If the join key is often null, pass the id column of ``rows`` as ``spread_nulls_by``. It replaces null keys
    in the shuffle, so that those rows don't all go to one partition.
    """
    join_keys = as_list(on)

    def copy_key_exprs(side: str, null_fallback: str | None = None) -> list[str]:
        return [
            f"coalesce(greatest({key}, {key}), {null_fallback or 'NULL'}) AS _{side}_{key}"
            for key in join_keys
        ]

    conditions = [*(f"_row_{key} = _table_{key}" for key in join_keys), where]
    rows = rows.selectExpr("*", *copy_key_exprs("row", spread_nulls_by))
    if spread_nulls_by:
        rows = with_columns(
            rows, _has_key=all_of(f"{key} IS NOT NULL" for key in join_keys)
        )
        conditions.append("_has_key")
    value_columns = [
        quote_identifier(column)
        for column in lookup_df.columns
        if column not in join_keys
    ]
    joined_df = rows.join(
        lookup_df.selectExpr(*copy_key_exprs("table"), *value_columns),
        F.expr(all_of(conditions)),
        how,
    )
    return joined_df.drop(
        "_has_key",
        *(f"_{side}_{key}" for key in join_keys for side in ("row", "table")),
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes. The setting may include a unit, as in ``10MB``."""
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def fits_broadcast(keys: DataFrame, max_rows: int) -> bool:
    """Return whether ``max_rows`` rows fit the broadcast threshold, at 8 bytes per column (ids, dates, amounts)."""
    return 8 * len(keys.columns) * max_rows <= _get_broadcast_threshold(keys)


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a table of ids, dates and amounts if ``max_rows`` rows fit the broadcast threshold.

    Spark can't predict the selectivity of a filter or join, and would shuffle the large side of the next
    join before learning the actual size. A known row count avoids that shuffle.
    """
    return F.broadcast(keys) if fits_broadcast(keys, max_rows) else keys


def materialise_distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint ``keys`` for filtering large tables, adding a broadcast hint if small enough."""
    distinct_df = checkpoint(keys.distinct())
    return broadcast_if_small(distinct_df, distinct_df.count())


def join_totals(rows: DataFrame, keys: Names, /, **aggregates: str) -> DataFrame:
    """Add group aggregates to each row with a join, so that a group never has to fit in one partition."""
    keyed_df = rows.selectExpr("*", f"struct({comma_separated(keys)}) AS _group")
    return lookup_join(
        keyed_df, aggregate_by(keyed_df, "_group", **aggregates), "_group", "inner"
    ).drop("_group")


def window_totals(rows: DataFrame, keys: Names, /, **aggregates: str) -> DataFrame:
    """Add group aggregates to each row in one pass with a window. Each group must fit in one task."""
    window = f"OVER (PARTITION BY {comma_separated(keys)})"
    return rows.selectExpr(
        "*",
        *(f"{aggregate} {window} AS {name}" for name, aggregate in aggregates.items()),
    )


@dataclass(frozen=True)
class HotKeys:
    """A DataFrame of hot keys and its row count. The DataFrame may be any size and is not materialised."""

    keys: DataFrame
    count: int


def hot_keys(
    rows: DataFrame, key: str, member: str, hot_group_rows: int = HOT_GROUP_ROWS
) -> HotKeys:
    """Find the keys with approximately ``hot_group_rows`` or more distinct values of ``member``.

    Counts are estimated from a hash-based sample of ``member``, so duplicate rows count once and the result is
    deterministic. The estimate only chooses between two plans, both of which give exact results.
    """
    sample_modulus = max(hot_group_rows // _SAMPLED_ROWS_PER_HOT_GROUP, 1)
    sample_df = rows.filter(
        f"{key} IS NOT NULL AND pmod(xxhash64({member}), {sample_modulus}) = 0"
    )
    group_sizes_df = aggregate_by(
        sample_df, key, sampled=f"approx_count_distinct({member}, 0.15)"
    )
    hot_keys_df = group_sizes_df.filter(
        f"sampled >= {hot_group_rows // sample_modulus}"
    ).select(key)
    return HotKeys(hot_keys_df, hot_keys_df.count())


def skew_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, skewed_keys: HotKeys
) -> DataFrame:
    """Run a left :func:`lookup_join` that avoids shuffling the rows of ``skewed_keys``.

    Spark only splits a partition once it reaches hundreds of compressed megabytes. Below that, one task sorts it all.
    """
    if not skewed_keys.count:
        return lookup_join(rows, lookup_df, on)
    hot_lookup_df = checkpoint(lookup_join(skewed_keys.keys, lookup_df, on))
    hot_lookup_df = (
        F.broadcast(hot_lookup_df)
        if skewed_keys.count <= _SMALL_HOT_KEY_LIMIT
        else broadcast_if_small(hot_lookup_df, skewed_keys.count)
    )
    non_hot_df = lookup_join(rows, hot_lookup_df.select(on), on, "left_anti")
    return lookup_join(non_hot_df, lookup_df, on).unionByName(
        lookup_join(rows, hot_lookup_df, on, "inner")
    )


AggregateFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class ParentChildJoin:
    """A skew-aware join of child rows to their parents, such as order lines to orders, for per-parent transforms.

    ``hot`` holds the keys of parents with too many children for one task. Parents hold only ids, dates and amounts.
    """

    children: DataFrame
    parents: DataFrame
    key: str
    hot: HotKeys

    def transform(
        self,
        transform_fn: Callable[[DataFrame, AggregateFn], DataFrame],
        nested: bool = False,
    ) -> DataFrame:
        """Join each child to its parent and apply ``transform_fn(rows, aggregate_fn)``.

        ``transform_fn`` computes per-parent aggregates with ``aggregate_fn``. For non-hot parents that is
        :func:`window_totals`, so the join and any number of aggregates share one shuffle. The children of hot
        parents get the same transform but stay distributed across the cluster, with their parents and aggregates
        joined to them. The two branches diverge only after the inputs' own shuffles, which they share.

        Hot children are not materialised, so they are read twice: to compute the aggregates and to join them back.
        Set ``nested`` if ``transform_fn`` aggregates over aggregates; checkpoints then stop the reads multiplying.
        """
        key, hot = self.key, self.hot
        if not hot.count:
            return transform_fn(self.children.join(self.parents, key), window_totals)

        def broadcast_hot_if_small(rows: DataFrame) -> DataFrame:
            return broadcast_if_small(rows, hot.count)

        def join_hot_totals(
            rows: DataFrame, keys: Names, /, **aggregates: str
        ) -> DataFrame:
            rows = checkpoint(rows) if nested else rows
            if as_list(keys) != [key]:
                return join_totals(rows, keys, **aggregates)
            return lookup_join(
                rows,
                broadcast_hot_if_small(aggregate_by(rows, key, **aggregates)),
                key,
                "inner",
            )

        flagged_df = lookup_join(
            self.children,
            broadcast_hot_if_small(with_columns(hot.keys, _hot="true")),
            key,
        )
        non_hot_df = (
            flagged_df.filter("_hot IS NULL").drop("_hot").join(self.parents, key)
        )
        hot_parents_df = self.parents.join(broadcast_hot_if_small(hot.keys), key)
        hot_df = lookup_join(
            self.children, broadcast_hot_if_small(hot_parents_df), key, "inner"
        )
        return transform_fn(non_hot_df, window_totals).unionByName(
            transform_fn(hot_df, join_hot_totals)
        )
