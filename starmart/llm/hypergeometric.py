"""Allocate exact block quotas to shards as a global shuffle would, using only Spark SQL and without shuffling blocks.

The shards are the leaves of a binary tree (Sanders et al., "Efficient parallel random sampling", TOMS 2018). Each
node holds a block count per source and assigns its left child a multivariate hypergeometric sample sized to that
child's capacity. The right child gets the remainder, so every quota and shard size is met exactly. Random numbers
are derived by hashing the node, which keeps task retries deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sql import array

# Outcomes more than this many times (stddev + 1) from the mean have negligible probability at double precision.
_TAIL_CUTOFF_STDDEVS = 9

# Tree level at which the nodes are repartitioned across the cluster.
_STDDEV_PER_LEVEL = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), body)[0]


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, uniform: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` items from ``population`` by inverting the CDF at ``uniform``."""
    success_rate = successes / F.greatest(population, F.lit(1))
    mean = draws * success_rate
    cutoff = _TAIL_CUTOFF_STDDEVS * (
        1
        + F.sqrt(
            mean * (1 - success_rate) * (1 - draws / F.greatest(population, F.lit(1)))
        )
    )
    lower_bound = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - cutoff)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + cutoff))

    def accumulate_weights(outcomes: Column, limit: Column) -> Column:
        """Accumulate outcome weights, each derived from the previous one, until their ``sum`` exceeds ``limit``."""

        def step(acc: Column, k: Column) -> Column:
            ratio = (
                (successes - k)
                / (k + 1)
                * (draws - k)
                / (population - successes - draws + k + 1)
            )
            updated = F.struct(
                k.alias("last"),
                (acc.sum + acc.weight).alias("sum"),
                (acc.weight * ratio).alias("weight"),
            )
            return F.when(acc.sum > limit, acc).otherwise(updated)

        return F.aggregate(
            outcomes, F.expr("struct(0L AS last, 0D AS sum, 1D AS weight)"), step
        )

    def invert_cdf(outcomes: Column) -> Column:
        total_weight = accumulate_weights(outcomes, F.lit(float("inf"))).sum
        return _let(
            uniform * total_weight,
            lambda limit: accumulate_weights(outcomes, limit).last,
        )

    return _let(F.sequence(lower_bound, upper_bound), invert_cdf)


def _sample_left_counts(seed: int) -> Column:
    """Draw a multivariate hypergeometric sample of ``room`` blocks from a node's ``counts``, one source at a time.

    Samples are accumulated in a string, which is far cheaper to append to than an array when there are many sources.
    """

    def sample_source(acc: Column, count: Column) -> Column:
        uniform = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "low", "high", acc.total), 11
        ) / float(1 << 53)
        return _let(
            F.when(
                count > 0, sample_hypergeometric(acc.total, count, acc.room, uniform)
            ).otherwise(0),
            lambda sampled: F.struct(
                (acc.total - count).alias("total"),
                (acc.room - sampled).alias("room"),
                F.concat_ws(",", acc.taken, sampled.cast("string")).alias("taken"),
            ),
        )

    result = F.aggregate(
        "counts", F.expr("struct(total, room, string(NULL) AS taken)"), sample_source
    )
    return F.split(result.taken, ",").cast("array<bigint>")


def split_quotas(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int = 0
) -> DataFrame:
    """Return the ``count`` of blocks each ``shard`` takes from each ``source`` index, starting at slot ``first``.

    A source's slots range from 0 to its quota, and each is assigned to one shard. Shard sizes differ by at most one
    block.
    """
    base_size, remainder = divmod(sum(quotas), num_shards)

    def block_count_expr(low: str, high: str) -> str:
        return f"({high} - {low}) * {base_size}L + least({high}, {remainder}) - least({low}, {remainder})"

    nodes_df = spark.range(1, numPartitions=1).selectExpr(
        "0L AS low",
        f"{num_shards}L AS high",
        f"CAST({array(map(str, quotas))} AS array<bigint>) AS counts",
        f"array_repeat(0L, {len(quotas)}) AS firsts",
    )
    left_counts = _sample_left_counts(seed)
    children_expr = """inline(filter(array(
        struct(low, middle AS high, taken AS counts, firsts),
        struct(middle AS low, high, zip_with(counts, taken, (had, gave) -> had - gave) AS counts,
               zip_with(firsts, taken, (slot, gave) -> slot + gave) AS firsts)
    ), child -> child.low < child.high))"""
    for level in range((num_shards - 1).bit_length()):
        if level == _STDDEV_PER_LEVEL:
            nodes_df = nodes_df.repartition(1 << level, "low")
        split_df = nodes_df.selectExpr("*", "(low + high) div 2 AS middle").selectExpr(
            "*",
            f"{block_count_expr('low', 'high')} AS total",
            f"{block_count_expr('low', 'middle')} AS room",
        )
        nodes_df = split_df.withColumn("taken", left_counts).selectExpr(children_expr)
    leaves_df = nodes_df.selectExpr(
        "int(low) AS shard", "firsts", "posexplode(counts) AS (source, count)"
    )
    return leaves_df.filter("count > 0").selectExpr(
        "shard", "source", "firsts[source] AS first", "count"
    )
