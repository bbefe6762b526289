"""Mix sources to target weights and distribute the result across shuffled shards, using only Spark SQL.

1. Weights determine each source's target word count. Any excess over a source's cap is redistributed to the others.
2. Each source's documents are concatenated in a seeded order, repeating for multiple epochs until the target is
   reached. The stream is split into fixed-size word blocks, and each document is assigned to the block it starts in.
3. A tree of hypergeometric draws splits the per-source block quotas across the shards.
4. Each shard takes its assigned slots from a permutation of every source's blocks, then shuffles its documents.

Only ids and sizes are shuffled. No step collects a source into one task, and the result is independent of partitioning.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import JobPreconditionError
from starmart.llm.corpus import DOCUMENT_KEY_EXPR, WORD_COUNT
from starmart.llm.hypergeometric import split_quotas
from starmart.operators.rows import with_columns, create_literal_df, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.sources.scratch import spool

Source = str | None

# Sources are weighted individually, so the driver and every task hold one row per source.
MAX_SOURCES = 100_000

_PLAN_COLUMNS = {
    "name": "string",
    "source_number": "int",
    "source_size": "bigint",
    "cells": "bigint",
    "epochs": "int",
    "rest": "bigint",
}


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, Fraction]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others, also by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise JobPreconditionError("a source can't have a negative weight")
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            caps[source], total * active_weights[source] / remaining_weight
        )
        total -= shares[source]
        remaining_weight -= active_weights[source]
    return shares


@dataclass(frozen=True)
class CorpusInventory:
    """Mixing input: the ``identity``, ``source`` and ``size`` of each document, plus per-source totals.

    Sources are sorted by code point. Null is treated as a regular source and sorts last.
    """

    documents: DataFrame
    sizes: dict[Source, int]
    counts: dict[Source, int]

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusInventory:
        """Build the inventory from word counts, counting null text as 0. Only the id, text and ``source`` are used.

        Rows with the same id (including null) and text are deduplicated, keeping the source that sorts first.
        """
        sizes_df = docs.selectExpr(
            f"{DOCUMENT_KEY_EXPR} AS identity", "source", f"{WORD_COUNT} AS size"
        )
        documents = spool(
            aggregate_by(sizes_df, ["identity", "size"], source="min(source)"),
            "inventory",
        )
        totals = aggregate_by(
            documents, "source", size="sum(size)", documents="count(1)"
        ).take(MAX_SOURCES + 1)
        if len(totals) > MAX_SOURCES:
            raise JobPreconditionError(
                f"there are more than {MAX_SOURCES} sources; group them before mixing"
            )
        totals.sort(key=lambda row: (row.source is None, row.source))
        return cls(
            documents,
            {row.source: row.size for row in totals},
            {row.source: row.documents for row in totals},
        )

    def targets(
        self, weights: Mapping[Source, float], volume: float, max_epochs: float
    ) -> dict[Source, Fraction]:
        """Return target word counts for a mix of ``volume`` times the corpus size. Sources without a weight get 0."""
        caps = {
            source: Fraction(max_epochs) * size for source, size in self.sizes.items()
        }
        return allocate_capped_shares(
            Fraction(volume) * sum(self.sizes.values()), weights, caps
        )


@dataclass(frozen=True)
class Mixer:
    """Mixes sources into shards of about ``shard_words`` words, or smaller if needed to reach ``min_shards``."""

    block_words: int = 1 << 12
    shard_words: int = 1 << 22
    min_shards: int = 16
    seed: int = 0

    def mix(
        self, inventory: CorpusInventory, targets: Mapping[Source, Fraction]
    ) -> DataFrame:
        """Return one row per sample: ``identity``, ``source``, ``size``, ``epoch``, ``shard`` and ``position``.

        Documents are never split, so a source misses its target by at most half a document, and usually by a few words.
        Within a source, per-document sample counts differ by at most one. Documents without words are excluded.
        """
        spark = inventory.documents.sparkSession
        plan_rows = [
            (
                source,
                source_number,
                size,
                math.isqrt(inventory.counts[source]),
                *divmod(round(targets[source]), size),
            )
            for source_number, (source, size) in enumerate(inventory.sizes.items())
            if size and targets.get(source)
        ]
        plan_df = F.broadcast(create_literal_df(spark, plan_rows, _PLAN_COLUMNS))
        planned_df = inventory.documents.filter("size > 0").join(
            plan_df, F.expr("source <=> name")
        )
        samples_df = spool(
            self._uses(spool(self._laid_out(planned_df), "mix-order")), "mix-uses"
        )

        quotas = [0] * len(inventory.sizes)
        for source_number, num_blocks in aggregate_by(
            samples_df, "source_number", blocks="max(block) + 1"
        ).collect():
            quotas[source_number] = num_blocks
        sharded_df = lookup_join(
            samples_df,
            self._shards_of_blocks(samples_df, quotas),
            ["source_number", "block"],
            "inner",
        )
        shuffle_window = f"PARTITION BY shard ORDER BY xxhash64({self.seed}, identity, epoch, shard), identity, epoch"
        position_expr = f"row_number() OVER ({shuffle_window}) - 1 AS position"
        return sharded_df.selectExpr(
            "identity", "source", "size", "epoch", "shard", position_expr
        )

    def _laid_out(self, documents: DataFrame) -> DataFrame:
        """Add each document's ``start`` word offset within its source's seeded order.

        A source with ``n`` documents is hashed into about ``sqrt(n)`` buckets (``cell``). One running sum is computed
        across buckets and another within each bucket, so no window partition exceeds about ``sqrt(n)`` rows.
        """
        bucketed_df = with_columns(
            documents, cell=f"pmod(xxhash64({self.seed}, identity), cells)"
        )
        bucket_keys = ["source_number", "cell"]
        offsets_df = aggregate_by(
            bucketed_df, bucket_keys, words="sum(size)"
        ).selectExpr(
            *bucket_keys,
            "sum(words) OVER (PARTITION BY source_number ORDER BY cell) - words AS cell_start",
        )
        window = f"PARTITION BY source_number, cell ORDER BY xxhash64(identity, {self.seed}), identity"
        return with_columns(
            bucketed_df.join(offsets_df, bucket_keys),
            start=f"cell_start + sum(size) OVER ({window}) - size",
        )

    def _uses(self, documents: DataFrame) -> DataFrame:
        """Explode documents into one row per sample, with its ``epoch`` and ``block``.

        The final, partial epoch includes the documents that end within the target's remainder (``rest``). Of the other
        documents, the one closest in size to the remaining gap is appended if it brings the source closer to target.
        """
        overflow_df = documents.filter("start + size > rest")
        gaps_df = aggregate_by(overflow_df, "source_number", gap="max(rest - start)")
        candidates_df = overflow_df.join(F.broadcast(gaps_df), "source_number").filter(
            "size < 2 * gap"
        )
        best_fit_expr = "min(struct(abs(size - gap), start, rest - gap AS moved_to))"
        fillers_df = aggregate_by(candidates_df, "source_number", filler=best_fit_expr)
        last_start_expr = "CASE WHEN start + size <= rest THEN start WHEN start = filler.start THEN filler.moved_to END"
        joined_df = with_columns(
            documents.join(F.broadcast(fillers_df), "source_number", "left"),
            last_start=last_start_expr,
        )
        epochs_expr = "filter(sequence(0, epochs), epoch -> epoch < epochs OR last_start IS NOT NULL)"
        offset_expr = "epoch * source_size + if(epoch < epochs, start, last_start)"
        return with_columns(joined_df, epoch=f"explode({epochs_expr})").selectExpr(
            "identity",
            "source",
            "source_number",
            "size",
            "epoch",
            f"({offset_expr}) div {self.block_words} AS block",
        )

    def _shards_of_blocks(self, samples_df: DataFrame, quotas: list[int]) -> DataFrame:
        """Assign each block to a ``shard``. Slot ``s`` of a source maps to block ``(s * stride + shift) mod quota``."""
        spark = samples_df.sparkSession
        num_shards = max(
            self.min_shards, -(-sum(quotas) * self.block_words // self.shard_words)
        )
        rng = random.Random(self.seed)
        permutations = [
            (index, quota, *_permutation_params(quota, rng))
            for index, quota in enumerate(quotas)
            if quota
        ]
        schema = {
            "source": "int",
            "quota": "bigint",
            "stride": "decimal(19, 0)",
            "shift": "bigint",
        }
        slots_df = spool(
            split_quotas(spark, quotas, num_shards, self.seed), "mix-quotas"
        )
        slots_df = slots_df.join(
            F.broadcast(create_literal_df(spark, permutations, schema)), "source"
        )
        return with_columns(
            slots_df, slot="explode(sequence(first, first + count - 1))"
        ).selectExpr(
            "source AS source_number",
            "bigint((slot * stride + shift) % quota) AS block",
            "shard",
        )


def _permutation_params(size: int, rng: random.Random) -> tuple[int, int]:
    """Return a stride coprime to ``size`` and a random shift. A golden-ratio stride spreads adjacent slots evenly."""
    stride = round(size * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, size) > 1:
        stride += 1
    return stride, rng.randrange(size)
