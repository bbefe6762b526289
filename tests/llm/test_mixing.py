from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.hypergeometric import sample_hypergeometric, split_quotas
from starmart.llm.mixing import CorpusInventory, Mixer, allocate_capped_shares
from starmart.llm.queries import source_mix, standard_targets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    read_stored_documents,
    split_words,
)


def test_redistributes_excess_from_capped_sources():
    weights = {"a": 3, "b": 1, "c": 2, None: 0}
    caps = {"a": 20, "b": 1000, "c": 50, None: 70}
    assert allocate_capped_shares(Fraction(120), weights, caps) == {
        "a": 20,
        "b": 50,
        "c": 50,
        None: 0,
    }
    assert allocate_capped_shares(Fraction(30), weights, caps) == {
        "a": 15,
        "b": 5,
        "c": 10,
        None: 0,
    }


@pytest.mark.parametrize(
    ("total", "marked", "drawn"),
    [(20, 7, 12), (9, 9, 4), (5, 0, 2), (3000, 1000, 1500), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    size_cols = (F.lit(size).cast("bigint") for size in (total, marked, drawn))
    outcomes_df = spark.range(2000).select(
        sample_hypergeometric(*size_cols, (F.col("id") + 0.5) / 2000)
    )
    observed_counts = Counter(row[0] for row in outcomes_df.collect())
    for outcome in range(min(marked, drawn) + 1):
        probability = (
            comb(marked, outcome)
            * comb(total - marked, drawn - outcome)
            / comb(total, drawn)
        )
        assert abs(observed_counts[outcome] - 2000 * probability) <= 1


@pytest.mark.parametrize("shards", [1, 7, 600])
def test_split_quotas_meets_every_quota_with_disjoint_slots(spark, shards):
    quotas = [20_000, 0, 1, 39_999, 17]
    allocations = split_quotas(spark, quotas, shards).collect()
    shard_sizes, slot_counts = Counter(), Counter()
    for shard, source, first_slot, count in allocations:
        shard_sizes[shard] += count
        slot_counts.update(
            (source, slot) for slot in range(first_slot, first_slot + count)
        )
    assert slot_counts == Counter(
        (source, slot) for source, quota in enumerate(quotas) for slot in range(quota)
    )
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    if shards == 600:
        # As in a uniform random shuffle, source 0's block count per shard is roughly Binomial(100, 1/3).
        assert np.var(
            [count for _, source, _, count in allocations if source == 0]
        ) == pytest.approx(100 * 2 / 9, rel=0.2)


def test_mix_is_near_targets_shuffled_and_independent_of_partitioning(spark, configure):
    rows = [
        (n, generate_text(n, 5 + n % 60), "en", "hot" if n % 3 else f"s{n % 4}")
        for n in range(900)
    ]
    mixer = Mixer(block_words=100, shard_words=5000, min_shards=1)

    def run_mix(num_partitions: int) -> tuple[dict, list]:
        inventory = CorpusInventory.of(documents(spark, rows, num_partitions))
        targets = inventory.targets(
            {"hot": 2, "s0": 9, "s1": 1, "s2": 0.25}, volume=1, max_epochs=3.5
        )
        mixed_df = mixer.mix(inventory, targets)
        assert not uses_python_udf(mixed_df)
        return targets, sorted(
            mixed_df.collect(), key=lambda row: (row.shard, row.position)
        )

    targets, mixed_rows = run_mix(2)
    repeat_counts = Counter(row.identity.doc_id for row in mixed_rows)
    for source, target in targets.items():
        # Document sizes in a small source are spaced 12 apart, so the best fit for any remainder is off by at most 6.
        assert (
            abs(
                sum(row.size for row in mixed_rows if row.source == source)
                - round(target)
            )
            <= 6
        )
        counts = [repeat_counts[row[0]] for row in rows if row[3] == source]
        assert max(counts) - min(counts) <= 1
    assert len({row.shard for row in mixed_rows}) == 7
    for shard in range(7):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            sum(
                row.source != next_row.source
                for row, next_row in zip(shard_rows, shard_rows[1:])
            )
            > len(shard_rows) / 3
        )

    configure(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert run_mix(5) == (targets, mixed_rows)


def test_handles_thousands_of_sources(spark):
    inventory = CorpusInventory.of(
        documents(spark, [(n, "two words", "en", f"host{n // 2}") for n in range(6000)])
    )
    mixed_df = Mixer().mix(
        inventory,
        inventory.targets(dict.fromkeys(inventory.sizes, 1), volume=1.5, max_epochs=2),
    )
    assert Counter(row.source for row in mixed_df.collect()) == dict.fromkeys(
        inventory.sizes, 3
    )


def test_source_mix_matches_standard_targets(spark, sample):
    docs = read_stored_documents(sample)
    actual = sorted(source_mix(spark, sample).collect())
    assert [(row.doc_id, row.size) for row in actual] == [
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc, row in zip(docs, actual):
        source_sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)

    weights = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(source_sizes))
    }
    targets = {}
    while True:
        rate = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if rate * weights[source] > 2 * source_sizes[source]
            ]
        ):
            break
        targets.update(
            {
                source: 2 * source_sizes[source]
                for source in capped_sources
                if weights.pop(source)
            }
        )
    targets.update({source: rate * weight for source, weight in weights.items()})
    assert [row.source_size for row in actual] == [
        source_sizes[doc["source"]] for doc in docs
    ]
    assert [row.target for row in actual] == pytest.approx(
        [targets[doc["source"]] for doc in docs]
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.03)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    inventory = CorpusInventory.of(odd)
    assert list(inventory.sizes.items()) == [
        ("a", 120),
        ("b", 30_083),
        ("é", 4),
        (None, 1),
    ]
    assert inventory.documents.count() == len(set(EDGE_CASE_ROWS))
    two_epoch_targets = {
        source: Fraction(2 * size) for source, size in inventory.sizes.items()
    }
    repeat_counts = Counter(
        row.identity.doc_id
        for row in Mixer().mix(inventory, two_epoch_targets).collect()
    )
    assert repeat_counts == Counter(
        2 * [row[0] for row in set(EDGE_CASE_ROWS) if split_words(row[1])]
    )
    empty_inventory = CorpusInventory.of(nothing)
    assert Mixer().mix(empty_inventory, standard_targets(empty_inventory)).count() == 0
