from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries_sql, sieve
from starmart.llm.blocks import TextBatch, lengths_to_offsets
from starmart.llm.jaccard_join import JaccardJoin
from starmart.llm.partenum import SHINGLES_PER_SPARE, PartEnum, ShingleSets
from starmart.llm.queries import near_duplicate_components
from starmart.llm.tiles import SimilarityTile
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    ascii_lower,
    generate_text,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(min(len(words), max(len(words) - 4, 1)))
    }


def brute_force_components(texts: list[str], percent: int = 75) -> list[int]:
    shingle_sets, component_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low != high
                else component_ids
            )
    return component_ids


def generate_near_duplicate_texts() -> list[str]:
    """Generate near-threshold variants, a transitive chain, a large cluster, and texts with varying passage overlap."""
    passage = generate_text("passage", 80)
    chain = [generate_text("chain", 150)]
    for step in range(15):
        chain.append(mutate_text(chain[-1], f"chain{step}", 3))
    texts = [
        *(
            mutate_text(generate_text(n, 4 + 5 * n), f"{n}v{v}", v * n // 12)
            for n in range(40)
            for v in range(5)
        ),
        *(
            mutate_text(generate_text("large", 120), f"large{n}", n % 9)
            for n in range(120)
        ),
        *(f"{generate_text(('own', n), n // 2)} {passage}" for n in range(80)),
        *chain,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_sets_at_threshold_share_guaranteed_signature_count(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 150), *rng.integers(150, 3000, 150)]:
        overlap = -(-union_size * percent // 100)
        hashes = rng.integers(0, 2**64, union_size, dtype=np.uint64)
        for left_only_count in {
            0,
            (union_size - overlap) // 2,
            int(rng.integers(union_size - overlap + 1)),
        }:
            pair = [
                np.sort(hashes[: left_only_count + overlap]),
                np.sort(hashes[left_only_count:]),
            ]
            sizes = [len(shingle_set) for shingle_set in pair]
            signatures, set_indices, bands = PartEnum(percent).signatures(
                ShingleSets(np.concatenate(pair), lengths_to_offsets(sizes))
            )
            left, right = (
                signatures[(set_indices == n) & (bands == max(sizes).bit_length())]
                for n in (0, 1)
            )
            assert (
                len(np.intersect1d(left, right))
                > max(sizes) * percent // 100 // SHINGLES_PER_SPARE
            )


def test_tile_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:]), "other"]
    tile = SimilarityTile(PartEnum().sets(TextBatch.of(pa.array(texts))), 75)
    assert tile.roots().tolist() == [0, 0, 2, 3] and np.array(
        tile.pairs()
    ).T.tolist() == [[0, 1, 75, 100]]


def test_find_shared_postings_returns_exactly_the_shared_signatures(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(sieve, "_SHINGLES_PER_SIEVE", 1)
    texts = [*generate_near_duplicate_texts(), *[generate_text("hot", 50)] * 300, None]
    shingle_sets = PartEnum().sets(TextBatch.of(pa.array(texts)))
    signatures, set_indices, bands = PartEnum().signatures(shingle_sets)
    set_keys = shingle_sets.digests()[set_indices, 0] & ~sieve.BAND_MASK | bands
    postings = set(zip((signatures % np.uint64(9 << 32)).tolist(), set_keys.tolist()))
    signature_counts = Counter(signature for signature, _ in postings)

    actual = Counter(
        map(
            tuple,
            sieve.find_shared_postings(
                documents(spark, enumerate(texts)), PartEnum(), 8
            ).collect(),
        )
    )
    assert (
        actual.keys()
        == {posting for posting in postings if signature_counts[posting[0]] > 1}
        and max(actual.values()) <= 2
    )


def test_pairs_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    shingle_sets = [shingles(text) for text in texts]
    pairs_df, classes_df = JaccardJoin(block_documents=40).pairs(
        documents(spark, enumerate(texts))
    )
    assert [row.class_id for row in sorted(classes_df.collect())] == [
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    ]
    representative_pairs = combinations(
        sorted({shingle_sets.index(shingle_set) for shingle_set in shingle_sets}), 2
    )
    pair_sizes = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in representative_pairs
    ]
    assert sorted(pairs_df.collect()) == [
        pair for pair in pair_sizes if 100 * pair[2] >= 75 * pair[3]
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_documents=25),
        JaccardJoin(percent=50, block_shingles=3000),
    ],
    ids=repr,
)
def test_components_match_brute_force(spark, many_partitions, join):
    texts = generate_near_duplicate_texts()
    actual = sorted(join.components(documents(spark, enumerate(texts))).collect())
    assert [row.n_shingles for row in actual] == [len(shingles(text)) for text in texts]
    assert [row.component_id for row in actual] == brute_force_components(
        texts, join.percent
    )


def test_near_duplicate_components_matches_reference_sql(spark, sample):
    assert_matches_sql(
        near_duplicate_components(spark, sample),
        sample,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
    )


def test_handles_edge_cases_and_empty_input(odd, nothing):
    actual = JaccardJoin().components(odd).collect()
    expected = [
        (row[0], len(shingles(row[1])), 7 if row[0] == 2**63 - 1 else row[0])
        for row in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    ) == Counter(expected)
    assert JaccardJoin().components(nothing).count() == 0

    deduplicated_df = JaccardJoin().drop_near_copies(odd)
    assert deduplicated_df.columns[5:] == list(CONFLICTING_COLUMN_NAMES)
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        set(EDGE_CASE_ROWS[:-1])
    )
