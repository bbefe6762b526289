from __future__ import annotations

import random

import pytest
import xxhash

from starmart.llm.winnowing import (
    BASE,
    MODULUS,
    Winnowing,
    format_fingerprint,
    fingerprint_documents,
    likeness,
    matches,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    split_words,
)


def reference_winnow(
    text: str | None, gram: int = 5, window: int = 8
) -> list[tuple[int, int]]:
    """Return (hash, position) fingerprints using the published winnowing algorithm with a word-level rolling hash."""
    word_hashes = [
        xxhash.xxh64_intdigest(word.lower().encode(), 42) & MODULUS
        for word in split_words(text)
    ]
    if not word_hashes:
        return []
    word_hashes += [0] * (gram - len(word_hashes))
    hashes, rolling_hash = [], 0
    for position, word_hash in enumerate(word_hashes):
        outgoing_term = (
            word_hashes[position - gram] * BASE**gram if position >= gram else 0
        )
        rolling_hash = (rolling_hash * BASE + word_hash - outgoing_term) % MODULUS
        hashes.append(rolling_hash)
    hashes = hashes[gram - 1 :]
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda position: (hashes[position], -position))
        for positions in windows
    }
    return [(hashes[position], position) for position in sorted(selected_positions)]


def evaluate_on_pairs(spark, pairs, build_expr):
    fingerprint_expr = Winnowing().marks
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, one string, other string"
    )
    fingerprints_df = pairs_df.selectExpr(
        "n",
        f"{fingerprint_expr('one')} AS one",
        f"{fingerprint_expr('other')} AS other",
    )
    return [
        row[1]
        for row in sorted(
            fingerprints_df.selectExpr("n", build_expr("one", "other")).collect()
        )
    ]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (3, 7), (6, 2)])
def test_fingerprints_match_reference_implementation(spark, gram, window):
    texts_with_ties = [
        " ".join(random.Random(seed).choices("ab", k=60)) for seed in range(5)
    ]
    texts = [
        *(generate_text(length, length) for length in range(20)),
        generate_text(0, 500),
        "same " * 30,
        *texts_with_ties,
    ]
    actual = dict(
        fingerprint_documents(
            documents(spark, enumerate(texts)), Winnowing(gram, window)
        ).collect()
    )
    assert actual == {
        n: reference_winnow(text, gram, window) for n, text in enumerate(texts)
    }


def test_hash_ties_select_rightmost_position(spark):
    fingerprints = (
        fingerprint_documents(documents(spark, [(1, "same " * 14)])).first().marks
    )
    assert [fingerprint.position for fingerprint in fingerprints] == [7, 8, 9]


def test_detects_shared_passages_at_guarantee_threshold(spark):
    length = Winnowing().guarantee
    pairs = [
        (
            f"{generate_text(('a', n), n)} {generate_text(n, length)} {generate_text(('b', n), 9)}",
            f"{generate_text(('c', n), 20)} {generate_text(n, length)}",
        )
        for n in range(60)
    ]
    for prefix_length, matched_positions in enumerate(
        evaluate_on_pairs(spark, pairs, matches)
    ):
        assert matched_positions and all(
            right - left == 20 - prefix_length for left, right in matched_positions
        )


def test_similarity_scores(spark):
    text = generate_text(1, 600)
    pairs = [
        (text, text.upper()),
        (text, generate_text(2, 600)),
        (text, f"{generate_text(1, 300)} {generate_text(2, 300)}"),
    ]
    same, unrelated, half_overlap, both_empty, one_empty = evaluate_on_pairs(
        spark, [*pairs, (None, ""), (text, "")], likeness
    )
    assert (same, unrelated, both_empty, one_empty) == (
        1,
        0,
        1,
        0,
    ) and 0.25 < half_overlap < 0.42
    assert evaluate_on_pairs(spark, [(None, ""), (text, "")], matches) == [[], []]


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    fingerprints_df = fingerprint_documents(odd).selectExpr(
        "doc_id", format_fingerprint("marks")
    )
    expected = [
        (
            row[0],
            " ".join(
                f"{hash_value:X}@{position}"
                for hash_value, position in reference_winnow(row[1])
            ),
        )
        for row in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, fingerprints_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert (
        not uses_python_udf(fingerprints_df)
        and fingerprint_documents(nothing).count() == 0
    )
