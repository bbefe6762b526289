from __future__ import annotations

import random
import re

import pytest

from starmart.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from starmart.llm.licences import LicenceIndex, scan_licences
from starmart.llm.queries import licence_scan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    read_stored_documents,
    write_documents,
)


def tokenize_licence_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_reference_metrics(text: str | None) -> tuple:
    words = tokenize_licence_text(text)
    matches = [
        (start, template.label)
        for template in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(template.text.split())] == template.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def detect_licence_labels(spark, texts) -> list[set[str]]:
    scan_results = sorted(scan_licences(documents(spark, enumerate(texts))).collect())
    return [{match.label for match in row.matches} for row in scan_results]


def test_base_phrase_matches_agree_with_naive_search(spark, sample, tmp_path):
    # Random texts with adjacent phrases, truncated phrases, and phrases split across document boundaries.
    fragments = [
        "cc by nc",
        "CC-BY",
        "nc",
        "cc",
        "under the",
        "MIT_license",
        "apache license",
        "version 2.0",
        "é",
        "2",
    ]
    random_texts = [
        " ".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(400)
    ]
    for data_dir in (
        sample,
        write_documents(tmp_path, enumerate([None, *random_texts])),
    ):
        scan_results = sorted(licence_scan(spark, data_dir).collect())
        assert [row[1:6] for row in scan_results] == [
            compute_reference_metrics(doc["text"])
            for doc in read_stored_documents(data_dir)
        ]
        assert all(
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            for row in scan_results
        )
        assert all(
            0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
            for row in scan_results
        )


def test_each_notice_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(n, 30)}\n# {template.text.upper()}\n{generate_text(-n, 30)}"
        for n, template in enumerate(NOTICES)
    ]
    assert detect_licence_labels(spark, texts) == [
        {template.label} for template in NOTICES
    ]


def test_tolerates_small_edits_but_requires_key_phrases(spark):
    mit_notice = NOTICES[0].text
    texts = [
        mit_notice.replace("any person", "any natural person").replace(
            "obtaining", "getting"
        ),
        mit_notice.replace("without restriction", "without resale"),
        f"Permission is hereby granted {generate_text(0, 23)} without restriction",
        " ".join(sorted(mit_notice.split())),
    ]
    assert detect_licence_labels(spark, texts) == [{"mit"}, set(), set(), set()]


def test_indexes_words_that_are_rarest_in_corpus(spark):
    templates = [Template("own", "own", "alpha beta gamma")]
    for common_words, rare_word in (("alpha beta", "gamma"), ("gamma alpha", "beta")):
        assert LicenceIndex(
            documents(spark, [(1, common_words), (2, common_words)]), templates
        ).indexed_words() == {rare_word}


def test_rejects_key_phrase_missing_from_template(nothing):
    with pytest.raises(ValueError, match="own"):
        LicenceIndex(nothing, [Template("own", "own", "alpha beta", ["beta alpha"])])


def test_handles_edge_cases_and_empty_input(odd, nothing):
    expected = [
        (row[0], len(tokenize_licence_text(row[1])), []) for row in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, scan_licences(odd).collect()), key=str) == sorted(
        expected, key=str
    )
    assert scan_licences(nothing).count() == 0
