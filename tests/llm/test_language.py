from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.blocks import TextBatch
from starmart.llm.language import LanguageModel, drop_unidentified, identify_languages
from starmart.llm.queries import document_languages
from starmart.llm.subword_model import (
    BUCKETS,
    SubwordBags,
    tokenize_words,
    sum_subwords_by_text,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_stored_documents,
    write_documents,
)

TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for n in range(60) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_ROWS))


def predict_languages(spark, model, texts):
    return sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def test_training_and_prediction_extract_same_subwords():
    texts = TextBatch.of(pa.array(["A bc, a 12 déjà", "", "bc a A DéJà"]))
    bags = SubwordBags.of(texts)
    weights = np.random.default_rng(0).random((BUCKETS, 2))
    # Padded with a space on each side, an n-byte word has n + 1, n and n - 1 subwords of 2, 3 and 4 bytes.
    assert np.diff(bags.bounds).tolist() == [30, 0, 30]
    bag_sums = [
        weights[buckets].sum(axis=0)
        for buckets in np.split(bags.buckets, bags.bounds[1:-1])
    ]
    assert np.allclose(
        sum_subwords_by_text(weights, tokenize_words(texts)), bag_sums
    ) and np.allclose(bag_sums[0], bag_sums[2])


def test_identifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs = read_stored_documents(sample)
    predictions = sorted(document_languages(spark, sample).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for doc, row in zip(docs, predictions)
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01

    relabelled_rows = [
        (doc["doc_id"], doc["text"], "xx" if row.held_out else doc["lang"])
        for doc, row in zip(docs, predictions)
    ]
    assert (
        sorted(
            document_languages(
                spark, write_documents(tmp_path, relabelled_rows)
            ).collect()
        )
        == predictions
    )


def test_single_word_scores_are_calibrated(spark, sample):
    docs = read_stored_documents(sample)
    model = LanguageModel.fit(
        documents(
            spark, [(doc["doc_id"], doc["text"], doc["lang"]) for doc in docs[:700]]
        )
    )
    labelled_words = []
    for lang in model.languages:
        labelled_words += [
            (word, lang)
            for doc in docs[700:]
            if doc["lang"] == lang
            for word in doc["text"].split()[:40]
        ][:800]
    predictions = predict_languages(spark, model, [word for word, _ in labelled_words])
    is_correct, scores, is_rejected = np.array(
        [
            (row.lang_pred == lang, row.score, row.rejected)
            for row, (_, lang) in zip(predictions, labelled_words)
        ]
    ).T
    assert abs(is_correct.mean() - scores.mean()) < 0.05
    assert (
        is_correct[is_rejected == 1].mean()
        < 0.6
        < 0.9
        < is_correct[is_rejected == 0].mean()
    )


def test_prediction_uses_full_text_and_rejects_unknown_scripts(spark, model):
    mostly_german = f"{generate_text(1, 2000)} {generate_text(1, 6000, 'de')}"
    german, russian, chinese = predict_languages(
        spark,
        model,
        [mostly_german, "Это совсем другой язык " * 9, "这是另一种语言" * 9],
    )
    assert (german.lang_pred, german.rejected, russian.rejected, chinese.rejected) == (
        "de",
        False,
        True,
        True,
    )


def test_accepts_multilingual_text_and_rejects_gibberish(spark, model):
    multilingual_texts = [
        " ".join(
            generate_text("mix", word_count, lang)
            for word_count, lang in zip(lengths, SYLLABLES)
        )
        for lengths in product([60], range(30, 100, 2), range(30, 100, 2))
    ]
    rng = random.Random(0)
    syllables = sum(SYLLABLES.values(), [])
    gibberish_texts = [
        " ".join("".join(rng.choices(syllables, k=4)) for _ in range(100))
        for _ in range(300)
    ]
    for texts, expect_rejected in (
        (multilingual_texts, False),
        (gibberish_texts, True),
    ):
        predictions = identify_languages(
            documents(spark, enumerate(texts)), model, min_score=0.7
        ).collect()
        assert {row.rejected for row in predictions if row.score < 0.7} == {
            expect_rejected
        }


def test_rejects_batch_without_words(spark, model):
    assert [
        row[1:] for row in predict_languages(spark, model, [None, "", "12 34"])
    ] == [("und", 0, True)] * 3


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    baseline_model, repartitioned_model = (
        LanguageModel.fit(
            documents(spark, TRAINING_ROWS, num_partitions), max_documents=30
        )
        for num_partitions in (1, 7)
    )
    assert baseline_model.languages == ["de", "en", "es"] and np.array_equal(
        baseline_model.table, repartitioned_model.table
    )


def test_handles_edge_cases_and_empty_input(model, odd, nothing):
    predictions = identify_languages(odd, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        assert (
            row[1:] == ("und", 0, True)
            if row.doc_id in (1, 2, 3, 4)
            else row.lang_pred in SYLLABLES
        )
    identified_df = drop_unidentified(odd, LanguageModel.fit(odd))
    assert identified_df.columns == odd.columns and {5, 7, 8, None} <= {
        row.doc_id for row in identified_df.collect()
    }

    untrained_model = LanguageModel.fit(nothing)
    assert drop_unidentified(odd, untrained_model).count() == len(EDGE_CASE_ROWS) - 4
    assert identify_languages(nothing, model).count() == 0
