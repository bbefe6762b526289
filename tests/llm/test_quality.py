from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm.blocks import TextBatch
from starmart.llm.quality import (
    FourierFeatures,
    QualityModel,
    fit_isotonic,
    score_quality,
)
from starmart.llm.queries import quality_scores
from starmart.llm.text_statistics import STATISTICS, measure
from tests.llm.corpora import EDGE_CASE_ROWS


def test_text_statistics_match_hand_computed_values():
    stats = measure(TextBatch.of(pa.array([None, "Go go go ## 42.\nend\nend", " \n"])))
    assert all(values[0] == 0 for values in stats.values())
    assert {name: values[1] for name, values in stats.items()} == pytest.approx(
        {
            "log_words": np.log(8),
            "log_word_length": np.log1p(17 / 7),
            "log_words_per_line": np.log1p(7 / 3),
            "upper_case_bytes": 1 / 23,
            "digit_bytes": 2 / 23,
            "punctuation_bytes": 1 / 23,
            "symbol_bytes": 2 / 23,
            "words_with_symbols": 1 / 7,
            "words_without_letters": 2 / 7,
            "short_words": 1,
            "repeated_words": 2 / 7,
            "doubled_words": 2 / 7,
            "repeated_lines": 1 / 3,
            "closed_lines": 1 / 3,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    scale = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(np.zeros(3), scale, 4000, seed=1)(points)
    squared_distances = (((points[:, None] - points) / scale) ** 2).sum(axis=2)
    assert (
        np.abs(features @ features.T - 1 - np.exp(-squared_distances / 2)).max() < 0.05
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, positive_rates = fit_isotonic(
        np.array([0.0, 1, 2, 3]),
        positives=np.array([0, 2, 0, 4]),
        counts=np.array([2, 3, 1, 4]),
    )
    assert knots.tolist() == [0, 1.25, 3] and positive_rates.tolist() == [0, 0.5, 1]


def test_distributed_fit_gives_ridge_solution_and_calibrated_scores(spark):
    rng = np.random.default_rng(0)
    points = np.zeros((8000, len(STATISTICS)))
    points[:, :2] = rng.normal(size=(8000, 2))
    # The classes are not linearly separable: P(label = 1) decreases with distance from the origin.
    probabilities = 1 / (1 + np.exp(2 * ((points**2).sum(axis=1) - 1.4)))
    labels = (rng.random(8000) < probabilities).astype(float)
    table = pa.table(
        {"n": np.arange(8000), "statistics": list(points), "label": labels}
    )
    examples_df = spark.createDataFrame(table).repartition(5)

    model = QualityModel.fit(examples_df.filter("n < 6000"), bandwidth=0.5, penalty=0.1)
    features = model.features(points[:6000])
    assert np.allclose(
        features.T @ (features @ model.weights - labels[:6000]) + 0.1 * model.weights,
        0,
        atol=1e-6,
    )
    scores = np.array(
        sorted(
            examples_df.filter("n >= 6000")
            .select("n", model.score("statistics"))
            .collect()
        )
    )[:, 1]
    assert np.abs(scores - probabilities[6000:]).mean() < 0.03


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    predictions = {row.doc_id: row for row in quality_scores(spark, sample).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions.values()
    )
    held_out_labels = [
        label for label in labels if predictions[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[label["doc_id"]].predicted == quality
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.9

    for label in held_out_labels:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    relabelled_scores = dict(
        quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert relabelled_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in predictions.items()}, abs=2e-6
    )


def test_handles_edge_cases_and_empty_input(spark, odd, nothing):
    rows = [
        (1, 0),
        (2, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (7, 1),
        (8, 1),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, quality int")
    scored_rows = score_quality(odd, labels_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[1] == scores[2] < scores[7]
    assert {row.score for row in score_quality(odd, labels_df.limit(0)).collect()} == {
        0.5
    }
    assert score_quality(nothing, labels_df).count() == 0
