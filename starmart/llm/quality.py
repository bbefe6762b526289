"""Quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel with a dot product, so the model
is linear in a few hundred features. Each partition computes partial sums of the normal equations, Spark aggregates
them, and the resulting small system is solved exactly. All labelled rows are used, without sampling.

Isotonic regression then maps ridge scores to probabilities. It is fitted on leave-one-out scores, which have a
closed form for ridge regression, so a row's own label does not leak into its calibration score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_statistics import STATISTICS, text_statistics
from starmart.operators.rows import aggregate_by
from starmart.operators.skew import lookup_join
from starmart.sources.scratch import spool

# Ridge scores are fitted to 0/1 labels. For calibration they are clipped to this range and rounded to this step.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_STEP = 1 / 1024

# Floor the scale so that a feature with near-zero variance in the labelled rows doesn't dominate distances.
_MIN_FEATURE_SCALE = 0.05


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate ``1 + exp(-d**2 / 2)`` for a distance ``d`` in units of ``scale``."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, num_frequencies: int, seed: int
    ) -> FourierFeatures:
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), num_frequencies))
            / scale[:, None],
        )

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus a constant intercept column."""
        angles = (points - self.centre) @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([sinusoids, np.ones((len(points), 1))])


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending ``scores``. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools).T
    return score_sums / counts, positives / counts


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` over all examples by aggregating per-partition partial sums, keyed by matrix row."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((feature_map.width, feature_map.width + 1))
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch["statistics"]))
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        if sums.any():
            yield pa.record_batch(
                {"row": np.arange(feature_map.width), "sums": list(sums)}
            )

    def merge_sums(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "row": partials["row"][:1],
                "sums": [np.sum(partials["sums"].to_numpy(), axis=0)],
            }
        )

    schema = "row bigint, sums array<double>"
    augmented_matrix = np.zeros((feature_map.width, feature_map.width + 1))
    for row, sums in (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
        .collect()
    ):
        augmented_matrix[row] = sums
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic calibration knots on leave-one-out scores. Collects one row per score bin to the driver."""

    def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        features = feature_map(_to_feature_matrix(statistics))
        leverage = ((features @ gram_inverse) * features).sum(axis=1)
        scores = (features @ weights - leverage * label.to_numpy()) / (1 - leverage)
        return pa.array(
            (scores.clip(*_SCORE_RANGE) / _SCORE_STEP).round() * _SCORE_STEP
        )

    scored_df = examples.select(
        F.arrow_udf(score_leave_one_out, "double")("statistics", "label").alias(
            "score"
        ),
        "label",
    )
    score_bins = sorted(
        aggregate_by(
            scored_df, "score", positives="sum(label)", rows="count(1)"
        ).collect()
    )
    return (
        fit_isotonic(*np.array(score_bins).T)
        if score_bins
        else (np.zeros(1), np.full(1, 0.5))
    )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_frequencies: int = 128,
        bandwidth: float = 1.0,
        penalty: float = 0.1,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the model on ``statistics`` and a 0/1 ``label``. With no labelled rows, every score is 0.5.

        A ``bandwidth`` of 1 makes the kernel about as wide as the typical distance between two examples.
        """
        examples = spool(
            examples.selectExpr("statistics", "double(label) AS label").dropna(),
            "quality-examples",
        )
        values_df = examples.selectExpr("posexplode(statistics) AS (place, value)")
        mean = np.zeros(len(STATISTICS))
        stddev = np.zeros(len(STATISTICS))
        for row in aggregate_by(
            values_df, "place", mean="avg(value)", spread="stddev_pop(value)"
        ).collect():
            mean[row.place], stddev[row.place] = row.mean, row.spread
        scale = (
            np.maximum(stddev, _MIN_FEATURE_SCALE)
            * bandwidth
            * np.sqrt(len(STATISTICS))
        )
        feature_map = FourierFeatures.draw(mean, scale, num_frequencies, seed)

        gram, moments = _normal_equations(examples, feature_map)
        # Avoid np.linalg.inv: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        gram_inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
        weights = gram_inverse @ moments
        return cls(
            feature_map,
            weights,
            *_fit_calibration(examples, feature_map, weights, gram_inverse),
        )

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1, rounded to mask differences from floating-point summation order."""
        feature_map = self.features
        weights = self.weights
        calibration = (self.knots, self.probabilities)

        def predict_probability(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    feature_map(_to_feature_matrix(statistics)) @ weights, *calibration
                ).round(6)
            )

        return F.arrow_udf(predict_probability, "double")(statistics)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return ``doc_id`` and ``score`` for every row of ``docs``.

    Scores depend only on the text, which is read once, in full; null text is treated as empty. Null labels and labels
    with unknown or null ids are ignored. Multiple labels for one id are averaged. Duplicate rows are each scored,
    and other columns are ignored.
    """
    stats_df = spool(
        docs.select("doc_id", text_statistics("text").alias("statistics")),
        "text-statistics",
    )
    model = QualityModel.fit(
        lookup_join(
            stats_df,
            aggregate_by(labels, "doc_id", label="avg(quality)"),
            "doc_id",
            "inner",
        )
    )
    return stats_df.select("doc_id", model.score("statistics").alias("score"))
