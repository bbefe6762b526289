"""K-means that refines an existing cluster assignment, with one aggregation per iteration.

Initialising from an existing assignment guarantees that within-cluster variance does not increase, unlike
MLlib's random initialisation. Coordinates are summed as fixed-point integers (scaled by 1e6), so the result
does not depend on row order or partitioning. Only per-cluster sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from starmart.functions.sql import array, comma_separated, literal, value_at
from starmart.operators.rows import with_columns, aggregate_by
from starmart.sources.scratch import checkpoint

Centres = dict[int, np.ndarray]


class _Points:
    """Rows with their feature coordinates. Distances are Euclidean over standardised features."""

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        self.axes = [f"_axis_{n}" for n in range(len(features))]
        scaled_features = {
            axis: f"bigint(1e6 * {feature})"
            for axis, feature in zip(self.axes, features)
        }
        self.rows = checkpoint(with_columns(rows, **scaled_features))
        moments = (
            f"array(sum({axis}), sum(CAST({axis} * {axis} AS decimal(20,0))))"
            for axis in self.axes
        )
        self.size, *sums = self.rows.selectExpr("count(1)", *moments).first()
        scaled_variances = (
            self.size * int(sum_squares or 0) - int(total or 0) ** 2
            for total, sum_squares in sums
        )
        self.weights = np.array(
            [
                self.size**2 / variance if variance else 0.0
                for variance in scaled_variances
            ]
        )

    def measure(self, assignment: str, previous_assignment: str) -> tuple[Centres, int]:
        """Return the centroids for ``assignment`` and the number of rows reassigned since ``previous_assignment``."""
        stats = aggregate_by(
            with_columns(self.rows, _cluster=assignment, _before=previous_assignment),
            "_cluster",
            size="count(1)",
            moved="count_if(_cluster <> _before)",
            sums=array(f"sum({axis})" for axis in self.axes),
        ).collect()
        return {
            row._cluster: np.array(row.sums) / row.size for row in sorted(stats)
        }, sum(row.moved for row in stats)

    def _scores(self, centroids: Centres) -> list[str]:
        """Return SQL for the squared distance to each centroid, minus the row's squared norm (common to all)."""

        def score_expr(centroid: np.ndarray) -> str:
            terms = (
                f"{literal(float(coef))} * {axis}"
                for coef, axis in zip(-2 * self.weights * centroid, self.axes)
            )
            return " + ".join([literal(float(self.weights @ centroid**2)), *terms])

        return [score_expr(centroid) for centroid in centroids.values()]

    def nearest(self, centroids: Centres) -> str:
        """Return a SQL expression for the cluster whose centroid is nearest to a row."""
        scores = array(self._scores(centroids))
        return value_at(
            f"int(array_position({scores}, array_min({scores}))) - 1", centroids
        )

    def farthest(self, centroids: Centres) -> np.ndarray | None:
        """Return the point farthest from its nearest centroid, or None if every point coincides with a centroid."""
        norm_terms = (
            f"{literal(float(weight))} * {axis} * {axis}"
            for weight, axis in zip(self.weights, self.axes)
        )
        distance = " + ".join(
            [f"array_min({array(self._scores(centroids))})", *norm_terms]
        )
        point = np.array(
            self.rows.selectExpr(
                f"max(struct({distance}, {comma_separated(self.axes)}))"
            ).first()[0][1:],
            float,
        )
        return (
            None
            if any(np.array_equal(point, centroid) for centroid in centroids.values())
            else point
        )


def refine_clusters(
    rows: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    num_clusters: int,
    tolerance: float = 0.015,
) -> DataFrame:
    """Reassign rows among the clusters numbered 1 to ``num_clusters`` in ``cluster_col`` until convergence.

    Convergence means that at most a ``tolerance`` fraction of rows is nearer to another cluster's centroid than
    to its own. ``features`` are SQL expressions with absolute values below 1,000, such as logarithms.
    An empty cluster is reseeded with the point farthest from its nearest centroid.
    """
    points = _Points(rows, features)
    assignment = cluster_col
    centroids, _ = points.measure(assignment, assignment)
    while centroids:
        non_empty_count = len(centroids)
        for empty_cluster in sorted(set(range(1, num_clusters + 1)) - set(centroids)):
            if (point := points.farthest(centroids)) is not None:
                centroids[empty_cluster] = point
        reseeded = len(centroids) > non_empty_count
        next_assignment = points.nearest(centroids)
        centroids, reassigned_count = points.measure(next_assignment, assignment)
        if reassigned_count <= (0 if reseeded else tolerance * points.size):
            break
        assignment = next_assignment
    return with_columns(points.rows, **{cluster_col: assignment}).drop(*points.axes)
