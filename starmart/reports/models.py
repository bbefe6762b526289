"""Models trained on order history: behavioural segmentation, revenue forecasting and churn prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import total
from starmart.functions.sql import array, case_when, literal, struct
from starmart.operators.clustering import refine_clusters
from starmart.operators.numbering import ntile
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import window_totals
from starmart.plans.schedule import CALENDAR_START, REPORT_DATE
from starmart.reports.segments import IS_COMPLETED, compute_rfm_metrics
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import checkpoint

MIN_HISTORY_DAYS = 28

CHURN_SCORING_DATE = date(2026, 4, 1)
CHURN_DAYS = 90


def member_clusters(
    spark: SparkSession,
    source_dir: str,
    num_segments: int = 4,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Cluster members with k-means on recency, frequency and spend. Segment 1 has the highest average spend.

    Features are log-transformed because a few members have very large values. K-means is initialised from
    equal-sized spend quantiles, so the within-cluster variance is no higher than that of the quantiles.
    """
    rfm_metrics = compute_rfm_metrics(Extracts(spark, source_dir), report_date)
    features = [
        f"log1p(greatest({metric}, 0))"
        for metric in ("recency_days", "frequency", "monetary")
    ]
    initial_clusters = ntile(
        rfm_metrics, ["monetary", "member_id"], num_segments, "segment"
    )
    clustered_members = refine_clusters(
        initial_clusters, features, "segment", num_segments
    )
    segment_spend = aggregate_by(
        clustered_members, "segment", spend="avg(monetary)"
    ).collect()
    ranked_segments = sorted(segment_spend, key=lambda row: (-row.spend, row.segment))
    rank_cases = (
        (f"segment = {row.segment}", str(rank))
        for rank, row in enumerate(ranked_segments, 1)
    )
    return with_columns(clustered_members, segment=f"int({case_when(rank_cases)})")


def daily_revenue_forecast(
    spark: SparkSession, source_dir: str, start_date: date = REPORT_DATE
) -> DataFrame:
    """Forecast each restaurant's daily revenue for the week beginning on ``start_date``.

    The model has one intercept per weekday and a shared linear trend. Its least-squares fit has a closed form
    that needs two sums per weekday: revenue, and revenue weighted by age in weeks. Days without orders
    contribute to neither, so they count as zeros without gap filling, and the fit costs the same for every
    restaurant regardless of order volume.
    """
    age_expr = f"datediff({literal(start_date)}, date(order_datetime)) - 1"
    orders = Extracts(spark, source_dir).latest("customer_order").filter(IS_COMPLETED)
    orders = with_columns(orders, age=age_expr).filter(
        f"age BETWEEN 0 AND {(start_date - CALENDAR_START).days - 1}"
    )

    # Slot 0 is the weekday of the last day of history, slot 1 is the weekday before it, and so on.
    def weekday_sums_expr(slot: int) -> str:
        amount_expr = f"if(age % 7 = {slot}, total_amount, NULL)"
        return struct(
            slot=slot,
            revenue=total(amount_expr),
            moment=f"coalesce(sum({amount_expr} * int(age div 7)), 0)",
        )

    restaurant_stats = aggregate_by(
        orders,
        "restaurant_id",
        history_days="max(age) + 1",
        slots=array(map(weekday_sums_expr, range(7))),
    )
    weekday_stats = with_columns(
        restaurant_stats.filter(f"history_days >= {MIN_HISTORY_DAYS}")
        .selectExpr("*", "inline(slots)")
        .drop("slots"),
        weeks="int((history_days - 1 - slot) div 7) + 1",
    )
    regression_stats = window_totals(
        weekday_stats,
        "restaurant_id",
        rise="sum((weeks - 1) * revenue - 2 * moment)",
        spread="sum(power(weeks, 3) - weeks)",
    )
    return regression_stats.selectExpr(
        "restaurant_id",
        f"date_add({literal(start_date)}, 6 - slot) AS forecast_date",
        "history_days",
        "double(revenue) / weeks + 3 * (weeks + 1) * double(rise) / spread AS forecast",
    )


_CHURN_FEATURES = (
    "recency_days",
    "tenure_days",
    "orders",
    "orders_in_year",
    "orders_in_quarter",
)


def _churn_features_expr(cutoff_date: date) -> str:
    """Build a struct aggregate of a member's features before ``cutoff_date`` and their churn label from that date."""
    age_expr = f"datediff({literal(cutoff_date)}, date(order_datetime))"
    return struct(
        recency_days=f"min({age_expr}) FILTER (WHERE {age_expr} > 0)",
        tenure_days=f"max({age_expr})",
        orders=f"count_if({age_expr} > 0)",
        orders_in_year=f"count_if({age_expr} BETWEEN 1 AND 365)",
        orders_in_quarter=f"count_if({age_expr} BETWEEN 1 AND {CHURN_DAYS})",
        churned=f"count_if({age_expr} BETWEEN {1 - CHURN_DAYS} AND 0) = 0",
    )


def _fit_churn_model(training_df: DataFrame) -> str:
    """Fit a logistic regression and return a SQL expression for the predicted churn probability.

    Coefficients are rounded because their last digits depend on task completion order.
    """
    row_count, churned_count = training_df.selectExpr(
        "count(1)", "count_if(churned)"
    ).first()
    if churned_count in (0, row_count):
        return literal((churned_count + 1) / (row_count + 2))
    log_features_df = training_df.selectExpr(
        "double(churned) AS label",
        *(f"log1p({name}) AS {name}" for name in _CHURN_FEATURES),
    )
    assembled_df = VectorAssembler(
        inputCols=list(_CHURN_FEATURES), outputCol="features"
    ).transform(log_features_df)
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        assembled_df
    )
    terms = [
        f"{literal(round(float(weight), 5))} * log1p({name})"
        for weight, name in zip(model.coefficients, _CHURN_FEATURES)
    ]
    return (
        f"1 / (1 + exp(-({' + '.join([literal(round(model.intercept, 5)), *terms])})))"
    )


def member_churn_scores(
    spark: SparkSession, source_dir: str, scoring_date: date = CHURN_SCORING_DATE
) -> DataFrame:
    """Return each member's churn probability and actual outcome. Churn is no order in the 90 days from ``scoring_date``.

    The model is trained on a cutoff 90 days earlier, whose labels were all known by the scoring date. Later
    orders only populate ``churned``, so that column serves as a held-out test label.
    """
    orders = Extracts(spark, source_dir).latest("customer_order")
    training_date = scoring_date - timedelta(days=CHURN_DAYS)
    member_features = checkpoint(
        aggregate_by(
            orders,
            "member_id",
            earlier=_churn_features_expr(training_date),
            now=_churn_features_expr(scoring_date),
        )
    )
    probability_expr = _fit_churn_model(
        member_features.selectExpr("earlier.*").filter("orders > 0")
    )
    scoring_df = member_features.selectExpr("member_id", "now.*").filter("orders > 0")
    return scoring_df.selectExpr(
        "member_id",
        "recency_days",
        "churned",
        f"{probability_expr} AS churn_probability",
    )
