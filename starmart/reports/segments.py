"""Member segmentation reports: spend quartiles, RFM scores, monthly cohorts and group-order networks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, calendar_months_between, format_period
from starmart.functions.money import total
from starmart.functions.sql import literal
from starmart.operators.components import connected_components
from starmart.operators.numbering import ntile, ntiles
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import join_totals, lookup_join, window_totals
from starmart.plans.order_rules import IS_JOINED
from starmart.plans.schedule import REPORT_DATE
from starmart.reports.revenue import get_order_revenue
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import checkpoint

IS_COMPLETED = "order_status = 'COMPLETED'"


def compute_member_spend(extracts: Extracts) -> DataFrame:
    """Return ``total_spend`` for each member ID with at least one order line."""
    return aggregate_by(
        get_order_revenue(extracts), "member_id", total_spend=total("revenue")
    )


def compute_rfm_metrics(extracts: Extracts, report_day: date) -> DataFrame:
    """Compute each member's recency, frequency and monetary value from completed orders before ``report_day``."""
    report_day_sql = literal(report_day)
    return aggregate_by(
        extracts.latest("customer_order").filter(
            f"{IS_COMPLETED} AND date(order_datetime) < {report_day_sql}"
        ),
        "member_id",
        recency_days=f"datediff({report_day_sql}, date(max(order_datetime)))",
        frequency="count(1)",
        monetary=total("total_amount"),
    )


def _assign_spend_quartiles(extracts: Extracts, *columns: str) -> DataFrame:
    members = extracts.latest("member_account").selectExpr("member_id", *columns)
    member_spend = members.join(compute_member_spend(extracts), "member_id")
    return ntile(
        member_spend, [F.desc("total_spend"), "member_id"], 4, "spend_quartile"
    )


def spend_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each member with sales to an exact spend quartile, where quartile 1 has the highest spend."""
    return _assign_spend_quartiles(Extracts(spark, source_dir), "full_name")


def quartile_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return member count and average spend per spend quartile and home state, with the quartile-wide average."""
    extracts = Extracts(spark, source_dir)
    default_addresses = extracts.latest("member_address").filter("is_default = 'Y'")
    home_states = aggregate_by(
        default_addresses, "member_id", state="min_by(state, address_id)"
    )
    members = _assign_spend_quartiles(extracts).join(home_states, "member_id", "left")
    state_totals = aggregate_by(
        members,
        ["spend_quartile", "state"],
        member_count="count(1)",
        spend="sum(total_spend)",
    )
    return join_totals(
        state_totals,
        "spend_quartile",
        all_members="sum(member_count)",
        all_spend="sum(spend)",
    ).selectExpr(
        "spend_quartile",
        "state",
        "member_count",
        "double(spend) / member_count AS average_spend",
        "double(all_spend) / all_members AS quartile_average_spend",
    )


def rfm_segments(
    spark: SparkSession, source_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Assign recency, frequency and monetary quartiles to each purchasing member. Segment 111 is the best."""
    sort_exprs = {
        "r_quartile": "recency_days",
        "f_quartile": "-frequency",
        "m_quartile": "-monetary",
    }
    scored = ntiles(
        compute_rfm_metrics(Extracts(spark, source_dir), report_day),
        "member_id",
        sort_exprs,
        4,
    )
    return with_columns(
        scored, segment="string(100 * r_quartile + 10 * f_quartile + m_quartile)"
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly active members, retention and revenue for each first-purchase-month cohort.

    Orders are first aggregated per member and month, so the partitions of both windows hold at most one row
    per calendar month.
    """
    orders = Extracts(spark, source_dir).latest("customer_order").filter(IS_COMPLETED)
    monthly_spend = aggregate_by(
        orders,
        ["member_id", f"{month_start('order_datetime')} AS month"],
        spend="sum(total_amount)",
    )
    cohorts = aggregate_by(
        window_totals(monthly_spend, "member_id", cohort="min(month)"),
        ["cohort", f"{calendar_months_between('month', 'cohort')} AS months_since"],
        active_members="count(1)",
        revenue=total("spend"),
    )
    return window_totals(
        cohorts, "cohort", cohort_size="min_by(active_members, months_since)"
    ).selectExpr(
        f"{format_period('cohort')} AS cohort_month",
        "months_since",
        "active_members",
        "cohort_size",
        "active_members / cohort_size AS retention",
        "revenue",
    )


def group_order_circles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components ("circles") of members linked by group orders, identified by their lowest member ID.

    Linking each participant to the leader requires one edge per participant rather than one per pair.
    """
    extracts = Extracts(spark, source_dir)
    groups = extracts.latest("group_order").selectExpr(
        "group_order_id", "leader_member_id"
    )
    participants = lookup_join(
        extracts.latest("group_order_participant").filter(IS_JOINED),
        groups,
        "group_order_id",
        "inner",
    )
    roles = groups.selectExpr(
        "leader_member_id AS member_id", "1 AS leads"
    ).unionByName(participants.selectExpr("member_id", "0 AS leads"))
    members = aggregate_by(roles, "member_id", groups_led="sum(leads)")
    members = checkpoint(
        connected_components(
            members,
            "member_id",
            participants.selectExpr("leader_member_id", "member_id"),
        )
    )
    circles = join_totals(
        members,
        "component",
        circle_id="min(member_id)",
        circle_size="count(1)",
        circle_groups="sum(groups_led)",
    )
    return circles.drop("groups_led", "component")
