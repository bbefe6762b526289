"""Registry of the reports that run on the source extracts, keyed by name."""

from __future__ import annotations

from starmart.reports import (
    estimates,
    history,
    models,
    profiling,
    quality,
    reconciliation,
    revenue,
    segments,
    trade,
)

REPORTS = {
    report.__name__: report
    for report in (
        profiling.source_row_counts,
        profiling.date_coverage,
        profiling.orders_by_year,
        profiling.source_value_counts,
        profiling.voucher_usage,
        profiling.delivery_workload,
        profiling.top_members,
        profiling.top_restaurants,
        quality.source_integrity,
        quality.column_violations,
        quality.unique_key_violations,
        quality.foreign_key_violations,
        quality.order_rule_violations,
        quality.check_rule_scorecard,
        quality.source_constraint_audit,
        reconciliation.staging_yield,
        reconciliation.reconcile_line_counts,
        reconciliation.reconcile_payments,
        reconciliation.order_changes,
        revenue.line_size_buckets,
        revenue.quarter_pivot,
        revenue.quarter_unpivot,
        revenue.category_pivot_round_trip,
        revenue.revenue_rollup,
        revenue.revenue_grouping_sets,
        revenue.monthly_revenue,
        revenue.above_average_months,
        revenue.net_revenue_running_total,
        revenue.monthly_revenue_change,
        revenue.restaurant_moving_average,
        revenue.top_item_per_category,
        trade.revenue_cube,
        trade.above_average_customer_value,
        trade.country_quarter_pivot,
        trade.monthly_sales_trend,
        trade.customer_spend_quartiles,
        trade.top_product_per_category,
        trade.seller_rank_by_country,
        trade.top_seller_per_country,
        segments.spend_quartiles,
        segments.quartile_profile,
        segments.rfm_segments,
        segments.cohort_retention,
        segments.group_order_circles,
        history.menu_price_history,
        history.line_price_audit,
        history.orders_as_of_member_version,
        history.vip_upgrade_effect,
        estimates.approx_active_members,
        estimates.approx_spend_cutoffs,
        estimates.approx_delivery_times,
        models.member_clusters,
        models.daily_revenue_forecast,
        models.member_churn_scores,
    )
}
