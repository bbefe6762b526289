"""Business rules for pricing an order and deriving its delivery, payment and voucher redemption.

Each rule takes the latest rows, one per id, and preserves all input rows. When a lookup has no match, the
row keeps its amounts and ``error`` records the reason, so missing data never silently becomes zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame

from starmart.functions.money import percent_of, total, to_wide_money
from starmart.functions.sql import (
    all_of,
    case_when_label,
    case_when,
    literal,
    is_in,
    recode,
)
from starmart.functions.text import code, pad_integer
from starmart.operators.merge import update_where
from starmart.operators.numbering import add_row_numbers
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import HotKeys, lookup_join, skew_lookup_join
from starmart.sources.operational import ORDER_AMOUNTS, ORDER_TOTAL

IS_DELIVERY = "order_type = 'DELIVERY'"
IS_JOINED = "participant_status = 'JOINED'"
IS_REDEMPTION = (
    "voucher_id IS NOT NULL AND discount_amount > 0 AND payment_status = 'PAID'"
)

PAYMENT_METHOD_EXPR = "if(order_type = 'PICKUP', 'CASH', 'FPX')"

# Map group status to order status (a SQL expression) and to payment status.
GROUP_ORDER_STATUS = {
    "CHECKED_OUT": "'COMPLETED'",
    "CLOSED": f"if({IS_DELIVERY}, 'PREPARING', 'CONFIRMED')",
    "OPEN": "if(order_id % 2 = 0, 'CONFIRMED', 'PENDING')",
}
GROUP_PAYMENT_STATUS = {"CHECKED_OUT": "PAID", "CLOSED": "PAID", "OPEN": "UNPAID"}

# Map an order's statuses to the statuses of its delivery and payment records.
DELIVERY_STATUS = {
    "COMPLETED": "DELIVERED",
    "OUT_FOR_DELIVERY": "PICKED_UP",
    "PREPARING": "ASSIGNED",
    "CONFIRMED": "PENDING",
    "REFUNDED": "FAILED",
}
PAYMENT_STATUS = {"PAID": "SUCCESS", "FAILED": "FAILED", "REFUNDED": "REFUNDED"}

# Customer-facing tracking message for each delivery status.
TRACKING_NOTES = {
    "PENDING": "Waiting for rider assignment",
    "ASSIGNED": "Rider assigned and heading to restaurant",
    "PICKED_UP": "Rider picked up the order from restaurant",
    "DELIVERED": "Delivered to customer successfully",
    "FAILED": "Delivery failed and customer support notified",
    "CANCELLED": "Delivery cancelled before completion",
}

# Offsets in minutes from group creation to its orders, and from an order to its downstream events.
LEADER_MINUTES, PARTICIPANT_MINUTES = 18, 22
PAYMENT_MINUTES = 4
REDEMPTION_MINUTES = 5
DELIVERY_MINUTES = 35


@dataclass(frozen=True)
class DeliveryTariff:
    """Charges added to the delivery company's base fee. ``basket_fees`` is keyed by minimum subtotal."""

    basket_fees: Mapping[int, Decimal] = field(
        default_factory=lambda: {55: Decimal("1.50"), 90: Decimal("2.50")}
    )
    small_basket_fee: Decimal = Decimal("0.50")
    far_states: Sequence[str] = (
        "Gorsemere",
        "Halvenna",
        "Ithermark",
        "Jorrowdale",
        "Kestrane",
        "Lumbrevia",
    )
    far_fee: Decimal = Decimal("0.80")
    near_fee: Decimal = Decimal("0.20")
    surcharge: Decimal = Decimal("1.20")

    @property
    def fee(self) -> str:
        """SQL expression for the delivery fee of an order joined to its address, delivery and company."""
        tiers_desc = sorted(self.basket_fees.items(), reverse=True)
        tier_cases = [
            (f"subtotal >= {min_subtotal}", literal(fee))
            for min_subtotal, fee in tiers_desc
        ]
        fee_components = (
            "coalesce(base_fee, 0)",
            case_when(tier_cases, literal(self.small_basket_fee)),
            f"if({is_in('state', self.far_states)}, {literal(self.far_fee)}, {literal(self.near_fee)})",
            f"if(surcharge_flag = 'Y', {literal(self.surcharge)}, 0)",
        )
        return to_wide_money(f"if(waiver_flag = 'Y', 0, {' + '.join(fee_components)})")


STANDARD_TARIFF = DeliveryTariff()


def _add_minutes(timestamp_expr: str, minutes: int | str) -> str:
    return f"{timestamp_expr} + {minutes} * INTERVAL 1 MINUTE"


def _update_order_amount(
    orders: DataFrame, condition: str, column: str, amount_expr: str
) -> DataFrame:
    """Update one amount column and recompute the total for orders matching ``condition``."""
    return update_where(
        update_where(orders, condition, **{column: amount_expr}),
        condition,
        total_amount=to_wide_money(ORDER_TOTAL),
    )


def build_individual_orders(
    groups: DataFrame, participants: DataFrame, first_order_id: int
) -> DataFrame:
    """Build one order, without amounts, for each group leader and each joined participant.

    Ids start at ``first_order_id``, leaders first. Order and payment statuses derive from the group status.
    """
    joined_participants = participants.filter(IS_JOINED).selectExpr(
        "group_order_id", "participant_id", "member_id"
    )
    leaders = with_columns(
        groups, participant_id="bigint(NULL)", member_id="leader_member_id"
    )
    group_members = leaders.unionByName(
        lookup_join(joined_participants, groups, "group_order_id", "inner")
    ).selectExpr(
        "participant_id IS NOT NULL AS follows",
        "group_order_id",
        "participant_id",
        "member_id",
        "restaurant_id",
        f"if({IS_DELIVERY}, address_id, NULL) AS address_id",
        "order_type",
        "group_status",
        "created_datetime",
    )
    sort_columns = ["follows", "group_order_id", "member_id", "participant_id"]
    offset_minutes = f"if(follows, {PARTICIPANT_MINUTES}, {LEADER_MINUTES})"
    status_cases = [
        (f"group_status = '{group_status}'", expr)
        for group_status, expr in GROUP_ORDER_STATUS.items()
    ]
    return with_columns(
        add_row_numbers(group_members, sort_columns, "order_id", first_order_id),
        order_status=case_when(status_cases, "'CANCELLED'"),
        payment_status=recode("group_status", GROUP_PAYMENT_STATUS, "FAILED"),
        order_datetime=_add_minutes("created_datetime", offset_minutes),
    ).drop("follows", "group_status", "created_datetime")


def price_order_lines(
    lines: DataFrame, menu: DataFrame, hot_items: HotKeys | None = None
) -> DataFrame:
    """Price order lines from the menu. Lines with an unknown item get a null price and an ``error``.

    Lines for ``hot_items`` are priced in their existing partitions to avoid shuffling each item to a single task.
    """
    prices = menu.selectExpr("item_id", "price")
    if hot_items:
        joined = skew_lookup_join(lines, prices, "item_id", hot_items)
    else:
        joined = lookup_join(lines, prices, "item_id")
    error_expr = case_when_label({"UNKNOWN_ITEM": "price IS NULL"})
    return with_columns(
        joined,
        unit_price="price",
        subtotal=to_wide_money("quantity * price"),
        error=error_expr,
    ).drop("price")


def reset_order_amounts(orders: DataFrame) -> DataFrame:
    """Reset all order amounts to zero, their value before any rule is applied."""
    return with_columns(orders, **dict.fromkeys(ORDER_AMOUNTS, to_wide_money("0")))


def with_line_subtotals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each order's subtotal and total to the sum of its lines, and add ``line_count`` and ``old_subtotal``."""
    line_totals = aggregate_by(
        lines, "order_id", line_count="count(1)", line_sum=total("subtotal")
    )
    joined = with_columns(
        orders.join(line_totals, "order_id", "left"), old_subtotal="subtotal"
    )
    return update_where(
        joined, "line_count > 0", subtotal="line_sum", total_amount="line_sum"
    ).drop("line_sum")


def with_delivery_fees(
    orders: DataFrame,
    addresses: DataFrame,
    deliveries: DataFrame,
    companies: DataFrame,
    tariff: DeliveryTariff = STANDARD_TARIFF,
) -> DataFrame:
    """Add ``delivery_company_id`` to orders, and recompute the fee and total where ``fee_applies`` is true.

    If an order has several deliveries, the one with the highest id determines the company, waiver and surcharge.
    """
    latest_delivery_expr = (
        "max_by(struct(delivery_company_id, waiver_flag, surcharge_flag), delivery_id)"
    )
    latest_deliveries = aggregate_by(
        deliveries, "order_id", last=latest_delivery_expr
    ).selectExpr("order_id", "last.*")
    base_fees = companies.selectExpr(
        "delivery_company_id", "base_fee", "true AS has_company"
    )
    address_states = addresses.selectExpr("address_id", "state", "true AS has_address")
    joined = lookup_join(
        orders.join(latest_deliveries, "order_id", "left"),
        base_fees,
        "delivery_company_id",
        spread_nulls_by="order_id",
    )
    joined = lookup_join(
        joined, address_states, "address_id", spread_nulls_by="order_id"
    )
    error_conditions = {
        "UNKNOWN_ADDRESS": "has_address IS NULL",
        "NO_DELIVERY": "delivery_company_id IS NULL",
        "UNKNOWN_DELIVERY_COMPANY": "has_company IS NULL",
    }
    flagged = with_columns(
        joined,
        fee_applies=f"({IS_DELIVERY} AND has_address AND has_company) IS TRUE",
        error=f"if({IS_DELIVERY}, {case_when_label(error_conditions)}, NULL)",
    )
    charged = _update_order_amount(flagged, "fee_applies", "delivery_fee", tariff.fee)
    return charged.drop(
        "waiver_flag",
        "surcharge_flag",
        "base_fee",
        "has_company",
        "state",
        "has_address",
    )


def with_voucher_discounts(orders: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Recompute each order's discount and total from its voucher's current terms, ignoring voucher expiry.

    ``eligible`` is null for an order without a known voucher. An ineligible order gets no discount.
    """
    voucher_terms = vouchers.selectExpr(
        "voucher_id",
        f"{code('voucher_type')} AS kind",
        "coalesce(discount_amount, 0) AS worth",
        "coalesce(min_order_amount, 0) AS least_subtotal",
        "voucher_status <=> 'ACTIVE' AS is_active",
    )
    is_eligible = all_of(
        [
            "is_active",
            "subtotal >= least_subtotal",
            "order_status NOT IN ('CANCELLED', 'REFUNDED')",
            "payment_status <> 'FAILED'",
        ]
    )
    flagged = with_columns(
        lookup_join(orders, voucher_terms, "voucher_id", spread_nulls_by="order_id"),
        eligible=f"if(is_active IS NULL, NULL, {is_eligible} IS TRUE)",
        error=case_when_label(
            {"UNKNOWN_VOUCHER": "voucher_id IS NOT NULL AND is_active IS NULL"}
        ),
    )
    discount_cases = [
        ("NOT eligible", "0"),
        ("kind = 'PERCENT'", percent_of("subtotal", "worth")),
        ("kind = 'FIXED'", "least(worth, subtotal + delivery_fee)"),
    ]
    discount_expr = to_wide_money(case_when(discount_cases, otherwise="delivery_fee"))
    discounted = _update_order_amount(
        flagged, "eligible IS NOT NULL", "discount_amount", discount_expr
    )
    return discounted.drop("kind", "worth", "least_subtotal", "is_active")


def with_individual_totals(participants: DataFrame, orders: DataFrame) -> DataFrame:
    """Set each participant's total from their largest order in the group; ``matched`` flags those with an order."""
    join_keys = ["group_order_id", "member_id"]
    max_totals = aggregate_by(
        orders.filter("group_order_id IS NOT NULL"),
        join_keys,
        largest="max(total_amount)",
    )
    joined = with_columns(
        lookup_join(participants, max_totals, join_keys), matched="largest IS NOT NULL"
    )
    return update_where(joined, "matched", individual_total="largest").drop("largest")


def build_deliveries(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build one delivery per delivery order with a known address, numbered from 1 by order id."""
    address_ids = addresses.selectExpr("address_id")
    return _build_delivery_records(
        lookup_join(orders.filter(IS_DELIVERY), address_ids, "address_id", "left_semi")
    )


def build_dispatched_deliveries(orders: DataFrame) -> DataFrame:
    """Build one delivery, with carrier and tracking note, per order charged by :func:`with_delivery_fees`."""
    deliveries = _build_delivery_records(
        orders.filter("fee_applies"), "delivery_company_id"
    )
    return with_columns(
        deliveries,
        tracking_note=recode(
            "delivery_status", TRACKING_NOTES, TRACKING_NOTES["CANCELLED"]
        ),
    )


def _build_delivery_records(orders: DataFrame, *extra_columns: str) -> DataFrame:
    projected = orders.selectExpr(
        "order_id",
        *extra_columns,
        "address_id",
        "delivery_fee",
        "order_datetime",
        f"{recode('order_status', DELIVERY_STATUS, 'CANCELLED')} AS delivery_status",
    )
    delivered_at = _add_minutes("order_datetime", DELIVERY_MINUTES)
    return add_row_numbers(projected, ["order_id"], "delivery_id").selectExpr(
        "order_id",
        "delivery_id",
        *extra_columns,
        "address_id",
        "delivery_status",
        "delivery_status IN ('ASSIGNED', 'PICKED_UP', 'DELIVERED') AS has_rider",
        "delivery_fee",
        f"if(delivery_status = 'DELIVERED', {delivered_at}, NULL) AS delivered_datetime",
    )


def build_payments(
    orders: DataFrame, method_expr: str = PAYMENT_METHOD_EXPR
) -> DataFrame:
    """Build one payment per order for its total. ``method_expr`` is the SQL expression for the payment method."""
    return orders.selectExpr(
        "order_id AS payment_id",
        "order_id",
        f"{method_expr} AS payment_method",
        "total_amount AS payment_amount",
        f"{recode('payment_status', PAYMENT_STATUS, 'PENDING')} AS payment_status",
        f"if(({method_expr}) = 'CASH', NULL, 'TXN' || {pad_integer('order_id', 6, zeros=True)}) AS transaction_ref",
        f"{_add_minutes('order_datetime', PAYMENT_MINUTES)} AS payment_datetime",
    )


def build_redemptions(orders: DataFrame) -> DataFrame:
    """Build one redemption per paid order with a voucher discount, numbered from 1 by order id."""
    redeemed = orders.filter(IS_REDEMPTION).selectExpr(
        "order_id", "voucher_id", "member_id", "order_datetime", "discount_amount"
    )
    return add_row_numbers(redeemed, ["order_id"], "redemption_id").selectExpr(
        "order_id",
        "redemption_id",
        "voucher_id",
        "member_id",
        f"{_add_minutes('order_datetime', REDEMPTION_MINUTES)} AS redeemed_datetime",
        "discount_amount AS discount_applied",
    )
