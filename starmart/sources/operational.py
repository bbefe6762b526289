"""Extract schemas for the twelve tables of the operational database.

Constraints describe what valid rows should satisfy. The extracts violate many of them, and
:mod:`starmart.reports.quality` reports those violations.
"""

from __future__ import annotations

from starmart.functions.sql import all_of, is_in
from starmart.functions.text import is_yn_flag
from starmart.tables import (
    Field,
    Table,
    date_field,
    flag_field,
    id_field,
    timestamp_field,
    money_field,
    text,
)

# Date of the nightly extract that delivered a row. The full row is re-extracted on every update in the source.
EXTRACT_DATE = "extract_date"

# Allowed values for the operational system's code columns.
MEMBER_TYPES = ("NORMAL", "VIP")
MEMBER_STATUSES = ("ACTIVE", "SUSPENDED", "DEACTIVATED")
HALAL_STATUSES = ("HALAL", "NON_HALAL")
SERVICE_STATUSES = ("ACTIVE", "INACTIVE")
ITEM_TYPES = ("FOOD", "DRINK")
AVAILABILITY_STATUSES = ("AVAILABLE", "OUT_OF_STOCK", "INACTIVE")
VOUCHER_TYPES = ("PERCENT", "FIXED", "FREE_DELIVERY")
ORDER_TYPES = ("DELIVERY", "PICKUP")
GROUP_STATUSES = ("OPEN", "CLOSED", "CHECKED_OUT", "CANCELLED")
PARTICIPANT_STATUSES = ("JOINED", "LEFT", "REMOVED")
ORDER_STATUSES = (
    "PENDING",
    "CONFIRMED",
    "PREPARING",
    "OUT_FOR_DELIVERY",
    "COMPLETED",
    "CANCELLED",
    "REFUNDED",
)
ORDER_PAYMENT_STATUSES = ("UNPAID", "PAID", "FAILED", "REFUNDED")
PAYMENT_METHODS = ("CARD", "FPX", "EWALLET", "CASH")
PAYMENT_STATUSES = ("PENDING", "SUCCESS", "FAILED", "REFUNDED")
DELIVERY_STATUSES = (
    "PENDING",
    "ASSIGNED",
    "PICKED_UP",
    "DELIVERED",
    "FAILED",
    "CANCELLED",
)

ORDER_AMOUNTS = ("subtotal", "delivery_fee", "discount_amount", "total_amount")
ORDER_TOTAL = "subtotal + delivery_fee - discount_amount"

MEMBER_ACCOUNT = Table(
    "member_account",
    [
        id_field("member_id"),
        text("member_type", 20),
        text("full_name", 100),
        text("email", 120),
        text("phone_no", 30),
        timestamp_field("registration_date"),
        text("member_status", 20, default="ACTIVE"),
        date_field(EXTRACT_DATE),
    ],
    unique={"uq_member_email": ["email"]},
    checks={
        "ck_member_type_name": is_in("member_type", MEMBER_TYPES),
        "ck_member_status": is_in("member_status", MEMBER_STATUSES),
    },
)

MEMBER_ADDRESS = Table(
    "member_address",
    [
        id_field("address_id"),
        id_field("member_id", "member_account"),
        text("address_line1", 150),
        text("address_line2", 150, optional=True),
        text("city", 80),
        text("state", 80),
        text("postcode", 12),
        text("address_label", 30, default="HOME"),
        flag_field("is_default"),
    ],
    checks={"ck_address_def": is_yn_flag("is_default")},
)

RESTAURANT = Table(
    "restaurant",
    [
        id_field("restaurant_id"),
        text("category_name", 80),
        text("restaurant_name", 150),
        text("phone_no", 30, optional=True),
        text("halal_status", 10, default="HALAL"),
        Field("rating_avg", "decimal(3,2)", default="0"),
        text("location_area", 120),
        text("opening_hour", 20, optional=True),
        text("closing_hour", 20, optional=True),
        text("restaurant_status", 20, default="ACTIVE"),
        date_field(EXTRACT_DATE),
    ],
    unique={
        "uq_rest_name_area_phone": ["restaurant_name", "location_area", "phone_no"]
    },
    checks={
        "ck_rest_halal": is_in("halal_status", HALAL_STATUSES),
        "ck_rest_rating": "rating_avg BETWEEN 0 AND 5",
        "ck_rest_status": is_in("restaurant_status", SERVICE_STATUSES),
    },
)

MENU_ITEM = Table(
    "menu_item",
    [
        id_field("item_id"),
        id_field("restaurant_id", "restaurant"),
        text("category_name", 80),
        text("item_name", 150),
        text("item_desc", 300, optional=True),
        text("item_type", 10),
        money_field("price"),
        text("availability_status", 20, default="AVAILABLE"),
        flag_field("budget_meal_flag"),
        flag_field("super_deal_flag"),
        date_field(EXTRACT_DATE),
    ],
    unique={"uq_menu_name_rest": ["restaurant_id", "item_name"]},
    checks={
        "ck_menu_type": is_in("item_type", ITEM_TYPES),
        "ck_menu_price": "price >= 0",
        "ck_menu_avail": is_in("availability_status", AVAILABILITY_STATUSES),
        "ck_menu_budget": is_yn_flag("budget_meal_flag"),
        "ck_menu_deal": is_yn_flag("super_deal_flag"),
    },
)

VOUCHER = Table(
    "voucher",
    [
        id_field("voucher_id"),
        text("voucher_code", 40),
        text("voucher_type", 20),
        money_field("discount_amount", default=0),
        money_field("min_order_amount", default=0),
        date_field("expiry_date"),
        text("voucher_status", 20, default="ACTIVE"),
        date_field(EXTRACT_DATE),
    ],
    unique={"uq_voucher_code": ["voucher_code"]},
    checks={
        "ck_voucher_type": is_in("voucher_type", VOUCHER_TYPES),
        "ck_voucher_disc": "if(voucher_type = 'PERCENT', discount_amount BETWEEN 0 AND 100, discount_amount >= 0)",
        "ck_voucher_min": "min_order_amount >= 0",
        "ck_voucher_status": is_in("voucher_status", SERVICE_STATUSES),
    },
)

DELIVERY_COMPANY = Table(
    "delivery_company",
    [
        id_field("delivery_company_id"),
        text("company_name", 100),
        text("contact_no", 30, optional=True),
        money_field("base_fee", default=0),
        text("service_status", 20, default="ACTIVE"),
        date_field(EXTRACT_DATE),
    ],
    unique={"uq_del_comp_name": ["company_name"]},
    checks={
        "ck_del_comp_fee": "base_fee >= 0",
        "ck_del_comp_status": is_in("service_status", SERVICE_STATUSES),
    },
)

GROUP_ORDER = Table(
    "group_order",
    [
        id_field("group_order_id"),
        id_field("leader_member_id", "member_account"),
        id_field("restaurant_id", "restaurant"),
        id_field("address_id", "member_address", optional=True),
        text("group_title", 120, optional=True),
        text("invite_code", 30),
        timestamp_field("created_datetime"),
        timestamp_field("closing_datetime", optional=True),
        text("order_type", 20, default="DELIVERY"),
        text("group_status", 20, default="OPEN"),
        text("remarks", 300, optional=True),
    ],
    unique={"uq_group_invite": ["invite_code"]},
    checks={
        "ck_group_type": is_in("order_type", ORDER_TYPES),
        "ck_group_status": is_in("group_status", GROUP_STATUSES),
    },
)

GROUP_ORDER_PARTICIPANT = Table(
    "group_order_participant",
    [
        id_field("participant_id"),
        id_field("group_order_id", "group_order"),
        id_field("member_id", "member_account"),
        timestamp_field("join_datetime"),
        text("participant_status", 20, default="JOINED"),
        money_field("individual_total", default=0),
    ],
    unique={"uq_group_part": ["group_order_id", "member_id"]},
    checks={
        "ck_gp_status": is_in("participant_status", PARTICIPANT_STATUSES),
        "ck_gp_total": "individual_total >= 0",
    },
)

CUSTOMER_ORDER = Table(
    "customer_order",
    [
        id_field("order_id"),
        id_field("member_id", "member_account"),
        id_field("restaurant_id", "restaurant"),
        id_field("voucher_id", "voucher", optional=True),
        id_field("address_id", "member_address", optional=True),
        id_field("group_order_id", "group_order", optional=True),
        timestamp_field("order_datetime"),
        text("order_type", 20, default="DELIVERY"),
        text("order_status", 25, default="PENDING"),
        *(money_field(amount, default=0) for amount in ORDER_AMOUNTS),
        text("payment_status", 20, default="UNPAID"),
        date_field(EXTRACT_DATE),
    ],
    checks={
        "ck_order_type": is_in("order_type", ORDER_TYPES),
        "ck_order_status": is_in("order_status", ORDER_STATUSES),
        "ck_order_pay_status": is_in("payment_status", ORDER_PAYMENT_STATUSES),
        "ck_order_money": all_of(f"{amount} >= 0" for amount in ORDER_AMOUNTS),
        "ck_order_total": f"total_amount = {ORDER_TOTAL}",
        "ck_order_addr_rule": "if(order_type = 'DELIVERY', address_id IS NOT NULL, order_type = 'PICKUP')",
    },
)

ORDER_ITEM = Table(
    "order_item",
    [
        id_field("order_item_id"),
        id_field("order_id", "customer_order"),
        id_field("item_id", "menu_item"),
        Field("quantity", "int", default="1"),
        money_field("unit_price"),
        money_field("subtotal"),
        text("special_instruction", 300, optional=True),
        date_field(EXTRACT_DATE),
    ],
    unique={"uq_oi_order_item": ["order_id", "item_id"]},
    checks={
        "ck_oi_qty": "quantity > 0",
        "ck_oi_price": "unit_price >= 0",
        "ck_oi_sub": "subtotal = quantity * unit_price",
    },
)

PAYMENT = Table(
    "payment",
    [
        id_field("payment_id"),
        id_field("order_id", "customer_order"),
        text("payment_method", 20),
        timestamp_field("payment_datetime"),
        money_field("payment_amount"),
        text("payment_status", 20, default="PENDING"),
        text("transaction_ref", 100, optional=True),
        date_field(EXTRACT_DATE),
    ],
    unique={"uq_payment_ref": ["transaction_ref"]},
    checks={
        "ck_payment_method": is_in("payment_method", PAYMENT_METHODS),
        "ck_payment_status": is_in("payment_status", PAYMENT_STATUSES),
        "ck_payment_amt": "payment_amount >= 0",
    },
)

DELIVERY = Table(
    "delivery",
    [
        id_field("delivery_id"),
        id_field("order_id", "customer_order"),
        id_field("delivery_company_id", "delivery_company"),
        id_field("address_id", "member_address"),
        text("assigned_rider", 100, optional=True),
        text("delivery_status", 20, default="PENDING"),
        text("tracking_note", 300, optional=True),
        money_field("delivery_fee", default=0),
        timestamp_field("delivered_datetime", optional=True),
        flag_field("waiver_flag", optional=True),
        flag_field("surcharge_flag", optional=True),
        date_field(EXTRACT_DATE),
    ],
    unique={"uq_delivery_order": ["order_id"]},
    checks={
        "ck_delivery_status": is_in("delivery_status", DELIVERY_STATUSES),
        "ck_delivery_fee": "delivery_fee >= 0",
    },
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        MEMBER_ACCOUNT,
        MEMBER_ADDRESS,
        RESTAURANT,
        MENU_ITEM,
        VOUCHER,
        DELIVERY_COMPANY,
        GROUP_ORDER,
        GROUP_ORDER_PARTICIPANT,
        CUSTOMER_ORDER,
        ORDER_ITEM,
        PAYMENT,
        DELIVERY,
    )
}

# The nine tables that arrive as nightly extracts and feed the warehouse load.
NIGHTLY_TABLES = tuple(
    name for name, table in SOURCE_TABLES.items() if EXTRACT_DATE in table.columns
)

# Child tables of customer_order: each row belongs to one order.
ORDER_CHILD_TABLES = ("order_item", "payment", "delivery")
