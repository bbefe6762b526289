"""Star schema definition: seven dimensions, one sales fact table and the ETL audit tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import OPEN_END_DATE
from starmart.functions.money import WIDE_MONEY
from starmart.functions.sql import is_in
from starmart.functions.text import is_yn_flag
from starmart.session import run_concurrently
from starmart.sources import operational
from starmart.sources.stored import StoredTable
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

# Surrogate and natural key of the "no voucher" and "no delivery company" placeholder rows.
UNKNOWN_KEY = -1

PENDING = "PENDING"
PROCESSED = "PROCESSED"
FAILED = "FAILED"

_VALIDITY_FIELDS = [
    date_field("effective_date"),
    Field("expiry_date", "date", default=OPEN_END_DATE),
    flag_field("current_flag", default="Y"),
]
_AUDIT_FIELDS = [date_field("inserted_date"), date_field("updated_date", optional=True)]
_PERIODS = ("week", "month", "quarter")

KEY_RANGE = "key_range"


def _define_dimension(
    name: str, fields: Sequence[Field], **constraints: Mapping
) -> Table:
    """Define a dimension range-partitioned by surrogate key, so an update rewrites only the affected partition.

    Keys are dense and ranges widen as keys increase, so one formula works at any scale: 100,000 keys produce five
    partitions, and a billion produce 500 of at most four million rows each.
    """
    key_range = Field(
        KEY_RANGE, "int", default=f"floor(sqrt(greatest({fields[0].name}, 0)) / 64)"
    )
    return Table(name, [*fields, key_range], partition_by=KEY_RANGE, **constraints)


DIM_DATE = Table(
    "dim_date",
    [
        id_field("date_key"),
        date_field("full_date"),
        Field("day_number", "int"),
        text("day_name", 15),
        Field("month_number", "int"),
        text("month_name", 15),
        Field("quarter_number", "int"),
        Field("year_number", "int"),
        Field("week_number", "int"),
        flag_field("is_weekend"),
        flag_field("is_holiday"),
        text("holiday_name", 50, optional=True),
        *(
            date_field(f"{period}_{bound}_date")
            for period in _PERIODS
            for bound in ("start", "end")
        ),
        flag_field("is_end_of_month"),
        flag_field("is_end_of_quarter"),
        flag_field("is_end_of_year"),
    ],
    unique={"UQ_DATE_DAY": ["full_date"]},
    checks={
        "CK_DATE_WEEKEND": is_yn_flag("is_weekend"),
        "CK_DATE_HOLIDAY": is_yn_flag("is_holiday"),
        "CK_DATE_ENDMONTH": is_yn_flag("is_end_of_month"),
        "CK_DATE_ENDQTR": is_yn_flag("is_end_of_quarter"),
        "CK_DATE_ENDYEAR": is_yn_flag("is_end_of_year"),
        "CK_DATE_DAYNUM": "day_number BETWEEN 1 AND 31",
        "CK_DATE_MONTHNUM": "month_number BETWEEN 1 AND 12",
        "CK_DATE_QUARTERNUM": "quarter_number BETWEEN 1 AND 4",
        "CK_DATE_WEEKNUM": "week_number BETWEEN 1 AND 53",
        "CK_DATE_YEARNUM": "year_number BETWEEN 2000 AND 2100",
        **{
            f"CK_DATE_{p.upper()}RANGE": f"{p}_start_date <= {p}_end_date"
            for p in _PERIODS
        },
        **{
            f"CK_DATE_IN{p.upper()}": f"full_date BETWEEN {p}_start_date AND {p}_end_date"
            for p in _PERIODS
        },
    },
)

DIM_MEMBER = _define_dimension(
    "dim_member",
    [
        id_field("member_key"),
        id_field("member_id"),
        text("full_name", 100),
        text("email", 120),
        text("member_type", 20),
        text("member_status", 20),
        *_VALIDITY_FIELDS,
    ],
    unique={"UQ_CUST_VERSION": ["member_id", "expiry_date"]},
    checks={
        "CK_CUST_FLAG": is_yn_flag("current_flag"),
        "CK_CUST_TYPE": is_in("member_type", operational.MEMBER_TYPES),
        "CK_CUST_STATUS": is_in("member_status", operational.MEMBER_STATUSES),
        "CK_CUST_EMAIL": "email LIKE '%@%.%'",
        "CK_CUST_DATES": "expiry_date > effective_date",
    },
)

DIM_RESTAURANT = _define_dimension(
    "dim_restaurant",
    [
        id_field("restaurant_key"),
        id_field("restaurant_id"),
        text("restaurant_name", 150),
        text("category", 80),
        text("halal_status", 10),
        Field("rating", "decimal(3,2)"),
        text("location_area", 120, optional=True),
        *_AUDIT_FIELDS,
    ],
    unique={"UQ_DIM_REST_ID": ["restaurant_id"]},
    checks={
        "CK_DIM_REST_HALAL": is_in("halal_status", operational.HALAL_STATUSES),
        "CK_DIM_REST_RATING": "rating BETWEEN 0 AND 5",
    },
)

DIM_MENU_ITEM = _define_dimension(
    "dim_menu_item",
    [
        id_field("item_key"),
        id_field("item_id"),
        text("item_name", 150),
        text("item_category", 80),
        text("item_type", 10),
        flag_field("budget_meal"),
        flag_field("super_deal"),
        *_VALIDITY_FIELDS,
    ],
    unique={"UQ_ITEM_VERSION": ["item_id", "expiry_date"]},
    checks={
        "CK_ITEM_TYPE": is_in("item_type", operational.ITEM_TYPES),
        "CK_ITEM_BUDGET": is_yn_flag("budget_meal"),
        "CK_ITEM_DEAL": is_yn_flag("super_deal"),
        "CK_ITEM_CURFLAG": is_yn_flag("current_flag"),
        "CK_ITEM_DATES": "expiry_date > effective_date",
    },
)

DIM_VOUCHER = _define_dimension(
    "dim_voucher",
    [
        id_field("voucher_key"),
        id_field("voucher_id"),
        text("voucher_code", 40),
        text("voucher_type", 20),
        money_field("discount_amount", optional=True),
        money_field("minimum_order", optional=True, default=0),
        *_AUDIT_FIELDS,
    ],
    unique={"UQ_VOUCHER_ID": ["voucher_id"]},
    checks={
        "CK_VOUCHERTYPE": is_in("voucher_type", operational.VOUCHER_TYPES),
        "CK_VOUCHER_MINORDER": "minimum_order >= 0",
    },
)

DIM_DELIVERY_COMPANY = _define_dimension(
    "dim_delivery_company",
    [
        id_field("delivery_company_key"),
        id_field("delivery_company_id"),
        text("company_name", 100),
        money_field("base_fee"),
        text("service_status", 20, default="ACTIVE"),
        *_AUDIT_FIELDS,
    ],
    unique={"UQ_DELCOMP_ID": ["delivery_company_id"]},
    checks={"CK_DELCOMP_FEE": "base_fee >= 0"},
)

DIM_PAYMENT = _define_dimension(
    "dim_payment",
    [
        id_field("payment_key"),
        id_field("payment_id"),
        text("payment_method", 20, optional=True),
        text("payment_status", 20, optional=True),
        *_AUDIT_FIELDS,
    ],
    unique={"UQ_PAY_ID": ["payment_id"]},
    checks={
        "CK_PAY_METHOD": is_in("payment_method", operational.PAYMENT_METHODS),
        "CK_PAY_STATUS": is_in("payment_status", operational.PAYMENT_STATUSES),
    },
)

# Grain: one row per order and item. Rows are matched on item_id, not item_key, so that a new SCD2 version of
# an item does not cause its past sales to be treated as new rows. order_period is the order's month.
FACT_ORDER_SALES = Table(
    "fact_order_sales",
    [
        id_field("order_id"),
        id_field("item_id"),
        id_field("date_key", "dim_date"),
        id_field("member_key", "dim_member"),
        id_field("restaurant_key", "dim_restaurant"),
        id_field("item_key", "dim_menu_item"),
        id_field("voucher_key", "dim_voucher"),
        id_field("delivery_company_key", "dim_delivery_company"),
        id_field("payment_key", "dim_payment"),
        Field("quantity", "int"),
        money_field("unit_price"),
        money_field("subtotal"),
        money_field("discount_amount_prorated", default=0),
        money_field("delivery_fee_prorated", default=0),
        money_field("total_amount"),
        *_AUDIT_FIELDS,
        text("order_period", 7),
    ],
    composite_key=["order_id", "item_id"],
    checks={
        "CK_FACT_QTY": "quantity > 0",
        "CK_FACT_PRICE": "unit_price >= 0",
        "CK_FACT_SUB": "subtotal >= 0",
        "CK_FACT_DISCPRORATED": "discount_amount_prorated >= 0",
        "CK_FACT_FEEPRORATED": "delivery_fee_prorated >= 0",
        "CK_FACT_TOTAL": "total_amount >= 0",
    },
    partition_by="order_period",
)

BATCH_CONTROL = Table(
    "etl_batch_control",
    [
        id_field("batch_id"),
        text("source_name", 30),
        date_field("run_date"),
        text("batch_status", 20, default=PENDING),
        *(
            Field(column, "bigint", default="0")
            for column in ("row_count", "valid_count", "rejected_count")
        ),
        timestamp_field("loaded_date"),
        timestamp_field("processed_date", optional=True),
    ],
    checks={"CK_ETL_BATCH_STATUS": is_in("batch_status", (PENDING, PROCESSED, FAILED))},
)

REJECTED_ROWS = Table(
    "etl_rejected_rows",
    [
        id_field("reject_id"),
        id_field("batch_id", "etl_batch_control"),
        text("source_name", 30),
        text("source_row_ref", 100, optional=True),
        text("reject_reason", 400),
        text("validation_rule", 60, optional=True),
        text("raw_snapshot", 2000, optional=True),
        date_field("rejected_date"),
    ],
)

# Orders excluded from the fact table as of the latest load.
QUARANTINED_ORDERS = Table(
    "etl_quarantined_orders",
    [
        id_field("order_id"),
        text("reason", 60),
        Field("line_count", "bigint"),
        Field("subtotal", WIDE_MONEY),
    ],
)

DIMENSIONS = (
    DIM_DATE,
    DIM_MEMBER,
    DIM_RESTAURANT,
    DIM_MENU_ITEM,
    DIM_VOUCHER,
    DIM_DELIVERY_COMPANY,
    DIM_PAYMENT,
)
STAR_TABLES = (*DIMENSIONS, FACT_ORDER_SALES)
WAREHOUSE_TABLES = {
    table.name: table
    for table in (*STAR_TABLES, BATCH_CONTROL, REJECTED_ROWS, QUARANTINED_ORDERS)
}


class Warehouse:
    """Provides access to the star schema and audit tables stored in ``warehouse_dir``."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.folder = str(warehouse_dir)
        self._tables: dict[str, StoredTable] = {}

    def __getitem__(self, table: Table | str) -> StoredTable:
        name = table if isinstance(table, str) else table.name
        if name not in self._tables:
            self._tables[name] = self._open(WAREHOUSE_TABLES[name])
        return self._tables[name]

    def _open(self, table: Table) -> StoredTable:
        return StoredTable(self.spark, self.folder, table)

    def read(self, table: Table | str) -> DataFrame:
        return self[table].read()

    def up_to_date(self, table: Table) -> None:
        """Hook called when a job finishes processing a table, whether or not it wrote to it."""

    def create(self) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        run_concurrently(self.spark, *(self[name].create for name in WAREHOUSE_TABLES))

    def require(self, table: Table = FACT_ORDER_SALES) -> Warehouse:
        """Raise if ``table`` does not exist, so that a mistyped path isn't treated as an empty warehouse."""
        if not self[table].version.number:
            raise FileNotFoundError(
                f"there is no {table.name} in {self.folder}; run the initial load first"
            )
        return self
