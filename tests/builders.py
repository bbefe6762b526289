"""Build small extracts for tests. All names, addresses, emails and phone numbers are synthetic."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import QUARANTINED_ORDERS, STAR_TABLES, Warehouse
from starmart.sources.operational import SOURCE_TABLES

Row = Mapping[str, object]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

COLUMN_TYPES = {
    **{name: table.types for name, table in SOURCE_TABLES.items()},
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_extendedprice": "double",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "customer": {"c_custkey": "bigint", "c_name": "string", "c_nationkey": "int"},
    "supplier": {"s_suppkey": "bigint", "s_name": "string", "s_nationkey": "int"},
    "part": {"p_partkey": "bigint", "p_type": "string"},
    "nation": {"n_nationkey": "int", "n_name": "string"},
}

# Defaults for columns that a test leaves unset. They pass all validation rules.
DEFAULT_VALUES = {
    "extract_date": "2025-06-01",
    "member_id": 1,
    "leader_member_id": 1,
    "restaurant_id": 1,
    "item_id": 1,
    "delivery_company_id": 1,
    "member_type": "NORMAL",
    "full_name": "Ada Example",
    "email": "ada@example.org",
    "phone_no": "+999-0000",
    "registration_date": "2024-01-15",
    "member_status": "ACTIVE",
    "address_line1": "1 Test Lane",
    "city": "Testville",
    "state": "Nearshire",
    "postcode": "00001",
    "address_label": "HOME",
    "is_default": "Y",
    "category_name": "Noodles",
    "restaurant_name": "Test Kitchen",
    "halal_status": "HALAL",
    "rating_avg": 4,
    "location_area": "Old Town",
    "restaurant_status": "ACTIVE",
    "item_name": "Plain Noodles",
    "item_type": "FOOD",
    "price": 10,
    "availability_status": "AVAILABLE",
    "budget_meal_flag": "N",
    "super_deal_flag": "N",
    "voucher_code": "TEST",
    "voucher_type": "FIXED",
    "min_order_amount": 0,
    "expiry_date": "2030-01-01",
    "voucher_status": "ACTIVE",
    "company_name": "Test Riders",
    "base_fee": 3,
    "service_status": "ACTIVE",
    "invite_code": "JOIN",
    "created_datetime": "2025-05-31 11:00",
    "group_status": "OPEN",
    "join_datetime": "2025-05-31 11:05",
    "participant_status": "JOINED",
    "individual_total": 0,
    "order_datetime": "2025-05-31 12:00",
    "order_type": "PICKUP",
    "order_status": "COMPLETED",
    "subtotal": 10,
    "delivery_fee": 0,
    "discount_amount": 0,
    "total_amount": 10,
    "quantity": 1,
    "unit_price": 10,
    "payment_method": "FPX",
    "payment_datetime": "2025-05-31 12:05",
    "payment_amount": 10,
    "delivery_status": "DELIVERED",
}
_TABLE_DEFAULTS = {
    "customer_order": {"payment_status": "PAID"},
    "payment": {"payment_status": "SUCCESS"},
    "delivery": {"address_id": 1},
}


def _to_arrow_array(values: Sequence[object], data_type: str) -> pa.Array:
    """Convert values to an Arrow array for a Spark type. Dates, timestamps and decimals may be given as strings."""
    if data_type.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(
            decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
        )
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        data_type, str
    )
    return pa.array(
        [parse(value) if isinstance(value, str) else value for value in values],
        _ARROW_TYPES[data_type],
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``"id bigint, name string"``."""
    fields = [field.split(" ") for field in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(
            {
                name: _to_arrow_array([row[i] for row in rows], data_type)
                for i, (name, data_type) in enumerate(fields)
            }
        )
    )


def _build_arrow_table(name: str, rows: Sequence[Row]) -> pa.Table:
    assert all(
        row.keys() <= COLUMN_TYPES[name].keys() for row in rows
    ), f"unknown column for {name}"
    filled_rows = [
        {**DEFAULT_VALUES, **_TABLE_DEFAULTS.get(name, {}), **row} for row in rows
    ]
    return pa.table(
        {
            column: _to_arrow_array([row.get(column) for row in filled_rows], data_type)
            for column, data_type in COLUMN_TYPES[name].items()
        }
    )


def write_tables(folder: Path, **tables: Sequence[Row]) -> str:
    """Append one Parquet file per given table to a source or landing folder. Other tables are created empty if missing."""
    for name in COLUMN_TYPES:
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _build_arrow_table(name, tables.get(name, [])),
                table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
            )
    return str(folder)


def to_decimals(*values: object) -> list[Decimal | None]:
    return [None if value is None else Decimal(str(value)) for value in values]


def round_half_up(value: Fraction, decimals: int = 2) -> Decimal:
    """Round an exact fraction with no intermediate rounding. Ties round away from zero."""
    unscaled = int(abs(value) * 10**decimals + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-decimals)


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, (table.selectExpr(*columns) if columns else table).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_warehouse_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the rows of every warehouse table, excluding run metadata."""
    return {
        table.name: rows_of(warehouse.read(table))
        for table in (*STAR_TABLES, QUARANTINED_ORDERS)
    }
