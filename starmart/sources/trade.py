"""Read the general sales star schema: line items, orders, customers, parts, suppliers and nations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import to_ddl

# Columns used by the reports, as (source name, data type, alias).
_COLUMN_MAPPINGS = {
    "lineitem": [
        ("l_orderkey", "bigint", "order_key"),
        ("l_partkey", "bigint", "product_key"),
        ("l_suppkey", "bigint", "seller_key"),
        ("l_extendedprice", "double", "line_total"),
    ],
    "orders": [
        ("o_orderkey", "bigint", "order_key"),
        ("o_custkey", "bigint", "customer_key"),
        ("o_orderdate", "timestamp_ntz", "order_time"),
    ],
    "customer": [
        ("c_custkey", "bigint", "customer_key"),
        ("c_name", "string", "customer_name"),
        ("c_nationkey", "int", "country_key"),
    ],
    "part": [("p_partkey", "bigint", "product_key"), ("p_type", "string", "category")],
    "supplier": [
        ("s_suppkey", "bigint", "seller_key"),
        ("s_name", "string", "seller_name"),
        ("s_nationkey", "int", "country_key"),
    ],
    "nation": [("n_nationkey", "int", "country_key"), ("n_name", "string", "country")],
}


def read_trade_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table of the sales star schema, renaming columns so that join keys match across tables."""
    columns = _COLUMN_MAPPINGS[table_name]
    schema = to_ddl({source_name: data_type for source_name, data_type, _ in columns})
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/{table_name}.parquet")
        .toDF(*(alias for _, _, alias in columns))
    )
