"""DataFrame helpers for literal tables, unions, aggregations and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sql import (
    Names,
    as_list,
    comma_separated,
    literal,
    quote_identifier,
)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small or empty typed DataFrame. The optimiser knows its row count and no Python worker runs."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    if not values:
        return create_literal_df(spark, [[None] * len(schema)], schema).limit(0)
    columns = (
        f"CAST(col{n} AS {dtype}) AS {quote_identifier(name)}"
        for n, (name, dtype) in enumerate(schema.items(), 1)
    )
    return spark.sql(f"SELECT {', '.join(columns)} FROM VALUES {values}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions, all evaluated against the input row."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def aggregate_by(rows: DataFrame, keys: Names = (), /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. A key may be ``expression AS name``."""
    grouped = rows.groupBy(*map(F.expr, as_list(keys)))
    return grouped.agg(
        *(
            F.expr(f"{aggregate} AS {quote_identifier(name)}")
            for name, aggregate in aggregates.items()
        )
    )


def count_rows(
    tables: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return the label and row count of each table, including empty tables."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_col}", f"count(1) AS {count_col}")
        for name, df in tables.items()
    )


def join_metrics(label_col: str, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Combine two metric tables into one row per ``label_col``, with the columns of both."""
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return aggregate_by(
        combined_df,
        label_col,
        **{
            metric: f"max({metric})"
            for metric in combined_df.columns
            if metric != label_col
        },
    )


def get_latest_rows(rows: DataFrame, key: Names, version: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version``. Tied rows must be exact duplicates.

    Spark applies the one-row limit in each task before the shuffle, so a heavily duplicated key
    shuffles only one row per task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {comma_separated(key)} ORDER BY {version} DESC)"
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _newest")
        .filter("_newest = 1")
        .drop("_newest")
    )
