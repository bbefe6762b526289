"""A missing column or type mismatch in a later source file fails every job before it modifies a table."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.errors import SchemaMismatchError
from starmart.sources.extracts import Extracts
from tests.builders import write_tables


def write_source_with_invalid_file(
    base_dir: Path, table_name: str, column: str, values: pa.Array | None = None
) -> str:
    """Write a three-file source whose second file omits ``column``, or replaces it with ``values`` if given."""
    source = write_tables(base_dir, **{table_name: [{}]})
    table_dir = base_dir / f"{table_name}.parquet"
    invalid_table = pq.read_table(
        shutil.copy(table_dir / "0000.parquet", table_dir / "0002.parquet")
    ).drop_columns(column)
    pq.write_table(
        (
            invalid_table
            if values is None
            else invalid_table.append_column(column, values)
        ),
        table_dir / "0001.parquet",
    )
    return source


@pytest.mark.parametrize(
    ("name", "column"),
    [
        *(
            ("payment", column)
            for column in (
                "order_id",
                "payment_status",
                "payment_amount",
                "payment_datetime",
            )
        ),
        ("payment", "extract_date"),
        ("order_item", "quantity"),
        ("restaurant", "rating_avg"),
    ],
)
def test_missing_column_error_reports_file_and_column(spark, tmp_path, name, column):
    with pytest.raises(
        SchemaMismatchError, match=rf"{name}\.{column} is missing from .*/0001\.parquet"
    ):
        Extracts(spark, write_source_with_invalid_file(tmp_path, name, column)).verify(
            [name]
        )


def test_type_mismatch_error_reports_file_and_column(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match=r"0001\.parquet.*order_id"):
        Extracts(
            spark,
            write_source_with_invalid_file(
                tmp_path, "payment", "order_id", pa.array(["one"])
            ),
        ).verify(["payment"])
