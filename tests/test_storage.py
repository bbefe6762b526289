from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.errors import SchemaMismatchError
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.files import Folder
from starmart.sources.scratch import scratch_folder, get_shared_folder
from starmart.sources.stored import StoredTable
from starmart.tables import Table, id_field, text
from tests.builders import create_dataframe, rows_of

SALES = Table("sales", [id_field("id"), text("period")], partition_by="period")


def create_sales_df(spark, *rows):
    return create_dataframe(spark, "id bigint, period string", rows)


def test_created_table_is_empty_and_keeps_schema_when_opened_by_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path, "sales").read()
    StoredTable(spark, tmp_path, SALES).create()
    stored_df = StoredTable(spark, tmp_path, "sales").read()
    assert dict(stored_df.dtypes) == SALES.types and stored_df.isEmpty()


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "with space", "numbers").replace(
        spark.range(3)
    )
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id")).append_missing(
        spark.range(12, 14), "id"
    )
    assert rows_of(original_df) == [(0,), (1,), (2,)]
    assert rows_of(StoredTable(spark, tmp_path / "with space", "numbers").read()) == [
        (10,),
        (11,),
        (12,),
        (13,),
    ]


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "numbers").replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(0, 40, 1, 4).selectExpr(
                "if(id = 39, raise_error('lost'), id) AS id"
            )
        )
    assert rows_of(StoredTable(spark, tmp_path, "numbers").read()) == [(0,), (1,)]


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SALES).replace(
        create_sales_df(spark, (1, "2024"), (2, "2025"), (3, "2026"))
    )
    unaffected_files = {
        path for path in table.read().inputFiles() if "period=2025" not in path
    }
    table.replace_partitions(create_sales_df(spark, (2, "2026")), ["2025"])
    assert rows_of(table.read()) == [(1, "2024"), (2, "2026"), (3, "2026")]
    assert unaffected_files < set(table.read().inputFiles())
    for table_handle in (table, StoredTable(spark, tmp_path, "sales")):
        assert [Path(path).name for path in table_handle.unused_folders()] == [
            "period=2025"
        ]


def test_append_raises_on_column_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="the new rows have"):
        StoredTable(spark, tmp_path, "numbers").replace(spark.range(1)).append(
            create_sales_df(spark, (1, "2024"))
        )


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    Folder(spark, tmp_path).publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).publish_text("1.json", "second")
    assert Folder(spark, tmp_path).read_text("1.json") == "first"


def test_schema_mismatch_error_identifies_table_and_column(spark, tmp_path):
    pq.write_table(
        pa.table({"payment_id": [1], "order_id": ["one"]}), tmp_path / "payment.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="order_id should be bigint but is string.*payment_method .* is missing",
    ):
        Extracts(spark, tmp_path).verify(["payment"])


def test_extracts_support_partitioning_by_extract_date(spark, awkward, tmp_path):
    unpartitioned, partitioned = (
        Extracts(spark, folder, date(2026, 1, 1)) for folder in (awkward, tmp_path)
    )
    Extracts(spark, awkward).raw("voucher").write.partitionBy("extract_date").parquet(
        partitioned.path("voucher")
    )
    partitioned.verify(["voucher"])
    assert rows_of(partitioned.latest("voucher")) == rows_of(
        unpartitioned.latest("voucher")
    )


def test_scratch_folders_are_unique_and_inside_shared_folder(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_uses_temp_dir_only_if_checkpoint_dir_is_unset(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    for conf in ({"spark.checkpoint.dir": "hdfs:///shared"}, {}):
        assert (
            get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
            == checkpoint_dirs[-1]
        )
    assert (
        checkpoint_dirs[0] == "hdfs:///shared"
        and Path(checkpoint_dirs[1]).parent == tmp_path
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
