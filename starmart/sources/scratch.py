"""Scratch storage that survives executor loss, in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
                )
            folder = tempfile.mkdtemp(prefix="starmart-")
        if not current_checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(prefix)


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Create an empty folder scoped to a ``with`` block, for large files that no result depends on afterwards."""
    return Folder(spark, get_shared_folder(spark)).borrowed(prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, for results reused by several downstream steps."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but write compressed Parquet so downstream steps get size statistics and pruning."""
    path = f"{scratch_folder(df.sparkSession, prefix)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC to free executor disk space used by the shuffle files of results already written.

    Spark deletes shuffle files once garbage collection finds them unreferenced, and by default forces a GC only
    every 30 minutes. Files that a DataFrame still needs are kept, and those of the most recent job may also remain.
    """
    spark._jvm.System.gc()
