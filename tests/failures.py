"""Simulate cluster failures in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_files(spark: SparkSession, times: int = 20) -> Iterator[None]:
    """Simulate executor loss by discarding all shuffle output every half second, up to ``times`` times."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def discard_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    failure_thread = Thread(target=discard_shuffle_output)
    failure_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        failure_thread.join()
