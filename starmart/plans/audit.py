"""Batch control table and reject log: track the rows that each run read, wrote and rejected."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from starmart.errors import JobPreconditionError
from starmart.functions.sql import case_when, literal, is_in
from starmart.operators.merge import apply_defaults, update_where
from starmart.operators.rows import (
    with_columns,
    create_literal_df,
    aggregate_by,
    union_all,
)
from starmart.plans.star import (
    BATCH_CONTROL,
    FAILED,
    PENDING,
    PROCESSED,
    REJECTED_ROWS,
    Warehouse,
)
from starmart.session import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchResult:
    """The result of loading one source. ``valid_count`` counts written rows and excludes unchanged ones.

    ``rejects`` holds records for the reject log, with a ``reject_no`` from 1 to ``rejected_count``.
    ``notes`` is metadata persisted for the next run; see :func:`get_last_processed_batch`.
    """

    source_name: str
    row_count: int
    valid_count: int
    rejected_count: int
    rejects: DataFrame | None = None
    notes: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedBatch:
    """A batch of ``row_count`` staged rows from one source. The warehouse is unchanged until ``store`` is called."""

    source_name: str
    row_count: int
    store: Callable[[], BatchResult]


def get_last_processed_batch(warehouse: Warehouse, source_name: str) -> dict:
    """Return the ``batch_id``, ISO ``run_day`` and metadata of a source's last PROCESSED batch, or an empty dict."""
    return (
        warehouse[BATCH_CONTROL].version.notes.get("processed", {}).get(source_name, {})
    )


class BatchTracker:
    """Track the batches of one run, one per source. Use via the :func:`batches` context manager.

    Both audit tables keep their last assigned id in their metadata, so finding the next id needs no table scan.
    """

    def __init__(
        self, warehouse: Warehouse, source_names: Sequence[str], run_day: date
    ):
        self._control = warehouse[BATCH_CONTROL]
        self._reject_log = warehouse[REJECTED_ROWS]
        self.run_day = run_day
        metadata = self._control.version.notes
        self.ids = {
            name: batch_id
            for batch_id, name in enumerate(
                source_names, metadata.get("last_id", 0) + 1
            )
        }
        self._processed = dict(metadata.get("processed", {}))
        self._started = False
        for name in source_names:
            if (
                last_run_day := get_last_processed_batch(warehouse, name).get(
                    "run_day", ""
                )
            ) > run_day.isoformat():
                raise JobPreconditionError(
                    f"{name} was loaded on {last_run_day}; a run on {run_day} would undo that"
                )

    def store(self, *staged_batches: StagedBatch) -> list[BatchResult]:
        """Record batches as PENDING with their row counts, then write them concurrently."""
        row_count_cases = (
            (f"batch_id = {self.ids[batch.source_name]}", literal(batch.row_count))
            for batch in staged_batches
        )
        self._save(
            with_columns(
                self._rows(), row_count=case_when(row_count_cases, "row_count")
            )
        )
        return run_concurrently(
            self._control.spark, *(batch.store for batch in staged_batches)
        )

    def finish(self, *results: BatchResult) -> None:
        """Log the rejects of batches that have been written, then mark the batches PROCESSED."""
        self._log_rejects(
            [
                result
                for result in results
                if result.rejects is not None and result.rejected_count
            ]
        )
        results_by_id = {self.ids[result.source_name]: result for result in results}
        count_exprs = {
            column: case_when(
                (f"batch_id = {batch_id}", literal(getattr(result, column)))
                for batch_id, result in results_by_id.items()
            )
            for column in ("row_count", "valid_count", "rejected_count")
        }
        updates = {
            "batch_status": literal(PROCESSED),
            "processed_date": "localtimestamp()",
            **count_exprs,
        }
        processed = {
            result.source_name: {
                "batch_id": batch_id,
                "run_day": self.run_day.isoformat(),
                **result.notes,
            }
            for batch_id, result in results_by_id.items()
        }
        self._save(
            update_where(self._rows(), is_in("batch_id", results_by_id), **updates),
            **processed,
        )
        for batch_id, result in results_by_id.items():
            log_args = (
                result.source_name,
                result.row_count,
                result.valid_count,
                result.rejected_count,
            )
            log.info(
                "batch %d, %s: %d rows, %d written, %d rejected", batch_id, *log_args
            )

    def fail(self) -> None:
        """Mark unfinished batches as FAILED."""
        self._save(self._with_unfinished_failed(self._rows()))

    def _rows(self) -> DataFrame:
        """Return the control table with a row for each batch of this run.

        Batches of the same sources that an interrupted run left PENDING are marked FAILED.
        """
        if self._started:
            return self._control.read()
        rows = [(batch_id, name, self.run_day) for name, batch_id in self.ids.items()]
        column_types = {
            column: BATCH_CONTROL.types[column]
            for column in ("batch_id", "source_name", "run_date")
        }
        pending_df = apply_defaults(
            create_literal_df(self._control.spark, rows, column_types), BATCH_CONTROL
        )
        return self._with_unfinished_failed(self._control.read()).unionByName(
            pending_df
        )

    def _with_unfinished_failed(self, control_df: DataFrame) -> DataFrame:
        is_unfinished = (
            f"batch_status = '{PENDING}' AND {is_in('source_name', self.ids)}"
        )
        return update_where(control_df, is_unfinished, batch_status=literal(FAILED))

    def _save(self, control_df: DataFrame, **newly_processed: dict) -> None:
        processed = {**self._processed, **newly_processed}
        # The table grows by only one row per source per run, so coalesce it into a single small file.
        self._control.replace(
            control_df.coalesce(1), last_id=max(self.ids.values()), processed=processed
        )
        self._processed, self._started = processed, True

    def _log_rejects(self, results: Sequence[BatchResult]) -> None:
        if not results:
            return
        last_reject_id = self._reject_log.version.notes.get("last_id", 0)
        reject_dfs = []
        for result in results:
            reject_dfs.append(
                with_columns(
                    result.rejects,
                    reject_id=f"reject_no + {last_reject_id}",
                    batch_id=literal(self.ids[result.source_name]),
                    source_name=literal(result.source_name),
                    rejected_date=literal(self.run_day),
                )
            )
            last_reject_id += result.rejected_count
        self._reject_log.append(union_all(reject_dfs), last_id=last_reject_id)


@contextmanager
def batches(
    warehouse: Warehouse, source_names: Sequence[str], run_day: date
) -> Iterator[BatchTracker]:
    """Yield a :class:`BatchTracker` for a run, and mark its unfinished batches FAILED if the block raises."""
    tracker = BatchTracker(warehouse, source_names, run_day)
    try:
        yield tracker
    except Exception:
        tracker.fail()
        raise


def get_daily_load_totals(
    warehouse: Warehouse, run_day: date | None = None
) -> DataFrame:
    """Return the written and rejected row counts of PROCESSED batches, per run date and source."""
    control_df = warehouse.read(BATCH_CONTROL).filter(f"batch_status = '{PROCESSED}'")
    if run_day:
        control_df = control_df.filter(f"run_date = {literal(run_day)}")
    return aggregate_by(
        control_df,
        ["run_date", "source_name"],
        day_valid="sum(valid_count)",
        day_rejected="sum(rejected_count)",
    )
