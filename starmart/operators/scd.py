"""Slowly changing dimensions (SCD): overwrite in place (type 1) or keep effective-dated versions (type 2).

A sync joins the source to the dimension once, assigns an action to each natural key, and materialises only the
changes. New keys, rows to write and rejects are all derived from that change set; unchanged rows are only counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from starmart.functions.dates import OPEN_END_DATE
from starmart.functions.sql import comma_separated, case_when_label, literal, is_in
from starmart.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    has_changes,
    merge,
    old_row_struct,
    join_old_and_new,
)
from starmart.operators.numbering import (
    next_surrogate_key,
    add_row_numbers_by_group,
    add_row_numbers,
)
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import materialise_distinct_keys
from starmart.operators.validation import DB_CONSTRAINT_ERROR, IS_REJECTED, IS_VALID
from starmart.sources.scratch import spool

REJECTED = "REJECTED"
IS_CURRENT = "current_flag = 'Y'"

# A version expires the day before the next one starts, and its expiry date must be after its effective date.
MIN_VERSION_DAYS = 2


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's surrogate key, natural key and attribute columns, and its first surrogate key value."""

    key: str
    natural_key: str
    attributes: Sequence[str]
    first_key: int = 10_000


@dataclass(frozen=True)
class SyncResult:
    """The result of a dimension sync.

    ``added`` holds the rows to insert and ``revised`` the existing rows to update, with their new values.
    ``last_key`` is the highest surrogate key after the sync, and ``counts`` is the source row count per action.
    ``rejected`` holds the rejected source rows with their rule, reason and ``reject_no``.
    """

    added: DataFrame
    revised: DataFrame
    last_key: int
    counts: Counter
    rejected: DataFrame | None = None


def _materialise_changes(classified_df: DataFrame) -> tuple[DataFrame, Counter]:
    """Materialise the rows whose ``action`` is not UNCHANGED, and return them with the row count per action.

    Only the action is written for unchanged rows, which takes negligible space in Parquet.
    """
    change_expr = f"if(action = '{UNCHANGED}', NULL, struct({comma_separated(classified_df.drop('action').columns)})) AS change"
    spooled_df = spool(classified_df.selectExpr("action", change_expr), "changes")
    counts = Counter(
        dict(aggregate_by(spooled_df, "action", rows="count(1)").collect())
    )
    return (
        spooled_df.filter(f"action <> '{UNCHANGED}'").select("action", "change.*"),
        counts,
    )


def sync_type1(
    target_df: DataFrame,
    source_df: DataFrame,
    dimension: DimensionSpec,
    run_day: date,
    sparse: bool = False,
) -> SyncResult:
    """Upsert by natural key: insert new keys and overwrite rows whose attributes differ. Keys never change.

    ``source_df`` must have one row per natural key, with its attributes. Set ``sparse`` if it covers few of the
    target's keys, to avoid shuffling the other target rows. ``inserted_date`` and ``updated_date`` record the run
    that inserted a row and the last run that updated it.
    """
    natural_key = dimension.natural_key
    next_key = next_surrogate_key(target_df, dimension.key, dimension.first_key)
    if sparse:
        target_df = target_df.join(
            materialise_distinct_keys(source_df.selectExpr(natural_key)),
            natural_key,
            "left_semi",
        )
    merged_df = merge(
        target_df, source_df, natural_key, retain=False, check_unique=False
    )
    changes_df, counts = _materialise_changes(set_audit_dates(merged_df, run_day))
    inserts_df, updates_df = (
        changes_df.filter(f"action = '{action}'").drop("action")
        for action in (INSERTED, UPDATED)
    )
    if counts[INSERTED]:
        inserts_df = add_row_numbers(inserts_df, [natural_key], dimension.key, next_key)
    return SyncResult(inserts_df, updates_df, next_key + counts[INSERTED] - 1, counts)


def set_audit_dates(merged_df: DataFrame, run_day: date) -> DataFrame:
    """Set ``inserted_date`` or ``updated_date`` on the rows that a merge inserted or updated."""
    return with_columns(
        merged_df,
        inserted_date=f"if(action = '{INSERTED}', {literal(run_day)}, inserted_date)",
        updated_date=f"if(action = '{UPDATED}', {literal(run_day)}, updated_date)",
    )


def action_from_audit_dates(run_day: date) -> str:
    """Return SQL for a row's action in the latest run, on ``run_day``, using the dates from :func:`set_audit_dates`."""
    run_day_sql = literal(run_day)
    return case_when_label(
        {
            INSERTED: f"inserted_date = {run_day_sql}",
            UPDATED: f"updated_date = {run_day_sql}",
        },
        UNCHANGED,
    )


def _classify_changes(
    current_df: DataFrame,
    validated_df: DataFrame,
    dimension: DimensionSpec,
    run_day: date,
    early_change_reason: str,
) -> DataFrame:
    """Return each source row's ``action``, its new version and reject columns, and its ``current`` version."""
    run_day_sql = literal(run_day)
    is_changed = has_changes(dimension.attributes)
    is_early_change = f"{IS_VALID} AND {is_changed} AND datediff({run_day_sql}, old.effective_date) < {MIN_VERSION_DAYS}"
    action_conditions = {
        REJECTED: f"{IS_REJECTED} OR {is_early_change}",
        INSERTED: "in_old IS NULL",
        UPDATED: is_changed,
    }
    natural_key = dimension.natural_key
    return join_old_and_new(current_df, validated_df, natural_key, "right").selectExpr(
        f"{case_when_label(action_conditions, UNCHANGED)} AS action",
        f"coalesce(new.{natural_key}, old.{natural_key}) AS {natural_key}",
        *(f"new.{column}" for column in dimension.attributes),
        f"if(in_old, {run_day_sql}, first_effective_date) AS effective_date",
        f"if({is_early_change}, '{DB_CONSTRAINT_ERROR}', validation_rule) AS validation_rule",
        f"if({is_early_change}, {literal(early_change_reason)}, reject_reason) AS reject_reason",
        f"{old_row_struct(current_df.columns)} AS current",
    )


def sync_type2(
    target_df: DataFrame,
    validated_df: DataFrame,
    dimension: DimensionSpec,
    run_day: date,
    early_change_reason: str,
) -> SyncResult:
    """Insert an initial version for each new natural key, and a new version where attributes differ.

    ``validated_df`` has one row per natural key, with the result of :func:`~starmart.operators.validation.validate`
    and ``first_effective_date``, the start date for an initial version. Later versions start on ``run_day``
    and expire the current version the day before. If that would make the current version shorter than
    ``MIN_VERSION_DAYS``, the change is rejected with ``early_change_reason``. The insert and the expiry derive
    from the same action, so either both happen or neither does.
    """
    source_columns = (dimension.natural_key, *dimension.attributes)
    last_key = next_surrogate_key(target_df, dimension.key, dimension.first_key) - 1
    changes_df, counts = _materialise_changes(
        _classify_changes(
            target_df.filter(IS_CURRENT),
            validated_df,
            dimension,
            run_day,
            early_change_reason,
        )
    )
    numbered_df, _ = add_row_numbers_by_group(
        changes_df.drop("current"), "action", [dimension.natural_key], "position"
    )

    inserts_df = numbered_df.filter(is_in("action", (INSERTED, UPDATED))).selectExpr(
        f"position + if(action = '{INSERTED}', {last_key}, {last_key + counts[INSERTED]}) AS {dimension.key}",
        *source_columns,
        "effective_date",
        f"{OPEN_END_DATE} AS expiry_date",
        "'Y' AS current_flag",
    )
    expired_df = with_columns(
        changes_df.filter(f"action = '{UPDATED}'").select("current.*"),
        expiry_date=f"date_sub({literal(run_day)}, 1)",
        current_flag="'N'",
    )
    rejected_df = numbered_df.filter(f"action = '{REJECTED}'").selectExpr(
        *source_columns, "validation_rule", "reject_reason", "position AS reject_no"
    )
    return SyncResult(
        inserts_df,
        expired_df,
        last_key + counts[INSERTED] + counts[UPDATED],
        counts,
        rejected_df,
    )
