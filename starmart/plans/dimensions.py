"""Keep the seven dimension tables in sync with the source."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import JobPreconditionError
from starmart.functions.sql import literal
from starmart.functions.text import format_key_values
from starmart.operators.calendar import date_spine, add_date_attributes
from starmart.operators.history import add_scd2_columns, replay_scd2_syncs
from starmart.operators.merge import (
    INSERTED,
    UPDATED,
    apply_defaults,
    find_new_rows,
    apply_changes,
)
from starmart.operators.numbering import add_row_numbers
from starmart.operators.rows import with_columns, create_literal_df, union_all
from starmart.operators.scd import (
    IS_CURRENT,
    REJECTED,
    DimensionSpec,
    SyncResult,
    sync_type1,
    sync_type2,
)
from starmart.operators.validation import (
    DB_CONSTRAINT_ERROR,
    IS_VALID,
    ValidationRule,
    table_constraint_rules,
    allowed_status_rule,
    not_null_rules,
    validate,
)
from starmart.plans import staging, star
from starmart.plans.audit import BatchResult, StagedBatch, batches
from starmart.plans.schedule import (
    CALENDAR_FIRST_END_YEAR,
    CALENDAR_LAST_YEAR,
    CALENDAR_START,
)
from starmart.plans.star import KEY_RANGE, UNKNOWN_KEY, Warehouse
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.operational import EXTRACT_DATE, MEMBER_STATUSES
from starmart.tables import Table


@dataclass(frozen=True)
class Feed(ABC):
    """Base class for loading a source table into a dimension. ``name`` is its source name in the audit tables."""

    name: str
    source: str
    clean: Callable[[DataFrame], DataFrame]
    table: Table
    dimension: DimensionSpec

    @property
    def keeps_versions(self) -> bool:
        return "current_flag" in self.table.columns

    def staged(self, extracts: Extracts, columns: Sequence[str] = ()) -> DataFrame:
        """Return the natural key and cleaned attributes (or ``columns``) of each id's latest row, unless filtered out."""
        cleaned_df = self.clean(extracts.latest(self.source))
        return cleaned_df.selectExpr(
            self.dimension.natural_key, *(columns or self.dimension.attributes)
        )

    def current_keys(self, warehouse: Warehouse) -> DataFrame:
        """Return each natural key with its current surrogate key, for use in new fact rows."""
        dimension_df = warehouse.read(self.table)
        if self.keeps_versions:
            dimension_df = dimension_df.filter(IS_CURRENT)
        return dimension_df.selectExpr(self.dimension.natural_key, self.dimension.key)

    @abstractmethod
    def stage(
        self, extracts: Extracts, warehouse: Warehouse, run_day: date
    ) -> StagedBatch:
        """Compute the changes to the dimension without writing them."""

    def sync(
        self, extracts: Extracts, warehouse: Warehouse, run_day: date
    ) -> BatchResult:
        """Update the dimension without recording a batch, and return the result."""
        return self.stage(extracts, warehouse, run_day).store()

    def _batch(
        self,
        warehouse: Warehouse,
        sync_result: SyncResult,
        extra_dfs: Sequence[DataFrame] = (),
        rejects: DataFrame | None = None,
    ) -> StagedBatch:
        counts = sync_result.counts
        table = warehouse[self.table]

        def write_changes() -> BatchResult:
            """Rewrite the key range partitions with updated rows. Inserts into other partitions only append files."""
            upserts_df = union_all(
                apply_defaults(df.drop(KEY_RANGE), self.table)
                for df in (sync_result.added, sync_result.revised, *extra_dfs)
            )
            if counts[UPDATED]:
                stale_partitions = [
                    row[KEY_RANGE]
                    for row in sync_result.revised.select(KEY_RANGE)
                    .distinct()
                    .collect()
                ]
                touched_df = (
                    None
                    if table.is_fragmented(stale_partitions)
                    else sync_result.revised
                )
                merged_df = apply_changes(
                    table.read_partitions(stale_partitions),
                    upserts_df,
                    KEY_RANGE,
                    self.dimension.key,
                    touched=touched_df,
                )
                table.replace_partitions(merged_df, stale_partitions)
            elif counts[INSERTED] or extra_dfs:
                table.replace_partitions(upserts_df, [])
            warehouse.up_to_date(self.table)
            written_count = counts[INSERTED] + counts[UPDATED]
            metadata = {"last_key": sync_result.last_key}
            return BatchResult(
                self.name,
                counts.total(),
                written_count,
                counts[REJECTED],
                rejects,
                metadata,
            )

        return StagedBatch(self.name, counts.total(), write_changes)


@dataclass(frozen=True)
class Type1Feed(Feed):
    """An SCD type 1 feed. ``unknown`` holds the attributes of the dimension's unknown row (key -1), if it has one."""

    unknown: Sequence[object] = ()

    def stage(
        self, extracts: Extracts, warehouse: Warehouse, run_day: date
    ) -> StagedBatch:
        return self.stage_rows(
            self.staged(extracts), warehouse, run_day, sparse=extracts.after is not None
        )

    def stage_rows(
        self, source_df: DataFrame, warehouse: Warehouse, run_day: date, sparse: bool
    ) -> StagedBatch:
        """Like :meth:`stage`, for rows that are already cleaned; see :func:`~starmart.operators.scd.sync_type1`."""
        target_df = warehouse.read(self.table)
        sync_result = sync_type1(target_df, source_df, self.dimension, run_day, sparse)
        return self._batch(
            warehouse, sync_result, self._unknown_row_if_missing(target_df, run_day)
        )

    def _unknown_row_if_missing(
        self, target_df: DataFrame, run_day: date
    ) -> list[DataFrame]:
        dimension = self.dimension
        if (
            not self.unknown
            or not target_df.filter(f"{dimension.key} = {UNKNOWN_KEY}").isEmpty()
        ):
            return []
        columns = (
            dimension.key,
            dimension.natural_key,
            *dimension.attributes,
            "inserted_date",
        )
        column_types = {column: self.table.types[column] for column in columns}
        return [
            create_literal_df(
                target_df.sparkSession,
                [(UNKNOWN_KEY, UNKNOWN_KEY, *self.unknown, run_day)],
                column_types,
            )
        ]


@dataclass(frozen=True)
class Type2Feed(Feed):
    """An SCD type 2 feed, which keeps the dimension's history and logs rejected rows.

    ``first_effective_date`` is the SQL for an initial version's start date. ``too_soon`` names the constraint violated
    by a change within ``MIN_VERSION_DAYS`` of the last one. ``snapshot`` maps labels to the columns in a reject record.
    """

    rules: Sequence[ValidationRule]
    first_effective_date: str
    too_soon: str
    snapshot: dict[str, str]

    def judged(self, source_df: DataFrame) -> DataFrame:
        """Clean the source rows, add ``first_effective_date`` and validate them."""
        return validate(
            with_columns(
                self.clean(source_df), first_effective_date=self.first_effective_date
            ),
            self.rules,
        )

    def stage(
        self, extracts: Extracts, warehouse: Warehouse, run_day: date
    ) -> StagedBatch:
        validated_df = self.judged(extracts.latest(self.source))
        sync_result = sync_type2(
            warehouse.read(self.table),
            validated_df,
            self.dimension,
            run_day,
            self.too_soon,
        )
        return self._batch(
            warehouse,
            sync_result,
            rejects=self.reject_records(sync_result.rejected, "reject_no"),
        )

    def reject_records(
        self, rejected_df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Format rejected rows for the reject log. The snapshot of a constraint error omits the type field."""
        natural_key = self.dimension.natural_key
        fields_without_type = {
            label: column for label, column in self.snapshot.items() if label != "type"
        }
        snapshot_expr = f"if(validation_rule = '{DB_CONSTRAINT_ERROR}', {format_key_values(fields_without_type)}, {format_key_values(self.snapshot)})"
        return rejected_df.selectExpr(
            *passthrough_columns,
            f"{format_key_values({natural_key: natural_key})} AS source_row_ref",
            "validation_rule",
            "reject_reason",
            f"{snapshot_expr} AS raw_snapshot",
        )


_MEMBER_ATTRIBUTES = ("full_name", "email", "member_type", "member_status")

# Field-level rules for every member row, checked before the warehouse table's constraints.
MEMBER_FIELD_RULES = (
    *not_null_rules("member_id", *_MEMBER_ATTRIBUTES),
    allowed_status_rule("member_status", MEMBER_STATUSES),
)

MEMBERS = Type2Feed(
    name="MEMBER",
    source="member_account",
    clean=staging.clean_members,
    table=star.DIM_MEMBER,
    dimension=DimensionSpec("member_key", "member_id", _MEMBER_ATTRIBUTES),
    rules=(
        *MEMBER_FIELD_RULES,
        *table_constraint_rules(
            star.DIM_MEMBER, ["full_name", "email"], ["CK_CUST_TYPE", "CK_CUST_EMAIL"]
        ),
    ),
    first_effective_date="date(registration_date)",
    too_soon="CK_CUST_DATES",
    snapshot={
        "id": "member_id",
        "name": "full_name",
        "email": "email",
        "type": "member_type",
        "status": "member_status",
    },
)

MENU_ITEMS = Type2Feed(
    name="MENU_ITEM",
    source="menu_item",
    clean=staging.clean_menu_items,
    table=star.DIM_MENU_ITEM,
    dimension=DimensionSpec(
        "item_key",
        "item_id",
        ("item_name", "item_category", "item_type", "budget_meal", "super_deal"),
    ),
    rules=(
        *not_null_rules("item_id", "item_name", "item_category"),
        *table_constraint_rules(
            star.DIM_MENU_ITEM,
            ["item_name", "item_category"],
            ["CK_ITEM_TYPE", "CK_ITEM_BUDGET", "CK_ITEM_DEAL"],
        ),
    ),
    # The source has no launch date for items, so backdate the initial version to before every order.
    first_effective_date=literal(date(2000, 1, 1)),
    too_soon="CK_ITEM_DATES",
    snapshot={
        "id": "item_id",
        "name": "item_name",
        "cat": "item_category",
        "type": "item_type",
    },
)

RESTAURANTS = Type1Feed(
    name="RESTAURANT",
    source="restaurant",
    clean=staging.clean_restaurants,
    table=star.DIM_RESTAURANT,
    dimension=DimensionSpec(
        "restaurant_key",
        "restaurant_id",
        ("restaurant_name", "category", "halal_status", "rating", "location_area"),
        first_key=1000,
    ),
)

VOUCHERS = Type1Feed(
    name="VOUCHER",
    source="voucher",
    clean=staging.clean_vouchers,
    table=star.DIM_VOUCHER,
    dimension=DimensionSpec(
        "voucher_key",
        "voucher_id",
        ("voucher_code", "voucher_type", "discount_amount", "minimum_order"),
    ),
    unknown=("NO_VOUCHER", "FIXED", 0, 0),
)

DELIVERY_COMPANIES = Type1Feed(
    name="DELIVERY_COMPANY",
    source="delivery_company",
    clean=staging.clean_delivery_companies,
    table=star.DIM_DELIVERY_COMPANY,
    dimension=DimensionSpec(
        "delivery_company_key",
        "delivery_company_id",
        ("company_name", "base_fee", "service_status"),
    ),
    unknown=("N/A - Pickup Order", 0, "ACTIVE"),
)

PAYMENTS = Type1Feed(
    name="PAYMENT",
    source="payment",
    clean=staging.clean_payments,
    table=star.DIM_PAYMENT,
    dimension=DimensionSpec(
        "payment_key", "payment_id", ("payment_method", "payment_status")
    ),
)

FEEDS = (MEMBERS, RESTAURANTS, MENU_ITEMS, VOUCHERS, DELIVERY_COMPANIES, PAYMENTS)

# The feed and columns of each staging view. Two views expose a source column that their dimension doesn't store.
STAGING_VIEWS = {
    "vw_stg_member": (MEMBERS, [*_MEMBER_ATTRIBUTES, "registration_date"]),
    "vw_stg_menu_item": (MENU_ITEMS, MENU_ITEMS.dimension.attributes),
    "vw_stg_restaurant": (RESTAURANTS, RESTAURANTS.dimension.attributes),
    "vw_stg_voucher": (VOUCHERS, VOUCHERS.dimension.attributes),
    "vw_stg_delivery_company": (
        DELIVERY_COMPANIES,
        DELIVERY_COMPANIES.dimension.attributes,
    ),
    "vw_stg_payment": (PAYMENTS, ["order_id", *PAYMENTS.dimension.attributes]),
}


def extend_calendar(
    warehouse: Warehouse, through_year: int = CALENDAR_FIRST_END_YEAR
) -> None:
    """Append missing dates up to the end of ``through_year`` to the date dimension. Keys depend only on the date."""
    end_date = date(
        min(max(through_year, CALENDAR_FIRST_END_YEAR), CALENDAR_LAST_YEAR), 12, 31
    )
    dates_df = date_spine(warehouse.spark, CALENDAR_START, end_date)
    missing_df = find_new_rows(dates_df, warehouse.read(star.DIM_DATE), "full_date")
    if not missing_df.isEmpty():
        warehouse[star.DIM_DATE].append(add_date_attributes(missing_df))


def sync_dimensions(
    extracts: Extracts,
    warehouse: Warehouse,
    run_day: date,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Sync the dimensions of ``feeds`` outside a warehouse load, recording a batch for each."""
    staging_tasks = [
        partial(feed.stage, extracts, warehouse, run_day) for feed in feeds
    ]
    with batches(warehouse, [feed.name for feed in feeds], run_day) as tracker:
        tracker.finish(
            *tracker.store(*run_concurrently(warehouse.spark, *staging_tasks))
        )


def register_staging_views(
    spark: SparkSession, source_dir: str, run_day: date
) -> list[str]:
    """Register the inputs of the six dimension syncs for ``run_day`` as temp views, and return the view names.

    The views include rows that a sync would reject, so these can be inspected before any load has run.
    """
    extracts = Extracts(spark, source_dir, run_day)
    for name, (feed, columns) in STAGING_VIEWS.items():
        feed.staged(extracts, columns).createOrReplaceTempView(name)
    return list(STAGING_VIEWS)


def backfill_history(extracts: Extracts, warehouse: Warehouse, feed: Type2Feed) -> None:
    """Rebuild a type 2 dimension from all past extracts, as if it had been synced daily.

    Syncs are replayed through the extracts' ``as_of`` date or, if that is unset, until no changes remain.
    All versions get new surrogate keys, so this must run before the initial load.
    """
    if warehouse[star.FACT_ORDER_SALES].version.folders:
        raise JobPreconditionError(
            f"the fact in {warehouse.folder} points to the keys that a backfill would replace"
        )
    natural_key = feed.dimension.natural_key
    next_extract_date = f"lead({EXTRACT_DATE}) OVER (PARTITION BY {natural_key} ORDER BY {EXTRACT_DATE})"
    history_df = with_columns(
        extracts.history(feed.source),
        offered_from=EXTRACT_DATE,
        offered_until=f"coalesce(date_sub({next_extract_date}, 1), {literal(extracts.as_of or date.max)})",
    )
    replayed_df = replay_scd2_syncs(
        feed.judged(history_df).filter(IS_VALID), natural_key, feed.dimension.attributes
    )
    versions_df = apply_defaults(
        add_scd2_columns(replayed_df.filter("effective_date IS NOT NULL"), natural_key),
        feed.table,
    )
    keyed_df = add_row_numbers(
        versions_df,
        [natural_key, "effective_date"],
        feed.dimension.key,
        feed.dimension.first_key,
    )
    warehouse[feed.table].replace(keyed_df.drop(KEY_RANGE))
