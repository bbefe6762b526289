"""Streaming order jobs: line-level proration that handles corrections, and a daily revenue summary.

Both jobs commit their output before updating their state tables. Replaying an interrupted micro-batch
therefore detects the same changes, and replaying a completed one detects none.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import WIDE_MONEY, total
from starmart.operators.merge import find_new_rows
from starmart.operators.rows import with_columns, aggregate_by, union_all
from starmart.operators.skew import ParentChildJoin, hot_keys, lookup_join
from starmart.plans.staging import (
    IS_SALE,
    PRORATED_COLUMNS,
    get_order_amount_columns,
    spread_order_amounts,
)
from starmart.session import run_concurrently
from starmart.sources.operational import CUSTOMER_ORDER, EXTRACT_DATE, ORDER_ITEM
from starmart.sources.scratch import checkpoint
from starmart.streaming.job import StreamJob
from starmart.streaming.keyed import IdRanges, KeyedTable, Part, quarter_of
from starmart.tables import Table

_LINE_COLUMNS = ("order_item_id", "order_id", "subtotal")


def _get_state_table(job: StreamJob, table: Table, *columns: str) -> KeyedTable:
    """Return the state table holding the latest values of ``columns`` for each id of a source table."""
    types = {
        column: table.types[column] for column in (table.id, *columns, EXTRACT_DATE)
    }
    return job.table(f"latest_{table.name}", types, table.id)


def _detect_changes(state: KeyedTable, batch_df: DataFrame) -> tuple[Part, DataFrame]:
    """Return the part of the state table affected by a batch, and the batch's new or updated rows."""
    state_part = state.around(batch_df)
    return state_part, checkpoint(state_part.newer(EXTRACT_DATE))


class OrderProration(StreamJob):
    """Prorate discounts and delivery fees across order lines, handling out-of-order headers and lines.

    The output table is partitioned by order, and also buffers sold lines whose header has not arrived yet.
    """

    sources = ("customer_order", "order_item")

    def __init__(
        self, spark: SparkSession, output_dir: str, ranges: IdRanges = IdRanges()
    ):
        super().__init__(spark, output_dir, ranges)
        self.orders = _get_state_table(
            self, CUSTOMER_ORDER, "subtotal", *PRORATED_COLUMNS.values()
        )
        self.lines = _get_state_table(
            self, ORDER_ITEM, "order_id", "quantity", "unit_price", "subtotal"
        )
        types = {column: ORDER_ITEM.types[column] for column in _LINE_COLUMNS}
        types.update(dict.fromkeys(PRORATED_COLUMNS, WIDE_MONEY), has_order="boolean")
        self.shares = self.table(
            "order_line_shares", types, ["order_id", "order_item_id"]
        )

    def apply(self, orders: DataFrame, lines: DataFrame) -> None:
        """Recompute the proration of every order affected by the batch, including a moved line's previous order."""
        (order_part, order_changes), (line_part, line_changes) = run_concurrently(
            self.spark,
            partial(_detect_changes, self.orders, orders),
            partial(_detect_changes, self.lines, lines),
        )
        superseded_keys = line_changes.filter("previous IS NOT NULL").selectExpr(
            "previous.order_id", "order_item_id"
        )
        affected_ids = union_all(
            df.selectExpr("order_id")
            for df in (order_changes, line_changes, superseded_keys)
        )
        share_part, header_part = run_concurrently(
            self.spark,
            *(partial(t.around, affected_ids) for t in (self.shares, self.orders)),
        )
        if not share_part.size:
            return

        def get_unchanged_rows(
            stored_part: Part, changes: DataFrame, key: str
        ) -> DataFrame:
            return find_new_rows(stored_part.matching("order_id"), changes, key)

        sold_lines = (
            get_unchanged_rows(share_part, line_changes, "order_item_id")
            .select(*_LINE_COLUMNS)
            .union(line_changes.filter(IS_SALE).select(*_LINE_COLUMNS))
        )
        headers = get_unchanged_rows(
            header_part, order_changes, "order_id"
        ).unionByName(order_changes.drop("previous"))
        share_part.upsert(
            self._spread(
                checkpoint(sold_lines),
                headers.selectExpr("order_id", *get_order_amount_columns()),
            ),
            superseded_keys,
        )
        state_updates = ((order_part, order_changes), (line_part, line_changes))
        run_concurrently(
            self.spark,
            *(
                partial(part.upsert, changes)
                for part, changes in state_updates
                if part.size
            ),
        )

    def _spread(self, sold_lines: DataFrame, headers: DataFrame) -> DataFrame:
        order_join = ParentChildJoin(
            sold_lines,
            headers,
            "order_id",
            hot_keys(sold_lines, "order_id", "order_item_id"),
        )
        prorated_df = with_columns(
            order_join.transform(spread_order_amounts), has_order="true"
        ).select(*self.shares.columns)
        unmatched_df = with_columns(
            lookup_join(
                sold_lines, headers.select("order_id"), "order_id", "left_anti"
            ),
            has_order="false",
        )
        return checkpoint(
            prorated_df.unionByName(unmatched_df, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        return self.shares.read().filter("has_order").drop("has_order")


class DailyRevenue(StreamJob):
    """Maintain order counts and revenue per restaurant and day. A correction retracts the row it replaces."""

    sources = ("customer_order",)

    def __init__(
        self, spark: SparkSession, output_dir: str, ranges: IdRanges = IdRanges()
    ):
        super().__init__(spark, output_dir, ranges)
        self.orders = _get_state_table(
            self,
            CUSTOMER_ORDER,
            "restaurant_id",
            "order_datetime",
            "order_status",
            "total_amount",
        )
        key_types = {"restaurant_id": "bigint", "order_date": "date"}
        types = {
            **key_types,
            "orders": "bigint",
            "completed_orders": "bigint",
            "revenue": WIDE_MONEY,
        }
        self.summary = self.table(
            "daily_revenue", types, list(key_types), quarter_of("order_date")
        )

    def apply(self, orders: DataFrame) -> None:
        order_part, changes = _detect_changes(self.orders, orders)
        summary_part = self.summary.around(self._differences(changes))
        if not summary_part.size:
            return
        # Record the upcoming state version with the summary, so that a replay does not apply the deltas twice.
        next_version = self.orders.stored.version.number + 1
        if self.summary.notes.get("orders_version") != next_version:
            combined_df = summary_part.matching(self.summary.key).unionByName(
                summary_part.batch
            )
            sums = {
                "orders": "sum(orders)",
                "completed_orders": "sum(completed_orders)",
                "revenue": total("revenue"),
            }
            summary_part.upsert(
                aggregate_by(combined_df, self.summary.key, **sums),
                orders_version=next_version,
            )
        order_part.upsert(changes)

    def _differences(self, changes: DataFrame) -> DataFrame:
        """Return signed deltas that add each changed order's new values and retract its previous ones."""
        signed_df = changes.selectExpr("* EXCEPT (previous)", "1 AS sign").unionByName(
            changes.filter("previous IS NOT NULL").selectExpr(
                "previous.*", "-1 AS sign"
            )
        )
        completed_delta = "if(order_status = 'COMPLETED', sign, 0)"
        return signed_df.selectExpr(
            "restaurant_id",
            "date(order_datetime) AS order_date",
            "sign AS orders",
            f"{completed_delta} AS completed_orders",
            f"{completed_delta} * total_amount AS revenue",
        )

    def read(self) -> DataFrame:
        return self.summary.read().filter("orders > 0")
