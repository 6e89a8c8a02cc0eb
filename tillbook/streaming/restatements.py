"""Streaming restatement of daily revenue for late and corrected orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import money
from tillbook.operators import changes
from tillbook.schemas import BIGINT, DATE, DOUBLE, STRING, conform_to_schema, struct
from tillbook.sources.keyed import AdditiveTable
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.movements import (
    CHAINED_AGGREGATION_SETTINGS,
    compute_order_deltas,
    track_changed_orders,
)

KEY = ("restaurant_id", "order_date")
DAILY_TOTALS = struct(
    restaurant_id=STRING,
    order_date=DATE,
    orders_before=BIGINT,
    revenue_before=DOUBLE,
    orders_after=BIGINT,
    revenue_after=DOUBLE,
)


class LiveRestatements(StreamingJob):
    """Maintains each restaurant's daily order count and revenue, both as originally reported and as restated.

    An order version may span multiple batches, and a stale version that arrives late never overwrites a newer one.
    The first batch bootstraps the streaming state from the full snapshot. Each later batch reads only its own rows
    and writes only the deltas to the totals.
    """

    @property
    def table(self) -> AdditiveTable:
        return AdditiveTable(
            self.spark,
            f"{self.folder}/daily_totals",
            DAILY_TOTALS,
            KEY,
            _sum_contributions,
        )

    @property
    def _full_copy(self) -> str:
        return f"{self.folder}/full_copy"

    def load_full_copy(self, items_df: DataFrame, options_df: DataFrame) -> None:
        """Write the baseline orders and totals from a full snapshot, unless they are already loaded."""
        if not self.table.has(0):
            states_df = changes.order_versions(
                changes.order_parts(items_df, options_df), whole=False
            )
            conform_to_schema(states_df, changes.ORDER_STATE, "full copy").write.mode(
                "overwrite"
            ).parquet(self._full_copy)
            snapshot_df = self.spark.read.schema(changes.ORDER_STATE).parquet(
                self._full_copy
            )
            self.table.create(
                0,
                _compute_daily_totals(
                    changes.standing_orders(snapshot_df),
                    before=F.lit(1),
                    after=F.lit(1),
                ),
            )

    def start(
        self, item_changes_df: DataFrame, option_changes_df: DataFrame
    ) -> StreamingQuery:
        if not self.table.has(0):
            raise ValueError("load the full copy before streaming its changes")

        def write_batch(version: int, batch_df: DataFrame) -> None:
            self.table.upsert(
                version,
                _compute_daily_totals(
                    compute_order_deltas(batch_df), before=F.lit(0), after=F.col("sign")
                ),
            )

        parts_df = changes.order_parts(
            item_changes_df, option_changes_df, versioned=True
        )
        snapshot_df = self.spark.readStream.schema(changes.ORDER_STATE).parquet(
            self._full_copy
        )
        return self._for_each_batch(
            track_changed_orders(parts_df, snapshot_df),
            write_batch,
            CHAINED_AGGREGATION_SETTINGS,
        )

    def read(self) -> DataFrame:
        """Return the daily restaurant totals whose order count or revenue differs from the original report."""
        return self.table.read().filter(
            "orders_before != orders_after OR revenue_before != revenue_after"
        )


def _compute_daily_totals(orders_df: DataFrame, **weights: Column) -> DataFrame:
    contributions = {}
    for suffix, weight in weights.items():
        contributions |= {
            f"orders_{suffix}": weight,
            f"revenue_{suffix}": weight * F.col("net_order_revenue"),
        }
    return _sum_contributions(orders_df.withColumns(contributions))


def _sum_contributions(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*KEY).agg(
        *(F.sum(name).alias(name) for name in ("orders_before", "orders_after")),
        *(
            money.total(name).alias(name)
            for name in ("revenue_before", "revenue_after")
        ),
    )
