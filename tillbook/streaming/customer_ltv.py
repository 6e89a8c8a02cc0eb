"""Streaming aggregation of customer lifetime value."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.operators.changes import order_parts
from tillbook.operators.orders import filter_orders_through
from tillbook.operators.snapshots import (
    CUSTOMER_DAY,
    add_up_days,
    aggregate_customer_days,
)
from tillbook.schemas import BIGINT, DATE, DOUBLE, INT, STRING, struct
from tillbook.sources.keyed import AdditiveTable
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.movements import (
    CHAINED_AGGREGATION_SETTINGS,
    compute_order_deltas,
    track_changed_orders,
)

CUSTOMER_VALUE = struct(
    user_id=STRING,
    ltv_to_date=DOUBLE,
    orders_to_date=BIGINT,
    last_order_date=DATE,
    loyal_orders_to_date=BIGINT,
    loyalty_flag=INT,
)


class LiveCustomerValue(StreamingJob):
    """Maintains lifetime value, order count, last order date and loyalty per customer. Guests share a null ID.

    A late line item can reassign an order to another customer or date, so a running sum per customer would be
    wrong. Each batch retracts its orders' previous contributions and adds their current ones. Only these deltas
    are written, so cost scales with batch size rather than history. They are stored per customer and date so
    that a retraction can also roll back the last order date.
    """

    @property
    def table(self) -> AdditiveTable:
        key = ["user_id", "order_date"]
        return AdditiveTable(
            self.spark, f"{self.folder}/customer_days", CUSTOMER_DAY, key, add_up_days
        )

    def start(
        self, items_df: DataFrame, options_df: DataFrame, through: date = date.max
    ) -> StreamingQuery:
        """Start the job for orders dated on or before ``through``, which must not change between restarts."""

        def write_batch(version: int, batch_df: DataFrame) -> None:
            self.table.upsert(
                version,
                aggregate_customer_days(
                    filter_orders_through(compute_order_deltas(batch_df), through),
                    F.col("sign"),
                ),
            )

        return self._for_each_batch(
            track_changed_orders(order_parts(items_df, options_df)),
            write_batch,
            CHAINED_AGGREGATION_SETTINGS,
        )

    def read(self) -> DataFrame:
        return (
            _aggregate_by_customer(self.table.read())
            .filter("orders_to_date > 0")
            .select(CUSTOMER_VALUE.names)
        )


def _aggregate_by_customer(customer_days_df: DataFrame) -> DataFrame:
    return customer_days_df.groupBy("user_id").agg(
        money.total("revenue").alias("ltv_to_date"),
        F.sum("orders").alias("orders_to_date"),
        F.max(F.when(F.col("orders") > 0, F.col("order_date"))).alias(
            "last_order_date"
        ),
        F.sum("loyal_orders").alias("loyal_orders_to_date"),
        flag(F.sum("loyal_orders") > 0).alias("loyalty_flag"),
    )
