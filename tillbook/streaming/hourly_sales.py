"""Streaming aggregation of item sales per restaurant and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import money
from tillbook.functions.times import truncate_to_utc_hour
from tillbook.operators.cleaning import clean_items
from tillbook.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from tillbook.sources.keyed import KeyedTable
from tillbook.streaming.job import StreamingJob, deduplicate_stream

KEY = ("restaurant_id", "hour_start")
HOURLY_SALES = struct(
    restaurant_id=STRING,
    hour_start=TIMESTAMP,
    row_count=BIGINT,
    orders=BIGINT,
    quantity=BIGINT,
    item_revenue=DOUBLE,
)


class LiveHourlySales(StreamingJob):
    """Maintains line count, distinct orders, quantity and revenue per restaurant and event-time hour (UTC).

    A late line item updates the hour it was created in, and each batch writes only the affected hours.
    """

    @property
    def table(self) -> KeyedTable:
        return self._table("hourly_sales", HOURLY_SALES, KEY)

    def start(self, items_df: DataFrame) -> StreamingQuery:
        lines_df = (
            clean_items(items_df)
            .withColumn("hour_start", truncate_to_utc_hour("creation_ts"))
            .dropna(subset=["hour_start"])
        )
        distinct_orders_df = deduplicate_stream(lines_df.select(*KEY, "order_id"))
        totals_df = (
            lines_df.select(
                *KEY, F.lit(1).alias("is_line"), "item_quantity", "item_revenue"
            )
            .unionByName(distinct_orders_df, allowMissingColumns=True)
            .groupBy(*KEY)
            .agg(
                F.count("is_line").alias("row_count"),
                F.count("order_id").alias("orders"),
                F.zeroifnull(F.sum("item_quantity")).alias("quantity"),
                money.total("item_revenue").alias("item_revenue"),
            )
        )
        return self._for_each_batch(totals_df, self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()
