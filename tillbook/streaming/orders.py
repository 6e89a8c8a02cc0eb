"""Streaming aggregation of net revenue per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook import schemas
from tillbook.operators.changes import order_parts, standing_orders
from tillbook.operators.cleaning import LINE_KEY, has_line_key
from tillbook.operators.orders import (
    LINE_AGGREGATIONS,
    OPTION_AGGREGATIONS,
    build_aggregates,
)
from tillbook.sources.keyed import KeyedTable
from tillbook.streaming.job import StreamingJob, deduplicate_stream


class LiveOrderRevenue(StreamingJob):
    """Maintains the order table from separate line item and option streams whose rows may arrive in any order.

    The streams feed one stateful aggregation instead of a stream-stream join, so no row has to wait for a match.
    The state holds the totals and the line IDs seen so far; cost scales with batch size rather than history.
    """

    @property
    def table(self) -> KeyedTable:
        return self._table("orders", schemas.ORDER_REVENUE, ["order_id"])

    def start(self, items_df: DataFrame, options_df: DataFrame) -> StreamingQuery:
        distinct_lines_df = deduplicate_stream(
            items_df.filter(has_line_key()).select(*LINE_KEY)
        )
        totals_df = (
            order_parts(items_df, options_df)
            .unionByName(
                distinct_lines_df.select("order_id", F.lit(1).alias("new_line")),
                allowMissingColumns=True,
            )
            .groupBy("order_id")
            .agg(
                *build_aggregates(LINE_AGGREGATIONS | OPTION_AGGREGATIONS),
                F.count("new_line").alias("lineitems_count")
            )
        )
        return self._for_each_batch(standing_orders(totals_df), self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()
