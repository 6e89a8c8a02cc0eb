"""Streaming ingestion of order line items into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook import schemas
from tillbook.functions import money
from tillbook.operators.cleaning import has_line_key, parse_items
from tillbook.streaming.job import StreamingJob

RAW, QUARANTINE = "raw", "quarantine"
LANDED_ITEMS = schemas.struct(
    schemas.ORDER_ITEMS, extracted_at_utc=schemas.TIMESTAMP, order_date=schemas.DATE
)


class RawLanding(StreamingJob):
    """Appends each line item, with all its columns, exactly once to ``raw/order_date=<UTC date>`` or ``quarantine``.

    Spark's file sink records each committed batch's files in a metadata log, and Spark readers see only those files.
    """

    def start(self, items_df: DataFrame) -> list[StreamingQuery]:
        """Start one query per destination. Rows missing an order ID or line item ID are quarantined."""
        landed_df = parse_items(items_df).select(
            *items_df.columns,
            F.current_timestamp().alias("extracted_at_utc"),
            "order_date",
        )
        # Rebalance so that small date partitions get a single file while large ones are split across tasks.
        valid_df = landed_df.filter(has_line_key()).hint("rebalance", "order_date")
        return [
            self._writer(valid_df, RAW)
            .partitionBy("order_date")
            .start(f"{self.folder}/{RAW}", "parquet"),
            self._writer(landed_df.filter(~has_line_key()), QUARANTINE).start(
                f"{self.folder}/{QUARANTINE}", "parquet"
            ),
        ]

    def read(self, destination: str = RAW) -> DataFrame:
        """Read the rows written to ``destination`` so far."""
        return self.spark.read.schema(LANDED_ITEMS).parquet(
            f"{self.folder}/{destination}"
        )

    def daily_totals(self) -> DataFrame:
        """Return the row count and item revenue per destination and order date."""
        valid_df, quarantined_df = (
            self.read(name).withColumn("destination", F.lit(name))
            for name in (RAW, QUARANTINE)
        )
        revenue = money.total(money.line_amount("item_price", "item_quantity"))
        return (
            valid_df.unionByName(quarantined_df)
            .groupBy("destination", "order_date")
            .agg(F.count("*").alias("row_count"), revenue.alias("item_revenue"))
        )
