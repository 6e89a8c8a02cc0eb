"""Base class and shared helpers for streaming jobs.

Orders can arrive weeks late and source clocks can be off by decades, so no job uses a watermark or drops late rows.
Each job writes batch N as version N + 1 of its tables. This makes writes idempotent: a batch replayed after a
restart overwrites or skips its own version and is never double-counted.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import session_settings
from tillbook.sources.keyed import KeyedTable

# State is unbounded without a watermark, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob:
    """Base class for jobs that store their tables and checkpoints under ``folder`` on shared storage.

    If ``every`` sets a trigger interval (such as ``"1 minute"``), the job runs until stopped. Otherwise it
    processes all available data and terminates. In both cases, the next run resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.trigger = {"processingTime": every} if every else {"availableNow": True}

    def _table(self, name: str, schema: StructType, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _writer(
        self, stream_df: DataFrame, checkpoint_name: str = "main"
    ) -> DataStreamWriter:
        checkpoint_path = f"{self.folder}/checkpoints/{checkpoint_name}"
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**self.trigger)

    def _for_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[int, DataFrame], None],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query, calling ``write_batch`` with each batch's version and its new or updated rows."""
        writer = self._writer(stream_df).outputMode("update")
        with session_settings(self.spark, {**STATE_SETTINGS, **(settings or {})}):
            return writer.foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_id + 1, batch_df)
            ).start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Useful for running distinct counts.

    Streaming deduplication has no partial aggregation, so every duplicate is shuffled to the task that holds the
    row's state. Deduplicating each Arrow batch first limits skew when a POS terminal keeps resending the same row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def await_queries(query_or_queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        [query_or_queries]
        if isinstance(query_or_queries, StreamingQuery)
        else query_or_queries
    )
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
