"""Compute per-batch order deltas from streaming state, without table lookups.

A late row can reassign an order to another customer, restaurant or date, so aggregates over orders must retract
its previous contribution. A streaming aggregation emits only the updated value, so the state holds one small
partial aggregate for each batch that changed the order. Both the old and new values are merged from these partials.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_rows
from tillbook.operators import changes

# Spark rejects chained streaming aggregations because the first could re-emit a row. That cannot happen here,
# since its grouping key includes the batch timestamp.
CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def track_changed_orders(
    parts_df: DataFrame, initial_state_df: DataFrame | None = None
) -> DataFrame:
    """Return each changed order's partial aggregates: all of them in ``pieces``, prior batches' in ``earlier``.

    ``parts_df`` is a stream of ``changes.order_parts``. ``initial_state_df`` is a stream that delivers the state
    of pre-existing orders in the first batch.
    """
    # In a streaming query this is the batch timestamp, which is stable across replays.
    batch_time = F.current_timestamp()
    partials_df = changes.order_versions(
        parts_df.withColumn("batch_time", batch_time), "batch_time", whole=False
    )
    if initial_state_df is not None:
        partials_df = partials_df.unionByName(
            initial_state_df, allowMissingColumns=True
        )
    partial_struct = F.struct(
        *(name for name in partials_df.columns if name != "order_id")
    )
    return (
        partials_df.groupBy("order_id")
        .agg(F.collect_list(partial_struct).alias("pieces"))
        .withColumn("now", batch_time)
        .withColumn(
            "earlier",
            F.filter(
                "pieces",
                lambda partial: ~partial["batch_time"].eqNullSafe(F.col("now")),
            ),
        )
        .filter(F.size("earlier") < F.size("pieces"))
    )


def compute_order_deltas(batch_df: DataFrame) -> DataFrame:
    """Return current (``sign`` +1) and previous (-1) order states for one batch of :func:`track_changed_orders`."""
    signed_partials = explode_rows(
        {"sign": 1, "pieces": F.col("pieces")}, {"sign": -1, "pieces": F.col("earlier")}
    )
    partials_df = batch_df.select("order_id", signed_partials).select(
        "order_id", "sign", F.inline("pieces")
    )
    return changes.standing_orders(changes.merge_versions(partials_df, "sign"))
