"""Forecast revenue per customer by modelling monthly segment transitions as a Markov chain."""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.schemas import BIGINT, DOUBLE, INT, STRING, struct
from tillbook.sources.literal import create_dataframe

FUTURE_VALUE_SCHEMA = struct(
    segment=STRING, months_ahead=INT, observations=BIGINT, expected_revenue=DOUBLE
)


def compute_segment_transitions(scored: DataFrame) -> DataFrame:
    """Aggregate identified customer counts and revenue for each month-to-month segment transition.

    ``scored`` is the output of ``rfm.with_rfm`` for consecutive month-ends. Monthly spend is derived from the
    change in lifetime value, which avoids rereading the orders.
    """
    customer_window = Window.partitionBy("user_id").orderBy("as_of_date")
    return (
        scored.filter(F.col("user_id").isNotNull())
        .select(
            "segment",
            F.lead("segment").over(customer_window).alias("next_segment"),
            (F.lead("ltv_to_date").over(customer_window) - F.col("ltv_to_date")).alias(
                "revenue"
            ),
        )
        .filter(F.col("next_segment").isNotNull())
        .groupBy("segment", "next_segment")
        .agg(F.count("*").alias("customers"), money.total("revenue").alias("revenue"))
    )


def forecast_segment_value(scored: DataFrame, months: int = 12) -> DataFrame:
    """Forecast undiscounted revenue per customer in each segment for horizons of 1 to ``months`` months."""
    # Safe to collect: there are four segments and one row per pair.
    transitions = sorted(compute_segment_transitions(scored).collect())
    observations = Counter()
    for transition in transitions:
        observations[transition.segment] += transition.customers

    rows, values = [], defaultdict(float)
    for months_ahead in range(1, months + 1):
        previous_values, values = values, defaultdict(float)
        for segment, next_segment, customers, revenue in transitions:
            values[segment] += (
                revenue + customers * previous_values[next_segment]
            ) / observations[segment]
        rows += [
            (segment, months_ahead, count, values[segment])
            for segment, count in observations.items()
        ]
    return create_dataframe(scored.sparkSession, rows, FUTURE_VALUE_SCHEMA)
