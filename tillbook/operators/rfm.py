"""Recency, frequency and monetary (RFM) scoring and segmentation.

Input customer snapshots may cover one or more as-of dates. Each date is scored independently.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import money
from tillbook.functions.columns import explode_rows
from tillbook.operators import ranks

# Maps each RFM measure to its source column in the snapshot.
MEASURES = {
    "recency_days": "days_since_last_order",
    "frequency_90d": "orders_last_90d",
    "monetary_90d": "spend_last_90d",
}
TOP_SCORE = 5
QUINTILES = range(1, TOP_SCORE)

# Segments in order of precedence, each with its required score ranges.
LOW, HIGH = (1, 2), (4, 5)
SEGMENTS = {
    "VIP": {"r_score": HIGH, "f_score": HIGH, "m_score": HIGH},
    "Churn_Risk": {"r_score": LOW, "f_score": LOW},
    "New_or_Returning": {"r_score": HIGH, "f_score": LOW},
    "Regular": {},
}
CHURN_RISK = "Churn_Risk"

# Maximum rank error of a quintile cutoff, as a fraction of the population.
EXACT = 0.0
DAILY_RANK_ERROR = 0.001


def compute_cutoffs(snapshots: DataFrame, rank_error: float = EXACT) -> DataFrame:
    """Return the ``customers`` count and each measure's four quintile ``<measure>_cutoffs`` per as-of date.

    A positive ``rank_error`` approximates all three measures with mergeable sketches in a single aggregation.
    Exact cutoffs need a few additional small shuffles, but are deterministic regardless of partitioning.
    """
    if not 0 <= rank_error < 1:
        raise ValueError(f"rank_error must be at least 0 and below 1, got {rank_error}")
    measure_exprs = {
        measure: f"double({source})" for measure, source in MEASURES.items()
    }
    if rank_error > EXACT:
        probabilities = [quintile / TOP_SCORE for quintile in QUINTILES]
        accuracy = math.ceil(1 / rank_error)
        return snapshots.groupBy("as_of_date").agg(
            F.count("*").alias("customers"),
            *(
                F.percentile_approx(F.expr(value_expr), probabilities, accuracy).alias(
                    f"{measure}_cutoffs"
                )
                for measure, value_expr in measure_exprs.items()
            ),
        )

    def compute_exact_quintiles(index: int) -> Column:
        value_expr = f"if(measure = {index}, value, NULL)"
        return F.array(
            *(ranks.quantile(value_expr, quintile, TOP_SCORE) for quintile in QUINTILES)
        )

    unpivoted = snapshots.select(
        "as_of_date", F.posexplode(F.array(*map(F.expr, measure_exprs.values())))
    )
    return (
        ranks.compute_cumulative_counts(
            unpivoted.toDF("as_of_date", "measure", "value"),
            ["as_of_date", "measure"],
            "value",
        )
        .groupBy("as_of_date")
        .agg(
            F.max("population").alias("customers"),
            *(
                compute_exact_quintiles(index).alias(f"{measure}_cutoffs")
                for index, measure in enumerate(MEASURES)
            ),
        )
    )


def list_cutoffs(snapshots: DataFrame, rank_error: float = EXACT) -> DataFrame:
    """Return the cutoffs in long format for reporting: one row per as-of date, measure and quintile."""
    cutoff_rows = (
        {
            "measure": measure,
            "quintile": quintile,
            "cutoff": F.get(f"{measure}_cutoffs", quintile - 1),
        }
        for measure in MEASURES
        for quintile in QUINTILES
    )
    return compute_cutoffs(snapshots, rank_error).select(
        "as_of_date", "customers", explode_rows(*cutoff_rows)
    )


def compute_cutoff_history(snapshots: DataFrame) -> DataFrame:
    """Compute the exact cutoffs for each as-of date, with the ``change`` from the previous date.

    A cutoff is ``tied`` if it equals the previous quintile's cutoff, making the score between them unreachable.
    """
    date_window = Window.partitionBy("measure", "quintile").orderBy("as_of_date")
    quintile_window = Window.partitionBy("as_of_date", "measure").orderBy("quintile")
    cutoff = F.col("cutoff")
    return list_cutoffs(snapshots).withColumns(
        {
            "change": money.round_to_cents(cutoff - F.lag(cutoff).over(date_window)),
            "tied": cutoff.eqNullSafe(F.lag(cutoff).over(quintile_window)),
        }
    )


def with_rfm(snapshots: DataFrame, rank_error: float = EXACT) -> DataFrame:
    """Add the RFM measure, score and segment columns to the snapshots. Scans the input twice.

    Scores are based on the number of cutoffs a value exceeds, so equal values always get the same score. The guest
    row is scored like any other; filter it out beforehand to exclude it from the population.
    """

    def count_exceeded_cutoffs(measure: str) -> Column:
        return F.expr(
            " + ".join(
                f"int({measure} > {measure}_cutoffs[{quintile - 1}])"
                for quintile in QUINTILES
            )
        )

    scores = {
        "r_score": TOP_SCORE - count_exceeded_cutoffs("recency_days"),
        "f_score": 1 + count_exceeded_cutoffs("frequency_90d"),
        "m_score": 1 + count_exceeded_cutoffs("monetary_90d"),
    }
    # Safe to broadcast: twelve cutoffs per date, regardless of the number of customers.
    cutoffs = F.broadcast(compute_cutoffs(snapshots, rank_error))
    return (
        snapshots.withColumns(
            {measure: F.col(source) for measure, source in MEASURES.items()}
        )
        .join(cutoffs, "as_of_date")
        .withColumns(scores)
        .select(*snapshots.columns, *MEASURES, *scores, segment().alias("segment"))
    )


def build_customer_rfm(snapshots: DataFrame, rank_error: float = EXACT) -> DataFrame:
    """Build the RFM table by selecting the ``CUSTOMER_RFM`` schema columns from :func:`with_rfm`."""
    return with_rfm(snapshots, rank_error).select(schemas.CUSTOMER_RFM.names)


def segment() -> Column:
    """Return the first segment whose rules match the ``r_score``, ``f_score`` and ``m_score`` columns."""
    conditions = {
        name: " AND ".join(
            f"{score} BETWEEN {low} AND {high}"
            for score, (low, high) in score_ranges.items()
        )
        for name, score_ranges in SEGMENTS.items()
    }
    return F.coalesce(
        *(
            F.when(F.expr(condition or "true"), name)
            for name, condition in conditions.items()
        )
    )
