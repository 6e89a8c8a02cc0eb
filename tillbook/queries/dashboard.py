"""Dashboard reports, each computed from one date partition of a curated table.

If that partition exists under ``root``, nothing else is read. Otherwise the table is first built from the source.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reports
from tillbook.operators.rfm import EXACT
from tillbook.queries.curated import (
    customer_rfm_daily,
    fact_order_revenue,
    location_daily_perf,
)
from tillbook.queries.inputs import AS_OF, open_lake
from tillbook.sources.lake import (
    CUSTOMER_RFM,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
    Dataset,
)

_BUILDERS = {
    ORDER_FACT: fact_order_revenue,
    CUSTOMER_RFM: partial(customer_rfm_daily, rank_error=EXACT),
    LOCATION_PERFORMANCE: location_daily_perf,
}


def kpi_summary(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Return the headline KPIs: order count, revenue and average order value.

    Always one row. Undated and future-dated orders are included, so revenue can exceed the total in the location
    performance table.
    """
    return reports.kpi_summary(_table(ORDER_FACT, spark, folder, as_of, root), as_of)


def segment_distribution(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Return the customer count per RFM segment.

    One row per segment, sorted by descending size. The cut-offs are exact, and all guests together count as
    one customer.
    """
    return reports.segment_distribution(
        _table(CUSTOMER_RFM, spark, folder, as_of, root), as_of
    )


def churn_risk_list(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Return the 50 customers at risk of churning who have been inactive the longest.

    One row per listed customer. Ties are broken by id, so the result is deterministic.
    See ``win_back_list`` for the full campaign audience.
    """
    return reports.churn_risk_list(
        _table(CUSTOMER_RFM, spark, folder, as_of, root), as_of
    )


def top_locations(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Return the top 25 restaurants by revenue to date.

    One row per listed restaurant. Ties are broken by id. Orders without a restaurant are ranked as a single group.
    """
    return reports.top_locations(
        _table(LOCATION_PERFORMANCE, spark, folder, as_of, root), as_of
    )


def discount_effectiveness(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Return order count, revenue and average order value with and without a discount.

    One row per discount flag. The two rows add up to ``kpi_summary``. The comparison is descriptive, not causal; see
    ``discount_uplift_model`` for an estimate of the effect.
    """
    return reports.discount_effectiveness(
        _table(ORDER_FACT, spark, folder, as_of, root), as_of
    )


def _table(
    dataset: Dataset, spark: SparkSession, folder: str, as_of: date, root: str | None
) -> DataFrame:
    lake = open_lake(spark, root)
    if lake.finished_at(dataset, as_of) is None:
        return _BUILDERS[dataset](spark, folder, as_of, lake.root)
    return lake.read(dataset, as_of)
