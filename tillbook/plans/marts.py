"""The publish job: run analyses on the curated tables for one date and write each result as a mart.

The predefined queries start from source rows, so each one parses and shuffles all order lines. A daily
pipeline should incur that cost only once, in the curate job. Here the same operators read the fact and
customer tables instead, and only line-level and option-level analyses read the raw extract.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillbook.dates import DateLike, as_date
from tillbook.functions.joins import join_null_safe
from tillbook.operators import (
    baskets,
    campaigns,
    customers,
    discounts,
    households,
    locations,
    loyalty,
    menu,
    patronage,
    quality,
    retention,
    sales,
    segments,
    sketches,
    tills,
)
from tillbook.operators.orders import compute_order_revenue
from tillbook.schemas import BIGINT, DATE, STRING, struct
from tillbook.session import run_concurrently
from tillbook.sources.folder import CALENDAR, ITEMS, OPTIONS
from tillbook.sources.lake import (
    CURATE_LOG,
    CURATED,
    CUSTOMER_RFM,
    CUSTOMER_SNAPSHOT,
    ORDER_FACT,
    Dataset,
    Lake,
    raw_dataset,
)
from tillbook.sources.literal import create_dataframe

logger = logging.getLogger(__name__)

PUBLISH_SUMMARY = struct(mart=STRING, path=STRING, row_count=BIGINT)


class CuratedDay:
    """The tables of a completed curate run for one as-of date, and the raw extract they were built from."""

    def __init__(self, lake: Lake, as_of: date):
        self.lake = lake
        self.as_of = as_of
        self.extract_date = lake.read(CURATE_LOG, as_of).first().extract_date
        # The curate job writes the fact table first and the run log last.
        if lake.written_since(ORDER_FACT, as_of, lake.finished_at(CURATE_LOG, as_of)):
            raise ValueError(
                f"curate {as_of} again: its run log is older than {ORDER_FACT.name}"
            )

    @property
    def orders(self) -> DataFrame:
        return self.lake.read(ORDER_FACT, self.as_of).drop("as_of_date")

    @property
    def snapshot(self) -> DataFrame:
        return self.lake.read(CUSTOMER_SNAPSHOT, self.as_of)

    @property
    def rfm(self) -> DataFrame:
        return self.lake.read(CUSTOMER_RFM, self.as_of)

    @property
    def scored(self) -> DataFrame:
        """RFM rows joined with lifetime metrics. Stored scores are reused so that marts match the dashboard."""
        return join_null_safe(
            self.rfm,
            self.snapshot.select("user_id", "ltv_to_date", "orders_to_date"),
            ["user_id"],
        )

    @property
    def items(self) -> DataFrame:
        return self.lake.read(raw_dataset(ITEMS), self.extract_date)

    @property
    def options(self) -> DataFrame:
        return self.lake.read(raw_dataset(OPTIONS), self.extract_date)

    @property
    def calendar(self) -> DataFrame:
        return self.lake.read(raw_dataset(CALENDAR), self.extract_date)


# Each mart has the same name, rows and columns as a predefined query.
MARTS: dict[str, Callable[[CuratedDay], DataFrame]] = {
    # Customers
    "customer_ltv_history": lambda day: customers.compute_ltv_history(
        day.orders, day.as_of
    ),
    "ltv_deciles": lambda day: customers.ltv_deciles(day.snapshot).drop("as_of_date"),
    "rfm_cell_profile": lambda day: segments.profile_rfm_cells(day.scored),
    "churn_indicators": lambda day: customers.compute_churn_indicators(
        day.orders, day.as_of
    ),
    "cohort_retention_ltv": lambda day: retention.compute_cohort_retention(
        day.orders, day.as_of
    ),
    "customer_lifecycle_monthly": lambda day: retention.compute_monthly_lifecycle(
        day.orders, day.as_of
    ),
    "revenue_bridge_monthly": lambda day: retention.compute_revenue_bridge(
        day.orders, day.as_of
    ),
    "second_order_survival": lambda day: retention.second_order_survival(
        day.orders, day.as_of
    ),
    "loyalty_comparison": lambda day: loyalty.compare_members_to_non_members(
        day.snapshot
    ),
    "loyalty_before_after": lambda day: loyalty.compare_pre_post_enrolment(
        day.orders, day.as_of
    ),
    "active_customers_approx": lambda day: sketches.estimate_active_customers(
        day.orders, day.calendar, day.as_of
    ),
    "linked_account_ltv": lambda day: households.compute_household_value(
        day.items, day.snapshot
    ),
    "win_back_list": lambda day: campaigns.build_win_back_list(
        day.items, day.orders, day.rfm, day.as_of
    ),
    # Restaurants and sales
    "sales_period_rollup": lambda day: sales.rollup_by_period(day.orders, day.as_of),
    "holiday_sales_lift": lambda day: sales.compute_holiday_lift(
        day.orders, day.calendar, day.as_of
    ),
    "same_store_sales": lambda day: sales.compute_same_store_growth(
        day.orders, day.as_of
    ),
    "location_peak_hours": lambda day: sales.compute_peak_hours(day.items, day.as_of),
    "location_monthly_rank": lambda day: locations.rank_locations_by_month(
        day.orders, day.as_of
    ),
    "location_top_customers": lambda day: patronage.get_top_customers(
        day.orders, day.rfm, day.as_of
    ),
    "location_segment_mix": lambda day: patronage.compute_segment_mix(
        day.orders, day.scored, day.as_of
    ),
    "location_cross_visits": lambda day: patronage.compute_cross_visits(
        day.orders, day.as_of
    ),
    "order_value_percentiles_approx": lambda day: sketches.estimate_order_value_percentiles(
        day.orders, day.as_of
    ),
    # Discounts and menu. The fact table does not include discount amounts.
    "discount_repeat_rate": lambda day: discounts.compute_repeat_rate(
        day.orders, day.as_of
    ),
    "discount_depth_by_location": lambda day: discounts.aggregate_discount_depth_by_location(
        compute_order_revenue(day.items, day.options)
    ),
    "offer_performance": lambda day: discounts.compute_offer_performance(
        day.options, compute_order_revenue(day.items, day.options)
    ),
    "menu_item_revenue": lambda day: menu.item_revenue(day.items, day.options),
    "menu_item_extras": lambda day: menu.aggregate_extras_by_item(
        day.items, day.options
    ),
    "menu_price_history": lambda day: menu.build_price_history(day.items, day.as_of),
    "segment_menu_mix": lambda day: menu.compute_menu_mix_by_segment(
        day.items, day.rfm, day.as_of
    ),
    "frequent_item_sets": lambda day: baskets.find_frequent_itemsets(day.items),
    # Data quality
    "revenue_reconciliation": lambda day: quality.revenue_reconciliation(
        day.items, day.options, day.as_of
    ),
    "order_attribute_conflicts": lambda day: quality.find_attribute_conflicts(
        day.items
    ),
    "repeated_line_audit": lambda day: quality.find_duplicate_lines(day.items),
    "order_value_outliers": lambda day: quality.find_order_value_outliers(day.orders),
    "location_feed_gaps": lambda day: locations.find_feed_gaps(
        day.orders, day.calendar, day.as_of
    ),
    "location_unusual_days": lambda day: locations.detect_volume_anomalies(
        day.items, day.calendar, day.as_of
    ),
    "price_entry_errors": lambda day: menu.find_price_outliers(day.items),
    "double_submitted_orders": lambda day: tills.find_duplicate_submissions(day.items),
    "location_voids_and_refunds": lambda day: tills.summarize_voids_and_refunds(
        day.items, day.as_of
    ),
    "split_account_audit": lambda day: households.find_duplicate_accounts(day.scored),
}


def publish_marts(
    lake: Lake,
    as_of: DateLike,
    mart_names: Iterable[str] = tuple(MARTS),
    resume: bool = False,
) -> DataFrame:
    """Write the given marts to ``marts/<name>/run_date=<as_of>`` and return the path and row count of each.

    A rerun overwrites only that date's partitions. With ``resume``, marts newer than the curated tables are
    skipped. Each failure is logged, and the remaining marts are still written before the first error is raised.
    """
    mart_names = list(dict.fromkeys(mart_names))
    if unknown_names := [name for name in mart_names if name not in MARTS]:
        raise ValueError(
            f"there is no mart {', '.join(unknown_names)}; there are: {', '.join(MARTS)}"
        )
    day = CuratedDay(lake, as_date(as_of))
    input_write_times = [lake.finished_at(dataset, day.as_of) for dataset in CURATED]

    def publish_mart(name: str) -> tuple:
        if not (
            resume
            and lake.written_since(_mart_dataset(name), day.as_of, *input_write_times)
        ):
            try:
                mart_df = MARTS[name](day)
                lake.write(_mart_dataset(name, mart_df), day.as_of, mart_df)
            except Exception as exc:
                logger.error("could not publish %s: %s", name, exc)
                raise
            logger.info("published %s", name)
        return (
            name,
            _mart_dataset(name).partition(day.as_of),
            read_mart(lake, name, day.as_of).count(),
        )

    summary_rows = run_concurrently(
        lake.spark, *(partial(publish_mart, name) for name in mart_names)
    )
    return create_dataframe(lake.spark, summary_rows, PUBLISH_SUMMARY)


def list_published_marts(lake: Lake, as_of: date) -> list[str]:
    """Return the names of the marts published for a date."""
    return [
        name
        for name in MARTS
        if lake.finished_at(_mart_dataset(name), as_of) is not None
    ]


def read_mart(lake: Lake, name: str, as_of: DateLike) -> DataFrame:
    """Read the partition that :func:`publish_marts` wrote for a mart and date."""
    return lake.read(_mart_dataset(name), as_of)


def _mart_dataset(name: str, df: DataFrame | None = None) -> Dataset:
    schema = None if df is None else struct(df.schema, run_date=DATE)
    return Dataset(f"marts/{name}", schema, "run_date")
