"""Backfill jobs that build many as-of dates from a single orders table."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillbook import schemas
from tillbook.dates import DateLike, as_date, distinct_dates
from tillbook.operators import segments, sketches
from tillbook.operators.locations import compute_location_history
from tillbook.operators.rfm import EXACT, MEASURES, build_customer_rfm
from tillbook.operators.snapshots import build_customer_snapshots
from tillbook.schemas import BIGINT, DATE, STRING, struct
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.lake import CUSTOMER_RFM, CUSTOMER_SNAPSHOT, Dataset, Lake
from tillbook.sources.scratch import materialize

# Each of these datasets stores its full history in one partition, keyed by the last date it covers.
LOCATION_HISTORY = Dataset(
    "curated/history/location_perf_history",
    struct(schemas.LOCATION_PERFORMANCE, through_date=DATE),
    "through_date",
)
LOCATION_REACH = Dataset(
    "curated/history/location_monthly_reach",
    struct(
        restaurant_id=STRING,
        month_start=DATE,
        orders=BIGINT,
        sketch=BinaryType(),
        through_date=DATE,
    ),
    "through_date",
)
SEGMENT_INTERVAL = struct(
    user_id=STRING,
    valid_from=DATE,
    valid_to=DATE,
    segment=STRING,
    previous_segment=STRING,
)


def backfill_snapshots(
    orders: DataFrame, lake: Lake, dates: Iterable[DateLike]
) -> DataFrame:
    """Write and return the customer snapshot for each date, overwriting only those partitions."""
    dates = distinct_dates(dates)
    lake.write_dates(CUSTOMER_SNAPSHOT, dates, build_customer_snapshots(orders, dates))
    return lake.read(CUSTOMER_SNAPSHOT, *dates)


def build_scoring_snapshots(orders: DataFrame, dates: Iterable[DateLike]) -> DataFrame:
    """Materialize snapshots for the dates, keeping only lifetime value and the columns needed for RFM scoring."""
    snapshots = build_customer_snapshots(orders, dates, windows=[90])
    return materialize(
        snapshots.select(
            "user_id", "as_of_date", "ltv_to_date", "loyalty_flag", *MEASURES.values()
        )
    )


def backfill_rfm(
    orders: DataFrame, lake: Lake, dates: Iterable[DateLike], rank_error: float = EXACT
) -> DataFrame:
    """Write and return the RFM table for each date, scored against that date's customers."""
    dates = distinct_dates(dates)
    lake.write_dates(
        CUSTOMER_RFM,
        dates,
        build_customer_rfm(build_scoring_snapshots(orders, dates), rank_error),
    )
    return lake.read(CUSTOMER_RFM, *dates)


def backfill_locations(
    orders: DataFrame, calendar: DataFrame, lake: Lake, through: DateLike
) -> DataFrame:
    """Write and return a single table of cumulative restaurant performance for every calendar day."""
    through = as_date(through)
    return lake.store(
        LOCATION_HISTORY, through, compute_location_history(orders, calendar, through)
    ).drop("through_date")


def write_location_reach(orders: DataFrame, lake: Lake, through: DateLike) -> DataFrame:
    """Write and return distinct-customer sketches per restaurant and month, which can be merged into any rollup."""
    through = as_date(through)
    return lake.store(
        LOCATION_REACH, through, sketches.build_monthly_reach(orders, through)
    ).drop("through_date")


class SegmentHistory:
    """Customer segments as validity intervals (SCD Type 2). Each day writes only customers whose segment changed."""

    def __init__(self, lake: Lake):
        folder = lake.path("curated/history/customer_segment_history")
        self.table = KeyedTable(
            lake.spark, folder, SEGMENT_INTERVAL, ["user_id", "valid_from"]
        )

    def start(self, daily_rfm: DataFrame, through: DateLike) -> None:
        """Initialize the history, if absent, from RFM rows for consecutive dates up to and including ``through``."""
        through = as_date(through)
        intervals = segments.build_validity_intervals(
            daily_rfm.filter(F.col("as_of_date") <= through)
        )
        self.table.create(through.toordinal(), intervals)

    def merge_day(self, rfm: DataFrame, day: DateLike) -> None:
        """Close and open intervals based on the next day's RFM rows. No-op if the day has already been merged."""
        day = as_date(day)
        if self.table.has(day.toordinal()):
            return
        latest_version = self.table.version()
        if (
            latest_version is not None
            and (expected_date := date.fromordinal(latest_version) + timedelta(1))
            != day
        ):
            raise ValueError(f"the segment history needs {expected_date} before {day}")
        self.table.upsert(
            day.toordinal(),
            segments.compute_interval_changes(self.table.read(), rfm, day),
        )

    def read(self) -> DataFrame:
        return self.table.read()
