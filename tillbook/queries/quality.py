"""Data quality queries for the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import households, locations, menu, quality, rfm, tills
from tillbook.plans.screening import validate_and_quarantine
from tillbook.queries.inputs import (
    AS_OF,
    open_lake,
    load_order_lines,
    load_orders,
    load_customer_snapshot,
)
from tillbook.sources.folder import SOURCE_TABLES, FolderSource


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every source column: null, blank and distinct counts, and maximum string length.

    One row per table and column. Run it on a new or changed source before relying on the curated metrics. Distinct
    counts are exact, and a string is blank if it is empty or all spaces.
    """
    source = FolderSource(spark, folder)
    return quality.profile_columns(
        {table: source.read(table) for table in SOURCE_TABLES}
    )


def quarantine_raw_rows(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write the order rows as accepted or quarantined, and return every invalid row with its reason.

    One row per invalid row. ``dropped`` rows are silently discarded during curation because they have a missing id
    or no matching order. The others are kept despite an unknown line, an unparseable timestamp or a missing amount.
    """
    source = FolderSource(spark, folder)
    return validate_and_quarantine(
        source.items, source.options, open_lake(spark, root), day
    )


def revenue_reconciliation(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile source row counts and revenue by outcome: reported, undated, future-dated or dropped.

    One row per table and outcome. It explains why the source, the dashboard's headline and the restaurant table show
    three different totals. Each row inherits the outcome of its order.
    """
    source = FolderSource(spark, folder)
    return quality.revenue_reconciliation(source.items, source.options, as_of)


def order_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose lines have conflicting customer, restaurant, date or loyalty values.

    One row per conflicting order. The fact table keeps one value per attribute. The ``*_values`` columns count the
    distinct values, and ``item_revenue`` is the revenue affected.
    """
    return quality.find_attribute_conflicts(FolderSource(spark, folder).items)


def repeated_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order lines and the excess revenue that they add.

    One row per duplicated line. The fact table counts every copy. ``excess_revenue`` is the amount removed if only
    the largest were kept; ``versions`` above 1 means that the duplicates differ in price or quantity.
    """
    return quality.find_duplicate_lines(FolderSource(spark, folder).items)


def order_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose value is an outlier for their restaurant.

    One row per outlier. An order is ``high`` or ``low`` beyond three interquartile ranges from the exact quartiles.
    Review these, since one mistyped quantity can make a customer a VIP or inflate a restaurant's average.
    """
    return quality.find_order_value_outliers(load_orders(spark, folder))


def location_feed_gaps(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find gaps of three or more consecutive days in a restaurant's order feed.

    One row per gap. Either the restaurant was closed or its data is missing. An ``ongoing`` gap extends to ``as_of``;
    the period before a restaurant's first order does not count as a gap.
    """
    return locations.find_feed_gaps(
        load_order_lines(spark, folder), FolderSource(spark, folder).calendar, as_of
    )


def location_unusual_days(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each restaurant's daily order volume with its weekday baseline, and flag anomalies.

    One row per day and restaurant or chain. Detects feed problems that leave no gap: a partial feed shows as a
    ``slump``, at least at chain level, and a duplicated feed as ``resent``. Holidays are not scored.
    """
    source = FolderSource(spark, folder)
    return locations.detect_volume_anomalies(source.items, source.calendar, as_of)


def price_entry_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose price is an outlier for their item, with the revenue impact.

    One row per flagged item row. A price is flagged at a factor of five above or below the item's most frequent
    price. The usual cause is a misplaced decimal point.
    """
    return menu.find_price_outliers(FolderSource(spark, folder).items)


def double_submitted_orders(
    spark: SparkSession, folder: str, minutes: int = 10
) -> DataFrame:
    """Find orders that were likely resubmitted under a new id within minutes, and the excess revenue.

    One row per group of suspected duplicates. Orders are matched on customer, restaurant, row count and item
    revenue. A shared kiosk account can produce such orders legitimately, so matches may be false positives.
    """
    return tills.find_duplicate_submissions(FolderSource(spark, folder).items, minutes)


def location_voids_and_refunds(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each restaurant's monthly voided, free and refunded lines with the whole chain.

    One row per restaurant and month. Many adjusted lines suggest a faulty POS terminal, untrained staff or theft. A
    ``surprise`` above 3 is unlikely to be due to chance.
    """
    return tills.summarize_voids_and_refunds(FolderSource(spark, folder).items, as_of)


def split_account_audit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find duplicate customer accounts whose ids differ only in case or leading and trailing spaces.

    One row per customer with duplicate accounts. The curated tables treat each id variant as a separate customer.
    ``ltv_elsewhere`` is the lifetime value recorded under ids other than the primary one.
    """
    return households.find_duplicate_accounts(
        rfm.with_rfm(load_customer_snapshot(spark, folder, as_of))
    )
