"""Parse and clean raw order item and option rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.functions.times import to_utc_date, parse_utc_timestamp

LINE_KEY = ("order_id", "lineitem_id")
REQUIRED_ITEM_COLUMNS = (
    *LINE_KEY,
    "user_id",
    "restaurant_id",
    "creation_time_utc",
    "item_price",
    "item_quantity",
    "is_loyalty",
)
REQUIRED_OPTION_COLUMNS = (*LINE_KEY, "option_price", "option_quantity")


def has_line_key() -> Column:
    """Return a predicate that is true when both ``order_id`` and ``lineitem_id`` are non-null."""
    return F.col("order_id").isNotNull() & F.col("lineitem_id").isNotNull()


def parse_items(items: DataFrame) -> DataFrame:
    """Add ``creation_ts``, its UTC date ``order_date`` and ``item_revenue`` to every item row.

    The creation time may be a string, a timezone-naive timestamp in UTC, or a timezone-aware timestamp.
    """
    created = F.col("creation_time_utc")
    is_tz_aware = items.select(created).dtypes[0][1] == "timestamp"
    parsed = items.withColumn(
        "creation_ts",
        created if is_tz_aware else parse_utc_timestamp(created.cast("string")),
    )
    return parsed.withColumns(
        {
            "order_date": to_utc_date("creation_ts"),
            "item_revenue": money.line_amount("item_price", "item_quantity"),
        }
    )


def parse_options(options: DataFrame) -> DataFrame:
    """Add ``option_revenue`` and ``is_discount_option`` to every option row.

    A discount is an option with a negative price, regardless of quantity.
    """
    return options.withColumns(
        {
            "option_revenue": money.line_amount("option_price", "option_quantity"),
            "is_discount_option": flag(F.col("option_price") < 0),
        }
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Return parsed item rows that have a complete line key. Duplicates are kept."""
    return parse_items(items.filter(has_line_key()))


def clean_options(options: DataFrame) -> DataFrame:
    """Return parsed option rows that have a complete line key, including orphans with no matching line item."""
    return parse_options(options.filter(has_line_key()))
