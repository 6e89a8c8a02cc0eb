"""Parsing and conversion of point-of-sale (POS) timestamps, independent of the session time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnLike, to_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_utc_timestamp(text: ColumnLike) -> Column:
    """Parse ``YYYY-MM-DD[(T| )HH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]]``, returning null for unparseable input.

    The time zone defaults to UTC and the time to midnight. The zone is made explicit because the cast would
    otherwise use the session time zone. Most POS terminals already include it, and their values are cast as is.
    """
    text = to_column(text)
    trimmed = F.trim(text)
    fast_path = F.when(text.endswith("Z") & _starts_with_year(text), text)
    return fast_path.when(
        _starts_with_year(trimmed), _with_timezone_suffix(trimmed)
    ).try_cast("timestamp")


def epoch_period(timestamp: ColumnLike, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def to_utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_period(timestamp, SECONDS_PER_DAY).cast("int"))


def truncate_to_utc_hour(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        epoch_period(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def to_local_timestamp(timestamp: ColumnLike, timezone: Column | str) -> Column:
    """Convert a timestamp to local time in ``timezone``, as a ``TIMESTAMP_NTZ`` with second precision."""
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_timestamp)


def get_timezone_names(spark: SparkSession) -> list[str]:
    """Return the time zone names Spark supports. Spark raises an error for any other name."""
    return (
        str(spark._jvm.java.time.ZoneId.getAvailableZoneIds().toString())
        .strip("[]")
        .split(", ")
    )


def month_start(day: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: ColumnLike) -> Column:
    """Return a sequential month index for computing differences in months."""
    return F.year(day) * 12 + F.month(day)


def _starts_with_year(text: Column) -> Column:
    """Check for a ``YYYY-`` prefix, rejecting year zero and values (e.g. time only) whose date a cast would infer."""
    return (F.instr(text, "-") == len("YYYY-")) & ~text.startswith("0000")


def _with_timezone_suffix(text: Column) -> Column:
    length = F.octet_length(text)
    has_offset = (length > len("YYYY-MM-DD HH:MM:SS")) & F.substring(text, -6, 1).isin(
        "+", "-"
    )
    suffix = F.when(text.endswith("Z") | has_offset, "").when(
        length == len("YYYY-MM-DD"), "T00:00:00Z"
    )
    return F.concat(text, suffix.otherwise("Z"))
