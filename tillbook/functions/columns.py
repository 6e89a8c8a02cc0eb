"""Small general-purpose column builders."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def by_name(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and other special characters."""
    return F.col(f"`{name.replace('`', '``')}`")


def flag(condition: ColumnLike) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(to_column(condition), 1).otherwise(0)


def ratio_to_positive(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(
        to_column(denominator) > 0, to_column(numerator) / to_column(denominator)
    )


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into ``rows``, which must all map the same field names to columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
