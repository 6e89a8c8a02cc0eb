"""Money arithmetic that is exact to the cent.

The curated tables declare money as ``double``. Every amount in this library is the double nearest to a whole
number of cents, and amounts are only ever added as whole cents. Doubles add whole numbers without error, so a
total depends neither on row order nor on partitioning, and equal amounts compare equal. That holds up to some
ten trillion currency units, about where a double stops resolving cents at all; an absurd price beyond it
loses its last digits instead of overflowing and failing the job. Unlike wide decimals, the sums stay on
primitive values inside generated code.

Only the lines of one order are added as decimals. There a mistyped line and its refund may each be far beyond
that range, and must still cancel without taking the cents of the other lines along.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnLike, to_column

MONEY_DECIMAL_TYPE = "decimal(26, 2)"


def to_cents(amount: ColumnLike) -> Column:
    """An amount as a whole number of cents."""
    return F.rint(to_column(amount) * 100.0)


def round_to_cents(amount: ColumnLike) -> Column:
    """Remove the floating-point residue from a sum, difference or whole multiple of amounts."""
    # Adding zero turns the -0.0 of a negative price times no units into 0.0.
    return to_cents(amount) / 100.0 + 0.0


def line_amount(price: ColumnLike, quantity: ColumnLike) -> Column:
    """Price times quantity; null if either is null."""
    return round_to_cents(to_column(price).cast("double") * to_column(quantity))


def decimal_line_amount_sql(price: str, quantity: str) -> str:
    """The SQL for price times quantity as a decimal, whatever their numeric types."""
    return f"try_cast(try_multiply({price} * 1BD, {quantity}) AS {MONEY_DECIMAL_TYPE})"


def to_decimal(amount: ColumnLike) -> Column:
    """An amount as a decimal."""
    return to_column(amount).try_cast(MONEY_DECIMAL_TYPE)


def exact_total(amount: ColumnLike) -> Column:
    """The decimal sum of a group's amounts; 0 if there are none."""
    return F.zeroifnull(F.sum(to_decimal(amount)))


def total_or_null(amount: ColumnLike, over: WindowSpec | None = None) -> Column:
    """Sum of the non-null amounts of a group, or of a window if ``over`` is given; null if there are none."""
    summed = F.sum(to_cents(amount))
    return (summed if over is None else summed.over(over)) / 100.0


def total(amount: ColumnLike, over: WindowSpec | None = None) -> Column:
    """As :func:`total_or_null`, but the total of nothing is 0."""
    return F.zeroifnull(total_or_null(amount, over))


def total_where(condition: ColumnLike, amount: ColumnLike) -> Column:
    """The total over those rows of a group that meet ``condition``."""
    return total(F.when(to_column(condition), to_column(amount)))
