"""Normalization of manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnLike


def normalize_menu_name(name: ColumnLike) -> Column:
    """Trim and lowercase an item or option name, returning null if the result is empty."""
    trimmed = F.trim(name)
    return F.when(trimmed != "", F.lower(trimmed))
