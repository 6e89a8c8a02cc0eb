"""Helpers for join keys that are nullable (guests have a null id) or have mismatched types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def coerce_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to the common types a join would use, so equal keys hash identically on both sides."""
    combined_keys = left.select(*keys).union(right.select(*keys))
    return [F.col(field.name).cast(field.dataType) for field in combined_keys.schema]
