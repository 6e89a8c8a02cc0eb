"""Spark expressions for text spans. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``match`` for the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Spark only reports the position of the first match, so offsets are
    computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(F.size(matches) > 0, F.zip_with(matches, ends, _span)).otherwise(
            F.array()
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array.

    Uses recursive doubling (a Hillis-Steele scan), because appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda total, i: total + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
        )

    return evaluate_once(numbers, scan)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _span(match: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")
    )
