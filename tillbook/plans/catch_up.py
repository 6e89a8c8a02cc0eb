"""Incremental update of the raw extract, curated tables and marts to a target date from daily changes."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillbook.dates import DateLike, as_date
from tillbook.operators.changes import (
    LINEAGE,
    apply_changes,
    arrived,
    changed_order_ids,
)
from tillbook.operators.rfm import DAILY_RANK_ERROR
from tillbook.plans.curate import curate, has_current_facts
from tillbook.plans.extract import extract
from tillbook.plans.marts import MARTS, publish_marts
from tillbook.sources.folder import ORDER_TABLES
from tillbook.sources.lake import (
    CURATE_LOG,
    EXTRACT_LOG,
    Lake,
    MissingPartitionError,
    raw_dataset,
)


def catch_up_lake(
    lake: Lake,
    changes: Mapping[str, DataFrame],
    through: DateLike,
    marts: Iterable[str] = tuple(MARTS),
    rank_error: float = DAILY_RANK_ERROR,
) -> DataFrame:
    """Merge each table's pending changes into the latest completed extract, then curate and publish the result.

    No source access is needed: the new extract is a full copy derived from the stored one, so every mart can read
    the raw rows its run log references. Earlier dates are not modified. Completed steps are skipped, so repeating
    the call resumes an interrupted run and is a no-op after a completed one. Returns the list of published marts.

    If the latest extract has been curated, only the changed orders are rebuilt; the rest are copied.
    """
    extract_dates = lake.finished_dates(EXTRACT_LOG)
    if not extract_dates:
        raise MissingPartitionError(
            f"{lake.root} has no finished extract to catch up from"
        )
    day = max(as_date(through), extract_dates[-1])
    if day > extract_dates[-1]:
        _extract_and_curate_day(lake, extract_dates[-1], changes, day, rank_error)
    elif lake.finished_at(CURATE_LOG, day) is None:
        curate(lake, day, rank_error=rank_error, resume=True)
    return publish_marts(lake, day, marts, resume=True)


def _extract_and_curate_day(
    lake: Lake,
    base_date: date,
    changes: Mapping[str, DataFrame],
    day: date,
    rank_error: float,
) -> None:
    """Extract and curate ``day`` from the ``base_date`` extract and subsequent changes."""
    source = _MergedExtractSource(lake, base_date, changes, day)
    # Tables written by an interrupted attempt are reused, and may reflect a different set of changes.
    is_resumed = any(
        lake.finished_at(raw_dataset(table), day) is not None for table in ORDER_TABLES
    )
    extract(source, lake, day, resume=True)
    changed_tables = [table for table in ORDER_TABLES if table in changes]
    facts_from = changed_orders = None
    if (
        changed_tables
        and not is_resumed
        and has_current_facts(lake, base_date, base_date)
    ):
        facts_from = base_date
        changed_orders = changed_order_ids(map(source.pending, changed_tables))
    curate(
        lake,
        day,
        rank_error=rank_error,
        resume=True,
        facts_from=facts_from,
        changed_orders=changed_orders,
    )


@dataclass
class _MergedExtractSource:
    """The source as of ``day``, reconstructed from the stored ``extracted_on`` extract and subsequent changes."""

    lake: Lake
    extracted_on: date
    changes: Mapping[str, DataFrame]
    day: date

    @property
    def database_schema(self) -> str:
        return (
            self.lake.read(EXTRACT_LOG, self.extracted_on)
            .first()
            .source_table.rpartition(".")[0]
        )

    def read(self, table: str) -> DataFrame:
        base_df = self.lake.read(raw_dataset(table), self.extracted_on)
        if table not in self.changes:
            return base_df.drop(*LINEAGE)
        return apply_changes(
            base_df, self._missing_from(base_df, table), self.extracted_on
        )

    def pending(self, table: str) -> DataFrame:
        """Return the change rows that :meth:`read` merges into a table."""
        return self._missing_from(
            self.lake.read(raw_dataset(table), self.extracted_on), table
        )

    def _missing_from(self, base_df: DataFrame, table: str) -> DataFrame:
        # An extract copied directly from the source has no changes applied yet, not even those from its own date.
        watermark = self.extracted_on if "version_date" in base_df.columns else None
        return arrived(self.changes[table], self.day, watermark)
