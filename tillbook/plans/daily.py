"""The daily pipeline: extract, curate, register and validate a single date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.dates import DateLike, as_date
from tillbook.operators import reports
from tillbook.operators.rfm import DAILY_RANK_ERROR
from tillbook.plans.audit import AuditError
from tillbook.plans.curate import curate
from tillbook.plans.extract import extract
from tillbook.sources.catalog import CuratedCatalog
from tillbook.sources.folder import SOURCE_TABLES, Source
from tillbook.sources.lake import (
    CURATE_LOG,
    CUSTOMER_RFM,
    EXTRACT_LOG,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
    Lake,
    raw_dataset,
)


def run_daily_pipeline(
    source: Source,
    lake: Lake,
    run_date: DateLike,
    namespace: str | None = None,
    rank_error: float = DAILY_RANK_ERROR,
    resume: bool = False,
) -> DataFrame:
    """Process one date from source extraction to catalog registration, and return its dashboard feed.

    The date is resolved once for all stages, so a run that crosses midnight still finds its own extract. With
    ``resume``, an interrupted run continues after the last table it completed.
    """
    day = as_date(run_date)
    catalog = CuratedCatalog(lake, namespace)
    if not (resume and _needs_curation(lake, day)):
        extract(source, lake, day, resume=resume)
    curate(lake, day, rank_error=rank_error, resume=resume)
    catalog.register()

    fact_table = catalog.table(ORDER_FACT)
    catalog_stats = (
        reports.count_rows_by_partition(fact_table)
        .filter(F.col("as_of_date") == day)
        .first()
    )
    stored_count = lake.read(ORDER_FACT, day).count()
    if (catalog_stats.row_count if catalog_stats else 0) != stored_count:
        raise AuditError(
            f"{catalog.name(ORDER_FACT)} does not show the {stored_count} orders stored for {day}"
        )
    return reports.build_dashboard(
        fact_table,
        catalog.table(CUSTOMER_RFM),
        catalog.table(LOCATION_PERFORMANCE),
        day,
    )


def _needs_curation(lake: Lake, day: date) -> bool:
    """Return whether the latest extract for a date completed and has not been curated since."""
    completion_times = [
        lake.finished_at(raw_dataset(table), day) for table in SOURCE_TABLES
    ]
    return all(completion_times) and lake.written_since(
        EXTRACT_LOG, day, lake.finished_at(CURATE_LOG, day), *completion_times
    )
