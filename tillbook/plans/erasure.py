"""The retention job: erase the PII of long-inactive customers and keep their sales as guest orders."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import by_name
from tillbook.operators.rfm import DAILY_RANK_ERROR
from tillbook.operators.sparse import sparse_join
from tillbook.plans import history, marts
from tillbook.plans.archive import RawArchive
from tillbook.plans.audit import AuditError
from tillbook.plans.curate import curate, has_current_facts
from tillbook.plans.scoring import CUSTOMER_SCORES
from tillbook.session import run_concurrently
from tillbook.sources.folder import ITEMS
from tillbook.sources.lake import (
    CURATE_LOG,
    CUSTOMER_RFM,
    CUSTOMER_SNAPSHOT,
    ORDER_FACT,
    Dataset,
    Lake,
    raw_dataset,
)
from tillbook.sources.scratch import Workspace

PII_COLUMNS = ("user_id", "loyalty_card", "item_note")
# During a run, _erasure/ holds the customers to erase and the staged partitions. All are truncated after use.
PENDING_CUSTOMERS = Dataset("_erasure/customers")


def erase_inactive_customers(
    lake: Lake, retention_days: int, rank_error: float = DAILY_RANK_ERROR
) -> int:
    """Erase customers who have been inactive for more than ``retention_days`` as of the latest curated snapshot.

    The PII columns of their item rows are nulled on every raw and archived date, their scores are deleted, and all
    curated, published and backfilled dates are rebuilt. Returns the number of customers. At the end, every table
    under the root is scanned for their IDs, and an ``AuditError`` lists any folders that still contain one, such as
    streaming tables. If a run is interrupted or fails, the next run completes it for the same customers.
    """
    curated_dates = lake.finished_dates(CURATE_LOG)
    if not curated_dates or retention_days < 0:
        raise ValueError(
            "erasing needs a curated date, and a retention that is not negative"
        )
    latest_date = curated_dates[-1]
    if not _has_rows(lake, PENDING_CUSTOMERS, latest_date):
        inactive = lake.read(CUSTOMER_SNAPSHOT, latest_date).filter(
            F.col("days_since_last_order") > retention_days
        )
        lake.write(
            PENDING_CUSTOMERS,
            latest_date,
            inactive.select("user_id").dropna().distinct(),
        )
    erased = lake.read(PENDING_CUSTOMERS, latest_date)
    if not (erased_count := erased.count()):
        return 0

    archive = RawArchive(lake, ITEMS)
    for dataset in (archive.extracts, archive.history):
        _recover_staged_partitions(lake, dataset)
    extract_dates = {
        day: lake.read(CURATE_LOG, day).first().extract_date for day in curated_dates
    }
    current_fact_dates = [
        day for day in curated_dates if has_current_facts(lake, day, extract_dates[day])
    ]

    def rebuild(day: date, changed_orders: DataFrame | None) -> None:
        curate(lake, extract_dates[day], day, rank_error, changed_orders=changed_orders)
        if mart_names := marts.list_published_marts(lake, day):
            marts.publish_marts(lake, day, mart_names)

    with Workspace() as workspace:
        lookup_tasks = (
            partial(workspace.store, _find_affected_orders(lake, day, erased))
            for day in current_fact_dates
        )
        changed_by_date = dict(
            zip(current_fact_dates, run_concurrently(lake.spark, *lookup_tasks))
        )
        # An order's user_id comes from one of its lines, so these extracts are known to contain an erased customer.
        affected_extracts = {
            extract_dates[day]
            for day, orders in changed_by_date.items()
            if not orders.isEmpty()
        }
        run_concurrently(
            lake.spark,
            partial(_anonymize_archive, archive, erased),
            *(
                partial(
                    _anonymize_raw_items, lake, day, erased, day in affected_extracts
                )
                for day in lake.finished_dates(raw_dataset(ITEMS))
            ),
            *(
                partial(_delete_customer_scores, lake, dataset, erased)
                for dataset in CUSTOMER_SCORES
            ),
        )
        run_concurrently(
            lake.spark,
            *(partial(rebuild, day, changed_by_date.get(day)) for day in curated_dates),
        )
    for dataset, backfill in (
        (CUSTOMER_SNAPSHOT, history.backfill_snapshots),
        (CUSTOMER_RFM, history.backfill_rfm),
    ):
        if backfilled_dates := sorted(
            set(lake.finished_dates(dataset)) - set(curated_dates)
        ):
            backfill(lake.read(ORDER_FACT, latest_date), lake, backfilled_dates)

    if folders := find_folders_with_customers(lake, erased):
        raise AuditError(f"erased customers are still named in: {', '.join(folders)}")
    _truncate_partition(lake, PENDING_CUSTOMERS, latest_date)
    return erased_count


def find_folders_with_customers(lake: Lake, customers: DataFrame) -> list[str]:
    """Return the folders under the lake root whose ``user_id`` column contains any of the materialized ``customers``."""
    reader = lake.spark.read.schema("user_id string").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    matches = sparse_join(
        reader.parquet(lake.root).select("user_id", folder),
        customers,
        ["user_id"],
        "semi",
    )
    return sorted(
        row.folder.removeprefix(f"{lake.root}/")
        for row in matches.select("folder").distinct().collect()
    )


def _find_affected_orders(lake: Lake, day: date, erased: DataFrame) -> DataFrame:
    """Return the IDs of orders changed by the erasure.

    An order takes the minimum ``user_id`` of its lines, so erasing any other ID leaves it unchanged.
    """
    orders = lake.read(ORDER_FACT, day).select("order_id", "user_id")
    return sparse_join(orders, erased, ["user_id"], "semi").select("order_id")


def _anonymize_raw_items(
    lake: Lake, day: date, erased: DataFrame, known_affected: bool
) -> None:
    items = lake.read(raw_dataset(ITEMS), day)
    if known_affected or not _redact_pii(items, erased).isEmpty():
        _replace_partition(
            lake, raw_dataset(ITEMS), day, _redact_pii(items, erased, "left")
        )


def _anonymize_archive(archive: RawArchive, erased: DataFrame) -> None:
    archive.revise(
        partial(_redact_pii, erased=erased),
        partial(_replace_partition, archive.lake, archive.history),
    )


def _delete_customer_scores(lake: Lake, dataset: Dataset, erased: DataFrame) -> None:
    if days := lake.finished_dates(dataset):
        with Workspace() as workspace:
            retained_scores = workspace.store(
                sparse_join(lake.read(dataset, *days), erased, ["user_id"], "anti")
            )
            lake.write_dates(dataset, days, retained_scores)


def _redact_pii(items: DataFrame, erased: DataFrame, how: str = "inner") -> DataFrame:
    """Return the erased customers' item rows with PII nulled. A left join also returns all other rows unchanged."""
    flagged = sparse_join(
        items, erased.withColumn("_erased", F.lit(True)), ["user_id"], how
    )
    redacted_columns = {
        name: F.when(F.isnull("_erased"), F.col(name))
        for name in items.columns
        if name in PII_COLUMNS
    }
    return flagged.withColumns(redacted_columns).select(*map(by_name, items.columns))


def _replace_partition(
    lake: Lake, dataset: Dataset, day: date, rows: DataFrame
) -> None:
    """Stage the new rows in the lake before overwriting the partition, so an interruption cannot lose data."""
    staged = lake.store(_staging_dataset(dataset), day, rows)
    lake.record_origin(_staging_dataset(dataset), day, {"replaces": dataset.folder})
    lake.write(dataset, day, staged)
    _truncate_partition(lake, _staging_dataset(dataset), day)


def _recover_staged_partitions(lake: Lake, dataset: Dataset) -> None:
    """Complete any partition overwrite left unfinished by an interrupted run."""
    staging = _staging_dataset(dataset)
    for day in lake.finished_dates(staging):
        if lake.origin(staging, day):
            if lake.finished_at(dataset, day) is None:
                lake.write(dataset, day, lake.read(staging, day))
            _truncate_partition(lake, staging, day)


def _staging_dataset(dataset: Dataset) -> Dataset:
    return Dataset(f"_erasure/{dataset.folder}", date_column=dataset.date_column)


def _has_rows(lake: Lake, dataset: Dataset, day: date) -> bool:
    return (
        lake.finished_at(dataset, day) is not None
        and not lake.read(dataset, day).isEmpty()
    )


def _truncate_partition(lake: Lake, dataset: Dataset, day: date) -> None:
    lake.write(dataset, day, lake.spark.range(0))
