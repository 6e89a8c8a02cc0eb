"""Test helpers for building small source tables and comparing results."""

import math
from collections import Counter
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import schemas
from tillbook.dates import each_day
from tillbook.operators.orders import compute_order_revenue
from tillbook.queries.statements import expand_subqueries

AS_OF_DATE = date(2026, 3, 13)
STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
CALENDAR_SCHEMA = schemas.struct(
    date_key=schemas.DATE, is_holiday=schemas.BOOLEAN, holiday_name=schemas.STRING
)
TABLE_SCHEMAS = {
    "order_items": schemas.ORDER_ITEMS,
    "order_item_options": schemas.ORDER_OPTIONS,
    "order_items_delta": schemas.ORDER_ITEM_CHANGES,
    "order_item_options_delta": schemas.ORDER_OPTION_CHANGES,
    "date_dim": CALENDAR_SCHEMA,
    "restaurants": schemas.RESTAURANTS,
    "discount_campaigns": schemas.DISCOUNT_CAMPAIGNS,
}


def days_ago(days):
    return AS_OF_DATE - timedelta(days)


def item(
    order,
    line="a",
    *,
    user="u",
    restaurant="r",
    at=AS_OF_DATE,
    price="10",
    quantity=1,
    loyal=False,
    **others,
):
    return {
        "order_id": order,
        "lineitem_id": line,
        "user_id": user,
        "restaurant_id": restaurant,
        "creation_time_utc": f"{at}T12:00:00Z" if isinstance(at, date) else at,
        "item_price": None if price is None else Decimal(price),
        "item_quantity": quantity,
        "is_loyalty": loyal,
        **others,
    }


def option(order, line="a", *, price="1", quantity=1, **others):
    price = None if price is None else Decimal(price)
    return {
        "order_id": order,
        "lineitem_id": line,
        "option_price": price,
        "option_quantity": quantity,
        **others,
    }


def as_change_records(days_later, *rows):
    """Return the rows as change records extracted `days_later` days after the full load."""
    extract_date = AS_OF_DATE + timedelta(days_later)
    lineage = {
        "extract_date": extract_date,
        "extracted_at_utc": datetime.combine(extract_date, time(23, 55), timezone.utc),
    }
    return [{**row, **lineage} for row in rows]


def calendar(start_date, end_date, holidays=None):
    holidays = holidays or {}
    return [
        {
            "date_key": day,
            "is_holiday": day in holidays,
            "holiday_name": holidays.get(day),
        }
        for day in each_day(start_date, end_date)
    ]


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=schemas.ORDER_ITEMS):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_orders_df(spark, items, options=()):
    return compute_order_revenue(
        create_df(spark, items), create_df(spark, options, schemas.ORDER_OPTIONS)
    )


def write_source(folder, **tables):
    """Write the source tables as Parquet and return the folder path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def run_duckdb_query(folder, statement):
    """Run a SQL statement in DuckDB against a source folder, expanding any shared subqueries."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(name)
        return conn.sql(expand_subqueries(statement)).to_arrow_table()


def collect_as_dict(df: DataFrame, key, *columns):
    """Collect a DataFrame into a dict mapping a unique key to a column value or a tuple of values."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: itemgetter(*columns)(row) for row in rows}


def collect_as_multiset(df: DataFrame, *columns):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def assert_rows_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual, expected = (
        _normalize_for_comparison(result) for result in (actual, expected)
    )
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    if actual.equals(expected):
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), (actual_row, expected_row)


def get_file_metadata(lake, relative_path):
    """Map each file under a lake directory to its size and modification time."""
    files = Path(lake.path(relative_path).removeprefix("file:")).rglob("*")
    return {
        file: (file.stat().st_size, file.stat().st_mtime_ns)
        for file in files
        if file.is_file()
    }


def execute_and_get_plan_nodes(df):
    """Execute a query and return its physical plan nodes. The query must be planned with AQE disabled."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    nodes = []
    while stack:
        nodes.append(node := stack.pop())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def sum_shuffle_metric(df, metric="shuffleRecordsWritten"):
    return sum(
        node.metrics().apply(metric).value()
        for node in execute_and_get_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )


def get_scanned_paths(df):
    """Return the root paths read by the physical plan, with one entry per Parquet scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return [
        node.relation().location().rootPaths().mkString()
        for node in nodes
        if "Scan parquet" in node.nodeName()
    ]


def _normalize_for_comparison(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _is_close(ours, theirs):
    both_doubles = isinstance(ours, float) and isinstance(theirs, float)
    return math.isclose(ours, theirs, rel_tol=1e-13) if both_doubles else ours == theirs
