"""Declared schemas of the source tables, the curated tables and the run logs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
PRICE = DecimalType(10, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a table is missing a required column or does not match its declared schema."""


def struct(base: Iterable[StructField] = (), /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns``."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


ORDER_ITEMS = struct(
    order_id=BIGINT,
    lineitem_id=STRING,
    user_id=STRING,
    restaurant_id=STRING,
    creation_time_utc=STRING,
    item_price=PRICE,
    item_quantity=INT,
    is_loyalty=BOOLEAN,
    loyalty_card=STRING,
    item_category=STRING,
    item_name=STRING,
    item_note=STRING,
)
ORDER_OPTIONS = struct(
    order_id=BIGINT,
    lineitem_id=STRING,
    option_price=PRICE,
    option_quantity=INT,
    option_name=STRING,
)
ORDER_ITEM_CHANGES = struct(ORDER_ITEMS, extract_date=DATE, extracted_at_utc=TIMESTAMP)
ORDER_OPTION_CHANGES = struct(
    ORDER_OPTIONS, extract_date=DATE, extracted_at_utc=TIMESTAMP
)
RESTAURANTS = struct(
    restaurant_id=STRING,
    time_zone=STRING,
    opened_on=DATE,
    closed_on=DATE,
    paused_from=DATE,
    paused_to=DATE,
)
DISCOUNT_CAMPAIGNS = struct(
    user_id=STRING, sent_on=DATE, offer=STRING, held_out=BOOLEAN
)

ORDER_REVENUE = struct(
    order_id=BIGINT,
    user_id=STRING,
    restaurant_id=STRING,
    order_date=DATE,
    order_loyalty_flag=INT,
    gross_item_revenue=DOUBLE,
    lineitems_count=BIGINT,
    option_revenue=DOUBLE,
    has_discount=INT,
    net_order_revenue=DOUBLE,
)
ORDER_FACT = struct(ORDER_REVENUE, as_of_date=DATE)
CUSTOMER_SNAPSHOT = struct(
    user_id=STRING,
    ltv_to_date=DOUBLE,
    orders_to_date=BIGINT,
    last_order_date=DATE,
    loyal_orders_to_date=BIGINT,
    days_since_last_order=INT,
    spend_last_30d=DOUBLE,
    orders_last_30d=BIGINT,
    spend_last_60d=DOUBLE,
    orders_last_60d=BIGINT,
    spend_last_90d=DOUBLE,
    orders_last_90d=BIGINT,
    loyalty_flag=INT,
    as_of_date=DATE,
)
CUSTOMER_RFM = struct(
    user_id=STRING,
    recency_days=INT,
    frequency_90d=BIGINT,
    monetary_90d=DOUBLE,
    loyalty_flag=INT,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    segment=STRING,
    as_of_date=DATE,
)
LOCATION_PERFORMANCE = struct(
    restaurant_id=STRING,
    revenue_to_date=DOUBLE,
    orders_to_date=BIGINT,
    aov_to_date=DOUBLE,
    loyalty_order_share=DOUBLE,
    discounted_orders_to_date=BIGINT,
    as_of_date=DATE,
)

EXTRACT_LOG = struct(
    source_table=STRING, row_count=BIGINT, target_path=STRING, extract_date=STRING
)
CURATE_LOG = struct(dataset=STRING, path=STRING, extract_date=DATE, as_of_date=DATE)


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing all missing required columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select only the columns of ``schema``, in order, and cast them to their declared types."""
    require_columns(df, schema.names, table)
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )
