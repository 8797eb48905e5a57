"""The nine raw marketplace sources: declared schemas and readers.

Raw tables are stored as Parquet, one dataset per source, named after the
table (``raw_orders``, ...).  Reading always applies the declared schema so the
types downstream never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "raw_customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "raw_order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "raw_order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "raw_order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "raw_products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "raw_sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "raw_category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Order changes that arrive after the load: when, in which order they were sent, and the whole order as it then stood.
ORDER_CHANGES_SCHEMA = _schema(
    ("change_id", T.LongType()),
    ("arrived_at", _TS),
    *((f.name, f.dataType) for f in RAW_SCHEMAS["raw_orders"].fields),
)

# Sources whose quoted text fields may span lines.  Only those are parsed with
# multiLine, because a multi-line CSV file cannot be split across tasks.
MULTILINE_SOURCES = frozenset({"raw_order_reviews"})


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order changes with their declared schema."""
    return spark.read.schema(ORDER_CHANGES_SCHEMA).parquet(table_path(folder, "raw_order_changes"))


class RawTables:
    """Lazy accessors for the raw tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        key = name if name.startswith("raw_") else f"raw_{name}"
        if key not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self.table(key)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)
