"""Raw input contracts and a reader that checks and types them by column name.

Raw tables land as one Parquet dataset per table under a root folder
(``{root}/{name}.parquet``). Columns are bound by name and cast to the declared
type; unknown extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Declared column types of the raw marketplace tables. Times and money arrive as
# text and are parsed by the cleaning jobs, so bad cells survive the read.
RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", S), ("freight_value", S),
    ),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", S),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "shop_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S),
    ),
    "zip_geo": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "merged_entries": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("seller_city", S), ("seller_state", S), ("seller_zip_code_prefix", L),
        ("price", D), ("freight_value", D), ("payment_type", S),
        ("payment_installments", D), ("payment_value", D),
        ("product_category_name", S), ("product_weight_g", D),
        ("product_length_cm", D), ("order_status", S),
        ("order_purchase_timestamp", S), ("review_score", D),
    ),
    "entry_submissions": _schema(
        ("submission_id", L), ("submitted_at", TimestampNTZType()),
        ("seller_id", S), ("seller_city", S), ("seller_state", S), ("order_id", S),
        ("product_id", S), ("price", S), ("freight_value", S), ("payment_type", S),
        ("payment_installments", S), ("payment_value", S), ("product_weight_g", S),
        ("product_length_cm", S), ("order_status", S), ("review_score", S),
        ("coupon_code", S),
    ),
}

# The nine inputs of the star-schema build.
STAR_INPUTS = (
    "shop_orders", "shop_customers", "order_lines", "shop_products",
    "order_payments", "order_reviews", "shop_sellers", "zip_geo", "category_names",
)


class MissingColumnError(ValueError):
    """A raw table lacks a column its contract requires."""


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by name, cast them, keep extras last.
    A cell that its type cannot hold becomes null."""
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{table} lacks column(s): {', '.join(missing)}")
    known = {f.name for f in schema.fields}
    typed = [
        (F.col(f.name) if df.schema[f.name].dataType == f.dataType
         else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in known]
    return df.select(*typed, *extra)


# Raw tables whose text fields may hold quoted line breaks when landed as CSV.
FREE_TEXT_TABLES = frozenset({"order_reviews"})


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared column types.

    ``fmt='csv'`` reads headered CSV landed as ``{root}/{name}.csv`` (a file or
    a folder of files), binding columns by header name.
    """
    schema = RAW_SCHEMAS.get(name)
    if fmt == "csv":
        from ordermart.sources.files import read_csv_typed

        if schema is None:
            raise MissingColumnError(f"no declared columns for {name}")
        return read_csv_typed(
            spark, table_path(root, name, "csv"), schema, multi_line=name in FREE_TEXT_TABLES, table=name
        )
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema, name) if schema is not None else df


class RawTables:
    """Lazy accessor for the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.fmt)
