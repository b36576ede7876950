"""Orders as nested documents for lookup and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.scalars import parse_money, parse_score, parse_time


def _per_order(rows: DataFrame, name: str, fields: list) -> DataFrame:
    """All rows of an order in one array, sorted by their fields from left to right, nulls first."""
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def order_documents(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per order with its buyer and arrays of its lines, payments and reviews.

    ``payments`` and ``reviews`` are raw rows; reviews without an id are left out. An
    order without such rows has an empty array. Repeated rows stay repeated, and text
    stays exactly as stored. The three arrays and the orders share one partitioning.
    """
    categories = products.select("product_id", "product_category_name_english")
    lines = _per_order(items.join(categories, "product_id", "left"), "lines", [
        "order_item_id", "product_id", "seller_id", "product_category_name_english", "price", "freight_value"])
    paid = _per_order(payments.where("order_id IS NOT NULL"), "payments", [
        "payment_sequential", "payment_type", "payment_installments", parse_money("payment_value").alias("payment_value")])
    reviewed = _per_order(reviews.where("order_id IS NOT NULL AND review_id IS NOT NULL"), "reviews", [
        parse_time("review_creation_date").alias("review_creation_date"), "review_id",
        parse_score("review_score").alias("review_score"), "review_comment_title", "review_comment_message"])
    buyers = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    joined = orders.select("order_id", "order_status", "order_purchase_timestamp", "customer_id")
    for rows in (lines, paid, reviewed):
        joined = joined.join(rows, "order_id", "left")
    return joined.join(buyers, "customer_id", "left").select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        *[F.coalesce(name, F.array()).alias(name) for name in ("lines", "payments", "reviews")])


def write_documents(documents: DataFrame, path: str) -> None:
    """One JSON document per line. Null fields are left out."""
    documents.write.json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
