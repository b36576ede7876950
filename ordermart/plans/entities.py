"""Cleaning jobs: one function per raw table, each returning a cleaned DataFrame.

The rules are the marketplace's own: required keys, one row per key chosen the
same way on every run, parsed times, exact money and a Unicode-aware city and
state normalisation. Cleaned customers, products and sellers are the dimension
tables of the star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.scalars import (
    MONEY_TYPE,
    normalise_city,
    normalise_state,
    pad_zip,
    parse_money,
    parse_score,
    parse_time,
)
from ordermart.operators.keys import keep_lowest_per_key, require_keys
from ordermart.operators.lookup import join_lookup

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders naming an order and a customer, one row per order, times parsed.

    Among an order's rows the one whose remaining columns, compared as raw text
    in column order, are lowest wins (nulls last); exact repeats are one row.
    Purchase, delivery and estimate times become timestamps without zone, or
    null when the text is not a real ``yyyy-MM-dd HH:mm:ss`` instant.
    """
    kept = keep_lowest_per_key(require_keys(orders, ["order_id", "customer_id"]), ["order_id"])
    return kept.withColumns({c: parse_time(c) for c in ORDER_TIMES})


def _customers_one_per_id(customers: DataFrame) -> DataFrame:
    return keep_lowest_per_key(require_keys(customers, ["customer_id"]), ["customer_id"])


def _normalise_customer_place(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {
            "customer_city": normalise_city("customer_city"),
            "customer_state": normalise_state("customer_state"),
        }
    )


def clean_customers(customers: DataFrame, keep_repeat: bool = False) -> DataFrame:
    """One row per customer id and then per person (``customer_unique_id``).

    A person keeps the lowest of their customer ids; rows without a person id
    count as one person. ``keep_repeat=True`` skips that second pass, so every
    customer id of a repeat buyer stays and no order loses its buyer.
    """
    one = _customers_one_per_id(customers)
    if not keep_repeat:
        one = keep_lowest_per_key(one, ["customer_unique_id"], order_by=["customer_id"])
    return _normalise_customer_place(one)


def clean_order_items(items: DataFrame, money_type=MONEY_TYPE) -> DataFrame:
    """Order lines naming an order, product and seller; money typed; line total.

    Repeated lines stay (no shuffle at all: a filter and a projection).
    """
    kept = require_keys(items, ["order_id", "product_id", "seller_id"])
    typed = kept.withColumns(
        {"price": parse_money("price", money_type), "freight_value": parse_money("freight_value", money_type)}
    )
    return typed.withColumn("item_total", F.col("price") + F.col("freight_value"))


def clean_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """One row per product with its English category name (null when unlisted)."""
    one = keep_lowest_per_key(require_keys(products, ["product_id"]), ["product_id"])
    lookup = category_names.select("product_category_name", "product_category_name_english")
    joined = join_lookup(one, lookup, "product_category_name", "left")
    return joined.select(*one.columns, "product_category_name_english")


def clean_payments(payments: DataFrame, money_type=MONEY_TYPE) -> DataFrame:
    """One row per order: total paid, sorted set of payment types, most instalments.

    Repeated payment rows count again. Partial aggregation runs map-side, so an
    order with many payments is reduced before the shuffle.
    """
    kept = require_keys(payments, ["order_id"]).withColumn(
        "payment_value", parse_money("payment_value", money_type)
    )
    return kept.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.sort_array(F.collect_set("payment_type")).alias("payment_types"),
        F.max("payment_installments").cast("int").alias("max_installments"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per order: the best whole-number score and one review title.

    The title is that of the lowest review id (lowest title, nulls first, among
    its rows), so score and title may come from different reviews.
    """
    kept = require_keys(reviews, ["review_id", "order_id"]).withColumn(
        "review_score", parse_score("review_score")
    )
    first = F.min(F.struct("review_id", "review_comment_title"))
    return kept.groupBy("order_id").agg(
        F.max("review_score").alias("review_score"),
        first.getField("review_comment_title").alias("review_comment_title"),
    )


def geo_point_per_zip(geo: DataFrame) -> DataFrame:
    """One point per zip prefix (padded to five digits): the row with the lowest
    latitude, then longitude, nulls last. Both values come from the same row."""
    zip_col = "geolocation_zip_code_prefix"
    padded = require_keys(geo, [zip_col]).select(
        pad_zip(zip_col).alias(zip_col), "geolocation_lat", "geolocation_lng"
    )
    return keep_lowest_per_key(padded, [zip_col], order_by=["geolocation_lat", "geolocation_lng"])


def clean_sellers(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per seller with its zip padded and the coordinates of that zip."""
    one = keep_lowest_per_key(require_keys(sellers, ["seller_id"]), ["seller_id"])
    one = one.withColumn("seller_zip_code_prefix", pad_zip("seller_zip_code_prefix"))
    points = geo_point_per_zip(geo).withColumnRenamed(
        "geolocation_zip_code_prefix", "seller_zip_code_prefix"
    )
    joined = one.join(points, "seller_zip_code_prefix", "left")
    return joined.select(*one.columns, "geolocation_lat", "geolocation_lng")
