"""Fact tables of the star schema and a fixed-order preview of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.scalars import MONEY_TYPE, pack_id, parse_time, unpack_id
from ordermart.operators.keys import require_keys

FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_unique_id", "customer_city", "customer_state",
    "total_payment_value", "payment_types", "max_installments",
    "review_score", "review_comment_title", "delivery_days", "estimated_days",
    "is_late_delivery", "purchase_year", "purchase_month",
]


def delivery_measures(purchase: str, delivered: str, estimated: str) -> dict:
    """Day counts between calendar dates and the strict lateness flag."""
    return {
        "delivery_days": F.datediff(F.col(delivered), F.col(purchase)),
        "estimated_days": F.datediff(F.col(estimated), F.col(purchase)),
        "is_late_delivery": F.col(delivered) > F.col(estimated),
    }


def purchase_period(purchase: str = "order_purchase_timestamp") -> dict:
    return {"purchase_year": F.year(purchase), "purchase_month": F.month(purchase)}


def measure_orders(orders: DataFrame) -> DataFrame:
    """Orders with their delivery measures and purchase period."""
    measures = delivery_measures(
        "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    return orders.withColumns({**measures, **purchase_period()})


def fact_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per cleaned order whose customer id is among ``customers``.

    ``orders``, ``payments`` and ``reviews`` are all keyed by ``order_id``, so
    they are joined first and share one hash partitioning (no extra exchange);
    the buyer is joined last on ``customer_id`` (inner: unknown buyers drop).
    Ids are packed for that exchange, of which they are the larger part.
    """
    buyers = customers.select(
        *[pack_id(c).alias(c) for c in ("customer_id", "customer_unique_id")], "customer_city", "customer_state")
    by_order = orders.join(payments, "order_id", "left").join(reviews, "order_id", "left")
    joined = by_order.withColumns({c: pack_id(c) for c in ("order_id", "customer_id")}).join(buyers, "customer_id", "inner")
    joined = joined.withColumns({c: unpack_id(c) for c in ("order_id", "customer_id", "customer_unique_id")})
    return measure_orders(joined).select(*FACT_ORDER_COLUMNS)


def _describe_lines(lines: DataFrame, products: DataFrame | None, sellers: DataFrame) -> DataFrame:
    """Add product and seller attributes and the purchase period to lines that have their purchase time."""
    seller_cols = ["seller_city", "seller_state", "geolocation_lat", "geolocation_lng"]
    product_cols = [c for c in products.columns if c != "product_id"] if products is not None else []
    joined = lines.join(sellers.select("seller_id", *seller_cols), "seller_id", "left")
    if products is not None:
        joined = joined.join(products, "product_id", "left")
    return joined.withColumns(purchase_period()).select(
        *lines.columns, *product_cols, *seller_cols, "purchase_year", "purchase_month")


def _with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    order_cols = ["customer_id", "order_status", "order_purchase_timestamp"]
    return items.join(orders.select("order_id", *order_cols), "order_id", "left").select(*items.columns, *order_cols)


def fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame | None, sellers: DataFrame
) -> DataFrame:
    """One row per cleaned order line, with order, product and seller attributes.

    All three joins are left joins on dimension keys, so the line count never
    changes. Hot sellers or products on the line side are split by AQE's skew
    join handling; small dimensions are broadcast by AQE at run time. Without
    ``products`` the product columns are left out.

    Ids are packed while lines move between the joins. Sellers, the smallest of the
    three, come last, so their columns move only if they are too many to broadcast.
    """
    order_cols = ["customer_id", "order_status", "order_purchase_timestamp"]
    seller_cols = ["seller_city", "seller_state", "geolocation_lat", "geolocation_lng"]
    product_cols = [c for c in products.columns if c != "product_id"] if products is not None else []
    lines = items.withColumns({c: pack_id(c) for c in ("order_id", "product_id", "seller_id")})
    if products is not None:
        lines = lines.join(products.withColumn("product_id", pack_id("product_id")), "product_id", "left")
    # cleaned orders are already grouped by the order id as it is
    lines = lines.withColumn("order_id", unpack_id("order_id")).join(orders.select("order_id", *order_cols), "order_id", "left")
    found = sellers.select(pack_id("seller_id").alias("seller_id"), *seller_cols)
    lines = lines.join(found, "seller_id", "left").withColumns({c: unpack_id(c) for c in ("product_id", "seller_id")})
    return lines.withColumns(purchase_period()).select(
        *items.columns, *order_cols, *product_cols, *seller_cols, "purchase_year", "purchase_month")


def entered_lines(entries: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Manually entered rows as order lines, for orders that the shop's own tables lack.

    Rows without an order, product or seller id are left out, and so are rows whose order is
    among ``orders`` or ``items``. Repeats stay. Amounts become exact: the number's shortest
    decimal form rounded to cents, halves away from zero, or null if it is not finite or too
    large. Entries know no buyer and no shipping limit.
    """
    new = require_keys(entries, ["order_id", "product_id", "seller_id"])
    for known in (orders, items):
        new = new.join(known.select("order_id"), "order_id", "left_anti")
    new = new.withColumns({c: F.col(c).try_cast(MONEY_TYPE) for c in ("price", "freight_value")})
    return new.select(
        "order_id", F.col("order_item_id").cast("bigint").alias("order_item_id"), "product_id", "seller_id",
        F.lit(None).cast("string").alias("shipping_limit_date"), "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("item_total"),
        F.lit(None).cast("string").alias("customer_id"), "order_status",
        parse_time("order_purchase_timestamp").alias("order_purchase_timestamp"))


def fact_order_items_with_entries(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame, entries: DataFrame
) -> DataFrame:
    """The item fact with manually entered orders added; ``entered`` tells them apart.

    Both kinds of line are put together first, so products and sellers are looked up once
    and by the same rules; what an entry says about them is not used.
    """
    own = _with_orders(items, orders).withColumns(
        {"order_item_id": F.col("order_item_id").cast("bigint"), "entered": F.lit(False)})
    lines = own.unionByName(entered_lines(entries, items, orders).withColumn("entered", F.lit(True)))
    described = _describe_lines(lines, products, sellers)
    return described.select(*[c for c in described.columns if c != "entered"], "entered")


ITEM_PREVIEW_ORDER = [
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "shipping_limit_date",
]


def _numbered(df: DataFrame, fact: str, order: list[str], n: int) -> DataFrame:
    cols = [F.col(c).asc_nulls_last() for c in order]
    top = df.select(*order).orderBy(*cols).limit(n).withColumn("fact", F.lit(fact))
    # At most n rows reach this window, so one partition per fact is fine.
    w = Window.partitionBy("fact").orderBy(*cols)
    return top.withColumn("position", F.row_number().over(w))


def fact_preview(fact_orders_df: DataFrame, fact_items_df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each fact in a fixed order, numbered per fact.

    Each side is a top-n sort (TakeOrderedAndProject), never a full sort.
    """
    o = _numbered(fact_orders_df, "orders", ["order_id"], n).select(
        "fact",
        "position",
        "order_id",
        F.lit(None).cast("int").alias("order_item_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("seller_id"),
    )
    i = _numbered(fact_items_df, "order_items", ITEM_PREVIEW_ORDER, n).select(
        "fact", "position", "order_id", "order_item_id", "product_id", "seller_id"
    )
    return o.unionByName(i)
