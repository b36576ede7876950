"""Where each person lived when they bought, as a dimension with validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.scalars import pad_zip


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per stay: a longest run of a person's successive orders from one zip prefix.

    ``customers`` has every customer id. A null zip equals another one, and going back to
    an earlier zip begins a new stay. Orders without a purchase time and persons without
    an id are left out. City and state are those of the stay's first order.
    """
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", "customer_id", "order_purchase_timestamp")
    addresses = customers.where("customer_unique_id IS NOT NULL").select(
        "customer_id", "customer_unique_id", pad_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state")
    in_order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    zip_code = F.col("customer_zip_code_prefix")
    moved = F.lag(F.lit(1)).over(in_order).isNull() | ~zip_code.eqNullSafe(F.lag(zip_code).over(in_order))
    numbered = bought.join(addresses, "customer_id").withColumn("_moved", moved.cast("int")).withColumn(
        "stay", F.sum("_moved").over(in_order).cast("int"))
    first = F.min(F.struct("order_purchase_timestamp", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state"))
    stays = numbered.groupBy("customer_unique_id", "stay").agg(first.alias("first"), F.count(F.lit(1)).alias("orders"))
    return stays.select(
        "customer_unique_id", "stay", "first.customer_zip_code_prefix", "first.customer_city", "first.customer_state",
        F.col("first.order_purchase_timestamp").alias("valid_from"),
        F.lead("first.order_purchase_timestamp").over(Window.partitionBy("customer_unique_id").orderBy("stay")).alias("valid_to"),
        "orders")
