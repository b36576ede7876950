"""Where raw rows and money end up: what reaches the order fact, and what each line was paid."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.functions.scalars import parse_money

CENTS = DecimalType(38, 0)
# Tables that belong to an order, and the keys without which cleaning drops a row.
ORDER_TABLES = {
    "shop_orders": ("order_id", "customer_id"),
    "order_lines": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id", "order_id"),
}


def _order_fates(orders: DataFrame, customers: DataFrame, kept_customers: DataFrame) -> DataFrame:
    """Per cleaned order, whether the order fact has it and why not."""
    kept = kept_customers.select("customer_id", F.lit(True).alias("_kept"))
    buyers = customers.select("customer_id", F.lit(True).alias("_known")).join(kept, "customer_id", "left")
    fate = F.when(F.col("_known").isNull(), "no_customer").when(F.col("_kept").isNull(), "repeat_buyer").otherwise("in_fact")
    return orders.select("order_id", "customer_id").join(buyers, "customer_id", "left").select("order_id", fate.alias("fate"))


def order_fact_reconciliation(
    raw: dict[str, DataFrame], orders: DataFrame, customers: DataFrame, kept_customers: DataFrame
) -> DataFrame:
    """Rows and amounts per raw table and fate on the way to the order fact.

    ``raw`` holds the tables of ``ORDER_TABLES``. ``customers`` has every customer id and
    ``kept_customers`` one per person. Rows are counted per order before they meet the
    orders, so an order with very many rows, and all rows without a key, travel as one.
    """
    amounts = {
        "order_lines": parse_money("price") + parse_money("freight_value"),
        "order_payments": parse_money("payment_value"),
    }
    parts = []
    for table, keys in ORDER_TABLES.items():
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        amount = amounts.get(table, F.lit(None)).cast("decimal(19,2)")
        parts.append(raw[table].select(F.lit(table).alias("table_name"), F.when(keyed, F.col("order_id")).alias("order_id"), amount.alias("amount")))
    per_order = reduce(DataFrame.unionByName, parts).groupBy("table_name", "order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))

    fate = F.when(F.col("order_id").isNull(), "null_key").otherwise(F.coalesce("fate", F.lit("no_order")))
    # cleaning keeps one row of each order
    spare = F.when((F.col("table_name") == "shop_orders") & F.col("order_id").isNotNull(), F.col("rows") - 1).otherwise(0)
    found = per_order.join(_order_fates(orders, customers, kept_customers), "order_id", "left").select("table_name", F.explode(F.array(
        F.struct(fate.alias("fate"), (F.col("rows") - spare).alias("rows"), F.col("amount").alias("amount")),
        F.struct(F.lit("superseded").alias("fate"), spare.alias("rows"), F.lit(None).cast("decimal(29,2)").alias("amount")),
    )).alias("part")).where("part.rows > 0")
    return found.groupBy("table_name", F.col("part.fate").alias("fate")).agg(
        F.sum("part.rows").alias("raw_rows"), F.sum("part.amount").cast("decimal(29,2)").alias("amount"))


def _quotient(value: Column, by: Column) -> Column:
    """Whole-number division of decimals of any size."""
    return ((value - value % by) / by).cast(CENTS)


def line_payment_allocation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order paid, spread over its lines in proportion to their totals, exact to the cent.

    Lines without a positive total weigh nothing, unless no line of the order has one:
    then all weigh the same. Cents left by rounding down go to the lines that lost most,
    and on a tie to the lowest item number, product, seller and total. Refunds are spread
    like payments. Money paid for an order without lines is one row without a line, so all
    shares add up to all money received. A line whose order has no readable payment has
    no share.

    Everything about an order is worked out in one partitioning by order id. Amounts are
    exact as long as the lines of an order add up to less than 10^17.
    """
    order = Window.partitionBy("order_id")
    totals = payments.select("order_id", "total_payment_value")
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "item_total").withColumn(
        "weight", F.when(F.col("item_total") > 0, F.col("item_total") * 100).otherwise(0).cast(CENTS))
    lines = lines.withColumns({"all": F.sum("weight").over(order), "lines": F.count(F.lit(1)).over(order).cast(CENTS)})
    weighs = F.col("all") > 0
    lines = lines.withColumns({
        "weight": F.when(weighs, F.col("weight")).otherwise(F.lit(1).cast(CENTS)),
        "all": F.when(weighs, F.col("all")).otherwise(F.col("lines"))})

    paid = lines.join(totals, "order_id", "left").withColumn("cents", F.abs(F.col("total_payment_value") * 100).cast(CENTS))
    every, weight = F.col("all"), F.col("weight")
    # cents * weight / all, in two steps that keep the products small
    rest = (F.col("cents") % every).cast(CENTS) * weight
    paid = paid.withColumns({
        "share": (_quotient(F.col("cents"), every) * weight + _quotient(rest, every)).cast(CENTS), "lost": rest % every})
    turn = order.orderBy(F.desc("lost"), *[F.asc_nulls_last(c) for c in ("order_item_id", "product_id", "seller_id", "item_total")])
    paid = paid.withColumns({"turn": F.row_number().over(turn), "left": F.col("cents") - F.sum("share").over(order)})
    share = F.col("share") + F.when(F.col("turn") <= F.col("left"), 1).otherwise(0)
    signed = F.when(F.col("total_payment_value") < 0, -share).otherwise(share)

    columns = ["order_id", "order_item_id", "product_id", "seller_id", "item_total"]
    without_lines = totals.where("total_payment_value IS NOT NULL").join(items.select("order_id"), "order_id", "left_anti")
    return paid.select(*columns, (signed * F.lit(Decimal("0.01"))).cast("decimal(28,2)").alias("paid_share")).unionByName(
        without_lines.select(
            "order_id", *[F.lit(None).cast(items.schema[c].dataType).alias(c) for c in columns[1:]],
            F.col("total_payment_value").cast("decimal(28,2)").alias("paid_share")))
