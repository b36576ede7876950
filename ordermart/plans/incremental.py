"""Incremental maintenance of the order fact.

A store keeps, per key, what the full rebuild would compute from all rows seen
so far, in bucketed Parquet tables under one folder:

    orders         winning raw row per order id (the cleaning rule's choice)
    customers      winning raw row per customer id
    payment_parts  one partial payment summary per (order id, batch id)
    review_parts   one partial review summary per (order id, batch id)
    fact           the order fact, one row per order id
    batches        row count and checksum of each merged batch

Merging a batch of raw rows updates those tables and recomputes fact rows
only for the orders the batch can change: orders with new order, payment or
review rows, and orders of every customer id whose person (and so whose
membership in the cleaned customers) may have changed. Partial summaries
are keyed by batch id, so merging the same batch twice changes nothing; a batch whose
rows are found to be those merged before under its id is not written again. The
tables become current together when a merge ends: one that stops half way
changes nothing, and merging its batch again starts from the last whole merge.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.scalars import parse_score
from ordermart.operators.keys import keep_lowest_per_key, require_keys
from ordermart.operators.upsert import BucketedTables, keep_lowest
from ordermart.plans import entities, facts
from ordermart.sources.tables import RAW_SCHEMAS

ORDER_COLS = RAW_SCHEMAS["shop_orders"].fieldNames()
CUSTOMER_COLS = RAW_SCHEMAS["shop_customers"].fieldNames()


@dataclass
class RawBatch:
    """New raw rows of the four order-side tables."""

    orders: DataFrame
    customers: DataFrame
    payments: DataFrame
    reviews: DataFrame


def _checksum(batch: RawBatch) -> DataFrame:
    """Row count and checksum of each table of a batch, whatever the order of its rows."""
    sums = None
    for table in fields(batch):
        rows = getattr(batch, table.name)
        # hashes pass over nulls, so where they are is hashed too
        row = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(20,0)")
        part = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("checksum")).withColumn("table", F.lit(table.name))
        sums = part if sums is None else sums.unionByName(part)
    return sums


class OrderFactStore:
    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.folder = folder
        self.tables = BucketedTables(spark, folder, buckets)

    def read(self, table: str, schema: StructType | str, buckets: set[int] | None = None) -> DataFrame:
        df = self.tables.read(table, buckets)
        return self.spark.createDataFrame([], schema) if df is None else df

    # Stored tables ---------------------------------------------------------------

    def orders(self, buckets: set[int] | None = None) -> DataFrame:
        return self.read("orders", RAW_SCHEMAS["shop_orders"], buckets)

    def customers(self) -> DataFrame:
        return self.read("customers", RAW_SCHEMAS["shop_customers"])

    def payment_parts(self, buckets: set[int] | None = None) -> DataFrame:
        return self.read(
            "payment_parts",
            "order_id string, batch_id string, total_payment_value decimal(28,2), "
            "payment_types array<string>, max_installments int",
            buckets,
        )

    def review_parts(self, buckets: set[int] | None = None) -> DataFrame:
        return self.read(
            "review_parts",
            "order_id string, batch_id string, review_score int, "
            "first struct<review_id:string,review_comment_title:string>",
            buckets,
        )

    def read_fact(self) -> DataFrame:
        """The order fact of the last whole merge."""
        df = BucketedTables(self.spark, self.folder).read("fact")
        if df is None:
            raise FileNotFoundError(f"no order fact under {self.folder}")
        return df.select(*facts.FACT_ORDER_COLUMNS)

    # Merge -------------------------------------------------------------------------

    def merge(self, batch: RawBatch, batch_id: str) -> None:
        """Bring ``batch`` into the store; the fact then equals the full
        rebuild over every row merged so far."""
        self.tables = tables = BucketedTables(self.spark, self.folder, self.tables.buckets)
        content = _checksum(batch).withColumn("batch_id", F.lit(batch_id)).checkpoint()
        merged = tables.read("batches")
        if merged is not None and content.exceptAll(merged.select(*content.columns)).isEmpty():
            return
        orders = require_keys(batch.orders, ["order_id", "customer_id"]).select(*ORDER_COLS)
        customers = require_keys(batch.customers, ["customer_id"]).select(*CUSTOMER_COLS)
        payments = entities.clean_payments(batch.payments).withColumn("batch_id", F.lit(batch_id))
        reviews = (
            require_keys(batch.reviews, ["review_id", "order_id"])
            .withColumn("review_score", parse_score("review_score"))
            .groupBy("order_id")
            .agg(F.max("review_score").alias("review_score"),
                 F.min(F.struct("review_id", "review_comment_title")).alias("first"))
            .withColumn("batch_id", F.lit(batch_id))
        )

        # Persons whose customer ids change: their set of ids is looked at again.
        new_ids = customers.select("customer_id").distinct()
        persons_before = self.customers().join(new_ids, "customer_id", "left_semi").select("customer_unique_id")

        touched_orders = orders.select("order_id").unionByName(payments.select("order_id")).unionByName(
            reviews.select("order_id")
        ).distinct().checkpoint(eager=True)
        persons_before = persons_before.distinct().checkpoint(eager=True)

        tables.upsert("orders", orders, ["order_id"], keep_lowest(["order_id"], ORDER_COLS[1:]))
        tables.upsert("customers", customers, ["customer_id"], keep_lowest(["customer_id"], CUSTOMER_COLS[1:]))
        tables.replace_part("payment_parts", "batch_id", batch_id, payments, ["order_id"])
        tables.replace_part("review_parts", "batch_id", batch_id, reviews, ["order_id"])

        stored_customers = self.customers()
        persons_after = stored_customers.join(new_ids, "customer_id", "left_semi").select("customer_unique_id")
        persons = persons_before.unionByName(persons_after).distinct()
        ids_of_persons = stored_customers.join(
            persons, stored_customers["customer_unique_id"].eqNullSafe(persons["customer_unique_id"]), "left_semi"
        ).select("customer_id")
        orders_of_ids = self.orders().join(ids_of_persons, "customer_id", "left_semi").select("order_id")
        affected = touched_orders.unionByName(orders_of_ids).distinct().checkpoint(eager=True)

        tables.replace_keys("fact", affected, self._fact_rows(affected), ["order_id"])
        tables.upsert("batches", content, ["batch_id", "table"])
        tables.commit()

    def _fact_rows(self, affected: DataFrame) -> DataFrame:
        """The full rule's fact rows for the ``affected`` order ids."""
        touched = self.tables.touched(affected, ["order_id"])
        orders = entities.clean_orders(self.orders(touched).join(affected, "order_id", "left_semi"))
        pay = self.payment_parts(touched).join(affected, "order_id", "left_semi").groupBy("order_id").agg(
            F.sum("total_payment_value").alias("total_payment_value"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("payment_types")))).alias("payment_types"),
            F.max("max_installments").alias("max_installments"),
        )
        rev = self.review_parts(touched).join(affected, "order_id", "left_semi").groupBy("order_id").agg(
            F.max("review_score").alias("review_score"),
            F.min("first").getField("review_comment_title").alias("review_comment_title"),
        )
        # each person keeps the lowest customer id; stored customers are one per id already
        winners = keep_lowest_per_key(self.customers(), ["customer_unique_id"], order_by=["customer_id"])
        buyers = entities._normalise_customer_place(winners)
        return facts.fact_orders(orders, buyers, pay, rev)
