"""The star schema kept up to date by loads of new raw rows, without a full rebuild.

After every load the five tables equal what a full refresh would write over all raw rows
landed so far. A load may hold rows of any of the nine raw tables, in any order: a line
can land before its order, product or seller. Next to the five tables the store keeps the
winning raw row of every key, so a later version of a row is judged against it.

Products and sellers are replaced row by row where a load changes them:

    category name -> its products          zip point -> its sellers

The three large tables are merged in one pass each. Their rows carry what a later load needs:
customers their text as it came and whether their person keeps them, orders their times as
text and the review whose title they show. ``read`` leaves that out. Rows are dealt out by key
once and kept so while they are merged, joined and written; only pairs of ids travel between
orders and customers. Stored lines get new product and seller columns where those changed.

All tables become current with one commit, which also records the load's id. A load that
stops earlier changes nothing, and a recorded load is not applied again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ordermart.functions.scalars import (
    normalise_city,
    normalise_state,
    pack_id,
    pad_zip,
    parse_money,
    parse_score,
    parse_time,
    unpack_id,
)
from ordermart.operators.flatten import flatten_arrays
from ordermart.operators.keys import keep_lowest_per_key, lowest_row, require_keys
from ordermart.operators.upsert import BucketedTables
from ordermart.plans import entities, facts
from ordermart.plans.build import BROADCAST_SELLERS
from ordermart.sources.tables import RAW_SCHEMAS, STAR_INPUTS

STAR_TABLES = ("dim_customers", "dim_products", "dim_sellers", "fact_orders", "fact_order_items")
ZIP = "geolocation_zip_code_prefix"
CUSTOMER_COLUMNS = RAW_SCHEMAS["shop_customers"].fieldNames()
ORDER_COLUMNS = RAW_SCHEMAS["shop_orders"].fieldNames()
SUMMARIES = ["total_payment_value", "payment_types", "max_installments", "review_score", "first"]
SELLER_COLUMNS = ["seller_city", "seller_state", "geolocation_lat", "geolocation_lng"]


def _either(column: str, *keys: DataFrame | None) -> DataFrame | None:
    """The distinct keys of those given."""
    found = None
    for df in keys:
        if df is not None:
            part = df.select(F.col(df.columns[0]).alias(column))
            found = part if found is None else found.unionByName(part)
    return None if found is None else found.distinct().checkpoint()


def _without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The distinct rows that are not among ``others``, whatever the order of columns."""
    return rows.subtract(others.select(*rows.columns))


def _packed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f.name: pack_id(f.name) for f in rows.schema if f.name.endswith("_id") and f.dataType == StringType()})


def _unpacked(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f.name: unpack_id(f.name) for f in rows.schema if f.name.endswith("_id") and f.dataType == BinaryType()})


def _describe(lines: DataFrame, rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Lines with ``columns`` of the row that has their ``key``. Without one, lines keep what they have."""
    found = _packed(rows.select(key, F.struct(*columns).alias("_found")))
    if rows.count() <= BROADCAST_SELLERS:
        found = F.broadcast(found)
    kept = [c for c in lines.columns if c not in columns]
    had = set(lines.columns)
    return lines.join(found, key, "left").select(*kept, *[
        (F.when(F.col("_found").isNull(), F.col(c)).otherwise(F.col(f"_found.{c}")) if c in had else F.col(f"_found.{c}")).alias(c)
        for c in columns])


class StarSchemaStore:
    """One folder with the star schema. Use one store, or process, for writing at a time."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets

    def _tables(self) -> BucketedTables:
        tables = BucketedTables(self.spark, self.folder, self.buckets)
        if "members" in tables.schemas:
            raise ValueError(f"{self.folder} has an older layout; load its raw rows into a new folder")
        return tables

    def read(self, table: str) -> DataFrame:
        """A table of the star schema after the last whole load."""
        df = self._tables().read(table)
        if df is None:
            raise FileNotFoundError(f"no {table} under {self.folder}")
        if table == "dim_customers":
            df = df.where("kept").select(*CUSTOMER_COLUMNS[:3], F.col("city").alias("customer_city"), F.col("state").alias("customer_state"))
        if table == "fact_orders":
            df = df.where("bought").select(*facts.FACT_ORDER_COLUMNS)
        return flatten_arrays(df)

    def loads(self) -> set[str]:
        """The ids of the loads applied so far."""
        df = BucketedTables(self.spark, self.folder).read("loads")
        return set() if df is None else {r["load_id"] for r in df.collect()}

    def load(self, raw: Mapping[str, DataFrame], load_id: str) -> bool:
        """Apply new raw rows, by table name; false if ``load_id`` was applied before.

        Tables without new rows may be left out.
        """
        if load_id in self.loads():
            return False
        _Load(self.spark, self._tables(), raw).apply(load_id)
        return True


class _Load:
    def __init__(self, spark: SparkSession, tables: BucketedTables, raw: Mapping[str, DataFrame]):
        self.spark, self.tables = spark, tables
        self.raw = {
            t: raw[t].select(*RAW_SCHEMAS[t].fieldNames()) if t in raw else spark.createDataFrame([], RAW_SCHEMAS[t])
            for t in STAR_INPUTS
        }
        self.landed = set(raw)
        self.held: list[DataFrame] = []

    def apply(self, load_id: str) -> None:
        products, sellers = self._products(), self._sellers()
        try:
            self._line_fact(self._orders(self._customers()), products, sellers)
        finally:
            for rows in self.held:
                rows.unpersist()
        self.tables.upsert("loads", self.spark.createDataFrame([(load_id,)], "load_id string"), ["load_id"])
        self.tables.commit()

    def _deal(self, rows: DataFrame, key: str) -> DataFrame:
        """Rows with packed ids, dealt out by ``key``: those dealt by the same ids meet without moving again."""
        return _packed(rows).repartition(self.tables.buckets, key)

    def _hold(self, rows: DataFrame) -> DataFrame:
        """Keep dealt rows where they are for the rest of the load."""
        self.held.append(rows.persist())
        return rows

    def _replace_all(self, table: str, rows: DataFrame, key: str) -> None:
        self.tables.replace_keys(table, None, _unpacked(rows), [key])

    # Winning raw rows and summaries ------------------------------------------------------

    def _rows(self, table: str, keys: DataFrame, key: str) -> DataFrame | None:
        """The stored rows with one of ``keys``, from their buckets alone."""
        rows = self.tables.read(table, self.tables.touched(keys, [key]))
        return None if rows is None else rows.join(keys, key, "left_semi").select(*rows.columns)

    def _keep_lowest(self, table: str, new: DataFrame, key: str) -> DataFrame:
        """Merge raw rows, of which the lowest of a key wins; the keys whose winner is another now."""
        order = [c for c in new.columns if c != key]
        new = keep_lowest_per_key(new, [key], order).checkpoint()
        keys = new.select(key)
        before = self._rows(table, keys, key)
        self.tables.upsert(table, new, [key], lambda rows: keep_lowest_per_key(rows, [key], order))
        after = self._rows(table, keys, key)
        return (after if before is None else _without(after, before)).select(key).checkpoint()

    # Dimensions: each returns the keys of the rows that changed --------------------------

    def _replace(self, table: str, keys: DataFrame, rows: DataFrame, key: str) -> None:
        self.tables.replace_keys(table, keys, rows, [key])

    def _products(self) -> DataFrame | None:
        if not self.landed & {"shop_products", "category_names"}:
            return None
        changed = self._keep_lowest("products", require_keys(self.raw["shop_products"], ["product_id"]), "product_id")
        names = self._keep_lowest("categories", require_keys(self.raw["category_names"], ["product_category_name"]), "product_category_name")
        renamed = self.tables.read("products").join(names, "product_category_name", "left_semi").select("product_id")
        changed = _either("product_id", changed, renamed)
        self._replace("dim_products", changed, entities.clean_products(
            self._rows("products", changed, "product_id"), self.tables.read("categories")), "product_id")
        return changed

    def _sellers(self) -> DataFrame | None:
        if not self.landed & {"shop_sellers", "zip_geo"}:
            return None
        changed = self._keep_lowest("sellers", require_keys(self.raw["shop_sellers"], ["seller_id"]), "seller_id")
        zips = self._keep_lowest("points", entities.geo_point_per_zip(self.raw["zip_geo"]), ZIP)
        sellers = self.tables.read("sellers")
        moved = sellers.join(zips, pad_zip(sellers["seller_zip_code_prefix"]) == zips[ZIP], "left_semi").select("seller_id")
        changed = _either("seller_id", changed, moved)
        self._replace("dim_sellers", changed, entities.clean_sellers(
            self._rows("sellers", changed, "seller_id"), self.tables.read("points")), "seller_id")
        return changed

    # Large tables: each merges new rows into the stored ones ------------------------------

    def _customers(self) -> DataFrame:
        """Merge customers; those that their person keeps, dealt by customer id."""
        stored = self.tables.read("dim_customers")
        if "shop_customers" not in self.landed and stored is not None:
            return self._deal(stored.where("kept"), "customer_id")
        rows = require_keys(self.raw["shop_customers"], ["customer_id"])
        if stored is not None:
            rows = rows.unionByName(stored.select(*CUSTOMER_COLUMNS))
        dealt = self._deal(rows, "customer_id").withColumn("customer_unique_id", unpack_id("customer_unique_id"))
        one = self._hold(_packed(keep_lowest_per_key(dealt, ["customer_id"])))
        # a person keeps the lowest of their ids; rows without a person id are one person
        lowest = one.groupBy("customer_unique_id").agg(F.min(unpack_id("customer_id")).alias("customer_id"))
        kept = self._deal(lowest.select("customer_id"), "customer_id").withColumn("kept", F.lit(True))
        merged = self._hold(one.join(kept, "customer_id", "left").withColumns({
            "kept": F.col("kept").isNotNull(), "city": normalise_city("customer_city"), "state": normalise_state("customer_state")}))
        self._replace_all("dim_customers", merged, "customer_id")
        return merged.where("kept")

    def _orders(self, buyers: DataFrame) -> DataFrame:
        """Merge orders with their payments and reviews; what order lines show of them, dealt by order id."""
        stored = self.tables.read("fact_orders")
        shown = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
        if stored is not None and not self.landed & {"shop_orders", "shop_customers", "order_payments", "order_reviews"}:
            return self._deal(stored.where("customer_id is not null").select(*shown), "order_id")
        payments = require_keys(self.raw["order_payments"], ["order_id"])
        total = entities.clean_payments(payments).schema["total_payment_value"].dataType
        rows = require_keys(self.raw["shop_orders"], ["order_id", "customer_id"]).unionByName(payments.select(
            "order_id", parse_money("payment_value").cast(total).alias("total_payment_value"),
            F.array_compact(F.array("payment_type")).alias("payment_types"),
            F.col("payment_installments").cast("int").alias("max_installments")), allowMissingColumns=True)
        rows = rows.unionByName(require_keys(self.raw["order_reviews"], ["review_id", "order_id"]).select(
            "order_id", parse_score("review_score").alias("review_score"),
            F.struct("review_id", "review_comment_title").alias("first")), allowMissingColumns=True)
        if stored is not None:
            texts = [F.col(f"{c}_text").alias(c) if c in entities.ORDER_TIMES else F.col(c) for c in ORDER_COLUMNS]
            rows = rows.unionByName(stored.select(*texts, *SUMMARIES))
        dealt = self._deal(rows, "order_id").withColumn("customer_id", unpack_id("customer_id"))
        merged = dealt.groupBy("order_id").agg(
            lowest_row(ORDER_COLUMNS[1:], F.col("customer_id").isNotNull()).alias("order"),
            F.sum("total_payment_value").cast(total).alias("total_payment_value"),
            F.when(F.count("payment_types") > 0, F.sort_array(F.array_distinct(F.flatten(F.collect_list("payment_types"))))).alias("payment_types"),
            F.max("max_installments").alias("max_installments"), F.max("review_score").alias("review_score"), F.min("first").alias("first"))
        merged = self._hold(_packed(merged.select(
            "order_id", *[F.col(f"order._by_{i}").alias(c) for i, c in enumerate(ORDER_COLUMNS[1:])], *SUMMARIES)))

        asked = self._deal(merged.where("customer_id is not null").select("order_id", "customer_id"), "customer_id")
        known = asked.join(buyers.select("customer_id", "customer_unique_id", "city", "state"), "customer_id")
        known = self._deal(known.select("order_id", "customer_unique_id", F.col("city").alias("customer_city"),
                                        F.col("state").alias("customer_state"), F.lit(True).alias("bought")), "order_id")
        times = {f"{c}_text": F.col(c) for c in entities.ORDER_TIMES} | {c: parse_time(c) for c in entities.ORDER_TIMES}
        described = facts.measure_orders(merged.withColumns(times).join(known, "order_id", "left").withColumns(
            {"bought": F.col("bought").isNotNull(), "review_comment_title": F.col("first.review_comment_title")}))
        self._replace_all("fact_orders", described.select(
            *facts.FACT_ORDER_COLUMNS, *[f"{c}_text" for c in entities.ORDER_TIMES], "first", "bought"), "order_id")
        return merged.where("customer_id is not null").select(*shown[:3], parse_time(shown[3]).alias(shown[3]))

    def _line_fact(self, orders: DataFrame, products: DataFrame | None, sellers: DataFrame | None) -> None:
        """Merge order lines: new ones are described in full, stored ones where their product or seller changed."""
        stored = self.tables.read("fact_order_items")
        if stored is not None and self.landed <= {"shop_customers", "order_payments", "order_reviews"}:
            return
        all_products, all_sellers = self._dimension("dim_products"), self._dimension("dim_sellers")
        product_columns = [c for c in all_products.columns if c != "product_id"]
        new = _packed(entities.clean_order_items(self.raw["order_lines"]))
        lines = _describe(_describe(new, all_products, "product_id", product_columns), all_sellers, "seller_id", SELLER_COLUMNS)
        if stored is not None:
            old = _packed(stored.select(*lines.columns))
            if products is not None:
                old = _describe(old, self._rows("dim_products", products, "product_id"), "product_id", product_columns)
            if sellers is not None:
                old = _describe(old, self._rows("dim_sellers", sellers, "seller_id"), "seller_id", SELLER_COLUMNS)
            lines = lines.unionByName(old)
        found = self._deal(lines, "order_id").join(orders, "order_id", "left")
        self._replace_all("fact_order_items", found.withColumns(facts.purchase_period()).select(
            *new.columns, *[c for c in orders.columns if c != "order_id"], *product_columns, *SELLER_COLUMNS,
            "purchase_year", "purchase_month"), "order_id")

    def _dimension(self, table: str) -> DataFrame:
        """A dimension as stored, or an empty one before its first row has landed."""
        rows = self.tables.read(table)
        if rows is not None:
            return rows
        empty = {t: self.spark.createDataFrame([], RAW_SCHEMAS[t]) for t in STAR_INPUTS}
        if table == "dim_products":
            return entities.clean_products(empty["shop_products"], empty["category_names"])
        return entities.clean_sellers(empty["shop_sellers"], empty["zip_geo"])
