"""Loads in any split and order end in the same star schema as one full build."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.jobs import Cleaned
from ordermart.operators.flatten import flatten_arrays
from ordermart.operators.upsert import BucketedTables
from ordermart.plans.star_loads import STAR_TABLES, StarSchemaStore
from ordermart.sources.tables import RAW_SCHEMAS, STAR_INPUTS, read_table


def split(spark, root, parts, seed):
    """Every raw row goes to one of the loads; equal rows may go to different ones."""
    loads = [{} for _ in range(parts)]
    for table in STAR_INPUTS:
        rows = read_table(spark, root, table).withColumn("_load", F.floor(F.rand(seed) * parts)).checkpoint()
        for i, load in enumerate(loads):
            load[table] = rows.where(F.col("_load") == i).drop("_load")
    return loads


def full_build(spark, tables):
    c = Cleaned(spark, "")
    c.raw = type("Raw", (), tables)
    return {"dim_customers": c.customers(), "dim_products": c.products(), "dim_sellers": c.sellers(),
            "fact_orders": c.fact_orders(), "fact_order_items": c.fact_order_items()}


def assert_equal_tables(store, want):
    for table in STAR_TABLES:
        built = flatten_arrays(want[table])
        stored = store.read(table)
        assert sorted(stored.dtypes) == sorted(built.dtypes), table
        stored = stored.select(*built.columns)
        assert stored.exceptAll(built).isEmpty() and built.exceptAll(stored).isEmpty(), table


def test_three_loads_equal_the_full_build(spark, odd):
    store = StarSchemaStore(spark, tempfile.mkdtemp(prefix="star-") + "/s", buckets=4)
    loads = split(spark, odd, 3, seed=3)
    landed = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in STAR_INPUTS}
    for i, load in enumerate(loads):
        assert store.load(load, f"load {i}")
        landed = {t: landed[t].unionByName(load[t]) for t in STAR_INPUTS}
        if i == 1:
            assert_equal_tables(store, full_build(spark, landed))
    assert not store.load(loads[1], "load 1")
    assert_equal_tables(store, full_build(spark, landed))


def test_late_rows_correct_stored_lines_and_a_stopped_load_changes_nothing(spark, monkeypatch):
    def raw(table, *rows):
        return {table: spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMAS[table].fieldNames()) for r in rows], RAW_SCHEMAS[table])}

    def line():
        return store.read("fact_order_items").select(
            "customer_id", "product_category_name_english", "seller_city", "geolocation_lat").first()

    store = StarSchemaStore(spark, tempfile.mkdtemp(prefix="star-") + "/s", buckets=2)
    store.load(raw("order_lines", {"order_id": "o", "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": "1.00"}), "lines")
    assert tuple(line()) == (None, None, None, None)
    store.load(raw("shop_products", {"product_id": "p", "product_category_name": "livros"}), "products")
    store.load(raw("category_names", {"product_category_name": "livros", "product_category_name_english": "books"}), "names")
    late = raw("shop_sellers", {"seller_id": "s", "seller_zip_code_prefix": "7373", "seller_city": "x"}) | raw(
        "zip_geo", {"geolocation_zip_code_prefix": "07373", "geolocation_lat": 1.5, "geolocation_lng": 2.5}) | raw(
        "shop_orders", {"order_id": "o", "customer_id": "c"})
    replace, written = BucketedTables.replace_keys, []

    def stop_at_the_last(self, table, *args):
        if table == "fact_order_items":
            raise InterruptedError(table)
        written.append(table)
        replace(self, table, *args)

    monkeypatch.setattr(BucketedTables, "replace_keys", stop_at_the_last)
    with pytest.raises(InterruptedError):
        store.load(late, "late")
    assert written and tuple(line()) == (None, "books", None, None)
    monkeypatch.setattr(BucketedTables, "replace_keys", replace)
    assert store.load(late, "late")
    assert tuple(line()) == ("c", "books", "x", 1.5)


def test_orders_and_customers_are_stored_once(spark):
    """What later loads need of them is part of the tables, not a copy beside them."""
    folder = tempfile.mkdtemp(prefix="star-") + "/s"
    rows = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in STAR_INPUTS}
    StarSchemaStore(spark, folder, buckets=2).load(rows, "empty")
    stored = BucketedTables(spark, folder)
    having = {t for t in stored.schemas if {"order_id", "customer_id"} & set(stored.read(t).columns)}
    assert having == {"dim_customers", "fact_orders", "fact_order_items"}
