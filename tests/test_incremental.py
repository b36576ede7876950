"""Keyed merges are idempotent: applying the same rows again (a replayed
micro-batch, a retried merge) leaves the stored tables unchanged, and the
incremental order fact equals the full rebuild."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.upsert import BucketedTables, keep_lowest, read_upserted, upsert
from ordermart.plans.incremental import OrderFactStore, RawBatch
from ordermart.sources.tables import RAW_SCHEMAS, read_table


def test_upsert_twice_changes_nothing(spark):
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    rows = spark.createDataFrame(
        [("a", "2", "x"), ("a", "1", "y"), ("b", None, "z"), (None, "3", "n")], "k string, v string, w string"
    )
    rule = keep_lowest(["k"], ["v", "w"])
    upsert(spark, target, rows, ["k"], rule, buckets=4)
    first = sorted((tuple(r) for r in read_upserted(spark, target).collect()), key=repr)
    upsert(spark, target, rows, ["k"], rule, buckets=4)
    assert sorted((tuple(r) for r in read_upserted(spark, target).collect()), key=repr) == first
    assert sorted(first, key=repr) == sorted([("a", "1", "y"), ("b", None, "z"), (None, "3", "n")], key=repr)
    # Replacing by key: newer rows win, untouched keys stay.
    upsert(spark, target, spark.createDataFrame([("b", "9", "q")], "k string, v string, w string"), ["k"], None, 4)
    got = {r.k: (r.v, r.w) for r in read_upserted(spark, target).collect()}
    assert got == {"a": ("1", "y"), "b": ("9", "q"), None: ("3", "n")}


def test_incremental_fact_equals_full_build(spark, data_dir):
    root = os.path.join(data_dir, "odd")

    def split(name):
        df = read_table(spark, root, name)
        # A hash of the whole row sends every row to exactly one batch.
        early = F.abs(F.xxhash64(*df.columns)) % 10 < 6
        return df.where(early), df.where(~early)

    parts = [split(t) for t in ("shop_orders", "shop_customers", "order_payments", "order_reviews")]
    store = OrderFactStore(spark, tempfile.mkdtemp(prefix="fact-store-") + "/s", buckets=8)
    store.merge(RawBatch(*[p[0] for p in parts]), "early")
    store.merge(RawBatch(*[p[1] for p in parts]), "late")
    store.merge(RawBatch(*[p[1] for p in parts]), "late")
    as_text = F.to_json("payment_types")
    got = store.read_fact().withColumn("payment_types", as_text)
    want = jobs.fact_orders(spark, root).withColumn("payment_types", as_text)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_stopped_at_any_step_leaves_the_last_whole_merge(spark, monkeypatch):
    def raw(table, *rows):
        schema = RAW_SCHEMAS[table]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    def batch(orders, customers):
        return RawBatch(raw("shop_orders", *orders), raw("shop_customers", *customers), raw("order_payments"), raw("order_reviews"))

    def orders_in_fact():
        return {r.order_id for r in store.read_fact().collect()}

    store = OrderFactStore(spark, tempfile.mkdtemp(prefix="fact-store-") + "/s", buckets=2)
    store.merge(batch(
        [{"order_id": "o1", "customer_id": "c1"}, {"order_id": "o2", "customer_id": "c2"}],
        [{"customer_id": "c1", "customer_unique_id": "p"}, {"customer_id": "c2", "customer_unique_id": "p"}]), "first")
    assert orders_in_fact() == {"o1"}  # c1 is the person's kept id

    # c1 moves to another person, which makes c2 the kept id of the first one
    move = batch([], [{"customer_id": "c1", "customer_unique_id": "a"}])
    write = BucketedTables._write
    for stop_after in range(1, 6):
        written = []

        def write_then_stop(self, table, *args):
            write(self, table, *args)
            written.append(table)
            if len(written) == stop_after:
                raise InterruptedError(table)

        monkeypatch.setattr(BucketedTables, "_write", write_then_stop)
        with pytest.raises(InterruptedError):
            store.merge(move, "second")
        assert orders_in_fact() == {"o1"}
    monkeypatch.setattr(BucketedTables, "_write", write)
    store.merge(move, "second")
    assert orders_in_fact() == {"o1", "o2"}


def test_merging_the_same_rows_again_writes_nothing_but_other_rows_count(spark, monkeypatch):
    def batch(*payments):
        def raw(table, *rows):
            schema = RAW_SCHEMAS[table]
            return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

        return RawBatch(raw("shop_orders", {"order_id": "o", "customer_id": "c"}), raw("shop_customers", {"customer_id": "c"}),
                        raw("order_payments", *[{"order_id": "o", "payment_value": p} for p in payments]), raw("order_reviews"))

    store = OrderFactStore(spark, tempfile.mkdtemp(prefix="fact-store-") + "/s", buckets=2)
    write, written = BucketedTables._write, []
    monkeypatch.setattr(BucketedTables, "_write", lambda self, table, *args: written.append(table) or write(self, table, *args))
    store.merge(batch("1.00", "2.00"), "first")
    assert written
    written.clear()
    store.merge(batch("2.00", "1.00"), "first")
    assert not written
    store.merge(batch("2.00", "5.00"), "first")
    assert written and [str(r[0]) for r in store.read_fact().select("total_payment_value").collect()] == ["7.00"]
