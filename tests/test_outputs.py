"""Written outputs: resumable star-schema runs, month partitions that prune,
CSV bound by header name, and the error bounds of samples and sketches."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import build
from ordermart.sources.files import BOM, read_csv_typed, write_partitioned
from ordermart.sources.tables import RAW_SCHEMAS


def test_star_schema_resume_and_atomic_switch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="star-")
    assert build.current_run(spark, out) is None
    build.build_star_schema(spark, root, out, run_id="a")
    first = {r.table_name: r.row_count for r in build.table_counts(spark, out).collect()}
    # A run that stops after two tables is not visible to readers.
    build.build_star_schema(spark, root, out, run_id="b", tables=["dim_sellers", "fact_orders"])
    assert build.current_run(spark, out) == "a"
    assert build.finished_tables(spark, f"{out}/runs/b") == {"dim_sellers", "dim_customers", "fact_orders"}
    build.build_star_schema(spark, root, out, run_id="b")
    assert build.current_run(spark, out) == "b"
    second = {r.table_name: r.row_count for r in build.table_counts(spark, out).collect()}
    assert first == second
    assert second == {
        "dim_customers": jobs.clean_customers(spark, root).count(),
        "dim_products": jobs.clean_products(spark, root).count(),
        "dim_sellers": jobs.clean_sellers(spark, root).count(),
        "fact_orders": jobs.fact_orders(spark, root).count(),
        "fact_order_items": jobs.fact_order_items(spark, root).count(),
    }
    saved = build.read_current(spark, out, "fact_orders")
    assert dict(saved.dtypes)["payment_types"] == "string"
    assert saved.where(F.col("payment_types").isNull()).count() == 0


def test_month_partitions_prune(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    path = tempfile.mkdtemp(prefix="items-by-month-") + "/t"
    items = jobs.fact_order_items(spark, root)
    write_partitioned(items, path, ["purchase_year", "purchase_month"])
    back = spark.read.parquet(path)
    assert back.count() == items.count()
    one = back.where((F.col("purchase_year") == 2018) & (F.col("purchase_month") == 1))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "purchase_month" in plan.split("PartitionFilters")[1].split("]")[0]
    assert one.count() == items.where("purchase_year = 2018 AND purchase_month = 1").count()
    assert back.where(F.col("purchase_year").isNull()).count() == items.where("purchase_year IS NULL").count()


def test_csv_binds_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows for the test: reordered columns, a byte-order mark, an extra
    # column, a quoted line break and doubled quotes.
    text = (
        BOM + "seller_state,extra,seller_id,seller_zip_code_prefix,seller_city\n"
        '"SP","x","s1","01234","sao ""paulo""\r\nzona sul"\n'
        ',,"s2",,\n'
    )
    with open(os.path.join(folder, "sellers.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    df = read_csv_typed(spark, folder, RAW_SCHEMAS["shop_sellers"], multi_line=True)
    assert df.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "extra"]
    rows = sorted(df.collect(), key=lambda r: r.seller_id)
    assert rows[0].seller_zip_code_prefix == "01234"
    assert rows[0].seller_city == 'sao "paulo"\r\nzona sul'
    assert rows[1].seller_state is None and rows[1].seller_id == "s2"


def test_stratified_sample_bounds_and_repeatable(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    sample = jobs.stratified_order_sample(spark, root)
    assert sample.exceptAll(jobs.stratified_order_sample(spark, root)).count() == 0
    n = jobs.fact_orders(spark, root).groupBy("customer_state").count()
    k = sample.groupBy("customer_state").agg(F.count(F.lit(1)).alias("k"))
    for r in n.join(k, "customer_state", "left").collect():
        kept = r.k or 0
        assert abs(kept - 0.1 * r["count"]) <= 3 * math.sqrt(0.09 * r["count"]) + 1
    assert sample.count() == sample.select("order_id").distinct().count()


def test_sketch_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    est = jobs.approx_distinct_buyers_by_month(spark, root)
    exact = jobs.fact_orders_keep_repeat(spark, root).where("customer_unique_id IS NOT NULL").groupBy(
        "purchase_year", "purchase_month").agg(F.count_distinct("customer_unique_id").alias("x"))
    joined = exact.join(est, ["purchase_year", "purchase_month"], "full")
    assert joined.count() == exact.count()
    for r in joined.collect():
        assert abs(r.buyers - r.x) <= 0.05 * r.x
    q = jobs.approx_delivery_quantiles(spark, root).collect()
    fact = jobs.fact_orders(spark, root).where("delivery_days IS NOT NULL")
    values = {}
    for r in fact.select("customer_state", "delivery_days").collect():
        values.setdefault(r.customer_state, []).append(r.delivery_days)
    for r in q:
        v = sorted(values[r.customer_state])
        n = len(v)
        assert r.n == n
        for qq, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qq * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_heavy_sellers_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    items = jobs.fact_order_items(spark, root)
    total = items.count()
    counts = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.lines_estimate for r in jobs.approx_top_sellers(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.005 * total:
            assert s not in got
    for s, e in got.items():
        assert abs(e - counts[s]) <= 0.005 * total
