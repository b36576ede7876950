"""Raw tables landed as headered CSV build the same star schema as Parquet;
records union by name; the entry table writes its unreadable text back to CSV."""

import os
import tempfile

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import build
from ordermart.plans.intake import entry_table_as_text, union_records
from ordermart.sources.files import write_csv
from ordermart.sources.tables import STAR_INPUTS, read_table


def test_star_schema_from_csv_inputs(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    landing = tempfile.mkdtemp(prefix="raw-csv-")
    for t in STAR_INPUTS:
        write_csv(read_table(spark, root, t), f"{landing}/{t}.csv")
    out = tempfile.mkdtemp(prefix="star-csv-")
    build.build_star_schema(spark, landing, out, fmt="csv")
    got = {r.table_name: r.row_count for r in build.table_counts(spark, out).collect()}
    assert got["fact_orders"] == jobs.fact_orders(spark, root).count()
    assert got["fact_order_items"] == jobs.fact_order_items(spark, root).count()
    fact = build.read_current(spark, out, "fact_orders")
    want = jobs.fact_orders_saved(spark, root)
    assert fact.exceptAll(want).count() == 0


def test_union_records_widens_and_keeps_repeats(spark):
    table = spark.createDataFrame([("a", 1.0), ("a", 1.0)], "k string, v double")
    new = spark.createDataFrame([("b", "2.5", "x")], "k string, v string, extra string")
    out = union_records(table, new)
    assert out.columns == ["k", "v", "extra", "_unparsed"]
    assert sorted((r.k, r.v, r.extra) for r in out.collect()) == [("a", 1.0, None), ("a", 1.0, None), ("b", 2.5, "x")]


def test_entry_csv_keeps_unreadable_text(spark, data_dir):
    rows = jobs.entry_intake_rows(spark, os.path.join(data_dir, "odd"))
    text = entry_table_as_text(rows)
    assert "_unparsed" not in text.columns
    failed = rows.where(F.size("_unparsed") > 0).select("_unparsed").collect()
    assert failed
    back = {c for r in text.collect() for c in r.asDict().values() if c is not None}
    for r in failed:
        for v in r._unparsed.values():
            assert v in back
