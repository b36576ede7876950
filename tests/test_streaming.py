"""Streaming jobs: final results equal the batch definitions, and a stop and
restart over files landing in several steps neither loses nor repeats rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.sources.tables import RAW_SCHEMAS, read_table
from ordermart.streaming import jobs as stream
from ordermart.streaming.streaming_sql import UNORDERED
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_stream_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), UNORDERED[name])


def _land_in_parts(spark, root, name, parts):
    """Copy a table into ``parts`` files of a fresh landing folder, one write
    per part, in row order (a row number splits the table)."""
    landing = tempfile.mkdtemp(prefix="landing-")
    df = read_table(spark, root, name).withColumn("_row", F.monotonically_increasing_id())
    cut = df.select(F.percentile_approx("_row", [i / parts for i in range(1, parts)], 10000)).first()[0]
    bounds = [None, *cut, None]
    parts_out = []
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col("_row") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_row") <= bounds[i + 1])
        parts_out.append(part.drop("_row"))
    return landing, parts_out


def test_orders_upsert_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    landing, parts = _land_in_parts(spark, root, "shop_orders", 3)
    work = tempfile.mkdtemp(prefix="orders-upsert-")
    source = stream.FileStream(landing, RAW_SCHEMAS["shop_orders"], max_files_per_trigger=1)
    for i, part in enumerate(parts):
        # Land one more part, then run the job again from its checkpoint.
        part.coalesce(1).write.mode("append").parquet(landing)
        stream.run(stream.start_orders_upsert(spark, source, f"{work}/t", f"{work}/ck", buckets=8))
    # A further run with nothing new changes nothing.
    stream.run(stream.start_orders_upsert(spark, source, f"{work}/t", f"{work}/ck", buckets=8))
    got = stream.current_orders(spark, f"{work}/t")
    want = jobs.clean_orders(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_intake_stream_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    landing, parts = _land_in_parts(spark, root, "entry_submissions", 2)
    work = tempfile.mkdtemp(prefix="intake-stream-")
    entries = read_table(spark, root, "merged_entries")
    source = stream.FileStream(landing, RAW_SCHEMAS["entry_submissions"])
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        stream.run(stream.start_intake(spark, source, entries, f"{work}/rows", f"{work}/ck"))
    as_json = F.to_json(F.map_entries("_unparsed"))
    got = spark.read.parquet(f"{work}/rows").withColumn("_unparsed", as_json)
    want = jobs.entry_intake_rows(spark, root).withColumn("_unparsed", as_json)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_seller_totals_survive_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    landing, parts = _land_in_parts(spark, root, "entry_submissions", 3)
    work = tempfile.mkdtemp(prefix="seller-totals-")
    source = stream.FileStream(landing, RAW_SCHEMAS["entry_submissions"], max_files_per_trigger=1)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        stream.run(stream.start_seller_totals(spark, source, f"{work}/t", f"{work}/ck", buckets=4))
    got = stream.read_upserted(spark, f"{work}/t").select("seller_id", "submissions", "price_total", "last_submitted_at")
    assert_same(got, duck(root), UNORDERED["stream_seller_totals"])


def test_watermarked_hours_drop_rows_beyond_the_delay(spark):
    import datetime as dt

    from ordermart.sources.tables import RAW_SCHEMAS

    schema = RAW_SCHEMAS["entry_submissions"]
    fields = [f.name for f in schema.fields][2:]

    def rows(times, first_id):
        # Made-up submissions: only the arrival time and a seller id matter here.
        return [
            (first_id + i, dt.datetime(2018, 10, 1, h, m), f"s{i % 2}", *([None] * (len(fields) - 1)))
            for i, (h, m) in enumerate(times)
        ]

    landing = tempfile.mkdtemp(prefix="wm-landing-")
    work = tempfile.mkdtemp(prefix="wm-")
    source = stream.FileStream(landing, schema, max_files_per_trigger=1)
    # First file: newest time 09:50, so the watermark moves to 07:50.
    spark.createDataFrame(rows([(4, 10), (5, 10), (6, 10), (9, 50)], 0), schema).coalesce(1).write.mode(
        "append").parquet(landing)
    stream.run(stream.start_hourly_watermarked(spark, source, f"{work}/out", f"{work}/ck", delay="2 hours"))
    # Second file: 05:20 is older than the watermark and is dropped; 12:30 moves it to 10:30.
    spark.createDataFrame(rows([(5, 20), (12, 30)], 10), schema).coalesce(1).write.mode("append").parquet(landing)
    stream.run(stream.start_hourly_watermarked(spark, source, f"{work}/out", f"{work}/ck", delay="2 hours"))
    stream.run(stream.start_hourly_watermarked(spark, source, f"{work}/out", f"{work}/ck", delay="2 hours"))
    got = {r.window_start.hour: r.submissions for r in spark.read.parquet(f"{work}/out").collect()}
    assert got == {4: 1, 5: 1, 6: 1, 9: 1}
