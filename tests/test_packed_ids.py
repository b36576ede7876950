"""Packed ids are half as long where they can be, and come back as they were."""

import tempfile

from pyspark.sql import functions as F

from ordermart.functions.scalars import pack_id, unpack_id
from ordermart.plans import build
from ordermart.sources.tables import RAW_SCHEMAS, STAR_INPUTS


def test_ids_of_any_kind_come_back(spark):
    ids = ["00ff" * 8, "00FF" * 8, "abc", "ab", "ab\n", "\x01ab", "", "Ação 1", "é" * 3, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", pack_id("id"))
    got = rows.select("id", unpack_id("packed").alias("back"), F.length("packed").alias("size")).collect()
    assert [r.back for r in got] == ids
    assert got[0].size == 17
    assert rows.select("packed").distinct().count() == len(ids)


def test_refresh_stores_no_copy_of_the_orders(spark, monkeypatch):
    """Both facts clean the orders where they join them."""
    folder = tempfile.mkdtemp(prefix="star-")
    for table in STAR_INPUTS:
        spark.createDataFrame([], RAW_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")

    def refuse(*_, **__):
        raise AssertionError("orders were stored")

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", refuse)
    build.build_star_schema(spark, folder, f"{folder}/star")
    assert build.table_counts(spark, f"{folder}/star").count() == 5
