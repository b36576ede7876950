"""The stored entry table: weekly intake that continues from stored progress, and its CSV form."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import audit
from ordermart.sources.tables import RAW_SCHEMAS, RawTables

ENTRIES, FORMS = RAW_SCHEMAS["merged_entries"], RAW_SCHEMAS["entry_submissions"]


def rows_of(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def form(number, day, **fields):  # made up for the test
    return {"submission_id": number, "submitted_at": dt.datetime(2018, 10, day, 12), **fields}


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="entries-") + "/table"


def test_weekly_intake_keeps_every_row(spark, odd):
    raw, table = RawTables(spark, odd), jobs.entry_table_weekly_intake(spark, odd)
    assert table.columns == jobs.record_intake_batch(spark, odd).columns
    old = table.where("_unparsed IS NULL").select(*ENTRIES.fieldNames())
    assert old.exceptAll(raw.merged_entries).isEmpty() and raw.merged_entries.exceptAll(old).isEmpty()
    assert table.where("_unparsed IS NOT NULL").count() == raw.entry_submissions.count()


def test_quarantine_counts_equal_the_audit_and_keeps_records(spark, odd):
    found = jobs.raw_row_quarantine(spark, odd)
    counts = {(r["table_name"], r["rule"]): r["count"] for r in found.select(
        "table_name", F.explode("rules").alias("rule")).groupBy("table_name", "rule").count().collect()}
    wanted = {(r["table_name"], r["rule"]): r["bad_rows"] for r in jobs.raw_input_audit(spark, odd).collect()
              if r["rule"] != "repeated_key" and r["bad_rows"]}
    assert counts == wanted
    assert found.where("rules != array_sort(rules)").isEmpty()

    lines = rows_of(spark, RAW_SCHEMAS["order_lines"], {"order_id": " o ", "order_item_id": -3, "price": "12,50"}, {
        "order_id": "o", "product_id": "p", "seller_id": "s", "price": "1.00"})
    keys = ["order_id", "product_id", "seller_id"]
    row = audit.quarantine_table(lines, "order_lines", keys, "bad_money", ["price", "freight_value"]).collect()
    assert [(r["rules"], r["record"], r["geolocation_lat"]) for r in row] == [(["bad_money", "null_key"], {
        "order_id": " o ", "order_item_id": "-3", "product_id": None, "seller_id": None, "shipping_limit_date": None,
        "price": "12,50", "freight_value": None}, None)]
