"""Inputs as they arrive: folders of part files, odd text in CSV cells, edge values."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.functions.scalars import parse_money
from ordermart.plans import reports
from ordermart.plans.intake import union_records
from ordermart.sources.files import read_csv_typed, write_csv
from ordermart.sources.tables import RAW_SCHEMAS, conform

STREAMS = ["stream_intake", "stream_orders_upsert", "stream_seller_totals", "stream_submission_windows",
           "stream_submission_windows_watermarked", "stream_distinct_submissions"]


@pytest.fixture(scope="module")
def folder_tables(spark, odd):
    """The same tables, each as a folder of several part files."""
    root = tempfile.mkdtemp(prefix="folders-")
    for name in ("shop_orders", "entry_submissions", "merged_entries"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_of_part_files(spark, odd, folder_tables, name):
    one, many = (getattr(jobs, name)(spark, root).drop("_unparsed") for root in (odd, folder_tables))
    if "price_total" in one.columns:  # a sum of doubles depends on their order
        one, many = (df.withColumn("price_total", F.round("price_total", 4)) for df in (one, many))
    assert one.count() > 0
    assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_csv_keeps_text_as_it_is(spark):
    texts = [" new ", "a\nb", "a\r\nb", "a\rb", 'say "x", y', "", None, "\\", "tab\t"]
    schema = RAW_SCHEMAS["shop_sellers"]
    rows = [(str(i), None, t, "SP") for i, t in enumerate(texts)]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_csv(spark.createDataFrame(rows, schema), path)
    back = read_csv_typed(spark, path, schema, multi_line=True)
    assert {r["seller_id"]: r["seller_city"] for r in back.collect()} == {str(i): t for i, t in enumerate(texts)}


def test_unreadable_cells_become_null(spark):
    schema = RAW_SCHEMAS["order_payments"]
    text = spark.createDataFrame([("o", "1", "voucher", "x", "1.00")], [f.name for f in schema.fields])
    assert conform(text, schema).first()["payment_installments"] is None
    table = spark.createDataFrame([("o", 1.5)], "order_id string, price double")
    both = union_records(table, spark.createDataFrame([("p", "12,5")], "order_id string, price string"))
    assert {r["order_id"]: r["price"] for r in both.collect()} == {"o": 1.5, "p": None}
    assert {r["order_id"]: r["_unparsed"] for r in both.collect()} == {"o": None, "p": {"price": "12,5"}}


def test_money_with_a_line_break_is_not_money(spark):
    rows = spark.createDataFrame([("12.50\n",), ("12.50",)], "v string").select(parse_money("v")).collect()
    assert [r[0] for r in rows] == [None, Decimal("12.50")]


def test_equal_prices_are_no_outliers(spark):
    rows = [(f"o{i}", 1, "p", "s", "toys", Decimal("1.29")) for i in range(11)]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, seller_id string, "
                                        "product_category_name_english string, price decimal(18,2)")
    assert reports.price_outliers_by_category(items).count() == 0


def test_hours_do_not_depend_on_the_session_zone(spark, folder_tables):
    want = jobs.stream_submission_windows(spark, folder_tables).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert sorted(jobs.stream_submission_windows(spark, folder_tables).collect()) == sorted(want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_review_backlog(spark):
    rows = [("r1", "o", "2018-01-01 10:00:00", "2018-01-03 00:00:00"), ("r2", "o", "2018-01-02 00:00:00", "bad"),
            ("r3", "o", "2018-01-02 09:00:00", "2017-12-01 00:00:00"), (None, "o", "2018-01-01 10:00:00", None)]
    found = reports.review_answer_backlog(spark.createDataFrame(
        rows, "review_id string, order_id string, review_creation_date string, review_answer_timestamp string"))
    assert [tuple(r) for r in found.orderBy("day").collect()] == [
        (dt.date(2018, 1, 1), 1, 0, 1), (dt.date(2018, 1, 2), 2, 1, 2), (dt.date(2018, 1, 3), 0, 1, 1)]


def test_price_bands(spark):
    items = spark.createDataFrame([("p", Decimal(x)) for x in (1, 2, 2, 3, 9)] + [("q", Decimal(5))], "product_id string, price decimal(18,2)")
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name_english string")
    found = {r[0]: tuple(r)[1:] for r in reports.category_price_bands(items, products).collect()}
    assert found["toys"] == (5, 2, 2, 3, 0.6, 0.0, 0.2, 0.2)
    assert found[None] == (1, 5, 5, 5, 1.0, 0.0, 0.0, 0.0)
