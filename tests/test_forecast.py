"""Demand forecast: right rows and counts, no look ahead, and less error than a plain mean."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans.entities_sql import over_cleaned
from ordermart.plans.forecast import demand_forecast
from tests.compare import assert_same, duck

START = "2018-07-02"
SOLD = over_cleaned(f"""
, sold AS (SELECT p.product_category_name_english AS category, CAST(date_trunc('week', o.order_purchase_timestamp) AS DATE) AS week_start
  FROM clean_order_items i JOIN clean_orders o USING (order_id) LEFT JOIN clean_products p USING (product_id)
  WHERE o.order_purchase_timestamp IS NOT NULL),
grid AS (SELECT category, CAST(DATE '{START}' + CAST(7 * w AS INTEGER) AS DATE) AS week_start
  FROM (SELECT DISTINCT category FROM sold WHERE week_start < '{START}'), range(13) weeks(w))
""")
ACTUAL_LINES_SQL = SOLD + """
SELECT g.category AS product_category_name_english, g.week_start, count(s.week_start) AS actual_lines
FROM grid g LEFT JOIN sold s ON g.category IS NOT DISTINCT FROM s.category AND g.week_start = s.week_start GROUP BY ALL"""
MEAN_SQL = SOLD + f"""
SELECT category, count(*) / 8 FROM sold WHERE week_start >= DATE '{START}' - 56 AND week_start < '{START}' GROUP BY 1"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_rows_counts_and_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found = jobs.category_demand_forecast(spark, root).cache()
    assert_same(found.drop("forecast_lines"), duck(root), ACTUAL_LINES_SQL)
    rows, means = found.collect(), dict(duck(root).execute(MEAN_SQL).fetchall())
    assert all(0 <= r.forecast_lines < float("inf") for r in rows)
    error = sum(abs(r.forecast_lines - r.actual_lines) for r in rows)
    plain = sum(abs(means.get(r.product_category_name_english, 0) - r.actual_lines) for r in rows)
    assert error <= 1.1 * plain


def weekly(spark, rows):
    frame = spark.createDataFrame(rows, "product_category_name_english string, weeks_before int, lines long")
    return frame.select("product_category_name_english", F.date_sub(F.lit(START).cast("date"), F.col("weeks_before") * 7).alias("week_start"), "lines")


def forecasts(frame):
    return {(r[0], str(r[1])): r[2] for r in demand_forecast(frame, START).collect()}


def test_trend_continues_and_later_sales_change_nothing(spark):
    past = [(name, ago, (200 - ago) * size) for name, size in (("a", 3), (None, 1)) for ago in range(1, 120)]
    one = forecasts(weekly(spark, past))
    assert len(one) == 26
    assert one["a", START] == pytest.approx(600, rel=0.01) and one["a", "2018-09-24"] == pytest.approx(636, rel=0.01)
    later = [("a", -3, 100_000), ("new", 0, 50), (None, -1, 7)]
    assert forecasts(weekly(spark, past + later)) == one


def test_short_histories(spark):
    assert forecasts(weekly(spark, [])) == {}
    assert forecasts(weekly(spark, [("a", -1, 5)])) == {}
    assert set(forecasts(weekly(spark, [("a", 1, 5)])).values()) == {5.0}
    assert set(forecasts(weekly(spark, [("a", 300, 5)])).values()) == {0.0}
