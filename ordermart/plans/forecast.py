"""Weekly demand forecast per product category.

The shop's weekly total is carried forward along its trend and split by each category's
recent share of sales. Single categories sell too few lines a week for trends of their own.
Level and trend are medians, so one promotion week does not bend them. How far back shares
reach, and how much of the trend continues, is chosen by forecasting past quarters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORY = "product_category_name_english"
HALF = 13  # weeks whose median is the level; the trend compares it with as many weeks before


def weekly_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines per English category and week of purchase (``week_start``, a Monday).

    Lines are counted per product before they meet the products, so a hot product is one row a week.
    """
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start"))
    per_product = items.select("order_id", "product_id").join(bought, "order_id").groupBy("product_id", "week_start").agg(
        F.count(F.lit(1)).alias("lines"))
    return per_product.join(products.select("product_id", CATEGORY), "product_id", "left").groupBy(CATEGORY, "week_start").agg(
        F.sum("lines").alias("lines"))


def _median(values: Column) -> Column:
    """The median of an array; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _lines_when(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("lines")).otherwise(0))


def _levels(dated: DataFrame) -> DataFrame:
    """Per origin: the shop's weekly level before it, and the change from week to week.

    Weeks without sales count as zero, weeks before the first sale not at all.
    """
    totals = dated.where("age > 0").groupBy("origin").agg(
        F.array(*[_lines_when(F.col("age") == age) for age in range(1, 2 * HALF + 1)]).alias("totals"),
        F.max("age").alias("oldest"))
    known = F.slice("totals", F.lit(1), F.least("oldest", F.lit(2 * HALF)))
    level, before = _median(F.slice(known, 1, HALF)), _median(F.slice(known, HALF + 1, HALF))
    return totals.select("origin", level.alias("level"), F.coalesce((level - before) / HALF, F.lit(0.0)).alias("trend"))


def demand_forecast(
    weekly: DataFrame,
    start: str,
    weeks: int = 13,
    share_weeks: Sequence[int] = (52, 26, 13, 8),
    trend_parts: Sequence[float] = (0.5, 1.0, 0.0),
    past_quarters: int = 4,
) -> DataFrame:
    """Forecast the ``weeks`` weeks from the Monday ``start`` on, beside what was then sold.

    ``weekly`` comes from ``weekly_lines``. Each category sold before ``start`` has a row per
    week. Lines from ``start`` on only fill ``actual_lines``. The setting with the smallest
    absolute error over forecasts begun 1 to ``past_quarters`` times ``weeks`` earlier is
    used; a shop without such a past gets the first of each.
    """
    weekly = weekly.where("week_start IS NOT NULL").checkpoint(eager=True)
    first_day = F.lit(start).cast("date")
    origins = F.array(*[F.lit(weeks * quarter) for quarter in range(past_quarters + 1)])
    dated = weekly.withColumn("origin", F.explode(origins)).withColumn(
        "age", (F.datediff(first_day, "week_start") / 7).cast("int") - F.col("origin"))

    sold = [_lines_when(F.col("age").between(1, reach)) for reach in share_weeks]
    actual = [_lines_when(F.col("age") == -week) for week in range(weeks)]
    categories = dated.groupBy("origin", CATEGORY).agg(
        F.array(*sold).alias("sold"), F.array(*actual).alias("actual"), F.min(-F.col("age")).alias("first"),
    ).where("first < 0")
    settings = categories.select("origin", CATEGORY, "actual", F.posexplode("sold").alias("reach", "lines")).withColumn(
        "share", F.coalesce(F.try_divide("lines", F.sum("lines").over(Window.partitionBy("origin", "reach"))), F.lit(0.0)))
    settings = settings.join(F.broadcast(_levels(dated)), "origin").withColumn(
        "part", F.explode(F.array(*[F.lit(float(part)) for part in trend_parts])))
    ahead = F.sequence(F.lit(0), F.lit(weeks - 1))  # the level stands in the middle of its weeks
    forecasts = settings.withColumn("forecast", F.transform(ahead, lambda week: F.col("share") * F.greatest(
        F.lit(0.0), F.col("level") + F.col("part") * F.col("trend") * (week + (HALF + 1) / 2))))

    misses = F.aggregate(F.zip_with("forecast", "actual", lambda f, a: F.abs(f - a)), F.lit(0.0), lambda total, miss: total + miss)
    best = forecasts.where("origin > 0").groupBy("reach", "part").agg(F.round(F.sum(misses), 6).alias("miss")).orderBy(
        "miss", "reach", "part").first()
    reach, part = (best["reach"], best["part"]) if best else (0, float(trend_parts[0]))
    chosen = forecasts.where((F.col("origin") == 0) & (F.col("reach") == reach) & (F.col("part") == part))
    rows = chosen.select(CATEGORY, F.posexplode(F.arrays_zip("forecast", "actual")).alias("week", "lines"))
    return rows.select(
        CATEGORY, F.date_add(first_day, F.col("week") * 7).alias("week_start"),
        F.col("lines.forecast").alias("forecast_lines"), F.col("lines.actual").alias("actual_lines"))
