"""Calendar helpers: month indexes, gap-free day ranges and trailing windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so the previous calendar month is ``index - 1``."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def with_previous_month(
    df: DataFrame, keys: list[str], value: str, prev_name: str,
    year: str = "purchase_year", month: str = "purchase_month",
) -> DataFrame:
    """Add the same keys' ``value`` one calendar month earlier (null if absent).

    An equi-join on (keys, month index) rather than ``lag``, so a gap month
    gives null instead of the value of an older month.
    """
    cur = df.withColumn("_m", month_index(year, month))
    prev = df.select(*keys, (month_index(year, month) + 1).alias("_m"), F.col(value).alias(prev_name))
    return cur.join(prev, [*keys, "_m"], "left").drop("_m")


def daily_counts_with_trailing_mean(
    daily: DataFrame, date_col: str, count_col: str, days: int = 7, mean_col: str = "rolling_mean"
) -> DataFrame:
    """Fill every date between the first and last with a count (0 when absent)
    and add the mean over the date and the ``days - 1`` dates before it.

    Each day's count is spread onto the ``days`` dates it contributes to and
    summed there, so the trailing window is a grouped sum, not a global window
    over one partition. Dates before the first one count as 0.
    """
    bounds = daily.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias(date_col))
    spread = daily.select(
        F.explode(F.sequence(F.col(date_col), F.date_add(F.col(date_col), days - 1))).alias(date_col),
        F.col(count_col).alias("_c"),
    ).groupBy(date_col).agg(F.sum("_c").alias("_window_sum"))
    return (
        calendar.join(daily, date_col, "left")
        .join(spread, date_col, "left")
        .select(
            date_col,
            F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col),
            (F.coalesce(F.col("_window_sum"), F.lit(0)) / F.lit(float(days))).alias(mean_col),
        )
    )
