"""Sketch-based and sampled views: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sampling import bernoulli_sample


def approx_distinct_buyers_by_month(fact_keep_repeat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per purchase month.

    Each task keeps a fixed-size sketch per month, so memory does not grow
    with the number of persons.
    """
    return (
        fact_keep_repeat.where(F.col("customer_unique_id").isNotNull())
        .groupBy("purchase_year", "purchase_month")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers"))
    )


def approx_delivery_quantiles(fact_orders_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of delivery days per buyer state (GK sketch)."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (
        fact_orders_df.where(F.col("delivery_days").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "customer_state", "n",
            F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"),
        )
    )


def heavy_sellers(items_fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all lines.

    Counted exactly: per-seller counts are combined map-side, so the state is
    one counter per seller per task, and the estimate has zero error. The
    per-seller counts are checkpointed once and give both the total and the
    result, so the lines are read a single time.
    """
    per_seller = items_fact.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    total = per_seller.agg(F.sum("_n")).first()[0] or 0
    return per_seller.where(F.col("_n") >= F.lit(min_share * total)).select(
        "seller_id", F.col("_n").cast("double").alias("lines_estimate")
    )


def stratified_order_sample(fact_orders_df: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """About ``fraction`` of orders within each buyer state, repeatable per seed."""
    return bernoulli_sample(fact_orders_df.select("order_id", "customer_state"), "order_id", fraction, seed)
