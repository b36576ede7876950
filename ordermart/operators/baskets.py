"""Co-occurrence of items within baskets: pair counts and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_pairs(baskets: DataFrame, basket: str, item: str, ordered: bool = False) -> DataFrame:
    """Pairs of distinct items sharing a basket, one row per (basket, pair).

    ``baskets`` must already hold each (basket, item) once. Unordered pairs keep
    ``a < b``; ordered pairs keep both directions. This is an equi-join on the
    basket key; the rows it emits per basket grow with the square of that
    basket's distinct items.
    """
    left = baskets.select(F.col(basket), F.col(item).alias("a"))
    right = baskets.select(F.col(basket), F.col(item).alias("b"))
    cond = (F.col("a") != F.col("b")) if ordered else (F.col("a") < F.col("b"))
    return left.join(right, basket, "inner").where(cond)


BLOCK_ITEMS = 500  # items on the left side of one block of pairs, on average


def pair_counts(
    baskets: DataFrame, basket: str, item: str, min_count: int = 2, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Unordered item pairs (``a < b``) and the number of baskets holding both,
    for pairs held by at least ``min_count`` baskets.

    Items in fewer than ``min_count`` baskets cannot be part of such a pair and
    go first. Each basket's items are then dealt over blocks of about
    ``block_items``, and every block meets the whole basket, so the pairs of a
    large basket are made by many tasks and counted before they are shuffled.
    """
    distinct = baskets.select(basket, item).where(F.col(item).isNotNull()).distinct()
    holders = distinct.groupBy(item).agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") >= min_count)
    frequent = distinct.join(holders, item, "left_semi")
    sizes = frequent.groupBy(basket).agg(F.count(F.lit(1)).alias("_items")).where(F.col("_items") > 1)
    placed = frequent.join(sizes.select(basket, F.ceil(F.col("_items") / block_items).alias("_blocks")), basket)
    left = placed.select(basket, F.pmod(F.xxhash64(item), "_blocks").alias("_block"), F.col(item).alias("a"))
    right = placed.select(
        basket, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_block"), F.col(item).alias("b")
    )
    pairs = left.join(right, [basket, "_block"]).where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)


def association_rules(
    baskets: DataFrame, basket: str, item: str, min_both: int = 5
) -> DataFrame:
    """Rules A -> B with support, confidence and lift over baskets of items.

    Baskets without any non-null item are left out. The distinct
    (basket, item) rows are checkpointed once and feed the basket total (one
    scalar), the per-item counts and the pairs. Pairs per basket are bounded
    by the square of the number of distinct items (categories, here).
    """
    distinct = baskets.select(basket, item).where(F.col(item).isNotNull()).distinct().checkpoint(eager=True)
    n_baskets = distinct.select(F.count_distinct(basket)).first()[0]
    holding = distinct.groupBy(item).agg(F.count(F.lit(1)).alias("_holding"))
    both = (
        basket_pairs(distinct, basket, item, ordered=True)
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("both"))
        .where(F.col("both") >= min_both)
    )
    ha = holding.select(F.col(item).alias("a"), F.col("_holding").alias("_ha"))
    hb = holding.select(F.col(item).alias("b"), F.col("_holding").alias("_hb"))
    n = F.lit(float(n_baskets or 0))
    out = both.join(ha, "a").join(hb, "b")
    support = F.col("both") / n
    confidence = F.col("both") / F.col("_ha")
    lift = confidence / (F.col("_hb") / n)
    return out.select(
        "a", "b", "both",
        support.alias("support"), confidence.alias("confidence"), lift.alias("lift"),
    )
