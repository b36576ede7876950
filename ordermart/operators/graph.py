"""Connected components of large undirected graphs with DataFrame joins.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped minimum and an equi-join, the number of rounds grows with the log of
the component size, and every round is checkpointed so lineage stays short and
a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its
    neighbourhood."""
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = e.join(m, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    return out.where(F.col("src") != F.col("dst"))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = smaller.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(own).where(F.col("src") != F.col("dst"))


def _fingerprint(e: DataFrame) -> tuple:
    row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of the
    same type. Returns ``id, component`` for every node (isolated nodes are
    their own component).
    """
    e = _both_ways(edges.where(F.col("src") != F.col("dst")).select("src", "dst")).checkpoint(eager=True)
    before = _fingerprint(e)
    for _ in range(max_rounds):
        e = _both_ways(_large_star(e))
        e = _both_ways(_small_star(e)).checkpoint(eager=True)
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    label = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return nodes.select("id").distinct().join(
        label.withColumnRenamed("src", "id"), "id", "left"
    ).select("id", F.coalesce("component", "id").alias("component"))


def basket_star_edges(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """Edges that connect every item of a basket to the basket's smallest item.

    The same components as linking all pairs in the basket, with one edge per
    item instead of one per pair.
    """
    distinct = baskets.select(basket, item).where(F.col(item).isNotNull()).distinct()
    centre = distinct.groupBy(basket).agg(F.min(item).alias("dst"))
    return distinct.join(centre, basket).select(F.col(item).alias("src"), "dst").where(
        F.col("src") != F.col("dst")
    )
