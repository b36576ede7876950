"""Split rows into shards that are even in several sizes at once.

Rows of one group (equal texts, say) stay in one shard. This is vector bin packing:
each group is a vector of bytes, tokens and rows, and goes to the shard whose
residual capacity has the highest dot product with it.

The packing itself is a small sequential step, so it never sees single rows. Groups
are gathered into a fixed number of bundles by hash; only groups too large for a
bundle are packed on their own, and there can be no more of those than the
threshold allows. A group larger than a whole shard is split by row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

BUNDLES = 16_384
ROWS_PER_SLOT_RANGE = 100_000


def place(vectors: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each vector: largest first, each where the dot product of the
    vector and the residual capacity is highest; then the shards are evened out by
    moves from the fullest shard to the emptiest, in the first size."""
    share = vectors / np.maximum(vectors.sum(axis=0), 1)
    residual = np.full((n_shards, vectors.shape[1]), 1 / n_shards)
    shard = np.zeros(len(vectors), dtype=int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (residual >= share[i]).all(axis=1)
        fit = residual @ share[i]
        shard[i] = np.argmax(np.where(fits, fit, fit - 1e3) if fits.any() else residual.min(axis=1))
        residual[shard[i]] -= share[i]
    for _ in range(20 * n_shards):
        low, high = np.argmin(residual[:, 0]), np.argmax(residual[:, 0])
        gap = residual[high, 0] - residual[low, 0]
        mine = np.flatnonzero(shard == low)
        if not len(mine):
            break
        best = mine[np.argmin(np.abs(share[mine, 0] - gap / 2))]
        if share[best, 0] >= gap or share[best, 0] <= 0:
            break
        shard[best] = high
        residual[low] += share[best]
        residual[high] -= share[best]
    return shard


def assign_shards(rows: DataFrame, group: str, sizes: list[str], n_shards: int, id_column: str = "id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``group`` is a hash whose equal values stay together, unless they outweigh a whole
    shard; ``sizes`` are non-negative
    numbers to balance, the most important first, beside the number of rows. Shards
    depend on the rows alone, not on their order. Null sizes count as 0. Rows equal in
    every column may swap slots. An empty table stays empty.
    """
    rows = stored(rows, "shard-rows")
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_s{i}") for i, c in enumerate(sizes)] + [
        F.count(F.lit(1)).alias(f"_s{len(sizes)}")]
    names = [f"_s{i}" for i in range(len(sums))]
    total = rows.agg(*sums).first()
    n_rows = total[names[-1]]

    # groups that weigh more than a 32nd of a shard in any size: at most 32 * n_shards for each size
    limit = 1 / (32 * n_shards)
    groups = stored(rows.groupBy(F.col(group).alias("_group")).agg(*sums), "shard-groups")
    weight = F.greatest(*[F.col(n) / float(total[n] or 1) for n in names])
    large = groups.withColumn("_weight", weight).where(F.col("_weight") > limit).orderBy("_group").collect()
    bundles = groups.where(weight <= limit).groupBy(F.pmod("_group", F.lit(BUNDLES)).alias("_bundle")).agg(
        *[F.sum(n).alias(n) for n in names]).orderBy("_bundle").collect()

    keys, vectors = [], []
    for g in large:
        # only a group that outweighs a whole shard is split; shards could not be near equal otherwise
        parts = int(np.ceil(g["_weight"] * n_shards * 4)) if g["_weight"] * n_shards > 1 else 1
        for part in range(parts):
            keys.append((g["_group"], None, parts, part))
            vectors.append([float(g[n] or 0) / parts for n in names])
    for b in bundles:
        keys.append((None, b["_bundle"], 1, 0))
        vectors.append([float(b[n] or 0) for n in names])
    shards = place(np.array(vectors), n_shards) if vectors else []
    spark = rows.sparkSession
    schema = "_large long, _bundle long, _parts int, _part int, shard int"
    plan = [(*key, int(s)) for key, s in zip(keys, shards, strict=True)]
    of_large = spark.createDataFrame([p for p in plan if p[0] is not None], schema).groupBy("_large").agg(
        F.array_sort(F.collect_list(F.struct("_part", "shard"))).alias("_places"))
    of_bundle = spark.createDataFrame([p for p in plan if p[0] is None], schema).select("_bundle", F.col("shard").alias("_home"))

    # both lists are bounded by the constants above
    placed = rows.withColumn("_bundle", F.pmod(group, F.lit(BUNDLES))).withColumn("_hash", F.xxhash64(id_column, group))
    placed = placed.join(F.broadcast(of_bundle), "_bundle", "left").join(
        F.broadcast(of_large), F.col(group) == F.col("_large"), "left")
    part = F.pmod("_hash", F.size("_places"))
    placed = placed.withColumn("shard", F.when(F.col("_large").isNotNull(), F.get(F.col("_places"), part.cast("int"))["shard"])
                               .otherwise(F.col("_home")))

    # number rows within ranges of a hash, then add the rows of the ranges before
    ranges = n_rows // ROWS_PER_SLOT_RANGE + 1
    placed = placed.withColumn("_range", F.pmod(F.xxhash64(F.lit(1), "_hash"), F.lit(ranges)))
    before = placed.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = before.withColumn("_before", F.sum("_n").over(Window.partitionBy("shard").orderBy("_range")) - F.col("_n")).drop("_n")
    within = Window.partitionBy("shard", "_range").orderBy("_hash", *[c for c in rows.columns])
    placed = placed.withColumn("_at", F.row_number().over(within) - 1).join(before, ["shard", "_range"])
    return placed.select(*rows.columns, "shard", (F.col("_before") + F.col("_at")).alias("slot"))


def text_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What sharding needs to know of each document: ``id, bytes, tokens, text_crc32, text_hash``.

    Bytes are those of the UTF-8 text plus one; tokens are estimated by the number of
    gaps between words. A null text has the size of an empty one but a group of its own."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    gaps = F.octet_length(text) - F.octet_length(F.translate(text, " \n\t", ""))
    return docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("bytes"),
        (gaps + 1).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col(text_column)).alias("text_hash"),
    )
