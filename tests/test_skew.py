"""A seller holding a third of all order lines: with broadcasts off, the item
fact's seller join is split by AQE's skew handling and the result is unchanged."""

import os
import tempfile

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import entities_sql
from ordermart.sources.tables import STAR_INPUTS, read_table
from tests.compare import assert_same, duck

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_seller_is_split(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    skewed = tempfile.mkdtemp(prefix="skewed-")
    hot = read_table(spark, root, "shop_sellers").where("seller_id IS NOT NULL").agg(F.min("seller_id")).first()[0]
    for t in STAR_INPUTS:
        df = read_table(spark, root, t)
        if t == "order_lines":
            # Every third line moves to one seller, so it holds about a third of all lines.
            idx = F.abs(F.xxhash64("order_id", "order_item_id", "product_id")) % 3
            df = df.withColumn("seller_id", F.when(idx == 0, F.lit(hot)).otherwise(F.col("seller_id")))
        df.repartition(8).write.parquet(f"{skewed}/{t}.parquet")
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        df = jobs.fact_order_items(spark, skewed)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in final
        assert "skew=true" in final
        assert_same(df, duck(skewed), entities_sql.FACT_ORDER_ITEMS_SQL)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
