"""Intermediate tables and size-checked filters shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    Cuts lineage: a lost executor rereads files instead of repeating the work."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_ids(df: DataFrame, column: str, ids: DataFrame, keep: bool = True, broadcast_bytes: int = 64_000_000) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the distinct values in ``ids``, or,
    with ``keep`` false, the other rows (rows without a value among them).

    ``ids`` has one column ``id`` and should be stored. Its size is measured: up to
    ``broadcast_bytes`` are sent to every executor, so ``df`` (often whole texts) is
    filtered where it is read; a longer list goes through a shuffled join.
    """
    size = ids.agg(F.sum(F.octet_length(F.col("id").cast("string")) + 16)).first()[0] or 0
    if size <= broadcast_bytes:
        ids = F.broadcast(ids)
    return df.join(ids.withColumnRenamed("id", "_listed"), F.col(column) == F.col("_listed"), "left_semi" if keep else "left_anti")
