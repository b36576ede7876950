"""What a load changed in a table, stored for consumers that keep a copy of it.

    {folder}/parts/{id}/    the changes of one load
    {folder}/_loads/        one record per load: its id and folder

A load's changes become visible with its record. A load that stops earlier leaves only
a folder that nobody reads, and a recorded load is not stored again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that differ between two states of a table with unique, non-null ``keys``.

    ``change`` is ``insert``, ``update`` or ``delete``. The row is that of the later state,
    for a deletion that of the earlier one. ``changed_columns`` names the columns that an
    update changed, in alphabetical order; nulls are equal.
    """
    rest = [c for c in after.columns if c not in keys]
    old = before.select(*keys, F.struct(*rest).alias("_old"))
    new = after.select(*keys, F.struct(*rest).alias("_new"))
    both = old.join(new, list(keys), "full")
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(rest)]))
    none = F.array().cast("array<string>")
    return both.withColumn("change", change).withColumn(
        "changed_columns", F.when(F.col("change") == "update", changed).otherwise(none)
    ).where("change != 'update' OR size(changed_columns) > 0").withColumn("_row", F.coalesce("_new", "_old")).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}") for c in after.columns], "change", "changed_columns")


class ChangeFeed:
    """The changes of successive loads in ``folder``. It has one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _loads(self) -> dict[str, str]:
        try:
            rows = self.spark.read.schema("load_id string, part string").parquet(f"{self.folder}/_loads").collect()
        except AnalysisException:  # nothing stored yet
            return {}
        return {r["load_id"]: r["part"] for r in rows}

    def publish(self, load_id: str, before: DataFrame, after: DataFrame, keys: Sequence[str]) -> bool:
        """Store what a load changed; false if its changes are stored already."""
        if load_id in self._loads():
            return False
        part = f"parts/{uuid.uuid4().hex}"
        table_changes(before, after, keys).write.parquet(f"{self.folder}/{part}")
        record = self.spark.createDataFrame([(load_id, part)], "load_id string, part string")
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/_loads")
        return True

    def read(self, load_id: str) -> DataFrame:
        """The changes of one load."""
        part = self._loads().get(load_id)
        if part is None:
            raise FileNotFoundError(f"no load {load_id} under {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/{part}")
