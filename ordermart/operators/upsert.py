"""Keyed upserts into Parquet tables kept in hash buckets.

A merge reads only the buckets its rows touch, combines them with the new rows by key
and writes the result to new folders. One commit row then names the current folder of
every bucket of every table. All changes of a merge so become visible together, and a
merge that stops at any point leaves the committed tables as they were. Merges are
idempotent: applying the same rows twice leaves the tables unchanged, so a replayed
micro-batch after a restart or a lost executor does no harm.

    {folder}/merges/{id}/{table}/_bucket={n}/    rows of one bucket, never changed again
    {folder}/_commits/version={n}/               one row: the current folder of every bucket

A folder has one writer at a time. Replaced bucket folders are left in place, so readers
of an earlier version are not disturbed; remove them by age with the storage's own rules.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ordermart.functions.scalars import pack_id, unpack_id
from ordermart.operators.keys import keep_lowest_per_key

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
WHOLE = -1  # stands for all buckets of a table that was written as a whole
COMMIT_SCHEMA = "buckets int, schemas map<string,string>, parts map<string,map<int,string>>"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def keep_lowest(keys: Sequence[str], order_by: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: per key, the row whose ``order_by`` columns are lowest wins."""
    def rule(rows: DataFrame) -> DataFrame:
        return keep_lowest_per_key(rows, keys, order_by=list(order_by))
    return rule


def _replace_stored(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    def rule(rows: DataFrame) -> DataFrame:
        return keep_lowest_per_key(rows, keys, order_by=["_stored"])
    return rule


class BucketedTables:
    """The tables of one folder, as last committed plus this object's own changes.

    ``buckets`` sets the number of buckets of a new folder; an existing one keeps its own.
    Changes are seen by ``read`` at once and by everyone else after ``commit``.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = 0
        self.buckets = buckets
        self.schemas: dict[str, str] = {}
        self.parts: dict[str, dict[int, str]] = {}
        try:
            files = spark.read.parquet(f"{self.folder}/_commits").inputFiles()
        except AnalysisException:  # nothing committed yet
            return
        self.version = max(int(re.findall(r"version=(\d+)", f)[-1]) for f in files)
        last = spark.read.parquet(f"{self.folder}/_commits/version={self.version}").first()
        self.buckets, self.schemas, self.parts = last.buckets, dict(last.schemas), dict(last.parts)

    def read(self, table: str, buckets: set[int] | None = None) -> DataFrame | None:
        """The rows of a table, or of some of its buckets; None if it was never written."""
        if table not in self.schemas:
            return None
        schema = StructType.fromJson(json.loads(self.schemas[table]))
        parts = [part for b, part in self.parts[table].items() if buckets is None or b in buckets or b == WHOLE]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{part}" for part in parts])

    def touched(self, rows: DataFrame, keys: Sequence[str]) -> set[int]:
        """The buckets that hold the keys of ``rows``."""
        return {r[0] for r in rows.select(bucket_of(keys, self.buckets)).distinct().collect()}

    def upsert(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        bucket_keys: Sequence[str] | None = None,
    ) -> None:
        """Merge ``updates`` into ``table``.

        ``merge`` reduces the union of stored and new rows to one row per key; the
        default lets new rows replace stored rows with the same key (keys compare
        null-safely, so a null key is a key of its own). ``bucket_keys`` (default
        ``keys``) picks the columns that place a row in a bucket, so rows sharing
        them, such as all partial rows of one order, live in one bucket.
        """
        place = list(bucket_keys or keys)
        new = updates.withColumn("_stored", F.lit(False)).persist()  # read for its buckets, then merged
        try:
            touched = self.touched(new, place)
            stored = self.read(table, touched)
            rows = new if stored is None else stored.withColumn("_stored", F.lit(True)).unionByName(new)
            merged = _replace_stored(keys)(rows).drop("_stored") if merge is None else merge(rows.drop("_stored"))
            self._write(table, merged, place, touched)
        finally:
            new.unpersist()

    def replace_keys(self, table: str, keys_df: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> None:
        """Make ``rows`` the only stored rows for the keys in ``keys_df``: stored rows
        of those keys are removed (also when ``rows`` has none for a key) and ``rows``,
        which may hold no other keys, are added. Without ``keys_df``, ``rows`` are all rows
        of the table, and are written as they are spread, without moving them into buckets."""
        if keys_df is None:
            part = f"merges/{uuid.uuid4().hex}/{table}"
            rows.write.option("compression", "zstd").parquet(f"{self.folder}/{part}")
            self.parts[table], self.schemas[table] = {WHOLE: part}, rows.schema.json()
            return
        touched = self.touched(keys_df, keys)
        stored = self.read(table, touched)
        if stored is not None:
            rows = stored.join(keys_df.select(*keys).distinct(), list(keys), "left_anti").unionByName(rows)
        self._write(table, rows, keys, touched)

    def replace_part(self, table: str, column: str, value: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Make ``rows`` the only stored rows whose ``column``, never null, is ``value``. All
        ``rows`` have that value. Stored rows need no comparison by key for this."""
        stored = self.read(table)
        if stored is not None:
            rows = stored.where(F.col(column) != value).unionByName(rows)
        self._write(table, rows, keys, set(range(self.buckets)))

    def _write(self, table: str, rows: DataFrame, place: Sequence[str], touched: set[int]) -> None:
        """Write the new content of the ``touched`` buckets; a bucket without rows gets no folder."""
        part = f"merges/{uuid.uuid4().hex}/{table}"
        placed = rows.withColumn(BUCKET, bucket_of(place, self.buckets))
        # rebalancing keeps a bucket's rows in few files and splits a bucket that is too large for one;
        # ids are packed on the way, as they are most of what it moves
        ids = [f.name for f in rows.schema.fields if f.dataType == StringType() and f.name.endswith("_id")]
        packed = placed.withColumns({c: pack_id(c) for c in ids}).hint("rebalance", BUCKET)
        packed.withColumns({c: unpack_id(c) for c in ids}).write.option("compression", "zstd").partitionBy(BUCKET).parquet(f"{self.folder}/{part}")
        written = self.spark.read.schema(placed.schema).parquet(f"{self.folder}/{part}").select(BUCKET).distinct()
        kept = {b: p for b, p in self.parts.get(table, {}).items() if b not in touched and b != WHOLE}
        self.parts[table] = kept | {r[0]: f"{part}/{BUCKET}={r[0]}" for r in written.collect()}
        self.schemas[table] = rows.schema.json()

    def commit(self) -> None:
        """Make all changes current with one file."""
        row = self.spark.createDataFrame([(self.buckets, self.schemas, self.parts)], COMMIT_SCHEMA)
        # append: a stopped commit may have left the folder, without a file in it
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/_commits/version={self.version + 1}")
        self.version += 1


def upsert(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Upsert ``updates`` into the single table kept at ``target`` and commit."""
    tables = BucketedTables(spark, target, buckets)
    tables.upsert("rows", updates, keys, merge)
    tables.commit()


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of the table that ``upsert`` keeps at ``target``."""
    rows = BucketedTables(spark, target).read("rows")
    if rows is None:
        raise FileNotFoundError(f"no upserted table at {target}")
    return rows
