"""Streaming jobs over landed files.

Every job reads a folder of Parquet files as a file stream with a declared
schema, keeps its progress in a checkpoint folder (so a stop and restart neither
loses nor repeats input), and writes to a sink folder of its own. ``run`` starts
a query with an ``availableNow`` trigger: it processes everything landed so far
in bounded micro-batches and stops, which is how a scheduled incremental job runs.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordermart.functions.scalars import blank_to_null, parse_double_text
from ordermart.operators.upsert import keep_lowest, read_upserted, upsert
from ordermart.plans import entities
from ordermart.plans.intake import SUBMISSION_META, intake_rows, seller_directory
from ordermart.sources.tables import RAW_SCHEMAS


@dataclass
class FileStream:
    """A folder of landed Parquet files, optionally narrowed by a file-name glob."""

    folder: str
    schema: StructType
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stateful queries with ``n`` state partitions.

    A streaming query copies the session's settings when it starts and keeps
    its number of state partitions for life (it is stored in the checkpoint),
    so the setting only needs to hold while ``start()`` runs.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Intake ----------------------------------------------------------------------

def start_intake(
    spark: SparkSession, source: FileStream, entries: DataFrame, sink: str, checkpoint: str,
    table_schema: StructType = RAW_SCHEMAS["merged_entries"],
) -> StreamingQuery:
    """Type, lay out and seller-fill submissions as they land; append them to
    ``sink``. The seller directory is a static side of a stream-static join."""
    rows = intake_rows(source.read(spark), table_schema, seller_directory(entries))
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


# Current-state orders ------------------------------------------------------------

ORDER_TEXT_COLUMNS = [f.name for f in RAW_SCHEMAS["shop_orders"].fields]


def start_orders_upsert(
    spark: SparkSession, source: FileStream, target: str, checkpoint: str, buckets: int = 64
) -> StreamingQuery:
    """Keep one row per order in ``target``: each micro-batch is merged by
    order id with the cleaning rule's winner (lowest raw text), so a late older
    version never overwrites the version the full rule keeps."""
    rule = keep_lowest(["order_id"], ORDER_TEXT_COLUMNS[1:])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        upsert(spark, target, rows.select(*ORDER_TEXT_COLUMNS), ["order_id"], rule, buckets)

    return (
        source.read(spark).writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The upserted orders in cleaned form (times parsed)."""
    stored = read_upserted(spark, target).select(*ORDER_TEXT_COLUMNS)
    return stored.withColumns(
        {c: entities.parse_time(c) for c in entities.ORDER_TIMES}
    )


# Running aggregates ---------------------------------------------------------------

def _upsert_sink(spark: SparkSession, target: str, keys: list[str], buckets: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, target, batch, keys, None, buckets)
    return write


def _start_update(spark, agg: DataFrame, target: str, checkpoint: str, keys: list[str], buckets: int,
                  partitions: int | None = None):
    with state_partitions(spark, partitions):
        return (
            agg.writeStream.outputMode("update")
            .foreachBatch(_upsert_sink(spark, target, keys, buckets))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def start_seller_totals(
    spark: SparkSession, source: FileStream, target: str, checkpoint: str, buckets: int = 16, partitions: int | None = None
) -> StreamingQuery:
    """Running submissions, price total and latest submission time per seller.

    Update mode emits only the sellers a batch changed; the sink upserts them.
    """
    s = source.read(spark).select(
        blank_to_null("seller_id").alias("seller_id"),
        parse_double_text(blank_to_null("price")).alias("price"),
        "submitted_at",
    )
    agg = s.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.sum("price").alias("price_total"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    return _start_update(spark, agg, target, checkpoint, ["seller_id"], buckets, partitions)


def start_hourly_sellers(
    spark: SparkSession, source: FileStream, target: str, checkpoint: str, buckets: int = 16, partitions: int | None = None
) -> StreamingQuery:
    """Submissions per (calendar hour, seller) with no watermark: a late row
    still updates its own hour. State grows with the hours seen."""
    s = source.read(spark).select(
        F.make_timestamp_ntz(  # from parts, so no time zone moves the hour
            F.year("submitted_at"), F.month("submitted_at"), F.day("submitted_at"), F.hour("submitted_at"),
            F.lit(0), F.lit(0).cast("decimal(16,6)"),
        ).alias("window_start"),
        blank_to_null("seller_id").alias("seller_id"),
    )
    agg = s.groupBy("window_start", "seller_id").agg(F.count(F.lit(1)).alias("submissions"))
    return _start_update(spark, agg, target, checkpoint, ["window_start", "seller_id"], buckets, partitions)


def hourly_submissions(spark: SparkSession, target: str) -> DataFrame:
    """Hourly rows and distinct sellers from the (hour, seller) table."""
    return read_upserted(spark, target).groupBy("window_start").agg(
        F.sum("submissions").cast("bigint").alias("submissions"),
        F.count("seller_id").alias("sellers"),
    )


def start_hourly_watermarked(
    spark: SparkSession, source: FileStream, sink: str, checkpoint: str, delay: str = "2 hours",
    partitions: int | None = None,
) -> StreamingQuery:
    """Hourly submissions with bounded state: rows later than ``delay`` behind
    the newest submission time are dropped, and an hour is written once the
    watermark passes its end (append mode). Distinct sellers are a fixed-size
    HyperLogLog sketch per hour."""
    # Watermarks need a zone-aware event time; the session zone maps the
    # wall-clock submission time to it and back.
    s = source.read(spark).withColumn("_event", F.col("submitted_at").cast("timestamp"))
    s = s.withWatermark("_event", delay)
    agg = s.groupBy(F.window("_event", "1 hour")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.approx_count_distinct(blank_to_null("seller_id")).alias("sellers"),
    ).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "submissions", "sellers",
    )
    with state_partitions(spark, partitions):
        return (
            agg.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(sink)
        )


def start_distinct_submissions(
    spark: SparkSession, source: FileStream, target: str, checkpoint: str, buckets: int = 64, partitions: int | None = None
) -> StreamingQuery:
    """Group forms sent more than once (all form fields equal, nulls equal) and
    keep the earliest copy; the group key is the JSON text of the form fields,
    which is exact and null-aware."""
    stream = source.read(spark)
    fields = [c for c in stream.columns if c not in SUBMISSION_META]
    keyed = stream.select(
        F.to_json(F.struct(*[F.col(c) for c in fields])).alias("_form"),
        "submitted_at", "submission_id",
    )
    agg = keyed.groupBy("_form").agg(
        F.min(F.struct("submitted_at", "submission_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return _start_update(spark, agg, target, checkpoint, ["_form"], buckets, partitions)


def distinct_submissions(spark: SparkSession, target: str) -> DataFrame:
    return read_upserted(spark, target).select(
        F.col("first.submission_id").alias("submission_id"),
        F.col("first.submitted_at").alias("submitted_at"),
        "copies",
    )
