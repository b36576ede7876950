"""CSV and Parquet files: typed CSV reads bound by header name, CSV and flat
Parquet writes, and a partitioned Parquet layout for monthly readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.flatten import flatten_arrays
from ordermart.sources.csv_records import csv_records

# What the parser reports for an unquoted empty field; never found in files, so that
# quoted empty text is not taken for null.
NULL_CELL = "\x00null\x00"
BOM = "﻿"


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = False,
    table: str = "csv",
) -> DataFrame:
    """Read headered CSV and bind columns by header name, not position.

    Every field is read as text first (no inference pass), a byte-order mark on
    the first header name is dropped, then known columns are cast to
    ``schema``; unknown columns stay as text after them. ``multi_line`` allows
    quoted line breaks inside fields; it reads the files twice, so keep it for
    free-text tables only.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("nullValue", NULL_CELL)
        .option("multiLine", "true" if multi_line else "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if multi_line and raw.columns:
        fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in raw.columns)
        parsed = F.from_csv("record", fields, {"escape": '"', "nullValue": NULL_CELL})
        raw = csv_records(spark, path).select(parsed.alias("r")).select("r.*")
    from ordermart.sources.tables import conform

    renamed = raw.toDF(*[c[len(BOM):] if c.startswith(BOM) else c for c in raw.columns])
    return conform(renamed, schema, table)


def read_csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV that ``write_csv`` wrote, as text and by position. Rows shorter than
    ``schema`` are null at their end. Every kind of line break inside a field survives,
    because records end in a line feed alone."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("escape", '"')
        .option("nullValue", NULL_CELL)
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV with doubled quotes. Text is kept as it is, with outer spaces and
    line breaks; nulls are empty fields and empty text is a quoted empty field. By default an existing ``path`` is an error,
    never replaced."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_flat_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Write ``df`` as flat Parquet at ``path``: array columns become
    comma-joined text. Tables are replaced by writing a new folder and
    switching readers to it (see ``plans.build``), not by deleting in place.
    Zstandard about halves the hexadecimal ids, which Snappy leaves as they are."""
    writer = flatten_arrays(df).write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` at ``path`` partitioned by ``partition_by``.

    Rows are gathered by the partition columns, so a small partition gets one file;
    a large one (a busy month) is split by size over as many tasks as it needs. Null
    partition values go to the default partition.
    """
    df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
