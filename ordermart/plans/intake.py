"""Order-entry intake: the seller directory, laying out, typing and seller
autofill of submitted form records, and appending them to the wide entry table.

Submitted records are rows of strings (one column per form field). The same
functions serve a batch of records and a streaming DataFrame of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from ordermart.functions.scalars import blank_to_null, parse_double_text, parse_int_text, seller_label
from ordermart.operators.keys import keep_lowest_per_key

SELLER_TRIPLE = ["seller_id", "seller_city", "seller_state"]
# Fields that describe a submission rather than the order entered.
SUBMISSION_META = ("submission_id", "submitted_at")

# The name rule of the entry tool: a column whose name contains one of these
# parts holds a float; failing that, one containing the second set holds an
# integer; anything else is text. Matching is case-sensitive substring.
FLOAT_NAME_PARTS = ("price", "value", "lat", "lng", "weight", "cm")
INT_NAME_PARTS = ("qty", "installments", "prefix", "length", "height", "width", "sequential")


def type_for_name(name: str) -> DataType:
    """The type the entry tool's name rule gives a column."""
    if any(p in name for p in FLOAT_NAME_PARTS):
        return DoubleType()
    if any(p in name for p in INT_NAME_PARTS):
        return LongType()
    return StringType()


def seller_directory(entries: DataFrame) -> DataFrame:
    """Known sellers: distinct (id, city, state) triples exactly as stored, with
    a display label. Nulls compare equal, so a seller stored with and without
    a city gives two rows."""
    return entries.select(*SELLER_TRIPLE).distinct().withColumn(
        "label", seller_label("seller_id", "seller_city", "seller_state")
    )


def seller_shortlist(directory: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` directory rows in (id, city, state) order, numbered from 1."""
    order = [F.col(c).asc_nulls_last() for c in SELLER_TRIPLE]
    top = directory.orderBy(*order).limit(n)
    # At most n rows reach this window.
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return top.withColumn("position", F.row_number().over(w)).select(
        "position", *SELLER_TRIPLE, "label"
    )


def directory_per_seller(directory: DataFrame) -> DataFrame:
    """One directory row per known seller id: the lowest city, then state, nulls last."""
    d = directory.where(F.col("seller_id").isNotNull()).select(*SELLER_TRIPLE)
    return keep_lowest_per_key(d, ["seller_id"], order_by=["seller_city", "seller_state"])


def conform_records(records: DataFrame, table_columns: Sequence[str], id_col: str = "submission_id") -> DataFrame:
    """Lay records out as: id, then every table column in table order (the
    record's same-named field as text, or null when it has none), then the
    record's fields the table lacks, in record order. Nothing is trimmed."""
    have = set(records.columns)
    table = [c for c in table_columns if c != id_col]
    laid = [
        (F.col(c).cast("string") if c in have else F.lit(None).cast("string")).alias(c) for c in table
    ]
    extra = [c for c in records.columns if c not in set(table) and c not in SUBMISSION_META and c != id_col]
    return records.select(F.col(id_col), *laid, *[F.col(c).cast("string").alias(c) for c in extra])


def _typed(raw: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return raw
    if isinstance(dtype, LongType):
        return parse_int_text(raw, "bigint")
    if isinstance(dtype, DoubleType):
        return parse_double_text(raw)
    return raw.try_cast(dtype)


def coerce_fields(
    records: DataFrame,
    fields: Sequence[str],
    overrides: Mapping[str, DataType] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type ``fields`` of ``records``: blanks become null; the type comes from
    ``overrides`` or else the name rule; text that fails its type becomes null
    and is kept, under its column name, in the ``_unparsed`` map (empty when
    nothing failed). Text fields stay untrimmed. ``keep`` columns pass first."""
    overrides = dict(overrides or {})
    out: list[Column] = [F.col(c) for c in keep]
    failures: list[Column] = []
    for name in fields:
        dtype = overrides.get(name, type_for_name(name))
        raw = blank_to_null(F.col(name).cast("string"))
        value = _typed(raw, dtype)
        out.append(value.cast(dtype).alias(name))
        if not isinstance(dtype, StringType):
            failures += [F.lit(name), F.when(raw.isNotNull() & value.isNull(), raw)]
    if failures:
        unparsed = F.map_filter(F.create_map(*failures), lambda k, v: v.isNotNull())
    else:
        unparsed = F.create_map().cast("map<string,string>")
    return records.select(*out, unparsed.alias("_unparsed"))


def coerce_by_name(records: DataFrame, overrides: Mapping[str, DataType] | None = None,
                   id_col: str = "submission_id") -> DataFrame:
    """Type every form field of submitted records by its column name."""
    fields = [c for c in records.columns if c not in SUBMISSION_META]
    return coerce_fields(records, fields, overrides, keep=[id_col])


def autofill_seller(records: DataFrame, directory: DataFrame, id_col: str = "submission_id") -> DataFrame:
    """Seller id (blank as null), city and state per record: a known seller id
    takes the directory's city and state, whatever was typed; otherwise the
    typed values stand. ``known_seller`` tells which."""
    per_seller = directory_per_seller(directory).select(
        "seller_id", F.col("seller_city").alias("_dir_city"), F.col("seller_state").alias("_dir_state"),
        F.lit(True).alias("_known"),
    )
    typed = records.select(
        id_col,
        blank_to_null("seller_id").alias("seller_id"),
        blank_to_null("seller_city").alias("_typed_city"),
        blank_to_null("seller_state").alias("_typed_state"),
    )
    j = typed.join(per_seller, "seller_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return j.select(
        id_col, "seller_id",
        F.when(known, F.col("_dir_city")).otherwise(F.col("_typed_city")).alias("seller_city"),
        F.when(known, F.col("_dir_state")).otherwise(F.col("_typed_state")).alias("seller_state"),
        known.alias("known_seller"),
    )


def intake_rows(records: DataFrame, table_schema: StructType, directory: DataFrame,
                id_col: str = "submission_id", keep_id: bool = False) -> DataFrame:
    """Records as new rows of the entry table: laid out in its column order,
    each field typed as that column (unknown fields by the name rule), seller
    city and state filled from the directory, then ``_unparsed``, and with ``keep_id``
    the record's id.

    Works on a streaming ``records`` too: the directory join is stream-static.
    """
    table_cols = [f.name for f in table_schema.fields]
    laid = conform_records(records, table_cols, id_col)
    extra = [c for c in laid.columns if c not in set(table_cols) and c != id_col]
    overrides = {f.name: f.dataType for f in table_schema.fields}
    typed = coerce_fields(laid, [*table_cols, *extra], overrides, keep=[id_col])
    per_seller = directory_per_seller(directory).select(
        "seller_id", F.col("seller_city").alias("_dir_city"), F.col("seller_state").alias("_dir_state"),
        F.lit(True).alias("_known"),
    )
    known = F.col("_known").isNotNull()
    filled = typed.join(per_seller, "seller_id", "left").withColumns(
        {
            "seller_city": F.when(known, F.col("_dir_city")).otherwise(F.col("seller_city")),
            "seller_state": F.when(known, F.col("_dir_state")).otherwise(F.col("seller_state")),
        }
    )
    return filled.select(*table_cols, *extra, "_unparsed", *([id_col] if keep_id else []))


def append_records(spark: SparkSession, table_path: str, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` to the Parquet entry table at ``table_path`` and read
    the whole table back. Only new files are written; a wider record adds
    columns (old rows read them as null through schema merging)."""
    new_rows.write.mode("append").parquet(table_path)
    return spark.read.option("mergeSchema", "true").parquet(table_path)


def union_records(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The table with ``new_rows`` added by column name: repeats are kept,
    columns the new rows lack are null, and new columns widen the table.

    New rows that share a column with the table take the table's type. A value that the
    type cannot hold becomes null, so the union never fails, and if any column had to be
    converted, ``_unparsed`` maps such columns to their text.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    cells, unread = [], []
    for field in new_rows.schema.fields:
        cell, kind = F.col(field.name), types.get(field.name, field.dataType)
        if field.name == "_unparsed":
            continue
        if kind != field.dataType:
            value = _typed(cell, kind) if isinstance(field.dataType, StringType) else cell.try_cast(kind)
            unread += [F.lit(field.name), F.when(value.isNull(), cell.cast("string"))]
            cell = value
        cells.append(cell.cast(kind).alias(field.name))
    maps = [F.coalesce("_unparsed", F.create_map().cast("map<string,string>"))] if "_unparsed" in new_rows.columns else []
    if unread:
        maps.append(F.map_filter(F.create_map(*unread), lambda k, v: v.isNotNull()))
    if maps:
        cells.append(F.map_concat(*maps).alias("_unparsed"))
    return table.unionByName(new_rows.select(*cells), allowMissingColumns=True)


def entry_table_as_text(table: DataFrame) -> DataFrame:
    """The entry table ready for a CSV file: every column as text, and a cell
    that could not be read gets its original text back from ``_unparsed``."""
    if "_unparsed" not in table.columns:
        return table
    cols = [c for c in table.columns if c != "_unparsed"]
    return table.select(
        *[F.coalesce(F.col(c).cast("string"), F.col("_unparsed").getItem(c)).alias(c) for c in cols]
    )
