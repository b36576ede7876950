"""Values that cleaning cannot read although their meaning is plain, and raw tables with them repaired."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.scalars import strip_outer_space
from ordermart.plans.audit import AUDIT_RULES, PARSERS
from ordermart.sources.tables import table_path

# An amount with a decimal comma, plain or with dots between groups of three digits.
COMMA_AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{1,2}\z"
ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
WHOLE_WITH_ZEROS = r"^([+-]?[0-9]+)\.0+\z"

READ_COLUMNS = {table: (rule, columns) for table, _, _, rule, columns in AUDIT_RULES if rule}


def repaired_text(column: str, rule: str) -> Column:
    """The text in the form that cleaning reads, or null if it has no plain meaning.

    Outer white space goes, ``1.234,56`` becomes ``1234.56``, the ``T`` of a time a space,
    and a whole score loses its zeros after the dot. ``1.234`` stays unread: it may be either amount.
    """
    text = strip_outer_space(column)
    if rule == "bad_money":
        text = F.when(text.rlike(COMMA_AMOUNT), F.translate(text, ",.", ".")).otherwise(text)
    elif rule == "bad_time":
        text = F.regexp_replace(text, ISO_TIME, "$1 $2")
    else:
        text = F.regexp_replace(text, WHOLE_WITH_ZEROS, "$1")
    return F.when(PARSERS[rule](text).isNotNull(), text)


def unread_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct text that cleaning cannot read, per table and column, with its repair and its number of cells."""
    parts = []
    for table, (rule, columns) in READ_COLUMNS.items():
        unread = F.array_compact(F.array(*[
            F.when(F.col(c).isNotNull() & PARSERS[rule](c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("original_value")))
            for c in columns]))
        counts = tables[table].select(F.explode(unread).alias("cell")).groupBy("cell.column_name", "cell.original_value").count()
        parts.append(counts.select(
            F.lit(table).alias("table_name"), "column_name", "original_value",
            repaired_text("original_value", rule).alias("repaired_value"), F.col("count").alias("cells")))
    return reduce(DataFrame.unionByName, parts)


def repair_table(df: DataFrame, table: str) -> DataFrame:
    """The raw table with repaired values in place. All other values, and all rows, stay as they are."""
    if table not in READ_COLUMNS:
        return df
    rule, columns = READ_COLUMNS[table]
    return df.withColumns({
        c: F.when(PARSERS[rule](c).isNotNull(), F.col(c)).otherwise(F.coalesce(repaired_text(c, rule), F.col(c))) for c in columns})


def write_repaired(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write raw tables, repaired, under a new ``root`` that the full refresh can read."""
    for table, df in tables.items():
        repair_table(df, table).write.parquet(table_path(root, table))
