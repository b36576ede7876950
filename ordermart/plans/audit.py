"""Audit of the raw inputs: how many rows each cleaning rule drops or cannot read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ordermart.functions.scalars import parse_money, parse_score, parse_time

# (table, key columns that must be present, whether repeated first-column keys
#  are counted, extra rule name, columns the extra rule reads)
AUDIT_RULES = [
    ("shop_orders", ["order_id", "customer_id"], True, "bad_time",
     ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]),
    ("shop_customers", ["customer_id"], True, None, []),
    ("order_lines", ["order_id", "product_id", "seller_id"], False, "bad_money", ["price", "freight_value"]),
    ("shop_products", ["product_id"], True, None, []),
    ("order_payments", ["order_id"], False, "bad_money", ["payment_value"]),
    ("order_reviews", ["review_id", "order_id"], False, "bad_score", ["review_score"]),
    ("shop_sellers", ["seller_id"], True, None, []),
    ("zip_geo", ["geolocation_zip_code_prefix"], False, None, []),
]

PARSERS = {"bad_time": parse_time, "bad_money": parse_money, "bad_score": parse_score}


def _any(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, terms)


def _unreadable(rule: str, cols: list[str]) -> Column:
    parse = PARSERS[rule]
    return _any([F.col(c).isNotNull() & parse(c).isNull() for c in cols])


def audit_table(df: DataFrame, table: str, keys: list[str], repeated: bool,
                rule: str | None, rule_cols: list[str]) -> DataFrame:
    """One row per rule of one table, with the number of rows it flags."""
    aggs = [F.count(F.when(_any([F.col(k).isNull() for k in keys]), True)).alias("null_key")]
    if repeated:
        first = keys[0]
        aggs.append((F.count(first) - F.count_distinct(first)).alias("repeated_key"))
    if rule:
        aggs.append(F.count(F.when(_unreadable(rule, rule_cols), True)).alias(rule))
    row = df.agg(*aggs)
    names = [c for c in row.columns]
    return row.unpivot([], names, "rule", "bad_rows").select(
        F.lit(table).alias("table_name"), "rule", F.col("bad_rows").cast("bigint")
    )


def raw_input_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows each rule drops or cannot read, per raw table, zero counts included."""
    parts = [
        audit_table(tables[t], t, keys, rep, rule, cols)
        for t, keys, rep, rule, cols in AUDIT_RULES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_table(df: DataFrame, table: str, keys: list[str], rule: str | None, rule_cols: list[str]) -> DataFrame:
    """The rows of one table that lack a key or hold a cell that cannot be read, with the
    broken rules and the original record. Repeated rows are repeated."""
    broken = [F.when(_any([F.col(k).isNull() for k in keys]), F.lit("null_key"))]
    if rule:
        broken.insert(0, F.when(_unreadable(rule, rule_cols), F.lit(rule)))
    cells = [c for f in df.schema.fields if isinstance(f.dataType, (StringType, IntegralType))
             for c in (F.lit(f.name), F.col(f.name).cast("string"))]
    point = [F.col(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in ("geolocation_lat", "geolocation_lng")]
    return df.select(F.lit(table).alias("table_name"), F.array_compact(F.array(*broken)).alias("rules"),
                     F.create_map(*cells).alias("record"), *point).where(F.size("rules") > 0)


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """All raw rows that cleaning drops or cannot fully read, to be repaired and landed again."""
    parts = [quarantine_table(tables[t], t, keys, rule, cols) for t, keys, _, rule, cols in AUDIT_RULES]
    return reduce(lambda a, b: a.unionByName(b), parts)
