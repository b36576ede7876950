"""Intake rules restated as DuckDB SQL over the entry table and submissions."""

from __future__ import annotations

from ordermart.plans.entities_sql import over_cleaned, parse_time_sql, strip_sql
from ordermart.plans.intake import type_for_name
from ordermart.sources.tables import RAW_SCHEMAS
from pyspark.sql.types import DoubleType, LongType

ENTRY_COLUMNS = RAW_SCHEMAS["merged_entries"].fieldNames()
SUBMISSION_FIELDS = [
    f for f in RAW_SCHEMAS["entry_submissions"].fieldNames() if f not in ("submission_id", "submitted_at")
]
ENTRY_TYPES = {f.name: f.dataType for f in RAW_SCHEMAS["merged_entries"].fields}

DOUBLE_SHAPE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def blank_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '[^\\s\\p{{Z}}]') THEN {col} END"


def typed_sql(col: str, dtype) -> str:
    raw = blank_sql(col)
    s = strip_sql(raw)
    if isinstance(dtype, LongType):
        return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"
    if isinstance(dtype, DoubleType):
        return f"CASE WHEN regexp_full_match({s}, '{DOUBLE_SHAPE}') THEN TRY_CAST({s} AS DOUBLE) END"
    return raw


def unparsed_sql(fields: list[tuple[str, object]]) -> str:
    entries = ", ".join(
        f"{{'k': '{f}', 'v': CASE WHEN {blank_sql(f)} IS NOT NULL AND {typed_sql(f, t)} IS NULL THEN {f} END}}"
        for f, t in fields
        if isinstance(t, (LongType, DoubleType))
    )
    return f"map_from_entries(list_filter([{entries}], lambda x: x.v IS NOT NULL))"


SELLER_DIRECTORY_SQL = """
SELECT seller_id, seller_city, seller_state,
  coalesce(seller_id, '') || ' (' || coalesce(seller_city, '') || ', ' || coalesce(seller_state, '') || ')' AS label
FROM (SELECT DISTINCT seller_id, seller_city, seller_state FROM merged_entries)"""

SELLER_SHORTLIST_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY seller_id ASC NULLS LAST, seller_city ASC NULLS LAST,
    seller_state ASC NULLS LAST) AS INTEGER) AS position, seller_id, seller_city, seller_state, label
  FROM ({SELLER_DIRECTORY_SQL})
) WHERE position <= 50"""

CONFORM_RECORDS_SQL = "SELECT submission_id, " + ", ".join(
    (f"{c}" if c in SUBMISSION_FIELDS else f"CAST(NULL AS VARCHAR) AS {c}") for c in ENTRY_COLUMNS
) + ", " + ", ".join(c for c in SUBMISSION_FIELDS if c not in ENTRY_COLUMNS) + " FROM entry_submissions"

_NAME_TYPES = [(f, type_for_name(f)) for f in SUBMISSION_FIELDS]
COERCE_BY_NAME_SQL = (
    "SELECT submission_id, "
    + ", ".join(f"{typed_sql(f, t)} AS {f}" for f, t in _NAME_TYPES)
    + f", {unparsed_sql(_NAME_TYPES)} AS _unparsed FROM entry_submissions"
)

_DIRECTORY_PER_SELLER = """
dir1 AS (SELECT seller_id, seller_city, seller_state FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY seller_city ASC NULLS LAST,
    seller_state ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT seller_id, seller_city, seller_state FROM merged_entries WHERE seller_id IS NOT NULL)
) WHERE rn = 1)"""

AUTOFILL_SELLER_SQL = f"""
WITH {_DIRECTORY_PER_SELLER},
s AS (SELECT submission_id, {blank_sql('seller_id')} AS seller_id, {blank_sql('seller_city')} AS c,
        {blank_sql('seller_state')} AS st FROM entry_submissions)
SELECT s.submission_id, s.seller_id,
  CASE WHEN d.seller_id IS NOT NULL THEN d.seller_city ELSE s.c END AS seller_city,
  CASE WHEN d.seller_id IS NOT NULL THEN d.seller_state ELSE s.st END AS seller_state,
  d.seller_id IS NOT NULL AS known_seller
FROM s LEFT JOIN dir1 d ON s.seller_id = d.seller_id"""

_EXTRA = [c for c in SUBMISSION_FIELDS if c not in ENTRY_COLUMNS]
_INTAKE_TYPES = [
    (c, ENTRY_TYPES[c] if c in ENTRY_TYPES else type_for_name(c)) for c in ENTRY_COLUMNS + _EXTRA
]


def _intake_col(c: str, t) -> str:
    if c not in SUBMISSION_FIELDS:
        return f"CAST(NULL AS {'BIGINT' if isinstance(t, LongType) else 'DOUBLE' if isinstance(t, DoubleType) else 'VARCHAR'}) AS {c}"
    if c == "seller_city":
        return f"CASE WHEN d.seller_id IS NOT NULL THEN d.seller_city ELSE {blank_sql('s.seller_city')} END AS seller_city"
    if c == "seller_state":
        return f"CASE WHEN d.seller_id IS NOT NULL THEN d.seller_state ELSE {blank_sql('s.seller_state')} END AS seller_state"
    return f"{typed_sql('s.' + c, t)} AS {c}"


INTAKE_ROWS_SQL = (
    f"WITH {_DIRECTORY_PER_SELLER}\nSELECT "
    + ", ".join(_intake_col(c, t) for c, t in _INTAKE_TYPES)
    + ", " + unparsed_sql([(f"s.{c}", t) for c, t in _INTAKE_TYPES if c in SUBMISSION_FIELDS]).replace("'k': 's.", "'k': '")
    + f" AS _unparsed FROM entry_submissions s LEFT JOIN dir1 d ON {blank_sql('s.seller_id')} = d.seller_id"
)

RECORD_INTAKE_BATCH_SQL = (
    "SELECT *, CAST(NULL AS VARCHAR) AS coupon_code, CAST(NULL AS MAP(VARCHAR, VARCHAR)) AS _unparsed "
    f"FROM merged_entries UNION ALL ({INTAKE_ROWS_SQL})"
)

MERGED_CSV_ROUNDTRIP_SQL = "SELECT * FROM merged_entries"

UNORDERED = {
    "seller_directory": SELLER_DIRECTORY_SQL,
    "seller_shortlist": SELLER_SHORTLIST_SQL,
    "conform_records": CONFORM_RECORDS_SQL,
    "coerce_by_name": COERCE_BY_NAME_SQL,
    "autofill_seller": AUTOFILL_SELLER_SQL,
    "record_intake_batch": RECORD_INTAKE_BATCH_SQL,
    "merged_csv_roundtrip": MERGED_CSV_ROUNDTRIP_SQL,
}

ENTRY_CSV_APPEND_SQL = (
    "SELECT *, CAST(NULL AS VARCHAR) AS coupon_code, CAST(MAP {} AS MAP(VARCHAR, VARCHAR)) AS _unparsed "
    f"FROM merged_entries UNION ALL ({INTAKE_ROWS_SQL})"
)
UNORDERED["entry_csv_append"] = ENTRY_CSV_APPEND_SQL

ENTRY_TABLE_BUILD_SQL = over_cleaned("""
SELECT i.order_id, CAST(i.order_item_id AS BIGINT) AS order_item_id, i.product_id, i.seller_id, s.seller_city, s.seller_state,
  CASE WHEN regexp_full_match(s.seller_zip_code_prefix, '[0-9]+') THEN TRY_CAST(s.seller_zip_code_prefix AS BIGINT) END AS seller_zip_code_prefix,
  CAST(i.price AS DOUBLE) AS price, CAST(i.freight_value AS DOUBLE) AS freight_value,
  CASE WHEN len(p.payment_types) > 0 THEN array_to_string(p.payment_types, ',') END AS payment_type,
  CAST(p.max_installments AS DOUBLE) AS payment_installments, CAST(p.total_payment_value AS DOUBLE) AS payment_value,
  d.product_category_name, CAST(d.product_weight_g AS DOUBLE) AS product_weight_g, CAST(d.product_length_cm AS DOUBLE) AS product_length_cm,
  o.order_status, strftime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
  CAST(r.review_score AS DOUBLE) AS review_score
FROM clean_order_items i LEFT JOIN clean_orders o USING (order_id) LEFT JOIN clean_payments p USING (order_id)
LEFT JOIN clean_reviews r USING (order_id) LEFT JOIN clean_products d USING (product_id) LEFT JOIN clean_sellers s USING (seller_id)""")
UNORDERED["entry_table_build"] = ENTRY_TABLE_BUILD_SQL

# A double's text is its shortest form, which is rounded to cents as a decimal.
ITEM_FACT_WITH_ENTERED_ORDERS_SQL = over_cleaned(f"""
, batch AS ({RECORD_INTAKE_BATCH_SQL}),
added AS (
  SELECT order_id, order_item_id, product_id, seller_id, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price,
    TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(18,2)) AS freight_value, order_status,
    {parse_time_sql('order_purchase_timestamp')} AS order_purchase_timestamp
  FROM batch WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = batch.order_id)
    AND NOT EXISTS (SELECT 1 FROM clean_order_items i WHERE i.order_id = batch.order_id))
SELECT * REPLACE (CAST(order_item_id AS BIGINT) AS order_item_id), false AS entered FROM fact_order_items
UNION ALL BY NAME
SELECT a.*, a.price + a.freight_value AS item_total, p.* EXCLUDE (product_id), s.seller_city, s.seller_state,
  s.geolocation_lat, s.geolocation_lng, year(a.order_purchase_timestamp) AS purchase_year,
  month(a.order_purchase_timestamp) AS purchase_month, true AS entered
FROM added a LEFT JOIN clean_products p USING (product_id) LEFT JOIN clean_sellers s USING (seller_id)""")
UNORDERED["item_fact_with_entered_orders"] = ITEM_FACT_WITH_ENTERED_ORDERS_SQL

ENTRY_TABLE_BACKFILL_SQL = over_cleaned(f"""
, {_DIRECTORY_PER_SELLER}
SELECT e.* REPLACE (
  CASE WHEN e.seller_city IS NULL AND e.seller_state IS NULL THEN d.seller_city ELSE e.seller_city END AS seller_city,
  CASE WHEN e.seller_city IS NULL AND e.seller_state IS NULL THEN d.seller_state ELSE e.seller_state END AS seller_state,
  coalesce(e.seller_zip_code_prefix, CASE WHEN regexp_full_match(s.seller_zip_code_prefix, '[0-9]+')
    THEN TRY_CAST(s.seller_zip_code_prefix AS BIGINT) END) AS seller_zip_code_prefix,
  coalesce(e.product_category_name, p.product_category_name) AS product_category_name,
  coalesce(e.product_weight_g, p.product_weight_g) AS product_weight_g,
  coalesce(e.product_length_cm, p.product_length_cm) AS product_length_cm,
  coalesce(e.order_status, o.order_status) AS order_status,
  coalesce(e.order_purchase_timestamp, strftime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS order_purchase_timestamp)
FROM merged_entries e LEFT JOIN dir1 d ON e.seller_id = d.seller_id LEFT JOIN clean_sellers s ON e.seller_id = s.seller_id
LEFT JOIN clean_products p ON e.product_id = p.product_id LEFT JOIN clean_orders o ON e.order_id = o.order_id""")
UNORDERED["entry_table_backfill"] = ENTRY_TABLE_BACKFILL_SQL
