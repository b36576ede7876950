"""Final results of the streaming jobs restated as DuckDB SQL over the tables."""

from __future__ import annotations

from ordermart.plans.entities_sql import CLEAN_ORDERS_SQL
from ordermart.plans.intake_sql import DOUBLE_SHAPE, INTAKE_ROWS_SQL, SUBMISSION_FIELDS, blank_sql
from ordermart.plans.entities_sql import strip_sql

_PRICE = strip_sql(blank_sql("price"))

STREAM_INTAKE_SQL = INTAKE_ROWS_SQL
STREAM_ORDERS_UPSERT_SQL = CLEAN_ORDERS_SQL

STREAM_SELLER_TOTALS_SQL = f"""
SELECT {blank_sql('seller_id')} AS seller_id, count(*) AS submissions,
  sum(CASE WHEN regexp_full_match({_PRICE}, '{DOUBLE_SHAPE}') THEN TRY_CAST({_PRICE} AS DOUBLE) END) AS price_total,
  max(submitted_at) AS last_submitted_at
FROM entry_submissions GROUP BY 1"""

STREAM_SUBMISSION_WINDOWS_SQL = f"""
SELECT date_trunc('hour', submitted_at) AS window_start, count(*) AS submissions,
  count(DISTINCT {blank_sql('seller_id')}) AS sellers
FROM entry_submissions GROUP BY 1"""

_FIELDS = ", ".join(SUBMISSION_FIELDS)
STREAM_DISTINCT_SUBMISSIONS_SQL = f"""
SELECT submission_id, submitted_at, copies FROM (
  SELECT submission_id, submitted_at,
    count(*) OVER (PARTITION BY {_FIELDS}) AS copies,
    row_number() OVER (PARTITION BY {_FIELDS} ORDER BY submitted_at, submission_id) AS rn
  FROM entry_submissions
) WHERE rn = 1"""

UNORDERED = {
    "stream_intake": STREAM_INTAKE_SQL,
    "stream_orders_upsert": STREAM_ORDERS_UPSERT_SQL,
    "stream_seller_totals": STREAM_SELLER_TOTALS_SQL,
    "stream_submission_windows": STREAM_SUBMISSION_WINDOWS_SQL,
    "stream_distinct_submissions": STREAM_DISTINCT_SUBMISSIONS_SQL,
}
