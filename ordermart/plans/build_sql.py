"""Stored outputs restated as DuckDB SQL: row counts of the star schema, the
partition counts of the month-partitioned item fact, and a typed CSV read."""

from __future__ import annotations

from ordermart.plans.build import STAR_TABLES
from ordermart.plans.entities_sql import over_cleaned
from ordermart.sources.tables import RAW_SCHEMAS

_SOURCES = {
    "dim_customers": "clean_customers", "dim_products": "clean_products", "dim_sellers": "clean_sellers",
    "fact_orders": "fact_orders", "fact_order_items": "fact_order_items",
}

STAR_SCHEMA_BUILD_SQL = over_cleaned(
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {_SOURCES[t]}" for t in STAR_TABLES)
)

STAR_SCHEMA_RERUN_SQL = over_cleaned(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count, 'run-2' AS run_id FROM {_SOURCES[t]}" for t in STAR_TABLES
    )
)

FACT_ITEMS_PARTITIONED_WRITE_SQL = over_cleaned(
    "SELECT purchase_year, purchase_month, count(*) AS rows FROM fact_order_items GROUP BY ALL"
)

# Empty quoted text may read back as null, so both sides map '' to null.
RAW_CSV_TYPED_SCAN_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in RAW_SCHEMAS["order_reviews"].fieldNames()
) + " FROM order_reviews"
