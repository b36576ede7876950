"""Cleaned tables and facts agree with the same rules written in DuckDB SQL,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

import os

import pytest

from ordermart import jobs
from ordermart.plans import entities_sql as q
from tests.compare import assert_same, duck

CASES = [
    ("clean_orders", q.CLEAN_ORDERS_SQL),
    ("clean_customers", q.CLEAN_CUSTOMERS_SQL),
    ("clean_customers_keep_repeat", q.CLEAN_CUSTOMERS_KEEP_REPEAT_SQL),
    ("clean_order_items", q.CLEAN_ORDER_ITEMS_SQL),
    ("clean_products", q.CLEAN_PRODUCTS_SQL),
    ("clean_payments", q.CLEAN_PAYMENTS_SQL),
    ("clean_reviews", q.CLEAN_REVIEWS_SQL),
    ("geo_point_per_zip", q.GEO_POINT_PER_ZIP_SQL),
    ("clean_sellers", q.CLEAN_SELLERS_SQL),
    ("fact_orders", q.FACT_ORDERS_SQL),
    ("fact_orders_keep_repeat", q.FACT_ORDERS_KEEP_REPEAT_SQL),
    ("fact_order_items", q.FACT_ORDER_ITEMS_SQL),
    ("fact_preview", q.FACT_PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql)
