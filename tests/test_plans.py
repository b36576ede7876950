"""Plan checks: no cartesian products or Python UDFs in any report, the
category lookup is broadcast, filters reach the scans, and results hold when
broadcasts are off so every join runs as a sort-merge join (as at scale)."""

import os

import pytest

from ordermart import jobs
from ordermart.plans import entities_sql, reports_sql
from tests.compare import assert_same, duck

LAZY_JOBS = [
    "clean_orders", "clean_customers", "clean_order_items", "clean_products", "clean_payments",
    "clean_reviews", "clean_sellers", "fact_orders", "fact_order_items", "fact_preview",
    "monthly_revenue", "revenue_by_category", "seller_scorecard", "late_delivery_by_state",
    "payment_type_pivot", "cohort_retention", "customer_rfm", "seller_monthly_rank",
    "category_monthly_growth", "top_sellers_per_state", "top_products_per_category",
    "seller_buyer_distance", "freight_share_by_route", "product_pair_counts", "review_word_counts",
    "sales_rollup", "daily_orders_rolling", "raw_input_audit", "order_version_history",
    "payment_item_reconciliation", "unpaid_orders", "orphan_order_items", "seller_directory",
    "conform_records", "coerce_by_name", "autofill_seller", "seller_delivery_performance",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_lookup_broadcast_and_pushdown(spark, sf001):
    plan = plan_text(jobs.clean_products(spark, sf001))
    assert "BroadcastExchange" in plan
    scan = plan_text(jobs.clean_order_items(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id), IsNotNull(seller_id)]" in scan


SORT_MERGE_CASES = {
    "fact_orders": entities_sql.FACT_ORDERS_SQL,
    "fact_order_items": entities_sql.FACT_ORDER_ITEMS_SQL,
    "seller_scorecard": reports_sql.SELLER_SCORECARD_SQL,
    "seller_buyer_distance": reports_sql.SELLER_BUYER_DISTANCE_SQL,
    "cohort_retention": reports_sql.COHORT_RETENTION_SQL,
}


@pytest.mark.parametrize("name", sorted(SORT_MERGE_CASES))
def test_results_without_broadcast(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        df = getattr(jobs, name)(spark, root)
        if name != "fact_order_items":
            assert "SortMergeJoin" in plan_text(df)
        assert_same(df, duck(root), SORT_MERGE_CASES[name])
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
