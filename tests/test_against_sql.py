"""Every job with a SQL statement of its result is compared with DuckDB on the test folders."""

from __future__ import annotations

import pytest

from feed_checks import assert_same, data_dir, duck
from feira.operators import movements_sql, quality_sql, reports_sql, warehouse_sql
from feira.plans import jobs

CASES = {
    "dim_geo": warehouse_sql.DIM_GEO_SQL,
    "dim_product_clean": warehouse_sql.DIM_PRODUCT_CLEAN_SQL,
    "translate_categories": warehouse_sql.TRANSLATE_CATEGORIES_SQL,
    "fallback_categories": warehouse_sql.FALLBACK_CATEGORIES_SQL,
    "dim_customer": warehouse_sql.DIM_CUSTOMER_SQL,
    "dim_seller": warehouse_sql.DIM_SELLER_SQL,
    "fact_sales": warehouse_sql.FACT_SALES_SQL,
    "weight_class": warehouse_sql.WEIGHT_CLASS_SQL,
    "ingest_first_wins": warehouse_sql.INGEST_FIRST_WINS_SQL,
    "load_reconciliation": warehouse_sql.LOAD_RECONCILIATION_SQL,
    "warehouse_build": warehouse_sql.WAREHOUSE_BUILD_SQL,
    "warehouse_write": warehouse_sql.WAREHOUSE_WRITE_SQL,
    "sales_by_date_range": warehouse_sql.SALES_BY_DATE_RANGE_SQL,
    "dq_range_checks": quality_sql.DQ_RANGE_CHECKS_SQL,
    "dq_not_null": quality_sql.DQ_NOT_NULL_SQL,
    "dq_unique_keys": quality_sql.DQ_UNIQUE_KEYS_SQL,
    "dq_orphans": quality_sql.DQ_ORPHANS_SQL,
    "feed_ingest": quality_sql.FEED_INGEST_SQL,
    "quarantine_report": quality_sql.QUARANTINE_REPORT_SQL,
    "date_range": reports_sql.DATE_RANGE_SQL,
    "total_spend": reports_sql.TOTAL_SPEND_SQL,
    "entity_counts": reports_sql.ENTITY_COUNTS_SQL,
    "price_range": reports_sql.PRICE_RANGE_SQL,
    "weight_range": reports_sql.WEIGHT_RANGE_SQL,
    "monthly_sales": reports_sql.MONTHLY_SALES_SQL,
    "avg_order_value": reports_sql.AVG_ORDER_VALUE_SQL,
    "top_sellers": reports_sql.TOP_SELLERS_SQL,
    "orders_per_seller": reports_sql.ORDERS_PER_SELLER_SQL,
    "category_volume": reports_sql.CATEGORY_VOLUME_SQL,
    "loyal_customers": reports_sql.LOYAL_CUSTOMERS_SQL,
    "customers_by_state": reports_sql.CUSTOMERS_BY_STATE_SQL,
    "category_rank_by_state": reports_sql.CATEGORY_RANK_BY_STATE_SQL,
    "top_categories_per_state": reports_sql.TOP_CATEGORIES_PER_STATE_SQL,
    "weight_class_economics": reports_sql.WEIGHT_CLASS_ECONOMICS_SQL,
    "demand_centroid": reports_sql.DEMAND_CENTROID_SQL,
    "repeat_rate": reports_sql.REPEAT_RATE_SQL,
    "sales_by_hour": reports_sql.SALES_BY_HOUR_SQL,
    "state_logistics": reports_sql.STATE_LOGISTICS_SQL,
    "logistics_diagnosis": reports_sql.LOGISTICS_DIAGNOSIS_SQL,
    "category_summary": reports_sql.CATEGORY_SUMMARY_SQL,
    "report_views": reports_sql.REPORT_VIEWS_SQL,
    "seller_buyer_state_flow": reports_sql.SELLER_BUYER_STATE_FLOW_SQL,
    "monthly_sales_by_state": reports_sql.MONTHLY_SALES_BY_STATE_SQL,
    "category_monthly_rank": reports_sql.CATEGORY_MONTHLY_RANK_SQL,
    "weight_class_by_state": reports_sql.WEIGHT_CLASS_BY_STATE_SQL,
    "seller_revenue_share": reports_sql.SELLER_REVENUE_SHARE_SQL,
    "customer_order_histogram": reports_sql.CUSTOMER_ORDER_HISTOGRAM_SQL,
    "zip_state_conflicts": reports_sql.ZIP_STATE_CONFLICTS_SQL,
    "category_mapping_audit": reports_sql.CATEGORY_MAPPING_AUDIT_SQL,
    "seller_cancellation_watch": movements_sql.SELLER_CANCELLATION_WATCH_SQL,
    "price_changes": movements_sql.PRICE_CHANGES_SQL,
    "orders_in_transit": movements_sql.ORDERS_IN_TRANSIT_SQL,
    "sales_cube": movements_sql.SALES_CUBE_SQL,
    "fact_orders": movements_sql.FACT_ORDERS_SQL,
}

# Reports whose row order is part of the result.
ORDERED = {"monthly_sales", "top_sellers", "loyal_customers", "weight_class_economics",
           "demand_centroid", "sales_by_hour", "logistics_diagnosis", "category_summary",
           "report_views"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root, CASES[name])
    assert_same(got, want, ordered=name in ORDERED)
