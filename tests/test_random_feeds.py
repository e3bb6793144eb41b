"""Random dirty feeds: the Spark jobs against their DuckDB statements.

The feeds are made up for the test: a seeded generator draws small tables with
repeated keys (some with other values), NULL zips and person ids, unknown
references, zero and NULL weights, NULL and empty categories, two states per
zip, and a translation with a repeated row. Prices on lines are never negative,
so the load succeeds.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feed_checks import assert_same, duck
from feira.operators import quality_sql, reports_sql, warehouse_sql
from feira.plans import jobs

DEC = pa.decimal128(10, 2)
COORD = pa.decimal128(11, 8)
TS = pa.timestamp("us")
SCHEMAS = {
    "raw_geolocation": [("geolocation_zip_code_prefix", pa.int32()), ("geolocation_lat", COORD),
                        ("geolocation_lng", COORD), ("geolocation_city", pa.string()),
                        ("geolocation_state", pa.string())],
    "raw_customers": [("customer_id", pa.string()), ("customer_unique_id", pa.string()),
                      ("customer_zip_code_prefix", pa.int32()), ("customer_city", pa.string()),
                      ("customer_state", pa.string())],
    "raw_sellers": [("seller_id", pa.string()), ("seller_zip_code_prefix", pa.int32()),
                    ("seller_city", pa.string()), ("seller_state", pa.string())],
    "raw_products": [("product_id", pa.string()), ("product_category_name", pa.string()),
                     ("product_name_lenght", pa.int32()), ("product_description_lenght", pa.int32()),
                     ("product_photos_qty", pa.int32()), ("product_weight_g", pa.int32()),
                     ("product_length_cm", pa.int32()), ("product_height_cm", pa.int32()),
                     ("product_width_cm", pa.int32())],
    "raw_translation": [("product_category_name", pa.string()),
                        ("product_category_name_english", pa.string())],
    "raw_orders": [("order_id", pa.string()), ("customer_id", pa.string()),
                   ("order_status", pa.string()), ("order_purchase_timestamp", TS),
                   ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
                   ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS)],
    "raw_order_items": [("order_id", pa.string()), ("order_item_id", pa.int32()),
                        ("product_id", pa.string()), ("seller_id", pa.string()),
                        ("shipping_limit_date", TS), ("price", DEC), ("freight_value", DEC)],
    "raw_payments": [("order_id", pa.string()), ("payment_sequential", pa.int32()),
                     ("payment_type", pa.string()), ("payment_installments", pa.int32()),
                     ("payment_value", DEC)],
    "raw_reviews": [("review_id", pa.string()), ("order_id", pa.string()), ("review_score", pa.int32()),
                    ("review_comment_title", pa.string()), ("review_comment_message", pa.string()),
                    ("review_creation_date", TS), ("review_answer_timestamp", TS)],
}


def _money(r: random.Random, lo: int = 0, hi: int = 50000) -> Decimal:
    return Decimal(r.randint(lo, hi)).scaleb(-2)


def make_feeds(seed: int) -> str:
    r = random.Random(seed)
    zips = [r.randint(1000, 1030) for _ in range(12)] + [None, 123456]
    states = ["SP", "RJ", "MG", "sp"]
    geo = []
    for _ in range(120):
        z = r.choice(zips[:-1] + [zips[0]] * 5)
        if z is None:
            z = r.randint(1000, 1030)
        geo.append((z, Decimal(r.randint(-3000000000, -1000000000)).scaleb(-8),
                    Decimal(r.randint(-7000000000, -4000000000)).scaleb(-8), "c",
                    r.choice(states + [None] * (1 if r.random() < 0.05 else 0))))
    customers, orders, items = [], [], []
    base = dt.datetime(2017, 1, 1)
    for i in range(150):
        cid = f"c{i % 140}"
        customers.append((cid, r.choice([f"u{r.randint(0, 60)}", None] if r.random() < 0.1
                                        else [f"u{r.randint(0, 60)}"]),
                          r.choice(zips + [9999]), "x", "SP"))
    for i in range(160):
        oid = f"o{i % 150}"
        ts = base + dt.timedelta(seconds=r.randint(0, 3 * 365 * 86400)) if r.random() > 0.03 else None
        orders.append((oid, f"c{r.randint(0, 150)}", "delivered", ts, None, None, None, base))
    products = []
    for i in range(45):
        products.append((f"p{i % 40}", r.choice(["casa", "beleza", "", None, "Beleza", "sport", "xyz"]),
                         1, 1, 1, r.choice([None, 0, 500, 1999, 2000, 10000, 10001, 2500]), 1, 1, 1))
    sellers = [(f"s{i % 12}", r.choice(zips + [8888]), "x", "SP") for i in range(14)]
    translation = [("casa", "home"), ("beleza", "beauty"), ("beleza", "beauty"), ("esporte", "sport")]
    for i in range(400):
        items.append((f"o{r.randint(0, 160)}", r.randint(1, 4), f"p{r.randint(0, 42)}",
                      f"s{r.randint(0, 13)}", base, _money(r),
                      None if r.random() < 0.05 else _money(r, 0, 5000)))
    tables = {"raw_geolocation": geo, "raw_customers": customers, "raw_sellers": sellers,
              "raw_products": products, "raw_translation": translation, "raw_orders": orders,
              "raw_order_items": items,
              "raw_payments": [("o1", 1, "voucher", 1, Decimal("1.00"))],
              "raw_reviews": [("r1", "o1", 5, None, "ok", base, None)]}
    folder = tempfile.mkdtemp(prefix="feira-random-feeds-")
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        cols = list(zip(*rows))
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)},
                         schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


CASES = {
    "dim_geo": warehouse_sql.DIM_GEO_SQL,
    "fallback_categories": warehouse_sql.FALLBACK_CATEGORIES_SQL,
    "dim_customer": warehouse_sql.DIM_CUSTOMER_SQL,
    "dim_seller": warehouse_sql.DIM_SELLER_SQL,
    "fact_sales": warehouse_sql.FACT_SALES_SQL,
    "quarantine_report": quality_sql.QUARANTINE_REPORT_SQL,
    "dq_unique_keys": quality_sql.DQ_UNIQUE_KEYS_SQL,
    "state_logistics": reports_sql.STATE_LOGISTICS_SQL,
    "category_summary": reports_sql.CATEGORY_SUMMARY_SQL,
    "category_rank_by_state": reports_sql.CATEGORY_RANK_BY_STATE_SQL,
    "seller_revenue_share": reports_sql.SELLER_REVENUE_SHARE_SQL,
    "repeat_rate": reports_sql.REPEAT_RATE_SQL,
    "demand_centroid": reports_sql.DEMAND_CENTROID_SQL.replace("> 100", "> 0"),
}


@pytest.mark.parametrize("seed", [1, 2])
def test_jobs_match_sql_on_random_feeds(spark, seed):
    folder = make_feeds(seed)
    assert jobs.fact_sales(spark, folder).count() > 20
    for name, sql in CASES.items():
        if name == "demand_centroid":
            from feira.operators import reports
            got = reports.demand_centroid(jobs.open_warehouse(spark, folder), min_lines=0).collect()
        else:
            got = getattr(jobs, name)(spark, folder).collect()
        assert_same(got, duck(folder, sql), ordered=name in {"category_summary", "demand_centroid"})
