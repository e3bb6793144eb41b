"""Reports, checks and staging on the golden feeds, with every expected row worked out by hand."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest

from feira.operators import quality, reports
from feira.operators.warehouse import build_warehouse, dim_geo, dim_product_clean, fallback_categories, translate_categories
from feira.plans import jobs
from fixtures import golden_feeds


@pytest.fixture(scope="module")
def feeds(spark):
    return golden_feeds(spark)


@pytest.fixture(scope="module")
def wh(feeds):
    """Five lines: o1 buys p1 from s1 and p2 from s2, o2 buys p3 from s2 (all SP buyers); o3 buys p4 from s2, o5 p6 from s1 (RJ)."""
    return build_warehouse(feeds, staged=False)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_state_flow(wh):
    assert rows(reports.seller_buyer_state_flow(wh)) == [
        ("RJ", "RJ", 1, D(300), D(90)), ("RJ", "SP", 2, D(250), D(20)),
        ("SP", "RJ", 1, D(40), D(10)), ("SP", "SP", 1, D(100), D(10))]


def test_category_ranks(wh):
    assert rows(reports.category_monthly_rank(wh)) == [
        (2017, 1, "beauty", D(150), 1), (2017, 2, "General", D(500), 1), (2018, 3, "General", D(40), 1)]


def test_weight_classes_by_state(wh):
    assert rows(reports.weight_class_by_state(wh)) == [
        ("RJ", "Paquetería Pesada", 2, D("22.73")), ("SP", "Paquetería Ligera", 1, D("9.09")), ("SP", "Paquetería Media", 2, D("13.79"))]


def test_zip_conflicts(feeds):
    raw = feeds["raw_geolocation"]
    assert rows(reports.zip_state_conflicts(raw, dim_geo(raw))) == [(1000, "RJ", 1, False), (1000, "SP", 2, True)]


def test_category_mapping(feeds):
    clean = dim_product_clean(feeds["raw_products"])
    final = fallback_categories(translate_categories(clean, feeds["raw_translation"]), feeds["raw_translation"])
    assert rows(reports.category_mapping_audit(clean, final)) == [
        ("", "General", 1), ("General", "General", 1), ("beleza", "beauty", 2), ("pc_gamer", "General", 1)]


def test_repeated_keys(feeds):
    twice = {**feeds, "raw_customers": feeds["raw_customers"].union(feeds["raw_customers"].where("customer_id = 'c1'"))}
    assert rows(quality.dq_unique_keys(twice)) == [("raw_customers", "c1", 2)]


def test_staging_counts(spark, feeds):
    folder = tempfile.mkdtemp(prefix="feira-feeds-")
    for name, df in feeds.items():
        if name == "raw_sellers":
            df = df.union(df.limit(2))
        df.write.parquet(f"{folder}/{name}.parquet")
    assert rows(jobs.feed_ingest(spark, folder)) == [
        ("raw_customers", 5, 5), ("raw_geolocation", 6, 6), ("raw_order_items", 9, 9), ("raw_orders", 5, 5), ("raw_payments", 1, 1),
        ("raw_products", 6, 6), ("raw_reviews", 1, 1), ("raw_sellers", 6, 4), ("raw_translation", 1, 1)]
