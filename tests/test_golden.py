"""The whole build and every report on the hand-built feeds, against hand-derived answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from feira.functions.exact import HEAVY, LIGHT, MEDIUM
from feira.operators import quality, reports
from feira.operators.warehouse import build_warehouse
from fixtures import golden_feeds


@pytest.fixture(scope="module")
def feeds(spark):
    return golden_feeds(spark)


@pytest.fixture(scope="module")
def wh(feeds):
    return build_warehouse(feeds, staged=False)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_geography_keeps_the_state_with_most_samples(wh):
    assert sorted(rows(wh.geo)) == [(1000, "SP", D("-23.60000000"), D("-46.70000000")),
                                    (2000, "RJ", D("-22.90000000"), D("-43.20000000"))]


def test_dimensions_filter_unknown_zips(wh):
    assert sorted(r[0] for r in rows(wh.customer)) == ["c1", "c2", "c3", "c5"]
    assert sorted(r[0] for r in rows(wh.seller)) == ["s1", "s2", "s3"]


def test_products_are_translated_then_fall_back(wh):
    got = dict((r[0], r[1]) for r in rows(wh.product))
    assert got == {"p1": "beauty", "p2": "beauty", "p3": "General", "p4": "General",
                   "p6": "General"}


def test_fact_keeps_only_fully_known_lines(wh, feeds):
    keys = sorted((r[0], r[1]) for r in rows(wh.fact))
    assert keys == [("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o5", 1)]
    assert rows(quality.load_reconciliation(feeds["raw_order_items"], wh.fact)) == [(9, 5)]


def test_profile_queries(wh):
    assert rows(reports.date_range(wh)) == [(dt.datetime(2018, 3, 5, 10), dt.datetime(2017, 1, 15, 10, 5))]
    assert rows(reports.total_spend(wh)) == [(D("690.00"),)]
    assert rows(reports.entity_counts(wh)) == [(4, 4, 2)]
    assert rows(reports.price_range(wh)) == [(D("300.00"), D("40.00"))]
    assert rows(reports.weight_range(wh)) == [(10001, 1999)]


def test_sales_reports(wh):
    assert rows(reports.monthly_sales(wh)) == [(2017, 1, 2, D("150.00")), (2017, 2, 2, D("500.00")),
                                               (2018, 3, 1, D("40.00"))]
    assert rows(reports.avg_order_value(wh)) == [(D("172.50"),)]
    assert rows(reports.top_sellers(wh)) == [("s2", 3, D("550.00")), ("s1", 2, D("140.00"))]
    assert rows(reports.orders_per_seller(wh)) == [(D("1.3333"),)]
    assert sorted(rows(reports.category_volume(wh))) == [("General", 3, "bajo"), ("beauty", 2, "bajo")]
    assert rows(reports.loyal_customers(wh)) == [("u1", 2, D("350.00"))]
    assert sorted(rows(reports.customers_by_state(wh))) == [("RJ", 2), ("SP", 2)]
    assert sorted(rows(reports.category_rank_by_state(wh))) == [
        ("RJ", "General", 2, 1), ("SP", "General", 1, 1), ("SP", "beauty", 1, 1)]
    assert rows(reports.repeat_rate(wh)) == [(3, 1, D("33.33"))]
    assert rows(reports.sales_by_hour(wh)) == [(10, 4), (22, 1)]


def test_weight_class_economics(wh):
    # Media and Pesada tie on lines; the class name breaks the tie.
    assert rows(reports.weight_class_economics(wh)) == [
        (MEDIUM, D("250.00"), 2, D("125.00"), D("20.00"), D("13.79")),
        (HEAVY, D("340.00"), 2, D("170.00"), D("50.00"), D("22.73")),
        (LIGHT, D("100.00"), 1, D("100.00"), D("10.00"), D("9.09"))]


def test_state_reports(wh):
    assert rows(reports.demand_centroid(wh, min_lines=0)) == [
        ("SP", D("-23.6000"), D("-46.7000"), 3), ("RJ", D("-22.9000"), D("-43.2000"), 2)]
    logistics = reports.state_logistics(wh)
    assert sorted(rows(logistics)) == [("RJ", 2, D("170.00"), D("50.00"), D("22.73")),
                                       ("SP", 3, D("116.67"), D("16.67"), D("12.50"))]
    assert rows(reports.logistics_diagnosis(logistics, min_lines=0)) == [
        ("RJ", 2, D("22.73"), "revisar transporte"), ("SP", 3, D("12.50"), "eficiente")]
    assert rows(reports.logistics_diagnosis(logistics)) == []


def test_category_summary_rounds_the_mean_weight(wh):
    assert rows(reports.category_summary(wh, min_lines=0)) == [
        ("General", 3, D("540.00"), HEAVY, D("19.40"), D("180.00")),
        ("beauty", 2, D("150.00"), MEDIUM, D("11.76"), D("75.00"))]
    assert rows(reports.category_summary(wh)) == []


def test_quarantine_accounts_for_every_dropped_line(wh, feeds):
    q = {(r[0], r[1]): r[2] for r in rows(quality.quarantine_report(quality.quarantine(feeds, wh)))}
    assert q == {("raw_customers", "unknown_zip"): 1, ("raw_sellers", "unknown_zip"): 1,
                 ("raw_products", "weight_not_positive"): 1,
                 ("raw_order_items", "unknown_order"): 1,
                 ("raw_order_items", "unknown_customer"): 1,
                 ("raw_order_items", "unknown_product"): 1,
                 ("raw_order_items", "unknown_seller"): 1}
    dropped_lines = sum(v for (f, _), v in q.items() if f == "raw_order_items")
    assert 9 - dropped_lines == wh.fact.count()


def test_validation_of_a_built_warehouse_finds_nothing(wh):
    assert wh.fact.count() == 5
    assert rows(quality.warehouse_violations(wh)) == []
