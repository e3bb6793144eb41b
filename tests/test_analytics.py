"""Approximate reports against exact counts, and the analytics jobs against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feira.operators import approx, reports
from feira.plans import jobs
from feed_checks import data_dir


@pytest.fixture(scope="module")
def wh(spark):
    return jobs.open_warehouse(spark, data_dir("sf0.01"))


def test_approx_buyers_within_five_percent(wh):
    exact = {r[0]: r[1] for r in reports.customers_by_state(wh).collect()}
    got = {r[0]: r[1] for r in approx.approx_buyers_by_state(wh).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_monthly_people_within_five_percent(wh):
    lines = reports.lines_with_person(wh).where(F.col("purchase_date").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in lines.groupBy(
        F.year("purchase_date"), F.month("purchase_date")).agg(
        F.count_distinct("customer_unique_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in approx.approx_monthly_people(wh).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_meet_the_rank_rule(wh):
    got = {r[0]: r for r in approx.approx_price_quantiles_by_category(wh).collect()}
    prices = {}
    for r in wh.fact.join(wh.product, "product_id").select("product_category_name", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    assert set(got) == set(prices)
    for cat, values in prices.items():
        n = len(values)
        assert got[cat]["lineas"] == n
        for q, v in ((0.5, got[cat]["p50_precio"]), (0.9, got[cat]["p90_precio"])):
            below = sum(1 for p in values if p < v)
            at_or_below = sum(1 for p in values if p <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (cat, q)
