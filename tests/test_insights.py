"""Payments, deliveries, reviews and loyalty on small made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from feira.operators import insights
from feira.operators.warehouse import Warehouse


def at(*parts):
    return dt.datetime(*parts)


@pytest.fixture(scope="module")
def wh(spark):
    geo = spark.createDataFrame([(1, "SP"), (2, "RJ")], "zip_code_prefix int, state string")
    customer = spark.createDataFrame([("c1", "p1", 1), ("c2", "p1", 1), ("c3", "p2", 2), ("c4", "p3", 2)],
                                     "customer_id string, customer_unique_id string, customer_zip_code_prefix int")
    product = spark.createDataFrame([("a", "Toys", 100), ("b", "Toys", 200), ("c", "Food", None)],
                                    "product_id string, product_category_name string, product_weight_g int")
    seller = spark.createDataFrame([("s1", 1), ("s2", 1)], "seller_id string, seller_zip_code_prefix int")
    fact = spark.createDataFrame([
        ("o1", 1, "c1", "a", "s1", D(90), D(10), at(2018, 1, 31)),
        ("o1", 2, "c1", "b", "s1", D(90), D(10), at(2018, 1, 31)),
        ("o2", 1, "c2", "c", "s1", D(90), None, at(2018, 4, 30)),
        ("o3", 1, "c3", "a", "s2", D(10), D(30), at(2019, 2, 1)),
        ("o4", 1, "c4", "c", "s1", D(5), D(1), None),
    ], "order_id string, order_item_id int, customer_id string, product_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2), purchase_date timestamp_ntz")
    return Warehouse(geo=geo, customer=customer, product=product, seller=seller, fact=fact)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_payments_beside_order_lines(spark):
    lines = spark.createDataFrame([("a", D(10), D(2)), ("a", D(5), None), ("b", D(1), D(1)), ("c", D(3), D(0)), ("d", D(4), D(0))],
                                  "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    payments = spark.createDataFrame([("a", 1, D(17)), ("a", 1, D(17)), ("b", 1, D(1)), ("c", 1, D(2)), ("c", 2, D(2)), ("x", 1, None)],
                                     "order_id string, payment_sequential int, payment_value decimal(10,2)")
    assert rows(insights.payment_reconciliation(lines, payments)) == [
        ("a", D(17), D(17), D(0), "cuadra"), ("b", D(2), D(1), D(-1), "falta"), ("c", D(3), D(4), D(1), "sobra"),
        ("d", D(4), None, D(-4), "sin pago"), ("x", None, D(0), D(0), "sin lineas")]


def test_payment_mix(spark):
    orders = spark.createDataFrame([("a", at(2018, 1, 5)), ("b", None)], "order_id string, order_purchase_timestamp timestamp_ntz")
    payments = spark.createDataFrame([("a", 1, "card", 3, D(10)), ("a", 1, "card", 3, D(10)), ("a", 2, "card", None, D(20)), ("a", 3, "slip", 1, D(30)), ("b", 1, "slip", 1, None), ("z", 1, "slip", 0, D(0))],
                                     "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)")
    assert rows(insights.payment_mix_by_month(payments, orders)) == [
        (2018, 1, "card", 2, D("66.67"), D(30), D(50), D(3), D(2)), (2018, 1, "slip", 1, D("33.33"), D(30), D(50), D(1), D(2)),
        (None, None, "slip", 2, D(100), D(0), None, D("0.50"), D("0.50"))]


def test_reviews_count_once_in_each_category(spark, wh):
    reviews = spark.createDataFrame([("r1", "o1", 5), ("r1", "o1", 5), ("r2", "o1", 2), ("r3", "o2", 1), ("r4", "o4", None), ("r5", "zz", 1)],
                                    "review_id string, order_id string, review_score int")
    assert rows(insights.review_score_by_category(wh, reviews)) == [("Food", 1, D(1), D(100)), ("Toys", 2, D("3.50"), D(50))]


def test_delivery_days(spark, wh):
    orders = spark.createDataFrame([
        ("o1", "c1", at(2018, 1, 1, 23), at(2018, 1, 5), at(2018, 1, 5, 22)), ("o2", "c2", at(2018, 1, 1), at(2018, 1, 3), at(2018, 1, 4)),
        ("o3", "c3", None, at(2018, 1, 3), at(2018, 1, 4)), ("o4", "zz", at(2018, 1, 1), at(2018, 1, 3), at(2018, 1, 4))],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    assert rows(insights.delivery_delay_by_state(orders, wh.customer, wh.geo)) == [("SP", 2, D("3.50"), D(3), D("0.50"), D(50))]


def test_retention_counts_calendar_months(wh):
    assert rows(insights.cohort_retention(wh)) == [(2018, 1, 1, D(100), D(100), D(100)), (2019, 2, 1, None, None, None)]


def test_freight_outliers_are_far_above_their_state(wh):
    # s1: mean price 68.75, mean freight 7, share 9.24; both sellers: 57 and 12.75, share 18.28; s2: 75.00
    assert rows(insights.seller_freight_outliers(wh)) == [("s2", "SP", 1, D(75), D("18.28"))]


def test_loyalty_scores_compare_all_buyers(wh):
    assert rows(insights.loyalty_scores(wh)) == [
        ("p1", at(2018, 4, 30), 2, D(270), 2, 4, 4), ("p2", at(2019, 2, 1), 1, D(10), 4, 1, 2), ("p3", None, 1, D(5), 1, 1, 1)]


def test_scorecard_of_sellers(spark, wh):
    lines = spark.createDataFrame([("o1", 1, at(2018, 2, 2)), ("o1", 2, at(2018, 2, 1)), ("o2", 1, at(2018, 5, 1)), ("o3", 1, at(2019, 2, 2)), ("o4", 1, at(2019, 2, 2))],
                                  "order_id string, order_item_id int, shipping_limit_date timestamp_ntz")
    orders = spark.createDataFrame([("o1", "delivered", at(2018, 2, 1, 1)), ("o2", "canceled", None), ("o3", "Canceled", None), ("o4", "shipped", at(2019, 2, 2))],
                                   "order_id string, order_status string, order_delivered_carrier_date timestamp_ntz")
    reviews = spark.createDataFrame([("r1", "o1", 5), ("r1", "o1", 5), ("r2", "o2", 2), ("r3", "o3", None)], "review_id string, order_id string, review_score int")
    assert rows(insights.seller_scorecard(wh, lines, orders, reviews)) == [
        ("s1", 3, D(275), D("33.33"), D("33.33"), 2, D("3.50")), ("s2", 1, D(10), None, D(0), 0, None)]


def test_distance_of_a_quarter_circle(spark):
    from pyspark.sql import functions as F
    points = [F.lit(v) for v in (0, 0, 0, 90)]
    km = spark.range(1).select(insights.distance_km(*points), insights.distance_km(*points[:2], *points[:2])).first()
    assert abs(km[0] - 6371 * 3.14159265 / 2) < 0.01 and km[1] == 0
