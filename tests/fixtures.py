"""Small hand-built feeds for unit tests.

The rows are made up for the tests: a few zips, buyers, sellers, products and
orders chosen so that every rule of the build and every report has a visible
effect (a zip with two states, rejected zips, a blank category, an untranslated
category, a weight of 0 and a NULL weight, lines dropped for each reason).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from feira.sources.schemas import FEED_SCHEMAS


def _ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def feed(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A feed DataFrame with the declared schema, rows in the given table order."""
    return spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1)


def golden_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    geo = [(1000, D("-23.5"), D("-46.6"), "x", "SP"), (1000, D("-23.7"), D("-46.8"), "x", "SP"),
           (1000, D("-10.0"), D("-40.0"), "x", "RJ"), (2000, D("-22.9"), D("-43.2"), "x", "RJ"),
           (3000, D("95.0"), D("-43.0"), "x", "MG"), (100000, D("-20.0"), D("-44.0"), "x", "MG")]
    customers = [("c1", "u1", 1000, "a", "SP"), ("c2", "u1", 1000, "a", "SP"),
                 ("c3", "u2", 2000, "b", "RJ"), ("c4", "u3", 3000, "c", "MG"),
                 ("c5", "u4", 2000, "b", "RJ")]
    sellers = [("s1", 1000, "a", "SP"), ("s2", 2000, "b", "RJ"), ("s3", 2000, "b", "RJ"),
               ("s4", 9999, "z", "ZZ")]
    products = [("p1", "beleza", 1, 1, 1, 1999, 10, 10, 10),
                ("p2", "beleza", 1, 1, 1, 2000, 10, 10, 10),
                ("p3", "", 1, 1, 1, 10000, 10, 10, 10),
                ("p4", "pc_gamer", 1, 1, 1, 10001, 10, 10, 10),
                ("p5", "beleza", 1, 1, 1, 0, 10, 10, 10),
                ("p6", None, None, None, None, None, None, None, None)]
    translation = [("beleza", "beauty")]
    orders = [("o1", "c1", "delivered", _ts("2017-01-15 10:05:00"), None, None, None,
               _ts("2017-01-30 00:00:00")),
              ("o2", "c2", "delivered", _ts("2017-02-01 10:30:00"), None, None, None,
               _ts("2017-02-20 00:00:00")),
              ("o3", "c3", "canceled", _ts("2017-02-20 22:00:00"), None, None, None,
               _ts("2017-03-10 00:00:00")),
              ("o4", "c4", "delivered", _ts("2018-03-01 09:00:00"), None, None, None,
               _ts("2018-03-20 00:00:00")),
              ("o5", "c5", "shipped", _ts("2018-03-05 10:00:00"), None, None, None,
               _ts("2018-03-25 00:00:00"))]
    ship = _ts("2018-01-01 00:00:00")
    items = [("o1", 1, "p1", "s1", ship, D("100.00"), D("10.00")),
             ("o1", 2, "p2", "s2", ship, D("50.00"), D("10.00")),
             ("o2", 1, "p3", "s2", ship, D("200.00"), D("30.00")),
             ("o3", 1, "p4", "s2", ship, D("300.00"), D("90.00")),
             ("o3", 2, "p5", "s1", ship, D("20.00"), D("5.00")),
             ("o4", 1, "p1", "s1", ship, D("100.00"), D("10.00")),
             ("o5", 1, "p6", "s1", ship, D("40.00"), D("10.00")),
             ("o5", 2, "p1", "s4", ship, D("100.00"), D("10.00")),
             ("o9", 1, "p1", "s1", ship, D("100.00"), D("10.00"))]
    return {
        "raw_geolocation": feed(spark, "raw_geolocation", geo),
        "raw_customers": feed(spark, "raw_customers", customers),
        "raw_sellers": feed(spark, "raw_sellers", sellers),
        "raw_products": feed(spark, "raw_products", products),
        "raw_translation": feed(spark, "raw_translation", translation),
        "raw_orders": feed(spark, "raw_orders", orders),
        "raw_order_items": feed(spark, "raw_order_items", items),
        "raw_payments": feed(spark, "raw_payments", [("o1", 1, "voucher", 1, D("160.00"))]),
        "raw_reviews": feed(spark, "raw_reviews", [
            ("r1", "o1", 5, None, "ok", _ts("2017-01-31 00:00:00"), None)]),
    }
