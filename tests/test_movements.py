"""Prices, deliveries, nearest sellers and unpaid lines on rows built in the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

from feira.operators import movements
from feira.operators.warehouse import Warehouse
from feira.sources.schemas import FEED_SCHEMAS, WAREHOUSE_SCHEMAS
from feira.streaming.payment_watch import read_payment_stream, start_payment_stream, unpaid_lines

DAY = dt.datetime(2018, 3, 1)


def _fact(spark, sales):
    """sales: product, hours after DAY (or None), price."""
    rows = [(f"o{i}", 1, "c", p, "s", D(price), None, None if h is None else DAY + dt.timedelta(hours=h)) for i, (p, h, price) in enumerate(sales)]
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["fact_sales"])


def test_each_price_is_compared_with_the_previous_time_of_sale(spark):
    fact = _fact(spark, [("a", 0, "10"), ("a", 5, "12"), ("a", 5, "8"), ("a", 9, "9"), ("b", 1, "0"), ("b", 2, "3"), ("b", None, "7"), ("c", 1, "1")])
    got = {r["order_id"]: tuple(r)[6:] for r in movements.price_changes(Warehouse(None, None, None, None, fact)).collect()}
    assert got == {"o0": (None, None, None), "o1": (D("10.00"), D("2.00"), D("20.00")), "o2": (D("10.00"), D("-2.00"), D("-20.00")),
                   "o3": (D("8.00"), D("1.00"), D("12.50")), "o4": (None, None, None), "o5": (D("0.00"), D("3.00"), None), "o7": (None, None, None)}


def test_a_product_that_spans_many_ranges_keeps_its_history(spark):
    sales = [("hot", h, str(h % 97 + 1)) for h in range(3000)] + [("rare", 5, "1"), ("rare", 2000, "2")]
    got = movements.price_changes(Warehouse(None, None, None, None, _fact(spark, sales).repartition(5))).collect()
    hot = sorted((r["purchase_date"], r["price"], r["precio_anterior"]) for r in got if r["product_id"] == "hot")
    assert [b for _, _, b in hot] == [None, *(p for _, p, _ in hot[:-1])]
    assert {r["precio_anterior"] for r in got if r["product_id"] == "rare"} == {None, D("1.00")}


def _km(a, b):
    (la, oa), (lb, ob) = ((math.radians(float(x)) for x in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_the_nearest_other_seller_matches_a_search_of_all(spark):
    chance = random.Random(4)
    place = lambda near: (D(f"{chance.gauss(-20, 2) if near else chance.uniform(-89, 89):.6f}"), D(f"{chance.gauss(-45, 2) if near else chance.uniform(-179, 179):.6f}"))
    zips = {z: place(z % 4) for z in range(60)}
    zips[7] = zips[8]  # two zips at one place
    sellers = {f"s{i:02}": chance.randrange(60) for i in range(40)} | {"s90": 8, "s91": 8, "s92": 7}
    products = {f"p{i}": "abcd"[i % 4] if i else "lonely" for i in range(20)}
    lines = [(f"p{chance.randrange(1, 20)}", s, chance.randrange(60)) for s in sellers for _ in range(6)] + [("p0", "s01", 3)]
    rows = [(f"o{i}", 1, f"c{z}", p, s, D(1), None, DAY) for i, (p, s, z) in enumerate(lines)]
    wh = Warehouse(
        geo=spark.createDataFrame([(z, "SP", *p) for z, p in zips.items()], WAREHOUSE_SCHEMAS["dim_geo"]),
        customer=spark.createDataFrame([(f"c{z}", "u", z, "x") for z in zips], WAREHOUSE_SCHEMAS["dim_customer"]),
        product=spark.createDataFrame([(p, c, 1) for p, c in products.items()], WAREHOUSE_SCHEMAS["dim_product"]),
        seller=spark.createDataFrame([(s, z, "x") for s, z in sellers.items()], WAREHOUSE_SCHEMAS["dim_seller"]),
        fact=spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["fact_sales"]))
    want = {}
    for p, s, z in lines:
        others = [(round(_km(zips[sellers[o]], zips[z]), 6), o) for o in {o for q, o, _ in lines if products[q] == products[p]} if o != s]
        km, other = min(others, default=(None, None))
        n = want.get((z, products[p], s), (0,))[0] + 1
        want[z, products[p], s] = (n, round(_km(zips[sellers[s]], zips[z]), 6), other, km)
    got = movements.nearest_alternative_seller(wh).collect()
    assert {(r[0], r[1], r[2]): (r[3], round(r[4], 6), r[5], None if r[6] is None else round(r[6], 6)) for r in got} == want
    assert len(got) == len(want)


def test_a_late_payment_withdraws_its_lines(spark, tmp_path):
    out, arriving = str(tmp_path / "out"), str(tmp_path / "arriving")
    fact = _fact(spark, [("a", 0, "1"), ("a", 1, "2"), ("a", 24 * 7, "3"), ("a", None, "4"), ("a", 24 * 7 + 1, "5")])
    from feira.plans import fs
    fs.write_committed(spark, f"{out}/lines/batch_id=0", lambda f: fact.write.parquet(f))

    def pay(*orders):
        spark.createDataFrame([(o, 1, "voucher", None, None) for o in orders], FEED_SCHEMAS["raw_payments"]).coalesce(1).write.mode("append").parquet(arriving)
        start_payment_stream(spark, read_payment_stream(spark, arriving), out, str(tmp_path / "progress")).awaitTermination()
        return sorted(r["order_id"] for r in unpaid_lines(spark, out, out).collect())

    assert sorted(r["order_id"] for r in unpaid_lines(spark, out, out).collect()) == ["o0"]
    assert pay("unknown", "o4") == ["o0"]
    assert pay("o0", "o0") == []
    assert sorted(r["order_id"] for r in unpaid_lines(spark, out, out, days=0).collect()) == ["o1", "o2"]


def test_runs_of_rising_cancelled_shares(spark):
    # seller, month of 2018, orders, cancelled ones
    counts = [("a", 1, 4, 0), ("a", 2, 4, 1), ("a", 3, 3, 1), ("a", 4, 3, 1), ("a", 5, 1, 1), ("b", 1, 2, 0), ("b", 3, 2, 2), ("c", 1, 1, 1), ("c", 2, 2, 1)]
    orders, items = [("undated", "canceled", None), ("none", None, dt.datetime(2018, 3, 2))], [("undated", "a"), ("none", "c"), ("unknown", "a")]
    for seller, month, n, cancelled in counts:
        for k in range(n):
            orders.append((f"{seller}{month}-{k}", "canceled" if k < cancelled else "delivered", dt.datetime(2018, month, 28, 23)))
            items += [(f"{seller}{month}-{k}", seller)] * (k + 1)
    watch = lambda **how: sorted(map(tuple, movements.seller_cancellation_watch(
        spark.createDataFrame(items, "order_id string, seller_id string"),
        spark.createDataFrame(orders, "order_id string, order_status string, order_purchase_timestamp timestamp_ntz"), **how).collect()))
    day = lambda month: dt.date(2018, month, 1)
    long_run = ("a", day(1), day(3), 2, D("0.00"), D("33.33"))
    assert watch() == [long_run, ("a", day(4), day(5), 1, D("33.33"), D("100.00"))]
    assert watch(min_rises=2) == [long_run]
