"""Edge cases of the build rules and reports, on rows built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feira.functions.exact import HEAVY, LIGHT, MEDIUM, ratio, register_sql_functions, weight_class
from feira.operators import quality, reports
from feira.operators.warehouse import (
    Warehouse, build_warehouse, dim_geo, fallback_categories, translate_categories)
from feira.sources import feeds as feed_rules
from feira.sources.feeds import POS_FILE, POS_ROW, first_rows, first_wins
from fixtures import feed, golden_feeds


def test_ratio_rounds_half_away_from_zero_from_the_exact_value(spark):
    df = spark.createDataFrame(
        [(D("100.00"), 20001), (D("-2.50"), 2), (D("2.50"), 2), (D("1.00"), 3), (D("1.00"), 0)],
        "n decimal(20,2), d bigint")
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [D("0.00"), D("-1.25"), D("1.25"), D("0.33"), None]
    # 10,000 prices of 0.01 and 10,001 of 0.00: the exact mean is 0.00, Spark's avg rounds to 0.01.
    assert df.limit(1).select(ratio(F.col("n"), F.col("d"), 2)).first()[0] == D("0.00")
    assert df.limit(1).select(ratio("n", "d", 4)).first()[0] == D("0.0050")
    halves = spark.createDataFrame([(D("1.5"), 1), (D("-1.5"), 1), (D("2.5"), 1)], "n decimal(5,1), d int")
    assert [r[0] for r in halves.select(ratio("n", "d", 0)).collect()] == [2, -2, 3]


def test_weight_classes_and_the_sql_function(spark):
    df = spark.createDataFrame([(1999,), (2000,), (10000,), (10001,), (None,)], "w int")
    assert [r[0] for r in df.select(weight_class("w")).collect()] == [LIGHT, MEDIUM, MEDIUM, HEAVY, HEAVY]
    register_sql_functions(spark)
    df.createOrReplaceTempView("pesos")
    got = [r[0] for r in spark.sql("SELECT rango_peso(w) FROM pesos").collect()]
    assert got == [LIGHT, MEDIUM, MEDIUM, HEAVY, HEAVY]


def test_first_wins_shuffles_the_rows_once(spark):
    rows = spark.range(100).selectExpr("id % 90 AS key", "id AS v", "'f' AS _src_file", "id AS _src_row")
    plan = first_wins(rows, ["key"])._jdf.queryExecution().sparkPlan().toString()
    planned = first_wins(rows, ["key"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and planned.count("Exchange") == 1


def test_first_wins_follows_file_then_row(spark):
    rows = [("b.parquet", 0, "k", 3), ("a.parquet", 5, "k", 2), ("a.parquet", 1, "k", 1),
            ("a.parquet", 0, None, 7), ("b.parquet", 1, None, 8)]
    df = spark.createDataFrame(rows, f"{POS_FILE} string, {POS_ROW} long, key string, v int")
    got = sorted((r["key"] or "", r["v"]) for r in first_wins(df.repartition(3), ["key"]).collect())
    assert got == [("", 7), ("k", 1)]


@pytest.mark.parametrize("many", [0, 1_000_000])
def test_first_rows_are_those_of_first_wins_without_known_keys(spark, monkeypatch, many):
    monkeypatch.setattr(feed_rules, "MANY_REPEATS", many)
    rows = spark.range(100).selectExpr("nullif(id % 90, 5) AS key", "id AS v", "'f' AS _src_file", "100 - id AS _src_row")
    first = sorted(r["v"] for r in first_wins(rows, ["key"]).collect())
    assert sorted(r["v"] for r in first_rows(rows, ["key"]).collect()) == first
    known = spark.createDataFrame([(3,), (50,), (50,), (200,), (None,)], "key long")
    assert sorted(r["v"] for r in first_rows(rows, ["key"], known).collect()) == sorted(set(first) - {93, 50})


def test_rows_whose_key_comes_once_are_not_shuffled(spark):
    rows = spark.range(100).selectExpr("id % 90 AS key", "id AS v", "'f' AS _src_file", "id AS _src_row")
    once, repeated = first_rows(rows, ["key"])._jdf.queryExecution().executedPlan().toString().split("LeftAnti")[1].split("LeftSemi")
    assert "Exchange hashpartitioning" not in once.split("Window")[0] and "Exchange hashpartitioning" not in repeated


def test_lines_are_joined_with_the_buyers_place_last(spark):
    lines = build_warehouse(golden_feeds(spark), staged=False).lines
    joins = [j for j in lines._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in j]
    assert "customer_zip_code_prefix" in joins[0] and "order_id" in joins[1]


def test_geography_tie_goes_to_the_lower_state_and_far_longitudes_are_kept(spark):
    geo = feed(spark, "raw_geolocation", [
        (500, D("-10.0"), D("-105.5"), "x", "SP"), (500, D("-10.0"), D("-105.5"), "x", "MG"),
        (600, None, D("1.0"), "x", None), (700, D("91.0"), D("1.0"), "x", "RJ"),
        (700, D("10.0"), D("1.0"), "x", "RJ"), (800, D("-1.0"), D("-1.0"), "x", "rj ")])
    got = sorted(tuple(r) for r in dim_geo(geo).collect())
    assert got == [(500, "MG", D("-10.00000000"), D("-105.50000000")),
                   (700, "RJ", D("50.50000000"), D("1.00000000")),
                   (800, "rj ", D("-1.00000000"), D("-1.00000000"))]


def _products(spark, rows):
    return spark.createDataFrame(rows, "product_id string, product_category_name string, product_weight_g int")


def test_translation_uses_the_smallest_english_name_and_keeps_english_categories(spark):
    products = _products(spark, [("p1", "esporte", 1), ("p2", "sport", 1), ("p3", "Esporte", 1)])
    tr = feed(spark, "raw_translation", [("esporte", "sport_misc"), ("esporte", "sport"),
                                         ("esporte", "sport"), ("cama", None)])
    translated = translate_categories(products, tr)
    assert sorted(tuple(r) for r in translated.collect()) == [
        ("p1", "sport", 1), ("p2", "sport", 1), ("p3", "Esporte", 1)]
    final = fallback_categories(translated, tr)
    # The English column holds a NULL, so no category falls back (SQL NOT IN semantics).
    assert sorted(r[1] for r in final.collect()) == ["Esporte", "sport", "sport"]
    clean_tr = tr.where(F.col("product_category_name_english").isNotNull())
    final = fallback_categories(translate_categories(products, clean_tr), clean_tr)
    assert sorted(r[1] for r in final.collect()) == ["General", "sport", "sport"]


def test_fact_with_a_bad_price_fails_the_load(spark):
    feeds = golden_feeds(spark)
    bad = feeds["raw_order_items"].withColumn(
        "price", F.when(F.col("order_id") == "o2", F.lit(None)).otherwise(F.col("price")))
    wh = build_warehouse({**feeds, "raw_order_items": bad}, staged=False)
    with pytest.raises(quality.LoadError):
        quality.assert_fact_sound(wh.fact)
    negative_dropped = feeds["raw_order_items"].withColumn(
        "price", F.when(F.col("order_id") == "o9", F.lit(D("-1.00"))).otherwise(F.col("price")))
    quality.assert_fact_sound(build_warehouse({**feeds, "raw_order_items": negative_dropped},
                                              staged=False).fact)


def test_null_person_id_rejects_the_customer(spark):
    feeds = golden_feeds(spark)
    customers = feeds["raw_customers"].withColumn(
        "customer_unique_id",
        F.when(F.col("customer_id") == "c5", F.lit(None)).otherwise(F.col("customer_unique_id")))
    wh = build_warehouse({**feeds, "raw_customers": customers}, staged=False)
    assert sorted(r[0] for r in wh.customer.collect()) == ["c1", "c2", "c3"]


def _tiny_warehouse(spark, fact_rows, product_rows):
    geo = spark.createDataFrame([(1, "AA", D("1.0"), D("1.0"))],
                                "zip_code_prefix int, state string, lat decimal(11,8), lng decimal(11,8)")
    customer = spark.createDataFrame([("c", "u", 1, "x")],
                                     "customer_id string, customer_unique_id string, "
                                     "customer_zip_code_prefix int, customer_city string")
    seller = spark.createDataFrame([("s", 1, "x")], "seller_id string, seller_zip_code_prefix int, seller_city string")
    fact = spark.createDataFrame(
        fact_rows, "order_id string, order_item_id int, customer_id string, product_id string, "
                   "seller_id string, price decimal(10,2), freight_value decimal(10,2), "
                   "purchase_date timestamp_ntz")
    return Warehouse(geo=geo, customer=customer, product=_products(spark, product_rows),
                     seller=seller, fact=fact)


def test_rank_ties_share_a_rank_and_leave_a_gap(spark):
    t = dt.datetime(2018, 1, 1)
    lines = []
    for cat, n in (("a", 5), ("b", 5), ("c", 3)):
        lines += [(f"{cat}{i}", 1, "c", cat, "s", D("1.00"), D("0.00"), t) for i in range(n)]
    wh = _tiny_warehouse(spark, lines, [("a", "A", 1), ("b", "B", 1), ("c", "C", 1)])
    got = sorted(tuple(r) for r in reports.category_rank_by_state(wh).collect())
    assert got == [("AA", "A", 5, 1), ("AA", "B", 5, 1), ("AA", "C", 3, 3)]
    top = reports.top_categories_per_state(reports.category_rank_by_state(wh), n=1)
    assert sorted(r[1] for r in top.collect()) == ["A", "B"]


def test_volume_and_diagnosis_thresholds_are_inclusive_where_stated(spark):
    t = dt.datetime(2018, 1, 1)
    lines = [(f"o{i}", 1, "c", "p", "s", D("1.00"), None, t) for i in range(4)]
    wh = _tiny_warehouse(spark, lines, [("p", "P", None)])
    assert [tuple(r) for r in reports.category_volume(wh, low=4, high=5).collect()] == [("P", 4, "normal")]
    assert [tuple(r) for r in reports.category_volume(wh, low=5, high=6).collect()] == [("P", 4, "bajo")]
    assert [tuple(r) for r in reports.category_volume(wh, low=1, high=3).collect()] == [("P", 4, "alto")]
    logistics = spark.createDataFrame(
        [("A", 101, D("13.49")), ("B", 101, D("13.50")), ("C", 101, D("16.00")),
         ("D", 101, D("16.01")), ("E", 101, None), ("F", 100, D("20.00"))],
        "state string, total_pedidos bigint, coste_logistico decimal(20,2)")
    got = {r[0]: r[3] for r in reports.logistics_diagnosis(logistics).collect()}
    assert got == {"A": "eficiente", "B": "optimizable", "C": "optimizable",
                   "D": "revisar transporte", "E": "eficiente"}


def test_null_freight_makes_mean_share_differ_from_share_of_sums(spark):
    t = dt.datetime(2018, 1, 1)
    lines = [("o1", 1, "c", "p", "s", D("100.00"), D("10.00"), t),
             ("o2", 1, "c", "p", "s", D("100.00"), None, t)]
    wh = _tiny_warehouse(spark, lines, [("p", "P", 1000)])
    state = reports.state_logistics(wh).first()
    assert (state["precio_medio"], state["envio_medio"], state["coste_logistico"]) == (
        D("100.00"), D("10.00"), D("9.09"))
    summary = reports.category_summary(wh, min_lines=0).first()
    assert summary["coste_envio"] == D("4.76")


def test_zero_money_gives_null_share(spark):
    t = dt.datetime(2018, 1, 1)
    wh = _tiny_warehouse(spark, [("o1", 1, "c", "p", "s", D("0.00"), D("0.00"), t)], [("p", "P", 1)])
    assert reports.state_logistics(wh).first()["coste_logistico"] is None
    assert reports.logistics_diagnosis(reports.state_logistics(wh), min_lines=0).first()[3] == "eficiente"


def test_empty_fact(spark):
    wh = _tiny_warehouse(spark, [], [("p", "P", 1)])
    assert reports.monthly_sales(wh).count() == 0
    assert reports.state_logistics(wh).count() == 0
    assert [tuple(r) for r in reports.repeat_rate(wh).collect()] == [(0, None, None)]
    assert [tuple(r) for r in reports.total_spend(wh).collect()] == [(None,)]
    assert [tuple(r) for r in reports.entity_counts(wh).collect()] == [(0, 0, 0)]


def test_top_k_ties_go_to_the_lower_id(spark):
    t = dt.datetime(2018, 1, 1)
    lines = [(f"o{i}", 1, "c", "p", "s", D("5.00"), D("1.00"), t) for i in range(3)]
    wh = _tiny_warehouse(spark, lines, [("p", "P", 1)])
    more = wh.fact.unionByName(wh.fact.withColumn("seller_id", F.lit("r")))
    wh2 = Warehouse(wh.geo, wh.customer, wh.product, wh.seller, more)
    assert [r[0] for r in reports.top_sellers(wh2, k=1).collect()] == ["r"]


def test_revenue_share_matches_a_running_sum(spark):
    t = dt.datetime(2018, 1, 1)
    lines = [(f"o{i}", 1, "c", "p", f"s{i % 7}", D(f"{(i * 37) % 101}.25"), D("1.00"), t)
             for i in range(60)]
    wh = _tiny_warehouse(spark, lines, [("p", "P", 1)])
    got = [tuple(r) for r in reports.seller_revenue_share(wh).orderBy("posicion").collect()]
    per = {}
    for _, _, _, _, s, price, _, _ in lines:
        per[s] = per.get(s, D(0)) + price
    ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))
    total = sum(per.values())
    running = D(0)
    for pos, (seller, rev) in enumerate(ranked, start=1):
        running += rev
        g = got[pos - 1]
        assert (g[0], g[1], g[2]) == (seller, rev, pos)
        assert g[3] == (rev * 100 / total).quantize(D("0.0001"), rounding="ROUND_HALF_UP")
        assert g[4] == (running * 100 / total).quantize(D("0.0001"), rounding="ROUND_HALF_UP")
    assert got[-1][4] == D("100.0000")


def test_rule_checks_count_and_list_the_same_rows(spark):
    feeds = golden_feeds(spark)
    counts = {(r[0], r[1]): r[2] for r in quality.dq_range_checks(feeds).collect()}
    rows = quality.range_violation_rows(feeds).groupBy("feed", "column").count().collect()
    assert {(r[0], r[1]): r[2] for r in rows} == {k: v for k, v in counts.items() if v}
    assert counts == {("raw_geolocation", "geolocation_zip_code_prefix"): 1,
                      ("raw_customers", "customer_zip_code_prefix"): 0,
                      ("raw_sellers", "seller_zip_code_prefix"): 0,
                      ("raw_geolocation", "geolocation_lat"): 1,
                      ("raw_geolocation", "geolocation_lng"): 0,
                      ("raw_products", "product_weight_g"): 1,
                      ("raw_order_items", "price"): 0,
                      ("raw_order_items", "freight_value"): 0}
    nulls = {(r[0], r[1]): r[2] for r in quality.dq_not_null(feeds).collect()}
    assert sum(nulls.values()) == 0 and len(nulls) == 10
    assert quality.not_null_violation_rows(feeds).count() == 0
    orphans = {(r[0], r[1]): r[2] for r in quality.dq_orphans(feeds).collect()}
    assert orphans[("raw_sellers", "seller_zip_code_prefix")] == 1
    assert orphans[("raw_order_items", "order_id")] == 1
    assert orphans[("raw_order_items", "seller_id")] == 0


def test_collation_option_matches_case_and_accents(spark):
    products = _products(spark, [("p1", "Beleza", 1), ("p2", "beleza", 1), ("p3", "Saúde", 1)])
    tr = feed(spark, "raw_translation", [("beleza", "beauty"), ("saude", "health")])
    exact = fallback_categories(translate_categories(products, tr), tr)
    assert sorted(tuple(r) for r in exact.collect()) == [
        ("p1", "General", 1), ("p2", "beauty", 1), ("p3", "General", 1)]
    loose = fallback_categories(translate_categories(products, tr, "UNICODE_CI_AI"), tr,
                                "UNICODE_CI_AI")
    assert sorted(tuple(r) for r in loose.collect()) == [
        ("p1", "beauty", 1), ("p2", "beauty", 1), ("p3", "health", 1)]


def test_fractional_weights_are_rounded_before_they_are_classed(spark):
    from feira.functions.exact import register_sql_functions, weight_class
    register_sql_functions(spark)
    weights = [1999.4, 1999.4999999, 1999.5, 2000.0, 10000.4, 10000.5]
    want = ["Paquetería Ligera", "Paquetería Ligera", "Paquetería Media", "Paquetería Media", "Paquetería Media", "Paquetería Pesada"]
    rows = spark.createDataFrame([(w,) for w in weights], "w double").select(weight_class("w").alias("peso")).collect()
    assert [r["peso"] for r in rows] == want
    assert [spark.sql(f"SELECT rango_peso({w})").first()[0] for w in weights] == want


def test_revenue_shares_do_not_depend_on_reused_exchanges(spark):
    from feira.operators.reports import seller_revenue_share
    from feira.operators.warehouse import Warehouse
    fact = spark.range(200_000).selectExpr("cast(id % 150000 as string) seller_id", "cast(1 + id % 97 as decimal(10,2)) price")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = seller_revenue_share(Warehouse(geo=None, customer=None, product=None, seller=None, fact=fact))
        r = got.selectExpr("count(*) n", "count(distinct posicion) d", "max(posicion) p", "max(cuota_acumulada) s").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (r.n, r.d, r.p, float(r.s)) == (150_000, 150_000, 150_000, 100.0)
