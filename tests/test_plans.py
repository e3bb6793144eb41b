"""Plan shape and invariants: pruning, no Python in the hot path, laws between reports."""

from __future__ import annotations

import datetime as dt

import pytest

from feira.operators import reports
from feira.plans import jobs
from feira.plans.publish import version_root
from feira.plans.storage import sales_by_date_range
from feed_checks import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def wh(spark, root):
    return jobs.open_warehouse(spark, root)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_workers_or_pair_joins(wh):
    others = [reports.seller_buyer_state_flow, reports.monthly_sales_by_state,
              reports.category_monthly_rank, reports.weight_class_by_state,
              reports.seller_revenue_share, reports.customer_order_histogram]
    for fn in [*jobs.SUITE.values(), *others]:
        text = plan(fn(wh))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_date_range_reads_only_overlapping_months(spark, root):
    result = jobs.build(spark, root)
    vroot = version_root(jobs.warehouse_store(spark, root), result.version)
    df = sales_by_date_range(spark, vroot, dt.datetime(2018, 1, 1), dt.datetime(2018, 7, 1))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(purchase_month" in text
    assert "PushedFilters: [IsNotNull(purchase_date), GreaterThanOrEqual(purchase_date" in text
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves().iterator()
    scans = []
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            scans.append(leaf.partitionFilters().toString())
    assert len(scans) == 1
    assert ">= 2018-01-01" in scans[0] and "<= 2018-06-01" in scans[0]


def test_report_scans_read_only_needed_columns(wh):
    text = plan(reports.sales_by_hour(wh))
    assert "ReadSchema: struct<purchase_date:timestamp_ntz>" in text


def test_laws_between_reports(wh):
    lines = wh.fact.count()
    monthly = reports.monthly_sales(wh).collect()
    assert sum(r["numero_ventas"] for r in monthly) == lines
    assert sum(r["ingresos_mensuales"] for r in monthly) == reports.total_spend(wh).first()[0]
    assert sum(r["volumen_pedidos"] for r in reports.sales_by_hour(wh).collect()) == lines
    assert sum(r["cantidad_pedidos"] for r in reports.weight_class_economics(wh).collect()) == lines
    rate = reports.repeat_rate(wh).first()
    hist = reports.customer_order_histogram(wh).collect()
    assert sum(r["numero_clientes"] for r in hist) == rate["total_clientes"]
    assert sum(r["numero_clientes"] for r in hist if r["num_compras"] > 1) == rate["clientes_recurrentes"]
    by_state = reports.monthly_sales_by_state(wh).groupBy("anio", "mes").sum("numero_ventas")
    assert sorted(((r[0], r[1], r[2]) for r in by_state.collect()), key=repr) == \
        sorted(((r[0], r[1], r[2]) for r in monthly), key=repr)


def test_results_do_not_depend_on_the_partition_count(spark, wh):
    before = sorted(map(tuple, reports.category_summary(wh).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, reports.category_summary(wh).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_report_suite_counts_each_report_and_registers_views(spark, root, wh):
    suite = {r["report"]: r["filas"] for r in jobs.report_suite(spark, root).collect()}
    assert set(suite) == set(jobs.SUITE)
    for name, fn in jobs.SUITE.items():
        assert suite[name] == fn(wh).count(), name
    by_view = spark.sql("SELECT * FROM analisis_final").collect()
    assert [tuple(r) for r in by_view] == [tuple(r) for r in reports.category_summary(wh).collect()]
    assert spark.table("logistica_estatal").count() == reports.state_logistics(wh).count()
    assert spark.sql("SELECT rango_peso(2000)").first()[0] == "Paquetería Media"


def test_sql_over_the_registered_catalog_matches_the_reports(spark, wh):
    from feira.plans.storage import register_sql_catalog
    names = register_sql_catalog(wh)
    assert {"ventas", "clientes", "productos", "vendedores", "geolocalizacion", "fact_sales"} <= set(names)
    sellers = spark.sql("SELECT seller_id, sum(price) s FROM ventas GROUP BY ALL").collect()
    best = sorted((r["s"] for r in sellers), reverse=True)[:10]
    assert [r["facturacion_total"] for r in reports.top_sellers(wh).collect()] == best
    classes = spark.sql("""
        SELECT rango_peso(p.product_weight_g) AS peso, count(*) AS n
        FROM ventas v JOIN productos p ON v.product_id = p.product_id
        GROUP BY rango_peso(p.product_weight_g)""").collect()
    want = {r["peso"]: r["cantidad_pedidos"] for r in reports.weight_class_economics(wh).collect()}
    assert {r["peso"]: r["n"] for r in classes} == want
