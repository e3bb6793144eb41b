"""The CSV feed reader and the order-line stream, on rows and files built in the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feira.operators.warehouse import build_warehouse
from feira.plans import fs, jobs
from feira.plans.workspace import digest, work_dir
from feira.session import STATE_STORE
from feira.sources.csv_feeds import read_feed_csv
from feira.sources.feeds import first_wins
from feira.sources.schemas import FEED_SCHEMAS
from feira.streaming.fact_stream import (
    committed_batches, read_line_stream, running_report, start_fact_stream, streamed_fact)
from feira.streaming.payment_watch import paid_orders, read_payment_stream, start_payment_stream
from fixtures import golden_feeds


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_reader_binds_by_position_and_keeps_quoted_text(spark):
    folder = tempfile.mkdtemp(prefix="feira-csv-")
    # Made-up review rows: the header names are deliberately wrong (binding is positional);
    # the text holds commas, doubled quotes, LF and CRLF inside quotes, a literal \N inside
    # longer text, an empty quoted string, and unquoted \N for NULL.
    _write(folder, "part-0.csv",
           "a,b,c,d,e,f,g\n"
           '"r1","o1",5,"T, one","He said ""great""\nsecond line",2018-01-02 00:00:00,'
           "2018-01-03 10:11:12\n"
           '"r2","o2",\\N,"","ends with \\N text\r\nand CRLF",2018-01-04 00:00:00,\\N\n'
           '"r3","o3",x,\\N,"  spaced  ",2018-01-05 00:00:00,2018-01-05 01:02:03\n'
           '"r4","o4",1,"\\N","a,\\N,b",2018-01-05 00:00:00,\\N\n')
    rows = read_feed_csv(spark, folder, "raw_reviews").orderBy("_src_file", "_src_row").drop("_src_file", "_src_row").collect()
    assert [tuple(r) for r in rows] == [
        ("r1", "o1", 5, "T, one", 'He said "great"\nsecond line', dt.datetime(2018, 1, 2),
         dt.datetime(2018, 1, 3, 10, 11, 12)),
        ("r2", "o2", None, "", "ends with \\N text\r\nand CRLF", dt.datetime(2018, 1, 4), None),
        ("r3", "o3", None, None, "  spaced  ", dt.datetime(2018, 1, 5),
         dt.datetime(2018, 1, 5, 1, 2, 3)),
        ("r4", "o4", 1, "\\N", "a,\\N,b", dt.datetime(2018, 1, 5), None)]


def test_csv_reader_types_money_and_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="feira-csv-")
    _write(folder, "part-0.csv",
           "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
           '"o1",1,"p1","s1",2018-01-01 00:00:00,10.50,\\N\n'
           '"o1",1,"p2","s1",2018-01-01 00:00:00,99.99,1.00\n'
           '"o2",1,"p1","s2",2018-01-01 00:00:00,not-a-number,0.00\n')
    items = read_feed_csv(spark, folder, "raw_order_items")
    assert dict(items.dtypes)["price"] == "decimal(10,2)"
    firsts = first_wins(items, ["order_id", "order_item_id"]).orderBy("order_id").collect()
    assert [(r["order_id"], r["product_id"], r["price"], r["freight_value"]) for r in firsts] == [
        ("o1", "p1", D("10.50"), None), ("o2", "p1", None, D("0.00"))]


def _csv_field(value) -> str:
    if value is None:
        return "\\N"
    return '"' + value.replace('"', '""') + '"' if isinstance(value, str) else str(value)


def _write_feed(folder: str, feed: str, rows: list[tuple], files: int = 2) -> str:
    os.makedirs(os.path.join(folder, feed))
    for i in range(files):
        own = rows[len(rows) * i // files: len(rows) * (i + 1) // files]
        text = [",".join(f.name for f in FEED_SCHEMAS[feed].fields), *(",".join(map(_csv_field, r)) for r in own)]
        _write(os.path.join(folder, feed), f"part-{i}.csv", "\n".join(text) + "\n" * (i % 2))
    return os.path.join(folder, feed)


@pytest.mark.parametrize("part_bytes", [50, 1 << 27])
def test_csv_records_survive_any_cut_of_the_files(spark, part_bytes):
    # Made-up city names with all that the dialect allows inside quotes.
    odd = ["", "\\N", "a\nb", "\n", '"', '""\n"', ",\\N,", "x\r\ny", "São Paulo", "line\n" * 40, None, "plain"]
    rows = [(f"c{i}", f"p{i}", 1000 + i if i % 5 else None, odd[i % len(odd)], odd[i * 7 % len(odd)]) for i in range(60)]
    path = _write_feed(tempfile.mkdtemp(prefix="feira-csv-"), "raw_customers", rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, str(part_bytes))
        read = read_feed_csv(spark, path, "raw_customers").orderBy("_src_file", "_src_row")
        assert [tuple(r)[:5] for r in read.collect()] == rows
        assert read.select("_src_file", "_src_row").distinct().count() == len(rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_warehouse_from_csv_equals_one_from_the_tables(spark):
    feeds = golden_feeds(spark)
    # A city with a line break, one that reads like a NULL and an empty one, made up for the test.
    city = F.element_at(F.array(F.lit("Porto\nAlegre"), F.lit("\\N"), F.lit("")), F.pmod(F.xxhash64("customer_id"), F.lit(3)).cast("int") + 1)
    feeds["raw_customers"] = feeds["raw_customers"].withColumn("customer_city", city)
    feeds |= {n: spark.createDataFrame([], FEED_SCHEMAS[n]) for n in ("raw_payments", "raw_reviews")}
    folder = tempfile.mkdtemp(prefix="feira-csv-")
    paths = {n: _write_feed(folder, n, [tuple(r) for r in feeds[n].select(FEED_SCHEMAS[n].fieldNames()).collect()], files=1) for n in FEED_SCHEMAS}
    got = jobs.build_from_csv(spark, paths, max_loss=1.0)
    want = jobs.sales_with_dimensions(build_warehouse(feeds, staged=False))
    assert got.dtypes == want.dtypes
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr) != []
    cities = read_feed_csv(spark, paths["raw_customers"], "raw_customers").select("customer_id", "customer_city")
    assert sorted(map(tuple, cities.collect())) == sorted(map(tuple, feeds["raw_customers"].select("customer_id", "customer_city").collect()))
    store = work_dir(spark, "csv-warehouses", digest(paths))
    staged = [n for root in (f"{store}/staging", f"{store}/versions") for v in fs.list_names(spark, root)
              for own in ((f"{root}/{v}", f"{root}/{v}/_staging")[root.endswith("versions")],)
              for feed in fs.list_names(spark, own) for n in fs.list_names(spark, f"{own}/{feed}")]
    assert staged == []


def test_stream_loads_the_same_fact_as_the_batch_build(spark):
    feeds = golden_feeds(spark)
    folder = tempfile.mkdtemp(prefix="feira-stream-")
    items = feeds["raw_order_items"]
    extra = spark.createDataFrame(
        [("o1", 1, "p2", "s2", dt.datetime(2018, 1, 1), D("1.00"), D("1.00"))], items.schema)
    # The table arrives as three files in order; the last repeats key (o1, 1) with other values.
    parts = [items.limit(4), items.subtract(items.limit(4)), extra]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, "in", f"{i:03d}"))
        for name in os.listdir(os.path.join(folder, "in", f"{i:03d}")):
            path = os.path.join(folder, "in", f"{i:03d}", name)
            if name.endswith(".parquet"):
                os.rename(path, os.path.join(folder, "in", f"part-{i:03d}.parquet"))
    for i in range(3):
        t = 1_600_000_000 + i * 10
        os.utime(os.path.join(folder, "in", f"part-{i:03d}.parquet"), (t, t))
    lines = read_line_stream(spark, os.path.join(folder, "in", "part-*.parquet"))
    out = os.path.join(folder, "out")
    q = start_fact_stream(spark, lines, feeds, out, os.path.join(folder, "ck"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in streamed_fact(spark, out).collect())
    want = sorted(tuple(r) for r in build_warehouse(feeds, staged=False).fact.collect())
    assert got == want
    monthly = [tuple(r) for r in running_report(spark, out, "monthly_sales").collect()]
    assert monthly == [(2017, 1, 2, D("150.00")), (2017, 2, 2, D("500.00")), (2018, 3, 1, D("40.00"))]
    # A restart with nothing new changes nothing.
    q = start_fact_stream(spark, read_line_stream(spark, os.path.join(folder, "in", "part-*.parquet")),
                          feeds, out, os.path.join(folder, "ck"))
    q.awaitTermination()
    assert sorted(tuple(r) for r in streamed_fact(spark, out).collect()) == want


def test_a_backlog_is_loaded_in_a_few_batches_however_many_files_it_has(spark):
    feeds, folder = golden_feeds(spark), tempfile.mkdtemp(prefix="feira-stream-")
    feeds["raw_order_items"].repartition(9).write.parquet(f"{folder}/lines")
    start_fact_stream(spark, read_line_stream(spark, f"{folder}/lines"), feeds, f"{folder}/out", f"{folder}/ck").awaitTermination()
    assert 1 < len(committed_batches(spark, f"{folder}/out/lines")) <= 4
    want = build_warehouse(feeds, staged=False).fact
    assert sorted(map(tuple, streamed_fact(spark, f"{folder}/out").collect())) == sorted(map(tuple, want.collect()))


def test_the_keys_of_streamed_lines_are_kept_on_disk(spark):
    feeds, folder = golden_feeds(spark), tempfile.mkdtemp(prefix="feira-stream-")
    feeds["raw_order_items"].write.parquet(f"{folder}/lines")
    before = spark.conf.get(STATE_STORE, None)
    q = start_fact_stream(spark, read_line_stream(spark, f"{folder}/lines"), feeds, f"{folder}/out", f"{folder}/ck")
    q.awaitTermination()
    metrics = [name for p in q.recentProgress for op in p["stateOperators"] for name in op["customMetrics"]]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(STATE_STORE, None) == before


def test_a_backlog_of_payments_is_loaded_in_a_few_batches(spark):
    folder = tempfile.mkdtemp(prefix="feira-stream-")
    payments = spark.range(9, numPartitions=9).selectExpr("concat('o', id) AS order_id", "1 AS payment_sequential", "'voucher' AS payment_type",
                                                          "1 AS payment_installments", "CAST(1 AS DECIMAL(10,2)) AS payment_value")
    payments.write.parquet(f"{folder}/payments")
    start_payment_stream(spark, read_payment_stream(spark, f"{folder}/payments"), f"{folder}/paid-out", f"{folder}/paid-ck").awaitTermination()
    assert 1 < len(committed_batches(spark, f"{folder}/paid-out/paid")) <= 4
    assert paid_orders(spark, f"{folder}/paid-out").distinct().count() == 9


def test_a_build_reads_each_csv_feed_once(spark, monkeypatch):
    feeds, folder = golden_feeds(spark), tempfile.mkdtemp(prefix="feira-csv-")
    paths = {n: _write_feed(folder, n, [tuple(r) for r in feeds[n].select(FEED_SCHEMAS[n].fieldNames()).collect()], files=1) for n in FEED_SCHEMAS}
    used, build = {}, jobs.build_and_publish
    monkeypatch.setattr(jobs, "build_and_publish", lambda spark, own, *rest: (used.update(own), build(spark, own, *rest))[1])
    assert jobs.build_from_csv(spark, paths, max_loss=1.0).count() > 0
    store = work_dir(spark, "csv-warehouses", digest(paths))
    assert used and all("CSV" not in plan and "MapInArrow" not in plan for plan in (df._jdf.queryExecution().logical().toString() for df in used.values()))
    assert fs.list_names(spark, f"{store}/landing") == []
