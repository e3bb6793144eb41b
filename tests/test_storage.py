"""Write-once table storage and the command line."""

from __future__ import annotations

import uuid

import pytest
from feira.plans import fs
from feira.plans.storage import read_table, stored_path, write_table
from feira.plans.workspace import work_dir


class Boom(RuntimeError):
    pass


def test_a_table_is_written_once_and_an_interrupted_attempt_is_never_read(spark):
    path = work_dir(spark, "tests", "write-once", uuid.uuid4().hex)
    df = spark.range(5)

    def fail(folder):
        df.write.parquet(folder)
        raise Boom()

    with pytest.raises(Boom):
        fs.write_committed(spark, path, fail)
    assert fs.committed(spark, path) is None
    folder, wrote = fs.write_committed(spark, path, lambda f: spark.range(7).write.parquet(f))
    assert wrote and spark.read.parquet(folder).count() == 7
    again, wrote = fs.write_committed(spark, path, lambda f: spark.range(9).write.parquet(f))
    assert (again, wrote) == (folder, False)
    attempts = [n for n in fs.list_names(spark, path) if n.startswith("attempt=")]
    assert len(attempts) == 2
    assert spark.read.parquet(fs.committed(spark, path)).count() == 7


def test_the_fact_is_stored_by_month_and_compressed_without_a_shuffle(spark):
    root = work_dir(spark, "tests", "fact", uuid.uuid4().hex)
    lines = spark.range(0, 60, 1, 2).selectExpr(
        "string(id) AS order_id", "1 AS order_item_id", "'c' AS customer_id", "'p' AS product_id", "'s' AS seller_id", "1.5 AS price",
        "0.5 AS freight_value", "timestamp_ntz'2018-01-01' + make_dt_interval(int(59 - id)) AS purchase_date")
    write_table(lines, root, "fact_sales")
    folder = stored_path(spark, root, "fact_sales")
    months = [n for n in fs.list_names(spark, folder) if n.startswith("purchase_month=")]
    files = [f for m in months for f in fs.list_names(spark, f"{folder}/{m}")]
    assert months == ["purchase_month=2018-01-01", "purchase_month=2018-02-01", "purchase_month=2018-03-01"]
    assert len(files) == 4 and all(f.endswith(".zstd.parquet") for f in files)  # two tasks, each with two months
    assert read_table(spark, root, "fact_sales").count() == 60
