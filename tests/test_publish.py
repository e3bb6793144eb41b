"""Versioned publishing: the audit gate, restart after a stop, and the batch merge."""

from __future__ import annotations

import uuid

import pytest

from feira.operators.warehouse import build_warehouse
from feira.plans.merge import merge_batch
from feira.plans.publish import (
    build_and_publish, current_version, open_published, publish, version_root)
from feira.plans.storage import SALES_LINES, is_stored
from feira.sources.schemas import WAREHOUSE_TABLES
from feira.plans.workspace import work_dir
from fixtures import golden_feeds


class Stop(RuntimeError):
    pass


def _store(spark, name):
    return work_dir(spark, "tests", name, uuid.uuid4().hex)


def test_loss_above_the_limit_is_not_published(spark):
    store = _store(spark, "gate")
    feeds = golden_feeds(spark)
    result = build_and_publish(spark, feeds, store, "v1")
    assert (result.total_csv, result.total_ventas, result.published) == (9, 5, False)
    assert current_version(spark, store) is None
    ok = build_and_publish(spark, feeds, store, "v2", max_loss=0.5)
    assert ok.published and current_version(spark, store) == "v2"
    again = build_and_publish(spark, feeds, store, "v3")
    assert not again.published and current_version(spark, store) == "v2"


def test_a_stopped_build_resumes_to_the_same_warehouse(spark):
    store = _store(spark, "restart")
    feeds = golden_feeds(spark)
    written = []

    def stop_after_two(name):
        written.append(name)
        if len(written) == 2:
            raise Stop()

    with pytest.raises(Stop):
        build_and_publish(spark, feeds, store, "v1", max_loss=0.5, on_table_written=stop_after_two)
    assert current_version(spark, store) is None
    names = set(WAREHOUSE_TABLES) | {SALES_LINES}
    finished = {n for n in names if is_stored(spark, version_root(store, "v1"), n)}
    assert len(finished) >= 2
    resumed_writes = []
    result = build_and_publish(spark, feeds, store, "v1", max_loss=0.5,
                               on_table_written=resumed_writes.append)
    assert result.published
    assert set(resumed_writes) == names - finished
    wh = open_published(spark, store)
    fresh = build_warehouse(feeds, staged=False)
    for name, df in wh.tables().items():
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, fresh.tables()[name].collect()))


def test_two_batches_merge_like_one_insert_ignore_load(spark):
    feeds = golden_feeds(spark)
    store = _store(spark, "merge")
    first = {k: v.limit(3) if k != "raw_translation" else v for k, v in feeds.items()}
    second = {k: v.subtract(v.limit(3)) if k != "raw_translation" else v.limit(0)
              for k, v in feeds.items()}
    merge_batch(spark, store, first, "b1", max_loss=1.0)
    result = merge_batch(spark, store, second, "b2", max_loss=1.0)
    assert (result.total_csv, result.total_ventas) == (9, 5)
    again = merge_batch(spark, store, second, "b2", max_loss=1.0)
    assert (again.total_csv, again.total_ventas) == (9, 5)
    merged = open_published(spark, f"{store}/warehouse")
    fresh = build_warehouse(feeds, staged=False)
    for name, df in merged.tables().items():
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, fresh.tables()[name].collect()))


def test_publish_refuses_a_warehouse_with_broken_rules(spark):
    from pyspark.sql import functions as F
    feeds = golden_feeds(spark)
    wh = build_warehouse(feeds, staged=False)
    doubled = wh.customer.unionByName(wh.customer.where(F.col("customer_id") == "c1"))
    broken = type(wh)(wh.geo, doubled, wh.product, wh.seller, wh.fact)
    store = _store(spark, "rules")
    result = publish(spark, broken, feeds["raw_order_items"], store, "v1", max_loss=0.9)
    assert not result.published
    assert any(v["tabla"] == "dim_customer" and v["regla"] == "unique_key" for v in result.violations)


@pytest.mark.parametrize("stop_at", ["raw_orders", "_DONE"])
def test_a_stopped_merge_loses_and_repeats_nothing(spark, monkeypatch, stop_at):
    from feira.plans import fs, merge
    feeds = golden_feeds(spark)
    store = _store(spark, "merge-stop")
    first = {k: v.limit(3) if k != "raw_translation" else v for k, v in feeds.items()}
    second = {k: v.subtract(v.limit(3)) if k != "raw_translation" else v.limit(0)
              for k, v in feeds.items()}
    with monkeypatch.context() as m:
        if stop_at == "_DONE":
            def stop(*args, **kwargs):
                raise Stop()
            m.setattr(merge, "write_dimensions", stop)
        else:
            real = fs.write_committed

            def stop_midway(session, path, *rest):
                if path.endswith(stop_at):
                    raise Stop()
                return real(session, path, *rest)
            m.setattr(merge.fs, "write_committed", stop_midway)
        with pytest.raises(Stop):
            merge_batch(spark, store, first, "b1", max_loss=1.0)
    order = [(second, "b2"), (first, "b1")] if stop_at == "raw_orders" else [(first, "b1"), (second, "b2")]
    for batch, name in order:
        merge_batch(spark, store, batch, name, max_loss=1.0)
    merged = open_published(spark, f"{store}/warehouse")
    fresh = build_warehouse(feeds, staged=False)
    assert merged.customer.count() == fresh.customer.count()
    assert merged.fact.count() == fresh.fact.count()


def test_a_null_key_blocks_publishing(spark):
    from pyspark.sql import functions as F
    feeds = golden_feeds(spark)
    wh = build_warehouse(feeds, staged=False)
    lost = wh.seller.withColumn("seller_id", F.when(F.col("seller_id") != wh.seller.first()["seller_id"], F.col("seller_id")))
    store = _store(spark, "null-key")
    result = publish(spark, type(wh)(wh.geo, wh.customer, wh.product, lost, wh.fact), feeds["raw_order_items"], store, "v1", max_loss=0.9)
    assert not result.published
    assert any(v["tabla"] == "dim_seller" and v["regla"] == "key_not_null" for v in result.violations)


def test_a_later_session_opens_a_stored_warehouse_without_reading_the_feeds(spark, tmp_path, monkeypatch):
    from feira.plans import jobs
    for name, df in golden_feeds(spark).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    want = jobs.build(spark, str(tmp_path), max_loss=1.0)
    read = []
    monkeypatch.setattr(jobs, "content_digest", lambda feeds: read.append(feeds) or [["other"]])
    assert jobs.build(spark, str(tmp_path), max_loss=1.0) == want
    assert not read
    # A build that reads the rows again notices new ones behind an unchanged file.
    assert jobs._inputs_digest(spark, str(tmp_path), fresh=True) != want.version
    assert len(read) == 1
