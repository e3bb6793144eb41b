"""Session settings the jobs are designed for.

The jobs leave the session's settings as they are. ``recommended_conf`` lists the
ones they rely on for large inputs, so a deployment can put them in its
spark-defaults or pass them to ``SparkSession.builder``:

* adaptive execution, so small dimension sides become broadcast joins once their
  real size is known, skewed join partitions are split (a seller or product with a
  third of all lines), and post-shuffle partitions are coalesced;
* an advisory post-shuffle partition size and an input split size that keep tasks
  around a few hundred MB, which fits executor memory without spilling;
* UTC as the session time zone, so timestamps without a zone are never shifted;
* zstd-compressed Parquet for the stored tables;
* the RocksDB state store for streams, so the per-key first-arrival state of the
  order-line stream lives on local disk instead of the executor heap. That stream uses
  it without being told, unless the session names a state store (``state_on_disk``).

``spark.checkpoint.dir`` must name a folder shared by all executors; the jobs
keep their tables there.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on local disk; an executor's stores share one bound on memory, and a batch saves only what it changed.
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings for large inputs; ``shuffle_partitions`` is the pre-coalescing upper bound."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.compression.codec": "zstd",
        **STATE_ON_DISK,
    }


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state on disk, unless the session names a state store.

    A query copies the session's settings when it starts, so they are put back at once.
    """
    own = {} if spark.conf.get(STATE_STORE, None) else {k: v for k, v in STATE_ON_DISK.items() if not spark.conf.get(k, None)}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in own:
            spark.conf.unset(key)


def builder(app_name: str = "feira", shuffle_partitions: int = 2000) -> SparkSession.Builder:
    """A session builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        b = b.config(key, value)
    return b
