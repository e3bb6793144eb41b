"""Loading order lines that arrive as a stream, and keeping reports current as they do.

Order lines are read with Structured Streaming from a folder of Parquet files;
the other feeds are static.

First arrival wins per (order_id, order_item_id) through a streaming aggregation
kept in Spark's state store: per key it keeps the earliest row by table position
and the first and last micro-batch timestamps at which the key arrived. In update
mode every key that arrives in a micro-batch is emitted; it is new exactly when
both timestamps are the current batch's. The work per batch is proportional to
the batch, not to the stream's history, and the state lies on disk, so executors need no
memory for the keys of all lines. Then, in ``foreachBatch``:

1. the new keys' first rows become fact lines by the fact rules against the static
   orders and dimensions, and a price or freight violation fails the stream as it
   fails the batch load;
2. the new fact lines are appended and their per-group sums folded into each
   running aggregate's state (counts and exact sums, never means of means).

Every output of batch ``b`` is written once under a folder named ``batch_id=b``
and committed (``feira.plans.fs.write_committed``); a batch replayed after a crash
finds its committed outputs and reuses them, or writes a fresh attempt if the
crash came first. Restarts neither lose nor repeat lines, and nothing is ever
overwritten. Progress lives in the query's checkpoint. Late
lines (far older purchase times) have no watermark to miss: they update their
own month or hour like any other line.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.operators import reports
from feira.operators.quality import LoadError, fact_money_violations
from feira.operators.warehouse import (
    BUYER_DETAILS, dim_customer, dim_geo, dim_product_clean, dim_seller, known_orders, typed)
from feira.plans import fs
from feira.plans.workspace import digest
from feira.session import state_on_disk
from feira.sources.feeds import POS_FILE, POS_ROW, content_digest, stage_feeds
from feira.sources.schemas import FEED_SCHEMAS, WAREHOUSE_SCHEMAS

KEY = ("order_id", "order_item_id")
BATCH = "batch_id"
BACKLOG_BATCHES = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A report kept current from additive partial sums.

    ``partial`` maps new fact lines (with buyer ``state``) to per-group sums and counts;
    ``finish`` turns the accumulated sums into the report.
    """

    keys: tuple[str, ...]
    partial: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _monthly_partial(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.year("purchase_date").alias("anio"),
                         F.month("purchase_date").alias("mes")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("sp"))


def _monthly_finish(state: DataFrame) -> DataFrame:
    return state.select("anio", "mes", F.col("n").alias("numero_ventas"),
                        F.col("sp").cast("decimal(20,2)").alias("ingresos_mensuales")
                        ).orderBy("anio", "mes")


def _logistics_partial(lines: DataFrame) -> DataFrame:
    return lines.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("sp"), F.count("price").alias("np"),
        F.sum("freight_value").alias("sf"), F.count("freight_value").alias("nf"))


def _logistics_finish(state: DataFrame) -> DataFrame:
    return reports.state_logistics_from_partials(
        state.withColumn("sp", F.col("sp").cast("decimal(20,2)"))
             .withColumn("sf", F.col("sf").cast("decimal(20,2)")))


def _hourly_partial(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.hour("purchase_date").alias("hora_dia")).agg(
        F.count(F.lit(1)).alias("n"))


def _hourly_finish(state: DataFrame) -> DataFrame:
    return state.select("hora_dia", F.col("n").alias("volumen_pedidos")).orderBy(
        F.desc("volumen_pedidos"), "hora_dia")


# Reports a fact stream keeps current, by name.
RUNNING_REPORTS: dict[str, RunningAggregate] = {
    "monthly_sales": RunningAggregate(("anio", "mes"), _monthly_partial, _monthly_finish),
    "state_logistics": RunningAggregate(("state",), _logistics_partial, _logistics_finish),
    "sales_by_hour": RunningAggregate(("hora_dia",), _hourly_partial, _hourly_finish),
}


@dataclass(frozen=True)
class StaticContext:
    """The static side of the stream.

    ``orders`` are the known orders: first order row per order whose buyer is in the
    customer dimension, with the buyer's person id, zip, state and position, so a new
    line needs a single join to become a sales line. ``products`` and ``sellers``
    are the dimension keys.
    """

    orders: DataFrame
    products: DataFrame
    sellers: DataFrame


def static_context(feeds: Mapping[str, DataFrame]) -> StaticContext:
    """Build the static side from raw feeds (orders, customers, products, sellers, geography)."""
    staged = stage_feeds({k: feeds[k] for k in
                          ("raw_orders", "raw_customers", "raw_products", "raw_sellers")})
    geo = dim_geo(feeds["raw_geolocation"])
    customers = dim_customer(staged["raw_customers"], geo)
    return StaticContext(
        orders=known_orders(staged["raw_orders"], customers, geo),
        products=dim_product_clean(staged["raw_products"]).select("product_id"),
        sellers=dim_seller(staged["raw_sellers"], geo).select("seller_id"))


def materialize_context(spark: SparkSession, ctx: StaticContext, folder: str) -> StaticContext:
    """Write the static side once and read it back, so micro-batches join stored tables
    instead of re-deriving the dimensions every batch."""
    parts = {}
    for name in ("orders", "products", "sellers"):
        df = getattr(ctx, name)
        stored, _ = fs.write_committed(spark, f"{folder.rstrip('/')}/{name}",
                                       lambda f, df=df: df.write.parquet(f))
        parts[name] = spark.read.parquet(stored)
    return StaticContext(**parts)


def backlog_share(spark: SparkSession, folder: str) -> int:
    """Files per micro-batch that load what lies in ``folder`` now in BACKLOG_BATCHES micro-batches.

    Every micro-batch reads all known orders, so a backlog taken file by file would cost its
    files times the orders.
    """
    files = [n for n in fs.list_names(spark, folder) if not n.startswith(("_", "."))]
    return max(1, -(-len(files) // BACKLOG_BATCHES))


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files in ``folder``, with their table position.

    Without ``files_per_batch``, a micro-batch takes a share of the backlog (``backlog_share``).
    """
    return (spark.readStream.schema(FEED_SCHEMAS["raw_order_items"])
            .option("maxFilesPerTrigger", files_per_batch or backlog_share(spark, folder)).parquet(folder)
            .select("*", F.col("_metadata.file_path").alias(POS_FILE),
                    F.col("_metadata.row_index").alias(POS_ROW)))


class FactStreamLoader:
    """The ``foreachBatch`` function of a fact stream, bound to its output folder."""

    def __init__(self, spark: SparkSession, ctx: StaticContext, out: str,
                 running: Mapping[str, RunningAggregate]):
        self.spark, self.ctx, self.out, self.running = spark, ctx, out.rstrip("/"), dict(running)

    def _dir(self, table: str) -> str:
        return f"{self.out}/{table}"

    def _latest_state(self, name: str, batch_id: int) -> DataFrame | None:
        previous = fs.committed(self.spark, f"{self._dir(f'agg_{name}')}/{BATCH}={batch_id - 1}")
        if previous or not batch_id:
            return self.spark.read.parquet(previous) if previous else None
        folders = [f for i, f in committed_batches(self.spark, self._dir(f"agg_{name}"))
                   if i < batch_id]
        return self.spark.read.parquet(folders[-1]) if folders else None

    def _write(self, table: str, batch_id: int, df: DataFrame, check=None) -> str:
        folder, _ = fs.write_committed(self.spark, f"{self._dir(table)}/{BATCH}={batch_id}",
                                       lambda f: df.write.parquet(f), check)
        return folder

    def _refuse_bad_money(self, folder: str) -> None:
        """Refuse a written batch before it is committed, so its lines never become readable."""
        bad = fact_money_violations(self.spark.read.parquet(folder)).limit(1).collect()
        if bad:
            raise LoadError(f"streamed fact line breaks the price/freight rules: {bad[0]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.where(F.col("_first") == F.col("_last")).select("_row.*")
        new = (arrivals.join(self.ctx.orders, "order_id", "inner")
               .join(self.ctx.products, "product_id", "left_semi")
               .join(self.ctx.sellers, "seller_id", "left_semi")
               .select(*WAREHOUSE_SCHEMAS["fact_sales"].fieldNames(), *BUYER_DETAILS))
        written = self.spark.read.parquet(self._write("lines", batch_id, new, self._refuse_bad_money))
        for name, agg in self.running.items():
            part = agg.partial(written)
            prev = self._latest_state(name, batch_id)
            if prev is not None:
                part = prev.unionByName(part)
            sums = [F.sum(c).cast(part.schema[c].dataType).alias(c)
                    for c in part.columns if c not in agg.keys]
            state = part.groupBy(*agg.keys).agg(*sums)
            self._write(f"agg_{name}", batch_id, state)


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Per key: the earliest row by table position, and the first and last arrival batch.

    ``current_timestamp()`` is the micro-batch's timestamp in a streaming query (and is
    restored when a batch is replayed), so ``_first == _last`` marks keys first seen in
    the current batch.
    """
    cols = FEED_SCHEMAS["raw_order_items"].fieldNames()
    arrived = F.current_timestamp()
    return (lines.withColumn("_arrived", arrived)
            .groupBy(*KEY)
            .agg(F.min_by(F.struct(*cols), F.struct(POS_FILE, POS_ROW)).alias("_row"),
                 F.min("_arrived").alias("_first"), F.max("_arrived").alias("_last")))


def start_fact_stream(spark: SparkSession, lines: DataFrame, feeds: Mapping[str, DataFrame],
                      out: str, checkpoint: str,
                      running: Mapping[str, RunningAggregate] = RUNNING_REPORTS,
                      available_now: bool = True) -> StreamingQuery:
    """Start the fact stream; with ``available_now`` it stops once all files are loaded."""
    static = digest(content_digest(feeds))
    ctx = materialize_context(spark, static_context(feeds), f"{out.rstrip('/')}/_static/{static}")
    loader = FactStreamLoader(spark, ctx, out, running)
    writer = (first_arrivals(lines).writeStream.outputMode("update").foreachBatch(loader)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def committed_batches(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(batch id, committed folder) of every committed batch output under ``folder``, in order."""
    out = []
    for n in fs.list_names(spark, folder):
        if n.startswith(f"{BATCH}="):
            done = fs.committed(spark, f"{folder.rstrip('/')}/{n}")
            if done is not None:
                out.append((int(n.split("=", 1)[1]), done))
    return sorted(out)


def streamed_lines(spark: SparkSession, out: str) -> DataFrame:
    """All sales lines (fact lines with buyer person, zip, state, position) written so far."""
    folder = f"{out.rstrip('/')}/lines"
    parts = [f for _, f in committed_batches(spark, folder)]
    if not parts:
        raise LoadError("the stream has written no fact lines yet")
    return spark.read.option("basePath", folder).parquet(*parts)


def streamed_fact(spark: SparkSession, out: str) -> DataFrame:
    """All fact lines the stream has written so far."""
    return typed(streamed_lines(spark, out), "fact_sales")


def running_report(spark: SparkSession, out: str, name: str,
                   running: Mapping[str, RunningAggregate] = RUNNING_REPORTS) -> DataFrame:
    """The current value of a running report: its latest state, finished."""
    parts = committed_batches(spark, f"{out.rstrip('/')}/agg_{name}")
    if not parts:
        raise LoadError(f"the stream has produced no state for {name} yet")
    return running[name].finish(spark.read.parquet(parts[-1][1]))
