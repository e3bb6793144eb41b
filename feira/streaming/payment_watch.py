"""Watching for order lines that stay unpaid while lines and payments arrive as two streams.

Order lines become fact lines in the fact stream (``feira.streaming.fact_stream``). The payment stream
notes which orders were paid, one committed output for each micro-batch, so a batch that runs again after a
crash neither loses nor repeats a payment. A payment may come before its order or long after it. No watermark drops either side;
the report compares what both streams have written so far. A payment that arrives late so withdraws
its order's lines from the next report, and it doesn't matter which stream runs ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.plans import fs
from feira.sources.schemas import FEED_SCHEMAS
from feira.streaming.fact_stream import BATCH, backlog_share, committed_batches, streamed_fact

DAYS = 7


def read_payment_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments arriving as Parquet files in ``folder``; by default a micro-batch takes a share of the backlog."""
    return (spark.readStream.schema(FEED_SCHEMAS["raw_payments"])
            .option("maxFilesPerTrigger", files_per_batch or backlog_share(spark, folder)).parquet(folder))


def start_payment_stream(spark: SparkSession, payments: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start noting paid orders; with ``available_now`` it stops once all files are read."""
    def note(batch: DataFrame, batch_id: int) -> None:
        paid = batch.select("order_id").distinct()
        fs.write_committed(spark, f"{out.rstrip('/')}/paid/{BATCH}={batch_id}", lambda f: paid.write.parquet(f))

    writer = payments.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def paid_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders for which any payment has arrived; an order may be listed more than once."""
    folders = [f for _, f in committed_batches(spark, f"{out.rstrip('/')}/paid")]
    return spark.read.schema("order_id string").parquet(*folders) if folders else spark.createDataFrame([], "order_id string")


def unpaid_lines(spark: SparkSession, lines_out: str, payments_out: str, days: int = DAYS) -> DataFrame:
    """Fact lines without any payment for their order, bought over ``days`` times 24 hours before the latest purchase.

    Any payment counts, whatever its type or value. Lines without a purchase time are never reported.
    """
    fact = streamed_fact(spark, lines_out)
    until = fact.select(F.max("purchase_date") - F.make_dt_interval(F.lit(days))).scalar()
    return (fact.where(F.col("purchase_date") < until).join(paid_orders(spark, payments_out), "order_id", "left_anti")
            .select("order_id", "order_item_id", "customer_id", "seller_id", "purchase_date", "price", "freight_value"))
