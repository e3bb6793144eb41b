"""Joins that deal the rows of a very frequent key over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that go to one task. A table with n rows has at most n / LOT keys with more, so their list is small.
LOT = 1 << 20


def join_spread(rows: DataFrame, known: DataFrame, key: str, count: str, by: str) -> DataFrame:
    """Inner join of rows with what is known of their key; count is how many rows each key has.

    known: one row for each key. by: a column of rows whose values tell apart the rows of one key.
    """
    known = known.withColumn("_lots", (F.col(count) / LOT).cast("int") + 1)
    frequent = known.where("_lots > 1").select(key, F.col("_lots").alias("_dealt"))
    own = F.pmod(F.xxhash64(by), F.coalesce("_dealt", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_lot", own).drop("_dealt")
    copies = known.withColumn("_lot", F.explode(F.sequence(F.lit(0), F.col("_lots") - 1))).drop("_lots")
    return dealt.join(copies, [key, "_lot"]).drop("_lot")
