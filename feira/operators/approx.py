"""Approximate reports: sketch-based distinct counts and quantiles.

Exact distinct counts shuffle every distinct value; these reports merge small
HyperLogLog++ and quantile sketches instead, map-side, so their cost grows with
the number of groups rather than with the number of distinct buyers or prices.
Both sketches are deterministic for a given input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.reports import lines_with_person, lines_with_product, lines_with_state
from feira.operators.warehouse import Warehouse

# Relative standard deviation of the distinct-count sketch (1%: a 5% error is 5 sigma).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the line count.
QUANTILE_ACCURACY = 10_000


def approx_buyers_by_state(wh: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct per-order buyer ids with sales, per buyer state."""
    return lines_with_state(wh).groupBy(F.col("state").alias("estado")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("numero_clientes_aprox"))


def approx_monthly_people(wh: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct people buying in each calendar month (undated lines left out)."""
    dated = lines_with_person(wh).where(F.col("purchase_date").isNotNull())
    return dated.groupBy(F.year("purchase_date").alias("anio"),
                         F.month("purchase_date").alias("mes")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("personas_aprox"))


def approx_price_quantiles_by_category(wh: Warehouse,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact line count and approximate median and 90th percentile price per category."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (lines_with_product(wh).groupBy(F.col("product_category_name").alias("categoria"))
            .agg(F.count(F.lit(1)).alias("lineas"), q.alias("_q"))
            .select("categoria", "lineas",
                    F.col("_q")[0].cast("decimal(10,2)").alias("p50_precio"),
                    F.col("_q")[1].cast("decimal(10,2)").alias("p90_precio")))
