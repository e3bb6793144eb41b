"""Exact decimal arithmetic and the parcel weight classes.

Spark's ``avg`` of a decimal divides to six places and ``round`` then rounds a
second time, which can move a result by one unit in the last place. Reports here
divide exact sums instead: ``ratio`` computes ``num / den`` rounded half away from
zero straight from the exact operands, in decimal arithmetic, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)

# The three parcel weight classes, by product weight in grams.
LIGHT = "Paquetería Ligera"
MEDIUM = "Paquetería Media"
HEAVY = "Paquetería Pesada"
LIGHT_BELOW_G = 2000
MEDIUM_UP_TO_G = 10000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, places: int,
          precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals; NULL if den is 0.

    Both operands must be exact (integral or decimal). With ``A = 2·|num|·10^places + den``
    and ``B = 2·den`` the rounded magnitude is ``floor(A / B)``; it is taken as
    ``(A - A % B) / B`` so that the only division left is an exact one. Keep the
    operand types narrow: a numerator with more than six decimals must leave room
    for ``places + 1`` more digits below precision 38, or Spark would drop scale.
    """
    if places > 6 and precision + places > 38:
        raise ValueError(f"decimal({precision},{places}) cannot be computed exactly; "
                         "use precision + places <= 38")
    num, den = _col(num), _col(den)
    den = F.when(den != 0, den)
    a = F.abs(num) * F.lit(2 * 10 ** places) + F.abs(den)
    b = F.abs(den) * F.lit(2)
    q = ((a - a % b) / b).cast(T.DecimalType(precision, 0))
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    if not places:
        return signed
    # An exact division by 10^places: Spark keeps at least min(places + 2, 6) and at most
    # 38 - precision digits of scale here, which the check above makes >= places.
    shift = F.lit(10 ** places).cast(T.DecimalType(places + 1, 0))
    return (signed / shift).cast(T.DecimalType(precision, places))


def round_half_up(x: Column | str, places: int = 0) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_col(x), places)


def freight_share(sum_price: Column, n_price: Column, sum_freight: Column,
                  n_freight: Column, places: int = 2) -> Column:
    """100 × mean freight / (mean price + mean freight), from the exact means.

    With means ``P/np`` and ``Fr/nf`` this is ``100·Fr·np / (P·nf + Fr·np)``. NULL when
    there is no freight (``nf`` = 0) or the divisor is 0.
    """
    num = F.lit(100) * sum_freight * n_price.cast(_INT)
    den = sum_price * n_freight.cast(_INT) + sum_freight * n_price.cast(_INT)
    return F.when(n_freight > 0, ratio(num, den, places))


def weight_class(weight_g: Column | str) -> Column:
    """Parcel class of a weight in grams; a NULL weight is the heavy class.

    A non-integral weight is first rounded half away from zero to whole grams.
    """
    w = F.round(_col(weight_g))
    return (F.when(w < LIGHT_BELOW_G, F.lit(LIGHT))
            .when(w.between(LIGHT_BELOW_G, MEDIUM_UP_TO_G), F.lit(MEDIUM))
            .otherwise(F.lit(HEAVY)))


def weight_class_of_mean(sum_weight: Column, n_weight: Column) -> Column:
    """Weight class of ``sum_weight / n_weight`` rounded to whole grams; NULL mean is heavy."""
    return weight_class(ratio(sum_weight, n_weight, 0))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``rango_peso`` so SQL callers can classify weights too, whole grams or not."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION rango_peso(peso_g DECIMAL(38,18)) RETURNS STRING "
        f"RETURN CASE WHEN round(peso_g) < {LIGHT_BELOW_G} THEN '{LIGHT}' "
        f"WHEN round(peso_g) BETWEEN {LIGHT_BELOW_G} AND {MEDIUM_UP_TO_G} THEN '{MEDIUM}' "
        f"ELSE '{HEAVY}' END")
