"""Persisting warehouse tables and reading them back with their declared types.

The fact is stored clustered by purchase month: Hive-style ``purchase_month=``
folders, rows sorted by purchase time inside each file. Each task writes its lines to
their months' folders, so the fact is clustered without a shuffle. A date-range query then
filters on the month column, so Spark lists and reads only the overlapping
folders, and the timestamp filter reaches the Parquet reader for row-group
skipping inside them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.functions.exact import register_sql_functions
from feira.operators.reports import category_summary, state_logistics
from feira.operators.warehouse import Warehouse, sales_lines, typed
from feira.plans import fs
from feira.plans.parallel import run_all
from feira.sources.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

MONTH = "purchase_month"

# View names under which the two summary reports are exposed to SQL users.
STATE_LOGISTICS_VIEW = "logistica_estatal"
CATEGORY_SUMMARY_VIEW = "analisis_final"


SALES_LINES = "sales_lines"
SALES_LINES_SCHEMA = T.StructType(
    WAREHOUSE_SCHEMAS["fact_sales"].fields
    + [T.StructField("customer_unique_id", T.StringType(), True),
       T.StructField("customer_zip_code_prefix", T.IntegerType(), True),
       T.StructField("state", T.StringType(), True),
       T.StructField("lat", T.DecimalType(11, 8), True),
       T.StructField("lng", T.DecimalType(11, 8), True),
       T.StructField("product_category_name", T.StringType(), True),
       T.StructField("product_weight_g", T.IntegerType(), True),
       T.StructField("seller_state", T.StringType(), True)])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_table(df: DataFrame, root: str, table: str) -> bool:
    """Write one warehouse table once (see ``fs.write_committed``); True if this call wrote it."""
    out = typed(df, table)
    by_month = table == "fact_sales"
    if by_month:
        out = (out.withColumn(MONTH, F.trunc("purchase_date", "month"))
               .sortWithinPartitions(MONTH, "purchase_date"))

    def write(folder: str) -> None:
        writer = fs.compact(out)
        (writer.partitionBy(MONTH) if by_month else writer).parquet(folder)
    return fs.write_committed(df.sparkSession, table_path(root, table), write)[1]


def stored_path(spark: SparkSession, root: str, table: str) -> str:
    """The committed folder of a stored table; an error if it was never completed."""
    folder = fs.committed(spark, table_path(root, table))
    if folder is None:
        raise FileNotFoundError(f"table {table} is not stored under {root}")
    return folder


def is_stored(spark: SparkSession, root: str, table: str) -> bool:
    return fs.committed(spark, table_path(root, table)) is not None


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a stored table with its declared schema (month column dropped for the fact)."""
    schema = WAREHOUSE_SCHEMAS[table]
    folder = stored_path(spark, root, table)
    if table == "fact_sales":
        schema = T.StructType(schema.fields + [T.StructField(MONTH, T.DateType(), True)])
        return spark.read.schema(schema).parquet(folder).drop(MONTH)
    return spark.read.schema(schema).parquet(folder)


def write_warehouse(wh: Warehouse, root: str,
                    on_table_written: Callable[[str], None] | None = None,
                    skip: Callable[[str], bool] | None = None) -> None:
    """Write the five tables (and the sales lines) under ``root`` as concurrent jobs.

    When the warehouse carries its sales lines, they are written with the four
    dimensions and the fact is then written from the stored lines, a projection,
    so the fact's joins run once. ``skip`` lets a resumed run keep tables that an
    earlier run finished; ``on_table_written`` is called after each table is complete.
    """
    skip = skip or (lambda name: False)

    def task(name: str, write: Callable[[], bool | None]) -> Callable[[], None]:
        def run() -> None:
            wrote = write()
            if wrote is not False and on_table_written is not None:
                on_table_written(name)
        return run

    tables = dict(wh.tables())
    first: dict[str, Callable[[], None]] = {}
    if wh.lines is not None:
        tables.pop("fact_sales")
        first[SALES_LINES] = lambda: write_sales_lines(wh, root)
    for name, df in tables.items():
        first[name] = (lambda name=name, df=df: write_table(df, root, name))
    run_all({n: task(n, w) for n, w in first.items() if not skip(n)})
    if wh.lines is not None and not skip("fact_sales"):
        spark = wh.fact.sparkSession
        lines = spark.read.schema(SALES_LINES_SCHEMA).parquet(stored_path(spark, root, SALES_LINES))
        task("fact_sales", lambda: write_table(lines, root, "fact_sales"))()


def write_sales_lines(wh: Warehouse, root: str) -> None:
    """Store the fact joined with its buyers, products and sellers, once per version."""
    lines = (wh.lines if wh.lines is not None else sales_lines(wh)).select(
        *SALES_LINES_SCHEMA.fieldNames())
    fs.write_committed(lines.sparkSession, table_path(root, SALES_LINES),
                       lambda folder: fs.compact(lines).parquet(folder))


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the stored tables of a warehouse folder (with its sales lines if stored)."""
    t = {name: read_table(spark, root, name) for name in WAREHOUSE_TABLES}
    lines = (spark.read.schema(SALES_LINES_SCHEMA).parquet(stored_path(spark, root, SALES_LINES))
             if is_stored(spark, root, SALES_LINES) else None)
    return Warehouse(geo=t["dim_geo"], customer=t["dim_customer"], product=t["dim_product"],
                     seller=t["dim_seller"], fact=t["fact_sales"], lines=lines)


def _month_start(ts: dt.datetime) -> dt.date:
    return dt.date(ts.year, ts.month, 1)


def sales_by_date_range(spark: SparkSession, root: str, start: dt.datetime,
                        end: dt.datetime) -> DataFrame:
    """Fact lines with ``start <= purchase_date < end`` from a month-clustered fact.

    The month predicate prunes partition folders; the timestamp predicate is exact.
    NULL purchase dates never match.
    """
    last = end - dt.timedelta(microseconds=1)
    schema = T.StructType(WAREHOUSE_SCHEMAS["fact_sales"].fields
                          + [T.StructField(MONTH, T.DateType(), True)])
    fact = spark.read.schema(schema).parquet(stored_path(spark, root, "fact_sales"))
    ts_start = F.lit(start.isoformat(sep=" ")).cast(T.TimestampNTZType())
    ts_end = F.lit(end.isoformat(sep=" ")).cast(T.TimestampNTZType())
    return (fact.where(F.col(MONTH).between(F.lit(_month_start(start).isoformat()).cast("date"),
                                         F.lit(_month_start(last).isoformat()).cast("date")))
            .where((F.col("purchase_date") >= ts_start) & (F.col("purchase_date") < ts_end))
            .drop(MONTH))


# The warehouse tables' names in the source system, for SQL written against it.
SOURCE_TABLE_NAMES = {
    "dim_geo": "geolocalizacion",
    "dim_customer": "clientes",
    "dim_product": "productos",
    "dim_seller": "vendedores",
    "fact_sales": "ventas",
}


def register_sql_catalog(wh: Warehouse) -> list[str]:
    """Expose the warehouse to SQL: the five tables (under their names here and their
    source-system names), the sales lines, the two report views and ``rango_peso``.

    Returns the registered view names.
    """
    names = []
    for table, df in wh.tables().items():
        for name in (table, SOURCE_TABLE_NAMES[table]):
            df.createOrReplaceTempView(name)
            names.append(name)
    if wh.lines is not None:
        wh.lines.createOrReplaceTempView(SALES_LINES)
        names.append(SALES_LINES)
    register_report_views(wh)
    return names + [STATE_LOGISTICS_VIEW, CATEGORY_SUMMARY_VIEW]


def register_report_views(wh: Warehouse) -> None:
    """Expose the state logistics and category summary reports as temporary views, and the
    parcel weight class as the SQL function ``rango_peso``, for SQL users of the session."""
    state_logistics(wh).createOrReplaceTempView(STATE_LOGISTICS_VIEW)
    category_summary(wh).createOrReplaceTempView(CATEGORY_SUMMARY_VIEW)
    register_sql_functions(wh.fact.sparkSession)
