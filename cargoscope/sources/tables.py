"""Readers for the raw tables and the calendar dimension."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.functions.metrics import calendar_columns
from cargoscope.sources.schemas import RAW_SCHEMAS

CALENDAR_START = "2023-01-01"
CALENDAR_END = "2024-12-31"


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    A missing column raises; extra columns are dropped. Casts to the type a
    column already has are removed by the optimizer, so Parquet filter
    pushdown and column pruning still reach the scan.
    """
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table from ``folder`` (``<folder>/<name>.parquet`` or ``.csv``), bound to its schema."""
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.parquet(f"{folder}/{name}.parquet")
    elif fmt == "csv":
        df = spark.read.csv(f"{folder}/{name}.csv", header=True, schema=None, inferSchema=False)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return bind(df, schema)


class Star:
    """The raw tables of one folder, read lazily and bound to their schemas."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.fmt)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.table("dim_suppliers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("dim_products")

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.table("dim_warehouses")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("ref_disruption_events")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.table("fact_shipments")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("fact_inventory")

    @cached_property
    def updates(self) -> DataFrame:
        return self.table("shipment_updates")


def date_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Columns: date_id, year, quarter, month, full month name, ISO week,
    weekday (Monday = 0), day name, weekend flag, last-day-of-month flag and
    the fiscal quarter label ``FY{year}-Q{q}``.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_id")
    )
    cols = calendar_columns("date_id")
    return days.select("date_id", *[expr.alias(name) for name, expr in cols.items()])


def in_calendar(date_col: str, start: str = CALENDAR_START, end: str = CALENDAR_END):
    """Predicate equal to an inner join with ``date_dimension(start, end)`` on that date."""
    return F.col(date_col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
