"""Column expressions and small plans that the corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def unit(*of: Column | int | str) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of the given values."""
    mixed = F.xxhash64(*[x if isinstance(x, Column) else F.lit(x) for x in of])
    return F.shiftrightunsigned(mixed, 11) / F.lit(float(1 << 53))


def running_start(df: DataFrame, group: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of each row's group.

    The order within a group is that of a hash of ``order``, then ``order``
    itself. A group is cut into hash buckets, about the square root of the row
    count of them, so neither the rows of one bucket nor the bucket totals of
    one group get large, whatever share of the table the group holds. ``group``
    must not be null. Rows equal in ``order`` are interchangeable.
    """
    buckets = max(1, math.isqrt(df.count()))
    df = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, "_bucket").agg(F.sum(amount).alias("_total"))
    totals = totals.select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = (
        Window.partitionBy(group, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.join(totals, [group, "_bucket"])
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("_hash", "_bucket", "_before")
    )
