"""Exact grouped percentiles for high-cardinality values, without gathering a group.

``F.percentile`` keeps every distinct value of a group in one task's memory.
That is fine for small integer domains such as delay days, but not for
values like arrival lags or shipment values, where a busy group can hold
billions of distinct values. Here a percentile (linear interpolation between
the two closest ranks, as numpy's default) is found in two passes:

1. One aggregation counts each group and brackets the needed ranks with
   ``percentile_approx`` at ``q ± margin/accuracy`` (its rank error is at most ``n/accuracy``).
2. A second aggregation counts the values below the bracket and gathers only
   those inside it, about ``2·margin·n/accuracy``, from which the two ranks are read.

Rows inside the bracket are counted per distinct value first, so ties never pile up:
only value-count pairs are gathered. The nearest value on each side of the bracket
is kept too, which makes the pick exact for groups of any size.

All passes are hash aggregations with map-side partial aggregates. With few groups, such as
one for each feature, the brackets are broadcast, so no task gets all rows of a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000
MARGIN = 4


def grouped_percentile(df: DataFrame, keys: Sequence[str], value: str, q: float, out: str,
                       accuracy: int = ACCURACY, few_groups: bool = False) -> DataFrame:
    """``keys`` plus the exact ``q`` percentile of ``value`` per group, linearly interpolated.

    NULL values are ignored; a group without values gets NULL. With no keys
    the result is one row over the whole input. ``few_groups`` says that one
    row for each group is small enough to broadcast.
    """
    keys = list(keys)
    if not keys:
        one = grouped_percentile(df.withColumn("_all", F.lit(0)), ["_all"], value, q, out, accuracy, few_groups=True)
        return one.drop("_all")
    d = MARGIN / accuracy
    v = F.col(value).cast("double")
    bracket = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, [max(0.0, q - d), min(1.0, q + d)], accuracy).alias("_b"),
    )
    if few_groups:
        bracket = F.broadcast(bracket)
    rows = df.select(*keys, v.alias("_v"))
    cond = [rows[k].eqNullSafe(bracket[f"_k_{k}"]) for k in keys]
    under, over = F.col("_v") < F.col("_b")[0], F.col("_v") > F.col("_b")[1]
    counted = rows.join(bracket, cond, "inner").groupBy(*keys, "_n", F.when(~under & ~over, F.col("_v")).alias("_m")).agg(
        F.count("_v").alias("_c"), F.count_if(under).alias("_below"),
        F.max(F.when(under, F.col("_v"))).alias("_left"), F.min(F.when(over, F.col("_v"))).alias("_right"),
    )
    picked = counted.groupBy(*keys, "_n").agg(
        F.sum("_below").alias("_below"), F.max("_left").alias("_left"), F.min("_right").alias("_right"),
        F.array_sort(F.collect_list(F.when(F.col("_m").isNotNull(), F.struct("_m", "_c")))).alias("_mid"),
    )

    def at(rank):
        """The value at a rank counted from the first one inside the bracket."""
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.col("_right").alias("value"))
        found = F.aggregate("_mid", start, lambda acc, x: F.when(acc["seen"] >= rank, acc).otherwise(
            F.struct((acc["seen"] + x["_c"]).alias("seen"), x["_m"].alias("value"))))
        return F.when(rank < 1, F.col("_left")).when(found["seen"] < rank, F.col("_right")).otherwise(found["value"])

    # 0-based fractional position q·(n − 1); 1-based ranks of its neighbours inside the bracket.
    pos = F.lit(q) * (F.col("_n") - 1)
    a = at(F.floor(pos) + 1 - F.col("_below"))
    b = at(F.ceil(pos) + 1 - F.col("_below"))
    t = pos - F.floor(pos)
    # a·(1 − t) + b·t is exactly (a + b) / 2 at t = 0.5, as the SQL median computes it.
    value_at = F.when(a == b, a).otherwise(a * (F.lit(1.0) - t) + b * t)
    return picked.select(*keys, F.when(F.col("_n") > 0, value_at).alias(out))


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                   accuracy: int = ACCURACY, few_groups: bool = False) -> DataFrame:
    """``keys`` plus the exact median of ``value`` (mean of the middle two for even counts)."""
    return grouped_percentile(df, keys, value, 0.5, out, accuracy, few_groups)
