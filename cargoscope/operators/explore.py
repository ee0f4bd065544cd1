"""Exploratory analysis and statistics over the shipment and inventory views.

Values are unrounded unless stated. Statistics are built from aggregates:
kernel densities from counts per (cause, delay value), correlations from
pairwise-complete moments in one pass, and the t-test's p-value from the
finite series for Student's t with integer degrees of freedom, evaluated
with Spark's higher-order ``aggregate`` function.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.metrics import count_if, pct, r_even
from cargoscope.functions import sqltext as q
from cargoscope.operators.views import CTE_V


def _delayed():
    return F.col("is_delayed")


def grid_from_pivot(long: DataFrame, row: str, col: str, value: str, fill=None) -> DataFrame:
    """Every (row value, column value) pair occurring in ``long``, with ``value`` or ``fill``.

    ``long`` is a small aggregated table. Each row value gathers its cells and then
    takes every column value of the table, so ``long`` is computed only once.
    """
    cells = long.groupBy(row).agg(F.collect_list(F.struct(F.col(col), F.col(value).alias("held"))).alias("cells"))
    every = F.array_distinct(F.flatten(F.collect_list(f"cells.{col}").over(Window.partitionBy())))
    grid = cells.withColumn("every", every).select(row, "cells", F.explode("every").alias(col))
    own = F.filter("cells", lambda cell: cell[col].eqNullSafe(F.col(col)))
    out = grid.select(row, col, F.get(own, F.lit(0))["held"].alias(value))
    if fill is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))
    return out


# ------------------------------------------------------------ E1 .. E4

def monthly_volume(v: DataFrame) -> DataFrame:
    """Monthly shipments, delayed count, mean positive delay and delay rate."""
    return v.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        count_if(_delayed()).alias("delayed"),
        F.avg(F.when(F.col("delay_days") > 0, F.col("delay_days"))).alias("avg_positive_delay"),
    ).withColumn("delay_rate_pct", pct("delayed", "shipments"))


def colour_band(col: str, danger: float, warning: float, op: str = ">"):
    c = F.col(col)
    if op == ">":
        return F.when(c > danger, "danger").when(c > warning, "warning").otherwise("success")
    return F.when(c >= danger, "danger").when(c >= warning, "warning").otherwise("success")


def mode_cost_quadrants(v: DataFrame) -> DataFrame:
    """Per mode: volume, delay rate, mean positive delay, mean freight, value, band and quadrant."""
    g = v.groupBy("transport_mode").agg(
        F.count(F.lit(1)).alias("shipments"),
        pct(count_if(_delayed()), F.count(F.lit(1))).alias("delay_rate_pct"),
        F.avg(F.when(F.col("delay_days") > 0, F.col("delay_days"))).alias("avg_positive_delay"),
        F.avg(F.col("freight_cost_usd").cast("double")).alias("avg_cost"),
        F.sum("shipment_value_usd").alias("total_value"),
    )
    modes = Window.partitionBy()
    return g.select(
        "transport_mode", "shipments", "delay_rate_pct", "avg_positive_delay", "avg_cost",
        F.col("total_value").cast("decimal(28,2)").alias("total_value"),
        colour_band("delay_rate_pct", 30, 20).alias("band"),
        F.avg("delay_rate_pct").over(modes).alias("mean_mode_rate"),
        (F.col("avg_cost") > F.median("avg_cost").over(modes)).alias("above_median_cost"),
        (F.col("delay_rate_pct") > F.median("delay_rate_pct").over(modes)).alias("above_median_rate"),
    )


def tier_region_matrix(v: DataFrame) -> DataFrame:
    """Delay rate for every supplier tier × origin region pair occurring in V; empty pairs NULL."""
    g = v.groupBy("supplier_tier", "origin_region").agg(
        F.struct(F.count(F.lit(1)).alias("shipments"), pct(count_if(_delayed()), F.count(F.lit(1))).alias("rate"))
        .alias("cell")
    )
    grid = grid_from_pivot(g, "supplier_tier", "origin_region", "cell")
    return grid.select(
        "supplier_tier", "origin_region",
        F.coalesce(F.col("cell.shipments"), F.lit(0).cast("long")).alias("shipments"),
        F.col("cell.rate").alias("delay_rate_pct"),
    )


def _positive_delays(v: DataFrame, null_cause: str) -> DataFrame:
    return v.filter(F.col("delay_days") > 0).select(
        F.coalesce(F.col("disruption_cause"), F.lit(null_cause)).alias("cause"), "delay_days", "shipment_value_usd"
    )


def delay_severity_by_cause(v: DataFrame) -> DataFrame:
    """Median, min and max positive delay per cause with a severity band, by median descending."""
    g = _positive_delays(v, "No External Cause").groupBy("cause").agg(
        F.count(F.lit(1)).alias("rows"),
        F.median("delay_days").cast("double").alias("median_delay"),
        F.min("delay_days").alias("min_delay"),
        F.max("delay_days").alias("max_delay"),
    )
    return g.select(
        "cause", "rows", "median_delay", "min_delay", "max_delay",
        colour_band("median_delay", 20, 10).alias("band"),
        F.row_number().over(Window.orderBy(F.col("median_delay").desc(), "cause")).alias("order_rank"),
    )


def delay_density_by_cause(v: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density of positive delays per cause on an even grid (Scott's bandwidth).

    Values are first counted per (cause, delay); each grid point sums the
    kernels of the distinct values weighted by their counts.
    """
    x = _positive_delays(v, "No External Cause")
    counts = x.groupBy("cause", "delay_days").agg(F.count(F.lit(1)).alias("k"))
    stats = x.groupBy("cause").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("delay_days").alias("s"),
        F.min("delay_days").alias("lo"), F.max("delay_days").alias("hi"),
    ).withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    grid = stats.select(
        "cause", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "lo", "hi",
    ).withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    kern = grid.join(counts, "cause", "left").groupBy("cause", "point", "x", "n", "h").agg(
        F.sum(F.col("k") * F.exp(-F.pow(F.col("x") - F.col("delay_days"), 2) / (2 * F.pow(F.col("h"), 2))))
        .alias("ksum")
    )
    ok = (F.col("n") >= 2) & (F.col("h") > 0)
    density = F.when(ok, F.col("ksum") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
    return kern.select("cause", "point", F.col("x").cast("double").alias("x"), density.alias("density"))


def delay_pareto(v: DataFrame, cutoff: float = 80.0) -> DataFrame:
    """Delay days by cause in descending order with the cumulative share and the vital few."""
    g = _positive_delays(v, "Internal / Unknown").groupBy("cause").agg(
        F.sum("delay_days").alias("total_delay_days"),
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("delay_days").alias("avg_delay"),
        F.sum("shipment_value_usd").cast("decimal(28,2)").alias("value_impacted"),
    )
    order = Window.orderBy(F.col("total_delay_days").desc(), "cause")
    running = F.sum("total_delay_days").over(order.rowsBetween(Window.unboundedPreceding, 0))
    cum = running * 100.0 / F.sum("total_delay_days").over(Window.partitionBy())
    return g.select("cause", "total_delay_days", "shipment_count", "avg_delay", "value_impacted",
                    cum.alias("cumulative_pct")).withColumn("vital_few", F.col("cumulative_pct") <= cutoff)


# ------------------------------------------------------------ E7, E8

def monthly_inventory_health(ivh: DataFrame, ev: DataFrame) -> DataFrame:
    """Monthly stockout and overstock shares and stock-to-optimal ratio, flagged for disruption-start months."""
    rows = ivh.filter(F.col("stock_level").isNotNull())
    g = rows.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        pct(count_if(F.col("is_stockout")), F.count(F.lit(1))).alias("stockout_pct"),
        pct(count_if(F.col("is_overstock")), F.count(F.lit(1))).alias("overstock_pct"),
        (F.avg(F.try_divide(F.col("stock_level").cast("double"), F.col("optimal_stock_level").cast("double"))) * 100)
        .alias("stock_to_optimal_pct"),
    )
    starts = ev.select(F.date_format("start_date", "yyyy-MM").alias("month")).distinct()
    starts = starts.withColumn("is_disruption_month", F.lit(True))
    return g.join(starts, "month", "left").select(
        "month", "rows", "stockout_pct", "overstock_pct", "stock_to_optimal_pct",
        F.coalesce("is_disruption_month", F.lit(False)).alias("is_disruption_month"),
    )


def student_t_two_sided_p(t, df):
    """Two-sided p-value of Student's t for integer ``df`` (Abramowitz and Stegun 26.7.3–4).

    With θ = atan(|t| / √df) and c = cos²θ, the central probability A is a
    finite series in c; the p-value is 1 − A. Evaluated with Spark's
    ``aggregate`` over ``sequence``, so it stays a SQL expression.
    """
    theta = F.atan(F.abs(t) / F.sqrt(df.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    even_terms = ((df - 2) / 2).cast("int")
    odd_terms = ((df - 3) / 2).cast("int")

    def series(n_terms, ratio):
        return F.when(
            n_terms >= 1,
            F.aggregate(
                F.sequence(F.lit(1), F.greatest(n_terms, F.lit(1))),
                F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
                lambda acc, j: F.struct(
                    (acc["term"] * ratio(j) * c2).alias("term"),
                    (acc["total"] + acc["term"] * ratio(j) * c2).alias("total"),
                ),
                lambda acc: acc["total"],
            ),
        ).otherwise(F.lit(1.0))

    even_sum = series(even_terms, lambda j: (2 * j - 1) / (2.0 * j))
    odd_sum = series(odd_terms, lambda j: (2.0 * j) / (2 * j + 1))
    a_even = F.sin(theta) * even_sum
    a_odd = F.when(df == 1, 2 * theta / math.pi).otherwise(
        2 / math.pi * (theta + F.sin(theta) * F.cos(theta) * odd_sum)
    )
    a = F.when(df % 2 == 0, a_even).otherwise(a_odd)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - a))


def disruption_ttest(monthly: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance two-sample t-test of monthly stockout % in disruption-start months against the rest."""
    a = F.col("is_disruption_month")
    x = F.col("stockout_pct")
    g = monthly.agg(
        count_if(a).alias("n_a"), count_if(~a).alias("n_b"),
        F.avg(F.when(a, x)).alias("mean_a"), F.avg(F.when(~a, x)).alias("mean_b"),
        F.var_samp(F.when(a, x)).alias("va"), F.var_samp(F.when(~a, x)).alias("vb"),
    )
    df = (F.col("n_a") + F.col("n_b") - 2).cast("int")
    sp2 = F.try_divide(
        (F.col("n_a") - 1) * F.coalesce("va", F.lit(0.0)) + (F.col("n_b") - 1) * F.coalesce("vb", F.lit(0.0)),
        df.cast("double"),
    )
    valid = (F.col("n_a") >= 1) & (F.col("n_b") >= 1) & (df >= 1) & (sp2 > 0)
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sp2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b"))))
    g = g.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), df.alias("df"))
    p = F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("df")))
    return g.withColumn("p_value", p).withColumn("significant", F.col("p_value") < alpha)


# ------------------------------------------------------------ E9 .. E11

MODE_CODES = {"Air Freight": 1, "Road": 2, "Rail": 3, "Multimodal": 4, "Ocean Freight": 5}
TIER_CODES = {"Tier 1": 1, "Tier 2": 2, "Tier 3": 3}


def correlation_variables(v: DataFrame) -> DataFrame:
    """The nine numeric variables of the correlation study, booleans as 0/1."""
    mode = None
    for k, code in MODE_CODES.items():
        mode = F.when(F.col("transport_mode") == k, code) if mode is None else mode.when(F.col("transport_mode") == k, code)
    tier = None
    for k, code in TIER_CODES.items():
        tier = F.when(F.col("supplier_tier") == k, code) if tier is None else tier.when(F.col("supplier_tier") == k, code)
    return v.select(
        F.col("is_delayed").cast("double").alias("is_delayed"),
        F.col("delay_days").cast("double").alias("delay_days"),
        F.col("shipment_value_usd").cast("double").alias("shipment_value_usd"),
        F.col("freight_cost_usd").cast("double").alias("freight_cost_usd"),
        F.col("quantity_units").cast("double").alias("quantity_units"),
        mode.cast("double").alias("mode_encoded"),
        tier.cast("double").alias("tier_encoded"),
        F.col("disruption_cause").isNotNull().cast("double").alias("is_disruption"),
        F.col("is_critical").cast("double").alias("is_critical"),
    )


def correlation_matrix(v: DataFrame, target: str | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlations among the nine variables, all 81 ordered pairs.

    One aggregation computes, for every unordered pair, the count and the
    sample covariance and deviations over rows where both are present; a
    constant variable gives NULL instead of a division error. With ``target``,
    only that variable's pairs are computed.
    """
    x = correlation_variables(v)
    names = x.columns
    aggs, cells = [], []
    for i, a in enumerate(names):
        for b in names[i:]:
            if target not in (None, a, b):
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            key = f"{a}__{b}"
            aggs += [
                count_if(both).alias(f"n_{key}"),
                F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"r_{key}"),
            ]
    one = x.agg(*aggs)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if target not in (None, a, b):
                continue
            lo, hi = (a, b) if i <= j else (b, a)
            key = f"{lo}__{hi}"
            r = F.when(F.col(f"n_{key}") >= 2, F.col(f"r_{key}"))
            cells.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                                  F.col(f"n_{key}").alias("n"), r.alias("r")))
    return one.select(F.inline(F.array(*cells)))


def delay_drivers(corr: DataFrame, target: str = "is_delayed") -> DataFrame:
    """The other variables by absolute correlation with ``target``, with direction."""
    x = corr.filter((F.col("var1") == target) & (F.col("var2") != target))
    r = F.col("r")
    return x.select(
        F.col("var2").alias("variable"), "r", F.abs(r).alias("abs_r"),
        F.when(r > 0, "positive").when(r < 0, "negative").otherwise("none").alias("direction"),
    ).withColumn("rank", F.row_number().over(Window.orderBy(F.col("abs_r").desc_nulls_last(), "variable")))


def quarterly_otd_vs_target(v: DataFrame, target: float = 85.0) -> DataFrame:
    """Delivered shipments per YYYY-Qn: on-time count and rate against the target."""
    g = v.filter(F.col("status") == "Delivered").groupBy(
        F.format_string("%d-Q%d", F.year("ship_date"), F.quarter("ship_date")).alias("quarter_label")
    ).agg(F.count(F.lit(1)).alias("deliveries"), count_if(~_delayed()).alias("on_time"))
    return g.withColumn("otd_pct", pct("on_time", "deliveries")).withColumn(
        "target_met", F.col("otd_pct") >= target)


def root_cause_summary(v: DataFrame, as_of: str) -> DataFrame:
    """One record: analysis date, shipments, on-time rate and late-shipment mean delay."""
    delivered = F.col("status") == "Delivered"
    return v.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        r_even(pct(count_if(delivered & ~_delayed()), count_if(delivered)), 1).alias("otd_rate"),
        r_even(F.avg(F.when(_delayed(), F.col("delay_days"))), 1).alias("avg_delay_days"),
    ).select(F.to_date(F.lit(as_of)).alias("analysis_date"), "total_shipments", "otd_rate", "avg_delay_days")


# ----------------------------------------------------------- reference SQL

MONTHLY_VOLUME_SQL = f"""
WITH {CTE_V}
SELECT year_month, count(*) AS shipments, count(*) FILTER (WHERE is_delayed) AS delayed,
       avg(CASE WHEN delay_days > 0 THEN delay_days END) AS avg_positive_delay,
       100.0 * count(*) FILTER (WHERE is_delayed) / count(*) AS delay_rate_pct
FROM V GROUP BY 1
"""

MODE_COST_QUADRANTS_SQL = f"""
WITH {CTE_V},
g AS (SELECT transport_mode, count(*) AS shipments, 100.0 * count(*) FILTER (WHERE is_delayed) / count(*) AS delay_rate_pct,
             avg(CASE WHEN delay_days > 0 THEN delay_days END) AS avg_positive_delay,
             avg(CAST(freight_cost_usd AS DOUBLE)) AS avg_cost, CAST(sum(shipment_value_usd) AS DECIMAL(28,2)) AS total_value
      FROM V GROUP BY 1)
SELECT transport_mode, shipments, delay_rate_pct, avg_positive_delay, avg_cost, total_value,
       CASE WHEN delay_rate_pct > 30 THEN 'danger' WHEN delay_rate_pct > 20 THEN 'warning' ELSE 'success' END AS band,
       avg(delay_rate_pct) OVER () AS mean_mode_rate,
       avg_cost > (SELECT median(avg_cost) FROM g) AS above_median_cost,
       delay_rate_pct > (SELECT median(delay_rate_pct) FROM g) AS above_median_rate
FROM g
"""

TIER_REGION_MATRIX_SQL = f"""
WITH {CTE_V},
g AS (SELECT supplier_tier, origin_region, count(*) AS n, 100.0 * count(*) FILTER (WHERE is_delayed) / count(*) AS rate
      FROM V GROUP BY 1, 2)
SELECT t.supplier_tier, r.origin_region, coalesce(g.n, 0) AS shipments, g.rate AS delay_rate_pct
FROM (SELECT DISTINCT supplier_tier FROM V) t CROSS JOIN (SELECT DISTINCT origin_region FROM V) r
LEFT JOIN g ON g.supplier_tier = t.supplier_tier AND g.origin_region = r.origin_region
"""

DELAY_SEVERITY_BY_CAUSE_SQL = f"""
WITH {CTE_V},
g AS (SELECT coalesce(disruption_cause, 'No External Cause') AS cause, count(*) AS rows,
             CAST(median(delay_days) AS DOUBLE) AS median_delay, min(delay_days) AS min_delay, max(delay_days) AS max_delay
      FROM V WHERE delay_days > 0 GROUP BY 1)
SELECT *, CASE WHEN median_delay > 20 THEN 'danger' WHEN median_delay > 10 THEN 'warning' ELSE 'success' END AS band,
       CAST(row_number() OVER (ORDER BY median_delay DESC, cause) AS INTEGER) AS order_rank
FROM g
"""

DELAY_DENSITY_BY_CAUSE_SQL = f"""
WITH {CTE_V},
x AS (SELECT coalesce(disruption_cause, 'No External Cause') AS cause, CAST(delay_days AS DOUBLE) AS d FROM V WHERE delay_days > 0),
st AS (SELECT cause, count(*) AS n, stddev_samp(d) AS sd, min(d) AS lo, max(d) AS hi,
             stddev_samp(d) * pow(count(*), -0.2) AS h FROM x GROUP BY 1),
g AS (SELECT st.*, CAST(p.range AS INTEGER) AS point, st.lo + p.range * (st.hi - st.lo) / 99 AS gx FROM st, range(0, 100) p)
SELECT g.cause, g.point, g.gx AS x,
       CASE WHEN g.n >= 2 AND g.h > 0 THEN sum(exp(-pow(g.gx - x.d, 2) / (2 * pow(g.h, 2)))) / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g JOIN x ON x.cause = g.cause GROUP BY g.cause, g.point, g.gx, g.n, g.h
"""

DELAY_PARETO_SQL = f"""
WITH {CTE_V},
g AS (SELECT coalesce(disruption_cause, 'Internal / Unknown') AS cause, sum(delay_days) AS total_delay_days,
             count(*) AS shipment_count, avg(delay_days) AS avg_delay,
             CAST(sum(shipment_value_usd) AS DECIMAL(28,2)) AS value_impacted
      FROM V WHERE delay_days > 0 GROUP BY 1),
h AS (SELECT *, 100.0 * sum(total_delay_days) OVER (ORDER BY total_delay_days DESC, cause ROWS UNBOUNDED PRECEDING)
                / sum(total_delay_days) OVER () AS cumulative_pct FROM g)
SELECT cause, CAST(total_delay_days AS BIGINT) AS total_delay_days, shipment_count, avg_delay, value_impacted,
       cumulative_pct, cumulative_pct <= 80 AS vital_few FROM h
"""

QUARTERLY_OTD_VS_TARGET_SQL = f"""
WITH {CTE_V}
SELECT year(ship_date) || '-Q' || quarter(ship_date) AS quarter_label, count(*) AS deliveries,
       count(*) FILTER (WHERE NOT is_delayed) AS on_time,
       100.0 * count(*) FILTER (WHERE NOT is_delayed) / count(*) AS otd_pct,
       100.0 * count(*) FILTER (WHERE NOT is_delayed) / count(*) >= 85 AS target_met
FROM V WHERE status = 'Delivered' GROUP BY 1
"""

ROOT_CAUSE_SUMMARY_SQL = f"""
WITH {CTE_V}
SELECT DATE '2024-12-31' AS analysis_date, count(*) AS total_shipments,
       {q.re(q.pct("count(*) FILTER (WHERE status = 'Delivered' AND NOT is_delayed)", "count(*) FILTER (WHERE status = 'Delivered')"), 1)} AS otd_rate,
       {q.re("avg(CASE WHEN is_delayed THEN delay_days END)", 1)} AS avg_delay_days
FROM V
"""
