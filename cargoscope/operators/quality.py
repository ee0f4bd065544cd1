"""Data-quality and profiling reports on the raw and cleaned tables.

Profiling reads each table once: per-column statistics are computed in one
aggregation (or, for exact distinct counts, one aggregation over
``(column, value)`` pairs with map-side combining) and turned into rows
with ``stack``/``explode``. Approximate variants use HyperLogLog and
quantile sketches for tables too large for exact counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.metrics import count_if, r_even
from cargoscope.operators.clean import CANONICAL_STATUSES, CTE_S
from cargoscope.sources.schemas import DECLARED_NOT_NULL


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and columns of every table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ])


def _pairs(df: DataFrame) -> DataFrame:
    """One row per (column, value as text) of ``df``; NULLs are kept."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in df.columns
    ])
    return df.select(F.inline(cells))


def missing_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column holding a NULL: missing count, percentage, type and distinct non-NULL count.

    Distinct counts are exact: values are reduced to distinct ``(column,
    value)`` pairs with map-side combining, then counted per column.
    """
    frames = []
    for name, df in tables.items():
        types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        pairs = _pairs(df)
        per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        stats = per_value.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
            F.count("value").alias("distinct_values"),
        )
        frames.append(
            stats.filter(F.col("missing") > 0).select(
                F.lit(name).alias("table_name"), "column_name", "missing",
                r_even(F.col("missing") * 100.0 / rows.scalar(), 2).alias("missing_pct"),
                types[F.col("column_name")].alias("data_type"), "distinct_values",
            )
        )
    return _union(frames)


def expected_null_check(s: DataFrame) -> DataFrame:
    """Delivery dates must be NULL exactly where a shipment is not delivered."""
    g = s.groupBy(F.when(F.col("status") == "Delivered", "Delivered").otherwise("other").alias("group")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("actual_delivery_date").isNull()).alias("null_delivery_date"),
    )
    expected = F.when(F.col("group") == "Delivered", F.lit(0).cast("long")).otherwise(F.col("rows"))
    return g.select(
        "group", "rows", "null_delivery_date", expected.alias("expected_nulls"),
        (F.col("null_delivery_date") == expected).alias("passed"),
    )


def _check(df: DataFrame, table: str, check: str, column: str, violations) -> DataFrame:
    return df.agg(violations.alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.lit(column).alias("column_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def _repeated_key_rows(df: DataFrame, key: str):
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


PRIMARY_KEYS = {
    "dim_suppliers": "supplier_id", "dim_products": "product_id", "dim_warehouses": "warehouse_id",
    "ref_disruption_events": "event_id", "fact_shipments": "shipment_id", "fact_inventory": "record_id",
}

FOREIGN_KEYS = [
    ("dim_products", "primary_supplier_id", "dim_suppliers", "supplier_id"),
    ("fact_shipments", "product_id", "dim_products", "product_id"),
    ("fact_shipments", "supplier_id", "dim_suppliers", "supplier_id"),
    ("fact_shipments", "origin_warehouse_id", "dim_warehouses", "warehouse_id"),
    ("fact_shipments", "destination_warehouse_id", "dim_warehouses", "warehouse_id"),
    ("fact_inventory", "product_id", "dim_products", "product_id"),
    ("fact_inventory", "warehouse_id", "dim_warehouses", "warehouse_id"),
]

TIERS = ["Tier 1", "Tier 2", "Tier 3"]


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of rows breaking the declared keys, NOT NULLs, references, tier set and reliability range."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        rep = _repeated_key_rows(tables[table], key)
        frames.append(_check(rep, table, "pk", key, F.sum("n")))
    for table, cols in DECLARED_NOT_NULL.items():
        if table in tables:
            for c in cols:
                frames.append(_check(tables[table], table, "not_null", c, count_if(F.col(c).isNull())))
    for table, col, parent, pkey in FOREIGN_KEYS:
        child = tables[table].select(col).filter(F.col(col).isNotNull())
        orphans = child.join(tables[parent].select(F.col(pkey).alias(col)).distinct(), col, "left_anti")
        frames.append(_check(orphans, table, "fk", col, F.count(F.lit(1))))
    sup = tables["dim_suppliers"]
    frames.append(_check(sup, "dim_suppliers", "tier_set", "tier",
                         count_if(F.col("tier").isNotNull() & ~F.col("tier").isin(*TIERS))))
    frames.append(_check(sup, "dim_suppliers", "reliability_range", "reliability_score",
                         count_if(~F.col("reliability_score").between(0, 1))))
    return _union(frames)


def quality_scorecard(ship: DataFrame, sup: DataFrame, prod: DataFrame) -> DataFrame:
    """Seven pass-or-fail checks on raw shipments with failing-row counts and a grade (A if all pass)."""

    def fails(cond):
        return count_if(~F.coalesce(cond, F.lit(False)))

    row_checks = ship.agg(
        fails(F.col("delay_days") >= 0).alias("non_negative_delay"),
        count_if(F.col("actual_delivery_date") < F.col("ship_date")).alias("delivery_after_ship"),
        fails(F.col("shipment_value_usd") > 0).alias("positive_value"),
        fails(F.col("status").isin(*CANONICAL_STATUSES)).alias("allowed_status"),
    )
    stacked = row_checks.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("failing_rows"))
        for c in ["non_negative_delay", "delivery_after_ship", "positive_value", "allowed_status"]
    ])).alias("c")).select("c.*")
    unique = _repeated_key_rows(ship, "shipment_id").agg(F.sum("n").alias("failing_rows")).select(
        F.lit("unique_ids").alias("check"), F.coalesce("failing_rows", F.lit(0)).cast("long").alias("failing_rows"))
    known_sup = ship.select("supplier_id").join(sup.select("supplier_id").distinct(), "supplier_id", "left_anti").agg(
        F.count(F.lit(1)).alias("failing_rows")).select(F.lit("known_supplier").alias("check"), "failing_rows")
    known_prod = ship.select("product_id").join(prod.select("product_id").distinct(), "product_id", "left_anti").agg(
        F.count(F.lit(1)).alias("failing_rows")).select(F.lit("known_product").alias("check"), "failing_rows")
    checks = _union([unique, stacked, known_sup, known_prod]).withColumn("passed", F.col("failing_rows") == 0)
    everyone = Window.partitionBy()
    passed = F.sum(F.col("passed").cast("int")).over(everyone)
    return checks.select(
        "check", "failing_rows", "passed", passed.cast("int").alias("checks_passed"),
        F.when(passed == 7, "A").otherwise("B").alias("grade"),
    )


def _histogram(x: DataFrame, series: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of column ``x``; the last bin is closed."""
    bounds = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = bounds.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    return grid.join(counts, "bin", "left").select(
        F.lit(series).alias("series"), "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def histogram(df: DataFrame, col: str, bins: int, series: str | None = None) -> DataFrame:
    """Equal-width histogram of a numeric column, empty bins included."""
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    return _histogram(x, series or col, bins)


def histogram_by(
    df: DataFrame, group: str, col: str, bins: int, series: str, bounds: tuple[float, float] | None = None
) -> DataFrame:
    """Equal-width histogram of a numeric column within each group, empty bins included.

    Bins span each group's own range, or ``bounds`` for all groups. NULL and NaN
    are left out. A value within 1e-9 of an inner bound counts as equal to it, and
    one outside ``bounds`` counts in the nearest bin.
    """
    x = df.select(F.col(group).alias("group"), F.col(col).cast("double").alias("x")).filter("x IS NOT NULL AND NOT isnan(x)")
    x = x.groupBy("group", "x").agg(F.count(F.lit(1)).alias("n"))
    spans = x.groupBy("group").agg(F.min("x").alias("least"), F.max("x").alias("most"))
    if bounds is not None:
        spans = spans.select("group", F.lit(float(bounds[0])).alias("least"), F.lit(float(bounds[1])).alias("most"))
    half = F.when(F.col("least") == F.col("most"), 0.5).otherwise(0.0)
    spans = spans.select("group", (F.col("least") - half).alias("lo"), (F.col("most") + half).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    place = F.floor((F.col("x") - F.col("lo") + 1e-9) / width).cast("int") + 1
    counts = x.join(spans, "group").groupBy("group", F.least(F.greatest(place, F.lit(1)), F.lit(bins)).alias("bin")).agg(F.sum("n").alias("count"))
    grid = spans.select("group", "lo", width.alias("width"), F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["group", "bin"], "left").select(
        F.lit(series).alias("series"), "group", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def grouped_histograms(sup: DataFrame, risk: DataFrame) -> DataFrame:
    """Supplier reliability by contract tier, and shipment risk score by risk level."""
    tiers = sup.filter(F.col("tier").isin(*TIERS))
    return histogram_by(tiers, "tier", "reliability_score", 10, "reliability_by_tier").unionByName(
        histogram_by(risk, "risk_level", "delay_risk_score", 20, "risk_by_level", bounds=(0, 100)))


def value_histogram(s: DataFrame, delay_bins: int = 30, value_bins: int = 40) -> DataFrame:
    """Histograms of delay days of late shipments and of ln(1 + value) for positive values."""
    delays = histogram(s.filter(F.col("is_delayed")), "delay_days", delay_bins, "delay_days")
    values = s.filter(F.col("shipment_value_usd") > 0).select(
        F.log1p(F.col("shipment_value_usd").cast("double")).alias("v"))
    return delays.unionByName(histogram(values, "v", value_bins, "log1p_value"))


def value_counts(s: DataFrame, sup: DataFrame) -> DataFrame:
    """Count and share of each status, transport mode and supplier tier value."""
    parts = [
        s.groupBy(F.col("status").alias("value")).count().withColumn("column_name", F.lit("status")),
        s.groupBy(F.col("transport_mode").alias("value")).count().withColumn("column_name", F.lit("transport_mode")),
        sup.groupBy(F.col("tier").alias("value")).count().withColumn("column_name", F.lit("tier")),
    ]
    g = _union(parts)
    return g.select(
        "column_name", "value", "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))).alias("share"),
    )


def delay_summary(s: DataFrame) -> DataFrame:
    """Min, mean, median and max delay of late shipments, overall (ALL) and per recorded cause.

    One ``rollup`` pass gives both the per-cause groups and the grand total.
    """
    late = F.when(F.col("is_delayed"), F.col("delay_days"))
    g = s.rollup("disruption_cause").agg(
        count_if(F.col("is_delayed")).alias("late_rows"),
        F.min(late).alias("min_delay"),
        F.avg(late).alias("mean_delay"),
        F.median(late).alias("median_delay"),
        F.max(late).alias("max_delay"),
        F.avg("delay_days").alias("mean_all"),
        F.grouping("disruption_cause").alias("total"),
    )
    return g.select(
        F.when(F.col("total") == 1, F.lit("ALL")).otherwise(F.col("disruption_cause")).alias("group"),
        "late_rows", "min_delay", "mean_delay", F.col("median_delay").cast("double").alias("median_delay"),
        "max_delay", "mean_all",
    )


def approx_delay_quantiles(s: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate delay quantiles per transport mode and carrier, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy), so hot groups cost the same memory as small ones.
    """
    g = s.filter(F.col("is_delayed") & F.col("delay_days").isNotNull()).groupBy("transport_mode", "carrier_name").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.percentile_approx("delay_days", list(quantiles), accuracy).alias("qs"),
    )
    names = [f"p{int(round(qq * 100))}" for qq in quantiles]
    return g.select("transport_mode", "carrier_name", "late_rows",
                    *[F.col("qs")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_column_profile(tables: Mapping[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Exact row and NULL counts and HyperLogLog distinct estimates per column, one pass per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            aggs.append(count_if(F.col(f"`{c}`").isNull()).alias(f"n__{c}"))
            aggs.append(F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"d__{c}"))
        one = df.agg(*aggs)
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`n__{c}`").alias("nulls"),
                     F.col(f"`d__{c}`").alias("approx_distinct"))
            for c in df.columns
        ])
        frames.append(one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
                                 F.inline(cells)).select("table_name", "column_name", "rows", "nulls",
                                                          "approx_distinct"))
    return _union(frames)


# ----------------------------------------------------------- reference SQL

EXPECTED_NULL_CHECK_SQL = f"""
WITH {CTE_S},
g AS (SELECT CASE WHEN status = 'Delivered' THEN 'Delivered' ELSE 'other' END AS "group", count(*) AS rows,
             count(*) FILTER (WHERE actual_delivery_date IS NULL) AS null_delivery_date FROM S GROUP BY 1)
SELECT "group", rows, null_delivery_date,
       CASE WHEN "group" = 'Delivered' THEN CAST(0 AS BIGINT) ELSE rows END AS expected_nulls,
       null_delivery_date = CASE WHEN "group" = 'Delivered' THEN 0 ELSE rows END AS passed
FROM g
"""

QUALITY_SCORECARD_SQL = """
WITH c AS (
  SELECT 'unique_ids' AS "check",
         coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fact_shipments GROUP BY shipment_id HAVING count(*) > 1)), 0) AS failing_rows
  UNION ALL SELECT 'non_negative_delay', count(*) FILTER (WHERE NOT coalesce(delay_days >= 0, false)) FROM fact_shipments
  UNION ALL SELECT 'delivery_after_ship', count(*) FILTER (WHERE actual_delivery_date < ship_date) FROM fact_shipments
  UNION ALL SELECT 'positive_value', count(*) FILTER (WHERE NOT coalesce(shipment_value_usd > 0, false)) FROM fact_shipments
  UNION ALL SELECT 'known_supplier', count(*) FROM fact_shipments f WHERE NOT EXISTS (SELECT 1 FROM dim_suppliers s WHERE s.supplier_id = f.supplier_id)
  UNION ALL SELECT 'known_product', count(*) FROM fact_shipments f WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)
  UNION ALL SELECT 'allowed_status', count(*) FILTER (WHERE NOT coalesce(status IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Lost'), false)) FROM fact_shipments
)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed,
       CAST(count(*) FILTER (WHERE failing_rows = 0) OVER () AS INTEGER) AS checks_passed,
       CASE WHEN count(*) FILTER (WHERE failing_rows = 0) OVER () = 7 THEN 'A' ELSE 'B' END AS grade
FROM c
"""

VALUE_COUNTS_SQL = f"""
WITH {CTE_S},
g AS (SELECT 'status' AS column_name, status AS value, count(*) AS count FROM S GROUP BY 2
      UNION ALL SELECT 'transport_mode', transport_mode, count(*) FROM S GROUP BY 2
      UNION ALL SELECT 'tier', tier, count(*) FROM dim_suppliers GROUP BY 2)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share FROM g
"""

DELAY_SUMMARY_SQL = f"""
WITH {CTE_S},
t AS (SELECT disruption_cause AS g, 0 AS total, * FROM S UNION ALL SELECT NULL, 1, * FROM S)
SELECT CASE WHEN total = 1 THEN 'ALL' ELSE g END AS "group",
       count(*) FILTER (WHERE is_delayed) AS late_rows,
       min(CASE WHEN is_delayed THEN delay_days END) AS min_delay,
       avg(CASE WHEN is_delayed THEN delay_days END) AS mean_delay,
       CAST(median(CASE WHEN is_delayed THEN delay_days END) AS DOUBLE) AS median_delay,
       max(CASE WHEN is_delayed THEN delay_days END) AS max_delay,
       avg(delay_days) AS mean_all
FROM t GROUP BY g, total
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in [("dim_suppliers", 10), ("dim_products", 10), ("dim_warehouses", 6), ("ref_disruption_events", 7),
                 ("fact_shipments", 19), ("fact_inventory", 9), ("shipment_updates", 10)]
)


def _hist_sql(series: str, source: str, bins: int) -> str:
    return f"""
  SELECT '{series}' AS series, b.bin, k.lo + (b.bin - 1) * (k.hi - k.lo) / {bins} AS lower,
         k.lo + b.bin * (k.hi - k.lo) / {bins} AS upper,
         (SELECT count(*) FROM {source} x
           WHERE least(CAST(floor((x.x - k.lo) / ((k.hi - k.lo) / {bins})) AS INTEGER) + 1, {bins}) = b.bin) AS count
  FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM {source}) k,
       (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins} + 1)) b"""


VALUE_HISTOGRAM_SQL = f"""
WITH {CTE_S},
dd AS (SELECT CAST(delay_days AS DOUBLE) AS x FROM S WHERE is_delayed AND delay_days IS NOT NULL),
lv AS (SELECT ln(1 + CAST(shipment_value_usd AS DOUBLE)) AS x FROM S WHERE shipment_value_usd > 0)
{_hist_sql("delay_days", "dd", 30)}
UNION ALL
{_hist_sql("log1p_value", "lv", 40)}
"""

