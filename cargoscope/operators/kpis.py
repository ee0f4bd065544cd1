"""Shipment, supplier and inventory KPI reports.

Every report aggregates the large fact first and joins dimensions to the
aggregated rows, so only one small row per group meets the dimension tables.
Windows without a partition (quarter-on-quarter change, global ranks) run on
those aggregated rows only, never on fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions import sqltext as q
from cargoscope.functions.metrics import avg_late, band, count_if, pct, r_up
from cargoscope.operators.clean import CTE_S
from cargoscope.operators.derive import CTE_E, CTE_H, classify_stock_health, enrich_events, series_window
from cargoscope.sources.tables import CALENDAR_END, CALENDAR_START, in_calendar



def _delayed():
    return F.col("is_delayed")


def _value():
    return F.col("shipment_value_usd")


def _freight():
    return F.col("freight_cost_usd")


def _millions_of_whole(total) -> F.Column:
    """r2(r0(total) / 1e6): round a money sum to whole dollars, then to hundredths of millions."""
    return r_up(F.round(total, 0).cast("double") / 1e6, 2)


def global_rank(df: DataFrame, col: str, name: str, descending: bool = True) -> DataFrame:
    """``rank()`` over all rows by ``col``, computed without a single-partition window.

    Rows are counted per distinct value, the small value table gets the
    running count of better values, and rows join back to it. Use it when the
    number of distinct values is bounded (for example day counts).
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(F.broadcast(ranks), df[col].eqNullSafe(ranks[col]), "left").drop(ranks[col])


# -------------------------------------------------------------- C1 .. C4

def otd_by_quarter(s: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """On-time delivery per fiscal quarter with change from the previous quarter."""
    d = s.filter((F.col("status") == "Delivered") & in_calendar("ship_date", start, end))
    g = d.groupBy(F.year("ship_date").alias("y"), F.quarter("ship_date").alias("q")).agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        count_if(~_delayed()).alias("on_time_deliveries"),
        count_if(_delayed()).alias("delayed_deliveries"),
        F.sum(_value()).alias("v"),
        F.sum(F.when(_delayed(), _value())).alias("risk"),
    )
    g = g.withColumn("otd_rate_pct", r_up(pct("on_time_deliveries", "total_deliveries"), 1))
    w = Window.orderBy("y", "q")
    return g.select(
        F.format_string("FY%d-Q%d", "y", "q").alias("fiscal_quarter"),
        "total_deliveries", "on_time_deliveries", "delayed_deliveries", "otd_rate_pct",
        r_up(F.col("otd_rate_pct") - F.lag("otd_rate_pct").over(w), 1).alias("otd_change_vs_prev_quarter"),
        _millions_of_whole(F.col("v")).alias("total_value_millions"),
        _millions_of_whole(F.col("risk")).alias("at_risk_value_millions"),
    )


def executive_scorecard(s: DataFrame) -> DataFrame:
    """One-row network scorecard."""
    delivered = F.col("status") == "Delivered"
    g = s.agg(
        count_if(delivered & ~_delayed()).alias("ot"),
        count_if(delivered).alias("dl"),
        avg_late().alias("late"),
        F.count(F.lit(1)).alias("total_shipments"),
        F.count("disruption_cause").alias("disruption_linked_delays"),
        F.sum(F.when(_delayed(), _value())).alias("risk"),
        count_if(F.col("status") == "Cancelled").alias("cx"),
    )
    return g.select(
        r_up(pct("ot", "dl"), 1).alias("overall_otd_rate_pct"),
        r_up("late", 1).alias("avg_delay_days"),
        "total_shipments",
        "disruption_linked_delays",
        r_up(F.coalesce(F.col("risk").cast("double"), F.lit(0.0)) / 1e6, 2).alias("total_delay_value_million_usd"),
        r_up(pct("cx", "total_shipments"), 2).alias("cancellation_rate_pct"),
    )


def delay_by_mode(s: DataFrame) -> DataFrame:
    """Delay frequency, mean delay, freight and cost per delay day per transport mode."""
    g = s.groupBy("transport_mode").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_if(_delayed()).alias("delayed_count"),
        avg_late().alias("late"),
        F.avg(_freight().cast("double")).alias("freight"),
    )
    rate = pct("delayed_count", "total_shipments")
    return g.select(
        "transport_mode", "total_shipments", "delayed_count",
        r_up(rate, 1).alias("delay_rate_pct"),
        r_up("late", 1).alias("avg_delay_days"),
        r_up("freight", 0).alias("avg_freight_cost_usd"),
        r_up(F.try_divide(F.col("freight"), F.col("late")), 0).alias("cost_per_delay_day_usd"),
        F.rank().over(Window.orderBy(rate.desc())).alias("delay_rank"),
    )


def monthly_delay_trend(s: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Monthly delay rate with a three-month moving mean, change and year-to-date count."""
    d = s.filter((F.col("status") != "Cancelled") & in_calendar("ship_date", start, end))
    g = d.groupBy(
        F.date_format("ship_date", "yyyy-MM").alias("year_month"),
        F.date_format("ship_date", "MMMM").alias("month_name"),
        F.year("ship_date").alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_if(_delayed()).alias("delayed_count"),
        avg_late().alias("late"),
    )
    g = g.withColumn("monthly_delay_rate", r_up(pct("delayed_count", "total_shipments"), 1))
    w = Window.orderBy("year_month")
    return g.select(
        "year_month", "month_name", "year", "total_shipments", "delayed_count", "monthly_delay_rate",
        r_up("late", 1).alias("avg_delay_days"),
        r_up(F.avg("monthly_delay_rate").over(w.rowsBetween(-2, 0)), 1).alias("rolling_3m_delay_rate"),
        r_up(F.col("monthly_delay_rate") - F.lag("monthly_delay_rate").over(w), 1).alias("mom_change_pct"),
        F.sum("delayed_count").over(
            Window.partitionBy("year").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
        ).alias("ytd_delayed_shipments"),
    )


# -------------------------------------------------------------- C5 .. C7

def route_risk_matrix(s: DataFrame, wh: DataFrame, min_rows: int = 10) -> DataFrame:
    """Delay risk per origin hub, destination hub and mode with at least ``min_rows`` shipments."""
    g = s.groupBy("origin_warehouse_id", "destination_warehouse_id", "transport_mode").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_if(_delayed()).alias("delayed"),
        avg_late().alias("late"),
        F.sum(_freight()).alias("freight"),
        F.sum(F.when(_delayed(), _value())).alias("risk"),
    ).filter(F.col("total_shipments") >= min_rows)
    o = wh.select(F.col("warehouse_id").alias("origin_warehouse_id"), F.col("name").alias("origin_hub"),
                  F.col("region").alias("o_region"))
    d = wh.select(F.col("warehouse_id").alias("destination_warehouse_id"), F.col("name").alias("destination_hub"),
                  F.col("region").alias("d_region"))
    g = g.join(o, "origin_warehouse_id").join(d, "destination_warehouse_id")
    g = g.withColumn("delay_rate_pct", r_up(pct("delayed", "total_shipments"), 1))
    return g.select(
        "origin_warehouse_id", "destination_warehouse_id", "transport_mode",
        F.concat("o_region", F.lit(" → "), "d_region").alias("route"),
        "origin_hub", "destination_hub", "total_shipments", "delay_rate_pct",
        r_up("late", 1).alias("avg_delay_days"),
        r_up(F.round("freight", 0).cast("double") / 1000, 1).alias("freight_cost_thousands"),
        r_up(F.round("risk", 0).cast("double") / 1000, 1).alias("value_at_risk_thousands"),
        band("delay_rate_pct", [(40, "CRITICAL"), (25, "HIGH"), (10, "MEDIUM")], "LOW").alias("risk_level"),
        F.rank().over(Window.partitionBy("transport_mode").orderBy(F.col("delay_rate_pct").desc()))
        .alias("rank_within_mode"),
    )


SUPPLIER_TIER_BANDS = [(85, "STRATEGIC PARTNER"), (70, "PREFERRED"), (55, "APPROVED"), (40, "UNDER REVIEW")]


def supplier_scorecard(s: DataFrame, sup: DataFrame) -> DataFrame:
    """Supplier volume, value, delay rate, worst delay, composite score, tier band, rank and action flag."""
    g = s.filter(F.col("status") != "Cancelled").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum(_value()).alias("v"),
        count_if(_delayed()).alias("delayed"),
        avg_late().alias("late"),
        F.max("delay_days").alias("worst_delay_days"),
    )
    g = g.join(sup.select("supplier_id", "supplier_name", "region", "tier", "reliability_score"), "supplier_id")
    g = g.withColumn("actual_delay_rate_pct", r_up(pct("delayed", "total_shipments"), 1))
    g = g.withColumn(
        "composite_score", r_up(0.6 * (100 - F.col("actual_delay_rate_pct")) + 40 * F.col("reliability_score"), 1)
    )
    return g.select(
        "supplier_id", "supplier_name", "region", "tier", "total_shipments",
        r_up(F.col("v").cast("double") / 1e6, 2).alias("total_value_millions"),
        "actual_delay_rate_pct",
        r_up("late", 1).alias("avg_delay_days"),
        "worst_delay_days", "composite_score",
        band("composite_score", SUPPLIER_TIER_BANDS, "CRITICAL — ESCALATE").alias("performance_tier"),
        F.rank().over(Window.orderBy(F.col("composite_score").desc_nulls_last())).alias("performance_rank"),
        F.when((F.col("actual_delay_rate_pct") > 35) | (F.col("worst_delay_days") > 30), "ACTION REQUIRED")
        .otherwise("MONITORING").alias("action_flag"),
    )


def lead_time_predictability(s: DataFrame, sup: DataFrame, min_rows: int = 5) -> DataFrame:
    """Promised against actual lead time per supplier, spread, percentile, rating and buffer."""
    actual = F.col("actual_transit_days")
    g = s.filter((F.col("status") == "Delivered") & actual.isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("planned_transit_days").alias("planned"),
        F.avg(actual).alias("actual"),
        F.min(actual).alias("fastest_delivery"),
        F.max(actual).alias("slowest_delivery"),
        F.percentile(actual, 0.9).alias("p90_true_days"),
    ).filter(F.col("shipment_count") >= min_rows)
    g = g.join(sup.select("supplier_id", "supplier_name", "tier"), "supplier_id")
    g = g.withColumn("avg_lead_time_gap", r_up(F.col("actual") - F.col("planned"), 1))
    g = g.withColumn("delivery_range_days", F.col("slowest_delivery") - F.col("fastest_delivery"))
    rng = F.col("delivery_range_days")
    return g.select(
        "supplier_id", "supplier_name", "tier", "shipment_count",
        r_up("planned", 1).alias("promised_lead_time"),
        r_up("actual", 1).alias("avg_lead_time"),
        "avg_lead_time_gap", "fastest_delivery", "slowest_delivery", "delivery_range_days",
        (F.col("slowest_delivery") * 0.9).cast("int").alias("p90_estimate_days"),
        "p90_true_days",
        F.when(rng <= 5, "HIGHLY PREDICTABLE").when(rng <= 15, "PREDICTABLE").when(rng <= 25, "VARIABLE")
        .otherwise("HIGHLY VARIABLE — PLANNING RISK").alias("predictability_rating"),
        r_up(F.col("avg_lead_time_gap") + rng * 0.25, 0).alias("recommended_buffer_days"),
    )


# -------------------------------------------------------------- C8, C9

def stockout_streaks(
    i: DataFrame, prod: DataFrame, wh: DataFrame, daily_demand: int = 10, period_days: int = 730
) -> DataFrame:
    """Stockout episodes per series: streak count, days, longest streak, lost value, rate and rank.

    A streak is a run of consecutive rows (by date) with a stockout; the
    running count of streak starts numbers the runs in one window pass.
    """
    h = classify_stock_health(i)
    w = series_window()
    out = F.coalesce(F.col("is_stockout"), F.lit(False))
    starts = h.select(
        "product_id", "warehouse_id", "date", out.alias("so"),
        (out & ~F.coalesce(F.lag(out).over(w), F.lit(False))).cast("int").alias("start"),
    )
    runs = starts.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    lengths = runs.filter("so").groupBy("product_id", "warehouse_id", "run").agg(F.count(F.lit(1)).alias("len"))
    g = lengths.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("total_stockout_events"),
        F.sum("len").alias("total_stockout_days"),
        F.max("len").alias("longest_stockout_days"),
    )
    g = g.join(prod.select("product_id", "product_name", "category", "is_critical", "unit_cost_usd"), "product_id")
    g = g.join(wh.select("warehouse_id", F.col("name").alias("warehouse_name"), "region"), "warehouse_id")
    g = global_rank(g, "total_stockout_days", "severity_rank")
    lost = F.round(F.col("total_stockout_days").cast("decimal(20,0)") * daily_demand * F.col("unit_cost_usd"), 0)
    return g.select(
        "product_id", "product_name", "category",
        F.when(F.col("is_critical"), "🔴 CRITICAL").otherwise("Standard").alias("product_priority"),
        "warehouse_id", "warehouse_name", "region", "total_stockout_events", "total_stockout_days",
        "longest_stockout_days",
        r_up(lost.cast("double") / 1000, 1).alias("lost_value_thousands"),
        r_up(100.0 * F.col("total_stockout_days") / period_days, 1).alias("stockout_rate_pct"),
        "severity_rank",
    )


def latest_rows(df: DataFrame, keys: list[str], order: str = "date") -> DataFrame:
    """The row with the greatest ``order`` value per key, as a whole row (one aggregation, no sort)."""
    rest = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def inventory_health_snapshot(i: DataFrame, prod: DataFrame, wh: DataFrame, daily_demand: int = 10) -> DataFrame:
    """Health per hub and class on each series' latest row: SKUs, days of supply, value and share."""
    latest = latest_rows(classify_stock_health(i), ["product_id", "warehouse_id"])
    x = latest.join(prod.select("product_id", "is_critical", "unit_cost_usd"), "product_id").join(
        wh.select("warehouse_id", F.col("name").alias("warehouse_name"), "region"), "warehouse_id"
    )
    g = x.groupBy("warehouse_id", "warehouse_name", "region", "stock_health").agg(
        F.count(F.lit(1)).alias("sku_count"),
        count_if(F.col("is_critical")).alias("critical_sku_count"),
        F.avg(r_up(F.col("stock_level") / daily_demand, 0)).alias("dos"),
        F.sum(F.col("stock_level").cast("decimal(20,0)") * F.col("unit_cost_usd")).alias("val"),
    )
    hub = Window.partitionBy("warehouse_id")
    return g.select(
        "warehouse_id", "warehouse_name", "region", "stock_health", "sku_count", "critical_sku_count",
        r_up("dos", 0).alias("avg_days_of_supply"),
        r_up(F.round("val", 0), 0).alias("inventory_value_usd"),
        r_up(pct("sku_count", F.sum("sku_count").over(hub)), 1).alias("pct_of_warehouse_inventory"),
    )


# ------------------------------------------------------------ C10 .. C14

def disruption_impact(ev: DataFrame, s: DataFrame) -> DataFrame:
    """Per event: shipments recorded against it in its window, delay rate, impacted value and rank.

    Shipments are reduced to one row per event before meeting the preserved
    event side, so the outer join only sees aggregated rows.
    """
    e = enrich_events(ev)
    hits = s.filter(F.col("disruption_cause").isNotNull()).join(
        e.select("event_id", F.col("event_name").alias("disruption_cause"), "start_date", "end_date"),
        "disruption_cause",
    ).filter(F.col("ship_date").between(F.col("start_date"), F.col("end_date")))
    g = hits.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(_delayed()).alias("delayed"),
        avg_late().alias("late"),
        F.sum(F.when(_delayed(), _value())).alias("risk"),
    )
    x = e.join(g, "event_id", "left")
    impacted = F.coalesce(F.round("risk", 0), F.lit(0).cast("decimal(28,0)"))
    est = F.col("estimated_cost_impact_usd")
    x = x.withColumn("impacted", impacted)
    return x.select(
        "event_id", "event_name", "event_type", "start_date", "end_date", "duration_days", "severity_score",
        F.coalesce("n", F.lit(0)).alias("total_shipments_in_window"),
        F.coalesce("delayed", F.lit(0)).alias("delayed_in_window"),
        r_up(pct("delayed", "n"), 1).alias("delay_rate_during_event"),
        r_up("late", 1).alias("avg_delay_during_event"),
        r_up(F.col("impacted").cast("double") / 1e6, 2).alias("impacted_value_millions"),
        r_up(est.cast("double") / 1e6, 2).alias("estimated_cost_millions"),
        r_up(pct(F.col("impacted") - est, est), 1).alias("estimation_accuracy_pct"),
        F.rank().over(Window.orderBy(F.col("impacted").desc())).alias("impact_rank"),
    )


QUARTILE_BANDS = {4: "TOP RISK — Bottom Quartile", 3: "ELEVATED RISK", 2: "MODERATE", 1: "LOW RISK — Top Quartile"}


def supplier_percentiles(s: DataFrame, sup: DataFrame, min_rows: int = 5) -> DataFrame:
    """Supplier delay rates in quartiles and percentiles, ranked within region, with a risk band."""
    g = s.filter(F.col("status") != "Cancelled").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipment_volume"),
        count_if(_delayed()).alias("delayed"),
        avg_late().alias("late"),
        F.max("delay_days").alias("max_delay_days"),
    ).filter(F.col("shipment_volume") >= min_rows)
    g = g.join(sup.select("supplier_id", "supplier_name", "tier", "region"), "supplier_id")
    g = g.withColumn("delay_rate", r_up(pct("delayed", "shipment_volume"), 2))
    quartile = F.ntile(4).over(Window.orderBy("delay_rate", "supplier_id"))
    g = g.withColumn("delay_quartile", quartile)
    label = F.when(F.col("delay_quartile") == 4, QUARTILE_BANDS[4]).when(F.col("delay_quartile") == 3, QUARTILE_BANDS[3])
    label = label.when(F.col("delay_quartile") == 2, QUARTILE_BANDS[2]).otherwise(QUARTILE_BANDS[1])
    return g.select(
        "supplier_id", "supplier_name", "tier", "region", "shipment_volume", "delay_rate",
        r_up("late", 1).alias("avg_delay_days"), "max_delay_days", "delay_quartile",
        r_up(F.percent_rank().over(Window.orderBy("delay_rate")) * 100, 1).alias("worse_than_pct"),
        F.rank().over(Window.partitionBy("region").orderBy(F.col("delay_rate").desc())).alias("regional_rank"),
        label.alias("risk_band"),
    )


def year_over_year(s: DataFrame, base: int = 2023, current: int = 2024) -> DataFrame:
    """One-row comparison of two years' on-time rate, late-shipment mean delay and freight."""
    delivered = F.col("status") == "Delivered"
    y = s.filter(F.year("ship_date").isin(base, current)).groupBy(F.year("ship_date").alias("yr")).agg(
        r_up(pct(count_if(delivered & ~_delayed()), count_if(delivered)), 1).alias("otd"),
        r_up(avg_late(), 1).alias("late"),
        r_up(F.sum(_freight()).cast("double") / 1e6, 2).alias("fm"),
    )

    def pick(col: str, year: int):
        return F.max(F.when(F.col("yr") == year, F.col(col)))

    one = y.agg(
        pick("otd", base).alias("ob"), pick("otd", current).alias("oc"),
        pick("late", base).alias("lb"), pick("late", current).alias("lc"),
        pick("fm", base).alias("fb"), pick("fm", current).alias("fc"),
    )
    return one.select(
        F.lit(f"{base} vs {current} Comparison").alias("report_title"),
        F.col("ob").alias(f"otd_{base}"), F.col("oc").alias(f"otd_{current}"),
        r_up(F.col("oc") - F.col("ob"), 1).alias("otd_yoy_change"),
        F.col("lb").alias(f"avg_delay_{base}"), F.col("lc").alias(f"avg_delay_{current}"),
        F.col("fb").alias(f"freight_m_{base}"), F.col("fc").alias(f"freight_m_{current}"),
        r_up(F.col("fc") - F.col("fb"), 2).alias("freight_yoy_change_millions"),
    )


def worst_delays(s: DataFrame, sup: DataFrame, prod: DataFrame, wh: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest delays among delayed shipments with names, estimated cost and rank.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged on the
    driver, so only ``k`` rows per partition leave the executors.
    """
    x = (
        s.filter(_delayed())
        .join(sup.select("supplier_id", "supplier_name"), "supplier_id")
        .join(prod.select("product_id", "product_name", "category"), "product_id")
        .join(wh.select(F.col("warehouse_id").alias("origin_warehouse_id"), F.col("name").alias("origin")),
              "origin_warehouse_id")
        .join(wh.select(F.col("warehouse_id").alias("destination_warehouse_id"), F.col("name").alias("destination")),
              "destination_warehouse_id")
    )
    top = x.orderBy(F.col("delay_days").desc(), F.col("shipment_id").asc()).limit(k)
    return top.select(
        "shipment_id", "supplier_name", "product_name", "category", "origin", "destination", "transport_mode",
        "ship_date", "planned_delivery_date", "actual_delivery_date", "delay_days",
        r_up(_value(), 0).alias("shipment_value_usd"), "disruption_cause", "carrier_name",
        r_up(F.round(_value() * F.lit(0.005).cast("decimal(4,3)") * F.col("delay_days"), 0), 0)
        .alias("estimated_delay_cost_usd"),
        F.rank().over(Window.orderBy(F.col("delay_days").desc())).alias("delay_rank"),
    )


def carrier_benchmark(s: DataFrame, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Carrier delay rate and mean delay on delivered shipments against the network rate."""
    g = s.filter(F.col("status") == "Delivered").groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("shipments_handled"),
        F.avg(_freight().cast("double")).alias("freight"),
        count_if(_delayed()).alias("delayed"),
        avg_late().alias("late"),
    )
    everyone = Window.partitionBy()
    g = g.withColumn("carrier_delay_rate", r_up(pct("delayed", "shipments_handled"), 1)).withColumn(
        "network_delay_rate",
        r_up(pct(F.sum("delayed").over(everyone), F.sum("shipments_handled").over(everyone)), 1),
    )
    c, n = F.col("carrier_delay_rate"), F.col("network_delay_rate")
    return g.select(
        "carrier_name", "shipments_handled",
        r_up("freight", 0).alias("avg_freight_cost"),
        "carrier_delay_rate", "network_delay_rate",
        r_up(c - n, 1).alias("vs_network_avg"),
        r_up("late", 1).alias("carrier_avg_delay"),
        F.when(c < n * low, "OUTPERFORMING").when(c > n * high, "UNDERPERFORMING").otherwise("ON PAR")
        .alias("vs_benchmark"),
    )


# ----------------------------------------------------------- reference SQL

_LATE = "avg(CASE WHEN is_delayed THEN delay_days END)"
_CNT_DELAYED = "count(*) FILTER (WHERE is_delayed)"

OTD_BY_QUARTER_SQL = f"""
WITH {CTE_S},
g AS (
  SELECT year(ship_date) AS y, quarter(ship_date) AS qq, count(*) AS total_deliveries,
         count(*) FILTER (WHERE NOT is_delayed) AS on_time_deliveries, {_CNT_DELAYED} AS delayed_deliveries,
         sum(shipment_value_usd) AS v, sum(CASE WHEN is_delayed THEN shipment_value_usd END) AS risk
  FROM S WHERE status = 'Delivered' AND ship_date BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'
  GROUP BY 1, 2
), h AS (SELECT *, {q.r(q.pct("on_time_deliveries", "total_deliveries"), 1)} AS otd_rate_pct FROM g)
SELECT 'FY' || y || '-Q' || qq AS fiscal_quarter, total_deliveries, on_time_deliveries, delayed_deliveries,
       otd_rate_pct, {q.r("otd_rate_pct - lag(otd_rate_pct) OVER (ORDER BY y, qq)", 1)} AS otd_change_vs_prev_quarter,
       {q.r("round(v, 0) / 1e6", 2)} AS total_value_millions,
       {q.r("round(risk, 0) / 1e6", 2)} AS at_risk_value_millions
FROM h
"""

EXECUTIVE_SCORECARD_SQL = f"""
WITH {CTE_S}
SELECT {q.r(q.pct("count(*) FILTER (WHERE status = 'Delivered' AND NOT is_delayed)",
                  "count(*) FILTER (WHERE status = 'Delivered')"), 1)} AS overall_otd_rate_pct,
       {q.r(_LATE, 1)} AS avg_delay_days,
       count(*) AS total_shipments, count(disruption_cause) AS disruption_linked_delays,
       {q.r("coalesce(sum(CASE WHEN is_delayed THEN shipment_value_usd END), 0) / 1e6", 2)} AS total_delay_value_million_usd,
       {q.r(q.pct("count(*) FILTER (WHERE status = 'Cancelled')", "count(*)"), 2)} AS cancellation_rate_pct
FROM S
"""

DELAY_BY_MODE_SQL = f"""
WITH {CTE_S},
g AS (SELECT transport_mode, count(*) AS total_shipments, {_CNT_DELAYED} AS delayed_count,
             {_LATE} AS late, avg(CAST(freight_cost_usd AS DOUBLE)) AS freight
      FROM S GROUP BY 1)
SELECT transport_mode, total_shipments, delayed_count,
       {q.r(q.pct("delayed_count", "total_shipments"), 1)} AS delay_rate_pct,
       {q.r("late", 1)} AS avg_delay_days, {q.r("freight", 0)} AS avg_freight_cost_usd,
       {q.r("freight / NULLIF(late, 0)", 0)} AS cost_per_delay_day_usd,
       CAST(rank() OVER (ORDER BY 1.0 * delayed_count / total_shipments DESC) AS INTEGER) AS delay_rank
FROM g
"""

MONTHLY_DELAY_TREND_SQL = f"""
WITH {CTE_S},
g AS (SELECT strftime(ship_date, '%Y-%m') AS year_month, monthname(ship_date) AS month_name,
             CAST(year(ship_date) AS INTEGER) AS year, count(*) AS total_shipments,
             {_CNT_DELAYED} AS delayed_count, {_LATE} AS late
      FROM S WHERE status <> 'Cancelled' AND ship_date BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'
      GROUP BY 1, 2, 3),
h AS (SELECT *, {q.r(q.pct("delayed_count", "total_shipments"), 1)} AS monthly_delay_rate FROM g)
SELECT year_month, month_name, year, total_shipments, delayed_count, monthly_delay_rate,
       {q.r("late", 1)} AS avg_delay_days,
       {q.r("avg(monthly_delay_rate) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)", 1)} AS rolling_3m_delay_rate,
       {q.r("monthly_delay_rate - lag(monthly_delay_rate) OVER (ORDER BY year_month)", 1)} AS mom_change_pct,
       CAST(sum(delayed_count) OVER (PARTITION BY year ORDER BY year_month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ytd_delayed_shipments
FROM h
"""

ROUTE_RISK_MATRIX_SQL = f"""
WITH {CTE_S},
g AS (SELECT s.origin_warehouse_id, s.destination_warehouse_id, s.transport_mode,
             o.region || ' → ' || d.region AS route, o.name AS origin_hub, d.name AS destination_hub,
             count(*) AS total_shipments, {_CNT_DELAYED} AS delayed, {_LATE} AS late,
             sum(freight_cost_usd) AS freight, sum(CASE WHEN is_delayed THEN shipment_value_usd END) AS risk
      FROM S s JOIN dim_warehouses o ON o.warehouse_id = s.origin_warehouse_id
               JOIN dim_warehouses d ON d.warehouse_id = s.destination_warehouse_id
      GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) >= 10),
h AS (SELECT *, {q.r(q.pct("delayed", "total_shipments"), 1)} AS delay_rate_pct FROM g)
SELECT origin_warehouse_id, destination_warehouse_id, transport_mode, route, origin_hub, destination_hub,
       total_shipments, delay_rate_pct, {q.r("late", 1)} AS avg_delay_days,
       {q.r("round(freight, 0) / 1000", 1)} AS freight_cost_thousands,
       {q.r("round(risk, 0) / 1000", 1)} AS value_at_risk_thousands,
       CASE WHEN delay_rate_pct >= 40 THEN 'CRITICAL' WHEN delay_rate_pct >= 25 THEN 'HIGH'
            WHEN delay_rate_pct >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CAST(rank() OVER (PARTITION BY transport_mode ORDER BY delay_rate_pct DESC) AS INTEGER) AS rank_within_mode
FROM h
"""

SUPPLIER_SCORECARD_SQL = f"""
WITH {CTE_S},
g AS (SELECT s.supplier_id, sp.supplier_name, sp.region, sp.tier, sp.reliability_score,
             count(*) AS total_shipments, sum(shipment_value_usd) AS v, {_CNT_DELAYED} AS delayed,
             {_LATE} AS late, max(delay_days) AS worst_delay_days
      FROM S s JOIN dim_suppliers sp ON sp.supplier_id = s.supplier_id
      WHERE status <> 'Cancelled' GROUP BY 1, 2, 3, 4, 5),
h AS (SELECT *, {q.r(q.pct("delayed", "total_shipments"), 1)} AS actual_delay_rate_pct FROM g),
k AS (SELECT *, {q.r("0.6 * (100 - actual_delay_rate_pct) + 40 * reliability_score", 1)} AS composite_score FROM h)
SELECT supplier_id, supplier_name, region, tier, total_shipments, {q.r("v / 1e6", 2)} AS total_value_millions,
       actual_delay_rate_pct, {q.r("late", 1)} AS avg_delay_days, worst_delay_days, composite_score,
       CASE WHEN composite_score >= 85 THEN 'STRATEGIC PARTNER' WHEN composite_score >= 70 THEN 'PREFERRED'
            WHEN composite_score >= 55 THEN 'APPROVED' WHEN composite_score >= 40 THEN 'UNDER REVIEW'
            ELSE 'CRITICAL — ESCALATE' END AS performance_tier,
       CAST(rank() OVER (ORDER BY composite_score DESC NULLS LAST) AS INTEGER) AS performance_rank,
       CASE WHEN actual_delay_rate_pct > 35 OR worst_delay_days > 30 THEN 'ACTION REQUIRED' ELSE 'MONITORING' END AS action_flag
FROM k
"""

LEAD_TIME_PREDICTABILITY_SQL = f"""
WITH {CTE_S},
g AS (SELECT s.supplier_id, sp.supplier_name, sp.tier, count(*) AS shipment_count,
             avg(planned_transit_days) AS planned, avg(actual_transit_days) AS actual,
             min(actual_transit_days) AS fastest_delivery, max(actual_transit_days) AS slowest_delivery,
             quantile_cont(actual_transit_days, 0.9) AS p90_true_days
      FROM S s JOIN dim_suppliers sp ON sp.supplier_id = s.supplier_id
      WHERE status = 'Delivered' AND actual_transit_days IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) >= 5),
h AS (SELECT *, {q.r("actual - planned", 1)} AS avg_lead_time_gap,
             slowest_delivery - fastest_delivery AS delivery_range_days FROM g)
SELECT supplier_id, supplier_name, tier, shipment_count, {q.r("planned", 1)} AS promised_lead_time,
       {q.r("actual", 1)} AS avg_lead_time, avg_lead_time_gap, fastest_delivery, slowest_delivery,
       delivery_range_days, CAST(trunc(slowest_delivery * 0.9) AS INTEGER) AS p90_estimate_days,
       CAST(p90_true_days AS DOUBLE) AS p90_true_days,
       CASE WHEN delivery_range_days <= 5 THEN 'HIGHLY PREDICTABLE' WHEN delivery_range_days <= 15 THEN 'PREDICTABLE'
            WHEN delivery_range_days <= 25 THEN 'VARIABLE' ELSE 'HIGHLY VARIABLE — PLANNING RISK' END AS predictability_rating,
       {q.r("avg_lead_time_gap + delivery_range_days * 0.25", 0)} AS recommended_buffer_days
FROM h
"""

STOCKOUT_STREAKS_SQL = f"""
WITH {CTE_H},
o AS (SELECT product_id, warehouse_id, date, coalesce(is_stockout, false) AS so,
             row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date) AS rn FROM H),
r AS (SELECT *, rn - row_number() OVER (PARTITION BY product_id, warehouse_id, so ORDER BY date) AS grp FROM o WHERE so),
l AS (SELECT product_id, warehouse_id, grp, count(*) AS len FROM r GROUP BY 1, 2, 3),
g AS (SELECT product_id, warehouse_id, count(*) AS total_stockout_events, sum(len) AS total_stockout_days,
             max(len) AS longest_stockout_days FROM l GROUP BY 1, 2)
SELECT g.product_id, p.product_name, p.category,
       CASE WHEN p.is_critical THEN '🔴 CRITICAL' ELSE 'Standard' END AS product_priority,
       g.warehouse_id, w.name AS warehouse_name, w.region, g.total_stockout_events,
       CAST(g.total_stockout_days AS BIGINT) AS total_stockout_days, g.longest_stockout_days,
       {q.r("round(g.total_stockout_days * 10 * p.unit_cost_usd, 0) / 1000", 1)} AS lost_value_thousands,
       {q.r("100.0 * g.total_stockout_days / 730", 1)} AS stockout_rate_pct,
       CAST(rank() OVER (ORDER BY g.total_stockout_days DESC) AS INTEGER) AS severity_rank
FROM g JOIN dim_products p ON p.product_id = g.product_id JOIN dim_warehouses w ON w.warehouse_id = g.warehouse_id
"""

INVENTORY_HEALTH_SNAPSHOT_SQL = f"""
WITH {CTE_H},
L AS (SELECT * FROM H QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC) = 1),
g AS (SELECT L.warehouse_id, w.name AS warehouse_name, w.region, L.stock_health, count(*) AS sku_count,
             count(*) FILTER (WHERE p.is_critical) AS critical_sku_count,
             avg({q.r("L.stock_level / 10", 0)}) AS dos, sum(L.stock_level * p.unit_cost_usd) AS val
      FROM L JOIN dim_products p ON p.product_id = L.product_id JOIN dim_warehouses w ON w.warehouse_id = L.warehouse_id
      GROUP BY 1, 2, 3, 4)
SELECT warehouse_id, warehouse_name, region, stock_health, sku_count, critical_sku_count,
       {q.r("dos", 0)} AS avg_days_of_supply, {q.r("round(val, 0)", 0)} AS inventory_value_usd,
       {q.r(q.pct("sku_count", "sum(sku_count) OVER (PARTITION BY warehouse_id)"), 1)} AS pct_of_warehouse_inventory
FROM g
"""

DISRUPTION_IMPACT_SQL = f"""
WITH {CTE_S}, {CTE_E},
g AS (SELECT e.event_id, count(s.shipment_id) AS n, count(*) FILTER (WHERE s.is_delayed) AS delayed,
             avg(CASE WHEN s.is_delayed THEN s.delay_days END) AS late,
             coalesce(round(sum(CASE WHEN s.is_delayed THEN s.shipment_value_usd END), 0), 0) AS impacted
      FROM E e LEFT JOIN S s ON s.disruption_cause = e.event_name AND s.ship_date BETWEEN e.start_date AND e.end_date
      GROUP BY 1)
SELECT e.event_id, e.event_name, e.event_type, e.start_date, e.end_date, e.duration_days, e.severity_score,
       g.n AS total_shipments_in_window, g.delayed AS delayed_in_window,
       {q.r(q.pct("g.delayed", "g.n"), 1)} AS delay_rate_during_event, {q.r("g.late", 1)} AS avg_delay_during_event,
       {q.r("g.impacted / 1e6", 2)} AS impacted_value_millions,
       {q.r("e.estimated_cost_impact_usd / 1e6", 2)} AS estimated_cost_millions,
       {q.r(q.pct("g.impacted - e.estimated_cost_impact_usd", "e.estimated_cost_impact_usd"), 1)} AS estimation_accuracy_pct,
       CAST(rank() OVER (ORDER BY g.impacted DESC) AS INTEGER) AS impact_rank
FROM E e JOIN g ON g.event_id = e.event_id
"""

SUPPLIER_PERCENTILES_SQL = f"""
WITH {CTE_S},
g AS (SELECT s.supplier_id, sp.supplier_name, sp.tier, sp.region, count(*) AS shipment_volume,
             {_CNT_DELAYED} AS delayed, {_LATE} AS late, max(delay_days) AS max_delay_days
      FROM S s JOIN dim_suppliers sp ON sp.supplier_id = s.supplier_id
      WHERE status <> 'Cancelled' GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5),
h AS (SELECT *, {q.r(q.pct("delayed", "shipment_volume"), 2)} AS delay_rate FROM g),
k AS (SELECT *, CAST(ntile(4) OVER (ORDER BY delay_rate, supplier_id) AS INTEGER) AS delay_quartile FROM h)
SELECT supplier_id, supplier_name, tier, region, shipment_volume, delay_rate, {q.r("late", 1)} AS avg_delay_days,
       max_delay_days, delay_quartile,
       {q.r("percent_rank() OVER (ORDER BY delay_rate) * 100", 1)} AS worse_than_pct,
       CAST(rank() OVER (PARTITION BY region ORDER BY delay_rate DESC) AS INTEGER) AS regional_rank,
       CASE delay_quartile WHEN 4 THEN 'TOP RISK — Bottom Quartile' WHEN 3 THEN 'ELEVATED RISK'
            WHEN 2 THEN 'MODERATE' ELSE 'LOW RISK — Top Quartile' END AS risk_band
FROM k
"""

YEAR_OVER_YEAR_SQL = f"""
WITH {CTE_S},
y AS (SELECT year(ship_date) AS yr,
             {q.r(q.pct("count(*) FILTER (WHERE status = 'Delivered' AND NOT is_delayed)", "count(*) FILTER (WHERE status = 'Delivered')"), 1)} AS otd,
             {q.r(_LATE, 1)} AS late, {q.r("sum(freight_cost_usd) / 1e6", 2)} AS fm
      FROM S WHERE year(ship_date) IN (2023, 2024) GROUP BY 1),
o AS (SELECT max(CASE WHEN yr = 2023 THEN otd END) AS ob, max(CASE WHEN yr = 2024 THEN otd END) AS oc,
             max(CASE WHEN yr = 2023 THEN late END) AS lb, max(CASE WHEN yr = 2024 THEN late END) AS lc,
             max(CASE WHEN yr = 2023 THEN fm END) AS fb, max(CASE WHEN yr = 2024 THEN fm END) AS fc FROM y)
SELECT '2023 vs 2024 Comparison' AS report_title, ob AS otd_2023, oc AS otd_2024, {q.r("oc - ob", 1)} AS otd_yoy_change,
       lb AS avg_delay_2023, lc AS avg_delay_2024, fb AS freight_m_2023, fc AS freight_m_2024,
       {q.r("fc - fb", 2)} AS freight_yoy_change_millions
FROM o
"""

WORST_DELAYS_SQL = f"""
WITH {CTE_S},
x AS (SELECT s.*, sp.supplier_name, p.product_name, p.category, o.name AS origin, d.name AS destination
      FROM S s JOIN dim_suppliers sp ON sp.supplier_id = s.supplier_id JOIN dim_products p ON p.product_id = s.product_id
      JOIN dim_warehouses o ON o.warehouse_id = s.origin_warehouse_id
      JOIN dim_warehouses d ON d.warehouse_id = s.destination_warehouse_id
      WHERE s.is_delayed ORDER BY s.delay_days DESC, s.shipment_id ASC LIMIT 10)
SELECT shipment_id, supplier_name, product_name, category, origin, destination, transport_mode, ship_date,
       planned_delivery_date, actual_delivery_date, delay_days, {q.r("shipment_value_usd", 0)} AS shipment_value_usd,
       disruption_cause, carrier_name,
       {q.r("round(shipment_value_usd * 0.005 * delay_days, 0)", 0)} AS estimated_delay_cost_usd,
       CAST(rank() OVER (ORDER BY delay_days DESC) AS INTEGER) AS delay_rank
FROM x
"""

CARRIER_BENCHMARK_SQL = f"""
WITH {CTE_S},
g AS (SELECT carrier_name, count(*) AS shipments_handled, avg(CAST(freight_cost_usd AS DOUBLE)) AS freight,
             {_CNT_DELAYED} AS delayed, {_LATE} AS late FROM S WHERE status = 'Delivered' GROUP BY 1),
h AS (SELECT *, {q.r(q.pct("delayed", "shipments_handled"), 1)} AS carrier_delay_rate,
             {q.r(q.pct("sum(delayed) OVER ()", "sum(shipments_handled) OVER ()"), 1)} AS network_delay_rate FROM g)
SELECT carrier_name, shipments_handled, {q.r("freight", 0)} AS avg_freight_cost, carrier_delay_rate,
       network_delay_rate, {q.r("carrier_delay_rate - network_delay_rate", 1)} AS vs_network_avg,
       {q.r("late", 1)} AS carrier_avg_delay,
       CASE WHEN carrier_delay_rate < network_delay_rate * 0.8 THEN 'OUTPERFORMING'
            WHEN carrier_delay_rate > network_delay_rate * 1.2 THEN 'UNDERPERFORMING' ELSE 'ON PAR' END AS vs_benchmark
FROM h
"""
