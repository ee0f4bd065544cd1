"""The computations behind the operations dashboard: executive, shipment, supplier and inventory pages.

Filters are function arguments applied before aggregation, so Spark pushes
them to the scan. Grids (region × region, hub × category) come from a pivot
and unpivot of the aggregated cells; one-row bounds enter as scalar
subqueries; top-k lists plan as per-partition top-k merges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions import sqltext as q
from cargoscope.functions.metrics import count_if, pct, r_even, r_up
from cargoscope.operators.clean import CTE_S
from cargoscope.operators.derive import CTE_E, CTE_H, enrich_events
from cargoscope.operators.explore import colour_band, grid_from_pivot
from cargoscope.operators.kpis import latest_rows
from cargoscope.operators.scoring import risk_level, standin_probability
from cargoscope.operators.views import CTE_V


def _delayed():
    return F.col("is_delayed")


def _opt_filter(df: DataFrame, col: str, values: Sequence | None) -> DataFrame:
    return df if values is None else df.filter(F.col(col).isin(*list(values)))


# ----------------------------------------------------------- executive page

def executive_kpis(v: DataFrame, years: Sequence[int] | None = None,
                   origin_regions: Sequence[str] | None = None, target: float = 85.0) -> DataFrame:
    """Headline KPIs for the selected years and origin regions; an empty selection gives zeros."""
    x = _opt_filter(v, "origin_region", origin_regions)
    if years is not None:
        x = x.filter(F.col("year").isin(*list(years)))
    delivered = F.col("status") == "Delivered"
    g = x.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_if(delivered & ~_delayed()).alias("ot"), count_if(delivered).alias("dl"),
        F.avg(F.when(_delayed(), F.col("delay_days"))).alias("late"),
        F.sum("shipment_value_usd").cast("double").alias("tv"),
        F.sum(F.when(_delayed(), F.col("shipment_value_usd"))).cast("double").alias("rv"),
        count_if(F.col("status") == "Cancelled").alias("cx"),
        F.count("disruption_cause").alias("caused"),
        count_if((F.col("status") == "In Transit") & _delayed()).alias("active_alerts"),
    )
    zero = F.lit(0.0)
    otd = F.coalesce(r_even(pct("ot", "dl"), 1), zero)
    return g.select(
        "total_shipments",
        otd.alias("otd_rate"),
        F.coalesce(r_even("late", 1), zero).alias("avg_delay"),
        r_even(F.coalesce(F.col("tv"), zero) / 1e6, 1).alias("total_value_m"),
        r_even(F.coalesce(F.col("rv"), zero) / 1e6, 1).alias("at_risk_m"),
        F.coalesce(r_even(pct(F.coalesce(F.col("rv"), zero), "tv"), 1), zero).alias("at_risk_share"),
        F.coalesce(r_even(pct("cx", "total_shipments"), 2), zero).alias("cancellation_pct"),
        F.coalesce(r_even(pct("caused", "total_shipments"), 1), zero).alias("cause_pct"),
        "active_alerts",
        (otd >= target).alias("otd_target_met"),
    )


def monthly_otd_trend(v: DataFrame, target: float = 85.0) -> DataFrame:
    """Monthly on-time rate of deliveries with a three-month moving mean and the target flag."""
    g = v.filter(F.col("status") == "Delivered").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        pct(count_if(~_delayed()), F.count(F.lit(1))).alias("otd_pct"),
    )
    w = Window.orderBy("year_month").rowsBetween(-2, 0)
    return g.select("year_month", "deliveries", "otd_pct", F.avg("otd_pct").over(w).alias("moving_avg_3"),
                    (F.col("otd_pct") >= target).alias("above_target"))


def disruption_timeline(ev: DataFrame) -> DataFrame:
    """Events by severity descending with a colour band (danger from 8, warning from 5)."""
    e = enrich_events(ev)
    return e.select(
        "event_id", "event_name", "event_type", "start_date", "end_date", "severity_score",
        colour_band("severity_score", 8, 5, op=">=").alias("band"),
        F.row_number().over(Window.orderBy(F.col("severity_score").desc(), "event_id")).alias("position"),
    )


def region_route_matrix(v: DataFrame, min_rows: int = 10) -> DataFrame:
    """Delay rate per origin × destination region pair with enough rows; other cells of the grid are 0."""
    g = v.groupBy("origin_region", "destination_region").agg(
        F.count(F.lit(1)).alias("rows"),
        r_even(pct(count_if(_delayed()), F.count(F.lit(1))), 1).alias("delay_rate_pct"),
    ).filter(F.col("rows") >= min_rows)
    return grid_from_pivot(g, "origin_region", "destination_region", "delay_rate_pct", fill=0.0).select(
        "origin_region", "destination_region", F.col("delay_rate_pct").cast("double").alias("delay_rate_pct"))


# ------------------------------------------------------------ shipment page

DEFAULT_STATUSES = ("Delivered", "Delayed", "In Transit")
RISK_VIEW_COLUMNS = [
    "shipment_id", "status", "transport_mode", "carrier_name", "supplier_name", "product_name", "route",
    "ship_date", "planned_delivery_date", "delay_days", "is_delayed", "shipment_value_usd", "disruption_cause",
    "delay_risk_score", "risk_level",
]


def with_standin_scores(v: DataFrame) -> DataFrame:
    """V rows with the stand-in risk score and level computed in place (V carries the supplier reliability)."""
    p = standin_probability()
    return v.withColumn("delay_probability", p).withColumn(
        "delay_risk_score", r_up(F.col("delay_probability") * 100, 1)).withColumn(
        "risk_level", risk_level("delay_probability"))


def shipment_risk_view(
    v: DataFrame,
    scores: DataFrame | None = None,
    statuses: Sequence[str] | None = DEFAULT_STATUSES,
    modes: Sequence[str] | None = None,
    levels: Sequence[str] | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """Shipments with risk scores, filtered by status, mode, level and inclusive ship-date range.

    ``scores`` holds ``shipment_id, delay_risk_score, risk_level`` (for
    example from ``score_shipments``) and is left-joined; without it, ``v``
    must already carry those columns. A missing level becomes MEDIUM.
    """
    x = v if scores is None else v.drop("delay_risk_score", "risk_level").join(
        scores.select("shipment_id", "delay_risk_score", "risk_level"), "shipment_id", "left")
    x = x.withColumn("risk_level", F.coalesce(F.col("risk_level"), F.lit("MEDIUM")))
    x = _opt_filter(x, "status", statuses)
    x = _opt_filter(x, "transport_mode", modes)
    x = _opt_filter(x, "risk_level", levels)
    if date_from is not None:
        x = x.filter(F.col("ship_date") >= F.to_date(F.lit(date_from)))
    if date_to is not None:
        x = x.filter(F.col("ship_date") <= F.to_date(F.lit(date_to)))
    return x.select(*RISK_VIEW_COLUMNS)


RISK_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def risk_level_counts(rv: DataFrame) -> DataFrame:
    """Shipments per risk level, zeros included, and a TOTAL row."""
    c = rv.agg(*[count_if(F.col("risk_level") == lvl).alias(lvl) for lvl in RISK_LEVELS],
               F.count(F.lit(1)).alias("TOTAL"))
    cells = [F.struct(F.lit(n).alias("risk_level"), F.col(n).alias("shipments")) for n in [*RISK_LEVELS, "TOTAL"]]
    return c.select(F.inline(F.array(*cells)))


def carrier_risk_ranking(rv: DataFrame) -> DataFrame:
    """Per carrier: delay rate, volume and mean risk score with band, against the mean carrier rate."""
    g = rv.filter(F.col("carrier_name").isNotNull()).groupBy("carrier_name").agg(
        pct(count_if(_delayed()), F.count(F.lit(1))).alias("rate"),
        F.count(F.lit(1)).alias("shipments"),
        F.avg("delay_risk_score").alias("avg_risk"),
    ).withColumn("delay_rate_pct", r_even("rate", 1))
    return g.select(
        "carrier_name", "delay_rate_pct", "shipments", "avg_risk",
        colour_band("delay_rate_pct", 30, 20).alias("band"),
        F.avg("delay_rate_pct").over(Window.partitionBy()).alias("mean_carrier_rate"),
        F.row_number().over(Window.orderBy("rate", "carrier_name")).alias("position"),
    )


SEARCH_COLUMNS = [
    "shipment_id", "status", "supplier_name", "product_name", "route", "transport_mode", "carrier_name",
    "ship_date", "planned_delivery_date", "delay_risk_score", "risk_level", "delay_days",
]


def search_shipments(rv: DataFrame, pattern: str, k: int = 200) -> DataFrame:
    """Case-insensitive regular-expression search over id, supplier name and route.

    Returns the ``k`` matches with the highest risk score and the total
    match count, which enters as a scalar subquery instead of a window over
    all matches.
    """
    rx = f"(?i){pattern}"
    hit = F.coalesce(F.col("shipment_id").rlike(rx), F.lit(False)) | F.coalesce(
        F.col("supplier_name").rlike(rx), F.lit(False)) | F.coalesce(F.col("route").rlike(rx), F.lit(False))
    matches = rv.filter(hit)
    total = matches.agg(F.count(F.lit(1))).scalar()
    top = matches.orderBy(F.col("delay_risk_score").desc_nulls_last(), F.col("shipment_id")).limit(k)
    return top.select(*SEARCH_COLUMNS, r_even("shipment_value_usd", 0).alias("shipment_value_usd"),
                      "disruption_cause", total.alias("matches"))


# ------------------------------------------------------------ supplier page

PERFORMANCE_BANDS = [(88, "STRATEGIC PARTNER"), (75, "PREFERRED"), (60, "APPROVED")]


def _supplier_stats(v: DataFrame) -> DataFrame:
    g = v.groupBy("supplier_id").agg(
        F.first("supplier_name").alias("supplier_name"),
        F.first("supplier_tier").alias("supplier_tier"),
        F.count(F.lit(1)).alias("shipments"),
        count_if(~_delayed()).alias("on_time"),
        count_if(_delayed()).alias("delayed"),
        F.avg(F.when(F.col("delay_days") > 0, F.col("delay_days"))).alias("pos"),
        F.sum("shipment_value_usd").alias("v"),
        F.avg(F.col("freight_cost_usd").cast("double")).alias("mean_freight"),
    )
    g = g.withColumn("delay_rate_pct", r_even(pct("delayed", "shipments"), 1))
    g = g.withColumn("otd_score", 100 - F.col("delay_rate_pct"))
    band = F.when(F.col("otd_score") >= 88, "STRATEGIC PARTNER").when(F.col("otd_score") >= 75, "PREFERRED").when(
        F.col("otd_score") >= 60, "APPROVED").otherwise("UNDER REVIEW")
    return g.select(
        "supplier_id", "supplier_name", "supplier_tier", "shipments", "on_time", "delay_rate_pct", "otd_score",
        r_even("pos", 1).alias("avg_positive_delay"),
        r_even(F.col("v").cast("double") / 1e6, 2).alias("value_m"),
        band.alias("band"), "mean_freight",
    )


def supplier_performance(v: DataFrame) -> DataFrame:
    """Dashboard supplier table: volume, on-time count, delay rate, delivery score, delay and value."""
    return _supplier_stats(v).drop("mean_freight")


def compare_suppliers(v: DataFrame, sup: DataFrame, names: Sequence[str] | None = None,
                      unknown_reliability: float = 0.7) -> DataFrame:
    """Five 0–100 axes per selected supplier: delivery, volume, freight cost, delay and contract reliability."""
    perf = _supplier_stats(v)
    everyone = Window.partitionBy()
    lo_n, hi_n = F.min("shipments").over(everyone), F.max("shipments").over(everyone)
    bounds = v.agg(F.min(F.col("freight_cost_usd").cast("double")).alias("lo"),
                   F.max(F.col("freight_cost_usd").cast("double")).alias("hi"))
    lo_f, hi_f = bounds.select("lo").scalar(), bounds.select("hi").scalar()

    def scaled(x, lo, hi):
        return F.coalesce(r_even(F.try_divide(100.0 * (x - lo), (hi - lo).cast("double")), 1), F.lit(0.0))

    rel = F.coalesce(F.col("reliability_score"), F.lit(unknown_reliability))
    x = perf.join(sup.select("supplier_id", "reliability_score"), "supplier_id", "left").select(
        "supplier_id", "supplier_name",
        F.col("otd_score").alias("delivery"),
        scaled(F.col("shipments"), lo_n, hi_n).alias("volume"),
        scaled(F.col("mean_freight"), lo_f, hi_f).alias("freight_cost_index"),
        r_even(F.greatest(F.lit(0.0), 100 - 2 * F.col("delay_rate_pct")), 1).alias("delay_axis"),
        r_even(100 * (rel - 0.5) / 0.5, 1).alias("reliability"),
        "shipments", "delay_rate_pct", "avg_positive_delay", "value_m",
    )
    return _opt_filter(x, "supplier_name", names)


def heuristic_supplier_risk(s: DataFrame, sup: DataFrame, tiers: Sequence[str] | None = None,
                            regions: Sequence[str] | None = None) -> DataFrame:
    """Model-free supplier risk score from contract reliability and delayed share."""
    g = s.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("delay_days").alias("avg_all"),
        count_if(_delayed()).alias("delayed"),
    )
    x = g.join(sup.select("supplier_id", "supplier_name", "tier", "region", "reliability_score"), "supplier_id")
    x = _opt_filter(_opt_filter(x, "tier", tiers), "region", regions)
    share = F.col("delayed") / F.col("shipments")
    return x.select(
        "supplier_id", "supplier_name", "tier", "region", "shipments",
        r_up("avg_all", 1).alias("avg_delay_all"),
        r_up(pct("delayed", "shipments"), 1).alias("delay_rate_pct"),
        r_up(100 * (1 - F.col("reliability_score")) * (1 + 0.1 * share), 1).alias("risk_score"),
    )


# ----------------------------------------------------------- inventory page

LATEST_COLUMNS = [
    "product_id", "warehouse_id", "date", "stock_level", "reorder_point", "optimal_stock_level",
    "daily_demand_units", "stock_health", "product_name", "category", "is_critical", "warehouse_name",
]


def latest_inventory(ivh: DataFrame, warehouses: Sequence[str] | None = None,
                     categories: Sequence[str] | None = None, critical_only: bool = False) -> DataFrame:
    """Each series' latest row (as a whole row) with its health class, then the page filters."""
    latest = latest_rows(ivh.select(*LATEST_COLUMNS), ["product_id", "warehouse_id"])
    x = _opt_filter(_opt_filter(latest, "warehouse_name", warehouses), "category", categories)
    if critical_only:
        x = x.filter(F.col("is_critical"))
    return x.select(*LATEST_COLUMNS)


HEALTH_CLASSES = ["Critical", "Low", "Healthy", "Overstock"]


def stock_health_counts(latest: DataFrame) -> DataFrame:
    """Series per health class, all four classes present."""
    c = latest.agg(*[count_if(F.col("stock_health") == h).alias(h) for h in HEALTH_CLASSES])
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("stock_health"), F.col(h).alias("series")) for h in HEALTH_CLASSES])))


def healthy_share_matrix(latest: DataFrame) -> DataFrame:
    """Percentage of Healthy series for every hub × category pair, 0 where a pair has none."""
    g = latest.groupBy("warehouse_name", "category").agg(
        pct(count_if(F.col("stock_health") == "Healthy"), F.count(F.lit(1))).alias("healthy_pct"))
    return grid_from_pivot(g, "warehouse_name", "category", "healthy_pct", fill=0.0).select(
        "warehouse_name", "category", F.col("healthy_pct").cast("double").alias("healthy_pct"))


def reorder_alerts(latest: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` Critical or Low series with least stock, and how many further alerts exist."""
    alerts = latest.filter(F.col("stock_health").isin("Critical", "Low"))
    more = alerts.agg(F.greatest(F.count(F.lit(1)) - k, F.lit(0)).cast("long")).scalar()
    top = alerts.orderBy(F.col("stock_level").asc_nulls_last(), "product_id", "warehouse_id").limit(k)
    return top.select("product_id", "warehouse_id", "product_name", "warehouse_name", "stock_level",
                      "reorder_point", "stock_health", more.alias("more_alerts"))


def last_rows(df: DataFrame, n: int, keys=("product_id", "warehouse_id"), order: str = "date") -> DataFrame:
    """The last ``n`` rows of each series by ``order``, with ``pos_from_end`` = 1 for the latest.

    The row-number filter plans as a per-partition group limit, so rows past
    ``n`` are dropped before the window is fully materialised.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("pos_from_end", F.row_number().over(w)).filter(F.col("pos_from_end") <= n)


def linear_stock_forecast(iv: DataFrame, fit: int = 30, horizon: int = 30, lookback: int = 180) -> DataFrame:
    """Least-squares line through each series' last ``fit`` stock rows, projected ``horizon`` days, floored at 0."""
    rows = last_rows(iv.filter(F.col("stock_level").isNotNull()), min(fit, lookback))
    x = (fit - F.col("pos_from_end")).cast("double")
    g = rows.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("stock_level").cast("double"), x).alias("b"),
        F.regr_intercept(F.col("stock_level").cast("double"), x).alias("a"),
        F.max("date").alias("last_date"),
    ).filter(F.col("n") == fit)
    h = g.select("product_id", "warehouse_id", "a", "b", "last_date",
                 F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    fc = F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (fit - 1 + F.col("h")))
    return h.select("product_id", "warehouse_id", "h", F.date_add("last_date", F.col("h")).alias("forecast_date"),
                    fc.alias("forecast")).withColumn("lower", F.col("forecast") * 0.9).withColumn(
        "upper", F.col("forecast") * 1.1)


def days_of_supply(ivh: DataFrame, lookback: int = 180, cap: int = 90, healthy_above: float = 30.0,
                   min_demand: float = 0.1) -> DataFrame:
    """Per series over its last ``lookback`` rows: latest stock and levels, mean demand, stockout days, supply."""
    rows = last_rows(ivh, lookback)
    latest = F.struct("stock_level", "reorder_point", "optimal_stock_level")
    g = rows.groupBy("product_id", "warehouse_id").agg(
        F.max_by(latest, F.col("date")).alias("l"),
        F.avg("daily_demand_units").alias("mean_demand"),
        count_if(F.col("is_stockout")).alias("stockout_days"),
    )
    supply = F.col("l.stock_level") / F.greatest(F.col("mean_demand"), F.lit(min_demand))
    return g.select(
        "product_id", "warehouse_id", F.col("l.stock_level").alias("stock_level"),
        F.col("l.reorder_point").alias("reorder_point"), F.col("l.optimal_stock_level").alias("optimal_stock_level"),
        F.col("mean_demand").cast("double").alias("mean_demand"), "stockout_days",
        F.least(F.floor(supply), F.lit(cap)).cast("int").alias("days_of_supply"),
        F.when(supply.isNull(), F.lit(None).cast("string")).when(supply > healthy_above, "Healthy")
        .otherwise("Low").alias("supply_status"),
    )


# ----------------------------------------------------------- reference SQL

EXECUTIVE_KPIS_SQL = f"""
WITH {CTE_V},
g AS (SELECT count(*) AS total_shipments,
             count(*) FILTER (WHERE status = 'Delivered' AND NOT is_delayed) AS ot,
             count(*) FILTER (WHERE status = 'Delivered') AS dl,
             avg(CASE WHEN is_delayed THEN delay_days END) AS late,
             CAST(sum(shipment_value_usd) AS DOUBLE) AS tv,
             CAST(sum(CASE WHEN is_delayed THEN shipment_value_usd END) AS DOUBLE) AS rv,
             count(*) FILTER (WHERE status = 'Cancelled') AS cx, count(disruption_cause) AS caused,
             count(*) FILTER (WHERE status = 'In Transit' AND is_delayed) AS active_alerts FROM V),
h AS (SELECT *, coalesce({q.re(q.pct("ot", "dl"), 1)}, 0.0) AS otd_rate FROM g)
SELECT total_shipments, otd_rate, coalesce({q.re("late", 1)}, 0.0) AS avg_delay,
       {q.re("coalesce(tv, 0) / 1e6", 1)} AS total_value_m, {q.re("coalesce(rv, 0) / 1e6", 1)} AS at_risk_m,
       coalesce({q.re(q.pct("coalesce(rv, 0)", "tv"), 1)}, 0.0) AS at_risk_share,
       coalesce({q.re(q.pct("cx", "total_shipments"), 2)}, 0.0) AS cancellation_pct,
       coalesce({q.re(q.pct("caused", "total_shipments"), 1)}, 0.0) AS cause_pct,
       active_alerts, otd_rate >= 85 AS otd_target_met
FROM h
"""

MONTHLY_OTD_TREND_SQL = f"""
WITH {CTE_V},
g AS (SELECT year_month, count(*) AS deliveries, 100.0 * count(*) FILTER (WHERE NOT is_delayed) / count(*) AS otd_pct
      FROM V WHERE status = 'Delivered' GROUP BY 1)
SELECT year_month, deliveries, otd_pct,
       avg(otd_pct) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       otd_pct >= 85 AS above_target FROM g
"""

DISRUPTION_TIMELINE_SQL = f"""
WITH {CTE_E}
SELECT event_id, event_name, event_type, start_date, end_date, severity_score,
       CASE WHEN severity_score >= 8 THEN 'danger' WHEN severity_score >= 5 THEN 'warning' ELSE 'success' END AS band,
       CAST(row_number() OVER (ORDER BY severity_score DESC, event_id) AS INTEGER) AS position
FROM E
"""

REGION_ROUTE_MATRIX_SQL = f"""
WITH {CTE_V},
g AS (SELECT origin_region, destination_region, {q.re(q.pct("count(*) FILTER (WHERE is_delayed)", "count(*)"), 1)} AS rate
      FROM V GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT o.origin_region, d.destination_region, coalesce(g.rate, 0.0) AS delay_rate_pct
FROM (SELECT DISTINCT origin_region FROM g) o CROSS JOIN (SELECT DISTINCT destination_region FROM g) d
LEFT JOIN g ON g.origin_region = o.origin_region AND g.destination_region = d.destination_region
"""

_RV = f"""{CTE_V},
RV0 AS (SELECT *, {q.r("least(1.0, (1 - coalesce(reliability_score, 0.8)) * CASE WHEN disruption_cause IS NOT NULL THEN 2 ELSE 1 END)", 3)} AS p FROM V),
RV AS (SELECT shipment_id, status, transport_mode, carrier_name, supplier_name, product_name, route, ship_date,
              planned_delivery_date, delay_days, is_delayed, shipment_value_usd, disruption_cause,
              {q.r("100 * p", 1)} AS delay_risk_score,
              CASE WHEN p > 0.6 THEN 'CRITICAL' WHEN p > 0.4 THEN 'HIGH' WHEN p > 0.25 THEN 'MEDIUM'
                   WHEN p > 0 THEN 'LOW' ELSE 'MEDIUM' END AS risk_level
       FROM RV0 WHERE status IN ('Delivered', 'Delayed', 'In Transit'))"""

SHIPMENT_RISK_VIEW_SQL = f"WITH {_RV} SELECT * FROM RV"

RISK_LEVEL_COUNTS_SQL = f"""
WITH {_RV}
SELECT l.risk_level, (SELECT count(*) FROM RV WHERE RV.risk_level = l.risk_level) AS shipments
FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')) l(risk_level)
UNION ALL SELECT 'TOTAL', count(*) FROM RV
"""

CARRIER_RISK_RANKING_SQL = f"""
WITH {_RV},
g AS (SELECT carrier_name, 100.0 * count(*) FILTER (WHERE is_delayed) / count(*) AS rate, count(*) AS shipments,
             avg(delay_risk_score) AS avg_risk FROM RV WHERE carrier_name IS NOT NULL GROUP BY 1),
h AS (SELECT *, {q.re("rate", 1)} AS delay_rate_pct FROM g)
SELECT carrier_name, delay_rate_pct, shipments, avg_risk,
       CASE WHEN delay_rate_pct > 30 THEN 'danger' WHEN delay_rate_pct > 20 THEN 'warning' ELSE 'success' END AS band,
       avg(delay_rate_pct) OVER () AS mean_carrier_rate,
       CAST(row_number() OVER (ORDER BY rate, carrier_name) AS INTEGER) AS position
FROM h
"""

SEARCH_SHIPMENTS_SQL = f"""
WITH {_RV},
m AS (SELECT * FROM RV WHERE coalesce(regexp_matches(shipment_id, 'asia.*europe', 'i'), false)
                          OR coalesce(regexp_matches(supplier_name, 'asia.*europe', 'i'), false)
                          OR coalesce(regexp_matches(route, 'asia.*europe', 'i'), false))
SELECT shipment_id, status, supplier_name, product_name, route, transport_mode, carrier_name, ship_date,
       planned_delivery_date, delay_risk_score, risk_level, delay_days, {q.re("shipment_value_usd", 0)} AS shipment_value_usd,
       disruption_cause, (SELECT count(*) FROM m) AS matches
FROM m ORDER BY delay_risk_score DESC NULLS LAST, shipment_id LIMIT 200
"""

SUPPLIER_PERFORMANCE_SQL = f"""
WITH {CTE_V},
g AS (SELECT supplier_id, first(supplier_name) AS supplier_name, first(supplier_tier) AS supplier_tier, count(*) AS shipments,
             count(*) FILTER (WHERE NOT is_delayed) AS on_time,
             {q.re(q.pct("count(*) FILTER (WHERE is_delayed)", "count(*)"), 1)} AS delay_rate_pct,
             {q.re("avg(CASE WHEN delay_days > 0 THEN delay_days END)", 1)} AS avg_positive_delay,
             {q.re("sum(shipment_value_usd) / 1e6", 2)} AS value_m
      FROM V GROUP BY 1)
SELECT supplier_id, supplier_name, supplier_tier, shipments, on_time, delay_rate_pct, 100 - delay_rate_pct AS otd_score,
       avg_positive_delay, value_m,
       CASE WHEN 100 - delay_rate_pct >= 88 THEN 'STRATEGIC PARTNER' WHEN 100 - delay_rate_pct >= 75 THEN 'PREFERRED'
            WHEN 100 - delay_rate_pct >= 60 THEN 'APPROVED' ELSE 'UNDER REVIEW' END AS band
FROM g
"""

HEURISTIC_SUPPLIER_RISK_SQL = f"""
WITH {CTE_S},
g AS (SELECT s.supplier_id, sp.supplier_name, sp.tier, sp.region, sp.reliability_score, count(*) AS shipments,
             avg(delay_days) AS avg_all, count(*) FILTER (WHERE is_delayed) AS delayed
      FROM S s JOIN dim_suppliers sp ON sp.supplier_id = s.supplier_id GROUP BY 1, 2, 3, 4, 5)
SELECT supplier_id, supplier_name, tier, region, shipments, {q.r("avg_all", 1)} AS avg_delay_all,
       {q.r(q.pct("delayed", "shipments"), 1)} AS delay_rate_pct,
       {q.r("100 * (1 - reliability_score) * (1 + 0.1 * delayed / shipments)", 1)} AS risk_score
FROM g
"""

COMPARE_SUPPLIERS_SQL = f"""
WITH {CTE_V},
g AS (SELECT supplier_id, first(supplier_name) AS supplier_name, count(*) AS shipments,
             {q.re(q.pct("count(*) FILTER (WHERE is_delayed)", "count(*)"), 1)} AS delay_rate_pct,
             {q.re("avg(CASE WHEN delay_days > 0 THEN delay_days END)", 1)} AS avg_positive_delay,
             {q.re("sum(shipment_value_usd) / 1e6", 2)} AS value_m, avg(CAST(freight_cost_usd AS DOUBLE)) AS mf
      FROM V GROUP BY 1),
b AS (SELECT min(CAST(freight_cost_usd AS DOUBLE)) AS lo, max(CAST(freight_cost_usd AS DOUBLE)) AS hi FROM V)
SELECT g.supplier_id, g.supplier_name, 100 - delay_rate_pct AS delivery,
       coalesce({q.re("100.0 * (shipments - min(shipments) OVER ()) / NULLIF(max(shipments) OVER () - min(shipments) OVER (), 0)", 1)}, 0.0) AS volume,
       coalesce({q.re("100.0 * (mf - b.lo) / NULLIF(b.hi - b.lo, 0)", 1)}, 0.0) AS freight_cost_index,
       {q.re("greatest(0.0, 100 - 2 * delay_rate_pct)", 1)} AS delay_axis,
       {q.re("100 * (coalesce(sp.reliability_score, 0.7) - 0.5) / 0.5", 1)} AS reliability,
       shipments, delay_rate_pct, avg_positive_delay, value_m
FROM g CROSS JOIN b LEFT JOIN dim_suppliers sp ON sp.supplier_id = g.supplier_id
"""

_L = f"""{CTE_H},
L AS (SELECT h.product_id, h.warehouse_id, h.date, h.stock_level, h.reorder_point, h.optimal_stock_level,
             h.daily_demand_units, h.stock_health, p.product_name, p.category, p.is_critical, w.name AS warehouse_name
      FROM H h JOIN dim_products p ON p.product_id = h.product_id JOIN dim_warehouses w ON w.warehouse_id = h.warehouse_id
      QUALIFY row_number() OVER (PARTITION BY h.product_id, h.warehouse_id ORDER BY h.date DESC) = 1)"""

LATEST_INVENTORY_SQL = f"WITH {_L} SELECT * FROM L"

STOCK_HEALTH_COUNTS_SQL = f"""
WITH {_L}
SELECT c.stock_health, (SELECT count(*) FROM L WHERE L.stock_health = c.stock_health) AS series
FROM (VALUES ('Critical'), ('Low'), ('Healthy'), ('Overstock')) c(stock_health)
"""

HEALTHY_SHARE_MATRIX_SQL = f"""
WITH {_L},
g AS (SELECT warehouse_name, category, 100.0 * count(*) FILTER (WHERE stock_health = 'Healthy') / count(*) AS pct FROM L GROUP BY 1, 2)
SELECT w.warehouse_name, c.category, coalesce(g.pct, 0.0) AS healthy_pct
FROM (SELECT DISTINCT warehouse_name FROM L) w CROSS JOIN (SELECT DISTINCT category FROM L) c
LEFT JOIN g ON g.warehouse_name = w.warehouse_name AND g.category = c.category
"""

REORDER_ALERTS_SQL = f"""
WITH {_L},
a AS (SELECT * FROM L WHERE stock_health IN ('Critical', 'Low'))
SELECT product_id, warehouse_id, product_name, warehouse_name, stock_level, reorder_point, stock_health,
       CAST(greatest((SELECT count(*) FROM a) - 8, 0) AS BIGINT) AS more_alerts
FROM a ORDER BY stock_level NULLS LAST, product_id, warehouse_id LIMIT 8
"""

_IV_H = f"""{CTE_H},
IVH AS (SELECT h.* FROM H h JOIN dim_products p ON p.product_id = h.product_id
        JOIN dim_warehouses w ON w.warehouse_id = h.warehouse_id)"""

LINEAR_STOCK_FORECAST_SQL = f"""
WITH {_IV_H},
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC) AS k
      FROM IVH WHERE stock_level IS NOT NULL),
f AS (SELECT product_id, warehouse_id, count(*) AS n, regr_slope(stock_level, 30 - k) AS b,
             regr_intercept(stock_level, 30 - k) AS a, max(date) AS last_date
      FROM r WHERE k <= 30 GROUP BY 1, 2 HAVING count(*) = 30)
SELECT product_id, warehouse_id, CAST(h.range AS INTEGER) AS h, CAST(last_date + CAST(h.range AS INTEGER) AS DATE) AS forecast_date,
       greatest(0.0, a + b * (29 + h.range)) AS forecast, 0.9 * greatest(0.0, a + b * (29 + h.range)) AS lower,
       1.1 * greatest(0.0, a + b * (29 + h.range)) AS upper
FROM f, range(1, 31) h
"""

DAYS_OF_SUPPLY_SQL = f"""
WITH {_IV_H},
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC) AS k FROM IVH),
g AS (SELECT product_id, warehouse_id, max_by(stock_level, date) AS stock_level, max_by(reorder_point, date) AS reorder_point,
             max_by(optimal_stock_level, date) AS optimal_stock_level, avg(daily_demand_units) AS mean_demand,
             count(*) FILTER (WHERE is_stockout) AS stockout_days
      FROM r WHERE k <= 180 GROUP BY 1, 2)
SELECT product_id, warehouse_id, stock_level, reorder_point, optimal_stock_level, CAST(mean_demand AS DOUBLE) AS mean_demand,
       stockout_days, CAST(least(floor(stock_level / greatest(mean_demand, 0.1)), 90) AS INTEGER) AS days_of_supply,
       CASE WHEN stock_level IS NULL THEN NULL WHEN stock_level / greatest(mean_demand, 0.1) > 30 THEN 'Healthy' ELSE 'Low' END AS supply_status
FROM g
"""

GROUPED_HISTOGRAMS_SQL = f"""
WITH {_RV},
X AS (SELECT 'reliability_by_tier' AS series, tier AS grp, CAST(reliability_score AS DOUBLE) AS x, 10 AS bins
      FROM dim_suppliers WHERE tier IN ('Tier 1', 'Tier 2', 'Tier 3')
      UNION ALL SELECT 'risk_by_level', risk_level, delay_risk_score, 20 FROM RV),
Y AS (SELECT * FROM X WHERE x IS NOT NULL AND NOT isnan(x)),
B AS (SELECT series, grp, bins, CASE WHEN bins = 20 THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN bins = 20 THEN 100.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM Y GROUP BY 1, 2, 3),
G AS (SELECT *, lo + (bin - 1) * (hi - lo) / bins AS lower, lo + bin * (hi - lo) / bins AS upper
      FROM (SELECT *, CAST(unnest(range(1, bins + 1)) AS INTEGER) AS bin FROM B))
SELECT G.series, G.grp AS "group", G.bin, G.lower, G.upper, count(Y.x) AS count
FROM G LEFT JOIN Y ON Y.series = G.series AND Y.grp = G.grp
  AND (G.bin = 1 OR Y.x >= G.lower - 1e-9) AND (G.bin = G.bins OR Y.x < G.upper - 1e-9)
GROUP BY ALL
"""
