"""Feature rows for the models: delay classifier, severity regression, stock forecaster, supplier risk.

Every feature is a column expression over the denormalised views, so
building features is one pass of whole-stage generated code after the view's
joins. Time-series features use windows partitioned by stock series, whose
length is bounded by the date span, never by the size of a product or hub.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions import sqltext as q
from cargoscope.functions.metrics import r_even
from cargoscope.functions.quantiles import grouped_percentile
from cargoscope.operators.clean import CTE_S
from cargoscope.operators.views import CTE_V

# Hub regions whose routes count as hotspots.
HOTSPOT_REGIONS = ["Asia-Pacific", "Middle East"]
TRAINABLE_STATUSES = ["Delivered", "Delayed", "Lost"]

DELAY_CATEGORICAL = ["transport_mode", "product_category", "origin_region", "destination_region", "supplier_region"]
DELAY_NUMERIC = [
    "quantity_units", "shipment_value_usd", "freight_cost_usd", "planned_transit_days", "supplier_reliability",
    "supplier_lead_time", "unit_weight_kg", "ship_month", "ship_quarter", "ship_dow", "route_crosses_hotspot",
    "is_cross_region", "value_per_kg", "freight_cost_ratio", "is_high_season", "supplier_tier_num",
    "in_disruption_window", "product_is_critical", "ship_is_weekend",
]

SEVERITY_CATEGORICAL = ["transport_mode", "supplier_region", "origin_region", "destination_region", "category"]
SEVERITY_NUMERIC = [
    "supplier_tier_num", "reliability_score", "planned_transit_days", "quantity_units", "shipment_value_usd",
    "freight_cost_usd", "freight_per_day", "unit_weight_kg", "has_disruption", "is_cross_region",
    "is_high_risk_route", "ship_month", "ship_quarter", "product_is_critical",
]

FORECAST_NUMERIC = [
    "stock_level", "stock_lag_1d", "stock_lag_3d", "stock_lag_7d", "stock_lag_14d", "stock_lag_30d",
    "rolling_mean_7d", "rolling_mean_30d", "rolling_std_7d", "rolling_demand_7d", "stock_trend",
    "stock_to_optimal_ratio", "days_to_reorder", "daily_demand_units", "daily_receipt_units",
    "optimal_stock_level", "reorder_point", "lead_time_days", "day_of_week", "day_of_month", "month",
    "is_month_end", "is_critical",
]
FORECAST_CATEGORICAL = ["category", "region"]

# Extra view columns the shipment features need.
VIEW_EXTRA = ["reliability_score", "avg_lead_time_days", "unit_weight_kg", "planned_transit_days"]


def flag(cond: Column) -> Column:
    """1/0 of a condition; NULL stays NULL."""
    return F.when(cond, F.lit(1)).when(~cond, F.lit(0))


def nonzero(col: Column) -> Column:
    """The value, with zero replaced by 1 (a zero divisor counts as 1)."""
    return F.when(col == 0, F.lit(1.0)).otherwise(col.cast("double"))


def at_most(col: Column, cap: float) -> Column:
    """``min(col, cap)`` that keeps NULL as NULL (``least`` would skip it)."""
    return F.when(col > cap, F.lit(cap)).otherwise(col)


def tier_number(col: str = "supplier_tier") -> Column:
    """The digit of Tier 1 to Tier 3; NULL for anything else."""
    return F.when(F.col(col).isin("Tier 1", "Tier 2", "Tier 3"), F.substring(F.col(col), 6, 1).cast("int"))


def _route_flags() -> dict[str, Column]:
    o, d = F.col("origin_region"), F.col("destination_region")
    return {
        "hotspot": flag(o.isin(*HOTSPOT_REGIONS) | d.isin(*HOTSPOT_REGIONS)),
        "cross": flag(o != d),
    }


def delay_feature_columns(v: DataFrame) -> DataFrame:
    """The classifier's 24 features (before the value-per-kg cap) for every row of the view."""
    rf = _route_flags()
    value = F.col("shipment_value_usd").cast("double")
    return v.select(
        "shipment_id",
        F.col("is_delayed").cast("int").alias("label"),
        "transport_mode",
        F.col("category").alias("product_category"),
        "origin_region", "destination_region", "supplier_region",
        F.col("quantity_units").cast("double").alias("quantity_units"),
        value.alias("shipment_value_usd"),
        F.col("freight_cost_usd").cast("double").alias("freight_cost_usd"),
        F.col("planned_transit_days").cast("double").alias("planned_transit_days"),
        F.col("reliability_score").cast("double").alias("supplier_reliability"),
        F.col("avg_lead_time_days").cast("double").alias("supplier_lead_time"),
        F.col("unit_weight_kg").cast("double").alias("unit_weight_kg"),
        F.month("ship_date").alias("ship_month"),
        F.quarter("ship_date").alias("ship_quarter"),
        F.weekday("ship_date").alias("ship_dow"),
        rf["hotspot"].alias("route_crosses_hotspot"),
        rf["cross"].alias("is_cross_region"),
        (value / nonzero(F.col("unit_weight_kg") * F.col("quantity_units"))).alias("value_per_kg"),
        at_most(F.col("freight_cost_usd").cast("double") / nonzero(value), 5.0).alias("freight_cost_ratio"),
        flag(F.quarter("ship_date").isin(1, 4)).alias("is_high_season"),
        tier_number().alias("supplier_tier_num"),
        flag(F.col("disruption_cause").isNotNull()).alias("in_disruption_window"),
        flag(F.col("is_critical")).alias("product_is_critical"),
        flag(F.weekday("ship_date") >= 5).alias("ship_is_weekend"),
        "ship_date", "status",
    )


def value_cap(rows: DataFrame) -> float | None:
    """The 99th percentile of shipment value over ``rows`` (exact, linearly interpolated)."""
    return grouped_percentile(rows, [], "shipment_value_usd", 0.99, "_cap").first()["_cap"]


def cap_value_per_kg(rows: DataFrame, cap: float | None) -> DataFrame:
    """Value per kg capped at ``cap``."""
    if cap is None:
        return rows
    return rows.withColumn("value_per_kg", at_most(F.col("value_per_kg"), float(cap)))


def delay_features(v: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of trainable shipments (Delivered, Delayed, Lost) with the delay label."""
    rows = delay_feature_columns(v).filter(F.col("status").isin(*TRAINABLE_STATUSES))
    rows = cap_value_per_kg(rows, value_cap(rows))
    return rows.select("shipment_id", "label", *DELAY_CATEGORICAL, *DELAY_NUMERIC, *keep)


def severity_feature_columns(v: DataFrame) -> DataFrame:
    """The severity model's features for every row of the view; label is delay days."""
    rf = _route_flags()
    return v.select(
        "shipment_id",
        F.col("delay_days").cast("int").alias("label"),
        "transport_mode", "supplier_region", "origin_region", "destination_region", "category",
        tier_number().alias("supplier_tier_num"),
        F.col("reliability_score").cast("double").alias("reliability_score"),
        F.col("planned_transit_days").cast("int").alias("planned_transit_days"),
        F.col("quantity_units").cast("int").alias("quantity_units"),
        F.col("shipment_value_usd").cast("double").alias("shipment_value_usd"),
        F.col("freight_cost_usd").cast("double").alias("freight_cost_usd"),
        (F.col("freight_cost_usd").cast("double") / nonzero(F.col("planned_transit_days"))).alias("freight_per_day"),
        F.col("unit_weight_kg").cast("double").alias("unit_weight_kg"),
        flag(F.col("disruption_cause").isNotNull()).alias("has_disruption"),
        rf["cross"].alias("is_cross_region"),
        rf["hotspot"].alias("is_high_risk_route"),
        F.month("ship_date").alias("ship_month"),
        F.quarter("ship_date").alias("ship_quarter"),
        flag(F.col("is_critical")).alias("product_is_critical"),
        "status", "is_delayed", "delay_days",
    )


def severity_features(v: DataFrame) -> DataFrame:
    """Delivered late shipments with positive delay, with the severity features and label."""
    rows = severity_feature_columns(v).filter(
        (F.col("status") == "Delivered") & F.col("is_delayed") & (F.col("delay_days") > 0))
    return rows.select("shipment_id", "label", *SEVERITY_CATEGORICAL, *SEVERITY_NUMERIC)


def inventory_ts_features(iv: DataFrame, min_rows: int = 60, horizon: int = 30) -> DataFrame:
    """Lag, rolling, calendar and level features per stock row, with stock ``horizon`` rows ahead.

    Offsets count rows of the series ordered by date. Series with fewer than
    ``min_rows`` rows, and rows with an incomplete window or any NULL, are left out.
    """
    series = ["product_id", "warehouse_id"]
    w = Window.partitionBy(*series).orderBy("date")
    x = iv.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_rows", F.count(F.lit(1)).over(Window.partitionBy(*series)))
    stock = F.col("stock_level")
    prev7 = w.rowsBetween(-7, -1)
    prev30 = w.rowsBetween(-30, -1)
    # Least-squares slope over the seven previous rows at positions 0..6:
    # sum((i - 3)·y) / 28, with i = pos_j − pos + 7.
    slope = (F.sum(F.col("_pos") * stock).over(prev7) - (F.col("_pos") - 4) * F.sum(stock).over(prev7)) / F.lit(28.0)
    feats = x.select(
        *series, "date", "stock_level",
        *[F.lag(stock, k).over(w).alias(f"stock_lag_{k}d") for k in (1, 3, 7, 14, 30)],
        F.when(F.count(stock).over(prev7) == 7, F.avg(stock).over(prev7)).alias("rolling_mean_7d"),
        F.when(F.count(stock).over(prev30) == 30, F.avg(stock).over(prev30)).alias("rolling_mean_30d"),
        F.when(F.count(stock).over(prev7) == 7, F.stddev_samp(stock).over(prev7)).alias("rolling_std_7d"),
        F.when(F.count("daily_demand_units").over(prev7) == 7,
               F.avg("daily_demand_units").over(prev7)).alias("rolling_demand_7d"),
        F.when(F.count(stock).over(prev7) == 7, slope).alias("stock_trend"),
        (stock / nonzero(F.col("optimal_stock_level"))).alias("stock_to_optimal_ratio"),
        F.greatest((stock - F.col("reorder_point")) / nonzero(F.col("daily_demand_units")),
                   F.lit(0.0)).alias("days_to_reorder"),
        "daily_demand_units", "daily_receipt_units", "optimal_stock_level", "reorder_point", "lead_time_days",
        F.weekday("date").alias("day_of_week"),
        F.dayofmonth("date").alias("day_of_month"),
        F.month("date").alias("month"),
        flag(F.dayofmonth("date") >= 25).alias("is_month_end"),
        flag(F.col("is_critical")).alias("is_critical"),
        "category", "region",
        F.lead(stock, horizon).over(w).alias(f"target_{horizon}"),
        "_rows",
    )
    out = feats.filter(F.col("_rows") >= min_rows).drop("_rows")
    return out.dropna()


def supplier_risk_features(s: DataFrame, sup: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per-supplier risk inputs over finished shipments (status other than In Transit)."""
    rows = s.filter(F.col("status") != "In Transit").join(
        sup.select("supplier_id", "supplier_name", "tier", "region", "avg_lead_time_days", "reliability_score"),
        "supplier_id")
    g = rows.groupBy("supplier_id", "supplier_name", "tier", "region", "avg_lead_time_days", "reliability_score").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.avg(F.col("is_delayed").cast("double")).alias("delay_rate"),
        F.avg(F.col("disruption_cause").isNotNull().cast("double")).alias("disruption_rate"),
        F.avg((F.col("status") == "Cancelled").cast("double")).alias("cancellation_rate"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        (F.max("delay_days") - F.min("delay_days")).alias("delay_range"),
        F.avg(F.col("shipment_value_usd").cast("double")).alias("avg_shipment_value"),
        F.avg(F.col("freight_cost_usd").cast("double")).alias("avg_freight_cost"),
    ).filter(F.col("total_shipments") >= min_rows)
    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0))

    return g.select(
        "supplier_id", "supplier_name", "tier", "region", "total_shipments",
        z(r_even("delay_rate", 4)).alias("delay_rate"),
        z(r_even("disruption_rate", 4)).alias("disruption_rate"),
        z(r_even("cancellation_rate", 4)).alias("cancellation_rate"),
        z(r_even("avg_delay_days", 2)).alias("avg_delay_days"),
        z(F.col("max_delay_days")).cast("int").alias("max_delay_days"),
        z(F.col("delay_range")).cast("int").alias("delay_range"),
        z(r_even("avg_shipment_value", 2)).alias("avg_shipment_value"),
        z(r_even("avg_freight_cost", 2)).alias("avg_freight_cost"),
        z(F.col("avg_lead_time_days")).cast("int").alias("avg_lead_time_days"),
        z(1 - F.col("reliability_score").cast("double")).alias("unreliability"),
    )


# ----------------------------------------------------------- reference SQL

def _flag_sql(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1 WHEN NOT ({cond}) THEN 0 END"


def _nonzero_sql(expr: str) -> str:
    return f"CASE WHEN ({expr}) = 0 THEN 1.0 ELSE CAST(({expr}) AS DOUBLE) END"


_HOT = ", ".join(f"'{r}'" for r in HOTSPOT_REGIONS)
_TRAINABLE = ", ".join(f"'{s}'" for s in TRAINABLE_STATUSES)

# DF: delay feature rows with their ship date, as DuckDB statements over the raw tables.
CTE_DF = f"""
T AS (
  SELECT v.*, s2.planned_transit_days, sp2.avg_lead_time_days FROM V v
  JOIN S s2 ON s2.shipment_id = v.shipment_id
  JOIN dim_suppliers sp2 ON sp2.supplier_id = v.supplier_id
  WHERE v.status IN ({_TRAINABLE})
),
CAP AS (SELECT quantile_cont(CAST(shipment_value_usd AS DOUBLE), 0.99) AS cap FROM T),
DF0 AS (
  SELECT shipment_id, CAST(is_delayed AS INTEGER) AS label, transport_mode, category AS product_category,
         origin_region, destination_region, supplier_region,
         CAST(quantity_units AS DOUBLE) AS quantity_units, CAST(shipment_value_usd AS DOUBLE) AS shipment_value_usd,
         CAST(freight_cost_usd AS DOUBLE) AS freight_cost_usd,
         CAST(planned_transit_days AS DOUBLE) AS planned_transit_days,
         CAST(reliability_score AS DOUBLE) AS supplier_reliability,
         CAST(avg_lead_time_days AS DOUBLE) AS supplier_lead_time, CAST(unit_weight_kg AS DOUBLE) AS unit_weight_kg,
         CAST(month(ship_date) AS INTEGER) AS ship_month, CAST(quarter(ship_date) AS INTEGER) AS ship_quarter,
         CAST(isodow(ship_date) - 1 AS INTEGER) AS ship_dow,
         {_flag_sql(f"origin_region IN ({_HOT}) OR destination_region IN ({_HOT})")} AS route_crosses_hotspot,
         {_flag_sql("origin_region <> destination_region")} AS is_cross_region,
         CAST(shipment_value_usd AS DOUBLE) / {_nonzero_sql("unit_weight_kg * quantity_units")} AS vpk,
         CAST(freight_cost_usd AS DOUBLE) / {_nonzero_sql("shipment_value_usd")} AS fcr,
         {_flag_sql("quarter(ship_date) IN (1, 4)")} AS is_high_season,
         CASE WHEN supplier_tier IN ('Tier 1', 'Tier 2', 'Tier 3')
              THEN CAST(substr(supplier_tier, 6, 1) AS INTEGER) END AS supplier_tier_num,
         {_flag_sql("disruption_cause IS NOT NULL")} AS in_disruption_window,
         {_flag_sql("is_critical")} AS product_is_critical,
         {_flag_sql("isodow(ship_date) >= 6")} AS ship_is_weekend,
         ship_date
  FROM T
),
DF AS (
  SELECT shipment_id, label, {", ".join(DELAY_CATEGORICAL)},
         {", ".join(c if c not in ("value_per_kg", "freight_cost_ratio") else
                    ("CASE WHEN vpk > (SELECT cap FROM CAP) THEN (SELECT cap FROM CAP) ELSE vpk END AS value_per_kg"
                     if c == "value_per_kg" else "CASE WHEN fcr > 5.0 THEN 5.0 ELSE fcr END AS freight_cost_ratio")
                    for c in DELAY_NUMERIC)},
         ship_date
  FROM DF0
)"""

SUPPLIER_RISK_FEATURES_BODY = """
R AS (
  SELECT s.*, d.supplier_name, d.tier, d.region, d.avg_lead_time_days, d.reliability_score
  FROM S s JOIN dim_suppliers d ON d.supplier_id = s.supplier_id WHERE s.status <> 'In Transit'
),
G AS (
  SELECT supplier_id, supplier_name, tier, region, avg_lead_time_days, reliability_score,
         count(*) AS total_shipments,
         avg(CAST(is_delayed AS DOUBLE)) AS delay_rate,
         avg(CASE WHEN disruption_cause IS NOT NULL THEN 1.0 ELSE 0.0 END) AS disruption_rate,
         avg(CASE WHEN status = 'Cancelled' THEN 1.0 ELSE 0.0 END) AS cancellation_rate,
         avg(delay_days) AS avg_delay_days, max(delay_days) AS max_delay_days,
         max(delay_days) - min(delay_days) AS delay_range,
         avg(CAST(shipment_value_usd AS DOUBLE)) AS avg_shipment_value,
         avg(CAST(freight_cost_usd AS DOUBLE)) AS avg_freight_cost
  FROM R GROUP BY ALL HAVING count(*) >= 3
),
SRF AS (
  SELECT supplier_id, supplier_name, tier, region, total_shipments,
         coalesce({re_delay}, 0) AS delay_rate, coalesce({re_disr}, 0) AS disruption_rate,
         coalesce({re_canc}, 0) AS cancellation_rate, coalesce({re_avgd}, 0) AS avg_delay_days,
         CAST(coalesce(max_delay_days, 0) AS INTEGER) AS max_delay_days,
         CAST(coalesce(delay_range, 0) AS INTEGER) AS delay_range,
         coalesce({re_val}, 0) AS avg_shipment_value, coalesce({re_fr}, 0) AS avg_freight_cost,
         CAST(coalesce(avg_lead_time_days, 0) AS INTEGER) AS avg_lead_time_days,
         coalesce(1 - CAST(reliability_score AS DOUBLE), 0) AS unreliability
  FROM G
)"""

SUPPLIER_RISK_FEATURES_BODY = SUPPLIER_RISK_FEATURES_BODY.format(
    re_delay=q.re("delay_rate", 4), re_disr=q.re("disruption_rate", 4), re_canc=q.re("cancellation_rate", 4),
    re_avgd=q.re("avg_delay_days", 2), re_val=q.re("avg_shipment_value", 2), re_fr=q.re("avg_freight_cost", 2))
CTE_SRF = f"{CTE_S},{SUPPLIER_RISK_FEATURES_BODY}"

DELAY_FEATURES_SQL = f"WITH {CTE_V},{CTE_DF} SELECT * EXCLUDE (ship_date) FROM DF"
SUPPLIER_RISK_FEATURES_SQL = f"WITH {CTE_SRF} SELECT * FROM SRF"


def _ts_sql() -> str:
    from cargoscope.operators.views import CTE_IV

    w = "PARTITION BY product_id, warehouse_id ORDER BY date"
    p7 = f"({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    p30 = f"({w} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"
    full7 = f"count(stock_level) OVER {p7} = 7"
    cols = ["product_id", "warehouse_id", "date", *FORECAST_NUMERIC, *FORECAST_CATEGORICAL, "target_30"]
    lags = ",\n         ".join(f"lag(stock_level, {k}) OVER ({w}) AS stock_lag_{k}d" for k in (1, 3, 7, 14, 30))
    return f"""WITH {CTE_IV},
X AS (SELECT *, row_number() OVER ({w}) AS pos, count(*) OVER (PARTITION BY product_id, warehouse_id) AS n FROM IV),
F AS (
  SELECT product_id, warehouse_id, date, stock_level,
         {lags},
         CASE WHEN {full7} THEN avg(stock_level) OVER {p7} END AS rolling_mean_7d,
         CASE WHEN count(stock_level) OVER {p30} = 30 THEN avg(stock_level) OVER {p30} END AS rolling_mean_30d,
         CASE WHEN {full7} THEN stddev_samp(stock_level) OVER {p7} END AS rolling_std_7d,
         CASE WHEN count(daily_demand_units) OVER {p7} = 7 THEN avg(daily_demand_units) OVER {p7} END
           AS rolling_demand_7d,
         CASE WHEN {full7} THEN regr_slope(stock_level, pos) OVER {p7} END AS stock_trend,
         stock_level / {_nonzero_sql("optimal_stock_level")} AS stock_to_optimal_ratio,
         greatest((stock_level - reorder_point) / {_nonzero_sql("daily_demand_units")}, 0.0) AS days_to_reorder,
         daily_demand_units, daily_receipt_units, optimal_stock_level, reorder_point, lead_time_days,
         CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day_of_month,
         CAST(month(date) AS INTEGER) AS month, {_flag_sql("day(date) >= 25")} AS is_month_end,
         {_flag_sql("is_critical")} AS is_critical, category, region,
         lead(stock_level, 30) OVER ({w}) AS target_30, n
  FROM X
)
SELECT {", ".join(cols)} FROM F
WHERE n >= 60 AND {" AND ".join(f"{c} IS NOT NULL" for c in cols)}"""


INVENTORY_TS_FEATURES_SQL = _ts_sql()
