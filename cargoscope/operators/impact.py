"""Financial impact: yearly cost-model inputs from the facts, then cost and ROI formulas as columns.

``impact_inputs`` is the only step that reads the facts: one aggregation of
the shipment view per year, one of stock value per day then per year, and
one count of stockout streak starts per year. The three are tiny (a row per
year) and are joined on the year. Every later step is a projection over that
handful of rows, so the formulas cost nothing at any scale; their rates are
keyword parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions import sqltext as q
from cargoscope.functions.metrics import count_if
from cargoscope.operators.clean import INVENTORY_CLEAN_SQL
from cargoscope.operators.derive import H_SELECT, SERIES, classify_stock_health, series_window
from cargoscope.operators.kpis import SUPPLIER_SCORECARD_SQL
from cargoscope.operators.scoring import standin_probability
from cargoscope.operators.views import CTE_V

SCENARIOS = [("conservative", 0.60), ("base", 1.00), ("optimistic", 1.45)]


def _dsum(col) -> F.Column:
    """Exact decimal sum, then a double."""
    return F.sum(col).cast("double")


def stockout_starts(i: DataFrame, prod: DataFrame, wh: DataFrame) -> DataFrame:
    """The first row of every stockout streak (a run of consecutive stockout rows of a series)."""
    h = classify_stock_health(i)
    out = F.coalesce(F.col("is_stockout"), F.lit(False))
    w = series_window()
    starts = h.select(*SERIES, "date", (out & ~F.coalesce(F.lag(out).over(w), F.lit(False))).alias("start"))
    starts = starts.filter("start").join(prod.select("product_id"), "product_id").join(
        wh.select("warehouse_id"), "warehouse_id")
    return starts.select(*SERIES, "date")


def impact_inputs(v: DataFrame, i: DataFrame, prod: DataFrame, wh: DataFrame, flag_above: float = 0.40) -> DataFrame:
    """Per ship year: volume, value, delay and freight means, flagged share, tier delay shares,
    critical value and its Tier 3 share, stockout streak starts and mean daily stock value.

    ``v`` is the shipment view with ``reliability_score``; ``i`` the cleaned stock rows.
    """
    value = F.col("shipment_value_usd")
    delayed = F.col("is_delayed")
    tier = F.col("supplier_tier")
    p = standin_probability()

    def share(cond):
        return F.avg(F.when(cond, delayed.cast("double")))

    crit_value = F.sum(F.when(F.col("is_critical"), value))
    ships = v.groupBy(F.year("ship_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        (F.sum(value).cast("double") / F.count(value)).alias("avg_shipment_value"),
        _dsum(value).alias("portfolio_value"),
        F.avg(delayed.cast("double")).alias("delay_rate"),
        F.avg(F.when(delayed, F.col("delay_days").cast("double"))).alias("avg_delay_days"),
        (F.sum("freight_cost_usd").cast("double") / F.count("freight_cost_usd")).alias("avg_freight_cost"),
        (count_if(p > flag_above) / F.count(F.lit(1))).alias("flagged_share"),
        share(tier == "Tier 1").alias("tier1_delay_rate"),
        share(tier == "Tier 3").alias("tier3_delay_rate"),
        crit_value.cast("double").alias("critical_value"),
        F.try_divide(F.sum(F.when(F.col("is_critical") & (tier == "Tier 3"), value)).cast("double"),
                     crit_value.cast("double")).alias("critical_tier3_share"),
    )
    events = stockout_starts(i, prod, wh).groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("stockout_events"))
    stock = i.join(prod.select("product_id", "unit_cost_usd"), "product_id").join(wh.select("warehouse_id"), "warehouse_id")
    daily = stock.groupBy("date").agg(
        F.sum(F.col("stock_level").cast("decimal(20,0)") * F.col("unit_cost_usd")).alias("day_value"))
    stock_by_year = daily.groupBy(F.year("date").alias("year")).agg(
        (F.sum("day_value").cast("double") / F.count("day_value")).alias("avg_inventory_value"))
    out = ships.join(events, "year", "left").join(stock_by_year, "year", "left")
    return out.select(
        F.col("year").cast("int").alias("year"), "total_shipments", "avg_shipment_value", "portfolio_value",
        "delay_rate", "avg_delay_days", "avg_freight_cost", "flagged_share", "tier1_delay_rate",
        "tier3_delay_rate", "critical_value", "critical_tier3_share",
        F.coalesce(F.col("stockout_events"), F.lit(0)).cast("bigint").alias("stockout_events"),
        "avg_inventory_value",
    )


def regional_delay_cost(
    v: DataFrame, i: DataFrame, prod: DataFrame, wh: DataFrame,
    daily_cost_rate: float = 0.005, expedite_share: float = 0.35, expedite_factor: float = 2.8,
    stockout_cost: float = 4200.0,
) -> DataFrame:
    """Per ship year and destination region: holding, expediting and stockout cost, and the share of the year's total.

    A stockout streak counts in the year of its first row and the region of its hub.
    A mean of no values is 0.
    """
    def mean(total: F.Column, count: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(total.cast("double"), count.cast("double")), F.lit(0.0))

    delayed = F.coalesce(F.col("is_delayed"), F.lit(False))
    late = F.when(delayed, F.col("delay_days"))
    key = ["year", "destination_region"]
    ships = v.groupBy(F.year("ship_date").alias("year"), "destination_region").agg(
        F.count(F.lit(1)).alias("shipments"),
        count_if(delayed).alias("delayed"),
        mean(F.sum("shipment_value_usd"), F.count("shipment_value_usd")).alias("mean_value"),
        mean(F.sum("freight_cost_usd"), F.count("freight_cost_usd")).alias("mean_freight"),
        mean(F.sum(late), F.count(late)).alias("mean_delay"),
    )
    hubs = wh.select("warehouse_id", F.col("region").alias("destination_region"))
    events = stockout_starts(i, prod, wh).join(hubs, "warehouse_id").groupBy(
        F.year("date").alias("year"), "destination_region").agg(F.count(F.lit(1)).alias("stockout_events"))
    costs = ships.join(events, key, "left").fillna(0, ["stockout_events"]).withColumns({
        "holding": F.col("delayed") * F.col("mean_value") * daily_cost_rate * F.col("mean_delay"),
        "expediting": expedite_share * F.col("delayed") * F.col("mean_freight") * (expedite_factor - 1),
        "stockout": F.col("stockout_events") * F.lit(stockout_cost),
    }).withColumn("total", F.col("holding") + F.col("expediting") + F.col("stockout"))
    network = F.sum("total").over(Window.partitionBy("year"))
    return costs.select(*key, "shipments", "delayed", "stockout_events", "holding", "expediting", "stockout", "total",
                        F.try_divide(100 * F.col("total"), network).alias("share_pct"))


def supplier_migration_plan(
    v: DataFrame, scorecard: DataFrame, daily_cost_rate: float = 0.005, months: int = 12, premium: float = 0.08
) -> DataFrame:
    """Per critical product shipped by Tier 3 suppliers: the best Tier 1 supplier of its category, saving and premium.

    ``v`` carries ``supplier_id`` and ``product_id``; ``scorecard`` holds each
    supplier's composite score. Without a candidate the saving is NULL.
    """
    rate = F.avg(F.col("is_delayed").cast("double"))
    exposed = v.filter(F.col("is_critical") & (F.col("supplier_tier") == "Tier 3")).groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("tier3_shipments"),
        F.coalesce(F.sum("shipment_value_usd"), F.lit(0)).cast("decimal(28,2)").alias("tier3_value_usd"),
        rate.alias("tier3_delay_rate"),
        F.coalesce(F.avg(F.when(F.col("is_delayed"), F.col("delay_days"))), F.lit(0.0)).alias("mean_delay"),
    )
    served = v.filter(F.col("supplier_tier") == "Tier 1").groupBy("supplier_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_delayed").cast("long")).alias("late"))
    suppliers = served.groupBy("supplier_id").agg(
        (F.sum("late") / F.sum("n")).alias("delay_rate"), F.collect_set("category").alias("categories"))
    scored = suppliers.join(scorecard.filter("composite_score IS NOT NULL").select("supplier_id", "composite_score"), "supplier_id")
    best = scored.select("*", F.explode("categories").alias("category")).groupBy("category").agg(
        F.min(F.struct((-F.col("composite_score")).alias("order"), "supplier_id", "delay_rate")).alias("best"))
    value = F.col("tier3_value_usd").cast("double")
    gain = F.col("tier3_delay_rate") - F.col("candidate_delay_rate")
    return exposed.join(best, "category", "left").select(
        "product_id", "category", "tier3_shipments", "tier3_value_usd", "tier3_delay_rate",
        F.col("best.supplier_id").alias("candidate_supplier_id"), F.col("best.delay_rate").alias("candidate_delay_rate"),
        "mean_delay",
    ).withColumns({
        "saving_usd": value * gain * daily_cost_rate * F.col("mean_delay") * months,
        "premium_usd": premium * value,
    }).withColumn("net_usd", F.col("saving_usd") - F.col("premium_usd")).drop("mean_delay")


def _unit_cost(daily_cost_rate: float) -> F.Column:
    return F.col("avg_shipment_value") * F.lit(daily_cost_rate) * F.col("avg_delay_days")


def cost_of_delay(inputs: DataFrame, daily_cost_rate: float = 0.005, expedite_share: float = 0.35,
                  expedite_premium: float = 2.8, stockout_cost: float = 4200.0) -> DataFrame:
    """Holding, expediting and stockout cost of late deliveries per year, and their share of portfolio value."""
    x = inputs.select(
        "year", "portfolio_value", "stockout_events", "avg_freight_cost",
        (F.col("total_shipments") * F.col("delay_rate")).alias("delayed"),
        _unit_cost(daily_cost_rate).alias("unit_cost"),
    )
    x = x.select(
        "year", "delayed", "unit_cost", "portfolio_value",
        (F.col("delayed") * F.col("unit_cost")).alias("holding"),
        (F.lit(expedite_share) * F.col("delayed") * F.col("avg_freight_cost") * F.lit(expedite_premium - 1)).alias("expediting"),
        (F.col("stockout_events") * F.lit(stockout_cost)).cast("double").alias("stockout"),
    )
    total = F.col("holding") + F.col("expediting") + F.col("stockout")
    return x.select(
        "year", "delayed", "unit_cost", "holding", "expediting", "stockout", total.alias("total"),
        F.try_divide(100.0 * total, F.col("portfolio_value")).alias("pct_of_portfolio"),
    )


def _returns(net: F.Column, investment: float, low: float, high: float) -> list[F.Column]:
    inv = F.lit(float(investment))
    return [
        net.alias("net"), inv.alias("investment"),
        (100.0 * (net - inv) / inv).alias("roi_pct"),
        F.when(net != 0, 12.0 * inv / net).alias("payback_months"),
        (net * low).alias("low"), (net * high).alias("high"),
    ]


def monitoring_roi(inputs: DataFrame, reroute_rate: float = 0.65, prevent_rate: float = 0.72,
                   value_recovered: float = 0.8, reroute_cost_share: float = 0.25, investment: float = 85000.0,
                   daily_cost_rate: float = 0.005, low: float = 0.65, high: float = 1.35) -> DataFrame:
    """Return of rerouting flagged shipments: prevented delays against rerouting cost."""
    rerouted = F.col("total_shipments") * F.col("flagged_share") * F.lit(reroute_rate)
    x = inputs.select("year", "avg_freight_cost", rerouted.alias("rerouted"), _unit_cost(daily_cost_rate).alias("unit_cost"))
    x = x.withColumn("prevented", F.lit(prevent_rate) * F.col("rerouted"))
    net = (F.col("prevented") * F.lit(value_recovered) * F.col("unit_cost")
           - F.lit(reroute_cost_share) * F.col("rerouted") * F.col("avg_freight_cost"))
    return x.select("year", "rerouted", "prevented", *_returns(net, investment, low, high))


def supplier_migration_roi(inputs: DataFrame, daily_cost_rate: float = 0.005, months: int = 12,
                           premium_rate: float = 0.08, investment: float = 40000.0,
                           low: float = 0.70, high: float = 1.40) -> DataFrame:
    """Return of moving Tier 3 critical volume to Tier 1: fewer delay days against the Tier 1 price premium."""
    v = F.col("critical_value") * F.col("critical_tier3_share")
    x = inputs.select("year", "tier3_delay_rate", "tier1_delay_rate", "avg_delay_days", v.alias("tier3_critical_value"))
    x = x.select(
        "year", "tier3_critical_value",
        (F.col("tier3_critical_value") * (F.col("tier3_delay_rate") - F.col("tier1_delay_rate"))
         * F.lit(daily_cost_rate) * F.col("avg_delay_days") * F.lit(months)).alias("saving"),
        (F.lit(premium_rate) * F.col("tier3_critical_value")).alias("premium"),
    )
    net = F.col("saving") - F.col("premium")
    return x.select("year", "tier3_critical_value", "saving", "premium", *_returns(net, investment, low, high))


def inventory_buffer_roi(inputs: DataFrame, preventable: float = 0.74, stockout_cost: float = 4200.0,
                         extra_stock: float = 0.20, carrying_rate: float = 0.015, months: int = 12,
                         investment: float = 30000.0, low: float = 0.60, high: float = 1.50) -> DataFrame:
    """Return of larger safety stock: prevented stockouts against the carrying cost of the extra stock."""
    x = inputs.select(
        "year",
        (F.lit(preventable) * F.col("stockout_events")).alias("prevented"),
        (F.col("avg_inventory_value") * F.lit(extra_stock) * F.lit(carrying_rate) * F.lit(months)).alias("carrying"),
    )
    x = x.withColumn("saving", F.col("prevented") * F.lit(stockout_cost))
    net = F.col("saving") - F.col("carrying")
    return x.select("year", "prevented", "saving", "carrying", *_returns(net, investment, low, high))


def impact_summary(monitoring: DataFrame, migration: DataFrame, buffer: DataFrame, cost: DataFrame) -> DataFrame:
    """One row per year and initiative, plus a total row with three-year value and addressable share."""
    parts = None
    for name, df in [("monitoring", monitoring), ("supplier_migration", migration), ("inventory_buffer", buffer)]:
        one = df.select("year", F.lit(name).alias("initiative"), F.col("net").alias("benefit"), "investment", "roi_pct")
        parts = one if parts is None else parts.unionByName(one)
    total = parts.groupBy("year").agg(F.sum("benefit").alias("benefit"), F.sum("investment").alias("investment"))
    total = total.join(cost.select("year", F.col("total").alias("cost_total")), "year", "left").select(
        "year", F.lit("total").alias("initiative"), "benefit", "investment",
        (100.0 * (F.col("benefit") - F.col("investment")) / F.col("investment")).alias("roi_pct"),
        (3.0 * F.col("benefit")).alias("three_year"),
        F.try_divide(100.0 * F.col("benefit"), F.col("cost_total")).alias("addressable_pct"),
    )
    rows = parts.select("*", F.lit(None).cast("double").alias("three_year"), F.lit(None).cast("double").alias("addressable_pct"))
    return rows.unionByName(total)


def impact_sensitivity(summary: DataFrame, scenarios: Sequence[tuple[str, float]] = SCENARIOS) -> DataFrame:
    """Total benefit per year under each scenario factor, gross and net of investment."""
    cases = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(f)).alias("factor")) for n, f in scenarios])
    totals = summary.filter(F.col("initiative") == "total").select("year", "benefit", "investment", F.inline(cases))
    gross = F.col("factor") * F.col("benefit")
    return totals.select(
        "year", "scenario", "factor", gross.alias("gross"), (gross - F.col("investment")).alias("net"))


# ----------------------------------------------------------- reference SQL

_P = q.r("least(1.0, (1 - coalesce(reliability_score, 0.8)) * CASE WHEN disruption_cause IS NOT NULL THEN 2 ELSE 1 END)", 3)

_INPUTS_CTE = f"""{CTE_V},
I AS ({INVENTORY_CLEAN_SQL}),
H AS ({H_SELECT}),
O AS (SELECT product_id, warehouse_id, date, coalesce(is_stockout, false) AS so,
             coalesce(lag(coalesce(is_stockout, false)) OVER (PARTITION BY product_id, warehouse_id ORDER BY date), false) AS prev
      FROM H),
EV AS (SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS stockout_events
       FROM O JOIN dim_products p USING (product_id) JOIN dim_warehouses w USING (warehouse_id)
       WHERE so AND NOT prev GROUP BY 1),
DV AS (SELECT i.date, sum(i.stock_level * p.unit_cost_usd) AS day_value
       FROM I i JOIN dim_products p USING (product_id) JOIN dim_warehouses w USING (warehouse_id) GROUP BY 1),
YV AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(day_value) AS DOUBLE) / count(day_value) AS avg_inventory_value
       FROM DV GROUP BY 1),
SH AS (
  SELECT CAST(year(ship_date) AS INTEGER) AS year, count(*) AS total_shipments,
         CAST(sum(shipment_value_usd) AS DOUBLE) / count(shipment_value_usd) AS avg_shipment_value,
         CAST(sum(shipment_value_usd) AS DOUBLE) AS portfolio_value,
         avg(CAST(is_delayed AS DOUBLE)) AS delay_rate,
         avg(CASE WHEN is_delayed THEN CAST(delay_days AS DOUBLE) END) AS avg_delay_days,
         CAST(sum(freight_cost_usd) AS DOUBLE) / count(freight_cost_usd) AS avg_freight_cost,
         count(*) FILTER (WHERE {_P} > 0.40) / count(*) AS flagged_share,
         avg(CASE WHEN supplier_tier = 'Tier 1' THEN CAST(is_delayed AS DOUBLE) END) AS tier1_delay_rate,
         avg(CASE WHEN supplier_tier = 'Tier 3' THEN CAST(is_delayed AS DOUBLE) END) AS tier3_delay_rate,
         CAST(sum(shipment_value_usd) FILTER (WHERE is_critical) AS DOUBLE) AS critical_value,
         CAST(sum(shipment_value_usd) FILTER (WHERE is_critical AND supplier_tier = 'Tier 3') AS DOUBLE)
           / NULLIF(CAST(sum(shipment_value_usd) FILTER (WHERE is_critical) AS DOUBLE), 0) AS critical_tier3_share
  FROM V GROUP BY 1),
IN0 AS (SELECT SH.*, CAST(coalesce(EV.stockout_events, 0) AS BIGINT) AS stockout_events, YV.avg_inventory_value
        FROM SH LEFT JOIN EV USING (year) LEFT JOIN YV USING (year)),
COD AS (SELECT year, total_shipments * delay_rate AS delayed,
               avg_shipment_value * 0.005 * avg_delay_days AS unit_cost, portfolio_value, stockout_events, avg_freight_cost
        FROM IN0),
COD2 AS (SELECT year, delayed, unit_cost, delayed * unit_cost AS holding,
                0.35 * delayed * avg_freight_cost * (2.8 - 1) AS expediting,
                CAST(stockout_events * 4200.0 AS DOUBLE) AS stockout, portfolio_value FROM COD),
CD AS (SELECT year, delayed, unit_cost, holding, expediting, stockout, holding + expediting + stockout AS total,
              100.0 * (holding + expediting + stockout) / NULLIF(portfolio_value, 0) AS pct_of_portfolio FROM COD2),
M0 AS (SELECT year, total_shipments * flagged_share * 0.65 AS rerouted,
              avg_shipment_value * 0.005 * avg_delay_days AS unit_cost, avg_freight_cost FROM IN0),
M1 AS (SELECT year, rerouted, 0.72 * rerouted AS prevented, unit_cost, avg_freight_cost FROM M0),
MR AS (SELECT year, rerouted, prevented, prevented * 0.8 * unit_cost - 0.25 * rerouted * avg_freight_cost AS net FROM M1),
MIG0 AS (SELECT year, critical_value * critical_tier3_share AS tier3_critical_value, tier3_delay_rate, tier1_delay_rate,
                avg_delay_days FROM IN0),
MIG AS (SELECT year, tier3_critical_value,
               tier3_critical_value * (tier3_delay_rate - tier1_delay_rate) * 0.005 * avg_delay_days * 12 AS saving,
               0.08 * tier3_critical_value AS premium FROM MIG0),
BUF AS (SELECT year, 0.74 * stockout_events AS prevented, avg_inventory_value * 0.20 * 0.015 * 12 AS carrying FROM IN0)"""


def _ret(net: str, inv: float, low: float, high: float) -> str:
    return (f"{net} AS net, {inv} AS investment, 100.0 * ({net} - {inv}) / {inv} AS roi_pct, "
            f"CASE WHEN {net} <> 0 THEN 12.0 * {inv} / {net} END AS payback_months, "
            f"{net} * {low} AS low, {net} * {high} AS high")


_MON = f"SELECT year, rerouted, prevented, {_ret('net', 85000.0, 0.65, 1.35)} FROM MR"
_MIG = f"SELECT year, tier3_critical_value, saving, premium, {_ret('(saving - premium)', 40000.0, 0.70, 1.40)} FROM MIG"
_BUF = (f"SELECT year, prevented, prevented * 4200 AS saving, carrying, "
        f"{_ret('(prevented * 4200 - carrying)', 30000.0, 0.60, 1.50)} FROM BUF")
_SUM = f"""MON AS ({_MON}), MG AS ({_MIG}), BF AS ({_BUF}),
PARTS AS (SELECT year, 'monitoring' AS initiative, net AS benefit, investment, roi_pct FROM MON
          UNION ALL SELECT year, 'supplier_migration', net, investment, roi_pct FROM MG
          UNION ALL SELECT year, 'inventory_buffer', net, investment, roi_pct FROM BF),
TOT AS (SELECT year, sum(benefit) AS benefit, sum(investment) AS investment FROM PARTS GROUP BY year),
SUMM AS (SELECT year, initiative, benefit, investment, roi_pct, CAST(NULL AS DOUBLE) AS three_year,
                CAST(NULL AS DOUBLE) AS addressable_pct FROM PARTS
         UNION ALL
         SELECT t.year, 'total', t.benefit, t.investment, 100.0 * (t.benefit - t.investment) / t.investment,
                3.0 * t.benefit, 100.0 * t.benefit / NULLIF(c.total, 0)
         FROM TOT t LEFT JOIN CD c USING (year))"""

IMPACT_INPUTS_SQL = f"WITH {_INPUTS_CTE} SELECT * FROM IN0"
COST_OF_DELAY_SQL = f"WITH {_INPUTS_CTE} SELECT * FROM CD"
MONITORING_ROI_SQL = f"WITH {_INPUTS_CTE} {_MON}"
SUPPLIER_MIGRATION_ROI_SQL = f"WITH {_INPUTS_CTE} {_MIG}"
INVENTORY_BUFFER_ROI_SQL = f"WITH {_INPUTS_CTE} {_BUF}"
IMPACT_SUMMARY_SQL = f"WITH {_INPUTS_CTE}, {_SUM} SELECT * FROM SUMM"
IMPACT_SENSITIVITY_SQL = f"""WITH {_INPUTS_CTE}, {_SUM},
SC AS (SELECT * FROM (VALUES ('conservative', 0.60), ('base', 1.00), ('optimistic', 1.45)) t(scenario, factor))
SELECT s.year, sc.scenario, CAST(sc.factor AS DOUBLE) AS factor, sc.factor * s.benefit AS gross,
       sc.factor * s.benefit - s.investment AS net
FROM SUMM s CROSS JOIN SC sc WHERE s.initiative = 'total'"""

REGIONAL_DELAY_COST_SQL = f"""WITH {CTE_V},
I AS ({INVENTORY_CLEAN_SQL}),
H AS ({H_SELECT}),
O AS (SELECT product_id, warehouse_id, date, coalesce(is_stockout, false) AS so,
             coalesce(lag(coalesce(is_stockout, false)) OVER (PARTITION BY product_id, warehouse_id ORDER BY date), false) AS prev
      FROM H),
EV AS (SELECT CAST(year(date) AS INTEGER) AS year, w.region AS destination_region, count(*) AS events
       FROM O JOIN dim_products p USING (product_id) JOIN dim_warehouses w USING (warehouse_id)
       WHERE so AND NOT prev GROUP BY 1, 2),
G AS (SELECT CAST(year(ship_date) AS INTEGER) AS year, destination_region, count(*) AS shipments,
             count(*) FILTER (WHERE is_delayed) AS delayed,
             coalesce(CAST(sum(shipment_value_usd) AS DOUBLE) / NULLIF(count(shipment_value_usd), 0), 0) AS mv,
             coalesce(CAST(sum(freight_cost_usd) AS DOUBLE) / NULLIF(count(freight_cost_usd), 0), 0) AS mf,
             coalesce(avg(delay_days) FILTER (WHERE is_delayed), 0) AS md
      FROM V GROUP BY 1, 2),
C AS (SELECT G.year, G.destination_region, shipments, delayed, coalesce(events, 0) AS stockout_events,
             delayed * mv * CAST(0.005 AS DOUBLE) * md AS holding, CAST(0.35 * (2.8 - 1) AS DOUBLE) * delayed * mf AS expediting,
             CAST(coalesce(events, 0) * 4200 AS DOUBLE) AS stockout
      FROM G LEFT JOIN EV USING (year, destination_region)),
T AS (SELECT *, holding + expediting + stockout AS total FROM C)
SELECT *, 100 * total / NULLIF(sum(total) OVER (PARTITION BY year), 0) AS share_pct FROM T
"""

SUPPLIER_MIGRATION_PLAN_SQL = f"""WITH {CTE_V},
P AS (SELECT V.*, s.supplier_id, s.product_id FROM V JOIN S s USING (shipment_id)),
SC AS ({SUPPLIER_SCORECARD_SQL}),
E AS (SELECT product_id, category, count(*) AS tier3_shipments,
             CAST(coalesce(sum(shipment_value_usd), 0) AS DECIMAL(28,2)) AS tier3_value_usd,
             avg(CAST(is_delayed AS DOUBLE)) AS tier3_delay_rate, coalesce(avg(delay_days) FILTER (WHERE is_delayed), 0) AS d
      FROM P WHERE is_critical AND supplier_tier = 'Tier 3' GROUP BY 1, 2),
R AS (SELECT supplier_id, avg(CAST(is_delayed AS DOUBLE)) AS rate FROM P WHERE supplier_tier = 'Tier 1' GROUP BY 1),
B AS (SELECT DISTINCT ON (category) category, supplier_id AS candidate_supplier_id, rate AS candidate_delay_rate
      FROM (SELECT DISTINCT category, supplier_id FROM P WHERE supplier_tier = 'Tier 1')
      JOIN SC USING (supplier_id) JOIN R USING (supplier_id)
      WHERE composite_score IS NOT NULL ORDER BY category, composite_score DESC, supplier_id),
F AS (SELECT E.*, candidate_supplier_id, candidate_delay_rate, CAST(tier3_value_usd AS DOUBLE) AS val,
             CAST(tier3_value_usd AS DOUBLE) * (tier3_delay_rate - candidate_delay_rate) * 0.005 * d * 12 AS saving_usd
      FROM E LEFT JOIN B USING (category))
SELECT product_id, category, tier3_shipments, tier3_value_usd, tier3_delay_rate, candidate_supplier_id,
       candidate_delay_rate, saving_usd, 0.08 * val AS premium_usd, saving_usd - 0.08 * val AS net_usd FROM F
"""
