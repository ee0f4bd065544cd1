"""Reviews that trace trouble to its source: disruptions to shipments, stockouts to deliveries, delays to suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.metrics import count_if
from cargoscope.operators.actions import DAILY_DELAY_COST
from cargoscope.operators.clean import CTE_S
from cargoscope.operators.derive import CTE_H, SERIES, classify_stock_health, route_items, series_window


def disruption_watchlist(s: DataFrame, wh: DataFrame, ev: DataFrame) -> DataFrame:
    """Every disruption event with each shipment that is on the road during it and touches a region of its routes.

    The events of a region come as one array, so a shipment meets them through two
    lookups by hub and none of its rows are repeated or shuffled for the second region.
    """
    named = route_items(ev).select(
        F.explode(F.array("origin", "destination")).alias("region"), F.struct("event_id", "start_date", "end_date").alias("event"))
    hubs = wh.join(named.groupBy("region").agg(F.collect_set("event").alias("events")), "region").select("warehouse_id", "events")
    none = F.array().cast("array<struct<event_id:string,start_date:date,end_date:date>>")
    rows = s.filter(F.col("status") != "Cancelled")
    for end in ("origin", "destination"):
        own = hubs.select(F.col("warehouse_id").alias(f"{end}_warehouse_id"), F.col("events").alias(f"{end}_events"))
        rows = rows.join(own, f"{end}_warehouse_id", "left")
    both = F.array_union(F.coalesce("origin_events", none), F.coalesce("destination_events", none))
    arrival = F.greatest("ship_date", F.date_add("planned_delivery_date", F.col("delay_days")))
    rows = rows.select("shipment_id", "ship_date", "shipment_value_usd", arrival.alias("arrival"), F.explode(both).alias("event"))
    first, last = F.greatest("ship_date", "event.start_date"), F.least("arrival", "event.end_date")
    return rows.filter(first <= last).select(
        "event.event_id", "shipment_id",
        F.when(F.col("ship_date") < F.col("event.start_date"), "under way").otherwise("departing").alias("phase"),
        (F.datediff(last, first) + 1).alias("days_exposed"),
        F.date_add(first, 1).alias("review_by"), "shipment_value_usd")


def stockout_spells(i: DataFrame) -> DataFrame:
    """Runs of consecutive stock rows of a series without stock: first and last day and number of rows."""
    out = F.coalesce("is_stockout", F.lit(False))
    rows = classify_stock_health(i).select(*SERIES, "date", out.alias("out"))
    # Rows with stock so far are the same throughout a run.
    run = F.sum(F.when(F.col("out"), 0).otherwise(1)).over(series_window())
    return rows.withColumn("run", run).filter("out").groupBy(*SERIES, "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("stockout_days")).drop("run")


def stockout_causes(i: DataFrame, s: DataFrame, prod: DataFrame, wh: DataFrame) -> DataFrame:
    """Each stockout with the deliveries that were overdue when it began, or whether any goods were on their way.

    Shipments meet the stockouts of their product and hub month by month, so a busy
    series is spread over many keys and only neighbours in time are compared.
    """
    spells = stockout_spells(i).join(prod.select("product_id"), "product_id").join(wh.select("warehouse_id"), "warehouse_id")
    due = F.col("planned_delivery_date")
    last = F.date_add(due, F.when(F.col("is_delayed"), F.greatest("delay_days", F.lit(0))).otherwise(0) - 1)
    moving = s.filter(F.col("status") != "Cancelled").select(
        "product_id", F.col("destination_warehouse_id").alias("warehouse_id"), "shipment_id", "supplier_id", "quantity_units",
        "ship_date", due.alias("due"), "delay_days", F.least("ship_date", due).alias("start"), last.alias("last"))
    months = F.sequence(F.trunc("start", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    moving = moving.filter("start <= last").withColumn("month", F.explode(months)).drop("start")
    day, late = F.col("first_day"), F.col("first_day") >= F.col("due")
    near = spells.withColumn("month", F.trunc("first_day", "month")).join(moving, [*SERIES, "month"])
    near = near.filter((day <= F.col("last")) & (late | (F.col("ship_date") <= day)))
    worst = F.min(F.when(late, F.struct(-F.col("delay_days"), "shipment_id", "supplier_id")))
    found = near.groupBy(*SERIES, "first_day").agg(
        F.count_if(late).alias("overdue_shipments"), F.sum(F.when(late, F.col("quantity_units"))).alias("overdue_units"),
        worst["supplier_id"].alias("supplier_id"))
    cause = F.when(F.col("overdue_shipments") > 0, "late delivery").when(F.col("overdue_shipments") == 0, "on its way")
    return spells.join(found, [*SERIES, "first_day"], "left").select(
        *SERIES, "first_day", "last_day", "stockout_days",
        F.coalesce("overdue_shipments", F.lit(0)).cast("bigint").alias("overdue_shipments"),
        F.coalesce("overdue_units", F.lit(0)).cast("bigint").alias("overdue_units"),
        "supplier_id", cause.otherwise("nothing on its way").alias("cause"))


def contract_year_review(s: DataFrame, sup: DataFrame) -> DataFrame:
    """Each supplier's contract years: deliveries on time against the promise, transit times and cost of delay."""
    start = F.col("contract_start_date")
    rows = s.filter(F.col("status") == "Delivered").join(
        sup.select("supplier_id", "contract_start_date", "reliability_score"), "supplier_id").filter(F.col("ship_date") >= start)
    whole = F.year("ship_date") - F.year(start)
    begun = F.when(F.col("ship_date") >= F.add_months(start, whole * 12), 1).otherwise(0)
    keys = ["supplier_id", "contract_start_date", "reliability_score", "contract_year"]
    late_value = F.when(F.col("is_delayed"), F.col("shipment_value_usd") * F.col("delay_days"))
    years = rows.withColumn("contract_year", whole + begun).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("delivered"),
        (count_if(~F.col("is_delayed")) / F.count(F.lit(1))).alias("on_time_share"),
        F.avg(F.col("actual_transit_days") - F.col("planned_transit_days")).alias("transit_gap_days"),
        (F.coalesce(F.sum(late_value).cast("double"), F.lit(0.0)) * DAILY_DELAY_COST).alias("late_cost_usd"))
    before = Window.partitionBy("supplier_id").orderBy("contract_year")
    follows = F.lag("contract_year").over(before) == F.col("contract_year") - 1
    return years.select(
        "supplier_id", "contract_year", F.add_months(start, (F.col("contract_year") - 1) * 12).alias("year_start"),
        "delivered", "on_time_share", (F.col("on_time_share") - F.col("reliability_score")).alias("promise_gap"),
        "transit_gap_days", "late_cost_usd",
        F.when(follows, F.col("on_time_share") - F.lag("on_time_share").over(before)).alias("on_time_change"))


# ----------------------------------------------------------- reference SQL

DISRUPTION_WATCHLIST_SQL = f"""
WITH {CTE_S},
items AS (SELECT event_id, start_date, end_date, unnest(string_split(affected_routes, ', ')) AS item FROM ref_disruption_events),
named AS (SELECT DISTINCT event_id, start_date, end_date, trim(unnest(string_split(item, '→'))) AS region FROM items),
road AS (SELECT S.*, greatest(ship_date, planned_delivery_date + delay_days) AS arrival FROM S WHERE status <> 'Cancelled')
SELECT DISTINCT event_id, shipment_id, CASE WHEN ship_date < start_date THEN 'under way' ELSE 'departing' END AS phase,
       CAST(least(arrival, end_date) - greatest(ship_date, start_date) + 1 AS INTEGER) AS days_exposed,
       greatest(ship_date, start_date) + 1 AS review_by, shipment_value_usd
FROM road JOIN named ON ship_date <= end_date AND arrival >= start_date
WHERE region IN (SELECT region FROM dim_warehouses WHERE warehouse_id IN (origin_warehouse_id, destination_warehouse_id))
"""

STOCKOUT_CAUSES_SQL = f"""
WITH {CTE_S}, {CTE_H},
o AS (SELECT product_id, warehouse_id, date, coalesce(is_stockout, false) AS gone,
             row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date) AS n FROM H),
r AS (SELECT *, n - row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date) AS run FROM o WHERE gone),
k AS (SELECT product_id, warehouse_id, min(date) AS first_day, max(date) AS last_day, count(*) AS stockout_days
      FROM r SEMI JOIN dim_products USING (product_id) SEMI JOIN dim_warehouses USING (warehouse_id) GROUP BY product_id, warehouse_id, run),
j AS (SELECT k.*, shipment_id, supplier_id, quantity_units, delay_days, ship_date <= first_day AND first_day < planned_delivery_date AS moving,
             coalesce(is_delayed AND first_day >= planned_delivery_date AND first_day < planned_delivery_date + delay_days, false) AS late
      FROM k LEFT JOIN S ON S.product_id = k.product_id AND S.destination_warehouse_id = k.warehouse_id AND status <> 'Cancelled')
SELECT product_id, warehouse_id, first_day, last_day, stockout_days, count(*) FILTER (WHERE late) AS overdue_shipments,
       CAST(coalesce(sum(quantity_units) FILTER (WHERE late), 0) AS BIGINT) AS overdue_units,
       first(supplier_id ORDER BY delay_days DESC, shipment_id) FILTER (WHERE late) AS supplier_id,
       CASE WHEN bool_or(late) THEN 'late delivery' WHEN bool_or(moving) THEN 'on its way' ELSE 'nothing on its way' END AS cause
FROM j GROUP BY ALL
"""

CONTRACT_YEAR_REVIEW_SQL = f"""
WITH {CTE_S},
y AS (SELECT supplier_id, unnest(range(1, 60)) AS contract_year, contract_start_date AS c, reliability_score FROM dim_suppliers),
b AS (SELECT *, CAST(c + to_years(CAST(contract_year - 1 AS INTEGER)) AS DATE) AS year_start,
             CAST(c + to_years(CAST(contract_year AS INTEGER)) AS DATE) AS next_start FROM y),
g AS (SELECT b.supplier_id, contract_year, year_start, reliability_score, count(*) AS delivered,
             avg(CASE WHEN is_delayed THEN 0.0 ELSE 1.0 END) AS share, avg(actual_transit_days - planned_transit_days) AS gap,
             coalesce(sum(CAST(shipment_value_usd AS DOUBLE) * 0.005 * delay_days) FILTER (WHERE is_delayed), 0) AS cost
      FROM b JOIN S ON S.supplier_id = b.supplier_id AND ship_date >= year_start AND ship_date < next_start
      WHERE status = 'Delivered' GROUP BY ALL)
SELECT g.supplier_id, CAST(g.contract_year AS INTEGER) AS contract_year, g.year_start, g.delivered, g.share AS on_time_share,
       g.share - g.reliability_score AS promise_gap, g.gap AS transit_gap_days, g.cost AS late_cost_usd,
       g.share - p.share AS on_time_change
FROM g LEFT JOIN g p ON p.supplier_id = g.supplier_id AND p.contract_year = g.contract_year - 1
"""
