"""Derived facts: disruption attribution, recomputed measures, stock ledger,
stock health classes and the completed event catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions import sqltext as q
from cargoscope.operators.clean import CTE_I, CTE_S

ROUTE_ARROW = "→"


# ---------------------------------------------------------------- events

def event_type(name_col: str = "event_name"):
    """Event type from its name, first rule wins (case-sensitive substrings)."""
    n = F.col(name_col)
    return (
        F.when(n.contains("Strike"), "Labor Action")
        .when(n.contains("Crisis") | n.contains("Tension"), "Geopolitical")
        .when(n.contains("Hurricane") | n.contains("Season"), "Weather")
        .otherwise("Operational")
    )


def enrich_events(ev: DataFrame, resolved_before: str = "2024-10-01", max_multiplier: float = 4.1) -> DataFrame:
    """Events with duration, a 0–10 severity, an event type and a resolution status."""
    return ev.select(
        "*",
        F.datediff("end_date", "start_date").alias("duration_days"),
        (F.bround(F.least(F.col("delay_multiplier") / max_multiplier * 10, F.lit(10.0)), 1) + 0.0).alias(
            "severity_score"
        ),
        event_type().alias("event_type"),
        F.when(F.col("end_date") < F.to_date(F.lit(resolved_before)), "Resolved").otherwise("Ongoing").alias(
            "resolution_status"
        ),
    )


def route_items(ev: DataFrame) -> DataFrame:
    """One row per (event, route item): ``origin`` and ``destination`` region names."""
    items = ev.select(
        "event_id", "start_date", "end_date",
        F.explode(F.split(F.col("affected_routes"), ", ")).alias("item"),
    )
    parts = F.split(F.col("item"), ROUTE_ARROW)
    return items.select(
        "event_id", "start_date", "end_date",
        F.trim(parts.getItem(0)).alias("origin"),
        F.trim(F.element_at(parts, -1)).alias("destination"),
    )


def attribute_disruptions(s: DataFrame, wh: DataFrame, ev: DataFrame, match: str = "any_region") -> DataFrame:
    """Tag each shipment with the first catalogued event (lowest event_id) that covers it.

    An event covers a shipment when the ship date lies in its inclusive
    window and, with ``match='any_region'``, either hub region is named in
    any route item, or with ``match='exact'``, some item equals the directed
    (origin region, destination region) pair.

    Instead of a range join, events are expanded to one row per window day
    and region key and reduced to the winning event per key. That table is
    bounded by the calendar span times the region keys named in the
    catalogue, whatever the number of shipments, so it is broadcast.
    """
    items = route_items(ev)
    days = items.withColumn("ship_date", F.explode(F.sequence("start_date", "end_date")))
    base = (
        s.select("shipment_id", "ship_date", "origin_warehouse_id", "destination_warehouse_id")
        .join(wh.select(F.col("warehouse_id").alias("origin_warehouse_id"), F.col("region").alias("o_region")),
              "origin_warehouse_id", "left")
        .join(wh.select(F.col("warehouse_id").alias("destination_warehouse_id"), F.col("region").alias("d_region")),
              "destination_warehouse_id", "left")
    )
    if match == "any_region":
        keyed = days.select("ship_date", "event_id", F.explode(F.array("origin", "destination")).alias("region"))
        best = F.broadcast(keyed.groupBy("ship_date", "region").agg(F.min("event_id").alias("event_id")))
        by_o = best.select("ship_date", F.col("region").alias("o_region"), F.col("event_id").alias("ev_o"))
        by_d = best.select("ship_date", F.col("region").alias("d_region"), F.col("event_id").alias("ev_d"))
        tagged = (
            base.join(by_o, ["ship_date", "o_region"], "left")
            .join(by_d, ["ship_date", "d_region"], "left")
            .select("shipment_id", F.least("ev_o", "ev_d").alias("event_id"))
        )
    elif match == "exact":
        best = F.broadcast(
            days.groupBy("ship_date", F.col("origin").alias("o_region"), F.col("destination").alias("d_region"))
            .agg(F.min("event_id").alias("event_id"))
        )
        tagged = base.join(best, ["ship_date", "o_region", "d_region"], "left").select("shipment_id", "event_id")
    else:
        raise ValueError("match must be 'any_region' or 'exact'")
    names = ev.select("event_id", "event_name", "delay_multiplier")
    return tagged.join(names, "event_id", "left").select(
        "shipment_id", "event_id", "event_name",
        F.coalesce(F.col("delay_multiplier"), F.lit(1.0)).alias("delay_multiplier"),
    )


# ------------------------------------------------------- shipment measures

def derive_shipment_measures(s: DataFrame, prod: DataFrame) -> DataFrame:
    """Value, delivery dates and delay recomputed from quantities, unit costs and transit days."""
    costs = prod.select("product_id", "unit_cost_usd")
    delivered = (F.col("status") == "Delivered") & F.col("actual_transit_days").isNotNull()
    actual_days = F.col("actual_transit_days").cast("int")
    delay = F.when(delivered, F.greatest(F.lit(0), actual_days - F.col("planned_transit_days")))
    return s.join(costs, "product_id", "left").select(
        "shipment_id",
        F.round(F.col("quantity_units").cast("decimal(10,0)") * F.col("unit_cost_usd"), 2)
        .cast("decimal(18,2)").alias("derived_value_usd"),
        F.date_add("ship_date", F.col("planned_transit_days")).alias("derived_planned_delivery_date"),
        F.when(delivered, F.date_add("ship_date", actual_days)).alias("derived_actual_delivery_date"),
        delay.alias("derived_delay_days"),
        (delay > 0).alias("derived_is_delayed"),
    )


# ------------------------------------------------------------ stock rows

SERIES = ["product_id", "warehouse_id"]


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date")


def classify_stock_health(i: DataFrame, overstock_factor: float = 1.5) -> DataFrame:
    """Stock health class and stockout and overstock flags for every row.

    First match: stock 0 Critical; below the reorder point Low; above
    ``overstock_factor`` × optimal Overstock; otherwise Healthy. A NULL stock
    level leaves all three NULL.
    """
    stock = F.col("stock_level")
    over = stock > F.col("optimal_stock_level") * F.lit(overstock_factor).cast("decimal(10,4)")
    health = (
        F.when(stock.isNull(), F.lit(None).cast("string"))
        .when(stock == 0, "Critical")
        .when(stock < F.col("reorder_point"), "Low")
        .when(over, "Overstock")
        .otherwise("Healthy")
    )
    return i.select("*", health.alias("stock_health"), (stock == 0).alias("is_stockout"), over.alias("is_overstock"))


def stock_ledger(i: DataFrame) -> DataFrame:
    """Book stock per row from the opening balance and daily movements, floored at zero.

    With ``c`` the opening balance plus the running sum of later rows'
    receipts minus demand, the floored balance is ``c − least(0, min c)``
    over rows 2…t (Lindley's recursion in closed form), so one windowed pass
    replaces the row-by-row loop and gives the recurrence's exact integers.
    """
    w = series_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = (F.col("daily_receipt_units") - F.coalesce(F.col("daily_demand_units"), F.lit(0))).cast("long")
    rows = i.select(
        *SERIES, "date", "stock_level", "daily_demand_units", "daily_receipt_units",
        F.row_number().over(w).alias("pos"),
        F.first(F.coalesce("stock_level", "optimal_stock_level")).over(running).cast("long").alias("opening"),
    )
    rows = rows.withColumn("c", F.col("opening") + F.sum(F.when(F.col("pos") > 1, net).otherwise(F.lit(0))).over(running))
    rows = rows.withColumn("m", F.min(F.when(F.col("pos") > 1, F.col("c"))).over(running))
    book = F.when(F.col("pos") == 1, F.col("c")).otherwise(F.col("c") - F.least(F.lit(0).cast("long"), F.col("m")))
    return rows.select(
        *SERIES, "date", book.alias("book_stock"), "stock_level",
        (F.col("stock_level") - book).alias("variance"),
    )


# --------------------------------------------------------- reference SQL

ENRICH_EVENTS_SQL = f"""
SELECT *, CAST(end_date - start_date AS INTEGER) AS duration_days,
       {q.re("least(delay_multiplier / 4.1 * 10, 10.0)", 1)} AS severity_score,
       CASE WHEN contains(event_name, 'Strike') THEN 'Labor Action'
            WHEN contains(event_name, 'Crisis') OR contains(event_name, 'Tension') THEN 'Geopolitical'
            WHEN contains(event_name, 'Hurricane') OR contains(event_name, 'Season') THEN 'Weather'
            ELSE 'Operational' END AS event_type,
       CASE WHEN end_date < DATE '2024-10-01' THEN 'Resolved' ELSE 'Ongoing' END AS resolution_status
FROM ref_disruption_events
"""

CTE_E = f"E AS ({ENRICH_EVENTS_SQL})"

ATTRIBUTE_DISRUPTIONS_SQL = f"""
WITH {CTE_S},
items AS (
  SELECT event_id, start_date, end_date,
         trim(split_part(item, '{ROUTE_ARROW}', 1)) AS o, trim(split_part(item, '{ROUTE_ARROW}', -1)) AS d
  FROM (SELECT *, unnest(string_split(affected_routes, ', ')) AS item FROM ref_disruption_events)
),
m AS (
  SELECT s.shipment_id, min(i.event_id) AS event_id
  FROM S s
  JOIN dim_warehouses wo ON wo.warehouse_id = s.origin_warehouse_id
  JOIN dim_warehouses wd ON wd.warehouse_id = s.destination_warehouse_id
  JOIN items i ON s.ship_date BETWEEN i.start_date AND i.end_date
   AND (wo.region IN (i.o, i.d) OR wd.region IN (i.o, i.d))
  GROUP BY s.shipment_id
)
SELECT s.shipment_id, e.event_id, e.event_name, coalesce(e.delay_multiplier, 1.0) AS delay_multiplier
FROM S s LEFT JOIN m ON m.shipment_id = s.shipment_id
LEFT JOIN ref_disruption_events e ON e.event_id = m.event_id
"""

DERIVE_SHIPMENT_MEASURES_SQL = f"""
WITH {CTE_S}
SELECT s.shipment_id,
       CAST(round(s.quantity_units * p.unit_cost_usd, 2) AS DECIMAL(18,2)) AS derived_value_usd,
       CAST(s.ship_date + s.planned_transit_days AS DATE) AS derived_planned_delivery_date,
       CASE WHEN s.status = 'Delivered' AND s.actual_transit_days IS NOT NULL
            THEN CAST(s.ship_date + CAST(s.actual_transit_days AS INTEGER) AS DATE) END AS derived_actual_delivery_date,
       CASE WHEN s.status = 'Delivered' AND s.actual_transit_days IS NOT NULL
            THEN greatest(0, CAST(s.actual_transit_days AS INTEGER) - s.planned_transit_days) END AS derived_delay_days,
       CASE WHEN s.status = 'Delivered' AND s.actual_transit_days IS NOT NULL
            THEN greatest(0, CAST(s.actual_transit_days AS INTEGER) - s.planned_transit_days) > 0 END AS derived_is_delayed
FROM S s LEFT JOIN dim_products p ON p.product_id = s.product_id
"""

H_SELECT = """
SELECT I.*,
       CASE WHEN stock_level IS NULL THEN NULL WHEN stock_level = 0 THEN 'Critical'
            WHEN stock_level < reorder_point THEN 'Low'
            WHEN stock_level > 1.5 * optimal_stock_level THEN 'Overstock' ELSE 'Healthy' END AS stock_health,
       stock_level = 0 AS is_stockout, stock_level > 1.5 * optimal_stock_level AS is_overstock
FROM I
"""
CTE_H = CTE_I + f", H AS ({H_SELECT})"
CLASSIFY_STOCK_HEALTH_SQL = f"WITH {CTE_H} SELECT * FROM H"
