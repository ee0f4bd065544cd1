"""Denormalised shipment and inventory views.

The shipment view joins the cleaned shipments to suppliers, products and
hubs twice (origin and destination). Calendar attributes are computed from
the ship date instead of joining the calendar table; the inner join with the
calendar becomes a range filter, which Parquet can push down.

Dimension joins are plain equi-joins: Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
shuffles both sides, with adaptive execution splitting the hot-product
partition. Nothing here assumes the dimensions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.functions.metrics import calendar_columns
from cargoscope.operators.clean import CTE_I, CTE_S
from cargoscope.sources.tables import CALENDAR_END, CALENDAR_START, in_calendar

ARROW = " → "

SHIPMENT_VIEW_COLUMNS = [
    "shipment_id", "status", "transport_mode", "carrier_name", "ship_date", "planned_delivery_date",
    "actual_delivery_date", "delay_days", "is_delayed", "disruption_cause", "shipment_value_usd",
    "freight_cost_usd", "quantity_units", "supplier_name", "supplier_tier", "supplier_region",
    "supplier_country", "product_name", "category", "is_critical", "origin_hub", "origin_region",
    "origin_country", "destination_hub", "destination_region", "year", "quarter", "month_name",
    "fiscal_quarter", "delay_risk_level", "year_month", "route",
]


def hub_role(wh: DataFrame, role: str) -> DataFrame:
    """The hub table renamed for one role: ``origin`` or ``destination``."""
    return wh.select(
        F.col("warehouse_id").alias(f"{role}_warehouse_id"),
        F.col("name").alias(f"{role}_hub"),
        F.col("region").alias(f"{role}_region"),
        F.col("country").alias(f"{role}_country"),
    )


def delay_risk_level(delay: str = "delay_days"):
    """HIGH from 15 days, MEDIUM from 5, LOW above 0, else NONE."""
    d = F.col(delay)
    return F.when(d >= 15, "HIGH").when(d >= 5, "MEDIUM").when(d > 0, "LOW").otherwise("NONE")


def shipment_view(
    s: DataFrame,
    sup: DataFrame,
    prod: DataFrame,
    wh: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    extra: list[str] | None = None,
) -> DataFrame:
    """Cleaned shipments with supplier, product, both hubs and calendar attributes.

    Shipments with an unknown supplier, product or hub, or a ship date outside
    the calendar, are absent. ``extra`` keeps further shipment or dimension
    columns (for feature building) after the standard ones.
    """
    suppliers = sup.select(
        "supplier_id", "supplier_name", F.col("tier").alias("supplier_tier"),
        F.col("region").alias("supplier_region"), F.col("country").alias("supplier_country"),
        "reliability_score", "avg_lead_time_days",
    )
    products = prod.select("product_id", "product_name", "category", "is_critical", "unit_weight_kg", "unit_cost_usd")
    joined = (
        s.filter(in_calendar("ship_date", start, end))
        .join(suppliers, "supplier_id")
        .join(products, "product_id")
        .join(hub_role(wh, "origin"), "origin_warehouse_id")
        .join(hub_role(wh, "destination"), "destination_warehouse_id")
    )
    cal = calendar_columns("ship_date")
    out = joined.select(
        "*",
        cal["year"].alias("year"),
        cal["quarter"].alias("quarter"),
        cal["month_name"].alias("month_name"),
        cal["fiscal_quarter"].alias("fiscal_quarter"),
        delay_risk_level().alias("delay_risk_level"),
        F.date_format("ship_date", "yyyy-MM").alias("year_month"),
        F.concat(F.col("origin_region"), F.lit(ARROW), F.col("destination_region")).alias("route"),
    )
    return out.select(*SHIPMENT_VIEW_COLUMNS, *(extra or []))


def inventory_view(i: DataFrame, prod: DataFrame, wh: DataFrame) -> DataFrame:
    """Cleaned stock rows with product attributes, catalogue levels and hub name and region."""
    products = prod.select(
        "product_id", "product_name", "category", "is_critical", "lead_time_days",
        F.col("reorder_point").alias("prod_reorder_point"),
        F.col("optimal_stock_level").alias("prod_optimal"),
    )
    hubs = wh.select("warehouse_id", F.col("name").alias("warehouse_name"), "region")
    return i.join(products, "product_id").join(hubs, "warehouse_id").select(
        "record_id", "product_id", "warehouse_id", "date", "stock_level", "optimal_stock_level",
        "reorder_point", "daily_demand_units", "daily_receipt_units", "product_name", "category",
        "is_critical", "lead_time_days", "prod_reorder_point", "prod_optimal", "warehouse_name", "region",
    )


# Reference SQL (DuckDB).
CTE_V = CTE_S + f""",
V AS (
  SELECT s.shipment_id, s.status, s.transport_mode, s.carrier_name, s.ship_date, s.planned_delivery_date,
         s.actual_delivery_date, s.delay_days, s.is_delayed, s.disruption_cause, s.shipment_value_usd,
         s.freight_cost_usd, s.quantity_units, sp.supplier_name, sp.tier AS supplier_tier,
         sp.region AS supplier_region, sp.country AS supplier_country, p.product_name, p.category,
         p.is_critical, o.name AS origin_hub, o.region AS origin_region, o.country AS origin_country,
         d.name AS destination_hub, d.region AS destination_region,
         CAST(year(s.ship_date) AS INTEGER) AS year, CAST(quarter(s.ship_date) AS INTEGER) AS quarter,
         monthname(s.ship_date) AS month_name,
         'FY' || year(s.ship_date) || '-Q' || quarter(s.ship_date) AS fiscal_quarter,
         CASE WHEN s.delay_days >= 15 THEN 'HIGH' WHEN s.delay_days >= 5 THEN 'MEDIUM'
              WHEN s.delay_days > 0 THEN 'LOW' ELSE 'NONE' END AS delay_risk_level,
         strftime(s.ship_date, '%Y-%m') AS year_month,
         o.region || '{ARROW}' || d.region AS route,
         s.supplier_id, s.product_id, s.origin_warehouse_id, s.destination_warehouse_id,
         sp.reliability_score, p.unit_cost_usd, p.unit_weight_kg
  FROM S s
  JOIN dim_suppliers sp ON sp.supplier_id = s.supplier_id
  JOIN dim_products p ON p.product_id = s.product_id
  JOIN dim_warehouses o ON o.warehouse_id = s.origin_warehouse_id
  JOIN dim_warehouses d ON d.warehouse_id = s.destination_warehouse_id
  WHERE s.ship_date BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'
)"""

SHIPMENT_VIEW_SQL = f"WITH {CTE_V} SELECT {', '.join(SHIPMENT_VIEW_COLUMNS)} FROM V"

CTE_IV = CTE_I + """,
IV AS (
  SELECT i.*, p.product_name, p.category, p.is_critical, p.lead_time_days,
         p.reorder_point AS prod_reorder_point, p.optimal_stock_level AS prod_optimal,
         w.name AS warehouse_name, w.region, p.unit_cost_usd
  FROM I i JOIN dim_products p ON p.product_id = i.product_id
  JOIN dim_warehouses w ON w.warehouse_id = i.warehouse_id
)"""

INVENTORY_VIEW_SQL = f"WITH {CTE_IV} SELECT * EXCLUDE (unit_cost_usd) FROM IV"
