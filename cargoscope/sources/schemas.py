"""Declared schemas of the raw star tables and the tracking feed.

Columns are always bound by name to these types, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, D, B, DT, TS, L = (
    T.StringType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampType(),
    T.LongType(),
)

DIM_SUPPLIERS = _schema(
    ("supplier_id", S), ("supplier_name", S), ("region", S), ("country", S), ("tier", S),
    ("reliability_score", D), ("avg_lead_time_days", I), ("contract_start_date", DT),
    ("payment_terms_days", I), ("is_active", B),
)

DIM_PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("category", S), ("unit_cost_usd", MONEY),
    ("unit_weight_kg", D), ("primary_supplier_id", S), ("reorder_point", I),
    ("optimal_stock_level", I), ("lead_time_days", I), ("is_critical", B),
)

DIM_WAREHOUSES = _schema(
    ("warehouse_id", S), ("name", S), ("city", S), ("country", S), ("region", S), ("capacity_units", I),
)

REF_DISRUPTION_EVENTS = _schema(
    ("event_id", S), ("event_name", S), ("affected_routes", S), ("start_date", DT), ("end_date", DT),
    ("delay_multiplier", D), ("estimated_cost_impact_usd", MONEY),
)

FACT_SHIPMENTS = _schema(
    ("shipment_id", S), ("product_id", S), ("supplier_id", S), ("origin_warehouse_id", S),
    ("destination_warehouse_id", S), ("ship_date", DT), ("transport_mode", S), ("quantity_units", I),
    ("shipment_value_usd", MONEY), ("freight_cost_usd", MONEY), ("carrier_name", S),
    ("planned_transit_days", I), ("actual_transit_days", D), ("delay_days", I), ("is_delayed", B),
    ("status", S), ("disruption_cause", S), ("planned_delivery_date", DT), ("actual_delivery_date", DT),
)

FACT_INVENTORY = _schema(
    ("record_id", S), ("product_id", S), ("warehouse_id", S), ("date", DT), ("stock_level", I),
    ("optimal_stock_level", I), ("reorder_point", I), ("daily_demand_units", I), ("daily_receipt_units", I),
)

SHIPMENT_UPDATES = _schema(
    ("update_id", L), ("shipment_id", S), ("event_time", TS), ("ingest_time", TS), ("status", S),
    ("location_warehouse_id", S), ("eta_date", DT), ("delay_days_estimate", I), ("source", S), ("message", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_suppliers": DIM_SUPPLIERS,
    "dim_products": DIM_PRODUCTS,
    "dim_warehouses": DIM_WAREHOUSES,
    "ref_disruption_events": REF_DISRUPTION_EVENTS,
    "fact_shipments": FACT_SHIPMENTS,
    "fact_inventory": FACT_INVENTORY,
    "shipment_updates": SHIPMENT_UPDATES,
}

# The six tables of the star (the tracking feed is not part of it).
STAR_TABLES = [
    "dim_suppliers", "dim_products", "dim_warehouses", "ref_disruption_events",
    "fact_shipments", "fact_inventory",
]

# Columns each table declares NOT NULL besides its key (the first column).
DECLARED_NOT_NULL: dict[str, list[str]] = {
    "dim_suppliers": ["supplier_name", "region", "country"],
    "dim_products": ["product_name", "category"],
    "dim_warehouses": ["name", "city", "country", "region"],
    "ref_disruption_events": ["event_name"],
    "fact_shipments": [],
    "fact_inventory": [],
    "shipment_updates": [],
}
