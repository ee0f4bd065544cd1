"""Jobs for the star's cleaned inputs, views, derived facts and KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import derive, kpis
from cargoscope.plans.common import inventory, shipments, star, view, inventory_rows


def shipments_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical row per shipment id."""
    return shipments(spark, folder)


def inventory_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One stock row per product, hub and day."""
    return inventory(spark, folder)


def shipment_view(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised shipment view, also registered as the temp view ``shipment_view``."""
    v = view(spark, folder)
    v.createOrReplaceTempView("shipment_view")
    return v


def inventory_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows with product and hub attributes, also registered as ``inventory_view``."""
    iv = inventory_rows(spark, folder)
    iv.createOrReplaceTempView("inventory_view")
    return iv


def attribute_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return derive.attribute_disruptions(shipments(spark, folder), t.warehouses, t.events)


def derive_shipment_measures(spark: SparkSession, folder: str) -> DataFrame:
    return derive.derive_shipment_measures(shipments(spark, folder), star(spark, folder).products)


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    return derive.enrich_events(star(spark, folder).events)


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return derive.stock_ledger(inventory(spark, folder))


def classify_stock_health(spark: SparkSession, folder: str) -> DataFrame:
    return derive.classify_stock_health(inventory(spark, folder))


def otd_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.otd_by_quarter(shipments(spark, folder))


def executive_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.executive_scorecard(shipments(spark, folder))


def delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.delay_by_mode(shipments(spark, folder))


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_delay_trend(shipments(spark, folder))


def route_risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.route_risk_matrix(shipments(spark, folder), star(spark, folder).warehouses)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.supplier_scorecard(shipments(spark, folder), star(spark, folder).suppliers)


def lead_time_predictability(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.lead_time_predictability(shipments(spark, folder), star(spark, folder).suppliers)


def stockout_streaks(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return kpis.stockout_streaks(inventory(spark, folder), t.products, t.warehouses)


def inventory_health_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return kpis.inventory_health_snapshot(inventory(spark, folder), t.products, t.warehouses)


def disruption_impact(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.disruption_impact(star(spark, folder).events, shipments(spark, folder))


def supplier_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.supplier_percentiles(shipments(spark, folder), star(spark, folder).suppliers)


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.year_over_year(shipments(spark, folder))


def worst_delays(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return kpis.worst_delays(shipments(spark, folder), t.suppliers, t.products, t.warehouses)


def carrier_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.carrier_benchmark(shipments(spark, folder))
