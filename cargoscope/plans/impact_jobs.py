"""Jobs for the yearly cost-of-delay model and the return of the three improvement initiatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import impact, kpis
from cargoscope.plans.common import inventory, shipments, star, view


def impact_inputs(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    v = view(spark, folder, extra=["reliability_score"])
    return impact.impact_inputs(v, inventory(spark, folder), t.products, t.warehouses)


def cost_of_delay(spark: SparkSession, folder: str) -> DataFrame:
    return impact.cost_of_delay(impact_inputs(spark, folder))


def monitoring_roi(spark: SparkSession, folder: str) -> DataFrame:
    return impact.monitoring_roi(impact_inputs(spark, folder))


def supplier_migration_roi(spark: SparkSession, folder: str) -> DataFrame:
    return impact.supplier_migration_roi(impact_inputs(spark, folder))


def inventory_buffer_roi(spark: SparkSession, folder: str) -> DataFrame:
    return impact.inventory_buffer_roi(impact_inputs(spark, folder))


def impact_summary(spark: SparkSession, folder: str) -> DataFrame:
    # The inputs are a row per year; caching them keeps the four branches from re-reading the facts.
    inputs = impact_inputs(spark, folder).cache()
    return impact.impact_summary(
        impact.monitoring_roi(inputs), impact.supplier_migration_roi(inputs),
        impact.inventory_buffer_roi(inputs), impact.cost_of_delay(inputs),
    )


def impact_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return impact.impact_sensitivity(impact_summary(spark, folder))


def regional_delay_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return impact.regional_delay_cost(view(spark, folder), inventory(spark, folder), t.products, t.warehouses)


def supplier_migration_plan(spark: SparkSession, folder: str) -> DataFrame:
    scorecard = kpis.supplier_scorecard(shipments(spark, folder), star(spark, folder).suppliers)
    return impact.supplier_migration_plan(view(spark, folder, extra=["supplier_id", "product_id"]), scorecard)
