"""Jobs for data quality, profiling, exploratory analysis and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import explore, quality
from cargoscope.plans.common import inventory_rows_with_health, shipments, star, view
from cargoscope.session import run_folder
from cargoscope.sources.schemas import RAW_SCHEMAS, STAR_TABLES


def _raw(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    t = star(spark, folder)
    return {n: t.table(n) for n in names}


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_counts(_raw(spark, folder, RAW_SCHEMAS))


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_value_report(_raw(spark, folder, RAW_SCHEMAS))


def expected_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expected_null_check(shipments(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(_raw(spark, folder, STAR_TABLES))


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return quality.quality_scorecard(t.shipments, t.suppliers, t.products)


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return quality.value_histogram(shipments(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.value_counts(shipments(spark, folder), star(spark, folder).suppliers)


def delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delay_summary(shipments(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_delay_quantiles(shipments(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_column_profile(_raw(spark, folder, ["fact_shipments", "fact_inventory", "shipment_updates"]))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return explore.monthly_volume(view(spark, folder))


def mode_cost_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    return explore.mode_cost_quadrants(view(spark, folder))


def tier_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return explore.tier_region_matrix(view(spark, folder))


def delay_severity_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    return explore.delay_severity_by_cause(view(spark, folder))


def delay_density_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    return explore.delay_density_by_cause(view(spark, folder))


def delay_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return explore.delay_pareto(view(spark, folder))


def monthly_inventory_health(spark: SparkSession, folder: str) -> DataFrame:
    return explore.monthly_inventory_health(inventory_rows_with_health(spark, folder), star(spark, folder).events)


def disruption_ttest(spark: SparkSession, folder: str) -> DataFrame:
    return explore.disruption_ttest(monthly_inventory_health(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return explore.correlation_matrix(view(spark, folder))


def delay_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return explore.delay_drivers(explore.correlation_matrix(view(spark, folder), target="is_delayed"))


def quarterly_otd_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return explore.quarterly_otd_vs_target(view(spark, folder))


def root_cause_summary(spark: SparkSession, folder: str, as_of: str = "2024-12-31", out: str | None = None) -> DataFrame:
    """The one-record summary, also written as one JSON document under ``out`` (a new run folder by default)."""
    summary = explore.root_cause_summary(view(spark, folder), as_of)
    target = out or run_folder(spark, "root_cause_summary")
    summary.coalesce(1).write.mode("errorifexists").json(f"{target}/summary.json")
    return spark.read.schema(summary.schema).json(f"{target}/summary.json").select(
        F.col("analysis_date"), "total_shipments", "otd_rate", "avg_delay_days")
