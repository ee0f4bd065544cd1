"""Jobs behind the dashboard pages and the evaluation of scored shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import dashboard, quality, scoring
from cargoscope.plans.common import inventory_rows, inventory_rows_with_health, shipments, star, view


def _risk_view(spark: SparkSession, folder: str, **filters) -> DataFrame:
    v = dashboard.with_standin_scores(view(spark, folder, extra=["reliability_score"]))
    return dashboard.shipment_risk_view(v, **filters)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.executive_kpis(view(spark, folder))


def monthly_otd_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_otd_trend(view(spark, folder))


def disruption_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.disruption_timeline(star(spark, folder).events)


def region_route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.region_route_matrix(view(spark, folder))


def shipment_risk_view(spark: SparkSession, folder: str) -> DataFrame:
    """The default risk view (Delivered, Delayed and In Transit) with stand-in scores."""
    return _risk_view(spark, folder)


def risk_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.risk_level_counts(_risk_view(spark, folder))


def grouped_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return quality.grouped_histograms(star(spark, folder).suppliers, _risk_view(spark, folder))


def carrier_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.carrier_risk_ranking(_risk_view(spark, folder))


def search_shipments(spark: SparkSession, folder: str, pattern: str = "asia.*europe", k: int = 200) -> DataFrame:
    return dashboard.search_shipments(_risk_view(spark, folder), pattern, k)


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.supplier_performance(view(spark, folder, extra=["supplier_id"]))


def compare_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.compare_suppliers(view(spark, folder, extra=["supplier_id"]), star(spark, folder).suppliers)


def heuristic_supplier_risk(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.heuristic_supplier_risk(shipments(spark, folder), star(spark, folder).suppliers)


def latest_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.latest_inventory(inventory_rows_with_health(spark, folder))


def stock_health_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.stock_health_counts(latest_inventory(spark, folder))


def healthy_share_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.healthy_share_matrix(latest_inventory(spark, folder))


def reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.reorder_alerts(latest_inventory(spark, folder))


def linear_stock_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.linear_stock_forecast(inventory_rows(spark, folder))


def days_of_supply(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.days_of_supply(inventory_rows_with_health(spark, folder))


# ------------------------------------------------- evaluation of scored rows

def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.standin_scored_rows(shipments(spark, folder), star(spark, folder).suppliers)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.classification_report(_scored(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.threshold_sweep(_scored(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.confusion_matrix(_scored(spark, folder))


def roc_pr_curves(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.roc_pr_curves(_scored(spark, folder))


def _severity_scored(spark: SparkSession, folder: str) -> DataFrame:
    v = view(spark, folder, extra=["planned_transit_days"])
    rows = v.filter((F.col("status") == "Delivered") & F.col("is_delayed") & (F.col("delay_days") > 0))
    return rows.select("transport_mode", F.col("delay_days").alias("actual"),
                       scoring.standin_severity_prediction().alias("predicted"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.regression_metrics(_severity_scored(spark, folder), by="transport_mode")


def error_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.error_by_severity(_severity_scored(spark, folder))
