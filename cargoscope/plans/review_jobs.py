"""Jobs that trace disruptions, stockouts and delays to shipments and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators import reviews
from cargoscope.plans.common import inventory, shipments, star


def disruption_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return reviews.disruption_watchlist(shipments(spark, folder), t.warehouses, t.events)


def stockout_causes(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return reviews.stockout_causes(inventory(spark, folder), shipments(spark, folder), t.products, t.warehouses)


def contract_year_review(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.contract_year_review(shipments(spark, folder), star(spark, folder).suppliers)
