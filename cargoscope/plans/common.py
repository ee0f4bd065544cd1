"""Inputs every job starts from: the raw tables of one folder and the cleaned views.

A job function takes ``(spark, folder)`` where ``folder`` holds the raw
tables, and returns a DataFrame. Shipments are cleaned once for each state of
the raw table and stored, so a report reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators.clean import SHIPMENT_COLUMNS, inventory_clean, repeated_shipments, shipments_clean
from cargoscope.operators.derive import classify_stock_health
from cargoscope.operators.views import inventory_view, shipment_view
from cargoscope.session import stored
from cargoscope.sources import store
from cargoscope.sources.tables import Star

# With more repeated shipment ids than this, their hashes are not sent to every executor.
BROADCAST_IDS = 4_000_000


def star(spark: SparkSession, folder: str) -> Star:
    return Star(spark, folder)


def shipments(spark: SparkSession, folder: str) -> DataFrame:
    """S: cleaned shipments, stored at the first call for the present state of the raw table."""
    table = store.home(spark, "shipments_clean", store.fingerprint(spark, [f"{folder}/fact_shipments.parquet"]))
    if store.current_version(spark, table) is None:
        raw = star(spark, folder).shipments
        repeated = stored(repeated_shipments(raw), "repeated-shipments")
        store.replace_table(shipments_clean(raw, repeated if repeated.count() <= BROADCAST_IDS else None), table)
    return store.read_table(spark, table).select(*SHIPMENT_COLUMNS)


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """I: cleaned stock rows."""
    return inventory_clean(star(spark, folder).inventory)


def view(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """V: the denormalised shipment view."""
    t = star(spark, folder)
    return shipment_view(shipments(spark, folder), t.suppliers, t.products, t.warehouses, extra=extra)


def inventory_rows(spark: SparkSession, folder: str) -> DataFrame:
    """IV: stock rows with product and hub attributes."""
    t = star(spark, folder)
    return inventory_view(inventory_clean(t.inventory), t.products, t.warehouses)


def inventory_rows_with_health(spark: SparkSession, folder: str) -> DataFrame:
    """IV with the stock health class and flags."""
    return classify_stock_health(inventory_rows(spark, folder))
