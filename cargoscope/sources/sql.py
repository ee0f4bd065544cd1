"""Ad-hoc SQL over the star: the raw tables, the cleaned inputs and the two views as temporary views.

``register_star`` names every table of a folder in the session catalog, so
analysts can query it with ``spark.sql`` and named parameters; the planner
sees the same lazy plans the jobs build, with filters pushed to the scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cargoscope.operators.clean import inventory_clean, shipments_clean
from cargoscope.operators.views import inventory_view, shipment_view
from cargoscope.sources.schemas import RAW_SCHEMAS
from cargoscope.sources.tables import Star, date_dimension


def register_star(spark: SparkSession, folder: str) -> list[str]:
    """Register the raw tables of ``folder``, ``shipments_clean``, ``inventory_clean``,
    ``date_dimension``, ``shipment_view`` and ``inventory_view``; returns the names."""
    t = Star(spark, folder)
    views: dict[str, DataFrame] = {name: t.table(name) for name in RAW_SCHEMAS}
    s, i = shipments_clean(t.shipments), inventory_clean(t.inventory)
    views.update({
        "shipments_clean": s,
        "inventory_clean": i,
        "date_dimension": date_dimension(spark),
        "shipment_view": shipment_view(s, t.suppliers, t.products, t.warehouses),
        "inventory_view": inventory_view(i, t.products, t.warehouses),
    })
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, folder: str, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` (with optional named ``:parameters``) over the registered star of ``folder``."""
    register_star(spark, folder)
    return spark.sql(sql, args=dict(args) if args else None)
