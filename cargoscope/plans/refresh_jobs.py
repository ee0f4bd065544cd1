"""The stored tables behind the four dashboard pages, refreshed together."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import dashboard, explore
from cargoscope.plans import model_jobs
from cargoscope.plans.common import inventory_rows_with_health, star, view
from cargoscope.session import stored
from cargoscope.sources import store
from cargoscope.sources.parts import current_parts, new_folder, publish

INPUTS = ["fact_shipments", "fact_inventory", "dim_suppliers", "dim_products", "dim_warehouses", "ref_disruption_events"]


@dataclass(frozen=True)
class PageFilters:
    """What each page shows; ``None`` shows everything.

    The disruption timeline, supplier performance, the linear stock forecast and
    days of supply are never filtered.
    """

    years: Sequence[int] | None = None
    origin_regions: Sequence[str] | None = None
    statuses: Sequence[str] | None = dashboard.DEFAULT_STATUSES
    modes: Sequence[str] | None = None
    risk_levels: Sequence[str] | None = None
    date_from: str | None = None
    date_to: str | None = None
    tiers: Sequence[str] | None = None
    supplier_regions: Sequence[str] | None = None
    warehouses: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    critical_only: bool = False


def _among(rows: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    return rows if values is None else rows.filter(F.col(column).isin(*values))


def _home(spark: SparkSession, folder: str) -> str:
    return store.home(spark, "dashboard", folder)


def dashboard_table(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """A dataset of the last complete refresh."""
    return spark.read.parquet(current_parts(spark, _home(spark, folder))[dataset])


def dashboard_refresh(spark: SparkSession, folder: str, filters: PageFilters | None = None) -> DataFrame:
    """Store every dataset of the four pages and report their rows.

    All datasets switch together at the end. A run that fails, or during which an input
    changes, leaves the earlier refresh in place. What several datasets need is computed once.
    """
    chosen = filters or PageFilters()
    inputs = [f"{folder}/{name}.parquet" for name in INPUTS]
    state = store.fingerprint(spark, inputs)
    run = new_folder(_home(spark, folder))

    shipments = stored(view(spark, folder, extra=["supplier_id"]), "dashboard-shipments")
    executive = _among(_among(shipments, "year", chosen.years), "origin_region", chosen.origin_regions)
    stock = stored(inventory_rows_with_health(spark, folder), "dashboard-stock")
    scores = model_jobs.shipment_scores(spark, folder)

    def save(dataset: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{run}/{dataset}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{dataset}")

    risks = save("shipment_risk_view", dashboard.shipment_risk_view(
        shipments, scores, chosen.statuses, chosen.modes, chosen.risk_levels, chosen.date_from, chosen.date_to))
    latest = save("latest_inventory", dashboard.latest_inventory(
        stock, chosen.warehouses, chosen.categories, chosen.critical_only))

    def supplier_risk() -> DataFrame:
        table = model_jobs.supplier_risk_job(spark, folder)
        return _among(_among(table, "tier", chosen.tiers), "region", chosen.supplier_regions)

    pages: dict[str, dict[str, Callable[[], DataFrame]]] = {
        "executive": {
            "executive_kpis": lambda: dashboard.executive_kpis(executive),
            "monthly_otd_trend": lambda: dashboard.monthly_otd_trend(executive),
            "disruption_timeline": lambda: dashboard.disruption_timeline(star(spark, folder).events),
            "region_route_matrix": lambda: dashboard.region_route_matrix(executive),
            "mode_cost_quadrants": lambda: explore.mode_cost_quadrants(executive),
        },
        "shipment": {
            "shipment_risk_view": lambda: risks,
            "risk_level_counts": lambda: dashboard.risk_level_counts(risks),
            "carrier_risk_ranking": lambda: dashboard.carrier_risk_ranking(risks),
        },
        "supplier": {
            "supplier_performance": lambda: dashboard.supplier_performance(shipments),
            "supplier_risk_job": supplier_risk,
        },
        "inventory": {
            "latest_inventory": lambda: latest,
            "stock_health_counts": lambda: dashboard.stock_health_counts(latest),
            "healthy_share_matrix": lambda: dashboard.healthy_share_matrix(latest),
            "reorder_alerts": lambda: dashboard.reorder_alerts(latest),
            "linear_stock_forecast": lambda: dashboard.linear_stock_forecast(stock),
            "days_of_supply": lambda: dashboard.days_of_supply(stock),
        },
    }

    def rows_stored(job: tuple[str, str, Callable[[], DataFrame]]) -> tuple[str, str, int]:
        page, dataset, make = job
        rows = make()
        return page, dataset, (rows if rows is risks or rows is latest else save(dataset, rows)).count()

    jobs = [(page, dataset, make) for page, datasets in pages.items() for dataset, make in datasets.items()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        report = list(pool.map(rows_stored, jobs))
    if store.fingerprint(spark, inputs) != state:
        raise RuntimeError("the inputs changed during the refresh; the earlier one stays in place")
    publish(spark, _home(spark, folder), {dataset: f"{run}/{dataset}" for _, dataset, _ in jobs})
    return spark.createDataFrame(report, "page string, dataset string, rows bigint")
