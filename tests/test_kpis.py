"""KPI reports against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from cargoscope.operators import derive, kpis, views
from cargoscope.operators import clean
from cargoscope.plans import kpi_jobs
from tests.oracle import assert_same, duck

CASES = [
    ("shipments_clean", kpi_jobs.shipments_clean, clean.SHIPMENTS_CLEAN_SQL),
    ("inventory_clean", kpi_jobs.inventory_clean, clean.INVENTORY_CLEAN_SQL),
    ("shipment_view", kpi_jobs.shipment_view, views.SHIPMENT_VIEW_SQL),
    ("inventory_view", kpi_jobs.inventory_view, views.INVENTORY_VIEW_SQL),
    ("enrich_events", kpi_jobs.enrich_events, derive.ENRICH_EVENTS_SQL),
    ("attribute_disruptions", kpi_jobs.attribute_disruptions, derive.ATTRIBUTE_DISRUPTIONS_SQL),
    ("derive_shipment_measures", kpi_jobs.derive_shipment_measures, derive.DERIVE_SHIPMENT_MEASURES_SQL),
    ("classify_stock_health", kpi_jobs.classify_stock_health, derive.CLASSIFY_STOCK_HEALTH_SQL),
    ("otd_by_quarter", kpi_jobs.otd_by_quarter, kpis.OTD_BY_QUARTER_SQL),
    ("executive_scorecard", kpi_jobs.executive_scorecard, kpis.EXECUTIVE_SCORECARD_SQL),
    ("delay_by_mode", kpi_jobs.delay_by_mode, kpis.DELAY_BY_MODE_SQL),
    ("monthly_delay_trend", kpi_jobs.monthly_delay_trend, kpis.MONTHLY_DELAY_TREND_SQL),
    ("route_risk_matrix", kpi_jobs.route_risk_matrix, kpis.ROUTE_RISK_MATRIX_SQL),
    ("supplier_scorecard", kpi_jobs.supplier_scorecard, kpis.SUPPLIER_SCORECARD_SQL),
    ("lead_time_predictability", kpi_jobs.lead_time_predictability, kpis.LEAD_TIME_PREDICTABILITY_SQL),
    ("stockout_streaks", kpi_jobs.stockout_streaks, kpis.STOCKOUT_STREAKS_SQL),
    ("inventory_health_snapshot", kpi_jobs.inventory_health_snapshot, kpis.INVENTORY_HEALTH_SNAPSHOT_SQL),
    ("disruption_impact", kpi_jobs.disruption_impact, kpis.DISRUPTION_IMPACT_SQL),
    ("supplier_percentiles", kpi_jobs.supplier_percentiles, kpis.SUPPLIER_PERCENTILES_SQL),
    ("year_over_year", kpi_jobs.year_over_year, kpis.YEAR_OVER_YEAR_SQL),
    ("worst_delays", kpi_jobs.worst_delays, kpis.WORST_DELAYS_SQL),
    ("carrier_benchmark", kpi_jobs.carrier_benchmark, kpis.CARRIER_BENCHMARK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_reports_read_only_their_columns_of_stored_shipments(spark, odd, capfd):
    first = kpi_jobs.shipments_clean(spark, odd)
    assert first.inputFiles() == kpi_jobs.shipments_clean(spark, odd).inputFiles()
    kpi_jobs.delay_by_mode(spark, odd).explain("formatted")
    schema = next(x for x in capfd.readouterr().out.splitlines() if x.startswith("ReadSchema"))
    assert "transport_mode" in schema and "disruption_cause" not in schema and "product_id" not in schema
