"""Dashboard and evaluation reports against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from cargoscope.operators import dashboard, scoring
from cargoscope.plans import dashboard_jobs as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("grouped_histograms", jobs.grouped_histograms, dashboard.GROUPED_HISTOGRAMS_SQL),
    ("executive_kpis", jobs.executive_kpis, dashboard.EXECUTIVE_KPIS_SQL),
    ("monthly_otd_trend", jobs.monthly_otd_trend, dashboard.MONTHLY_OTD_TREND_SQL),
    ("disruption_timeline", jobs.disruption_timeline, dashboard.DISRUPTION_TIMELINE_SQL),
    ("region_route_matrix", jobs.region_route_matrix, dashboard.REGION_ROUTE_MATRIX_SQL),
    ("shipment_risk_view", jobs.shipment_risk_view, dashboard.SHIPMENT_RISK_VIEW_SQL),
    ("risk_level_counts", jobs.risk_level_counts, dashboard.RISK_LEVEL_COUNTS_SQL),
    ("carrier_risk_ranking", jobs.carrier_risk_ranking, dashboard.CARRIER_RISK_RANKING_SQL),
    ("search_shipments", jobs.search_shipments, dashboard.SEARCH_SHIPMENTS_SQL),
    ("supplier_performance", jobs.supplier_performance, dashboard.SUPPLIER_PERFORMANCE_SQL),
    ("compare_suppliers", jobs.compare_suppliers, dashboard.COMPARE_SUPPLIERS_SQL),
    ("heuristic_supplier_risk", jobs.heuristic_supplier_risk, dashboard.HEURISTIC_SUPPLIER_RISK_SQL),
    ("latest_inventory", jobs.latest_inventory, dashboard.LATEST_INVENTORY_SQL),
    ("stock_health_counts", jobs.stock_health_counts, dashboard.STOCK_HEALTH_COUNTS_SQL),
    ("healthy_share_matrix", jobs.healthy_share_matrix, dashboard.HEALTHY_SHARE_MATRIX_SQL),
    ("reorder_alerts", jobs.reorder_alerts, dashboard.REORDER_ALERTS_SQL),
    ("linear_stock_forecast", jobs.linear_stock_forecast, dashboard.LINEAR_STOCK_FORECAST_SQL),
    ("days_of_supply", jobs.days_of_supply, dashboard.DAYS_OF_SUPPLY_SQL),
    ("classification_report", jobs.classification_report, scoring.CLASSIFICATION_REPORT_SQL),
    ("threshold_sweep", jobs.threshold_sweep, scoring.THRESHOLD_SWEEP_SQL),
    ("confusion_matrix", jobs.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    ("roc_pr_curves", jobs.roc_pr_curves, scoring.ROC_PR_CURVES_SQL),
    ("regression_metrics", jobs.regression_metrics, scoring.REGRESSION_METRICS_SQL),
    ("error_by_severity", jobs.error_by_severity, scoring.ERROR_BY_SEVERITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_risk_bands_are_right_closed(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.25, 0.2501, 0.40, 0.4001, 0.60, 0.61, 1.0]], "delay_probability double")
    got = [r.risk_level for r in scoring.scores_from_probability(df).collect()]
    assert got == [None, "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL"]
    flags = [r.risk_flag for r in scoring.scores_from_probability(df).collect()]
    assert flags[3] is True


def test_roc_auc_matches_pairwise_definition(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.3), (0, 0.1), (0, 0.1), (1, 0.95)]
    df = spark.createDataFrame(rows, "label int, p double")
    auc = scoring.roc_pr_curves(df).collect()[0].roc_auc
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert abs(auc - pairs / (len(pos) * len(neg))) < 1e-12
