"""The dashboard refresh: whole, filtered, and safe when it fails. Scores come from a stand-in to save training."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargoscope.operators import dashboard
from cargoscope.plans import dashboard_jobs, refresh_jobs
from cargoscope.plans.common import view
from cargoscope.plans.refresh_jobs import PageFilters, dashboard_refresh, dashboard_table
from tests.oracle import rows_of_spark


@pytest.fixture(autouse=True)
def _stand_in_scores(monkeypatch):
    def scores(spark, folder):
        return dashboard.with_standin_scores(view(spark, folder, extra=["reliability_score"]))

    monkeypatch.setattr(refresh_jobs.model_jobs, "shipment_scores", scores)


def test_refresh_stores_every_dataset(spark, odd):
    report = {r.dataset: (r.page, r.rows) for r in dashboard_refresh(spark, odd).collect()}
    assert len(report) == 16
    for name in ("executive_kpis", "region_route_matrix", "carrier_risk_ranking", "shipment_risk_view", "supplier_performance",
                 "latest_inventory", "healthy_share_matrix", "days_of_supply", "linear_stock_forecast"):
        expected = getattr(dashboard_jobs, name)(spark, odd)
        found = dashboard_table(spark, odd, name)
        assert found.columns == expected.columns and found.count() == report[name][1] == expected.count()
        assert sorted(map(str, rows_of_spark(found, 6))) == sorted(map(str, rows_of_spark(expected, 6)))


def test_filters_hold_for_their_page(spark, odd):
    region, hub = [dashboard_jobs.latest_inventory(spark, odd).first()[c] for c in ("category", "warehouse_name")]
    dashboard_refresh(spark, odd, PageFilters(years=[2023], modes=["Rail"], risk_levels=["HIGH", "LOW"], tiers=["Tier 1"],
                                              warehouses=[hub], categories=[region], critical_only=True))
    assert dashboard_table(spark, odd, "monthly_otd_trend").filter("year_month >= '2024'").count() == 0
    risks = dashboard_table(spark, odd, "shipment_risk_view")
    assert {tuple(r) for r in risks.select("transport_mode").distinct().collect()} <= {("Rail",)}
    assert dashboard_table(spark, odd, "supplier_risk_job").filter("tier <> 'Tier 1'").count() == 0
    assert dashboard_table(spark, odd, "latest_inventory").filter((F.col("warehouse_name") != hub) | ~F.col("is_critical")).count() == 0
    nothing = PageFilters(years=[1999], statuses=["none"], tiers=["none"], warehouses=["none"])
    report = {r.dataset: r.rows for r in dashboard_refresh(spark, odd, nothing).collect()}
    assert report["latest_inventory"] == report["shipment_risk_view"] == report["supplier_risk_job"] == 0
    assert report["executive_kpis"] == 1 and report["stock_health_counts"] == 4 and report["days_of_supply"] > 0


def test_a_failed_refresh_keeps_the_earlier_one(spark, odd, monkeypatch):
    dashboard_refresh(spark, odd)
    before = sorted(dashboard_table(spark, odd, "carrier_risk_ranking").collect())

    def fail(*_):
        raise ValueError("made up for this test")

    monkeypatch.setattr(refresh_jobs.dashboard, "reorder_alerts", fail)
    with pytest.raises(ValueError):
        dashboard_refresh(spark, odd, PageFilters(modes=["none"]))
    assert sorted(dashboard_table(spark, odd, "carrier_risk_ranking").collect()) == before
