"""Cost-of-delay and ROI formulas: reference SQL on the tables and the published figures on fixed inputs."""

from __future__ import annotations

import pytest

from cargoscope.operators import impact
from cargoscope.plans import impact_jobs as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("regional_delay_cost", jobs.regional_delay_cost, impact.REGIONAL_DELAY_COST_SQL),
    ("supplier_migration_plan", jobs.supplier_migration_plan, impact.SUPPLIER_MIGRATION_PLAN_SQL),
    ("impact_inputs", jobs.impact_inputs, impact.IMPACT_INPUTS_SQL),
    ("cost_of_delay", jobs.cost_of_delay, impact.COST_OF_DELAY_SQL),
    ("monitoring_roi", jobs.monitoring_roi, impact.MONITORING_ROI_SQL),
    ("supplier_migration_roi", jobs.supplier_migration_roi, impact.SUPPLIER_MIGRATION_ROI_SQL),
    ("inventory_buffer_roi", jobs.inventory_buffer_roi, impact.INVENTORY_BUFFER_ROI_SQL),
    ("impact_summary", jobs.impact_summary, impact.IMPACT_SUMMARY_SQL),
    ("impact_sensitivity", jobs.impact_sensitivity, impact.IMPACT_SENSITIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


# The cost model's published inputs: 5,000 shipments, 29.8% late, 12.2 days mean delay, and so on.
PUBLISHED = dict(
    year=2024, total_shipments=5000, avg_shipment_value=9460.0, portfolio_value=47_300_000.0,
    delay_rate=0.298, avg_delay_days=12.2, avg_freight_cost=3840.0, flagged_share=0.22,
    tier1_delay_rate=0.132, tier3_delay_rate=0.384, critical_value=8_500_000.0, critical_tier3_share=0.32,
    stockout_events=1203, avg_inventory_value=3_200_000.0,
)


@pytest.fixture(scope="module")
def published(spark):
    schema = ", ".join(f"{k} {'int' if k == 'year' else 'bigint' if isinstance(v, int) else 'double'}"
                       for k, v in PUBLISHED.items())
    return spark.createDataFrame([tuple(PUBLISHED.values())], schema)


def test_published_cost_of_delay(published):
    r = impact.cost_of_delay(published).first()
    assert round(r.holding) == 859_819
    assert round(r.expediting) == 3_604_608
    assert round(r.stockout) == 5_052_600
    assert round(r.total) == 9_517_027


def test_published_initiatives(published):
    m = impact.monitoring_roi(published).first()
    assert round(m.net) == -448_744 and round(m.roi_pct) == -628 and round(m.payback_months, 1) == -2.3
    s = impact.supplier_migration_roi(published).first()
    assert round(s.net) == 284_142 and round(s.roi_pct) == 610 and round(s.payback_months, 1) == 1.7
    b = impact.inventory_buffer_roi(published).first()
    assert round(b.net) == 3_623_724 and round(b.roi_pct) == 11_979 and round(b.payback_months, 1) == 0.1


def test_published_summary_and_scenarios(published):
    summary = impact.impact_summary(
        impact.monitoring_roi(published), impact.supplier_migration_roi(published),
        impact.inventory_buffer_roi(published), impact.cost_of_delay(published))
    total = summary.filter("initiative = 'total'").first()
    assert round(total.benefit) == 3_459_122
    assert round(total.roi_pct) == 2132
    assert round(total.addressable_pct) == 36
    gross = {r.scenario: round(r.gross) for r in impact.impact_sensitivity(summary).collect()}
    assert gross == {"conservative": 2_075_473, "base": 3_459_122, "optimistic": 5_015_728}
