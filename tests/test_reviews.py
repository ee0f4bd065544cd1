"""Reviews against their reference SQL, and contract years on small rows made up for the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from cargoscope.operators import reviews
from cargoscope.plans import kpi_jobs
from cargoscope.plans import review_jobs as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("disruption_watchlist", jobs.disruption_watchlist, reviews.DISRUPTION_WATCHLIST_SQL),
    ("stockout_causes", jobs.stockout_causes, reviews.STOCKOUT_CAUSES_SQL),
    ("contract_year_review", jobs.contract_year_review, reviews.CONTRACT_YEAR_REVIEW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_causes_add_up_to_the_streaks(spark, sf001):
    causes = jobs.stockout_causes(spark, sf001).groupBy("product_id", "warehouse_id").agg({"*": "count", "stockout_days": "sum"})
    streaks = kpi_jobs.stockout_streaks(spark, sf001)
    assert sorted(map(tuple, causes.select("product_id", "warehouse_id", "count(1)", "sum(stockout_days)").collect())) == sorted(
        map(tuple, streaks.select("product_id", "warehouse_id", "total_stockout_events", "total_stockout_days").collect()))


def test_contract_years_from_a_leap_day(spark):
    suppliers = spark.createDataFrame(
        [("a", date(2020, 2, 29), 0.5), ("b", date(2023, 6, 1), None)],
        "supplier_id string, contract_start_date date, reliability_score double")
    days = [("a", date(2020, 2, 28)), ("a", date(2021, 2, 27)), ("a", date(2021, 2, 28)), ("a", date(2024, 2, 28)),
            ("a", date(2024, 2, 29)), ("b", date(2023, 6, 1)), ("x", date(2023, 6, 1))]
    rows = [(s, d, "Delivered", i % 2 == 0, 2, Decimal(100), 7.0, 5) for i, (s, d) in enumerate(days)]
    s = spark.createDataFrame(rows, "supplier_id string, ship_date date, status string, is_delayed boolean, delay_days int, "
                                    "shipment_value_usd decimal(18,2), actual_transit_days double, planned_transit_days int")
    found = {(r.supplier_id, r.contract_year): r for r in reviews.contract_year_review(s, suppliers).collect()}
    assert {k: r.year_start for k, r in found.items()} == {
        ("a", 1): date(2020, 2, 29), ("a", 2): date(2021, 2, 28), ("a", 4): date(2023, 2, 28), ("a", 5): date(2024, 2, 29),
        ("b", 1): date(2023, 6, 1)}
    assert [found["a", y].on_time_change for y in (1, 2, 4, 5)] == [None, -1.0, None, -1.0]
    assert found["a", 2].late_cost_usd == pytest.approx(1.0) and found["b", 1].promise_gap is None
