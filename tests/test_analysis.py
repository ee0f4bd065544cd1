"""Quality, profiling and exploratory reports against reference SQL and brute-force checks."""

from __future__ import annotations

import math

import pytest

from cargoscope.operators import explore, quality
from cargoscope.plans import analysis_jobs as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("expected_null_check", jobs.expected_null_check, quality.EXPECTED_NULL_CHECK_SQL),
    ("quality_scorecard", jobs.quality_scorecard, quality.QUALITY_SCORECARD_SQL),
    ("value_counts", jobs.value_counts, quality.VALUE_COUNTS_SQL),
    ("delay_summary", jobs.delay_summary, quality.DELAY_SUMMARY_SQL),
    ("table_counts", jobs.table_counts, quality.TABLE_COUNTS_SQL),
    ("value_histogram", jobs.value_histogram, quality.VALUE_HISTOGRAM_SQL),
    ("monthly_volume", jobs.monthly_volume, explore.MONTHLY_VOLUME_SQL),
    ("mode_cost_quadrants", jobs.mode_cost_quadrants, explore.MODE_COST_QUADRANTS_SQL),
    ("tier_region_matrix", jobs.tier_region_matrix, explore.TIER_REGION_MATRIX_SQL),
    ("delay_severity_by_cause", jobs.delay_severity_by_cause, explore.DELAY_SEVERITY_BY_CAUSE_SQL),
    ("delay_density_by_cause", jobs.delay_density_by_cause, explore.DELAY_DENSITY_BY_CAUSE_SQL),
    ("delay_pareto", jobs.delay_pareto, explore.DELAY_PARETO_SQL),
    ("quarterly_otd_vs_target", jobs.quarterly_otd_vs_target, explore.QUARTERLY_OTD_VS_TARGET_SQL),
    ("root_cause_summary", jobs.root_cause_summary, explore.ROOT_CAUSE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_missing_value_report_matches_brute_force(spark, odd):
    got = {(r.table_name, r.column_name): r for r in jobs.missing_value_report(spark, odd).collect()}
    con = duck(odd)
    for table in ["fact_shipments", "dim_suppliers", "fact_inventory"]:
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        total = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for c in cols:
            missing, distinct = con.execute(
                f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}').fetchall()[0]
            if missing == 0:
                assert (table, c) not in got
                continue
            row = got[(table, c)]
            assert row.missing == missing
            assert row.distinct_values == distinct
            assert abs(row.missing_pct - 100 * missing / total) < 0.006


def test_constraint_violations_counts(spark, odd):
    rows = {(r.table_name, r.check, r.column_name): r.violations for r in jobs.constraint_violations(spark, odd).collect()}
    con = duck(odd)
    pk = con.execute("SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM fact_shipments GROUP BY shipment_id HAVING count(*) > 1)").fetchall()[0][0]
    assert rows[("fact_shipments", "pk", "shipment_id")] == pk
    fk = con.execute("SELECT count(*) FROM fact_shipments f WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)").fetchall()[0][0]
    assert rows[("fact_shipments", "fk", "product_id")] == fk
    tiers = con.execute("SELECT count(*) FROM dim_suppliers WHERE tier NOT IN ('Tier 1', 'Tier 2', 'Tier 3')").fetchall()[0][0]
    assert rows[("dim_suppliers", "tier_set", "tier")] == tiers
    rel = con.execute("SELECT count(*) FROM dim_suppliers WHERE reliability_score < 0 OR reliability_score > 1").fetchall()[0][0]
    assert rows[("dim_suppliers", "reliability_range", "reliability_score")] == rel
    assert len(rows) == 6 + 10 + 7 + 2


def test_approx_column_profile_within_five_percent(spark, sf001):
    con = duck(sf001)
    for r in jobs.approx_column_profile(spark, sf001).collect():
        exact, nulls, rows = con.execute(
            f'SELECT count(DISTINCT "{r.column_name}"), count(*) - count("{r.column_name}"), count(*) FROM {r.table_name}'
        ).fetchall()[0]
        assert r.rows == rows and r.nulls == nulls
        assert abs(r.approx_distinct - exact) <= 0.05 * exact + 1


def test_approx_delay_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    from cargoscope.operators.clean import SHIPMENTS_CLEAN_SQL
    vals = {}
    for mode, carrier, d in con.execute(
            f"SELECT transport_mode, carrier_name, delay_days FROM ({SHIPMENTS_CLEAN_SQL}) WHERE is_delayed AND delay_days IS NOT NULL").fetchall():
        vals.setdefault((mode, carrier), []).append(d)
    got = jobs.approx_delay_quantiles(spark, sf001).collect()
    assert len(got) == len(vals)
    for r in got:
        xs = sorted(vals[(r.transport_mode, r.carrier_name)])
        n = len(xs)
        assert r.late_rows == n
        assert r.p50 <= r.p90 <= r.p99
        for qq, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = qq * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _t_p_by_integration(t, df, steps=200000):
    # two-sided tail of Student's t by numeric integration of the density
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    a, b = 0.0, abs(t)
    h = (b - a) / steps
    s = 0.0
    for i in range(steps + 1):
        x = a + i * h
        w = 1 if i in (0, steps) else (4 if i % 2 else 2)
        s += w * c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1 - 2 * s * h / 3


@pytest.mark.parametrize("t,df", [(2.074, 22), (1.0, 1), (0.5, 2), (3.2, 5), (-1.7, 9), (0.0, 4), (2.5, 30)])
def test_student_t_p_value(spark, t, df):
    from pyspark.sql import functions as F
    row = spark.range(1).select(explore.student_t_two_sided_p(F.lit(t), F.lit(df)).alias("p")).collect()[0]
    assert abs(row.p - _t_p_by_integration(t, df)) < 1e-7


def test_ttest_and_monthly_health(spark, sf001):
    rows = jobs.monthly_inventory_health(spark, sf001).collect()
    assert len(rows) == 24
    t = jobs.disruption_ttest(spark, sf001).collect()[0]
    a = [r.stockout_pct for r in rows if r.is_disruption_month]
    b = [r.stockout_pct for r in rows if not r.is_disruption_month]
    assert (t.n_a, t.n_b) == (len(a), len(b))
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1)
    sp2 = ((len(a) - 1) * va + (len(b) - 1) * vb) / (len(a) + len(b) - 2)
    tt = (ma - mb) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert abs(t.t - tt) < 1e-9
    assert abs(t.p_value - _t_p_by_integration(tt, len(a) + len(b) - 2)) < 1e-7


def test_correlation_matrix_against_duckdb(spark, sf001):
    got = {(r.var1, r.var2): r for r in jobs.correlation_matrix(spark, sf001).collect()}
    assert len(got) == 81
    con = duck(sf001)
    from cargoscope.operators.views import CTE_V
    exp = con.execute(f"""WITH {CTE_V} SELECT corr(CAST(is_delayed AS DOUBLE), CAST(delay_days AS DOUBLE)),
        corr(CAST(shipment_value_usd AS DOUBLE), CAST(freight_cost_usd AS DOUBLE)), count(shipment_value_usd) FROM V""").fetchall()[0]
    assert abs(got[("is_delayed", "delay_days")].r - exp[0]) < 1e-9
    assert abs(got[("delay_days", "is_delayed")].r - exp[0]) < 1e-9
    assert abs(got[("shipment_value_usd", "freight_cost_usd")].r - exp[1]) < 1e-9
    assert abs(got[("is_delayed", "is_delayed")].r - 1) < 1e-12
    drivers = jobs.delay_drivers(spark, sf001).orderBy("rank").collect()
    assert [d.rank for d in drivers] == list(range(1, 9))
    assert all((d.abs_r or 0) >= (e.abs_r or 0) for d, e in zip(drivers, drivers[1:]))
