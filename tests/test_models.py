"""Model features, fitted preprocessing, models and supplier risk against brute-force versions and laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargoscope.functions.quantiles import grouped_percentile
from cargoscope.models import prep
from cargoscope.models.features import DELAY_CATEGORICAL, DELAY_NUMERIC
from cargoscope.operators.scoring import scores_from_probability
from cargoscope.plans import model_jobs as jobs
from cargoscope.sources import load
from tests.oracle import assert_same, duck


def test_grouped_percentile_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [("a", float(x)) for x in rng.normal(size=1500)]
    rows += [("b", float(x)) for x in rng.integers(0, 5, size=800)]  # many repeated values
    rows += [("c", 3.0), ("c", None), ("d", None)]  # a single value, and a group without values
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.99, 0.0, 1.0):
        # A small accuracy sends groups a and b through the bracketed path.
        got = {r["g"]: r["p"] for r in grouped_percentile(df, ["g"], "v", q, "p", accuracy=100).collect()}
        for g in ("a", "b", "c"):
            vals = np.array([v for k, v in rows if k == g and v is not None])
            assert got[g] == pytest.approx(float(np.percentile(vals, q * 100)), abs=1e-12)
        assert got["d"] is None


def _pdf(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_delay_features_shape(spark, sf0001):
    f = jobs.delay_features(spark, sf0001)
    assert f.columns[:2] == ["shipment_id", "label"] and len(f.columns) == 2 + 5 + 19
    assert f.count() == f.select("shipment_id").distinct().count()
    assert dict(f.dtypes)["value_per_kg"] == "double" and dict(f.dtypes)["ship_dow"] == "int"


def test_encoding_imputation_and_scaling_brute_force(spark, sf0001):
    rows = _pdf(jobs._delay_rows(spark, sf0001))
    fit = rows[pd.to_datetime(rows["ship_date"]).dt.year == 2023]
    codes = _pdf(jobs.category_encoding(spark, sf0001))
    for col in DELAY_CATEGORICAL:
        vocab = sorted(v for v in fit[col].dropna().unique())
        want = {v: i for i, v in enumerate(vocab)}
        got = codes[codes.feature == col].set_index("shipment_id")
        for sid, value in rows.set_index("shipment_id")[col].items():
            assert got.loc[sid, "code"] == want.get(value, 0)
    imputed = _pdf(jobs.median_imputation(spark, sf0001))
    z = _pdf(jobs.feature_standardization(spark, sf0001))
    for col in DELAY_NUMERIC:
        vals = fit[col].dropna().astype(float)
        med = float(np.median(vals)) if len(vals) else None
        got = imputed[imputed.feature == col].set_index("shipment_id")
        src = rows.set_index("shipment_id")[col]
        filled = src.isna()
        assert (got.loc[filled[filled].index, "filled"]).all() if med is not None else True
        expected = src.astype(float).fillna(med if med is not None else np.nan)
        np.testing.assert_allclose(got.loc[src.index, "value"].astype(float), expected, rtol=1e-12)
        fit_vals = expected.loc[fit["shipment_id"]]
        mean, std = fit_vals.mean(), fit_vals.std(ddof=0)
        want_z = (expected - mean) / std if std > 0 else expected * 0.0
        got_z = z[z.feature == col].set_index("shipment_id").loc[src.index, "z"].astype(float)
        np.testing.assert_allclose(got_z, want_z, rtol=1e-9, atol=1e-12)


def test_linear_inputs_are_standardised(spark, sf0001, tmp_path):
    fit = jobs._fitting(jobs._delay_rows(spark, sf0001))
    prep.fit_prep(fit, DELAY_CATEGORICAL, DELAY_NUMERIC, scale=True).save(spark, str(tmp_path / "prep"))
    fitted = prep.Prep.load(spark, str(tmp_path / "prep"))
    x = _pdf(prep.apply_prep(fit, fitted, scale=True))
    assert list(x.columns) == [*DELAY_CATEGORICAL, *DELAY_NUMERIC] and len(x) == fit.count()
    assert np.allclose(x.mean(), 0, atol=1e-9)
    assert all(abs(s - 1) < 1e-9 or s == 0 for s in x.std(ddof=0))


def test_split_dataset_rules(spark, sf001):
    s = {(r["split"], r["side"]): r for r in jobs.split_dataset(spark, sf001).collect()}
    train, test = s[("severity", "train")]["rows"], s[("severity", "test")]["rows"]
    assert abs(train / (train + test) - 0.8) <= 0.01
    assert s[("classifier", "train")]["positives"] is not None and s[("forecast", "train")]["positives"] is None


def test_risk_level_bands(spark):
    ps = [0.0, 0.1, 0.25, 0.2500001, 0.40, 0.41, 0.60, 0.61, 1.0]
    rows = scores_from_probability(spark.createDataFrame([(p,) for p in ps], "delay_probability double")).collect()
    levels = [r["risk_level"] for r in rows]
    assert levels == [None, "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL"]
    assert [r["risk_flag"] for r in rows][4] is True


def test_severity_model_beats_median(spark, sf001):
    rows = jobs.severity_report(spark, sf001).collect()
    chosen = [r for r in rows if r["selected"]]
    assert len(chosen) == 1 and chosen[0]["test_mae"] < chosen[0]["median_baseline_mae"]
    actions = jobs.severity_actions(spark, sf001)
    assert actions.filter(F.col("predicted_delay_days") < 0).count() == 0


def test_inventory_ts_features_brute_force(spark, sf0001):
    from cargoscope.plans.common import inventory_rows
    iv = _pdf(inventory_rows(spark, sf0001))
    got = _pdf(jobs.inventory_ts_features(spark, sf0001)).set_index(["product_id", "warehouse_id", "date"])
    checked = 0
    for (p, w), g in iv.sort_values("date").groupby(["product_id", "warehouse_id"]):
        if len(g) < 60:
            continue
        g = g.reset_index(drop=True)
        s = g["stock_level"].astype(float)
        prev = s.shift(1)
        exp = pd.DataFrame({
            "date": g["date"], "lag30": s.shift(30), "mean30": prev.rolling(30).mean(),
            "std7": prev.rolling(7).std(),
            "trend": prev.rolling(7).apply(lambda x: np.polyfit(range(7), x, 1)[0], raw=True),
            "target": s.shift(-30),
        }).dropna()
        for _, r in exp.iterrows():
            key = (p, w, r["date"])
            if key not in got.index:
                continue
            row = got.loc[key]
            assert row["stock_lag_30d"] == r["lag30"] and row["target_30"] == r["target"]
            assert row["rolling_mean_30d"] == pytest.approx(r["mean30"])
            assert row["rolling_std_7d"] == pytest.approx(r["std7"])
            assert row["stock_trend"] == pytest.approx(r["trend"], abs=1e-9)
            checked += 1
    assert checked > 0


def test_forecast_outputs(spark, sf001):
    quality = jobs.forecaster_quality(spark, sf001).first()
    assert quality["model_mae"] <= quality["persistence_mae"]
    table = jobs.inventory_forecast_job(spark, sf001)
    assert table.count() == table.select("product_id", "warehouse_id").distinct().count()
    bt = jobs.forecast_backtest(spark, sf001)
    per = bt.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("series_mae").alias("m"))
    assert per.filter((F.col("n") < 30) | (F.col("n") > 120) | (F.col("m") != 1)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_star_tables(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    first = load.load_star_tables(spark, path, str(tmp_path / "star"))
    assert_same(first, duck(path), load.LOAD_STAR_TABLES_SQL)
    again = load.load_star_tables(spark, path, str(tmp_path / "star"))
    assert sorted(first.collect()) == sorted(again.collect())
    stored = load.read_stored(spark, str(tmp_path / "star"), "fact_shipments")
    assert math.isclose(stored.count(), first.filter("table_name = 'fact_shipments'").first()["rows_loaded"])


SQL_CASES = [
    ("delay_features", jobs.delay_features, "features", "DELAY_FEATURES_SQL"),
    ("category_encoding", jobs.category_encoding, "prep", "CATEGORY_ENCODING_SQL"),
    ("median_imputation", jobs.median_imputation, "prep", "MEDIAN_IMPUTATION_SQL"),
    ("feature_standardization", jobs.feature_standardization, "prep", "FEATURE_STANDARDIZATION_SQL"),
    ("supplier_risk_features", jobs.supplier_risk_features, "features", "SUPPLIER_RISK_FEATURES_SQL"),
]


@pytest.mark.parametrize("name,job,module,const", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, module, const):
    import importlib
    sql = getattr(importlib.import_module(f"cargoscope.models.{module}"), const)
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inventory_ts_features_sql(spark, request, folder):
    from cargoscope.models.features import INVENTORY_TS_FEATURES_SQL
    path = request.getfixturevalue(folder)
    assert_same(jobs.inventory_ts_features(spark, path), duck(path), INVENTORY_TS_FEATURES_SQL)


def test_percentile_of_heavily_tied_values(spark):
    """Ties are counted, not gathered: one value holds three quarters of the rows."""
    rows = spark.range(400_000).select(
        F.lit("a").alias("k"), F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(-1).cast("double").alias("v"))
    values = np.array([i if i % 4 == 0 else -1 for i in range(400_000)], float)
    for q in (0.1, 0.75, 0.9):
        got = grouped_percentile(rows, ["k"], "v", q, "p").first()["p"]
        assert got == pytest.approx(np.quantile(values, q))
