"""Model monitoring and score curves against plain versions on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoscope.models import registry
from cargoscope.operators.scoring import roc_pr_curves
from cargoscope.plans import model_jobs as jobs


def _pairwise_auc(rows):
    late, punctual = [p for p, y in rows if y], [p for p, y in rows if not y]
    wins = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    return wins / (len(late) * len(punctual)) if late and punctual else None


def _shares(values):
    bins = np.bincount([min(int(p * 10), 9) for p in values], minlength=10) / len(values)
    return np.maximum(bins, 0.0001)


def test_curves_of_unrounded_scores(spark):
    scored = spark.range(200_000).select(F.rand(4).alias("p"), (F.rand(5) < 0.3).cast("int").alias("label"))
    points = roc_pr_curves(scored.filter("label = 1 OR p < 0.7")).toPandas().sort_values("threshold", ascending=False)
    assert len(points) > 150_000 and points.tpr.is_monotonic_increasing and points.fpr.is_monotonic_increasing
    assert points.tpr.iloc[-1] == points.fpr.iloc[-1] == 1
    assert points.roc_auc.iloc[0] == pytest.approx(np.trapezoid([0, *points.tpr], [0, *points.fpr]))


def test_a_failed_training_keeps_the_earlier_model(spark, tmp_path):
    source = tmp_path / "rows"
    source.write_text("1")

    def save(text):
        return lambda path: spark.createDataFrame([(text,)], "x string").write.parquet(path)

    def fail(path):
        save("half")(path)
        raise ValueError("made up for this test")

    inputs = [str(source)]
    first = registry.train_if_changed(spark, "test-model", inputs, save("first"))
    assert registry.train_if_changed(spark, "test-model", inputs, fail) == first
    source.write_text("22")
    with pytest.raises(ValueError):
        registry.train_if_changed(spark, "test-model", inputs, fail)
    assert registry.load_or_train(spark, "test-model", inputs, fail, lambda path: path) == first
    second = registry.train_if_changed(spark, "test-model", inputs, save("second"))
    assert registry.model_path(spark, "test-model", inputs) == second != first


def test_one_failed_model_leaves_the_others(spark, sf001, monkeypatch):
    def fail(*_):
        raise ValueError("made up for this test")

    monkeypatch.setattr(jobs.supplier_risk, "supplier_risk_tiers", fail)
    report = {r.model: r for r in jobs.train_all_models(spark, sf001).collect()}
    assert {m: r.status for m, r in report.items()} == {
        "delay_classifier": "SUCCESS", "delay_severity": "SUCCESS", "supplier_risk": "FAILED", "inventory_forecast": "SUCCESS"}
    assert report["delay_classifier"].beats_baseline and report["delay_severity"].beats_baseline
    assert report["inventory_forecast"].value <= report["inventory_forecast"].baseline
    months = jobs.delay_model_monitor(spark, sf001)
    rows = jobs.split_dataset(spark, sf001).filter("split = 'classifier' AND side = 'test'").first()["rows"]
    assert months.agg(F.sum("shipments")).first()[0] == rows and months.filter("drift < 0").count() == 0
