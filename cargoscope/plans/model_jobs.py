"""Jobs for the delay classifier, the severity regression and their preprocessing outputs.

Training jobs save the selected model under the storage root (see
``models.registry``); scoring jobs apply the saved one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.models import classifier, features, forecast, prep, regressor, registry, supplier_risk
from cargoscope.models.features import DELAY_CATEGORICAL, DELAY_NUMERIC, VIEW_EXTRA
from cargoscope.operators.monitoring import monitor_delay_model
from cargoscope.operators.scoring import scores_from_probability
from cargoscope.plans.common import inventory_rows, shipments, star, view
from cargoscope.session import run_folder, stored
from cargoscope.sources import load, store

logger = logging.getLogger(__name__)

SHIPMENT_INPUTS = ["fact_shipments", "dim_suppliers", "dim_products", "dim_warehouses"]

# Saved models by kind; the number changes with the training code.
CLASSIFIER, SEVERITY, FORECASTER = "delay_classifier-4", "severity_model-4", "stock_forecaster-4"

SCORES_SCHEMA = ("shipment_id string, status string, delay_risk_score double, risk_level string, "
                 "risk_flag boolean, delay_probability double")


def _inputs(folder: str, names=SHIPMENT_INPUTS) -> list[str]:
    return [f"{folder}/{n}.parquet" for n in names]


def _feature_view(spark: SparkSession, folder: str) -> DataFrame:
    return view(spark, folder, extra=VIEW_EXTRA)


def _delay_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.delay_features(_feature_view(spark, folder), keep=("ship_date",))


def _fitting(rows: DataFrame) -> DataFrame:
    return rows.filter(F.year("ship_date") == 2023)


def delay_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.delay_features(_feature_view(spark, folder))


def category_encoding(spark: SparkSession, folder: str) -> DataFrame:
    rows = _delay_rows(spark, folder)
    codes = prep.fit_codes(_fitting(rows).select("shipment_id", *DELAY_CATEGORICAL), DELAY_CATEGORICAL)
    # Once stored, the codes have a known size, so Spark need not shuffle the rows to join them.
    codes = stored(codes, "category-codes")
    return prep.encode_long(rows, codes, DELAY_CATEGORICAL)


def median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    rows = _delay_rows(spark, folder)
    medians = prep.fit_medians(_fitting(rows), DELAY_NUMERIC)
    return prep.impute_long(rows, medians, DELAY_NUMERIC)


def feature_standardization(spark: SparkSession, folder: str) -> DataFrame:
    rows = _delay_rows(spark, folder)
    medians = stored(prep.fit_medians(_fitting(rows), DELAY_NUMERIC), "medians")
    scaler = prep.fit_scaler(prep.impute_long(_fitting(rows), medians, DELAY_NUMERIC))
    return prep.standardize_long(prep.impute_long(rows, medians, DELAY_NUMERIC), scaler)


def severity_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.severity_features(_feature_view(spark, folder))


def inventory_ts_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.inventory_ts_features(inventory_rows(spark, folder))


def split_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and class balance of the classifier, severity and forecast splits."""
    c = _delay_rows(spark, folder).select(
        F.lit("classifier").alias("split"),
        F.when(F.year("ship_date") == 2023, "train").when(F.year("ship_date") == 2024, "test").alias("side"),
        F.col("label").cast("int").alias("label"))
    s = severity_features(spark, folder).select(
        F.lit("severity").alias("split"),
        F.when(regressor.train_side(), "train").otherwise("test").alias("side"),
        F.lit(None).cast("int").alias("label"))
    f = inventory_ts_features(spark, folder).select(
        F.lit("forecast").alias("split"),
        F.when(F.col("date") < F.lit("2024-06-01").cast("date"), "train").otherwise("test").alias("side"),
        F.lit(None).cast("int").alias("label"))
    rows = c.filter(F.col("side").isNotNull()).unionByName(s).unionByName(f)
    g = rows.groupBy("split", "side").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives"))
    return g.select("split", "side", "rows", "positives",
                    (F.col("positives") / F.col("rows")).alias("positive_share"))


# ------------------------------------------------------------ classifier

def _train_classifier(rows: DataFrame, path: str) -> None:
    report, bundle = classifier.train_delay_classifier(rows)
    bundle.save(f"{path}/bundle")
    report.write.parquet(f"{path}/report")


def delay_bundle(spark: SparkSession, folder: str) -> classifier.Bundle:
    """The saved delay classifier, trained first if there is none."""
    return registry.load_or_train(
        spark, CLASSIFIER, _inputs(folder), lambda path: _train_classifier(_delay_rows(spark, folder), path),
        lambda path: classifier.Bundle.load(spark, f"{path}/bundle"))


def train_delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the classifier, unless the saved one has seen these inputs, and return its report."""
    path = registry.train_if_changed(
        spark, CLASSIFIER, _inputs(folder), lambda path: _train_classifier(_delay_rows(spark, folder), path))
    return spark.read.parquet(f"{path}/report")


def shipment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipment of the view scored by the selected classifier (lazy, not exported)."""
    bundle = delay_bundle(spark, folder)
    v = _feature_view(spark, folder)
    trainable = features.delay_feature_columns(v).filter(F.col("status").isin(*features.TRAINABLE_STATUSES))
    rows = features.cap_value_per_kg(features.delay_feature_columns(v), features.value_cap(trainable))
    p = bundle.probability(rows, keep=("shipment_id", "status"))
    p = p.withColumn("delay_probability", F.least(F.greatest("delay_probability", F.lit(0.0)), F.lit(1.0)))
    return scores_from_probability(p).select(
        "shipment_id", "status", "delay_risk_score", "risk_level", "risk_flag", "delay_probability")


def score_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Score every shipment, export the scores as headered CSV and return them read back from it."""
    out = f"{run_folder(spark, 'shipment_scores')}/scores.csv"
    shipment_scores(spark, folder).write.options(**AS_IS).csv(out)
    return spark.read.options(**AS_IS).schema(SCORES_SCHEMA).csv(out)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return classifier.feature_importance(delay_bundle(spark, folder))


# ------------------------------------------------------------ severity

def _train_severity(spark: SparkSession, rows: DataFrame, path: str) -> None:
    report, bundle, baseline = regressor.train_severity_model(rows)
    bundle.save(f"{path}/bundle")
    report.withColumn("median_baseline_mae", F.lit(baseline)).write.parquet(f"{path}/report")


def severity_bundle(spark: SparkSession, folder: str) -> regressor.SeverityBundle:
    """The saved severity model, trained first if there is none."""
    return registry.load_or_train(
        spark, SEVERITY, _inputs(folder), lambda path: _train_severity(spark, severity_features(spark, folder), path),
        lambda path: regressor.SeverityBundle.load(spark, f"{path}/bundle"))


def severity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test errors of the severity candidates beside the error of always predicting the training median."""
    path = registry.train_if_changed(
        spark, SEVERITY, _inputs(folder), lambda path: _train_severity(spark, severity_features(spark, folder), path))
    return spark.read.parquet(f"{path}/report")


def train_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    return severity_report(spark, folder).drop("median_baseline_mae")


def severity_actions(spark: SparkSession, folder: str) -> DataFrame:
    flagged = shipment_scores(spark, folder).filter("risk_flag").select("shipment_id")
    rows = features.severity_feature_columns(_feature_view(spark, folder)).join(flagged, "shipment_id", "left_semi")
    return regressor.severity_actions(rows, severity_bundle(spark, folder))


# ------------------------------------------------------------ supplier risk

def supplier_risk_features(spark: SparkSession, folder: str) -> DataFrame:
    t = star(spark, folder)
    return features.supplier_risk_features(shipments(spark, folder), t.suppliers)


def supplier_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_risk.supplier_risk_score(supplier_risk_features(spark, folder))


def _stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The risk scores written once to a run folder, so randomised steps all see the same rows."""
    out = f"{run_folder(spark, 'supplier_scores')}/scores"
    supplier_risk_score(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def supplier_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_risk.supplier_risk_tiers(_stored_scores(spark, folder))


def supplier_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_risk.supplier_anomalies(_stored_scores(spark, folder))


def supplier_pca(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_risk.supplier_pca(_stored_scores(spark, folder))


def risk_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_risk.risk_score_distribution(supplier_risk_score(spark, folder), star(spark, folder).suppliers)


# Text goes to CSV and back as it is, with any spaces around it.
AS_IS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

RISK_TABLE_SCHEMA = ("supplier_id string, supplier_name string, tier string, region string, risk_score double, "
                     "risk_tier string, is_anomaly boolean, delay_rate double, avg_delay_days double, "
                     "total_shipments bigint")


def supplier_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score, tier and flag every supplier; export the ranked table and the tier and anomaly counts as CSV."""
    run = run_folder(spark, "supplier_risk")
    feats = supplier_risk_features(spark, folder)
    feats.write.parquet(f"{run}/features")
    feats = spark.read.parquet(f"{run}/features")
    scores = supplier_risk.supplier_risk_score(feats)
    scores.write.parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    tiers = supplier_risk.supplier_risk_tiers(scores)
    anomalies = supplier_risk.supplier_anomalies(scores)
    table = supplier_risk.supplier_risk_table(feats, scores, tiers, anomalies)
    table.write.parquet(f"{run}/table")
    table = spark.read.parquet(f"{run}/table")
    table.drop("rank", "band").write.options(**AS_IS).csv(f"{run}/supplier_risk.csv")
    ranked = spark.read.options(**AS_IS).schema(RISK_TABLE_SCHEMA).csv(f"{run}/supplier_risk.csv").join(
        table.select("supplier_id", "rank", "band"), "supplier_id")
    counts = ranked.groupBy(F.lit("risk_tier").alias("kind"), F.col("risk_tier").alias("name")).count().unionByName(
        ranked.groupBy(F.lit("anomaly").alias("kind"), F.col("is_anomaly").cast("string").alias("name")).count())
    counts.coalesce(1).write.options(**AS_IS).csv(f"{run}/counts.csv")
    return ranked


# ------------------------------------------------------------ stock forecasting

INVENTORY_INPUTS = ["fact_inventory", "dim_products", "dim_warehouses"]

FORECAST_SCHEMA = ("product_id string, warehouse_id string, stock_level int, forecast_stock_30d double, "
                   "reorder_point int, optimal_stock_level int, stockout_alert boolean, "
                   "days_until_stockout double, daily_demand_units int")


def stockout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.stockout_alerts(inventory_rows(spark, folder))


def _forecast_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stock features, stored: training reads them many times, and their windows sort every series."""
    return stored(inventory_ts_features(spark, folder), "forecast-rows")


def _train_forecaster(spark: SparkSession, rows: DataFrame, path: str) -> None:
    model, quality = forecast.train_forecaster(rows)
    model.save(f"{path}/forecaster")
    spark.createDataFrame([(quality["model_mae"], quality["persistence_mae"])],
                          "model_mae double, persistence_mae double").write.parquet(f"{path}/quality")


def forecaster(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> forecast.Forecaster:
    """The saved stock forecaster, trained first if there is none, on ``rows`` where the stock features are at hand."""
    return registry.load_or_train(
        spark, FORECASTER, _inputs(folder, INVENTORY_INPUTS),
        lambda path: _train_forecaster(spark, _forecast_rows(spark, folder) if rows is None else rows, path),
        lambda path: forecast.Forecaster.load(spark, f"{path}/forecaster"))


def forecaster_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the forecaster beside that of predicting no change."""
    path = registry.train_if_changed(
        spark, FORECASTER, _inputs(folder, INVENTORY_INPUTS),
        lambda path: _train_forecaster(spark, _forecast_rows(spark, folder), path))
    return spark.read.parquet(f"{path}/quality")


def inventory_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every series 30 days ahead, export the table as headered CSV and return it read back."""
    rows = _forecast_rows(spark, folder)
    table = forecast.forecast_table(rows, forecaster(spark, folder, rows))
    out = f"{run_folder(spark, 'stock_forecast')}/forecast.csv"
    table.write.options(**AS_IS).csv(out)
    return spark.read.options(**AS_IS).schema(FORECAST_SCHEMA).csv(out)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    rows = _forecast_rows(spark, folder)
    return forecast.forecast_backtest(rows, forecaster(spark, folder, rows))


# ------------------------------------------------------------ all models

MODEL_RUNS = "model string, status string, rows bigint, metric string, value double, baseline double, beats_baseline boolean"


def train_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and apply all four models; one row for each, also when its training failed.

    A failure is logged and leaves the other models and its own earlier version alone. ``baseline`` comes
    from the features, so a failed model has one too.
    """

    def classify() -> float:
        value = train_delay_classifier(spark, folder).filter("selected").first()["test_auc"]
        score_shipments(spark, folder)
        return value

    def severity() -> float:
        return train_severity_model(spark, folder).filter("selected").first()["test_mae"]

    def supplier() -> None:
        supplier_risk_job(spark, folder)

    def stock() -> float:
        value = forecaster_quality(spark, folder).first()["model_mae"]
        inventory_forecast_job(spark, folder)
        return value

    runs = [
        ("delay_classifier", delay_features, "test_auc", lambda rows: 0.5, classify),
        ("delay_severity", severity_features, "test_mae", regressor.median_mae, severity),
        ("supplier_risk", supplier_risk_features, None, lambda rows: None, supplier),
        ("inventory_forecast", inventory_ts_features, "test_mae", forecast.persistence_mae, stock),
    ]
    report = []
    for name, features_of, metric, baseline_of, train in runs:
        rows = stored(features_of(spark, folder), "training-rows")
        baseline, value, status = baseline_of(rows), None, "SUCCESS"
        try:
            value = train()
        except Exception:  # whatever stops one model must not stop the others
            logger.exception("training %s failed", name)
            status = "FAILED"
        beats = None if value is None else value > baseline if metric == "test_auc" else value < baseline
        report.append((name, status, rows.count(), metric, value, baseline, beats))
    return spark.createDataFrame(report, MODEL_RUNS)


def delay_model_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quality and drift of the saved delay model on shipments with a known outcome."""
    known = _feature_view(spark, folder).filter(F.col("status").isin(*features.TRAINABLE_STATUSES)).select(
        "shipment_id", "ship_date", F.col("is_delayed").cast("int").alias("label"))
    scores = shipment_scores(spark, folder).select("shipment_id", F.col("delay_probability").alias("p"), "risk_flag")
    # Several aggregates read the scores, so the model is applied once.
    return monitor_delay_model(stored(known.join(scores, "shipment_id"), "monitored-scores"))


# ------------------------------------------------------------ loading

def load_star_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the stored star of this folder, by default under the storage root, and report the counts."""
    return load.load_star_tables(spark, folder, root or store.home(spark, "star", folder))
