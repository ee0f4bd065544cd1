"""The input that concurrent fits share."""

from __future__ import annotations

from pyspark.sql import functions as F
from cargoscope.models.features import FORECAST_CATEGORICAL, FORECAST_NUMERIC
from cargoscope.plans import model_jobs


def test_stock_features_are_made_once_for_training_and_forecast(spark, monkeypatch, tmp_path):
    for name in model_jobs.INVENTORY_INPUTS:
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    made = spark.sparkContext.accumulator(0)

    def count(x: int) -> int:
        made.add(1)
        return x % 23

    target = F.udf(count, "int").asNondeterministic()
    numbers = {c: ((F.col("id") * (i + 3)) % 29).cast("int") for i, c in enumerate(FORECAST_NUMERIC)}
    levels = {c: (F.col("id") % 31).cast("int") for c in
              ["stock_level", "reorder_point", "optimal_stock_level", "daily_demand_units"]}
    rows = spark.range(600).withColumns(
        {c: F.concat(F.lit(c), F.col("id") % 3) for c in FORECAST_CATEGORICAL} | numbers | levels | {
            "product_id": F.concat(F.lit("P"), F.col("id") % 2), "warehouse_id": F.lit("W"),
            "date": F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")), "target_30": target("id")})
    monkeypatch.setattr(model_jobs, "inventory_ts_features", lambda *_: rows.drop("id"))
    assert model_jobs.inventory_forecast_job(spark, str(tmp_path)).count() == 2
    assert made.value == 600
