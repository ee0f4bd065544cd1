"""Fitted preprocessing for the models: category codes, median imputation and standardisation.

Each step is fitted on the fitting rows with one aggregation and yields a
small table of parameters (a code per category value, a median, mean and
deviation per feature). Constants, a few for each feature, are read to the
driver once and applied inside generated code; category codes stay a stored
table and are joined, whatever its size. The long outputs (one row per shipment and feature) exist for audit
and reporting; medians and scalers are broadcast to them, as a join by feature would send
all rows of a feature to one task. Models use the wide form from ``apply_prep``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoscope.functions.quantiles import grouped_median
from cargoscope.session import stored


def _long(df: DataFrame, key: str, cols: Sequence[str], cast: str) -> DataFrame:
    """``key, feature, value`` rows: one per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(cast).alias("value")) for c in cols])
    return df.select(key, F.inline(pairs))


def fit_codes(rows: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """``feature, value, code``: distinct non-NULL values per column in code-point order, coded from 0."""
    values = _long(rows, rows.columns[0], categorical, "string").select("feature", "value").filter(
        F.col("value").isNotNull()).distinct()
    return values.withColumn("code", (F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1))


def encode_long(rows: DataFrame, codes: DataFrame, categorical: Sequence[str], key: str = "shipment_id") -> DataFrame:
    """One row per input row and categorical column with its code; unseen or NULL values get 0."""
    long = _long(rows, key, categorical, "string")
    return long.join(codes, ["feature", "value"], "left").select(
        key, "feature", "value", F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("code"))


def fit_medians(rows: DataFrame, numeric: Sequence[str], key: str = "shipment_id") -> DataFrame:
    """``feature, median``: exact median of each numeric column's non-NULL values."""
    return grouped_median(_long(rows, key, numeric, "double"), ["feature"], "value", "median", few_groups=True)


def impute_long(rows: DataFrame, medians: DataFrame, numeric: Sequence[str], key: str = "shipment_id") -> DataFrame:
    """One row per input row and numeric column: the value, or the median when NULL, and a filled flag."""
    long = _long(rows, key, numeric, "double").join(F.broadcast(medians), "feature", "left")
    filled = F.col("value").isNull() & F.col("median").isNotNull()
    return long.select(key, "feature", F.coalesce("value", "median").alias("value"), filled.alias("filled"))


def fit_scaler(imputed_long: DataFrame) -> DataFrame:
    """``feature, mean, std``: mean and population deviation per feature of imputed long rows."""
    return imputed_long.groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def standardize_long(imputed_long: DataFrame, scaler: DataFrame, key: str = "shipment_id") -> DataFrame:
    """``key, feature, z`` with z = (value − mean) / std, and 0 for a constant feature."""
    x = imputed_long.join(F.broadcast(scaler), "feature", "left")
    z = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        F.col("std") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("std"))
    return x.select(key, "feature", z.alias("z"))


@dataclass
class Prep:
    """Fitted preprocessing of one model: a table of category codes and the constants of each feature."""

    categorical: list[str]
    numeric: list[str]
    codes: DataFrame
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    def save(self, spark: SparkSession, path: str) -> None:
        self.codes.write.mode("overwrite").parquet(f"{path}/codes")
        constants = json.dumps({k: v for k, v in vars(self).items() if k != "codes"}, sort_keys=True)
        spark.createDataFrame([(constants,)], "prep string").coalesce(1).write.mode("overwrite").text(f"{path}/constants")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Prep:
        constants = json.loads(spark.read.text(f"{path}/constants").first()[0])
        return Prep(codes=spark.read.parquet(f"{path}/codes"), **constants)


def fit_prep(fit_rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
             scale: bool = False, key: str = "shipment_id") -> Prep:
    """Fit codes and medians (and, with ``scale``, mean and deviation of every feature) on ``fit_rows``."""
    codes = stored(fit_codes(fit_rows.select(key, *categorical), categorical), "category_codes")
    prep = Prep(list(categorical), list(numeric), codes)
    prep.medians = {r["feature"]: r["median"] for r in fit_medians(fit_rows, numeric, key).collect()}
    if scale:
        stats = apply_prep(fit_rows, prep).agg(*[F.array(F.avg(c), F.stddev_pop(c)).alias(c) for c in prep.features])
        for feature, (mean, std) in stats.first().asDict().items():
            prep.means[feature], prep.stds[feature] = mean, std
    return prep


def _with_codes(rows: DataFrame, prep: Prep) -> DataFrame:
    """``rows`` plus a column ``_code_<feature>`` per category, NULL for unseen and NULL values."""
    for c in prep.categorical:
        codes = prep.codes.filter(F.col("feature") == c).select(
            F.col("value").alias(f"_value_{c}"), F.col("code").alias(f"_code_{c}"))
        rows = rows.join(codes, F.col(c).cast("string") == F.col(f"_value_{c}"), "left")
    return rows


def _imputed(prep: Prep, col: str) -> Column:
    med = prep.medians.get(col)
    x = F.col(col).cast("double")
    return x if med is None else F.coalesce(x, F.lit(float(med)))


def _scaled(prep: Prep, col: str, x: Column) -> Column:
    if prep.means.get(col) is None:
        return x
    std = prep.stds.get(col) or 0.0
    return F.lit(0.0) if std == 0 else (x - F.lit(prep.means[col])) / F.lit(std)


def apply_prep(rows: DataFrame, prep: Prep, scale: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Wide model input: ``keep`` columns plus one double column per feature, coded, imputed (and scaled).

    A kept column that is also a feature appears once, as the feature.
    """
    keep = [k for k in keep if k not in prep.features]
    values = {c: F.coalesce(f"_code_{c}", F.lit(0)).cast("double") for c in prep.categorical}
    values |= {c: _imputed(prep, c) for c in prep.numeric}
    return _with_codes(rows, prep).select(
        *keep, *[(_scaled(prep, c, x) if scale else x).alias(c) for c, x in values.items()])


# ----------------------------------------------------------- reference SQL
# The delay features' preprocessing, fitted on 2023 rows, as DuckDB statements.

def _long_sql(cols: Sequence[str], cast: str) -> str:
    return "\n    UNION ALL ".join(
        f"SELECT shipment_id, ship_date, '{c}' AS feature, CAST({c} AS {cast}) AS value FROM DF" for c in cols)


def _delay_sql():
    from cargoscope.models.features import CTE_DF, DELAY_CATEGORICAL, DELAY_NUMERIC
    from cargoscope.operators.views import CTE_V

    base = f"WITH {CTE_V},{CTE_DF}"
    codes = f"""{base},
L AS ({_long_sql(DELAY_CATEGORICAL, "VARCHAR")}),
C AS (SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT feature, value FROM L WHERE year(ship_date) = 2023 AND value IS NOT NULL))
SELECT L.shipment_id, L.feature, L.value, CAST(coalesce(C.code, 0) AS INTEGER) AS code
FROM L LEFT JOIN C ON C.feature = L.feature AND C.value = L.value"""
    imputed = f"""L AS ({_long_sql(DELAY_NUMERIC, "DOUBLE")}),
M AS (SELECT feature, median(value) AS median FROM L WHERE year(ship_date) = 2023 GROUP BY feature),
Z AS (SELECT L.shipment_id, L.ship_date, L.feature, coalesce(L.value, M.median) AS value,
             (L.value IS NULL AND M.median IS NOT NULL) AS filled
      FROM L LEFT JOIN M ON M.feature = L.feature)"""
    medians = f"{base},\n{imputed}\nSELECT shipment_id, feature, value, filled FROM Z"
    scaled = f"""{base},
{imputed},
P AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS std FROM Z WHERE year(ship_date) = 2023
      GROUP BY feature)
SELECT Z.shipment_id, Z.feature,
       CASE WHEN Z.value IS NULL THEN NULL WHEN P.std = 0 THEN 0.0 ELSE (Z.value - P.mean) / P.std END AS z
FROM Z LEFT JOIN P ON P.feature = Z.feature"""
    return codes, medians, scaled


CATEGORY_ENCODING_SQL, MEDIAN_IMPUTATION_SQL, FEATURE_STANDARDIZATION_SQL = _delay_sql()
