"""Risk scores and the evaluation of scored rows.

Classifier metrics work from aggregated counts: a confusion table from one
pass, a sweep of thresholds as conditional counts in one pass, and ROC and
precision-recall points from counts per distinct score. Regression metrics
come from one aggregation per group, with ``rollup`` adding the overall row.

The deterministic stand-in probability ``p = least(1, (1 − r) × m)``, with
``r`` the supplier's reliability (0.8 when unknown) and ``m = 2`` for a
shipment recorded against a disruption, lets reports run without a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.functions import sqltext as q
from cargoscope.functions.metrics import count_if, r_up
from cargoscope.functions.running import totals_above
from cargoscope.operators.clean import CTE_S
from cargoscope.operators.views import CTE_V

SCORED_STATUSES = ["Delivered", "Delayed", "Lost"]


def standin_probability(reliability: str = "reliability_score", cause: str = "disruption_cause",
                        default_reliability: float = 0.8):
    r = F.coalesce(F.col(reliability), F.lit(default_reliability))
    m = F.when(F.col(cause).isNotNull(), F.lit(2.0)).otherwise(F.lit(1.0))
    return r_up(F.least(F.lit(1.0), (1 - r) * m), 3)


def risk_level(p: str = "delay_probability"):
    """Right-closed bands: (0, .25] LOW, (.25, .40] MEDIUM, (.40, .60] HIGH, above .60 CRITICAL; NULL otherwise."""
    x = F.col(p)
    return (
        F.when(x > 0.60, "CRITICAL").when(x > 0.40, "HIGH").when(x > 0.25, "MEDIUM").when(x > 0, "LOW")
        .otherwise(F.lit(None).cast("string"))
    )


def scores_from_probability(df: DataFrame, p: str = "delay_probability", flag_at: float = 0.40) -> DataFrame:
    """Score columns from a probability: score, flag and level."""
    return df.withColumn("delay_risk_score", r_up(F.col(p) * 100, 1)).withColumn(
        "risk_flag", F.col(p) >= flag_at).withColumn("risk_level", risk_level(p))


def standin_scored_rows(s: DataFrame, sup: DataFrame, year: int = 2024) -> DataFrame:
    """Shipments of the scored statuses shipped in ``year``, with label and stand-in score ``p``."""
    rel = sup.select("supplier_id", "reliability_score")
    rows = s.filter(F.col("status").isin(*SCORED_STATUSES) & (F.year("ship_date") == year))
    return rows.join(rel, "supplier_id", "left").select(
        "shipment_id", F.col("is_delayed").cast("int").alias("label"), standin_probability().alias("p"))


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support at ``p > cut``, with accuracy and averages."""
    pred = F.col("p") > cut
    y = F.col("label") == 1
    c = scored.agg(
        count_if(y & pred).alias("tp"), count_if(~y & pred).alias("fp"),
        count_if(y & ~pred).alias("fn"), count_if(~y & ~pred).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ["tp", "fp", "fn", "tn"])
    n = tp + fp + fn + tn
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    f1 = _safe(2 * p1 * r1, p1 + r1)
    f0 = _safe(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _safe(tp + tn, n)

    def row(name, prec, rec, f, sup):
        return F.struct(F.lit(name).alias("row_name"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f.cast("double").alias("f1"), sup.cast("long").alias("support"))

    def wavg(a, b):
        return _safe(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return c.select(F.inline(rows))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = (0.3, 0.4, 0.5, 0.6, 0.7)) -> DataFrame:
    """Precision, recall and F1 of ``p >= t`` for each threshold, from one pass of conditional counts."""
    y = F.col("label") == 1
    aggs = [count_if(y).alias("pos")]
    for i, t in enumerate(thresholds):
        aggs += [count_if(F.col("p") >= t).alias(f"f{i}"), count_if(y & (F.col("p") >= t)).alias(f"t{i}")]
    c = scored.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        flagged, tp = F.col(f"f{i}"), F.col(f"t{i}")
        prec, rec = _safe(tp, flagged), _safe(tp, F.col("pos"))
        rows.append(F.struct(F.lit(float(t)).alias("threshold"), flagged.alias("flagged"), tp.alias("true_positives"),
                             prec.alias("precision"), rec.alias("recall"), _safe(2 * prec * rec, prec + rec).alias("f1")))
    return c.select(F.inline(F.array(*rows)))


def confusion_matrix(scored: DataFrame, threshold: float = 0.4) -> DataFrame:
    """The four (actual, predicted) counts at ``p >= threshold``, zeros included."""
    y = F.col("label") == 1
    pred = F.col("p") >= threshold
    c = scored.agg(
        count_if(~y & ~pred).alias("c00"), count_if(~y & pred).alias("c01"),
        count_if(y & ~pred).alias("c10"), count_if(y & pred).alias("c11"),
    )
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("count"))
             for a in (0, 1) for b in (0, 1)]
    return c.select(F.inline(F.array(*cells)))


def roc_pr_curves(scored: DataFrame) -> DataFrame:
    """ROC and precision-recall points at every distinct score, with the trapezoid ROC AUC.

    Rows are first counted per distinct score; totals over the higher scores give the
    true and false positives of a point and of the one before it.
    """
    by_p = scored.groupBy(F.col("p").alias("threshold")).agg(
        count_if(F.col("label") == 1).alias("pos"), count_if(F.col("label") != 1).alias("neg"))
    pts = totals_above(by_p.withColumn("all", F.lit(0)), ["all"], "threshold", ["pos", "neg"])
    pts = pts.withColumns({"tp": F.col("pos_above") + F.col("pos"), "fp": F.col("neg_above") + F.col("neg")})

    def rate(part: str, whole: str):
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    pts = pts.withColumns({"tpr": rate("tp", "pos_total"), "fpr": rate("fp", "neg_total")})
    area = (F.col("fpr") - rate("neg_above", "neg_total")) * (F.col("tpr") + rate("pos_above", "pos_total")) / 2
    auc = pts.agg(F.sum(area)).scalar()
    return pts.select(
        F.col("threshold").cast("double").alias("threshold"), "tpr", "fpr",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.col("tpr").alias("recall"), auc.alias("roc_auc"),
    )


def regression_metrics(scored: DataFrame, by: str | None = None, actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE, R², mean residual and MAPE, overall (group NULL) and per ``by`` value."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = a - p
    d = F.when(a == 0, F.lit(1.0)).otherwise(a)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("sst"),
        F.avg(err).alias("mean_residual"),
        (F.avg(F.abs(err) / F.abs(d)) * 100).alias("mape"),
    ]
    if by is None:
        g = scored.agg(*aggs).select(F.lit(None).cast("string").alias("group"), "*")
    else:
        g = scored.rollup(by).agg(*aggs).select(F.col(by).cast("string").alias("group"), "*").drop(by)
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    return g.select("group", "n", "mae", "rmse", r2.alias("r2"), "mean_residual", "mape")


SEVERITY_BUCKETS = [(0, 5, "Minor"), (5, 15, "Moderate"), (15, 30, "Severe"), (30, 100, "Critical")]


def error_by_severity(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """MAE per right-closed bucket of the actual delay; actuals beyond the last bucket are left out."""
    a = F.col(actual)
    bucket = None
    for lo, hi, name in SEVERITY_BUCKETS:
        cond = (a > lo) & (a <= hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    x = scored.withColumn("bucket", bucket).filter(F.col("bucket").isNotNull())
    return x.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mae"),
        F.avg(F.col(actual).cast("double")).alias("mean_actual"),
        F.avg(F.col(predicted).cast("double")).alias("mean_predicted"),
    )


def standin_severity_prediction(planned: str = "planned_transit_days", cause: str = "disruption_cause"):
    """Stand-in delay prediction: planned days × (m + 2) / 20 with m = 2 under a disruption, else 1."""
    m = F.when(F.col(cause).isNotNull(), F.lit(2.0)).otherwise(F.lit(1.0))
    return F.col(planned) * (m + 2) / 20


# ----------------------------------------------------------- reference SQL

SCORED_SQL_CTE = CTE_S + """,
SC AS (
  SELECT s.shipment_id, CAST(s.is_delayed AS INTEGER) AS label,
         """ + q.r("least(1.0, (1 - coalesce(sp.reliability_score, 0.8)) * CASE WHEN s.disruption_cause IS NOT NULL THEN 2 ELSE 1 END)", 3) + """ AS p
  FROM S s LEFT JOIN dim_suppliers sp ON sp.supplier_id = s.supplier_id
  WHERE s.status IN ('Delivered', 'Delayed', 'Lost') AND year(s.ship_date) = 2024
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_SQL_CTE},
c AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT c.actual, c.predicted,
       (SELECT count(*) FROM SC WHERE label = c.actual AND CAST(p >= 0.4 AS INTEGER) = c.predicted) AS count
FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_SQL_CTE},
t AS (SELECT * FROM (VALUES (0.3), (0.4), (0.5), (0.6), (0.7)) v(threshold)),
c AS (SELECT CAST(t.threshold AS DOUBLE) AS threshold,
             (SELECT count(*) FROM SC WHERE p >= t.threshold) AS flagged,
             (SELECT count(*) FROM SC WHERE p >= t.threshold AND label = 1) AS true_positives,
             (SELECT count(*) FROM SC WHERE label = 1) AS pos FROM t),
d AS (SELECT *, coalesce(true_positives / NULLIF(flagged, 0), 0) AS precision,
             coalesce(true_positives / NULLIF(pos, 0), 0) AS recall FROM c)
SELECT threshold, flagged, true_positives, precision, recall,
       coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM d
"""

ROC_PR_CURVES_SQL = f"""
WITH {SCORED_SQL_CTE},
g AS (SELECT p AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM SC GROUP BY 1),
h AS (SELECT threshold,
             sum(pos) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g),
k AS (SELECT *, tp / NULLIF(P, 0) AS tpr, fp / NULLIF(N, 0) AS fpr FROM h),
a AS (SELECT *, (fpr - coalesce(lag(fpr) OVER (ORDER BY threshold DESC), 0))
                * (tpr + coalesce(lag(tpr) OVER (ORDER BY threshold DESC), 0)) / 2 AS area FROM k)
SELECT threshold, tpr, fpr, tp / NULLIF(tp + fp, 0) AS precision, tpr AS recall,
       sum(area) OVER () + (1 - (SELECT fpr FROM k ORDER BY threshold LIMIT 1)) * (1 + (SELECT tpr FROM k ORDER BY threshold LIMIT 1)) / 2 AS roc_auc
FROM a
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_SQL_CTE},
c AS (SELECT count(*) FILTER (WHERE label = 1 AND p > 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND p > 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND p <= 0.5) AS fn, count(*) FILTER (WHERE label = 0 AND p <= 0.5) AS tn FROM SC),
m AS (SELECT *, coalesce(tp / NULLIF(tp + fp, 0), 0) AS p1, coalesce(tp / NULLIF(tp + fn, 0), 0) AS r1,
             coalesce(tn / NULLIF(tn + fn, 0), 0) AS p0, coalesce(tn / NULLIF(tn + fp, 0), 0) AS r0,
             tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0 FROM m)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / NULLIF(n, 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / NULLIF(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / NULLIF(n, 0), 0), n FROM f
"""

_SEV_CTE = """,
SEV AS (SELECT transport_mode, delay_days AS actual,
               planned_transit_days * (CASE WHEN disruption_cause IS NOT NULL THEN 2 ELSE 1 END + 2) / 20.0 AS predicted
        FROM V WHERE status = 'Delivered' AND is_delayed AND delay_days > 0)"""


def _regression_sql(cte_v: str) -> str:
    return f"""
WITH {cte_v}{_SEV_CTE},
t AS (SELECT transport_mode AS g, 0 AS total, * FROM SEV UNION ALL SELECT NULL, 1, * FROM SEV)
SELECT g AS "group", count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
       CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum(pow(actual - predicted, 2)) / (var_pop(actual) * count(*)) END AS r2,
       avg(actual - predicted) AS mean_residual,
       100 * avg(abs(actual - predicted) / abs(CASE WHEN actual = 0 THEN 1 ELSE actual END)) AS mape
FROM t GROUP BY g, total
"""


def _error_by_severity_sql(cte_v: str) -> str:
    return f"""
WITH {cte_v}{_SEV_CTE},
b AS (SELECT *, CASE WHEN actual > 0 AND actual <= 5 THEN 'Minor' WHEN actual > 5 AND actual <= 15 THEN 'Moderate'
                     WHEN actual > 15 AND actual <= 30 THEN 'Severe' WHEN actual > 30 AND actual <= 100 THEN 'Critical' END AS bucket FROM SEV)
SELECT bucket, count(*) AS n, avg(abs(actual - predicted)) AS mae, avg(CAST(actual AS DOUBLE)) AS mean_actual,
       avg(predicted) AS mean_predicted
FROM b WHERE bucket IS NOT NULL GROUP BY 1
"""


REGRESSION_METRICS_SQL = _regression_sql(CTE_V.replace("sp.reliability_score, p.unit_cost_usd", "s.planned_transit_days, sp.reliability_score, p.unit_cost_usd"))
ERROR_BY_SEVERITY_SQL = _error_by_severity_sql(CTE_V.replace("sp.reliability_score, p.unit_cost_usd", "s.planned_transit_days, sp.reliability_score, p.unit_cost_usd"))
