"""Monthly shipment figures that are kept current by changes instead of recounts.

A batch of raw rows may repeat or correct shipments that are stored already. Only
shipments whose canonical row differs afterwards are changes. The share of
the old row is taken out of its month and mode and the share of the new one is
added to its own, so a correction can move a shipment and a replay does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.operators.clean import CTE_S, SHIPMENT_RANK, normal_shipments

MONTH = "date_format(ship_date, 'yyyy-MM')"
FIGURES = ("ship_month string, transport_mode string, shipments bigint, delivered bigint, delivered_on_time bigint, "
           "delayed bigint, late_days bigint, at_risk_usd decimal(28,2)")
SUMS = ["shipments", "delivered", "delivered_on_time", "delayed", "late_days", "at_risk_usd"]


def shipment_changes(before: DataFrame, batch: DataFrame) -> DataFrame:
    """``shipment_id`` with its stored row ``old`` (NULL if none) and canonical row ``new``, where they differ.

    ``before`` holds canonical rows, ``batch`` raw ones. The greatest row of both
    together is that of all raw rows so far, whatever came in which batch.
    """
    old = before.join(batch.select("shipment_id").distinct(), "shipment_id", "left_semi").withColumn("stored", F.lit(True))
    rows = old.unionByName(normal_shipments(batch).withColumn("stored", F.lit(False)))
    row = F.struct(*SHIPMENT_RANK)
    both = rows.groupBy("shipment_id").agg(F.max(F.when(F.col("stored"), row)).alias("old"), F.max(row).alias("new"))
    return both.filter(~F.col("old").eqNullSafe(F.col("new")))


def monthly_figures(rows: DataFrame, sign: str = "1") -> DataFrame:
    """Figures per ship month and transport mode; ``sign`` is 1 for rows to add and -1 for rows to take out."""
    delivered, late = F.col("status") == "Delivered", F.col("is_delayed")

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, F.expr(sign) * value)), F.lit(0))

    return rows.groupBy(F.expr(MONTH).alias("ship_month"), "transport_mode").agg(
        F.sum(F.expr(sign)).cast("bigint").alias("shipments"),
        total(delivered, F.lit(1)).cast("bigint").alias("delivered"),
        total(delivered & ~late, F.lit(1)).cast("bigint").alias("delivered_on_time"),
        total(late, F.lit(1)).cast("bigint").alias("delayed"),
        total(late, F.col("delay_days")).cast("bigint").alias("late_days"),
        total(late, F.col("shipment_value_usd")).cast("decimal(28,2)").alias("at_risk_usd"),
    )


def updated_figures(figures: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored figures after the changes; a month and mode left without shipments has no row."""
    gone = changes.filter("old IS NOT NULL").select("old.*", F.lit(-1).alias("sign"))
    moved = gone.unionByName(changes.select("new.*", F.lit(1).alias("sign")))
    parts = figures.unionByName(monthly_figures(moved, "sign"))
    sums = [F.sum(name).alias(name) for name in SUMS]
    total = parts.groupBy("ship_month", "transport_mode").agg(*sums).filter("shipments > 0")
    return total.withColumn("at_risk_usd", F.col("at_risk_usd").cast("decimal(28,2)"))


MONTHLY_FIGURES_SQL = f"""
WITH {CTE_S}
SELECT strftime(ship_date, '%Y-%m') AS ship_month, transport_mode, count(*) AS shipments,
       count(*) FILTER (WHERE status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE status = 'Delivered' AND NOT is_delayed) AS delivered_on_time,
       count(*) FILTER (WHERE is_delayed) AS delayed,
       CAST(coalesce(sum(delay_days) FILTER (WHERE is_delayed), 0) AS BIGINT) AS late_days,
       CAST(coalesce(sum(shipment_value_usd) FILTER (WHERE is_delayed), 0) AS DECIMAL(28,2)) AS at_risk_usd
FROM S GROUP BY ALL"""
