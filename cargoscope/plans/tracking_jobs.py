"""Jobs over the tracking feed: batch reports, merges into stored tables and streaming tables.

Jobs that maintain a table keep it in one folder under the storage root (the
cluster's ``spark.checkpoint.dir``), or where the caller says, and return a lazy
read of it. Calling a job again continues from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import tracking
from cargoscope.plans.common import shipments, star
from cargoscope.sources import store
from cargoscope.sources.parts import NULL_PART, current_parts, publish, read_parts, write_parts
from cargoscope.sources.schemas import RAW_SCHEMAS
from cargoscope.streaming import tracking_stream as ts


def feed_path(folder: str) -> str:
    return f"{folder}/shipment_updates.parquet"


def tracking_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.tracking_arrival_lag(star(spark, folder).updates)


def eta_slippage(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.eta_slippage(star(spark, folder).updates, shipments(spark, folder))


def eta_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.eta_accuracy(star(spark, folder).updates, shipments(spark, folder))


def tracking_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.tracking_reconciliation(star(spark, folder).updates, shipments(spark, folder))


def stored_shipments(spark: SparkSession, table: str) -> DataFrame:
    """The stored shipment table with its tracking columns."""
    return read_parts(spark, current_parts(spark, table).values(), tracking.TRACKED_SHIPMENTS)


def apply_tracking_updates_to(spark: SparkSession, table: str, updates: DataFrame,
                              base: DataFrame | None = None) -> set[str]:
    """Upsert ``updates`` into the stored shipment table ``table``; returns the rewritten ship months.

    The table is kept by ship month, since the shipments that a feed reports on left within a few months.
    Months are searched by id and last update alone; only those that hold an outdated shipment are read in full
    and written anew, so a batch that comes twice rewrites nothing. A table never written starts from ``base``
    (the cleaned shipments).
    """
    month = F.date_format("ship_date", "yyyy-MM")
    parts = current_parts(spark, table)
    if not parts:
        if base is None:
            raise ValueError(f"{table} does not exist and no base table was given")
        parts = write_parts(tracking.merge_tracking(tracking.tracked_shipments(base), updates), table, month)
        publish(spark, table, parts)
        return set(parts)
    outdated = tracking.outdated_shipments(stored_shipments(spark, table), updates)
    months = {r[0] or NULL_PART for r in outdated.select(month).distinct().collect()}
    if months:
        before = read_parts(spark, [parts[m] for m in months], tracking.TRACKED_SHIPMENTS)
        publish(spark, table, parts | write_parts(tracking.merge_tracking(before, updates), table, month))
    return months


def apply_tracking_updates(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the feed into the stored shipment table and return its published columns.

    By default every state of the raw shipments has one stored table.
    """
    if table is None:
        table = store.home(spark, "shipment_store", store.fingerprint(spark, [f"{folder}/fact_shipments.parquet"]))
    apply_tracking_updates_to(spark, table, star(spark, folder).updates, shipments(spark, folder))
    return tracking.shipment_status_table(stored_shipments(spark, table))


def stored_inventory(spark: SparkSession, table: str) -> DataFrame:
    """The stored inventory table."""
    return read_parts(spark, current_parts(spark, table).values(), RAW_SCHEMAS["fact_inventory"])


def merge_inventory_batch(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert a batch of stock rows into the stored inventory table.

    The table is kept by month. Only the months of the batch are read and written anew; frames read before
    stay valid, because their files are left in place.
    """
    month = F.date_format("date", "yyyy-MM")
    parts = current_parts(spark, table)
    months = {r[0] or NULL_PART for r in batch.select(month).distinct().collect()}
    before = read_parts(spark, [parts[m] for m in months & parts.keys()], RAW_SCHEMAS["fact_inventory"])
    publish(spark, table, parts | write_parts(tracking.merge_inventory(before, batch), table, month))


def inventory_daily_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the stock history into the stored inventory table, quarter by quarter in order of date.

    The date is part of the key, so the days of a quarter never meet and are applied side by side; a daily run
    passes the day's rows to ``merge_inventory_batch``. By default every state of the raw stock rows has
    one stored table.
    """
    if table is None:
        table = store.home(spark, "inventory_store", store.fingerprint(spark, [f"{folder}/fact_inventory.parquet"]))
    rows = star(spark, folder).inventory
    quarter = F.date_trunc("quarter", "date")
    for start in sorted(r[0] for r in rows.select(quarter).distinct().collect() if r[0]):
        end = F.add_months(F.lit(start.date()), 3)
        merge_inventory_batch(spark, table, rows.filter((F.col("date") >= F.lit(start.date())) & (F.col("date") < end)))
    return stored_inventory(spark, table)


def _stream_home(spark: SparkSession, job: str, folder: str) -> str:
    return store.home(spark, job, store.fingerprint(spark, [feed_path(folder)]))


def tracking_delay_alerts(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Run the alert stream over the feed to its end and return the alert table.

    Like the two jobs below, it keeps its table and progress in ``home`` and goes
    on from there when called again. Pass one for a feed that grows; by default
    every state of the feed has its own.
    """
    home = home or _stream_home(spark, "delay_alerts", folder)
    ts.run_delay_alerts(spark, feed_path(folder), f"{home}/alerts", f"{home}/checkpoint")
    ts.compact_delay_alerts(spark, f"{home}/alerts")
    return ts.read_delay_alerts(spark, f"{home}/alerts", shipments(spark, folder))


def tracking_status_stream(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Run the current-state stream over the feed and return the latest update of every shipment."""
    home = home or _stream_home(spark, "status_state", folder)
    ts.run_status_state(spark, feed_path(folder), f"{home}/state", f"{home}/checkpoint")
    ts.compact_status_state(spark, f"{home}/state")
    return ts.read_status_state(spark, f"{home}/state")


def tracking_status_windows(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Run the hourly status-count stream over the feed and return the counts."""
    home = home or _stream_home(spark, "status_windows", folder)
    ts.run_status_windows(spark, feed_path(folder), f"{home}/windows", f"{home}/checkpoint")
    ts.compact_status_windows(spark, f"{home}/windows")
    return ts.read_status_windows(spark, f"{home}/windows").orderBy(F.col("window_start"), "status")
