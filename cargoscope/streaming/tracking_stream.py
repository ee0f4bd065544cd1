"""Structured Streaming jobs over the carrier tracking feed.

Each job reads the feed folder as a file stream and writes, per micro-batch,
one folder ``<table>/changes/batch=<id>`` holding that batch's contribution,
reduced per key. A replayed batch (after a restart from the checkpoint)
overwrites its own folder, so nothing is counted twice, and the checkpoint
records which files were read, so nothing is lost. Folders without Spark's
``_SUCCESS`` marker are writes that stopped part-way and readers skip them.

The table a reader sees is the reduction, per key, of the newest complete
snapshot and the complete change folders written after it; ``compact`` folds
them into a new snapshot so reads stay proportional to the table, not to
its history. Every reduction used here (min or max of a struct, latest count of a
window) is idempotent and order-free, so late and repeated updates give the
same table as a batch computation over the whole feed. There is no unbounded
state store: the only state is the set of change folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators.clean import CTE_S
from cargoscope.sources.schemas import SHIPMENT_UPDATES

# Tracking statuses that raise a delay alert.
ALERT_STATUSES = ["Delayed", "Customs Hold", "Exception"]


def as_glob(path: str) -> str:
    """``path`` as a glob matching only itself.

    The file stream source takes a folder or a glob; a glob also accepts a
    single Parquet file, so the last character becomes a one-letter class.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_updates_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tracking feed at ``path`` (a Parquet file or folder of files) as a stream with the declared schema."""
    reader = spark.readStream.schema(SHIPMENT_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _batch_of(path: str) -> int:
    return int(path.rstrip("/").rsplit("=", 1)[1])


def _complete_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        if st.isDirectory() and st.getPath().getName().startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(last batch folded in, path) of the newest complete snapshot of ``table``, if any."""
    snaps = _complete_children(spark, f"{table}/snapshots", "upto=")
    return (_batch_of(snaps[-1]), snaps[-1]) if snaps else None


def complete_changes(spark: SparkSession, table: str, after: int = -1) -> list[str]:
    """Paths of the change folders of ``table`` whose write finished, for batches after ``after``."""
    return [p for p in _complete_children(spark, f"{table}/changes", "batch=") if _batch_of(p) > after]


def change_writer(table: str, reduce: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``reduce(batch)`` to the batch's own change folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id:012d}")

    return write


def run_to_end(stream: DataFrame, table: str, reduce: Callable[[DataFrame], DataFrame],
               checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(change_writer(table, reduce))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_changes(spark: SparkSession, table: str, schema) -> DataFrame:
    """The newest complete snapshot (if any) plus every complete change folder written after it."""
    snap = latest_snapshot(spark, table)
    upto, paths = (snap[0], [snap[1]]) if snap else (-1, [])
    paths += complete_changes(spark, table, after=upto)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, table: str, schema, fold: Callable[[DataFrame], DataFrame]) -> str | None:
    """Fold the snapshot and the complete changes into a new snapshot; returns its path.

    ``fold`` reduces change rows to one row per key with the same columns, so
    later readers start from the snapshot and read only newer changes. Older
    folders are left in place; a retention job may remove them once no reader
    needs them.
    """
    snap = latest_snapshot(spark, table)
    upto = snap[0] if snap else -1
    newer = complete_changes(spark, table, after=upto)
    if not newer:
        return snap[1] if snap else None
    last = max(_batch_of(p) for p in newer)
    path = f"{table}/snapshots/upto={last:012d}"
    fold(read_changes(spark, table, schema)).write.mode("overwrite").parquet(path)
    return path


# ------------------------------------------------------------ delay alerts

_ALERT_FIELDS = ["event_time", "update_id", "status", "delay_days_estimate"]


def first_alert_per_shipment(updates: DataFrame) -> DataFrame:
    """Earliest alert-status update per shipment (least event time, then least update id).

    Copies of an update have the same content, so they never change a minimum.
    """
    alerts = updates.filter(F.col("status").isin(*ALERT_STATUSES))
    return alerts.groupBy("shipment_id").agg(F.min(F.struct(*_ALERT_FIELDS)).alias("a"))


def _alert_change_schema(spark: SparkSession):
    empty = spark.createDataFrame([], SHIPMENT_UPDATES)
    return first_alert_per_shipment(empty).schema


def run_delay_alerts(spark: SparkSession, feed: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Bring the alert table at ``table`` up to date with the feed at ``feed``."""
    stream = read_updates_stream(spark, feed, max_files_per_trigger)
    run_to_end(stream, table, first_alert_per_shipment, checkpoint)


def _first_alerts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("shipment_id").agg(F.min("a").alias("a"))


def compact_delay_alerts(spark: SparkSession, table: str) -> str | None:
    return compact(spark, table, _alert_change_schema(spark), _first_alerts)


def read_delay_alerts(spark: SparkSession, table: str, shipments: DataFrame) -> DataFrame:
    """The alert table: one row per alerted shipment with its mode and carrier from ``shipments``."""
    first = _first_alerts(read_changes(spark, table, _alert_change_schema(spark)))
    ship = shipments.select("shipment_id", "transport_mode", "carrier_name")
    return first.join(ship, "shipment_id", "left").select(
        "shipment_id",
        F.col("a.event_time").alias("first_alert_time"),
        F.col("a.status").alias("alert_status"),
        F.col("a.delay_days_estimate").alias("delay_days_estimate"),
        "transport_mode",
        "carrier_name",
    )


# ------------------------------------------------------ current status table

_STATE_FIELDS = ["event_time", "update_id", "status", "location_warehouse_id", "eta_date", "delay_days_estimate"]


def latest_per_shipment(updates: DataFrame) -> DataFrame:
    """Per shipment, its latest update (greatest event time, then greatest update id), their number and first time."""
    return updates.groupBy("shipment_id").agg(
        F.max(F.struct(*_STATE_FIELDS)).alias("u"), F.count(F.lit(1)).alias("updates"),
        F.min("event_time").alias("first_event_time"))


def run_status_state(spark: SparkSession, feed: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Bring the current-state table at ``table`` up to date with the feed."""
    stream = read_updates_stream(spark, feed, max_files_per_trigger)
    # Repeated deliveries are dropped before a batch is counted, so finished batches simply add up.
    stream = stream.withWatermark("event_time", "10 days").dropDuplicatesWithinWatermark(["update_id"])
    run_to_end(stream, table, latest_per_shipment, checkpoint)


def _state_schema(spark: SparkSession):
    return latest_per_shipment(spark.createDataFrame([], SHIPMENT_UPDATES)).schema


def _latest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("shipment_id").agg(
        F.max("u").alias("u"), F.sum("updates").alias("updates"), F.min("first_event_time").alias("first_event_time"))


def compact_status_state(spark: SparkSession, table: str) -> str | None:
    return compact(spark, table, _state_schema(spark), _latest)


def read_status_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per shipment: its latest known update, by event time."""
    latest = _latest(read_changes(spark, table, _state_schema(spark)))
    return latest.select(
        "shipment_id", "u.status", "u.location_warehouse_id", "u.eta_date", "u.delay_days_estimate",
        F.col("u.event_time").alias("last_event_time"), "updates", "first_event_time")


# ------------------------------------------------------ hourly status counts

def hourly_status_counts(stream: DataFrame, lateness: str = "10 days") -> DataFrame:
    """Distinct and late updates per event-time hour, status and shipment, as a stateful streaming aggregation.

    The watermark lets updates arrive up to ``lateness`` after the newest
    event seen; copies of an update are dropped within that horizon, and the
    state of a window is released once the watermark passes it.
    """
    return (
        stream.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "status", "shipment_id")
        .agg(F.count(F.lit(1)).alias("updates"),
             F.count_if(F.col("ingest_time") > F.col("event_time") + F.expr("INTERVAL 24 HOURS")).alias("late_updates"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "shipment_id",
                "updates", "late_updates")
    )


def _as_is(batch: DataFrame) -> DataFrame:
    return batch


def run_status_windows(spark: SparkSession, feed: str, table: str, checkpoint: str,
                       lateness: str = "10 days", max_files_per_trigger: int | None = None) -> None:
    """Bring the hourly status-count table up to date; each batch writes the windows it changed."""
    stream = hourly_status_counts(read_updates_stream(spark, feed, max_files_per_trigger), lateness)
    run_to_end(stream, table, _as_is, checkpoint, output_mode="update")


_COUNT_KEYS = ["window_start", "window_end", "status", "shipment_id"]
_COUNT_SCHEMA = ("window_start timestamp, window_end timestamp, status string, shipment_id string, "
                 "updates bigint, late_updates bigint")


def _newest_counts(changes: DataFrame) -> DataFrame:
    """The counts that the newest batch wrote; a snapshot counts as the last batch folded into it."""
    batch = F.regexp_extract(F.input_file_name(), r"(?:batch|upto)=(\d+)", 1).try_cast("bigint")
    newest = changes.withColumn("batch", batch).groupBy(*_COUNT_KEYS).agg(
        F.max(F.struct("batch", "updates", "late_updates")).alias("b"))
    return newest.select(*_COUNT_KEYS, "b.updates", "b.late_updates")


def compact_status_windows(spark: SparkSession, table: str) -> str | None:
    return compact(spark, table, _COUNT_SCHEMA, _newest_counts)


def read_status_windows(spark: SparkSession, table: str) -> DataFrame:
    """Hourly counts per status, summed over shipments."""
    return _newest_counts(read_changes(spark, table, _COUNT_SCHEMA)).groupBy("window_start", "window_end", "status").agg(
        F.sum("updates").alias("updates"), F.count(F.lit(1)).alias("shipments"), F.sum("late_updates").alias("late_updates"))


# ----------------------------------------------------------- reference SQL
# Batch statements of the three stream tables over the whole feed.

TRACKING_DELAY_ALERTS_SQL = f"""
WITH {CTE_S}, a AS (
  SELECT shipment_id, event_time, status, delay_days_estimate FROM shipment_updates
  WHERE status IN ('Delayed', 'Customs Hold', 'Exception')
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_time, update_id) = 1
)
SELECT a.shipment_id, a.event_time AS first_alert_time, a.status AS alert_status, a.delay_days_estimate,
       S.transport_mode, S.carrier_name
FROM a LEFT JOIN S ON S.shipment_id = a.shipment_id
"""

TRACKING_STATUS_STREAM_SQL = """
SELECT shipment_id, status, location_warehouse_id, eta_date, delay_days_estimate,
       last_event_time, updates, first_event_time
FROM (
  SELECT shipment_id, status, location_warehouse_id, eta_date, delay_days_estimate, event_time AS last_event_time,
         row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, update_id DESC) AS k
  FROM shipment_updates)
JOIN (SELECT shipment_id, count(DISTINCT update_id) AS updates, min(event_time) AS first_event_time
      FROM shipment_updates GROUP BY shipment_id) USING (shipment_id)
WHERE k = 1
"""

TRACKING_STATUS_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       status, count(DISTINCT update_id) AS updates, count(DISTINCT shipment_id) AS shipments,
       count(DISTINCT CASE WHEN ingest_time > event_time + INTERVAL 24 HOUR THEN update_id END) AS late_updates
FROM shipment_updates GROUP BY 1, 2, 3
"""
