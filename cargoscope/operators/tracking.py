"""Tracking-feed analyses and idempotent merges of feeds into stored tables.

The carrier feed repeats some updates (same ``update_id``, same content) and
delivers some late, so every rule here is order-free: the latest update of a
shipment is the greatest ``(event_time, update_id)``, repeats collapse on
``update_id``, and merges keep the maximum of a key's candidates. Applying a
batch twice, or batches in any order, therefore gives the same table.
All aggregations group by ``shipment_id`` (or a product, hub, date key), so
each is one hash shuffle with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoscope.functions.quantiles import grouped_median
from cargoscope.operators.clean import CTE_S, INVENTORY_COLUMNS, SHIPMENT_COLUMNS
from cargoscope.sources.schemas import FACT_SHIPMENTS

# Feed statuses that override the shipment's recorded status.
FINAL_STATUSES = ["Delivered", "Cancelled", "Lost", "Delayed"]
INVENTORY_KEY = ["product_id", "warehouse_id", "date"]
# The stored shipment table: the cleaned columns, the status recorded first and the latest update.
TRACKED_SHIPMENTS = (
    StructType([*FACT_SHIPMENTS])
    .add("recorded_status", "string").add("last_event_time", "timestamp").add("last_update_id", "long").add("last_status", "string")
)


def lag_seconds() -> F.Column:
    """Arrival lag: ingest time minus event time, in seconds."""
    return (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6)


def tracking_arrival_lag(updates: DataFrame, late_after_s: float = 86400.0) -> DataFrame:
    """Per source and event day: rows, distinct updates, repeats, late updates, max and median lag.

    Repeats are exact copies, so grouping by ``update_id`` within a source and
    day first gives each distinct update once, with its number of copies. The
    median is exact but never gathers a whole day of one source in one task.
    """
    keys = ["source", "event_date"]
    per_update = updates.groupBy(
        "source", F.to_date("event_time").alias("event_date"), "update_id"
    ).agg(F.count(F.lit(1)).alias("copies"), F.max(lag_seconds()).alias("lag"))
    counts = per_update.groupBy(*keys).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_updates"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.count_if(F.col("lag") > late_after_s).alias("late_updates"),
        F.max("lag").alias("max_lag_s"),
    )
    med = grouped_median(per_update, keys, "lag", "median_lag_s")
    return counts.join(med, keys, "left").select(
        *keys, "rows", "distinct_updates", "repeated", "late_updates", "max_lag_s", "median_lag_s")


def eta_slippage(updates: DataFrame, s: DataFrame) -> DataFrame:
    """Per shipment: first and last carried ETA by event order, their gap, count, and slip against plan."""
    u = updates.filter(F.col("eta_date").isNotNull())
    g = u.groupBy("shipment_id").agg(
        F.min(F.struct("event_time", "update_id", "eta_date")).alias("first"),
        F.max(F.struct("event_time", "update_id", "eta_date")).alias("last"),
        F.count_distinct("update_id").alias("eta_updates"),
    )
    plan = s.select("shipment_id", "planned_delivery_date")
    return g.join(plan, "shipment_id", "left").select(
        "shipment_id",
        F.col("first.eta_date").alias("first_eta"),
        F.col("last.eta_date").alias("last_eta"),
        F.datediff("last.eta_date", "first.eta_date").alias("slip_days"),
        "eta_updates",
        "planned_delivery_date",
        F.datediff("last.eta_date", "planned_delivery_date").alias("slip_vs_plan_days"),
    )


def eta_accuracy(updates: DataFrame, s: DataFrame) -> DataFrame:
    """Per carrier and mode: how close the last carried ETA came to the actual delivery date.

    Delivered shipments with an actual delivery date and at least one update
    carrying an ETA; error = actual date − last ETA in days (positive: later
    than promised). One aggregation per shipment, a join on shipment id, and
    one aggregation per carrier and mode.
    """
    last = updates.filter(F.col("eta_date").isNotNull()).groupBy("shipment_id").agg(
        F.max(F.struct("event_time", "update_id", "eta_date")).alias("u"))
    done = s.filter((F.col("status") == "Delivered") & F.col("actual_delivery_date").isNotNull()).select(
        "shipment_id", "carrier_name", "transport_mode", "actual_delivery_date")
    err = done.join(last, "shipment_id").select(
        "carrier_name", "transport_mode", F.datediff("actual_delivery_date", "u.eta_date").alias("error_days"))
    return err.groupBy("carrier_name", "transport_mode").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(F.abs("error_days")).alias("mean_abs_error_days"),
        F.avg("error_days").alias("mean_error_days"),
        F.avg((F.abs("error_days") <= 1).cast("double")).alias("within_one_day_share"),
        F.max(F.abs("error_days")).alias("max_abs_error_days"),
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update of every shipment: greatest event_time, then greatest update_id."""
    g = updates.groupBy("shipment_id").agg(F.max(F.struct("event_time", "update_id", "status")).alias("u"))
    return g.select(
        "shipment_id",
        F.col("u.event_time").alias("last_event_time"),
        F.col("u.update_id").alias("last_update_id"),
        F.col("u.status").alias("last_status"),
    )


# Statuses after which a shipment no longer moves.
CLOSED_STATUSES = ["Delivered", "Cancelled", "Lost"]


def tracking_reconciliation(updates: DataFrame, s: DataFrame) -> DataFrame:
    """Shipments whose latest update contradicts the shipment table, with the first issue that applies.

    The feed knows a shipment that the table lacks; both closed it with different
    outcomes; only the feed closed it; or the feed still moves it on a later day
    than its delivery. Days are UTC.
    """
    table = s.select("shipment_id", F.col("status").alias("table_status"), "actual_delivery_date", "shipment_value_usd",
                     F.lit(True).alias("known"))
    j = latest_updates(updates).withColumnRenamed("last_status", "feed_status").join(table, "shipment_id", "left")
    in_feed = F.coalesce(F.col("feed_status").isin(*CLOSED_STATUSES), F.lit(False))
    in_table = F.coalesce(F.col("table_status").isin(*CLOSED_STATUSES), F.lit(False))
    feed_day = F.date_from_unix_date(F.floor(F.unix_seconds("last_event_time") / 86400).cast("int"))
    issue = (
        F.when(F.col("known").isNull(), "unknown shipment")
        .when(in_feed & in_table & (F.col("feed_status") != F.col("table_status")), "different outcome")
        .when(in_feed & ~in_table, "closed in feed only")
        .when((F.col("table_status") == "Delivered") & ~in_feed & (feed_day > F.col("actual_delivery_date")),
              "moving after delivery")
    )
    return j.withColumn("issue", issue).filter("issue IS NOT NULL").select(
        "shipment_id", "issue", "table_status", "feed_status", "last_event_time", "shipment_value_usd")


def _final_status(base: str, latest: str) -> F.Column:
    return F.when(F.col(latest).isin(*FINAL_STATUSES), F.col(latest)).otherwise(F.col(base))


def tracked_shipments(s: DataFrame) -> DataFrame:
    """The stored form of the shipment table: S plus the recorded status and empty tracking columns."""
    return s.select(
        *SHIPMENT_COLUMNS, F.col("status").alias("recorded_status"),
        F.lit(None).cast("timestamp").alias("last_event_time"),
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(None).cast("string").alias("last_status"),
    )


def _with_latest(stored: DataFrame, updates: DataFrame, how: str) -> DataFrame:
    """Stored shipments beside the latest update of each (``n_time``, ``n_id``, ``n_status``)."""
    new = latest_updates(updates).select(
        "shipment_id", F.col("last_event_time").alias("n_time"), F.col("last_update_id").alias("n_id"),
        F.col("last_status").alias("n_status"))
    return stored.join(new, "shipment_id", how)


def _newer() -> F.Column:
    """Whether that update is later than the one that the shipment holds."""
    return F.col("n_time").isNotNull() & (
        F.col("last_event_time").isNull()
        | (F.struct("n_time", "n_id") > F.struct("last_event_time", "last_update_id"))
    )


def outdated_shipments(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Id and ship date of the stored shipments for which ``updates`` hold a later update."""
    held = stored.select("shipment_id", "ship_date", "last_event_time", "last_update_id")
    return _with_latest(held, updates, "inner").filter(_newer()).select("shipment_id", "ship_date")


def merge_tracking(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch of updates into the stored shipment table (from ``tracked_shipments``).

    A shipment takes the batch's latest update when it is later than the one
    it holds; the status then follows the newest update if that is a final
    status, else the recorded one. Ids absent from the table are ignored.
    """
    j = _with_latest(stored, updates, "left")
    take, t = _newer(), F.col("last_event_time")
    merged = j.select(
        *[c for c in stored.columns if c not in ("last_event_time", "last_update_id", "last_status", "status")],
        F.when(take, F.col("n_time")).otherwise(t).alias("last_event_time"),
        F.when(take, F.col("n_id")).otherwise(F.col("last_update_id")).alias("last_update_id"),
        F.when(take, F.col("n_status")).otherwise(F.col("last_status")).alias("last_status"),
    )
    return merged.withColumn("status", _final_status("recorded_status", "last_status")).select(*stored.columns)


def shipment_status_table(stored: DataFrame) -> DataFrame:
    """The published columns of the stored shipment table."""
    return stored.select(*SHIPMENT_COLUMNS, "last_event_time", "last_update_id")


def merge_inventory(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of stock rows keyed by product, hub and date; the greatest record_id wins."""
    rows = batch.select(*INVENTORY_COLUMNS)
    if stored is not None:
        rows = stored.select(*INVENTORY_COLUMNS).unionByName(rows)
    rest = [c for c in INVENTORY_COLUMNS if c not in INVENTORY_KEY and c != "record_id"]
    best = rows.groupBy(*INVENTORY_KEY).agg(F.max(F.struct("record_id", *rest)).alias("r"))
    return best.select(F.col("r.record_id").alias("record_id"), *INVENTORY_KEY, *[F.col(f"r.{c}").alias(c) for c in rest])


# ----------------------------------------------------------- reference SQL

_LAG = "(epoch_us(ingest_time) - epoch_us(event_time)) / 1e6"

TRACKING_ARRIVAL_LAG_SQL = f"""
WITH d AS (SELECT DISTINCT update_id, source, CAST(event_time AS DATE) AS event_date, {_LAG} AS lag FROM shipment_updates),
r AS (SELECT source, CAST(event_time AS DATE) AS event_date, count(*) AS rows FROM shipment_updates GROUP BY 1, 2)
SELECT d.source, d.event_date, r.rows, count(*) AS distinct_updates, r.rows - count(*) AS repeated,
       count(*) FILTER (WHERE lag > 86400) AS late_updates, max(lag) AS max_lag_s, median(lag) AS median_lag_s
FROM d JOIN r USING (source, event_date)
GROUP BY d.source, d.event_date, r.rows
"""

ETA_SLIPPAGE_SQL = f"""
WITH {CTE_S},
u AS (SELECT DISTINCT update_id, shipment_id, event_time, eta_date FROM shipment_updates WHERE eta_date IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_time, update_id) AS a,
             row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, update_id DESC) AS z FROM u),
g AS (SELECT shipment_id, max(eta_date) FILTER (WHERE a = 1) AS first_eta, max(eta_date) FILTER (WHERE z = 1) AS last_eta,
             count(*) AS eta_updates FROM o GROUP BY 1)
SELECT g.shipment_id, first_eta, last_eta, CAST(last_eta - first_eta AS INTEGER) AS slip_days, eta_updates,
       S.planned_delivery_date, CAST(last_eta - S.planned_delivery_date AS INTEGER) AS slip_vs_plan_days
FROM g LEFT JOIN S ON S.shipment_id = g.shipment_id
"""

APPLY_TRACKING_UPDATES_SQL = f"""
WITH {CTE_S},
l AS (SELECT shipment_id, event_time, update_id, status FROM shipment_updates
      QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, update_id DESC) = 1)
SELECT S.* REPLACE (CASE WHEN l.status IN ({", ".join(f"'{x}'" for x in FINAL_STATUSES)}) THEN l.status ELSE S.status END AS status),
       l.event_time AS last_event_time, l.update_id AS last_update_id
FROM S LEFT JOIN l ON l.shipment_id = S.shipment_id
"""

ETA_ACCURACY_SQL = f"""
WITH {CTE_S},
u AS (SELECT shipment_id, eta_date FROM shipment_updates WHERE eta_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, update_id DESC) = 1),
e AS (SELECT S.carrier_name, S.transport_mode, CAST(S.actual_delivery_date - u.eta_date AS INTEGER) AS error_days
      FROM S JOIN u ON u.shipment_id = S.shipment_id
      WHERE S.status = 'Delivered' AND S.actual_delivery_date IS NOT NULL)
SELECT carrier_name, transport_mode, count(*) AS shipments, avg(abs(error_days)) AS mean_abs_error_days,
       avg(error_days) AS mean_error_days, avg(CASE WHEN abs(error_days) <= 1 THEN 1.0 ELSE 0.0 END) AS within_one_day_share,
       max(abs(error_days)) AS max_abs_error_days
FROM e GROUP BY 1, 2
"""

TRACKING_RECONCILIATION_SQL = f"""
WITH {CTE_S},
U AS (SELECT shipment_id, arg_max(status, (event_time, update_id)) AS feed_status, max(event_time) AS last_event_time
      FROM shipment_updates GROUP BY 1),
J AS (SELECT U.*, S.shipment_id IS NOT NULL AS known, S.status AS table_status, actual_delivery_date, shipment_value_usd,
             coalesce(feed_status IN ('Delivered', 'Cancelled', 'Lost'), false) AS fc,
             coalesce(S.status IN ('Delivered', 'Cancelled', 'Lost'), false) AS tc
      FROM U LEFT JOIN S USING (shipment_id)),
K AS (SELECT *, CASE WHEN NOT known THEN 'unknown shipment'
                     WHEN fc AND tc AND feed_status <> table_status THEN 'different outcome'
                     WHEN fc AND NOT tc THEN 'closed in feed only'
                     WHEN table_status = 'Delivered' AND NOT fc AND CAST(last_event_time AS DATE) > actual_delivery_date
                     THEN 'moving after delivery' END AS issue FROM J)
SELECT shipment_id, issue, table_status, feed_status, last_event_time, shipment_value_usd FROM K WHERE issue IS NOT NULL
"""
