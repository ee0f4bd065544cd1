"""Tracking feed: batch reports, idempotent merges and restartable streams against reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cargoscope.operators import tracking
from cargoscope.operators.clean import INVENTORY_CLEAN_SQL, inventory_clean
from cargoscope.plans import tracking_jobs as jobs
from cargoscope.plans.common import shipments, star
from cargoscope.sources import store
from cargoscope.sources.parts import current_parts
from cargoscope.streaming import tracking_stream as ts
from tests.oracle import assert_same, duck

CASES = [
    ("tracking_arrival_lag", jobs.tracking_arrival_lag, tracking.TRACKING_ARRIVAL_LAG_SQL),
    ("eta_slippage", jobs.eta_slippage, tracking.ETA_SLIPPAGE_SQL),
    ("eta_accuracy", jobs.eta_accuracy, tracking.ETA_ACCURACY_SQL),
    ("tracking_reconciliation", jobs.tracking_reconciliation, tracking.TRACKING_RECONCILIATION_SQL),
    ("apply_tracking_updates", jobs.apply_tracking_updates, tracking.APPLY_TRACKING_UPDATES_SQL),
    ("inventory_daily_merge", jobs.inventory_daily_merge, INVENTORY_CLEAN_SQL),
    ("tracking_delay_alerts", jobs.tracking_delay_alerts, ts.TRACKING_DELAY_ALERTS_SQL),
    ("tracking_status_stream", jobs.tracking_status_stream, ts.TRACKING_STATUS_STREAM_SQL),
    ("tracking_status_windows", jobs.tracking_status_windows, ts.TRACKING_STATUS_WINDOWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def _rows(df):
    return sorted(df.collect())


def test_tracking_upsert_is_idempotent_and_split_free(spark, odd):
    s = shipments(spark, odd)
    updates = star(spark, odd).updates
    root = tempfile.mkdtemp(dir="/tmp")
    once, split = f"{root}/once", f"{root}/split"
    jobs.apply_tracking_updates_to(spark, once, updates, s)
    expected = _rows(tracking.shipment_status_table(jobs.stored_shipments(spark, once)))
    # Applying the same updates again changes nothing.
    assert jobs.apply_tracking_updates_to(spark, once, updates, s) == set()
    assert _rows(tracking.shipment_status_table(jobs.stored_shipments(spark, once))) == expected
    # Batches by arrival half, applied newest first, give the same table.
    cut = updates.select(F.percentile_approx("ingest_time", 0.5)).first()[0]
    jobs.apply_tracking_updates_to(spark, split, updates.filter(F.col("ingest_time") >= cut), s)
    jobs.apply_tracking_updates_to(spark, split, updates.filter(F.col("ingest_time") < cut), s)
    assert _rows(tracking.shipment_status_table(jobs.stored_shipments(spark, split))) == expected


def test_tracking_upsert_leaves_other_months_alone(spark, odd):
    s, updates = shipments(spark, odd), star(spark, odd).updates
    table = f"{tempfile.mkdtemp(dir='/tmp')}/shipments"
    jobs.apply_tracking_updates_to(spark, table, updates, s)
    before, rows = current_parts(spark, table), jobs.stored_shipments(spark, table)
    stored = _rows(rows)
    one = s.filter("ship_date IS NOT NULL").orderBy("shipment_id").first()
    late = updates.limit(1).withColumns({
        "shipment_id": F.lit(one.shipment_id), "event_time": F.lit("2030-01-01").cast("timestamp"), "status": F.lit("Lost")})
    month = f"{one.ship_date:%Y-%m}"
    assert jobs.apply_tracking_updates_to(spark, table, late) == {month}
    after = current_parts(spark, table)
    assert {m for m in before if before[m] != after[m]} == {month} and before.keys() == after.keys()
    assert _rows(rows) == stored  # a frame read before the merge stays valid
    changed = set(_rows(jobs.stored_shipments(spark, table))) - set(stored)
    assert [(r.shipment_id, r.status) for r in changed] == [(one.shipment_id, "Lost")]


def test_inventory_batches_in_date_order(spark, odd):
    raw = star(spark, odd).inventory
    dates = [r[0] for r in raw.select("date").distinct().orderBy("date").limit(4).collect()]
    rows = raw.filter(F.col("date").isin(dates))
    table = f"{tempfile.mkdtemp(dir='/tmp')}/inventory"
    for d in dates:
        jobs.merge_inventory_batch(spark, table, rows.filter(F.col("date") == d))
    jobs.merge_inventory_batch(spark, table, rows.filter(F.col("date") == dates[0]))
    assert _rows(jobs.stored_inventory(spark, table)) == _rows(inventory_clean(rows))


def test_inventory_batch_leaves_other_months_alone(spark, odd):
    raw = star(spark, odd).inventory
    months = ["2023-01", "2023-02", "2023-03"]
    month = F.date_format("date", "yyyy-MM")
    table = f"{tempfile.mkdtemp(dir='/tmp')}/inventory"
    jobs.merge_inventory_batch(spark, table, raw.filter(month.isin(months)))
    before, rows = current_parts(spark, table), jobs.stored_inventory(spark, table)
    stored = _rows(rows)
    jobs.merge_inventory_batch(spark, table, raw.filter(F.col("date") == "2023-02-05"))
    after = current_parts(spark, table)
    assert [before[m] == after[m] for m in months] == [True, False, True]
    assert _rows(rows) == stored  # a frame read before the merge stays valid
    assert _rows(jobs.stored_inventory(spark, table)) == _rows(inventory_clean(raw.filter(month.isin(months))))


@pytest.mark.parametrize("name,job,sql", CASES[4:], ids=[c[0] for c in CASES[4:]])
def test_second_call_continues_from_what_is_stored(spark, odd, name, job, sql):
    home = f"{tempfile.mkdtemp(dir='/tmp')}/home"
    job(spark, odd, home).count()
    assert_same(job(spark, odd, home), duck(odd), sql)


def test_unfinished_version_is_skipped(spark):
    table = f"{tempfile.mkdtemp(dir='/tmp')}/t"
    store.replace_table(spark.range(3), table)
    os.makedirs(f"{table}/v000002")  # a write that stopped before committing
    assert store.read_table(spark, table).count() == 3
    path = store.replace_table(spark.range(5), table)
    assert path.endswith("v000003") and store.read_table(spark, table).count() == 5


def test_alert_stream_resumes_without_loss_or_repeats(spark, odd):
    updates = star(spark, odd).updates
    run = tempfile.mkdtemp(dir="/tmp")
    feed, table, ckpt = f"{run}/feed", f"{run}/alerts", f"{run}/ckpt"
    parts = updates.withColumn("_p", F.hash("update_id") % 3)
    parts.filter("_p = 0").drop("_p").write.parquet(f"{feed}/a")
    ts.run_delay_alerts(spark, f"{feed}/*", table, ckpt, max_files_per_trigger=1)
    first = ts.read_delay_alerts(spark, table, shipments(spark, odd)).count()
    assert first > 0
    # More of the feed arrives, including copies of updates already seen.
    parts.filter("_p != 0").drop("_p").write.parquet(f"{feed}/b")
    updates.limit(50).write.parquet(f"{feed}/c")
    ts.run_delay_alerts(spark, f"{feed}/*", table, ckpt, max_files_per_trigger=2)
    # A replayed batch rewrites its own change folder.
    batch = updates.filter(F.col("status").isin(*ts.ALERT_STATUSES))
    ts.change_writer(table, ts.first_alert_per_shipment)(batch, 0)
    got = ts.read_delay_alerts(spark, table, shipments(spark, odd))
    assert_same(got, duck(odd), ts.TRACKING_DELAY_ALERTS_SQL)


def test_window_stream_resumes_in_arrival_order(spark, odd):
    updates = star(spark, odd).updates
    run = tempfile.mkdtemp(dir="/tmp")
    feed, table, ckpt = f"{run}/feed", f"{run}/windows", f"{run}/ckpt"
    cut = updates.select(F.percentile_approx("ingest_time", 0.5)).first()[0]
    updates.filter(F.col("ingest_time") < cut).write.parquet(f"{feed}/a")
    ts.run_status_windows(spark, f"{feed}/*", table, ckpt)
    # The rest of the feed arrives later; its late rows stay within the ten-day allowance.
    updates.filter(F.col("ingest_time") >= cut).write.parquet(f"{feed}/b")
    ts.run_status_windows(spark, f"{feed}/*", table, ckpt)
    assert_same(ts.read_status_windows(spark, table), duck(odd), ts.TRACKING_STATUS_WINDOWS_SQL)


def test_compacted_tables_read_the_same(spark, odd):
    updates = star(spark, odd).updates
    run = tempfile.mkdtemp(dir="/tmp")
    feed, arrivals, alerts, state = f"{run}/feed", f"{run}/arrivals", f"{run}/alerts", f"{run}/state"
    parts = updates.withColumn("_p", F.pmod(F.hash("update_id"), F.lit(3)))
    # The state table takes updates up to ten days late, so its feed comes in arrival order.
    low, high = updates.select(F.percentile_approx("ingest_time", [0.33, 0.67])).first()[0]
    arrived = updates.withColumn("_p", (F.col("ingest_time") > low).cast("int") + (F.col("ingest_time") > high).cast("int"))
    for i in range(3):
        parts.filter(F.col("_p") == i).drop("_p").write.parquet(f"{feed}/p{i}")
        arrived.filter(F.col("_p") == i).drop("_p").write.parquet(f"{arrivals}/p{i}")
        ts.run_delay_alerts(spark, f"{feed}/*", alerts, f"{run}/ck_a")
        ts.run_status_state(spark, f"{arrivals}/*", state, f"{run}/ck_s")
        if i == 1:
            ts.compact_delay_alerts(spark, alerts)
            ts.compact_status_state(spark, state)
    upto, _ = ts.latest_snapshot(spark, alerts)
    assert ts.complete_changes(spark, alerts, after=upto)  # the last part is read from its change folder
    con = duck(odd)
    assert_same(ts.read_delay_alerts(spark, alerts, shipments(spark, odd)), con, ts.TRACKING_DELAY_ALERTS_SQL)
    assert_same(ts.read_status_state(spark, state), con, ts.TRACKING_STATUS_STREAM_SQL)
