"""Cleaning of shipments whose ids repeat."""

from __future__ import annotations

import datetime as dt

from cargoscope.operators.clean import repeated_shipments, shipments_clean
from cargoscope.plans.common import shipments
from cargoscope.sources.schemas import FACT_SHIPMENTS


def _rows(spark):
    """Ids 0 to 199, of which every tenth has a correction and an exact repeat, and two rows without an id."""
    def row(key, delay, status):
        known = {"shipment_id": key, "delay_days": delay, "status": status, "ship_date": dt.date(2023, 5, 1)}
        return tuple(known.get(name) for name in FACT_SHIPMENTS.fieldNames())

    rows = [row(f"S{i}", i % 7, " delivered") for i in range(200)]
    rows += [row(f"S{i}", 9, "Delayed") for i in range(0, 200, 10)] * 2
    return spark.createDataFrame([*rows, row(None, 1, "Lost"), row(None, 2, "Lost")], FACT_SHIPMENTS)


def test_only_repeated_ids_are_resolved(spark):
    raw = _rows(spark)
    repeated = repeated_shipments(raw)
    assert repeated.count() == 21
    got = sorted(shipments_clean(raw, repeated).collect(), key=str)
    assert got == sorted(shipments_clean(raw).collect(), key=str)
    assert len(got) == 201
    assert {r["delay_days"] for r in got if r["status"] == "Delayed"} == {9}


def test_stored_shipments_keep_the_order_of_single_rows(spark, tmp_path):
    """Rows whose id comes once are not shuffled on their way to the stored table."""
    _rows(spark).coalesce(1).write.parquet(f"{tmp_path}/fact_shipments.parquet")
    ids = [r["shipment_id"] for r in shipments(spark, str(tmp_path)).collect()]
    once = [i for i in ids if i and int(i[1:]) % 10]
    assert once == [f"S{i}" for i in range(200) if i % 10]
