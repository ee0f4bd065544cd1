"""Incremental loading: any split, order or repeat of the batches gives the same two tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cargoscope.operators.clean import SHIPMENTS_CLEAN_SQL
from cargoscope.operators.monthly import MONTHLY_FIGURES_SQL
from cargoscope.plans import load_jobs
from cargoscope.plans.common import star
from cargoscope.sources import parts, store
from tests.oracle import assert_same, duck


def _home() -> str:
    return "file://" + tempfile.mkdtemp(prefix="load-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loaded_tables_match_reference_sql(spark, request, folder):
    path, home = request.getfixturevalue(folder), _home()
    assert_same(load_jobs.incremental_shipment_load(spark, path, home), duck(path), MONTHLY_FIGURES_SQL)
    assert_same(load_jobs.loaded_shipments(spark, home), duck(path), SHIPMENTS_CLEAN_SQL)


def test_order_and_repeats_of_batches_do_not_matter(spark, odd):
    raw, home = star(spark, odd).shipments, _home()
    late = F.col("ship_date") >= "2024-03-01"
    for batch in (raw.filter(late), raw.filter("delay_days > 3"), raw.filter(~late), raw.filter(late)):
        load_jobs.load_shipment_batch(spark, home, batch)
    assert_same(load_jobs.loaded_figures(spark, home), duck(odd), MONTHLY_FIGURES_SQL)
    before = parts.current_parts(spark, home)
    assert load_jobs.load_shipment_batch(spark, home, raw) == set() and parts.current_parts(spark, home) == before


def test_a_correction_moves_a_shipment_and_leaves_other_months_alone(spark, odd):
    # The correction is made up for this test.
    raw, home = star(spark, odd).shipments, _home()
    load_jobs.load_shipment_batch(spark, home, raw)
    before, figures = parts.current_parts(spark, home), load_jobs.loaded_figures(spark, home)
    old_rows = sorted(figures.collect())
    one = load_jobs.loaded_shipments(spark, home).filter("ship_date BETWEEN '2023-05-01' AND '2023-05-31'").limit(1)
    moved = one.withColumns({"delay_days": F.lit(999), "ship_date": F.lit("2023-08-09").cast("date")})
    assert load_jobs.load_shipment_batch(spark, home, moved) == {"2023-05", "2023-08"}
    after = parts.current_parts(spark, home)
    assert {name[-7:] for name in before if before[name] != after[name]} == {"2023-05", "2023-08"}
    count = {r.ship_month: r.n for r in load_jobs.loaded_figures(spark, home).groupBy("ship_month").agg(F.sum("shipments").alias("n")).collect()}
    was = {r.ship_month: r.n for r in figures.groupBy("ship_month").agg(F.sum("shipments").alias("n")).collect()}
    assert count["2023-05"] == was["2023-05"] - 1 and count["2023-08"] == was["2023-08"] + 1
    assert sorted(figures.collect()) == old_rows  # frames read earlier stay valid


def test_a_batch_is_compared_with_its_own_shipments_only(spark, odd, monkeypatch):
    raw, home, compared = star(spark, odd).shipments, _home(), []
    load_jobs.load_shipment_batch(spark, home, raw)
    one = load_jobs.loaded_shipments(spark, home).filter("ship_date IS NOT NULL AND shipment_id IS NOT NULL").limit(1)
    changes = load_jobs.monthly.shipment_changes
    monkeypatch.setattr(load_jobs.monthly, "shipment_changes",
                        lambda before, batch: compared.append(before.count()) or changes(before, batch))
    assert load_jobs.load_shipment_batch(spark, home, one) == set()
    assert compared == [1]


def test_a_stopped_load_changes_nothing(spark, odd, monkeypatch):
    raw, home = star(spark, odd).shipments, _home()
    load_jobs.load_shipment_batch(spark, home, raw.filter("ship_date < '2023-06-01'"))
    before = sorted(load_jobs.loaded_figures(spark, home).collect())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(load_jobs, "publish", stop)
        load_jobs.load_shipment_batch(spark, home, raw)
    assert sorted(load_jobs.loaded_figures(spark, home).collect()) == before
    load_jobs.load_shipment_batch(spark, home, raw)
    assert_same(load_jobs.loaded_figures(spark, home), duck(odd), MONTHLY_FIGURES_SQL)


def test_a_file_rewritten_at_the_same_size_is_noticed(spark, tmp_path):
    folder = tmp_path / "table"
    folder.mkdir()
    (folder / "part-0").write_text("first")
    os.utime(folder / "part-0", (1, 1))
    before = store.fingerprint(spark, [str(folder)])
    assert store.fingerprint(spark, [str(folder)]) == before
    (folder / "part-0").write_text("other")
    assert store.fingerprint(spark, [str(folder)]) != before
