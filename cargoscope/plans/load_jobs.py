"""Jobs that load raw deliveries into stored tables batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import monthly
from cargoscope.plans.common import star
from cargoscope.session import stored
from cargoscope.sources import store
from cargoscope.sources.parts import NULL_PART, current_parts, publish, read_parts, write_parts
from cargoscope.sources.schemas import FACT_SHIPMENTS

SHIPMENTS, FIGURES = "shipments/", "figures/"
# How many batches a raw table is loaded in when it has no deliveries of its own.
BATCHES = 4


def _folders(parts: dict[str, str], table: str, months: set[str] | None = None) -> list[str]:
    return [folder for name, folder in parts.items()
            if name.startswith(table) and (months is None or name.removeprefix(table) in months)]


def _months(rows: DataFrame) -> set[str]:
    """The ship months of some rows, as the names of their parts."""
    return {r[0] or NULL_PART for r in rows.select(F.expr(monthly.MONTH)).distinct().collect()}


def load_shipment_batch(spark: SparkSession, home: str, batch: DataFrame) -> set[str]:
    """Bring the stored shipments and their monthly figures up to date with a batch; returns the rewritten months.

    Stored ids are searched by id and date alone. Only months that hold one of the
    batch are then read in full, and only months with a change are rewritten.
    Both tables switch together, so a batch that stopped half-way is loaded again
    as a whole and one that comes twice changes nothing.
    """
    parts = current_parts(spark, home)
    everything = read_parts(spark, _folders(parts, SHIPMENTS), FACT_SHIPMENTS)
    known = everything.select("shipment_id", "ship_date").join(batch.select("shipment_id").distinct(), "shipment_id", "left_semi")
    # Mostly few shipments come again. Once stored, their ids have a known size, so Spark need not
    # shuffle whole months to join them.
    known = stored(known, "known-shipments")
    before = read_parts(spark, _folders(parts, SHIPMENTS, _months(known)), FACT_SHIPMENTS).join(
        known.select("shipment_id"), "shipment_id", "left_semi")
    changes = stored(monthly.shipment_changes(before, batch), "shipment-changes")
    months = _months(changes.select("new.ship_date")) | _months(changes.filter("old IS NOT NULL").select("old.ship_date"))
    if not months:
        return months
    replaced = stored(changes.filter("old IS NOT NULL").select("shipment_id"), "replaced-shipments")
    kept = read_parts(spark, _folders(parts, SHIPMENTS, months), FACT_SHIPMENTS).join(replaced, "shipment_id", "left_anti")
    shipments = write_parts(kept.unionByName(changes.select("shipment_id", "new.*")), home, F.expr(monthly.MONTH))
    figures = read_parts(spark, _folders(parts, FIGURES, months), monthly.FIGURES)
    figures = write_parts(monthly.updated_figures(figures, changes), home, F.col("ship_month"))
    untouched = {name: folder for name, folder in parts.items() if name.partition("/")[2] not in months}
    changed = {SHIPMENTS + m: f for m, f in shipments.items()} | {FIGURES + m: f for m, f in figures.items()}
    publish(spark, home, untouched | changed)
    return months


def loaded_shipments(spark: SparkSession, home: str) -> DataFrame:
    """The stored shipment table: one canonical row per shipment id."""
    return read_parts(spark, _folders(current_parts(spark, home), SHIPMENTS), FACT_SHIPMENTS)


def loaded_figures(spark: SparkSession, home: str) -> DataFrame:
    """The stored monthly figures."""
    return read_parts(spark, _folders(current_parts(spark, home), FIGURES), monthly.FIGURES)


def incremental_shipment_load(spark: SparkSession, folder: str, home: str | None = None, batches: int = BATCHES) -> DataFrame:
    """Load the raw shipments in batches and return the monthly figures.

    Rows are dealt to the batches by a hash of id and delay, so repeats of a row come together and
    corrections mostly earlier or later than what they correct. By default every state of the raw table
    has one stored table, and a second call finds nothing to change.
    """
    raw = star(spark, folder).shipments
    home = home or store.home(spark, "shipment_load", store.fingerprint(spark, [f"{folder}/fact_shipments.parquet"]))
    for number in range(batches):
        load_shipment_batch(spark, home, raw.filter(F.pmod(F.xxhash64("shipment_id", "delay_days"), F.lit(batches)) == number))
    return loaded_figures(spark, home)
