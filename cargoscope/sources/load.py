"""Load the raw tables into stored star tables, quarantining rows that break NOT NULL rules.

Columns are bound by name to the declared schemas. A row is quarantined
when its key (first column) is NULL or blank, or a declared NOT NULL column
is NULL; it is written, with a ``reason``, to the table's quarantine folder.
Every other row is stored unchanged. Each stored table is written as a new
complete version (see ``sources.store``), so a rerun replaces it in full and
a stopped run leaves no partial table. Both fact tables are partitioned by
month, so date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cargoscope.sources import store
from cargoscope.sources.schemas import DECLARED_NOT_NULL, RAW_SCHEMAS
from cargoscope.sources.tables import read_raw

# The seven raw tables in load order.
LOAD_TABLES = [
    "dim_suppliers", "dim_products", "dim_warehouses", "ref_disruption_events",
    "fact_shipments", "fact_inventory", "shipment_updates",
]
# Month partition column of each fact table, from its date column.
MONTH_OF = {"fact_shipments": "ship_date", "fact_inventory": "date"}


def with_reason(df: DataFrame, table: str) -> DataFrame:
    """``df`` plus ``reason``: why the row is quarantined, NULL for rows that load."""
    key = df.columns[0]
    rules = [(F.col(key).isNull() | (F.trim(F.col(key).cast("string")) == ""), f"{key} missing")]
    rules += [(F.col(c).isNull(), f"{c} is NULL") for c in DECLARED_NOT_NULL.get(table, [])]
    reason = None
    for cond, text in rules:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return df.withColumn("reason", reason)


def stored_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def quarantine_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/_quarantine/{table}"


def _store_counted(rows: DataFrame, path: str, month_of: str | None = None) -> int:
    """Write the next version of a stored table, counting its rows on the way; rows of a month go together."""
    parts = []
    if month_of:
        parts = ["month"]
        rows = rows.withColumn("month", F.date_format(month_of, "yyyy-MM")).hint("rebalance", F.col("month"))
    # Counted by the tasks that write, so that a task that runs again counts once.
    written = Observation()
    store.replace_table(rows.observe(written, F.count(F.lit(1)).alias("rows")), path, partition_by=parts)
    return written.get["rows"]


def load_table(spark: SparkSession, folder: str, root: str, table: str) -> tuple[int, int]:
    """Store one raw table and its quarantined rows; returns (loaded, quarantined) row counts."""
    rows = with_reason(read_raw(spark, folder, table), table)
    loaded = rows.filter(F.col("reason").isNull()).select(*RAW_SCHEMAS[table].fieldNames())
    quarantined = rows.filter(F.col("reason").isNotNull())
    return (_store_counted(loaded, stored_path(root, table), MONTH_OF.get(table)),
            _store_counted(quarantined, quarantine_path(root, table)))


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current version of a stored star table, in its declared columns."""
    df = store.read_table(spark, stored_path(root, table))
    if df is None:
        raise FileNotFoundError(stored_path(root, table))
    return df.select(*RAW_SCHEMAS[table].fieldNames())


def load_star_tables(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load all seven raw tables from ``folder`` into ``root``; one count row per table."""
    counts = []
    for table in LOAD_TABLES:
        loaded, bad = load_table(spark, folder, root, table)
        counts.append((table, loaded + bad, loaded, bad))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


LOAD_STAR_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({{bad_{t}}})) AS rows_loaded,
       count(*) FILTER (WHERE {{bad_{t}}}) AS rows_quarantined FROM {t}"""
    for t in LOAD_TABLES
).format(**{
    f"bad_{t}": " OR ".join(
        [f"{RAW_SCHEMAS[t].fieldNames()[0]} IS NULL OR trim(CAST({RAW_SCHEMAS[t].fieldNames()[0]} AS VARCHAR)) = ''"]
        + [f"{c} IS NULL" for c in DECLARED_NOT_NULL.get(t, [])])
    for t in LOAD_TABLES
})
