"""Canonical shipment and inventory rows.

Raw facts arrive with exact repeats, corrected repeats of one id, and
inconsistent spelling. Every analysis starts from these two cleaned inputs.
Both resolve duplicates with one hash-partitioned aggregation on the key:
the winning row is the maximum of a struct whose leading fields are the
tie-break order, so Spark combines map-side and never sorts whole groups.
Where the repeated shipment ids are known, only their rows take that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.sources.schemas import FACT_INVENTORY, FACT_SHIPMENTS

# Canonical shipment statuses; any other spelling is kept as trimmed text.
CANONICAL_STATUSES = ["Delivered", "In Transit", "Delayed", "Cancelled", "Lost"]

SHIPMENT_COLUMNS = FACT_SHIPMENTS.fieldNames()
INVENTORY_COLUMNS = FACT_INVENTORY.fieldNames()


def canonical_status(col: str = "status"):
    """Trim, then map a case-insensitive match of a canonical status to its spelling."""
    trimmed = F.trim(F.col(col))
    expr = None
    for name in CANONICAL_STATUSES:
        cond = F.lower(trimmed) == name.lower()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(trimmed)


# Of differing rows of one shipment, the greatest in this order of columns wins.
_WINNING = ["delay_days", "status", "actual_delivery_date"]
SHIPMENT_RANK = _WINNING + [c for c in SHIPMENT_COLUMNS if c not in _WINNING and c != "shipment_id"]


def normal_shipments(ship: DataFrame) -> DataFrame:
    """Raw shipments with trimmed, canonical status and trimmed, lower-case carrier names."""
    return ship.select(
        *[
            canonical_status().alias("status") if c == "status"
            else F.lower(F.trim("carrier_name")).alias("carrier_name") if c == "carrier_name"
            else F.col(c)
            for c in SHIPMENT_COLUMNS
        ]
    )


def repeated_shipments(ship: DataFrame) -> DataFrame:
    """``id_hash`` of the shipment ids that come more than once; only hashes are shuffled."""
    return ship.groupBy(F.xxhash64("shipment_id").alias("id_hash")).count().filter("count > 1").select("id_hash")


def shipments_clean(ship: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One canonical row per shipment id.

    Where an id has differing rows the one with the greatest
    delay_days wins, then the greatest status, then the latest actual
    delivery date (NULL lowest); remaining columns only break exact ties so
    the result never depends on partitioning.

    ``repeated`` is what ``repeated_shipments`` finds, small enough to broadcast. Rows of all other ids then
    stay where they are read; without it every row is shuffled. The result is the same.
    """
    if repeated is not None:
        again = F.xxhash64("shipment_id") == F.col("id_hash")
        once = normal_shipments(ship.join(F.broadcast(repeated), again, "left_anti"))
        return once.unionByName(shipments_clean(ship.join(F.broadcast(repeated), again, "left_semi")))
    best = normal_shipments(ship).groupBy("shipment_id").agg(F.max(F.struct(*SHIPMENT_RANK)).alias("row"))
    return best.select("shipment_id", *[F.col(f"row.{c}").alias(c) for c in SHIPMENT_COLUMNS[1:]])


def inventory_clean(inv: DataFrame) -> DataFrame:
    """One row per (product_id, warehouse_id, date); a recount with the greatest record_id wins."""
    key = ["product_id", "warehouse_id", "date"]
    rest = [c for c in INVENTORY_COLUMNS if c not in key and c != "record_id"]
    best = inv.groupBy(*key).agg(F.max(F.struct("record_id", *rest)).alias("row"))
    return best.select(
        F.col("row.record_id").alias("record_id"), *key, *[F.col(f"row.{c}").alias(c) for c in rest]
    )


# Reference SQL (DuckDB) for the two cleaned inputs; other reference SQL builds on these CTEs.
_STATUS_CASE = (
    "CASE lower(trim(status)) "
    + " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in CANONICAL_STATUSES)
    + " ELSE trim(status) END"
)
_S_ORDER = ", ".join(
    ["delay_days DESC", "status DESC", "actual_delivery_date DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in SHIPMENT_COLUMNS
       if c not in ("shipment_id", "delay_days", "status", "actual_delivery_date")]
)
SHIPMENTS_CLEAN_SQL = f"""
SELECT {", ".join(SHIPMENT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY {_S_ORDER}) AS rn
  FROM (SELECT * REPLACE ({_STATUS_CASE} AS status, lower(trim(carrier_name)) AS carrier_name)
        FROM fact_shipments)
) WHERE rn = 1
"""

_I_ORDER = ", ".join(
    ["record_id DESC"] + [f"{c} DESC NULLS LAST" for c in INVENTORY_COLUMNS
                          if c not in ("record_id", "product_id", "warehouse_id", "date")]
)
INVENTORY_CLEAN_SQL = f"""
SELECT {", ".join(INVENTORY_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, date ORDER BY {_I_ORDER}) AS rn
  FROM fact_inventory
) WHERE rn = 1
"""

CTE_S = f"S AS ({SHIPMENTS_CLEAN_SQL})"
CTE_I = f"I AS ({INVENTORY_CLEAN_SQL})"
