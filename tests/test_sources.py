"""Sources: binding CSV tables by name, and ad-hoc parameterised SQL over the registered star."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cargoscope.operators.clean import shipments_clean
from cargoscope.sources.schemas import RAW_SCHEMAS
from cargoscope.sources.sql import run_sql
from cargoscope.sources.tables import Star


def test_csv_tables_bind_by_name(spark, odd):
    folder = tempfile.mkdtemp(dir="/tmp")
    parquet = Star(spark, odd)
    for name in ("fact_shipments", "dim_suppliers"):
        raw = spark.read.parquet(f"{odd}/{name}.parquet")
        # Columns reversed on disk: binding must go by name, not position.
        writer = raw.select(*reversed(raw.columns)).coalesce(1).write.option("header", True)
        # Keep padded text as it is, so the file holds exactly the raw values.
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(f"{folder}/{name}.csv")
    csv = Star(spark, folder, fmt="csv")
    for name in ("fact_shipments", "dim_suppliers"):
        got, want = csv.table(name), parquet.table(name)
        assert got.schema == want.schema == RAW_SCHEMAS[name]
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_run_sql_with_parameters(spark, odd):
    got = run_sql(spark, odd, "SELECT count(*) AS n FROM shipments_clean WHERE year(ship_date) = :y", {"y": 2024})
    want = shipments_clean(Star(spark, odd).shipments).filter(F.year("ship_date") == 2024).count()
    assert got.first()["n"] == want
    v = run_sql(spark, odd, "SELECT route, count(*) AS n FROM shipment_view GROUP BY route")
    assert v.count() > 0
