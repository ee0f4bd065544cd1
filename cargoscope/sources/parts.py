"""Stored data in parts, switched over all at once.

A part is one Parquet folder: a month of a table, a dataset of a dashboard, a
saved model. A manifest names the folder of every current part. A job
writes new folders beside the old ones and then publishes a new manifest, so
readers see all of its parts or none, a run that stops half-way changes nothing,
and frames read from earlier folders stay valid. Parts that a job doesn't touch
keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoscope.sources.store import file_system

NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def _manifests(spark: SparkSession, home: str) -> list[str]:
    """Names of the published manifests, oldest first."""
    fs, folder = file_system(spark, f"{home}/manifests")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in names if name.endswith(".json") and not name.startswith("."))


def current_parts(spark: SparkSession, home: str) -> dict[str, str]:
    """The folder of every part in the latest manifest."""
    names = _manifests(spark, home)
    if not names:
        return {}
    return json.loads(spark.read.text(f"{home}/manifests/{names[-1]}", wholetext=True).first()[0])


def publish(spark: SparkSession, home: str, parts: Mapping[str, str]) -> None:
    """Make ``parts`` the current ones; raises if another run has published meanwhile."""
    names = _manifests(spark, home)
    number = int(names[-1].removesuffix(".json")) + 1 if names else 1
    fs, draft = file_system(spark, f"{home}/manifests/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(dict(parts), indent=1, sort_keys=True).encode()))
    out.close()
    _, final = file_system(spark, f"{home}/manifests/{number:08d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another run has published to {home}")


def new_folder(home: str) -> str:
    """A fresh folder for what one run writes; Spark's writers create it."""
    return f"{home}/data/{uuid.uuid4().hex[:16]}"


def write_parts(df: DataFrame, home: str, part: Column) -> dict[str, str]:
    """Write the rows with one folder for each value of ``part`` and return the folders.

    Rows are dealt by part, and Spark splits large parts over several tasks.
    """
    folder = new_folder(home)
    df.withColumn("_part", part).hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(folder)
    fs, path = file_system(df.sparkSession, folder)
    found = [s.getPath() for s in fs.listStatus(path) if s.isDirectory()]
    return {unquote(p.getName().removeprefix("_part=")): p.toString() for p in found if p.getName().startswith("_part=")}


def read_parts(spark: SparkSession, folders: Iterable[str], schema: StructType | str) -> DataFrame:
    """The rows of some parts; none give an empty frame."""
    folders = sorted(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
