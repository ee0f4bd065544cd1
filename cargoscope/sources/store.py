"""Stored tables as versioned Parquet folders under one table path.

Each write goes to a new folder ``<table>/v<seq>``; Spark's output committer
writes ``_SUCCESS`` only after every task has committed, so a folder without
it is a write that stopped part-way and readers skip it. Readers take the
newest complete version. Replacing a table never deletes the version being
read, so a job may read a table and write its next version in one plan.
Paths go through Hadoop's FileSystem API and work on any shared store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cargoscope.session import storage_root


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as its own type."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A name for the state of some files or folders: it changes with the path, size or time of any file in them."""
    lines = []
    for path in paths:
        fs, p = file_system(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next()
            lines.append(f"{file.getPath().toString()}|{file.getLen()}|{file.getModificationTime()}\n")
    return hashlib.sha256("".join(sorted(lines)).encode()).hexdigest()[:20]


def home(spark: SparkSession, job: str, source: str) -> str:
    """Where a job keeps what it makes from ``source``: the same folder on every call."""
    return f"{storage_root(spark)}/{job}/{hashlib.sha256(source.encode()).hexdigest()[:20]}"


def versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """(sequence, path, complete) of every version folder of ``table``, oldest first."""
    fs, root = file_system(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[1:]), status.getPath().toString(), bool(done)))
    return sorted(out)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version, or None for a table never written."""
    done = [path for _, path, ok in versions(spark, table) if ok]
    return done[-1] if done else None


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    path = current_version(spark, table)
    return spark.read.parquet(path) if path else None


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of ``table`` and return its path.

    The sequence number follows every existing folder, complete or not, so a
    rerun after a stopped write never writes into the leftover folder.
    """
    spark = df.sparkSession
    seq = max([s for s, _, _ in versions(spark, table)], default=0) + 1
    path = f"{table.rstrip('/')}/v{seq:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
