"""Two-pass external shuffle of documents into training shards.

The first pass scatters documents by seeded hashes into buckets small enough for
memory. The second shuffles each bucket by Fisher-Yates and writes it. A shard is
a run of buckets. The shard follows from doc_id and the number of shards alone,
by highest random weight: with one more shard, documents only move into it.

Defined cases: documents without an id share one shard; a null text has no bytes
but keeps its place; equal ids meet in one shard, spread over its buckets by
text; an empty table gives an empty result; further columns are kept, and input
columns named like an added one are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.llm.common import read_table
from cargoscope.session import run_folder

SHARDS = 40
BUCKET_BYTES = 4 << 20
ROW_BYTES = 16


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text and a fixed part for the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def shard_of(doc_id: Column, shards: int, seed: int) -> Column:
    """The shard with the highest hash for this document."""
    drawn = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), doc_id, s).alias("draw"), s.alias("shard")),
    )
    return F.array_max(drawn)["shard"]


def write_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = 23
) -> DataFrame:
    """Write the shuffled shards as Parquet under ``path`` and read them back.

    ``shard``, ``bucket`` and ``place`` give a document's position; ``with_slots``
    numbers the documents of a shard.
    """
    docs = docs.drop("shard", "slot", "bucket", "place")
    total = docs.agg(F.sum(record_size(F.col("text")))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    spread = F.xxhash64(F.lit(seed + 1), "doc_id", "text")
    scattered = docs.select(
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(spread, F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(spread.alias("_spread"), F.struct(*docs.columns).alias("row")).alias("record"),
    )
    # Sorting first makes the seeded shuffle independent of the order of arrival.
    shuffled = (
        scattered.groupBy("shard", "bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    )
    shuffled.select("record.row.*", "bucket", "place", "shard").write.partitionBy("shard").parquet(path)
    schema = T.StructType(docs.schema.fields + [T.StructField(c, T.IntegerType()) for c in ("bucket", "place", "shard")])
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Replace bucket and place by ``slot``, which runs from 0 without gaps in each shard.

    Select the needed columns first: the rows are shuffled to meet the starts of their buckets.
    """
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    )
    return (
        written.join(starts, ["shard", "bucket"])
        .withColumn("slot", F.col("_start") + F.col("place"))
        .drop("_start", "bucket", "place")
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = SHARDS, seed: int = 23) -> DataFrame:
    """Place of every document in the written shards, and its shard if there were one more."""
    docs = read_table(spark, folder, "documents")
    written = write_shards(docs, run_folder(spark, "shards"), shards, seed=seed)
    digests = written.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "shard",
        "bucket",
        "place",
    )
    return with_slots(digests).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), shards + 1, seed).cast("int").alias("grown_shard"),
    )
