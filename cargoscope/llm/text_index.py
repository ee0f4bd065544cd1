"""Exact duplicates through an extendible-hash index of normalised texts.

The hash of a text, read from its first bit on, leads through a directory to a
bucket. A bucket that holds too many bytes is split by one more bit, which doubles
the directory, until every bucket fits one task. One task owns each bucket:
it chains texts of equal hash and compares their bytes. The index is
written to shared storage with one row for each text that a task found.

More bits cannot split many copies of one text. Their bucket is dealt by document
over several tasks, and what these find is merged by hash and digest, one row
for each task.

Defined cases: a null text counts as empty; of equal texts the row with the
smallest id stays, and one of them if rows repeat with their id; rows without an id come last;
an empty table gives an empty result; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.llm.common import SPACE_RUN, read_table
from cargoscope.session import stored

BUCKET_BYTES = 16 << 20
# Counted for every row besides its text, so a bucket of short texts stays small too.
ROW_BYTES = 64
# The directory has at most two to this power entries, so tasks can hold a copy of it.
MOST_BITS = 20


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def leading_bits(key: Column, bits: int) -> Column:
    """The first bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def directory(cells: DataFrame, bits: int, bucket_bytes: int) -> DataFrame:
    """``cell``, its ``bucket`` and the number of ``pieces`` that the bucket is dealt in.

    ``cells`` has the bytes under each value of the first ``bits`` bits. A bucket
    is the shortest run of leading bits that fits, named by depth and bits.
    """
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits)))
    levels = cells.select("bytes", "cell", depths.alias("depth"))
    prefix = F.expr(f"shiftright(cell, {bits} - depth)")
    nodes = levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"))
    halves = nodes.where(F.col("bytes") > bucket_bytes).select(
        (F.col("depth") + 1).alias("depth"), F.explode(F.expr("array(2 * prefix, 2 * prefix + 1)")).alias("prefix")
    )
    root = nodes.where("depth = 0")
    split = nodes.join(halves, ["depth", "prefix"]).unionByName(root)
    buckets = split.where((F.col("bytes") <= bucket_bytes) | (F.col("depth") == bits))
    first = F.expr(f"shiftleft(prefix, {bits} - depth)")
    after = F.expr(f"shiftleft(prefix + 1, {bits} - depth)")
    return buckets.select(
        F.explode(F.sequence(first, after - 1)).alias("cell"),
        F.struct("depth", "prefix").alias("bucket"),
        F.ceil(F.col("bytes") / bucket_bytes).alias("pieces"),
    )


def index_texts(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index and read it back.

    Each row is a text as one task found it: its ``key``, ``text_sha256``, the
    ``ids`` of its documents in order, and the ``pieces`` of its bucket.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("key", F.xxhash64("body"))
    sizes = rows.groupBy(leading_bits(F.col("key"), MOST_BITS).alias("fine"))
    sizes = stored(sizes.agg(F.sum(F.octet_length("body") + ROW_BYTES).alias("bytes")), "text-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    # Three bits more than even buckets need; what is still too large then holds copies.
    bits = min(MOST_BITS, max(0, math.ceil(math.log2(max(1, total / bucket_bytes))) + 3))
    bucket_bytes = max(bucket_bytes, total >> (MOST_BITS - 3))
    cells = sizes.groupBy(F.shiftright("fine", MOST_BITS - bits).alias("cell")).agg(F.sum("bytes").alias("bytes"))
    placed = rows.withColumn("cell", leading_bits(F.col("key"), bits)).join(
        F.broadcast(directory(cells, bits, bucket_bytes)), "cell"
    )
    owned = placed.withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces")).repartition("bucket", "piece")
    # Grouping by the text itself compares bytes, so texts of equal hash stay apart.
    chains = owned.groupBy("bucket", "piece", "pieces", "key", "body").agg(
        F.sort_array(F.collect_list(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id"))).alias("found")
    )
    entries = chains.select("bucket", "pieces", "key", F.sha2("body", 256).alias("text_sha256"), F.col("found.doc_id").alias("ids"))
    return stored(entries, "text-index")


def equal_texts(index: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every indexed document."""
    first, size = F.get("ids", F.lit(0)), F.size("ids").cast("long")
    whole = index.where("pieces = 1").select("text_sha256", "ids", first.alias("keep_id"), size.alias("group_size"))
    dealt = index.where("pieces > 1")
    merged = dealt.groupBy("key", "text_sha256").agg(F.min(first).alias("keep_id"), F.sum(size).alias("group_size"))
    both = whole.unionByName(dealt.join(merged, ["key", "text_sha256"]).select(*whole.columns))
    documents = both.select("*", F.posexplode("ids").alias("place", "doc_id"))
    return documents.select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("place") == 0) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    return equal_texts(index_texts(read_table(spark, folder, "documents")))
