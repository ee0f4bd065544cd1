"""Materialise token sequences in training order.

A keyed Feistel permutation gives every sequence a global slot: it permutes the
next power of four of the sequence count, and walks on from slots beyond the
count until it lands on a real one. No sort of random keys is needed, any slot
can be found again from the key, and a new key gives a new epoch. Slots are cut
into ranges of ``SHARD_SEQUENCES``; each range is one shard of records with a
fixed stride, so a reader finds slot s at byte (s mod range) * stride of the data
of shard s // range and resumes there. That data is one value of a compressed
table, so a reader loads the whole shard first; offsets count within it.

Defined cases: a null or empty text is one end-of-text token; equal rows keep a
slot each; the end of the last sequence of a chunk is padded; an empty table
gives no shard and an empty result; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import read_table
from cargoscope.llm.hashing import BASE, mix
from cargoscope.llm.tokens import TOKENIZER_FILE, encode_rows, load_ranks, tokenizer_from
from cargoscope.session import stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 50256
SHARD_SEQUENCES = 4096
# Sequences that a task hands over at once.
BATCH_SEQUENCES = 1024
ROUNDS = 6


def feistel_slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each number below ``count``; a permutation of them all."""
    half = max(1, -(-max(count - 1, 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(BASE) + np.uint64(key))
    slots = numbers.astype(np.uint64)
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> shift, slots[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        slots[walking] = left << shift | right
        walking = slots >= count
    return slots.astype(np.int64)


def _sequences(ranks: bytes, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the running token stream of each task into sequences of ``size`` ids of two bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_from(ranks)
        found, owners, waiting = [], [], 0

        def emit(stream: np.ndarray, lengths: list[int]) -> Iterator[pa.RecordBatch]:
            starts = np.arange(0, len(stream) - size + 1, size)
            holders = np.searchsorted(np.cumsum(lengths), starts, side="right")
            for at in range(0, len(starts), BATCH_SEQUENCES):
                first_ids = [owners[i] for i in holders[at : at + BATCH_SEQUENCES]]
                ends = np.arange(len(first_ids) + 1, dtype=np.int32) * np.int32(2 * size)
                data = stream[at * size : (at + len(first_ids)) * size]
                rows = pa.Array.from_buffers(pa.binary(), len(first_ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.record_batch([pa.array(first_ids, pa.int64()), rows], ["first_doc_id", "ids"])

        for batch in batches:
            texts = encode_rows(tokenizer, batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                found.append(np.append(ids, END_OF_TEXT).astype("<u2"))
                owners.append(doc_id)
                waiting += len(found[-1])
                if waiting >= size * BATCH_SEQUENCES:
                    stream = np.concatenate(found)
                    yield from emit(stream, [len(x) for x in found])
                    # What is left belongs to the last document, or to nobody.
                    waiting %= size
                    found, owners = ([stream[-waiting:].copy()], [doc_id]) if waiting else ([], [])
        if waiting:
            found.append(np.full(-waiting % size, END_OF_TEXT, "<u2"))
            yield from emit(np.concatenate(found), [len(x) for x in found])

    return cut


def _numbered(sequences: DataFrame) -> DataFrame:
    """Number the rows from 0 without gaps, by the sizes of the stored partitions."""
    rows = sequences.withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright("_id", 33)
    sizes = rows.groupBy(part.alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return numbered.withColumn("number", F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop(
        "_id", "_part", "_start"
    )


def write_training_order(
    docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, key: int = 1, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write the shards and read them back: ``shard``, ``n`` and ``data``, its n records one after another."""
    sequences = stored(
        docs.select("doc_id", "text").mapInArrow(_sequences(load_ranks(tokenizer_path), size), "first_doc_id long, ids binary"),
        "sequences",
    )
    count = sequences.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(feistel_slots(numbers.to_numpy(), count, key))

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("slot")
        first_ids = np.array(rows["first_doc_id"], object)
        return pd.DataFrame(
            {"shard": rows["shard"].iloc[:1], "n": len(rows), "data": b"".join(rows["ids"]), "first_doc_ids": [first_ids]}
        )

    placed = _numbered(sequences).select("first_doc_id", "ids", slot("number").alias("slot"))
    shards = (
        placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences))
        .groupBy("shard")
        .applyInPandas(shard, "shard long, n long, data binary, first_doc_ids array<long>")
    )
    return stored(shards, "training-order")


def ordered_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each sequence of the corpus lies in the written shards, with a checksum of its record."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shards = write_training_order(read_table(spark, folder, "documents"), path)
    stride = 2 * SEQUENCE_TOKENS
    return shards.select("shard", "data", F.posexplode("first_doc_ids").alias("place", "first_doc_id")).select(
        (F.col("shard") * SHARD_SEQUENCES + F.col("place")).alias("slot"),
        "shard",
        (F.col("place") * stride).cast("long").alias("byte_offset"),
        "first_doc_id",
        F.crc32(F.substring("data", F.col("place") * stride + 1, F.lit(stride))).alias("ids_crc32"),
    )
