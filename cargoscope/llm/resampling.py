"""Importance resampling of documents towards a target text.

Two generative models of hashed word n-grams, one of the target documents and
one of all documents, give each document its log weight, the log of the ratio of
its two likelihoods per n-gram, times ``sharpness``. Gumbel noise on the weights
and a top-k cut then sample k documents without replacement in proportion to
their weights.

Defined cases: a null text, or one without words, has weight 0 before the noise;
equal rows draw the same noise and fall on the same side of the cut unless it
runs between them; without target rows every weight is 0; an empty table gives
an empty result; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import read_table, unit
from cargoscope.llm.hashing import hash_words, ngrams, text_buffer
from cargoscope.session import stored

BUCKETS = 1 << 16
ORDERS = (1, 2)
# Labelled documents that the target model learns from, at most.
TARGET_DOCUMENTS = 20_000
SHARPNESS = 50.0
# Weight of the model of all text in the target model, against the target's own counts.
PRIOR = 0.25


def _features(column: pa.Array, buckets: int) -> Iterator[np.ndarray]:
    """The hashed n-grams of each row."""
    hashes, offsets = hash_words(*text_buffer(column))
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        own = hashes[start:end]
        found = np.concatenate([own, *(ngrams(own, n) for n in ORDERS if n > 1)])
        yield (found % np.uint64(buckets)).astype(np.int64)


def ngram_counts(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Bucket counts over all rows and over those with ``target`` set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            chosen = batch.column("target").fill_null(False).to_pylist()
            for own, found in zip(chosen, _features(batch.column("text"), buckets), strict=True):
                counts = np.bincount(found, minlength=buckets) if len(found) > buckets else None
                for total in (every, target) if own else (every,):
                    if counts is None:
                        np.add.at(total, found, 1)
                    else:
                        total += counts
        used = np.flatnonzero(every)
        yield pa.record_batch([pa.array(used), pa.array(every[used]), pa.array(target[used])], ["bucket", "n", "n_target"])

    parts = docs.select("text", "target").mapInArrow(count, "bucket long, n long, n_target long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log ratio of the two models for each bucket; there are ``buckets`` of them, whatever the corpus.

    The target model holds a share of the model of all text, so n-grams that a
    small target sample happens to lack don't rule a document out.
    """
    every, target = np.ones(buckets), np.zeros(buckets)
    for row in counts.collect():
        every[row["bucket"]] += row["n"]
        target[row["bucket"]] += row["n_target"]
    every /= every.sum()
    target += max(1.0, PRIOR * target.sum()) * every
    return np.log(target / target.sum()) - np.log(every)


def _scorer(ratios: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [ratios[x].mean() if len(x) else 0.0 for x in _features(batch.column("text"), len(ratios))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("_draw"), pa.array(means, pa.float64())],
                                  ["doc_id", "_draw", "log_ratio"])

    return score


def top_k(df: DataFrame, column: str, k: int, name: str) -> DataFrame:
    """Mark the k rows with the highest values.

    An approximate quantile gives a narrow band around the cut; only rows within
    the band are ranked one by one.
    """
    n = df.count()
    share = min(1.0, max(0.0, 1 - k / max(n, 1)))
    margin = 1e-4
    ends = [max(0.0, share - margin), min(1.0, share + margin)]
    low, high = df.agg(F.percentile_approx(column, ends, 50_000)).first()[0] or (0.0, 0.0)
    above = df.where(F.col(column) > high).count()
    rank = F.row_number().over(Window.partitionBy("_band").orderBy(F.desc(column), "doc_id"))
    banded = df.withColumn("_band", F.when(F.col(column).between(low, high), True))
    near = banded.where("_band").withColumn(name, rank <= k - above)
    far = banded.where(F.col("_band").isNull()).withColumn(name, F.col(column) > high)
    return near.unionByName(far).drop("_band")


def resample(docs: DataFrame, target_ids: DataFrame, share: float, sharpness: float = SHARPNESS, seed: int = 5) -> DataFrame:
    """Log weight, noisy key and ``kept`` of every document; ``share`` of them are kept.

    ``target_ids`` names the target documents; it must be small, as it is sent to every task.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target_ids.select("doc_id").distinct().withColumn("target", F.lit(True))), "doc_id", "left"
    )
    ratios = log_ratios(ngram_counts(marked))
    drawn = docs.select("doc_id", unit(F.lit(seed), F.col("doc_id"), F.xxhash64("text")).alias("_draw"), "text")
    scored = drawn.mapInArrow(_scorer(ratios), "doc_id long, _draw double, log_ratio double")
    keyed = stored(
        scored.withColumn("log_weight", F.col("log_ratio") * sharpness).withColumn(
            "key", F.col("log_weight") - F.log(-F.log((F.col("_draw") + 1e-17)))
        ),
        "resampling",
    )
    return top_k(keyed.drop("_draw"), "key", round(share * keyed.count()), "kept")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample of the corpus that reads like its documents of good quality, as large as their share of all labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    good = labels.where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS)
    return resample(docs, good, share).select("doc_id", "log_ratio", "log_weight", "key", "kept")
