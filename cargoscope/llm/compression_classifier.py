"""Classify text by how well two zstandard dictionaries compress its windows.

One dictionary is trained on ordinary text. The other holds the same content and,
before it, the words that set toxic text apart: those that a far larger share of
toxic documents holds than of ordinary ones. Whatever the
two share costs the same, so a window that the toxic dictionary makes shorter
holds toxic text. A threshold on the saved bytes and a logistic calibration of
the share and size of such windows turn a document into a score.

Defined cases: a null or empty text has no window and gets the score of a
document without a toxic one; equal texts score alike; very long texts are
compressed window by window; without labels of both classes every score is 0;
an empty table gives an empty result; only the id and the text are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import read_table

# Labelled documents that the model learns from, at most, and characters of them all, so that they fit the driver.
TRAINING_DOCUMENTS = 6000
TRAINING_CHARS = 50_000_000
# Windows that the ordinary dictionary is trained on, and those of one text; both are spread evenly.
DICTIONARY_WINDOWS = 20_000
TEXT_WINDOWS = 8
WINDOW_BYTES = 192
DICTIONARY_BYTES = 16 << 10
LEVEL = 9
TELLING_WORDS = 400
# Log-likelihood that a word needs to count as toxic rather than chance.
EVIDENCE = 20.0
COPY_HASHES = 4


@dataclass(frozen=True)
class Model:
    ordinary: bytes
    toxic: bytes
    threshold: float
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    kept = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=kept, compression_params=parameters)


def _windows(text: str) -> list[bytes]:
    """The lower-case text in windows of about WINDOW_BYTES that end at a space where there is one."""
    data = text.lower().encode("utf-8", "replace")
    out, start = [], 0
    while start < len(data):
        end = start + WINDOW_BYTES
        if end < len(data):
            space = data.rfind(b" ", start + 1, end)
            end = space if space > 0 else end
        out.append(data[start:end])
        start = end
    return out


def _gains(text: str, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    return np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in _windows(text)], float)


def _measures(gains: np.ndarray, threshold: float) -> np.ndarray:
    """Constant, largest gain, and number and share of windows over the threshold."""
    if not len(gains):
        return np.array([1.0, 0.0, 0.0, 0.0])
    over = (gains >= threshold).sum()
    return np.array([1.0, max(gains.max(), 0.0) / 10, np.log1p(over), over / len(gains)])


def _trained(samples: list[bytes], size: int) -> bytes:
    """Content chosen by the dictionary trainer, or the samples themselves when they are too few for it."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def telling_words(texts: list[str], toxic: list[bool]) -> list[str]:
    """Words that a far larger share of toxic texts holds than of others, most telling first."""
    words = [frozenset(re.findall(r"[^\W\d_]+", t.lower())) for t in texts]
    # Copies would make any of their words look telling: of texts with the same smallest word hashes, one counts.
    single = {(y, *sorted(crc32(w.encode()) for w in own)[:COPY_HASHES]): own for own, y in zip(words, toxic, strict=True)}
    counts, n = (Counter(), Counter()), [1, 1]
    for (label, *_), own in single.items():
        counts[label].update(own)
        n[label] += 1
    worth = {}
    for w, c in counts[1].items():
        ratio = ((c + 0.5) / n[1]) / ((counts[0][w] + 0.5) / n[0])
        if ratio > 4 and c * np.log(ratio) > EVIDENCE:
            worth[w] = c * np.log(ratio)
    return sorted(worth, key=lambda w: (-worth[w], w))[:TELLING_WORDS]


def _spread(items: list[bytes], most: int) -> list[bytes]:
    """Every item, or every second or third and so on, so that no more are left."""
    return items[:: -(-len(items) // most) or 1]


def _dictionaries(texts: list[str], toxic: list[bool]) -> tuple[bytes, bytes]:
    plain = [w for t, y in zip(texts, toxic, strict=True) if not y for w in _spread(_windows(t), TEXT_WINDOWS)]
    ordinary = _trained(_spread(plain, DICTIONARY_WINDOWS), DICTIONARY_BYTES)
    return ordinary, " ".join(["", *reversed(telling_words(texts, toxic)), ""]).encode() + ordinary


def fit(texts: list[str], toxic: list[bool]) -> Model | None:
    """Train the dictionaries on all texts; calibrate on each half with dictionaries of the other half."""
    if len(set(toxic)) < 2:
        return None
    halves = [[i for label in (True, False) for i in [i for i, y in enumerate(toxic) if y == label][k::2]] for k in (0, 1)]
    gains, y = [], []
    for taught, rest in (halves, halves[::-1]):
        pair = [_compressor(d) for d in _dictionaries([texts[i] for i in taught], [toxic[i] for i in taught])]
        gains += [_gains(texts[i], *pair) for i in rest]
        y += [float(toxic[i]) for i in rest]
    y = np.array(y)
    best = None
    for threshold in (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0):
        x = np.array([_measures(g, threshold) for g in gains])
        weights = _logistic(x, y)
        p = 1 / (1 + np.exp(-x @ weights))
        loss = -np.mean(y * np.log(p + 1e-9) + (1 - y) * np.log(1 - p + 1e-9))
        if best is None or loss < best[0]:
            best = loss, threshold, weights
    return Model(*_dictionaries(texts, toxic), best[1], tuple(best[2]))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Newton steps for a lightly penalised logistic regression."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = (_compressor(model.ordinary), _compressor(model.toxic)) if model else None
        for batch in batches:
            scores = [_score(text.as_py() or "", model, pair) if pair else 0.0 for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def _score(text: str, model: Model, pair: tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]) -> float:
    return float(1 / (1 + np.exp(-np.dot(_measures(_gains(text, *pair), model.threshold), model.weights))))


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit the model on a bounded, repeatable sample of the labelled documents, each with its whole text."""
    order = (F.xxhash64("doc_id"), F.col("toxic"))
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(*order).limit(TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id")
    # The window holds the lengths of the sample alone.
    so_far = F.sum(F.length("text")).over(Window.orderBy(*order, F.xxhash64("text")))
    rows = rows.withColumn("chars", so_far).where(F.col("chars") <= TRAINING_CHARS).limit(TRAINING_DOCUMENTS).collect()
    rows.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["text"]))
    return fit([r["text"] for r in rows], [r["toxic"] == 1 for r in rows])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs, labels.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
