"""Corpus operators against brute-force versions on small rows made up for these tests."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cargoscope.llm import compression_classifier as cc
from cargoscope.llm import embedding_links, resampling
from cargoscope.llm import sharding

SCHEMA = "doc_id long, text string, source string, lang string, shard int, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeilnorstu") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = _prose(1, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    texts = [_prose(i, 20 + 13 * i) for i in range(2, 40)]
    texts += [" ".join(base), " ".join(near), " ".join(base), None, "", " \n\t ", "one", "a b c " * 60, _prose(99, 9000)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "en", 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "text without an id", "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_every_document_once(spark, docs, rows, none, tmp_path):
    found = sharding.with_slots(sharding.write_shards(docs, f"file://{tmp_path}/a", shards=4, bucket_bytes=4096)).collect()
    assert collections.Counter((r.doc_id, r.text) for r in found) == collections.Counter(r[:2] for r in rows)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r.doc_id: r.shard for r in sharding.write_shards(docs, f"file://{tmp_path}/b", shards=5).collect()}
    assert all(grown[r.doc_id] in (r.shard, 4) for r in found)
    assert sharding.write_shards(none, f"file://{tmp_path}/c").count() == 0


def _best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:20] + draw.normal(scale=0.02, size=(20, 16)), centres[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [])]
    found = {r.vec_id: r for r in embedding_links.embedding_links(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.95
    assert [found[i].n_links for i in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == links.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd)


def test_a_dense_group_keeps_its_links(spark):
    draw = np.random.default_rng(8)
    dense = draw.normal(size=32) + draw.normal(scale=0.17, size=(4500, 32))
    vectors = np.concatenate([dense, draw.normal(size=(1500, 32))])
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embedding_links.embedding_links(docs).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert links.sum() > 10_000_000 and sum(found.values()) >= 0.99 * links.sum()
    assert all(found[i] <= n for i, n in enumerate(links))


def test_overlap_grows_until_near_vectors_meet(spark):
    draw = np.random.default_rng(9)
    first = draw.normal(size=(600, 32))
    vectors = np.concatenate([first, first + draw.normal(scale=0.2, size=first.shape)])
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec long, x array<double>")
    centres = embedding_links._units(list(draw.normal(size=(300, 32))))
    overlap = embedding_links.sufficient_overlap(docs, centres, 1, 0.95)
    units = embedding_links._units(list(vectors))
    homes = [set(h) for h in embedding_links._homes(units, centres, overlap).tolist()]
    pairs = [(a, b) for a, b in np.argwhere(units @ units.T >= 0.95) if a < b]
    assert overlap > 1 and np.mean([bool(homes[a] & homes[b]) for a, b in pairs]) > 0.98


def test_resampling_prefers_the_target(spark, none):
    common = _prose(7, 150).split()
    good = [(i, " ".join(random.Random(i).choices(common, k=100))) for i in range(60)]
    junk = [(100 + i, " ".join(f"#{j * i % 97}$" for j in range(100))) for i in range(20)]
    docs = spark.createDataFrame([*good, *junk], "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    found = resampling.resample(docs, target, 0.5, sharpness=200.0).collect()
    assert sum(r.kept for r in found) == 40 and not any(r.kept for r in found if r.doc_id >= 100)
    assert resampling.resample(none, target, 0.5).count() == 0


def test_telling_words_may_be_made_of_ordinary_parts():
    texts = [f"{_prose(i, 30)} {'marblestone' if i % 2 else 'marbles blestone'}" for i in range(80)]
    assert cc.telling_words(texts, [i % 2 == 1 for i in range(80)]) == ["marblestone"]


def test_compression_classifier_holds_out(spark):
    # Insults made up for this test.
    insults = ["blorkface", "snivelgrub", "dunderwit"]
    texts = [(i, _prose(i, 60) + (f" {insults[i % 3]} {_prose(i + 999, 20)}" if i % 2 else "")) for i in range(400)]
    model = cc.fit([t for _, t in texts[:300]], [i % 2 == 1 for i, _ in texts[:300]])
    docs = spark.createDataFrame([*texts[300:], (900, None), (901, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in cc.score_documents(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i, _ in texts[300:]]) > 0.9
    assert scores[900] == scores[901] < 0.5 and cc.fit(["a"], [True]) is None
