"""Unusual input that the corpus operators must take: no near vectors, mixed lengths, long runs of spaces, clashing columns."""

from __future__ import annotations

import os

import numpy as np

from cargoscope.llm import embedding_links


def test_vectors_without_near_ones(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 64)))]
    found = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 3000 and all(r.n_links == 0 and r.kept for r in found)


def test_vectors_of_another_length_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0]), (5, [1.0])]
    found = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 4: (2, 1), 3: (0, 3), 5: (0, 5)}
