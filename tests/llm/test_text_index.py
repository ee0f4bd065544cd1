"""The text index against a plain grouping of normalised texts."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from cargoscope.llm import text_index

SCHEMA = "doc_id long, text string, key string, bucket int, ids string"


def _expected(rows):
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return collections.Counter(
        (i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["ab", "é", "c\t", "\n"], k=draw.randint(0, 5))) for _ in range(400)]
    rows = [*enumerate(texts), *((1000 + i, "the  same\ntext " * 3) for i in range(300)), (2000, None), (2001, ""), (2002, " \t ")]
    return [*rows, (2003, "x" * 3_000_000), (2004, "x" * 3_000_000), (5, texts[5])]


@pytest.mark.parametrize("bucket_bytes", [500, 20_000, text_index.BUCKET_BYTES])
def test_groups_match_a_plain_grouping(spark, rows, bucket_bytes):
    docs = spark.createDataFrame([(*r, "k", 1, "i") for r in rows], SCHEMA)
    found = text_index.equal_texts(text_index.index_texts(docs, bucket_bytes)).collect()
    expected = _expected(rows)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r.doc_id for r in found if r.kept]
    assert sorted(kept) == sorted({keep for _, keep, *_ in expected})


def test_full_buckets_are_split(spark):
    cells = spark.createDataFrame([(0, 10), (1, 10), (2, 50), (3, 900), (6, 5)], "cell long, bytes long")
    found = {r.cell: (tuple(r.bucket), r.pieces) for r in text_index.directory(cells, 3, 100).collect()}
    assert found == {0: ((2, 0), 1), 1: ((2, 0), 1), 2: ((3, 2), 1), 3: ((3, 3), 9), **dict.fromkeys(range(4, 8), ((1, 1), 1))}


def test_unknown_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = text_index.equal_texts(text_index.index_texts(docs)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == [(0, 0, 2), (0, 0, 2), (0, 4, 2), (4, 4, 2)]
    assert sum(r.kept for r in found) == 2
    assert text_index.equal_texts(text_index.index_texts(docs.where("false"))).count() == 0
