"""Conversation repair against a search over all edits. The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from cargoscope.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, step string"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _search(symbols):
    """Cost and letters of the cheapest edits, by trying all in order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(symbols) and last in ("", "a"):
            return cost, letters
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in "ua":
            if (last, role) in STEPS:
                heapq.heappush(heap, (cost + 3, letters + "I", at, role))
        if at < len(symbols):
            initial, fault = symbols[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                late = 3 * (fault == "truncated")
                if (last, initial) in STEPS:
                    heapq.heappush(heap, (cost + late, letters + "K", at + 1, initial))
                for role in "ua":
                    if (last, role) in STEPS:
                        heapq.heappush(heap, (cost + late + 3, letters + "R", at + 1, role))
    raise AssertionError


def _runs(symbols):
    return [(symbol, len(list(same))) for symbol, same in itertools.groupby(symbols)]


def test_edits_match_a_search_over_all():
    draw = random.Random(5)
    kinds = [*itertools.product("sua", ["", "", "truncated"]), ("x", ""), ("", "blank"), ("", "duplicate")]
    cases = [[draw.choice(kinds)] * draw.choice([1, 1, 1, 2, 3, 9]) for _ in range(6000)]
    for size in range(1, 9):
        for start in range(0, 4000, 9):
            symbols = list(itertools.chain(*cases[start : start + size]))
            assert cr.cheapest_edits(_runs(symbols)) == _search(symbols)[1]
    assert cr.cheapest_edits([]) == ""


def test_a_long_run_takes_few_steps():
    letters = cr.cheapest_edits([(("u", ""), 1), (("", "blank"), 3_000_000), (("a", ""), 1)])
    assert letters == "K" + "D" * 3_000_000 + "K"


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(8)
    texts = ["Hello there.", "What now?", "cut off in the", "", " \n", "Fine!  ", None, "Hello there."]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "assistant", None]), draw.choice(texts), "x")
            for c in range(120) for _ in range(c % 9)]
    return [*rows, *((500, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(5000))]


def test_report_matches_a_plain_count(spark, turns):
    found = {r.conv_id: r for r in cr.repair_report(cr.repair_conversations(spark.createDataFrame(turns, SCHEMA))).collect()}
    by_conv = itertools.groupby(sorted(turns, key=lambda r: [(x is not None, x) for x in r]), key=lambda r: r[0])
    expected = {c: list(rows) for c, rows in by_conv}
    assert set(found) == set(expected)
    for conv_id, rows in expected.items():
        seen, symbols = set(), []
        for _, _, role, text, _ in rows:
            inner = re.sub(r"[\x20\x09-\x0D]", "", text or "")
            fault = "" if inner[-1:] in tuple(".!?") else "truncated"
            fault = "blank" if not inner else "duplicate" if (role, text) in seen else fault
            seen.add((role, text))
            symbols.append(((role or "")[:1], fault))
        cost, audit = _search(symbols)
        r, numbers = found[conv_id], {x[1] for x in rows} - {None}
        assert (r.cost, r.audit) == (cost, audit)
        faults = [fault for _, fault in symbols]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(symbols))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns_are_valid(spark, turns):
    edits = cr.repair_conversations(spark.createDataFrame(turns, SCHEMA))
    report = {r.conv_id: r for r in cr.repair_report(edits).collect()}
    rows = sorted(edits.collect(), key=lambda r: (r.conv_id, r.step))
    for conv_id, own in itertools.groupby(rows, key=lambda r: r.conv_id):
        kept = [r for r in own if r.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in kept))
        text = "\n".join(f"{r.role}:{r.text}" for r in kept)
        assert report[conv_id].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    none = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and cr.repair_report(none).count() == 0
