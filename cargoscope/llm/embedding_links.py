"""Near-duplicate embeddings by a robust-pruned flat graph.

Every vector goes to the shards of its nearest centres, so shards overlap. No two
centres are within the similarity, so a dense group is not scattered over many.
Before shards are searched, a sample of vectors is compared with all others, and
the overlap doubles until their near vectors share a shard with them. Each
shard builds a graph whose edges keep a close neighbour only if no nearer kept
one already leads to it, and the edge lists of a vector from all its shards are
united. Then every vector searches its shards: greedily from the medoid, and
from its own place, and as long as vectors within the similarity are found,
their neighbours are tried too. Found pairs are verified in double precision.

A shard that holds more vectors than fit a task is cut into blocks, and every
pair of its blocks is searched, so a dense region costs time, not memory or links.

Defined cases: vectors that are null, zero, or hold null or non-finite
components link with nothing, nor do those of another length than most; equal vectors are searched once and linked with
each other; repeated rows count as vectors of their own; an empty table gives an
empty result; only the id and the vector are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.llm.common import read_table
from cargoscope.llm.components import components
from cargoscope.session import stored

SIMILARITY = 0.95
OVERLAP = 3
SHARD_ROWS = 500
# Centres are a sample of the vectors, at most this many.
MAX_CENTRES = 4096
# Vectors whose links are audited by brute force, and the mean share of these that must lie in a common shard.
AUDITED = 1024
LEAST_RECALL = 0.995
BLOCK_ROWS = 2000
DEGREE = 24
# How much nearer a kept neighbour must be to make a longer edge needless.
ALPHA = 1.2
BEAM = 8


def pruned_graph(units: np.ndarray, degree: int = DEGREE, alpha: float = ALPHA) -> np.ndarray:
    """Up to ``degree`` neighbours of each row, -1 where there are fewer.

    Candidates are visited from near to far; each kept one rules out those that
    are ``alpha`` times nearer to it than to the row.
    """
    n = len(units)
    similar = units @ units.T
    np.fill_diagonal(similar, -np.inf)
    width = min(n - 1, 4 * degree)
    edges = np.full((n, degree), -1)
    if width < 1:
        return edges
    near = np.argpartition(-similar, width - 1, axis=1)[:, :width]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, 1), axis=1, kind="stable"), 1)
    distance = np.sqrt(np.maximum(0.0, 2 - 2 * np.take_along_axis(similar, near, 1)))
    open_ = np.ones((n, width), bool)
    rows = np.arange(n)
    for slot in range(degree):
        first = np.argmax(open_, axis=1)
        live = open_[rows, first]
        if not live.any():
            break
        chosen = near[rows, first]
        edges[live, slot] = chosen[live]
        between = similar[near, chosen[:, None]]
        covered = alpha * np.sqrt(np.maximum(0.0, 2 - 2 * between)) <= distance
        open_ &= ~covered
        open_[rows, first] = False
    return edges


def range_search(units: np.ndarray, edges: np.ndarray, least: float = SIMILARITY, beam: int = BEAM) -> np.ndarray:
    """Pairs (row, found row) within the similarity, by search over the graph.

    All rows search in step. The greedy part keeps the ``beam`` best rows met so
    far and opens the best unopened one; the range part then opens every row that
    is near enough until no new one turns up.
    """
    n = len(units)
    rows = np.arange(n)
    medoid = int(np.argmax(units @ units.sum(axis=0)))
    seen = np.zeros((n, n), bool)
    inside = np.zeros((n, n), bool)
    seen[rows, medoid] = seen[rows, rows] = inside[rows, rows] = True
    best = np.full((n, beam), medoid)
    score = np.full((n, beam), -np.inf)
    score[:, 0] = units @ units[medoid]
    closed = np.ones((n, beam), bool)
    closed[:, 0] = False
    while (live := np.flatnonzero(~closed.all(axis=1))).size:
        at = np.argmax(np.where(closed[live], -np.inf, score[live]), axis=1)
        closed[live, at] = True
        around = edges[best[live, at]]
        fresh = (around >= 0) & ~seen[live[:, None], around]
        who, which = np.nonzero(fresh)
        seen[live[who], around[who, which]] = True
        found = np.full(around.shape, -np.inf)
        found[who, which] = np.einsum("ij,ij->i", units[live[who]], units[around[who, which]])
        hit = found >= least
        inside[live[np.nonzero(hit)[0]], around[hit]] = True
        scores = np.concatenate([score[live], found], axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        score[live] = np.take_along_axis(scores, order, 1)
        best[live] = np.take_along_axis(np.concatenate([best[live], around], axis=1), order, 1)
        shut = np.concatenate([closed[live], ~np.isfinite(found)], axis=1)
        closed[live] = np.take_along_axis(shut, order, 1)
    linked = np.zeros((n, n), np.float32)
    from_, slot = np.nonzero(edges >= 0)
    linked[from_, edges[from_, slot]] = 1
    frontier = inside.copy()
    while (searching := np.flatnonzero(frontier.any(axis=1))).size:
        reached = (frontier[searching].astype(np.float32) @ linked) > 0
        who, which = np.nonzero(reached & ~inside[searching])
        who = searching[who]
        near = np.einsum("ij,ij->i", units[who], units[which]) >= least
        frontier[:] = False
        frontier[who[near], which[near]] = True
        inside |= frontier
    inside |= inside.T
    np.fill_diagonal(inside, False)
    return np.argwhere(inside)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["vec"].to_numpy()
    edges = pruned_graph(np.stack(rows["unit"].to_numpy()))
    return pd.DataFrame({"vec": ids, "near": [ids[e[e >= 0]] for e in edges]})


def _search(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """Links found by each vector that this task is the first to see, and a local component."""
        rows = rows.sort_values("vec", ignore_index=True)
        ids, units = rows["vec"].to_numpy(), np.stack(rows["unit"].to_numpy())
        united = [np.searchsorted(ids, x[np.isin(x, ids)]) for x in rows["near"]]
        blocks = rows["block"].to_numpy()
        cross = rows["i"].iloc[0] != rows["j"].iloc[0]
        if cross:  # edges between the two blocks are in neither's lists
            extra = pruned_graph(units)
            united = [np.union1d(u, e[e >= 0]) for u, e in zip(united, extra, strict=True)]
        edges = np.full((len(ids), max([1, *map(len, united)])), -1)
        for at, u in enumerate(united):
            edges[at, : len(u)] = u
        a, b = range_search(units, edges, least).T
        root = np.arange(len(ids))
        while True:  # rows are in order of id, so the smallest number is the smallest id
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        # A pair may meet in several shards; the first common one counts it.
        homes = np.stack(rows["homes"].to_numpy())
        shared = np.where((homes[a][:, :, None] == homes[b][:, None, :]).any(axis=2), homes[a], np.iinfo(np.int64).max)
        counted = shared.min(axis=1) == rows["shard"].iloc[0]
        if cross:
            counted &= blocks[a] != blocks[b]
        links = np.bincount(a[counted], weights=rows["copies"].to_numpy()[b[counted]], minlength=len(ids))
        return pd.DataFrame({"vec": ids, "links": links.astype(np.int64), "root": ids[root]})

    return search


def _units(vectors: list) -> np.ndarray:
    found = np.stack(vectors)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _sample(vectors: DataFrame, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors of a repeatable sample."""
    rows = vectors.orderBy(F.xxhash64("vec", F.lit(seed))).limit(count).select("vec", "x").collect()
    return np.array([r["vec"] for r in rows]), _units([np.array(r["x"]) for r in rows])


def spread_centres(units: np.ndarray, least: float) -> np.ndarray:
    """The rows that are not within the similarity of a row kept before them."""
    kept = np.zeros(len(units), bool)
    for at, unit in enumerate(units):
        kept[at] = not (units[:at][kept[:at]] @ unit >= least).any()
    return units[kept]


def _homes(units: np.ndarray, centres: np.ndarray, overlap: int) -> np.ndarray:
    width = min(overlap, len(centres))
    return np.argpartition(-(units @ centres.T), width - 1, axis=1)[:, :width].astype(np.int64)


def _assign(centres: np.ndarray, overlap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                units = _units(rows["x"].to_list())
                yield rows.drop(columns="x").assign(homes=list(_homes(units, centres, overlap)), unit=list(units))

    return assign


def shard_recall(
    vectors: DataFrame, audited: tuple[np.ndarray, np.ndarray], centres: np.ndarray, overlaps: list[int], least: float
) -> list[float] | None:
    """For each overlap, the mean share of an audited vector's near vectors that have a shard in common with it.

    None if no audited vector has another one near it.
    """
    ids, queries = audited
    widest = [_homes(queries, centres, overlap) for overlap in overlaps]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(ids), len(overlaps) + 1), np.int64)
        for rows in batches:
            for start in range(0, len(rows), 1000):
                part = rows.iloc[start : start + 1000]
                units = _units(part["x"].to_list())
                a, b = np.nonzero((units @ queries.T >= least) & (part["vec"].to_numpy()[:, None] != ids))
                found[:, 0] += np.bincount(b, minlength=len(ids))
                for k, overlap in enumerate(overlaps):
                    inside = np.zeros(len(a), bool)
                    for home in _homes(units, centres, overlap).T:
                        inside |= (widest[k][b] == home[a][:, None]).any(axis=1)
                    found[:, k + 1] += np.bincount(b[inside], minlength=len(ids))
        used = np.flatnonzero(found[:, 0])
        if len(used):  # an empty list column has no type
            yield pd.DataFrame({"query": used, "found": list(found[used])})

    sums = [F.sum(F.get("found", F.lit(k))).alias(f"n{k}") for k in range(len(overlaps) + 1)]
    counts = vectors.select("vec", "x").mapInPandas(compare, "query long, found array<long>").groupBy("query").agg(*sums)
    table = np.array([r[1:] for r in counts.collect()], float).reshape(-1, len(overlaps) + 1)
    return (table[:, 1:] / table[:, :1]).mean(axis=0).tolist() if len(table) else None


def sufficient_overlap(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float) -> int:
    """The overlap, doubled until the audited vectors share shards with the vectors near them.

    Where none of them has a near one, a larger sample is audited once. If that finds none
    either, near vectors are too rare to measure and the overlap stays.
    """
    audited, larger = _sample(vectors, AUDITED, seed=1), False
    while overlap < len(centres):
        tried = [overlap, 2 * overlap, 4 * overlap]
        recalls = shard_recall(vectors, audited, centres, tried, least)
        if recalls is None:
            if larger:
                break
            audited, larger = _sample(vectors, 16 * AUDITED, seed=1), True
            continue
        for width, recall in zip(tried, recalls, strict=True):
            if recall >= LEAST_RECALL:
                return width
        overlap *= 8
    return overlap


def embedding_links(vectors: DataFrame, least: float = SIMILARITY, overlap: int = OVERLAP) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``."""
    raw = F.transform("embedding", lambda x: x.cast("double"))
    top = F.array_max(F.transform(raw, F.abs))  # scaled first, so squares neither overflow nor vanish
    scaled = F.transform(raw, lambda x: x / top)
    finite = ~F.exists(raw, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & (F.size("embedding") > 0) & (top > 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("same"), F.when(usable, scaled).alias("x"))
    # Only vectors of one length can be compared: the most frequent one, the longer of equals.
    width = F.size("x")
    lengths = rows.where("same is not null").groupBy(width.alias("width")).count()
    common = lengths.agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    rows = rows.withColumn("same", F.when(width == F.lit(common), F.col("same")))
    unique = (
        rows.where("same is not null")
        .groupBy(F.col("same").alias("vec"))
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("x").alias("x"))
    )
    unique = stored(unique, "vectors")
    count = unique.count()
    if not count:
        return vectors.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    centres = spread_centres(_sample(unique, min(MAX_CENTRES, -(-count // SHARD_ROWS)), seed=0)[1], least)
    overlap = sufficient_overlap(unique, centres, overlap, least)
    schema = "vec long, copies long, homes array<long>, unit array<double>"
    homed = unique.select("vec", "copies", "x").mapInPandas(_assign(centres, overlap), schema)
    homed = stored(homed, "shards").withColumn("shard", F.explode("homes"))
    blocks = homed.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = homed.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("vec"), "blocks"))
    edges = placed.groupBy("shard", "block").applyInPandas(_build, "vec long, near array<long>")
    united = edges.groupBy("vec").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    tasks = (
        placed.join(united, "vec")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    )
    found = tasks.groupBy("shard", "i", "j").applyInPandas(_search(least), "vec long, links long, root long")
    found = stored(found, "vector-links")
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    joined = components(found.where("vec <> root").select(F.col("vec").alias("a"), F.col("root").alias("b")))
    classes = (
        unique.select("vec", "first_id", "copies")
        .join(links, "vec")
        .join(joined.withColumnRenamed("node", "vec"), "vec", "left")
        .withColumn("component", F.coalesce("component", "vec"))
    )
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("lowest"))
    classes = classes.join(lowest, "component").select(
        F.col("vec").alias("same"), (F.col("links") + F.col("copies") - 1).alias("n_links"), "lowest"
    )
    component = F.coalesce("lowest", "vec_id")
    return (
        rows.select("vec_id", "same")
        .join(classes, "same", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return embedding_links(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
