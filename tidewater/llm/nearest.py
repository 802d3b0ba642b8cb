"""Nearest neighbours by cosine through a hierarchical k-means tree.

The tree is built on a bounded sample and holds only cluster centres. Every vector goes to
the leaf it reaches by always taking the nearest centre. A query walks the tree best bin
first: a priority queue holds all branches seen so far, and the nearest one is opened next.
How many leaves a query visits is calibrated: for some hundred vectors of the sample the true
neighbours are sought in the whole table, and visits go as far as the wanted share of them lies,
also of those that are no near copies, which a mass of copies would otherwise outvote. A query
whose leaves hold few vectors goes on.

The tree grows with the table: a leaf that turns out to be full gets a tree of its own, fitted and
calibrated on a sample of that leaf in a Spark task, and its vectors and queries move on to the
leaves of that tree. A query thus meets much the same number of vectors however many there are.
Where vectors have hardly any clusters, queries have to open most leaves; these are then joined
and stay whole, as every leaf that a query opens takes a copy of the query.

Queries meet vectors leaf by leaf in Spark tasks. Leaves that cannot be split, such as masses of
copies, are cut into blocks that every query of the leaf visits, so they cost more tasks, not more
memory, and nothing in them is skipped.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: Vectors that the tree is built on, and how many of them a leaf should hold at most.
SAMPLE_VECTORS, LEAF_SAMPLE = 20_000, 64
BRANCHES = 8
#: A leaf with more vectors is full. Its own tree is fitted on about so many of them, and is to
#: have so many in each leaf. Every round of this makes leaves up to hundreds of times smaller.
FULL, FULL_SAMPLE, SUBLEAF, ROUNDS = 256, 4096, 16, 4
#: A tree whose queries open a larger share of its leaves is not worth it: every leaf that a query
#: opens takes a copy of the query, while a whole leaf takes one for each block.
MOST_OPENED = 0.25
#: Vectors of a full leaf that move on in one task.
MOVED = 100_000
#: Vectors that a task holds at once.
BLOCK = 16_384
#: Vectors whose true neighbours are sought for the calibration, and as many without near copies.
ASKED = 200
#: Cosine from which two vectors are near copies.
COPY = 0.99


class KMeansTree:
    """Cluster centres on the unit sphere; ``children[i]`` are node i's, empty for a leaf."""

    def __init__(self, vectors: np.ndarray, seed: int = 5, leaf: int = LEAF_SAMPLE):
        self.centres, self.children = [np.zeros(vectors.shape[1])], [[]]
        draw, todo = np.random.default_rng(seed), [(0, vectors)]
        while todo:
            node, rows = todo.pop()
            distinct = np.unique(rows, axis=0) if len(rows) > leaf else rows
            if len(rows) <= leaf or len(distinct) < 2:
                continue
            centres = distinct[draw.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
            for _ in range(12):
                near = (rows @ centres.T).argmax(axis=1)
                sums = np.stack([rows[near == c].sum(axis=0) for c in range(len(centres))])
                sizes = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(sizes > 1e-12, sums / np.maximum(sizes, 1e-12), centres)
            near = (rows @ centres.T).argmax(axis=1)
            if len(np.unique(near)) < 2:
                continue
            for c in np.unique(near):
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), rows[near == c]))
                self.centres.append(centres[c])
                self.children.append([])
        self.centres = np.array(self.centres)
        self.leaves = [i for i, below in enumerate(self.children) if not below]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at, moving = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        while len(moving):
            moving = moving[[bool(self.children[i]) for i in at[moving]]]
            for node in np.unique(at[moving]):
                rows, below = moving[at[moving] == node], np.array(self.children[node])
                at[rows] = below[(vectors[rows] @ self.centres[below].T).argmax(axis=1)]
        return at

    def visit(self, vector: np.ndarray, leaves: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves, best bin first, and more until they hold ``least`` vectors.

        ``held`` has the number of vectors by node.
        """
        near, queue, found, met = self.centres @ vector, [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or met < least):
            _, node = heapq.heappop(queue)
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], child))
            if not self.children[node]:
                found.append(node)
                met += 0 if held is None else int(held[node])
        return found

    def joined(self, held: np.ndarray, most: int) -> np.ndarray:
        """For each leaf the highest node above it whose leaves hold no more than ``most`` vectors."""
        total, home = held.copy(), np.arange(len(self.children))
        for node in reversed(range(len(self.children))):  # children have higher numbers
            total[node] += total[self.children[node]].sum() if self.children[node] else 0
        for node, below in enumerate(self.children):
            if total[node] <= most or home[node] != node:
                home[below] = home[node]
        return home

    def calibrate(self, vectors: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
        """The leaves to visit so that sample queries find ``recall`` of their ``k`` nearest.

        The same share is found of the neighbours that are no near copies. Where these are
        rare, more of the sample is asked for them.
        """
        own, rank = self.leaf_of(vectors), np.zeros(len(self.children), np.int64)
        needed, apart = [], []
        for at in range(0, len(vectors), queries):
            asked = np.arange(at, min(at + queries, len(vectors)))
            scores = vectors[asked] @ vectors.T
            scores[np.arange(len(asked)), asked] = -np.inf
            best = np.argpartition(-scores, min(k, len(vectors)) - 1, axis=1)[:, :k]
            single = np.take_along_axis(scores, best, axis=1) < COPY
            for q, near, alone in zip(asked, best, single, strict=True):
                if at and not alone.any():
                    continue
                order = self.visit(vectors[q], len(self.leaves))
                rank[order] = np.arange(1, len(order) + 1)
                needed += [] if at else rank[own[near]].tolist()
                apart += rank[own[near[alone]]].tolist()
            if 2 * len(apart) >= queries * k:
                break
        visits = 1
        while visits < len(self.leaves) and any(
                np.mean(np.array(ranks) <= visits) < recall for ranks in (needed, apart) if ranks):
            visits *= 2
        return min(visits, len(self.leaves))


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of tiny and huge vectors in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _best(queries: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` nearest of one block for each query; ties go to smaller ids."""
    asked = _unit(_matrix(queries.column("vector")))
    for i, (query, scores) in enumerate(zip(queries.column("vec_id").to_pylist(), asked @ vectors.T, strict=True)):
        scores[ids == query] = -np.inf
        least = np.partition(scores, -k)[-k] if len(scores) > k else -2.0
        near = np.flatnonzero(scores >= max(least, -2.0) - 1e-9)
        # One row at a time, so that equal vectors get equal scores.
        exact = (vectors[near] * asked[i]).sum(axis=1)
        for j in np.lexsort((ids[near], -exact))[:k]:
            yield query, int(ids[near[j]]), float(exact[j])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come by bin, a bin's vectors before its queries."""
    bin_, ids, rows, vectors = None, [], [], None
    for batch in batches:
        keys, asks = batch.column("bin").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if keys[a] != bin_:
                bin_, ids, rows, vectors = keys[a], [], [], None
            if not asks[a]:
                ids.append(part.column("vec_id").to_numpy())
                rows.append(_unit(_matrix(part.column("vector"))))
            elif ids:
                if vectors is None:
                    vectors, ids = np.concatenate(rows), [np.concatenate(ids)]
                for at in range(0, len(part), 256):
                    found = [*_best(part.slice(at, 256), ids[0], vectors, k)]
                    yield pa.record_batch([pa.array([f[c] for f in found], t) for c, t in enumerate(
                        (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def _opened(vector: np.ndarray, held: tuple, reach: float) -> list[int]:
    """The leaves to visit, less those too far away, but enough to hold some vectors."""
    tree, sizes, radius, visits, least = held
    nodes = np.array(tree.visit(vector, visits, sizes, least))
    near = np.arccos(np.clip(tree.centres[nodes] @ vector, -1, 1)) <= radius[nodes] + reach
    return nodes[near | (np.cumsum(sizes[nodes]) - sizes[nodes] < least)].tolist()


def _fit_leaf(key: tuple, sample: pa.Table, k: int, recall: float, reach: float) -> pa.Table:
    """The tree of one full leaf, with what its queries need to know, from a sample of the leaf."""
    vectors = _unit(_matrix(sample.column("vector").combine_chunks()))
    share = len(vectors) / sample.column("n")[0].as_py()
    tree = KMeansTree(vectors, leaf=max(4, int(SUBLEAF * share)))
    whole = pa.table({"leaf": pa.array([], pa.int64()), "tree": pa.array([], pa.binary())})
    if len(tree.leaves) < 2:
        return whole
    held = np.bincount(tree.leaf_of(vectors), minlength=len(tree.children))
    visits = tree.calibrate(vectors, k, recall, queries=100)
    # How far the vectors of each leaf lie from its centre.
    own, radius = tree.leaf_of(vectors), np.zeros(len(tree.children))
    np.maximum.at(radius, own, np.arccos(np.clip((vectors * tree.centres[own]).sum(axis=1), -1, 1)))
    guide = tree, held, radius, visits, max(1, int(4 * k * share))
    if np.mean([len(_opened(v, guide, reach)) for v in vectors[:100]]) > max(1, MOST_OPENED * len(tree.leaves)):
        return whole
    return pa.table({"leaf": [key[0].as_py()], "tree": [pickle.dumps(guide)]})


def _move_on(batches: Iterator[pa.RecordBatch], reach: float) -> Iterator[pa.RecordBatch]:
    """Rows come by leaf, the leaf's tree before its vectors and queries."""
    leaf, held = None, None
    for batch in batches:
        keys, trees = batch.column("leaf").to_numpy(), batch.column("tree")
        cuts = np.flatnonzero(np.diff(keys) | np.diff(trees.is_valid().to_numpy(zero_copy_only=False).astype(int))) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            part = batch.slice(a, b - a)
            if a == b:
                continue
            if part.column("tree")[0].is_valid:
                leaf, held = keys[a], pickle.loads(part.column("tree")[0].as_py())
                continue
            if keys[a] != leaf:
                raise ValueError(f"leaf {keys[a]} came without its tree")
            units, asks = _unit(_matrix(part.column("vector"))), part.column("asks").to_numpy(zero_copy_only=False)
            below = held[0].leaf_of(units)
            nodes = [_opened(v, held, reach) if asking else [at] for v, asking, at in zip(units, asks, below, strict=True)]
            row = np.repeat(np.arange(len(part)), [len(x) for x in nodes])
            yield pa.record_batch({"leaf": part.column("leaf").take(pa.array(row)), "node": np.concatenate(nodes).astype(np.int64),
                                   **{c: part.column(c).take(pa.array(row)) for c in ("asks", "vec_id", "vector")}})


def _split_full_leaves(located: DataFrame, k: int, recall: float, reach: float, full: int) -> DataFrame:
    """``located`` (``leaf``, ``asks``, ``vec_id``, ``vector``) with the rows of full leaves in smaller ones.

    ``reach`` is the angle within which a query's neighbours lie. Leaves with more than ``full``
    vectors are full.
    """
    checkpoint_root(located.sparkSession)
    kind, settled = located.schema["vector"].dataType.simpleString(), []
    for _ in range(ROUNDS):
        located = located.checkpoint()
        sizes = located.where("not asks").groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > full).checkpoint()
        if sizes.isEmpty():
            break
        draw = F.pmod(F.xxhash64(F.lit("leaf"), "vec_id"), F.lit(1 << 30)) / (1 << 30)
        sample = located.where("not asks").join(sizes, "leaf").where(draw < F.lit(FULL_SAMPLE) / F.col("n"))
        trees = (sample.select("leaf", "n", "vector").groupBy("leaf")
                 .applyInArrow(lambda key, t: _fit_leaf(key, t, k, recall, reach), "leaf long, tree binary").checkpoint())
        # Rows of other leaves are done, as are those of leaves that stay whole, such as copies.
        settled.append(located.join(trees.select("leaf"), "leaf", "left_anti"))
        grown = trees.select("leaf").join(sizes, "leaf").checkpoint()
        parts = F.ceil(F.col("n") / MOVED).cast("int")
        none = lambda c, t: F.lit(None).cast(t).alias(c)
        movers = located.join(grown, "leaf").select(
            "leaf", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part"), "asks", "vec_id", "vector", none("tree", "binary"))
        guides = trees.join(sizes, "leaf").select("leaf", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), none("asks", "boolean"),
                                                  none("vec_id", "long"), none("vector", kind), "tree")
        moved = (movers.unionByName(guides).repartition("leaf", "part").sortWithinPartitions("leaf", "part", F.desc_nulls_last("tree"))
                 .drop("part").mapInArrow(lambda b: _move_on(b, reach), f"leaf long, node long, asks boolean, vec_id long, vector {kind}"))
        located = moved.select(F.xxhash64("leaf", "node").alias("leaf"), "asks", "vec_id", "vector")
    else:
        located = located.checkpoint()
    for rows in settled:
        located = located.unionByName(rows)
    return located


def _for_calibration(vectors: np.ndarray) -> np.ndarray:
    """Rows of the sample to calibrate with: the first ones, and the first that have no near copy."""
    single = []
    for at in range(0, len(vectors), ASKED):
        scores = vectors[at:at + ASKED] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -1
        single += (at + np.flatnonzero(scores.max(axis=1) < COPY)).tolist()
        if len(single) >= ASKED:
            break
    return np.union1d(np.arange(min(ASKED, len(vectors))), np.array(single[:ASKED], dtype=np.int64))


def _visits_needed(tree: KMeansTree, placed: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int,
                   recall: float) -> tuple[int, float]:
    """Leaves to visit so that ``vectors`` find ``recall`` of their true neighbours in ``placed``, and
    the angle within which nearly all of these lie."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scores = vectors @ _unit(_matrix(batch.column("vector"))).T
            scores[ids[:, None] == batch.column("vec_id").to_numpy()] = -2
            near = np.argpartition(-scores, min(k, batch.num_rows) - 1, axis=1)[:, :k]
            yield pa.record_batch({"query": np.repeat(np.arange(len(ids)), near.shape[1]), "leaf": batch.column("leaf").take(
                pa.array(near.ravel())), "score": np.take_along_axis(scores, near, axis=1).ravel()})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    found = (placed.mapInArrow(best, "query long, leaf long, score double").where("score > -2")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).toArrow())  # k rows a query
    query, leaf, score = (found.column(c).to_numpy() for c in ("query", "leaf", "score"))
    rank = np.zeros((len(ids), len(tree.children)), np.int64)
    for i, vector in enumerate(vectors):
        seen = tree.visit(vector, len(tree.leaves))
        rank[i, seen] = np.arange(1, len(seen) + 1)
    ranks, usual = rank[query, leaf], query < ASKED
    needed = [np.sort(x) for x in (ranks[usual], ranks[score < COPY]) if len(x)]
    visits = max((int(x[int(np.ceil(recall * len(x))) - 1]) for x in needed), default=1)
    return visits, float(np.arccos(np.clip(np.quantile(score, 0.01), -1, 1))) if len(score) else np.pi


def place_in_leaves(rows: DataFrame, k: int, recall: float, sample: int) -> tuple[DataFrame, DataFrame]:
    """Every vector in its leaf and every query in all that it visits, and the blocks of each leaf.

    ``rows`` has ``vec_id``, ``vector`` and ``asks``. The first result is ``(leaf, asks, vec_id,
    vector)``: a query meets the vectors with its own leaves.
    """
    chosen = rows.orderBy(F.xxhash64(F.lit("tree"), "vec_id"), "vec_id").limit(sample).select("vec_id", "vector").toArrow()
    vectors = _unit(_matrix(chosen.column("vector").combine_chunks()))
    tree = KMeansTree(vectors)

    def place(batches: Iterator[pa.RecordBatch], home: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = home[tree.leaf_of(_unit(_matrix(batch.column("vector"))))] if batch.num_rows else np.empty(0, np.int64)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "leaf": leaves})

    kind = rows.schema["vector"].dataType.simpleString()
    into = lambda home: rows.select("vec_id", "vector").mapInArrow(
        lambda b: place(b, home), f"vec_id long, vector {kind}, leaf long")
    home = np.arange(len(tree.children))
    placed = into(home)
    asked = _for_calibration(vectors)
    visits, reach = _visits_needed(tree, placed, chosen.column("vec_id").to_numpy()[asked], vectors[asked], k, recall)
    # One row per leaf at most, and leaves are bounded by the sample.
    counts = placed.groupBy("leaf").count().collect()
    held_by = np.zeros(len(tree.children), np.int64)
    for leaf, n in counts:
        held_by[leaf] = n
    full = FULL
    if visits > MOST_OPENED * len(tree.leaves):
        # Queries open most leaves anyway. Joined ones stay whole, so nothing in them is missed.
        full = BLOCK
        home = tree.joined(held_by, BLOCK)
        placed, counts = into(home), [(int(node), int(held_by[home == node].sum())) for node in np.unique(home[held_by > 0])]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(_matrix(batch.column("vector"))) if batch.num_rows else []
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                                   "leaf": pa.array([np.unique(home[tree.visit(v, visits, held_by, 4 * k)]) for v in units], pa.list_(pa.int64()))})

    routed = rows.where("asks").select("vec_id", "vector").mapInArrow(
        route, f"vec_id long, vector {kind}, leaf array<long>").withColumn("leaf", F.explode("leaf"))
    located = placed.withColumn("asks", F.lit(False)).unionByName(routed.withColumn("asks", F.lit(True)))
    if all(n <= full for _, n in counts):
        few = [(leaf, -(-n // BLOCK)) for leaf, n in counts]
        return located, F.broadcast(rows.sparkSession.createDataFrame(few, "leaf long, blocks long"))
    located = _split_full_leaves(located, k, (1 + recall) / 2, reach, full)
    return located, located.where("not asks").groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks")).checkpoint()


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 5, recall: float = 0.95,
                       sample: int = SAMPLE_VECTORS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of each row where ``queries`` holds.

    ``table`` has ``vec_id`` (integer, unique) and ``embedding``. ``score`` is the cosine in
    double precision, ties go to the smaller id, a query never finds its own id. With fewer
    other rows than ``k`` all are returned. NULL, empty and zero vectors and those with NULL or
    non-finite components take no part; nor do vectors of another length than most. The tree
    is fitted on the ``sample`` rows with the smallest hashed ids.
    """
    rows = table.where(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), queries.alias("asks"))
    result = "query_id long, rank int, vec_id long, score double"
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return table.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == size["n"])
    located, blocks = place_in_leaves(rows, k, recall, sample)
    held = located.where("not asks").join(blocks, "leaf").select(
        F.xxhash64("leaf", F.pmod(F.xxhash64("vec_id"), "blocks")).alias("bin"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = located.where("asks").join(blocks, "leaf").select(
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.xxhash64("leaf", b)))
        .alias("bin"), F.lit(True).alias("asks"), "vec_id", "vector")
    found = (held.unionByName(asked).repartition("bin").sortWithinPartitions("bin", "asks")
             .mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
