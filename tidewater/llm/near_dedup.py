"""Group near copies: MinHash bands propose, odd sketches sift, full shingle sets decide.

1. Each document gets a MinHash signature of its shingle set. Documents with equal sets are
   folded into one before anything is compared.
2. Documents that agree on a band of the signature are candidates. The odd sketch of a
   signature flips one bit per sample, so that the bits in which two sketches differ count the
   samples in which the signatures do; it estimates high similarities well in 64 bytes.
   Candidates whose estimate is far below the threshold are dropped, the rest form clusters.
   Any two documents at the threshold are in one cluster, up to a chance of about 3 in a
   million for a single pair.
3. Inside each cluster all sets are compared exactly, which gives the links and groups.

Bands and clusters above a fixed size are not held in one task: such a band links all its
members, which only makes a cluster larger, and such a cluster is compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import NOT_SPACE, byte_slices, mix, shingle_hashes, word_hashes, word_spans
from tidewater.operators.graph import connected_components
from tidewater.session import checkpoint_root

BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: How far a sketch's estimate may fall short of the threshold: over five standard deviations.
SLACK = 0.25
#: The most members that one task compares with each other.
GROUP = 1024
_DRAW = np.random.default_rng(7)
_FACTOR = (_DRAW.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFT = _DRAW.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None]
_SALT = np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; the whole text is one if it is shorter."""
    begin, end, first = word_spans(data, offsets, NOT_SPACE)
    words = word_hashes(data, begin, end)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(shingle_hashes(words[a:b], min(size, max(1, b - a))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of the sampling hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(values), 1024):
        out = np.minimum(out, (values[k:k + 1024] * _FACTOR + _SHIFT).min(axis=1))
    return out


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """One row of ``SKETCH_BITS`` bits for each signature: the parity of its samples by bit."""
    spots = (mix(signatures.astype(np.uint64) + _SALT) % np.uint64(SKETCH_BITS)).astype(np.int64)
    spots += np.arange(len(signatures))[:, None] * SKETCH_BITS
    odd = np.bincount(spots.ravel(), minlength=len(signatures) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(signatures), SKETCH_BITS), axis=1)


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch's set to those of others, from the differing bits."""
    apart = np.bitwise_count(sketch.view(np.uint64) ^ others.view(np.uint64)).sum(axis=-1)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(np.maximum(1 - 2 * apart / SKETCH_BITS, 1e-9))


def _signed(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in byte_slices(batch):
                n, sums, signs = len(offsets) - 1, [], np.empty((len(offsets) - 1, SAMPLES), np.uint32)
                for k, s in enumerate(shingle_sets(data, offsets, size)):
                    mixed = mix(s + np.uint64(1))
                    sums.append((len(s), mixed.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(mixed + s), initial=0)))
                    signs[k] = signature(s)
                bands = signs.reshape(n, BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
                for r in range(ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, r])
                flat = pa.array(key.reshape(-1).view(np.int64))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "n_shingles": pa.array([x[0] for x in sums], pa.int64()),
                    "sum": np.array([x[1] for x in sums], np.uint64).view(np.int64),
                    "xor": np.array([x[2] for x in sums], np.uint64).view(np.int64),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), flat),
                    "sketch": pa.array([x.tobytes() for x in odd_sketches(signs)], pa.binary())})
    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of a stream that is sorted by ``key``, one at a time."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        values = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1]) if len(values) else None
    if rest is not None and len(rest):
        yield rest


def spanning_links(linked: Callable[[int, np.ndarray], np.ndarray], n: int) -> Iterator[tuple[int, int]]:
    """``(member, root)`` for all but the first member of each connected group of ``range(n)``.

    ``linked(i, others)`` says which of the others i has a link with.
    """
    left = np.arange(n)
    while len(left):
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = linked(queue.pop(), left)
            for x in left[near]:
                yield int(x), int(root)
            queue += left[near].tolist()
            left = left[~near]


def _sift(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, "band"):
        ids = group.column("node").to_numpy()
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        links = [*spanning_links(lambda i, o: estimated_similarity(sketch[i], sketch[o]) >= least, len(ids))]
        if links:
            member, root = np.array(links).T
            yield pa.record_batch({"src": ids[member], "dst": ids[root]})


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, "task"):
        ids, first = np.unique(group.column("node").to_numpy(), return_index=True)
        rows = group.select(["text"]).take(pa.array(first)).combine_chunks().to_batches()
        sets = [s for r in rows for _, data, offsets in byte_slices(r) for s in shingle_sets(data, offsets, size)]
        sizes = np.array([len(s) for s in sets])
        # An inverted list: all (shingle, member) entries in the order of the shingles.
        shingles, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, member = shingles[order], member[order]

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            low, high = np.searchsorted(shingles, sets[i], "left"), np.searchsorted(shingles, sets[i], "right")
            many = high - low
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            both = np.bincount(member[entry], minlength=len(sets))[others]
            return 100 * both >= percent * (sizes[i] + sizes[others] - both)

        links = [*spanning_links(linked, len(ids))]
        if links:
            member_of, root = np.array(links).T
            yield pa.record_batch({"src": ids[member_of], "dst": ids[root]})


def _candidate_clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of all documents that may be similar to another one."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    full = bands.groupBy("band").agg(F.count("*").alias("members"), F.min("node").alias("least")).where("members > 1").checkpoint()
    met = bands.join(full, "band").checkpoint()
    crowded = met.where(F.col("members") > GROUP).select(F.col("node").alias("src"), F.col("least").alias("dst"))
    sifted = (met.where(F.col("members") <= GROUP).join(nodes.select("node", "sketch"), "node")
              .select("band", "node", "sketch").repartition("band").sortWithinPartitions("band", "node")
              .mapInArrow(lambda b: _sift(b, percent / 100 - SLACK), "src long, dst long"))
    edges = crowded.unionByName(sifted).where("src != dst").distinct().checkpoint()
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(ends, edges).checkpoint()


def _confirmed(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, component)`` by links that the full sets confirm."""
    counted = clusters.join(clusters.groupBy("component").agg(F.count("*").alias("members")), "component")
    blocks = F.ceil(F.col("members") / (GROUP // 2))
    large = F.col("members") > GROUP
    own = F.pmod(F.xxhash64("node"), blocks)
    # In a large cluster every two blocks meet in a task of their own.
    task = F.when(large, F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64(
        "component", F.least(own, other), F.greatest(own, other)))).otherwise(F.array(F.xxhash64("component")))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(counted, "node")
    links = (texts.select("node", "text", F.explode(task).alias("task"))
             .repartition("task").sortWithinPartitions("task", "node")
             .mapInArrow(lambda b: _confirm(b, size, percent), "src long, dst long").checkpoint())
    whole = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    if counted.where(large).isEmpty():
        return whole  # every group was found within one task
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    return connected_components(ends, links)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: one row per row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100. ``component_id`` is the smallest id reachable over links,
    ``kept`` is true for that document. Words lie between white space, A-Z read as small
    letters. A text of fewer words is a single shingle; NULL, empty and blank texts have no
    shingles and no links. Rows without an id keep to themselves. ``doc_id`` must be an integer.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(_signed(size), "doc_id long, n_shingles long, sum long, xor long, "
                             "bands array<long>, sketch binary").checkpoint()
    equal = ["n_shingles", "sum", "xor"]
    nodes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*equal)
             .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"),
                  F.any_value("sketch").alias("sketch"))).checkpoint()
    groups = _confirmed(docs, _candidate_clusters(nodes, percent), size, percent)
    named = nodes.select(*equal, "node").join(groups, "node", "left").select(
        *equal, F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", *equal).join(named, equal, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
