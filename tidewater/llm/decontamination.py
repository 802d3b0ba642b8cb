"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

Every benchmark item is cut into windows of consecutive words. To hold a window, a document
must hold all its shingles, so the rarest one is a sufficient join key: shingles are ordered
by how often the whole corpus has them, and only each window's rarest one is looked up. The
shingle's place in the window tells where the window would have to start; starts that do
not leave room for the window inside the document are dropped, and the rest are compared
word by word.

Benchmarks are small beside a corpus. They are loaded in parts of a bounded size, and each
part goes through the documents in the same pass, so any number of items works and the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.text import ALPHANUMERIC, byte_slices, lookup, shingle_hashes, word_hashes, word_spans

#: Benchmark text per part, in bytes; a part's index takes about ten times as much memory.
PART_BYTES = 4 << 20


class WindowIndex:
    """The windows of some benchmark items, found by one shingle each."""

    def __init__(self, items: list[tuple[object, str]], size: int, shingle: int):
        table = pa.record_batch({"text": pa.array([t for _, t in items], pa.string())})
        self.items, words, starts, lengths, owner = [i for i, _ in items], [], [], [], []
        base = row = 0
        for _, data, offsets in byte_slices(table):
            begin, end, first = word_spans(data, offsets, ALPHANUMERIC)
            words.append(word_hashes(data, begin, end))
            for k in range(len(offsets) - 1):
                n = int(first[k + 1] - first[k])
                if n:
                    count = max(1, n - size + 1)
                    starts.append(base + first[k] + np.arange(count))
                    lengths.append(np.full(count, min(n, size)))
                    owner.append(np.full(count, row + k))
            base += len(begin)
            row += len(offsets) - 1
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
        self.words, self.starts, self.lengths = join(words, np.uint64), join(starts, np.int64), join(lengths, np.int64)
        self.owner, self.shingle = join(owner, np.int64), np.minimum(self.lengths, shingle)
        #: Each shingle size in use, with the sorted shingles of that size.
        self.shingles = {int(s): np.unique(self._inside(s)[1]) for s in np.unique(self.shingle)}

    def _inside(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(window, shingle, place)`` of all shingles of the windows that use this size."""
        which = np.flatnonzero(self.shingle == size)
        count = self.lengths[which] - size + 1
        window = np.repeat(which, count)
        place = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        return window, shingle_hashes(self.words, size)[self.starts[window] + place], place

    def choose(self, frequency: dict[int, np.ndarray]) -> None:
        """Key every window by its rarest shingle; ``frequency`` is aligned with ``shingles``."""
        self.keys = {}
        for size, known in self.shingles.items():
            window, shingle, place = self._inside(size)
            at = np.searchsorted(known, shingle)
            order = np.lexsort((place, frequency[size][at], window))
            order = order[np.flatnonzero(np.diff(window[order], prepend=-1))]
            order = order[np.argsort(at[order], kind="stable")]
            key, first = np.unique(at[order], return_index=True)
            self.keys[size] = (known[key], np.append(first, len(order)), window[order], place[order])

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(document, start, window)`` of every occurrence in texts ``first[i]:first[i + 1]``."""
        found = [(np.empty(0, np.int64),) * 3]
        for size, (keys, pointer, window, place) in self.keys.items():
            at, key = lookup(shingle_hashes(words, size), keys)
            many = pointer[key + 1] - pointer[key]
            entry = np.repeat(pointer[key] - np.cumsum(many) + many, many) + np.arange(many.sum())
            start, w = np.repeat(at, many) - place[entry], window[entry]
            doc = np.searchsorted(first, np.repeat(at, many), "right") - 1
            fits = (start >= first[doc]) & (start + self.lengths[w] <= first[doc + 1])
            doc, start, w = doc[fits], start[fits], w[fits]
            equal = np.ones(len(w), dtype=bool)
            for k in range(int(self.lengths[w].max(initial=0))):
                live = np.flatnonzero(equal & (k < self.lengths[w]))
                equal[live] = words[start[live] + k] == self.words[self.starts[w[live]] + k]
            found.append((doc[equal], start[equal], w[equal]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _frequencies(docs: DataFrame, index: WindowIndex) -> dict[int, np.ndarray]:
    """How often the corpus has each shingle of the index: one small sum per shingle."""
    shingles = index.shingles

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(known), np.int64) for size, known in shingles.items()}
        for batch in batches:
            for _, data, offsets in byte_slices(batch):
                begin, end, _ = word_spans(data, offsets, ALPHANUMERIC)
                words = word_hashes(data, begin, end)
                for size, known in shingles.items():
                    totals[size] += np.bincount(lookup(shingle_hashes(words, size), known)[1], minlength=len(known))
        for size, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.record_batch({"size": np.full(len(some), size), "shingle": some, "n": total[some]})

    counts = (docs.select("text").mapInArrow(count, "size long, shingle long, n long")
              .groupBy("size", "shingle").agg(F.sum("n").alias("n")))
    out = {size: np.zeros(len(known), np.int64) for size, known in shingles.items()}
    for size, shingle, n in counts.collect():  # at most one row for each shingle of this part
        out[size][shingle] = n
    return out


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    part, held = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if part and held + len(text) > PART_BYTES:
            yield part
            part, held = [], 0
        part.append((item, text))
        held += len(text)
    if part:
        yield part


def mark_contamination(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None,
                       window: int = 13, shingle: int = 3) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) with what each text shares with ``benchmark``.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of any window), ``items`` (ids of
    the items found, in text order) and ``contaminated``: some words are hit, and at least a
    twentieth of all. Words are runs of ASCII letters, digits and non-ASCII text, capitals
    A-Z read as small. Items shorter than a window count as one window. NULL texts and texts
    without words hold nothing; so do items without words. Repeated rows are each marked.
    Columns of ``docs`` with the names of added ones are replaced.
    """
    added = ["n_words", "n_hit", "items", "contaminated"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    item_type = benchmark.schema["item_id"].dataType
    arrow_item = pa.int64() if item_type == T.LongType() else pa.string()
    if arrow_item == pa.string():
        benchmark = benchmark.withColumn("item_id", F.col("item_id").cast("string"))
    spark = docs.sparkSession
    marks = [T.StructField("n_words", T.LongType()), T.StructField("_hits", T.ArrayType(T.IntegerType())),
             T.StructField("_items", T.ArrayType(T.LongType() if arrow_item == pa.int64() else T.StringType()))]
    through = sorted({*kept, "text"}, key=docs.columns.index)
    out = docs.select(*through, F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("_hits"),
                      F.array().cast(marks[2].dataType).alias("_items"))

    parts = _parts(benchmark)
    for part in chain([next(parts, [])], parts):  # one part at a time is held here
        index = WindowIndex(part, window, shingle)
        index.choose(_frequencies(docs, index))
        shared = spark.sparkContext.broadcast(index)
        schema = T.StructType([*(f for f in out.schema if f.name not in ("n_words", "_hits", "_items")), *marks])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for rows, data, offsets in byte_slices(batch):
                    begin, end, first = word_spans(data, offsets, ALPHANUMERIC)
                    doc, start, found = index.find(word_hashes(data, begin, end), first)
                    hits, items = rows.column("_hits").to_pylist(), rows.column("_items").to_pylist()
                    if len(doc):
                        covered = np.zeros(len(begin) + 1, np.int32)
                        np.add.at(covered, start, 1)
                        np.add.at(covered, start + index.lengths[found], -1)
                        covered = np.flatnonzero(np.cumsum(covered)[:-1])
                        cuts = np.searchsorted(covered, first)
                        for d in np.unique(doc):
                            own = (covered[cuts[d]:cuts[d + 1]] - first[d]).tolist()
                            hits[d] = sorted({*hits[d], *own})
                            items[d] += [index.items[i] for i in np.unique(index.owner[found[doc == d]])]
                    columns = {n: rows.column(n) for n in rows.schema.names if n not in ("n_words", "_hits", "_items")}
                    yield pa.record_batch(columns | {
                        "n_words": np.diff(first), "_hits": pa.array(hits, pa.list_(pa.int32())),
                        "_items": pa.array(items, pa.list_(arrow_item))})

        out = out.mapInArrow(scan, schema)
    hit = F.size("_hits").cast("long")
    return out.select(*kept, "n_words", hit.alias("n_hit"), F.array_distinct("_items").alias("items"),
                      ((hit > 0) & (hit * 20 >= F.col("n_words"))).alias("contaminated"))
