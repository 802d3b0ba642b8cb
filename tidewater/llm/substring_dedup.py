"""Cut every stretch of bytes that occurs more than once in a corpus, by suffix sorting.

A string of ``length`` bytes is repeated if it also starts anywhere else. Sorting all
suffixes of a corpus in one place is impossible, so the work is first split by content:

1. In every string the smallest of its first ``spread`` rolling hashes marks an anchor.
   Equal strings have equal anchors, so the bytes behind an anchor (the part that all its
   strings share) name a group in which all copies of a string meet. Groups of one are done.
2. Strings that follow each other and share an anchor form a stretch of text. Equal
   stretches are counted and folded into one before they are moved.
3. The stretches of a group are sorted together in two stages: only suffixes smaller than
   their successors are sorted directly, the rest are induced by one scan over the buckets
   of first bytes. Neighbours in that order with a common prefix of ``length`` are repeats.

A group that holds more different stretches than one task should sort is settled by counting
its strings one by one, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import Hasher, byte_slices, mix
from tidewater.session import checkpoint_root

#: Bytes under one rolling hash, and how many neighbouring hashes compete for an anchor.
GRAM, SPREAD = 32, 300
#: The most different stretches of one group that are sorted in one task.
GROUP = 2048
#: Suffixes sorted at once.
BLOCK = 1 << 16


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[width - 1:width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, spread: int) -> tuple[np.ndarray, ...]:
    """``(text, low, high, anchor, content)``: runs of string starts that share an anchor.

    ``low`` and ``high`` are the first and last start within the text, ``anchor`` and
    ``content`` hash the bytes that all strings share and those of all strings together.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5
    hasher, n = Hasher(data), len(data)
    grams = (hasher.sums[GRAM:] - hasher.sums[:-GRAM]) * hasher.inverse[:n - GRAM + 1]
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # The leftmost of equal hashes wins, wherever the string lies.
    grams = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    chosen = (sliding_minimum(grams, spread) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(text):
        return (np.empty(0, np.int64),) * 5
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    at = chosen[start]
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(text)) - 1
    low, high, at, text = start[first], start[last], at[first], text[first]
    content = mix(hasher.spans(low, high + length) + (at - low).astype(np.uint64))
    return (text, low - offsets[text], high - offsets[text],
            hasher.spans(at, at + length - spread + 1).view(np.int64), content.view(np.int64))


def suffix_order(data: bytes, begin: np.ndarray, end: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sorted order of the first ``starts[i]`` suffixes of each text ``data[begin[i]:end[i]]``.

    Suffixes end with their text; equal ones stand in text order. A few suffixes behind the
    ones asked for are sorted too, because the last ones are induced from them.
    """
    byte = np.frombuffer(data, np.uint8)
    place = np.arange(len(byte))
    final = np.zeros(len(byte), dtype=bool)
    final[end - 1] = True
    after = np.append(byte[1:], 0)
    known = final | (byte != after)
    decides = np.minimum.accumulate(np.where(known, place, len(byte))[::-1])[::-1]
    smaller = ((byte < after) & ~final)[decides]  # than its successor
    next_direct = np.minimum.accumulate(np.where(smaller, place, len(byte))[::-1])[::-1]
    stop = np.where(begin + starts < end, next_direct[np.minimum(begin + starts, end - 1)], end) + 1
    stop = np.minimum(stop, end)
    wanted = np.zeros(len(byte) + 1, np.int64)
    np.add.at(wanted, begin, 1)
    np.add.at(wanted, stop, -1)
    wanted = np.cumsum(wanted[:-1]) > 0
    text_end = np.repeat(end, end - begin)

    direct = np.flatnonzero(wanted & smaller)
    keys = [data[a:b] for a, b in zip(direct.tolist(), text_end[direct].tolist(), strict=True)]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    count = np.bincount(byte[wanted], minlength=256)
    bucket = np.cumsum(count) - count
    heads = bucket.tolist()
    order = np.full(int(count.sum()), -1)
    own = np.bincount(byte[direct], minlength=256)
    tail = np.repeat(bucket + count - own, own) + np.arange(len(direct)) - np.repeat(np.cumsum(own) - own, own)
    order[tail] = direct
    order = order.tolist()
    # induced[j]: the suffix before j follows from j (same text, wanted, larger than j).
    induced = np.zeros(len(byte) + 1, dtype=bool)
    induced[1:] = wanted & ~smaller
    induced[begin] = False
    induced = induced.tolist()
    for j in (end[wanted[end - 1]] - 1).tolist():  # one-byte suffixes follow from the empty one
        order[heads[data[j]]] = j
        heads[data[j]] += 1
    for j in order:  # grows ahead of the scan
        if induced[j]:
            c = data[j - 1]
            order[heads[c]] = j - 1
            heads[c] += 1
    order = np.array(order, dtype=np.int64)
    asked = np.zeros(len(byte) + 1, np.int64)
    np.add.at(asked, begin, 1)
    np.add.at(asked, np.minimum(begin + starts, end), -1)
    return order[np.cumsum(asked[:-1])[order] > 0]


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes start elsewhere in ``texts`` too."""
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    end = np.cumsum(sizes)
    order = suffix_order(data, end - sizes, end, sizes - length + 1)
    hasher = Hasher(np.frombuffer(data, np.uint8))
    prints = hasher.spans(order, order + length)
    repeated = np.zeros(len(data), dtype=bool)
    for i in np.flatnonzero(prints[1:] == prints[:-1]).tolist():
        a, b = int(order[i]), int(order[i + 1])
        if data[a:a + length] == data[b:b + length]:
            repeated[a] = repeated[b] = True
    return [repeated[e - s:e - length + 1] for s, e in zip(sizes.tolist(), end.tolist(), strict=True)]


def _find_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in byte_slices(batch):
            text, low, high, anchor, content = stretches(data, offsets, length, SPREAD)
            yield pa.record_batch({"doc_id": rows.column("doc_id").take(pa.array(text)), "low": low.astype(np.int32),
                                   "high": high.astype(np.int32), "anchor": anchor, "content": content})


def _sort_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    def ranges() -> pa.RecordBatch:
        rows = []
        for (anchor, content, times, _), repeated in zip(
                held, repeated_starts([x[3] for x in held], length), strict=True):
            edge = np.diff((repeated | (times > 1)).astype(np.int8), prepend=0, append=0)
            rows += [(anchor, content, a, b) for a, b in zip(
                np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) - 1).tolist(), strict=True)]
        return pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                               ["anchor", "content", "first", "last"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("anchor", "content", "times", "bytes")], strict=True):
            if held and size > BLOCK and row[0] != held[-1][0]:
                yield ranges()
                held, size = [], 0
            held.append(row)
            size += len(row[3]) - length + 1
    if held:
        yield ranges()


def _single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in byte_slices(batch, "bytes"):
            many = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(many)), many)
            k = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            start = offsets[:-1][row] + k
            yield pa.record_batch({c: rows.column(c).take(pa.array(row)) for c in ("anchor", "content", "times")}
                                  | {"first": k, "string": Hasher(data).spans(start, start + length).view(np.int64)})


def _stretches_of(docs: DataFrame, length: int) -> DataFrame:
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _find_stretches(b, length), "doc_id long, low int, high int, anchor long, content long")


def _with_bytes(kinds: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``kinds`` with the ``bytes`` of the stretch ``at``; those without an id there are left out."""
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(kinds.withColumn("doc_id", F.col("at.doc_id")), "doc_id")
            .select("anchor", "content", "times", "kinds", F.substring(
                "text", F.col("at.low") + 1, F.col("at.high") - F.col("at.low") + F.lit(length)).alias("bytes")))


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, low, high)``: byte ranges (end exclusive) made of repeated strings; they overlap."""
    checkpoint_root(docs.sparkSession)
    found = _stretches_of(docs, length)
    # Finding the stretches twice costs less than keeping all of them. The few shared anchors are
    # kept: a plain table on both sides lets Spark split the join where an anchor is very common.
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor").checkpoint()
    met = found.join(shared, "anchor").checkpoint()
    place = F.struct("doc_id", "low", "high")
    kinds = met.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.when(F.col("doc_id").isNotNull(), place)).alias("at"))
    kinds = kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor").checkpoint()

    end = F.lit(length)
    several = kinds.where("kinds > 1")
    # Stretches that only rows without an id hold are read from there, with a hash of the text as its id.
    unnamed = docs.where("doc_id is null").select(F.xxhash64("text").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    places = _stretches_of(unnamed, length).groupBy("anchor", "content").agg(F.min(place).alias("at"))
    texts = (_with_bytes(several, docs, length).unionByName(_with_bytes(
        several.where("at is null").drop("at").join(places, ["anchor", "content"]), unnamed, length)).checkpoint())
    columns = "anchor long, content long, first long, last long"
    ranges = (texts.where(F.col("kinds") <= GROUP).repartition("anchor").sortWithinPartitions("anchor", "content")
              .mapInArrow(lambda b: _sort_groups(b, length), columns))
    single = texts.where(F.col("kinds") > GROUP).mapInArrow(
        lambda b: _single_strings(b, length), "anchor long, content long, times long, first long, string long")
    often = single.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string")
    ranges = ranges.unionByName(single.join(often, "string").select("anchor", "content", "first",
                                                                    F.col("first").alias("last")))
    # Stretches that are the same wherever their anchor occurs are repeated as a whole.
    whole = met.join(kinds.where("kinds = 1").select("anchor"), "anchor").select(
        "doc_id", "low", (F.col("high") + end).alias("high"))
    return whole.unionByName(met.join(ranges, ["anchor", "content"]).select(
        "doc_id", (F.col("low") + F.col("first")).cast("int").alias("low"),
        (F.col("low") + F.col("last") + end).cast("int").alias("high")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in byte_slices(batch):
            raw, kept, removed, spans = data.tobytes(), [], [], []
            for begin, end, ranges in zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                          rows.column("ranges").to_pylist(), strict=True):
                parts, at, runs = [], 0, 0
                for x in sorted(ranges or [], key=lambda x: x["low"]):
                    if x["low"] > at or not runs:
                        parts.append(raw[begin + at:begin + x["low"]])
                        runs += 1
                    at = max(at, x["high"])
                kept.append(b"".join([*parts, raw[begin + at:end]]))
                removed.append(end - begin - len(kept[-1]))
                spans.append(runs)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": np.diff(offsets),
                                   "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                                   "kept": pa.array(kept, pa.binary())})


def cut_repeated_substrings(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``, one row per row of ``docs``.

    Every byte inside a string of ``length`` UTF-8 bytes that also starts anywhere else, in
    the same or another text, is cut; all copies go, and repeats are judged on the input.
    ``kept`` holds the remaining bytes (a cut may fall inside a character), ``n_spans`` the
    number of separate cuts. Texts shorter than ``length`` stay whole, NULL reads as empty.
    Ids are integers and tell texts apart; a repeated row is a copy, and a row without an id
    loses nothing itself.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(
        F.collect_set(F.struct("low", "high")).alias("ranges"))
    return docs.join(ranges, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
