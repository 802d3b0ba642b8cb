"""Token ids of a corpus on disk, compressed by pair grammars and readable at any place.

``write_tokens`` deals the texts over shards in order of their ids, turns them into token ids
and writes blocks of about a million ids as rows of a Parquet table:

| column | content |
| --- | --- |
| ``shard``, ``block`` | id of the shard's first document; number of the block in the shard |
| ``offset``, ``n_tokens`` | ids before the block in its shard; ids in the block |
| ``doc_ids``, ``ends`` | the documents of the block and where each one ends in it |
| ``base`` | the first number that stands for a pair; smaller numbers are token ids |
| ``rules`` | 32-bit pairs: number ``base + i`` stands for the two numbers of pair ``i`` |
| ``lengths`` | 32-bit: how many token ids each pair expands to |
| ``symbols`` | the block itself as 32-bit numbers |

Each block has its own grammar, found by Re-Pair: the most frequent pair of neighbours becomes
a new number wherever it stands, and so on until no pair is frequent. Pairs that cannot overlap
are replaced in the same pass, which does not change how often each of them is found. As the lengths are stored, a reader finds any range of ids without
expanding what lies before it. Blocks are complete rows, so a lost task leaves none half
written. All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import byte_slices

#: A block is closed once it holds this many ids; documents are never cut.
BLOCK_IDS = 1 << 20
#: Bytes of text, and different parts of it, that are encoded at once.
ENCODE_BYTES, ENCODE_PIECES = 1 << 24, 1000
#: Bytes of encoded parts that a worker remembers; beyond that it starts afresh.
KNOWN_BYTES = 1 << 25
#: The fewest places that make a pair worth a rule.
LEAST_PLACES = 8
#: A pass that shortens the block by less than this share is the last.
LEAST_GAIN = 0.01
#: Closes every document.
END_ID = 0

#: Kinds of bytes; from ``_VISIBLE`` on none is white space, from ``_MARK`` on two kinds never share a token.
_OTHER, _SPACE, _LINE, _VISIBLE, _MARK, _DIGIT, _LETTER = range(7)

_BLOCKS = ("shard long, block int, offset long, n_tokens long, doc_ids array<long>, ends array<long>, base int, "
           "rules binary, lengths binary, symbols binary")


def _disjoint_pairs(pairs: np.ndarray, counts: np.ndarray, half: int) -> np.ndarray:
    """Pairs ``(left << half | right)``, most frequent first, none of whose occurrences overlap.

    A number that is the left half of one pair is never the right half of another. Choosing
    stops at pairs far less frequent than the first, as new pairs may come before them.
    """
    side, chosen = {}, []
    near = counts >= counts.max() // 32
    pairs, counts = pairs[near], counts[near]
    for pair in pairs[np.lexsort((pairs, -counts))].tolist():
        left, right = pair >> half, pair & (1 << half) - 1
        if left == right:
            if left not in side:
                side[left] = "both"
                chosen.append(pair)
        elif side.get(left, "left") == "left" and side.get(right, "right") == "right":
            side[left], side[right] = "left", "right"
            chosen.append(pair)
    return np.array(chosen, dtype=pairs.dtype)


def _frequent(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that stand in at least ``LEAST_PLACES`` places, ascending, and in how many each."""
    values = np.sort(values)
    more = LEAST_PLACES - 1
    # In sorted order only a frequent value equals the one that far behind it.
    values = values[:-more][values[:-more] == values[more:]]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(first, append=len(values)) + more


def compress(ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, rules, lengths)`` of a sequence of ids below ``base``."""
    # Where all numbers fit into 16 bits, pairs fit into 32, which halves the work.
    symbol, pair, half, most = (np.uint16, np.uint32, 16, 1 << 16) if base < 60_000 else (np.uint32, np.uint64, 32, 1 << 31)
    symbols, rules, lengths = ids.astype(symbol), np.empty((0, 2), np.int64), np.ones(base, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(pair) << pair(half) | symbols[1:]
        # In a run of equal numbers only every second pair can be replaced.
        same = np.flatnonzero(symbols[:-1] == symbols[1:])
        begin = np.maximum.accumulate(np.where(np.diff(same, prepend=-2) != 1, same, 0))
        second = same[(same - begin) % 2 == 1]
        often, counts = _frequent(np.delete(pairs, second))
        if not len(often) or len(lengths) == most:
            break
        chosen = np.sort(_disjoint_pairs(often, counts, half)[:most - len(lengths)])
        left, right = (chosen >> pair(half)).astype(np.int64), (chosen & pair((1 << half) - 1)).astype(np.int64)
        # Bit 1 marks left halves, bit 2 right ones.
        halves = np.zeros(len(lengths), dtype=np.uint8)
        halves[left] = 1
        halves[right] |= 2
        sides = halves[symbols]
        maybe = (sides[:-1] & (sides[1:] >> 1)).view(bool)
        maybe[second] = False
        hit = np.flatnonzero(maybe)
        there = pairs[hit]
        at = np.minimum(np.searchsorted(chosen, there), len(chosen) - 1)
        found = chosen[at] == there
        hit, at = hit[found], at[found]
        symbols[hit] = len(lengths) + at
        lengths = np.append(lengths, lengths[left] + lengths[right])
        rules = np.append(rules, np.stack([left, right], axis=1), axis=0)
        keep = np.ones(len(symbols), dtype=bool)
        keep[hit + 1] = False
        symbols = symbols[keep]
        if len(hit) < LEAST_GAIN * len(symbols):
            break
    return symbols.astype("<u4"), rules.astype("<u4"), lengths[base:].astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    out = symbols.astype(np.int64)
    rules = rules.astype(np.int64)
    while (pair := out >= base).any():
        width = 1 + pair
        at = np.cumsum(width) - width
        wider = np.empty(int(width.sum()), np.int64)
        wider[at[~pair]] = out[~pair]
        halves = rules[out[pair] - base]
        wider[at[pair]], wider[at[pair] + 1] = halves[:, 0], halves[:, 1]
        out = wider
    return out.astype("<u4")


def ids_between(block: dict, low: int, high: int) -> np.ndarray:
    """Token ids ``low`` to ``high`` (exclusive) of one block, expanding only what covers them."""
    symbols, lengths = np.frombuffer(block["symbols"], "<u4"), np.frombuffer(block["lengths"], "<u4")
    base = block["base"]
    sizes = np.ones(len(symbols), np.int64)
    pair = symbols >= base
    sizes[pair] = lengths[symbols[pair] - base]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, low, "right"), np.searchsorted(ends, high, "left") + 1
    skipped = low - (int(ends[first - 1]) if first else 0)
    symbols, sizes, rules = symbols[first:last], sizes[first:last], np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    if len(symbols) < len(rules):
        return expand(symbols, rules, base)[skipped:skipped + high - low]
    # For many numbers it is quicker to expand every pair once and to copy from there.
    plain = np.append(np.arange(base, dtype="<u4"), expand(np.arange(base, base + len(rules)), rules, base))
    begin = np.append(np.arange(base), base + np.cumsum(lengths, dtype=np.int64) - lengths)
    place = np.cumsum(sizes) - sizes
    return plain[np.repeat(begin[symbols] - place, sizes) + np.arange(int(sizes.sum()))][skipped:skipped + high - low]


def _byte_kinds(vocabulary: str) -> np.ndarray | None:
    """The kind of each byte, or nothing if the tokenizer may see words together with their neighbours."""
    parts = json.loads(vocabulary)
    before, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens", [])
    if (parts.get("normalizer") is not None or before.get("type") != "ByteLevel" or not before.get("use_regex", True)
            or before.get("add_prefix_space") or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] or re.search("[ \n]", t["content"]) for t in added)):
        return None
    # An apostrophe may belong to the letters behind it, and added tokens stay in one part.
    joined = "'" + "".join(t["content"] for t in added)
    return np.array([_SPACE if c == " " else _LINE if c == "\n" else _LETTER if c.isalpha() else _OTHER if not "!" <= c <= "~"
                     else _VISIBLE if c in joined else _DIGIT if c.isdigit() else _MARK for c in map(chr, range(128))]
                    + [_OTHER] * 128, dtype=np.uint8)


def _pieces(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None) -> np.ndarray:
    """Where the parts start that can be encoded on their own; every text is one without ``kinds``.

    A space next to a visible character always opens a new part: no token holds a space behind
    other characters, and white space in front of a word keeps its last space for it. So does
    each change between letters, digits and marks, and a single line break stands alone.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    if kinds is not None and len(data):
        kind = np.append(kinds[data], np.uint8(_OTHER))
        # U+00C0 to U+00FF are letters, but for the signs of multiplication and division.
        accented = np.flatnonzero(data[:-1] == 0xC3)
        accented = accented[data[accented + 1] & 0xDF != 0x97]
        kind[accented] = kind[accented + 1] = _LETTER
        visible = kind >= _VISIBLE
        after = visible[1:].copy()
        after[offsets[1:][offsets[1:] > 0] - 1] = False  # the next text is no neighbour
        here, last = kind[1:-1], kind[:-2]
        cut[1:-1] = (((here == _SPACE) & (visible[:-2] | after[1:])) | ((here == _LINE) & visible[:-2])
                     | ((here != last) & (np.minimum(here, last) >= _MARK)))
        line = np.flatnonzero(here == _LINE) + 1
        cut[line[visible[line - 1] & visible[line + 1]] + 1] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class _Encoder:
    """Turns texts into token ids; parts that occur again are encoded once.

    ``parts`` holds those encoded so far. The ids of part ``i`` are ``sizes[i]`` elements of
    ``ids`` from ``begin[i]`` on. No part is empty, so the first, empty one closes a text.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.kinds = Tokenizer.from_str(vocabulary), _byte_kinds(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.parts = pa.array([b""], pa.large_binary())
        self.ids, self.sizes, self.begin = np.array([END_ID], np.uint32), np.ones(1, np.int32), np.zeros(1, np.int32)

    def learn(self, parts: pa.Array) -> None:
        texts = parts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids, sizes = [self.ids], [self.sizes]
        for k in range(0, len(texts), ENCODE_PIECES):
            # One encoding for many parts, each of which the tokenizer still sees alone.
            some = texts[k:k + ENCODE_PIECES]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)).astype(np.int32))
        self.parts = pa.concat_arrays([self.parts, parts])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.begin = np.cumsum(self.sizes, dtype=np.int32) - self.sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text ``data[offsets[i]:offsets[i + 1]]``, the closing one included."""
        if self.parts.nbytes > KNOWN_BYTES:
            self.forget()
        starts = _pieces(data, offsets, self.kinds)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
        index = pc.index_in(pieces, value_set=self.parts)
        part = index.fill_null(0).to_numpy()
        if index.null_count:
            new = pieces.filter(index.is_null()).dictionary_encode()
            part = part.copy()
            part[part == 0] = new.indices.to_numpy() + len(self.parts)
            self.learn(new.dictionary)
        ends = np.searchsorted(starts, offsets[1:])
        part = np.insert(part, ends, 0)
        size = self.sizes[part]
        place = np.cumsum(size, dtype=np.int32) - size
        at = np.repeat(self.begin[part] - place, size)
        at += np.arange(len(at), dtype=np.int32)
        return np.split(self.ids[at], place[ends + np.arange(len(ends))][:-1] + 1)


#: Kept between the tasks of a worker.
_encoder = lru_cache(maxsize=1)(_Encoder)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[int, np.ndarray]]:
    """``(doc_id, ids)`` of every text."""
    encoder = _encoder(vocabulary)
    for batch in batches:
        for rows, data, offsets in byte_slices(batch, max_bytes=ENCODE_BYTES):
            yield from zip(rows.column("doc_id").to_pylist(), encoder.encode(data, offsets), strict=True)


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: str, base: int) -> Iterator[pa.RecordBatch]:
    shard, number, offset, docs, parts, size = None, 0, 0, [], [], 0

    def block() -> pa.RecordBatch:
        symbols, rules, lengths = compress(np.concatenate(parts), base)
        row = {"shard": shard, "block": number, "offset": offset, "n_tokens": size, "doc_ids": docs,
               "ends": np.cumsum([len(x) for x in parts]).tolist(), "base": base, "rules": rules.tobytes(),
               "lengths": lengths.tobytes(), "symbols": symbols.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("shard", pa.int64()), ("block", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("base", pa.int32()),
            ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())]))

    for doc_id, ids in _encoded(batches, vocabulary):
        shard = doc_id if shard is None else shard
        docs.append(doc_id)
        parts.append(ids)
        size += len(ids)
        if size >= BLOCK_IDS:
            yield block()
            number, offset, docs, parts, size = number + 1, offset + size, [], [], 0
    if docs:
        yield block()


def write_tokens(docs: DataFrame, vocabulary: str, folder: str) -> str:
    """Write the token ids of ``docs`` in the new ``folder``, in ascending order of ``doc_id``.

    ``vocabulary`` is the text of a tokenizer file of the ``tokenizers`` library; it travels with
    the tasks, which need no file of their own. Every text is encoded whole, without special
    tokens, and closed by id 0; NULL reads as empty. Ids of documents are integers; rows that
    share one stay next to each other, and rows without one are left out.
    """
    from tokenizers import Tokenizer

    base = Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(lambda b: _blocks(b, vocabulary, base), _BLOCKS).write.parquet(folder)
    return folder


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of ``folder`` with ``start``, the number of ids before each in the whole corpus."""
    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    # One row per shard, of which there are as many as tasks that wrote them.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("offset")).drop("before")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = row["ends"]
            starts = [0, *ends[:-1]]
            raw = memoryview(ids_between(row, 0, row["n_tokens"]).tobytes())
            yield pa.record_batch({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array([row["start"] + a for a in starts], pa.int64()),
                "n_tokens": pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)], pa.int64())})


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from ``folder``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the closing
    one, and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    """
    return read_blocks(spark, folder).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[list[int]]:
    """The token ids of each document with this id, the closing one included.

    Only blocks whose range of documents can hold it are read, and only its part is expanded.
    """
    found = []
    for row in (spark.read.schema(_BLOCKS).parquet(folder).where(F.col("shard") <= doc_id)
                .where(F.array_contains("doc_ids", F.lit(doc_id))).orderBy("shard", "block").toLocalIterator()):
        block = row.asDict()
        starts = [0, *block["ends"][:-1]]
        found += [ids_between(block, a, b).tolist() for d, a, b in zip(block["doc_ids"], starts, block["ends"], strict=True)
                  if d == doc_id]
    return found
