"""Ranked search of whole texts, exact, with the best position algorithm.

``write_index`` cuts a corpus into shards of bounded size. Each shard holds, for every term,
the list of its documents from the highest gain to the lowest. ``search`` moves only the lists
of terms that are asked for, and answers all questions shard by shard:

1. Read the next entries of every list of a question. Each document met for the first time is
   looked up directly in all the lists, which completes its score.
2. A lookup also marks the document's place in each list. The best position of a list is the
   end of its unbroken run of marked places, often far behind the last entry read.
3. No document still unseen can score more than the sum of the gains right behind the best
   positions. Once that sum is strictly below the k-th score found, the shard is done.

A score is a sum over the question's terms of ``w * (10^9 tf div (1000 tf + 8 m))``, where ``w``
falls with the number of documents that hold the term and ``m`` grows with the length of the
document against the mean (10 for none, 100 for the mean). All of it is integer arithmetic, so
results do not depend on how the corpus is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import ALPHANUMERIC, LOWER, byte_slices, word_spans
from tidewater.session import work_path

#: Bytes of text in one shard; a single longer text is a shard of its own.
SHARD_BYTES = 16 << 20
#: Terms of questions that are answered together in one task.
BLOCK_TERMS = 200_000
#: Entries read from each list in the first step; every further step reads twice as many.
FIRST_READ = 16
_TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(terms, which, n)``: the distinct terms, the term of each word, and each text's words."""
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    letters = LOWER[data[ALPHANUMERIC[data]]]
    bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return (coded.dictionary.cast(pa.binary()).cast(pa.string()), coded.indices.to_numpy().astype(np.int64),
            np.diff(first))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in byte_slices(batch, max_bytes=SHARD_BYTES):
            terms, which, n = _terms(data, offsets)
            held = np.unique(which << 32 | np.repeat(np.arange(len(n)), n)) >> 32
            # The row without a term counts texts and words.
            yield pa.record_batch({
                "term": pa.concat_arrays([terms, pa.nulls(1, pa.string())]),
                "docs": np.append(np.bincount(held, minlength=len(terms)), np.count_nonzero(n)),
                "words": np.append(np.bincount(which, minlength=len(terms)), n.sum())})


def _impact_lists(batches: Iterator[pa.RecordBatch], docs: int, words: int) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, data, offsets in byte_slices(batch, max_bytes=SHARD_BYTES):
            terms, which, n = _terms(data, offsets)
            ids = rows.column("doc_id").to_numpy()
            by_id = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[by_id] = np.arange(len(ids))
            pair, tf = np.unique(which << 32 | np.repeat(place, n), return_counts=True)
            term, row = pair >> 32, pair & 0xFFFFFFFF
            gain = 10 ** 9 * tf // (1000 * tf + 8 * (10 + 90 * n[by_id][row] * docs // max(words, 1)))
            best = np.argsort(term << 20 | (10 ** 6 - gain), kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(term, minlength=len(terms)))).astype(np.int32)
            lists = lambda x: pa.ListArray.from_arrays(ends, x[best].astype(np.int32))
            columns = ["shard", "term", "rows", "gains", "ids"]
            yield pa.record_batch([pa.array(np.full(len(terms), shard)), terms, lists(row), lists(gain),
                                   pa.nulls(len(terms), pa.list_(pa.int64()))], columns)
            # The row without a term holds the ids of the shard's documents in ascending order.
            yield pa.record_batch([pa.array([shard]), pa.nulls(1, pa.string()), *[pa.nulls(1, pa.list_(pa.int32()))] * 2,
                                   pa.ListArray.from_arrays(np.array([0, len(ids)], np.int32), ids[by_id])], columns)
            shard += 1


def write_index(docs: DataFrame, folder: str) -> str:
    """Index the column ``text`` of ``docs`` in the new ``folder`` and return it.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z are
    lower-cased. Ids are integers, and every row is a document of its own, repeated ids
    included; rows without an id are left out altogether. NULL and empty texts have no terms.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    counts = docs.select("text").mapInArrow(_count_terms, "term string, docs long, words long")
    counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).write.parquet(f"{folder}/terms")
    total = docs.sparkSession.read.parquet(f"{folder}/terms").where("term is null").first()
    n, words = (total.docs, total.words) if total else (0, 0)
    docs.mapInArrow(lambda b: _impact_lists(b, n, words),
                    "shard long, term string, rows array<int>, gains array<int>, ids array<long>").write.parquet(
        f"{folder}/lists")
    return folder


class Lists:
    """Impact lists of one shard: read in order of gain, or directly by document."""

    def __init__(self, rows: np.ndarray, gains: np.ndarray, sizes: np.ndarray, documents: int):
        self.rows, self.gains, self.sizes, self.documents = rows, gains, sizes, documents
        self.begin = np.cumsum(sizes) - sizes
        keys = np.repeat(np.arange(len(sizes)), sizes) << 32 | rows
        self.direct = np.argsort(keys)
        self.keys = keys[self.direct]

    def best(self, lists: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(rows, scores)`` of the ``k`` documents with the highest weighted sums over ``lists``."""
        begin, sizes = self.begin[lists], self.sizes[lists]
        offset = np.cumsum(sizes) - sizes
        seen = np.zeros(int(sizes.sum()) + 1, dtype=bool)
        met = np.zeros(self.documents, dtype=bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        read, step = 0, FIRST_READ
        while True:
            at = read + np.arange(step)
            entries = (begin[:, None] + at)[at < sizes[:, None]]
            read, step = read + step, 2 * step
            new = np.unique(self.rows[entries])
            new = new[~met[new]]
            met[new] = True
            wanted = lists[:, None] << 32 | new
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            held = self.keys[found] == wanted
            place = self.direct[found]
            rows = np.append(rows, new)
            scores = np.append(scores, np.where(held, self.gains[place] * weights[:, None], 0).sum(axis=0))
            seen[(place + (offset - begin)[:, None])[held]] = True
            # The first place not seen in each list lies right behind its best position.
            gaps = np.flatnonzero(~seen)
            behind = gaps[np.searchsorted(gaps, offset)] - offset
            open_ = behind < sizes
            most = int((self.gains[(begin + behind)[open_]] * weights[open_]).sum())
            if not open_.any() or len(scores) >= k and most < np.partition(scores, -k)[-k]:
                top = np.lexsort((rows, -scores))[:k]
                return rows[top], scores[top]


def _search_shard(key: tuple, table: pa.Table, k: int) -> pa.Table:
    table = table.combine_chunks()
    has_term = table.column("ids").is_null()
    lists = table.filter(has_term)
    ids = table.filter(pa.compute.invert(has_term)).column("ids").combine_chunks().flatten().to_numpy()
    flat = lambda c: lists.column(c).combine_chunks().flatten()
    questions = lists.column("questions").combine_chunks()
    shard = Lists(flat("rows").to_numpy().astype(np.int64), flat("gains").to_numpy().astype(np.int64),
                  np.asarray(lists.column("rows").combine_chunks().value_lengths(), dtype=np.int64), len(ids))
    asked = questions.flatten()
    coded = asked.field("item_id").dictionary_encode(null_encoding="encode")
    which, weights = coded.indices.to_numpy(), asked.field("weight").to_numpy()
    term = np.repeat(np.arange(len(lists)), np.asarray(questions.value_lengths(), dtype=np.int64))
    order = np.argsort(which, kind="stable")
    items, docs, scores = [], [], []
    for part in np.split(order, np.flatnonzero(np.diff(which[order])) + 1) if len(order) else []:
        rows, found = shard.best(term[part], weights[part], k)
        items.append(np.full(len(rows), which[part[0]]))
        docs.append(ids[rows])
        scores.append(found)
    join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
    return pa.table({"item_id": coded.dictionary.take(pa.array(join(items), pa.int64())),
                     "doc_id": join(docs), "score": join(scores)})


def search(spark: SparkSession, folder: str, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each item the ``k`` documents of highest score.

    The words of an item's ``text`` are its terms, each counted once; rows with one ``item_id``
    are one item. Equal scores stand in ascending order of ``doc_id``. Documents that score 0 do
    not appear, so an item without text, or with unknown words only, has no rows.
    """
    terms, lists = spark.read.parquet(f"{folder}/terms"), spark.read.parquet(f"{folder}/lists")
    n = getattr(terms.where("term is null").first(), "docs", 0)
    small = F.translate("text", _CAPITALS, _CAPITALS.lower())
    asked = items.select("item_id", F.explode(F.regexp_extract_all(small, F.lit(_TERM), F.lit(1))).alias("term")).distinct()
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("docs") + 1))).cast("long")
    asked = asked.join(terms, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0")
    # Questions are dealt over blocks, so that one task holds few of them however many there are.
    blocks = 1 + asked.count() // BLOCK_TERMS
    asked = (asked.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block"), "term")
             .agg(F.collect_list(F.struct("item_id", "weight")).alias("questions")))
    wanted = lists.where("term is not null").join(asked, "term").select("shard", "block", "rows", "gains", "ids", "questions")
    named = lists.where("term is null").select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "rows", "gains", "ids",
        F.lit(None).cast(asked.schema["questions"].dataType).alias("questions"))
    kind = items.schema["item_id"].dataType.simpleString()
    found = wanted.unionByName(named).groupBy("shard", "block").applyInArrow(
        lambda key, table: _search_shard(key, table, k), f"item_id {kind}, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Index ``docs`` in the shared work folder and ``search`` them for ``items``."""
    folder = write_index(docs, work_path(docs.sparkSession, "search_index", fresh=True))
    return search(docs.sparkSession, folder, items, k)
