"""Ranked search, token files and conversation trees against brute force on rows made up here."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import conversation_tree, nearest, ranked_search, token_store

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _best(docs, items, k):
    """The definition itself: every document scored for every item."""
    held = [(i, collections.Counter(_terms(t))) for i, t in docs]
    size = [sum(c.values()) for _, c in held]
    n, words = sum(x > 0 for x in size), sum(size)
    df = collections.Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scored = []
        for (i, c), length in zip(held, size, strict=True):
            m = 10 + 90 * length * n // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            if score:
                scored.append((-score, i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize(("shard", "block"), [(1 << 24, 200_000), (2000, 3)])
def test_search_ranks_like_the_definition(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    draw = random.Random(5)
    words = ["the", "The", "river", "Été", "été", "stone-wall", "x1", "漢字", "of", *[f"w{i}" for i in range(60)]]
    say = lambda n: " ".join(draw.choice(words[:int(3 + draw.random() ** 2 * 66)]) for _ in range(n))
    docs = [(i, say(draw.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[0][1]) for i in range(20)] + [(400, None), (401, ""), (402, "... --"), (403, say(9000))]
    items = [(i, say(draw.randint(1, 12))) for i in range(15)] + [(90, None), (91, "unheard"), (92, docs[0][1])]
    named = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string")
    for k in (1, 10):
        found = ranked_search.rank_documents(named, asked, k).collect()
        assert {tuple(r) for r in found} == _best(docs, items, k) and len(found) == len(_best(docs, items, k))


def test_search_stops_before_the_end_of_its_lists():
    draw = np.random.default_rng(2)
    gains = [np.sort(draw.pareto(1.0, 20_000) * 1000).astype(np.int64)[::-1] for _ in range(3)]
    rows = [draw.permutation(20_000) for _ in gains]
    lists = ranked_search.Lists(np.concatenate(rows), np.concatenate(gains), np.full(3, 20_000), 20_000)
    total = np.zeros(20_000, np.int64)
    for r, g in zip(rows, gains, strict=True):
        total[r] += g
    best = np.lexsort((np.arange(20_000), -total))[:10]
    read = lists.rows
    lists.rows = type("Counted", (), {"most": 0, "__getitem__": lambda s, at: (setattr(s, "most", s.most + len(at)), read[at])[1]})()
    found, scores = lists.best(np.arange(3), np.ones(3, np.int64), 10)
    assert found.tolist() == best.tolist() and scores.tolist() == total[best].tolist()
    assert lists.rows.most < 20_000


def test_search_over_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.rank_documents(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_search.rank_documents(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_pairs_expand_to_what_they_stand_for():
    draw = np.random.default_rng(1)
    for base in (3, 40, 100_000):
        for n in (0, 1, 2, 7, 500, 5000):
            ids = draw.integers(0, min(base, 40), n) + base - min(base, 40)
            symbols, rules, lengths = token_store.compress(ids, base)
            assert (token_store.expand(symbols, rules, base) == ids).all()
            block = {"symbols": symbols.tobytes(), "rules": rules.tobytes(), "lengths": lengths.tobytes(), "base": base}
            for low, high in [(0, n), *np.sort(draw.integers(0, n + 1, (20, 2)), axis=1).tolist()]:
                assert (token_store.ids_between(block, low, high) == ids[low:high]).all()
    assert len(token_store.compress(np.zeros(4096, np.int64), 1)[0]) < 300


def _vocabulary(name="byte_bpe_50k.json"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_parts_encode_as_in_their_texts(monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_BYTES", 20_000)
    encoder, draw = token_store._Encoder(_vocabulary()), random.Random(5)
    parts = ["the", "É", "ß", "×", "÷", "e\u0301", "42", "²", "'", "'ll", "'S", "#", "..", "<|", "|>", "<|endoftext|>", "endoftext",
             " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x00", "\xa0", "\u3000", "漢", "🙂"]
    for _ in range(60):
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(50)]
        raw = [t.encode() for t in texts]
        found = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        assert [x.tolist() for x in found] == [
            [*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = token_store._Encoder(_vocabulary())
    text = "".join(f" naïveté{mark}\nThereupon" for mark in [".", "###", "$", "7", "!?", "(", ""]).encode()
    encoder.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert sorted(encoder.parts.to_pylist()) == sorted(
        x.encode() for x in ["", " naïveté", "\n", "Thereupon", ".", "###", "$", "7", "!?", "("])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stored_tokens_are_those_of_whole_texts(spark, tmp_path, monkeypatch, name):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_store, "BLOCK_IDS", 500)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        vocabulary = file.read()
    draw, tokenizer = random.Random(3), Tokenizer.from_str(vocabulary)
    parts = ["the", "a", "B", " ", "  ", " ", "　", "é", "'s", "'", "9", ".", ",", "\n", "\t", "<|endoftext|>", "\x85", "漢"]
    texts = [None, "", *["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(600)], "the end. " * 900]
    docs = spark.createDataFrame([(3 * i - 9, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    folder = token_store.write_tokens(docs, vocabulary, str(tmp_path / "t"))
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((3 * i - 9, start, len(ids)))
        start += len(ids)
    assert sorted(r[:3] for r in token_store.token_digests(spark, folder).collect()) == expected
    last = 3 * (len(texts) - 1) - 9
    assert token_store.read_document(spark, folder, last) == [[*tokenizer.encode(texts[-1], add_special_tokens=False).ids, 0]]
    assert token_store.read_document(spark, folder, 1) == []


def _tree(conversations):
    """Every node by definition, as the rows of ``summarise``."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = collections.Counter(n[:-1] for n in members if n), collections.Counter(), collections.Counter()
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node, ids: hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node],
                   saved[node], digest(node, ids)) for node, ids in members.items())


def test_tree_totals_match_the_definition(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BAND", 3)
    monkeypatch.setattr(conversation_tree, "CHUNK", 4)
    draw = random.Random(7)
    # Made-up chats: common beginnings, exact copies, a long one, and one without turns.
    told = {c: tuple((draw.choice("ua"), draw.choice(["hi", "é", ""])) for _ in range(draw.randint(1, 6))) for c in range(60)}
    told |= {c: told[0] for c in range(60, 75)} | {80: told[1] + tuple(("u", str(i % 5)) for i in range(40)), 81: ()}
    told[82] = told[80][:30] + (("a", "turn off"),)
    rows = [(c, None if i == 0 else i, r or None, t or None) for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    found = conversation_tree.summarise(turns, ids).na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == _tree(told)
    assert conversation_tree.summarise(turns.where(F.lit(False))).count() == 0


def test_class_prior_comes_from_positives_and_unlabelled_text(spark):
    from tidewater.llm import quality
    draw = random.Random(9)
    # Made-up corpora: sentences, and junk of signs and repeated capitals.
    good = lambda: " ".join("".join(draw.choice("aeiounrstl") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(20, 90))) + "."
    junk = lambda: " ".join(draw.choice(["BUY!!!", "$$$", "###", "CLICK", "000"]) for _ in range(draw.randint(20, 90)))
    for share in (0.5, 0.8):
        texts = [(i, good() if draw.random() < share else junk()) for i in range(1500)]
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        marks = [(i, int("$$$" not in t and "BUY" not in t)) for i, t in texts if i % 3 == 0]
        labels = spark.createDataFrame(marks, "doc_id long, quality int")
        both = [quality.classify_documents(docs, x).select("doc_id", "score", "predicted").orderBy("doc_id").collect()
                for x in (labels, labels.where("quality = 1"))]
        assert both[0] == both[1]
        wrong = sum(r.predicted != int("$$$" not in t and "BUY" not in t) for r, (_, t) in zip(both[0], texts, strict=True))
        assert wrong < 0.03 * len(texts)


def test_neighbour_search_prunes_more_as_the_table_grows(spark):
    met = {}
    for n in (3_000, 30_000):
        draw = np.random.default_rng(3)
        centres = draw.normal(size=(n // 50, 16))
        vectors = centres[draw.integers(0, len(centres), n)] + 0.3 * draw.normal(size=(n, 16))
        table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>").cache()
        asks = F.col("vec_id") % (n // 100) == 0
        found = collections.defaultdict(set)
        for r in nearest.nearest_neighbours(table, asks, sample=2000).collect():
            found[r.query_id].add(r.vec_id)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        hits = 0
        for q in range(0, n, n // 100):
            score = unit @ unit[q]
            score[q] = -9
            hits += len({*np.argpartition(-score, 5)[:5].tolist()} & found[q])
        assert hits >= 0.9 * 500
        rows = table.select("vec_id", F.col("embedding").alias("vector"), asks.alias("asks"))
        leaves = nearest.place_in_leaves(rows, 5, 0.95, 2000)[0].groupBy("leaf").agg(
            (F.count_if("asks") * F.count_if(~F.col("asks"))).alias("pairs"))
        met[n] = leaves.agg(F.sum("pairs")).first()[0] / 100
    assert met[30_000] < 6 * met[3_000] and met[30_000] < 0.2 * 30_000


def test_queries_are_copied_for_few_leaves_where_vectors_have_no_clusters(spark):
    vectors = np.random.default_rng(3).normal(size=(8000, 48))
    rows = spark.createDataFrame([(i, v.tolist(), i % 50 == 0) for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<double>, asks boolean")
    located, _ = nearest.place_in_leaves(rows, 5, 0.95, 4000)
    assert located.where("not asks").count() == 8000
    assert 160 <= located.where("asks").count() <= 160 * 8
