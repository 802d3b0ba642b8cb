"""Corpus operators against brute force on small rows, all made up for these tests."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (decontamination, line_dedup, mixing, near_dedup, nearest, pii, quality, substring_dedup,
                           toxicity, url_filter)

SCHEMA = "doc_id long, text string, source string, n_hit int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 3 else f"s{i % 3}", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["river", "stone", "Été", "of", "the", "and", "cloud", "harbour", "x1", "lamp", "north", "quiet"]
    say = lambda n: " ".join(draw.choice(words) + str(draw.randint(0, 60)) for _ in range(n))
    base = say(160)
    near = [base.replace(w, "swap" + w, 1) for w in base.split()[::20]]
    shared = say(90)
    return [None, "", "   ", "one", "one", base, base, *near, say(30) + " " + shared + " " + say(10), shared + " " + say(25),
            "\n".join(["same line here"] * 8), *[say(40) for _ in range(12)], say(4000)]


def test_near_duplicates_match_brute_force(spark, texts, monkeypatch):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    for group in (1024, 2):  # the second sends every band and cluster down the way for large ones
        monkeypatch.setattr(near_dedup, "GROUP", group)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(_docs(spark, texts), 2).collect()}
        assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_repeated_substrings_match_brute_force(spark, texts, monkeypatch):
    raw, size = [(t or "").encode() for t in texts], 400
    count = collections.Counter(t[i:i + size] for t in raw for i in range(len(t) - size + 1))
    expected = {}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - size + 1):
            if count[t[k:k + size]] > 1:
                gone[k:k + size] = True
        expected[i] = (int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes())
    for group in (2048, 1):  # the second counts strings one by one
        monkeypatch.setattr(substring_dedup, "GROUP", group)
        rows = substring_dedup.cut_repeated_substrings(_docs(spark, texts)).collect()
        assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == expected


def test_rows_without_an_id_count_as_copies(spark, monkeypatch):
    draw = random.Random(8)
    say = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    once, often = say(500), say(450)
    rows = [(None, say(350) + once + say(350)), (1, say(350) + once + say(350)),
            *[(i, "x" * 9 + often + "y" * 350) for i in (None, None, 2, 3)], (4, say(350) + often + say(350))]
    for group in (2048, 1):
        monkeypatch.setattr(substring_dedup, "GROUP", group)
        found = substring_dedup.cut_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0)] * 3 + [(1, 500), (2, 809), (3, 809), (4, 450)]


def test_suffix_order_is_the_sorted_order():
    draw = random.Random(3)
    for _ in range(50):
        rows = [bytes(draw.choice(b"ab") for _ in range(draw.randint(4, 25))) for _ in range(draw.randint(1, 5))]
        end = np.cumsum([len(r) for r in rows])
        begin = end - [len(r) for r in rows]
        data = b"".join(rows)
        expected = sorted((data[p:e], p) for b, e in zip(begin, end, strict=True) for p in range(b, e - 3))
        assert substring_dedup.suffix_order(data, begin, end, end - begin - 3).tolist() == [p for _, p in expected]


def test_contamination_matches_a_scan(spark, texts):
    items = [(1, " ".join(texts[5].split()[20:50])), (2, "one"), (2, "one"), (3, None), (4, "?!"), (5, " ".join(texts[-1].upper().split()[:14]))]
    marked = decontamination.mark_contamination(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in marked.collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, t in enumerate(texts):
        words, hit, found = split(t), set(), set()
        for item, passage in items:
            w = split(passage)
            for k in range(max(1, len(w) - 12) if w else 0):
                part = w[k:k + 13]
                for p in range(len(words) - len(part) + 1):
                    if words[p:p + len(part)] == part:
                        hit.update(range(p, p + len(part)))
                        found.add(item)
        assert got[i] == (len(words), len(hit), sorted(found))


def test_benchmark_parts_are_read_one_at_a_time(spark, monkeypatch):
    steps, parts, count = [], decontamination._parts, decontamination._frequencies
    monkeypatch.setattr(decontamination, "PART_BYTES", 10)
    monkeypatch.setattr(decontamination, "_parts", lambda b: (steps.append("read") or part for part in parts(b)))
    monkeypatch.setattr(decontamination, "_frequencies", lambda *a: steps.append("count") or count(*a))
    items = spark.createDataFrame([(1, "red lamp post"), (2, "old stone wall")], "item_id long, text string")
    marked = decontamination.mark_contamination(_docs(spark, ["an old stone wall", "a red lamp post"]), items)
    assert steps == ["read", "count"] * 2
    assert {r.doc_id: r["items"] for r in marked.collect()} == {0: [2], 1: [1]}


def test_mix_reaches_its_targets(spark):
    docs = _docs(spark, [None, ""] + ["w " * (1 + i * 37 % 900) for i in range(600)])
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 602 and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 128 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_small_sources_keep_their_share_of_a_large_mix(spark):
    rows = [(f"large{i % 5}", 400) for i in range(500)] + [("short", 25)] * 60 + [(f"tiny{i}", 20) for i in range(9)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(rows)], "doc_id long, text string, source string")
    taken, target = collections.Counter(), {}
    for r in mixing.mix_sources(docs, shard_words=2048).collect():
        taken[rows[r.doc_id][0]] += r.taken
        target[rows[r.doc_id][0]] = r.target
    assert len(target) == 15 and all(abs(taken[s] - t) <= 0.03 * t for s, t in target.items())


def test_later_repeated_lines_go(spark):
    rows = ["a\nb\nc\nd", "x\na\nb\nc\ny", "a\nb", None, "", "a\n\nb\nc\nq", "r\nr\nr\nr\nr"]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(_docs(spark, rows)).collect()}
    assert got == {0: ("a\nb\nc\nd", 0), 1: ("x\ny", 3), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: ("q", 4), 6: ("r\nr\nr", 2)}


def test_repeated_paragraphs_with_blank_lines_between_go(spark):
    rows = ["first part\n\nsecond part", "new\nfirst part\n\nsecond part\nend", "first part\nsecond part", "u\n\n\nv", "u\n \n\nv\nw"]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(_docs(spark, rows)).collect()}
    assert got == {0: (rows[0], 0), 1: ("new\nend", 3), 2: (rows[2], 0), 3: (rows[3], 0), 4: ("w", 4)}


def test_personal_data_patterns_and_added_spans(spark):
    rows = ["mail a.b@example.com or +1 (212) 555-0142", "call (212) 555-0142 today", None, "", "in 2024 version 2.0"]
    got = {r.doc_id: ([tuple(x) for x in r.base], [tuple(x) for x in r.spans])
           for r in pii.find_personal_data(_docs(spark, rows)).collect()}
    assert got[0][0] == got[0][1] == [("email", 5, 20), ("phone", 24, 41)]
    assert got[1] == ([], [("phone", 5, 19)])
    assert got[2] == got[3] == got[4] == ([], [])


def test_quality_and_toxicity_on_held_out_labels(spark, sf_medium):
    docs, labels = (spark.read.parquet(f"{sf_medium}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.classify_documents(docs, labels).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    known = labels.withColumnRenamed("toxic", "severity")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    graded = toxicity.grade_toxicity(docs, toxicity.train(docs, known.where(~held))).join(known.where(held).select(
        "doc_id", F.col("severity").alias("label")), "doc_id").collect()
    assert np.mean([r.toxic == (r.label == 1) for r in graded]) > 0.9
    assert not any(r.toxic for r in graded if r.label == 0)


def test_longest_url_rule_wins(spark):
    urls = [None, "no scheme", "https://WWW.Example.com/en/1?x#y", "http://a.example.com/en/2", "http://example.com/de/",
            "http://free-casino.example.org/slots", "http://library.example.org/catalogue", "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert [g[2:] for g in got[3:]] == [("example.com/en/", "block"), ("com/", "allow"), (None, "block"), (None, "allow"), ("com/", "allow")]


def test_neighbours_with_odd_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(400)] + [(400 + i, [1.0] * 8) for i in range(50)]
    rows += [(500, None), (550, [0.0] * 8), (600, [float("nan")] * 8), (650, [None] * 8), (700, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 450, 50)) and got[400] == [401, 402, 403, 404, 405]
    unit = np.array([v for _, v in rows[:450]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        score = unit @ unit[q]
        score[q] = -9
        hits += len({*np.lexsort((np.arange(450), -score.round(12)))[:5].tolist()} & {*got[q]})
    assert hits >= 36


def test_single_vectors_among_copies_find_their_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = np.concatenate([draw.normal(size=(200, 16)), np.repeat(draw.normal(size=(40, 16)), 200, axis=0)])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") < 60).collect():
        got[r.query_id].append(r.score)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = np.sort(unit[:60] @ unit.T, axis=1)[:, -6:-1]
    assert all(len(got[q]) == 5 for q in range(60))
    assert np.mean([s >= best[q, 0] - 1e-9 for q in range(60) for s in got[q]]) > 0.9


def test_empty_tables(spark):
    none = _docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, severity int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_dedup.near_duplicates(none), substring_dedup.cut_repeated_substrings(none), mixing.mix_sources(none),
                   line_dedup.drop_repeated_lines(none), pii.find_personal_data(none), quality.classify_documents(none, labels),
                   decontamination.mark_contamination(none, spark.createDataFrame([], "item_id long, text string")),
                   toxicity.grade_toxicity(none, toxicity.train(none, labels)),
                   nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)):
        assert result.count() == 0
