"""Judge URLs by host rules, and by a classifier where no rule fits.

A rule allows or blocks a host with all its subdomains below a path; the longest rule that
fits wins. Other URLs get the verdict of a logistic regression on hashed character n-grams of
host and path, trained from a small labelled table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.learning import minimise, sigmoid
from tidewater.llm.text import Hasher, byte_slices

#: Labelled hosts and paths, made up for training: 1 is to be blocked.
EXAMPLES = [
    *[(u, 1) for u in (
        "casino-royal.example/slots", "best-casino.example/bonus", "win-big.example/casino", "free-bets.example/sport",
        "bets-online.example/odds", "poker-win.example/join", "cheap-pills.example/buy", "pills-direct.example/order",
        "cheap-meds.example/shop", "spam-links.example/page", "link-farm.example/seo", "seo-spam.example/farm",
        "ads-server.example/click", "ad-track.example/pixel", "track-ads.example/banner", "popup-ads.example/go",
        "adult-video.example/watch", "adult-chat.example/x", "xxx-adult.example/cams", "free-porn.example/tube",
        "cheap-loans.example/apply", "fast-cash.example/loan", "lottery-win.example/claim", "free-prize.example/winner",
        "warez-free.example/crack", "cheap-watches.example/replica", "casino.example/en/12", "www.spam.example/en/7.html",
        "m.free-casino.example/de/3", "blog.cheap-pills.example/fr/9")],
    *[(u, 0) for u in (
        "news.example/world/2024", "www.library.example/catalogue", "university.example/courses/physics",
        "blog.garden.example/roses", "museum.example/visit", "weather.example/forecast", "docs.tools.example/guide/install",
        "www.recipes.example/soup/42", "history.example/rome", "maps.example/city/centre", "science.example/en/article/17",
        "m.theatre.example/en/programme", "www.hospital.example/de/kontakt", "trains.example/fr/horaires",
        "school.example/en/482", "forum.bikes.example/thread/9912", "www.county.example/council", "poems.example/en/77.html",
        "blog.sailing.example/de/1373", "radio.example/live", "www.thehouse.example/en/873", "other.example/fr/4163",
        "therapy.example/en/8", "northern.example/es/51", "station.example/en/625", "the-mountain.example/en/99",
        "www.ingredients.example/en/7442.html", "tions.example/de/6137", "m.thread.example/de/5989", "interest.example/en/7205")],
]
SIZES, SLOTS = (3, 4, 5), 1 << 14


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """``(rule, verdict)`` of the longest fitting rule, NULL if none; rules are ``(verdict, host/path)``."""
    rule = verdict = None
    for what, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule = F.when(fits, F.lit(text)).otherwise(F.lit(None) if rule is None else rule)
        verdict = F.when(fits, F.lit(what)).otherwise(F.lit(None) if verdict is None else verdict)
    return (rule, verdict) if rules else (F.lit(None).cast("string"),) * 2


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, slot)`` of all character n-grams, hashed to ``SLOTS`` slots."""
    hasher, texts, slots = Hasher(data), [], []
    for size in SIZES:
        many = np.maximum(np.diff(offsets) - size + 1, 0)
        text = np.repeat(np.arange(len(many)), many)
        start = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(many) + many, many)
        texts.append(text)
        slots.append((hasher.spans(start, start + size) % np.uint64(SLOTS)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(slots)


def train(examples: Sequence[tuple[str, int]] = EXAMPLES) -> np.ndarray:
    """Weights of the slots, with the intercept last, from ``(host and path, blocked)``."""
    (_, data, offsets), = byte_slices(pa.record_batch({"text": [u for u, _ in examples]}))
    text, slot = ngrams(data, offsets)
    blocked, n = np.array([b for _, b in examples], float), len(examples)
    scale = 1 / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))

    def gradient(w: np.ndarray) -> np.ndarray:
        off = (sigmoid(np.bincount(text, w[slot], n) * scale + w[-1]) - blocked) / n
        return np.append(np.bincount(slot, (off * scale)[text], SLOTS), off.sum()) + 1e-4 * w

    return minimise(gradient, np.zeros(SLOTS + 1), steps=300)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], weights: np.ndarray | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per row of ``pages``.

    ``rule`` is the longest rule that fits, else NULL; ``verdict`` is ``allow`` or ``block``. A
    NULL or malformed URL has an empty host and path and is judged by the classifier like any
    other without n-grams, by its intercept. Repeated rows are judged alike.
    """
    weights = train() if weights is None else weights
    host, path = url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), verdict.alias("verdict"), F.concat("host", "path").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in byte_slices(batch):
                text, slot = ngrams(data, offsets)
                n = rows.num_rows
                score = np.bincount(text, weights[slot], n) / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))
                judged = np.where(score + weights[-1] > 0, "block", "allow").tolist()
                yield pa.record_batch({c: rows.column(c) for c in ("page_id", "host", "path", "rule")} | {"verdict": pa.array(
                    [known or own for known, own in zip(rows.column("verdict").to_pylist(), judged, strict=True)], pa.string())})
    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")
