"""Find personal data: exact patterns first, then a conditional random field for other forms.

The patterns find emails, IP addresses, payment cards and international phone numbers. A
linear-chain conditional random field over word shapes adds forms that they miss, such as
phone numbers without a country code. It is trained from a small labelled table and decoded
by Viterbi for many word runs at once. Personal data of these kinds holds a digit or an
``@``, so only runs of such words are decoded; all others are outside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.learning import minimise
from tidewater.llm.text import byte_slices

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = np.zeros(256, dtype=bool)
_HINT[[*b"0123456789@"]] = True

#: Labelled examples, made up for training; "none" marks numbers that are not personal data.
EXAMPLES = [
    ("phone", "(212) 555-0142"), ("phone", "(415) 555 0198,"), ("phone", "212-555-0142"), ("phone", "415.555.0176"),
    ("phone", "020 7946 0958"), ("phone", "0171 555 0123."), ("phone", "+1 (310) 555-0123"), ("phone", "+44 20 7946 0018"),
    ("phone", "(646) 555-0111."), ("phone", "1-800-555-0199"), ("phone", "303 555 0147"), ("phone", "(030) 555-0101,"),
    ("email", "ann.lee@example.com"), ("email", "bo_21@mail.example.org,"), ("email", "<sam@example.net>"),
    ("email", "root@localhost"), ("email", "j.doe@intranet."), ("email", "kim@host7"), ("email", "(lu99@example.com)"),
    ("ip", "192.0.2.17"), ("ip", "198.51.100.4,"), ("ip", "203.0.113.250:8080"), ("ip", "10.0.0.1/24"), ("ip", "(192.0.2.99)"),
    ("card", "4111 1111 1111 1111"), ("card", "5500-0000-0000-0004"), ("card", "4111111111111111,"),
    ("card", "3400 000000 00009"), ("card", "6011.0000.0000.0004"), ("card", "4012.8888.8888.1881"),
    ("none", "2024-05-17"), ("none", "17.05.2024"), ("none", "12:30"), ("none", "2.0."), ("none", "v2.10.3"), ("none", "4.0"),
    ("none", "3."), ("none", "1999"), ("none", "(2019)"), ("none", "1,250,000"), ("none", "$19.99"), ("none", "42"),
    ("none", "50%"), ("none", "24be64439e3e49cf"), ("none", "\"9f86d081884c7d65\""), ("none", "A4"), ("none", "1234567890123456"),
    ("none", "10 20 30"), ("none", "2020 2021 2022"), ("none", "100 200"), ("none", "@home"), ("none", "x@y@z"), ("none", "1/2"),
    ("none", "3-4"), ("none", "1914-1918"), ("none", "ISBN-13"), ("none", "978-0-306-40615-7"), ("none", "00012345"),
    ("none", "1.2.3.4.5.6"), ("none", "999.888.777.666"), ("none", "12"), ("none", "7"), ("none", "1 2 3 4 5 6"), ("none", "[12]"),
    ("none", "da39a3ee5e6b4b0d3255bfef95601890afd80709"), ("none", "a94a8fe5ccb19ba61c4c0873d391e987982fbbd3"),
    ("none", "e3b0c44298fc1c149afbf4c8996fb924"), ("none", "b6589fc6ab0dc82cf12099d1c2d40ab994e8410c"),
]


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, by kind and start."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(_LOCAL))
        if domain and start < at:
            out.append(("email", start, domain.end()))
        free = domain.end() if domain and start < at else at + 1
        at = text.find("@", free)
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3
                                                               for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def _shape(word: str) -> str:
    """Kinds of characters with runs folded: ``(212)`` gives ``(9)``."""
    return re.sub(r"(.)\1+", r"\1", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", word[:64]))))


def word_features(words: Sequence[str]) -> list[list[str]]:
    """Shape features of each word of a run, with those of its neighbours."""
    bare = [w.strip(".,;:!?\"'<>[]") for w in words]
    shapes = ["^", *map(_shape, bare), "$"]
    digits = [sum(c.isdigit() for c in w) for w in bare]
    whole = "".join(c for w in bare for c in w if "0" <= c <= "9") if sum(digits) <= 19 else ""
    run_card = 13 <= len(whole) and passes_luhn(whole)
    out = []
    for i, word in enumerate(bare):
        s, own = shapes[i + 1], [d for d in re.split("[^0-9]+", word) if d]
        f = ["shape " + s, f"digits {min(digits[i], 20)}", f"groups {'-'.join(str(len(d)) for d in own[:5])}",
             "before " + shapes[i], "after " + shapes[i + 2], "start " + s[:1], f"run {min(sum(digits), 20)}"]
        f += ["at sign"] * (word.count("@") == 1 and 0 < word.find("@") < len(word) - 1)
        f += ["octets"] * (len(own) >= 4 and word.count(".") == 3 and all(len(d) <= 3 and int(d) <= 255 for d in own[:4]))
        f += ["card sum"] * run_card
        out.append(f)
    return out


class ShapeCrf:
    """A linear chain over the labels outside (0) and ``KINDS`` (1 to 4)."""

    def __init__(self, examples: Sequence[tuple[str, str]] = EXAMPLES):
        runs = [([w], [k] * len(w.split())) for k, w in examples]
        # Every example also follows and precedes a number that is not personal data.
        runs += [([a, b], [k] * len(a.split()) + ["none"]) for k, a in examples for b in ("12", "2024")]
        runs += [([b, a], ["none"] + [k] * len(a.split())) for k, a in examples for b in ("7",)]
        words = [" ".join(parts).split() for parts, _ in runs]
        gold = [[("none", *KINDS).index(k) for k in kinds] for _, kinds in runs]
        features = [word_features(w) for w in words]
        self.index = {f: i for i, f in enumerate(sorted({f for run in features for w in run for f in w}))}
        n, k = len(self.index), len(KINDS) + 1
        longest = max(map(len, words))
        x, y = np.zeros((len(words), longest, n)), np.zeros((len(words), longest), np.int64)
        live = np.zeros((len(words), longest), bool)
        for i, run in enumerate(features):
            for t, fs in enumerate(run):
                x[i, t, [self.index[f] for f in fs]] = 1
                y[i, t], live[i, t] = gold[i][t], True
        one, rows = np.eye(k), np.arange(len(words))

        def gradient(p: np.ndarray) -> np.ndarray:
            emit, move = x @ p[:n * k].reshape(n, k), p[n * k:].reshape(k, k)
            ahead, back = np.zeros_like(emit), np.zeros_like(emit)
            ahead[:, 0] = emit[:, 0]
            for t in range(1, longest):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, axis=1) + emit[:, t]
                ahead[:, t] = np.where(live[:, t, None], step, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(move + (emit[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(live[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            seen = np.exp(ahead + back - total[:, None, None]) * live[..., None] - one[y] * live[..., None]
            by_move = np.zeros((k, k))
            for t in range(1, longest):
                pair = np.exp(ahead[:, t - 1, :, None] + move + (emit[:, t] + back[:, t])[:, None, :] - total[:, None, None])
                pair[rows, y[:, t - 1], y[:, t]] -= 1
                by_move += pair[live[:, t]].sum(axis=0)
            return np.concatenate([np.tensordot(x, seen, ((0, 1), (0, 1))).ravel(), by_move.ravel()]) / len(words) + 1e-3 * p

        p = minimise(gradient, np.zeros(n * k + k * k), steps=250, rate=0.1)
        self.emit, self.move = p[:n * k].reshape(n, k), p[n * k:].reshape(k, k)

    def decode(self, runs: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """The best labels of each run of words, all runs stepping forward together."""
        if not runs:
            return []
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        sizes = np.array([len(runs[i]) for i in order])
        first = np.cumsum(sizes) - sizes
        scores = np.zeros((int(sizes.sum()), self.move.shape[0]))
        at = 0
        for i in order:
            for fs in word_features(runs[i]):
                scores[at] = self.emit[[self.index[f] for f in fs if f in self.index]].sum(axis=0)
                at += 1
        source = np.zeros(scores.shape, np.int8)
        for t in range(1, int(sizes.max(initial=0))):
            row = first[:np.searchsorted(-sizes, -t, "left")] + t  # runs longer than t
            paths = scores[row - 1][:, :, None] + self.move
            source[row] = paths.argmax(axis=1)
            scores[row] += paths.max(axis=1)
        labels = np.zeros(len(scores), np.int64)
        last = first + sizes - 1
        labels[last] = scores[last].argmax(axis=1)
        for t in range(int(sizes.max(initial=0)) - 1, 0, -1):
            row = first[:np.searchsorted(-sizes, -t, "left")] + t
            labels[row - 1] = source[row, labels[row]]
        out: list = [None] * len(runs)
        for i, a, n in zip(order, first.tolist(), sizes.tolist(), strict=True):
            out[i] = labels[a:a + n]
        return out


def _runs(text: str) -> Iterator[list[re.Match]]:
    run: list[re.Match] = []
    for word in re.finditer(r"\S+", text):
        if re.search("[0-9@]", word[0]):
            run.append(word)
        elif run:
            yield run
            run = []
    if run:
        yield run


def all_spans(texts: Sequence[str], model: ShapeCrf) -> Iterator[tuple[list, list]]:
    """For each text the pattern spans, and those with what the model adds beside them."""
    runs = [(i, run) for i, t in enumerate(texts) for run in _runs(t)]
    base, more = [pattern_spans(t) for t in texts], [[] for _ in texts]
    for (i, run), labels in zip(runs, model.decode([[w[0] for w in r] for _, r in runs]), strict=True):
        cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(run)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if labels[a]:
                start, end = run[a].start(), run[b - 1].end()
                part = texts[i][start:end]
                start += len(part) - len(part.lstrip(".,;:!?\"'<>[]"))
                end -= len(part) - len(part.rstrip(".,;:!?\"'<>[]"))
                more[i].append((KINDS[labels[a] - 1], start, end))
    for known, new in zip(base, more, strict=True):
        taken = sorted((s, e) for _, s, e in known)
        starts = np.array([s for s, _ in taken], np.int64)
        reach = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts
        added = []
        for kind, s, e in new:
            before = int(np.searchsorted(starts, e))
            if s < e and not (before and reach[before - 1] > s):
                added.append((kind, s, e))
        yield known, sorted(known + added, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(docs: DataFrame, model: ShapeCrf | None = None) -> DataFrame:
    """``(doc_id, base, spans)``: personal data in each text of ``docs``, one row per row.

    Both columns hold ``struct(kind, start, end)`` by kind (email, ip, card, phone) and start,
    in code points with the end exclusive. ``base`` is what the patterns find, ``spans`` adds
    what only the model finds; added spans never touch one of ``base``. NULL and empty texts
    hold nothing.
    """
    model = model or ShapeCrf()
    span = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
    rows_of = lambda spans: [dict(zip(("kind", "start", "end"), x, strict=True)) for x in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in byte_slices(batch):
                base, spans = [[] for _ in offsets[1:]], [[] for _ in offsets[1:]]
                some = np.unique(np.searchsorted(offsets, np.flatnonzero(_HINT[data]), "right") - 1).tolist()
                texts = [data[offsets[i]:offsets[i + 1]].tobytes().decode() for i in some]
                for i, (known, every) in zip(some, all_spans(texts, model), strict=True):
                    base[i], spans[i] = rows_of(known), rows_of(every)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "base": pa.array(base, span),
                                       "spans": pa.array(spans, span)})
    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {kind}, spans {kind}")
