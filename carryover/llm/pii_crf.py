"""Find personal data by patterns, and by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The field
adds what they miss: its variables are the words that hold a digit or ``@``.
Neighbouring words are linked, and so are distant ones that are equal or end in
the same seven digits, so that a number found in one place is also found where
it is written in another way. Only such other places of a match are open; each
is linked to the match directly. All other words keep what the patterns say, so
that numbers which merely occur twice stay unmarked. An open word can only be
what it looks like: a card number has to pass the card rule, for one.

Loopy message passing settles the labels of a document together. Potentials are
shares counted over all documents, without the open words, as their labels are
what the field is to find.

A null text is empty. Rows are judged one by one, also when they repeat an id or
have none.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_AT = re.compile("@")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits: if one is possible there, an earlier one is.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_TELLING = re.compile(r"[0-9@]")
DOUBT = 0.02  # how often linked mentions differ, at least
UNSEEN = 0.1  # part of each share that follows all mentions, as patterns do not match every way of writing
_EDGES = "()[]{}<>,;:!?.\"'"
Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for at in _AT.finditer(text):  # from each sign outwards, as a search from the left is slow on long words
        start = at.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if end <= start < at.start() and (domain := _DOMAIN.match(text, at.end())):
            end = domain.end()
            yield start, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of each kind in order of kind and place; the kinds may overlap one another."""
    if not _TELLING.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Chain(NamedTuple):
    """A document's variables: place, shape and matched label (0: none) of each, the linked pairs, which are open, and what an open one can be."""

    places: list[tuple[int, int]]
    shapes: list[str]
    labels: np.ndarray
    next_to: np.ndarray
    alike: np.ndarray
    open: np.ndarray
    possible: np.ndarray


def could_be(word: str) -> list[bool]:
    """Whether a word can be none of the kinds, and each of them, however it is written."""
    digits = "".join(c for c in word if "0" <= c <= "9")
    card = 13 <= len(digits) <= 19 and _luhn(digits)
    return [True, "@" in word, word.count(".") == 3, card, 7 <= len(digits) <= 15 and "@" not in word]


def chain(text: str, spans: list[Span]) -> Chain | None:
    places, shapes, next_to, alike, last, groups = [], [], [], [], -2, {}
    if _TELLING.search(text):
        for n, m in enumerate(_WORD.finditer(text)):
            if not _TELLING.search(m[0]):
                continue
            word = m[0].strip(_EDGES)
            start = m.start() + m[0].find(word) if word else m.start()
            digits = "".join(c for c in word if "0" <= c <= "9")
            i = len(places)
            if last == n - 1:
                next_to.append((i - 1, i))
            last = n
            key = digits[-7:] if len(digits) >= 7 else word.lower()
            if len(key) >= 4:
                groups.setdefault(key, []).append(i)
            places.append((start, start + len(word)))
            marks = "".join(c for c in "@.-/:+%$" if c in m[0])
            shapes.append(f"{min(len(digits), 20)}{marks}{'a' if any(c.isalpha() for c in word) else ''}")
    if not places:
        return None
    labels, starts = np.zeros(len(places), np.int64), np.array([a for a, _ in places])
    ends = np.array([b for _, b in places])
    for kind, a, b in reversed(spans):
        first = int(np.searchsorted(ends, a, "right"))
        labels[first : np.searchsorted(starts, b)] = kind + 1
        digits = "".join(c for c in text[a:b] if "0" <= c <= "9")
        if len(digits) >= 7:  # a match of several words stands for the whole number
            groups.setdefault(digits[-7:], []).append(first)
    unsure = np.zeros(len(places), bool)
    for group in groups.values():
        if (hub := next((i for i in group if labels[i]), None)) is not None:
            alike += [(hub, i) for i in group if i != hub]  # all to one: links grow with the words, not their square
            unsure[group] = labels[group] == 0
    possible = np.ones((len(places), len(KINDS) + 1), bool)
    for i in np.flatnonzero(unsure).tolist():
        possible[i] = could_be(text[slice(*places[i])])
    return Chain(places, shapes, labels, np.array(next_to).reshape(-1, 2).astype(int), np.array(alike).reshape(-1, 2).astype(int), unsure, possible)


class Potentials(NamedTuple):
    shapes: dict[str, np.ndarray]
    new_shape: np.ndarray
    next_to: np.ndarray
    alike: np.ndarray


def learn(docs: DataFrame) -> Potentials:
    """Count labels by shape and by linked pair over all documents; a fixed number of sums comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                if found := chain(text, pattern_spans(text)):
                    sums.update((s, k, 0) for s, k, unsure in zip(found.shapes, found.labels.tolist(), found.open.tolist()) if not unsure)
                    for name, pairs in (("next to", found.next_to), ("alike", found.alike)):
                        sums.update((name, *p) for p in found.labels[pairs[~found.open[pairs].any(1)]].tolist())
        keys = list(sums)
        yield pa.record_batch([pa.array([str(k[0]) for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int64()), pa.array([k[2] for k in keys], pa.int64()), pa.array(list(sums.values()), pa.int64())], ["what", "a", "b", "n"])

    rows = docs.select("text").mapInArrow(count, "what string, a long, b long, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()
    size = len(KINDS) + 1
    shapes: dict[str, np.ndarray] = {}
    pairs = {name: np.zeros((size, size)) for name in ("next to", "alike")}
    for r in rows:
        if r["what"] in pairs:
            pairs[r["what"]][r["a"], r["b"]] += r["n"]
        else:
            shapes.setdefault(r["what"], np.zeros(size))[r["a"]] += r["n"]
    every = sum(shapes.values(), np.zeros(size))
    every = 0.99 * every / max(every.sum(), 1) + 0.01 / size
    every /= every.sum()

    n = pairs["next to"] + pairs["next to"].T
    n /= max(n.sum(), 1)
    chance = n.sum(0)[:, None] * n.sum(1)[None, :]
    next_to = UNSEEN + (1 - UNSEEN) * np.divide(n, chance, out=np.ones_like(n), where=chance > 0)  # how much more often two labels meet than by chance

    matched = pairs["alike"][1:, 1:]
    differ = DOUBT + (1 - DOUBT) * (1 - np.trace(matched) / matched.sum() if matched.any() else 0)
    alike = differ + (1 - differ) * np.diag(1 / every)
    none = np.eye(size)[0]
    return Potentials({k: (1 - UNSEEN) * v / v.sum() + UNSEEN * every for k, v in shapes.items()}, (1 - UNSEEN) * none + UNSEEN * every, next_to, alike)


def infer(found: Chain, potentials: Potentials) -> np.ndarray:
    """Most likely label of each variable once the messages settle, 0 where none is more likely than not.

    A label moves one link a pass, so there are passes enough for the longest way.
    """
    size = len(KINDS) + 1
    own = np.array([potentials.shapes.get(s, potentials.new_shape) for s in found.shapes]) * found.possible
    own /= own.sum(1, keepdims=True)
    known = ~found.open
    own[known] = np.eye(size)[found.labels[known]]
    pairs = np.concatenate([found.next_to, found.alike])
    tables = np.concatenate([np.repeat(potentials.next_to[None], len(found.next_to), 0), np.repeat(potentials.alike[None], len(found.alike), 0)])
    source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    tables, back = np.concatenate([tables, tables]), np.roll(np.arange(2 * len(pairs)), len(pairs))
    sent = np.full((len(source), size), 1 / size)
    belief = own
    for _ in range(len(own) + 20 if len(pairs) else 0):
        logs = np.log(sent + 1e-30)
        gathered = np.log(own + 1e-30)
        np.add.at(gathered, target, logs)
        gathered[known] = np.log(own[known] + 1e-30)  # many messages do not outvote what is known
        out = gathered[source] - logs[back]
        out = np.exp(out - out.max(1, keepdims=True))
        new = np.einsum("ei,eij->ej", out, tables)
        new /= new.sum(1, keepdims=True)
        done = np.abs(new - sent).max() < 1e-4
        sent = (sent + new) / 2
        belief = np.exp(gathered - gathered.max(1, keepdims=True))
        if done:
            break
    belief = belief / belief.sum(1, keepdims=True)
    best = belief.argmax(1)
    return np.where(belief.max(1) > 0.5, best, 0)


def added_spans(text: str, spans: list[Span], potentials: Potentials) -> list[Span]:
    """What the field finds besides the given spans; neighbours of one kind form one span."""
    found = chain(text, spans)
    if found is None or not found.open.any():
        return []
    labels, out = infer(found, potentials), []
    joined = {b: a for a, b in found.next_to.tolist()}
    for i in np.flatnonzero((labels > 0) & (found.labels == 0)).tolist():
        kind, (start, end) = int(labels[i]) - 1, found.places[i]
        before = joined.get(i)
        if out and before is not None and out[-1][0] == kind and out[-1][2] == found.places[before][1]:
            start = out.pop()[1]
        out.append((kind, start, end))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: pattern matches by kind, a SHA-256 of their list, and all spans as ``kind:start:end``."""
    potentials = learn(docs)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, spans = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                base = pattern_spans(text)
                counts.append([sum(kind == k for kind, _, _ in base) for k in range(len(KINDS))])
                hashes.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                spans.append(_listed(base + added_spans(text, base, potentials)))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.record_batch([batch["doc_id"], *columns, pa.array(hashes, pa.string()), pa.array(spans, pa.string())], ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(report, schema)
