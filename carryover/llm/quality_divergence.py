"""Keep documents whose characters and common words are spread as in their language.

References are counted over all documents of a language: how often each class
of characters occurs, and each word that makes up a set share of all words. A
document fails when its own spread is too far off by Jensen-Shannon distance.
Short texts vary by chance, so each test asks for a minimum length. Documents
with very few words or mostly repeated phrases fail beforehand.

A null text has no words and fails. A null language is one of its own. Rows are
judged one by one, also when they repeat an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import Words, is_space, mixed, slices, text_bytes, words_of

SYMBOLS = b"#*$%&|<>"
CLASSES = 7


def _classes() -> np.ndarray:
    """Class of each byte: lower case, upper case, digit, space, symbol, other punctuation, beyond ASCII."""
    table = np.full(256, 5)
    table[ord("a") : ord("z") + 1], table[ord("A") : ord("Z") + 1], table[ord("0") : ord("9") + 1] = 0, 1, 2
    table[is_space(np.arange(256))], table[list(SYMBOLS)], table[192:] = 3, 4, 6
    table[128:192] = CLASSES  # later bytes of a character are left out
    return table


class Reference(NamedTuple):
    words: np.ndarray  # hashes of the common words, ascending
    word_counts: np.ndarray  # their counts, and last that of all other words
    class_counts: np.ndarray


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts from the reference."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(-1)

    return np.sqrt(np.clip(entropy(middle) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _class_counts(texts: pa.Array) -> np.ndarray:
    data, where = text_bytes(texts)
    classes = _classes().astype(np.uint8)[data]
    return np.array([np.bincount(classes[a:b], minlength=CLASSES + 1)[:CLASSES] for a, b in zip(where[:-1], where[1:])])


def _word_counts(words: Words, common: np.ndarray) -> np.ndarray:
    """Per row, how often each common word occurs, and last all others."""
    at = np.searchsorted(common, words.hashes)
    known = np.append(common, np.uint64(0))[at] == words.hashes
    at = np.where(known & (at < len(common)), at, len(common))
    rows, width = len(words.first) - 1, len(common) + 1
    return np.bincount(words.rows() * width + at, minlength=rows * width).reshape(rows, width)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, np.ndarray, pa.RecordBatch]]:
    for batch in slices(batches):
        languages = np.array([repr(x) for x in batch["lang"].to_pylist()])
        for name in np.unique(languages):
            rows = np.flatnonzero(languages == name)
            yield batch["lang"][int(rows[0])].as_py(), rows, batch.take(pa.array(rows))


def references(docs: DataFrame, share: float = 0.005) -> dict[str | None, Reference]:
    """Count the reference of each language over all documents.

    Common are words that make up ``share`` of a language's words. Such a word
    must have a fair share somewhere, so the first pass sends on only words
    with a quarter of it in some slice of the data; at most ``4 / (3 * share)``
    of a language can then still be common, and the second pass counts those.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, rows in _by_language(batches):
            words, counts = np.unique(words_of(rows["text"], False).hashes, return_counts=True)
            often = counts >= share / 4 * counts.sum()
            found = pa.array(words[often].view(np.int64)).to_pylist() + [None]  # null: all words
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array([*counts[often], counts.sum()], pa.int64())], ["lang", "word", "n"])

    texts = docs.select("lang", "text")
    sums = texts.mapInArrow(candidates, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    totals = sums.where("word is null").select(F.col("lang").alias("of"), F.col("n").alias("total"))
    common: dict[str | None, np.ndarray] = {r["lang"]: np.empty(0, np.uint64) for r in totals.select(F.col("of").alias("lang")).collect()}
    kept = sums.join(totals, F.col("lang").eqNullSafe(F.col("of"))).where(F.col("word").isNotNull() & (F.col("n") >= 0.75 * share * F.col("total")))
    rows = kept.select("lang", "word").collect()
    for lang in common:
        common[lang] = np.sort(np.array([r["word"] for r in rows if r["lang"] == lang], np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, rows in _by_language(batches):
            words = _word_counts(words_of(rows["text"], False), common[lang]).sum(0)
            counts = [*_class_counts(rows["text"]).sum(0), *words]
            yield pa.record_batch([pa.array([lang], pa.string()), pa.array([counts], pa.list_(pa.int64()))], ["lang", "counts"])

    counted = texts.mapInArrow(count, "lang string, counts array<long>").select("lang", F.posexplode("counts"))
    counts = {(r["lang"], r["pos"]): r["n"] for r in counted.groupBy("lang", "pos").agg(F.sum("col").alias("n")).collect()}
    found = {}
    for lang, words in common.items():
        n = np.array([counts[lang, i] for i in range(CLASSES + len(words) + 1)])
        own = n[CLASSES:-1] >= share * n[CLASSES:].sum()
        rest = n[CLASSES:].sum() - n[CLASSES:-1][own].sum()
        found[lang] = Reference(words[own], np.append(n[CLASSES:-1][own], rest), n[:CLASSES])
    return found


def _repeated_words(words: Words) -> np.ndarray:
    """Per row, the words that lie in a run of three found more than once in the row."""
    rows, n = words.rows(), len(words.hashes)
    if n < 3:
        return np.zeros(len(words.first) - 1, np.int64)
    h = words.hashes
    runs = mixed(mixed(mixed(h[:-2] + rows[:-2].astype(np.uint64)) + h[1:-1]) + h[2:])
    whole = np.flatnonzero(rows[:-2] == rows[2:])
    order = whole[np.argsort(runs[whole])]
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = again.copy()
    inside[1:] |= again[:-1]
    inside[2:] |= again[:-2]
    return np.bincount(rows[inside], minlength=len(words.first) - 1)


def judge(
    docs: DataFrame, share: float = 0.005, most_class: float = 0.25, most_word: float = 0.3, min_chars: int = 200, min_words: int = 100
) -> DataFrame:
    """Per row: counts, both distances, and whether it stays.

    ``most_class`` and ``most_word`` are the largest distances allowed for
    character classes and common words; the tests apply from ``min_chars``
    characters and ``min_words`` words on.
    """
    known = references(docs, share)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, batch in _by_language(batches):
            words = words_of(batch["text"], False)
            data, where = text_bytes(batch["text"])
            n_words, repeated = np.diff(words.first), _repeated_words(words)
            classes = _class_counts(batch["text"])
            lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(where[:-1], where[1:])]
            again = np.array([len(x) - len(set(x)) for x in lines])
            by_class = distance(classes, known[lang].class_counts)
            by_word = distance(_word_counts(words, known[lang].words), known[lang].word_counts)
            failed = (n_words < 50) | (100 * repeated > 50 * n_words)
            far = (by_class > most_class) & (classes.sum(1) >= min_chars) | (by_word > most_word) & (n_words >= min_words)
            columns = [n_words, classes.sum(1) - classes[:, 3], classes[:, 4], again, repeated]
            yield pa.record_batch(
                [batch["doc_id"], *[pa.array(x, pa.int64()) for x in columns], pa.array(failed), pa.array(~failed & ~far), pa.array(by_class), pa.array(by_word)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"],
            )

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, class_distance double, word_distance double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").mapInArrow(report, schema)
