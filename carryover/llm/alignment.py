"""Align the tokens that two tokenizers make of the same texts.

Both cut a text into tokens that end at certain bytes. Most tokens of one end
where one of the other ends, so the two lists of ends agree for long stretches
once one is shifted. Such a stretch is skipped in growing steps; only where the
lists disagree are tokens compared one by one, up to the next common end, which
also gives the new shift.

Tokens of the two that share a byte are linked. Both tokenizers end a token
before every space that follows a word, so what a word's tokens look like does
not depend on its neighbours: all words that a task has not met yet are aligned
in one go, and a text is put together from its words.

Over all texts, a pair of tokens counts the documents that link it, which tells
how the vocabularies correspond. The counts are kept as sorted files that
workers look things up in.

A text has no tokens if it is null or empty, or if a tokenizer's tokens don't
give its bytes back. Rows without an id are aligned and counted as any other.
Each of several rows with one id counts as a document.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers.pre_tokenizers import ByteLevel

from carryover.llm.arrays import slices
from carryover.llm.sorted_files import mounted_dir, write_sorted
from carryover.llm.staging import new_run_dir, staged

REMEMBERED = 96 << 20  # bytes of remembered words and their tokens
# How the byte-level tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES, _SPACED = re.compile(r"(?:^|\s) "), re.compile(r"(?<=\S) ")


def _byte_level(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each token whose characters stand for single bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(byte) == set(ByteLevel.alphabet())
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return out


def _piece(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


class Vocabulary:
    """Tokens as bytes, their lengths, and their ids as text with what follows them in a listing of groups."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])
        self.within = np.array([f"{i}," for i in range(len(tokens))], object)
        self.last = np.array([f"{i}{last}" for i in range(len(tokens))], object)

    def gives(self, ids: list[int], text: bytes) -> bool:
        return b"".join([self.tokens[i] for i in ids]) == text


class Aligner:
    """A byte-level tokenizer, one of pieces, and the words that they have been aligned for so far."""

    def __init__(self, byte_level_file: str, piece_file: str):
        with open(byte_level_file) as file:
            model = json.load(file)["model"]
        left = _byte_level(model["vocab"])
        ranks = {token: i for i, token in enumerate(left) if i < 256 + len(model["merges"])}
        self.left = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [(self.right.id_to_piece(i), self.right.is_byte(i)) for i in range(self.right.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p, _ in pieces):
            raise ValueError(f"{piece_file} has pieces of several words; words cannot be aligned apart")
        self.a, self.b = Vocabulary(left, "|"), Vocabulary([_piece(*p) for p in pieces], ";")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((0, 4), np.int64)  # per word: tokens of either side, groups, links
        self.links, self.held = np.empty(0, np.int64), 0

    def learn(self, words: list[str]) -> None:
        """Align new words, each with a space before it. One whose tokens don't give it back gets the number -1."""
        left = [self.left.encode_ordinary(" " + w) for w in words]
        # the library takes an empty text for nothing, but here it stands for a last space
        right = [ids if word else [self.right.piece_to_id("▁")] for word, ids in zip(words, self.right.encode(words, num_threads=1))]
        whole = [(" " + w).encode() for w in words]
        everything = b"".join(whole)
        if not all(v.gives(chain.from_iterable(ids), everything) for v, ids in ((self.a, left), (self.b, right))):
            good = [self.a.gives(a, w) and self.b.gives(b, w) for a, b, w in zip(left, right, whole)]
            self.number |= {w: -1 for w, g in zip(words, good) if not g}
            words, left, right = ([x for x, g in zip(rows, good) if g] for rows in (words, left, right))
        self.number |= zip(words, range(len(self.groups), len(self.groups) + len(words)))

        sides = []
        for vocabulary, rows in ((self.a, left), (self.b, right)):
            ids, n = np.fromiter(chain.from_iterable(rows), np.int64), np.fromiter(map(len, rows), np.int64, len(rows))
            sides.append((ids, n, np.cumsum(vocabulary.lengths[ids]).tolist()))
        (a, n_a, ends_a), (b, n_b, ends_b) = sides
        link_a, link_b, begins_a, begins_b = align(ends_a, ends_b)
        word = np.repeat(np.arange(len(words)), n_a)
        order = np.argsort(link_a, kind="stable")
        self.links = np.append(self.links, a[link_a[order]] * len(self.b.tokens) + b[link_b[order]])
        counts = [n_a, n_b, np.bincount(word[begins_a], minlength=len(words)), np.bincount(word[link_a], minlength=len(words))]
        self.counts = np.append(self.counts, np.stack(counts, 1), 0)
        self.starts = np.append(0, np.cumsum(self.counts[:, 3]))
        self._list_groups(a, b, begins_a, begins_b, np.cumsum(n_a + n_b).tolist())
        self.held += sum(map(len, everything.split())) + 200 * len(words) + 16 * (len(a) + len(b))

    def _list_groups(self, a: np.ndarray, b: np.ndarray, begins_a: np.ndarray, begins_b: np.ndarray, ends: list[int]) -> None:
        """Write down each word's groups, ``a1,a2|b1;a3|b2,b3;``: a group's tokens of one side, then those of the other."""
        group_a, group_b = np.cumsum(begins_a), np.cumsum(begins_b)
        out = np.empty(len(a) + len(b), object)
        for ids, begins, before, vocabulary in (
            (a, begins_a, np.searchsorted(group_b, group_a), self.a),
            (b, begins_b, np.searchsorted(group_a, group_b, "right"), self.b),
        ):
            out[np.arange(len(ids)) + before] = np.where(np.append(begins[1:], True)[: len(ids)], vocabulary.last[ids], vocabulary.within[ids])
        tokens = out.tolist()
        self.groups += ["".join(tokens[x:y]) for x, y in zip([0, *ends], ends)]

    def words_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's words; none if one of them doesn't come back as it was."""
        rows = [(_SPACED.split(t) if _SPACES.search(t) else t.split(" ")) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.forget()
        if new := {w for row in rows for w in row if w not in self.number}:
            self.learn(list(new))
        numbers = [np.fromiter(map(self.number.__getitem__, row), np.int64, len(row)) for row in rows]
        return [x if x.min(initial=0) >= 0 else x[:0] for x in numbers]


@lru_cache(1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens that end at ``a`` and at ``b``, both ascending up to the same last end.

    Returns the linked tokens of either side, and which tokens of either side begin a group.
    """
    i = j = 0
    n = len(a)
    runs, links_a, links_b = [], [], []
    while i < n:
        start, step = i, 1
        while i < n and a[i : i + step] == b[j : j + step]:  # one-to-one at this shift: look twice as far ahead
            i, j, step = i + step, j + step, step * 2
        while step > 1 and i < n:  # somewhere in this step the ends part
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i > start:
            runs.append((start, j - i, min(i, n) - start))
        if i >= n:
            break
        x, y = a[i], b[j]
        while True:  # tokens overlap until both end together
            links_a.append(i)
            links_b.append(j)
            if x < y:
                i += 1
                x = a[i]
            elif y < x:
                j += 1
                y = b[j]
            else:
                break
        i, j = i + 1, j + 1
    starts, shifts, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    single = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    irregular_a, irregular_b = np.array(links_a, np.int64), np.array(links_b, np.int64)
    # a group's first link has a token on both sides that no earlier link of the same group has
    begins_a, begins_b = np.ones(n, bool), np.ones(len(b), bool)
    goes_on = (irregular_a[1:] == irregular_a[:-1]) | (irregular_b[1:] == irregular_b[:-1])
    begins_a[irregular_a[1:][goes_on]] = False
    begins_b[irregular_b[1:][goes_on]] = False
    first = np.flatnonzero(np.append(True, ~goes_on)) if len(irregular_a) else np.empty(0, np.int64)
    begins_a[irregular_a[first]] = True
    begins_b[irregular_b[first]] = True
    return np.append(single, irregular_a), np.append(single + np.repeat(shifts, lengths), irregular_b), begins_a, begins_b


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row: counts of tokens, groups and links, the hash of its groups, its different pairs of linked tokens and how often it has each.

    A pair is one number: the first token's id times the size of the second
    vocabulary, plus the second token's id.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level_file, piece_file)
        for batch in slices(batches):
            texts = both.words_of(batch["text"].to_pylist())
            words, n = np.concatenate(texts), np.array([len(x) for x in texts])
            row = np.repeat(np.arange(len(texts)), n)
            counts = np.stack([np.bincount(row, x, len(texts)) for x in both.counts[words].T]).astype(np.int64)
            listed = ["".join(map(both.groups.__getitem__, x.tolist()))[:-1] for x in texts]
            hashes = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in listed]
            links = both.counts[words, 3]
            at = np.repeat(both.starts[words] - np.cumsum(links) + links, links) + np.arange(links.sum())
            size = len(both.a.tokens) * len(both.b.tokens)
            pairs, times = np.unique(np.repeat(row, links) * size + both.links[at], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * size).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, x) for x in (pairs % size, times.astype(np.int32))]
            yield pa.record_batch([batch["doc_id"], *[pa.array(x) for x in counts], pa.array(hashes, pa.string()), *lists], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``pair``; ``count``, the texts that link its tokens; ``best``, 1 if no other pair of its first token counts more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    of_first = Window.partitionBy(F.floor(F.col("pair") / second_size))  # at most one row for each token of the other side
    return counts.withColumn("best", (F.col("count") == F.max("count").over(of_first)).cast("int"))


def alignment_report(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row: tokens by either tokenizer, groups, links, and how common its links are in all ``docs``.

    ``n_best`` counts links whose pair is the most common one of its first
    token, ties included; ``count_sum`` adds up the counts of all links.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "aligned")
    align_texts(docs, byte_level_file, piece_file).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    second_size = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    known = write_sorted(staged(pair_counts(aligned, second_size)), "pair", {"count": "<i8", "best": "<i8"}, mounted_dir(spark, "token-pairs"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch["pairs"], batch["times"].flatten().to_numpy()
            row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
            found = known.look_up(pairs.flatten().to_numpy())
            sums = np.zeros((2, len(pairs)), np.int64)
            for total, name in zip(sums, ("best", "count")):
                np.add.at(total, row, found[name] * times)
            yield pa.record_batch([*[batch[c] for c in kept], *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return aligned.mapInArrow(look_up, schema)
