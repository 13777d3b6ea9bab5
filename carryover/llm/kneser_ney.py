"""Score texts with an interpolated modified Kneser-Ney model of three words.

Spark counts the words of the texts learnt from. Their numbers, sorted by hash,
lie in the shared checkpoint folder, where every worker maps them into memory.
Then each slice of text sends its runs of three words, in packed blocks, to the
places where they are counted. Each block is answered in its own order, so an
answer needs no keys and takes about a byte a run; no model of all runs is
stored. Last, slices and answers are joined and the texts scored.

All runs around one middle word are counted together: those that begin with the
same two words, for the chance of the last word there, and those that end with
the same two, for how many different words come before them. Runs around
frequent words are spread over many places, once for each of the two counts.

Words are lower-cased in A-Z; each text ends with an end mark, which also
stands twice before its first word. Every training word has a place of its own;
unseen words share one.

A null text has only its end mark. Rows without an id are learnt from. Repeated
rows count as often as they occur.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import mixed, slices, words_of
from carryover.llm.staging import new_run_dir

END = np.int64(0x5E17D0FE)
SHARD_TOKENS = 1_000_000
SLICE_BYTES = 8 << 20  # text whose words or runs are counted together before they are sent on
LOW = 0xFFFFFFFF  # the second of two numbers in one integer
PARTS = "first long, last long, rows long, path string"


class Part(NamedTuple):
    """One file of a sorted table: its first and last key, its rows, and where the file lies."""

    first: int
    last: int
    rows: int
    path: str


def _shared_folder(spark) -> str:
    where = urlparse(new_run_dir(spark, "language-model"))
    if where.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory, so spark.checkpoint.dir must be mounted as a folder, not {where.scheme}://")
    os.makedirs(where.path)
    return where.path


def _save(folder: str, columns: dict[str, np.ndarray]) -> str:
    """Write columns to a file name of their own, so that a repeated task never touches another's file."""
    path = os.path.join(folder, uuid.uuid4().hex)
    for name, values in columns.items():
        np.save(f"{path}.{name}.npy", values)
    return path


def _small(values: np.ndarray) -> np.ndarray:
    """The same counts in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


@lru_cache(16384)
def _mapped(path: str, name: str) -> np.ndarray:
    return np.load(f"{path}.{name}.npy", mmap_mode="r")


def _find(path: str, name: str, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted keys a file's sorted column holds, and where."""
    known = _mapped(path, name)
    at = np.searchsorted(known, wanted)
    inside = np.flatnonzero(at < len(known))
    here = inside[known[at[inside]] == wanted[inside]]
    return here, at[here]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and end marks of all texts, and the row of each."""
    words = words_of(texts)
    rows = np.arange(len(texts))
    return np.insert(words.hashes.view(np.int64), words.first[1:], END), np.insert(words.rows(), words.first[1:], rows)


def _gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    found = list(batches)
    return pa.Table.from_batches(found) if found else None


class Vocabulary(NamedTuple):
    """All training words in files sorted by hash. Number 0 stands for unseen words, small ones for frequent words, which pack well."""

    parts: list[Part]
    often: np.ndarray  # per file, how many of its words are frequent

    def frequent(self, numbers: np.ndarray) -> np.ndarray:
        """Whether runs around a word are too many for one place. Unseen words share a number, so they count as frequent."""
        if not self.parts:
            return np.ones(len(numbers), bool)
        return (numbers - 1) // len(self.parts) < self.often[(numbers - 1) % len(self.parts)]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and number of each word."""
        own, back = np.unique(hashes, return_inverse=True)
        counts, numbers = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        for i, part in enumerate(self.parts, 1):
            a, b = np.searchsorted(own, part.first), np.searchsorted(own, part.last, "right")
            if a < b:
                here, at = _find(part.path, "word", own[a:b])
                counts[a + here] = _mapped(part.path, "count")[at]
                numbers[a + here] = _mapped(part.path, "rank")[at].astype(np.int64) * len(self.parts) + i
        return counts[back], numbers[back]


def count_words(train: DataFrame, folder: str) -> tuple[Vocabulary, int, int]:
    """The vocabulary, all tokens, and distinct words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            words, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(n)], ["word", "n"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if table := _gathered(batches):
            words, n = table["word"].to_numpy(), table["n"].to_numpy()
            rank = np.empty(len(n), np.int64)
            rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
            path = _save(folder, {"word": words, "count": _small(n), "rank": _small(rank)})
            yield pa.RecordBatch.from_pylist([{"first": words[0], "last": words[-1], "rows": len(words), "path": path, "tokens": int(n.sum()), "often": int((n > SHARD_TOKENS // 4).sum())}])

    counts = train.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    written = counts.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(write, PARTS + ", tokens long, often long")
    rows = sorted(written.collect(), key=itemgetter("first"))  # one row per file
    if max((r["rows"] for r in rows), default=0) * len(rows) >= 1 << 31:
        raise ValueError("more than two billion different words")
    parts = [Part(r["first"], r["last"], r["rows"], r["path"]) for r in rows]
    return Vocabulary(parts, np.array([r["often"] for r in rows])), sum(r["tokens"] for r in rows), sum(r["rows"] for r in rows)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64) + np.uint64(1)) % np.uint64(shards)).astype(np.min_scalar_type(shards))


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key and where it stands."""
    order = np.argsort(keys, kind="stable")
    starts = _starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def _numbered(starts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the number of its group, from where groups start."""
    return np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))


def _order(pairs: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Order by pair, then by last word. Two sorts of plain integers are much faster than one by two keys."""
    order = np.argsort(pairs)
    return order[np.argsort(_numbered(_starts(pairs[order]), len(order)) << 32 | last[order])]


def _packed(table: np.ndarray) -> bytes:
    """Rows of whole numbers in the narrowest type, byte by byte, compressed; the first byte tells the width."""
    low, high = int(table.min()), int(table.max())
    width = next(w for w in (1, 2, 4, 8) if -(1 << 8 * w - 1) <= low and high < 1 << 8 * w - 1)
    planes = table.astype(f"<i{width}").view(np.uint8).reshape(*table.shape, width).transpose(0, 2, 1)
    return bytes([width]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(block: bytes, rows: int, columns: int) -> np.ndarray:
    width = block[0]
    planes = np.frombuffer(pa.decompress(memoryview(block)[1:], rows * columns * width, codec="zstd"), np.uint8).reshape(rows, width, columns)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(f"<i{width}")[..., 0].astype(np.int64)


class Runs(NamedTuple):
    """Different runs of three words in order: the middle and first word (two numbers in one integer), the last word, and how often each is learnt."""

    pairs: np.ndarray
    last: np.ndarray
    counts: np.ndarray

    def ending(self) -> np.ndarray:
        """The middle and last word in one integer."""
        return self.pairs >> 32 << 32 | self.last

    def packed(self) -> bytes:
        steps = [np.diff(x, prepend=0) for x in (self.pairs >> 32, self.pairs & LOW)]
        return _packed(np.stack([*steps, self.last, self.counts]))


def _unpacked_runs(block: bytes, n: int) -> Runs:
    middle, first, last, counts = _unpacked(block, 4, n)
    return Runs(np.cumsum(middle) << 32 | np.cumsum(first), last, counts)


def _runs(words: np.ndarray, sizes: np.ndarray, learnt: np.ndarray) -> tuple[Runs, np.ndarray]:
    """The runs of texts with so many tokens each, and for each token the run that it ends."""
    end = words[-1]
    middle = np.append(end, words[:-1])
    first = np.append(end, middle[:-1])
    first[np.cumsum(sizes) - sizes] = end  # nothing of the text before is seen
    pairs = middle << 32 | first
    order = _order(pairs, words)
    starts = _starts(pairs[order], words[order])
    run = np.empty(len(words), np.int64)
    run[order] = _numbered(starts, len(words))
    counts = np.bincount(run[np.repeat(learnt, sizes)], minlength=len(starts))
    return Runs(pairs[order[starts]], words[order[starts]], counts), run


def _summed(found: list[Runs]) -> Runs:
    """Learnt runs of several blocks with their counts together."""
    pairs, last, counts = (np.concatenate(x) for x in zip(*found))
    pairs, last, counts = (x[counts > 0] for x in (pairs, last, counts))
    order = _order(pairs, last)
    pairs, last, counts = pairs[order], last[order], counts[order]
    starts = _starts(pairs, last)
    return Runs(pairs[starts], last[starts], np.add.reduceat(counts, starts) if len(starts) else counts)


def _places(runs: Runs, vocabulary: Vocabulary, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where runs are counted: those with one middle word together, but with a frequent one by its first and again by its last two words.

    A place is three times a shard plus 0 for whole middle words, 1 for first and 2 for last pairs.
    """
    frequent = vocabulary.frequent(runs.pairs >> 32)
    whole, apart = np.flatnonzero(~frequent), np.flatnonzero(frequent)
    for kind, at, keys in ((0, whole, runs.pairs[whole] >> 32), (1, apart, runs.pairs[apart]), (2, apart, runs.ending()[apart])):
        for shard, here in _groups(_shard(keys, shards)):
            yield 3 * shard + kind, at[here]


# What is answered for a run at each kind of place: its count, the sum of all counts after its first pair and how many of these
# are 1, 2 and more; and how many different words come before its last pair.
ANSWERS = (slice(0, 6), slice(0, 5), slice(5, 6))


def _how_often(counts: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Per group of counts: their sum, and how many are 1, 2, and more."""
    return [np.add.reduceat(x.astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)]


class Table:
    """Values by sorted key; 0 for keys that are missing."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.values = [np.append(x, 0) for x in values]

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Where the wanted keys stand, and their values."""
        at = np.searchsorted(self.keys, wanted)
        at = np.where(self.keys[at] == wanted, at, len(self.keys) - 1)
        return at, [x[at] for x in self.values]


class Counts:
    """All learnt runs of one place."""

    def __init__(self, runs: Runs):
        starts = _starts(runs.pairs)
        self.counts = runs.counts
        self.endings, self.kinds = np.unique(runs.ending(), return_counts=True)
        self.by_pair = Table(runs.pairs[starts], *_how_often(runs.counts, starts))
        self.by_run = Table(_numbered(starts, len(runs.pairs)) << 32 | runs.last, runs.counts)
        self.by_ending = Table(self.endings, self.kinds)

    def answers(self, asked: Runs, kind: int) -> np.ndarray:
        out = []
        if kind != 2:
            pair, after = self.by_pair.look_up(asked.pairs)
            out += [*self.by_run.look_up(pair << 32 | asked.last)[1], *after]
        if kind != 1:
            out += self.by_ending.look_up(asked.ending())[1]
        return np.stack(out)

    def of_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Single words, and for each: different runs it is the middle of, how many last pairs have 1, 2 and more of these, and different words before it."""
        starts = _starts(self.endings >> 32)
        last, before = np.unique(self.endings & LOW, return_counts=True)
        words = np.union1d(self.endings[starts] >> 32, last)
        sums = np.zeros((5, len(words)), np.int64)
        sums[:4, np.searchsorted(words, self.endings[starts] >> 32)] = _how_often(self.kinds, starts)
        sums[4, np.searchsorted(words, last)] = before
        return words, sums


def _one_to_four(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from the number of counts 1 to 4."""
    n = n.astype(float)
    if not n.all():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *np.clip([i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)], 0.05, [0.95, 1.9, 2.9])])


def _lowered(counts: np.ndarray, total: np.ndarray, often: np.ndarray, discounts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted share of each count in its total, with what was taken off given to the lower order; that alone where nothing was seen."""
    share = counts - discounts[np.minimum(counts, 3)] + (discounts[1:] @ often) * lower
    return np.where(total > 0, share / np.maximum(total, 1), lower)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared folder, packed, and go on from there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SLICE = "slice string, doc_id array<long>, held_out array<boolean>, n_tokens array<long>, n_known array<long>, base_score array<double>, words binary"
ANSWER = "slice string, place long, rows long, block binary, often array<long>"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
LISTED = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]


class Model(NamedTuple):
    """The words of the texts learnt from. Their runs are counted together with the texts to score, which ask only for what they need."""

    docs: DataFrame
    folder: str
    vocabulary: Vocabulary
    tokens: int
    distinct: int

    def log10(self, texts: pa.Array) -> list[np.ndarray]:
        """Log probability of each token, text by text. Every call counts the runs anew, so score many texts at once."""
        new = self.docs.sparkSession.createDataFrame(list(enumerate(texts.to_pylist())), "doc_id long, text string")
        learnt = self.docs.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(False).alias("held_out"))
        found = self.score(learnt.union(new.select("doc_id", "text", F.lit(True))), each_token=True).where("held_out")
        return [np.array(r["logs"]) for r in found.orderBy("doc_id").collect()]

    def score(self, docs: DataFrame, each_token: bool = False) -> DataFrame:
        """Score all rows of ``docs``, which hold the texts learnt from and those ``held_out``."""
        vocabulary, tokens, distinct, folder = self.vocabulary, self.tokens, self.distinct, self.folder

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most=SLICE_BYTES):
                hashes, rows = _tokens(batch["text"])
                counts, words = vocabulary.look_up(hashes)
                n = batch.num_rows
                sums = [np.bincount(rows, minlength=n), np.bincount(rows[counts > 0], minlength=n), np.bincount(rows, np.log10((counts + 1) / (tokens + distinct + 1)), n)]
                lists = [pa.array([x], pa.list_(t)) for x, t in zip([batch["doc_id"], batch["held_out"], *sums], [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64()])]
                yield pa.record_batch([pa.array([uuid.uuid4().hex]), *lists, pa.array([_packed(words[None])])], ["slice", *LISTED, "words"])

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
                runs, _ = _runs_of(row)
                for place, at in _places(runs, vocabulary, shards):
                    block = Runs(*[x[at] for x in runs]).packed()
                    yield pa.record_batch([row["slice"], pa.array([place]), pa.array([len(at)]), pa.array([block])], ["slice", "place", "rows", "block"])

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Answer each block, and pass on what a place tells about single words and discounts."""
            names = ["slice", "place", "rows", "block", "often"]
            types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            arriving = ([x.as_py() for x in row] for batch in batches for row in zip(*batch.columns))
            for place, group in groupby(arriving, itemgetter(1)):
                kind, blocks, found, waiting = place % 3, [], [], 0
                for name, _, rows, block in group:
                    blocks.append((name, rows, block))
                    found.append(_unpacked_runs(block, rows))
                    waiting += rows
                    if waiting > SHARD_TOKENS:  # copies from many slices never pile up
                        found, waiting = [_summed(found)], 0
                counts = Counts(_summed(found))
                del found
                for name, rows, block in blocks:
                    packed = _packed(counts.answers(_unpacked_runs(block, rows), kind))
                    yield pa.record_batch([pa.array([x], t) for x, t in zip((name, place, rows, packed, None), types)], names)
                often = [*(_one_to_four(counts.counts) if kind != 2 else [0] * 4), *(_one_to_four(counts.kinds) if kind != 1 else [0] * 4)]
                often.append(len(counts.kinds) if kind != 1 else 0)
                yield pa.record_batch([pa.array([x], t) for x, t in zip((None, None, None, None, often), types)], names)
                if kind != 1:
                    words, sums = counts.of_words()
                    for part, at in _groups(words % word_parts):
                        packed = _packed(np.stack([np.diff(words[at] // word_parts, prepend=0), *sums[:, at]]))
                        yield pa.record_batch([pa.array([x], t) for x, t in zip((None, part, len(at), packed, None), types)], names)
                del counts, blocks  # make room for the next place

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Write the sums of single words; a word's number tells its file and its place there."""
            arriving = ([x.as_py() for x in row] for batch in batches for row in zip(*batch.columns))
            for part, group in groupby(arriving, itemgetter(0)):
                sums = np.zeros((5, 0), np.int64)
                for _, rows, block in group:
                    steps, *values = _unpacked(block, 6, rows)
                    at = np.cumsum(steps)
                    if at[-1] >= sums.shape[1]:
                        sums = np.pad(sums, ((0, 0), (0, int(at[-1]) + 1 + sums.shape[1] // 4 - sums.shape[1])))
                    sums[:, at] += values
                path = _save(folder, {str(i): _small(x) for i, x in enumerate(sums)})
                yield pa.record_batch([pa.array([part]), pa.array([path]), pa.array([_one_to_four(sums[4]) + [int((sums[4] > 2).sum())]])], ["part", "path", "often"])

        numbered = _written(docs.select("doc_id", "held_out", "text").mapInArrow(number, SLICE), "numbered-texts")
        shards = max(1, -(-tokens // SHARD_TOKENS), numbered.count())  # the texts to score may be far more than those learnt from
        word_parts = -(-shards // 4)
        asked = numbered.mapInArrow(ask, "slice string, place long, rows long, block binary")
        answers = _written(asked.repartition(shards, "place").sortWithinPartitions("place").mapInArrow(answer, ANSWER), "run-counts")
        often = np.array([r["often"] for r in answers.where("often is not null").select("often").collect()], np.int64).reshape(-1, 9).sum(0)  # one row per place
        sums = answers.where("slice is null and block is not null").select("place", "rows", "block")
        files = sums.repartition(word_parts, "place").sortWithinPartitions("place").mapInArrow(add_up, "part long, path string, often array<long>").collect()
        paths = {r["part"]: r["path"] for r in files}
        before = np.array([r["often"] for r in files], np.int64).reshape(-1, 5).sum(0)
        upper, middle, lowest = _discounts(often[:4]), _discounts(often[4:8]), _discounts(before[:4])
        pairs = max(1, int(often[8]))
        shared = float(lowest[1:] @ before[[0, 1, 4]]) / pairs / (distinct + 1)  # unseen words count as one more

        def of_words(words: np.ndarray) -> np.ndarray:
            out = np.zeros((5, len(words)), np.int64)
            for part, at in _groups(words % word_parts):
                if part in paths:
                    there = words[at] // word_parts
                    for i in range(5):
                        known = _mapped(paths[part], str(i))
                        inside = there < len(known)
                        out[i, at[inside]] = known[there[inside]]
            return out

        def finish(texts: pa.Table, answered: pa.Table) -> pa.Table:
            runs, run = _runs_of(texts)
            blocks = dict(zip(answered["place"].to_pylist(), answered["block"]))
            found = np.zeros((6, len(runs.last)), np.int64)
            for place, at in _places(runs, vocabulary, shards):
                rows = ANSWERS[place % 3]
                found[rows, at] = _unpacked(blocks[place].as_py(), rows.stop - rows.start, len(at))
            words = np.union1d(runs.last, runs.pairs >> 32)
            total, *few, kinds = of_words(words)
            single = (kinds - lowest[np.minimum(kinds, 3)]) / pairs + shared
            at, last = np.searchsorted(words, runs.pairs >> 32), np.searchsorted(words, runs.last)
            pair = _lowered(found[5], total[at], np.stack(few)[:, at], middle, single[last])
            logs = np.log10(_lowered(found[0], found[1], found[2:5], upper, pair))[run]
            columns = {name: texts[name].combine_chunks().flatten() for name in LISTED}
            sizes = columns["n_tokens"].to_numpy()
            columns["train_tokens"] = pa.array(np.full(len(sizes), tokens))
            columns["score"] = pa.array(np.add.reduceat(logs, np.cumsum(sizes) - sizes))
            if each_token:
                columns["logs"] = pa.array(np.split(logs, np.cumsum(sizes)[:-1]), pa.list_(pa.float64()))
            return pa.table(columns).select([*LISTED[:4], "train_tokens", "base_score", "score", *["logs"] * each_token])

        answered = answers.where("slice is not null").select("slice", "place", "block")
        both = [x.repartition(shards, "slice").groupBy("slice") for x in (numbered, answered)]  # a task gets about one slice, however many there are
        return both[0].cogroup(both[1]).applyInArrow(finish, RESULT + ", logs array<double>" * each_token)


def _runs_of(row: pa.RecordBatch | pa.Table) -> tuple[Runs, np.ndarray]:
    """Runs of one slice of numbered texts."""
    sizes, held_out = (np.array(row[name][0].values) for name in ("n_tokens", "held_out"))
    return _runs(_unpacked(row["words"][0].as_py(), 1, int(sizes.sum()))[0], sizes, ~held_out)


def train(docs: DataFrame) -> Model:
    """Learn from all texts in ``docs``."""
    folder = _shared_folder(docs.sparkSession)
    return Model(docs, folder, *count_words(docs, folder))


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from all rows but those ``held_out``, and score every text.

    ``base_score`` comes from single words with one added to each count,
    ``score`` from the model; both are log10 of the text's probability.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return train(marked.where("not held_out")).score(marked)


def by_checksum(column: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """One part in ``parts`` of all rows, by the CRC-32 of an id written as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts == part
