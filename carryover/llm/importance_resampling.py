"""Choose training texts by importance resampling.

Words and word pairs are hashed into buckets. One bucket model is fitted on
documents labelled as good, one on all documents. The log ratio of the two is a
document's importance; Gumbel noise added to it turns the highest values into a
sample drawn by importance without replacement.

Harmful texts are written like good ones but for a few words, which a mean over
all features hides. They are told by those words alone: words and pairs that
documents labelled toxic clearly hold more often than clean ones. As the other
words of a toxic text that was copied often look just as telling, only words
that explain texts which no better word explains are used. A text that is more
likely toxic than not is never kept.

A null text has no features and an importance of 0. Rows without an id share one
noise value, as do rows that repeat an id. Without any good label the two models
are the same, and nothing is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import Words, mixed, slices, words_of
from carryover.llm.staging import staged
from carryover.llm.text import whole_row

BUCKETS = 1 << 15
CELLS = 1024
FEW = 20
LEAST_HOLDERS = 5  # toxic documents that hold a telling word
CLEARLY = 3  # times as often as in clean documents


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word and every pair of neighbouring words."""
    words: Words = words_of(texts)
    rows, h = words.rows(), words.hashes
    pairs = rows[1:] == rows[:-1]
    both = mixed(mixed(h[:-1][pairs]) + h[1:][pairs])
    return np.concatenate([h, both]), np.concatenate([rows, rows[1:][pairs]])


def features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words."""
    h, rows = hashed(texts)
    return (h % np.uint64(buckets)).astype(np.int64), rows


def _is_toxic(labels: DataFrame) -> Column:
    return F.coalesce(F.col("toxic") == 1, F.lit(False)) if "toxic" in labels.columns else F.lit(False)


def _labelled(labels: DataFrame, which: Column, most: int) -> DataFrame:
    """At most ``most`` distinct ids of the labels that ``which`` picks, chosen by a hash of the id."""
    ids = labels.where(which & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("labelled")).distinct()
    return ids.orderBy(F.xxhash64("labelled"), "labelled").limit(most)


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, buckets: int = BUCKETS, smoothing: float = 10.0) -> np.ndarray:
    """Log ratio of target to raw frequency for each bucket, drawn towards 0 where counts are small.

    The target model is fitted on at most ``most_labelled`` documents with
    ``quality`` 1 that are not toxic, chosen by a hash of the id; the raw model
    on all documents.
    """
    good = _labelled(labels, (F.col("quality") == 1) & ~_is_toxic(labels), most_labelled)  # bounded, hence the broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(good), F.col("doc_id") == F.col("labelled"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, buckets), np.int64)
        for batch in slices(batches):
            bucket, row = features(batch["text"], buckets)
            target = batch["target"].to_numpy(zero_copy_only=False)[row]
            sums += [np.bincount(bucket[target], minlength=buckets), np.bincount(bucket, minlength=buckets)]
        used = np.flatnonzero(sums[1])
        yield pa.record_batch([pa.array(used), *[pa.array(x[used]) for x in sums]], ["bucket", "target", "raw"])

    counted = texts.select("text", F.col("labelled").isNotNull().alias("target")).mapInArrow(count, "bucket long, target long, raw long")
    rows = counted.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).collect()  # one row per bucket
    target, raw = np.zeros(buckets), np.zeros(buckets)
    for r in rows:
        target[r["bucket"]], raw[r["bucket"]] = r["target"], r["raw"]
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + smoothing) / (expected + smoothing)) if target.any() else expected


class Telling(NamedTuple):
    """Hashes of words and pairs that tell toxic texts, in order, the log ratio of each, and the log odds of a text without any."""

    hashes: np.ndarray
    weights: np.ndarray
    prior: float

    def toxic(self, texts: pa.Array) -> np.ndarray:
        """Whether each text is more likely toxic than not; a repeated word counts once."""
        h, rows = hashed(texts)
        at, known = _among(self.hashes, h)
        own = np.unique(rows[known] * max(len(self.hashes), 1) + at[known])
        row, which = np.divmod(own, max(len(self.hashes), 1))
        return np.bincount(row, self.weights[which], len(texts)) + self.prior > 0


def _among(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def fit_toxic(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> Telling:
    """Learn telling words from at most ``most_labelled`` toxic and as many clean documents.

    Only what at least ``LEAST_HOLDERS`` toxic documents hold, and one in 500,
    is looked up in the clean ones, so the model stays small. Each share is
    moved three standard deviations towards the other, so that chance tells
    nothing.
    """
    nothing = Telling(np.empty(0, np.uint64), np.empty(0), -math.inf)
    if "toxic" not in labels.columns:
        return nothing

    def holders(texts: DataFrame, among: np.ndarray | None = None) -> DataFrame:
        """Documents that hold each word or pair; the count of all documents is at a null hash."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                h, rows = hashed(batch["text"])
                if among is not None:
                    known = _among(among, h)[1]
                    h, rows = h[known], rows[known]
                order = np.lexsort((rows, h))
                h, rows = h[order], rows[order]
                new = np.append(True, (h[1:] != h[:-1]) | (rows[1:] != rows[:-1]))[: len(h)]
                own, n = np.unique(h[new], return_counts=True)
                yield pa.record_batch([pa.array([*own.view(np.int64).tolist(), None], pa.int64()), pa.array(np.append(n, batch.num_rows), pa.int64())], ["hash", "n"])

        return texts.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))

    def texts_of(which: Column) -> DataFrame:
        ids = _labelled(labels, which, most_labelled)
        return docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("labelled"), "left_semi")

    toxic = staged(holders(texts_of(_is_toxic(labels))))
    n_toxic = (toxic.where("hash is null").first() or [0, 0])[1]
    often = toxic.where((F.col("n") >= max(LEAST_HOLDERS, n_toxic / 500)) & F.col("hash").isNotNull()).collect()
    if not often:
        return nothing
    hashes, held = (np.array(x, np.int64) for x in zip(*often))
    order = np.argsort(hashes.view(np.uint64))
    hashes, held = hashes.view(np.uint64)[order], held[order]
    clean = {r["hash"]: r["n"] for r in holders(texts_of(F.col("toxic") == 0), hashes).collect()}  # one row per hash
    n_clean = clean.get(None, 0)
    others = np.array([clean.get(h, 0) for h in hashes.view(np.int64).tolist()])
    low = np.maximum(held - 3 * np.sqrt(held), 0) / n_toxic
    high = (others + 3 * np.sqrt(others) + 1) / (n_clean + 1)
    telling = np.flatnonzero(low > CLEARLY * high)
    candidates = hashes[telling]

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            h, rows = hashed(batch["text"])
            at, known = _among(candidates, h)
            for row in np.split(at[known][np.argsort(rows[known], kind="stable")], np.cumsum(np.bincount(rows[known], minlength=batch.num_rows))[:-1]):
                yield pa.record_batch([pa.array([np.unique(row)], pa.list_(pa.int64()))], ["words"])

    texts = texts_of(_is_toxic(labels)).mapInArrow(occurrences, "words array<long>").collect()  # at most most_labelled rows
    chosen = telling[explaining([r["words"] for r in texts])]
    return Telling(hashes[chosen], np.log(low[chosen] / high[chosen]), math.log(n_toxic / (n_clean + 1)))


def explaining(texts: list[list[int]], least: int = 2) -> list[int]:
    """The words that texts have in common for their own sake, not because they are copies of one another.

    The word that most texts hold comes first; the texts that it explains are
    then left out, and so on, while a word explains at least ``least`` texts.
    The other words of a copied text have nothing left to explain.
    """
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    word, chosen = np.array([w for t in texts for w in t], np.int64), []
    while len(word):
        counts = np.bincount(word)
        best = int(counts.argmax())
        if counts[best] < least:
            break
        chosen.append(best)
        left = ~np.isin(row, row[word == best])
        row, word = row[left], word[left]
    return sorted(chosen)


def nth_largest(rows: DataFrame, value: str, n: int) -> float:
    """The exact ``n``-th largest value. Each pass counts a range in equal cells and goes on in one of them."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = (high - low) / CELLS
        cell = F.least(F.floor((F.col(value) - low) / step), F.lit(CELLS - 1)).alias("cell")
        found = rows.where(F.col(value).between(low, high)).groupBy(cell).agg(F.count("*"), F.min(value), F.max(value))
        for _, count, least, most in sorted(found.collect(), reverse=True):
            if n <= count:
                low, high = least, most
                break
            n -= count
    return high


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None, floor: float = -12.0, seed: int = 17, most_labelled: int = 20_000) -> DataFrame:
    """Per row: ``doc_id``, ``importance``, its noisy ``key`` and whether it is ``kept``.

    Importance is the mean log ratio of a text's features times 100, so that
    length does not decide; ``FEW`` features without a lean are added to each.
    Of the rows that are not toxic, the ``keep`` with the highest keys stay, and
    any that tie with the last. By default as many stay as have an importance of
    at least ``floor``, so that the sample leaves out what is clearly unlike the
    target.
    """
    ratio, telling = fit(docs, labels, most_labelled), fit_toxic(docs, labels, most_labelled)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bucket, row = features(batch["text"], len(ratio))
            total, n = np.bincount(row, ratio[bucket], batch.num_rows), np.bincount(row, minlength=batch.num_rows)
            yield pa.record_batch([batch["doc_id"], pa.array(100 * total / (n + FEW)), pa.array(telling.toxic(batch["text"]))], ["doc_id", "importance", "toxic"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, importance double, toxic boolean")
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = staged(weighed.withColumn("key", F.col("importance") - F.log(-F.log(chance))))
    clean = rows.where("not toxic")
    if keep is None:
        keep = clean.where(F.col("importance") >= floor).count()
    last = nth_largest(clean, "key", keep) if keep and not clean.isEmpty() else math.inf
    return rows.select("doc_id", "importance", "key", (~F.col("toxic") & (F.col("key") >= last)).alias("kept"))


def select_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with their columns unchanged."""
    gone = resample(docs, labels, **options).where("not kept and doc_id is not null").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select("doc_id", whole_row(docs).alias("row"))
    return rows.join(gone, F.col("doc_id") == F.col("id"), "left_anti").select("row.*")
