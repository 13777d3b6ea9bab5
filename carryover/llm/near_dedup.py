"""Group near-duplicate documents by the words they share.

A document is the set of its word shingles. Equal sets are one class from the
start, so copies cost nothing more. Each set gets a sketch by fast similarity
sketching: in every round all shingles are hashed into the sketch's places, and
a place keeps what first reached it; rounds go on until all are taken. Bands of
the sketch bring together sets that may be alike. What they connect is then
compared exactly, on full sets: in blocks of a few hundred sets, so that no
task holds a large group and no list of pairs is made.

A document without words has an empty set and no links. Rows without a
``doc_id`` take no part. Rows that share an id count as one document, each
linked by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import Words, distinct_in_rows, mixed, shingles_of, slices, words_of
from carryover.llm.graph import components
from carryover.llm.staging import staged
from carryover.llm.text import whole_row

BANDS, BAND_ROWS = 42, 6  # at a similarity of 0.8, three pairs in a million share no band
BLOCK_SETS, BLOCK_SHINGLES = 256, 400_000
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, width: int) -> Words:
    return distinct_in_rows(shingles_of(words_of(texts), width))


def sketches(sets: Words, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``size`` values for each set. Two sets agree in a place with the probability of their similarity."""
    out = np.full((len(sets.first) - 1, size), _EMPTY)
    open_rows = np.flatnonzero(np.diff(sets.first))
    for turn in range(2 * size):
        if not len(open_rows):
            break
        n = np.diff(sets.first)[open_rows]
        row = np.repeat(np.arange(len(open_rows)), n)
        at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n - sets.first[open_rows], n)
        value = mixed(sets.hashes[at] + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % 2**64))
        # the last rounds hash all shingles into one place each, so that every place is taken in the end
        place = ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else np.full(len(row), turn - size)
        part = out[open_rows].ravel()
        np.minimum.at(part, row * size + place, np.uint64(turn << 48) | (mixed(value) >> np.uint64(16)))
        part = part.reshape(-1, size)
        out[open_rows] = part
        open_rows = open_rows[(part == _EMPTY).any(1)]
    return out


def _scan(width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], width)
            n, rows = np.diff(sets.first), sets.rows()
            print_of = [np.zeros(len(n), np.uint64) for _ in range(2)]
            for seed, total in enumerate(print_of, 1):
                np.add.at(total, rows, mixed(sets.hashes ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)))
            coordinates = sketches(sets).reshape(len(n), BANDS, BAND_ROWS)
            band = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(n), 0)
            for i in range(BAND_ROWS):
                band = mixed(band + coordinates[:, :, i])
            bands = pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32), band.ravel().view(np.int64))
            yield pa.record_batch([batch["doc_id"], pa.array(n), *[pa.array(x.view(np.int64)) for x in print_of], bands], ["doc_id", "n_shingles", "x", "y", "bands"])

    return scan


def _sets(width: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], width)
            column = pa.LargeListArray.from_arrays(sets.first.astype(np.int64), sets.hashes.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.record_batch([batch["doc_id"], batch["cells"], column], ["doc_id", "cells", "shingles"])

    return sets_of


def links_within(first: np.ndarray, shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Compare all sets of a block exactly; give each connected part as one set and the others with it."""
    n = len(first) - 1
    rows = np.repeat(np.arange(n), np.diff(first))
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    rows, column = rows[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common, width = np.zeros((n, n), np.float32), 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        there = np.zeros((n, width), np.float32)
        there[rows[a:b], column[a:b] - start] = 1
        common += there @ there.T
    size = np.diff(first).astype(np.float64)
    linked = 100 * common.astype(np.float64) >= percent * (size[:, None] + size[None, :] - common)
    left = np.ones(n, bool)
    for seed in range(n):
        if not left[seed]:
            continue
        part = reached = linked[seed] & left
        while reached.any():
            left &= ~reached
            reached = linked[reached].any(0) & left
            part = part | reached
        left[seed] = False
        yield seed, np.flatnonzero(part)


def _compare(percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        lists, ids = cell["shingles"].chunk(0), cell["doc_id"].to_numpy()
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        found = [(ids[seed], ids[i]) for seed, part in links_within(first, lists.flatten().to_numpy(), percent) for i in part]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row with an id: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    ``width`` is the number of words of a shingle. Documents are linked when
    they share at least ``percent`` of all shingles that either has.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = staged(texts.mapInArrow(_scan(width), "doc_id long, n_shingles long, x long, y long, bands array<long>"))
    classes = staged(
        scanned.where("n_shingles > 0").groupBy("x", "y").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )

    keys = classes.select("id", F.explode("bands").alias("band"))
    # dealt out anew by id, so that the join below can split a band that very many sets share
    met = keys.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").select("band", "b").repartition("b")
    groups = staged(components(keys.join(met, "band").select(F.col("id").alias("a"), "b")))

    sized = groups.join(classes.select(F.col("id").alias("node"), "n"), "node")
    parts = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != F.col("part")) | (F.col("parts") == 1))
    cells = F.transform(others, lambda i: F.struct(F.col("component"), F.least("part", i).alias("i"), F.greatest("part", i).alias("j")))
    members = groups.join(parts, "component").withColumn("part", part).select(F.col("node").alias("doc_id"), cells.alias("cells"))
    links = (
        texts.join(members, "doc_id")
        .mapInArrow(_sets(width), "doc_id long, cells array<struct<component: long, i: int, j: int>>, shingles array<long>")
        .select("doc_id", "shingles", F.inline("cells"))
        .groupBy("component", "i", "j")
        .applyInArrow(_compare(percent), "a long, b long")
    )
    joined = classes.join(components(links), F.col("id") == F.col("node"), "left").select("x", "y", F.coalesce("component", "id").alias("component_id"))
    return scanned.join(joined, ["x", "y"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The same columns, with one document of each group: the one with the smallest id. Rows without an id stay."""
    gone = near_duplicates(docs, width, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select("doc_id", whole_row(docs).alias("row"))
    return rows.join(gone, F.col("doc_id") == F.col("id"), "left_anti").select("row.*")
