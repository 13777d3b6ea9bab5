"""Token ids in files that give any token at once, without decoding what stands before it.

An id is cut into chunks of bits, the lowest first. The first chunks of all ids
lie side by side, as do the second ones of those ids that need more, and so on;
a bitmap tells which go on. The place of an id's next chunk is the number of
set bits before its own, which a directory of running counts gives in one step.
How many bits each chunk takes is chosen to make the file smallest.

A file consists of segments with a fixed number of ids, so that a writer holds
one segment in memory however long a text is. Tasks write files under names of
their own; the index, a table that Spark commits, names those that count. A
repeated task leaves a file that no row names.

A null text is empty. Rows without an id stand first; rows that share an id
follow each other in the order of a hash of their texts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.llm.arrays import slices
from carryover.llm.bpe import encoded
from carryover.llm.staging import new_run_dir

SEGMENT = 1 << 20
TOGETHER = 1 << 16  # ids of neighbouring documents that are read in one go
STRIDE = 512  # bits of a bitmap between two running counts
INDEX = "doc_id long, file string, part int, first long, n_tokens long"


def chunk_widths(ids: np.ndarray) -> list[int]:
    """Bits of each level that store ``ids`` in the least space, at one more bit for every id that could go on."""
    lengths = np.bincount(np.frexp(np.maximum(ids, 1).astype(float))[1], minlength=33)
    longest = int(np.flatnonzero(lengths)[-1]) if len(ids) else 1
    reach = len(ids) - np.cumsum(lengths)  # ids with more than so many bits
    best: list[tuple[int, list[int]]] = [(0, [])] * (longest + 1)
    for done in range(longest - 1, -1, -1):  # bits already stored
        ways = []
        for width in range(1, longest - done + 1):
            ids_here = len(ids) if done == 0 else int(reach[done])
            last = done + width == longest
            ways.append((ids_here * (width + (not last)) + best[done + width][0], [width, *best[done + width][1]]))
        best[done] = min(ways)
    return best[0][1]


def _bits(ids: np.ndarray) -> np.ndarray:
    """32 bits for each id, the lowest first."""
    return np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")


def pack(ids: np.ndarray) -> bytes:
    """One segment: its number of ids and levels, each level's width and length, then the levels."""
    widths, bits = chunk_widths(ids), _bits(ids)
    done, sizes, levels = 0, [], []
    for width in widths:
        sizes += [width, len(bits)]
        levels.append(np.packbits(bits[:, done : done + width], bitorder="little"))
        done += width
        if done < sum(widths):
            more = bits[:, done:].any(1)
            starts = np.arange(0, len(more), STRIDE)
            counts = np.add.reduceat(more, starts, dtype=np.int64) if len(more) else np.empty(0, np.int64)
            levels += [np.packbits(more, bitorder="little"), (np.cumsum(counts) - counts).astype("<u4").view(np.uint8)]
            bits = bits[more]
    head = np.array([len(ids), len(widths), *sizes], "<u4").tobytes()
    return head + b"".join(x.tobytes() for x in levels)


class Segment:
    """A packed segment, read in place."""

    def __init__(self, data: np.ndarray):
        n, levels = np.frombuffer(data[:8], "<u4").tolist()
        sizes = np.frombuffer(data[8 : 8 + 8 * levels], "<u4").reshape(-1, 2).tolist()
        at, self.n, self.levels = 8 + 8 * levels, n, []
        for i, (width, count) in enumerate(sizes):
            lengths = [-(-width * count // 8)] + [-(-count // 8), 4 * -(-count // STRIDE)] * (i < levels - 1)
            parts = []
            for length in lengths:
                parts.append(data[at : at + length])
                at += length
            self.levels.append((width, *parts))

    def _rank(self, more: np.ndarray, counts: np.ndarray, place: int) -> int:
        """Set bits of a level's bitmap before ``place``."""
        block = place // STRIDE
        if 4 * block >= len(counts):
            block -= 1
        start = block * STRIDE // 8
        whole, rest = more[start : place // 8], place % 8
        tail = int(more[place // 8]) & ((1 << rest) - 1) if rest else 0
        return int(counts[4 * block : 4 * block + 4].view("<u4")[0]) + int(np.bitwise_count(whole).sum()) + tail.bit_count()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``. Those that go on lie side by side in each level, so a range stays a range."""
        out = np.zeros((stop - start, 32), np.uint8)
        rows, done = np.arange(stop - start), 0
        for width, chunks, *directory in self.levels:
            if start == stop:
                break
            out[rows, done : done + width] = _range(chunks, start * width, stop * width).reshape(-1, width)
            done += width
            if directory:
                more = _range(directory[0], start, stop).astype(bool)
                start = self._rank(*directory, start)
                rows = rows[more]
                stop = start + len(rows)
        return np.packbits(out, axis=1, bitorder="little").view("<u4").ravel()


def _range(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Single bits of a packed array."""
    return np.unpackbits(data[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start]


class TokenFile:
    """A file of token ids: ``file[i]`` is one id, ``file.read(a, b)`` a range of them."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count = int(data[-8:].view("<u8")[0])
        starts = data[-8 * (count + 1) : -8].view("<u8").tolist()
        self.segments = [Segment(data[a:]) for a in starts]

    def __len__(self) -> int:
        return SEGMENT * (len(self.segments) - 1) + self.segments[-1].n

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.read(place, place + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        found = []
        while start < stop:
            segment, place = divmod(start, SEGMENT)
            end = min(place + stop - start, SEGMENT)
            found.append(self.segments[segment].read(place, end))
            start += end - place
        return np.concatenate([*found, np.empty(0, "<u4")]).astype("<u4", copy=False)


class Writer:
    """Write ids to a new file, segment by segment."""

    def __init__(self, path: str):
        self.file, self.starts, self.held, self.n = open(path, "xb"), [], [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n += len(ids)
        if self.n >= SEGMENT:
            ids = np.concatenate(self.held)
            for at in range(0, self.n - SEGMENT + 1, SEGMENT):
                self._write(ids[at : at + SEGMENT])
            self.held = [ids[self.n // SEGMENT * SEGMENT :].copy()]
            self.n %= SEGMENT

    def _write(self, ids: np.ndarray) -> None:
        self.starts.append(self.file.tell())
        packed = pack(ids)
        self.file.write(packed + bytes(-len(packed) % 8))

    def close(self) -> None:
        if self.n or not self.starts:
            self._write(np.concatenate([*self.held, np.empty(0, "<u4")]))
        self.file.write(np.array([*self.starts, len(self.starts)], "<u8").tobytes())
        self.file.close()


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> str:
    """Encode every text, add ``end_id``, and write all ids in ascending order of ``doc_id``.

    Returns the folder: ``tokens`` holds the files, ``index`` one row for each
    document with its file and place. By default it is a new one in the shared
    checkpoint folder. Workers write to it, so it must be mounted.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "tokens")
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"workers write token files themselves, so the folder must be mounted, not {where.scheme}://")
    files = os.path.join(where.path, "tokens")
    os.makedirs(files)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(files, uuid.uuid4().hex)
        writer, at = None, 0
        for batch in slices(batches):
            writer = writer or Writer(path)
            lists = [np.append(ids, np.uint32(end_id)) for ids in encoded(tokenizer_file, batch["text"])]
            writer.add(np.concatenate(lists))
            n = np.array([len(x) for x in lists])
            first = at + np.cumsum(n) - n
            at += int(n.sum())
            yield pa.record_batch([batch["doc_id"], pa.array([path] * len(n)), batch["part"], pa.array(first), pa.array(n)], ["doc_id", "file", "part", "first", "n_tokens"])
        if writer:
            writer.close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    index = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return folder


def token_index(spark, folder: str) -> DataFrame:
    """Every document with its file, the place of its first id there (``first``), and among all ids (``start``)."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    files = F.broadcast(files.select("part", before.alias("before")))  # one row for each file
    return index.join(files, "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


@lru_cache(64)
def _opened(path: str) -> TokenFile:
    return TokenFile(path)


def neighbours(files: list[str], first: list[int], n: list[int], most: int = TOGETHER) -> Iterator[tuple[int, int]]:
    """Ranges of documents that follow each other in one file, with up to ``most`` ids; a longer document stands alone."""
    start = 0
    for i in range(1, len(files) + 1):
        if i == len(files) or files[i] != files[start] or first[i] != first[i - 1] + n[i - 1] or first[i] + n[i] - first[start] > most:
            yield start, i
            start = i


def stored_documents(spark, folder: str) -> DataFrame:
    """Read all documents back from their files: place, length, and the CRC-32 of their ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, first, n = (batch[c].to_pylist() for c in ("file", "first", "n_tokens"))
            sums = []
            for a, b in neighbours(files, first, n):
                ids = _opened(files[a]).read(first[a], first[b - 1] + n[b - 1])
                sums += [zlib.crc32(ids[x - first[a] : x - first[a] + size]) for x, size in zip(first[a:b], n[a:b])]
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_index(spark, folder).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
