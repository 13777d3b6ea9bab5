"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

Texts arrive in Arrow batches. Everything here works on the bytes of a whole
batch at once, so no Python object is made for a word. ASCII white space
separates words; case folding touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Hash of every word, and for row i its words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``most`` bytes; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(np.diff(text_bytes(batch[column])[1]))
        cuts = np.flatnonzero(np.diff(size // most)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[where[0] : where[-1]], where - where[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR) | np.uint64(1)


def located_words(data: np.ndarray, where: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in texts that start at ``where``. Long texts are worked through in pieces cut at white space."""
    found, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data):  # go on to the next white space, as words stay whole
            spaces = np.flatnonzero(is_space(data[end : end + 4096]))
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(end + 4096, len(data))
        hashes, first = _piece(data[at:end], where[(where >= at) & (where < end)] - at, fold_case)
        found.append(hashes)
        starts.append(first + at)
        at = end
    return np.concatenate(found), np.concatenate(starts)


def words_of(texts: pa.Array, fold_case: bool = True) -> Words:
    """Hash every word of every text."""
    data, where = text_bytes(texts)
    hashes, starts = located_words(data, where, fold_case)
    return Words(hashes, np.searchsorted(starts, where))


def _piece(data: np.ndarray, row_starts: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    if fold_case:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = ~is_space(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    data, inside, row = data[starts[0] :], inside[starts[0] :], starts - starts[0]
    place = np.arange(len(data)) - np.repeat(row, np.diff(np.append(row, len(data))))
    place *= inside
    powers = np.cumprod(np.full(int(place.max()) + 1, _FACTOR))
    return mixed(np.add.reduceat(_byte_values()[data] * powers[place] * inside, row)), starts


def shingles_of(words: Words, width: int) -> Words:
    """Hash each run of ``width`` words of a row; a row with fewer words gives one run of all its words."""
    count = np.diff(words.first)
    n = np.where(count >= width, count - width + 1, (count > 0).astype(count.dtype))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], n)
    left = np.repeat(words.first[1:], n) - at
    out = np.zeros(len(at), np.uint64)
    for i in range(width):
        there = left > i
        out = np.where(there, mixed(out + words.hashes[np.where(there, at + i, 0)] + np.uint64(i + 1)), out) if len(at) else out
    return Words(out, first)


def distinct_in_rows(items: Words) -> Words:
    """Each row's distinct hashes, in ascending order."""
    rows = items.rows()
    order = np.lexsort((items.hashes, rows))
    hashes, rows = items.hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return Words(hashes[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(items.first) - 1))]))
