"""Large look-up tables as sorted arrays in the shared folder, mapped into memory by every worker.

A table is dealt into ranges of its key; each task writes its range as plain
arrays and names it in one row. A look-up reads only the pages that hold the
keys it asks for, so a table may be larger than a worker's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carryover.llm.staging import new_run_dir


def mounted_dir(spark, name: str) -> str:
    """A new folder below the shared one, as a path that Python can open on every worker."""
    where = urlparse(new_run_dir(spark, name))
    if where.scheme not in ("", "file"):
        raise ValueError(f"workers map files into memory, so spark.checkpoint.dir must be mounted as a folder, not {where.scheme}://")
    os.makedirs(where.path)
    return where.path


@lru_cache(4096)
def _mapped(path: str, name: str, kind: str) -> np.ndarray:
    return np.memmap(f"{path}.{name}", kind, "r")


class Part(NamedTuple):
    first: int
    last: int
    path: str


class SortedFiles(NamedTuple):
    """``parts`` in ascending order of their keys, and the type of each column."""

    parts: list[Part]
    kinds: dict[str, str]

    def look_up(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """The row of each key, column by column; zeros where the table lacks it."""
        own, back = np.unique(keys, return_inverse=True)
        out = {name: np.zeros(len(own), kind) for name, kind in self.kinds.items()}
        for part in self.parts:
            a, b = np.searchsorted(own, part.first), np.searchsorted(own, part.last, "right")
            if a < b:
                known = _mapped(part.path, "key", "<i8")
                at = np.searchsorted(known, own[a:b])
                same = known[at] == own[a:b]
                for name, kind in self.kinds.items():
                    out[name][a:b] = np.where(same, _mapped(part.path, name, kind)[at], 0)
        return {name: values[back] for name, values in out.items()}


def write_sorted(rows: DataFrame, key: str, kinds: dict[str, str], folder: str) -> SortedFiles:
    """Write ``rows``, whose ``key`` is a long that no two share, with the columns named in ``kinds``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            table = pa.Table.from_batches(found)
            path = os.path.join(folder, uuid.uuid4().hex)  # a repeated task never touches another's file
            keys = table[key].to_numpy()
            keys.astype("<i8").tofile(f"{path}.key")
            for name, kind in kinds.items():
                table[name].to_numpy().astype(kind).tofile(f"{path}.{name}")
            yield pa.RecordBatch.from_pylist([{"first": keys[0], "last": keys[-1], "path": path}])

    ranged = rows.select(key, *kinds).repartitionByRange(key).sortWithinPartitions(key)
    parts = ranged.mapInArrow(write, "first long, last long, path string").collect()  # one row for each file
    return SortedFiles(sorted(Part(*r) for r in parts), kinds)
