"""Exact top-k search by inner product, reading sorted lists without random access.

For each dimension a block of vectors has one list sorted by value. A query
reads every list from its better end, all to the same depth. What it has read
gives each vector a lower and an upper bound of its score. Vectors whose upper
bound stays below the k-th lower bound are out; once few are left, their final
scores are resolved. All queries of a block read together, so bounds are matrix
products.

Vectors that are null or hold a null or non-finite component take no part, nor
do rows without an id. Only vectors of the same length are compared. Rows that
repeat an id are separate candidates; repeated queries give one result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
DEPTHS = (0.25, 0.5)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows of ids and whole-number vectors into matrices of up to ``BLOCK`` rows."""
    for batch in batches:
        vectors, ids = batch["vector"], batch["id"].to_numpy()
        lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
        ends = np.cumsum(lengths)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            for part in np.split(rows, range(BLOCK, len(rows), BLOCK)):
                matrix = values[(ends[part] - size)[:, None] + np.arange(size)]
                yield pa.record_batch(
                    [pa.array([int(size)], pa.int32()), pa.array([ids[part].tobytes()]), pa.array([matrix.astype(np.int64).tobytes()])],
                    ["size", "ids", "matrix"],
                )


def bounded_top(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its ``k`` best vectors, best first, ties in order of place.

    ``own[q, v]`` marks vectors that query ``q`` must leave out.
    """
    n = len(vectors)
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float64 if most < 2**53 else object  # whole numbers stay exact either way
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(vectors, axis=0)
    inside = ~own
    reading = np.arange(len(queries))
    for depth in DEPTHS:
        if n <= 4 * k or not len(reading):
            break
        high, low = lists[n - 1 - int(n * depth)], lists[int(n * depth)]
        from_top, from_bottom = vectors >= high, vectors <= low
        upper = up[reading] @ np.where(from_top, vectors, high).T + down[reading] @ np.where(from_bottom, vectors, low).T
        lower = up[reading] @ np.where(from_top, vectors, lists[0]).T + down[reading] @ np.where(from_bottom, vectors, lists[-1]).T
        lower[own[reading]] = -np.inf
        kth = np.partition(lower, n - k, axis=1)[:, n - k]
        inside[reading] &= upper >= kth[:, None]
        reading = reading[inside[reading].sum(1) > n // 8]
    scores = np.empty((len(queries), 0))
    if len(reading):
        scores = queries[reading] @ vectors.T  # these read their lists to the end
    row = {q: i for i, q in enumerate(reading)}
    for q in range(len(queries)):
        left = np.flatnonzero(inside[q])
        final = scores[row[q]][left] if q in row else vectors[left] @ queries[q]
        if len(left) > 4 * k:
            some = final >= np.partition(final, len(final) - k)[len(final) - k]
            left, final = left[some], final[some]
        best = np.lexsort((left, -final))[:k]
        yield left[best], final[best]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                vectors = np.frombuffer(row["matrix"], np.int64).reshape(len(ids), row["size"])[order]
                queries = np.frombuffer(row["query_matrix"], np.int64).reshape(len(query_ids), row["size"])
                found = list(bounded_top(queries, vectors, query_ids[:, None] == ids[None, :], k))
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(query_ids, [len(places) for places, _ in found])),
                        pa.array(np.concatenate([ids[places] for places, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64)),
                    ],
                    ["query_id", "id", "score"],
                )

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id. Blocks of queries and of vectors meet on a grid, each block copied only
    along its own row or column.
    """
    cells = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = max(1, isqrt(cells // 20))
    columns = -(-cells // rows)
    usable = vectors.where("id is not null and vector is not null").select(F.col("id").cast("long").alias("id"), "vector")
    schema = "size int, ids binary, matrix binary"

    def blocks(some: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        lane = F.pmod(F.xxhash64("ids"), F.lit(of)).alias(own)
        return some.mapInArrow(_packed, schema).select("*", lane, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asked = blocks(usable.where(is_query).dropDuplicates(["id"]), "i", rows, "j", columns)
    asked = asked.select("size", "i", "j", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    met = asked.join(blocks(usable, "j", columns, "i", rows).withColumn("i", F.col("i").cast("long")), ["size", "i", "j"])
    found = met.select("size", "query_ids", "query_matrix", "ids", "matrix").mapInArrow(_search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def scaled(vector: Column, scale: int = 64) -> Column:
    """Components as whole numbers ``floor(scale * x)``; null if any is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
