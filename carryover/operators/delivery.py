"""Batching, packing and delivery of rows to a target.

* :func:`assign_batches` numbers rows globally in key order without moving
  all rows into one partition.
* :func:`pack_requests` groups parents and their children into requests
  with an operation and parent budget, never splitting a parent.
* :func:`deliver_batches` hands each batch to a caller-supplied function in
  a Python worker and records one result per row.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carryover.operators.aggregates import attach
from carryover.session import cut_lineage, mounted_path

SLICES_PER_BLOCK = 100_000


def number_rows(df: DataFrame, *order: Column, out: str = "idx") -> DataFrame:
    """Zero-based position of each row in ``order``, whatever the keys look like.

    Rows are dealt into ranges of the order, sorted there and written once. A
    row's position is its place in its range, plus the rows of all ranges
    before. Only the counts, one for each range, meet in one task. Rows that
    agree in ``order`` are told apart by a hash of all columns, so that a key
    with very many rows still spreads over several ranges.
    """
    if {"__at", "__range", "__before"} & {out, *df.columns}:
        raise ValueError("number_rows uses the column names __at, __range and __before internally")
    order = (*order, F.xxhash64(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns]))
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # the identifier holds the number of the partition above the row's place in it
    placed = cut_lineage(ranged.withColumn("__at", F.monotonically_increasing_id()))
    placed = placed.withColumn("__range", F.shiftright("__at", 33))
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__c"))
    before = F.sum("__c").over(Window.orderBy("__range")) - F.col("__c")
    offsets = F.broadcast(sizes.select("__range", before.alias("__before")))  # one row for each range
    position = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("__before")
    return placed.join(offsets, "__range").withColumn(out, position).drop("__at", "__range", "__before")


def global_index(df: DataFrame, key: str, text_order: bool = False, out: str = "idx") -> DataFrame:
    """Zero-based position of each row in ``key`` order, or in the order of the key's text; NULL keys come first."""
    return number_rows(df, F.col(key).cast("string") if text_order else F.col(key), out=out)


def assign_batches(df: DataFrame, key: str, size: int = 500, text_order: bool = False) -> DataFrame:
    """Add ``idx`` (zero-based, key order), ``batch`` (one-based) and ``batch_size``."""
    indexed = global_index(df, key, text_order=text_order)
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    batch = (F.floor(F.col("idx") / size) + 1).cast("bigint")
    return (attach(indexed, total)
            .withColumn("batch", batch)
            .withColumn("batch_size", F.least(F.lit(size).cast("bigint"), F.col("__total") - (batch - 1) * size).cast("bigint"))
            .drop("__total"))


def pack_requests(parents: DataFrame, key: str, cost: str, max_ops: int = 25, max_parents: int = 5) -> DataFrame:
    """Pack parents into requests of at most ``max_ops`` operations and ``max_parents`` parents.

    Parents are taken in key order in slices of ``max_parents``. Inside a
    slice they fill requests in order; a parent that would overflow the
    budget opens a new request of the same slice. A parent whose own cost is
    above the budget is rejected with reason 'oversize' and gets no request.
    Request numbers are one-based and increase along slices and within them.

    Each slice has at most ``max_parents`` parents, so the next-fit pass is an
    ``aggregate`` over a five-element array per slice.
    """
    idx = global_index(parents, key)
    sliced = idx.withColumn("__slice", F.floor(F.col("idx") / max_parents).cast("bigint"))
    per_slice = sliced.groupBy("__slice").agg(
        F.sort_array(F.collect_list(F.struct(F.col("idx"), F.col(key).alias("k"), F.col(cost).alias("c")))).alias("__ps"))
    init = F.struct(F.lit(0).alias("req"), F.lit(0).cast("bigint").alias("used"), F.array().cast("array<int>").alias("out"))

    def step(acc, p):
        c = p["c"]
        oversize = c > max_ops
        fits = (acc["req"] > 0) & (acc["used"] + c <= max_ops)
        new_req = F.when(oversize, acc["req"]).when(fits, acc["req"]).otherwise(acc["req"] + 1)
        new_used = F.when(oversize, acc["used"]).when(fits, acc["used"] + c).otherwise(c)
        tag = F.when(oversize, F.lit(0)).otherwise(new_req)
        return F.struct(new_req.alias("req"), new_used.cast("bigint").alias("used"),
                        F.concat(acc["out"], F.array(tag)).alias("out"))

    packed = per_slice.select("__slice", "__ps", F.aggregate("__ps", init, step).alias("__st"))
    local = packed.select("__slice", F.col("__st")["req"].alias("__nreq"),
                          F.inline(F.arrays_zip(F.col("__ps").alias("p"), F.col("__st")["out"].alias("r"))))
    # A running sum in two levels: within blocks of slices, then over one row per block.
    counts = packed.select("__slice", F.col("__st")["req"].alias("__n"),
                           F.floor(F.col("__slice") / SLICES_PER_BLOCK).alias("__block"))
    blocks = counts.groupBy("__block").agg(F.sum("__n").alias("__n"))
    before = blocks.select("__block", (F.sum("__n").over(Window.orderBy("__block")) - F.col("__n")).alias("__before"))
    within = F.sum("__n").over(Window.partitionBy("__block").orderBy("__slice")) - F.col("__n")
    offsets = (counts.withColumn("__within", within).join(before, "__block")
               .select("__slice", (F.col("__within") + F.col("__before")).alias("__off")))
    res = local.join(offsets, "__slice")
    request = F.when(F.col("r") > 0, (F.col("r") + F.col("__off")).cast("bigint"))
    return res.select(F.col("p")["k"].alias(key), F.col("p")["c"].cast("bigint").alias(cost), request.alias("request"),
                      F.when(F.col("r") == 0, F.lit("oversize")).alias("reason"))


def deliver_batches(df: DataFrame, send: Callable[[pd.DataFrame], pd.DataFrame], batch: str = "batch",
                    key: str = "external_id", max_parallel: int | None = None, outcomes: str | None = None) -> DataFrame:
    """Send each batch through ``send`` and record one result per row.

    ``send`` receives a batch as a pandas frame and returns a frame with one
    row per input row (``ok``, ``error``). An exception fails every row of
    that batch with the exception text, and the other batches go on.
    ``max_parallel`` caps concurrent batches by coalescing the work into that
    many partitions after the shuffle.

    ``outcomes`` names a folder, mounted on every worker, in which a task notes
    what became of a batch as soon as it is sent. When a task is repeated, or
    the result is computed again, batches with a note are not sent again. Only
    a batch whose worker is lost between the answer and the note is sent twice,
    so sends should still be keyed upserts. Without the folder every repeated
    task sends its batches again. One folder serves one load.
    """
    notes = mounted_path(outcomes) if outcomes else None
    schema = T.StructType([f for f in df.schema.fields] + [
        T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if not notes:
            return attempt(pdf)
        note = os.path.join(notes, f"{pdf[batch].iloc[0]}.parquet")
        if not os.path.exists(note):
            own = f"{note}.{uuid.uuid4().hex}"
            attempt(pdf).to_parquet(own)
            os.replace(own, note)  # a note is there as a whole or not at all
        return pd.read_parquet(note)

    def attempt(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.copy()
        try:
            res = send(pdf)
            out["ok"] = list(res["ok"].astype(bool))
            out["error"] = list(res["error"])
        except Exception as exc:  # the whole batch fails, the run continues
            out["ok"] = False
            out["error"] = f"batch failed: {exc}"
        return out

    grouped = df.repartition(max_parallel, batch) if max_parallel else df
    return grouped.groupBy(batch).applyInPandas(run, schema)

