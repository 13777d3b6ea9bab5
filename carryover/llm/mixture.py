"""Mix sources to target weights.

Each source gets a share of all words by its weight. A source stops at
``max_epochs`` times its size, and what it leaves goes to the others by weight
until none is above its limit: the water level at which the capped shares add
up to the whole. A source's documents are then repeated whole, and a seeded
part of them once more.

Null sources are one source, ranked last. Documents without words take no room.
Repeated rows are repeated documents; rows that share a ``doc_id`` are taken
together. A null ``doc_id`` is an id like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.llm.staging import staged
from carryover.llm.text import WORD, whole_row

CELLS = 4096
ORDERS = 8


def _cell(order: Column, seed: int) -> Column:
    """One of ``CELLS`` places of a document in a seeded order."""
    return F.pmod(F.xxhash64(F.lit(seed), order, "doc_id"), F.lit(CELLS))


def source_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """Per source, its ``source_size`` and its ``target``, both in words.

    Weights go to the sources in order of name and start again when they run
    out. The windows without a key run over one row per source.
    """
    by_name, by_need = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("need", F.asc_nulls_last("source"))
    rank = F.row_number().over(by_name) - 1
    weighed = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("need", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        weighed.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("need") > F.col("level"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"),
        )
    )


def repetition_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """``targets`` with how its documents repeat: ``whole`` times each, and those before ``cut`` once more.

    Several seeded orders are weighed up at once; the one that comes nearest
    to the target wins. Only sums per source, order and cell are shuffled.
    """
    goal = targets(sizes, weights, max_epochs).withColumn("times", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    goal = goal.withColumn("whole", F.floor("times")).withColumn("rest", (F.col("times") - F.col("whole")) * F.col("source_size"))
    cells = (
        sizes.where("size > 0")
        .select("source", "doc_id", "size", F.explode(F.sequence(F.lit(1), F.lit(ORDERS))).alias("nth"))
        .groupBy("source", "nth", _cell(F.col("nth"), seed).alias("cell"))
        .agg(F.sum("size").alias("size"))
        .withColumn("sum", F.sum("size").over(Window.partitionBy("source", "nth").orderBy("cell")))
    )
    near = F.abs(F.col("sum") - F.col("rest"))
    cuts = (
        cells.join(goal.select(F.col("source").alias("own"), "rest"), F.col("source").eqNullSafe(F.col("own")))
        .groupBy("source")
        .agg(F.min(F.struct(near.alias("off"), "nth", (F.col("cell") + 1).alias("cut"))).alias("best"))
        .select(F.col("source").alias("own"), "best")
    )
    some = F.col("best.off") < F.col("rest")  # else none comes nearer
    return goal.join(cuts, F.col("source").eqNullSafe(F.col("own")), "left").select(
        "source",
        "source_size",
        "target",
        F.col("whole").cast("int").alias("whole"),
        F.coalesce("best.nth", F.lit(1)).alias("nth"),
        F.coalesce(F.when(some, F.col("best.cut")), F.lit(0)).alias("cut"),
    )


def _repeats(seed: int) -> Column:
    return F.col("whole") + (_cell(F.col("nth"), seed) < F.col("cut")).cast("int")


def _by_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "own")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("own")))


def mixture_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """Per document, its size, its source's size and target, and the words the mix takes from it."""
    sizes = staged(source_sizes(docs))
    plan = staged(repetition_plan(sizes, weights, max_epochs, seed))
    return _by_source(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _repeats(seed)).alias("taken"), "source", _repeats(seed).alias("repeats")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged."""
    plan = staged(repetition_plan(staged(source_sizes(docs)), weights, max_epochs, seed))
    rows = docs.select("doc_id", "source", whole_row(docs).alias("row"))
    repeated = _by_source(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), _repeats(seed))))
    return repeated.select("row.*")
