"""Drop lines that many documents share, keeping them in one document.

Line hashes are range-partitioned and sorted by document and position, so a
line that a third of all documents hold spreads over many partitions. Each
partition is read in order for the first occurrence of every line. At most two
lines per partition can go on in a neighbouring one; these few are counted
again over all partitions. The result is a compressed bitmap of kept lines for
each document that loses any, never text.

Rows without a ``doc_id`` count as no document and stay as they are. Rows that
share an id are judged as one document, each by its own text. A null text has
no lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.llm.staging import staged
from carryover.llm.text import SPACES, lower_ascii, whole_row

LINE = ["a", "b"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents that lose lines: ``doc_id``, ``version`` (hash of the text), ``kept``.

    A line counts without white space at its ends and without regard to the
    case of A-Z. Lines of ``min_chars`` code points or more that ``min_docs``
    documents hold stay only in the document with the largest id. ``kept`` is a
    run-length bitmap: structs of ``start`` and ``length``, in order.
    """
    text = F.coalesce("text", F.lit(""))
    key = lower_ascii(F.btrim("line", F.lit(SPACES)))
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), _lines(text).alias("lines"))
        .select("doc_id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("place", "line"))
        .select("doc_id", "version", "n_lines", "place", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        # two hashes with different seeds, as 64 bits are too few for the lines of a large corpus
        .select("doc_id", "version", "n_lines", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )
    order = ["a", "b", F.desc("doc_id"), "version", "place"]
    placed = staged(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    )

    group = Window.partitionBy("part", *LINE)
    in_order = group.orderBy(F.desc("doc_id"), "version", "place")
    streamed = placed.withColumn("nth", F.dense_rank().over(group.orderBy(F.desc("doc_id")))).select(
        "*",
        F.first("doc_id").over(in_order).alias("part_first"),
        F.max("nth").over(group).alias("part_docs"),
    )
    ends = (
        placed.groupBy("part")
        .agg(F.array(F.min(F.struct(*LINE)), F.max(F.struct(*LINE))).alias("ends"))
        .select(F.explode("ends").alias("end"))
        .select("end.*")
        .distinct()
    )  # two rows per partition at most, hence the broadcasts
    across = (
        placed.join(F.broadcast(ends), LINE, "left_semi")
        .groupBy(*LINE)
        .agg(F.count_distinct("doc_id").alias("all_docs"), F.max("doc_id").alias("all_first"))
    )
    dropped = streamed.join(F.broadcast(across), LINE, "left").where(
        (F.coalesce("all_docs", "part_docs") >= min_docs) & (F.col("doc_id") < F.coalesce("all_first", "part_first"))
    )
    gaps = dropped.groupBy("doc_id", "version").agg(
        F.max("n_lines").alias("n_lines"), F.sort_array(F.collect_set("place")).alias("gaps")
    )

    def run(i: Column) -> Column:
        start = F.coalesce(F.get("gaps", i - 1) + 1, F.lit(0))
        return F.struct(start.alias("start"), (F.coalesce(F.get("gaps", i), "n_lines") - start).alias("length"))

    runs = F.transform(F.sequence(F.lit(0), F.size("gaps")), run)
    return gaps.select("doc_id", "version", F.filter(runs, lambda r: r["length"] > 0).alias("kept"))


def _with_bitmaps(docs: DataFrame, columns: dict[str, Column], min_chars: int, min_docs: int) -> DataFrame:
    """Each document's ``doc_id``, ``lines`` and own columns, with ``kept`` (null: all lines stay)."""
    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    split = docs.select("doc_id", F.xxhash64("text").alias("version"), _lines(F.col("text")).alias("lines"), *[c.alias(k) for k, c in columns.items()])
    return split.join(bitmaps.hint("shuffle_hash"), ["doc_id", "version"], "left")


def _kept_text() -> Column:
    kept = F.flatten(F.transform("kept", lambda r: F.slice("lines", r["start"] + 1, r["length"])))
    return F.array_join(F.when(F.col("kept").isNull(), F.col("lines")).otherwise(kept), "\n")


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The same rows and columns, with shared lines cut from ``text``."""
    others = docs.drop("text")
    rows = _with_bitmaps(docs, {"others": whole_row(others)}, min_chars, min_docs)
    names = {c: F.col("others").getField(c) for c in others.columns}
    return rows.select(*[(_kept_text() if c == "text" else names[c]).alias(c) for c in docs.columns])


def line_report(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the remaining text."""
    rows = _with_bitmaps(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), {}, min_chars, min_docs)
    stay = F.aggregate("kept", F.lit(0), lambda total, r: total + r["length"])
    return rows.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - stay, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(_kept_text(), 256).alias("kept_sha256"),
    )
