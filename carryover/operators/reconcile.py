"""Reconciliation and acceptance checks after a load.

Metrics are computed with one aggregate per table and reshaped into a
long report (metric, count, percentage, status). Every check covers all
keys; nothing is sampled unless a caller asks for a sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.functions.columns import is_blank, percent

def grade(pct: Column, pass_at: float = 95.0, warn_at: float = 80.0) -> Column:
    """PASS at or above ``pass_at``, WARN at or above ``warn_at``, else FAIL."""
    return (F.when(pct >= pass_at, F.lit("PASS")).when(pct >= warn_at, F.lit("WARN"))
            .otherwise(F.lit("FAIL")))


def metric_rows(wide: DataFrame, metrics: Sequence[tuple[str, Column, Column, Column]]) -> DataFrame:
    """Reshape one wide row into (metric, count, percentage, status) rows."""
    structs = [F.struct(F.lit(m).alias("metric"), c.cast("bigint").alias("count"),
                        p.cast("double").alias("percentage"), s.cast("string").alias("status"))
               for m, c, p, s in metrics]
    return wide.select(F.inline(F.array(*structs)))


def load_summary(results: DataFrame, batch: str = "batch", ok: str = "ok") -> DataFrame:
    """Processed, succeeded, failed and success rate per batch and overall (batch NULL)."""
    agg = (results.rollup(batch)
           .agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col(ok)).alias("succeeded"),
                F.grouping(batch).alias("__g")))
    return agg.select(
        F.when(F.col("__g") == 1, F.lit(None)).otherwise(F.col(batch)).cast("bigint").alias("batch"),
        "processed", "succeeded", (F.col("processed") - F.col("succeeded")).alias("failed"),
        percent(F.col("succeeded"), F.col("processed")).alias("rate"))


def reject_log(results: DataFrame, batch: str = "batch", idx: str = "idx", key: str = "external_id",
               ok: str = "ok", error: str = "error") -> DataFrame:
    """Failed rows as batch, index, external id and error ('Unknown error' when missing)."""
    return (results.where(~F.col(ok))
            .select(F.col(batch).alias("batch"), F.col(idx).alias("idx"), F.col(key).alias("external_id"),
                    F.coalesce(F.col(error), F.lit("Unknown error")).alias("error")))


def quality_score(target: DataFrame, required: Sequence[str]) -> DataFrame:
    """(total - sum of missing counts) / total; a row missing two fields counts twice."""
    missing = None
    for c in required:
        m = is_blank(c).cast("bigint")
        missing = m if missing is None else missing + m
    agg = target.agg(F.count(F.lit(1)).alias("total"), F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("missing"))
    return agg.select("total", "missing",
                      F.try_divide((F.col("total") - F.col("missing")).cast("double"), F.col("total").cast("double")).alias("score"))


def key_presence(source: DataFrame, source_key: str, target: DataFrame, target_key: str) -> DataFrame:
    """Every source key with whether the target holds it (all keys, no sample)."""
    t = target.select(F.col(target_key).alias("__tk")).where(F.col("__tk").isNotNull()).distinct()
    return (source.join(t, source[source_key] == t["__tk"], "left")
            .select(F.col(source_key).alias("external_id"), F.col("__tk").isNotNull().alias("present")))


def check_status(kind: str, expected: Column, actual: Column) -> Column:
    """Status rules of the acceptance checks.

    exact: equal PASS, more WARN, fewer FAIL; min: actual >= expected PASS,
    else FAIL.
    """
    if kind == "exact":
        return F.when(actual == expected, "PASS").when(actual > expected, "WARN").otherwise("FAIL")
    if kind == "min":
        return F.when(actual >= expected, "PASS").otherwise("FAIL")
    raise ValueError(kind)


def with_status_totals(checks: DataFrame) -> DataFrame:
    """Append one 'total_<STATUS>' row per status present, counting its checks."""
    totals = (checks.groupBy("status").agg(F.count(F.lit(1)).cast("double").alias("actual"))
              .select(F.concat(F.lit("total_"), F.col("status")).alias("test"), "status",
                      F.lit(None).cast("double").alias("expected"), "actual"))
    return checks.unionByName(totals)


def top_ranked(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their rank (a per-partition top-n, then a final one)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(rank, F.row_number().over(w).cast("int"))


def link_outcomes(links: DataFrame, outcome: str = "outcome") -> DataFrame:
    """Links set, skipped as unchanged, stale and missing, counted by outcome."""
    return links.groupBy(outcome).agg(F.count(F.lit(1)).alias("rows"))
