"""Aggregations used by the analysis and report jobs.

All are declarative ``groupBy().agg()`` plans, so Spark runs a partial
aggregate before each shuffle and a hot key is pre-aggregated on the map
side. Long-form outputs come from one fused aggregate that is reshaped with
``stack``/``inline`` afterwards, never from one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.functions.columns import percent
from carryover.session import new_run_dir


def parts_for(df: DataFrame, rows_per_part: int = 500_000) -> int:
    """How many parts keep the rows of one task near ``rows_per_part``, however large ``df`` is.

    For shuffles that keep nearly every row: with the session's fixed number of
    partitions, a task's memory would grow with the table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / rows_per_part))


def distinct_rows(df: DataFrame, parts: int, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per combination of ``keys`` (by default, of all columns), dealt into ``parts``."""
    keys = list(keys or df.columns)
    return df.repartition(parts, *keys).dropDuplicates(keys)


def count_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Rows, distinct non-NULL keys and keys held by more than one row."""
    k = F.col(key) if isinstance(key, str) else key
    per_key = df.groupBy(k.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count_if(F.col("__k").isNotNull()).alias("distinct_keys"),
        F.count_if(F.col("__k").isNotNull() & (F.col("__n") > 1)).alias("repeated_keys"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row; NULL is no key.

    The keys are stored in the shared folder and read back. The planner takes
    the size of a stored table from its files, so it broadcasts the keys in
    later joins if they are few and shuffles them if they are many.
    """
    found = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
             .where(F.col("__n") > 1).select(key))
    path = new_run_dir(df.sparkSession, "repeated-keys")
    found.write.parquet(path)
    return df.sparkSession.read.schema(found.schema).parquet(path)


def headcount(links: DataFrame, group: str, member: str, active: Column | None = None) -> DataFrame:
    """Distinct members and link rows per group, optionally active members too."""
    aggs = [F.count_distinct(member).alias("workers"), F.count(F.lit(1)).alias("spells")]
    if active is not None:
        aggs.append(F.count_distinct(F.when(active, F.col(member))).alias("open_workers"))
    return links.where(F.col(group).isNotNull()).groupBy(group).agg(*aggs)


def conditional_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row counting the rows for each predicate, in one pass."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])


def share_of_total(grouped: DataFrame, count_col: str, total: Column | None = None, out: str = "pct",
                   scale: int = 2) -> DataFrame:
    """Each group's count as a percentage of the grand total.

    The total is a one-row aggregate attached as a scalar subquery, so the
    grouped rows are never pulled into a single partition.
    """
    if total is None:
        tot = grouped.agg(F.sum(count_col).alias("__total"))
    else:
        tot = grouped.sparkSession.range(1).select(total.alias("__total"))
    return attach(grouped, tot).withColumn(out, percent(F.col(count_col), F.col("__total"), scale)).drop("__total")


def value_counts(df: DataFrame, col: str, out: str = "rows", keep_null: bool = True) -> DataFrame:
    base = df if keep_null else df.where(F.col(col).isNotNull())
    return base.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def size_bands(sizes: DataFrame, size_col: str, edges: Sequence[tuple[str, int, int | None]]) -> Column:
    """``when`` ladder mapping a size to its band label."""
    expr = None
    for label, lo, hi in edges:
        cond = F.col(size_col) >= lo
        if hi is not None:
            cond = cond & (F.col(size_col) <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def exact_median(df: DataFrame, groups: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median per group; no task ever sorts a whole group.

    1. Per group: the row count and two approximate quantiles that bracket
       the middle (``percentile_approx`` keeps its rank error under
       n / accuracy, so the bracket 0.5 -+ 2/accuracy always holds it).
       These few rows go to every task, so the values stay where they are.
    2. Exact count of values below the bracket (a plain aggregate).
    3. Only the values inside the bracket - about 4/accuracy of the group -
       are counted per value and ranked with a running count, which locates
       the middle position(s) exactly. Even counts average the two middle
       values.
    """
    eps = 2.0 / accuracy
    v = F.col(value).cast("double")
    present = df.where(F.col(value).isNotNull()).select(*groups, v.alias("__v"))
    bounds = present.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("__b"))
    bounds = bounds.select(*groups, "__n", F.get("__b", 0).alias("__lo"), F.get("__b", 1).alias("__hi"))
    tagged = present.join(F.broadcast(bounds), list(groups))  # one row per group
    below = tagged.groupBy(*groups).agg(F.count_if(F.col("__v") < F.col("__lo")).alias("__below"))
    inside = (tagged.where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
              .groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*groups).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (inside.join(below, list(groups)).join(bounds.select(*groups, "__n"), list(groups))
              .withColumn("__hi_pos", F.col("__below") + F.sum("__c").over(w))
              .withColumn("__lo_pos", F.col("__hi_pos") - F.col("__c") + 1))
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    hit1 = (F.col("__lo_pos") <= k1) & (k1 <= F.col("__hi_pos"))
    hit2 = (F.col("__lo_pos") <= k2) & (k2 <= F.col("__hi_pos"))
    return (ranked.where(hit1 | hit2).groupBy(*groups)
            .agg(F.max(F.when(hit1, F.col("__v"))).alias("__a"), F.max(F.when(hit2, F.col("__v"))).alias("__b"))
            .select(*groups, ((F.col("__a") + F.col("__b")) / 2).alias("median")))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Global top ``n`` (a TakeOrderedAndProject: per-partition top-n first)."""
    return df.orderBy(*order).limit(n)


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The row is a scalar subquery (computed once, then a literal in the
    plan), so no join is needed and ``df`` is never shuffled for it.
    """
    s = one_row.select(F.struct(*one_row.columns).alias("__s")).scalar()
    return df.withColumns({c: s[c] for c in one_row.columns})
