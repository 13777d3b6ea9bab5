"""The active cohort: employers with at least one worker who has recent service.

An active worker has a service line at or after the cutoff period (matched
on the worker only). An active employer has an employer row, is not the
internal credits account, and is linked by any spell to an active worker,
whatever the spell's dates, so a past employer of an active worker counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.aggregates import attach
from carryover.sources.tables import Sources

CUTOFF = 202301
# Employer id of the internal credits account that loads never include.
CREDITS_ACCOUNT = 23000


def active_workers(src: Sources, cutoff: int = CUTOFF) -> DataFrame:
    """Distinct workers with a service line in or after ``cutoff``."""
    return (src.service.where((F.col("period_end") >= cutoff) & F.col("worker").isNotNull())
            .select(F.col("worker").alias("worker_id")).distinct())


def active_headcount(src: Sources, cutoff: int = CUTOFF, exclude: int = CREDITS_ACCOUNT) -> DataFrame:
    """One row per active employer with its distinct active workers.

    The semi-join of spells to active workers feeds a two-phase distinct
    count, so an employer holding a large share of spells is spread over
    (employer, worker) groups before the final count.
    """
    spells = (src.employment_period.where(F.col("employer_id").isNotNull())
              .select("employer_id", "worker_id"))
    linked = spells.join(active_workers(src, cutoff), "worker_id", "left_semi")
    counts = linked.groupBy("employer_id").agg(F.count_distinct("worker_id").alias("active_workers"))
    employers = src.employer.where(F.col("customer_id") != exclude).select("customer_id")
    return (employers.join(counts, employers["customer_id"] == counts["employer_id"], "inner")
            .select("customer_id", "active_workers"))


def active_employers(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Which employers are active since ``cutoff``, and how many active workers each has."""
    return active_headcount(Sources(spark, base), cutoff)


def active_cutoff_sweep(spark: SparkSession, base: str,
                        cutoffs: tuple[int, ...] = (202101, 202201, 202301, 202401, 202407, 202412)) -> DataFrame:
    """Active employers and active workers for several cutoffs in one pass.

    Each worker's latest service period is computed once; an employer's
    latest active period is the greatest over its linked workers. A cutoff
    then counts everything whose latest period reaches it.
    """
    src = Sources(spark, base)
    last = (src.service.where(F.col("worker").isNotNull())
            .groupBy(F.col("worker").alias("worker_id")).agg(F.max("period_end").alias("last_period")))
    spells = src.employment_period.where(F.col("employer_id").isNotNull()).select("employer_id", "worker_id")
    employers = src.employer.where(F.col("customer_id") != CREDITS_ACCOUNT).select(F.col("customer_id").alias("employer_id"))
    emp_last = (spells.join(employers, "employer_id", "left_semi").join(last, "worker_id")
                .groupBy("employer_id").agg(F.max("last_period").alias("last_period")))
    e_counts = emp_last.agg(*[F.count_if(F.col("last_period") >= c).alias(f"e{c}") for c in cutoffs])
    w_counts = last.agg(*[F.count_if(F.col("last_period") >= c).alias(f"w{c}") for c in cutoffs])
    both = attach(e_counts, w_counts)
    stack = ", ".join(f"{c}, e{c}, w{c}" for c in cutoffs)
    return both.selectExpr(f"stack({len(cutoffs)}, {stack}) as (cutoff, employers, workers)").select(
        F.col("cutoff").cast("int"), F.col("employers").cast("bigint"), F.col("workers").cast("bigint"))
