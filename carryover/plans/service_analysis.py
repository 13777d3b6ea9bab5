"""Follow-up questions on lodged returns and their service lines.

Months are compared as running numbers (12 * year + month), so a year's end
needs no special case and no date is built per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.functions.columns import clean_text, period_month, period_year
from carryover.operators.aggregates import distinct_rows, parts_for
from carryover.operators.joins import follow_path, join_spread
from carryover.plans.cohort import CREDITS_ACCOUNT
from carryover.sources.tables import Sources


def month_number(period: Column | str) -> Column:
    """Running number of a YYYYMM period's month."""
    return period_year(period) * 12 + period_month(period) - 1


def month_of(moment: Column | str) -> Column:
    """Running number of a timestamp's month."""
    return F.year(moment) * 12 + F.month(moment) - 1


def to_period(number: Column) -> Column:
    """YYYYMM of a running month number."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def is_month(period: Column | str) -> Column:
    """True for periods whose month part lies in 1 to 12; NULL for NULL."""
    return period_month(period).between(1, 12)


def return_period_gaps(spark: SparkSession, base: str, exclude: int = CREDITS_ACCOUNT) -> DataFrame:
    """Per employer, the runs of months between its first and last return that no return covers.

    Returns are reduced to the latest end per employer and start month before
    the window, so an employer with a large share of all returns brings at
    most one row for each calendar month into its group.
    """
    wsr = Sources(spark, base).wsr.where(
        (F.col("employer_id") != exclude) & is_month("period_start") & is_month("period_end")
        & (F.col("period_start") <= F.col("period_end")))
    stretches = (wsr.groupBy("employer_id", month_number("period_start").alias("__start"))
                 .agg(F.max(month_number("period_end")).alias("__end")))
    earlier = Window.partitionBy("employer_id").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (stretches.withColumn("__covered", F.max("__end").over(earlier))
            .where(F.col("__start") > F.col("__covered") + 1))
    return gaps.select("employer_id", to_period(F.col("__covered") + 1).alias("gap_start"),
                       to_period(F.col("__start") - 1).alias("gap_end"),
                       (F.col("__start") - F.col("__covered") - 1).cast("int").alias("months"))


def service_outside_spells(spark: SparkSession, base: str) -> DataFrame:
    """Per employer, service lines with and without an employment spell in the month of service.

    A return with very many lines is joined in parts. Lines are counted per
    employer, worker and month before they meet the spells; those are met by
    worker, so a large employer is spread over its workers.
    """
    src = Sources(spark, base)
    parts = parts_for(src.service)
    service = src.service.where(F.col("worker").isNotNull() & is_month("period_end"))
    lines = distinct_rows(service, parts).select("service_id", "wsr_id", "worker", "wages", month_number("period_end").alias("__month"))
    owners = src.wsr.where(F.col("employer_id").isNotNull()).select("wsr_id", "employer_id")
    worked = (join_spread(lines, owners, "wsr_id", "inner", tasks=parts, sizes=service)
              .repartition(parts, "worker", "employer_id").groupBy("employer_id", "worker", "__month")
              .agg(F.count(F.lit(1)).alias("__lines"), F.sum("wages").alias("__wages")))
    spells = src.employment_period.select(
        F.col("worker_id").alias("worker"), "employer_id", month_of("effective_from_date").alias("__from"),
        month_of("effective_to_date").alias("__to"), F.lit(True).alias("__spell"))
    covers = (F.col("__spell") & F.coalesce(F.col("__from") <= F.col("__month"), F.lit(True))
              & F.coalesce(F.col("__to") >= F.col("__month"), F.lit(True)))
    judged = (worked.join(spells, ["worker", "employer_id"], "left")
              .groupBy("employer_id", "worker", "__month", "__lines", "__wages")
              .agg(F.coalesce(F.bool_or(covers), F.lit(False)).alias("__covered"),
                   F.count("__spell").alias("__spells")))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("__lines"))), F.lit(0)).cast("bigint")
    covered, known = F.col("__covered"), F.col("__spells") > 0
    return judged.groupBy("employer_id").agg(
        F.sum("__lines").cast("bigint").alias("lines"), total(covered).alias("covered"),
        total(~covered & known).alias("outside"), total(~known).alias("no_spell"),
        F.coalesce(F.sum(F.when(~covered, F.col("__wages"))), F.lit(0)).cast("decimal(28,2)").alias("uncovered_wages"))


def service_by_parent(lines: DataFrame, path: Sequence[tuple[str, DataFrame, str]], field: str) -> DataFrame:
    """Lines, distinct workers and wages per value of a distant parent's text field.

    ``path`` leads from the service lines to the table with ``field``, as in
    :func:`follow_path`. Values are compared without outer whitespace and in
    upper case; lines without a value are counted under NULL.
    """
    link, parts = path[0][0], parts_for(lines)
    distinct = distinct_rows(lines.select("service_id", link, "worker", "wages"), parts, ["service_id"])
    # the path is followed once for each parent, and a parent with very many lines is joined in parts
    values = follow_path(lines.select(link).where(F.col(link).isNotNull()).distinct(), path, field, "__value")
    found = join_spread(distinct, values.select(link, F.upper(clean_text("__value")).alias(field)), link, tasks=parts, sizes=lines)
    # lines without a worker are no group that must stay together
    spread = F.when(F.col("worker").isNull(), F.pmod(F.xxhash64("service_id"), F.lit(parts)))
    group = [field, "worker", "__spread"]
    per_worker = (found.withColumn("__spread", spread).repartition(parts, *group).groupBy(*group)
                  .agg(F.count(F.lit(1)).alias("__lines"), F.sum("wages").alias("__wages")))
    return per_worker.groupBy(field).agg(
        F.sum("__lines").cast("bigint").alias("lines"), F.count("worker").alias("workers"),
        F.coalesce(F.sum("__wages"), F.lit(0)).cast("decimal(28,2)").alias("wages"))


def wages_by_employer_state(spark: SparkSession, base: str) -> DataFrame:
    """Service lines, workers and wages by the state of the lodging employer's street address."""
    src = Sources(spark, base)
    path = [("wsr_id", src.wsr, "wsr_id"), ("employer_id", src.employer, "customer_id"),
            ("address_id", src.address, "address_id")]
    return service_by_parent(src.service, path, "state")
