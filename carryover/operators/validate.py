"""Validation before a load.

Row rules (required, length, numeric, domain, shape, code membership) are
compiled into one fused aggregate - a single scan however many rules there
are. Uniqueness rules need a grouping each. The result is one row per rule
and column: rule, column, severity, checked, violations, longest, blocking.
Any CRITICAL rule with violations blocks the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.functions.columns import is_blank, try_cast

CRITICAL = "CRITICAL"
WARNING = "WARNING"


@dataclass
class Rule:
    """A per-row rule: ``fails`` marks offending rows; NULL counts as passing."""

    rule: str
    column: str
    severity: str
    fails: Column
    measure: Column | None = None  # reported as ``longest`` (its maximum)
    checked: Column = field(default_factory=lambda: F.lit(True))


@dataclass
class Unique:
    """No value of ``key`` on more than one row; ``violations`` counts those rows.

    ``repeated`` may hold the values found on several rows as its only column.
    :func:`critical_error` then looks them up instead of counting again.
    """

    column: str
    severity: str
    key: Column
    rule: str = "unique"
    repeated: DataFrame | None = None


def required(col: str, severity: str = CRITICAL, name: str | None = None) -> Rule:
    return Rule("required", name or col, severity, is_blank(col))


def max_length(col: str, limit: int, severity: str = WARNING, name: str | None = None) -> Rule:
    ln = F.length(F.col(col))
    return Rule("length", name or col, severity, F.coalesce(ln > limit, F.lit(False)), measure=ln)


def numeric(col: str | Column, name: str, severity: str = WARNING) -> Rule:
    c = F.col(col) if isinstance(col, str) else col
    bad = c.isNotNull() & try_cast(c.cast("string"), "decimal(38,10)").isNull()
    return Rule("numeric", name, severity, F.coalesce(bad, F.lit(False)))


def in_domain(col: str, allowed: Sequence[str], severity: str = WARNING, name: str | None = None) -> Rule:
    c = F.col(col)
    return Rule("domain", name or col, severity, F.coalesce(c.isNotNull() & ~c.isin(list(allowed)), F.lit(False)))


def email_shape(col: str, severity: str = WARNING, name: str | None = None) -> Rule:
    c = F.col(col)
    return Rule("email", name or col, severity, F.coalesce(c.isNotNull() & ~c.contains("@"), F.lit(False)))


def known_code(col: str, known_flag: str, severity: str = WARNING, name: str | None = None) -> Rule:
    """Fails when the code is non-NULL and ``known_flag`` (from a lookup join) is not true."""
    c = F.col(col)
    return Rule("known_code", name or col, severity,
                F.coalesce(c.isNotNull() & ~F.coalesce(F.col(known_flag), F.lit(False)), F.lit(False)))


def check_unique(df: DataFrame, keys: Sequence[str], rows: bool = False) -> DataFrame:
    """Keys seen more than once with their counts, or every offending row."""
    if rows:
        w = Window.partitionBy(*keys)
        return df.withColumn("rows", F.count(F.lit(1)).over(w)).where(F.col("rows") > 1)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def validate(df: DataFrame, rules: Sequence[Rule], uniques: Sequence[Unique] = ()) -> DataFrame:
    """All issues in long form, with ``blocking`` set on every row if any CRITICAL rule fails."""
    parts = []
    if rules:
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, r in enumerate(rules):
            aggs.append(F.count_if(r.checked).alias(f"__c{i}"))
            aggs.append(F.count_if(r.checked & r.fails).alias(f"__v{i}"))
            aggs.append((F.max(r.measure) if r.measure is not None else F.lit(None)).cast("int").alias(f"__m{i}"))
        wide = df.agg(*aggs)
        structs = [F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column"),
                            F.lit(r.severity).alias("severity"), F.col(f"__c{i}").alias("checked"),
                            F.col(f"__v{i}").alias("violations"), F.col(f"__m{i}").alias("longest"))
                   for i, r in enumerate(rules)]
        parts.append(wide.select(F.inline(F.array(*structs))))
    for u in uniques:
        per_key = df.groupBy(u.key.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(per_key.agg(
            F.sum("__n").cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("__k").isNotNull() & (F.col("__n") > 1), F.col("__n"))), F.lit(0)).cast("bigint").alias("violations"),
        ).select(F.lit(u.rule).alias("rule"), F.lit(u.column).alias("column"), F.lit(u.severity).alias("severity"),
                 F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"), "violations",
                 F.lit(None).cast("int").alias("longest")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The issue list has one row per rule, so a global window over it is tiny.
    blocking = F.bool_or((F.col("severity") == CRITICAL) & (F.col("violations") > 0)).over(Window.partitionBy())
    return out.withColumn("blocking", F.coalesce(blocking, F.lit(False)))


def critical_error(df: DataFrame, rules: Sequence[Rule], uniques: Sequence[Unique] = (), out: str = "error") -> DataFrame:
    """Tag each row with its first CRITICAL issue, NULL for rows that may be loaded."""
    checks = [(f"{r.rule} {r.column}", r.checked & r.fails) for r in rules if r.severity == CRITICAL]
    for i, u in enumerate(uniques):
        if u.severity == CRITICAL:
            # NULL keys get a value of their own each, so that they never gather in one group.
            spread = F.coalesce(u.key.cast("string"), F.concat(F.lit("\0"), F.monotonically_increasing_id().cast("string")))
            df = df.withColumn(f"__u{i}", spread)
            if u.repeated is None:
                df = df.withColumn(f"__n{i}", F.count(F.lit(1)).over(Window.partitionBy(f"__u{i}")))
                checks.append((f"{u.rule} {u.column}", F.col(f"__n{i}") > 1))
            else:
                known = u.repeated.select(F.col(u.repeated.columns[0]).cast("string").alias(f"__n{i}"))
                df = df.join(known, F.col(f"__u{i}") == F.col(f"__n{i}"), "left")
                checks.append((f"{u.rule} {u.column}", F.col(f"__n{i}").isNotNull()))
    return split_invalid(df, checks, out).drop(*[f"__{k}{i}" for i in range(len(uniques)) for k in "un"])


def check_overflow(df: DataFrame, cols: Sequence[str], limit: str = "999999999999.99") -> DataFrame:
    """Per amount column: non-NULL values, values strictly above the limit, and the maximum.

    Runs on the stored decimals, before any narrowing cast; negatives never count.
    """
    lim = F.lit(limit).cast("decimal(38,2)")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"__n{i}"), F.count_if(F.col(c) > lim).alias(f"__o{i}"), F.max(c).alias(f"__m{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("checked"),
                        F.col(f"__o{i}").alias("over"), F.col(f"__m{i}").cast("decimal(18,2)").alias("max_value"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*structs)))


def split_invalid(df: DataFrame, rules: Sequence[tuple[str, Column]], reason: str = "reason") -> DataFrame:
    """Tag each row with its first failing rule (NULL when it passes every rule)."""
    expr = None
    for name, fails in rules:
        cond = F.coalesce(fails, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(reason, expr)



def check_contract(fields: DataFrame, expected: DataFrame, key_field: str) -> DataFrame:
    """Expected target fields against a field catalog, and the upsert key's flag.

    ``fields``: field, external_id (boolean), as from the flattened object
    descriptions. ``expected``: field. One row per expected field: present,
    and for the key field whether it is flagged as an external id; ``ok``
    is false for a missing field or an unflagged key.
    """
    cat = fields.select(F.col("field").alias("__f"), F.coalesce(F.col("external_id"), F.lit(False)).alias("__x"))
    j = expected.select("field").distinct().join(cat, F.col("field") == F.col("__f"), "left")
    is_key = F.col("field") == key_field
    return j.select("field", F.col("__f").isNotNull().alias("present"),
                    F.when(is_key, F.coalesce(F.col("__x"), F.lit(False))).alias("key_is_external_id"),
                    (F.col("__f").isNotNull() & (~is_key | F.coalesce(F.col("__x"), F.lit(False)))).alias("ok"))
