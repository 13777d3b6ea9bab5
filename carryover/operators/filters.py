"""Mapping specs, row filters, set operations and filter funnels.

A mapping spec is a dict from target field to a source column name or a
``Column``; it compiles to one ``select``. Filters are plain predicates so
Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.columns import is_blank


def apply_mapping(df: DataFrame, spec: dict[str, str | Column | list], types: dict[str, str] | None = None) -> DataFrame:
    """One ``select`` from a mapping spec; other columns are dropped.

    A value may be a source column name (renamed; ignored when the column is
    absent), a ``Column`` expression, or a list of names, of which the first
    that holds a value is taken. One source may feed several fields. ``types`` adds typed NULL fields for targets with no source.
    """
    present = set(df.columns)
    out = []
    for target, source in spec.items():
        if isinstance(source, Column):
            out.append(source.alias(target))
        elif isinstance(source, str):
            if source in present:
                out.append(F.col(source).alias(target))
        elif found := [F.col(name) for name in source if name in present]:
            out.append(F.coalesce(*found).alias(target))
    for target, dtype in (types or {}).items():
        if target not in spec:
            out.append(F.lit(None).cast(dtype).alias(target))
    return df.select(*out)


def filter_period(df: DataFrame, col: str, since: int, key: str | None = None, exclude: int | None = None) -> DataFrame:
    """Rows with ``col >= since``; ``key != exclude`` also drops NULL keys."""
    cond = F.col(col) >= since
    if key is not None and exclude is not None:
        cond = cond & (F.col(key) != exclude)
    return df.where(cond)


def filter_date(df: DataFrame, col: str, after: str, inclusive: bool = False) -> DataFrame:
    """Rows after a date literal (for instance hiding placeholders up to 1900-01-01)."""
    lim = F.lit(after).cast("timestamp_ntz")
    return df.where(F.col(col) >= lim if inclusive else F.col(col) > lim)


def filter_missing(df: DataFrame, cols: Sequence[str], blank: bool = True, key: str | None = "external_id") -> DataFrame:
    """Managed rows where any listed column is NULL (or empty when ``blank``)."""
    cond = None
    for c in cols:
        m = is_blank(c) if blank else F.col(c).isNull()
        cond = m if cond is None else (cond | m)
    out = df.where(cond)
    return out.where(F.col(key).isNotNull()) if key else out


def filter_any_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with at least one non-NULL value among ``cols``."""
    return df.dropna(how="all", subset=list(cols))


def filter_keys(df: DataFrame, col: str, values: Sequence | None = None, between: tuple | None = None) -> DataFrame:
    """Point lookup, IN list or inclusive range."""
    if values is not None:
        return df.where(F.col(col).isin(list(values)))
    if between is not None:
        return df.where(F.col(col).between(*between))
    return df


def filter_like(df: DataFrame, cols: Sequence[str], any_of: Sequence[str] = (), all_of: Sequence[str] = (),
                none_of: Sequence[str] = (), ignore_case: bool = True) -> DataFrame:
    """LIKE and NOT LIKE combinations over several columns."""
    def like(c, p):
        return F.col(c).ilike(p) if ignore_case else F.col(c).like(p)
    cond = F.lit(True)
    if any_of:
        hit = None
        for c in cols:
            for p in any_of:
                h = F.coalesce(like(c, p), F.lit(False))
                hit = h if hit is None else (hit | h)
        cond = cond & hit
    for p in all_of:
        h = None
        for c in cols:
            x = F.coalesce(like(c, p), F.lit(False))
            h = x if h is None else (h | x)
        cond = cond & h
    for p in none_of:
        for c in cols:
            cond = cond & ~F.coalesce(like(c, p), F.lit(False))
    return df.where(cond)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``cols`` with no NULL among them."""
    return df.select(*cols).dropna().distinct()


def union_labelled(frames: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Stack same-shaped frames by name, each tagged with its label."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(label), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def common_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys present in both frames (one column each)."""
    return a.intersect(b)


def missing_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys of ``a`` absent from ``b`` (one column each)."""
    return a.subtract(b)


def filter_funnel(df: DataFrame, steps: Sequence[tuple[str, Column]], key: str) -> DataFrame:
    """Rows and distinct keys left after each cumulative filter, in one pass."""
    aggs, cum = [], None
    for i, (_, cond) in enumerate(steps):
        c = F.coalesce(cond, F.lit(False))
        cum = c if cum is None else (cum & c)
        aggs += [F.count_if(cum).alias(f"__r{i}"), F.count_distinct(F.when(cum, F.col(key))).alias(f"__d{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("name"), F.col(f"__r{i}").alias("rows"),
                 F.col(f"__d{i}").alias("keys")) for i, (n, _) in enumerate(steps)])))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer whitespace (spaces, tabs, newlines) from every text column."""
    from pyspark.sql import types as T

    from carryover.functions.columns import strip_ws
    return df.withColumns({f.name: strip_ws(F.col(f"`{f.name}`")) for f in df.schema.fields
                           if isinstance(f.dataType, T.StringType)})


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Multi-key sort with explicit directions and NULL placement (range-partitioned, not one task)."""
    return df.orderBy(*keys)
