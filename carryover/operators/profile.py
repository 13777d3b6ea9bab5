"""Profiling and discovery: population, lengths, prefixes, catalogs, searches.

Per-column statistics are fused into a single aggregate per table (one scan)
and reshaped to long form afterwards with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carryover.functions.columns import percent


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def q(name: str) -> Column:
    """Column reference that tolerates spaces and dashes in the name."""
    return F.col(f"`{name}`")


def _long_form(wide: DataFrame, table: str, per_column: dict[str, dict[str, Column]]) -> DataFrame:
    """Turn one wide aggregate row into one row per column."""
    structs = []
    for col, fields in per_column.items():
        structs.append(F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                *[expr.alias(k) for k, expr in fields.items()]))
    return wide.select(F.inline(F.array(*structs)))


def profile_population(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Populated, NULL and empty-text counts per column with the NULL percentage."""
    cols = list(cols or df.columns)
    texts = set(text_columns(df))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(q(c)).alias(f"__p{i}"))
        if c in texts:
            aggs.append(F.count_if(F.trim(q(c)) == "").alias(f"__e{i}"))
    wide = df.agg(*aggs)
    per = {}
    for i, c in enumerate(cols):
        rows = F.col("__rows")
        nulls = rows - F.col(f"__p{i}")
        per[c] = {
            "rows": rows,
            "populated": F.col(f"__p{i}"),
            "nulls": nulls,
            "empty": F.col(f"__e{i}") if c in texts else F.lit(0).cast("bigint"),
            "null_pct": percent(nulls, rows),
        }
    return _long_form(wide, table, per)


def profile_lengths(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL count and minimum, maximum and mean character length per text column."""
    cols = list(cols or text_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        ln = F.length(q(c))
        aggs += [F.count(q(c)).alias(f"__n{i}"), F.min(ln).alias(f"__mi{i}"),
                 F.max(ln).alias(f"__ma{i}"), F.avg(ln).alias(f"__av{i}")]
    wide = df.agg(*aggs)
    per = {c: {"values": F.col(f"__n{i}"), "min_len": F.col(f"__mi{i}").cast("int"),
               "max_len": F.col(f"__ma{i}").cast("int"), "avg_len": F.col(f"__av{i}").cast("double")}
           for i, c in enumerate(cols)}
    return _long_form(wide, table, per)


def melt(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column_name",
         value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to text) into (name, value) rows."""
    items = F.array(*[F.struct(F.lit(c).alias(name), q(c).cast("string").alias(value)) for c in cols])
    return df.select(*keep, F.inline(items))


def length_histogram(df: DataFrame, cols: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` most common lengths per column, ties by smaller length."""
    long = melt(df, cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", F.length("value").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("values"))
    w = Window.partitionBy("column_name").orderBy(F.col("values").desc(), F.col("length").asc())
    return counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= top).drop("__r")


def profile_prefixes(df: DataFrame, table: str, cols: Sequence[str], classes: dict[str, Sequence[str]]) -> DataFrame:
    """Per column: values, a count per prefix class, 'other', and the first class's share."""
    aggs = []
    per = {}
    first = next(iter(classes))
    for i, c in enumerate(cols):
        present = F.coalesce(F.trim(q(c)) != "", F.lit(False))
        squeezed = F.regexp_replace(q(c), " ", "")
        hits = {}
        for label, prefixes in classes.items():
            cond = None
            for p in prefixes:
                h = squeezed.startswith(p)
                cond = h if cond is None else (cond | h)
            hits[label] = cond
        any_hit = None
        for cond in hits.values():
            any_hit = cond if any_hit is None else (any_hit | cond)
        aggs.append(F.count_if(present).alias(f"__v{i}"))
        for j, (label, cond) in enumerate(hits.items()):
            aggs.append(F.count_if(present & cond).alias(f"__h{i}_{j}"))
        aggs.append(F.count_if(present & ~any_hit).alias(f"__o{i}"))
        fields = {"values": F.col(f"__v{i}")}
        for j, label in enumerate(classes):
            fields[label] = F.col(f"__h{i}_{j}")
        fields["other"] = F.col(f"__o{i}")
        fields[f"{first}_pct"] = percent(F.col(f"__h{i}_0"), F.col(f"__v{i}"))
        per[c] = fields
    return _long_form(df.agg(*aggs), table, per)


def profile_pair(df: DataFrame, a: str, b: str, label: str, text: bool) -> DataFrame:
    """Both present, only one, neither, same and different for two columns."""
    def present(c):
        return F.coalesce(F.trim(q(c)) != "", F.lit(False)) if text else q(c).isNotNull()
    pa, pb = present(a), present(b)
    return df.agg(
        F.count_if(pa & pb).alias("both"),
        F.count_if(pa & ~pb).alias("only_first"),
        F.count_if(~pa & pb).alias("only_second"),
        F.count_if(~pa & ~pb).alias("neither"),
        F.count_if(pa & pb & (q(a) == q(b))).alias("same"),
        F.count_if(pa & pb & (q(a) != q(b))).alias("different"),
    ).select(F.lit(label).alias("pair"), "*")


def search_values(df: DataFrame, table: str, pattern: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values matching a case-insensitive LIKE pattern, per text column, with row counts."""
    cols = list(cols or text_columns(df))
    long = melt(df, cols).where(F.col("value").ilike(pattern))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))


def sample_values(df: DataFrame, table: str, n: int = 5) -> DataFrame:
    """Up to ``n`` distinct non-NULL values per column, rendered as text."""
    def render(f: T.StructField) -> Column:
        c = q(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        return c.cast("string")
    items = F.array(*[F.struct(F.lit(f.name).alias("column_name"), render(f).alias("value")) for f in df.schema.fields])
    long = df.select(F.inline(items)).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    picked = long.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
    got = picked.groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("samples"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    return (names.join(got, "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.coalesce(F.size("samples"), F.lit(0)).cast("int").alias("n_samples"),
                    F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples")))


CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
    T.StructField("data_precision", T.IntegerType()), T.StructField("data_scale", T.IntegerType()),
    T.StructField("data_length", T.IntegerType()), T.StructField("nullable", T.BooleanType()),
])


def type_name(dt: T.DataType) -> str:
    """The engine's short name: string, bigint, int, decimal, date, timestamp_ntz."""
    if isinstance(dt, T.DecimalType):
        return "decimal"
    return dt.simpleString()


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame], include: Sequence[str] | None = None,
                   exclude: Sequence[str] = (), nullable_from_schema: bool = False) -> DataFrame:
    """One row per column of each kept table, from the tables' schemas.

    Table lists are trimmed and upper-cased and compared with upper-cased
    names; exclude wins. Files carry no constraints, so every column is
    reported nullable unless ``nullable_from_schema``.
    """
    inc = {t.strip().upper() for t in include} if include is not None else None
    exc = {t.strip().upper() for t in exclude}
    rows = []
    for name, df in tables.items():
        up = name.upper()
        if (inc is not None and up not in inc) or up in exc:
            continue
        for pos, f in enumerate(df.schema.fields, start=1):
            dt = f.dataType
            prec = dt.precision if isinstance(dt, T.DecimalType) else None
            scale = dt.scale if isinstance(dt, T.DecimalType) else None
            rows.append((name, f.name, pos, type_name(dt), prec, scale, None,
                         f.nullable if nullable_from_schema else True))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def search_catalog(catalog: DataFrame, patterns: Sequence[str], skip_tables: Sequence[str] = ("journal", "test", "tmp"),
                   types: Sequence[str] | None = None) -> DataFrame:
    """Columns whose names contain a pattern (case-insensitive), first pattern wins."""
    name = F.lower(F.col("column_name"))
    first = None
    for p in patterns:
        hit = name.contains(p.lower())
        first = F.when(hit, F.lit(p)) if first is None else first.when(hit, F.lit(p))
    out = catalog.withColumn("pattern", first).where(F.col("pattern").isNotNull())
    for s in skip_tables:
        out = out.where(~F.lower(F.col("table_name")).contains(s.lower()))
    if types:
        out = out.where(F.col("data_type").isin(list(types)))
    return out.select("table_name", "column_name", "data_type", "pattern")


def table_inventory(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row count per existing table; absent tables (None) give no row."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items() if df is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
