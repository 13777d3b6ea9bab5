"""Schema matching: score source columns against target fields.

The score of a (column, field) pair is a weighted sum of four parts:

* name    - token-set similarity of the lower-cased names (0..1),
* type    - 1 when both types fall in the same bucket, else 0,
* pattern - bonus from value patterns whose cue appears in the field name,
* synonym - 1 when a word of one name has a synonym in the other name.

Every part is a native column expression except the longest common
subsequence inside the name similarity, which is a small vectorised pandas
UDF (bit-parallel, Arrow batches). Pattern shares come from one scan of each
source table over all of its values.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carryover.functions.columns import WHITESPACE

# Weights of the four score parts.
WEIGHTS = {"name": 0.60, "type": 0.20, "pattern": 0.15, "synonym": 0.05}

# Value patterns detected in source columns, tested on stripped text.
PATTERNS = {
    "email": r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$",
    "phone": r"^\+?[0-9\s\-()]{7,}$",
    "url": r"^https?://",
    "postcode": r"^[0-9]{4,5}$",
    "abn": r"^[0-9]{11}$",
}

# Cue words in a field name that let a pattern share count as a bonus:
# pattern -> words, any of which may appear in the lower-cased field name.
PATTERN_CUES = {"email": ["email"], "phone": ["phone"], "url": ["website", "url"], "postcode": ["postal"], "abn": ["abn"]}

# Head words and their synonyms (not transitive).
SYNONYMS = {
    "id": ["identifier", "key", "code"],
    "name": ["title", "label", "description"],
    "email": ["mail", "e-mail"],
    "phone": ["telephone", "mobile", "contact"],
    "address": ["location", "addr"],
    "city": ["town", "municipality"],
    "state": ["province", "region"],
    "zip": ["postcode", "postal_code"],
    "country": ["nation", "territory"],
    "website": ["url", "site", "domain"],
    "industry": ["sector", "field"],
    "revenue": ["income", "sales"],
    "employees": ["staff", "workforce"],
}

CATALOG_COLUMNS = "table_name string, column_name string, data_type string"


def source_columns(spark, tables: dict[str, DataFrame], keep_types: Sequence[str] | None = None) -> DataFrame:
    """Source catalog (table, column, engine type name) from the tables' schemas."""
    rows = []
    for t, df in tables.items():
        for f in df.schema.fields:
            name = f.dataType.simpleString()
            if keep_types is None or any(name.startswith(k) for k in keep_types):
                rows.append((t, f.name, name))
    return spark.createDataFrame(rows, CATALOG_COLUMNS)


def pattern_shares(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Share of stripped non-NULL values matching each pattern, per column (whole column, one scan)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.LongType))]
    aggs = []
    for i, c in enumerate(cols):
        v = F.btrim(F.col(f"`{c}`").cast("string"), F.lit(WHITESPACE))
        aggs.append(F.count(v).alias(f"__n{i}"))
        for p, rx in PATTERNS.items():
            aggs.append(F.count_if(v.rlike(rx)).alias(f"__{p}{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"__n{i}")
        fields = [F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), n.alias("values")]
        for p in PATTERNS:
            fields.append(F.coalesce(F.try_divide(F.col(f"__{p}{i}").cast("double"), n.cast("double")),
                                     F.lit(0.0)).alias(p))
        structs.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*structs)))


def source_bucket(dtype: Column) -> Column:
    """Bucket of an engine type name (upper-cased), first rule wins."""
    t = F.upper(dtype)
    return (F.when(t.contains("CHAR") | (t == "STRING"), "string")
            .when(t.contains("INT") | t.contains("NUMBER") | t.contains("FLOAT") | t.contains("DECIMAL")
                  | t.contains("DOUBLE"), "numeric")
            .when(t.contains("DATE") | t.contains("TIMESTAMP"), "datetime")
            .otherwise("other"))


def target_bucket(ftype: Column) -> Column:
    """Bucket of a target field type (lower-cased), first rule wins; phone, email, url are 'other'."""
    t = F.lower(ftype)
    return (F.when(t.contains("string") | t.contains("textarea") | t.contains("picklist"), "string")
            .when(t.contains("double") | t.contains("currency") | t.contains("percent") | t.contains("int"), "numeric")
            .when(t.contains("date"), "datetime")
            .when(t.contains("boolean"), "boolean")
            .when(t.contains("reference"), "reference")
            .otherwise("other"))


def lcs_bits(a: str, b: str) -> int:
    """Length of the longest common character subsequence (bit-parallel).

    One bit per character of ``a``; each character of ``b`` updates the row
    with a few integer operations, so the cost is O(len(b)) big-integer steps.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    row = full
    for ch in b:
        u = row & masks.get(ch, 0)
        row = ((row + u) | (row - u)) & full
    return len(a) - bin(row).count("1")


@F.pandas_udf(T.IntegerType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised LCS length of two string columns (NULL counts as empty)."""
    return pd.Series([lcs_bits(x or "", y or "") for x, y in zip(a, b)], dtype="int32")


def ratio(a: Column, b: Column) -> Column:
    """2 * LCS / (len a + len b); 0 when both are empty."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(0.0)).otherwise(2.0 * lcs_length(a, b) / total)


def token_set_ratio(a: Column, b: Column) -> Column:
    """Token-set similarity of two names (lower-cased, split on whitespace), 0..1."""
    def tokens(x):
        return F.array_distinct(F.filter(F.split(F.lower(x), r"\s+"), lambda t: t != ""))
    ta, tb = tokens(a), tokens(b)
    inter = F.array_sort(F.array_intersect(ta, tb))
    da = F.array_sort(F.array_except(ta, tb))
    db = F.array_sort(F.array_except(tb, ta))
    si, sa, sb = F.array_join(inter, " "), F.array_join(da, " "), F.array_join(db, " ")
    has_i = F.size(inter) > 0
    full_a = F.when(has_i, F.concat_ws(" ", si, sa)).otherwise(sa)
    full_b = F.when(has_i, F.concat_ws(" ", si, sb)).otherwise(sb)
    full_a = F.when(has_i & (F.size(da) == 0), si).otherwise(full_a)
    full_b = F.when(has_i & (F.size(db) == 0), si).otherwise(full_b)
    best = F.when(has_i, F.greatest(ratio(sa, sb), ratio(si, full_a), ratio(si, full_b), ratio(full_a, full_b))
                  ).otherwise(ratio(sa, sb))
    return (F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0.0))
            .when(has_i & ((F.size(da) == 0) | (F.size(db) == 0)), F.lit(1.0))
            .otherwise(best))


def add_name_score(df: DataFrame, a: str, b: str, out: str = "name") -> DataFrame:
    """Add the token-set similarity of columns ``a`` and ``b`` as ``out``.

    Same result as :func:`token_set_ratio`, computed in stages so that every
    string and every LCS is evaluated once per row.
    """
    def tokens(x):
        return F.array_distinct(F.filter(F.split(F.lower(F.col(x)), r"\s+"), lambda t: t != ""))
    staged = df.withColumns({"__ta": tokens(a), "__tb": tokens(b)})
    staged = staged.withColumns({
        "__i": F.array_sort(F.array_intersect("__ta", "__tb")),
        "__da": F.array_sort(F.array_except("__ta", "__tb")),
        "__db": F.array_sort(F.array_except("__tb", "__ta")),
    })
    has_i = F.size("__i") > 0
    si, sa, sb = F.array_join("__i", " "), F.array_join("__da", " "), F.array_join("__db", " ")
    staged = staged.withColumns({
        "__si": si, "__sa": sa, "__sb": sb,
        "__fa": F.when(has_i & (F.size("__da") > 0), F.concat_ws(" ", si, sa)).when(has_i, si).otherwise(sa),
        "__fb": F.when(has_i & (F.size("__db") > 0), F.concat_ws(" ", si, sb)).when(has_i, si).otherwise(sb),
        "__empty": (F.size("__ta") == 0) | (F.size("__tb") == 0),
        "__subset": has_i & ((F.size("__da") == 0) | (F.size("__db") == 0)),
        "__has_i": has_i,
    })
    staged = staged.withColumns({
        "__r1": ratio(F.col("__sa"), F.col("__sb")),
        "__r2": F.when(F.col("__has_i"), ratio(F.col("__si"), F.col("__fa"))),
        "__r3": F.when(F.col("__has_i"), ratio(F.col("__si"), F.col("__fb"))),
        "__r4": F.when(F.col("__has_i"), ratio(F.col("__fa"), F.col("__fb"))),
    })
    score = (F.when(F.col("__empty"), F.lit(0.0)).when(F.col("__subset"), F.lit(1.0))
             .otherwise(F.greatest("__r1", "__r2", "__r3", "__r4")))
    helpers = ["__ta", "__tb", "__i", "__da", "__db", "__si", "__sa", "__sb", "__fa", "__fb", "__empty",
               "__subset", "__has_i", "__r1", "__r2", "__r3", "__r4"]
    return staged.withColumn(out, score).drop(*helpers)


def synonym_bonus(column: Column, field: Column) -> Column:
    """1 when a head word on one side has a synonym among the words of the other side."""
    cw = F.split(F.lower(column), "_")
    fw = F.split(F.lower(field), "_")
    pairs = []
    for k, v in SYNONYMS.items():
        pairs += [F.lit(k), F.array(*[F.lit(x) for x in v])]
    syn = F.create_map(*pairs)

    def expand(words):
        return F.flatten(F.transform(words, lambda w: F.coalesce(F.try_element_at(syn, w), F.array().cast("array<string>"))))
    hit = F.arrays_overlap(expand(cw), fw) | F.arrays_overlap(expand(fw), cw)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def pattern_bonus(shares: dict[str, Column], field: Column, field_type: Column) -> Column:
    """Sum of shares above 0.5 whose cue is in the field name, plus the largest share for string targets; capped at 1."""
    name = F.lower(field)
    total = F.lit(0.0)
    for p, cues in PATTERN_CUES.items():
        cue = None
        for c in cues:
            hit = name.contains(c)
            cue = hit if cue is None else (cue | hit)
        s = F.coalesce(shares[p], F.lit(0.0))
        total = total + F.when(cue & (s > 0.5), s).otherwise(F.lit(0.0))
    vals = [F.coalesce(shares[p], F.lit(0.0)) for p in PATTERNS]
    top = F.greatest(*vals)
    total = total + F.when((target_bucket(field_type) == "string") & (top > 0.5), top).otherwise(F.lit(0.0))
    return F.least(total, F.lit(1.0))


def score_pairs(columns: DataFrame, shares: DataFrame, fields: DataFrame, weights: dict | None = None) -> DataFrame:
    """Every source column against every target field, with the four parts kept.

    ``columns``: table_name, column_name, data_type. ``shares``: output of
    :func:`pattern_shares` (missing columns get no pattern bonus).
    ``fields``: field, field_type. The pairing is a broadcast nested-loop
    join of two catalogs; its size grows with the schemas, not the data.
    """
    w = weights or WEIGHTS
    cols = columns.join(shares.drop("values"), ["table_name", "column_name"], "left")
    pairs = add_name_score(cols.crossJoin(F.broadcast(fields)), "column_name", "field", "name")
    typ = F.when(source_bucket(F.col("data_type")) == target_bucket(F.col("field_type")), 1.0).otherwise(0.0)
    pat = pattern_bonus({p: F.col(p) for p in PATTERNS}, F.col("field"), F.col("field_type"))
    syn = synonym_bonus(F.col("column_name"), F.col("field"))
    scored = pairs.select("table_name", "column_name", "field", "name", typ.alias("type"),
                          pat.alias("pattern"), syn.alias("synonym"))
    total = (w["name"] * F.col("name") + w["type"] * F.col("type") + w["pattern"] * F.col("pattern")
             + w["synonym"] * F.col("synonym"))
    return scored.withColumn("total", total)


def rank_within(scores: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_fields_per_column(scores: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` fields per (table, column), ties by field name."""
    return rank_within(scores, ["table_name", "column_name"], [F.col("total").desc(), F.col("field").asc()], k).select(
        "table_name", "column_name", "rank", "field", "total")


def top_columns_per_field(scores: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` (table, column) pairs per field, ties by table then column."""
    return rank_within(scores, ["field"], [F.col("total").desc(), F.col("table_name").asc(), F.col("column_name").asc()],
                       k).select("field", "rank", "table_name", "column_name", "total")


def explain_mappings(scores: DataFrame) -> DataFrame:
    """Per (table, column): every candidate field with its score and parts, best first."""
    cand = F.struct(F.col("field"), F.col("total"), F.col("name"), F.col("type"), F.col("pattern"), F.col("synonym"))
    grouped = scores.groupBy("table_name", "column_name").agg(F.collect_list(cand).alias("__c"))
    ordered = F.array_sort("__c", lambda x, y: F.when(x["total"] > y["total"], -1).when(x["total"] < y["total"], 1)
                           .when(x["field"] < y["field"], -1).when(x["field"] > y["field"], 1).otherwise(0))
    return grouped.select("table_name", "column_name", F.get(ordered, 0)["field"].alias("best"),
                          ordered.alias("candidates"))


def best_mapping(scores: DataFrame) -> DataFrame:
    """First-choice field per (table, column); no threshold, not one-to-one."""
    return top_fields_per_column(scores, 1).select("table_name", "column_name", "field", "total")
