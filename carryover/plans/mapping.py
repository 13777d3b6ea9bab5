"""Mapping suggestions: which target field should each source column feed?

Inputs are the source extracts (scanned for value patterns) and a target
field catalog with columns ``field`` and ``field_type`` (for instance the
flattened object descriptions from :func:`target_fields`). Every job here
takes that catalog as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.operators import matching as m
from carryover.sources.tables import Sources, union_all

MAPPED_TABLES = ("employer", "worker", "address")
# Engine types of the columns that take part in scoring.
SCORED_TYPES = ("string", "bigint", "int", "decimal", "timestamp")

FIELD_SCHEMA = T.StructType([T.StructField("field", T.StringType()), T.StructField("field_type", T.StringType())])


def target_fields(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """A target field catalog from (field, type) pairs."""
    return spark.createDataFrame(pairs, FIELD_SCHEMA)


def flatten_descriptions(descriptions: DataFrame) -> DataFrame:
    """Fields of target object descriptions (JSON text in column ``json``).

    Each description has ``fields``: name, type, nillable, defaultedOnCreate,
    picklistValues (value, active) and referenceTo. Required means neither
    nillable nor defaulted; custom means a name ending in __c or __r.
    """
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("type", T.StringType()),
        T.StructField("length", T.IntegerType()), T.StructField("nillable", T.BooleanType()),
        T.StructField("defaultedOnCreate", T.BooleanType()), T.StructField("externalId", T.BooleanType()),
        T.StructField("picklistValues", T.ArrayType(T.StructType([
            T.StructField("value", T.StringType()), T.StructField("active", T.BooleanType())]))),
        T.StructField("referenceTo", T.ArrayType(T.StringType()))])))])
    parsed = descriptions.select(F.from_json("json", schema).alias("d"))
    fields = parsed.select(F.col("d.name").alias("object"), F.explode_outer("d.fields").alias("f"))
    return fields.select(
        "object", F.col("f.name").alias("field"), F.col("f.type").alias("field_type"), F.col("f.length").alias("length"),
        (~F.coalesce(F.col("f.nillable"), F.lit(True)) & ~F.coalesce(F.col("f.defaultedOnCreate"), F.lit(False))).alias("required"),
        (F.col("f.name").endswith("__c") | F.col("f.name").endswith("__r")).alias("custom"),
        F.coalesce(F.col("f.externalId"), F.lit(False)).alias("external_id"),
        F.col("f.picklistValues").alias("picklist"), F.col("f.referenceTo").alias("references"))


def _tables(spark, base, tables):
    src = Sources(spark, base)
    return {t: src.stored(t) for t in tables}


def shares_of(spark: SparkSession, base: str, tables=MAPPED_TABLES) -> DataFrame:
    return union_all([m.pattern_shares(df, t) for t, df in _tables(spark, base, tables).items()])


def pattern_shares(spark: SparkSession, base: str, tables=MAPPED_TABLES) -> DataFrame:
    """Share of values that look like an e-mail, phone, URL, postcode or business number, per column."""
    return shares_of(spark, base, tables)


def pair_catalog(spark: SparkSession, base: str, fields: DataFrame, tables=MAPPED_TABLES,
                 keep_types=None) -> DataFrame:
    cols = m.source_columns(spark, _tables(spark, base, tables), keep_types)
    return cols.crossJoin(F.broadcast(fields))


def type_score(spark: SparkSession, base: str, fields: DataFrame, tables=MAPPED_TABLES) -> DataFrame:
    """Type compatibility of every source column with every target field."""
    pairs = pair_catalog(spark, base, fields, tables)
    sb, tb = m.source_bucket(F.col("data_type")), m.target_bucket(F.col("field_type"))
    return pairs.select("table_name", "column_name", "field", sb.alias("source_bucket"), tb.alias("target_bucket"),
                        F.when(sb == tb, 1.0).otherwise(0.0).alias("score"))


def name_score(spark: SparkSession, base: str, fields: DataFrame, tables=MAPPED_TABLES) -> DataFrame:
    """Token-set similarity of each source column name with each target field name."""
    pairs = pair_catalog(spark, base, fields, tables)
    return m.add_name_score(pairs, "column_name", "field", "score").select("table_name", "column_name", "field", "score")


def pattern_bonus(spark: SparkSession, base: str, fields: DataFrame, tables=MAPPED_TABLES) -> DataFrame:
    """Bonus per column and field from value patterns whose cue appears in the field name."""
    pairs = pair_catalog(spark, base, fields, tables)
    shares = shares_of(spark, base, tables).drop("values")
    j = pairs.join(shares, ["table_name", "column_name"], "left")
    bonus = m.pattern_bonus({p: F.col(p) for p in m.PATTERNS}, F.col("field"), F.col("field_type"))
    return j.select("table_name", "column_name", "field", bonus.alias("bonus"))


def synonym_bonus(spark: SparkSession, base: str, fields: DataFrame, tables=MAPPED_TABLES) -> DataFrame:
    """1 when a word of the column name has a synonym among the field's words, or the other way round."""
    pairs = pair_catalog(spark, base, fields, tables)
    return pairs.select("table_name", "column_name", "field",
                        m.synonym_bonus(F.col("column_name"), F.col("field")).alias("bonus"))


def scores_of(spark: SparkSession, base: str, fields: DataFrame, tables=MAPPED_TABLES) -> DataFrame:
    cols = m.source_columns(spark, _tables(spark, base, tables), SCORED_TYPES)
    return m.score_pairs(cols, shares_of(spark, base, tables), fields)


def score_pairs(spark: SparkSession, base: str, fields: DataFrame, tables=MAPPED_TABLES) -> DataFrame:
    """Total match score of every source column against every target field, parts kept."""
    return scores_of(spark, base, fields, tables).select(
        "table_name", "column_name", "field", "name", "type", "pattern", "synonym", "total")


def top_fields_per_column(spark: SparkSession, base: str, fields: DataFrame, k: int = 5) -> DataFrame:
    """The best target fields for each source column."""
    return m.top_fields_per_column(scores_of(spark, base, fields), k)


def top_columns_per_field(spark: SparkSession, base: str, fields: DataFrame, k: int = 5) -> DataFrame:
    """The best source columns for each target field."""
    return m.top_columns_per_field(scores_of(spark, base, fields), k)


def explain_mappings(spark: SparkSession, base: str, fields: DataFrame) -> DataFrame:
    """Per source column, all candidate fields ranked, with score and reasons."""
    return m.explain_mappings(scores_of(spark, base, fields))


def best_mapping(spark: SparkSession, base: str, fields: DataFrame) -> DataFrame:
    """First-choice target field per source column."""
    return m.best_mapping(scores_of(spark, base, fields))


def suggest_mappings(spark: SparkSession, base: str, fields: DataFrame) -> DataFrame:
    """Per column: the best field, its score, and the ranked explanation of every candidate."""
    scores = scores_of(spark, base, fields)
    best = m.best_mapping(scores)
    return (m.explain_mappings(scores).join(best, ["table_name", "column_name"])
            .select("table_name", "column_name", F.col("field").alias("best"), "total", "candidates"))


def write_suggestions(suggestions: DataFrame, sheet_path: str, explanations_path: str) -> None:
    """Write the mapping sheet as headed CSV and the explanations as nested JSON."""
    from carryover.sources.files import sink_csv, sink_json
    sink_csv(suggestions.select("table_name", "column_name", "best", "total"), sheet_path, single_file=True)
    sink_json(suggestions.select("table_name", "column_name", "best", "candidates"), explanations_path, single_file=True)


# Target field types that hold text besides those named string, textarea or picklist.
TEXT_FIELDS = ["email", "phone", "url", "id"]


def measured_columns(spark: SparkSession, base: str, tables=MAPPED_TABLES) -> DataFrame:
    """Source columns with their type and the longest value as text."""
    parts = []
    for name, df in _tables(spark, base, tables).items():
        fields = df.schema.fields
        wide = df.agg(*[F.max(F.length(F.col(f"`{f.name}`").cast("string"))).alias(f"c{i}") for i, f in enumerate(fields)])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("longest"))
            for i, f in enumerate(fields)]))))
    return union_all(parts)


def check_types(mapped: DataFrame, source_catalog: DataFrame, target_catalog: DataFrame) -> DataFrame:
    """Source and target types side by side per mapped field, with a compatibility verdict.

    ``mapped``: table_name, column_name, field. ``source_catalog``: columns as
    from :func:`measured_columns`. ``target_catalog``: field, field_type,
    length. Text fields take text and numbers: 'compatible' when the longest
    value fits, else 'too long'. Other types are 'compatible' within the same
    bucket and 'incompatible' otherwise; 'unknown' when either side is missing.
    """
    j = (mapped.join(source_catalog, ["table_name", "column_name"], "left")
         .join(target_catalog, "field", "left"))
    sb, tb = m.source_bucket(F.col("data_type")), m.target_bucket(F.col("field_type"))
    text = ((tb == "string") | F.lower("field_type").isin(TEXT_FIELDS)) & sb.isin("string", "numeric")
    verdict = (F.when(F.col("data_type").isNull() | F.col("field_type").isNull(), "unknown")
               .when(text & (F.col("longest") > F.col("length")), "too long")
               .when(text | (sb == tb), "compatible").otherwise("incompatible"))
    return j.select("table_name", "column_name", "field", "data_type", "field_type", "longest", "length",
                    sb.alias("source_bucket"), tb.alias("target_bucket"), verdict.alias("verdict"))


def check_picklist(required: DataFrame, picklist: DataFrame) -> DataFrame:
    """Required values missing from the target's active picklist values.

    ``required``: field, value. ``picklist``: field, value, active.
    """
    active = picklist.where(F.coalesce(F.col("active"), F.lit(False))).select("field", "value").distinct()
    return required.select("field", "value").distinct().join(active, ["field", "value"], "left_anti")
