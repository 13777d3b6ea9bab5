"""File and database readers and writers.

* ``scan_jdbc``       - a table or parameterised query from a database, read
                         in parallel slices of a numeric column.
* ``scan_registry``   - a second source whose column names hold spaces and
                         dashes, aliased to snake case.
* ``scan_target``     - exported pages of a target query result (JSON with a
                         ``records`` array and per-record ``attributes``).
* ``scan_crosswalk``  - a headed CSV lookup from a legacy code to an id.
* ``sink_csv`` / ``sink_json`` - reports, rejects, sheets and nested errors,
                         one output folder per run.
* ``stage_partitioned`` / ``read_staged`` - fact extracts partitioned by
                         period year, so period cutoffs prune folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def scan_jdbc(spark: SparkSession, url: str, query: str, partitioning: dict | None = None,
              properties: dict | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Read a table, view or query over JDBC.

    ``partitioning`` = {"column", "lower", "upper", "num"} splits the read
    into parallel range queries on a numeric column.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) src" if " " in query.strip() else query)
              .option("fetchsize", str(fetchsize)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitioning:
        reader = (reader.option("partitionColumn", partitioning["column"])
                  .option("lowerBound", str(partitioning["lower"]))
                  .option("upperBound", str(partitioning["upper"]))
                  .option("numPartitions", str(partitioning["num"])))
    return reader.load()


def scan_registry(source: DataFrame, aliases: dict[str, str], key: str) -> DataFrame:
    """Alias awkward column names, cast the key to text and drop NULL keys."""
    out = source.select(*[F.col(f"`{src}`").alias(dst) for src, dst in aliases.items()])
    return out.withColumn(key, F.col(key).cast("string")).where(F.col(key).isNotNull())


def scan_target(spark: SparkSession, path: str, record_schema: T.StructType) -> DataFrame:
    """Flatten exported result pages: one row per record, envelope removed."""
    page = T.StructType([
        T.StructField("totalSize", T.LongType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("records", T.ArrayType(T.StructType(
            [T.StructField("attributes", T.MapType(T.StringType(), T.StringType()))] + list(record_schema.fields)))),
    ])
    pages = spark.read.schema(page).json(path)
    return pages.select(F.inline("records")).drop("attributes")


def scan_crosswalk(spark: SparkSession, path: str, key: str, value: str, order: str | None = None,
                   error_marker: str = "ERROR") -> DataFrame:
    """Read a headed UTF-8 CSV lookup from ``key`` to ``value``.

    Rows whose value equals the error marker are skipped. When a key occurs
    more than once the last row wins; "last" is the greatest ``order``
    value, by default the position of the row in its file (file name, then
    row offset), so the winner is reproducible.
    """
    raw = (spark.read.option("header", True).option("encoding", "UTF-8")
           .schema(T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())]))
           .csv(path))
    raw = raw.withColumn(key, F.trim(F.col(key))).withColumn(value, F.trim(F.col(value)))
    if order is None:
        raw = (raw.withColumn("__file", F.input_file_name())
               .withColumn("__row", F.monotonically_increasing_id()))
        sort = [F.col("__file").desc(), F.col("__row").desc()]
    else:
        sort = [F.col(order).desc()]
    w = Window.partitionBy(key).orderBy(*sort)
    usable = F.col(value).isNull() | (F.col(value) != error_marker)
    kept = (raw.where(F.col(key).isNotNull() & usable)
            .withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1))
    return kept.select(key, value)


def sink_csv(df: DataFrame, path: str, columns: list[str] | None = None, single_file: bool = False) -> str:
    """Write a headed CSV with a fixed column order to a new folder."""
    out = df.select(*(columns or df.columns))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def sink_json(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write nested records as JSON lines to a new folder."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").json(path)
    return path


def stage_partitioned(df: DataFrame, path: str, period_col: str = "period_end", out_col: str = "period_year",
                      max_rows: int = 5_000_000) -> str:
    """Stage a fact extract as Parquet partitioned by the year of its period.

    Jobs filter facts by a period cutoff; with the year as a partition column
    those filters prune whole folders at planning time. Each task writes its
    own files per year (no shuffle by year, which would send a whole year to
    one task), and files are capped at ``max_rows`` rows.
    """
    staged = df.withColumn(out_col, F.floor(F.col(period_col) / 100).cast("int"))
    (staged.write.mode("errorifexists").option("maxRecordsPerFile", max_rows)
     .partitionBy(out_col).parquet(path))
    return path


def read_staged(spark: SparkSession, path: str, schema: T.StructType, since_period: int | None = None,
                period_col: str = "period_end", out_col: str = "period_year") -> DataFrame:
    """Read a staged fact table; a period cutoff also prunes the year folders."""
    part = T.StructType(list(schema.fields) + [T.StructField(out_col, T.IntegerType())])
    df = spark.read.schema(part).parquet(path)
    if since_period is not None:
        df = df.where((F.col(out_col) >= since_period // 100) & (F.col(period_col) >= since_period))
    return df.drop(out_col)
