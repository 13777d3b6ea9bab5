"""Incremental versions of the cohort, totals, arrivals, officer and return jobs.

Each job reads an extract as a stream of new files, processes micro-batches
with ``foreachBatch`` and writes one output folder per batch id. A batch that
is replayed after a failure overwrites its own folder, so results are never
counted twice; the checkpoint records which batches are committed. The final
answer is a batch query over the per-batch outputs, which are small partial
aggregates or candidate rows, never the whole stream held in state.

Copies of a line (same service_id, identical rows) count once however far
apart they arrive, and no line is ever dropped as late. The jobs that add up
lines keep an index of the ids seen so far, in buckets of neighbouring ids: a
delivery reads the buckets its own ids fall into, adds up the lines that are
new, and leaves all earlier lines alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carryover.plans.cohort import CREDITS_ACCOUNT, CUTOFF
from carryover.session import cut_lineage, new_run_dir
from carryover.sources.tables import SCHEMAS, Sources, table_path

@dataclass
class StreamRun:
    """Folders of one streaming job: checkpoint and per-batch outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_for(spark: SparkSession, name: str, root: str | None) -> StreamRun:
    return StreamRun(root or new_run_dir(spark, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, base: str, table: str, bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """A source extract as a stream of newly arriving files (explicit schema).

    A table stored as a folder streams every file added to it; a table stored
    as one file streams that file. A micro-batch takes as many waiting files as
    stay below ``bytes_per_trigger``.
    """
    path = table_path(base, table)
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", bytes_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).option("recursiveFileLookup", "true").parquet(folder)


def batch_writer(path: str, transform):
    """``foreachBatch`` function writing ``transform(batch)`` to ``path/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_to_end(stream: DataFrame, fn, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed per-batch outputs (empty when none were written)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------------ lines seen before

ID_BUCKETS = 1024
IDS_PER_RANGE = 1 << 16


def id_bucket(key: Column, ids_per_range: int = IDS_PER_RANGE) -> Column:
    """Bucket of an id: neighbouring ids share one, so that a delivery of new lines touches few. NULL falls into the first."""
    return F.coalesce(F.pmod(F.floor(key / ids_per_range), F.lit(ID_BUCKETS)), F.lit(0)).cast("int")


def unseen_lines(batch: DataFrame, index: str, batch_id: int, key: str = "service_id", ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """One row per ``key`` of the batch that no earlier batch has brought, with its ``bucket``.

    Only the index buckets that the batch touches are read, and only what
    earlier batches wrote there, so a repeated batch finds the same lines again.
    """
    rows = batch.dropDuplicates([key]).withColumn("bucket", id_bucket(F.col(key), ids_per_range))
    if batch_id == 0:
        return rows
    touched = [r["bucket"] for r in batch.select(id_bucket(F.col(key), ids_per_range).alias("bucket")).distinct().collect()]  # at most ID_BUCKETS
    seen = (read_batches(batch.sparkSession, index, f"{key} bigint, batch_id bigint, bucket int")
            .where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched)).select(F.col(key).alias("seen_key")))
    return rows.join(seen, F.col(key).eqNullSafe(F.col("seen_key")), "left_anti")


def unseen_writer(index: str, outputs: Mapping[str, Callable[[DataFrame], DataFrame]], key: str = "service_id",
                  ids_per_range: int = IDS_PER_RANGE):
    """``foreachBatch`` function that writes each output from the batch's new lines, and their ids to the index."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_lines(batch, index, batch_id, key, ids_per_range).persist()
        try:
            for path, transform in outputs.items():
                batch_writer(path, transform)(rows.drop("bucket"), batch_id)
            (rows.select(key, "bucket").repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{index}/batch_id={batch_id}"))
        finally:
            rows.unpersist()
    return write


# ------------------------------------------------------------------ cohort


def stream_active_employers(spark: SparkSession, base: str, root: str | None = None, cutoff: int = CUTOFF) -> DataFrame:
    """Active employers and headcounts kept current as service lines arrive.

    Each batch writes the distinct active workers it saw; the cohort is the
    static spells joined to the union of those workers, so repeated or late
    lines never count twice.
    """
    run = run_for(spark, "active-employers", root)
    lines = read_stream(spark, base, "service")
    path = run.output("active_workers")

    def workers(batch: DataFrame) -> DataFrame:
        return (batch.where((F.col("period_end") >= cutoff) & F.col("worker").isNotNull())
                .select(F.col("worker").alias("worker_id")).distinct())
    run_to_end(lines, batch_writer(path, workers), run.checkpoint)
    seen = read_batches(spark, path, "worker_id bigint").distinct()
    src = Sources(spark, base)
    spells = src.employment_period.where(F.col("employer_id").isNotNull()).select("employer_id", "worker_id")
    counts = (spells.join(seen, "worker_id", "left_semi").groupBy("employer_id")
              .agg(F.count_distinct("worker_id").alias("active_workers")))
    employers = src.employer.where(F.col("customer_id") != CREDITS_ACCOUNT).select("customer_id")
    return (employers.join(counts, employers["customer_id"] == counts["employer_id"])
            .select("customer_id", "active_workers"))


# ------------------------------------------------------------------ return totals

LATE_AFTER_DAYS = 365


def period_month_end(period: Column) -> Column:
    """Last day of the month of a YYYYMM period."""
    first = F.try_to_date(F.format_string("%06d01", period), "yyyyMMdd")
    return F.last_day(first)


def is_late(created: Column, period: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """Arrival more than ``days`` after the last day of the period's month."""
    deadline = F.date_add(period_month_end(period), days).cast("timestamp_ntz")
    return F.coalesce(created > deadline, F.lit(False))


def stream_return_totals(spark: SparkSession, base: str, root: str | None = None, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Running days and wages per return; very late lines are counted apart and go to a side table.

    Each batch adds up its new lines per return. The answer adds those sums,
    so neither a large return nor a long history of lines is read again.
    """
    run = run_for(spark, "return-totals", root)
    sums = run.output("totals")

    def late_lines(new: DataFrame) -> DataFrame:
        return new.where(is_late(F.col("created_when"), F.col("period_end")))

    def totals(new: DataFrame) -> DataFrame:
        late = is_late(F.col("created_when"), F.col("period_end"))
        return new.groupBy("wsr_id").agg(
            F.count_if(~late).alias("lines"), F.sum(F.when(~late, F.col("days_worked"))).alias("days"),
            F.sum(F.when(~late, F.col("wages"))).cast("decimal(28,2)").alias("wages"), F.count_if(late).alias("late_lines"))
    outputs = {sums: totals, run.output("late_lines"): late_lines}
    run_to_end(read_stream(spark, base, "service"), unseen_writer(run.output("seen"), outputs, ids_per_range=ids_per_range), run.checkpoint)
    parts = read_batches(spark, sums, "wsr_id bigint, lines bigint, days bigint, wages decimal(28,2), late_lines bigint")
    return parts.groupBy("wsr_id").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("days"),
        F.coalesce(F.sum("wages"), F.lit(0)).cast("decimal(28,2)").alias("wages"), F.sum("late_lines").alias("late_lines"))


# ------------------------------------------------------------------ arrivals by month


def months_back(ts: Column, months: int) -> Column:
    """YYYYMM of the month ``months`` before the month of ``ts``."""
    idx = F.year(ts) * 12 + F.month(ts) - 1 - months
    return (F.floor(idx / 12) * 100 + (idx % 12) + 1).cast("int")


def stream_arrivals_by_month(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Service lines and wages per calendar month of arrival, added up from each batch's new lines."""
    run = run_for(spark, "arrivals", root)
    path = run.output("months")

    def months(new: DataFrame) -> DataFrame:
        month = F.date_trunc("month", F.col("created_when")).cast("timestamp_ntz")
        back = F.coalesce(F.col("period_end") < months_back(F.col("created_when"), 12), F.lit(False))
        return new.groupBy(month.alias("month_start")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("wages").cast("decimal(28,2)").alias("wages"), F.count_if(back).alias("back_dated"))
    run_to_end(read_stream(spark, base, "service"), unseen_writer(run.output("seen"), {path: months}), run.checkpoint)
    parts = read_batches(spark, path, "month_start timestamp_ntz, lines bigint, wages decimal(28,2), back_dated bigint")
    return parts.groupBy("month_start").agg(
        F.sum("lines").alias("lines"), F.sum("wages").cast("decimal(28,2)").alias("wages"), F.sum("back_dated").alias("back_dated"))


# ------------------------------------------------------------------ latest officer

VISIT_MEMBER_DDL = ("field_officer_visit_id bigint, customer_id bigint, assigned_to string, "
                    "visit_created_when timestamp_ntz, created_when timestamp_ntz")


def stream_latest_officer(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each worker's latest assigned officer as memberships arrive, in any order.

    Every batch keeps its own best row per worker; the answer is the best of
    those candidates, so arrival order never changes it.
    """
    from carryover.plans.contacts import latest_officer
    run = run_for(spark, "latest-officer", root)
    members = read_stream(spark, base, "visit_member")
    path = run.output("candidates")

    def best(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("assigned_to").isNotNull())
                .transform(lambda b: _best_rows(b)))
    run_to_end(members, batch_writer(path, best), run.checkpoint)
    cands = read_batches(spark, path, VISIT_MEMBER_DDL)
    return latest_officer(cands)


def _best_rows(batch: DataFrame) -> DataFrame:
    from carryover.operators.joins import top_per_key
    from carryover.plans.contacts import officer_order
    return top_per_key(batch, ["customer_id"], officer_order())


# ------------------------------------------------------------------ return upsert


def stream_return_upsert(spark: SparkSession, base: str, root: str | None = None, cutoff: int = CUTOFF) -> DataFrame:
    """Upsert returns as they are received; the target holds the latest version per return.

    Each batch maps its returns against the static adjustments, invoices and
    employers, sets aside unknown employers, and appends the mapped rows
    tagged with the batch id. The target is the fold of those rows per
    external id, the latest submission last, where a NULL never overwrites a value.
    """
    from carryover.plans.returns import ReturnLookups, map_returns, return_lookups
    run = run_for(spark, "return-upsert", root)
    lookups = ReturnLookups(*map(cut_lineage, return_lookups(Sources(spark, base))))  # once, not in every batch
    wsr = read_stream(spark, base, "wsr")
    up_path, aside_path = run.output("upserts"), run.output("set_aside")
    cols = ["external_id", "employer_external_id", "submitted", "days_worked", "wages", "charges", "interest",
            "invoice_amount"]

    def mapped(batch: DataFrame) -> DataFrame:
        chosen = batch.where((F.col("period_end") >= cutoff) & (F.col("employer_id") != CREDITS_ACCOUNT))
        return map_returns(lookups, chosen, keep=["date_received"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = mapped(batch).persist()
        try:
            rows.where(F.col("accepted")).select(*cols, "date_received").withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
                .write.mode("overwrite").parquet(f"{up_path}/batch_id={batch_id}")
            rows.where(~F.col("accepted")).select("external_id", "employer_external_id") \
                .withColumn("reason", F.lit("no account")) \
                .write.mode("overwrite").parquet(f"{aside_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()
    run_to_end(wsr, write, run.checkpoint)
    schema = ("external_id string, employer_external_id string, submitted date, days_worked bigint, "
              "wages decimal(18,2), charges decimal(18,2), interest decimal(18,2), invoice_amount decimal(18,2)")
    ups = read_batches(spark, up_path, schema + ", date_received timestamp_ntz, batch_id bigint")
    return ups.groupBy("external_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("date_received", "batch_id"))).alias(c) for c in cols[1:]]
    ).select(*cols)
