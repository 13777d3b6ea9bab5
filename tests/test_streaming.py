"""Streaming jobs give the batch answer, and a restart never counts twice."""

from decimal import Decimal
from importlib import resources

from carryover.plans import cohort, contacts
from carryover.streaming import service_streams as S
from tests.compare import assert_same


def sql(name):
    return resources.files("carryover.streaming").joinpath("sql", f"{name}.sql").read_text()


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def same_rows(a, b):
    assert rows_of(a) == rows_of(b)


def test_active_employers_stream_equals_batch_and_restarts(spark, odd_dir, tmp_path):
    root = str(tmp_path / "active")
    first = S.stream_active_employers(spark, odd_dir, root)
    same_rows(first, cohort.active_employers(spark, odd_dir))
    again = S.stream_active_employers(spark, odd_dir, root)
    same_rows(again, first)


def test_latest_officer_stream_equals_batch(spark, odd_dir, tmp_path):
    got = S.stream_latest_officer(spark, odd_dir, str(tmp_path / "officer"))
    same_rows(got, contacts.latest_officer_per_worker(spark, odd_dir))


def test_arrivals_by_month_stream(spark, sf_small, tmp_path):
    assert_same(S.stream_arrivals_by_month(spark, sf_small, str(tmp_path / "arrivals")), sf_small,
                sql("stream_arrivals_by_month"))


def test_return_upsert_stream_equals_accepted_returns(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from carryover.plans import returns
    got = S.stream_return_upsert(spark, odd_dir, str(tmp_path / "upsert"))
    want = returns.load_returns(spark, odd_dir).where(F.col("accepted")).select(*got.columns)
    same_rows(got, want.dropDuplicates())


def test_a_delivery_reads_only_the_buckets_of_its_own_ids(spark, tmp_path):
    def deliver(ids):
        rows = [(i, i % 2, 1, 202401, 2, Decimal(i), None) for i in ids]
        columns = "service_id long, wsr_id long, worker long, period_end int, days_worked long, wages decimal(18,2), created_when timestamp_ntz"
        lines = spark.createDataFrame(rows, columns)
        lines.coalesce(1).write.mode("append").parquet(str(tmp_path / "service.parquet"))
        return {r.wsr_id: (r.lines, r.days, r.wages) for r in S.stream_return_totals(spark, str(tmp_path), str(tmp_path / "run"), ids_per_range=10).collect()}

    deliver([1, 2, 2, 3, 25])
    other = list((tmp_path / "run" / "seen" / "batch_id=0" / "bucket=2").glob("*.parquet"))
    assert other
    for f in other:  # damaged on purpose: a job that reads this bucket fails
        f.write_bytes(b"not parquet")
    found = deliver([3, 4, 11])
    assert found == {0: (2, 4, Decimal(6)), 1: (4, 8, Decimal(40))}
