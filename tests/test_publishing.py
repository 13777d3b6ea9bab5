"""Jobs that change a target publish a new version, and a second run changes nothing."""

import os

from pyspark.sql import functions as F

from carryover.operators.target import TableVersions
from carryover.plans import accounts, contacts, mapping, officers, profiling, returns


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def twice(table, job):
    """The table after ``job`` ran once; fails when a second run changes it."""
    job()
    once = rows(table.read())
    job()
    assert rows(table.read()) == once and table.current() == 3
    return once


def test_registry_backfill(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path))
    table.publish(spark.createDataFrame([("1", "11", None, "old", "5"), ("2", "22", None, "old", "5"), (None, "11", None, "x", "5")],
                                        "external_id string, abn string, registration_date date, status string, osca_code string"))
    registry = spark.createDataFrame([("1 1", None, "Active", None, None)], "australian_business_number string, "
                                     "abn_registration_date_of_effect date, abn_status string, main_industry_class string, "
                                     "main_industry_class_code bigint")
    got = twice(table, lambda: accounts.run_registry_backfill(table, registry))
    assert got == [("1", "11", None, "Registered", None), ("2", "22", None, "old", "5"), (None, "11", None, "x", "5")]


def test_account_delete_and_address_clear(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path / "a"))
    table.publish(spark.createDataFrame([("1", "loader"), ("2", "admin"), (None, "loader")], "external_id string, created_by string"))
    got = twice(table, lambda: accounts.run_account_delete(table, F.col("created_by") == "loader"))
    assert got == [("2", "admin"), (None, "loader")]

    people = TableVersions(spark, str(tmp_path / "c"))
    cols = ", ".join(f"{c} string" for c in ["external_id"] + contacts.ADDRESS_FIELDS)
    people.publish(spark.createDataFrame([["1", "s"] + ["x"] * 9, [None, "s"] + ["x"] * 9], cols))
    got = twice(people, lambda: contacts.run_address_clear(people))
    assert got == [("1",) + (None,) * 10, (None, "s") + ("x",) * 9]


def test_officer_retry_and_crosswalk(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path / "c"))
    table.publish(spark.createDataFrame([("1", None), ("2", None)], "external_id string, officer_id string"))
    retried = spark.createDataFrame([("1", "U1", "Mapped"), ("2", None, "Not Found")], "external_id string, user_id string, result string")
    assert twice(table, lambda: officers.run_officer_retry(table, retried)) == [("1", "U1"), ("2", None)]

    walk = TableVersions(spark, str(tmp_path / "w"))
    walk.publish(spark.createDataFrame([("A", "U1"), ("B", "U2")], "code string, user_id string"))
    changes = spark.createDataFrame([("B", None), ("C", "U3")], "code string, user_id string")
    assert twice(walk, lambda: officers.run_crosswalk_update(walk, changes)) == [("A", "U1"), ("B", None), ("C", "U3")]


def test_returns_and_reports_are_deleted_in_one_version(spark, tmp_path):
    tables = TableVersions(spark, str(tmp_path))
    tables.publish_parts({"return": spark.createDataFrame([(1,), (2,)], "wsr_id bigint"),
                          "service_report": spark.createDataFrame([(1, 7), (2, 8), (None, 9)], "wsr_id bigint, service_id bigint")})
    returns.run_return_delete(tables, spark.createDataFrame([(1,)], "wsr_id bigint"))
    assert tables.versions() == [1, 2]
    assert rows(tables.read(part="return")) == [(2,)]
    assert rows(tables.read(part="service_report")) == [(2, 8), (None, 9)]


def test_return_totals_are_stored(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path))
    table.publish(spark.createDataFrame([("1", 0), ("2", 5)], "external_id string, days_worked bigint").withColumn(
        "wages", F.lit(0).cast("decimal(28,2)")))
    totals = spark.createDataFrame([(1, 12)], "wsr_id bigint, total_days bigint").withColumn(
        "total_wages", F.lit("3.50").cast("decimal(28,2)"))
    got = twice(table, lambda: returns.run_totals_update(table, totals))
    assert [(r[0], r[1], str(r[2])) for r in got] == [("1", 12, "3.50"), ("2", 5, "0.00")]


def test_an_unfinished_version_is_skipped(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path))
    table.publish(spark.range(2))
    os.makedirs(tmp_path / "v2")
    assert table.current() == 1
    assert table.publish(spark.range(3)) == 3 and table.read().count() == 3


def test_a_new_stored_column_shows_up_in_catalogs(spark, sf_small, tmp_path):
    for name in profiling.SOURCE_TABLES:
        df = spark.read.parquet(f"{sf_small}/{name}.parquet").limit(5)
        (df.withColumn("added", F.lit("x")) if name == "worker" else df).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (profiling.column_catalog, profiling.column_population, profiling.sample_column_values, mapping.pattern_shares):
        assert job(spark, str(tmp_path)).where("table_name = 'worker' AND column_name = 'added'").count() == 1


def test_types_are_checked_against_stored_lengths(spark, tmp_path):
    spark.createDataFrame([("abcdef", 123)], "email string, n bigint").write.parquet(f"{tmp_path}/employer.parquet")
    mapped = spark.createDataFrame([("employer", "email", "Mail"), ("employer", "email", "Short"), ("employer", "n", "Day"),
                                    ("employer", "n", "Text"), ("employer", "gone", "Mail")],
                                   "table_name string, column_name string, field string")
    fields = spark.createDataFrame([("Mail", "email", 80), ("Short", "string", 5), ("Day", "date", None), ("Text", "string", 3)],
                                   "field string, field_type string, length int")
    got = {(r["column_name"], r["field"]): r["verdict"] for r in mapping.check_types(
        mapped, mapping.measured_columns(spark, str(tmp_path), ["employer"]), fields).collect()}
    assert got == {("email", "Mail"): "compatible", ("email", "Short"): "too long", ("n", "Day"): "incompatible",
                   ("n", "Text"): "compatible", ("gone", "Mail"): "unknown"}
