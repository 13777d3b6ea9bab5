"""Loads of linked tables, quarantine, inserts and deliveries, run twice or with faults made up for the tests."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carryover.operators import delivery
from carryover.operators.joins import join_spread
from carryover.operators.target import TableVersions
from carryover.plans import returns
from carryover.sources.tables import Sources
from tests.plan_nodes import name, walk


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_families_are_loaded_once(spark, folder, tmp_path, request):
    base = request.getfixturevalue(folder)
    tables = TableVersions(spark, str(tmp_path / "t"))
    first = returns.run_family_load(spark, base, tables, str(tmp_path / "r1"))
    outcomes = {r["outcome"] for r in first.select("outcome").distinct().collect()}
    assert outcomes == {"created", "rejected"} and tables.versions() == [1]
    again = returns.run_family_load(spark, base, tables, str(tmp_path / "r2"))
    assert again.where("outcome not in ('unchanged', 'rejected')").isEmpty() and tables.versions() == [1]
    assert again.count() == first.count()

    created = first.where("outcome = 'created'")
    for kind, part in (("parent", "return"), ("child", "service_report")):
        assert tables.read(part=part).count() == created.where(F.col("kind") == kind).count()
    reports, parents = tables.read(part="service_report"), tables.read(part="return").select(F.col("external_id").alias("p"))
    assert reports.join(parents, reports["parent_external_id"] == parents["p"], "left_anti").isEmpty()
    errors = tables.read(part="errors")
    rejected = first.where("outcome = 'rejected'")
    assert errors.agg(F.sum(F.size("lines"))).first()[0] == rejected.where("kind = 'child'").count()


def test_every_family_row_has_one_outcome(spark, sf_small, tmp_path):
    found = returns.run_family_load(spark, sf_small, TableVersions(spark, str(tmp_path / "t")), str(tmp_path / "r"))
    assert found.groupBy("kind", "external_id").count().where("count > 1").isEmpty()
    order, seen = (0, -1), set()
    for name in sorted(os.listdir(tmp_path / "r")):
        if name.startswith("part-"):
            for line in open(tmp_path / "r" / name):
                op = json.loads(line)
                assert order < (order := (op["request"], op["op_index"]))
                if op["kind"] == "parent":
                    seen.add(f"@{{return_{op['external_id']}.id}}")
                else:
                    assert json.loads(op["body"])["Return__c"] in seen
    assert seen


def test_corrected_returns_leave_the_quarantine(spark, sf_small, tmp_path):
    src, table = Sources(spark, sf_small), TableVersions(spark, str(tmp_path))
    first = {r["reason"]: r["rows"] for r in returns.run_return_quarantine(src, table).collect()}
    expected = {r["reason"]: r["count"] for r in returns.quarantine(src).where("reason is not null").groupBy("reason").count().collect()}
    assert first == expected | {"released": 0}
    known = src.employer.agg(F.min("customer_id")).first()[0]
    corrected = src.replace("wsr", src.wsr.withColumn("employer_id", F.lit(known).cast("bigint")))
    later = {r["reason"]: r["rows"] for r in returns.run_return_quarantine(corrected, table).collect()}
    gone = first.get("null_employer", 0) + first.get("no_parent", 0)
    assert gone and later["released"] >= gone - later.get("overflow", 0) and "no_parent" not in later


def test_new_reports_get_ids_of_their_own(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path / "t"))
    lines = spark.createDataFrame([(1, i) for i in range(50)] + [(1, 7)], "wsr_id bigint, service_id bigint").repartition(4)
    returns.run_report_insert(table, lines, str(tmp_path / "e1"))
    more = spark.createDataFrame([(1, 3), (2, 1), (2, 2)], "wsr_id bigint, service_id bigint")
    returns.run_report_insert(table, more, str(tmp_path / "e2"))
    assert sorted(r["id"] for r in table.read().collect()) == list(range(1, 53))
    errors = [spark.read.option("header", True).csv(str(tmp_path / e)).collect() for e in ("e1", "e2")]
    assert [[tuple(r) for r in e] for e in errors] == [[("1_7", "key duplicate")], [("1_3", "key exists")]]


def test_a_batch_with_an_outcome_is_not_sent_again(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    rows = spark.createDataFrame([(f"{i:03}", i // 10) for i in range(40)], "external_id string, batch int")

    def send(part: pd.DataFrame) -> pd.DataFrame:
        name = sent / str(part["batch"].iloc[0])
        name.write_text(name.read_text() + "x" if name.exists() else "x")
        if part["batch"].iloc[0] == 2:
            raise ValueError("refused")
        return pd.DataFrame({"ok": [True] * len(part), "error": [None] * len(part)})

    outcomes = str(tmp_path / "outcomes")
    delivery.deliver_batches(rows.where("batch < 3"), send, outcomes=outcomes).collect()
    found = delivery.deliver_batches(rows, send, outcomes=outcomes)  # as after a lost task: three batches have a note
    assert {(r["batch"], r["ok"]) for r in found.collect()} == {(0, True), (1, True), (2, False), (3, True)}
    assert found.count() == 40 and {p.name: p.read_text() for p in sent.iterdir()} == {str(i): "x" for i in range(4)}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_a_heavy_key_is_joined_in_parts(spark, static_plans, how):
    rows = spark.createDataFrame([(1 if i % 3 else i if i % 2 else None, i) for i in range(6000)], "k int, v int").repartition(3)
    lookup = spark.createDataFrame([(i, f"n{i}") for i in range(0, 6000, 5)] + [(1, "one"), (None, "none")], "k int, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_spread(rows, lookup, "k", how, rows_per_part=100)
        plain = rows.join(lookup, "k", how)
        assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in sizes) < 0.5 * joined.count()
        dealt = join_spread(rows, lookup, "k", how, rows_per_part=100, tasks=9, sizes=rows.union(rows))
        assert sorted(map(tuple, dealt.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        assert dealt.rdd.getNumPartitions() == 9
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_are_nested_with_one_shuffle(spark, static_plans):
    wsr = spark.createDataFrame([(1,), (1,), (2,), (None,)], "wsr_id bigint")
    a, b, c = (1, 5, 202301, 3, None), (1, 5, 202301, 4, None), (None, None, None, None, None)
    lines = [(1, *b), (1, *a), (1, *c), (None, *a), (3, *a)] * 3
    service = spark.createDataFrame(lines, "wsr_id bigint, service_id bigint, worker bigint, period_end int, "
                                           "days_worked bigint, wages decimal(18,2)").repartition(5)
    nested = returns.nest_lines(wsr, service)
    assert sorted(((r["wsr_id"], [tuple(x) for x in r["lines"]]) for r in nested.collect()), key=str) == [
        (1, [c, a, b]), (1, [c, a, b]), (2, []), (None, [])]
    few = spark.range(9).selectExpr("id % 3 as wsr_id", "id as service_id", "id as worker", "1 as period_end", "id as days_worked", "id as wages")
    plan = returns.nest_lines(few.select("wsr_id"), few)._jdf.queryExecution().executedPlan()
    assert [name(n) for n in walk(plan)].count("Exchange") == 1
