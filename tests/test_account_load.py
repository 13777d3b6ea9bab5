"""The full account load: validate, upsert a new version, write rejects, reconcile."""

import pytest
from pyspark.sql import functions as F

from carryover.operators.target import TableVersions
from carryover.plans import accounts, contacts, keyed_load


def ordered(df):
    return sorted(map(tuple, df.collect()), key=str)


def read_csv(spark, path):
    return spark.read.option("header", True).csv(path).collect()


def test_nameless_accounts_are_rejected_and_the_rest_loaded(spark, odd_dir, tmp_path):
    rows = accounts.load_accounts(spark, odd_dir)
    target = TableVersions(spark, str(tmp_path / "account"))
    for run in ("first", "second"):
        report = {r["metric"]: r for r in accounts.run_account_load(rows, target.root, str(tmp_path / run)).collect()}
        counts = {m: r["count"] for m, r in report.items()}
        assert counts["source_rows"] == counts["rejected"] + counts["created"] + counts["updated"]
        assert (counts["created"] == 0) == (run == "second")
        assert report["duplicate_external_ids"]["status"] == "PASS"
        order = sorted(r["external_id"] for r in rows.collect())
        nameless = {r["external_id"] for r in rows.where("name IS NULL").collect()}
        rejects = read_csv(spark, str(tmp_path / run / "rejects"))
        assert nameless and {r["external_id"] for r in rejects} == nameless
        for r in rejects:
            idx = order.index(r["external_id"])
            assert (int(r["idx"]), int(r["batch"]), r["error"]) == (idx, idx // 500 + 1, "required name")
    assert ordered(target.read(1)) == ordered(target.read(2)) == ordered(rows.where("name IS NOT NULL"))


def test_refresh_sends_only_differences(spark, sf_small, tmp_path):
    rows = accounts.load_accounts(spark, sf_small).where("name IS NOT NULL")
    some = rows.orderBy("external_id").limit(5).collect()
    ids = [r["external_id"] for r in some]
    target = TableVersions(spark, str(tmp_path / "account"))
    stored = rows.where(F.col("external_id") != ids[0]).withColumn(
        "name", F.when(F.col("external_id") == ids[1], "old").otherwise(F.col("name")))
    target.publish(stored)
    got = {r["external_id"]: (r["outcome"], r["changed_fields"])
           for r in accounts.refresh_accounts(rows, target.root, str(tmp_path / "r1")).collect()}
    assert got.pop(ids[0]) == ("created", []) and got.pop(ids[1]) == ("updated", ["name"])
    assert set(map(str, got.values())) == {"('unchanged', [])"}
    again = accounts.refresh_accounts(rows, target.root, str(tmp_path / "r2"))
    assert again.where("outcome <> 'unchanged'").isEmpty() and target.current() == 2


def test_validation_blocks_on_critical_issues(spark):
    rows = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", " ")], "external_id string, name string")
    for c in accounts.ACCOUNT_LIMITS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    rows = rows.withColumn("owners_perform", F.lit("x"))
    issues = {(r["rule"], r["column"]): r for r in accounts.validate_account_rows(rows).collect()}
    assert issues[("unique", "external_id")]["violations"] == 2
    assert issues[("required", "name")]["violations"] == 1
    assert issues[("domain", "owners_perform")]["violations"] == 3
    assert all(r["blocking"] for r in issues.values())


def test_restart_sends_each_staged_row_once(spark, tmp_path):
    def rows(keys, name):
        return spark.createDataFrame([(f"{k:03}", name) for k in keys], "external_id string, name string")
    target = TableVersions(spark, str(tmp_path / "t"))
    accounts.resumable_upsert(spark, rows(range(10, 30), "a"), target.root, str(tmp_path / "one"), batch_size=5, max_batches=2)
    assert target.read().count() == 10
    # The source gained an early key meanwhile; the stopped load still sends what it staged.
    accounts.resumable_upsert(spark, rows(range(9, 30), "b"), target.root, str(tmp_path / "one"), batch_size=5)
    assert ordered(target.read().drop("batch")) == ordered(rows(range(10, 30), "a"))
    assert accounts.resumable_upsert(spark, rows([1], "c"), target.root, str(tmp_path / "one")) == 2
    # A later load has a run folder of its own and updates every row, also when it is stopped.
    accounts.resumable_upsert(spark, rows(range(9, 30), "b"), target.root, str(tmp_path / "two"), batch_size=5, max_batches=1)
    accounts.resumable_upsert(spark, rows(range(9, 30), "b"), target.root, str(tmp_path / "two"), batch_size=5)
    assert ordered(target.read().drop("batch")) == ordered(rows(range(9, 30), "b"))


def test_each_contact_has_one_outcome(spark, tmp_path):
    rows = spark.createDataFrame([("1", "a@x"), ("2", "bad"), ("3", None), ("4", "d@x"), (None, "e@x")],
                                 "external_id string, email string")
    target = TableVersions(spark, str(tmp_path / "t"))
    target.publish(rows.where("external_id = '1'").withColumn("email", F.lit("old")))

    def send(batch):
        import pandas as pd
        if "4" in set(batch["external_id"]):
            raise ValueError("no answer")
        ok = [e is None or "@" in e for e in batch["email"]]
        return pd.DataFrame({"ok": ok, "error": [None if o else "invalid email" for o in ok]})
    got = keyed_load.deliver_rows(rows, target.root, str(tmp_path / "run"), batch_size=4, send=send)
    assert {r["external_id"]: (r["outcome"], r["error"]) for r in got.collect()} == {
        "1": ("updated", None), "2": ("failed", "invalid email"), "3": ("created", None),
        "4": ("failed", "batch failed: no answer"), None: ("failed", "required external_id")}
    assert ordered(target.read()) == [("1", "a@x"), ("3", None)]
    assert len(read_csv(spark, str(tmp_path / "run" / "rejects"))) == 3


def test_rows_without_a_key_of_their_own_are_not_sent(spark, tmp_path):
    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "b"), ("3", "c"), ("3", "d"), (None, "e"), (None, "e"), ("", "f")],
                                 "external_id string, name string")
    target = TableVersions(spark, str(tmp_path / "t"))
    got = keyed_load.deliver_rows(rows, target.root, str(tmp_path / "run"), batch_size=3)
    assert ordered(got.select("external_id", "outcome", "error")) == ordered(spark.createDataFrame(
        [("1", "created", None)] + [(k, "failed", "unique external_id") for k in "2233"]
        + [(k, "failed", "required external_id") for k in (None, None, "")], "a string, b string, c string"))
    assert ordered(target.read()) == [("1", "a")]


def test_contact_load_checks_key_and_reconciles(spark, sf_small, tmp_path):
    good = spark.createDataFrame([("external_id", True)], "field string, external_id boolean")
    report = contacts.run_contact_load(spark, sf_small, str(tmp_path / "contact"), str(tmp_path / "rej"), good)
    got = {r["metric"]: (r["count"], r["status"]) for r in report.collect()}
    assert got["missing_in_target"] == (0, "PASS")
    assert got["target_managed_rows"][1] == "PASS"
    bad = spark.createDataFrame([("external_id", False)], "field string, external_id boolean")
    with pytest.raises(keyed_load.KeyNotExternal):
        contacts.run_contact_load(spark, sf_small, str(tmp_path / "c2"), str(tmp_path / "r2"), bad)


def test_return_load_sets_aside_unknown_employers(spark, odd_dir, tmp_path):
    from carryover.plans import returns
    warnings, aside = returns.run_return_load(spark, odd_dir, str(tmp_path / "ret"), str(tmp_path / "rej"))
    rows = returns.load_returns(spark, odd_dir)
    assert aside.count() == rows.where(~F.col("accepted")).count()
    loaded = TableVersions(spark, str(tmp_path / "ret")).read()
    assert loaded.count() == rows.where(F.col("accepted")).select("external_id").distinct().count()
    assert {r["column_name"] for r in warnings.collect()} == {"employer_total_wages", "contribution_amount"}


def test_development_loads_change_nothing_when_repeated(spark, sf_small, tmp_path):
    fields = spark.createDataFrame([("external_id", True)], "field string, external_id boolean")
    for name, load in {"account": lambda *to: accounts.run_account_load_dev(spark, sf_small, *to),
                       "contact": lambda *to: contacts.run_contact_load_dev(spark, sf_small, *to, fields)}.items():
        target = TableVersions(spark, str(tmp_path / name))
        first = load(target.root, str(tmp_path / f"{name}-1")).collect()
        assert {r.outcome for r in first} == {"created"} and max(r.idx for r in first) == len(first) - 1
        assert {r.outcome for r in load(target.root, str(tmp_path / f"{name}-2")).collect()} == {"updated"}
        assert ordered(target.read(1)) == ordered(target.read(2))
    with pytest.raises(keyed_load.KeyNotExternal):
        contacts.run_contact_load_dev(spark, sf_small, target.root, str(tmp_path / "none"), fields, key_field="id")
