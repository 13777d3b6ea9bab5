"""Properties of the keyed writes on small made-up targets."""

from pyspark.sql import functions as F

from carryover.operators import target as T
from carryover.operators.aggregates import repeated_keys
from tests.plan_nodes import name, walk

DDL = "external_id string, name string, email string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_upsert_keeps_values_and_unmanaged_rows(spark):
    current = spark.createDataFrame([("1", "old", "a@x"), ("2", "two", None), (None, "manual", None)], DDL)
    changes = spark.createDataFrame([("1", None, "b@x"), ("3", "new", None), ("3", "new", None)], DDL)
    out = T.upsert(current, changes)
    got = rows(out.state)
    assert ("1", "old", "b@x") in got          # NULL never overwrites
    assert ("2", "two", None) in got           # untouched
    assert ("3", "new", None) in got           # identical repeats collapse
    assert (None, "manual", None) in got       # unmanaged row kept
    assert len(got) == 4
    assert out.rejects.count() == 0


def test_upsert_is_idempotent_and_rejects_conflicts(spark):
    current = spark.createDataFrame([("1", "old", "a@x")], DDL)
    changes = spark.createDataFrame([("1", "n1", None), ("2", "x", None), ("2", "y", None), (None, "z", None)], DDL)
    first = T.upsert(current, changes)
    second = T.upsert(first.state, changes)
    assert rows(first.state) == rows(second.state)
    assert sorted(r["error"] for r in first.rejects.collect()) == ["missing key", "repeated key in changes",
                                                                   "repeated key in changes"]


def test_update_by_id_sends_nulls_and_counts_skips(spark):
    current = spark.createDataFrame([("1", "a", "a@x"), ("2", "b", "b@x"), (None, "m", "m@x")], DDL)
    changes = spark.createDataFrame([("1", None, None), ("9", "z", "z@x")], DDL)
    mutation, skipped = T.update_by_id(current, changes, ["email"])
    got = {r["external_id"]: (r["name"], r["email"], r["updated"]) for r in mutation.state.collect()}
    assert got["1"] == ("a", None, True)
    assert got["2"] == ("b", "b@x", False)
    assert got[None] == ("m", "m@x", False)
    assert [r["external_id"] for r in skipped.collect()] == ["9"]


def test_insert_outcomes(spark):
    current = spark.createDataFrame([("1",)], "external_id string")
    incoming = spark.createDataFrame([("1", 5), ("2", 6), ("2", 6), ("3", 7)], "external_id string, v int")
    got = sorted((r["external_id"], r["outcome"]) for r in T.insert_outcomes(current, incoming).collect())
    assert got == [("1", "exists"), ("2", "created"), ("2", "duplicate"), ("3", "created")]


def test_delete_where_never_deletes_unmanaged(spark):
    current = spark.createDataFrame([("1", "loader"), (None, "loader"), ("2", "admin")], "external_id string, by string")
    mutation, gone = T.delete_where(current, F.col("by") == "loader")
    assert rows(gone) == [("1", "loader")]
    assert len(rows(mutation.state)) == 2


def test_clear_fields(spark):
    current = spark.createDataFrame([("1", "St", "a@x"), ("2", None, "b@x"), (None, "Old St", None)], DDL)
    out = T.clear_fields(current, F.col("name").isNotNull(), ["name", "email"]).state
    got = {r["external_id"]: tuple(r) for r in out.collect()}
    assert got["1"] == ("1", None, None, True)
    assert got["2"] == ("2", None, "b@x", False)
    assert got[None] == (None, "Old St", None, False)


def test_merge_crosswalk_replaces_whole_rows(spark):
    current = spark.createDataFrame([("A", "U1", "Created"), ("B", "U2", "Created")], "code string, user_id string, status string")
    changes = spark.createDataFrame([("B", None, "Inactive"), ("C", None, "Inactive")], "code string, user_id string, status string")
    got = rows(T.merge_crosswalk(current, changes, "code"))
    assert got == [("A", "U1", "Created"), ("B", None, "Inactive"), ("C", None, "Inactive")]



def test_all_or_none(spark):
    res = spark.createDataFrame([(1, True), (1, False), (2, True), (2, False)], "batch long, ok boolean")
    out = T.all_or_none(res, "batch", "ok", F.col("batch") % 2 == 1)
    got = sorted((r["batch"], r["ok"], r["ok_final"]) for r in out.collect())
    assert got == [(1, False, False), (1, True, False), (2, False, False), (2, True, True)]


def test_versions_never_overwrite(spark, tmp_path):
    table = T.TableVersions(spark, str(tmp_path / "t"))
    assert table.read() is None
    v1 = table.publish(spark.createDataFrame([("1", "a", None)], DDL))
    v2 = table.publish(T.upsert(table.read(), spark.createDataFrame([("2", "b", None)], DDL)).state)
    assert (v1, v2) == (1, 2)
    assert table.read(1).count() == 1 and table.read().count() == 2


def test_stored_upsert_of_odd_rows(spark, tmp_path):
    table = T.TableVersions(spark, str(tmp_path / "t"))
    changes = spark.createDataFrame(
        [("1", "a", None), ("2", "b", None), ("2", "b", None), ("3", "x", None), ("3", "y", None), ("3", "y", None),
         (None, "z", None), (None, "z", None), (None, "w", None), ("", None, None)], DDL)
    for _ in range(2):
        table.upsert(changes)
        assert rows(table.read()) == [("", None, None), ("1", "a", None), ("2", "b", None)]
        assert rows(table.rejects().select("external_id", "name", "error")) == [
            ("3", "x", "repeated key in changes"), ("3", "y", "repeated key in changes"),
            (None, "w", "missing key"), (None, "z", "missing key")]
    table.upsert(changes.limit(0))
    assert table.read().count() == 3 and table.rejects().isEmpty()


def test_first_upsert_shuffles_only_rows_of_repeated_keys(spark, tmp_path, static_plans):
    changes = spark.createDataFrame([("1", "a", None), ("2", "b", None), ("2", "b", None)], DDL)
    empty = T.TableVersions(spark, str(tmp_path / "t")).read_or_empty(changes.schema)
    repeated = repeated_keys(changes, "external_id")
    assert rows(repeated) == [("2",)]
    state = T.upsert(empty, changes, repeated=repeated).state
    joins = [n for n in walk(state._jdf.queryExecution().executedPlan()) if "Join" in name(n)]
    assert sorted(name(n) for n in joins) == ["BroadcastHashJoin", "BroadcastHashJoin"]
    assert not any(name(n) == "Exchange" for join in joins for n in walk(join))
