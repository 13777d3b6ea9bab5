"""Generic operators and the file readers and sinks (exact round trips)."""

import json

from pyspark.sql import functions as F

from carryover.operators import filters as X
from carryover.plans.mapping import flatten_descriptions
from carryover.sources.files import scan_crosswalk, scan_target, sink_csv, sink_json


def test_apply_mapping(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id bigint, name string, extra string")
    out = X.apply_mapping(df, {"External_Id": "id", "Name": "name", "Gone": "absent", "Upper": F.upper("name")},
                          types={"Empty": "date"})
    assert out.columns == ["External_Id", "Name", "Upper", "Empty"]
    assert tuple(out.first()) == (1, "a", "A", None)


def test_filters(spark):
    df = spark.createDataFrame([("1", 202301, 5, None), ("2", 202212, 23000, "x"), (None, 202401, None, " ")],
                               "external_id string, period int, emp bigint, v string")
    assert X.filter_period(df, "period", 202301, "emp", 23000).count() == 1
    assert [r[0] for r in X.filter_missing(df, ["v"]).collect()] == ["1"]
    assert X.filter_any_present(df, ["emp", "v"]).count() == 3
    assert X.filter_keys(df, "period", between=(202212, 202301)).count() == 2
    assert X.filter_like(df, ["v"], any_of=["X"]).count() == 1
    assert X.distinct_values(df, ["v"]).count() == 2


def test_sets_and_funnel(spark):
    a = spark.createDataFrame([("1",), ("2",), ("3",)], "k string")
    b = spark.createDataFrame([("2",), ("4",)], "k string")
    assert [r[0] for r in X.common_keys(a, b).collect()] == ["2"]
    assert sorted(r[0] for r in X.missing_keys(a, b).collect()) == ["1", "3"]
    labelled = X.union_labelled({"a": a, "b": b})
    assert labelled.groupBy("label").count().orderBy("label").collect()[1]["count"] == 2
    f = X.filter_funnel(a, [("all", F.lit(True)), ("big", F.col("k") > "1")], "k").collect()
    assert [(r["step"], r["rows"], r["keys"]) for r in f] == [(1, 3, 3), (2, 2, 2)]


def test_csv_and_json_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a,b", None), (2, "é", "x")], "batch long, external_id string, error string")
    path = sink_csv(df, str(tmp_path / "rejects"), ["batch", "external_id", "error"], single_file=True)
    back = spark.read.option("header", True).schema(df.schema).csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    nested = df.select("batch", F.array(F.struct("external_id", "error")).alias("errors"))
    jpath = sink_json(nested, str(tmp_path / "errors"))
    again = spark.read.schema(nested.schema).json(jpath)
    assert sorted(map(str, again.collect())) == sorted(map(str, nested.collect()))


def test_scan_crosswalk_last_row_wins_and_errors_skipped(spark, tmp_path):
    folder = tmp_path / "cw"
    folder.mkdir()
    (folder / "a.csv").write_text("code,user_id\nAB1,U1\nCD2,ERROR\nAB1,U9\n EF3 ,U3\n")
    got = {r["code"]: r["user_id"] for r in scan_crosswalk(spark, str(folder), "code", "user_id").collect()}
    assert got == {"AB1": "U9", "EF3": "U3"}


def test_scan_target_pages(spark, tmp_path):
    # exported result pages, made up for the test
    pages = [{"totalSize": 2, "done": False, "records": [{"attributes": {"type": "Account"}, "Id": "001", "External_Id__c": "7"}]},
             {"totalSize": 2, "done": True, "records": [{"attributes": {"type": "Account"}, "Id": "002", "External_Id__c": None}]}]
    (tmp_path / "p.json").write_text("\n".join(json.dumps(p) for p in pages))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("Id", T.StringType()), T.StructField("External_Id__c", T.StringType())])
    rows = scan_target(spark, str(tmp_path / "p.json"), schema).collect()
    assert sorted(map(tuple, rows), key=str) == [("001", "7"), ("002", None)]


def test_flatten_descriptions(spark):
    # an object description, made up for the test
    desc = {"name": "Account", "fields": [
        {"name": "Name", "type": "string", "length": 255, "nillable": False, "defaultedOnCreate": False},
        {"name": "Status__c", "type": "picklist", "nillable": True,
         "picklistValues": [{"value": "Registered", "active": True}]},
        {"name": "External_Id__c", "type": "string", "nillable": True, "externalId": True}]}
    df = spark.createDataFrame([(json.dumps(desc),)], "json string")
    got = {r["field"]: (r["required"], r["custom"], r["external_id"]) for r in flatten_descriptions(df).collect()}
    assert got == {"Name": (True, False, False), "Status__c": (False, True, False),
                   "External_Id__c": (False, True, True)}


def test_check_contract_and_link_outcomes(spark):
    from carryover.operators.reconcile import link_outcomes
    from carryover.operators.validate import check_contract
    fields = spark.createDataFrame([("External_Id__c", True), ("Name", False)], "field string, external_id boolean")
    expected = spark.createDataFrame([("External_Id__c",), ("Name",), ("Missing__c",)], "field string")
    got = {r["field"]: (r["present"], r["key_is_external_id"], r["ok"])
           for r in check_contract(fields, expected, "External_Id__c").collect()}
    assert got == {"External_Id__c": (True, True, True), "Name": (True, None, True), "Missing__c": (False, None, False)}
    links = spark.createDataFrame([("set",), ("set",), ("stale",)], "outcome string")
    assert {r[0]: r[1] for r in link_outcomes(links).collect()} == {"set": 2, "stale": 1}


def test_scan_registry_aliases_awkward_names(spark):
    from carryover.sources.files import scan_registry
    # an 11-digit business number made up for the test
    raw = spark.createDataFrame([(51824753556, "Active"), (None, "Active")], "`Australian Business Number` bigint, `ABN-Status` string")
    out = scan_registry(raw, {"Australian Business Number": "abn", "ABN-Status": "status"}, "abn")
    assert [tuple(r) for r in out.collect()] == [("51824753556", "Active")]


def test_trim_and_sort(spark):
    df = spark.createDataFrame([(" a\t", 2), ("b\n", 1), (None, 3)], "s string, k int")
    assert [r["s"] for r in X.trim_strings(df).orderBy("k").collect()] == ["b", "a", None]
    assert [r["k"] for r in X.sort_rows(df, [F.col("s").asc_nulls_first()]).collect()] == [3, 2, 1]


def test_mapping_takes_the_first_value_of_a_list(spark):
    df = spark.createDataFrame([("a", None), (None, "b")], "x string, y string")
    out = X.apply_mapping(df, {"one": ["x", "absent", "y"], "two": "x", "none": ["absent"]})
    assert [tuple(r) for r in out.collect()] == [("a", "a"), ("b", None)]


def test_crosswalk_skips_errors_before_the_last_row_wins(spark, tmp_path):
    from carryover.sources.files import scan_crosswalk
    (tmp_path / "c.csv").write_text("code,user\nA,U1\nA,ERROR\nB,U2\nB,U3\nC,ERROR\n")
    found = scan_crosswalk(spark, str(tmp_path / "c.csv"), "code", "user")
    assert sorted(map(tuple, found.collect())) == [("A", "U1"), ("B", "U3")]


def test_staged_facts_prune_year_folders(spark, sf_small, tmp_path):
    from carryover.sources.files import read_staged, stage_partitioned
    from carryover.sources.tables import SCHEMAS, read_source
    service = read_source(spark, sf_small, "service")
    path = stage_partitioned(service, str(tmp_path / "service"))
    recent = read_staged(spark, path, SCHEMAS["service"], since_period=202301)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period_year" in plan and "(period_year#" in plan
    assert recent.count() == service.where(F.col("period_end") >= 202301).count()
    assert sorted(recent.columns) == sorted(service.columns)
