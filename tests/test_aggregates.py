"""Aggregates against brute-force versions."""

import random
import statistics

from pyspark.sql import functions as F

from carryover.operators import aggregates as A
from carryover.operators import validate as V
from carryover.plans.profiling import approx_distinct
from tests.plan_nodes import name, walk


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(1)
    data = []
    for g in range(6):
        n = rnd.randint(1, 40)
        data += [(g, float(rnd.choice([1, 2, 2, 3, 7, 100, -5]))) for _ in range(n)]
    data += [(9, None)]
    df = spark.createDataFrame(data, "g int, v double").repartition(3)
    got = {r["g"]: r["median"] for r in A.exact_median(df, ["g"], "v").collect()}
    coarse = {r["g"]: r["median"] for r in A.exact_median(df, ["g"], "v", accuracy=20).collect()}
    assert coarse == got
    want = {}
    for g in {d[0] for d in data}:
        vals = [v for k, v in data if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got == want


def test_count_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    r = A.count_keys(df, "k").first()
    assert (r["rows"], r["distinct_keys"], r["repeated_keys"]) == (5, 2, 1)


def test_exact_median_large_group_with_ties(spark):
    rnd = random.Random(4)
    vals = [float(rnd.randint(0, 50)) for _ in range(20001)] + [float(rnd.random()) for _ in range(5000)]
    df = spark.createDataFrame([(1, v) for v in vals], "g int, v double").repartition(8)
    got = A.exact_median(df, ["g"], "v", accuracy=100).first()["median"]
    assert got == statistics.median(vals)


def test_exact_median_leaves_large_groups_where_they_are(spark, static_plans):
    df = spark.range(10_000_000).selectExpr("id % 2 as g", "double(id) as v")
    plan = A.exact_median(df, ["g"], "v")._jdf.queryExecution().executedPlan()
    joins = [name(n) for n in walk(plan) if "Join" in name(n)]
    assert joins[-2:] == ["BroadcastHashJoin"] * 2  # those that meet the values; the others join counts


def test_rows_stay_where_they_are_when_repeated_keys_are_known(spark, static_plans):
    df = spark.createDataFrame([("1", 1), ("2", 2), ("2", 3), (None, 4), (None, 5)], "k string, v int")
    unique = V.Unique("k", V.CRITICAL, F.col("k"), repeated=A.repeated_keys(df, "k"))
    found = V.critical_error(df, [], [unique])
    assert {r["v"]: r["error"] for r in found.collect()} == {1: None, 2: "unique k", 3: "unique k", 4: None, 5: None}
    assert found.columns == ["k", "v", "error"]
    assert not any(name(n) in ("Exchange", "Window") for n in walk(found._jdf.queryExecution().executedPlan()))


def test_distinct_rows_go_to_more_tasks_as_the_table_grows(spark):
    df = spark.range(20_000).selectExpr("id % 5000 as k", "if(id % 5000 = 7, null, id % 5000) as v")
    assert A.parts_for(df, rows_per_part=1000) == 20
    found = A.distinct_rows(df, 20)
    sizes = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 20 and sum(sizes) == 5000 and max(sizes) < 500


def test_distinct_estimates_are_exact_for_small_groups(spark):
    df = spark.range(60_000).selectExpr("id % 2 as g", "if(id % 2 = 0, id % 1000, id) as v", "if(id % 3 = 0, '', string(id % 50)) as t").repartition(6)
    got = {r["g"]: (r["n"], r["t"]) for r in df.groupBy("g").agg(
        approx_distinct(df.v).alias("n"), approx_distinct(df.t, text=True).alias("t")).collect()}
    assert got[0] == (500, 26) and got[1][1] == 26
    assert abs(got[1][0] - 30_000) < 0.05 * 30_000
