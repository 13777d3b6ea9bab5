"""Batch numbering and request packing against brute-force versions."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carryover.operators import delivery as D
from tests.plan_nodes import single_partition_exchange, walk


def test_global_index_numeric_matches_sorted_order(spark):
    keys = random.Random(7).sample(range(1, 10_000_000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    got = {r["k"]: r["idx"] for r in D.global_index(df, "k").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_global_index_text_order(spark):
    keys = [str(k) for k in random.Random(3).sample(range(1, 100_000), 1500)] + ["", "9", "10"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = {r["k"]: r["idx"] for r in D.global_index(df, "k", text_order=True).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_global_index_keeps_rows_without_a_key(spark):
    df = spark.createDataFrame([(5,), (None,), (2_000_001,)], "k bigint")
    assert {r["k"]: r["idx"] for r in D.global_index(df, "k").collect()} == {None: 0, 5: 1, 2_000_001: 2}
    text = df.selectExpr("cast(k as string) k")
    assert {r["k"]: r["idx"] for r in D.global_index(text, "k", text_order=True).collect()} == {None: 0, "2000001": 1, "5": 2}


@pytest.mark.parametrize("keys", [
    [k * 10_000_000 for k in range(50_000)],
    [f"{k:05}" for k in range(20_000)] + ["9" * 400],
    [None] * 20_000 + list(range(100)),
], ids=["far apart", "one long key", "mostly without a key"])
def test_only_counts_meet_in_one_task(spark, static_plans, keys):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int" if isinstance(keys[0], str) else "k long, i int")
    placed = D.global_index(rows, "k")
    found = sorted(placed.collect(), key=lambda r: r["idx"])
    assert [r["idx"] for r in found] == list(range(len(keys)))
    assert [r["k"] for r in found] == sorted(keys, key=lambda k: (k is not None, k))
    in_one_task = [n for n in walk(placed._jdf.queryExecution().executedPlan()) if single_partition_exchange(n)]
    assert [n.metrics().apply("shuffleRecordsWritten").value() <= 4 for n in in_one_task] == [True]  # one row for each range
    sizes = placed.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 0.6 * len(keys)


def test_assign_batches(spark):
    df = spark.createDataFrame([(k,) for k in range(1, 1206)], "k bigint")
    out = {r["k"]: (r["idx"], r["batch"], r["batch_size"]) for r in D.assign_batches(df, "k", 500).collect()}
    assert out[1] == (0, 1, 500) and out[500] == (499, 1, 500) and out[501] == (500, 2, 500)
    assert out[1205] == (1204, 3, 205)


def pack_brute(costs, max_ops=25, max_parents=5):
    out, req = {}, 0
    items = sorted(costs.items())
    for s in range(0, len(items), max_parents):
        used, open_req = 0, False
        for key, cost in items[s:s + max_parents]:
            if cost > max_ops:
                out[key] = (None, "oversize")
                continue
            if open_req and used + cost <= max_ops:
                used += cost
            else:
                req += 1
                used, open_req = cost, True
            out[key] = (req, None)
    return out


def test_pack_requests_matches_next_fit(spark):
    rnd = random.Random(11)
    costs = {k: rnd.choice([1, 1, 2, 5, 9, 13, 24, 25, 26, 40]) for k in rnd.sample(range(1, 5000), 400)}
    df = spark.createDataFrame(list(costs.items()), "wsr_id bigint, cost bigint").repartition(4)
    got = {r["wsr_id"]: (r["request"], r["reason"]) for r in D.pack_requests(df, "wsr_id", "cost").collect()}
    assert got == pack_brute(costs)
    per_request = {}
    for k, (req, _) in got.items():
        if req is not None:
            per_request.setdefault(req, []).append(costs[k])
    assert all(len(v) <= 5 and sum(v) <= 25 for v in per_request.values())


def test_deliver_batches_fails_whole_batch_on_exception(spark):
    df = spark.createDataFrame([(f"{i:03d}", i // 10 + 1) for i in range(30)], "external_id string, batch long")

    def send(pdf: pd.DataFrame) -> pd.DataFrame:
        if (pdf["batch"] == 2).any():
            raise RuntimeError("receiver down")
        return pd.DataFrame({"ok": [True] * len(pdf), "error": [None] * len(pdf)})
    res = D.deliver_batches(df, send).collect()
    assert len(res) == 30
    assert all(r["ok"] for r in res if r["batch"] != 2)
    assert all((not r["ok"]) and "receiver down" in r["error"] for r in res if r["batch"] == 2)
