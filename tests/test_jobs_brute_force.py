"""Jobs without reference SQL, checked against brute-force versions on the small and odd tables."""

import bisect
import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carryover.plans import officers, profiling, returns


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sf_small", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_approx_workers_per_employer(spark, base):
    exact = collections.defaultdict(set)
    for r in table(base, "employment_period"):
        if r["employer_id"] is not None and r["worker_id"] is not None:
            exact[r["employer_id"]].add(r["worker_id"])
    got = {r["employer_id"]: r["workers_estimate"] for r in profiling.approx_workers_per_employer(spark, base).collect()}
    assert set(got) == set(exact)
    for k, ws in exact.items():
        n = len(ws)
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_distinct_profile(spark, base):
    got = {(r["table_name"], r["column_name"]): r["distinct_estimate"]
           for r in profiling.approx_distinct_profile(spark, base).collect()}
    for t in ("service", "wsr", "worker"):
        rows = table(base, t)
        for c in rows[0]:
            n = len({r[c] for r in rows if r[c] is not None})
            est = got[(t, c)]
            assert est == n if n < 100 else abs(est - n) <= 0.05 * n, (t, c, est, n)


def test_approx_wage_quantiles_rank_error(spark, base):
    by_year = collections.defaultdict(list)
    for r in table(base, "service"):
        if r["wages"] is not None:
            by_year[r["period_end"] // 100].append(float(r["wages"]))
    for r in profiling.approx_wage_quantiles(spark, base).collect():
        vals = sorted(by_year[r["year"]])
        frac = bisect.bisect_right(vals, r["wages"]) / len(vals)
        assert r["q"] - 0.01 <= frac <= r["q"] + 0.01 or len(vals) < 100


def test_approx_busy_officers(spark, base):
    counts = collections.Counter((r["assigned_to"] or "").strip() for r in table(base, "visit_member"))
    counts.pop("", None)
    n = sum(counts.values())
    got = {r["officer_code"]: r["rows_estimate"] for r in profiling.approx_busy_officers(spark, base).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[code] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert code not in got


def test_sample_column_values_are_real(spark, base):
    rows = {t: table(base, t) for t in ("employer", "worker", "address")}
    for r in profiling.sample_column_values(spark, base).collect():
        values = {v for v in (x[r["column_name"]] for x in rows[r["table_name"]]) if v is not None}
        rendered = {v.strftime("%Y-%m-%dT%H:%M:%S") if hasattr(v, "strftime") else str(v) for v in values}
        assert r["n_samples"] == min(5, len(values)) == len(set(r["samples"]))
        assert set(r["samples"]) <= rendered


def test_return_families_are_whole_and_bounded(spark, base):
    fam = returns.load_return_families(spark, base).collect()
    per_request = collections.defaultdict(list)
    for r in fam:
        if r["request"] is not None:
            per_request[r["request"]].append(r)
    for ops in per_request.values():
        assert len(ops) <= 25 and sum(o["kind"] == "parent" for o in ops) <= 5
        assert sorted(o["op_index"] for o in ops) == list(range(len(ops)))
        for o in ops:
            if o["kind"] == "child":
                parent = next(p for p in ops if p["kind"] == "parent" and p["external_id"] == o["parent_external_id"])
                assert parent["op_index"] < o["op_index"]
    keys = collections.Counter((r["kind"], r["external_id"]) for r in fam)
    assert max(keys.values()) == 1
    assert sorted(per_request) == list(range(1, len(per_request) + 1))


def test_nest_service_lines(spark, base):
    lines = collections.defaultdict(set)
    for r in table(base, "service"):
        lines[r["wsr_id"]].add(r["service_id"])
    got = returns.nest_service_lines(spark, base).collect()
    assert len(got) == len(table(base, "wsr"))
    for r in got:
        ids = [x["service_id"] for x in r["lines"]]
        assert ids == sorted(ids) and r["n_lines"] == len(ids) == len(lines.get(r["wsr_id"], set()))


def test_column_catalog_matches_schemas(spark, base):
    got = profiling.column_catalog(spark, base).collect()
    tables = {r["table_name"] for r in got}
    assert "staff" not in tables and "code" not in tables and len(tables) == 10
    for t in tables:
        names = pq.read_schema(f"{base}/{t}.parquet").names
        mine = sorted((r["position"], r["column_name"]) for r in got if r["table_name"] == t)
        assert [c for _, c in mine] == names


def test_roster_summary_adds_up(spark, base):
    work = {r["officer_code"]: r["members"] for r in officers.officer_workload(spark, base).collect()}
    summary = officers.officer_roster_summary(spark, base).collect()
    status = [r for r in summary if r["kind"] == "status"]
    assert sum(r["officers"] for r in status) == len(work)
    assert sum(r["members"] for r in status) == sum(work.values())
    top = sorted(work.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = sorted((r["rank"], r["name"], r["members"]) for r in summary if r["kind"] == "top")
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(top)]


def test_pack_requests_job_matches_brute_force(spark, base):
    from tests.test_delivery import pack_brute
    lines = collections.defaultdict(set)
    for r in table(base, "service"):
        lines[r["wsr_id"]].add(r["service_id"])
    parents = {r["wsr_id"] for r in table(base, "wsr") if r["period_end"] is not None and r["period_end"] >= 202301}
    costs = {w: 1 + len(lines.get(w, ())) for w in parents}
    want = pack_brute(costs)
    got = {r["wsr_id"]: (r["request"], r["reason"]) for r in returns.pack_requests(spark, base).collect()}
    assert got == want


def test_requests_render_every_packed_operation(spark, base):
    fam = [r for r in returns.load_return_families(spark, base).collect() if r["request"] is not None]
    reqs = returns.build_requests(spark, base).collect()
    assert sum(r["n_operations"] for r in reqs) == len(fam)
    for r in reqs:
        ops = r["operations"]
        assert [o["op_index"] for o in ops] == list(range(len(ops)))
        assert ops[0]["kind"] == "parent" and ops[0]["method"] == "PATCH"
