"""Plan checks over every job that reads only the source extracts.

* No Python evaluation in the plans (no Python UDF or pandas nodes).
* Every exchange into a single partition (an unpartitioned window, a global
  sort or total) sits on reduced rows: on every path down to a file scan
  there is an aggregate or a limit first, so no data rows are funnelled
  into one task.
"""

import pytest

from carryover.plans.registry import JOBS
from tests.plan_nodes import children, name, single_partition_exchange, walk

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
REDUCING = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "GlobalLimit",
            "CollectLimit", "LocalLimit", "WindowGroupLimit", "LocalTableScan", "RDDScan", "ExistingRDD")


def reduced(node):
    """True when every path from ``node`` down to a file scan crosses a reducing operator."""
    n = name(node)
    if any(n.startswith(r) for r in REDUCING):
        return True
    kids = children(node)
    if not kids:
        return "Scan parquet" not in n and "FileScan" not in n and "BatchScan" not in n
    return all(reduced(k) for k in kids)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_plan_is_jvm_side_and_never_funnels_rows(spark, sf_small, static_plans, job):
    plan = JOBS[job](spark, sf_small)._jdf.queryExecution().executedPlan()
    nodes = list(walk(plan))
    names = [name(n) for n in nodes]
    assert not [n for n in names if any(p in n for p in PYTHON_NODES)], names
    for n in nodes:
        if single_partition_exchange(n):
            assert all(reduced(k) for k in children(n)), f"{job}: {n.toString()[:300]}"


def test_checker_flags_a_global_window_over_raw_rows(spark, sf_small, static_plans):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window
    df = spark.read.parquet(f"{sf_small}/service.parquet")
    bad = df.withColumn("n", F.row_number().over(Window.orderBy("service_id")))
    plan = bad._jdf.queryExecution().executedPlan()
    flagged = [n for n in walk(plan) if single_partition_exchange(n) and not all(reduced(k) for k in children(n))]
    assert flagged
    good = df.groupBy("wsr_id").count().withColumn("n", F.row_number().over(Window.orderBy("wsr_id")))
    plan = good._jdf.queryExecution().executedPlan()
    assert not [n for n in walk(plan) if single_partition_exchange(n) and not all(reduced(k) for k in children(n))]


@pytest.mark.parametrize("job,table,filters,absent", [
    ("load_returns", "wsr", ["GreaterThanOrEqual(period_end,202301)", "Not(EqualTo(employer_id,23000))"], []),
    ("active_employers", "service", ["GreaterThanOrEqual(period_end,202301)", "IsNotNull(worker)"],
     ["wages", "days_worked", "created_when"]),
    ("contact_channel_coverage", "service", ["GreaterThanOrEqual(period_end,202301)", "IsNotNull(worker)"],
     ["wages", "wsr_id"]),
    ("current_employer_per_worker", "employment_period", ["IsNull(effective_to_date)", "IsNotNull(employer_id)"], []),
])
def test_filters_and_columns_reach_the_scan(spark, sf_small, static_plans, job, table, filters, absent):
    plan = JOBS[job](spark, sf_small)._jdf.queryExecution().executedPlan()
    scans = [n.verboseStringWithOperatorId() for n in walk(plan) if "FileSourceScan" in n.getClass().getName()]
    mine = [s for s in scans if f"/{table}.parquet" in s]
    assert mine, job
    assert any(all(f in s for f in filters) for s in mine), mine
    for col in absent:
        assert all(f"{col}:" not in s.split("ReadSchema:")[-1] for s in mine), (col, mine)
