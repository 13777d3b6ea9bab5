"""Usernames for officers who share a name."""

from carryover.operators.target import TableVersions
from carryover.plans.officers import get_or_create, provision, run_provisioning
from carryover.sources.tables import Sources


def test_every_officer_of_one_name_gets_a_username(spark):
    wanted = spark.createDataFrame([(f"O{i:02}", True, "ann.lee@x.example") for i in range(14)], "code string, found boolean, username string")
    taken = spark.createDataFrame([(f"ann.lee{i}@x.example",) for i in (2, 3, 15)], "username string")
    none = spark.createDataFrame([], "code string")
    out = {r["code"]: r["username"] for r in get_or_create(wanted, none, taken).collect()}
    free = ["ann.lee@x.example"] + [f"ann.lee{i}@x.example" for i in range(4, 18) if i != 15]
    assert [out[c] for c in sorted(out)] == free[:14]


def test_users_get_ids_once(spark, odd_dir, tmp_path):
    src = Sources(spark, odd_dir)
    users, crosswalk = (TableVersions(spark, str(tmp_path / name)) for name in ("users", "crosswalk"))
    staff = src.staff.where("userid is not null").dropDuplicates(["userid"])
    some = staff.orderBy("userid").limit(staff.count() // 2)
    first = {r.code: r for r in run_provisioning(src.visit_member, some, users, crosswalk).collect()}
    assert {c: r.username for c, r in first.items()} == {r.code: r.username for r in provision(src.visit_member, some).collect()}
    assert any(r.user_id for r in first.values()) and all((r.user_id is None) == (r.status == "Not Found") for r in first.values())
    second = {r.code: r for r in run_provisioning(src.visit_member, staff, users, crosswalk).collect()}
    assert all(second[c] == r for c, r in first.items() if r.user_id)
    assert {r.code for r in run_provisioning(src.visit_member, staff, users, crosswalk).collect()} == set(second) == set(first)
    ids = [r.user_id for r in users.read().collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1)) and {r.user_id for r in second.values()} - {None} == set(ids)
