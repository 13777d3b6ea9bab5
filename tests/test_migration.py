"""The whole migration: links only to loaded rows, and a second run changes nothing."""

from carryover.operators.target import TableVersions
from carryover.plans import migration

TARGETS = ["account", "user", "contact", "relation", "return", "service_report"]


def test_links_resolve_and_a_second_run_changes_nothing(spark, odd_dir, tmp_path):
    root = str(tmp_path / "targets")
    report = [r.asDict() for r in migration.run_migration(spark, odd_dir, root, str(tmp_path / "one")).collect()]
    assert [r["target"] for r in sorted(report, key=lambda r: r["step"])] == TARGETS
    now = {t: TableVersions(spark, f"{root}/{t}").read() for t in TARGETS}
    for r in report:
        assert r["source_rows"] == r["loaded"] + r["set_aside"]
        assert now[r["target"]].count() == r["loaded"], r
    for child, column, parent, key in [
            ("contact", "account_external_id", "account", "external_id"), ("contact", "officer_code", "user", "code"),
            ("return", "employer_external_id", "account", "external_id"),
            ("service_report", "return_external_id", "return", "external_id"),
            ("service_report", "worker_external_id", "contact", "external_id")]:
        links = now[child].where(f"{column} IS NOT NULL").select(column)
        assert links.exceptAll(links.join(now[parent], links[column] == now[parent][key], "left_semi")).isEmpty()
    migration.run_migration(spark, odd_dir, root, str(tmp_path / "two"))
    for t in TARGETS:
        after = TableVersions(spark, f"{root}/{t}").read()
        assert after.exceptAll(now[t]).isEmpty() and after.count() == now[t].count()
