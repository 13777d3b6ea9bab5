"""The whole migration in link order.

Accounts, users, contacts, relations, returns and service reports are loaded
one after another. Each load resolves its links against the table published
before it, so a row that was set aside takes its dependents along and no link
points to something that was never loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.columns import composite_key, id_to_text
from carryover.operators.target import TableVersions, derive_relations
from carryover.plans.accounts import build_accounts
from carryover.plans.cohort import CUTOFF
from carryover.plans.contacts import build_contacts
from carryover.plans.officers import provision
from carryover.plans.returns import build_returns
from carryover.session import cut_lineage, new_run_dir
from carryover.sources.files import sink_json
from carryover.sources.tables import Sources, union_all


class Migration:
    """Target tables under ``root`` and the rows that one run sets aside."""

    def __init__(self, spark: SparkSession, root: str, run_root: str):
        self.spark, self.root, self.run_root = spark, root, run_root
        self.counts: list[DataFrame] = []

    def load(self, name: str, rows: DataFrame, key: str, reason: Column | None = None, links: bool = False) -> DataFrame:
        """Set aside rows with a ``reason``, upsert the others by ``key`` and return the published table."""
        judged = cut_lineage(rows.withColumn("__reason", F.lit(None).cast("string") if reason is None else reason))
        kept = judged.where(F.col("__reason").isNull()).select(*[c for c in judged.columns if not c.startswith("__")])
        sink_json(judged.where(F.col("__reason").isNotNull()).select(key, F.col("__reason").alias("reason")),
                  f"{self.run_root}/set-aside/{name}")
        table = TableVersions(self.spark, f"{self.root}/{name}")
        version = table.upsert(kept, key)

        def linked(column: str) -> Column:
            found = F.count(F.when(F.col("__reason").isNull(), F.col(column))) if links else F.lit(None)
            return found.cast("bigint")
        self.counts.append(judged.agg(
            F.lit(len(self.counts) + 1).alias("step"), F.lit(name).alias("target"),
            F.count(F.lit(1)).alias("source_rows"), F.count_if(F.col("__reason").isNull()).alias("loaded"),
            F.count("__reason").alias("set_aside"), linked("account_external_id").alias("account_links"),
            linked("officer_code").alias("officer_links")))
        return table.read(version)


def keep_link(rows: DataFrame, column: str, loaded: DataFrame, key: str) -> DataFrame:
    """Set ``column`` to NULL where it points to a row that was not loaded."""
    keys = loaded.select(F.col(key).alias("__loaded"))
    return (rows.join(keys, rows[column] == keys["__loaded"], "left")
            .withColumn(column, F.col("__loaded")).drop("__loaded"))


def has_link(rows: DataFrame, column: str, loaded: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` points to a loaded row."""
    keys = loaded.select(F.col(key).alias("__loaded"))
    return (rows.join(keys, rows[column] == keys["__loaded"], "left")
            .withColumn(flag, F.col("__loaded").isNotNull()).drop("__loaded"))


def run_migration(spark: SparkSession, base: str, root: str, run_root: str, cutoff: int = CUTOFF) -> DataFrame:
    """Load all six targets under ``root``; returns offered, loaded and set-aside rows per target.

    Rows set aside are written under ``run_root`` with their reason. Every
    load is an upsert by key, so a second run changes no target.
    """
    src, run = Sources(spark, base), Migration(spark, root, run_root)
    accounts = run.load("account", build_accounts(src, cutoff), "external_id",
                        F.when(F.col("name").isNull(), "no name"))
    users = run.load("user", provision(src.visit_member, src.staff), "code",
                     F.when(F.col("status") == "Not Found", "not in staff"))
    people = keep_link(build_contacts(src, cutoff), "account_external_id", accounts, "external_id")
    contacts = run.load("contact", keep_link(people, "officer_code", users, "code"), "external_id", links=True)
    relations = derive_relations(contacts, "account_external_id", "external_id")
    run.load("relation", relations.withColumn(
        "external_id", composite_key("account_external_id", "contact_external_id")), "external_id")

    offered = has_link(build_returns(src, cutoff), "employer_external_id", accounts, "external_id", "__known")
    returns = run.load("return", offered.drop("accepted"), "external_id", F.when(~F.col("__known"), "account not loaded"))
    chosen = offered.select(F.col("external_id").alias("return_external_id"))
    lines = (src.service.where(F.col("period_end") >= cutoff).dropDuplicates()
             .select(composite_key("wsr_id", "service_id").alias("external_id"), id_to_text("wsr_id").alias("return_external_id"),
                     id_to_text("worker").alias("worker_external_id"), "period_end", "days_worked", "wages")
             .join(chosen, "return_external_id", "left_semi"))
    lines = has_link(lines, "return_external_id", returns, "external_id", "__return")
    lines = has_link(lines, "worker_external_id", contacts, "external_id", "__worker")
    run.load("service_report", lines, "external_id",
             F.when(~F.col("__return"), "return not loaded").when(~F.col("__worker"), "worker not loaded"))
    return union_all(run.counts)


def migration_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole migration into empty targets in a fresh folder under the shared one."""
    root = new_run_dir(spark, "migration")
    return run_migration(spark, base, f"{root}/targets", f"{root}/run")
