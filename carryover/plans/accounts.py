"""Account jobs: one target account per active employer.

The account row carries the employer's identifiers and name, street and
postal address, active headcount and business-register fields. The same
builder feeds validation, the keyed upsert, reconciliation and acceptance
checks, so every report describes exactly the rows that are loaded.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.columns import (
    clean_text, differs_flag, id_to_text, is_blank, percent, recode,
    street_line, strip_ws, yn_to_bool,
)
from carryover.operators.aggregates import attach
from carryover.operators import reconcile as rec
from carryover.operators import validate as val
from carryover.operators.delivery import assign_batches
from carryover.operators.joins import code_values, join_roles, resolve_code_set, top_per_key
from carryover.operators.target import TableVersions, compare_changes, delete_where, unique_changes, update_by_id
from carryover.plans.cohort import CUTOFF, active_headcount
from carryover.plans.keyed_load import deliver_rows
from carryover.session import cut_lineage
from carryover.sources.files import sink_csv
from carryover.sources.tables import Sources

# Register status as loaded: Active becomes Registered, Cancelled is kept,
# anything else (Suspended, other spellings) is not loaded.
LOAD_STATUS = {"Active": "Registered", "Cancelled": "Cancelled"}

ADDRESS_COLS = ["street", "street2", "suburb", "state", "postcode", "country_code"]

def register_key(col: str = "australian_business_number") -> Column:
    """Register business number with every space removed."""
    return F.regexp_replace(F.col(col), " ", "")


def best_register_rows(registry: DataFrame) -> DataFrame:
    """One register row per business number: latest date of effect (NULLs last), then smallest class code.

    Remaining ties are broken on status and class text so the choice never
    depends on row order.
    """
    keyed = registry.withColumn("__abn", register_key())
    order = [F.col("abn_registration_date_of_effect").desc_nulls_last(),
             F.col("main_industry_class_code").asc_nulls_last(),
             F.col("abn_status").asc_nulls_last(), F.col("main_industry_class").asc_nulls_last()]
    return top_per_key(keyed, ["__abn"], order)


def account_candidates(src: Sources, cutoff: int = CUTOFF, with_registry: bool = True) -> DataFrame:
    """Active employers joined to both addresses, their headcount and the register, unmapped."""
    cohort = active_headcount(src, cutoff)
    emp = src.employer.join(cohort, "customer_id", "inner")
    emp = join_roles(emp, src.address, "address_id",
                     {"address_id": "billing_", "postal_address_id": "shipping_"}, ADDRESS_COLS)
    if with_registry:
        reg = best_register_rows(src.registry).select(
            F.col("__abn"), F.col("abn_registration_date_of_effect").alias("__reg_date"),
            F.col("abn_status").alias("__reg_status"), F.col("main_industry_class_code").alias("__reg_code"))
        emp = emp.join(reg, emp["abn"].cast("string") == reg["__abn"], "left").drop("__abn")
    else:
        emp = emp.withColumns({"__reg_date": F.lit(None).cast("date"), "__reg_status": F.lit(None).cast("string"),
                               "__reg_code": F.lit(None).cast("bigint")})
    return emp


def _address(prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}street": street_line(f"{prefix}street", f"{prefix}street2"),
        f"{prefix}city": strip_ws(f"{prefix}suburb"),
        f"{prefix}state": strip_ws(f"{prefix}state"),
        f"{prefix}postcode": strip_ws(f"{prefix}postcode"),
        f"{prefix}country": strip_ws(f"{prefix}country_code"),
    }


def map_accounts(cand: DataFrame, owners: Column | None = None) -> DataFrame:
    """The account mapping spec as one ``select``."""
    spec: dict[str, Column] = {
        "external_id": id_to_text("customer_id"),
        "abn": id_to_text("abn"),
        "acn": id_to_text("acn"),
        "name": clean_text("trading_name"),
        "employment_commenced": F.to_date("employment_start_date"),
    }
    spec.update(_address("billing_"))
    spec.update(_address("shipping_"))
    spec.update({
        "postal_different": differs_flag("address_id", "postal_address_id"),
        "business_email": strip_ws("email_address"),
        "employees": F.col("active_workers").cast("bigint"),
        "owners_perform": owners if owners is not None else yn_to_bool("owner_perform_tradework"),
        "registration_date": F.col("__reg_date"),
        "status": recode("__reg_status", LOAD_STATUS),
        "osca_code": id_to_text("__reg_code"),
    })
    return cand.select(*[e.alias(n) for n, e in spec.items()])


def build_accounts(src: Sources, cutoff: int = CUTOFF) -> DataFrame:
    return map_accounts(account_candidates(src, cutoff))


def load_accounts(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """The account rows an account load upserts: one per active employer."""
    return build_accounts(Sources(spark, base), cutoff)


# ---------------------------------------------------------------- validation

# Target text limits of the account fields.
ACCOUNT_LIMITS = {"external_id": 18, "abn": 11, "acn": 9, "name": 255, "billing_street": 255, "billing_city": 40,
                  "billing_postcode": 20, "billing_state": 80, "billing_country": 80, "business_email": 80}


def account_rules() -> tuple[list[val.Rule], list[val.Unique]]:
    rules = [val.required("external_id"), val.required("name")]
    rules += [val.max_length(c, n) for c, n in ACCOUNT_LIMITS.items()]
    rules += [val.numeric("abn", "abn"), val.numeric("acn", "acn"),
              val.in_domain("owners_perform", ["Y", "N", "y", "n"])]
    return rules, [val.Unique("external_id", val.CRITICAL, F.col("external_id"))]


def validate_account_rows(rows: DataFrame) -> DataFrame:
    rules, uniques = account_rules()
    return val.validate(rows, rules, uniques)


def validate_accounts(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Pre-load validation of the account rows; any CRITICAL violation blocks the load."""
    cand = account_candidates(Sources(spark, base), cutoff, with_registry=False)
    rows = map_accounts(cand, owners=F.col("owner_perform_tradework"))
    return validate_account_rows(rows)


# ---------------------------------------------------------------- the load


REJECT_COLUMNS = ["batch", "idx", "external_id", "error"]


def run_account_load(rows: DataFrame, target_root: str, run_root: str, batch_size: int = 500) -> DataFrame:
    """Load account rows: check, set aside, upsert a new target version, write rejects and the report.

    Rows with a CRITICAL issue (no key, no name, a repeated key) are written
    to ``run_root/rejects`` with their place in the delivery and the issue;
    their stored accounts stay as they are. All others are upserted. The
    version being read is never overwritten. Returns the reconciliation
    report, which is also written to ``run_root/report`` as headed CSV.
    """
    spark = rows.sparkSession
    placed = assign_batches(rows, "external_id", batch_size, text_order=True).drop("batch_size")
    checked = cut_lineage(val.critical_error(placed, *account_rules()))
    table = TableVersions(spark, target_root)
    before = table.read_or_empty(rows.schema)
    accepted = checked.where(F.col("error").isNull()).select(*rows.columns)
    after = table.read(table.upsert(accepted))
    rejects = checked.where(F.col("error").isNotNull())
    sink_csv(rejects, f"{run_root}/rejects", REJECT_COLUMNS)
    keys = before.select(F.col("external_id").alias("__k")).where(F.col("__k").isNotNull())
    sent = (accepted.join(keys, accepted["external_id"] == keys["__k"], "left")
            .agg(F.count_if(F.col("__k").isNull()).alias("created"), F.count("__k").alias("updated")))
    counts = attach(rejects.agg(F.count(F.lit(1)).alias("rejected")), sent)
    outcomes = rec.metric_rows(counts, [(m, F.col(m), F.lit(None), F.lit(None)) for m in ("rejected", "created", "updated")])
    report = reconcile_accounts_report(checked.select(*rows.columns), after, at_least=True).unionByName(outcomes)
    sink_csv(report, f"{run_root}/report", single_file=True)
    return report


def refresh_accounts(rows: DataFrame, target_root: str, run_root: str) -> DataFrame:
    """Send only accounts that are new or differ from the stored ones.

    Returns external_id, outcome (rejected, created, updated or unchanged) and
    the changed fields. Rejected rows are written to ``run_root/rejects``. An
    immediate second run sends nothing and publishes no version.
    """
    table = TableVersions(rows.sparkSession, target_root)
    checked = val.critical_error(rows, *account_rules())
    compared = cut_lineage(compare_changes(table.read_or_empty(rows.schema), checked, rows.columns))
    ok = F.col("error").isNull()
    changes = compared.where(ok & (F.col("change") != "unchanged")).select(*rows.columns)
    if not changes.isEmpty():
        table.upsert(changes)
    sink_csv(compared.where(~ok), f"{run_root}/rejects", ["external_id", "error"])
    return compared.select("external_id", F.when(ok, F.col("change")).otherwise("rejected").alias("outcome"),
                           F.when(ok & (F.col("change") == "updated"), F.col("changed_fields"))
                           .otherwise(F.array().cast("array<string>")).alias("changed_fields"))


# ---------------------------------------------------------------- reports

POPULATED_FIELDS = ["name", "abn", "business_email", "billing_street", "registration_date"]


def reconcile_accounts_report(source: DataFrame, target: DataFrame, fields=POPULATED_FIELDS,
                              at_least: bool = False) -> DataFrame:
    """Source rows against managed target rows, duplicate external ids, and field population.

    The target passes with at most the source's rows; with ``at_least``, for a
    target that held accounts before, with at least as many.
    """
    managed = target.where(F.col("external_id").isNotNull())
    types = dict(target.dtypes)

    def present(c):
        return ~is_blank(c) if types[c] == "string" else F.col(c).isNotNull()

    src_rows = source.agg(F.count(F.lit(1)).alias("source_rows"))
    dup = (managed.groupBy("external_id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if(F.col("n") > 1).alias("dups")))
    tgt = managed.agg(F.count(F.lit(1)).alias("managed"), *[F.count_if(present(c)).alias(f"p_{c}") for c in fields])
    wide = attach(attach(src_rows, dup), tgt)
    enough = F.col("managed") >= F.col("source_rows") if at_least else F.col("managed") <= F.col("source_rows")
    metrics = [
        ("source_rows", F.col("source_rows"), F.lit(None), F.lit(None)),
        ("target_managed_rows", F.col("managed"), F.lit(None),
         F.when(enough, "PASS").otherwise("FAIL")),
        ("duplicate_external_ids", F.col("dups"), F.lit(None), F.when(F.col("dups") == 0, "PASS").otherwise("FAIL")),
    ]
    for c in fields:
        pct = percent(F.col(f"p_{c}"), F.col("managed"))
        metrics.append((f"populated_{c}", F.col(f"p_{c}"), pct, rec.grade(pct)))
    return rec.metric_rows(wide, metrics)


def account_acceptance(accounts: DataFrame, employers: DataFrame) -> DataFrame:
    """Acceptance checks on a loaded account table, with totals per status."""
    n_emp = employers.agg(F.count(F.lit(1)).alias("__e"))
    stats = accounts.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(is_blank("name")).alias("blank"),
                         F.count_if(F.col("abn").isNotNull()).alias("with_abn"),
                         F.count_if(F.col("osca_code").isNotNull()).alias("osca"))
    wide = attach(stats, n_emp)
    expected_min = F.greatest(F.lit(1), F.floor(F.col("__e") * 10 / 1000)).cast("double")
    abn_pct = F.coalesce(percent(F.col("with_abn"), F.col("rows")), F.lit(0.0))
    checks = [
        ("min_rows", expected_min, F.col("rows").cast("double"),
         F.when(F.col("rows") >= expected_min, "PASS").otherwise("FAIL")),
        ("blank_name", F.lit(0.0), F.col("blank").cast("double"), F.when(F.col("blank") == 0, "PASS").otherwise("FAIL")),
        ("abn_populated", F.lit(90.0), abn_pct, F.when(abn_pct >= 90, "PASS").otherwise("WARN")),
        ("osca_empty", F.lit(0.0), F.col("osca").cast("double"), F.when(F.col("osca") == 0, "PASS").otherwise("WARN")),
    ]
    structs = [F.struct(F.lit(t).alias("test"), s.alias("status"), e.alias("expected"), a.alias("actual"))
               for t, e, a, s in checks]
    return rec.with_status_totals(wide.select(F.inline(F.array(*structs))))


def account_acceptance_checks(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Acceptance tests on the loaded account table."""
    src = Sources(spark, base)
    return account_acceptance(build_accounts(src, cutoff), src.employer)


def quality_score(spark: SparkSession, base: str, cutoff: int = CUTOFF,
                  required=("name", "abn", "billing_street", "business_email")) -> DataFrame:
    """Overall account completeness; a row missing two required fields counts twice."""
    return rec.quality_score(build_accounts(Sources(spark, base), cutoff), list(required))


def duplicate_external_ids(spark: SparkSession, base: str) -> DataFrame:
    """External ids repeated in the account candidates after the register join."""
    src = Sources(spark, base)
    reg = src.registry.select(register_key().alias("__abn"))
    j = src.employer.join(reg, src.employer["abn"].cast("string") == reg["__abn"], "left")
    return (j.groupBy(id_to_text("customer_id").alias("external_id")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def dedup_registry(spark: SparkSession, base: str) -> DataFrame:
    """One register record per normalised business number, preferring populated and recent ones."""
    reg = Sources(spark, base).registry.withColumn("abn", register_key())
    order = [F.col("abn_registration_date_of_effect").desc_nulls_last(), F.col("abn_status").isNull().asc(),
             F.col("abn_status").asc(), F.col("main_industry_class_code").asc_nulls_last(),
             F.col("main_industry_class").asc_nulls_last()]
    copies = reg.groupBy("abn").agg(F.count(F.lit(1)).alias("copies"))
    ranked = top_per_key(reg, ["abn"], order).join(copies, "abn")
    return ranked.select("abn", F.col("abn_registration_date_of_effect").alias("registration_date"),
                         F.col("abn_status").alias("status"), F.col("main_industry_class").alias("industry_class"),
                         F.col("main_industry_class_code").alias("industry_class_code"), "copies")


def registry_enrichment_funnel(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """How many active employers the register enriches, before and after deduplication."""
    src = Sources(spark, base)
    emp = src.employer.join(active_headcount(src, cutoff).select("customer_id"), "customer_id", "left_semi")
    reg = src.registry.select(register_key().alias("__abn"),
                              (F.col("abn_registration_date_of_effect").isNotNull() | F.col("abn_status").isNotNull()
                               | F.col("main_industry_class_code").isNotNull()).alias("__filled"))
    has_abn = F.col("abn").isNotNull() & (F.col("abn") != 0)
    j = emp.select("customer_id", "abn").join(reg, F.col("abn").cast("string") == F.col("__abn"), "left")
    per_emp = j.groupBy("customer_id").agg(
        F.first(has_abn).alias("with_abn"),
        F.count("__abn").alias("matches"),
        F.coalesce(F.bool_or(F.col("__filled")), F.lit(False)).alias("filled"))
    wide = per_emp.agg(
        F.count(F.lit(1)).alias("employers"),
        F.count_if(F.col("with_abn")).alias("with_abn"),
        F.sum("matches").cast("bigint").alias("matched_rows"),
        F.count_if(F.col("matches") > 0).alias("matched"),
        F.count_if((F.col("matches") > 0) & ~F.col("filled")).alias("matched_empty"),
        F.count_if(F.col("with_abn") & (F.col("matches") == 0)).alias("keyed_not_enriched"))
    names = ["employers", "with_abn", "matched_rows", "matched", "matched_empty", "keyed_not_enriched"]
    structs = [F.struct(F.lit(n).alias("metric"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("count"),
                        percent(F.col(n), F.col("employers")).alias("pct")) for n in names]
    return wide.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------- development load

# Code set chosen by a case-insensitive name fragment for each decoded field:
# output field, source column, code-set name fragment.
DEV_CODES = [("business_entity_type", "employer_type_code", "employer type"),
             ("account_sub_status", "wsr_type_code", "wsr type"),
             ("registration_status", "employer_status_code", "employer status"),
             ("coverage_status", "employer_reason_code", "status reason")]


def load_accounts_dev(spark: SparkSession, base: str) -> DataFrame:
    """Development account load: every employer, no cohort or register, four codes decoded."""
    src = Sources(spark, base)
    emp = join_roles(src.employer, src.address, "address_id", {"address_id": "billing_"}, ADDRESS_COLS)
    for out, col, fragment in DEV_CODES:
        chosen = resolve_code_set(src.code, fragment).select("code_set_id")
        lookup = code_values(src.code, chosen).select(F.col("value").alias(f"__v_{out}"), F.col("description").alias(out))
        emp = emp.join(F.broadcast(lookup), strip_ws(col) == F.col(f"__v_{out}"), "left").drop(f"__v_{out}")
    return emp.select(
        id_to_text("customer_id").alias("external_id"),
        clean_text("trading_name").alias("name"),
        street_line("billing_street", "billing_street2").alias("billing_street"),
        F.col("billing_suburb").alias("billing_city"),
        "business_entity_type", "account_sub_status", "registration_status", "coverage_status",
        yn_to_bool("owner_perform_tradework").alias("owners_perform"))


def run_account_load_dev(spark: SparkSession, base: str, target_root: str, run_root: str, batch_size: int = 200,
                         send: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Deliver the development accounts; one outcome for each, as in :func:`deliver_rows`."""
    return deliver_rows(load_accounts_dev(spark, base), target_root, run_root, batch_size, send)


# ---------------------------------------------------------------- register backfill

# Register status for the backfill: the two known values are translated and
# every other value is passed through unchanged.
BACKFILL_STATUS = {"Active": "Registered", "Cancelled": "Cancelled"}


def backfill_changes(accounts: DataFrame, registry: DataFrame) -> DataFrame:
    """Register fields for managed accounts whose business number matches.

    Returns one row per matched account with at least one non-NULL field:
    external_id, registration_date, status, osca_code (NULLs kept, since the
    update sends them).
    """
    reg = best_register_rows(registry).select(
        "__abn", F.col("abn_registration_date_of_effect").alias("registration_date"),
        recode("abn_status", BACKFILL_STATUS, passthrough=True).alias("status"),
        id_to_text("main_industry_class_code").alias("osca_code"))
    managed = accounts.where(F.col("external_id").isNotNull() & F.col("abn").isNotNull())
    j = managed.select("external_id", "abn").join(reg, F.col("abn") == F.col("__abn"), "inner")
    return (j.select("external_id", "registration_date", "status", "osca_code")
            .dropna(how="all", subset=["registration_date", "status", "osca_code"]))


def backfill_match_counts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Match counts by distinct key: managed accounts, keyed, matched."""
    managed = accounts.where(F.col("external_id").isNotNull())
    counts = managed.agg(F.count_distinct("external_id").alias("accounts"),
                         F.count_distinct(F.when(F.col("abn").isNotNull(), F.col("external_id"))).alias("keyed"))
    return attach(counts, changes.agg(F.count_distinct("external_id").alias("updated")))


def backfill_registry(accounts: DataFrame, registry: DataFrame) -> DataFrame:
    """Refresh registration date, status and industry code on matched managed accounts.

    ``accounts`` is the current account table (external_id, abn, ...).
    Returns the updated rows, one per account, with all three fields sent.
    """
    return backfill_changes(accounts, registry)


def run_registry_backfill(table: TableVersions, registry: DataFrame) -> DataFrame:
    """Publish the account table with its register fields refreshed, and count accounts, those with a business number, and those updated."""
    accounts = table.read()
    changes = backfill_changes(accounts, registry)
    fields = [c for c in changes.columns if c != "external_id"]
    table.publish(update_by_id(accounts, changes, fields, flag=None)[0].state)
    return backfill_match_counts(accounts, changes)


def run_account_delete(table: TableVersions, where: Column) -> int:
    """Publish the account table without the managed accounts that ``where`` selects."""
    return table.publish(delete_where(table.read(), where)[0].state)


# ---------------------------------------------------------------- resumable delivery


def resumable_upsert(spark: SparkSession, rows: DataFrame, target_root: str, run_root: str,
                     key: str = "external_id", batch_size: int = 500, max_batches: int | None = None) -> int:
    """Upsert ``rows`` in key-ordered batches, going on where a stopped run of the same load ended.

    The first call of a load stages the rows with their batch numbers under
    ``run_root``; later calls read them from there, so a source that has
    changed meanwhile moves no row to another batch. Rows without a key or with
    a repeated one are judged then, over all batches, and written to
    ``run_root/rejects``. Batches are recorded as
    delivered only after the target version holding them is published: a
    batch repeated after a crash in between is an idempotent upsert. Each load
    needs a ``run_root`` of its own. ``max_batches`` limits one call. Returns
    the published version, or the current one when nothing was left to send.
    """
    staged = TableVersions(spark, f"{run_root}/rows")
    if staged.current() is None:
        accepted, rejects = unique_changes(rows, key)
        sink_csv(rejects, f"{run_root}/rejects", [key, "error"])
        staged.publish(assign_batches(accepted, key, batch_size, text_order=True).drop("idx", "batch_size"))
    progress = TableVersions(spark, f"{run_root}/delivered")
    done = progress.read_or_empty("batch bigint, version int")
    pending = staged.read().join(done.select("batch"), "batch", "left_anti")
    numbers = pending.select("batch").distinct()
    if max_batches is not None:
        numbers = numbers.orderBy("batch").limit(max_batches)
        pending = pending.join(numbers, "batch", "left_semi")
    table = TableVersions(spark, target_root)
    if pending.isEmpty():
        return table.current()
    version = table.upsert(pending.select(*rows.columns, "batch"), key)
    progress.publish(done.unionByName(numbers.withColumn("version", F.lit(version))))
    return version
