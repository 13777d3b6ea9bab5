"""Contact jobs: one target contact per worker.

A contact carries the worker's names, birth date, decoded language, title
and gender, phones, two addresses, the current active employer (the
account link) and the latest assigned field officer.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.columns import (
    blank_to_null, code_to_flag, id_to_text, is_blank, percent, strip_ws,
)
from carryover.operators.aggregates import attach
from carryover.operators import reconcile as rec
from carryover.operators import validate as val
from carryover.operators.joins import code_values, decode, join_roles, resolve_code_set, top_per_key
from carryover.operators.target import TableVersions, clear_fields, derive_relations as relations_of
from carryover.plans.cohort import CUTOFF, active_headcount
from carryover.plans.keyed_load import deliver_rows, require_external_key
from carryover.session import cut_lineage
from carryover.sources.tables import Sources

# Code sets of the decoded contact fields.
LANGUAGE_SET, TITLE_SET, GENDER_SET = 357, 24, 11

CONTACT_ADDRESS = ["street", "street2", "suburb", "state", "postcode", "country_code"]


def current_spells(src: Sources, active_only_employers: DataFrame | None = None) -> DataFrame:
    """Open spells (no end date) with an employer; optionally only at the given employers."""
    spells = src.employment_period.where(F.col("effective_to_date").isNull() & F.col("employer_id").isNotNull())
    if active_only_employers is not None:
        spells = spells.join(active_only_employers.select(F.col("customer_id").alias("employer_id")), "employer_id", "left_semi")
    return spells


def spell_order() -> list[Column]:
    """Latest start first (NULL starts last), then the smallest spell id."""
    return [F.col("effective_from_date").desc_nulls_last(), F.col("employment_period_id").asc()]


def account_links(src: Sources, cutoff: int = CUTOFF) -> DataFrame:
    """worker_id -> employer of its latest open spell at an active employer."""
    active = active_headcount(src, cutoff).select("customer_id")
    best = top_per_key(current_spells(src, active), ["worker_id"], spell_order())
    return best.select("worker_id", id_to_text("employer_id").alias("account_external_id"))


def officer_order() -> list[Column]:
    """Latest member created_when first (NULL counts as latest), then larger visit id, then greater code."""
    return [F.col("created_when").desc_nulls_first(), F.col("field_officer_visit_id").desc(),
            F.col("assigned_to").desc()]


def latest_officer(visits: DataFrame) -> DataFrame:
    """Per worker, the member row with the latest created_when (NULL first), then larger visit id."""
    assigned = visits.where(F.col("assigned_to").isNotNull())
    return (top_per_key(assigned, ["customer_id"], officer_order())
            .select("customer_id", strip_ws("assigned_to").alias("officer_code"), "field_officer_visit_id", "created_when"))


def latest_officer_per_worker(spark: SparkSession, base: str) -> DataFrame:
    """The officer of each worker's most recent visit with an assigned officer."""
    return latest_officer(Sources(spark, base).visit_member)


def current_employer_per_worker(spark: SparkSession, base: str) -> DataFrame:
    """Each worker's current employer: the open spell with the latest start; NULLs when none."""
    src = Sources(spark, base)
    spells = current_spells(src)
    best = top_per_key(spells, ["worker_id"], spell_order()).select(
        F.col("worker_id").alias("__w"), "employer_id", "effective_from_date")
    counts = spells.groupBy(F.col("worker_id").alias("__c")).agg(F.count(F.lit(1)).alias("open_spells"))
    w = src.worker.select("customer_id")
    return (w.join(best, w["customer_id"] == best["__w"], "left")
            .join(counts, w["customer_id"] == counts["__c"], "left")
            .select("customer_id", "employer_id", "effective_from_date",
                    F.coalesce(F.col("open_spells"), F.lit(0)).cast("bigint").alias("open_spells")))


def decode_codes(src: Sources, df: DataFrame, by_name: bool = False) -> DataFrame:
    """Add language, title and gender descriptions.

    Language compares code and value as integers ('04' and '4' agree); title
    and gender compare text exactly. With ``by_name`` the sets are found by
    name (lowest id whose name equals language, title or gender); otherwise
    the fixed set ids are used.
    """
    def lookup(name, set_id, as_int):
        chosen = resolve_code_set(src.code, name, exact=True).select("code_set_id") if by_name else set_id
        return code_values(src.code, chosen, as_integer=as_int)
    df = decode(df, "language_code", lookup("language", LANGUAGE_SET, True), "language", as_integer=True)
    df = decode(df, "title_code", lookup("title", TITLE_SET, False), "title")
    return decode(df, "gender_code", lookup("gender", GENDER_SET, False), "gender")


def decode_worker_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each worker's language, title and gender decoded with per-column key normalisation."""
    src = Sources(spark, base)
    w = src.worker.select("customer_id", "language_code", "title_code", "gender_code")
    return decode_codes(src, w, by_name=True).select("customer_id", "language", "title", "gender")


def _contact_street(prefix: str) -> Column:
    s, s2 = F.col(f"{prefix}street"), F.col(f"{prefix}street2")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", s, s2))


def build_contacts(src: Sources, cutoff: int = CUTOFF) -> DataFrame:
    """One contact row per worker (contact text is not stripped; '' becomes NULL)."""
    w = decode_codes(src, src.worker)
    w = join_roles(w, src.address, "address_id", {"postal_address_id": "mailing_", "address_id": "other_"}, CONTACT_ADDRESS)
    links = account_links(src, cutoff)
    w = w.join(links, w["customer_id"] == links["worker_id"], "left")
    off = latest_officer(src.visit_member).select(F.col("customer_id").alias("__vc"), "officer_code")
    w = w.join(off, w["customer_id"] == off["__vc"], "left")
    spec = {
        "external_id": id_to_text("customer_id"),
        "first_name": blank_to_null("first_name"),
        "last_name": blank_to_null("surname", "Unknown"),
        "birthdate": F.to_date("date_of_birth"),
        "language": F.col("language"),
        "title": F.col("title"),
        "gender": F.col("gender"),
        "union_delegate": code_to_flag("union_delegate_code"),
        "email": blank_to_null("email_address"),
        "phone": blank_to_null("telephone1_no"),
        "other_phone": blank_to_null("telephone2_no"),
        "mobile": blank_to_null("mobile_phone_no"),
    }
    for prefix in ("mailing_", "other_"):
        spec[f"{prefix}street"] = _contact_street(prefix)
        spec[f"{prefix}city"] = F.col(f"{prefix}suburb")
        spec[f"{prefix}state"] = F.col(f"{prefix}state")
        spec[f"{prefix}postcode"] = F.col(f"{prefix}postcode")
        spec[f"{prefix}country"] = F.col(f"{prefix}country_code")
    spec["account_external_id"] = F.col("account_external_id")
    spec["officer_code"] = F.col("officer_code")
    return w.select(*[e.alias(n) for n, e in spec.items()])


def load_contacts(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """The contact rows a contact load upserts: one per worker."""
    return build_contacts(Sources(spark, base), cutoff)


def load_contacts_dev(spark: SparkSession, base: str) -> DataFrame:
    """Development contact load: eight fields, linked to the employer of the latest open spell, active or not."""
    src = Sources(spark, base)
    open_spells = src.employment_period.where(F.col("effective_to_date").isNull())
    latest = top_per_key(open_spells, ["worker_id"], spell_order()).select("worker_id", "employer_id")
    known = src.employer.select(F.col("customer_id").alias("__known"))
    links = latest.join(known, latest["employer_id"] == known["__known"], "left").select("worker_id", "__known")
    w = src.worker.join(links, src.worker["customer_id"] == links["worker_id"], "left")
    return w.select(
        id_to_text("customer_id").alias("external_id"),
        blank_to_null("first_name").alias("first_name"),
        blank_to_null("surname", "Unknown").alias("last_name"),
        F.to_date("date_of_birth").alias("birthdate"),
        blank_to_null("email_address").alias("email"),
        blank_to_null("telephone1_no").alias("other_phone"),
        blank_to_null("mobile_phone_no").alias("mobile"),
        id_to_text("__known").alias("account_external_id"))


def contact_links(src: Sources, cutoff: int = CUTOFF) -> DataFrame:
    """external_id and account link for every worker (the slice of a contact the links need)."""
    w = src.worker.select("customer_id")
    links = account_links(src, cutoff)
    return (w.join(links, w["customer_id"] == links["worker_id"], "left")
            .select(id_to_text("customer_id").alias("external_id"), "account_external_id"))


def derive_relations(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """One direct account-contact relation per contact linked to an account."""
    links = contact_links(Sources(spark, base), cutoff)
    return relations_of(links, "account_external_id", "external_id")


def linkage_report(contacts: DataFrame, accounts: DataFrame, pass_at: float = 95, warn_at: float = 80) -> DataFrame:
    """Share of contacts linked to an account, graded, with the five largest accounts."""
    rate = contacts.agg(F.count(F.lit(1)).alias("contacts"), F.count("account_external_id").alias("linked"))
    pct = percent(F.col("linked"), F.col("contacts"))
    rate = rate.select(F.lit("rate").alias("kind"), F.lit(None).cast("int").alias("rank"),
                       F.lit(None).cast("string").alias("account_external_id"), F.lit(None).cast("string").alias("name"),
                       "contacts", "linked", pct.alias("pct"), rec.grade(pct, pass_at, warn_at).alias("grade"))
    per_acc = (contacts.where(F.col("account_external_id").isNotNull())
               .groupBy("account_external_id").agg(F.count(F.lit(1)).alias("contacts")))
    top = rec.top_ranked(per_acc, [F.col("contacts").desc(), F.col("account_external_id").asc()], 5)
    names = accounts.select(F.col("external_id").alias("__a"), F.col("name"))
    top = (top.join(names, top["account_external_id"] == names["__a"], "left")
           .select(F.lit("top").alias("kind"), "rank", "account_external_id", "name", "contacts",
                   F.lit(None).cast("bigint").alias("linked"), F.lit(None).cast("double").alias("pct"),
                   F.lit(None).cast("string").alias("grade")))
    return rate.unionByName(top)


def linkage_rate(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Share of loaded contacts linked to an account, with the five largest accounts."""
    from carryover.functions.columns import clean_text
    src = Sources(spark, base)
    accounts = src.employer.select(id_to_text("customer_id").alias("external_id"), clean_text("trading_name").alias("name"))
    return linkage_report(contact_links(src, cutoff), accounts)


def relation_report(relations: DataFrame, contacts: DataFrame) -> DataFrame:
    """Integrity of account-contact relations against the linked contacts."""
    linked = contacts.agg(F.count("account_external_id").alias("linked_contacts"))
    per_pair = relations.groupBy("account_external_id", "contact_external_id").agg(F.count(F.lit(1)).alias("n"))
    rel = relations.agg(
        F.count_if(F.col("is_direct")).alias("direct_relations"),
        F.count_if(F.col("account_external_id").isNull() | F.col("contact_external_id").isNull()).alias("null_ends"),
        F.count_distinct("contact_external_id").alias("covered_contacts"))
    rep = per_pair.agg(F.count_if(F.col("n") > 1).alias("repeated_pairs"))
    wide = attach(attach(linked, rel), rep)
    ok = ((F.col("direct_relations") >= F.col("linked_contacts")) & (F.col("null_ends") == 0)
          & (F.col("repeated_pairs") == 0) & (F.col("covered_contacts") == F.col("linked_contacts")))
    status = F.when(ok, "PASS").otherwise("FAIL")
    return rec.metric_rows(wide, [
        ("linked_contacts", F.col("linked_contacts"), F.lit(None), F.lit(None)),
        ("direct_relations", F.col("direct_relations"), F.lit(None), status),
        ("null_ends", F.col("null_ends"), F.lit(None), status),
        ("repeated_pairs", F.col("repeated_pairs"), F.lit(None), status),
        ("covered_contacts", F.col("covered_contacts"), percent(F.col("covered_contacts"), F.col("linked_contacts")), status),
    ]).withColumnRenamed("percentage", "pct")


def reconcile_contacts_report(source: DataFrame, target: DataFrame, relations: DataFrame) -> DataFrame:
    """Counts, linkage, relations and key presence after the contact load (every key checked)."""
    managed = target.where(F.col("external_id").isNotNull())
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    t = managed.agg(F.count(F.lit(1)).alias("target_rows"), F.count("account_external_id").alias("linked"))
    r = relations.agg(F.count_if(F.col("is_direct")).alias("direct"))
    missing = rec.key_presence(source, "external_id", managed, "external_id").agg(
        F.count_if(~F.col("present")).alias("missing"))
    wide = attach(attach(attach(s, t), r), missing)
    linked_pct = percent(F.col("linked"), F.col("target_rows"))
    return rec.metric_rows(wide, [
        ("source_rows", F.col("source_rows"), F.lit(None), F.lit(None)),
        ("target_managed_rows", F.col("target_rows"), F.lit(None),
         F.when(F.col("target_rows") == F.col("source_rows"), "PASS").otherwise("FAIL")),
        ("linked", F.col("linked"), linked_pct, rec.grade(linked_pct)),
        ("direct_relations", F.col("direct"), F.lit(None), F.when(F.col("direct") >= F.col("linked"), "PASS").otherwise("FAIL")),
        ("missing_in_target", F.col("missing"), F.lit(None), F.when(F.col("missing") == 0, "PASS").otherwise("FAIL")),
    ])


def reconcile_contacts(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Reconcile the contact load upserted into an empty target."""
    from carryover.operators.target import upsert
    contacts = cut_lineage(build_contacts(Sources(spark, base), cutoff))
    empty = spark.createDataFrame([], contacts.schema)
    target = upsert(empty, contacts, "external_id").state
    relations = relations_of(target, "account_external_id", "external_id")
    return reconcile_contacts_report(contacts, target, relations)


def contact_acceptance(contacts: DataFrame, workers: DataFrame) -> DataFrame:
    """Acceptance checks on a loaded contact table, with totals per status."""
    relations = relations_of(contacts, "account_external_id", "external_id")
    stats = contacts.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias("full"),
                         F.count("account_external_id").alias("linked"))
    wide = attach(attach(stats, workers.agg(F.count(F.lit(1)).alias("__w"))),
                  relations.agg(F.count(F.lit(1)).alias("rels")))
    full_pct = F.coalesce(percent(F.col("full"), F.col("rows")), F.lit(0.0))
    link_pct = F.coalesce(percent(F.col("linked"), F.col("rows")), F.lit(0.0))
    checks = [
        ("row_count", F.col("__w").cast("double"), F.col("rows").cast("double"),
         rec.check_status("exact", F.col("__w"), F.col("rows"))),
        ("full_names", F.lit(100.0), full_pct, F.when(full_pct >= 100, "PASS").otherwise("FAIL")),
        ("linkage", F.lit(95.0), link_pct, rec.grade(link_pct)),
        ("relations", F.col("linked").cast("double"), F.col("rels").cast("double"),
         F.when(F.col("rels") >= F.col("linked"), "PASS").otherwise("FAIL")),
    ]
    structs = [F.struct(F.lit(t).alias("test"), s.alias("status"), e.alias("expected"), a.alias("actual"))
               for t, e, a, s in checks]
    return rec.with_status_totals(wide.select(F.inline(F.array(*structs))))


def contact_acceptance_checks(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Acceptance tests on the loaded contact table."""
    src = Sources(spark, base)
    return contact_acceptance(build_contacts(src, cutoff), src.worker)


# Report category of each contact field (others are 'code').
FIELD_CATEGORY = {
    "external_id": "identity", "first_name": "identity", "last_name": "identity", "birthdate": "identity",
    "email": "contact", "phone": "contact", "other_phone": "contact", "mobile": "contact",
    "account_external_id": "link", "officer_code": "link",
}


def field_report_of(target: DataFrame, samples: int = 3, cut: int = 50) -> DataFrame:
    """Per field: category, population rate and up to three distinct sample values."""
    from carryover.operators.profile import melt
    types = dict(target.dtypes)
    cols = target.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        present = F.col(c).isNotNull() & (F.col(c) != "") if types[c] == "string" else F.col(c).isNotNull()
        aggs.append(F.count_if(present).alias(f"__p{i}"))
    wide = target.agg(*aggs)

    def category(c):
        if c in FIELD_CATEGORY:
            return FIELD_CATEGORY[c]
        if c.startswith("mailing_") or c.startswith("other_"):
            return "address"
        return "code"
    structs = [F.struct(F.lit(c).alias("field"), F.lit(category(c)).alias("category"),
                        F.col(f"__p{i}").alias("populated"), percent(F.col(f"__p{i}"), F.col("__rows")).alias("pct"))
               for i, c in enumerate(cols)]
    stats = wide.select(F.inline(F.array(*structs)))
    long = melt(target, cols, name="field").where(F.col("value").isNotNull()).select("field", "value").distinct()
    picked = top_per_key(long, ["field"], [F.col("value").asc()], n=samples)
    sampled = picked.groupBy("field").agg(
        F.array_join(F.sort_array(F.collect_list(F.substring("value", 1, cut))), " | ").alias("samples"))
    return stats.join(sampled, "field", "left").select("field", "category", "populated", "pct", "samples")


def field_report(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """For each mapped contact field: category, population rate and three sample values."""
    return field_report_of(build_contacts(Sources(spark, base), cutoff))


def validate_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Pre-load validation of contact rows; any CRITICAL violation blocks the load."""
    src = Sources(spark, base)
    w = src.worker
    for col, set_id in (("language_code", LANGUAGE_SET), ("title_code", TITLE_SET), ("gender_code", GENDER_SET)):
        known = (src.code.where(F.col("code_set_id") == set_id).select(F.col("value").alias(f"__v_{col}")).distinct()
                 .withColumn(f"__k_{col}", F.lit(True)))
        w = w.join(F.broadcast(known), F.col(col) == F.col(f"__v_{col}"), "left")
    w = w.withColumn("external_id", id_to_text("customer_id"))

    def phone(c):
        cleaned = F.regexp_replace(F.regexp_replace(F.col(c), " ", ""), r"^\+", "")
        return val.Rule("numeric", c, val.WARNING,
                        F.coalesce(F.col(c).isNotNull() & ~cleaned.rlike(r"^[0-9]+$"), F.lit(False)))
    rules = [val.required("first_name"), val.required("surname"), phone("telephone1_no"), phone("mobile_phone_no"),
             val.email_shape("email_address")]
    rules += [val.known_code(c, f"__k_{c}") for c in ("language_code", "title_code", "gender_code")]
    uniques = [val.Unique("external_id", val.CRITICAL, F.col("external_id")),
               val.Unique("email_address", val.WARNING, F.lower(strip_ws("email_address")))]
    return val.validate(w, rules, uniques).drop("longest")



# ---------------------------------------------------------------- the load


def run_contact_load(spark: SparkSession, base: str, target_root: str, run_root: str,
                     target_fields: DataFrame, key_field: str = "external_id", cutoff: int = CUTOFF,
                     batch_size: int = 500, send: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Check the key field, deliver contacts in batches, derive relations and reconcile.

    ``target_fields`` is the target's field catalog (field, external_id).
    Account links that do not resolve stay NULL. Returns the reconciliation
    report over every key.
    """
    require_external_key(target_fields, key_field)
    rows = cut_lineage(build_contacts(Sources(spark, base), cutoff))
    deliver_rows(rows, target_root, run_root, batch_size, send)
    loaded = TableVersions(spark, target_root).read()
    return reconcile_contacts_report(rows, loaded, relations_of(loaded, "account_external_id", "external_id"))


def run_contact_load_dev(spark: SparkSession, base: str, target_root: str, run_root: str, target_fields: DataFrame,
                         key_field: str = "external_id", batch_size: int = 200,
                         send: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Check the key field and deliver the development contacts; one outcome for each, as in :func:`deliver_rows`."""
    require_external_key(target_fields, key_field)
    return deliver_rows(load_contacts_dev(spark, base), target_root, run_root, batch_size, send)


ADDRESS_FIELDS = [f"{role}_{part}" for role in ("mailing", "other") for part in ("street", "city", "state", "postcode", "country")]


def run_address_clear(table: TableVersions) -> int:
    """Publish the contact table with all address fields cleared where a managed contact has either street; returns how many had."""
    either = F.col("mailing_street").isNotNull() | F.col("other_street").isNotNull()
    current = table.read()
    table.publish(clear_fields(current, either, ADDRESS_FIELDS, flag=None).state)
    return current.where(F.col("external_id").isNotNull() & either).count()
