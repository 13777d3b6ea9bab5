"""Field-officer jobs: workload, roster, identities and the officer crosswalk.

Officers are known by a code in visit memberships (``assigned_to``); staff
records give their names and active flags. Identities in the target are
derived from those codes, with usernames made from names and collisions
resolved by numeric suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.functions.columns import make_alias, make_username, strip_ws
from carryover.operators import reconcile as rec
from carryover.operators.joins import match_by_substring
from carryover.plans.cohort import CUTOFF
from carryover.operators.target import TableVersions, insert_rows, merge_crosswalk
from carryover.session import cut_lineage, new_run_dir
from carryover.sources.tables import Sources

# Domain appended to generated usernames.
USER_DOMAIN = "@users.example"
# Last name used when a staff name is a single word.
DEFAULT_LAST_NAME = "Officer"


def officer_code(col: str = "assigned_to") -> Column:
    return strip_ws(col)


def coded_visits(visits: DataFrame) -> DataFrame:
    """Visit memberships with a usable officer code (trimmed, non-empty)."""
    return (visits.withColumn("officer_code", officer_code())
            .where(F.col("officer_code").isNotNull() & (F.col("officer_code") != "")))


def workload_of(visits: DataFrame, service: DataFrame, staff: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Per officer: distinct members with recent service or none at all, visits, and whether staff knows the code."""
    per_worker = service.where(F.col("worker").isNotNull()).groupBy(F.col("worker").alias("__sw")).agg(
        F.max("period_end").alias("__last"))
    v = coded_visits(visits)
    v = v.join(per_worker, v["customer_id"] == per_worker["__sw"], "left")
    counts = (F.col("__sw").isNull()) | (F.col("__last") >= cutoff)
    per_officer = v.groupBy("officer_code").agg(
        F.count_distinct(F.when(counts, F.col("customer_id"))).alias("members"),
        F.count_distinct("field_officer_visit_id").alias("visits"))
    known = F.broadcast(staff.select(F.col("userid").alias("__u")).where(F.col("__u").isNotNull()).distinct())
    return (per_officer.join(known, F.col("officer_code") == F.col("__u"), "left")
            .select("officer_code", "members", "visits", F.col("__u").isNotNull().alias("in_staff")))


def officer_workload(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Per assigned officer, distinct visited workers with recent service or no service."""
    src = Sources(spark, base)
    return workload_of(src.visit_member, src.service, src.staff, cutoff)


def roster_summary(workload: DataFrame, staff: DataFrame, top: int = 5) -> DataFrame:
    """Officers by status and active flag, workload of active ones, and the busiest officers."""
    st = F.broadcast(staff.select(F.col("userid").alias("__u"), (F.col("is_active") == "Y").alias("__active")))
    w = workload.join(st, F.col("officer_code") == F.col("__u"), "left").select(
        "officer_code", "members",
        F.when(F.col("__u").isNotNull(), "Found").otherwise("Not Found").alias("status"),
        F.coalesce(F.col("__active"), F.lit(False)).alias("active"))
    by_status = w.groupBy("status", "active").agg(F.count(F.lit(1)).alias("officers"),
                                                  F.sum("members").cast("bigint").alias("members"))
    by_status = by_status.select(F.lit("status").alias("kind"), F.lit(None).cast("string").alias("name"), "status",
                                 "active", F.lit(None).cast("int").alias("rank"), "officers", "members")
    active = w.where(F.col("active")).agg(F.coalesce(F.sum("members"), F.lit(0)).cast("bigint").alias("members")).select(
        F.lit("active_workload").alias("kind"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("boolean").alias("active"),
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("bigint").alias("officers"), "members")
    tops = rec.top_ranked(w, [F.col("members").desc(), F.col("officer_code").asc()], top).select(
        F.lit("top").alias("kind"), F.col("officer_code").alias("name"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("boolean").alias("active"), "rank", F.lit(None).cast("bigint").alias("officers"), "members")
    return by_status.unionByName(active).unionByName(tops)


def officer_roster_summary(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Summary of officer identities by status and active flag, with the five busiest."""
    src = Sources(spark, base)
    return roster_summary(workload_of(src.visit_member, src.service, src.staff, cutoff), src.staff)


def orphan_officer_codes(spark: SparkSession, base: str) -> DataFrame:
    """Officer codes in visits without a staff record, with visits and members."""
    src = Sources(spark, base)
    v = coded_visits(src.visit_member)
    known = F.broadcast(src.staff.select(F.col("userid").alias("__u")).where(F.col("__u").isNotNull()))
    return (v.join(known, F.col("officer_code") == F.col("__u"), "left_anti")
            .groupBy("officer_code").agg(F.count_distinct("field_officer_visit_id").alias("visits"),
                                         F.count_distinct("customer_id").alias("members")))


def staff_names(staff: DataFrame, marker: str = " - O") -> DataFrame:
    """Staff with first and last names: trimmed, marker removed, split at the first space."""
    name = F.replace(F.trim(F.col("user_name")), F.lit(marker), F.lit(""))
    parts = F.split(name, " ", 2)
    return staff.select("userid", F.when(F.size(parts) > 1, F.get(parts, 0)).alias("first_name"),
                        F.when(F.size(parts) > 1, F.get(parts, 1)).otherwise(F.get(parts, 0)).alias("last_name"))


def officer_name_matches(spark: SparkSession, base: str, n: int = 6) -> DataFrame:
    """Pairs of officer code and staff member whose first or last name contains the code's first six characters."""
    src = Sources(spark, base)
    codes = coded_visits(src.visit_member).select("officer_code").distinct()
    people = staff_names(src.staff)
    return match_by_substring(codes, "officer_code", people, ["first_name", "last_name"], n).select(
        "officer_code", "userid").distinct()


def wanted_identities(visits: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per distinct officer code with its staff-derived names and base username."""
    codes = coded_visits(visits).select(F.col("officer_code").alias("code")).distinct()
    st = staff.select(F.col("userid").alias("__u"), F.trim(F.col("user_name")).alias("__name"),
                      (F.col("is_active") == "Y").alias("is_active"))
    j = codes.join(F.broadcast(st), F.col("code") == F.col("__u"), "left")
    parts = F.split(F.col("__name"), " ", 2)
    first = F.get(parts, 0)
    last = F.coalesce(F.get(parts, 1), F.when(F.col("__name").isNotNull(), F.lit(DEFAULT_LAST_NAME)))
    return j.select("code", F.col("__u").isNotNull().alias("found"), "__name",
                    first.alias("first_name"), last.alias("last_name"),
                    F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
                    F.when(F.col("__u").isNotNull(), make_username(F.col("__name"), "")).alias("base_username"))


def suffixed(base: Column, n: Column) -> Column:
    """Username with the domain, and the suffix ``n`` before the '@' when n > 1."""
    return F.concat(base, F.when(n > 1, n.cast("string")).otherwise(F.lit("")), F.lit(USER_DOMAIN))


def provision(visits: DataFrame, staff: DataFrame) -> DataFrame:
    """Identities and crosswalk rows for every officer code.

    Officers sharing a base username are numbered by code; the smallest code
    keeps the plain name and the next get suffixes 2, 3, ... before the '@'.
    """
    wanted = wanted_identities(visits, staff)
    w = Window.partitionBy("base_username").orderBy("code")
    numbered = wanted.withColumn("__n", F.when(F.col("found"), F.row_number().over(w)))
    return numbered.select(
        "code",
        F.when(F.col("found"), suffixed(F.col("base_username"), F.col("__n"))).alias("username"),
        F.when(F.col("found"), F.col("first_name")).alias("first_name"),
        F.when(F.col("found"), F.col("last_name")).alias("last_name"),
        F.when(F.col("found"), make_alias(F.col("code"))).alias("alias"),
        "is_active",
        F.when(F.col("found"), "Created").otherwise("Not Found").alias("status"))


def provision_officers(spark: SparkSession, base: str) -> DataFrame:
    """Derive user identities and the officer-code crosswalk from officers assigned in visits."""
    src = Sources(spark, base)
    return provision(src.visit_member, src.staff)


def get_or_create(wanted: DataFrame, mapped: DataFrame, existing: DataFrame) -> DataFrame:
    """Reuse a mapped or same-username identity, else create one, trying suffixes on collision.

    ``wanted``: code, found, username (with domain, before suffixing).
    ``mapped``: codes already in the crosswalk. ``existing``: usernames taken.
    Status: 'Already Mapped', 'Already Exists', 'Created', 'Created (Alt)'
    (first free suffix from 2), or 'Not Found' for codes without staff.

    Creation is resolved per base username: the codes that must create a
    user are numbered in code order, and the k-th takes the k-th free name
    in the sequence plain, 2, 3, ... . Taken names come from ``existing`` and
    earlier creations of the same base name.
    """
    m = mapped.select(F.col("code").alias("__m")).distinct().withColumn("__mapped", F.lit(True))
    e = existing.select(F.col("username").alias("__e")).distinct().withColumn("__exists", F.lit(True))
    j = (wanted.join(m, F.col("code") == F.col("__m"), "left")
         .join(e, F.col("username") == F.col("__e"), "left"))
    mapped_flag = F.coalesce(F.col("__mapped"), F.lit(False))
    exists_flag = F.coalesce(F.col("__exists"), F.lit(False))
    creating = j.where(F.col("found") & ~mapped_flag & ~exists_flag)
    at = F.instr(F.col("username"), "@")
    stem, dom = F.substring(F.col("username"), 1, at - 1), F.expr("substring(username, instr(username, '@'))")
    cand = creating.withColumn("__stem", stem).withColumn("__dom", dom).withColumn(
        "__k", F.row_number().over(Window.partitionBy("username").orderBy("code")))
    # Candidate names per base username: as many as there are officers to name and names taken with any number.
    def plain(name: str) -> Column:
        return F.regexp_replace(name, "[0-9]*@", "@")

    taken = e.groupBy(plain("__e").alias("__plain")).agg(F.count(F.lit(1)).alias("__taken"))
    bases = (cand.groupBy("username", "__stem", "__dom").agg(F.count(F.lit(1)).alias("__wanted"))
             .join(taken, plain("username") == F.col("__plain"), "left")
             .withColumn("__names", F.col("__wanted") + F.coalesce("__taken", F.lit(0))))
    options = bases.select("username", F.posexplode(F.sequence(F.lit(1).cast("bigint"), F.col("__names"))).alias("__opt", "__s"))
    options = options.join(bases.select("username", "__stem", "__dom"), "username").withColumn(
        "__name", F.when(F.col("__s") == 1, F.col("username")).otherwise(
            F.concat(F.col("__stem"), F.col("__s").cast("string"), F.col("__dom"))))
    free = options.join(e, F.col("__name") == F.col("__e"), "left_anti")
    free = free.withColumn("__fk", F.row_number().over(Window.partitionBy("username").orderBy("__s")))
    assigned = cand.join(free.select("username", F.col("__fk").alias("__k"), "__name", "__s"), ["username", "__k"], "left")
    created = assigned.select("code", F.col("__name").alias("__new"),
                              F.when(F.col("__s") == 1, "Created").when(F.col("__s") > 1, "Created (Alt)")
                              .otherwise("Error: no free username").alias("__status"))
    out = j.join(created, "code", "left")
    status = (F.when(~F.col("found"), "Not Found").when(mapped_flag, "Already Mapped")
              .when(exists_flag, "Already Exists").otherwise(F.col("__status")))
    name = F.when(F.col("found") & ~mapped_flag & ~exists_flag, F.col("__new")).when(F.col("found"), F.col("username"))
    return out.select("code", name.alias("username"), status.alias("status"))


USERS = "user_id bigint, username string, first_name string, last_name string, alias string, is_active boolean"
CROSSWALK = "code string, user_id bigint, username string, status string, is_active boolean"


def run_provisioning(visits: DataFrame, staff: DataFrame, users: TableVersions, crosswalk: TableVersions) -> DataFrame:
    """Create the users that assigned officers lack, and publish users and crosswalk with their ids.

    A code that has a user in the crosswalk keeps its row. Codes without a staff
    record are listed without a user and tried again by the next run, which
    otherwise changes nothing. Returns the crosswalk.
    """
    wanted = cut_lineage(wanted_identities(visits, staff).withColumn("username", F.concat("base_username", F.lit(USER_DOMAIN))))
    existing = users.read_or_empty(USERS)
    mapped = crosswalk.read_or_empty(CROSSWALK).where(F.col("user_id").isNotNull())
    outcomes = cut_lineage(get_or_create(wanted.select("code", "found", "username"), mapped, existing)
                           .where(F.col("status") != "Already Mapped").join(wanted.drop("username"), "code"))
    created = outcomes.where(F.col("status").startswith("Created")).select(
        "username", "first_name", "last_name", make_alias(F.col("code")).alias("alias"), "is_active")
    users.publish(insert_rows(existing, created, "username", "user_id").state)
    ids = users.read().select("user_id", F.col("username").alias("__n"))
    run_crosswalk_update(crosswalk, outcomes.join(ids, F.col("username") == F.col("__n"), "left")
                         .select("code", "user_id", "username", "status", "is_active"))
    return crosswalk.read()


def officer_provisioning_run(spark: SparkSession, base: str) -> DataFrame:
    """Users and crosswalk for all officers assigned in visits, in two new tables."""
    root, src = new_run_dir(spark, "officers"), Sources(spark, base)
    return run_provisioning(src.visit_member, src.staff, TableVersions(spark, f"{root}/users"), TableVersions(spark, f"{root}/crosswalk"))


def retry_officers(rejects: DataFrame, visits: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Recompute the officer for failed contacts and label each Mapped or Not Found.

    ``rejects``: customer_id of contacts whose officer link failed.
    ``crosswalk``: code -> user_id. Rejects without any officer code are
    left out. Only the rejects are touched.
    """
    from carryover.plans.contacts import latest_officer
    off = latest_officer(visits.join(rejects.select("customer_id"), "customer_id", "left_semi"))
    cw = crosswalk.select(F.col("code").alias("__c"), "user_id")
    j = off.join(cw, F.col("officer_code") == F.col("__c"), "left")
    return j.select(F.col("customer_id").cast("string").alias("external_id"), "officer_code",
                    F.when(F.col("__c").isNotNull(), F.col("user_id")).alias("user_id"),
                    F.when(F.col("__c").isNotNull(), "Mapped").otherwise("Not Found").alias("result"))


def run_officer_retry(table: TableVersions, retried: DataFrame) -> int:
    """Publish the contact table with the officers found by :func:`retry_officers`."""
    return table.upsert(retried.where(F.col("result") == "Mapped").select("external_id", F.col("user_id").alias("officer_id")))


def run_crosswalk_update(table: TableVersions, changes: DataFrame) -> int:
    """Publish the crosswalk with whole rows replaced by officer code and new codes appended."""
    return table.publish(merge_crosswalk(table.read_or_empty(changes.schema), changes, "code"))
