"""Profiling, discovery and data-quality analysis of the source extracts.

These jobs answer the questions asked before a mapping is fixed: how full
is each column, what do values look like, which keys repeat, which codes
are unknown, where do references dangle. Each reads whole tables in one
scan per table and returns a small long-form report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.functions.columns import (
    is_blank, is_digits, normalize_key, percent, period_year, spell_status, strip_ws,
)
from carryover.operators import aggregates as agg
from carryover.operators import profile as prof
from carryover.operators.joins import code_values, orphan_keys
from carryover.operators.validate import check_overflow
from carryover.session import cut_lineage
from carryover.sources.tables import KEYS, SCHEMAS, SOURCE_TABLES, Sources, union_all

PHONE_COLUMNS = ["telephone1_no", "telephone2_no", "mobile_phone_no"]


def column_population(spark: SparkSession, base: str) -> DataFrame:
    """Populated, NULL and empty-text counts with the NULL percentage, per table column."""
    src = Sources(spark, base)
    return union_all([prof.profile_population(src.stored(t), t) for t in SOURCE_TABLES])


def text_length_profile(spark: SparkSession, base: str, tables: tuple[str, ...] = ("worker", "address")) -> DataFrame:
    """Minimum, maximum and mean character length of each text column of the contact sources."""
    src = Sources(spark, base)
    return union_all([prof.profile_lengths(src[t], t) for t in tables])


def phone_length_histogram(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The most common lengths of each worker phone column."""
    return prof.length_histogram(Sources(spark, base).worker, PHONE_COLUMNS, top)


# Australian phone prefixes: mobiles start 04, landlines 02, 03, 07 or 08.
PHONE_PREFIXES = {"mobile": ["04"], "landline": ["02", "03", "07", "08"]}


def phone_prefix_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per phone column, values that look mobile or landline by prefix."""
    src = Sources(spark, base)
    return union_all([
        prof.profile_prefixes(src.worker, "worker", PHONE_COLUMNS, PHONE_PREFIXES),
        prof.profile_prefixes(src.employer, "employer", ["telephone1_no", "mobile_phone_no"], PHONE_PREFIXES),
    ])


def phone_pair_profile(spark: SparkSession, base: str) -> DataFrame:
    """Compare two phone columns and the street/postal address ids of workers."""
    w = Sources(spark, base).worker
    return union_all([
        prof.profile_pair(w, "telephone1_no", "mobile_phone_no", "telephone1_no/mobile_phone_no", text=True),
        prof.profile_pair(w, "address_id", "postal_address_id", "address_id/postal_address_id", text=False),
    ])


def _tables(spark, base, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    src = Sources(spark, base)
    return {t: src.stored(t) for t in names}


def column_catalog(spark: SparkSession, base: str, include=tuple(SOURCE_TABLES), exclude=("STAFF", " code ")) -> DataFrame:
    """Catalog of source columns with type, precision, scale and nullability."""
    return prof.column_catalog(spark, _tables(spark, base), include, exclude)


def search_catalog(spark: SparkSession, base: str, patterns=("phone", "email", "date")) -> DataFrame:
    """Source columns whose names match any pattern, first matching pattern reported."""
    catalog = prof.column_catalog(spark, _tables(spark, base))
    return prof.search_catalog(catalog, patterns)


def candidate_column_coverage(spark: SparkSession, base: str, cutoff: int = 202301,
                              patterns=("phone", "email")) -> DataFrame:
    """For worker columns found by name, how much of the active worker cohort has a value."""
    src = Sources(spark, base)
    cols = [c for c in src.worker.columns if any(p in c.lower() for p in patterns)]
    cohort = (src.service.where((F.col("period_end") >= cutoff) & F.col("worker").isNotNull())
              .select(F.col("worker").alias("customer_id")).distinct())
    joined = cohort.join(src.worker.select("customer_id", *cols), "customer_id", "left")
    wide = joined.agg(F.count(F.lit(1)).alias("cohort"),
                      *[F.count_if(~is_blank(c)).alias(f"__p{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("cohort").alias("cohort"),
                        F.col(f"__p{i}").alias("populated"), percent(F.col(f"__p{i}"), F.col("cohort")).alias("pct"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*structs)))


def search_values(spark: SparkSession, base: str, pattern: str = "%officer%",
                  tables=("employer", "worker", "address", "staff")) -> DataFrame:
    """Text columns holding values that match a LIKE pattern, with the values and row counts."""
    src = Sources(spark, base)
    return union_all([prof.search_values(src[t], t, pattern) for t in tables])


def search_code_sets(spark: SparkSession, base: str, text: str = "status", values=("A", "C", "1")) -> DataFrame:
    """Code sets found by name or description text, or by the values they hold."""
    code = Sources(spark, base).code
    t = text.lower()
    by_text = F.lower(F.col("code_set_name")).contains(t) | F.lower(F.col("description")).contains(t)
    by_value = F.col("value").isin(list(values))
    grouped = code.groupBy("code_set_id").agg(
        F.min("code_set_name").alias("code_set_name"),
        F.coalesce(F.bool_or(by_text), F.lit(False)).alias("by_text"),
        F.coalesce(F.bool_or(by_value), F.lit(False)).alias("by_value"),
        F.count(F.lit(1)).alias("entries"))
    return grouped.where(F.col("by_text") | F.col("by_value"))


def table_inventory(spark: SparkSession, base: str,
                    names=tuple(SOURCE_TABLES) + ("claim", "back_return")) -> DataFrame:
    """Row count per requested table, skipping tables that are absent."""
    src = Sources(spark, base)
    return prof.table_inventory(spark, {n: (src.read_any(n) if src.exists(n) else None) for n in names})


def key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows against distinct and repeated keys for the main keyed tables."""
    src = Sources(spark, base)
    keys = [("employer", F.col("customer_id")), ("worker", F.col("customer_id")),
            ("service", F.col("service_id")), ("wsr", F.col("wsr_id")),
            ("invoice_line", F.col("invoice_detail_id")),
            ("registry", F.regexp_replace("australian_business_number", " ", ""))]
    return union_all([agg.count_keys(src[t], k).select(F.lit(t).alias("table_name"), "*") for t, k in keys])


def code_value_counts(spark: SparkSession, base: str, col: str = "employer_type_code") -> DataFrame:
    """Frequency, share and rank of each employer type code, NULL kept as a value."""
    counts = agg.value_counts(Sources(spark, base).employer, col, out="employers")
    shared = agg.share_of_total(counts, "employers")
    # One row per distinct code: a small set, ranked in a single partition.
    w = Window.orderBy(F.col("employers").desc(), F.col(col).asc_nulls_last())
    return shared.withColumn("rank", F.row_number().over(w).cast("int"))


def union_delegate_counts(spark: SparkSession, base: str, set_pattern: str = "union") -> DataFrame:
    """Workers per union delegate code with its description, NULL and '0' left out."""
    src = Sources(spark, base)
    codes = (src.code.where(F.lower("code_set_name").contains(set_pattern))
             .groupBy("value").agg(F.max("description").alias("description")))
    vals = (src.worker.where(F.col("union_delegate_code").isNotNull() & (F.col("union_delegate_code") != "0"))
            .groupBy(F.col("union_delegate_code").alias("code")).agg(F.count(F.lit(1)).alias("workers")))
    return vals.join(F.broadcast(codes), vals["code"] == codes["value"], "left").select("code", "workers", "description")


def wage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Min, max, mean, exact median and sample stddev of wages and days per year."""
    service = Sources(spark, base).service
    svc = agg.distinct_rows(service, agg.parts_for(service))
    long = svc.select(period_year("period_end").alias("year"), F.inline(F.array(
        F.struct(F.lit("wages").alias("measure"), F.col("wages").cast("double").alias("v")),
        F.struct(F.lit("days_worked").alias("measure"), F.col("days_worked").cast("double").alias("v")))))
    long = cut_lineage(long)
    stats = long.groupBy("year", "measure").agg(
        F.count("v").alias("values"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"))
    med = agg.exact_median(long, ["year", "measure"], "v")
    return (stats.join(med, ["year", "measure"], "left")
            .select("year", "measure", "values", "min", "max", "mean", "median", "stddev"))


def employment_date_summary(spark: SparkSession, base: str, floor: str = "1900-01-01") -> DataFrame:
    """Earliest, latest and distinct spell dates above a placeholder floor, with open and ended counts."""
    ep = Sources(spark, base).employment_period
    lim = F.lit(floor).cast("timestamp_ntz")
    status = spell_status("effective_to_date")
    aggs = [F.count_if(status == "Active").alias("open_spells"), F.count_if(status == "Ended").alias("ended")]
    cols = ["effective_from_date", "effective_to_date"]
    for i, c in enumerate(cols):
        real = F.when(F.col(c) > lim, F.col(c))
        aggs += [F.min(real).alias(f"__mi{i}"), F.max(real).alias(f"__ma{i}"),
                 F.count_distinct(real).alias(f"__d{i}"), F.count_if(F.col(c).isNull()).alias(f"__n{i}")]
    wide = ep.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__mi{i}").alias("earliest"),
                        F.col(f"__ma{i}").alias("latest"), F.col(f"__d{i}").alias("distinct_values"),
                        F.col(f"__n{i}").alias("nulls"), F.col("open_spells"), F.col("ended"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*structs)))


def owner_perform_counts(spark: SparkSession, base: str) -> DataFrame:
    """How owners-perform-work is recorded, counted in one pass."""
    c = F.col("owner_perform_tradework")
    blank = F.trim(c) == ""
    return agg.conditional_counts(Sources(spark, base).employer, {
        "yes": c == "Y",
        "no": c == "N",
        "lower": c.isin("y", "n"),
        "blank": blank,
        "nulls": c.isNull(),
        "other": c.isNotNull() & ~c.isin("Y", "N", "y", "n") & ~blank,
    })


def spell_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Workers with two or more open spells, and whether two are at the same employer."""
    open_spells = Sources(spark, base).employment_period.where(F.col("effective_to_date").isNull())
    per_pair = open_spells.groupBy("worker_id", "employer_id").agg(F.count(F.lit(1)).alias("n"))
    per_worker = per_pair.groupBy("worker_id").agg(
        F.sum("n").cast("bigint").alias("open_spells"),
        F.count("employer_id").alias("employers"),
        F.coalesce(F.bool_or(F.col("employer_id").isNotNull() & (F.col("n") >= 2)), F.lit(False)).alias("same_employer"))
    return per_worker.where(F.col("open_spells") >= 2)


def employer_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Distinct workers, spell rows and workers with an open spell per employer."""
    ep = Sources(spark, base).employment_period
    return agg.headcount(ep, "employer_id", "worker_id", active=F.col("effective_to_date").isNull())


# Employer size bands by distinct workers: label, lowest and highest size.
SIZE_BANDS = [("1", 1, 1), ("2-5", 2, 5), ("6-10", 6, 10), ("11-50", 11, 50), ("51-100", 51, 100), ("100+", 101, None)]


def employer_size_bands(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of employers by distinct workers, in fixed bands."""
    ep = Sources(spark, base).employment_period
    sizes = ep.where(F.col("employer_id").isNotNull()).groupBy("employer_id").agg(F.count_distinct("worker_id").alias("n"))
    banded = sizes.withColumn("band", agg.size_bands(sizes, "n", SIZE_BANDS))
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("employers"), F.sum("n").cast("bigint").alias("workers"))


def id_range_coverage(spark: SparkSession, base: str, width: int = 10_000) -> DataFrame:
    """Per id range of workers: e-mail, mobile and open-spell coverage; ranges without hits dropped."""
    src = Sources(spark, base)
    open_w = (src.employment_period.where(F.col("effective_to_date").isNull())
              .select(F.col("worker_id").alias("__w")).distinct())
    w = src.worker.join(open_w, src.worker["customer_id"] == open_w["__w"], "left")
    out = w.groupBy((F.floor(F.col("customer_id") / width) * width).cast("bigint").alias("range_start")).agg(
        F.count(F.lit(1)).alias("workers"),
        F.count_if(~is_blank("email_address")).alias("with_email"),
        F.count_if(~is_blank("mobile_phone_no")).alias("with_mobile"),
        F.count_if(F.col("__w").isNotNull()).alias("with_open_spell"))
    return out.where((F.col("with_email") > 0) | (F.col("with_mobile") > 0) | (F.col("with_open_spell") > 0))


def service_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct service lines and distinct workers per year of the service period."""
    svc = Sources(spark, base).service.dropDuplicates()
    return svc.groupBy(period_year("period_end").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("worker").alias("workers"))


# Foreign keys checked for dangling references: child table, column, parent table, key.
REFERENCES = [
    ("wsr", "employer_id", "employer", "customer_id"),
    ("service", "wsr_id", "wsr", "wsr_id"),
    ("service", "worker", "worker", "customer_id"),
    ("employment_period", "worker_id", "worker", "customer_id"),
    ("employment_period", "employer_id", "employer", "customer_id"),
    ("worker", "postal_address_id", "address", "address_id"),
    ("employer", "postal_address_id", "address", "address_id"),
    ("invoice_line", "wsr_id", "wsr", "wsr_id"),
]


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Per foreign key, distinct non-NULL values without a parent and the rows holding them."""
    src = Sources(spark, base)
    parts = []
    for child, col, parent, key in REFERENCES:
        parents = src[parent].select(F.col(key).alias("__p")).where(F.col("__p").isNotNull())
        dangling = src[child].groupBy(F.col(col).alias("k")).agg(F.count(F.lit(1)).alias("n")).where(F.col("k").isNotNull()).join(
            parents, F.col("k") == F.col("__p"), "left_anti")
        parts.append(dangling.agg(F.count(F.lit(1)).alias("orphan_keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"))
                     .select(F.lit(f"{child}.{col}").alias("link"), "orphan_keys", "orphan_rows"))
    return union_all(parts)


# Target text limits of mapped fields: (field, source table, limit).
FIELD_LIMITS = [("trading_name", "employer", 255), ("street", "address", 255), ("suburb", "address", 40),
                ("postcode", "address", 20), ("state", "address", 80), ("country_code", "address", 80),
                ("email_address", "employer", 80)]


def field_length_violations(spark: SparkSession, base: str, limits=FIELD_LIMITS) -> DataFrame:
    """Values longer than the target limit per mapped field, with the longest seen."""
    src = Sources(spark, base)
    parts = []
    for table in dict.fromkeys(t for _, t, _ in limits):
        fields = [(f, lim) for f, t, lim in limits if t == table]
        aggs = []
        for i, (f, lim) in enumerate(fields):
            ln = F.length(strip_ws(f))
            aggs += [F.count(f).alias(f"__c{i}"), F.count_if(ln > lim).alias(f"__o{i}"), F.max(ln).alias(f"__m{i}")]
        wide = src[table].agg(*aggs)
        structs = [F.struct(F.lit(f).alias("field"), F.lit(lim).cast("int").alias("limit"),
                            F.col(f"__c{i}").alias("checked"), F.col(f"__o{i}").alias("over"),
                            F.col(f"__m{i}").cast("int").alias("longest")) for i, (f, lim) in enumerate(fields)]
        parts.append(wide.select(F.inline(F.array(*structs))))
    return union_all(parts)


def non_numeric_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-numeric values of columns that must convert to numbers."""
    src = Sources(spark, base)
    parts = [prof.melt(src.address, ["postcode"]),
             prof.melt(src.worker, ["language_code", "title_code", "gender_code"])]
    long = union_all(parts).where(F.col("value").isNotNull() & ~is_digits("value"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


# Allowed values per column, compared case-sensitively without trimming.
DOMAINS = [("employer", "owner_perform_tradework", ["Y", "N", "y", "n"]),
           ("employer", "wsr_type_code", ["M", "Q", "A"]),
           ("wsr", "event_type_code", ["NEW", "AMD", "LATE", "EST"]),
           ("invoice_line", "status_code", ["PAID", "OPEN", "CANC", "PART"])]


def domain_violations(spark: SparkSession, base: str, domains=DOMAINS) -> DataFrame:
    """Non-NULL values outside their allowed set, per column with counts."""
    src = Sources(spark, base)
    parts = []
    for table, col, allowed in domains:
        bad = src[table].where(F.col(col).isNotNull() & ~F.col(col).isin(allowed))
        parts.append(bad.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(col).alias("column_name"), "value", "rows"))
    return union_all(parts)


def invalid_emails(spark: SparkSession, base: str) -> DataFrame:
    """E-mail values without an at sign, for employers and workers."""
    src = Sources(spark, base)
    parts = []
    for t in ("employer", "worker"):
        parts.append(src[t].where(F.col("email_address").isNotNull() & ~F.col("email_address").contains("@"))
                     .select(F.lit(t).alias("source"), "customer_id", F.col("email_address").alias("email")))
    return union_all(parts)


# Amount columns checked against the target's largest currency value.
AMOUNTS = [("wsr", "employer_total_wages"), ("wsr", "contribution_amount"), ("service", "wages"),
           ("invoice_line", "amount"), ("adjustment", "statutory_interest")]


def amount_overflow(spark: SparkSession, base: str, amounts=AMOUNTS) -> DataFrame:
    """Amounts above 999,999,999,999.99 per column, with counts and the maximum."""
    src = Sources(spark, base)
    parts = []
    for table in dict.fromkeys(t for t, _ in amounts):
        parts.append(check_overflow(src[table], [c for t, c in amounts if t == table]))
    return union_all(parts)


def sample_column_values(spark: SparkSession, base: str, tables=("employer", "worker", "address"), n: int = 5) -> DataFrame:
    """Up to five distinct non-NULL values per column, as text, for mapping review."""
    src = Sources(spark, base)
    return union_all([prof.sample_values(src.stored(t), t, n) for t in tables])


def expected_columns(extra: tuple[tuple[str, str, str], ...] = (("worker", "union_code", "string"),)):
    rows = [(t, f.name, f.dataType.simpleString()) for t, s in SCHEMAS.items() for f in s.fields]
    return rows + list(extra)


def check_source_schema(spark: SparkSession, base: str, fail_on_missing_key: bool = False) -> DataFrame:
    """Expected columns and types of each extract against the stored files.

    Status is ok, missing, type_mismatch or unexpected. With
    ``fail_on_missing_key`` a missing key column raises before any job runs.
    """
    actual = []
    for t in SCHEMAS:
        stored = spark.read.parquet(f"{base.rstrip('/')}/{t}.parquet").schema
        actual += [(t, f.name, f.dataType.simpleString()) for f in stored.fields]
    exp = spark.createDataFrame(expected_columns(), "table_name string, column_name string, expected_type string")
    act = spark.createDataFrame(actual, "table_name string, column_name string, actual_type string")
    j = exp.join(act, ["table_name", "column_name"], "full_outer")
    status = (F.when(F.col("expected_type").isNull(), "unexpected").when(F.col("actual_type").isNull(), "missing")
              .when(F.col("expected_type") != F.col("actual_type"), "type_mismatch").otherwise("ok"))
    out = j.withColumn("status", status).select("table_name", "column_name", "expected_type", "actual_type", "status")
    if fail_on_missing_key:
        missing = {(t, c) for t, c, _, _ in [tuple(r) for r in out.where(F.col("status") == "missing")
                                                .select("table_name", "column_name", "expected_type", "actual_type").collect()]}
        keys = {(t, k) for t, k in KEYS.items()}
        if missing & keys:
            raise ValueError(f"missing key columns: {sorted(missing & keys)}")
    return out


def title_gender_shares(spark: SparkSession, base: str, title_set: int = 24, gender_set: int = 11) -> DataFrame:
    """Share of workers for each decoded (title, gender) pair, NULLs included."""
    src = Sources(spark, base)
    titles = code_values(src.code, title_set)
    genders = code_values(src.code, gender_set)
    w = src.worker.select("title_code", "gender_code")
    w = w.join(F.broadcast(titles.select(F.col("value").alias("__t"), F.col("description").alias("title"))),
               F.col("title_code") == F.col("__t"), "left")
    w = w.join(F.broadcast(genders.select(F.col("value").alias("__g"), F.col("description").alias("gender"))),
               F.col("gender_code") == F.col("__g"), "left")
    counts = w.groupBy("title", "gender").agg(F.count(F.lit(1)).alias("workers"))
    return agg.share_of_total(counts, "workers")


def unknown_codes(spark: SparkSession, base: str, sets=(("language_code", 357), ("title_code", 24), ("gender_code", 11))) -> DataFrame:
    """Codes used by workers with no entry in their code set, with row counts."""
    src = Sources(spark, base)
    parts = []
    for col, set_id in sets:
        known = src.code.where(F.col("code_set_id") == set_id).select(F.col("value").alias("__v")).distinct()
        used = src.worker.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(used.join(F.broadcast(known), F.col("code") == F.col("__v"), "left_anti")
                     .select(F.lit(col).alias("column_name"), "code", "rows"))
    return union_all(parts)


def duplicate_emails(spark: SparkSession, base: str) -> DataFrame:
    """Every worker whose normalised e-mail is shared with another worker."""
    w = Sources(spark, base).worker
    norm = F.lower(strip_ws("email_address"))
    emails = w.select("customer_id", norm.alias("email")).where(F.col("email").isNotNull() & (F.col("email") != ""))
    shared = emails.groupBy("email").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= 2)
    return emails.join(shared, "email").select("customer_id", "email", "shared")


def missing_required_fields(spark: SparkSession, base: str,
                            required=("first_name", "surname", "date_of_birth", "email_address")) -> DataFrame:
    """Workers missing any required field, with the first missing one named."""
    w = Sources(spark, base).worker
    texts = set(prof.text_columns(w))

    def missing(c):
        return is_blank(c) if c in texts else F.col(c).isNull()
    first = None
    count = None
    for c in required:
        m = missing(c)
        first = F.when(m, F.lit(c)) if first is None else first.when(m, F.lit(c))
        count = m.cast("int") if count is None else count + m.cast("int")
    return (w.select("customer_id", first.alias("first_missing"), count.alias("missing"))
            .where(F.col("missing") > 0))


def contact_channel_coverage(spark: SparkSession, base: str, cutoff: int = 202301) -> DataFrame:
    """Distinct active workers reachable by e-mail, mobile, phone and post."""
    src = Sources(spark, base)
    active = (src.service.where((F.col("period_end") >= cutoff) & F.col("worker").isNotNull())
              .select(F.col("worker").alias("customer_id")).distinct())
    w = src.worker.join(active, "customer_id", "left_semi")
    postal = src.address.where(F.col("street").isNotNull()).select(F.col("address_id").alias("__a"))
    j = w.join(postal, w["postal_address_id"] == postal["__a"], "left")
    email = strip_ws("email_address")
    wide = j.agg(
        F.count_distinct("customer_id").alias("total"),
        F.count_distinct(F.when((email != "") & email.contains("@"), F.col("customer_id"))).alias("email"),
        F.count_distinct(F.when(~is_blank("mobile_phone_no"), F.col("customer_id"))).alias("mobile"),
        F.count_distinct(F.when(~is_blank("telephone1_no"), F.col("customer_id"))).alias("phone"),
        F.count_distinct(F.when(F.col("__a").isNotNull(), F.col("customer_id"))).alias("postal"))
    structs = [F.struct(F.lit(c).alias("channel"), F.col(c).alias("workers"), F.col("total"),
                        percent(F.col(c), F.col("total")).alias("pct")) for c in ("email", "mobile", "phone", "postal")]
    return wide.select(F.inline(F.array(*structs)))


def register_key_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Business numbers in the employer table, the register, or both."""
    src = Sources(spark, base)
    emp = (src.employer.where(F.col("abn").isNotNull() & (F.col("abn") != 0))
           .select(F.col("abn").cast("string").alias("abn")).distinct().withColumn("__e", F.lit(True)))
    reg = (src.registry.select(normalize_key("australian_business_number").alias("abn"))
           .where(F.col("abn").isNotNull()).distinct().withColumn("__r", F.lit(True)))
    j = emp.join(reg, "abn", "full_outer")
    side = F.when(F.col("__e") & F.col("__r"), "both").when(F.col("__e"), "employer_only").otherwise("register_only")
    return j.select("abn", side.alias("side"))


def approx_distinct(column: Column, text: bool = False, lg_k: int = 14) -> Column:
    """Distinct non-NULL values from one mergeable theta sketch.

    The sketch keeps the smallest 64-bit hashes. Up to ``2^lg_k`` values it
    holds them all and the count is exact; beyond, the relative standard error
    is about ``1 / sqrt(2^lg_k)``, 0.8% by default. Sketches skip empty text, so
    ``text`` columns get a character in front.
    """
    key = F.concat(F.lit("="), column) if text else column
    return F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_k)).cast("double")


def approx_workers_per_employer(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct workers per employer from one sketch per employer.

    Sketches are built map-side and merged, so an employer with a large share
    of spells costs one small sketch per task.
    """
    ep = Sources(spark, base).employment_period.where(F.col("employer_id").isNotNull())
    return ep.groupBy("employer_id").agg(approx_distinct(F.col("worker_id")).alias("workers_estimate"))


def approx_wage_quantiles(spark: SparkSession, base: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate wage quantiles per year (rank error about 1 / accuracy)."""
    svc = Sources(spark, base).service.where(F.col("wages").isNotNull())
    per_year = svc.groupBy(period_year("period_end").alias("year")).agg(
        F.percentile_approx(F.col("wages").cast("double"), list(qs), accuracy).alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("__v").alias("wages"))
    return per_year.select("year", F.inline(pairs)).select("year", F.col("q").cast("double"), F.col("wages").cast("double"))


def approx_busy_officers(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Officers holding at least ``share`` of visit memberships, with their counts.

    Counting per officer is a partially aggregated group-by, so the counts are
    exact at the cost of one shuffle of (officer, partial count) pairs.
    """
    vm = Sources(spark, base).visit_member
    code = F.trim(F.col("assigned_to"))
    coded = vm.select(code.alias("officer_code")).where(F.col("officer_code").isNotNull() & (F.col("officer_code") != ""))
    counts = coded.groupBy("officer_code").agg(F.count(F.lit(1)).alias("rows"))
    total = coded.agg(F.count(F.lit(1)).alias("__n"))
    return (agg.attach(counts, total).where(F.col("rows") >= F.col("__n") * share)
            .select("officer_code", F.col("rows").cast("double").alias("rows_estimate")))


def approx_distinct_profile(spark: SparkSession, base: str, tables=("service", "wsr", "worker")) -> DataFrame:
    """Approximate distinct non-NULL values of every column of the largest tables, one scan for each table."""
    src = Sources(spark, base)
    parts = []
    for t in tables:
        counts = [approx_distinct(prof.q(name)) if kind in ("int", "bigint") else approx_distinct(prof.q(name).cast("string"), text=True)
                  for name, kind in src[t].dtypes]
        wide = src[t].agg(*[c.alias(f"__d{i}") for i, c in enumerate(counts)])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(name).alias("column_name"), F.col(f"__d{i}").alias("distinct_estimate"))
            for i, name in enumerate(src[t].columns)]))))
    return union_all(parts)


def full_addresses(spark: SparkSession, base: str) -> DataFrame:
    """One printable street address line per worker with an address row."""
    from carryover.functions.columns import full_address
    src = Sources(spark, base)
    j = src.worker.select("customer_id", "address_id").join(src.address, "address_id", "inner")
    sl = F.nullif(F.trim(F.concat_ws(" ", F.col("street"), F.col("street2"))), F.lit(""))
    return j.select("customer_id", sl.alias("street_line"),
                    full_address(sl, ["suburb", "state", "postcode"]).alias("full"))


def recent_period_activity(spark: SparkSession, base: str, last: int = 12) -> DataFrame:
    """Returns and distinct employers for the latest return periods."""
    wsr = Sources(spark, base).wsr.where(F.col("period_end").isNotNull())
    grouped = wsr.groupBy("period_end").agg(F.count(F.lit(1)).alias("returns"),
                                            F.count_distinct("employer_id").alias("employers"))
    return grouped.orderBy(F.col("period_end").desc()).limit(last)



# Child tables and the column that refers to an employer account.
DEPENDENTS = [("wsr", "employer_id"), ("employment_period", "employer_id"), ("invoice_line", "customer_id"),
              ("adjustment", "employer_id")]


def dependent_counts(spark: SparkSession, base: str, status: str = "C") -> DataFrame:
    """Rows in each child table that refer to accounts about to be deleted (status code ``status``)."""
    src = Sources(spark, base)
    doomed = src.employer.where(F.col("employer_status_code") == status).select(F.col("customer_id").alias("__d")).distinct()
    parts = []
    for table, col in DEPENDENTS:
        refs = src[table].join(doomed, F.col(col) == F.col("__d"), "inner")
        parts.append(refs.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("__d").alias("parents"))
                     .select(F.lit(table).alias("child_table"), "rows", "parents"))
    return union_all(parts)


def employers_by_start_year(spark: SparkSession, base: str, floor: str = "1900-01-01") -> DataFrame:
    """Employers per year of first employed workers, placeholder dates up to the floor left out."""
    emp = Sources(spark, base).employer
    real = emp.where(F.col("first_employed_workers_date") > F.lit(floor).cast("timestamp_ntz"))
    return real.groupBy(F.year("first_employed_workers_date").alias("year")).agg(
        F.count(F.lit(1)).alias("employers"))


# Australian state and territory abbreviations accepted as standard.
STATES = ["NSW", "VIC", "QLD", "SA", "WA", "TAS", "NT", "ACT"]
# Country codes that mean Australia.
AUSTRALIA = ["AU", "AUS"]


def address_quality(spark: SparkSession, base: str) -> DataFrame:
    """Address rows by data-quality check: postcode shape, state and country spelling, street presence.

    One scan of the address table; each check is a count with its share of
    all address rows.
    """
    a = Sources(spark, base).address
    pc = strip_ws("postcode")
    st = F.upper(strip_ws("state"))
    cc = F.upper(strip_ws("country_code"))
    checks = {
        "postcode_4_digits": F.coalesce(pc.rlike(r"^[0-9]{4}$"), F.lit(False)),
        "postcode_other": F.col("postcode").isNotNull() & ~F.coalesce(pc.rlike(r"^[0-9]{4}$"), F.lit(False)),
        "postcode_missing": F.col("postcode").isNull(),
        "postcode_padded": F.coalesce(F.col("postcode") != pc, F.lit(False)),
        "state_standard": F.coalesce(st.isin(STATES), F.lit(False)),
        "state_needs_cleaning": F.coalesce(st.isin(STATES) & (F.col("state") != st), F.lit(False)),
        "state_unknown": ~F.coalesce(st.isin(STATES), F.lit(False)),
        "country_australia": F.coalesce(cc.isin(AUSTRALIA), F.lit(False)),
        "street_missing": is_blank("street"),
    }
    wide = a.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("rows"), percent(F.col(n), F.col("__rows")).alias("pct"))
        for n in checks])))
