"""Return jobs: periodic service returns, their invoices and service lines.

A target return carries the return's charges, the employer's statutory
interest and the first matching invoice. Returns whose employer is unknown
are set aside with a reason. Families (a return and its service lines)
are packed into bounded requests and rendered as ordered operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carryover.functions.columns import composite_key, id_to_text, period_month, percent
from carryover.operators.aggregates import attach
from carryover.operators.delivery import pack_requests as pack_parents
from carryover.operators.joins import top_per_key
from carryover.operators.target import (
    TableVersions,
    compare_changes,
    delete_cascade,
    insert_rows,
    unique_changes,
    update_by_id,
    upsert,
)
from carryover.operators.validate import check_overflow, split_invalid
from carryover.plans.cohort import CREDITS_ACCOUNT, CUTOFF
from carryover.session import cut_lineage
from carryover.sources.files import sink_csv, sink_json
from carryover.sources.tables import Sources, union_all

# Largest value of the target's currency fields.
CURRENCY_LIMIT = "999999999999.99"


def returns_since(src: Sources, cutoff: int = CUTOFF, exclude: int = CREDITS_ACCOUNT) -> DataFrame:
    """Returns with period_end >= cutoff and an employer other than the sentinel (NULLs drop)."""
    return src.wsr.where((F.col("period_end") >= cutoff) & (F.col("employer_id") != exclude))


def invoice_order() -> list[Column]:
    return [F.col("invoice_id").asc_nulls_last(), F.col("invoice_detail_id").asc_nulls_last()]


def first_invoices(src: Sources) -> DataFrame:
    """First invoice line per (customer, period): smallest invoice id, then detail id.

    Reducing the invoice side to one row per join key before the join keeps
    the return side from multiplying.
    """
    inv = src.invoice_line.dropDuplicates()
    return top_per_key(inv, ["customer_id", "wsr_period"], invoice_order())


def employer_interest(src: Sources) -> DataFrame:
    """Statutory interest summed over all adjustments of each employer (all time)."""
    return (src.adjustment.groupBy(F.col("employer_id").alias("__ie"))
            .agg(F.sum("statutory_interest").alias("interest")))


class ReturnLookups(NamedTuple):
    """What a return is joined with: one invoice per employer and period, interest and existence per employer."""

    invoices: DataFrame
    interest: DataFrame
    employers: DataFrame


def return_lookups(src: Sources) -> ReturnLookups:
    inv = first_invoices(src).select(F.col("customer_id").alias("__ic"), F.col("wsr_period").alias("__ip"),
                                     F.col("amount").alias("invoice_amount"),
                                     F.to_date("payment_due_date").alias("due_date"),
                                     F.col("status_code").alias("invoice_status"))
    return ReturnLookups(inv, employer_interest(src), src.employer.select(F.col("customer_id").alias("__k")).distinct())


def map_returns(lookups: ReturnLookups, wsr: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Returns as the target stores them; ``keep`` adds source columns under their own names."""
    inv, interest, known = lookups
    j = wsr.join(inv, (wsr["employer_id"] == inv["__ic"]) & (wsr["period_end"] == inv["__ip"]), "left")
    j = j.join(interest, j["employer_id"] == interest["__ie"], "left")
    j = j.join(known, j["employer_id"] == known["__k"], "left")
    return j.select(
        id_to_text("wsr_id").alias("external_id"),
        id_to_text("employer_id").alias("employer_external_id"),
        F.to_date("date_received").alias("submitted"),
        "event_type_code",
        F.col("employer_days").alias("days_worked"),
        F.col("employer_total_wages").cast("decimal(18,2)").alias("wages"),
        F.col("contribution_amount").cast("decimal(18,2)").alias("charges"),
        F.col("interest").cast("decimal(18,2)").alias("interest"),
        F.col("invoice_amount").cast("decimal(18,2)").alias("invoice_amount"),
        "due_date", "invoice_status",
        F.col("__k").isNotNull().alias("accepted"), *keep)


def build_returns(src: Sources, cutoff: int = CUTOFF) -> DataFrame:
    return map_returns(return_lookups(src), returns_since(src, cutoff))


def load_returns(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """One target return per return id since the cutoff; unknown employers flagged not accepted."""
    return build_returns(Sources(spark, base), cutoff)


def quarantine_rules(limit: str = CURRENCY_LIMIT) -> list[tuple[str, Column]]:
    """Set-aside rules in order; ``__known`` marks returns whose employer exists."""
    month = period_month("period_end")
    return [
        ("null_key", F.col("wsr_id").isNull()),
        ("null_employer", F.col("employer_id").isNull()),
        ("no_parent", F.col("__known").isNull()),
        ("bad_period", F.col("period_end").isNull() | (month < 1) | (month > 12)),
        ("overflow", F.col("employer_total_wages") > F.lit(limit).cast("decimal(38,2)")),
    ]


def quarantine(src: Sources, wsr: DataFrame | None = None) -> DataFrame:
    """Every return with its first failing rule (NULL reason when accepted)."""
    wsr = src.wsr if wsr is None else wsr
    known = src.employer.select(F.col("customer_id").alias("__known")).distinct()
    j = wsr.join(known, wsr["employer_id"] == known["__known"], "left")
    return split_invalid(j, quarantine_rules()).drop("__known")


def quarantine_returns(spark: SparkSession, base: str) -> DataFrame:
    """Split returns into accepted rows and set-aside rows with their first failing reason."""
    return quarantine(Sources(spark, base)).select("wsr_id", "reason")


def quarantine_counts(tagged: DataFrame) -> DataFrame:
    """Set-aside rows per reason."""
    return tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def run_return_quarantine(src: Sources, table: TableVersions) -> DataFrame:
    """Store set-aside returns with their reason, and let go of stored ones that have been corrected.

    Stored returns that are not in the extract stay. Returns without an id
    cannot be followed, so they stay too. Gives the rows per reason, and under
    'released' those that left because the extract now holds them without fault.
    """
    tagged = cut_lineage(quarantine(src))
    held = table.read_or_empty(tagged.schema)
    accepted = tagged.where(F.col("reason").isNull()).select("wsr_id").distinct()
    released = held.join(accepted, "wsr_id", "left_semi").agg(F.count(F.lit(1)).alias("rows"))
    released = cut_lineage(released.select(F.lit("released").alias("reason"), "rows"))
    untouched = held.join(tagged.select("wsr_id").distinct(), "wsr_id", "left_anti")
    version = table.publish(untouched.unionByName(tagged.where(F.col("reason").isNotNull())).dropDuplicates())
    return quarantine_counts(table.read(version)).unionByName(released)


def first_invoice_per_return(spark: SparkSession, base: str) -> DataFrame:
    """The first invoice line per return after the invoice join, with the number of lines joined."""
    src = Sources(spark, base)
    inv = src.invoice_line.select("customer_id", "wsr_period", "invoice_id", "invoice_detail_id", "amount", "status_code")
    best = top_per_key(inv.dropDuplicates(), ["customer_id", "wsr_period"], invoice_order())
    lines = inv.groupBy("customer_id", "wsr_period").agg(F.count_distinct("invoice_detail_id").alias("lines"))
    side = best.join(lines, ["customer_id", "wsr_period"])
    w = src.wsr.select("wsr_id", "employer_id", "period_end")
    j = w.join(side, (w["employer_id"] == side["customer_id"]) & (w["period_end"] == side["wsr_period"]), "left")
    return j.select("wsr_id", "invoice_id", "invoice_detail_id", "amount", "status_code",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def validate_returns(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Population of each column, repeated return ids after the invoice join, and overflowing amounts."""
    src = Sources(spark, base)
    wsr = returns_since(src, cutoff)
    inv = src.invoice_line.select(F.col("wsr_id").alias("__iw"), "amount")
    j = wsr.join(inv, wsr["wsr_id"] == inv["__iw"], "left").drop("__iw")
    cols = wsr.columns + ["amount"]
    wide = j.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(c).alias(f"__p{i}") for i, c in enumerate(cols)])
    pop = wide.select(F.inline(F.array(*[
        F.struct(F.lit("populated").alias("metric"), F.lit(c).alias("column"), F.col(f"__p{i}").alias("value"),
                 percent(F.col(f"__p{i}"), F.col("__rows")).alias("percent"), F.lit(None).cast("string").alias("detail"))
        for i, c in enumerate(cols)])))
    rep = (j.groupBy("wsr_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("value"))
           .transform(lambda d: attach(d, wide.select("__rows")))
           .select(F.lit("repeated_ids").alias("metric"), F.lit("wsr_id").alias("column"), "value",
                   percent(F.col("value"), F.col("__rows")).alias("percent"), F.lit(None).cast("string").alias("detail")))
    over = check_overflow(j, ["employer_total_wages", "contribution_amount", "amount"], CURRENCY_LIMIT)
    over = attach(over, wide.select("__rows")).select(
        F.lit("overflow").alias("metric"), F.col("column_name").alias("column"), F.col("over").alias("value"),
        percent(F.col("over"), F.col("__rows")).alias("percent"),
        F.col("max_value").cast("decimal(38,2)").cast("string").alias("detail"))
    return union_all([pop, rep, over])


def return_filter_funnel(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Rows and distinct returns left after each cumulative filter of the return load."""
    src = Sources(spark, base)
    known = src.employer.select(F.col("customer_id").alias("__k")).distinct()
    w = src.wsr.join(known, src.wsr["employer_id"] == known["__k"], "left")
    steps = [("all", F.lit(True)),
             ("period_since_cutoff", F.coalesce(F.col("period_end") >= cutoff, F.lit(False))),
             ("not_internal", F.coalesce(F.col("employer_id") != CREDITS_ACCOUNT, F.lit(False))),
             ("known_employer", F.col("__k").isNotNull()),
             ("has_date", F.col("date_received").isNotNull())]
    aggs = []
    cum = None
    for i, (_, cond) in enumerate(steps):
        cum = cond if cum is None else (cum & cond)
        aggs += [F.count_if(cum).alias(f"__r{i}"), F.count_distinct(F.when(cum, F.col("wsr_id"))).alias(f"__d{i}")]
    wide = w.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("name"), F.col(f"__r{i}").alias("rows"),
                 F.col(f"__d{i}").alias("returns")) for i, (n, _) in enumerate(steps)])))


LINE_FIELDS = ["service_id", "worker", "period_end", "days_worked", "wages"]


def nest_lines(wsr: DataFrame, service: DataFrame) -> DataFrame:
    """Ordered list of distinct service lines per return; empty for returns without lines.

    Repeated lines collapse while they are collected, so lines are shuffled once, by return.
    """
    lines = service.select(F.col("wsr_id").alias("__w"), F.struct(*LINE_FIELDS).alias("line"))
    nested = lines.groupBy("__w").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    empty = F.array().cast(T.ArrayType(nested.schema["lines"].dataType.elementType))
    return (wsr.select("wsr_id").join(nested, F.col("wsr_id") == F.col("__w"), "left")
            .select("wsr_id", F.coalesce(F.col("lines"), empty).alias("lines")))


def nest_service_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ordered service lines per return, with the mean line count over all returns."""
    src = Sources(spark, base)
    nested = nest_lines(src.wsr, src.service).withColumn("n_lines", F.size("lines").cast("int"))
    mean = nested.agg(F.avg("n_lines").alias("mean_lines"))
    return attach(nested, mean)


def family_costs(parents: DataFrame, service: DataFrame, children: DataFrame | None = None) -> DataFrame:
    """Parent cost: one operation for the parent plus one per distinct child line."""
    kids = (children if children is not None else service).select("wsr_id", "service_id").dropDuplicates()
    per = kids.groupBy(F.col("wsr_id").alias("__w")).agg(F.count(F.lit(1)).alias("__kids"))
    return (parents.select("wsr_id").join(per, F.col("wsr_id") == F.col("__w"), "left")
            .select("wsr_id", (F.coalesce(F.col("__kids"), F.lit(0)) + 1).cast("bigint").alias("cost")))


def pack_requests(spark: SparkSession, base: str, cutoff: int = CUTOFF, max_ops: int = 25, max_parents: int = 5) -> DataFrame:
    """Group returns and their lines into requests of bounded size, never splitting a return."""
    src = Sources(spark, base)
    parents = src.wsr.where(F.col("period_end") >= cutoff)
    lines = src.service.join(parents.select("wsr_id"), "wsr_id", "left_semi")
    costs = family_costs(parents, lines)
    return pack_parents(costs, "wsr_id", "cost", max_ops, max_parents)


def family_operations(packed: DataFrame, parents: DataFrame | None, children: DataFrame) -> DataFrame:
    """One row per operation: the parent upsert first, then its children by service_id.

    ``packed`` has wsr_id and request (NULL when the family is rejected);
    ``parents`` has wsr_id; ``children`` has the child lines. When ``packed``
    comes straight from packing the parents' costs over distinct children,
    pass ``parents=None`` to reuse those costs instead of recounting. op_index is the
    position in the request, counted over the request's parents in wsr_id
    order. Positions are computed only inside packed requests (at most 25
    operations each); rows of rejected families get no position, so no
    window ever spans an oversize family or all rejected rows.
    """
    if "cost" in packed.columns and parents is None:
        # The packed frame already holds every parent with its cost (1 + its distinct children).
        par = packed.withColumn("__n", F.col("cost") - 1)
        kids = children.select("wsr_id", "service_id", "worker", "days_worked", "wages", "period_end")
    else:
        par = packed.join(parents.select("wsr_id"), "wsr_id", "inner")
        kids = children.select("wsr_id", "service_id", "worker", "days_worked", "wages", "period_end").dropDuplicates()
        nk = kids.groupBy(F.col("wsr_id").alias("__w")).agg(F.count(F.lit(1)).alias("__n"))
        par = par.join(nk, par["wsr_id"] == nk["__w"], "left").withColumn("__n", F.coalesce(F.col("__n"), F.lit(0)))
    packed_par = par.where(F.col("request").isNotNull())
    before = Window.partitionBy("request").orderBy("wsr_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = packed_par.withColumn("__start", F.coalesce(F.sum(F.col("__n") + 1).over(before), F.lit(0)).cast("int"))
    par = starts.unionByName(par.where(F.col("request").isNull()).withColumn("__start", F.lit(None).cast("int")))

    def ops(df, kind, op_index, external_id, parent_id, worker_id, days, wages, period):
        return df.select(
            "request", op_index.cast("int").alias("op_index"), F.lit(kind).alias("kind"),
            external_id.alias("external_id"), parent_id.cast("string").alias("parent_external_id"),
            worker_id.cast("string").alias("worker_external_id"), days.cast("bigint").alias("days_worked"),
            wages.cast("decimal(18,2)").alias("wages"), period.cast("int").alias("service_period"),
            F.col("request").isNull().alias("rejected"))
    parent_ops = ops(par, "parent", F.col("__start"), id_to_text("wsr_id"), F.lit(None), F.lit(None), F.lit(None),
                     F.lit(None), F.lit(None))
    placed = kids.join(par.select(F.col("wsr_id").alias("__pw"), "request", "__start"), F.col("wsr_id") == F.col("__pw"))
    in_request = placed.where(F.col("request").isNotNull()).withColumn(
        "__pos", F.row_number().over(Window.partitionBy("wsr_id").orderBy("service_id")))
    rejected = placed.where(F.col("request").isNull()).withColumn("__pos", F.lit(None).cast("int"))
    child = in_request.unionByName(rejected)
    child_ops = ops(child, "child", F.col("__start") + F.col("__pos"), composite_key("wsr_id", "service_id"),
                    id_to_text("wsr_id"), id_to_text("worker"), F.col("days_worked"), F.col("wages"),
                    F.col("period_end"))
    return parent_ops.unionByName(child_ops)


def family_inputs(src: Sources, cutoff: int = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Parents as the return load selects them and their distinct eligible lines."""
    known = src.employer.select(F.col("customer_id").alias("employer_id")).distinct()
    parents = returns_since(src, cutoff).join(known, "employer_id", "left_semi")
    children = (src.service.where((F.col("period_end") >= cutoff) & F.col("worker").isNotNull())
                .join(parents.select("wsr_id"), "wsr_id", "left_semi").dropDuplicates())
    return parents, children


def load_return_families(spark: SparkSession, base: str, cutoff: int = CUTOFF, max_ops: int = 25,
                         max_parents: int = 5) -> DataFrame:
    """Returns and their service lines as parent-child requests linked by external id."""
    src = Sources(spark, base)
    parents, children = family_inputs(src, cutoff)
    children = cut_lineage(children)
    packed = pack_parents(family_costs(parents, children, children), "wsr_id", "cost", max_ops, max_parents)
    return family_operations(packed, None, children)


def load_return_families_rejected(spark: SparkSession, base: str, cutoff: int = CUTOFF, max_ops: int = 25) -> DataFrame:
    """Every return and service line that the family load does not send, with its first reason.

    'no_employer' takes a return and all its lines, 'no_worker' one line, and
    'oversize' a return whose lines with a worker leave no room for it in a
    request. Together with the sent operations this accounts for each input row.
    """
    src = Sources(spark, base)
    known = src.employer.select(F.col("customer_id").alias("__known")).distinct()
    chosen = returns_since(src, cutoff).select("wsr_id", "employer_id")
    lines = (src.service.where(F.col("period_end") >= cutoff).dropDuplicates()
             .join(chosen.select("wsr_id"), "wsr_id", "left_semi").select("wsr_id", "service_id", "worker"))
    sent = lines.groupBy(F.col("wsr_id").alias("__w")).agg(F.count("worker").alias("__children"))
    judged = (chosen.join(known, chosen["employer_id"] == known["__known"], "left")
              .join(sent, chosen["wsr_id"] == sent["__w"], "left")
              .select("wsr_id", F.when(F.col("__known").isNull(), "no_employer")
                      .when(F.coalesce("__children", F.lit(0)) + 1 > max_ops, "oversize").alias("__parent_reason")))
    parents = judged.select(F.lit("parent").alias("kind"), id_to_text("wsr_id").alias("external_id"),
                            F.lit(None).cast("string").alias("parent_external_id"), F.col("__parent_reason").alias("reason"))
    reason = (F.when(F.col("__parent_reason") == "no_employer", "no_employer").when(F.col("worker").isNull(), "no_worker")
              .otherwise(F.col("__parent_reason")))
    children = lines.join(judged, "wsr_id").select(
        F.lit("child").alias("kind"), composite_key("wsr_id", "service_id").alias("external_id"),
        id_to_text("wsr_id").alias("parent_external_id"), reason.alias("reason"))
    return parents.unionByName(children).where(F.col("reason").isNotNull()).select(
        "kind", "external_id", "parent_external_id", F.lit(None).cast("bigint").alias("request"),
        F.lit(None).cast("int").alias("op_index"), F.lit(True).alias("rejected"), "reason")


def nested_rejects(rejected: DataFrame) -> DataFrame:
    """Rejected rows as one record per return, its rejected lines inside; ``reason`` is NULL for a return that was sent."""
    owner = F.coalesce("parent_external_id", "external_id")
    line = F.when(F.col("kind") == "child", F.struct("external_id", "reason"))
    return rejected.groupBy(owner.alias("return_external_id")).agg(
        F.max(F.when(F.col("kind") == "parent", F.col("reason"))).alias("reason"),
        F.sort_array(F.collect_list(line)).alias("lines"))


def return_fields(returns: DataFrame, invoices: DataFrame) -> DataFrame:
    """external_id and ``fields`` (target field -> text) of every return, NULLs included.

    The invoice is the return's own line with the smallest invoice id, then detail id.
    """
    own = top_per_key(invoices.where(F.col("wsr_id").isNotNull()), ["wsr_id"], invoice_order()).select(
        F.col("wsr_id").alias("__iw"), "amount", "payment_due_date")
    j = returns.join(own, returns["wsr_id"] == own["__iw"], "left")
    return j.select(id_to_text("wsr_id").alias("__parent"), field_map({
        "External_Id__c": id_to_text("wsr_id"),
        "Employer__r": id_to_text("employer_id"),
        "ReturnSubmittedDate__c": F.to_date("date_received"),
        "TotalDaysWorked__c": F.col("employer_days"),
        "TotalDaysReported__c": F.col("employer_days"),
        "TotalWagesReported__c": F.col("employer_total_wages"),
        "Charges__c": F.col("contribution_amount"),
        "InvoiceAmount__c": F.col("amount"),
        "AmountPayable__c": F.col("amount"),
        "InvoiceDueDate__c": F.to_date("payment_due_date"),
    }).alias("__parent_fields"))


def field_map(fields: dict[str, Column]) -> Column:
    """Map from field name to its value as text."""
    return F.create_map(*[c for name, value in fields.items() for c in (F.lit(name), value.cast("string"))])


def with_fields(ops: DataFrame, returns: DataFrame, invoices: DataFrame) -> DataFrame:
    """Operations with ``fields``: the target fields each one sends, empty ones left out."""
    line = field_map({
        "External_Id__c": F.col("external_id"),
        "Return__c": F.concat(F.lit("@{return_"), F.col("parent_external_id"), F.lit(".id}")),
        "Worker__r": F.col("worker_external_id"),
        "ServicePeriod__c": F.col("service_period"),
        "DaysWorked__c": F.col("days_worked"),
        "WagesEarned__c": F.col("wages"),
    })
    parents = ops.where(F.col("kind") == "parent").join(
        return_fields(returns, invoices), F.col("external_id") == F.col("__parent"), "left")
    sent = (parents.withColumn("fields", F.col("__parent_fields")).drop("__parent", "__parent_fields")
            .unionByName(ops.where(F.col("kind") == "child").withColumn("fields", line)))
    return sent.withColumn("fields", F.map_filter("fields", lambda _, v: v.isNotNull()))


def sent_operations(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """The operations that the family load sends, with their fields."""
    src = Sources(spark, base)
    sent = load_return_families(spark, base, cutoff).where(~F.col("rejected"))
    return with_fields(sent, returns_since(src, cutoff), src.invoice_line)


def return_request_fields(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """One row per field in the request body of each return and service line that is sent."""
    return sent_operations(spark, base, cutoff).select("external_id", F.explode("fields").alias("field", "value"))


def build_requests_of(ops: DataFrame) -> DataFrame:
    """Render each request as an ordered list of nested operations (JSON-ready).

    ``ops`` has ``fields`` as from :func:`with_fields`. A parent is an upsert
    by external id with a reference id; its children are creates that point
    to the parent through that reference.
    """
    parent = F.col("kind") == "parent"
    op = F.struct(
        F.col("op_index").alias("op_index"),
        F.when(parent, F.lit("PATCH")).otherwise(F.lit("POST")).alias("method"),
        F.concat(F.when(parent, F.lit("return_")).otherwise(F.lit("line_")), F.col("external_id")).alias("reference_id"),
        F.col("kind"), F.col("external_id"), F.to_json("fields").alias("body"))
    return (ops.where(F.col("request").isNotNull())
            .groupBy("request").agg(F.array_sort(F.collect_list(op)).alias("operations"))
            .withColumn("n_operations", F.size("operations")))


def build_requests(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Each packed request rendered as ordered nested operations."""
    return build_requests_of(sent_operations(spark, base, cutoff))


def write_requests(ops: DataFrame, path: str) -> str:
    """Write operations as JSON lines in the order in which they are sent: each return stands before its lines.

    Files hold ranges of requests, so they are written side by side, and in
    the order of their names they hold all requests in order.
    """
    lines = ops.select("request", "op_index", "kind", "external_id", F.to_json("fields").alias("body"))
    return sink_json(lines.repartitionByRange("request").sortWithinPartitions("request", "op_index"), path)


def run_family_load(spark: SparkSession, base: str, tables: TableVersions, requests_path: str,
                    cutoff: int = CUTOFF) -> DataFrame:
    """Load returns and their service lines into two linked tables, published as one version.

    ``tables`` has the parts ``return``, ``service_report`` and ``errors``; the
    last holds one record for each return with rejected rows, the lines inside.
    What is sent is also written to ``requests_path``.

    Returns one row for each return and line with its ``outcome`` (created,
    updated, unchanged or rejected) and the reason of a rejection. A second run
    finds everything unchanged and publishes no version.
    """
    src = Sources(spark, base)
    ops = cut_lineage(sent_operations(spark, base, cutoff))
    write_requests(ops, requests_path)
    sent = ops.where(F.col("kind") == "parent").select(F.col("external_id").alias("__sent"))
    returns = build_returns(src, cutoff).drop("accepted")
    returns = returns.join(sent, returns["external_id"] == sent["__sent"], "left_semi")
    reports = ops.where(F.col("kind") == "child").select(
        "external_id", "parent_external_id", "worker_external_id", "days_worked", "wages", "service_period")

    parent = F.lit(None).cast("string").alias("parent_external_id")
    rejected = F.lit("rejected").alias("outcome")
    refused = load_return_families_rejected(spark, base, cutoff)
    outcomes, parts = [refused.select("kind", "external_id", "parent_external_id", rejected, "reason")], {}
    for kind, part, rows in (("parent", "return", returns), ("child", "service_report", reports)):
        held = tables.read_or_empty(rows.schema, part)
        accepted, repeated = unique_changes(rows, "external_id")
        compared = cut_lineage(compare_changes(held, accepted, rows.columns))
        named = [F.lit(kind).alias("kind"), "external_id", "parent_external_id" if kind == "child" else parent]
        outcomes += [compared.select(*named, F.col("change").alias("outcome"), F.lit(None).cast("string").alias("reason")),
                     repeated.select(*named, rejected, F.col("error").alias("reason"))]
        parts[part] = upsert(held, compared.select(*rows.columns)).state
    found = cut_lineage(union_all(outcomes))
    errors = nested_rejects(found.where(F.col("outcome") == "rejected"))
    known_errors = tables.read_or_empty(errors.schema, "errors")
    changed = not found.where(F.col("outcome").isin("created", "updated")).isEmpty()
    if changed or not errors.exceptAll(known_errors).isEmpty() or not known_errors.exceptAll(errors).isEmpty():
        tables.publish_parts(parts | {"errors": errors})
    return found


def run_report_insert(table: TableVersions, lines: DataFrame, rejects_path: str) -> int:
    """Add service reports for new lines only, each with an id of its own; returns the version.

    Lines whose report exists, and repeated ones, are written to ``rejects_path``.
    """
    rows = lines.withColumn("external_id", composite_key("wsr_id", "service_id"))
    held = table.read_or_empty(rows.withColumn("id", F.lit(0).cast("bigint")).schema)
    result = insert_rows(held, rows, id_column="id")
    version = table.publish(result.state)
    sink_csv(result.rejects, rejects_path, ["external_id", "error"])
    return version


RESPONSE_SCHEMA = T.StructType([
    T.StructField("request", T.LongType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
# Sub-response statuses that count as success.
SUCCESS_CODES = [200, 201, 204]


def parse_responses_of(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One outcome per operation from per-request responses.

    ``responses`` holds request, http_status and body (a JSON object with a
    ``compositeResponse`` array of sub-responses). A request without a
    successful response marks all of its operations failed.
    """
    sub = T.ArrayType(T.StructType([
        T.StructField("referenceId", T.StringType()), T.StructField("httpStatusCode", T.IntegerType()),
        T.StructField("body", T.StringType())]))
    parsed = responses.select("request", "http_status",
                              F.from_json(F.get_json_object("body", "$.compositeResponse"), sub).alias("subs"))
    ops = requests.select("request", F.posexplode("operations").alias("pos", "op"))
    subs = parsed.select("request", "http_status", F.posexplode_outer("subs").alias("pos", "s"))
    j = ops.join(subs, ["request", "pos"], "left")
    request_ok = F.col("http_status").isin(SUCCESS_CODES)
    ok = request_ok & F.col("s.httpStatusCode").isin(SUCCESS_CODES)
    return j.select("request", F.col("op.op_index").alias("op_index"), F.col("op.kind").alias("kind"),
                    F.col("op.external_id").alias("external_id"), F.coalesce(ok, F.lit(False)).alias("ok"),
                    F.when(~F.coalesce(request_ok, F.lit(False)), F.lit("request failed"))
                    .when(~F.coalesce(ok, F.lit(False)), F.coalesce(F.col("s.body"), F.lit("Unknown error")))
                    .alias("error"))


def rollup_totals(wsr: DataFrame, service: DataFrame) -> DataFrame:
    """Days, exact wages and line counts per return against the return's own totals."""
    lines = service.dropDuplicates()
    sums = lines.groupBy(F.col("wsr_id").alias("__w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("days_worked").alias("total_days"),
        F.sum("wages").alias("total_wages"))
    j = wsr.join(sums, wsr["wsr_id"] == sums["__w"], "left")
    total_days = F.coalesce(F.col("total_days"), F.lit(0)).cast("bigint")
    return j.select("wsr_id", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    total_days.alias("total_days"),
                    F.coalesce(F.col("total_wages"), F.lit(0)).cast("decimal(28,2)").alias("total_wages"),
                    F.col("employer_days").alias("reported_days"),
                    F.col("employer_total_wages").alias("reported_wages"),
                    F.coalesce(total_days == F.col("employer_days"), F.lit(False)).alias("days_match"))


def rollup_return_service(spark: SparkSession, base: str) -> DataFrame:
    """Service days and wages summed per return beside the return's reported totals."""
    src = Sources(spark, base)
    return rollup_totals(src.wsr, src.service)



def run_return_load(spark: SparkSession, base: str, target_root: str, rejects_path: str,
                    cutoff: int = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Warn on overflowing amounts, set aside returns without an account, upsert the rest.

    Returns (overflow warnings, set-aside rows). Overflow is measured on the
    stored decimals before any narrowing; set-aside rows are written with a
    reason beside the new target version.
    """
    src = Sources(spark, base)
    chosen = returns_since(src, cutoff)
    warnings = check_overflow(chosen, ["employer_total_wages", "contribution_amount"], CURRENCY_LIMIT)
    rows = cut_lineage(map_returns(return_lookups(src), chosen))
    aside = rows.where(~F.col("accepted")).select("external_id", "employer_external_id",
                                                  F.lit("no account for the employer").alias("reason"))
    accepted = rows.where(F.col("accepted")).drop("accepted")
    table = TableVersions(spark, target_root)
    current = table.read()
    if current is None:
        current = spark.createDataFrame([], accepted.schema)
    mutation = upsert(current, accepted, "external_id")
    table.publish(mutation.state)
    rejected = mutation.rejects.select("external_id", "employer_external_id", F.col("error").alias("reason"))
    sink_csv(aside.unionByName(rejected), rejects_path, ["external_id", "employer_external_id", "reason"])
    return warnings, aside


def late_service_lines(spark: SparkSession, base: str, days: int = 365) -> DataFrame:
    """Per employer: distinct service lines, those arriving more than ``days`` after their period's month end, and their wages.

    Lines are aggregated per return first, so a bulk return holding a large
    share of the lines is reduced map-side before the join to its employer.
    """
    from carryover.streaming.service_streams import is_late
    src = Sources(spark, base)
    lines = src.service.dropDuplicates()
    late = is_late(F.col("created_when"), F.col("period_end"), days)
    per_return = lines.groupBy("wsr_id").agg(
        F.count(F.lit(1)).alias("__lines"), F.count_if(late).alias("__late"),
        F.sum(F.when(late, F.col("wages"))).alias("__late_wages"))
    j = per_return.join(src.wsr.select("wsr_id", "employer_id"), "wsr_id")
    out = j.groupBy("employer_id").agg(
        F.sum("__lines").cast("bigint").alias("lines"), F.sum("__late").cast("bigint").alias("late_lines"),
        F.coalesce(F.sum("__late_wages"), F.lit(0)).cast("decimal(28,2)").alias("late_wages"))
    return out.withColumn("late_pct", percent(F.col("late_lines"), F.col("lines")))


def invoice_coverage(spark: SparkSession, base: str, cutoff: int = CUTOFF) -> DataFrame:
    """Returns since the cutoff that find an invoice by (employer, period), by return id, both or neither."""
    src = Sources(spark, base)
    wsr = returns_since(src, cutoff).select("wsr_id", "employer_id", "period_end")
    by_period = (src.invoice_line.select(F.col("customer_id").alias("employer_id"), F.col("wsr_period").alias("period_end"))
                 .distinct().withColumn("__p", F.lit(True)))
    by_id = src.invoice_line.select("wsr_id").where(F.col("wsr_id").isNotNull()).distinct().withColumn("__i", F.lit(True))
    j = wsr.join(by_period, ["employer_id", "period_end"], "left").join(by_id, "wsr_id", "left")
    p, i = F.coalesce(F.col("__p"), F.lit(False)), F.coalesce(F.col("__i"), F.lit(False))
    wide = j.agg(F.count(F.lit(1)).alias("returns"), F.count_if(p).alias("by_period"), F.count_if(i).alias("by_return"),
                 F.count_if(p & i).alias("both"), F.count_if(~p & ~i).alias("neither"))
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("returns"), percent(F.col(m), F.col("returns")).alias("pct"))
        for m in ["returns", "by_period", "by_return", "both", "neither"]])))


def run_return_delete(tables: TableVersions, chosen: DataFrame) -> int:
    """Delete chosen returns and their service reports; both tables are published as one version."""
    result = delete_cascade(tables.read(part="return"), "wsr_id", tables.read(part="service_report"), "wsr_id", chosen, "wsr_id")
    return tables.publish_parts({"service_report": result["children"][0], "return": result["parents"][0]})


def run_totals_update(table: TableVersions, totals: DataFrame) -> int:
    """Publish the return table with days and wages summed from its service lines.

    ``totals`` is the result of :func:`rollup_totals`.
    """
    sums = totals.select(id_to_text("wsr_id").alias("external_id"), F.col("total_days").alias("days_worked"),
                         F.col("total_wages").alias("wages"))
    return table.publish(update_by_id(table.read(), sums, ["days_worked", "wages"], flag=None)[0].state)
