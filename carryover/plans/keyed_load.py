"""Loads that send rows in batches to a table with an external key."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.operators import reconcile as rec
from carryover.operators import validate as val
from carryover.operators.aggregates import repeated_keys
from carryover.operators.delivery import assign_batches, deliver_batches
from carryover.operators.target import TableVersions
from carryover.session import cut_lineage
from carryover.sources.files import sink_csv


class KeyNotExternal(RuntimeError):
    """Raised when the target's key field is missing or not an external id."""


def require_external_key(target_fields: DataFrame, key_field: str) -> None:
    """Stop a load whose key is no external id in the target's field catalog (field, external_id)."""
    expected = target_fields.sparkSession.createDataFrame([(key_field,)], "field string")
    if not val.check_contract(target_fields, expected, key_field).agg(F.bool_and("ok").alias("ok")).first()["ok"]:
        raise KeyNotExternal(f"{key_field} is not an external id field of the target")


def deliver_rows(rows: DataFrame, target_root: str, run_root: str, batch_size: int = 500,
                     send: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Deliver rows in batches and record exactly one outcome for each row.

    ``send`` receives a batch and tells which rows the target took, as in
    :func:`deliver_batches`; without it every row is taken. Rows without a key
    or with a repeated one are not sent. Rows that were taken are upserted;
    failed ones leave the target as it was and are written to
    ``run_root/rejects``, the totals per batch to ``run_root/summary``.
    """
    numbered = assign_batches(rows, "external_id", batch_size, text_order=True).drop("batch_size")
    unique = val.Unique("external_id", val.CRITICAL, F.col("external_id"), repeated=repeated_keys(numbered, "external_id"))
    placed = val.critical_error(numbered, [val.required("external_id")], [unique])
    valid, invalid = placed.where(F.col("error").isNull()).drop("error"), placed.where(F.col("error").isNotNull())
    answered = deliver_batches(valid, send) if send else valid.withColumns(
        {"ok": F.lit(True), "error": F.lit(None).cast("string")})
    results = cut_lineage(answered.unionByName(invalid.withColumn("ok", F.lit(False))))
    table = TableVersions(rows.sparkSession, target_root)
    known = (table.read_or_empty(rows.schema).select(F.col("external_id").alias("__k"))
             .where(F.col("__k").isNotNull()))
    outcomes = results.join(known, results["external_id"] == known["__k"], "left").select(
        "external_id", "batch", "idx",
        F.when(~F.col("ok"), "failed").when(F.col("__k").isNotNull(), "updated").otherwise("created").alias("outcome"),
        F.when(~F.col("ok"), F.coalesce("error", F.lit("Unknown error"))).alias("error"))
    table.upsert(results.where("ok").select(*rows.columns))
    sink_csv(rec.reject_log(results), f"{run_root}/rejects")
    sink_csv(rec.load_summary(results), f"{run_root}/summary")
    return outcomes
