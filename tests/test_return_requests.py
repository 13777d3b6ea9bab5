"""What the family load sends and what it keeps back."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carryover.plans import returns


def test_every_row_is_sent_or_rejected(spark, sf_small):
    sent = returns.load_return_families(spark, sf_small).where(~F.col("rejected"))
    kept = returns.load_return_families_rejected(spark, sf_small)
    keys = ["kind", "external_id"]
    assert sent.join(kept, keys, "left_semi").count() == 0
    wsr = [r for r in pq.read_table(f"{sf_small}/wsr.parquet").to_pylist()
           if (r["period_end"] or 0) >= 202301 and r["employer_id"] not in (None, 23000)]
    ids = {r["wsr_id"] for r in wsr}
    lines = {(r["wsr_id"], r["service_id"]) for r in pq.read_table(f"{sf_small}/service.parquet").to_pylist()
             if r["period_end"] >= 202301 and r["wsr_id"] in ids}
    assert sent.count() + kept.count() == len(ids) + len(lines)


def test_request_fields_match_the_source_rows(spark, sf_small):
    got = {}
    for r in returns.return_request_fields(spark, sf_small).collect():
        got.setdefault(r["external_id"], {})[r["field"]] = r["value"]
    invoices = {}
    for r in pq.read_table(f"{sf_small}/invoice_line.parquet").to_pylist():
        best = invoices.get(r["wsr_id"])
        if best is None or (r["invoice_id"], r["invoice_detail_id"]) < (best["invoice_id"], best["invoice_detail_id"]):
            invoices[r["wsr_id"]] = r

    def text(v):
        return None if v is None else str(v)

    def date(v):
        return None if v is None else f"{v:%Y-%m-%d}"
    seen = 0
    for r in pq.read_table(f"{sf_small}/wsr.parquet").to_pylist():
        if str(r["wsr_id"]) not in got:
            continue
        inv = invoices.get(r["wsr_id"], {})
        want = {"External_Id__c": str(r["wsr_id"]), "Employer__r": str(r["employer_id"]),
                "ReturnSubmittedDate__c": date(r["date_received"]), "TotalDaysWorked__c": text(r["employer_days"]),
                "TotalDaysReported__c": text(r["employer_days"]), "TotalWagesReported__c": text(r["employer_total_wages"]),
                "Charges__c": text(r["contribution_amount"]), "InvoiceAmount__c": text(inv.get("amount")),
                "AmountPayable__c": text(inv.get("amount")), "InvoiceDueDate__c": date(inv.get("payment_due_date"))}
        assert got[str(r["wsr_id"])] == {k: v for k, v in want.items() if v is not None}
        seen += 1
    assert seen


def test_requests_put_each_return_before_its_lines(spark, sf_small):
    for r in returns.build_requests(spark, sf_small).collect():
        known = set()
        for op in r["operations"]:
            body = json.loads(op["body"])
            if op["kind"] == "parent":
                known.add("@{%s.id}" % op["reference_id"])
            else:
                assert body["Return__c"] in known


def test_rejects_nest_lines_inside_their_return(spark, sf_small):
    kept = returns.load_return_families_rejected(spark, sf_small)
    nested = returns.nested_rejects(kept)
    assert nested.agg(F.sum(F.size("lines"))).first()[0] == kept.where("kind = 'child'").count()
