"""Schema-matching scores against plain Python versions of the same rules."""

import random

from pyspark.sql import functions as F

from carryover.operators import matching as M


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def ratio(a, b):
    return 0.0 if not a and not b else 2 * lcs(a, b) / (len(a) + len(b))


def token_set(a, b):
    ta, tb = set(a.lower().split()), set(b.lower().split())
    if not ta or not tb:
        return 0.0
    i = " ".join(sorted(ta & tb))
    da, db = " ".join(sorted(ta - tb)), " ".join(sorted(tb - ta))
    if i and (not da or not db):
        return 1.0
    sa = f"{i} {da}".strip() if i else da
    sb = f"{i} {db}".strip() if i else db
    best = ratio(da, db)
    if i:
        best = max(best, ratio(i, sa), ratio(i, sb), ratio(sa, sb))
    return best


def test_lcs_and_token_set_ratio(spark):
    rnd = random.Random(5)
    words = ["email", "address", "e_mail", "Phone", "mobile_phone_no", "BusinessEmail__c", "name", "ünïcode", "",
             "trading name", "name trading", "first name", "abn", "ABN__c"]
    pairs = [(rnd.choice(words), rnd.choice(words)) for _ in range(150)] + [("a b c", "a b"), ("x", "x")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", M.lcs_length(F.col("a"), F.col("b")).alias("l"),
                    M.token_set_ratio(F.col("a"), F.col("b")).alias("s")).collect()
    for r in got:
        assert r["l"] == lcs(r["a"], r["b"]), (r["a"], r["b"])
        assert abs(r["s"] - token_set(r["a"], r["b"])) < 1e-9, (r["a"], r["b"])
    staged = M.add_name_score(df, "a", "b", "s").collect()
    for r in staged:
        assert abs(r["s"] - token_set(r["a"], r["b"])) < 1e-9, (r["a"], r["b"])


def test_synonym_bonus(spark):
    df = spark.createDataFrame([("suburb_city", "Town"), ("worker_id", "key_field"), ("abn", "Phone"),
                                ("postcode", "zip")], "c string, f string")
    got = [r[0] for r in df.select(M.synonym_bonus(F.col("c"), F.col("f"))).collect()]
    assert got == [1.0, 1.0, 0.0, 1.0]


def test_buckets(spark):
    df = spark.createDataFrame([("bigint", "int"), ("string", "picklist"), ("timestamp_ntz", "datetime"),
                                ("string", "phone"), ("decimal(18,2)", "currency")], "s string, t string")
    got = [(r[0], r[1]) for r in df.select(M.source_bucket(F.col("s")), M.target_bucket(F.col("t"))).collect()]
    assert got == [("numeric", "numeric"), ("string", "string"), ("datetime", "datetime"), ("string", "other"),
                   ("numeric", "numeric")]


def test_pattern_shares_whole_column(spark):
    # e-mail and phone values made up for the test
    df = spark.createDataFrame([(" a@b.com ",), ("0412 345 678",), ("2000",), (None,), ("12345678901",)], "v string")
    # the 11-digit value also matches the phone pattern: patterns overlap
    r = M.pattern_shares(df, "t", ["v"]).first()
    assert r["values"] == 4
    assert abs(r["email"] - 0.25) < 1e-9 and abs(r["postcode"] - 0.25) < 1e-9
    assert abs(r["phone"] - 0.5) < 1e-9 and abs(r["abn"] - 0.25) < 1e-9
