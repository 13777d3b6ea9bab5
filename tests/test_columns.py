"""NULL and edge-case truth tables of the column functions."""

from pyspark.sql import functions as F

from carryover.functions import columns as C


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_id_to_text(spark):
    assert one(spark, C.id_to_text("v"), 12345678901, "v bigint") == "12345678901"
    assert one(spark, C.id_to_text("v"), "  42.0 ") == "42"
    assert one(spark, C.id_to_text("v"), "") is None
    assert one(spark, C.id_to_text("v"), None) is None
    assert one(spark, C.id_to_text("v"), "abc") is None
    assert one(spark, C.id_to_text("v", pad=6), "42") == "000042"
    assert one(spark, C.id_to_text("v", pad=2), "12345") == "12345"


def test_strip_and_blank(spark):
    assert one(spark, C.strip_ws("v"), " \t a b\n") == "a b"
    assert one(spark, C.clean_text("v"), " \t\n") is None
    assert one(spark, C.is_blank("v"), None) is True
    assert one(spark, C.is_blank("v"), " x ") is False
    assert one(spark, C.blank_to_null("v", "Unknown"), "") == "Unknown"
    assert one(spark, C.blank_to_null("v", "Unknown"), " ") == " "


def test_flags(spark):
    for raw, want in [("Y", True), ("N", False), ("y", None), (" Y", None), ("", None), (None, None)]:
        assert one(spark, C.yn_to_bool("v"), raw) is want
    for raw, want in [(None, False), ("0", False), (" 0 ", False), ("00", True), ("1", True), ("UD", True)]:
        assert one(spark, C.code_to_flag("v"), raw) is want


def test_differs_flag(spark):
    df = spark.createDataFrame([(1, 2), (1, 1), (None, 1), (None, None)], "a bigint, b bigint")
    got = [r["d"] for r in df.select(C.differs_flag("a", "b").alias("d")).collect()]
    assert got == [True, False, False, False]


def test_recode(spark):
    m = {"Active": "Registered", "Cancelled": "Cancelled"}
    assert one(spark, C.recode("v", m), "Active") == "Registered"
    assert one(spark, C.recode("v", m), "Suspended") is None
    assert one(spark, C.recode("v", m, passthrough=True), "Suspended") == "Suspended"
    assert one(spark, C.recode("v", m), None) is None


def test_street_line_and_full_address(spark):
    df = spark.createDataFrame([("1 Main St", "Unit 2"), (None, "Level 3"), (None, None), (" ", "")],
                               "a string, b string")
    got = [r[0] for r in df.select(C.street_line("a", "b")).collect()]
    assert got == ["1 Main St Unit 2", "Level 3", None, None]
    contact = [r[0] for r in df.select(C.street_line("a", "b", require_first=True)).collect()]
    assert contact == ["1 Main St Unit 2", None, None, "  "]
    parts = spark.createDataFrame([(None, "Town", None, "2000")], "s string, sub string, st string, pc string")
    assert parts.select(C.full_address("s", ["sub", "st", "pc"])).first()[0] == ", Town, 2000"


def test_percent_and_period(spark):
    assert one(spark, C.percent(F.lit(1), F.col("v")), 3, "v int") == 33.33
    assert one(spark, C.percent(F.lit(1), F.col("v")), 0, "v int") is None
    assert one(spark, C.period_year("v"), 202312, "v int") == 2023
    assert one(spark, C.period_month("v"), 202312, "v int") == 12


def test_names_and_aliases(spark):
    # the staff name below is made up for the test
    assert one(spark, C.make_username("v", "@x.example"), "Ann Lee - O") == "ann.lee@x.example"
    assert one(spark, C.make_alias("v"), "ABCDEFGHIJ") == "ABCDEFGH"
    hashed = one(spark, C.make_alias("v", hashed=True), "ABCDEFGHIJ")
    assert hashed[:4] == "ABCD" and len(hashed) == 8 and hashed[4:].isdigit()
    assert hashed == one(spark, C.make_alias("v", hashed=True), "ABCDEFGHIJ")
    first, last = C.split_name(F.col("v"), "Officer")
    assert spark.createDataFrame([("Cher",)], "v string").select(first, last).first() == ("Cher", "Officer")


def test_composite_key_and_digits(spark):
    df = spark.createDataFrame([(1, 2), (1, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(C.composite_key("a", "b")).collect()] == ["1_2", None]
    assert one(spark, C.is_digits("v"), " 0123 ") is True
    assert one(spark, C.is_digits("v"), "") is False
    assert one(spark, C.as_int_text("v"), "04") == 4


def test_classify_keywords(spark):
    rules = [("Required", ["required", "report"])]
    expr = C.classify_keywords("v", rules, {"Not Required": ["not", "exempt"]}, default="?")
    assert one(spark, expr, "Reporting not required") == "Not Required"
    assert one(spark, expr, "Report monthly") == "Required"
    assert one(spark, expr, "Other") == "?"


def test_dates_measures_labels_and_json(spark):
    assert one(spark, C.iso_date("v"), "2024-03-05 10:00:00") == "2024-03-05"
    assert one(spark, C.iso_date("v"), "not a date") is None
    assert one(spark, C.to_measure("v", "days"), "12.9") == 12
    assert str(one(spark, C.to_measure("v", "money"), "10.5")) == "10.50"
    df = spark.createDataFrame([("number", None, 11, 0), ("varchar2", 80, None, None), ("date", None, None, None)],
                               "t string, l int, p int, s int")
    got = [r[0] for r in df.select(C.type_label("t", "l", "p", "s")).collect()]
    assert got == ["NUMBER(11,0)", "VARCHAR2(80)", "DATE"]
    row = spark.createDataFrame([("7", None)], "a string, b string")
    assert row.select(C.sparse_json("a", "b")).first()[0] == '{"a":"7"}'
    assert one(spark, C.spell_status("v"), None, "v timestamp") == "Active"
    assert one(spark, C.display_name(F.lit("Ann"), F.col("v")), None) == "Ann"
