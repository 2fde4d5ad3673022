"""Value cases for the column standardisation expressions."""

import pytest
from pyspark.sql import functions as F

from synclane.functions import standardize as S
from synclane.operators.scope import facility_type_code


def run(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_phones(spark):
    got = run(spark, S.standardize_phone, [
        "617.555.0100", "+1 617 555 0100", " 555-0100 ", "6175550100.0", "617-555-0100 x12",
        "  ", None, "", "\t617 555 0100 ",
    ])
    assert got == [
        "(617) 555-0100", "(617) 555-0100", "555-0100", "6175550100.0", "617-555-0100 x12",
        None, None, None, "(617) 555-0100",
    ]


def test_zips(spark):
    got = run(spark, S.standardize_zip, ["2134.0", "02134-1234", "21341234", "12.05", "unknown", "", None, "   "])
    assert got == ["02134", "02134", "21341", "00125", "00000", None, None, "00000"]


def test_npis(spark):
    got = run(spark, S.standardize_npi, ["1234567893.0", "1.234567893E9", "12.9", "abc", "pending", "", None, " 0042 "])
    assert got == ["1234567893", "1234567893", "12", None, None, None, None, "42"]
    got = run(spark, S.standardize_npi, ["1E19", "+-5", "-0.5", "-12.9", "+1.5e1", "123E-2", "9E-99999999999", "0E99999999999", "1E99999999999",
                                         "12345678901234567890.5", ".5", "1.", "-1.25E3", "."])
    assert got == ["1" + "0" * 19, None, "0", "-12", "15", "1", "0", "0", None, "12345678901234567890", "0", "1", "-1250", None]


def test_keys(spark):
    got = run(spark, S.to_key, ["12", "12.0", " 12 ", "1.2E1", "12.9", "", None, "x", "9223372036854775808",
                                "1234567890123456789", "5000000001.0"])
    assert got == [12, 12, 12, 12, 12, None, None, None, None, 1234567890123456789, 5000000001]


def test_address(spark):
    df = spark.createDataFrame([(" 1 Elm St ", "", "MA", "02134"), (None, " ", None, "")], "a string, b string, c string, d string")
    got = [r[0] for r in df.select(S.compose_address(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == ["1 Elm St, MA, 02134", None]


@pytest.mark.parametrize("kind,value,expected", [
    ("text", " None ", ""), ("text", None, ""), ("text", " x ", "x"),
    ("number", "120.00", "120"), ("number", "120.50", "120.50"),
    ("code", "02134.0", "2134"), ("code", "00000", "0"), ("code", None, "0"),
])
def test_canonical(spark, kind, value, expected):
    assert run(spark, lambda c: S.canonical(c, kind), [value]) == [expected]


def test_street_and_names(spark):
    df = spark.createDataFrame([(" 1  Elm ", "Suite 2 "), (None, None), ("A", None)], "a string, b string")
    got = [r[0] for r in df.select(S.merge_street_lines(F.col("a"), F.col("b"))).collect()]
    assert got == ["1  Elm  Suite 2", "", "A"]
    got = [r[0] for r in df.select(S.person_name(F.col("a"), F.col("b"))).collect()]
    assert got == [" 1  Elm  Suite 2 ", None, None]


def test_email_keys_and_shape(spark):
    assert run(spark, S.email_key, [" B@Example.COM\t", "", "  ", None, "n/a"]) == ["b@example.com", None, None, None, "n/a"]
    shapes = run(spark, S.email_is_well_formed, ["a@b.co", "a@b", "a@@b.co", "@b.co", "a@b..co", " a@b.co ", "a@b c.co"])
    assert shapes == [True, False, False, False, False, True, False]


def test_company_name_key(spark):
    got = run(spark, S.company_name_key, [
        "Acme Holdings, Inc.", "ACME   holdings inc", "Smith & Sons Co. LLC", "Inc LLC", "Café Group Ltd", None, "...",
        "Costco",
    ])
    assert got == ["acme holdings", "acme holdings", "smith and sons", "inc", "café group", None, None, "costco"]


def test_facility_type_code(spark):
    got = run(spark, facility_type_code, [
        "Skilled Nursing Facility", " Assisted Living Facility\t", "SNF", "Independent Living",
        "skilled nursing facility", "", None,
    ])
    assert got == ["SNF", "ALF", "SNF", "Independent Living", "skilled nursing facility", "", None]
