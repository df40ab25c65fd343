"""Single-value cleansing rules on edge values, NULL, blanks and hidden characters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C


def apply(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


@pytest.mark.parametrize("value, expected", [
    (" s ", "Single"), ("M", "Married"), ("Single", "n/a"), ("", "n/a"), (None, "n/a"),
    ("X", "n/a"), ("m ", "Married"),
])
def test_decode_marital(spark, value, expected):
    assert apply(spark, [value], lambda c: C.decode(c, C.MARITAL_STATUS)) == [expected]


def test_decode_gender_is_exact_after_trim(spark):
    values = ["F", " f", "F\r", "\u200bF", "Female", None]
    assert apply(spark, values, lambda c: C.decode(c, C.GENDER)) == [
        "Female", "Female", "n/a", "n/a", "n/a", "n/a"]


def test_decode_product_line(spark):
    values = ["M", "r ", "S", "T", None, "X"]
    assert apply(spark, values, lambda c: C.decode(c, C.PRODUCT_LINE)) == [
        "Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a"]


def test_decode_by_prefix(spark):
    values = [" female", "M\r", "Mystery", "\tF", " ", None, "m\r", "\u200bF", "Other"]
    assert apply(spark, values, lambda c: C.decode_prefix(c, C.GENDER_PREFIXES)) == [
        "Female", "Male", "Male", "n/a", "n/a", "n/a", "Male", "n/a", "n/a"]


def test_standardize_country(spark):
    values = ["USA", " DE ", " Peru ", "us", "US\r", " ", None, "US", "España"]
    assert apply(spark, values, lambda c: C.standardize(c, C.COUNTRY_ALIASES)) == [
        "United States", "Germany", "Peru", "us", "US\r", "n/a", "n/a", "United States", "España"]


def test_split_key(spark):
    df = spark.createDataFrame([("AB-CD-P-1",), ("AB-CD",), (None,), ("AB-CD-",)], "k string")
    cat, num = C.split_key("k")
    rows = [tuple(r) for r in df.select(cat, num).collect()]
    assert rows == [("AB_CD", "P-1"), ("AB_CD", ""), (None, None), ("AB_CD", "")]


def test_strip_prefix(spark):
    values = ["NASCU1", "NASNAS1", "nasCU1", "NAS", None, " NASCU1"]
    assert apply(spark, values, lambda c: C.strip_prefix(c, "NAS")) == [
        "CU1", "NAS1", "nasCU1", "", None, " NASCU1"]


def test_remove_chars(spark):
    assert apply(spark, ["CU-0-1", None, "CS-1 "], lambda c: C.remove_chars(c, "-")) == [
        "CU01", None, "CS1 "]


def test_default_null(spark):
    assert apply(spark, [None, -5, 0], lambda c: C.default_null(c, 0), "bigint") == [0, -5, 0]


def test_int_to_date(spark):
    values = [20240229, 0, 2024011, -2024011, 20230231, None, 20240631, 20231301]
    assert apply(spark, values, C.int_to_date, "bigint") == [
        dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_int_to_date_strict_raises(spark):
    df = spark.createDataFrame([(20230231,)], "v bigint")
    with pytest.raises(Exception):
        df.select(C.int_to_date("v", strict=True)).collect()


def test_null_if_future(spark):
    as_of = dt.date(2025, 1, 1)
    values = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(1890, 5, 5), None]
    assert apply(spark, values, lambda c: C.null_if_future(c, as_of), "date") == [
        dt.date(2025, 1, 1), None, dt.date(1890, 5, 5), None]


def test_scrub_trims_before_deleting(spark):
    values = [" Yes\r", " N\to", "Yes \r", "No\n", None, " Yes\t"]
    assert apply(spark, values, C.scrub) == ["Yes", "No", "Yes ", "No\n", None, "Yes"]


def test_strict_gender_decode(spark):
    values = ["\tF", "\u200bmale \r", "Mystery", None, "", "m\r", "FEMALE"]
    assert apply(spark, values, C.decode_strict) == [
        "Female", "Male", "n/a", "n/a", "n/a", "Male", "Female"]


def test_prefer(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a string, b string")
    assert [r[0] for r in df.select(C.prefer("a", "b")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_trim_only_removes_plain_spaces(spark):
    values = ["  a b  ", "\ta\t", " a ", "   ", None]
    assert apply(spark, values, C.trim_spaces) == ["a b", "\ta\t", " a ", "", None]
