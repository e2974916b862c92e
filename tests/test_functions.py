import pytest
from pyspark.sql import functions as F

from vitalstat.functions import clean_token, numeric_seqn, plain_seqn, severity_level, split_list, zero_filled


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, tokens", [
    ("a;", ["a"]), (";", []), ("", [""]), ("a;;b", ["a", "", "b"]), (";a", ["", "a"]),
    (";;", []), ("a;;", ["a"]), ("B; A", ["B", " A"]), ("A", ["A"]), (None, None),
])
def test_split_list_drops_trailing_empty_tokens(spark, text, tokens):
    assert _one(spark, split_list, text) == tokens


def test_split_list_other_separator(spark):
    assert _one(spark, lambda c: split_list(c, ","), "rash, fever.,,") == ["rash", " fever."]


@pytest.mark.parametrize("token, cleaned", [
    (" A. ", "A"), ("A..", "A."), (" . ", ""), ("x ", "x "), ("\tB", "\tB"), ("", ""),
])
def test_clean_token_trims_spaces_and_one_full_stop(spark, token, cleaned):
    assert _one(spark, clean_token, token) == cleaned


@pytest.mark.parametrize("text, key", [
    ("007", 7), (" 12 ", 12), ("12.0", 12), ("12.5", 12), ("12.", None), ("NA", None), ("", None),
    ("-3", None), ("1e3", None), (None, None), ("000000000000000000000123", 123), ("n/a", None),
])
def test_numeric_seqn(spark, text, key):
    assert _one(spark, numeric_seqn, text) == key


@pytest.mark.parametrize("text, key", [
    ("123", 123), ("0123", None), (" 123", None), ("0", 0), ("-5", -5), ("123.0", None),
    ("99999999999999999999", None),
])
def test_plain_seqn(spark, text, key):
    assert _one(spark, plain_seqn, text) == key


@pytest.mark.parametrize("mean, label", [
    (12.0, "can have 3-4 times more"), (12.0001, "limit reached"), (24.0, "limit reached"),
    (24.5, "dangerousFrequency"), (None, None), (0.0, "can have 3-4 times more"),
])
def test_severity_level_bounds_are_inclusive(spark, mean, label):
    assert _one(spark, severity_level, mean, "v double") == label


def test_zero_filled(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),), (-2.5,)], "v double")
    assert [r[0] for r in rows.select(zero_filled("v")).collect()] == [0.0, 0.0, -2.5]


def test_id_before_a_line_break_is_no_number(spark):
    assert _one(spark, numeric_seqn, "123\n") is None
    assert _one(spark, plain_seqn, "123\n") is None
