from pyspark.sql import functions as F

from regmatch.functions import (
    clean_name,
    composite_key,
    composite_key_filled,
    int_text,
    int_value,
    is_int_text,
    null_tokens,
    strict_int_text,
    tax_id_is_valid,
    zero_pad,
)
from regmatch.spec import NA_TOKENS


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_exact(spark):
    values = ["", "NA", "N/A", "null", "None", "na", " ", " NA", "x"]
    assert one_col(spark, values, null_tokens) == [None] * 5 + ["na", " ", " NA", "x"]
    assert len(NA_TOKENS) == 18


def test_null_tokens_idempotent(spark):
    values = list(NA_TOKENS) + ["a", None, ""]
    once = one_col(spark, values, null_tokens)
    twice = one_col(spark, values, lambda c: null_tokens(null_tokens(c)))
    assert once == twice


def test_integer_text(spark):
    values = ["7", "007", " 7 ", "12345", "-5", "-0", "+3", "7.0", "S/N", "1_0", "", None, "99999999999999999999999"]
    assert one_col(spark, values, is_int_text) == [True] * 7 + [False] * 4 + [None, True]
    assert one_col(spark, values, int_text) == ["7", "7", "7", "12345", "-5", "0", "3", None, None, None, None, None,
                                                 "99999999999999999999999"]
    ints = one_col(spark, values, int_value)
    assert ints[:7] == [7, 7, 7, 12345, -5, 0, 3] and ints[-1] is None


def test_zero_pad_never_truncates(spark):
    units = ["7", "007", " 7 ", "12345", "-5"]
    got = one_col(spark, units, lambda c: strict_int_text(c, width=4))
    assert got == ["0007", "0007", "0007", "12345", "-005"]
    assert one_col(spark, ["5", "-5", "123456", None], lambda c: zero_pad(c, 4)) == ["0005", "-005", "123456", None]


def test_strict_int_raises(spark):
    import pytest

    for bad in [None, "1.5", "abc"]:
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception, match="invalid integer"):
            df.select(strict_int_text(F.col("v"), "unit")).collect()
    df = spark.createDataFrame([("1.5",)], "v string")
    assert df.select(strict_int_text(F.col("v"), on_invalid="null")).first()[0] is None


def test_composite_keys(spark):
    df = spark.createDataFrame([("P1", "1", "A", "A"), ("P3", "1", None, "D"), (None, "2", "B", "C")],
                               "p string, u string, a string, b string")
    keys = [r[0] for r in df.select(composite_key("p", "u", "a", "b")).collect()]
    assert keys == ["P10001AA", None, None]
    filled = [r[0] for r in df.select(composite_key_filled("p", "u", "a", "b")).collect()]
    assert filled == ["P10001AA", "P30001nanD", "nan0002BC"]


def test_tax_ids(spark):
    # Made-up identifiers built to pass or fail the check-letter rule.
    values = ["12345678Z", "12345678A", "X1234567L", "Y1234567X", "B1234567A", "I1234567A", "1234", None]
    assert one_col(spark, values, tax_id_is_valid) == [True, False, True, True, True, False, False, None]
