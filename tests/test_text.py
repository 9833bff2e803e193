import pytest
from pyspark.sql import functions as F

from larkspur.functions.text import (
    collapse_whitespace,
    contains_any,
    insert_separator,
    normalize_text,
    replace_escapes,
    trim_spaces,
)

# input, default, escapes=True, unicode=True
NORMALIZE_CASES = [
    ("  a   b ", "a b", "a b", "a b"),
    ("a\r\n\tb", "a b", "a b", "a b"),
    ("a\x0bb\x0cc", "a b c", "a b c", "a b c"),
    ("a\xa0b", "a\xa0b", "a\xa0b", "a b"),
    (r"a\nb", r"a\nb", "a b", r"a\nb"),
    (r"C:\new", r"C:\new", "C: ew", r"C:\new"),
    ("a[tbnrfsu]b", "a[tbnrfsu]b", "a[tbnrfsu]b", "a[tbnrfsu]b"),
    (" \n ", "", "", ""),
    ("x\u3000\u2028y\u200bz", "x\u3000\u2028y\u200bz", "x\u3000\u2028y\u200bz", "x y\u200bz"),
    (None, None, None, None),
]


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_normalize_text_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        inputs = [c[0] for c in NORMALIZE_CASES]
        assert _apply(spark, inputs, normalize_text) == [c[1] for c in NORMALIZE_CASES]
        assert _apply(spark, inputs, lambda c: normalize_text(c, escapes=True)) == [c[2] for c in NORMALIZE_CASES]
        assert _apply(spark, inputs, lambda c: normalize_text(c, unicode=True)) == [c[3] for c in NORMALIZE_CASES]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_normalize_is_idempotent_and_clean(spark):
    inputs = [c[0] for c in NORMALIZE_CASES]
    once = _apply(spark, inputs, normalize_text)
    assert _apply(spark, once, normalize_text) == once
    for v in once:
        if v is not None:
            assert not any(ch in v for ch in "\t\n\r\x0b\x0c") and "  " not in v and v == v.strip(" ")


def test_collapse_keeps_ends(spark):
    assert _apply(spark, ["  a \t b\n", None], collapse_whitespace) == [" a b ", None]


def test_replace_escapes_left_to_right(spark):
    assert _apply(spark, [r"a\\nb", r"\t\q\u", "\t real tab"], replace_escapes) == ["a\\ b", r" \q ", "\t real tab"]


def test_trim_spaces_only(spark):
    assert _apply(spark, ["  a b  ", "\ta\t", "   "], trim_spaces) == ["a b", "\ta\t", ""]


def test_contains_any(spark):
    got = _apply(spark, ["a\nb", "a b", "a  b", None], lambda c: contains_any(c, ["\n", "  "]))
    assert got == [True, False, True, None]


@pytest.mark.parametrize(
    "value, expected",
    [("90210", "90-210"), ("02134", "02-134"), ("90210-1234", "90-210-1234"), ("7", "7-"), ("", "-"), (None, None), ("東京都港", "東京-都港")],
)
def test_insert_separator(spark, value, expected):
    assert _apply(spark, [value], insert_separator) == [expected]
