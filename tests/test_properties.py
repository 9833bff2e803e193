"""Property tests: normalization laws and date round trips over generated input."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larkspur.functions.dates import parse_date_form
from larkspur.functions.text import normalize_text
from larkspur.operators.cleansing import normalize_dates

ALPHABET = st.sampled_from(list("ab \t\n\r\x0b\x0c\xa0　\\nZé,\""))
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_normalize(s):
    return None if s is None else re.sub(r"[ \t\n\r\x0b\x0c]+", " ", s).strip(" ")


@SETTINGS
@given(values=TEXTS)
def test_normalize_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    once = df.select("i", normalize_text("s").alias("s"))
    twice = once.select("i", normalize_text("s").alias("s"))
    got = [r.s for r in once.orderBy("i").collect()]
    assert got == [_python_normalize(v) for v in values]
    assert [r.s for r in twice.orderBy("i").collect()] == got


DATES = st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31))
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]


@SETTINGS
@given(dates=st.lists(DATES, min_size=1, max_size=20), pad=st.sampled_from(["", " ", "  "]))
def test_any_accepted_rendering_parses_back(spark, dates, pad):
    texts = []
    for d in dates:
        texts += [
            f"{pad}{d.month:02d}/{d.day}/{d.year:04d}{pad}",
            f"{d.year:04d}-{d.month}-{d.day:02d}{pad}",
            f"{pad}{MONTHS[d.month - 1].upper()} {d.day}, {d.year:04d}",
        ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_date_form("t").getField("date")).collect()]
    assert got == [d for d in dates for _ in range(3)]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789/- ,JuneMay")), max_size=14)), min_size=1, max_size=30))
def test_divert_loses_no_text(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, start_date string")
    out = normalize_dates(df, invalid="divert", parsed=None).orderBy("i").collect()
    for raw, row in zip(values, out):
        if raw is None:
            assert row.start_date is None and row.start_date_description is None
        else:
            assert (row.start_date is None) != (row.start_date_description is None)
            if row.start_date_description is not None:
                assert row.start_date_description == raw
