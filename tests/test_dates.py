import datetime as dt

import pytest

from larkspur.functions.dates import date_to_iso, is_iso_date, parse_date, parse_date_form, render_iso
from larkspur.operators.cleansing import normalize_dates

PARSE_CASES = [
    ("June 23, 1912", "1912-06-23"),
    ("5/11/1930", "1930-05-11"),
    ("June 2018", None),
    ("3/06", None),
    ("07/04/1976", "1976-07-04"),
    ("march 9, 1987", "1987-03-09"),
    ("2004-2-9", "2004-02-09"),
    (" 2004-02-29 ", "2004-02-29"),
    ("1500-01-01", "1500-01-01"),
    ("9999-12-31", "9999-12-31"),
    ("0001-01-01", "0001-01-01"),
    ("2003-02-29", None),
    ("13/01/2004", None),
    ("7/4/76", None),
    ("007/04/1976", None),
    ("Mar 9, 1987", None),
    ("September  1, 2000", None),
    ("2011-10", None),
    ("2004-02-29 10:00:00", None),
    ("0000-01-01", None),
    ("+12345-01-01", None),
    ("next spring", None),
    ("1/2/2000\n", None),
    ("", None),
    (None, None),
]


def _df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, start_date string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_multi_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _df(spark, [c[0] for c in PARSE_CASES]).withColumn("p", parse_date_form("start_date"))
        got = df.orderBy("i").select(render_iso("p.date"), "p.form").collect()
        assert [r[0] for r in got] == [c[1] for c in PARSE_CASES]
        for (text, expected), row in zip(PARSE_CASES, got):
            assert (row[1] is None) == (expected is None), text
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_forms_reported(spark):
    df = _df(spark, ["June 23, 1912", "5/11/1930", "2004-2-9"]).withColumn("p", parse_date_form("start_date"))
    assert [r[0] for r in df.orderBy("i").select("p.form").collect()] == ["MMMM d, yyyy", "M/d/yyyy", "yyyy-M-d"]


def test_parsed_dates_render_back_in_every_form(spark):
    dates = [dt.date(1, 1, 1), dt.date(1500, 2, 28), dt.date(2004, 2, 29), dt.date(9999, 12, 31), dt.date(1976, 7, 4)]
    texts = []
    for d in dates:
        texts += [f"{d.month}/{d.day}/{d.year:04d}", f"{d.year:04d}-{d.month}-{d.day}", f"{d.strftime('%B')} {d.day}, {d.year:04d}"]
    df = _df(spark, texts).withColumn("p", parse_date_form("start_date"))
    got = [r[0] for r in df.orderBy("i").select("p.date").collect()]
    assert got == [d for d in dates for _ in range(3)]


def test_single_pattern(spark):
    df = _df(spark, ["5/11/1930", "07/04/1976", "7/4/76", "13/01/2004", "02/30/2011", None, "2004-02-09"])
    got = [r[0] for r in df.orderBy("i").select(parse_date("start_date")).collect()]
    assert got == [dt.date(1930, 5, 11), dt.date(1976, 7, 4), None, None, None, None, None]


def test_is_iso_date(spark):
    values = ["2004-02-09", "2004-2-9", " 2004-02-09", "2003-02-29", "2004-02", "0000-01-01", None]
    got = [r[0] for r in _df(spark, values).orderBy("i").select(is_iso_date("start_date")).collect()]
    assert got == [True, False, False, False, False, False, False]


def test_flag_and_divert(spark):
    values = ["June 23, 1912", "June 2018", None]
    df = _df(spark, values)
    flag = normalize_dates(df, "start_date", "flag").orderBy("i").collect()
    assert [(r.start_date, r.start_date_description) for r in flag] == [
        ("1912-06-23", "Valid"), ("June 2018", "Invalid"), (None, "Invalid")
    ]
    assert flag[0].sd == dt.date(1912, 6, 23)
    divert = normalize_dates(df, "start_date", "divert", parsed=None)
    assert divert.columns == ["i", "start_date", "start_date_description"]
    assert [(r.start_date, r.start_date_description) for r in divert.orderBy("i").collect()] == [
        ("1912-06-23", None), (None, "June 2018"), (None, None)
    ]


def test_flag_is_idempotent(spark):
    df = _df(spark, [c[0] for c in PARSE_CASES])
    once = normalize_dates(df)
    twice = normalize_dates(once)
    assert once.columns == twice.columns
    assert sorted(once.collect()) == sorted(twice.collect())


def test_utc_date_ignores_session_zone(spark):
    instants = [dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc), dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)]
    for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, ts timestamp")
            assert [r[0] for r in df.orderBy("i").select(date_to_iso("ts")).collect()] == ["2020-01-01", "1969-12-31"]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
