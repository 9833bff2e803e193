import datetime as dt


from larkspur.operators.checks import (
    iso_dates_check,
    min_length_check,
    run_checks,
    type_check,
    whitespace_check,
)


# All rows below are made up for the tests.


def _report(df, checks):
    return {r.check_name: (r.violations, r.passed) for r in run_checks(df, {"s": checks}).collect()}


def test_whitespace_check(spark):
    bad = spark.createDataFrame([("a\nb",), ("a\tb",), ("a  b",), ("ok",), (None,), ("\rx",), (" lead",)], "bio string")
    assert _report(bad, [whitespace_check()])["check_whitespace"] == (3, False)
    good = spark.createDataFrame([("a b",), (None,)], "bio string")
    assert _report(good, [whitespace_check()])["check_whitespace"] == (0, True)


def test_min_length_check(spark):
    df = spark.createDataFrame([("DC",), ("Ohio",), (None,)], "state string")
    assert _report(df, [min_length_check()])["check_min_length"] == (1, False)
    assert _report(df, [min_length_check(allow_null=False)])["check_min_length"] == (2, False)
    ok = spark.createDataFrame([("Ohio",), (None,)], "state string")
    assert _report(ok, [min_length_check()])["check_min_length"] == (0, True)


def test_type_check_reads_schema(spark):
    text = spark.createDataFrame([("2020-01-01",)], "sd string")
    dates = spark.createDataFrame([(dt.date(2020, 1, 1),)], "sd date")
    assert _report(text, [type_check(text, "sd")])["check_type"] == (1, False)
    assert _report(dates, [type_check(dates, "sd")])["check_type"] == (0, True)


def test_iso_check_counts_opposite_errors(spark):
    rows = [("June 1, 2000", "Valid"), ("2000-06-01", "Invalid"), ("2000-06-01", "Valid"), ("x", "Invalid"), ("x", None)]
    df = spark.createDataFrame(rows, "start_date string, start_date_description string")
    assert _report(df, [iso_dates_check()])["check_iso_dates"] == (2, False)


def test_suite_reports_all_and_verdict(spark):
    df = spark.createDataFrame([("a\nb", "DC", "x", "Invalid", dt.date(2020, 1, 1))],
                               "bio string, state string, start_date string, start_date_description string, sd date")
    checks = [whitespace_check(), min_length_check(), type_check(df, "sd"), iso_dates_check()]
    report = _report(df, checks)
    assert report == {
        "check_whitespace": (1, False),
        "check_min_length": (1, False),
        "check_type": (0, True),
        "check_iso_dates": (0, True),
        "all": (2, False),
    }


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "bio string, state string, start_date string, start_date_description string, sd date")
    checks = [whitespace_check(), min_length_check(), type_check(df, "sd"), iso_dates_check()]
    assert all(passed for _, passed in _report(df, checks).values())


def test_checks_share_one_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("a", "Ohio", "2020-01-01", "Valid", dt.date(2020, 1, 1))],
                          "bio string, state string, start_date string, start_date_description string, sd date").write.parquet(path)
    df = spark.read.parquet(path)
    checks = [whitespace_check(), min_length_check(), type_check(df, "sd"), iso_dates_check()]
    plan = run_checks(df, {"a": checks, "b": checks})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
