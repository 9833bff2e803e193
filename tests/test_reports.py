"""Record reports on small made-up deliveries."""

import datetime as dt


from larkspur.operators.records import late_files, person_redeliveries, postcode_shape


def test_postcode_shapes(spark):
    cases = [
        ("90210", "five_digits"), ("90210-1234", "zip4_hyphen"), ("902101234", "zip4_plain"),
        ("7243", "short_digits"), (" 90210", "padded"), ("N/A", "other"), ("", "empty"),
        ("   ", "empty"), (None, "missing"), ("9021O", "other"),
    ]
    df = spark.createDataFrame([(i, z) for i, (z, _) in enumerate(cases)], "i int, zipcode string")
    got = [r[0] for r in df.orderBy("i").select(postcode_shape("zipcode")).collect()]
    assert got == [c[1] for c in cases]


def test_late_files(spark):
    rows = [
        ("a.csv", "2024-01", dt.datetime(2024, 1, 31, 23, 0)),
        ("b.csv", "2024-01", dt.datetime(2024, 2, 1, 0, 30)),
        ("c.csv", "2024-02", dt.datetime(2024, 5, 10, 12, 0)),
        ("c.csv", "2024-02", dt.datetime(2024, 5, 10, 12, 0)),
    ]
    df = spark.createDataFrame(rows, "source_file string, drop_month string, received_at timestamp")
    got = sorted((r.source_file, r.days_late) for r in late_files(df).collect())
    assert got == [("b.csv", 1), ("c.csv", 71)]


def test_person_redeliveries(spark):
    rows = [
        (1, "Ann", "1950", "Ohio", "f1", 1), (1, "Ann", "1950", "Ohio", "f1", 1),
        (1, "Ann", "1950", "Ohio", "f2", 4),
        (2, "Bo", None, None, "f1", 2), (2, "Bo", "1960", None, "f2", 5),
        (3, "Cy", "1970", "Texas", "f1", 3),
    ]
    df = spark.createDataFrame(rows, "person_id bigint, name string, birthdate string, state string, source_file string, line_no bigint")
    got = {r.person_id: (r.deliveries, r.name_values, r.birthdate_values, r.state_values, r.changed)
           for r in person_redeliveries(df).collect()}
    assert got == {1: (2, 1, 1, 1, False), 2: (2, 1, 2, 1, True)}
