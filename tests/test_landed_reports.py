"""Jobs over a small made-up landing folder, against results worked out by hand."""

import datetime as dt

import pytest

from larkspur.plans import deliveries, people, publishing
from larkspur.sources.dictionary import DictionaryConflictError, load_dictionary

PERSONS = (
    "person_id long, name string, gender string, birthdate string, state string, zipcode string, bio string, "
    "start_date string, source_file string, line_no long, drop_month string, received_at timestamp"
)
JAN, FEB = dt.datetime(2024, 1, 30), dt.datetime(2024, 2, 27)
ANN = (1, "Ann Lee", "F", "1950-01-02", "OH", "43004", "two  spaces", "5/11/1930", "a.csv", 1, "2024-01", JAN)
ROWS = [
    ANN,
    ANN,
    (2, "Bo", None, None, "XX", "", None, "soon", "a.csv", 2, "2024-01", JAN),
    (1, "Ann Lee", "F", "1950-01-02", None, None, "plain", None, "a.csv", 4, "2024-01", JAN),
    (3, "LEE,ann", "F", "1/2/1950", "OH", "43004", "a\ttab", "2004-02-30", "b.csv", 1, "2024-02", FEB),
    (4, "Cy", "M", "1960-05-05", "ME", "07002", "", "March 5, 2001", "b.csv", 2, "2024-02", FEB),
    (5, " ", "M", "1960-05-05", "OH", "43004", "plain", "2001-03-05", "b.csv", 3, "2024-02", FEB),
]
HEADER = "name,gender,birthdate,state,zipcode,bio,start_date\n"
DROPS = [
    ("a.csv", "2024-01", dt.datetime(2024, 1, 30), HEADER + "Ann,F,,OH,,x,\nAnn,F,,OH,,x,\nBo,M,,,,,\nshort,M\n"),
    ("a.csv", "2024-01", dt.datetime(2024, 1, 30), HEADER + "Ann,F,,OH,,x,\nAnn,F,,OH,,x,\nBo,M,,,,,\nshort,M\n"),
    ("a.csv", "2024-01", dt.datetime(2024, 2, 5), "gender," + HEADER.replace("gender,", "") + 'F,Ann,,OH,,x,\nM,Bo,"",,,,\n'),
    ("a.csv", "2024-01", dt.datetime(2024, 2, 9), HEADER + 'Ann,F,,OH,,x,\r\nBo,M,"",,,,\r\n'),
    ("b.csv", "2024-02", dt.datetime(2024, 2, 27), HEADER + "Cy,M,,,,,\n"),
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    tables = {
        "person_rows": (ROWS, PERSONS),
        "state_codes": ([("OH", "Ohio"), ("OH", "Ohio"), ("ME", "Maine"), ("UT", "Utah")], "state_abbr string, state_name string"),
        "csv_drops": (DROPS, "file_name string, drop_month string, arrived_at timestamp, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


REPORTS = {
    people.conditional_count: {(7, 3)},
    people.rows_per_file: {("a.csv", "2024-01", JAN, 4, 3, 1, 4, 1), ("b.csv", "2024-02", FEB, 3, 3, 0, 3, 0)},
    people.monthly_row_counts: {("2024-01", 4, 3, 2, 1, 2), ("2024-02", 3, 3, 3, 1, 2)},
    people.monthly_quality_trend: {("2024-01", 4, 2, 1, 1, 1, 1), ("2024-02", 3, 1, 0, 0, 1, 0)},
    people.date_format_breakdown: {
        ("2024-01", "M/d/yyyy", 2),
        ("2024-01", "invalid", 1),
        ("2024-01", "missing", 1),
        ("2024-02", "invalid", 1),
        ("2024-02", "MMMM d, yyyy", 1),
        ("2024-02", "yyyy-M-d", 1),
    },
    people.dictionary_usage: {("OH", "Ohio", 4, 3), ("ME", "Maine", 1, 1), ("UT", "Utah", 0, 0)},
    people.unknown_state_codes: {("XX", 1, 1)},
    people.invalid_date_values: {("soon", 1, 1), (None, 1, 1), ("2004-02-30", 1, 1)},
    deliveries.resent_files: {("a.csv", 3, dt.datetime(2024, 1, 30), dt.datetime(2024, 2, 9), True)},
    # Ann Lee and LEE,ann have the same words and birthdate; a name without words links nothing.
    people.link_persons: {(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 1), (5, 5, 1)},
    # The second arrival drops a copy of Ann and empties Bo's birthdate; the third changes line ends only.
    deliveries.resend_changes: {
        ("a.csv", dt.datetime(2024, 2, 5), "removed", 1, "Ann", "F", None, "OH", None, "x", None),
        ("a.csv", dt.datetime(2024, 2, 5), "removed", 1, "Bo", "M", None, None, None, None, None),
        ("a.csv", dt.datetime(2024, 2, 5), "added", 1, "Bo", "M", "", None, None, None, None),
    },
}


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_report(spark, landing, job):
    rows = [tuple(r) for r in job(spark, landing).collect()]
    assert len(rows) == len(REPORTS[job]) and set(rows) == REPORTS[job]


def test_column_profiles(spark, landing):
    missing = {"gender": 1, "birthdate": 1, "state": 1, "zipcode": 1, "bio": 1, "start_date": 1}
    columns = [field.split()[0] for field in PERSONS.split(", ")]
    present = {r.column_name: r.non_null for r in people.non_null_count(spark, landing).collect()}
    assert present == {c: 7 - missing.get(c, 0) for c in columns}
    profile = people.profile_report(spark, landing).orderBy("position").collect()
    assert [(r.position, r.column_name, r.null_count) for r in profile] == [(i, c, missing.get(c, 0)) for i, c in enumerate(columns, 1)]
    assert {(r.row_count, r.column_count) for r in profile} == {(7, 12)}


def test_changed_fields(spark, landing):
    found = {(r.source_file, r.line_no): tuple(r)[3:] for r in people.raw_vs_clean_changes(spark, landing).collect()}
    assert found == {
        ("a.csv", 1): (True, True, True, 3),
        ("a.csv", 2): (False, True, False, 1),
        ("a.csv", 4): (False, False, False, 0),
        ("b.csv", 1): (True, True, False, 2),
        ("b.csv", 2): (False, True, True, 2),
        ("b.csv", 3): (False, True, False, 1),
    }


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_quarantine_and_release(spark, landing, scratch):
    rows = people.people(spark, landing)
    old = load_dictionary(spark.createDataFrame([("ME", "Maine")], "state_abbr string, state_name string"))
    paths = {"quarantine_path": f"{scratch}/quarantine", "clean_path": f"{scratch}/clean"}
    publishing.split_quarantine(rows, old, **paths)
    held = publishing.read_quarantine(spark, paths["quarantine_path"])
    assert sorted((r.person_id, r.line_no, r.reasons) for r in held.collect()) == [
        (1, 1, ["unknown_state"]),
        (1, 1, ["unknown_state"]),
        (2, 2, ["invalid_start_date", "unknown_state"]),
        (3, 1, ["invalid_start_date", "unknown_state"]),
        (5, 3, ["unknown_state"]),
    ]
    full = people.dictionary(spark, landing)
    released = publishing.release_quarantine(rows, full, **paths)
    assert sorted((r.person_id, r.state) for r in released.collect()) == [(1, "Ohio"), (1, "Ohio"), (5, "Ohio")]
    expected = publishing.split_quarantine(rows, full, f"{scratch}/full-quarantine", f"{scratch}/full-clean")
    for _ in range(2):
        assert _sorted(publishing.read_quarantine(spark, paths["quarantine_path"])) == _sorted(publishing.read_quarantine(spark, expected["quarantine"]))
        assert _sorted(spark.read.parquet(paths["clean_path"])) == _sorted(spark.read.parquet(expected["clean"]))
        assert publishing.release_quarantine(rows, full, **paths).count() == 0


def test_a_code_with_two_names_is_refused(spark):
    with pytest.raises(DictionaryConflictError):
        load_dictionary(spark.createDataFrame([("OH", "Ohio"), ("OH", "Oh")], "state_abbr string, state_name string"))
