"""CSV bodies parsed in Spark agree with Python's csv module on made-up files."""

import csv
import io

from pyspark.sql import functions as F

from larkspur.sources.drops import PERSON_FIELDS, body_inventory, latest_arrivals, malformed_records, parse_bodies, parse_lines

HEADER = ",".join(PERSON_FIELDS)

# Made-up delivered files, covering quoting, line ends, header order and bad field counts.
BODIES = {
    "plain.csv": HEADER + "\nAnn,F,1950-01-01,OH,43004,short bio,5/11/1930\n",
    "quoted.csv": HEADER
    + '\r\n"Lee, Bo",M,1960-02-02,TX,"07002","line one\r\nline ""two"", end","June 23, 1912"\r\n'
    + 'Cy,,,"",,"",2004-2-9',
    "reordered.csv": "state,name,bio,gender,zipcode,start_date,birthdate\nOH,Di,\"a\nb\",F,1,x,y\n",
    "header_only.csv": HEADER + "\n",
    "malformed.csv": HEADER + "\nEd,M,1,OH,2,bio\nFay,F,1,OH,2,bio,3/4/2000,extra\nGus,M,1,OH,2,\"b,c\",x\n",
    "padded.csv": HEADER + "\n  Hal  , M ,x, OH ,00501,\"  lots   of  space \t\",\" 2004-02-29 \"",
}


def _drops(spark):
    rows = [(name, "2024-01", body) for name, body in BODIES.items()]
    return spark.createDataFrame(rows, "file_name string, drop_month string, body string")


def _python_records(body):
    """Brute force: Python's csv module, with unquoted empty fields read as NULL."""
    out = []
    reader = csv.reader(io.StringIO(body, newline=""))
    rows = list(reader)
    header, records = rows[0], rows[1:]
    for no, rec in enumerate(records, start=1):
        out.append((no, rec))
    return header, out


def _expected(name, body):
    header, records = _python_records(body)
    result = {}
    for no, rec in records:
        if len(rec) != len(header):
            result[no] = ("malformed", len(rec), len(header))
            continue
        values = dict(zip(header, rec))
        result[no] = tuple(values.get(f) for f in PERSON_FIELDS)
    return result


def test_parse_matches_python_csv(spark):
    parsed = parse_bodies(_drops(spark)).collect()
    got = {}
    for r in parsed:
        key = (r.file_name, r.record_no)
        if not r.well_formed:
            got[key] = ("malformed", r.field_count, r.header_count)
        else:
            got[key] = tuple("" if r[f] is None else r[f] for f in PERSON_FIELDS)
    expected = {}
    for name, body in BODIES.items():
        for no, value in _expected(name, body).items():
            expected[(name, no)] = value
    assert got == expected


def test_null_versus_empty(spark):
    rows = {(r.file_name, r.record_no): r for r in parse_bodies(_drops(spark)).collect()}
    cy = rows[("quoted.csv", 2)]
    assert cy.gender is None and cy.birthdate is None and cy.zipcode is None
    assert cy.state == "" and cy.bio == ""
    lee = rows[("quoted.csv", 1)]
    assert lee.name == "Lee, Bo" and lee.bio == 'line one\r\nline "two", end' and lee.zipcode == "07002"
    hal = rows[("padded.csv", 1)]
    assert hal.name == "  Hal  " and hal.start_date == " 2004-02-29 "


def test_header_only_file_has_no_records(spark):
    parsed = parse_bodies(_drops(spark)).where(F.col("file_name") == "header_only.csv")
    assert parsed.count() == 0


def test_malformed_listed(spark):
    bad = malformed_records(parse_bodies(_drops(spark))).where(F.col("file_name") == "malformed.csv").collect()
    assert sorted((r.record_no, r.field_count, r.header_count) for r in bad) == [(1, 6, 7), (2, 8, 7)]


def test_inventory(spark):
    rows = _drops(spark).withColumn("arrived_at", F.current_timestamp())
    inv = {r.file_name: r for r in body_inventory(rows).collect()}
    assert inv["quoted.csv"].line_ending == "CRLF" and not inv["quoted.csv"].ends_with_line_end
    assert inv["plain.csv"].line_ending == "LF" and inv["plain.csv"].header_in_order
    assert inv["reordered.csv"].header_complete and not inv["reordered.csv"].header_in_order
    assert inv["header_only.csv"].records == 0
    assert inv["malformed.csv"].records == 3 and inv["malformed.csv"].malformed == 2
    assert inv["quoted.csv"].records == 2


def test_latest_arrival_wins(spark):
    import datetime as dt

    rows = [
        ("a.csv", "2024-01", dt.datetime(2024, 1, 2), HEADER + "\nold,F,,,,,\n"),
        ("a.csv", "2024-01", dt.datetime(2024, 1, 9), HEADER + "\nnew,F,,,,,\n"),
        ("a.csv", "2024-01", dt.datetime(2024, 1, 9), HEADER + "\nnew,F,,,,,\n"),
    ]
    df = spark.createDataFrame(rows, "file_name string, drop_month string, arrived_at timestamp, body string")
    parsed = parse_bodies(latest_arrivals(df)).collect()
    assert [r.name for r in parsed] == ["new"]


def test_leading_and_trailing_empty_fields(spark):
    from larkspur.functions.csv_text import parse_fields

    df = spark.createDataFrame([(",F,x",), ("a,,",), ('"",',), ("",)], "r string")
    got = [r[0] for r in df.select(parse_fields("r")).collect()]
    assert got == [[None, "F", "x"], ["a", None, None], ["", None], [None]]


def test_line_mode_cuts_quoted_line_breaks(spark):
    lines = parse_lines(_drops(spark)).where(F.col("file_name") == "quoted.csv").orderBy("line_no").collect()
    # The quoted bio spans two physical lines, so line mode sees three short lines, not two records.
    assert [r.field_count for r in lines] == [6, 3, 7]
    assert lines[2].name == "Cy"


def test_lines_keep_the_fields_they_have(spark):
    body = "name,gender,birthdate\nAda,F\n\nBob,M,2001-02-03,extra\n"
    rows = parse_lines(spark.createDataFrame([("a.csv", body)], "file_name string, body string")).orderBy("line_no").collect()
    assert [(r.name, r.gender, r.birthdate) for r in rows] == [("Ada", "F", None), (None, None, None), ("Bob", "M", "2001-02-03")]


def test_an_empty_line_is_no_record(spark):
    body = 'name,gender\n\nAda,F\r\n\r\n"",M'
    rows = parse_bodies(spark.createDataFrame([("a.csv", body)], "file_name string, body string")).orderBy("record_no").collect()
    assert [(r.record_no, r.well_formed, r.name, r.gender) for r in rows] == [(1, True, "Ada", "F"), (2, True, "", "M")]
