"""A CSV file gives the same records wherever its reading is divided."""

import csv
import io

import numpy as np
import pytest

from larkspur.sources.drops import parse_bodies
from larkspur.sources.split_csv import parse_files, quoted_starts, read_records

# Made-up records with quotes, line breaks and commas in every place that matters.
FIELDS = ['5" tall', '"a\n""\n"', "", '""', '"x,\r\n\r\ny"', 'b"c"d', '"""q"""', "é", '"\n\n"', "plain", '"end"']
COLUMNS = ("a", "b", "c")
TEXT = "a,b,c\n" + "".join(
    f"{FIELDS[i % 11]},{FIELDS[(i * 7 + 3) % 11]},{FIELDS[(i * 5 + i // 11) % 11]}{'\r\n' if i % 3 else '\n'}{'\n' * (i % 4 == 0)}" for i in range(66)
)


def _python_rows(text):
    """Python's csv module; it reads unquoted and quoted empty fields alike."""
    return [[f.replace("\r\n", "\n") for f in r] for r in csv.reader(io.StringIO(text, newline="")) if r][1:]


def _rows(df):
    return [[(r[c] or "").replace("\r\n", "\n") for c in COLUMNS] for r in df.orderBy("record_no").collect()]


def test_a_quote_inside_a_field_is_text(spark):
    parsed = parse_bodies(spark.createDataFrame([("f", TEXT)], "file_name string, body string"), columns=COLUMNS)
    assert _rows(parsed) == _python_rows(TEXT)


@pytest.mark.parametrize("size", [60, 500, 1 << 20])
@pytest.mark.parametrize("text", [TEXT, TEXT + '1,2,"open\n\nto the end', "a,b,c\n", ""])
def test_rows_do_not_depend_on_the_cuts(spark, tmp_path, size, text):
    (tmp_path / "sub").mkdir()
    (tmp_path / "one.csv").write_bytes(text.encode())
    (tmp_path / "sub" / "two.csv").write_bytes(b"c,b,a\n1,2,3\n4,5\n")
    settings = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": 0, "spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        parsed = parse_files(spark, str(tmp_path), COLUMNS)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    rows = parsed.collect()
    one = parse_bodies(spark.createDataFrame([("f", text)], "file_name string, body string"), columns=COLUMNS)
    found = {r.record_no: tuple(r)[1:] for r in rows if r.file_name.endswith("one.csv")}
    assert found == {r.record_no: tuple(r)[1:] for r in one.collect()}
    assert sorted((r.a, r.b, r.c, r.well_formed) for r in rows if r.file_name.endswith("two.csv") and r.well_formed) == [("3", "2", "1", True)]


def test_states_agree_with_a_step_by_step_reading():
    rng = np.random.default_rng(3)
    outside, inside = rng.random((2, 200)) < 0.5
    for begins in (False, True):
        state, expected = begins, [begins]
        for a, b in zip(outside, inside):
            state = bool(b if state else a)
            expected.append(state)
        assert quoted_starts(outside, inside, begins).tolist() == expected


def test_no_record_is_lost_at_the_end_of_a_range(spark, tmp_path):
    (tmp_path / "one.csv").write_text("h\n" + "x\n" * 50)
    assert read_records(spark, str(tmp_path / "one.csv")).count() == 51
