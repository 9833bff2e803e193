import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from larkspur.plans.loads import erase_persons, load_months, split_by_month
from larkspur.plans.deliveries import enrich_files
from larkspur.plans.publishing import publish_if_clean
from larkspur.operators.checks import ChecksFailed
from larkspur.operators.cleansing import enrich
from larkspur.sources.dictionary import load_dictionary
from larkspur.sources.files import publish, read_csv, write_csv, write_parquet

# Made-up values chosen to break naive CSV handling.
ODD_TEXT = [
    None,
    "",
    "  padded  ",
    'comma, and "quotes"',
    "line\nbreak",
    "crlf\r\ninside",
    r"back\slash \N \n",
    "Zürich Αθήνα 東京",
    "\\",
    '"',
]


def _odd_table(spark):
    rows = [
        (i, v, dt.datetime(2020, 1, 1, 12, 0, 0, i * 111_111 % 1_000_000), dt.date(1500 + i, 1, 1))
        for i, v in enumerate(ODD_TEXT)
    ]
    return spark.createDataFrame(rows, "id bigint, s string, ts timestamp, d date")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_csv_round_trip_is_lossless(spark, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _odd_table(spark)
        path = write_csv(df, f"{scratch}/out.csv")
        back = read_csv(spark, path, schema=df.schema)
        norm = lambda rows: sorted((r.id, None if r.s is None else r.s.replace("\r\n", "\n"), r.ts, r.d) for r in rows)
        assert norm(back.collect()) == norm(df.collect())
        with open(next(__import__("glob").iglob(f"{path}/part-*.csv"))) as fh:
            assert fh.readline().strip() == "id,s,ts,d"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_default_mode_refuses_existing_target(spark, scratch):
    df = _odd_table(spark)
    write_parquet(df, f"{scratch}/t")
    with pytest.raises(AnalysisException):
        write_parquet(df.limit(1), f"{scratch}/t")
    write_parquet(df.limit(2), f"{scratch}/t", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_parquet_is_snappy(spark, scratch):
    write_parquet(_odd_table(spark), f"{scratch}/p")
    import glob

    files = glob.glob(f"{scratch}/p/*.parquet")
    assert files and all(".snappy." in f for f in files)


def test_publish_writes_both_formats(spark, scratch):
    df = _odd_table(spark)
    paths = publish(df, scratch, "enriched")
    assert paths["parquet"].endswith("enriched.snappy.parquet") and paths["csv"].endswith("enriched.csv")
    assert sorted(spark.read.parquet(paths["parquet"]).collect()) == sorted(df.collect())
    assert read_csv(spark, paths["csv"]).count() == df.count()


def _people(spark):
    # Made-up person records for the test.
    rows = [
        (1, "a  b", "OH", "5/11/1930", "2024-01"),
        (2, "c", "ZZ", "June 2018", "2024-01"),
        (3, "d", "OH", "2004-2-9", "2024-02"),
    ]
    return spark.createDataFrame(rows, "person_id bigint, bio string, state string, start_date string, drop_month string")


def _codes(spark):
    return load_dictionary(spark.createDataFrame([("OH", "Ohio")], "state_abbr string, state_name string"))


def test_checked_publish_writes_nothing_on_failure(spark, scratch):
    bad = enrich(_people(spark), _codes(spark)).withColumn("bio", F.lit("tab\there"))
    with pytest.raises(ChecksFailed) as info:
        publish_if_clean(bad, scratch, "out")
    assert any(r["check_name"] == "check_whitespace" and not r["passed"] for r in info.value.report_rows)
    import os

    assert not os.path.exists(f"{scratch}/out.csv") and not os.path.exists(f"{scratch}/out.snappy.parquet")
    good = enrich(_people(spark), _codes(spark))
    result = publish_if_clean(good, scratch, "out")
    assert result.published and spark.read.parquet(result.paths["parquet"]).count() == 3


def _lake(spark, folder, months):
    codes = _codes(spark)
    landed = split_by_month(_people(spark), f"{folder}/landed")
    for month in months:
        lake = load_months(landed, [month], f"{folder}/lake", lambda rows: enrich(rows, codes))
    return landed, lake


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_read_csv_modes(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w", newline="") as fh:
        fh.write('id,zip,bio,when\n1,07243,"two\nlines",2004-02-09\n2,90210,plain,2004-02-10\n')
    multi = read_csv(spark, path)
    assert multi.count() == 2 and [f.dataType.simpleString() for f in multi.schema.fields] == ["string"] * 4
    assert read_csv(spark, path, multiline=False).count() == 3
    inferred = read_csv(spark, path, infer_types=True)
    assert inferred.schema["id"].dataType.simpleString() == "int"


def test_files_are_cleansed_and_published_from_their_paths(spark, tmp_path):
    header = "name,gender,birthdate,state,zipcode,bio,start_date\n"
    (tmp_path / "in/deeper").mkdir(parents=True)
    (tmp_path / "in/a.csv").write_text(header + 'Ann,F,1950,OH,43004,"two\nlines, ""quoted""",5/11/1930\nshort,F\n')
    (tmp_path / "in/deeper/b.csv").write_text('state,' + header.replace("state,", "") + 'XX,Bo,"",,07002, padded ,soon\n')
    (tmp_path / "codes.csv").write_text("state_abbr,state_name\nOH,Ohio\n")
    published = enrich_files(spark, f"{tmp_path}/in", f"{tmp_path}/codes.csv", f"{tmp_path}/out/people")
    expected = [
        ("Ann", "F", "1950", "Ohio", "43004", 'two lines, "quoted"', "1930-05-11", "Valid", dt.date(1930, 5, 11)),
        ("Bo", "", None, None, "07002", "padded", "soon", "Invalid", None),
    ]
    columns = "name gender birthdate state zipcode bio start_date start_date_description sd".split()
    assert [tuple(r) for r in published.select(*columns).orderBy("name").collect()] == expected
    as_text = [(*row[:-1], row[-1] and row[-1].isoformat()) for row in expected]
    assert [tuple(r) for r in read_csv(spark, f"{tmp_path}/out/people.csv").select(*columns).orderBy("name").collect()] == as_text
    assert spark.read.parquet(f"{tmp_path}/out/people_set_aside.snappy.parquet").count() == 1
