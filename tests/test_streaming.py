"""Streaming jobs over made-up landed files, stopped and restarted between arrivals."""

import datetime as dt

from pyspark.sql import functions as F

from larkspur.sources.dictionary import load_dictionary
from larkspur.sources.drops import PERSON_FIELDS
from larkspur.streaming import jobs

HEADER = ",".join(PERSON_FIELDS)


def _person_rows(spark, start, n, dup=False):
    rows = [
        (i, "n", "F", "b", "OH" if i % 3 else "ZZ", "1", "bio", "x" if i % 4 == 0 else "5/11/1930",
         f"in/f{i % 3}.csv", i, "2024-01", dt.datetime(2024, 2, 1))
        for i in range(start, start + n)
    ]
    if dup:
        rows += rows[:5]
    return spark.createDataFrame(rows, jobs.PERSON_ROW_SCHEMA)


def _codes(spark):
    return load_dictionary(spark.createDataFrame([("OH", "Ohio")], "state_abbr string, state_name string"))


def test_dedupe_stream_survives_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first = _person_rows(spark, 0, 30, dup=True)
    first.coalesce(1).write.mode("append").parquet(landing)
    jobs.dedupe_stream(spark, landing, out, ckpt)
    # The second arrival repeats records of the first and adds new ones.
    second = _person_rows(spark, 20, 30, dup=True)
    second.coalesce(1).write.mode("append").parquet(landing)
    jobs.dedupe_stream(spark, landing, out, ckpt)
    jobs.dedupe_stream(spark, landing, out, ckpt)
    stored = spark.read.parquet(out)
    assert stored.count() == 50
    assert stored.select("source_file", "line_no").distinct().count() == 50


def test_check_counts_stream_survives_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    codes = _codes(spark)
    for start in (0, 30):
        _person_rows(spark, start, 30).coalesce(1).write.mode("append").parquet(landing)
        jobs.check_counts_stream(spark, landing, codes, out, ckpt)
    got = {r.source_file: (r.row_count, r.unknown_states, r.invalid_dates) for r in jobs.read_check_counts(spark, out).collect()}
    expected = {}
    for i in range(60):
        f = f"in/f{i % 3}.csv"
        c = expected.setdefault(f, [0, 0, 0])
        c[0] += 1
        c[1] += 0 if i % 3 else 1
        c[2] += 1 if i % 4 == 0 else 0
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_incremental_load_takes_each_file_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    codes = _codes(spark)
    a1 = HEADER + "\nAnn,F,x,OH,1,bio,5/11/1930\n"
    a2 = HEADER + "\nAnn,F,x,OH,1,bio,5/11/1930\nBob,M,y,OH,2,bio,x\n"
    b1 = HEADER + "\nCy,F,z,ZZ,3,\"two\nlines\",2004-2-9\nbad,row\n"
    arrivals = [
        [("a.csv", "2024-01", dt.datetime(2024, 2, 1), a1), ("b.csv", "2024-01", dt.datetime(2024, 2, 2), b1)],
        [("a.csv", "2024-01", dt.datetime(2024, 3, 1), a2)],
    ]
    for batch in arrivals:
        spark.createDataFrame(batch, jobs.ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.incremental_load_stream(spark, landing, codes, out, ckpt)
    jobs.incremental_load_stream(spark, landing, codes, out, ckpt)
    got = sorted((r.file_name, r.record_no, r.name, r.state, r.bio) for r in jobs.read_incremental_records(spark, out).collect())
    assert got == [("a.csv", 1, "Ann", "Ohio", "bio"), ("b.csv", 1, "Cy", None, "two lines")]
    bad = [(r.file_name, r.record_no, r.field_count) for r in jobs.read_incremental_malformed(spark, out).collect()]
    assert bad == [("b.csv", 2, 2)]
    checks = jobs.read_incremental_checks(spark, out)
    assert checks.where(F.col("check_name") == "all").count() >= 1


def test_earliest_arrival_wins_whatever_file_it_landed_in(spark, scratch):
    late = ("a.csv", "2024-01", dt.datetime(2024, 3, 1), HEADER + "\nLate,F,x,OH,1,bio,\n")
    early = ("a.csv", "2024-01", dt.datetime(2024, 2, 1), HEADER + "\nEarly,F,x,OH,1,bio,\n")
    for arrival in (late, early):
        spark.createDataFrame([arrival], jobs.ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    jobs.incremental_load_stream(spark, f"{scratch}/landing", _codes(spark), f"{scratch}/out", f"{scratch}/ckpt")
    assert [r.name for r in jobs.read_incremental_records(spark, f"{scratch}/out").collect()] == ["Early"]
