"""Versioned tables and the jobs on them survive a stop between any two steps."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larkspur.plans import loads, people, publishing
from larkspur.sources import versions
from larkspur.sources.dictionary import load_dictionary
from larkspur.sources.drops import PERSON_FIELDS

SCHEMA = "person_id long, bio string, received_at timestamp, drop_month string"


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, module, name, call):
    """Make the ``call``-th use of a function fail, as if the job had been ended there."""
    original, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, stopping)


def _landed(spark, folder):
    """Made-up rows of three months; person 1 is in all, person 9 alone fills the last."""
    utc = dt.timezone.utc
    rows = [(p, f"b{p}", dt.datetime(2024, m, 27, tzinfo=utc), f"2024-0{m}") for m in (1, 2) for p in (1, 1, 2, 3)]
    rows += [(9, "b", dt.datetime(2024, 3, 1, tzinfo=utc), "2024-03"), (7, "late", dt.datetime(2024, 4, 2, tzinfo=utc), "2024-01")]
    return loads.split_by_month(spark.createDataFrame(rows, SCHEMA), f"{folder}/landed")


def _people(df):
    return Counter((r.load_month, r.person_id) for r in df.collect())


def test_a_stopped_load_changes_nothing_and_a_bad_one_is_undone(spark, scratch, monkeypatch):
    landed, path = _landed(spark, scratch), f"{scratch}/lake"
    whole = _people(loads.load_months(landed, ["2024-01", "2024-02"], path, lambda rows: rows))
    with pytest.raises(versions.OnlyVersionError):
        versions.undo(spark, path, "2024-01")
    loads.load_months(landed, ["2024-02"], path, lambda rows: rows.where("person_id = 3"))
    read = lambda: _people(versions.read_current(spark, path, loads.MONTH, landed.schema))
    assert read()[("2024-02", 1)] == 0 != whole[("2024-02", 1)]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at(patch, versions, "_record", 1)
        loads.load_months(landed, ["2024-01"], path, lambda rows: rows.where("person_id = 3"))
    listed = loads.undo_month(spark, path, "2024-02", landed.withColumn("state", landed.bio).schema)
    assert {(r.load_month, r.load_no, r.row_count, r.is_current) for r in listed.collect()} == {
        ("2024-01", 1, 5, True), ("2024-02", 1, 4, True), ("2024-02", 2, 1, False),
    }
    assert read() == whole


@pytest.mark.parametrize("stop", [("_record", 1), ("_record", 2), ("replace_parts", 1), None])
def test_erasure_can_be_repeated_after_any_stop(spark, scratch, monkeypatch, stop):
    landed, path = _landed(spark, scratch), f"{scratch}/lake"
    loads.load_months(landed, ["2024-01"], path, lambda rows: rows)
    lake = loads.load_months(landed, ["2024-01", "2024-02", "2024-03"], path, lambda rows: rows)
    before, requests = _people(lake), spark.createDataFrame([(1,), (9,), (1,), (77,)], "person_id long")
    expected = Counter({k: n for k, n in before.items() if k[1] not in (1, 9)})
    if stop:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_at(patch, versions, *stop)
            loads.erase_persons(lake, path, requests)
        assert _people(versions.read_current(spark, path, loads.MONTH, lake.schema)) in (before, expected)
    for _ in range(2):
        lake = loads.erase_persons(lake, path, requests)
        assert _people(lake) == expected
        files = spark.read.option("recursiveFileLookup", "true").schema("person_id long").parquet(f"{path}/data")
        assert files.where("person_id in (1, 9)").count() == 0


@pytest.mark.parametrize("stop", [("write_parquet", 3), ("_replace_quarantine", 1), ("replace_parts", 1)])
def test_release_can_be_repeated_after_any_stop(spark, scratch, monkeypatch, stop):
    columns = "person_id long, state string, bio string, start_date string, source_file string, line_no long"
    rows = spark.createDataFrame([(i, ("OH", "ZZ", "ME")[i % 3], "b", "2024-01-02", "f", i) for i in range(9)], columns)
    codes = lambda *names: load_dictionary(spark.createDataFrame([(n, f"{n} state") for n in names], "state_abbr string, state_name string"))
    paths = {"quarantine_path": f"{scratch}/quarantine", "clean_path": f"{scratch}/clean"}
    publishing.split_quarantine(rows, codes("ME"), **paths)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at(patch, publishing, *stop)
        publishing.release_quarantine(rows, codes("ME", "OH"), **paths)
    publishing.release_quarantine(rows, codes("ME", "OH"), **paths)
    assert sorted(r.person_id for r in spark.read.parquet(paths["clean_path"]).collect()) == [0, 2, 3, 5, 6, 8]
    assert sorted(r.person_id for r in publishing.read_quarantine(spark, paths["quarantine_path"]).collect()) == [1, 4, 7]


def test_runs_catch_up_with_late_rows_and_missed_runs(spark, scratch, monkeypatch):
    landed, path = _landed(spark, scratch), f"{scratch}/lake"
    at = lambda month: dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc)
    run = lambda month: [r[1:] for r in loads.catch_up(landed, at(month), path, lambda rows: rows)]
    assert run(1) == []
    assert run(2) == [("2024-01", 4, 4)] and run(2) == []
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_at(patch, versions, "_record", 1)
        run(3)
    # The run of March is left out; a row of exactly midnight belongs to the next run.
    assert run(4) == [("2024-02", 4, 4), ("2024-03", 1, 1)]
    assert run(5) == [("2024-01", 1, 5)] and run(4) == []
    assert _people(versions.read_current(spark, path, loads.MONTH, landed.schema)) == _people(landed)


def test_a_scheduled_run_shares_a_month_among_tasks_and_reads_no_earlier_load(spark, scratch, monkeypatch):
    landed, path = _landed(spark, scratch), f"{scratch}/lake"
    monkeypatch.setattr(loads, "ROWS_PER_TASK", 2, raising=False)
    with monkeypatch.context() as patch:
        _stop_at(patch, versions, "_read", 1)
        loads.catch_up(landed, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), path, lambda rows: rows)
    lake = versions.read_current(spark, path, loads.MONTH, landed.schema)
    assert _people(lake) == Counter({("2024-01", 1): 2, ("2024-01", 2): 1, ("2024-01", 3): 1})
    assert len(lake.inputFiles()) == 2


def test_runs_made_together_leave_the_loads_of_single_runs(spark, scratch, monkeypatch):
    """The made-up rows come twice or have no text; one month is loaded by two runs."""
    landed, alone, together = _landed(spark, scratch), f"{scratch}/alone", f"{scratch}/together"
    landed = landed.withColumn("bio", F.expr("nullif(bio, 'b2')"))
    runs = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in range(1, 7)]
    one_by_one = [r for at in runs for r in loads.catch_up(landed, at, alone, lambda rows: rows)]
    monkeypatch.setattr(loads, "ROWS_PER_TASK", 3)
    assert loads.catch_up(landed, runs, together, lambda rows: rows) == one_by_one != []
    assert loads.catch_up(landed, runs, together, lambda rows: rows) == []
    kept = lambda path: Counter(map(repr, versions.read_versions(spark, path, loads.MONTH, landed.schema).select("version", "version_state", *landed.columns).collect()))
    assert kept(together) == kept(alone)
    assert versions.seen_until(spark, together) == versions.seen_until(spark, alone)
    assert loads.catch_up(landed.where("false"), [], f"{scratch}/none", lambda rows: rows) == []


def test_all_months_are_prepared_in_one_job(spark, data_root, scratch, monkeypatch):
    calls = []
    monkeypatch.setattr(loads, "enrich", lambda rows, codes, of=loads.enrich: calls.append(1) or of(rows, codes))
    assert loads.catch_up_months(spark, f"{data_root}/sf0.001", f"{scratch}/lake").count() > 1
    assert len(calls) == 1


def test_months_merged_together_or_one_by_one_give_the_same_changes(spark, data_root, scratch):
    """The made-up changes to landed rows leave some texts out and bring some rows twice."""
    codes = people.dictionary(spark, f"{data_root}/sf0.001")
    rows = people.people(spark, f"{data_root}/sf0.001").withColumn("bio", F.expr("if(line_no % 3 = 0, null, bio)"))
    landed = loads.split_by_month(rows.unionByName(rows.where("line_no % 5 = 0")), f"{scratch}/landed")
    months, prepare = loads.delivery_months(landed), lambda found: loads.enrich(found, codes)
    columns = prepare(landed).schema
    changes = lambda path: Counter(map(repr, loads.person_changes(spark, path, columns).collect()))
    loads.merge_months(landed, months, f"{scratch}/together", prepare)
    for some in (months[:-2], months[-2:-1], months[-1:], months[-1:]):
        loads.merge_months(landed, some, f"{scratch}/alone", prepare)
    stored = StructType([*columns.fields, *loads.CHANGE.fields])
    current = lambda path: Counter(map(repr, versions.read_current(spark, path, "bucket", stored).where("is_current").select(*PERSON_FIELDS, "source_file", "line_no").collect()))
    assert current(f"{scratch}/together") == current(f"{scratch}/alone") != {}
    assert changes(f"{scratch}/together") == changes(f"{scratch}/alone") != {}


def test_a_new_person_table_is_written_without_a_copy_of_its_rows(spark, data_root, scratch, monkeypatch):
    landed = loads.split_by_month(people.people(spark, f"{data_root}/sf0.001"), f"{scratch}/landed")
    _stop_at(monkeypatch, loads, "work_area", 1)
    loads.merge_months(landed, loads.delivery_months(landed), f"{scratch}/table", lambda rows: rows)
    assert loads.person_changes(spark, f"{scratch}/table", landed.schema).count() > 0


def test_a_merge_writes_each_bucket_in_few_files(spark, data_root, scratch):
    landed = loads.split_by_month(people.people(spark, f"{data_root}/sf0.001"), f"{scratch}/landed")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        loads.merge_months(landed, loads.delivery_months(landed), f"{scratch}/table", lambda rows: rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(loads.person_changes(spark, f"{scratch}/table", landed.schema).inputFiles()) <= tasks + loads.BUCKETS
