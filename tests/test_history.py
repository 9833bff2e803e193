import datetime as dt
import itertools
import random

import pytest

from larkspur.operators.history import latest_records, version_records
from larkspur.operators.joins import broadcast_if_small
from larkspur.operators.records import dedupe_records
from larkspur.plans.loads import load_months, split_by_month

SCHEMA = "person_id bigint, v string, source_file string, line_no bigint, drop_month string, received_at timestamp"


def _rows():
    """Made-up monthly deliveries for the test."""
    rng = random.Random(5)
    out = []
    for month in range(1, 4):
        for line in range(1, 40):
            # person 1 is hot: it appears in most lines.
            pid = 1 if rng.random() < 0.4 else rng.randrange(2, 15)
            out.append((pid, f"m{month}l{line}", f"f{month}.csv", line, f"2024-0{month}", dt.datetime(2024, month, 28)))
    out.append(out[0])
    return out


def _key(rows):
    return sorted(tuple(r) for r in rows)


def _latest_by_hand(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or (r[5], r[2], r[3]) > (latest[r[0]][5], latest[r[0]][2], latest[r[0]][3]):
            latest[r[0]] = r
    return sorted(latest.values())


def _loaded(spark, folder, runs, prepare):
    """The monthly table after loading months in the order of ``runs``."""
    landed = split_by_month(spark.createDataFrame(_rows(), SCHEMA), f"{folder}/landed")
    for months in runs:
        table = load_months(landed, months, f"{folder}/monthly", prepare)
    return table


RUNS = [
    [["2024-01"], ["2024-02"], ["2024-03"]],
    [["2024-03"], ["2024-01"], ["2024-02"], ["2024-01"]],
    [["2024-01", "2024-02", "2024-03"], ["2024-03"]],
]


@pytest.mark.parametrize("runs", RUNS, ids=["in order", "out of order and twice", "together"])
def test_latest_and_history_do_not_depend_on_the_order_of_runs(spark, scratch, runs):
    monthly = _loaded(spark, f"{scratch}/latest", runs, lambda rows: latest_records(rows, ["load_month", "person_id"]))
    assert _key(latest_records(monthly).drop("load_month").collect()) == _latest_by_hand(_rows())
    monthly = _loaded(spark, f"{scratch}/history", runs, dedupe_records)
    whole = version_records(dedupe_records(spark.createDataFrame(_rows(), SCHEMA)))
    assert _key(version_records(monthly.drop("load_month")).collect()) == _key(whole.collect())


# A limit of 0 sends every key through the range-sorted numbering used for oversized keys.
WINDOW_LIMITS = pytest.mark.parametrize("window_limit", [1_000_000, 0], ids=["window", "range"])


@WINDOW_LIMITS
def test_history_versions_brute_force(spark, window_limit):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    versioned = version_records(dedupe_records(df), window_limit=window_limit)
    got = {(r.source_file, r.line_no): (r.version, r.valid_to, r.is_current) for r in versioned.collect()}
    unique = sorted(set(rows), key=lambda r: (r[0], r[5], r[2], r[3]))
    expected = {}
    for pid, group in itertools.groupby(unique, key=lambda r: r[0]):
        group = list(group)
        for i, r in enumerate(group):
            nxt = group[i + 1][5] if i + 1 < len(group) else None
            expected[(r[2], r[3])] = (i + 1, nxt, nxt is None)
    assert got == expected


def _hinted(df):
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_within_a_bound(spark):
    keys = spark.range(10)
    assert _hinted(broadcast_if_small(keys, limit=10))
    assert _hinted(broadcast_if_small(keys, limit=5, known_bound=3))
    assert not _hinted(broadcast_if_small(keys, limit=5))
    assert not _hinted(broadcast_if_small(keys, limit=5, known_bound=50))


def test_records_without_a_key_are_versioned_alike_on_both_paths(spark):
    columns = "person_id long, source_file string, line_no long, received_at timestamp"
    rows = [(k, "a.csv", n, dt.datetime(2024, 1, n)) for n, k in ((1, None), (2, None), (3, None), (4, 7))]
    df = spark.createDataFrame(rows, columns)
    by_window, by_range = (
        sorted(map(repr, version_records(df, window_limit=limit).collect())) for limit in (1_000, 1)
    )
    assert by_window == by_range
    assert [r.person_id for r in latest_records(df).orderBy("line_no").collect()] == [None, 7]
