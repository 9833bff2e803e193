"""Jobs over registrations agree with brute force on small tables."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_date_form
from larkspur.operators import column_rules as rules_module
from larkspur.operators.column_rules import column_rules
from larkspur.operators.differences import compare_tables
from larkspur.plans import people, registrations


def _expected_rules(rows, names, tolerance):
    """All minimal rules by trying every set of columns."""
    found, allowed = {}, tolerance * len(rows)
    for size in range(len(names)):
        for x in combinations(range(len(names)), size):
            pick = lambda r: tuple(r[i] for i in x)
            if len(rows) - len({pick(r) for r in rows}) <= allowed:
                continue
            for y in set(range(len(names))) - set(x):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[pick(r)][r[y]] += 1
                breaks = len(rows) - sum(max(g.values()) for g in groups.values())
                if breaks <= allowed and not any(d < set(x) and z == y for d, z in [(set(d), z) for d, z in found]):
                    found[x, y] = breaks
    return {(",".join(names[i] for i in x), names[y], n) for (x, y), n in found.items()}


def test_rules_agree_with_all_sets_of_columns(spark, scratch):
    names = ["a", "b", "c", "d", "e", "f"]
    rows = [(i % 7, i % 3, (i % 7) * (i % 3) if i != 20 else -1, None if i % 7 == 2 else "x", i, "k" if i > 1 else None) for i in range(210)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d string, e int, f string").repartition(3)
    for tolerance in (0.01, 0.0):
        found, broken = column_rules(df, f"{scratch}/{tolerance}", tolerance)
        assert {tuple(r) for r in found.collect()} == _expected_rules(rows, names, tolerance)
        if tolerance:
            ours = [(r.known, r.value, r.n) for r in broken.where("determinant = 'a,b' and dependent = 'c'").collect()]
            assert sorted(ours) == [(["6", "2"], "-1", 1), (["6", "2"], "12", 9)]
    assert column_rules(df.limit(0), f"{scratch}/none")[1].count() == 0


def test_only_possible_rules_are_taken_apart(spark, scratch, monkeypatch):
    original, asked = rules_module._left_out, []

    def watching(counts, sets, wanted):
        asked.extend((sets[i], sets[i][place]) for i, place in wanted)
        return original(counts, sets, wanted)

    monkeypatch.setattr(rules_module, "_left_out", watching)
    rows = [(i % 7, i % 5, i % 7 // 2) for i in range(210)]
    found, _ = column_rules(spark.createDataFrame(rows, "a int, b int, c int"), f"{scratch}/rules")
    assert {tuple(r) for r in found.collect()} == {("a", "c", 0)} == _expected_rules(rows, ["a", "b", "c"], 0.01)
    assert asked == [(("a", "c"), "c")]


def test_the_table_is_computed_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def noted(value):
        read.add(1)
        return value

    rows = [(i % 7, i % 5, i % 7 // 2) for i in range(70)]
    df = spark.createDataFrame(rows, "a int, b int, c int").withColumn("a", F.udf(noted, "int")("a"))
    found, broken = column_rules(df, f"{scratch}/rules")
    assert ({tuple(r) for r in found.collect()}, broken.count()) == ({("a", "c", 0)}, 0)
    assert read.value == len(rows)


@pytest.mark.parametrize("seed", range(3))
def test_rules_and_what_breaks_them_agree_on_odd_rows(spark, scratch, seed):
    """Made-up rows with NULL, empty text and repeats; some rows break what the others keep to."""
    draw, names = random.Random(seed), ["a", "b", "c", "d", "e"]
    rows = []
    for i in range(150):
        a, b = draw.choice([None, "", "x", "y"]), draw.randrange(4)
        odd = draw.random() < 0.04
        rows.append((a, b, "odd" if odd else f"{a}{b}", None if b < 3 or odd else "", i // 2 if seed else 1))
    df = spark.createDataFrame(rows, "a string, b int, c string, d string, e int")
    found, broken = column_rules(df, f"{scratch}/rules", 0.06)
    rules = {tuple(r) for r in found.collect()}
    assert rules == _expected_rules(rows, names, 0.06)
    expected = Counter()
    for determinant, dependent, _ in rules:
        x, groups = [names.index(c) for c in determinant.split(",") if c], defaultdict(Counter)
        for r in rows:
            groups[tuple(None if r[i] is None else str(r[i]) for i in x)][r[names.index(dependent)]] += 1
        for known, values in groups.items():
            if len(values) > 1:
                expected.update((determinant, dependent, known, None if v is None else str(v), n) for v, n in values.items())
    assert Counter((r.determinant, r.dependent, tuple(r.known), r.value, r.n) for r in broken.collect()) == expected != {}


def test_registered_rules_agree_with_all_sets_of_columns(spark, data_root):
    rows = registrations.registrations(spark, f"{data_root}/sf0.001").drop("registration_id")
    found = registrations.column_rules(spark, f"{data_root}/sf0.001")
    assert {tuple(r) for r in found.collect()} == _expected_rules([tuple(r) for r in rows.collect()], rows.columns, 0.01)


@pytest.mark.parametrize("data_set", ["sf0.001", "sf0.01"])
def test_each_human_has_one_record(spark, data_root, data_set):
    sf = f"{data_root}/{data_set}"
    codes = {r.state_abbr: r.state_name for r in spark.read.parquet(f"{sf}/state_codes.parquet").collect()}
    columns = ["person_id", "name", "state", parse_date_form("birthdate").getField("date").alias("born")]
    rows = [(*r,) for name, at in (("person_rows", "received_at"), ("registrations", "registered_at"))
            for r in spark.read.parquet(f"{sf}/{name}.parquet").select(*columns, at).collect()]
    root = {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    same = {}
    for person_id, name, _, born, _ in rows:
        words = tuple(sorted((name or "").replace(",", " ").lower().split()))
        if words and born:
            a, b = find(person_id), find(same.setdefault((words, born), person_id))
            root[max(a, b)] = min(a, b)
    humans = defaultdict(list)
    for r in rows:
        humans[find(r[0])].append(r)

    def latest(records, value):
        known = [(r[4], value(r)) for r in records if value(r) not in (None, "")]
        last = max((at for at, _ in known), default=None)
        return min((v for at, v in known if at == last), default=None)

    found = registrations.golden_people(spark, sf).collect()
    assert len(found) == len(humans)
    for r in found:
        records = humans[r.identity_id]
        assert r.person_ids == sorted({x[0] for x in records}) and r.last_seen == max(x[4] for x in records)
        assert r.born == latest(records, lambda x: x[3]) and r.state == latest(records, lambda x: codes.get(x[2]))
        assert r.name == latest(records, lambda x: re.sub("[ \t\n\r\v\f]+", " ", x[1] or "").strip(" "))


def test_comparison_is_symmetric_and_finds_nothing_in_itself(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3000, "c", 2), (-5, "", 3)], "id long, v string, n int")
    new = spark.createDataFrame([(3000, "c", 2), (1, "A", 0), (2, None, 1), (9, "z", None), (-5, None, 3)], "id long, v string, n int")
    assert compare_tables(old, old, "id").count() == 0
    found = {(r.id, r.change, tuple(r.changed_columns or ())) for r in compare_tables(old, new, "id").collect()}
    assert found == {(1, "changed", ("v", "n")), (2, "changed", ("v",)), (9, "added", ()), (-5, "changed", ("v",))}
    back = {(r.id, r.change, tuple(r.changed_columns or ())) for r in compare_tables(new, old, "id").collect()}
    assert back == {(i, {"added": "removed"}.get(c, c), d) for i, c, d in found}


def test_suggestions_ignore_case_and_padding(spark, data_root):
    rows = people.suggest_states(spark, f"{data_root}/sf0.01").collect()
    by_text = defaultdict(set)
    for r in rows:
        by_text[r.state.strip(" ").lower(), r.state].add((r.state_abbr, r.distance))
    merged = defaultdict(list)
    for (plain, _), entries in by_text.items():
        merged[plain].append(entries)
    assert all(e == several[0] for several in merged.values() for e in several)
