import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators import profile
from larkspur.operators.ranking import exact_quantiles, ordered_position, row_numbers


def test_row_numbers_match_brute_force_with_hot_group(spark):
    rng = random.Random(7)
    # One group holds a third of the rows, so it must span several sorted partitions.
    rows = [(("hot" if i % 3 == 0 else f"g{rng.randrange(40)}"), rng.randrange(10**9), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v bigint, id int").repartition(13)
    got = {r.id: r.row_number for r in row_numbers(df, ["v", "id"], within=["g"]).collect()}
    expected = {}
    by_group = {}
    for g, v, i in rows:
        by_group.setdefault(g, []).append((v, i))
    for g, items in by_group.items():
        for n, (_, i) in enumerate(sorted(items), start=1):
            expected[i] = n
    assert got == expected


def test_weighted_positions_without_groups(spark):
    rows = [(v, w) for v, w in zip(range(500), [random.Random(v).randrange(1, 9) for v in range(500)])]
    df = spark.createDataFrame(rows, "v int, w bigint").repartition(7)
    got = {r.v: r.pos for r in ordered_position(df, ["v"], weight="w", output="pos").collect()}
    running, expected = 0, {}
    for v, w in sorted(rows):
        expected[v] = running
        running += w
    assert got == expected


@pytest.mark.parametrize("n", [1, 2, 5, 101])
def test_exact_quantiles_match_numpy(spark, n):
    rng = random.Random(n)
    values = [rng.choice([rng.randrange(50), rng.random() * 100]) for _ in range(n)] + [None]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    row = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect()[0]
    present = [v for v in values if v is not None]
    for q, col in zip([0.25, 0.5, 0.75], ["p25", "p50", "p75"]):
        assert math.isclose(row[col], float(np.quantile(present, q)), rel_tol=1e-12, abs_tol=1e-12)
    assert row.value_count == n


def test_value_counts_rank(spark):
    values = ["M", "F", "M", "f", "", "F", None, "M", "X", "x"]
    df = spark.createDataFrame([(v,) for v in values], "gender string")
    got = [(r.value, r.value_count, r.rank) for r in profile.value_counts(df, "gender").orderBy("rank").collect()]
    assert got == [("M", 3, 1), ("F", 2, 2), ("", 1, 3), ("X", 1, 4), ("f", 1, 5), ("x", 1, 6)]


def test_missing_counts_nan_only_in_floats(spark):
    df = spark.createDataFrame([(1.0, "NaN"), (float("nan"), None), (None, "")], "f double, s string")
    got = {r.column_name: (r.missing, r.missing_share) for r in profile.missing_counts(df).collect()}
    assert got["f"] == (2, 2 / 3)
    assert got["s"] == (1, 1 / 3)


def test_describe_text_and_numbers(spark):
    rows = [(1, " 10 ", "b"), (3, "x", "a"), (None, "2.5e1", "a"), (5, "NaN", None), (7, "-1.", "b")]
    df = spark.createDataFrame(rows, "n bigint, t string, u string")
    got = {r.column_name: r for r in profile.describe(df).collect()}
    assert got["n"]["count"] == 4 and got["n"]["mean"] == 4.0 and got["n"]["min"] == "1" and got["n"]["max"] == "7"
    assert math.isclose(got["n"]["stddev"], float(np.std([1, 3, 5, 7], ddof=1)))
    nums = [10.0, 25.0, -1.0]
    assert math.isclose(got["t"]["mean"], sum(nums) / 3)
    assert got["t"]["min"] == " 10 " and got["t"]["max"] == "x"
    text = {r.column_name: r for r in profile.describe_text(df).collect()}
    assert (text["u"]["count"], text["u"]["distinct_count"], text["u"]["top"], text["u"]["freq"]) == (4, 2, "a", 2)


def test_describe_text_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice(["a", "b", "c", "é", "Z", None]) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    row = profile.describe_text(df).collect()[0]
    counts = Counter(v for v in values if v is not None)
    top = min(counts, key=lambda v: (-counts[v], v))
    assert (row["count"], row.distinct_count, row.top, row.freq) == (sum(counts.values()), len(counts), top, counts[top])


def test_approx_distinct_within_bound(spark):
    df = spark.range(20000).select((F.col("id") % 7919).cast("string").alias("a"), F.col("id").alias("b"))
    got = {r.column_name: r.approx_distinct for r in profile.approx_distinct_counts(df).collect()}
    assert abs(got["a"] - 7919) <= 0.05 * 7919
    assert abs(got["b"] - 20000) <= 0.05 * 20000


def test_approx_quartiles_rank_bound(spark):
    rng = random.Random(11)
    rows = [("m1" if i % 2 else "m2", rng.randrange(1000)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int")
    for r in profile.approx_quartiles(df, F.col("v"), "g").collect():
        vals = sorted(v for g, v in rows if g == r.g)
        n = len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(p / n - q) <= 0.01 for p in positions)


def test_shape_schema_and_infer(spark):
    df = spark.createDataFrame([("1", "07243", "2004-02-09", "x"), ("2", "90210", "2004-02-10", None)],
                               "a string, zip string, d string, e string")
    assert profile.shape(df).collect()[0] == (2, 4)
    assert [tuple(r) for r in profile.schema_report(df).collect()][0] == (1, "a", "string")
    typed = profile.infer_types(df)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "string", "date", "string"]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["F", "F"], "string"),
        (["Y", "N"], "string"),
        (["12D", "3"], "string"),
        (["1", "0"], "bigint"),
        (["1.5", "2"], "double"),
        (["true", "False"], "boolean"),
    ],
)
def test_types_are_inferred_only_from_values_written_that_way(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert profile.infer_types(df).schema["v"].dataType.simpleString() == expected
