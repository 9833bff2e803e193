"""Columns that nearly determine another, found in the data level by level.

The combinations of values are counted for all sets of columns of one size in one pass over the
rows, which are stored once as text.  Sets that already hold a rule, that nearly identify rows or
that have too many combinations for a rule are not looked at.  Only sets that can still hold one
are counted row by row and taken apart to find what breaks it.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Share of the rows that may break a rule, or that may be removed to make a set of columns unique.
TOLERANCE = 0.01


def _values_of_sets(rows: DataFrame, sets: list[tuple[str, ...]]) -> DataFrame:
    """Each row's values for each set: ``columns`` (the set's number) and ``values``."""
    cells = [F.struct(F.lit(i).alias("columns"), F.array(*[F.col(c) for c in some]).alias("values")) for i, some in enumerate(sets)]
    return rows.select(F.inline(F.array(*cells)))


def _left_out(counts: DataFrame, sets: list[tuple[str, ...]], wanted: list[tuple[int, int]]) -> DataFrame:
    """Each combination split into the values of X and the value of Y: ``columns, place, known, value, n``."""
    places = [(i, [p for j, p in wanted if j == i]) for i in sorted({i for i, _ in wanted})]
    asked = counts.sparkSession.createDataFrame(places, "columns int, places array<int>")
    split = counts.join(F.broadcast(asked), "columns").select("columns", "values", "n", F.explode("places").alias("place"))
    known = F.filter("values", lambda v, i: i != F.col("place"))
    return split.select("columns", "place", known.alias("known"), F.get("values", F.col("place")).alias("value"), "n")


def column_rules(df: DataFrame, folder: str, tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Minimal sets of columns of which each determines another column, but for a few rows.

    A rule's ``breaks`` are the fewest rows to remove so that rows equal in its determinant are
    equal in its dependent column; they are at most ``tolerance`` of the rows.  NULL equals NULL.
    A determinant never nearly identifies rows.  Returns the rules (``determinant``, its columns
    joined by commas, ``dependent`` and ``breaks``) and the values that break them
    (``determinant``, ``dependent``, ``known`` as the determinant's values, ``value`` and ``n``).
    ``folder`` is a new folder for the counts.
    """
    spark, names, seen = df.sparkSession, df.columns, Observation()
    # Values are compared as text, with a mark that keeps NULL apart.
    text = df.select(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c) for c in names])
    text.observe(seen, F.count("*").alias("rows")).write.parquet(f"{folder}/rows")
    rows, total = spark.read.schema(text.schema).parquet(f"{folder}/rows"), seen.get["rows"]
    most, rules, broken = tolerance * total, [], []
    near_keys: set[tuple[str, ...]] = {()} if total <= 1 else set()
    distinct: dict[tuple[str, ...], int] = {(): 1}
    # The fewest combinations that a set can have: its own number, or the greatest of a set within it.
    fewest = dict(distinct)
    holds_key = lambda columns: any(set(k) <= set(columns) for k in near_keys)
    follows = lambda y, columns: any(y == dependent and set(d) <= set(columns) for d, dependent, _ in rules)
    for size in range(1, len(names) + 1):
        of_size = list(combinations(names, size))
        unknown = [(some, y, x) for some in of_size for y in some if not follows(y, x := _without(some, y)) and not holds_key(x)]
        if not unknown:
            break
        fewest |= {some: max(fewest[part] for part in combinations(some, size - 1)) for some in of_size}
        # Each value of X has one combination with Y that may stay; every other one costs a row or more.
        wanted = [(some, y, x) for some, y, x in unknown if fewest[some] - distinct[x] <= most]
        # Sets that may determine a further column are counted to know whether they nearly identify rows.
        open_sets = {s for s in of_size if not holds_key(s) and any(y not in s and not follows(y, s) for y in names)}
        sets = sorted({some for some, _, _ in wanted} | open_sets)
        numbers = _values_of_sets(rows, sets).distinct().groupBy("columns").count().collect() if sets else []
        counted = {sets[r["columns"]]: r["count"] for r in numbers}
        distinct |= counted
        fewest |= counted
        near_keys |= {some for some in sets if total - distinct[some] <= most}
        wanted = [(some, y, x) for some, y, x in wanted if distinct[some] - distinct[x] <= most]
        if not wanted:
            continue
        sets = sorted({some for some, _, _ in wanted})
        _values_of_sets(rows, sets).groupBy("columns", "values").agg(F.count("*").alias("n")).write.parquet(f"{folder}/{size}")
        places = [(sets.index(some), some.index(y)) for some, y, _ in wanted]
        split = _left_out(spark.read.parquet(f"{folder}/{size}"), sets, places)
        groups = split.groupBy("columns", "place", "known").agg(F.count("*").alias("values"), (F.sum("n") - F.max("n")).alias("breaks"))
        groups.where("values > 1").drop("values").write.parquet(f"{folder}/{size}-several")
        several = spark.read.parquet(f"{folder}/{size}-several")
        breaks = {(r["columns"], r["place"]): r["breaks"] for r in several.groupBy("columns", "place").agg(F.sum("breaks").alias("breaks")).collect()}
        inexact = []
        for place, (_, y, x) in zip(places, wanted, strict=True):
            if (n := breaks.get(place, 0)) <= most:
                rules.append((x, y, n))
                inexact += [(*place, ",".join(x), y)] if n else []
        if inexact:
            broken.append(_breaking(split, several, inexact))
    found = spark.createDataFrame([(",".join(d), y, n) for d, y, n in rules], "determinant string, dependent string, breaks long")
    schema = "determinant string, dependent string, known array<string>, value string, n long"
    return found, reduce(DataFrame.unionByName, broken, spark.createDataFrame([], schema))


def _without(columns: tuple[str, ...], left_out: str) -> tuple[str, ...]:
    return tuple(c for c in columns if c != left_out)


def _breaking(split: DataFrame, several: DataFrame, rules: list[tuple[int, int, str, str]]) -> DataFrame:
    """The determinants' values that occur with ``several`` values of the dependent column.

    ``rules`` has each rule's set and place in ``split``, its determinant and its dependent column.
    """
    asked = split.sparkSession.createDataFrame(rules, "columns int, place int, determinant string, dependent string")
    own = several.drop("breaks").join(F.broadcast(asked), ["columns", "place"])
    plain = lambda v: F.when(v != "", F.substr(v, F.lit(2)))
    return split.join(own, ["columns", "place", "known"]).select(
        "determinant", "dependent", F.transform("known", plain).alias("known"), plain(F.col("value")).alias("value"), "n"
    )
