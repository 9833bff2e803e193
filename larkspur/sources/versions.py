"""Tables whose parts (such as months) are replaced in one step, with earlier versions kept.

Every load writes new files of its own.  One small log file, written last, makes them current for
all parts of the load at once.  So wherever a load stops, readers see the whole old version or the
whole new one; files of loads that never reached the log are not read.  A table has one writer at
a time.

Layout: ``<path>/data/<part>=.../run=.../`` holds the rows and ``<path>/log`` the steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larkspur.operators.joins import broadcast_if_small

_STEP = "step long, action string, part string, run string, filled boolean, seen_until long"
RUN = "run"


class OnlyVersionError(ValueError):
    """A part's only version was to be undone; the table is left unchanged."""


class Load(NamedTuple):
    """New versions of ``parts``, whose rows have ``run`` in the column of that name.

    ``seen_until`` may record how much of the input the load has seen.
    """

    run: str
    parts: list[str]
    seen_until: int | None = None


class Version(NamedTuple):
    """One complete load of a part; ``state`` is current, replaced, undone or dropped."""

    part: str
    number: int
    run: str
    filled: bool
    state: str


def _steps(spark: SparkSession, path: str) -> list:
    try:
        return sorted(spark.read.schema(_STEP).parquet(f"{path}/log").collect(), key=lambda s: (s["step"], s["part"]))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _record(spark: SparkSession, path: str, *steps: Iterable[tuple]) -> None:
    """Add steps to the log, in order; they take effect together when their one file appears."""
    number = max((s["step"] for s in _steps(spark, path)), default=0) + 1
    rows = [(n, *about) for n, step in enumerate(steps, number) for about in step]
    spark.createDataFrame(rows, _STEP).coalesce(1).write.mode("append").parquet(f"{path}/log")


def versions(spark: SparkSession, path: str) -> list[Version]:
    """Every complete load of every part, in order; numbers start at 1 for each part."""
    parts: dict[str, dict[str, list]] = {}
    for step in _steps(spark, path):
        runs = parts.setdefault(step["part"], {})
        if step["action"] == "add":
            runs[step["run"]] = [step["filled"], "replaced"]
        else:
            runs[step["run"]][1] = "undone" if step["action"] == "undo" else "dropped"
    found = []
    for part, runs in sorted(parts.items()):
        readable = [run for run, (_, state) in runs.items() if state == "replaced"]
        runs[readable[-1]][1] = "current"
        found += [Version(part, n, run, *about) for n, (run, about) in enumerate(runs.items(), 1)]
    return found


def seen_until(spark: SparkSession, path: str) -> int | None:
    """The latest time, in seconds since 1970, until which a load was said to have seen its input."""
    return max((s["seen_until"] for s in _steps(spark, path) if s["seen_until"]), default=None)


def replace_parts(rows: DataFrame, path: str, part: str, parts: Iterable[str], seen_until: int | None = None) -> None:
    """Make ``rows`` the current version of ``parts``; one without rows becomes empty.

    ``part`` names the column that holds the part of a row; ``parts`` has all of its values.
    ``seen_until`` may record how much of the input the load has seen.
    """
    load = Load(new_run(), list(parts), seen_until)
    add_loads(rows.withColumn(RUN, F.lit(load.run)), path, part, [load])


def new_run() -> str:
    """A name for a load that no other load has."""
    return uuid.uuid4().hex[:12]


def add_loads(rows: DataFrame, path: str, part: str, loads: Iterable[Load]) -> None:
    """Write several loads in one job; they take effect together, as if made one after the other.

    ``rows`` has those of all loads, and its column ``run`` tells them apart.
    """
    # The parts are noted while they are written, so a load's cost doesn't grow with the loads before it.
    seen, place = Observation(), F.concat(RUN, F.lit("/"), F.col(part).cast("string"))
    rows.observe(seen, F.collect_set(place).alias("places")).write.mode("append").partitionBy(part, RUN).parquet(f"{path}/data")
    written = set(seen.get["places"])
    steps = [[("add", p, x.run, f"{x.run}/{p}" in written, x.seen_until) for p in sorted(x.parts)] for x in loads]
    _record(rows.sparkSession, path, *steps)


def _read(spark: SparkSession, path: str, part: str, columns: StructType, places: Iterable[str] = ("",)) -> DataFrame:
    fields = [f for f in columns.fields if f.name not in (part, RUN)]
    schema = StructType([*fields, StructField(part, StringType()), StructField(RUN, StringType())])
    places = [f"{path}/data{p}" for p in places]
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*places) if places else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, path: str, part: str, columns: StructType) -> DataFrame:
    """The current version of every part; ``columns`` are those of the table."""
    current = [v for v in versions(spark, path) if v.state == "current" and v.filled]
    return _read(spark, path, part, columns, [f"/{part}={v.part}/{RUN}={v.run}" for v in current]).drop(RUN)


def read_versions(spark: SparkSession, path: str, part: str, columns: StructType) -> DataFrame:
    """The rows of all complete loads, with ``version`` and ``version_state``."""
    known = spark.createDataFrame([(v.part, v.run, v.number, v.state) for v in versions(spark, path)], f"{part} string, {RUN} string, version int, version_state string")
    return _read(spark, path, part, columns).join(broadcast_if_small(known), [part, RUN]).drop(RUN)


def undo(spark: SparkSession, path: str, part: str) -> None:
    """Return readers of a part to the version before the current one, in one step."""
    known = [v for v in versions(spark, path) if v.part == part]
    if sum(v.state in ("current", "replaced") for v in known) < 2:
        raise OnlyVersionError(f"{part} has no earlier version to return to")
    _record(spark, path, [("undo", v.part, v.run, v.filled, None) for v in known if v.state == "current"])


def remove_rows(spark: SparkSession, path: str, part: str, columns: StructType, unwanted: DataFrame, key: str, work_dir: str) -> None:
    """Remove all rows whose ``key`` is in ``unwanted`` from every file of the table.

    First new versions without these rows become current.  Earlier versions that hold any are
    then dropped from the log, after which nothing reads their files, and written over by what
    else they hold.  A run that stopped is put right by running it again.  ``work_dir`` is a new
    folder for copies.
    """
    stored = _read(spark, path, part, columns)
    holding = stored.join(unwanted, key, "left_semi").select(part, RUN).distinct().collect()
    if not holding:
        return
    held = [f"/{part}={p}/{RUN}={r}" for p, r in holding]
    _read(spark, path, part, columns, held).join(unwanted, key, "left_anti").write.partitionBy(part, RUN).parquet(f"{work_dir}/data")
    known = {(v.part, v.run): v for v in versions(spark, path)}
    kept = _read(spark, work_dir, part, columns)
    if current := [pair for pair in map(tuple, holding) if pair in known and known[pair].state == "current"]:
        places = {(p, r) for p, r in map(tuple, kept.select(part, RUN).distinct().collect())}
        rows = _read(spark, work_dir, part, columns, [f"/{part}={p}/{RUN}={r}" for p, r in current if (p, r) in places])
        replace_parts(rows.drop(RUN), path, part, [p for p, _ in current])
    if old := [known[pair] for pair in map(tuple, holding) if pair in known and known[pair].state != "dropped"]:
        _record(spark, path, [("drop", v.part, v.run, v.filled, None) for v in old])
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part, RUN).parquet(f"{path}/data")
    left = {tuple(r) for r in kept.select(part, RUN).distinct().collect()}
    for p, r in set(map(tuple, holding)) - left:
        nothing = kept.limit(0).drop(part)
        nothing.write.mode("overwrite").partitionBy(RUN).parquet(f"{path}/data/{part}={p}/{RUN}={r}")
