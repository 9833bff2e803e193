"""Recurring loads: a monthly lake, a current table of persons, a versioned history, and erasure.

Landed rows are split by delivery month once.  A run takes its months as a parameter, reads only
their partitions and replaces only their partitions of the target, so a run costs what its months
hold, a rerun repairs a month, and the order of runs does not matter.  Tables with one row per
person or version are then combined from the monthly partitions in one pass.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from larkspur.operators.cleansing import enrich
from larkspur.operators.history import LATEST_ORDER, latest_records, version_records
from larkspur.operators.joins import broadcast_if_small
from larkspur.operators.records import dedupe_records
from larkspur.plans.people import dictionary, people
from larkspur.sources.drops import PERSON_FIELDS
from larkspur.sources.files import work_area
from larkspur.sources.versions import RUN, Load, add_loads, new_run, read_current, read_versions, remove_rows, replace_parts, seen_until, undo, versions

MONTH = "load_month"
# Rows that one task writes in scheduled runs; their few months often lie in one file each.
ROWS_PER_TASK = 25_000
# Parts of the current person table; a merge writes those again that hold one of its persons.
BUCKETS = 64
_BUCKET = "bucket"
_TASK = "_task"
CHANGE = StructType(
    [
        StructField("is_current", BooleanType()),
        StructField("change", StringType()),
        StructField("changed_columns", ArrayType(StringType())),
    ]
)


class EmptyMonthError(ValueError):
    """A run was asked for a month without input rows; the target is left unchanged."""


def read_months(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """A table partitioned by month; ``columns`` are those of its files."""
    fields = [f for f in columns.fields if f.name != MONTH]
    return spark.read.schema(StructType([*fields, StructField(MONTH, StringType())])).parquet(path)


def split_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Store landed rows in one partition per delivery month and return them.

    The rebalancing gives each month files of a good size: large months are spread over several
    tasks and small ones share one.
    """
    monthly = rows.withColumn(MONTH, F.col("drop_month")).hint("rebalance", F.col(MONTH))
    monthly.write.partitionBy(MONTH).parquet(path)
    return read_months(rows.sparkSession, path, rows.schema)


def delivery_months(landed: DataFrame) -> list[str]:
    """The months that have rows, ascending."""
    return sorted(r[0] for r in landed.select(MONTH).distinct().collect())


def load_months(
    landed: DataFrame, months: Iterable[str], path: str, prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``months`` in the versioned table at ``path`` by ``prepare`` of their rows, in one step.

    ``landed`` comes from :func:`split_by_month`.  Several months load in one job, with the same
    result as one run for each.  A month without rows is refused before anything is written,
    because an empty delivery is more likely a fault than news.  Returns the whole table.
    """
    months = list(months)
    batch = landed.where(F.col(MONTH).isin(months))
    if missing := sorted(set(months) - set(delivery_months(batch))):
        raise EmptyMonthError(f"no input rows for {', '.join(missing)}")
    prepared = prepare(batch)
    replace_parts(prepared, path, MONTH, months)
    return read_current(landed.sparkSession, path, MONTH, prepared.schema)


def _load_all(spark: SparkSession, data_dir: str, path: str, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Load every delivery month, then run the latest one again."""
    landed = split_by_month(people(spark, data_dir), work_area(spark, "landed"))
    months = delivery_months(landed)
    load_months(landed, months, path, prepare)
    return load_months(landed, months[-1:], path, prepare)


def monthly_load(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Cleanse every delivery month into the lake, then rerun the latest; returns the lake's rows."""
    codes = dictionary(spark, data_dir)
    return _load_all(spark, data_dir, lake_path or work_area(spark, "monthly-lake"), lambda rows: enrich(rows, codes))


def people_upsert(spark: SparkSession, data_dir: str, monthly_path: str | None = None) -> DataFrame:
    """One cleansed row per person, the latest delivery winning.

    Each month's partition keeps the latest row of every person in that month, and only rows that
    won their month are cleansed.
    """
    codes = dictionary(spark, data_dir)

    def latest_of_month(rows: DataFrame) -> DataFrame:
        return enrich(latest_records(rows, [MONTH, "person_id"]), codes).hint("rebalance", F.col(MONTH))

    monthly = _load_all(spark, data_dir, monthly_path or work_area(spark, "people-monthly"), latest_of_month)
    return latest_records(monthly).drop(MONTH)


def person_history(spark: SparkSession, data_dir: str, monthly_path: str | None = None) -> DataFrame:
    """Every cleansed record as a version of its person, with the time until which it was valid.

    Repeats of a record have its delivery month, so each month's partition drops its own.
    """
    codes = dictionary(spark, data_dir)

    def records_of_month(rows: DataFrame) -> DataFrame:
        return enrich(dedupe_records(rows), codes).hint("rebalance", F.col(MONTH))

    monthly = _load_all(spark, data_dir, monthly_path or work_area(spark, "history-monthly"), records_of_month)
    return version_records(monthly.drop(MONTH))


def merge_months(landed: DataFrame, months: Iterable[str], path: str, prepare: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the latest record of every person in ``months`` into the person table at ``path``.

    The table is stored in buckets of ``person_id``, and only buckets that hold a person of these
    months are written again, all in one step.  They also keep each month's changes.  Several
    months merge in one job, with the same result as one run for each in ascending order.
    """
    spark, batch = landed.sparkSession, landed.where(F.col(MONTH).isin(list(months)))
    bucket = F.pmod(F.xxhash64("person_id"), F.lit(BUCKETS)).cast("string").alias(_BUCKET)
    news = prepare(latest_records(batch, [MONTH, "person_id"])).select("*", bucket)
    # A new table has no stored rows to look up, so only a later merge reads which buckets its persons are in.
    touched = [r[0] for r in batch.select(bucket).distinct().collect()] if versions(spark, path) else [str(i) for i in range(BUCKETS)]
    stored = StructType([*news.schema.fields, *CHANGE.fields])
    before = read_current(spark, path, _BUCKET, stored).where(F.col(_BUCKET).isin(touched) & F.col("is_current"))
    # The stored row comes first, without a month, and the months follow in order.
    rows = before.withColumn(MONTH, F.lit(None).cast("string")).drop(*CHANGE.names).unionByName(news)
    # Each task takes a stretch of the buckets, so it writes few files; a person's rows stay together.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    within = F.pmod(F.xxhash64(F.lit(1), "person_id"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn(_TASK, F.floor((F.col(_BUCKET).cast("int") + within) * tasks / BUCKETS).cast("int")).repartitionById(tasks, F.col(_TASK))
    in_order = Window.partitionBy(_TASK, "person_id").orderBy(F.col(MONTH).asc_nulls_first())
    age = F.struct(*LATEST_ORDER)
    seen = F.max(age).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    winners = rows.withColumn("_seen", seen).where(F.col("_seen").isNull() | (age > F.col("_seen"))).drop("_seen")
    fields = F.struct(*PERSON_FIELDS)
    last = F.lag(fields).over(in_order)
    differs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_last")[c]), F.lit(c)) for c in PERSON_FIELDS]), lambda c: c.isNotNull())
    change = F.when(F.col(MONTH).isNotNull(), F.when(F.col("_last").isNull(), "new").otherwise("replaced"))
    merged = winners.withColumns({"_last": last, "is_current": F.lead(F.lit(1)).over(in_order).isNull()}).withColumns(
        {"change": change, "changed_columns": F.when(change == "replaced", differs)}
    )
    replace_parts(merged.select(*stored.names), path, _BUCKET, touched)


def person_changes(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """All stored changes of the person table at ``path``, one row per month and person that it changed."""
    stored = StructType([*columns.fields, *CHANGE.fields])
    changes = read_versions(spark, path, _BUCKET, stored).where(F.col("change").isNotNull())
    return changes.select(*[c for c in columns.names if c != MONTH], "change", "changed_columns")


def people_change_feed(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Per delivery month, the persons that are new or changed in the current person table, and how."""
    codes = dictionary(spark, data_dir)
    landed = split_by_month(people(spark, data_dir), work_area(spark, "landed"))
    path, months = table_path or work_area(spark, "person-table"), delivery_months(landed)
    merge_months(landed, months, path, lambda rows: enrich(rows, codes))
    return person_changes(spark, path, enrich(landed, codes).schema)


def _share_among_tasks(rows: DataFrame, written: dict[str, int]) -> DataFrame:
    """Deal the rows of months to tasks that write about ``ROWS_PER_TASK`` rows each.

    ``written`` has the rows to write for each month.  A month keeps to neighbouring tasks, which
    leaves it few files.
    """
    ends = list(accumulate(written.values()))
    if (tasks := math.ceil(ends[-1] / ROWS_PER_TASK)) == 1:
        return rows
    stretches = [(month, (end - n) / ROWS_PER_TASK, n / ROWS_PER_TASK) for (month, n), end in zip(written.items(), ends, strict=True)]
    known = rows.sparkSession.createDataFrame(stretches, f"{MONTH} string, _start double, _length double")
    task = F.floor(F.col("_start") + F.col("_length") * F.rand(0)).cast("int")
    return rows.join(F.broadcast(known), MONTH).repartitionById(tasks, task).drop("_start", "_length")


def catch_up(
    landed: DataFrame, run_at: dt.datetime | Iterable[dt.datetime], path: str, prepare: Callable[[DataFrame], DataFrame]
) -> list[tuple[dt.datetime, str, int, int]]:
    """The scheduled run at ``run_at``: load every month with rows received since the run before.

    The lake's log keeps the time until which a load has seen its input, in the same step that
    makes the load current.  A run that is repeated therefore finds nothing new, and one after a
    missed or stopped run does that one's work too.  Returns, for each month loaded, the time of
    the run, the month, its new rows and its rows in the lake.  ``run_at`` needs a time zone.

    Several runs are made in one job, with the same loads as one run after the other.  Each row is
    read and prepared once for all of them, so ``prepare`` must treat every row by itself and keep
    ``received_at``.
    """
    spark, runs = landed.sparkSession, [run_at] if isinstance(run_at, dt.datetime) else sorted(run_at)
    before, until = seen_until(spark, path), [int(at.timestamp()) for at in runs]
    # The first run that sees a row; a row that none of them sees has none.
    first = F.coalesce(*[F.when(F.col("received_at") < F.timestamp_seconds(F.lit(end)), i) for i, end in enumerate(until)], F.lit(None).cast("int"))
    is_new = F.lit(True) if before is None else F.col("received_at") >= F.timestamp_seconds(F.lit(before))
    counts = landed.select(MONTH, first.alias("first"), is_new.alias("is_new")).where("first is not null")
    found = counts.groupBy(MONTH, "first").agg(F.count_if("is_new").alias("new_rows"), F.count("*").alias("row_count")).collect()
    in_lake, loaded = Counter(), []
    for r in sorted(found, key=lambda r: (r["first"], r[MONTH])):
        in_lake[r[MONTH]] += r["row_count"]
        if r["new_rows"]:
            loaded.append((r["first"], r[MONTH], r["new_rows"], in_lake[r[MONTH]]))
    if loaded:
        written = Counter()
        for _, month, _, row_count in loaded:
            written[month] += row_count
        loads = {i: Load(new_run(), [month for n, month, *_ in loaded if n == i], until[i]) for i, *_ in loaded}
        batch = landed.where(F.col(MONTH).isin(list(written)) & (F.col("received_at") < F.timestamp_seconds(F.lit(until[max(loads)]))))
        taken = spark.createDataFrame([(month, loads[i].run, until[i]) for i, month, *_ in loaded], f"{MONTH} string, {RUN} string, _until long")
        prepared = prepare(_share_among_tasks(batch, written)).join(F.broadcast(taken), MONTH)
        rows = prepared.where("received_at < timestamp_seconds(_until)").drop("_until")
        add_loads(rows, path, MONTH, loads.values())
    return [(runs[i], *about) for i, *about in loaded]


def catch_up_months(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """All monthly runs, at 00:00 UTC on the first of a month, until every landed row is in the lake.

    Months in which nothing was received need no run.
    """
    codes = dictionary(spark, data_dir)
    landed = split_by_month(people(spark, data_dir), work_area(spark, "landed"))
    path = lake_path or work_area(spark, "catch-up-lake")
    # The UTC day, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    starts = sorted(r[0] for r in landed.select(F.add_months(F.trunc(day, "month"), 1)).distinct().collect())
    runs = [dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc) for d in starts]
    loaded = catch_up(landed, runs, path, lambda rows: enrich(rows, codes))
    return spark.createDataFrame(loaded, "run_at timestamp, load_month string, new_rows long, row_count long")


def undo_month(spark: SparkSession, path: str, month: str, columns: StructType) -> DataFrame:
    """Return readers to the load before a month's current one, and list all loads of the lake.

    Fails, changing nothing, if the month has no other load.  Returns ``load_month, load_no,
    row_count, named_states`` (rows with a state) and ``is_current`` for every complete load.
    """
    undo(spark, path, month)
    rows = read_versions(spark, path, MONTH, columns)
    return rows.groupBy(MONTH, F.col("version").alias("load_no")).agg(
        F.count("*").alias("row_count"), F.count("state").alias("named_states"), F.bool_or(F.col("version_state") == "current").alias("is_current")
    )


def erase_persons(lake: DataFrame, path: str, requests: DataFrame, key: str = "person_id") -> DataFrame:
    """Remove every row of the requested persons from the monthly lake at ``path``, earlier loads included.

    ``lake`` is the lake's table and ``requests`` holds ids in its column ``key``; repeated and
    unknown ids do no harm.  Only months that hold a requested person are written again.  Readers
    see each month whole at any time, and a run that stops half-way is put right by running it again.
    """
    spark = lake.sparkSession
    wanted = broadcast_if_small(requests.select(key).distinct())
    remove_rows(spark, path, MONTH, lake.schema, wanted, key, work_area(spark, "kept"))
    return read_current(spark, path, MONTH, lake.schema)
