"""Jobs that write tables and read them back: sinks, save modes, checked and split publishing.

Every job writes into a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``)
unless given a target, and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from larkspur.operators.checks import ChecksFailed, cleansing_checks, run_checks
from larkspur.operators.cleansing import enrich
from larkspur.operators.joins import broadcast_if_small
from larkspur.operators.records import RECORD_KEY, quarantine_reasons
from larkspur.plans.people import dictionary, people
from larkspur.sources.files import publish, read_csv, work_area, write_csv, write_parquet
from larkspur.sources.versions import read_current, replace_parts

QUARANTINE = StructType(
    [
        StructField("person_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("state", StringType()),
        StructField("start_date", StringType()),
        StructField("reasons", ArrayType(StringType())),
    ]
)


def csv_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Landed records written as a headed CSV folder and read back losslessly."""
    df = people(spark, data_dir)
    path = write_csv(df, target or work_area(spark, "csv-sink"))
    return read_csv(spark, path, schema=df.schema)


def parquet_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Cleansed records written as Snappy Parquet and read back."""
    df = enrich(people(spark, data_dir), dictionary(spark, data_dir))
    path = write_parquet(df, target or work_area(spark, "parquet-sink"))
    return spark.read.parquet(path)


def publish_both(spark: SparkSession, data_dir: str, base_uri: str | None = None, name: str = "enriched") -> DataFrame:
    """Cleansed records published as ``<name>.csv`` and ``<name>.snappy.parquet`` from one computation."""
    df = enrich(people(spark, data_dir), dictionary(spark, data_dir))
    paths = publish(df, base_uri or work_area(spark, "publish"), name)
    return spark.read.parquet(paths["parquet"])


def object_store_publish(spark: SparkSession, data_dir: str, bucket_uri: str | None = None, name: str = "enriched") -> DataFrame:
    """Cleansed records published under a bucket URI (any Hadoop file system, e.g. ``s3a://``)."""
    if bucket_uri is None:
        local = work_area(spark, "bucket")
        bucket_uri = local if "://" in local else f"file://{local}"
    return publish_both(spark, data_dir, bucket_uri, name)


def save_mode(
    spark: SparkSession, data_dir: str, target: str | None = None, month_a: str | None = None, month_b: str | None = None
) -> DataFrame:
    """Show the save modes on one target: create, replace with overwrite, refuse by default.

    Writes month A in the default mode, replaces it with month B in overwrite mode, then tries
    month A again in the default mode, which must fail and leave month B in place.
    """
    df = people(spark, data_dir)
    if month_a is None or month_b is None:
        bounds = df.agg(F.min("drop_month"), F.max("drop_month")).first()
        month_a, month_b = month_a or bounds[0], month_b or bounds[1]
    path = target or work_area(spark, "save-mode")
    write_parquet(df.where(F.col("drop_month") == month_a), path)
    write_parquet(df.where(F.col("drop_month") == month_b), path, mode="overwrite")
    try:
        write_parquet(df.where(F.col("drop_month") == month_a), path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"writing over {path} in the default mode should have failed")
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class PublishResult:
    report: DataFrame
    published: bool
    paths: dict


def publish_if_clean(
    df: DataFrame, base_uri: str, name: str = "enriched", on_failure: str = "raise"
) -> PublishResult:
    """Run the four checks on cleansed rows, then publish only if every one passes.

    The checks' single aggregate reads only the columns that it needs, and the rows are cleansed
    again for publishing, so nothing is written or cached before the verdict.  When a check
    fails nothing is written; with ``on_failure='raise'`` the job raises :class:`ChecksFailed`
    (which carries the report), with ``'report'`` it returns the report and ``published=False``.
    """
    rows = run_checks(df, {"enriched": cleansing_checks(df)}, verdict=False).collect()
    report = df.sparkSession.createDataFrame(
        [(r["check_name"], r["violations"], r["passed"]) for r in rows],
        "check_name string, violations bigint, passed boolean",
    )
    if all(r["passed"] for r in rows):
        return PublishResult(report, True, publish(df, base_uri, name))
    if on_failure == "raise":
        raise ChecksFailed(rows)
    return PublishResult(report, False, {})


def checked_publish(spark: SparkSession, data_dir: str, base_uri: str | None = None) -> DataFrame:
    """Cleanse, check, and publish only when all four checks pass; returns the check report."""
    df = enrich(people(spark, data_dir), dictionary(spark, data_dir))
    result = publish_if_clean(df, base_uri or work_area(spark, "checked"), on_failure="raise")
    return result.report


_WHOLE = "part"


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The current quarantine table of a path."""
    return read_current(spark, path, _WHOLE, QUARANTINE).drop(_WHOLE)


def _replace_quarantine(rows: DataFrame, path: str) -> None:
    replace_parts(rows.select(*QUARANTINE.names).withColumn(_WHOLE, F.lit("all")), path, _WHOLE, ["all"])


def split_quarantine(df: DataFrame, dictionary_, quarantine_path: str, clean_path: str, mode: str = "errorifexists") -> dict:
    """Write rows with an unknown state or an invalid start date to a quarantine table, with
    their reasons, and cleanse the other rows into the clean table.

    The quarantine table has a few narrow columns, so it is written by a narrow scan of its own.
    It keeps its earlier versions and is read by :func:`read_quarantine`.
    """
    tagged = quarantine_reasons(df, dictionary_)
    good = enrich(tagged.where(F.size("reasons") == 0).drop("reasons"), dictionary_)
    write_parquet(good, clean_path, mode)
    _replace_quarantine(tagged.where(F.size("reasons") > 0), quarantine_path)
    return {"quarantine": quarantine_path, "clean": clean_path}


def quarantine_bad_rows(spark: SparkSession, data_dir: str, base_uri: str | None = None) -> DataFrame:
    """Records set aside for an unknown state code or an invalid start date, with the reasons."""
    base = base_uri or work_area(spark, "quarantine")
    paths = split_quarantine(
        people(spark, data_dir), dictionary(spark, data_dir), f"{base}/quarantine", f"{base}/clean"
    )
    return read_quarantine(spark, paths["quarantine"])


def release_quarantine(landed: DataFrame, dictionary_, quarantine_path: str, clean_path: str) -> DataFrame:
    """Judge quarantined rows again by a newer dictionary and move those now clean to the clean table.

    The quarantine names records; their full rows come from ``landed``.  The released rows are
    added first, and then a new version of the quarantine table replaces the old one in one step.
    A run that stopped in between is put right by running it again: records that the clean table
    already holds are not added twice.  Returns the released rows, cleansed.
    """
    spark = landed.sparkSession
    staged = work_area(spark, "release")
    write_parquet(quarantine_reasons(read_quarantine(spark, quarantine_path).drop("reasons"), dictionary_), f"{staged}/judged")
    judged = spark.read.parquet(f"{staged}/judged")
    free = judged.where(F.size("reasons") == 0).select(*RECORD_KEY).distinct()
    new = free.join(spark.read.parquet(clean_path).select(*RECORD_KEY), list(RECORD_KEY), "left_anti")
    rows = landed.join(broadcast_if_small(new), list(RECORD_KEY), "left_semi").select(*landed.columns)
    released = enrich(rows, dictionary_)
    write_parquet(released, f"{staged}/released")
    write_parquet(spark.read.parquet(f"{staged}/released"), clean_path, mode="append")
    _replace_quarantine(judged.where(F.size("reasons") > 0), quarantine_path)
    return spark.read.parquet(f"{staged}/released")
