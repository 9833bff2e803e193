"""Jobs over delivered CSV files (``csv_drops``): parsing, inventory and re-sends.

Each arrival row holds a whole file body.  Parsing happens inside the row (see
:mod:`larkspur.sources.drops`), so the work spreads over bodies; the only shuffle picks each
file's latest arrival and aggregates before moving a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.cleansing import enrich
from larkspur.operators.profile import infer_types
from larkspur.plans.people import dictionary, people
from larkspur.plans.publishing import publish_if_clean
from larkspur.sources import drops as dr
from larkspur.sources.dictionary import load_dictionary
from larkspur.sources.files import read_csv, work_area, write_parquet
from larkspur.sources.split_csv import parse_files
from larkspur.sources.tables import CSV_DROPS, read_table

OUTPUT_COLUMNS = (
    "file_name",
    "record_no",
    "name",
    "gender",
    "birthdate",
    "state",
    "zipcode",
    "bio",
    "start_date",
    "start_date_description",
    "sd",
    "drop_month",
)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_DROPS)


def _latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = dr.latest_arrivals(deliveries(spark, data_dir))
    return dr.parse_bodies(latest, keep=("file_name", "drop_month"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest file bodies read one physical line per record, as a line-mode CSV reader would."""
    latest = dr.latest_arrivals(deliveries(spark, data_dir))
    return dr.parse_lines(latest, keep=("file_name",))


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest file bodies parsed into one row per record, quoted line breaks kept.

    Fields are matched by each file's own header; records with a wrong field count are set
    aside (see :func:`csv_malformed_records`).
    """
    parsed = _latest_records(spark, data_dir)
    return parsed.where("well_formed").select("file_name", "record_no", *dr.PERSON_FIELDS)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest file bodies parsed, with a type inferred for each field from its values."""
    return infer_types(csv_scan_multiline(spark, data_dir), list(dr.PERSON_FIELDS))


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the latest file bodies whose field count differs from the header's."""
    return dr.malformed_records(_latest_records(spark, data_dir))


def csv_drop_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct arrival: line ends, header shape, records and malformed records.

    Computed per row first, so identical repeats are collapsed on the small result, not by
    shuffling bodies.
    """
    inventory = dr.body_inventory(deliveries(spark, data_dir))
    return inventory.dropDuplicates(["file_name", "arrived_at"])


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, and whether a later copy changed."""
    return dr.resent_files(deliveries(spark, data_dir))


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that a re-sent file adds or removes against its previous arrival."""
    return dr.resend_changes(deliveries(spark, data_dir))


def cleanse_parsed(parsed: DataFrame, dictionary_) -> DataFrame:
    """Cleanse the well-formed records of parsed bodies (malformed ones are left out)."""
    good = parsed.where("well_formed").select("file_name", "record_no", *dr.PERSON_FIELDS, "drop_month")
    return enrich(good, dictionary_).select(*OUTPUT_COLUMNS)


def cleanse_bodies(bodies: DataFrame, dictionary_) -> DataFrame:
    """Parse delivered bodies, set malformed records aside and cleanse the rest."""
    return cleanse_parsed(dr.parse_bodies(bodies, keep=("file_name", "drop_month")), dictionary_)


def enrich_csv_to_lake(spark: SparkSession, data_dir: str, base_uri: str | None = None, name: str = "enriched") -> DataFrame:
    """The end-to-end job: parse the latest file bodies, cleanse, check, publish.

    The bodies are parsed once, into a table in the shared folder.  The four checks run in one
    aggregate over the cleansed rows, and only when all pass are the rows published as ``<name>.snappy.parquet`` and ``<name>.csv``, with the records set aside
    for a wrong field count in ``<name>_set_aside.snappy.parquet``.  Returns the published
    Parquet rows.
    """
    latest = dr.latest_arrivals(deliveries(spark, data_dir))
    records = work_area(spark, "parsed")
    dr.parse_bodies(latest, keep=("file_name", "drop_month")).write.parquet(records)
    parsed = spark.read.parquet(records)
    cleansed = cleanse_parsed(parsed, dictionary(spark, data_dir))
    base = (base_uri or work_area(spark, "lake")).rstrip("/")
    result = publish_if_clean(cleansed, base, name, on_failure="raise")
    write_parquet(dr.malformed_records(parsed), f"{base}/{name}_set_aside.snappy.parquet")
    return spark.read.parquet(result.paths["parquet"])


def enrich_files(spark: SparkSession, input_path: str, dictionary_path: str, target: str) -> DataFrame:
    """Cleanse CSV files and publish them as ``<target>.snappy.parquet`` and ``<target>.csv``.

    ``input_path`` is a file or a folder with subfolders, ``dictionary_path`` a headed CSV file
    of codes and names.  Each file is parsed by its own header, and large files are read by many
    tasks.  Records with a wrong field count go to ``<target>_set_aside.snappy.parquet``.  Nothing is
    published when a check fails.  Returns the published Parquet rows.
    """
    codes = load_dictionary(read_csv(spark, dictionary_path))
    records = work_area(spark, "parsed")
    parse_files(spark, input_path).write.parquet(records)
    parsed = spark.read.parquet(records)
    cleansed = enrich(parsed.where("well_formed").select(*dr.PERSON_FIELDS), codes)
    base, _, name = target.rpartition("/")
    result = publish_if_clean(cleansed, base or ".", name)
    write_parquet(dr.malformed_records(parsed), f"{target}_set_aside.snappy.parquet")
    return spark.read.parquet(result.paths["parquet"])


def large_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed records of one large CSV file, whose reading is divided among many tasks."""
    return parse_files(spark, path).where("well_formed").select("record_no", *dr.PERSON_FIELDS)


def month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month: landed person rows and records against the records parsed from
    that month's delivered files (latest arrivals), with the records set aside.

    Both sides are reduced to one row per month before a full outer join, so a month missing
    on either side still shows, with zeros.
    """
    landed = people(spark, data_dir).groupBy("drop_month").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("source_file", "line_no").alias("landed_records"),
    )
    parsed = _latest_records(spark, data_dir)
    delivered = parsed.groupBy("drop_month").agg(
        F.count_if("well_formed").alias("delivered_records"),
        F.count_if(~F.col("well_formed")).alias("set_aside"),
    )
    joined = landed.join(delivered, "drop_month", "full")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    out = joined.select(
        "drop_month", zero("landed_rows"), zero("landed_records"), zero("delivered_records"), zero("set_aside")
    )
    return out.withColumn("record_gap", F.col("delivered_records") - F.col("landed_records"))
