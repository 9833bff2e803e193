"""Jobs over the registrations of persons at offices, alone and together with the monthly deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_date_form
from larkspur.functions.text import normalize_text
from larkspur.operators import column_rules as rules
from larkspur.operators.cleansing import swap_codes
from larkspur.operators.history import versions_as_of
from larkspur.operators.records import link_persons
from larkspur.plans.loads import person_history
from larkspur.plans.people import dictionary, people
from larkspur.sources.files import work_area
from larkspur.sources.tables import REGISTRATIONS, read_table


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registration once."""
    return read_table(spark, data_dir, REGISTRATIONS).dropDuplicates(["registration_id"])


def registrations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registration with what the deliveries said about the person at that time."""
    path = work_area(spark, "as-of")
    known = ["person_id", "version", "received_at", "source_file", "line_no", "state", "start_date"]
    person_history(spark, data_dir).select(*known).write.parquet(f"{path}/versions")
    registrations(spark, data_dir).select("registration_id", "person_id", "registered_at").write.parquet(f"{path}/registrations")
    versions, events = (spark.read.parquet(f"{path}/{name}") for name in ("versions", "registrations"))
    in_force = versions_as_of(versions, events.withColumnRenamed("registration_id", "event_id"), "registered_at")
    said = versions.select(
        "person_id", "version", F.col("received_at").alias("known_since"), F.col("state").alias("known_state"), F.col("start_date").alias("known_start_date")
    )
    asked = events.join(in_force.withColumnRenamed("event_id", "registration_id"), "registration_id")
    return asked.withColumn("version", F.when(F.col("version") > 0, F.col("version"))).join(said, ["person_id", "version"], "left").select(
        "registration_id", "person_id", "registered_at", "version", "known_since", "known_state", "known_start_date"
    )


def column_rules(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Columns of the registrations that nearly determine another; what breaks a rule goes to ``<path>/broken``."""
    path = path or work_area(spark, "column-rules")
    found, broken = rules.column_rules(registrations(spark, data_dir).drop("registration_id"), path)
    broken.write.parquet(f"{path}/broken")
    return found


def golden_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per human, from deliveries and registrations, whatever ids they came under.

    Ids belong together as :func:`larkspur.operators.records.link_persons` says.  Name, birthdate
    and state are each the latest value that says something; of equally late ones the smallest counts.
    """
    codes = dictionary(spark, data_dir)
    fields = ("person_id", "name", "birthdate", "state")
    landed = people(spark, data_dir).select(*fields, F.col("received_at").alias("seen_at"))
    registered = read_table(spark, data_dir, REGISTRATIONS).select(*fields, F.col("registered_at").alias("seen_at"))
    records = landed.unionByName(registered)
    identities = link_persons(records, work_area(spark, "golden")).select("person_id", "identity_id")
    cleansed = swap_codes(records, codes).select(
        "person_id", "seen_at", normalize_text("name").alias("name"), parse_date_form("birthdate").getField("date").alias("born"), "state"
    )
    # Each id's candidates are found first, so an id with many records costs no more than others.
    values = {"name": F.when(F.col("name") != "", F.col("name")), "born": F.col("born"), "state": F.when(F.col("state") != "", F.col("state"))}
    per_id = cleansed.groupBy("person_id").agg(
        F.max("seen_at").alias("last_seen"), *[_latest(F.col("seen_at"), value).alias(name) for name, value in values.items()]
    )
    merged = per_id.join(identities, "person_id").groupBy("identity_id")
    chosen = merged.agg(
        F.array_sort(F.collect_list("person_id")).alias("person_ids"),
        *[F.min(name)["value"].alias(name) for name in values],
        F.max("last_seen").alias("last_seen"),
    )
    return chosen.select("identity_id", "person_ids", "name", "born", "state", "last_seen")


def _latest(at, value):
    """The latest value that isn't NULL and how long before the year 10000 it was seen; the least such pair is the latest."""
    age = F.lit(253_402_300_800_000_000) - F.unix_micros(at)
    return F.min(F.when(value.isNotNull(), F.struct(age.alias("age"), value.alias("value"))))
