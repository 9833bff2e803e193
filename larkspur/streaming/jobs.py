"""Streaming versions of the landed-record reports and of the incremental file load."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from larkspur.functions.dates import parse_date_form
from larkspur.operators.checks import cleansing_checks, run_checks
from larkspur.operators.joins import broadcast_if_small
from larkspur.operators.records import with_known_flag
from larkspur.plans.deliveries import cleanse_parsed
from larkspur.sources.drops import malformed_records, parse_bodies
from larkspur.sources.dictionary import Dictionary

PERSON_ROW_SCHEMA = StructType(
    [
        StructField("person_id", LongType()),
        StructField("name", StringType()),
        StructField("gender", StringType()),
        StructField("birthdate", StringType()),
        StructField("state", StringType()),
        StructField("zipcode", StringType()),
        StructField("bio", StringType()),
        StructField("start_date", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("drop_month", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

ARRIVAL_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("drop_month", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Most landed files taken in one micro-batch.
FILES_PER_BATCH = 1_000


def _landed(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_batch(path: str):
    """A ``foreachBatch`` sink that writes each batch to ``<path>/batch_id=<n>``, replacing it.

    A replayed batch (after a failure) rewrites the same folder, so the sink is idempotent.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return sink


def check_counts_stream(
    spark: SparkSession,
    landing: str,
    dictionary: Dictionary,
    output: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Keep running per-file dirt counts over landed person rows.

    A stateful streaming aggregate keyed by ``source_file``, with the delivery month and arrival
    time that all rows of a file share; its state lives in the
    checkpoint, and each batch's updated totals go to the idempotent sink.  Read the result
    with :func:`read_check_counts`.
    """
    rows = _landed(spark, landing, PERSON_ROW_SCHEMA, files_per_batch)
    flagged = with_known_flag(rows, dictionary)
    parsed = parse_date_form("start_date").getField("date")
    counts = flagged.groupBy("source_file", "drop_month", "received_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.col("_known_code")).alias("unknown_states"),
        F.count_if(F.col("start_date").isNotNull() & parsed.isNull()).alias("invalid_dates"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_overwrite_batch(output))
    _run(writer, checkpoint)


def read_check_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals per file written by :func:`check_counts_stream`."""
    stored = spark.read.parquet(output)
    cols = ["source_file", "drop_month", "received_at", "row_count", "unknown_states", "invalid_dates"]
    latest = stored.groupBy("source_file").agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def dedupe_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Emit each landed record (``source_file``, ``line_no``) once, dropping later repeats.

    The seen keys are streaming state kept in the checkpoint, so a restart still drops
    repeats seen before it.  The Parquet file sink commits each batch exactly once.
    """
    rows = _landed(spark, landing, PERSON_ROW_SCHEMA, files_per_batch)
    unique = rows.dropDuplicates(["source_file", "line_no"])
    writer = unique.writeStream.outputMode("append").format("parquet").option("path", output)
    _run(writer, checkpoint)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table under ``path``, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` wrote under ``path``, or None before the first one."""
    stored = _stored(spark, path)
    return stored.where(F.col("batch_id") < batch_id) if stored else None


def incremental_load_stream(
    spark: SparkSession,
    landing: str,
    dictionary: Dictionary,
    output: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Cleanse each delivered file once, at its earliest arrival, as arrivals stream in.

    Per micro-batch: the earliest arrival of each file name in the batch, minus names already
    loaded by earlier batches, is parsed, cleansed and checked.  Records, records set aside for
    a wrong field count, loaded names and the batch's check report are written under
    ``<output>/{records,malformed,names,checks}/batch_id=<n>``,
    replacing any earlier attempt at the same batch, so a replay after a failure is harmless.
    """
    arrivals = _landed(spark, landing, ARRIVAL_SCHEMA, files_per_batch)
    names_path = f"{output}/names"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earliest = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
        seen = _earlier_batches(session, names_path, batch_id)
        if seen is not None:
            earliest = earliest.join(seen.select("file_name"), "file_name", "left_anti")
        earliest.write.mode("overwrite").parquet(f"{names_path}/batch_id={batch_id}")
        loaded = session.read.parquet(f"{names_path}/batch_id={batch_id}")
        bodies = (
            batch.join(broadcast_if_small(loaded), ["file_name", "arrived_at"], "left_semi")
            .groupBy("file_name")
            .agg(F.any_value(F.struct("drop_month", "body")).alias("_a"))
            .select("file_name", "_a.drop_month", "_a.body")
        )
        parsed_path = f"{output}/parsed/batch_id={batch_id}"
        parse_bodies(bodies, keep=("file_name", "drop_month")).write.mode("overwrite").parquet(parsed_path)
        parsed = session.read.parquet(parsed_path)
        malformed_records(parsed).write.mode("overwrite").parquet(f"{output}/malformed/batch_id={batch_id}")
        cleanse_parsed(parsed, dictionary).write.mode("overwrite").parquet(f"{output}/records/batch_id={batch_id}")
        stored = session.read.parquet(f"{output}/records/batch_id={batch_id}")
        run_checks(stored, {"enriched": cleansing_checks(stored)}).write.mode("overwrite").parquet(
            f"{output}/checks/batch_id={batch_id}"
        )

    writer = arrivals.writeStream.foreachBatch(process)
    _run(writer, checkpoint)


def read_incremental_records(spark: SparkSession, output: str) -> DataFrame:
    """All records loaded by :func:`incremental_load_stream`, without the batch column."""
    return spark.read.parquet(f"{output}/records").drop("batch_id")


def read_incremental_malformed(spark: SparkSession, output: str) -> DataFrame:
    """Records set aside by :func:`incremental_load_stream` for a wrong field count."""
    return spark.read.parquet(f"{output}/malformed").drop("batch_id")


def read_incremental_checks(spark: SparkSession, output: str) -> DataFrame:
    """The per-batch check reports of :func:`incremental_load_stream`."""
    return spark.read.parquet(f"{output}/checks")


def month_close_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Count each delivery month's records as they stream in, and close every month in time.

    A month closes at 00:00 UTC on the first day of the second month after it.  Records received
    by then go to ``<output>/open`` as bare keys, later ones whole and once each to
    ``<output>/late``.  When the stream has seen rows from after a month's close, the month is
    counted.  Whether a record is late depends on itself alone, so the stream keeps no state but
    its progress.  Should rows arrive out of order, a month that gains records is counted again.
    Each batch replaces what an earlier attempt at it wrote.
    """
    rows = _landed(spark, landing, PERSON_ROW_SCHEMA, files_per_batch)
    record = ["source_file", "line_no"]

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        is_late = F.col("received_at") >= month_close("drop_month")
        late = batch.where(is_late).dropDuplicates(record)
        seen = _earlier_batches(session, f"{output}/late", batch_id)
        if seen is not None:
            late = late.join(seen.select(*record), record, "left_anti").select(*batch.columns)
        late.write.mode("overwrite").parquet(f"{output}/late/batch_id={batch_id}")
        in_time = batch.where(~is_late).select("drop_month", *record, "person_id", "received_at")
        in_time.write.mode("overwrite").partitionBy("drop_month").parquet(f"{output}/open/batch_id={batch_id}")
        seen_until = batch.agg(F.max("received_at").cast("double")).first()[0]
        if seen_until is not None:
            close_months(session, output, F.timestamp_seconds(F.lit(seen_until)))

    _run(rows.writeStream.foreachBatch(process), checkpoint)


def month_close(month: str) -> Column:
    """The instant at which a delivery month (``yyyy-MM``) closes."""
    day = F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 2)
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def close_months(spark: SparkSession, output: str, until: Column | None = None) -> None:
    """Count the months that closed by ``until`` (all if it is None) and have records not counted yet."""
    kept = "source_file string, line_no long, person_id long, received_at timestamp, batch_id int, drop_month string"
    records = spark.read.schema(kept).parquet(f"{output}/open")
    months = records.groupBy("drop_month").agg(F.max("batch_id").alias("counted_to"))
    if until is not None:
        months = months.where(month_close("drop_month") <= until)
    counted = _stored(spark, f"{output}/closed")
    if counted is not None:
        months = months.join(F.broadcast(counted.select("drop_month", "counted_to")), ["drop_month", "counted_to"], "left_anti")
    due = records.join(F.broadcast(months), "drop_month")
    once = due.groupBy("drop_month", "counted_to", "person_id", "source_file", "line_no").agg(F.lit(1).alias("n"))
    persons = once.groupBy("drop_month", "counted_to", "person_id").agg(F.count("*").alias("records"))
    counts = persons.groupBy("drop_month", "counted_to").agg(F.sum("records").alias("records"), F.count("*").alias("persons"))
    counts.write.mode("append").parquet(f"{output}/closed")


def read_closed_months(spark: SparkSession, output: str) -> DataFrame:
    """The counts of all closed months: ``drop_month, closes_at, records, persons``."""
    counts = spark.read.parquet(f"{output}/closed").groupBy("drop_month")
    latest = counts.agg(*[F.max_by(c, "counted_to").alias(c) for c in ("records", "persons")])
    return latest.select("drop_month", month_close("drop_month").alias("closes_at"), "records", "persons")


def read_late_records(spark: SparkSession, output: str) -> DataFrame:
    """The records received after their month had closed, each once."""
    return spark.read.schema(PERSON_ROW_SCHEMA).parquet(f"{output}/late").drop("batch_id")
