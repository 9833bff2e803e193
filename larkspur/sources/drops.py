"""Delivered CSV files held as whole bodies in a table of arrivals.

Each arrival row carries ``file_name``, ``drop_month``, ``arrived_at`` and the raw ``body``.
Bodies are parsed inside their own row with the expressions of
:mod:`larkspur.functions.csv_text`; the only shuffles are the ones that pick arrivals, and
they aggregate before moving bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.csv_text import parse_fields, split_fields, split_lines, split_records
from larkspur.operators.joins import BROADCAST_KEY_LIMIT, broadcast_if_small

# The source fields of a delivered person file, in their documented header order.
PERSON_FIELDS = ("name", "gender", "birthdate", "state", "zipcode", "bio", "start_date")


def _pick_arrivals(drops: DataFrame, pick, carry) -> DataFrame:
    """One row per ``file_name``: the arrival chosen by ``pick`` over its ``arrived_at`` values.

    The choice is made on the narrow key columns only (a hash aggregate), and the bodies are
    then kept by a join to the chosen keys, broadcast when their measured number allows, so
    bodies are neither sorted nor shuffled.  One small aggregate measures the chosen keys;
    only when some chosen arrival came as identical copies do those files go through a
    deduplication, in a second branch.
    """
    per_arrival = drops.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("_copies"))
    chosen = per_arrival.groupBy("file_name").agg(pick("arrived_at").alias("_chosen_at"))
    keys = per_arrival.join(
        chosen,
        (per_arrival["file_name"] == chosen["file_name"]) & (F.col("arrived_at") == F.col("_chosen_at")),
        "left_semi",
    )
    stats = keys.agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("_copies") > 1).alias("repeated")
    ).first()
    side = F.broadcast(keys) if stats["files"] <= BROADCAST_KEY_LIMIT else keys
    picked = drops.join(side, ["file_name", "arrived_at"])
    fields = ["file_name", "arrived_at", *carry, "body"]
    if not stats["repeated"]:
        return picked.select(*fields)
    single = picked.where(F.col("_copies") == 1).select(*fields)
    repeated = picked.where(F.col("_copies") > 1).select(*fields).dropDuplicates(["file_name", "arrived_at"])
    return single.unionByName(repeated)


def latest_arrivals(drops: DataFrame, carry=("drop_month",)) -> DataFrame:
    """One row per ``file_name``: its latest arrival, with ``arrived_at``, ``carry`` and ``body``."""
    return _pick_arrivals(drops, F.max, carry)


def earliest_arrivals(drops: DataFrame, carry=("drop_month",)) -> DataFrame:
    """One row per ``file_name``: its earliest arrival (later re-sends are ignored)."""
    return _pick_arrivals(drops, F.min, carry)


def _field_by_name(header: Column, fields: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def parse_bodies(
    bodies: DataFrame,
    keep=("file_name",),
    columns=PERSON_FIELDS,
    body: str = "body",
) -> DataFrame:
    """One row per record after the header of every body.

    Output: ``keep`` columns, ``record_no`` (1-based among the file's records after the header,
    malformed ones included), ``field_count``, ``header_count``, ``well_formed`` and one string
    column per name in ``columns``, taken from the field under that name in the file's own
    header (so columns may come in any order).  Fields of a malformed record (field count not
    equal to the header's) are NULL.  A header-only file yields no row.
    """
    return _placed_fields(bodies, split_records(body), keep, columns, "record_no", strict=True)


def _placed_fields(bodies: DataFrame, records: Column, keep, columns, number: str, strict: bool) -> DataFrame:
    """One row per record after the first, with its fields placed by the first record's names.

    Fields are parsed in the body's own row, before records become rows, so that a later filter
    on the records cannot make Spark parse them again.  With ``strict`` the fields of a record
    whose field count differs from the header's are NULL.
    """
    parsed = bodies.select(*keep, F.transform(records, parse_fields).alias("_parsed"))
    rows = parsed.select(
        *keep,
        F.try_element_at("_parsed", F.lit(1)).alias("_header"),
        F.posexplode(F.slice("_parsed", 2, F.greatest(F.size("_parsed") - 1, F.lit(0)))).alias("_pos", "_fields"),
    )
    return place_fields(rows.withColumn(number, (F.col("_pos") + 1).cast("bigint")), keep, columns, number, strict)


def place_fields(rows: DataFrame, keep, columns, number: str, strict: bool = True) -> DataFrame:
    """Records with their ``_fields`` placed under the names of their file's ``_header``."""
    well_formed = F.size("_fields") == F.size("_header")
    values = [_field_by_name(F.col("_header"), F.col("_fields"), c) for c in columns]
    return rows.select(
        *keep,
        number,
        F.size("_fields").alias("field_count"),
        F.size("_header").alias("header_count"),
        *([well_formed.alias("well_formed")] if strict else []),
        *[(F.when(well_formed, v) if strict else v).alias(c) for v, c in zip(values, columns, strict=True)],
    )


def parse_lines(bodies: DataFrame, keep=("file_name",), columns=PERSON_FIELDS, body: str = "body") -> DataFrame:
    """One row per physical line after the first, as a line-by-line CSV reader sees a file.

    Quotes are honoured within a line only, so a quoted value that spans lines is cut into
    several short, malformed records; this is the reading that multi-line parsing corrects.
    Output: ``keep``, ``line_no`` (1-based after the header), ``field_count``, ``header_count``
    and the named columns, matched by the first line's names.  A short line keeps the fields it
    has and the rest are NULL; the surplus fields of a long one are dropped.
    """
    return _placed_fields(bodies, split_lines(body), keep, columns, "line_no", strict=False)


def malformed_records(parsed: DataFrame, keep=("file_name",)) -> DataFrame:
    """Records whose field count differs from their file's header, to be set aside."""
    return parsed.where(~F.col("well_formed")).select(
        *keep,
        "record_no",
        F.col("field_count").cast("int").alias("field_count"),
        F.col("header_count").cast("int").alias("header_count"),
    )


def body_inventory(drops: DataFrame, expected=PERSON_FIELDS) -> DataFrame:
    """Per arrival row: line ends, header shape, record and malformed counts.

    Everything is computed inside the row with array functions; no record is exploded.  The
    body is split once into a column of its own and the header count is its own column, so
    the per-record check inside ``filter`` never re-reads the body.
    """
    body = F.col("body")
    expected_arr = F.array(*[F.lit(x) for x in expected])
    first_end = F.regexp_extract(body, r"(\r?)\n", 1)
    split = drops.select(
        "file_name",
        "arrived_at",
        "drop_month",
        F.when(~body.contains("\n"), F.lit("none"))
        .when(first_end == F.lit("\r"), F.lit("CRLF"))
        .otherwise(F.lit("LF"))
        .alias("line_ending"),
        body.endswith(F.lit("\n")).alias("ends_with_line_end"),
        split_records(body).alias("_records"),
    )
    headed = split.withColumns(
        {
            "_header": parse_fields(F.try_element_at("_records", F.lit(1))),
            "_data": F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))),
        }
    ).withColumn("_header_count", F.coalesce(F.size("_header"), F.lit(0)))
    counted = headed.withColumn(
        "_field_counts", F.transform("_data", lambda r: F.size(split_fields(r)))
    )
    return counted.select(
        "file_name",
        "arrived_at",
        "drop_month",
        "line_ending",
        "ends_with_line_end",
        F.coalesce(F.col("_header") == expected_arr, F.lit(False)).alias("header_in_order"),
        F.coalesce(
            (F.size("_header") == len(expected))
            & (F.size(F.array_intersect("_header", expected_arr)) == len(expected)),
            F.lit(False),
        ).alias("header_complete"),
        F.size("_data").cast("bigint").alias("records"),
        F.size(F.filter("_field_counts", lambda n: n != F.col("_header_count")))
        .cast("bigint")
        .alias("malformed"),
    )


def resent_files(drops: DataFrame) -> DataFrame:
    """Files that arrived more than once, and whether a later copy changed the content.

    Bodies are compared through their SHA-256 digest, so only digests are shuffled.
    """
    arrivals = drops.select(
        "file_name", "arrived_at", F.sha2(F.col("body"), 256).alias("digest")
    ).dropDuplicates(["file_name", "arrived_at"])
    per_file = arrivals.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.max(F.col("digest")).alias("_max_digest"),
        F.min(F.col("digest")).alias("_min_digest"),
    )
    return per_file.where(F.col("arrivals") >= 2).select(
        "file_name",
        "arrivals",
        "first_arrival",
        "last_arrival",
        (F.col("_min_digest") != F.col("_max_digest")).alias("body_changed"),
    )


def resend_changes(drops: DataFrame, columns=PERSON_FIELDS) -> DataFrame:
    """Records that a re-sent file has more or less often than its arrival before.

    Returns ``file_name``, ``arrived_at`` (of the later arrival), ``change`` (``'added'`` or
    ``'removed'``), ``copies`` and the record's fields.  Only files with several arrivals are
    parsed, each arrival once: its records count for it and against the next one, so what does
    not cancel out has changed.  Records with a wrong field count are left out, and a CR before
    a line feed makes no difference.
    """
    arrivals = drops.select("file_name", "arrived_at").distinct()
    in_order = Window.partitionBy("file_name").orderBy("arrived_at")
    neighbours = arrivals.select(
        "file_name",
        "arrived_at",
        F.lag("arrived_at").over(in_order).isNotNull().alias("_resent"),
        F.lead("arrived_at").over(in_order).alias("_next_at"),
    ).where(F.col("_resent") | F.col("_next_at").isNotNull())
    bodies = drops.join(broadcast_if_small(neighbours), ["file_name", "arrived_at"]).dropDuplicates(["file_name", "arrived_at"])
    records = parse_bodies(bodies, ("file_name", "arrived_at", "_resent", "_next_at"), columns).where("well_formed")
    fields = [F.regexp_replace(c, "\r+\n", "\n").alias(c) for c in columns]
    sides = F.array(
        F.struct(F.when(F.col("_resent"), F.col("arrived_at")).alias("compared_at"), F.lit(1).alias("weight")),
        F.struct(F.col("_next_at").alias("compared_at"), F.lit(-1).alias("weight")),
    )
    counted = (
        records.select("file_name", *fields, F.inline(sides))
        .where(F.col("compared_at").isNotNull())
        .groupBy("file_name", "compared_at", *columns)
        .agg(F.sum("weight").alias("difference"))
        .where("difference != 0")
    )
    return counted.select(
        "file_name",
        F.col("compared_at").alias("arrived_at"),
        F.when(F.col("difference") > 0, "added").otherwise("removed").alias("change"),
        F.abs("difference").alias("copies"),
        *columns,
    )
