"""Reports over landed person records: repeats, files, months, dirt and code usage.

All of them are grouped aggregates with partial (map-side) aggregation, so a hot key -- one
state code holds about a tenth of the rows -- is reduced inside each task before the shuffle.
Dictionary lookups use the broadcast dictionary, so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_date_form, utc_date
from larkspur.operators.cleansing import swap_codes
from larkspur.operators.components import connected_components
from larkspur.functions.text import has_irregular_whitespace
from larkspur.sources.dictionary import Dictionary

RECORD_KEY = ("source_file", "line_no")
_KNOWN = "_known_code"


def dedupe_records(df: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per record key; rows sharing a key are identical, so any copy will do."""
    return df.dropDuplicates(list(key))


def with_known_flag(df: DataFrame, dictionary: Dictionary, column: str = "state", output: str = _KNOWN) -> DataFrame:
    """Add a BOOLEAN ``output``: the value equals a dictionary code exactly (NULL for NULL)."""
    lookup = dictionary.lookup_table("_code", "_name").select("_code", F.lit(True).alias("_hit"))
    joined = df.join(lookup, F.col(column) == F.col("_code"), "left")
    flag = F.when(F.col(column).isNotNull(), F.coalesce(F.col("_hit"), F.lit(False)))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], flag.alias(output))


def rows_per_file(df: DataFrame) -> DataFrame:
    """Per source file: rows, distinct line numbers, repeats, highest line and missing lines.

    All rows of a file have its delivery month and arrival time.
    """
    per_file = df.groupBy("source_file", "drop_month", "received_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("line_no").alias("records"),
        F.max("line_no").alias("max_line_no"),
    )
    return per_file.select(
        "source_file",
        "drop_month",
        "received_at",
        "row_count",
        "records",
        (F.col("row_count") - F.col("records")).alias("repeated_rows"),
        "max_line_no",
        (F.col("max_line_no") - F.col("records")).alias("missing_lines"),
    )


def monthly_row_counts(df: DataFrame, date_column: str = "start_date") -> DataFrame:
    """Per delivery month: rows, distinct records, persons and files, and valid dates."""
    parsed = parse_date_form(date_column).getField("date")
    return df.groupBy("drop_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file", "line_no").alias("records"),
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct("source_file").alias("files"),
        F.count_if(parsed.isNotNull()).alias("valid_dates"),
    )


def date_class(date_column: str = "start_date") -> Column:
    """The accepted form a date text matched, ``'missing'`` for NULL, else ``'invalid'``."""
    form = parse_date_form(date_column).getField("form")
    return (
        F.when(F.col(date_column).isNull(), F.lit("missing"))
        .when(form.isNotNull(), form)
        .otherwise(F.lit("invalid"))
    )


def date_format_breakdown(df: DataFrame, date_column: str = "start_date") -> DataFrame:
    """Rows per delivery month and date class (accepted form, invalid or missing)."""
    return df.groupBy("drop_month", date_class(date_column).alias("date_class")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def invalid_date_values(df: DataFrame, date_column: str = "start_date", key=RECORD_KEY) -> DataFrame:
    """Each distinct date text that does not parse (NULL included), with rows and records."""
    parsed = parse_date_form(date_column).getField("date")
    return (
        df.where(parsed.isNull())
        .groupBy(date_column)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(*key).alias("records"))
    )


def monthly_quality_trend(df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Per delivery month: rows, irregular bios, unknown and missing states, invalid and missing dates."""
    flagged = with_known_flag(df.select("drop_month", "bio", "state", "start_date"), dictionary)
    parsed = parse_date_form("start_date").getField("date")
    return flagged.groupBy("drop_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(has_irregular_whitespace("bio")).alias("whitespace_bios"),
        F.count_if(~F.col(_KNOWN)).alias("unknown_states"),
        F.count_if(F.col("state").isNull()).alias("missing_states"),
        F.count_if(F.col("start_date").isNotNull() & parsed.isNull()).alias("invalid_dates"),
        F.count_if(F.col("start_date").isNull()).alias("missing_dates"),
    )


def unknown_codes(df: DataFrame, dictionary: Dictionary, column: str = "state") -> DataFrame:
    """Non-NULL values with no exact dictionary entry, with rows and distinct persons.

    Known codes -- the hot one included -- are removed by a broadcast anti join before the
    aggregate shuffles anything.
    """
    lookup = dictionary.lookup_table("_code", "_name").select("_code")
    unknown = df.where(F.col(column).isNotNull()).join(lookup, F.col(column) == F.col("_code"), "left_anti")
    return unknown.groupBy(column).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("person_id").alias("persons")
    )


def dictionary_usage(df: DataFrame, dictionary: Dictionary, column: str = "state") -> DataFrame:
    """Every dictionary code with its name, rows using it exactly and distinct persons (0 if unused)."""
    used = df.groupBy(F.col(column).alias("_code")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("person_id").alias("persons")
    )
    codes = dictionary.table.select(dictionary.key, dictionary.value)
    return codes.join(used, F.col(dictionary.key) == F.col("_code"), "left").select(
        dictionary.key,
        dictionary.value,
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        F.coalesce(F.col("persons"), F.lit(0)).alias("persons"),
    )


def share_of_rows(counts: DataFrame, total_rows: DataFrame, count_col: str = "row_count") -> Column:
    """``count_col`` divided by a one-row total, as a scalar subquery (no join, no driver trip)."""
    return F.try_divide(F.col(count_col).cast("double"), total_rows.scalar())


def state_distribution(df: DataFrame, dictionary: Dictionary, column: str = "state") -> DataFrame:
    """Rows per state name after the exact code swap (NULL for no name), with each share."""
    named = swap_codes(df.select(column), dictionary, column)
    counts = named.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    total = df.agg(F.count(F.lit(1)))
    return counts.select(column, "row_count", share_of_rows(counts, total).alias("share"))


def changed(raw: Column, clean: Column) -> Column:
    """True when the values differ, NULL equal to NULL and unequal to any text."""
    return ~raw.eqNullSafe(clean)


def quarantine_reasons(df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``reasons``: ascending array of ``'invalid_start_date'`` and ``'unknown_state'``.

    A NULL state or start date alone is not a reason.
    """
    flagged = with_known_flag(df, dictionary)
    parsed = parse_date_form("start_date").getField("date")
    bad_date = F.when(F.col("start_date").isNotNull() & parsed.isNull(), F.lit("invalid_start_date"))
    bad_state = F.when(~F.col(_KNOWN), F.lit("unknown_state"))
    reasons = F.filter(F.array(bad_date, bad_state), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop(_KNOWN)


def late_files(df: DataFrame) -> DataFrame:
    """Delivered files that landed after their delivery month ended, with the delay in days.

    ``days_late`` counts days from the month's last day to the UTC date the file landed.  A
    month that landed late must be reloaded, so this is the list of monthly reruns.
    """
    per_file = df.select("source_file", "drop_month", "received_at").distinct()
    month_end = F.last_day(F.to_date(F.concat(F.col("drop_month"), F.lit("-01")), "yyyy-MM-dd"))
    delay = F.datediff(utc_date("received_at"), month_end)
    return (
        per_file.withColumn("days_late", delay)
        .where(F.col("days_late") > 0)
        .select("source_file", "drop_month", "received_at", F.col("days_late").cast("int"))
    )


# Postcode shapes, tested in this order on the raw text.  A value that only fits after its
# surrounding spaces are removed is 'padded'.
POSTCODE_SHAPES = (
    ("five_digits", r"^[0-9]{5}\z"),
    ("zip4_hyphen", r"^[0-9]{5}-[0-9]{4}\z"),
    ("zip4_plain", r"^[0-9]{9}\z"),
    ("short_digits", r"^[0-9]{1,4}\z"),
)


def postcode_shape(column: str = "zipcode") -> Column:
    """The shape class of a postcode text: a digit shape, 'padded', 'empty', 'missing' or 'other'."""
    c = F.col(column)
    trimmed = F.trim(c)
    shape = F.when(c.isNull(), F.lit("missing"))
    for name, pattern in POSTCODE_SHAPES:
        shape = shape.when(c.rlike(pattern), F.lit(name))
    shape = shape.when(trimmed == F.lit(""), F.lit("empty"))
    padded = None
    for _, pattern in POSTCODE_SHAPES:
        padded = trimmed.rlike(pattern) if padded is None else padded | trimmed.rlike(pattern)
    return shape.when(padded, F.lit("padded")).otherwise(F.lit("other"))


def postcode_shapes(df: DataFrame, column: str = "zipcode") -> DataFrame:
    """Rows per delivery month and postcode shape."""
    return df.groupBy("drop_month", postcode_shape(column).alias("shape")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def person_redeliveries(cleansed: DataFrame, key: str = "person_id", compared=("name", "birthdate", "state")) -> DataFrame:
    """Persons delivered in more than one record, with how many distinct values each compared
    field took (NULL counting as a value) and whether any of them changed.

    Repeats of one record count once.  Each count is a distinct aggregate keyed by person,
    which Spark plans as two partial aggregations, so a person with very many deliveries is
    reduced inside each task first.
    """
    records = dedupe_records(cleansed)
    aggs = [F.count(F.lit(1)).alias("deliveries")]
    aggs += [F.count_distinct(F.struct(F.col(c).alias("v"))).alias(f"{c}_values") for c in compared]
    per_person = records.groupBy(key).agg(*aggs).where(F.col("deliveries") >= 2)
    changed = None
    for c in compared:
        cond = F.col(f"{c}_values") > 1
        changed = cond if changed is None else changed | cond
    return per_person.select(
        key,
        "deliveries",
        *[F.col(f"{c}_values").cast("int").alias(f"{c}_values") for c in compared],
        changed.alias("changed"),
    )


def name_key(column: str = "name") -> Column:
    """The words of a name in alphabetical order and lower case, or NULL for a name without any."""
    found = F.array_remove(F.split(F.lower(F.col(column)), r"[, \t\n\x0B\f\r]+"), "")
    return F.when(F.size(found) > 0, F.array_join(F.array_sort(found), " "))


def link_persons(df: DataFrame, folder: str, key: str = "person_id") -> DataFrame:
    """Give persons delivered under several ids one identity.

    Ids are linked when records of theirs have the same words in ``name``, in any order, and the
    same ``birthdate``; links chain.  A record without a name or a readable birthdate links
    nothing.  Returns one row per id: ``identity_id``, the smallest id it belongs together with,
    and ``linked_ids``, how many ids share that identity.  ``folder`` holds the rounds of the search.
    """
    known = df.select(key, name_key().alias("_name"), parse_date_form("birthdate").getField("date").alias("_born"))
    known = known.where(F.col("_name").isNotNull() & F.col("_born").isNotNull()).distinct()
    # Linking every id to the smallest with the same name and birthdate says as much as all pairs.
    smallest = known.groupBy("_name", "_born").agg(F.min(key).alias("b"))
    links = known.join(smallest, ["_name", "_born"]).select(F.col(key).alias("a"), "b")
    groups = connected_components(links, folder)
    ids = df.select(key).distinct().join(groups, F.col(key) == F.col("node"), "left")
    identified = ids.select(key, F.coalesce("component", key).alias("identity_id"))
    sizes = identified.groupBy("identity_id").agg(F.count(F.lit(1)).alias("linked_ids"))
    return identified.join(sizes, "identity_id").select(key, "identity_id", "linked_ids")
