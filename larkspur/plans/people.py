"""Jobs over landed person records (``person_rows``) and the state dictionary (``state_codes``).

Row-level jobs return one row per landed row, repeats kept, keyed by ``person_id``,
``source_file`` and ``line_no``.  They are projections over the Parquet scan (plus a broadcast
dictionary join where codes are swapped), so they stream through the data without a shuffle
and read only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import date_to_iso as iso_date_text
from larkspur.functions.dates import is_iso_date as iso_date_test
from larkspur.functions.dates import parse_date as parse_one_pattern
from larkspur.functions.dates import parse_date_form
from larkspur.functions.text import (
    char_length,
    collapse_whitespace as collapse_ws,
    has_irregular_whitespace,
    normalize_text as normalize_ws,
    replace_escapes as replace_typed_escapes,
    trim_spaces,
)
from larkspur.operators import checks as chk
from larkspur.operators import profile, records, sampling
from larkspur.operators.cleansing import enrich, normalize_dates, swap_codes, swap_codes_map
from larkspur.operators.cleansing import reformat_postcode as add_postcode_pl
from larkspur.operators.suggestions import suggest_codes
from larkspur.operators.summaries import profile_ranges, summarize
from larkspur.sources.dictionary import Dictionary, load_dictionary
from larkspur.sources.drops import PERSON_FIELDS
from larkspur.sources.files import work_area
from larkspur.sources.tables import PERSON_ROWS, STATE_CODES, read_table

ROW_KEY = ("person_id", "source_file", "line_no")


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PERSON_ROWS)


def dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """The validated state dictionary; fails when a code has two names."""
    return load_dictionary(read_table(spark, data_dir, STATE_CODES), "state_abbr", "state_name")


def _keyed(df: DataFrame, *cols) -> DataFrame:
    return df.select(*ROW_KEY, *cols)


# --- dates -------------------------------------------------------------------------------


def parse_date(spark: SparkSession, data_dir: str, pattern: str = "M/d/yyyy") -> DataFrame:
    """Start dates parsed with one pattern; text that does not fit gives NULL."""
    return _keyed(people(spark, data_dir), "start_date", parse_one_pattern("start_date", pattern).alias("parsed"))


def parse_date_multi_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start dates parsed in the three accepted forms, with the form that matched."""
    staged = people(spark, data_dir).withColumn("_p", parse_date_form("start_date"))
    return _keyed(staged, "start_date", F.col("_p.date").alias("parsed"), F.col("_p.form").alias("form"))


def is_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw start date already is a strict ISO calendar date."""
    return _keyed(people(spark, data_dir), "start_date", iso_date_test("start_date").alias("is_iso"))


def date_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC calendar date each record was received, as ``yyyy-MM-dd``."""
    return _keyed(people(spark, data_dir), iso_date_text("received_at").alias("received_date"))


def normalize_dates_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid start dates as ISO text, invalid text kept, each flagged Valid or Invalid."""
    df = _keyed(people(spark, data_dir), "start_date")
    return normalize_dates(df, "start_date", invalid="flag", parsed="sd")


def invalid_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct start-date text that does not parse, with rows and records."""
    return records.invalid_date_values(people(spark, data_dir))


def date_format_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivery month and date class."""
    return records.date_format_breakdown(people(spark, data_dir))


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month: rows, records, persons, files and valid start dates."""
    return records.monthly_row_counts(people(spark, data_dir))


# --- codes -------------------------------------------------------------------------------


def dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary, repeats collapsed; fails on a code with two names."""
    return dictionary(spark, data_dir).table


def code_swap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes replaced by names through a broadcast join; unknown or NULL codes give NULL."""
    df = _keyed(people(spark, data_dir), F.col("state").alias("state_code"))
    return swap_codes(df, dictionary(spark, data_dir), "state_code", "null", output="state")


def code_swap_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes replaced in place through a map literal built from the dictionary."""
    return swap_codes_map(_keyed(people(spark, data_dir), "state"), dictionary(spark, data_dir), "state")


def code_swap_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known state codes replaced by names; unknown values kept unchanged."""
    return swap_codes(_keyed(people(spark, data_dir), "state"), dictionary(spark, data_dir), "state", "keep")


def unknown_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State values with no exact dictionary entry, with rows and persons."""
    return records.unknown_codes(people(spark, data_dir), dictionary(spark, data_dir))


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dictionary code with the rows and persons that use it exactly."""
    return records.dictionary_usage(people(spark, data_dir), dictionary(spark, data_dir))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per state name after the code swap."""
    return records.state_distribution(people(spark, data_dir), dictionary(spark, data_dir))


# --- text --------------------------------------------------------------------------------


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bios as single-space-delimited text without padding (ASCII white space)."""
    return _keyed(people(spark, data_dir), normalize_ws("bio").alias("bio"))


def normalize_text_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bios normalized treating every Unicode white-space character as a separator."""
    return _keyed(people(spark, data_dir), normalize_ws("bio", unicode=True).alias("bio"))


def replace_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bios with backslash escapes typed as text turned into spaces."""
    return _keyed(people(spark, data_dir), replace_typed_escapes("bio").alias("bio"))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bios with each run of ASCII white space collapsed to one space, ends untouched."""
    return _keyed(people(spark, data_dir), collapse_ws("bio").alias("bio"))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short text fields with leading and trailing spaces removed."""
    cols = ("name", "gender", "state", "zipcode")
    return _keyed(people(spark, data_dir), *[trim_spaces(c).alias(c) for c in cols])


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bio length in code points before and after normalization."""
    return _keyed(
        people(spark, data_dir),
        char_length("bio").alias("bio_chars"),
        char_length(normalize_ws("bio")).alias("bio_clean_chars"),
    )


def reformat_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes with a hyphen added after the second character."""
    return add_postcode_pl(_keyed(people(spark, data_dir), "zipcode"), "zipcode", "zipcode_pl")


# --- cleansing ---------------------------------------------------------------------------


def enrich_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed person records: bio normalized, state names, ISO start dates with a flag."""
    return enrich(people(spark, data_dir), dictionary(spark, data_dir))


def enrich_divert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed records where invalid start dates move to the description column."""
    return enrich(people(spark, data_dir), dictionary(spark, data_dir), invalid="divert")


def raw_vs_clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of bio, state and start date the cleansing changed, per record."""
    raw = people(spark, data_dir).select(
        *ROW_KEY,
        "bio",
        "state",
        "start_date",
        F.col("bio").alias("_raw_bio"),
        F.col("state").alias("_raw_state"),
        F.col("start_date").alias("_raw_start"),
    )
    clean = enrich(raw, dictionary(spark, data_dir))
    flags = {
        "bio_changed": records.changed(F.col("_raw_bio"), F.col("bio")),
        "state_changed": records.changed(F.col("_raw_state"), F.col("state")),
        "start_date_changed": records.changed(F.col("_raw_start"), F.col("start_date")),
    }
    n = sum((F.col(k).cast("int") for k in flags), F.lit(0))
    return clean.select(*ROW_KEY, *[v.alias(k) for k, v in flags.items()]).withColumn("changed_fields", n)


# --- checks ------------------------------------------------------------------------------


def _raw_and_enriched(spark: SparkSession, data_dir: str):
    """Landed rows carrying their raw check columns through the cleansing, for one-scan checks.

    The raw stage's validity flag is the cleansed ``start_date_description`` (both come from
    the same parse of the raw text), so the dates are parsed once for both stages.
    """
    raw = people(spark, data_dir)
    staged = raw.select(
        "bio",
        "state",
        "start_date",
        F.col("bio").alias("_raw_bio"),
        F.col("state").alias("_raw_state"),
        F.col("start_date").alias("_raw_start"),
    )
    enriched = enrich(staged, dictionary(spark, data_dir))
    raw_checks = [
        chk.whitespace_check("_raw_bio"),
        chk.min_length_check("_raw_state"),
        chk.type_check(raw, "start_date"),
        chk.iso_dates_check("_raw_start", "start_date_description"),
    ]
    return enriched, raw_checks, chk.cleansing_checks(enriched)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four checks on the landed and the cleansed rows, with a verdict per stage, in one scan."""
    enriched, raw_checks, clean_checks = _raw_and_enriched(spark, data_dir)
    return chk.run_checks(enriched, {"raw": raw_checks, "enriched": clean_checks})


def _single_check(spark: SparkSession, data_dir: str, index: int) -> DataFrame:
    enriched, raw_checks, clean_checks = _raw_and_enriched(spark, data_dir)
    stages = {"raw": [raw_checks[index]], "enriched": [clean_checks[index]]}
    return chk.run_checks(enriched, stages, verdict=False)


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bios holding a line feed, a tab or a double space, before and after cleansing; reads bios only."""
    bios = people(spark, data_dir).select(F.col("bio").alias("_raw_bio"), normalize_ws("bio").alias("bio"))
    stages = {"raw": [chk.whitespace_check("_raw_bio")], "enriched": [chk.whitespace_check("bio")]}
    return chk.run_checks(bios, stages, verdict=False)


def check_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """States shorter than three characters, before and after the code swap."""
    return _single_check(spark, data_dir, 1)


def check_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the date column has the DATE type, before and after cleansing; reads no rows."""
    raw = people(spark, data_dir)
    cleansed = normalize_dates(raw)
    found = [("raw", raw, "start_date"), ("enriched", cleansed, "sd")]
    rows = [(stage, "check_type", int(not chk.has_type(df, column))) for stage, df, column in found]
    report = spark.createDataFrame(rows, "stage string, check_name string, violations bigint")
    return report.withColumn("passed", F.col("violations") == 0)


def check_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose validity flag disagrees with strict ISO rendering, before and after cleansing."""
    return _single_check(spark, data_dir, 3)


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month: how dirty the landed records are."""
    return records.monthly_quality_trend(people(spark, data_dir), dictionary(spark, data_dir))


def gender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivery month and gender spelling, with the agreed code of the spelling.

    Letter case and padding are ignored in the lookup.  The job fails when the table of
    spellings gives one of them two codes.
    """
    agreed = read_table(spark, data_dir, "gender_spellings").withColumn("spelling", F.lower(F.trim("spelling")))
    codes = load_dictionary(agreed, "spelling", "gender_code").lookup_table("_spelling", "gender_code")
    counts = people(spark, data_dir).groupBy("drop_month", "gender").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(codes, F.lower(F.trim("gender")) == F.col("_spelling"), "left").select(
        "drop_month", "gender", "gender_code", "row_count"
    )


# --- profiles ----------------------------------------------------------------------------


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the landed records."""
    return profile.shape(people(spark, data_dir))


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose bio holds irregular white space, next to the total, in one pass."""
    return profile.conditional_count(people(spark, data_dir), has_irregular_whitespace("bio"))


def non_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values present per column."""
    return profile.non_null_counts(people(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, with their share of the rows."""
    return profile.missing_counts(people(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, column: str = "gender") -> DataFrame:
    """Each distinct value of a column with its count and frequency rank."""
    return profile.value_counts(people(spark, data_dir), column)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of every column but the timestamp."""
    df = people(spark, data_dir)
    return profile.describe(df, [c for c in df.columns if c != "received_at"])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with exact quartiles of line numbers and raw bio lengths."""
    df = people(spark, data_dir)
    return profile.describe_numeric(df, {"line_no": F.col("line_no"), "bio_chars": F.length("bio")})


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values present, distinct values and the most frequent value of every text column."""
    return profile.describe_text(people(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names and types, from the schema alone."""
    return profile.schema_report(people(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema, row and column counts and NULL counts per column."""
    return profile.profile_report(people(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of cleansed bio length per delivery month."""
    return profile.approx_quartiles(people(spark, data_dir), F.length(normalize_ws("bio")), "drop_month")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per column, in one pass."""
    return profile.approx_distinct_counts(people(spark, data_dir))


# --- records and samples -----------------------------------------------------------------


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file line."""
    return records.dedupe_records(people(spark, data_dir))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, records, repeats and gaps in line numbering."""
    return records.rows_per_file(people(spark, data_dir))


def head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first records by file and line."""
    return sampling.head(people(spark, data_dir), n)


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded, repeatable sample of about a tenth of the records."""
    return sampling.sample_fraction(people(spark, data_dir), fraction, seed)


def sample_n(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """A seeded, repeatable sample of exactly n records."""
    return sampling.sample_n(people(spark, data_dir), n, seed)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after their delivery month ended, and how many days late."""
    return records.late_files(people(spark, data_dir))


def postcode_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivery month and postcode shape (five digits, ZIP+4, lost zeros, padded, ...)."""
    return records.postcode_shapes(people(spark, data_dir))


def person_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons delivered more than once, and whether their name, birthdate or state changed."""
    return records.person_redeliveries(enrich(people(spark, data_dir), dictionary(spark, data_dir)))


def link_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identity for all person ids that stand for the same name and birthdate."""
    return records.link_persons(people(spark, data_dir), work_area(spark, "identities"))


def suggest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unknown state value the dictionary entries that it most likely means."""
    return suggest_codes(people(spark, data_dir), read_table(spark, data_dir, STATE_CODES), "state", "state_abbr", "state_name")


def year_profile(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The landed columns over the year up to each delivery month, from one stored summary per month and column."""
    path = path or work_area(spark, "monthly-summaries")
    summarize(people(spark, data_dir), PERSON_FIELDS, "drop_month").write.parquet(path)
    summaries = spark.read.parquet(path)
    months = summaries.select("drop_month").distinct()
    number = F.substring("drop_month", 1, 4).cast("int") * 12 + F.substring("drop_month", 6, 2).cast("int")
    numbered = months.withColumn("_no", number)
    before = numbered.select(F.col("drop_month").alias("year_to"), F.explode(F.sequence(F.col("_no") - 11, F.col("_no"))).alias("_no"))
    profiles = profile_ranges(summaries, before.join(numbered, "_no").drop("_no"), "drop_month", "year_to")
    return profiles.withColumnRenamed("year_to", "drop_month")


def sample_for_totals(spark: SparkSession, data_dir: str, n: int = 1_000, seed: int = 42) -> DataFrame:
    """A weighted sample of records from which the text delivered per month, or for any other group, can be estimated."""
    amounts = people(spark, data_dir).select("source_file", "line_no", "drop_month", char_length("bio").cast("bigint").alias("amount"))
    return sampling.sample_for_totals(amounts.dropDuplicates(["source_file", "line_no"]), "amount", n, seed)
