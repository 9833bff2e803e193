"""Data-quality checks that all run in one aggregate over the data.

A :class:`Check` is a name and an aggregate expression that counts violations.  Checks that
only need the schema are literals and cost nothing.  :func:`run_checks` evaluates any number
of checks, for any number of stages, in a single ``agg`` (one scan), and reports one row per
check plus an ``all`` row per stage: ``stage, check_name, violations, passed``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

from larkspur.functions.dates import is_iso_date
from larkspur.functions.text import has_irregular_whitespace

VERDICT = "all"


@dataclass(frozen=True)
class Check:
    """A named count of violating rows (an aggregate expression giving BIGINT)."""

    name: str
    violations: Column


def whitespace_check(column: str = "bio", name: str = "check_whitespace") -> Check:
    """Rows whose text holds a line feed, a tab or two spaces in a row; NULL never violates."""
    return Check(name, F.count_if(has_irregular_whitespace(column)))


def min_length_check(
    column: str = "state", min_length: int = 3, allow_null: bool = True, name: str = "check_min_length"
) -> Check:
    """Rows whose value is shorter than ``min_length`` code points; NULL too if not allowed."""
    short = F.length(F.col(column)) < min_length
    cond = F.coalesce(short, F.lit(not allow_null))
    return Check(name, F.count_if(cond))


def has_type(df: DataFrame, column: str, expected: DataType = DateType()) -> bool:
    """Whether the column exists with the expected type."""
    return column in df.columns and df.schema[column].dataType == expected


def type_check(df: DataFrame, column: str, expected: DataType = DateType(), name: str = "check_type") -> Check:
    """0 when the column has the expected type, else 1; read from the schema, no rows scanned."""
    return Check(name, F.lit(0 if has_type(df, column, expected) else 1).cast("bigint"))


def iso_dates_check(
    date_column: str = "start_date",
    flag_column: str | None = "start_date_description",
    valid: str = "Valid",
    name: str = "check_iso_dates",
) -> Check:
    """Rows where being flagged valid and reading as a strict ISO date disagree.

    Compared row by row, so two opposite errors never cancel out.  A NULL flag counts as not
    valid.  With ``flag_column=None`` (dates diverted instead of flagged), a row counts as
    flagged valid when the date column is not NULL.
    """
    if flag_column is None:
        flagged = F.col(date_column).isNotNull()
    else:
        flagged = F.coalesce(F.col(flag_column) == F.lit(valid), F.lit(False))
    return Check(name, F.count_if(flagged != is_iso_date(date_column)))


def cleansing_checks(df: DataFrame, text="bio", code="state", date="start_date", flag="start_date_description", parsed="sd") -> list[Check]:
    """The four checks of a cleansed table, in their report order."""
    return [
        whitespace_check(text),
        min_length_check(code),
        type_check(df, parsed),
        iso_dates_check(date, flag),
    ]


def run_checks(df: DataFrame, stages: dict[str, list[Check]], verdict: bool = True) -> DataFrame:
    """Evaluate every check of every stage in one aggregate and report them as rows.

    No check stops the others.  With ``verdict=True`` each stage also gets an ``all`` row whose
    violations is the number of failed checks and which passes only when all of them pass.
    An empty input passes every counting check.
    """
    aggs, entries = [], []
    for s_idx, (stage, checks) in enumerate(stages.items()):
        for c_idx, check in enumerate(checks):
            alias = f"_v{s_idx}_{c_idx}"
            aggs.append(check.violations.cast("bigint").alias(alias))
            entries.append((stage, check.name, alias))
    totals = df.agg(*aggs)
    rows = []
    for stage, name, alias in entries:
        v = F.col(alias)
        rows.append(F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("check_name"),
                             v.alias("violations"), (v == 0).alias("passed")))
    if verdict:
        for stage in stages:
            failed = [F.when(F.col(a) > 0, 1).otherwise(0) for s, _, a in entries if s == stage]
            n_failed = sum(failed[1:], failed[0]) if failed else F.lit(0)
            rows.append(F.struct(F.lit(stage).alias("stage"), F.lit(VERDICT).alias("check_name"),
                                 n_failed.cast("bigint").alias("violations"),
                                 (n_failed == 0).alias("passed")))
    return totals.select(F.inline(F.array(*rows)))


class ChecksFailed(RuntimeError):
    """Raised by a checked publication when at least one check fails; carries the report."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failed = [r["check_name"] for r in report_rows if not r["passed"]]
        super().__init__(f"quality checks failed: {', '.join(failed)}")
