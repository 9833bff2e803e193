"""Word splitting shared by the text operators, for columns and for Python tasks.

Only the letters A-Z are lower-cased, so other alphabets keep their case on every path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# ASCII characters other than letters and digits separate words; everything beyond ASCII belongs to one.
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACE_FREE = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; pure ASCII text takes Spark's faster ``lower``."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def cased_words(text: Column) -> Column:
    """The words of a text as an array, in the case they have; NULL and empty text have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def words(text: Column) -> Column:
    """The lower-cased words of a text as an array; NULL and empty text have none."""
    return cased_words(ascii_lower(text))


def spaced_word_count(text: Column) -> Column:
    """The number of words that white space separates, as BIGINT; NULL counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACE_FREE)), F.lit(0)).cast("bigint")


def set_aside(df: DataFrame, replaced: tuple[str, ...]) -> tuple[list[Column], list[Column]]:
    """Columns under names that no calculation uses, and how to select them back.

    Those in ``replaced`` are left out.
    """
    kept = [c for c in df.columns if c not in replaced]
    return [df[c].alias(f"kept-{i}") for i, c in enumerate(kept)], [F.col(f"kept-{i}").alias(c) for i, c in enumerate(kept)]


def spaced_words(text: str | None) -> list[bytes]:
    """The white-space-separated words of a text as UTF-8, with A-Z lower-cased.

    ``bytes.lower`` and ``bytes.split`` know ASCII only, which is what is wanted here.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
