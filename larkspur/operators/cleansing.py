"""Cleansing steps: text normalization, code swaps and date normalization.

Every step is a projection over its input (the code swap adds one broadcast hash join), so a
chain of them is one lazy plan with no shuffle that keeps every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.dates import ACCEPTED_FORMS, parse_date_form, render_iso
from larkspur.functions.text import insert_separator, normalize_text
from larkspur.sources.dictionary import Dictionary

def _q(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


_CODE = "_lookup_code"
_NAME = "_lookup_name"
_PARSED = "_parsed_date"


def normalize_column(df: DataFrame, column: str = "bio", escapes: bool = False, unicode: bool = False) -> DataFrame:
    """Replace a text column, in place, by its normalized form (see ``normalize_text``)."""
    return df.withColumn(column, normalize_text(_q(column), escapes=escapes, unicode=unicode))


def swap_codes(
    df: DataFrame,
    dictionary: Dictionary,
    column: str = "state",
    on_missing: str = "null",
    output: str | None = None,
) -> DataFrame:
    """Replace codes by names with a left join to the dictionary; rows are never multiplied.

    Codes match exactly (no trimming, no case folding).  ``on_missing='null'`` gives NULL for an
    unknown or NULL code; ``'keep'`` keeps the value unchanged.  The result replaces ``column``
    in place, or is added as ``output``.  The dictionary is broadcast when its measured size
    allows, so the join needs no shuffle and a hot code costs nothing extra; a dictionary too
    large to broadcast falls back to a shuffle join, where adaptive execution splits hot codes.
    """
    if on_missing not in ("null", "keep"):
        raise ValueError("on_missing must be 'null' or 'keep'")
    lookup = dictionary.lookup_table(_CODE, _NAME)
    joined = df.join(lookup, _q(column) == F.col(_CODE), "left")
    name = F.col(_NAME) if on_missing == "null" else F.coalesce(F.col(_NAME), _q(column))
    return _place(joined, df.columns, column, name, output)


def swap_codes_map(
    df: DataFrame,
    dictionary: Dictionary,
    column: str = "state",
    on_missing: str = "null",
    output: str | None = None,
) -> DataFrame:
    """Replace codes by names through an in-plan map literal; no join at all.

    A dictionary too large for a literal (see ``Dictionary.as_map``) is joined instead, with the
    same rows.  Same semantics as :func:`swap_codes`.
    """
    if not dictionary.inlinable:
        return swap_codes(df, dictionary, column, on_missing, output)
    mapping = dictionary.as_map()
    name = F.try_element_at(mapping, _q(column))
    if on_missing == "keep":
        name = F.coalesce(name, _q(column))
    elif on_missing != "null":
        raise ValueError("on_missing must be 'null' or 'keep'")
    return _place(df, df.columns, column, name, output)


def _place(df: DataFrame, columns, column: str, value: Column, output: str | None) -> DataFrame:
    if output is None:
        return df.select(*[value.alias(c) if c == column else _q(c) for c in columns])
    return df.select(*[_q(c) for c in columns if c != output], value.alias(output))


def normalize_dates(
    df: DataFrame,
    column: str = "start_date",
    invalid: str = "flag",
    description: str | None = None,
    parsed: str | None = "sd",
    forms=ACCEPTED_FORMS,
) -> DataFrame:
    """Normalize a column of date text to ISO ``yyyy-MM-dd``.

    ``invalid='flag'``: valid text becomes ISO, invalid text stays as it was, and
    ``description`` holds ``'Valid'`` or ``'Invalid'`` (NULL counts as invalid).
    ``invalid='divert'``: the column holds only ISO dates or NULL, and invalid text moves to
    ``description``.  The description follows the column directly, then the parsed DATE
    column ``parsed`` (pass ``None`` to leave it out).  Other columns keep their order.
    Applying the step to its own output changes nothing.
    """
    if invalid not in ("flag", "divert"):
        raise ValueError("invalid must be 'flag' or 'divert'")
    description = description or f"{column}_description"
    staged = df.withColumn(_PARSED, parse_date_form(_q(column), forms))
    date = F.col(f"{_PARSED}.date")
    raw = _q(column)
    if invalid == "flag":
        new_value = F.coalesce(render_iso(date), raw)
        new_description = F.when(date.isNotNull(), F.lit("Valid")).otherwise(F.lit("Invalid"))
    else:
        new_value = render_iso(date)
        new_description = F.when(date.isNull(), raw)
    added = [new_value.alias(column), new_description.alias(description)]
    if parsed:
        added.append(date.alias(parsed))
    out = []
    for c in df.columns:
        if c == column:
            out += added
        elif c not in (description, parsed):
            out.append(_q(c))
    return staged.select(*out)


def enrich(
    df: DataFrame,
    dictionary: Dictionary,
    text_column: str = "bio",
    code_column: str = "state",
    date_column: str = "start_date",
    invalid: str = "flag",
    escapes: bool = False,
) -> DataFrame:
    """The cleansing transform: normalize the text column, swap codes for names, normalize dates.

    Keeps every input row and column order; adds ``<date>_description`` and, in flag mode,
    the parsed ``sd`` DATE column right after the date column.
    """
    return (
        df.transform(normalize_column, text_column, escapes)
        .transform(swap_codes, dictionary, code_column)
        .transform(
            normalize_dates, date_column, invalid, None, "sd" if invalid == "flag" else None
        )
    )


def reformat_postcode(df: DataFrame, column: str = "zipcode", output: str = "zipcode_pl", at: int = 2, sep: str = "-") -> DataFrame:
    """Add ``output``: the postcode text with ``sep`` after its first ``at`` characters."""
    return df.withColumn(output, insert_separator(_q(column).cast("string"), at, sep))
