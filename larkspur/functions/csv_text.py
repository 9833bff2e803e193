"""Expressions that split CSV text held in a column into records and fields.

Delivered files arrive as whole bodies in a table.  These expressions tokenize a body inside
its row with ``regexp_extract_all`` and higher-order array functions, so parsing runs in the
JVM, needs no shuffle and scales with the number of bodies.

Rules: records end at LF or CR LF outside quotes, and the final line end is optional.  Fields
are split at commas; a field that opens with a double quote runs to its closing quote, keeping
commas and line breaks, and a doubled quote inside it stands for one.  A quote further on in a
field is plain text.  An unquoted empty field
is NULL and a quoted empty field is ``''``; everything else is kept verbatim, spaces included.

The patterns use possessive quantifiers on character classes so that long quoted values are
matched without backtracking or deep recursion in Java's regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An opening quote, then text with doubled quotes, then the closing quote (or the end of the text,
# for a quote that is never closed).
_INNER = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = rf'"{_INNER}(?:"|\z)'

# Text outside quotes up to the next comma or line end: CR belongs to it when no LF follows.  A
# quote opens a field only at its start, so here it is plain text.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_PLAIN}"

# One record and its line end.
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(\r?\n|\z)"

# One field of a record, with the comma that precedes it.  Records are scanned with a comma
# put in front, so every match consumes a comma and none is empty (an empty match would make
# the scan step over the next character, losing a leading empty field).
FIELD_PATTERN = rf",((?:{_QUOTED})?+[^,]*+)"

# A line that ends inside quotes: closed fields, then one whose quote is still open.
_OPEN_END = rf'^(?:(?:"{_INNER}"[^,]*+|(?!")[^,]*+),)*+"{_INNER}\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_records(body: Column | str) -> Column:
    """``array<string>`` of the raw record texts of a body, header first, line ends removed.

    An empty line outside quotes is no record.  The scan always ends with an empty match at the
    end of the text, which goes the same way.
    """
    return F.filter(F.regexp_extract_all(_col(body), F.lit(RECORD_PATTERN), 1), lambda record: record != "")


def split_lines(body: Column | str) -> Column:
    """``array<string>`` of the physical lines of a body, quotes ignored, final line end optional."""
    lines = F.split(_col(body), r"\r?\n")
    n = F.size(lines)
    drop_last = F.element_at(lines, -1) == F.lit("")
    return F.when(drop_last, F.slice(lines, 1, F.greatest(n - 1, F.lit(0)))).otherwise(lines)


def split_fields(record: Column | str) -> Column:
    """``array<string>`` of the raw field tokens of one record, quotes still in place.

    An empty record is one empty field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(record)), F.lit(FIELD_PATTERN), 1)


def unquote_field(token: Column) -> Column:
    """The value a raw field token stands for: NULL for an unquoted empty field, the text
    between the quotes with doubled quotes undone (and any text behind them) for a quoted one,
    else the token itself."""
    inner = F.regexp_extract(token, f'^"({_INNER})', 1)
    after = F.substr(token, F.length(inner) + 3)
    return (
        F.when(token == F.lit(""), F.lit(None).cast("string"))
        .when(token.startswith(F.lit('"')), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after))
        .otherwise(token)
    )


def parse_fields(record: Column | str) -> Column:
    """``array<string>`` of the field values of one record."""
    return F.transform(split_fields(record), unquote_field)


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Whether a physical line ends inside a quoted field, given how it begins.

    A line that begins inside quotes reads like one with an opening quote in front.
    """
    return F.concat(F.lit('"'), line).rlike(_OPEN_END) if begins_in_quotes else line.rlike(_OPEN_END)
