"""Date parsing and rendering expressions.

Parsing is strict and never raises, whatever the session's ANSI setting: each accepted form is
guarded by a full-match regular expression before ``try_to_date`` sees the text, so
``'7/4/76'``, ``'007/04/1976'``, ``'0000-01-01'`` or ``'+12345-01-01'`` give NULL instead of a
surprising date.  Month names are English, in any letter case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted input forms, in the order they are tried, each with the Spark pattern that
# parses it and the full-match guard for the text (after trimming spaces).  The guards also
# hold the year to four digits other than 0000, so every parsed date lies in years 1 to 9999.
# No text fits two guards.
ACCEPTED_FORMS = (
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"),
    ("yyyy-M-d", r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
    ("MMMM d, yyyy", r"^[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}\z"),
)
FORM_GUARDS = dict(ACCEPTED_FORMS)

# Strict ISO 8601 calendar date text: four-digit year (not 0000), two-digit month and day.
ISO_DATE_PATTERN = "yyyy-MM-dd"
ISO_DATE_GUARD = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_year_range(d: Column) -> Column:
    """Keep dates in years 1 to 9999, the range every engine renders the same way."""
    return F.when(F.year(d).between(1, 9999), d)


def parse_date(c: Column | str, pattern: str = "M/d/yyyy", trim: bool = True) -> Column:
    """The date that text denotes in one pattern, else NULL, never an error.

    The known forms of :data:`ACCEPTED_FORMS` and ``yyyy-MM-dd`` are guarded by a full-match
    regular expression; any other pattern relies on ``try_to_date`` alone.  Leading and
    trailing spaces are removed first unless ``trim=False``.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    parsed = F.try_to_date(text, pattern)
    guard = FORM_GUARDS.get(pattern, ISO_DATE_GUARD if pattern == ISO_DATE_PATTERN else None)
    if guard is not None:
        return F.when(text.rlike(guard), parsed)
    return _in_year_range(parsed)


def parse_date_form(c: Column | str, forms=ACCEPTED_FORMS) -> Column:
    """``struct<date: date, form: string>``: the date denoted in the first form that fits.

    Both fields are NULL when no form fits.  Each form is parsed once: the form name is read
    from the guards, which exclude one another.  Parse into a column of its own and read
    ``.date`` and ``.form`` from it, so the parse is not repeated per derived column.
    """
    text = F.trim(_col(c))
    date = parse_date_multi(c, forms)
    form = F.lit(None).cast("string")
    for name, guard in reversed(forms):
        form = F.when(text.rlike(guard), F.lit(name)).otherwise(form)
    return F.struct(date.alias("date"), F.when(date.isNotNull(), form).alias("form"))


def parse_date_multi(c: Column | str, forms=ACCEPTED_FORMS) -> Column:
    """The date denoted in the first accepted form that fits, else NULL."""
    text = F.trim(_col(c))
    return F.coalesce(*[F.when(text.rlike(g), F.try_to_date(text, f)) for f, g in forms])


def is_iso_date(c: Column | str) -> Column:
    """True when the untrimmed text is exactly a strict ``yyyy-MM-dd`` date that exists.

    NULL input gives false, so the result can be compared with a flag directly.
    """
    c = _col(c)
    parsed = F.when(c.rlike(ISO_DATE_GUARD), F.try_to_date(c, ISO_DATE_PATTERN))
    return F.coalesce(parsed.isNotNull(), F.lit(False))


def render_iso(d: Column | str) -> Column:
    """A DATE as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(_col(d), ISO_DATE_PATTERN)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def date_to_iso(ts: Column | str) -> Column:
    """The UTC calendar date of an instant as ``yyyy-MM-dd`` text, time of day dropped."""
    return render_iso(utc_date(ts))
