"""Free-text normalization expressions.

All of them are single built-in expressions (``regexp_replace``, ``trim``, ``substring``), so
they run inside whole-stage code generation and NULL input gives NULL output.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the text normalizer treats it: space, tab, LF, CR, VT and FF.
ASCII_WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"

# Every character with the Unicode White_Space property: U+0009 to U+000D, space, U+0085,
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_WHITESPACE_RUN = (
    r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# A backslash typed as text and followed by one of the escape letters t, b, n, r, f, s, u.
TYPED_ESCAPE = r"\\[tbnrfsu]"

# What the whitespace check looks for: a line feed, a tab or two spaces in a row.
IRREGULAR_WHITESPACE = ("\n", "\t", "  ")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str, unicode: bool = False) -> Column:
    """Replace each maximal run of white space with one space, without trimming."""
    pattern = UNICODE_WHITESPACE_RUN if unicode else ASCII_WHITESPACE_RUN
    return F.regexp_replace(_col(c), pattern, " ")


def replace_escapes(c: Column | str) -> Column:
    """Replace backslash escape sequences typed as two characters (``\\n``, ``\\t``, ...) by a space.

    Matches are found left to right without overlap; real control characters, other
    backslashes and the bracketed text ``[tbnrfsu]`` are left alone.
    """
    return F.regexp_replace(_col(c), TYPED_ESCAPE, " ")


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs, line breaks and inner spaces stay."""
    return F.trim(_col(c))


def normalize_text(c: Column | str, escapes: bool = False, unicode: bool = False) -> Column:
    """Single-space-delimited text without padding.

    Runs of white space (ASCII by default, every Unicode White_Space character with
    ``unicode=True``) become one space and the ends are trimmed.  With ``escapes=True`` typed
    backslash escapes are first turned into spaces as well; that step is opt-in because it
    damages text such as ``C:\\new``.  NULL stays NULL; all-white-space text becomes ``''``.
    """
    c = _col(c)
    if escapes:
        c = replace_escapes(c)
    return F.trim(collapse_whitespace(c, unicode=unicode))


def contains_any(c: Column | str, needles) -> Column:
    """True when the text contains any of the literal, case-sensitive substrings."""
    c = _col(c)
    return reduce(or_, [c.contains(n) for n in needles])


def has_irregular_whitespace(c: Column | str) -> Column:
    """True when the text holds a line feed, a tab or two spaces in a row; NULL for NULL."""
    return contains_any(c, IRREGULAR_WHITESPACE)


def char_length(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(c))


def insert_separator(c: Column | str, at: int = 2, sep: str = "-") -> Column:
    """Text with ``sep`` inserted after the first ``at`` characters, validating nothing.

    ``'90210'`` gives ``'90-210'``, ``'7'`` gives ``'7-'`` and ``''`` gives ``'-'``; NULL stays NULL.
    """
    c = _col(c)
    return F.concat(F.substring(c, 1, at), F.lit(sep), F.substring(c, at + 1, 2147483647))
