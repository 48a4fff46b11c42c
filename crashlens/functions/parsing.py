"""Lenient parse rules for raw crash text, as native Column expressions.

Every rule turns a bad value into null instead of failing, so they behave the
same whether or not the session runs with ANSI casts.  All of them stay in
whole-stage code generation: regular expressions plus ``try_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, optionally a point followed by digits or nothing;
# surrounding white space is ignored.  Group 1 is the whole-number part.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent; surrounding white space is ignored.  Group 1 is the number.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"

# Two-digit month, day and four-digit year joined by dashes, nothing else; \z
# does not let a line break follow, as $ would.
DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DATE_FORMAT = "MM-dd-yyyy"

# Two-digit hour 00-23, a colon and a two-digit minute 00-59, nothing else.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])\z"

# The white-space characters the patterns above ignore (those of \s).
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Integer value of text by the lenient count rule; null when it fails.

    '2.0' and '2.7' give 2, ' 7 ' gives 7, '-1' gives -1; 'abc', '1e1', '',
    'N/A' and values outside the 32-bit range give null.
    """
    # One regex per value: a failed match extracts '', which casts to null.
    return F.regexp_extract(_col(c), INTEGER_PATTERN, 1).try_cast("int")


def decimal_double(c: Column | str) -> Column:
    """Double value of decimal text (sign, fraction, exponent allowed); null otherwise."""
    return F.regexp_extract(_col(c), DECIMAL_PATTERN, 1).try_cast("double")


def strict_date(c: Column | str, fmt: str = DATE_FORMAT, pattern: str = DATE_PATTERN) -> Column:
    """Date of text written exactly as ``MM-dd-yyyy`` naming a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def strict_minute_of_day(c: Column | str) -> Column:
    """Minutes after midnight of text written exactly as ``HH:mm``; no time zone involved."""
    c = _col(c)
    # The pattern fixes every position, so after one match the digits are
    # plain substrings.
    hours = F.substring(c, 1, 2).try_cast("int")
    minutes = F.substring(c, 4, 2).try_cast("int")
    return F.when(c.rlike(TIME_PATTERN), hours * 60 + minutes)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text (a trim, cheaper than a regex)."""
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(WHITESPACE)) == F.lit(""))


def trimmed_upper(c: Column | str) -> Column:
    """Text with surrounding white space removed, in upper case (for codes such as actions)."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
