"""Parsing of raw text fields into typed values.

Raw readings arrive as text.  These expressions turn them into typed columns
without leaving the JVM: a period becomes a wall-clock ``timestamp_ntz``, a
fuel name is trimmed, and a value becomes a double or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters removed from both ends before any text is checked.
WHITE_SPACE = " \t\n\r\f\v"

# The two accepted spellings of an hour: ISO hour-only text and a full time.
HOUR_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}$"
FULL_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
PERIOD_FORM = r"^\d{4}-\d{2}-\d{2}(T\d{2}| \d{2}:\d{2}:\d{2})$"

# A decimal number with optional sign, fraction and exponent.
NUMBER_FORM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Text tokens that mean "no value" (compared case-insensitively, after trimming).
MISSING_TOKENS = ("", "na", "n/a", "null", "none", "nan")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with white space removed from both ends (no regex, so it is cheap to repeat)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_period(c: str | Column) -> Column:
    """Text period to ``timestamp_ntz``; null unless it names a real time.

    Accepts ``YYYY-MM-DDTHH`` and ``YYYY-MM-DD HH:MM:SS`` after trimming.
    The exact form is checked first; the cast then rejects impossible dates,
    hours and seconds and never consults a time zone.
    """
    t = trimmed(c)
    return F.when(t.rlike(PERIOD_FORM), t.try_cast("timestamp_ntz"))


def parse_series(c: str | Column) -> Column:
    """Trimmed fuel name; null when the name is null or blank."""
    t = trimmed(c)
    return F.when(t != "", t)


def is_missing_token(c: str | Column) -> Column:
    """True when the trimmed text is one of the "no value" tokens."""
    return F.lower(trimmed(c)).isin(*MISSING_TOKENS)


def coerce_value(c: str | Column) -> Column:
    """Text to double: a decimal number parses, anything else becomes null."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_FORM), t.try_cast("double"))


def is_bad_value(c: str | Column) -> Column:
    """True for non-null text that is neither a number nor a "no value" token."""
    col = _col(c)
    return col.isNotNull() & ~is_missing_token(col) & ~trimmed(col).rlike(NUMBER_FORM)
