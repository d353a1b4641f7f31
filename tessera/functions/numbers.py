"""Strict parsing of numeric text.

Accepted, after trimming surrounding white space: an optional sign, digits
with an optional decimal point, and an optional exponent (``1e-3``,
``2.5E+02``, ``.5``, ``7.``), or the words ``NaN``, ``Infinity`` and
``-Infinity``. Everything else (a decimal comma, ``n/a``, ``-``, ``null``,
empty text, null) gives null and never an error, whatever ANSI mode says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of accepted number text: a decimal number with an optional
# exponent, or one of the special values NaN, Infinity, -Infinity (+Infinity).
NUMBER_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
# Plain decimals only: optional minus, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def trimmed(text: Column) -> Column:
    """``text`` without leading and trailing white space."""
    return F.regexp_replace(text.cast("string"), r"^\s+|\s+$", "")


def is_number_text(trimmed_text: Column) -> Column:
    """True when already-trimmed text parses under the strict grammar (false for null)."""
    return F.coalesce(trimmed_text.rlike(NUMBER_PATTERN), F.lit(False))


def parse_trimmed(trimmed_text: Column, to: str = "double") -> Column:
    """Already-trimmed text as ``double`` or ``float``, or null when it does not parse."""
    return F.when(is_number_text(trimmed_text), trimmed_text.try_cast(to))


def parse_number(text: Column, to: str = "double") -> Column:
    """``text`` as a ``double`` or ``float`` (nearest value), or null when it does not parse.

    For one-off use; jobs that parse a column and then filter on it should
    trim in one projection and parse in the next, so the text is trimmed once.
    """
    return parse_trimmed(trimmed(text), to)


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
