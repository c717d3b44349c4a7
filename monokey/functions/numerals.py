"""Column expressions that decide which raw numerals may enter a key.

A raw value is kept when, after stripping ASCII space, tab, CR and LF from
both ends, it is a plain decimal numeral (optional sign, ASCII digits with at
most one point and at least one digit, optional exponent) whose nearest double
is finite.  Everything else is rejected with a reason.  All of this is
expressed with built-in Spark functions so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw numeral: space, tab, CR, LF.
STRIP_CHARS = " \t\r\n"

# A decimal numeral: sign, digits with at most one point, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Texts that name a non-finite double, after stripping.
NON_FINITE_WORDS = ("NaN", "Infinity", "-Infinity")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(raw: str | Column) -> Column:
    """The raw text with ASCII space, tab, CR and LF removed at both ends."""
    return F.trim(_col(raw), F.lit(STRIP_CHARS))


def normalize_zero(x: str | Column) -> Column:
    """Map -0.0 to 0.0 so that both zeros are one value; other values pass."""
    x = _col(x)
    return F.when(x == F.lit(0.0), F.lit(0.0)).otherwise(x)


def parsed_numeral(raw: str | Column) -> Column:
    """Nearest double of a well-formed numeral, else null (may be infinite)."""
    s = stripped(raw)
    return F.when(s.rlike(NUMERAL_PATTERN), s.try_cast("double"))


def kept_value(raw: str | Column) -> Column:
    """The double a raw numeral contributes to a key, or null when rejected."""
    d = parsed_numeral(raw)
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(finite, normalize_zero(d))


def finite_value(x: str | Column) -> Column:
    """A typed double column reduced to its finite values, -0.0 as 0.0."""
    x = _col(x).cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, normalize_zero(x))


def reject_reason(raw: str | Column) -> Column:
    """Why a raw value cannot enter a key; null when it is kept.

    'null' for a null value, 'blank' when nothing is left after stripping,
    'not_finite' for NaN, Infinity, -Infinity or an overflowing numeral, and
    'unparsable' for any other text.
    """
    raw = _col(raw)
    s = stripped(raw)
    d = parsed_numeral(raw)
    overflow = d.isNotNull() & (F.abs(d) == F.lit(float("inf")))
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(s == F.lit(""), F.lit("blank"))
        .when(s.isin(*NON_FINITE_WORDS) | overflow, F.lit("not_finite"))
        .when(d.isNull(), F.lit("unparsable"))
    )
