"""Numeric parsing of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent; surrounding
# white space is allowed.  NaN and Infinity are not numbers here.
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# A whole number, optionally written with a zero fraction such as ``2.0``.
_WHOLE = r"^\s*([+-]?\d+)(\.0*)?\s*$"


def finite_number(text: Column) -> Column:
    """``DOUBLE`` of decimal text, null for anything that is not a finite number,
    numbers too large for a ``DOUBLE`` included."""
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def whole_count(text: Column, what: str) -> Column:
    """``INT`` of a count written as a whole number; null gives 0.

    Any other text stops the job with an error naming ``what``: defaulting a
    bad count to zero would silently label a crash minor.
    """
    digits = F.regexp_extract(text, _WHOLE, 1)
    return (
        F.when(text.isNull(), F.lit(0))
        .when(text.rlike(_WHOLE), digits.cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), text))
        )
        .cast("int")
    )
