"""Text helpers: null tokens and blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokens a pandas-style CSV reader turns into missing values; a raw value
# that equals one of them exactly is treated as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BLANK = r"^\s*$"
_EDGE_SPACE = r"^\s+|\s+$"


def null_if_token(c: Column) -> Column:
    """``c`` unchanged, or null when it equals a null token exactly."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_blank(c: Column) -> Column:
    """True for text made only of white space (spaces, tabs, newlines)."""
    return c.rlike(_BLANK)


def strip(c: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")
