"""The raw crash export: header normalization, required columns, null tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.functions.text import null_if_token

# The crash export columns the loader needs, after header normalization.
REQUIRED_COLUMNS = (
    "COLLISION_ID",
    "CRASH_DATE",
    "CRASH_TIME",
    "BOROUGH",
    "ZIP_CODE",
    "LATITUDE",
    "LONGITUDE",
    "ON_STREET_NAME",
    "OFF_STREET_NAME",
    "NUMBER_OF_PERSONS_INJURED",
    "NUMBER_OF_PERSONS_KILLED",
)
ORDER_COLUMN = "SRC_ORDER"


class MissingColumnsError(ValueError):
    """The crash export lacks required columns; the message names all of them."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Upper-case every header and turn each space into ``_`` (no trimming)."""
    return df.toDF(*[c.upper().replace(" ", "_") for c in df.columns])


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """``df`` unchanged, or one error listing every missing required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Crash export is missing required columns: {missing}")
    return df


def read_crash_reports(raw: DataFrame, *more: str) -> DataFrame:
    """Normalized crash export: ``SRC_ORDER``, the eleven required text columns, and any
    ``more``, by their normalized names.

    Headers are normalized, the required columns checked, other columns
    dropped, and values equal to a null token become null; blanks and padding
    are kept as they are.
    """
    df = require_columns(normalize_headers(raw), (*REQUIRED_COLUMNS, ORDER_COLUMN, *more))
    return df.select(
        F.col(ORDER_COLUMN),
        *[null_if_token(F.col(c).cast("string")).alias(c) for c in (*REQUIRED_COLUMNS, *more)],
    )
