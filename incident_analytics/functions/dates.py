"""Date and time-of-day parsing for raw crash and weather text.

Dates are read only in the two written forms the exports use, month/day/year
and ISO year-month-day, after cutting the text at its first space or ``T``
(so ``2019-01-05T00:00:00.000`` and ``01/05/2019 12:00:00 AM`` read as dates).
Times are read as ``H:MM`` or ``H:MM:SS`` within one day.  All results are
wall-clock values without a zone: nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.functions.text import strip

# The two written date forms, month/day/year and year-month-day, rewritten to
# one year-month-day form; any other text becomes "--", which reads as no date.
_DATE_FORMS = r"(?s)^(?:(\d{1,2})/(\d{1,2})/(\d{4})|(\d{4})-(\d{2})-(\d{2})|.*)$"
_AS_YMD = "$3$4-$1$5-$2$6"
# A time of day, H:MM or H:MM:SS, within one day.
_CLOCK = r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$"


def date_token(text: Column) -> Column:
    """The text before its first space or ``T``."""
    return F.split(text, "[ T]", 2).getItem(0)


def parse_date(text: Column) -> Column:
    """A ``DATE`` from month/day/year or year-month-day text, else null.

    Impossible dates such as ``02/30/2021`` give null.  ``text`` is read once,
    so the expression stays cheap when a filter on it is pushed to the scan.
    """
    return F.try_to_date(F.regexp_replace(date_token(text), _DATE_FORMS, _AS_YMD), "yyyy-M-d")


def time_reads(text: Column) -> Column:
    """True when ``text``, stripped, is a time of day; null for null."""
    return strip(text).rlike(_CLOCK)


def with_date_and_datetime(
    df: DataFrame,
    date_text: str,
    time_text: str,
    date_name: str,
    datetime_name: str,
    time_ok_name: str,
) -> DataFrame:
    """Adds the parsed date, whether the time reads, and the date-time.

    The date-time is a ``TIMESTAMP_NTZ`` built field by field with
    ``make_timestamp_ntz``, so a time in a daylight-saving gap (2:30 on the
    spring-forward day) stays as written; it is null when the date or the
    time does not read.  The date and the clock text are computed in their own
    projection: Catalyst does not merge it into the next one when that would
    repeat a costly expression, so each parse runs once per row.
    """
    clock = "__clock"
    staged = df.withColumns(
        {date_name: parse_date(F.col(date_text)), clock: strip(F.col(time_text))}
    )
    parts = F.split(F.col(clock), ":")
    ok = F.col(clock).rlike(_CLOCK)
    d = F.col(date_name)
    ts = F.when(
        ok & d.isNotNull(),
        F.try_make_timestamp_ntz(
            F.year(d),
            F.month(d),
            F.dayofmonth(d),
            parts.getItem(0).cast("int"),
            parts.getItem(1).cast("int"),
            F.coalesce(F.get(parts, 2).cast("int"), F.lit(0)).cast("decimal(8,6)"),
        ),
    )
    return staged.withColumns({datetime_name: ts, time_ok_name: F.coalesce(ok, F.lit(False))}).drop(
        clock
    )
