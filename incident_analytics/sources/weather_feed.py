"""The raw weather feed: columns found by alias, readings typed.

Column names are matched exactly (case-sensitive) against alias lists, first
present alias wins, and one source column serves the whole feed.  Matching is
done on the header in Python and columns are then taken by position, because
Spark itself resolves names case-insensitively.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.functions.dates import parse_date
from incident_analytics.functions.numbers import finite_number
from incident_analytics.functions.text import null_if_token

# Header aliases the feed may use for each target column, in order of preference.
DATE_ALIASES = ("DATE", "date", "datetime")
TEMP_MAX_ALIASES = ("TMAX", "tmax", "temp_max", "MAX_TEMPERATURE", "max_temp")
TEMP_MIN_ALIASES = ("TMIN", "tmin", "temp_min", "MIN_TEMPERATURE", "min_temp")
PRECIPITATION_ALIASES = ("PRCP", "prcp", "precip", "precipitation", "RAIN", "rain")
CONDITIONS_COLUMN = "conditions"
PRECIP_TYPE_COLUMN = "preciptype"
UNKNOWN = "Unknown"


_ALIASES = {
    "date": DATE_ALIASES,
    "temp_max": TEMP_MAX_ALIASES,
    "temp_min": TEMP_MIN_ALIASES,
    "precipitation": PRECIPITATION_ALIASES,
    "conditions": (CONDITIONS_COLUMN,),
    "preciptype": (PRECIP_TYPE_COLUMN,),
}


def resolve_columns(columns: list[str], order_column: str = "src_order") -> dict[str, int | None]:
    """Position of the source column for each target: the earliest alias that the
    feed has.  Without a date alias, the first data column is read as the date."""
    place = {name: i for i, name in reversed(list(enumerate(columns)))}
    found = {
        target: min(((rank, place[a]) for rank, a in enumerate(names) if a in place), default=(0, None))[1]
        for target, names in _ALIASES.items()
    }
    if found["date"] is None:
        found["date"] = next(i for i, c in enumerate(columns) if c != order_column)
        warnings.warn(
            f"The weather feed has no date column that is known by name; dates are read "
            f"from {columns[found['date']]!r}. Rename the date column to choose another.",
            stacklevel=2,
        )
    return found


def parse_weather_readings(feed: DataFrame, order_column: str = "src_order") -> DataFrame:
    """One typed row per reading: src_order, date (null when unreadable),
    temp_max, temp_min, precipitation (finite numbers or null), and
    weather_description / precipitation_type (null gives ``Unknown``)."""
    names = feed.columns
    pos = resolve_columns(names, order_column)
    order_pos = names.index(order_column)
    positional = feed.toDF(*[f"_c{i}" for i in range(len(names))])

    def text(target):
        i = pos[target]
        if i is None:
            return F.lit(None).cast("string")
        return null_if_token(F.col(f"_c{i}").cast("string"))

    def number(target):
        return finite_number(text(target)) if pos[target] is not None else F.lit(None).cast("double")

    return positional.select(
        F.col(f"_c{order_pos}").alias("src_order"),
        parse_date(text("date")).alias("date"),
        number("temp_max").alias("temp_max"),
        number("temp_min").alias("temp_min"),
        number("precipitation").alias("precipitation"),
        F.coalesce(text("conditions"), F.lit(UNKNOWN)).alias("weather_description"),
        F.coalesce(text("preciptype"), F.lit(UNKNOWN)).alias("precipitation_type"),
    )
