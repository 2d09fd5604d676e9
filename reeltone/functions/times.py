"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# A model's name is its UTC save time to the minute, in day-first format: 07.01.2024_16.05.
MODEL_NAME_FORMAT = "%d.%m.%Y_%H.%M"
MODEL_NAME_PATTERN = (
    r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})_([0-9]{2})\.([0-9]{2})\z"
)


def period_index(timestamp: Column, hours: int) -> Column:
    """Return a timestamp's tumbling window index, for windows of ``hours`` hours from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    window_micros = F.lit(hours * MICROS_PER_HOUR)
    return F.call_function("div", micros - F.pmod(micros, window_micros), window_micros)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, 24).cast("int"))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.date_sub(F.next_day(utc_date(timestamp), "Monday"), 7)


def parse_model_timestamp(model_name: Column) -> Column:
    """Parse a model name as a UTC timestamp. Return null unless it is a valid time in the exact format."""
    day, month, year, hour, minute = (
        F.regexp_extract(model_name, MODEL_NAME_PATTERN, group).try_cast("int")
        for group in range(1, 6)
    )
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
