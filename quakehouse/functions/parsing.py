"""Lenient parsing of catalogue strings: values that do not fully match the expected format become null.

Spark's casts are too permissive on their own (``2017`` as a date, ``4.5d`` and ``NaN`` as numbers), so each is guarded
by a regex. Results do not depend on the session time zone or ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakehouse.config import SECONDS_PER_DAY, SECONDS_PER_HOUR

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_TIME_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,9}\.?\d{0,20}\z"
_NUMBER_PATTERN = r"^[ \t]*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?[ \t]*\z"
# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid calendar date, as year-month-day unless a Spark datetime pattern is given."""
    if date_format:
        return F.try_to_date(text, date_format)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces and tabs."""
    number = text.try_cast("double")
    # Fast path: nearly all values match the first pattern, which is much cheaper to test and rules out overflow.
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN)
        | (text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf)),
        number,
    )


def parse_hour(text: Column) -> Column:
    """Extract the hour from an hours:minutes:seconds string."""
    return F.when(
        text.rlike(_TIME_PATTERN), F.substring_index(text, ":", 1).try_cast("int")
    )


def parse_time(text: Column) -> Column:
    """Parse an hours:minutes:seconds string into seconds since midnight."""
    hours = F.substring_index(text, ":", 1).try_cast("int")
    minutes = F.substring_index(F.substring_index(text, ":", 2), ":", -1).try_cast(
        "int"
    )
    seconds = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(
        text.rlike(_TIME_PATTERN), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def naive_epoch_seconds(date: Column, time_text: Column) -> Column:
    """Convert a date and a wall-clock time string to epoch seconds, with no time zone adjustment."""
    return F.unix_date(date).cast("bigint") * SECONDS_PER_DAY + parse_time(time_text)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")
