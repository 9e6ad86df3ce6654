"""Calendar attributes and time-zone-independent conversions between timestamps and epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakehouse.config import SEASONS, UNKNOWN_LABEL, WEEKDAYS


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))


def season(month: Column) -> Column:
    """Return the season name for a month number."""
    return F.coalesce(
        *(F.when(month.isin(*months), name) for name, months in SEASONS.items()),
        F.lit(UNKNOWN_LABEL)
    )


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return a date's year, month, day, English weekday name, season and decade, keyed by Silver column name."""
    year, month = F.year(date), F.month(date)
    return {
        "anio": year,
        "mes": month,
        "dia": F.dayofmonth(date),
        "dia_semana": F.get(F.lit(list(WEEKDAYS)), F.weekday(date)),
        "estacion": season(month),
        "decada": decade(year),
    }


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``."""
    return _epoch() + seconds * F.expr("INTERVAL 1 SECOND")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch seconds as an exact decimal."""
    return (timestamp - _epoch()).cast("decimal(20, 6)")
