"""Parsing of location strings such as ``12 km al SUR de PINOTEPA, OAX``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakehouse.functions.parsing import strip

_STATE_CODE_PATTERN = r"(?U)^\s*([A-ZÑ]{2,4})\s*\z"
_DISTANCE_KM_PATTERN = r"^(\d{1,5}) km al "
_PLACE_SEPARATOR = " de "


def _after_last_comma(location: Column) -> Column:
    return F.when(location.contains(","), F.substring_index(location, ",", -1))


def suffix(location: Column) -> Column:
    """Return the trimmed text after the last comma, or null if there is no comma."""
    return strip(_after_last_comma(location))


def state_code(location: Column) -> Column:
    """Return the suffix if it is two to four uppercase letters, otherwise null."""
    return F.nullif(
        F.regexp_extract(_after_last_comma(location), _STATE_CODE_PATTERN, 1), F.lit("")
    )


def code_key(code: Column) -> Column:
    """Hash a state code to a numeric key that can be aggregated without a sort. Valid codes never collide."""
    return F.xxhash64(code)


def extract_distance_km(location: Column) -> Column:
    """Extract the leading distance in km, or null if there is none."""
    return F.regexp_extract(location, _DISTANCE_KM_PATTERN, 1).try_cast("int")


def place_name(location: Column) -> Column:
    """Return the text after the distance and bearing, or the whole string if they are absent."""
    separator_pos = F.instr(location, _PLACE_SEPARATOR)
    return F.when(
        separator_pos > 0, F.substr(location, separator_pos + len(_PLACE_SEPARATOR))
    ).otherwise(location)
