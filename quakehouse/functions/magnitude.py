"""Column expressions derived from magnitude: band, tsunami flag, map marker style and energy."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakehouse.config import (
    MAGNITUDE_BANDS,
    MAJOR_MAGNITUDE,
    SIGNIFICANT_MAGNITUDE,
    STRONG_MAGNITUDE,
    TSUNAMI_REGIONS,
    UNKNOWN_MAGNITUDE,
    MagnitudeBand,
)


def _in_band(magnitude: Column, band: MagnitudeBand) -> Column:
    return (magnitude >= band.lower) & (magnitude < band.upper)


def band_name(magnitude: Column) -> Column:
    """Return the band name, or ``UNKNOWN_MAGNITUDE`` if the magnitude is null or out of range."""
    band_cases = (
        F.when(_in_band(magnitude, band), band.name) for band in MAGNITUDE_BANDS
    )
    return F.coalesce(*band_cases, F.lit(UNKNOWN_MAGNITUDE))


def band_id(magnitude: Column) -> Column:
    """Return the band id, or null if the magnitude is null or out of range."""
    return F.coalesce(
        *(F.when(_in_band(magnitude, band), band.id) for band in MAGNITUDE_BANDS)
    )


def is_valid_magnitude(
    magnitude: Column, min_magnitude: float = MAGNITUDE_BANDS[0].lower
) -> Column:
    """Check that the magnitude is at least ``min_magnitude`` and below the scale limit; higher values are data errors."""
    return (magnitude >= min_magnitude) & (magnitude < MAGNITUDE_BANDS[-1].upper)


def is_significant(magnitude: Column) -> Column:
    """Check whether the magnitude is at least 5. A null magnitude yields false, not null."""
    return F.coalesce(magnitude >= SIGNIFICANT_MAGNITUDE, F.lit(False))


def count_at_least(threshold: float) -> Column:
    """Return an aggregate that counts rows whose ``magnitud`` is at least the threshold."""
    return F.count_if(F.col("magnitud") >= threshold)


def tsunami_probable(
    magnitude: Column, region: Column, tsunami_regions: Sequence[str] = TSUNAMI_REGIONS
) -> Column:
    """Check whether the event is major and in one of ``tsunami_regions``. The result is never null."""
    return F.coalesce(
        (magnitude >= MAJOR_MAGNITUDE) & region.isin(*tsunami_regions), F.lit(False)
    )


def severity_tier(magnitude: Column) -> Column:
    """Return the map marker colour tier: 3 for major events, 2 for strong events, otherwise 1."""
    return (
        F.when(magnitude >= MAJOR_MAGNITUDE, 3)
        .when(magnitude >= STRONG_MAGNITUDE, 2)
        .otherwise(1)
    )


def marker_radius(magnitude: Column) -> Column:
    """Return the map marker radius in pixels."""
    return F.greatest(F.lit(3.0), (magnitude - 4) * 3)


def tenths(magnitude: Column) -> Column:
    """Floor the magnitude to a whole number of tenths by its decimal value, avoiding floating-point error."""
    rounded_tenths = F.floor(magnitude * 10 + 0.5)
    return F.when(rounded_tenths / 10 > magnitude, rounded_tenths - 1).otherwise(
        rounded_tenths
    )


def energy_joules(magnitude: Column) -> Column:
    """Compute radiated energy in joules using the Gutenberg-Richter (1956) relation."""
    return F.pow(10.0, 1.5 * magnitude + 4.8)
