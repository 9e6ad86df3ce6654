"""Domain constants and per-catalogue settings."""

from dataclasses import dataclass
from typing import NamedTuple

EARTH_RADIUS_KM = 6371.0
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Latitude and longitude of Mexico City.
CAPITAL_COORDINATES = (19.4326, -99.1332)

SIGNIFICANT_MAGNITUDE = 5.0
STRONG_MAGNITUDE = 6.0
MAJOR_MAGNITUDE = 7.0

# Seismic regions where a major earthquake is flagged as a probable tsunami source.
TSUNAMI_REGIONS = ("Costa", "Pacifico")

# Placeholders for values missing from the source.
UNKNOWN_STATE = "DESCONOCIDO"
UNKNOWN_LABEL = "Desconocida"
UNKNOWN_MAGNITUDE = "Sin magnitud"
UNKNOWN_NUMBER = -1


class MagnitudeBand(NamedTuple):
    """A magnitude band with an inclusive lower bound and an exclusive upper bound."""

    id: int
    name: str
    lower: float
    upper: float
    description: str


# Magnitude bands in ascending order.
MAGNITUDE_BANDS = (
    MagnitudeBand(1, "Micro", 0.0, 2.0, "Generalmente no se siente"),
    MagnitudeBand(2, "Menor", 2.0, 4.0, "Se siente ligeramente"),
    MagnitudeBand(3, "Ligero", 4.0, 5.0, "Sacudida notable"),
    MagnitudeBand(4, "Moderado", 5.0, 6.0, "Puede causar danos menores"),
    MagnitudeBand(5, "Fuerte", 6.0, 7.0, "Danos en zonas pobladas"),
    MagnitudeBand(6, "Mayor", 7.0, 8.0, "Danos graves en areas extensas"),
    MagnitudeBand(7, "Gran sismo", 8.0, 10.0, "Devastacion en cientos de km"),
)

# Calendar lookups: months by season, month abbreviations and weekday names.
SEASONS = {
    "Primavera": (3, 4, 5),
    "Verano": (6, 7, 8),
    "Otono": (9, 10, 11),
    "Invierno": (12, 1, 2),
}
MONTH_LABELS = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Field values treated as null in a CSV export.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive bounds for a valid hypocentre. The defaults cover Mexico."""

    latitude: tuple[float, float] = (14.0, 33.0)
    longitude: tuple[float, float] = (-119.0, -86.0)
    depth_km: tuple[float, float] = (0.0, 700.0)


@dataclass(frozen=True)
class Settings:
    """Geographic settings and export format options for a catalogue.

    Records outside ``box`` are invalid. Distances of significant events are measured to ``origin``, a
    (latitude, longitude) pair, and major events in ``tsunami_regions`` are flagged.

    ``date_format`` is a Spark datetime pattern; if unset, dates are parsed as year-month-day. ``source_label`` and
    ``doi`` record the provenance of the exports and are copied into the manifest.
    """

    box: BoundingBox = BoundingBox()
    origin: tuple[float, float] = CAPITAL_COORDINATES
    tsunami_regions: tuple[str, ...] = TSUNAMI_REGIONS
    date_format: str | None = None
    preamble_lines: int = 4
    encoding: str = "ISO-8859-1"
    missing_tokens: tuple[str, ...] = NULL_TOKENS
    source_label: str = "sin fuente"
    doi: str = "sin doi"

    @property
    def header_line(self) -> int:
        return self.preamble_lines + 1


DEFAULT_SETTINGS = Settings()
