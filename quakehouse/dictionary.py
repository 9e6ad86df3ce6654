"""Data dictionary: the description, nullability and unit of each Bronze, Silver and Gold column."""

from typing import NamedTuple

_NEVER_NULL_NOTE = "Never null."
_RAW_FIELD_NULL_NOTE = "Null if the field is absent, empty or a token such as NA."
_NO_MAGNITUDE_NULL_NOTE = "Null if none of the row's events has a magnitude."
_EVENTS = "earthquakes"
_MAGNITUDE = "magnitude units"


class ColumnDoc(NamedTuple):
    meaning: str
    null_rule: str = _NEVER_NULL_NOTE
    unit: str | None = None


# A column name has the same meaning in every table. Keys are case-sensitive: Bronze keeps the export header's casing.
COLUMN_DOCS = {
    "id_archivo": ColumnDoc(
        "Number of the export that the line came from; the lowest wins among duplicates."
    ),
    "linea": ColumnDoc(
        "Physical line of the export, counted from 1 and with the preamble."
    ),
    "Fecha": ColumnDoc("Local date, as written.", _RAW_FIELD_NULL_NOTE),
    "Hora": ColumnDoc("Local time of day, as written.", _RAW_FIELD_NULL_NOTE),
    "Magnitud": ColumnDoc(
        "Magnitude, as written; it may be a remark instead of a number.",
        _RAW_FIELD_NULL_NOTE,
        _MAGNITUDE,
    ),
    "Latitud": ColumnDoc(
        "Latitude of the epicentre, as written.", _RAW_FIELD_NULL_NOTE, "degrees north"
    ),
    "Longitud": ColumnDoc(
        "Longitude of the epicentre, as written.", _RAW_FIELD_NULL_NOTE, "degrees east"
    ),
    "Profundidad": ColumnDoc(
        "Depth of the hypocentre, as written.", _RAW_FIELD_NULL_NOTE, "km"
    ),
    "Referencia_de_localizacion": ColumnDoc(
        "Distance and bearing from a town, ending in a state code.",
        _RAW_FIELD_NULL_NOTE,
    ),
    "Fecha_UTC": ColumnDoc("Date in UTC, as written.", _RAW_FIELD_NULL_NOTE),
    "Hora_UTC": ColumnDoc("Time of day in UTC, as written.", _RAW_FIELD_NULL_NOTE),
    "Estatus": ColumnDoc(
        "Whether the solution is a first or a revised one, as written.",
        _RAW_FIELD_NULL_NOTE,
    ),
    "linea_corrupta": ColumnDoc(
        "The whole text of an over-long line.",
        "Null unless the line has more than ten fields.",
    ),
    "anio_evento": ColumnDoc("Year of the local date, or -1 if that is unreadable."),
    "ingesta_ts": ColumnDoc("When the load began, as ISO text in UTC."),
    "capa": ColumnDoc("The layer's name, always 'bronze'."),
    "fecha_local": ColumnDoc("Local date of the event; part of its key."),
    "hora_local": ColumnDoc(
        "Local time as its exact text; part of the event's key.",
        "Null if the record gives none.",
    ),
    "fecha_utc": ColumnDoc(
        "Date of the event in UTC.", "Null if it is missing or no real day."
    ),
    "hora_utc": ColumnDoc(
        "Time of day in UTC, as its exact text.", "Null if the record gives none."
    ),
    "magnitud": ColumnDoc(
        "Size of the event as reported; nothing is imputed.",
        "Null if it is missing or no number, which is never so for a significant event.",
        _MAGNITUDE,
    ),
    "magnitud_disponible": ColumnDoc("Whether the event has a magnitude."),
    "clasificacion_magnitud": ColumnDoc(
        "Magnitude class; 'Sin magnitud' if the magnitude is missing or off the scale."
    ),
    "latitud": ColumnDoc(
        "Latitude of the epicentre; part of the event's key.", unit="degrees north"
    ),
    "longitud": ColumnDoc(
        "Longitude of the epicentre; part of the event's key.", unit="degrees east"
    ),
    "profundidad_km": ColumnDoc("Depth of the hypocentre.", unit="km"),
    "referencia": ColumnDoc(
        "The location text, unchanged.", "Null if the record gives none."
    ),
    "estado": ColumnDoc(
        "State of the code that ends the location text; 'DESCONOCIDO' without a known code."
    ),
    "region_sismica": ColumnDoc(
        "Seismic region of the state; 'Desconocida' without a state."
    ),
    "zona_geografica": ColumnDoc(
        "Geographic zone of the region; 'Desconocida' without a state."
    ),
    "estatus": ColumnDoc(
        "Whether the solution is a first or a revised one.",
        "Null if the record gives none.",
    ),
    "anio": ColumnDoc("Year of the local date."),
    "mes": ColumnDoc("Month of the local date, from 1 to 12."),
    "dia": ColumnDoc("Day of the month of the local date."),
    "hora_del_dia": ColumnDoc(
        "Local hour from 0 to 23, or -1 if the time is unreadable."
    ),
    "dia_semana": ColumnDoc("English name of the local weekday."),
    "estacion": ColumnDoc(
        "Northern season of the local month; spring is March to May."
    ),
    "decada": ColumnDoc("First year of the local date's decade."),
    "total_sismos": ColumnDoc(
        "The row's events, with or without a magnitude.", unit=_EVENTS
    ),
    "magnitud_promedio": ColumnDoc(
        "Mean of the known magnitudes, unrounded.", _NO_MAGNITUDE_NULL_NOTE, _MAGNITUDE
    ),
    "magnitud_maxima": ColumnDoc(
        "Greatest known magnitude.", _NO_MAGNITUDE_NULL_NOTE, _MAGNITUDE
    ),
    "profundidad_promedio": ColumnDoc("Mean depth of the row's events.", unit="km"),
    "sismos_mag5_plus": ColumnDoc(
        "The row's events of magnitude 5 or more.", unit=_EVENTS
    ),
    "sismos_mag7_plus": ColumnDoc(
        "The row's events of magnitude 7 or more.", unit=_EVENTS
    ),
    "distancia_cdmx_km": ColumnDoc(
        "Great-circle distance to the origin, by default Mexico City.", unit="km"
    ),
    "tsunami_probable": ColumnDoc(
        "Whether the magnitude is 7 or more and the region is a tsunami region."
    ),
}
