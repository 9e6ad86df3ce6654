"""Schemas for all input and persisted tables, as ordered mappings of column name to data type."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema containing only the named columns, in the order given."""
    return {name: schema[name] for name in names}


# CSV header names of the ten catalogue fields, with spaces replaced by underscores.
EXPORT_FIELDS = (
    "Fecha",
    "Hora",
    "Magnitud",
    "Latitud",
    "Longitud",
    "Profundidad",
    "Referencia_de_localizacion",
    "Fecha_UTC",
    "Hora_UTC",
    "Estatus",
)
RAW_FIELDS = tuple(name.lower() for name in EXPORT_FIELDS)

# Natural key: records that match on these columns describe the same earthquake.
EVENT_KEY = ("fecha_local", "hora_local", "latitud", "longitud")

# Sort keys that define the record order for each source.
CATALOG_ORDER_COLUMNS = ("fila",)
EXPORT_ORDER_COLUMNS = ("id_archivo", "linea")
NOTICE_ORDER_COLUMNS = ("emitido", "id_aviso")

LOCATION_FIELDS = {
    "estado": "string",
    "region_sismica": "string",
    "zona_geografica": "string",
}

RAW_CATALOG = {"fila": "bigint"} | dict.fromkeys(RAW_FIELDS, "string")
NOTICES = {"id_aviso": "bigint", "emitido": "timestamp_ntz"} | dict.fromkeys(
    RAW_FIELDS, "string"
)
SOURCE_FILES = {"id_archivo": "bigint", "archivo": "string", "contenido": "binary"}
STATES = {"codigo": "string"} | LOCATION_FIELDS
TOWNS = {
    "id_ciudad": "bigint",
    "nombre": "string",
    "codigo": "string",
    "latitud": "double",
    "longitud": "double",
}
SAVED_FILTERS = {
    "id_filtro": "bigint",
    "anio_min": "int",
    "anio_max": "int",
    "mag_min": "double",
    "mag_max": "double",
    "regiones": "array<string>",
}

MANIFEST = {
    "id_archivo": "bigint",
    "archivo": "string",
    "ruta": "string",
    "tamano_bytes": "bigint",
    "hash_md5": "string",
    "hash_sha256": "string",
    "fecha_ingesta": "string",
    "total_lineas_archivo": "bigint",
    "lineas_header_omitidas": "int",
    "registros_esperados": "bigint",
    "fuente": "string",
    "doi": "string",
}
BRONZE = {
    "id_archivo": "bigint",
    "linea": "bigint",
    **dict.fromkeys(EXPORT_FIELDS, "string"),
    "linea_corrupta": "string",
    "anio_evento": "int",
    "ingesta_ts": "string",
    "capa": "string",
}
REJECTED_FILES = select_fields(MANIFEST, "id_archivo", "archivo") | {"motivo": "string"}
QUARANTINE = {
    "Fecha": "string",
    "Hora": "string",
    "latitud": "double",
    "longitud": "double",
    "profundidad_km": "double",
    "referencia": "string",
}
SILVER = {
    "fecha_local": "date",
    "hora_local": "string",
    "fecha_utc": "date",
    "hora_utc": "string",
    "magnitud": "double",
    "magnitud_disponible": "boolean",
    "clasificacion_magnitud": "string",
    "latitud": "double",
    "longitud": "double",
    "profundidad_km": "double",
    "referencia": "string",
    **LOCATION_FIELDS,
    "estatus": "string",
    "anio": "int",
    "mes": "int",
    "dia": "int",
    "hora_del_dia": "int",
    "dia_semana": "string",
    "estacion": "string",
    "decada": "int",
}
REVISED_SILVER = (
    SILVER | select_fields(NOTICES, "id_aviso", "emitido") | {"accion": "string"}
)

ACTIVITY_METRICS = {
    "total_sismos": "bigint",
    "magnitud_promedio": "double",
    "magnitud_maxima": "double",
}
MAGNITUDE_COUNT_METRICS = {"sismos_mag5_plus": "bigint", "sismos_mag7_plus": "bigint"}
GOLD_REGIONAL = (
    LOCATION_FIELDS
    | select_fields(SILVER, "anio")
    | ACTIVITY_METRICS
    | {"profundidad_promedio": "double"}
    | MAGNITUDE_COUNT_METRICS
)
TEMPORAL_DIMENSIONS = select_fields(
    SILVER, "hora_del_dia", "dia_semana", "mes", "estacion"
)
GOLD_TEMPORAL = TEMPORAL_DIMENSIONS | ACTIVITY_METRICS
TEMPORAL_BY_YEAR = {
    **select_fields(SILVER, "anio"),
    **TEMPORAL_DIMENSIONS,
    **select_fields(ACTIVITY_METRICS, "total_sismos", "magnitud_maxima"),
    "con_magnitud": "bigint",
    "suma_magnitud": "double",
}
GOLD_SIGNIFICANT = {
    **select_fields(
        SILVER, "fecha_local", "hora_local", "magnitud", "clasificacion_magnitud"
    ),
    **select_fields(SILVER, "latitud", "longitud", "profundidad_km"),
    **LOCATION_FIELDS,
    "distancia_cdmx_km": "double",
    "tsunami_probable": "boolean",
    **select_fields(SILVER, "estatus", "anio"),
}
GOLD_ANNUAL = (
    select_fields(SILVER, "anio", "decada") | ACTIVITY_METRICS | MAGNITUDE_COUNT_METRICS
)
GOLD_MONTHLY = select_fields(SILVER, "anio", "mes") | ACTIVITY_METRICS

DATA_DICTIONARY = {
    "tabla": "string",
    "columna": "string",
    "posicion": "int",
    "tipo": "string",
    "particion": "boolean",
    "filas": "bigint",
    "nulos": "bigint",
    "significado": "string",
    "regla_nulos": "string",
    "unidad": "string",
}

DIM_LOCATION = {
    "id_ubicacion": "bigint",
    "referencia_original": "string",
} | LOCATION_FIELDS
DIM_TIME = {
    "id_tiempo": "int",
    "fecha": "date",
    "anio": "smallint",
    "mes": "tinyint",
    "dia": "tinyint",
    "hora_del_dia": "tinyint",
    "dia_semana": "string",
    "estacion": "string",
    "decada": "smallint",
}
DIM_MAGNITUDE = {
    "id_clasificacion": "int",
    "categoria": "string",
    "rango_min": "double",
    "rango_max": "double",
    "descripcion": "string",
}
FACTS = {
    "id_sismo": "bigint",
    **select_fields(
        SILVER, "fecha_local", "hora_local", "fecha_utc", "hora_utc", "magnitud"
    ),
    **select_fields(SILVER, "latitud", "longitud", "profundidad_km", "estatus"),
    "id_ubicacion": "bigint",
    "id_tiempo": "int",
    "id_clasificacion": "int",
}
