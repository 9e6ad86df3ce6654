"""DuckDB reference implementation of the layers, as CTEs shared by the query modules' ``_SQL`` constants.

The SQL favours readability over performance and shares no code with the Spark operators it validates.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def date_sql(column: str) -> str:
    return rf"if(regexp_full_match({column}, '\d{{4}}-\d\d?-\d\d?') AND {column} >= '0001', TRY_CAST({column} AS DATE), NULL)"


def time_sql(column: str) -> str:
    """Return SQL that parses a time string into seconds since midnight, or NULL if it is invalid."""
    hours, minutes, seconds = (
        f"TRY_CAST(split_part({column}, ':', {part}) AS BIGINT)" for part in (1, 2, 3)
    )
    return rf"""if(regexp_full_match({column}, '\d\d?:\d\d?:\d\d?')
        AND {hours} < 24 AND {minutes} < 60 AND {seconds} < 60, 3600 * {hours} + 60 * {minutes} + {seconds}, NULL)"""


def number_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ' || chr(9))"
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    is_numeric = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def distance_between_sql(left_alias: str, right_alias: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates of two table aliases."""
    return distance_sql(
        f"{left_alias}.latitud",
        f"{left_alias}.longitud",
        f"{right_alias}.latitud",
        f"{right_alias}.longitud",
    )


def rounded_mean_sql(column: str) -> str:
    return f"round(avg({column})::DECIMAL(30, 8), 2)::DOUBLE"


def timestamp_sql(epoch_seconds: str) -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)"


EVENT_KEY_SQL = "fecha_local, hora_local, latitud, longitud"
SILVER_COLUMNS = """fecha_local, hora_local, fecha_utc, hora_utc, magnitud, magnitud_disponible, clasificacion_magnitud,
    latitud, longitud, profundidad_km, referencia, estado, region_sismica, zona_geografica, estatus,
    anio, mes, dia, hora_del_dia, dia_semana, estacion, decada"""
ACTIVITY_AGGREGATES = "count(*) AS total_sismos, avg(magnitud) AS magnitud_promedio, max(magnitud) AS magnitud_maxima"
STRONG_EVENT_COUNTS = """count(*) FILTER (magnitud >= 5) AS sismos_mag5_plus,
    count(*) FILTER (magnitud >= 7) AS sismos_mag7_plus"""
REGIONAL_COLUMNS = f"""estado, region_sismica, zona_geografica, anio, {ACTIVITY_AGGREGATES},
    avg(profundidad_km) AS profundidad_promedio, {STRONG_EVENT_COUNTS}"""
MAGNITUDE_CLASS_SQL = """CASE WHEN magnitud IS NULL OR magnitud < 0 OR magnitud >= 10 THEN 'Sin magnitud'
    WHEN magnitud < 2 THEN 'Micro' WHEN magnitud < 4 THEN 'Menor' WHEN magnitud < 5 THEN 'Ligero'
    WHEN magnitud < 6 THEN 'Moderado' WHEN magnitud < 7 THEN 'Fuerte' WHEN magnitud < 8 THEN 'Mayor'
    ELSE 'Gran sismo' END"""
STRONGEST_FIRST_ORDER = (
    "magnitud DESC, fecha_local, hora_local NULLS LAST, latitud, longitud"
)


def _records_sql(source_table: str, order_columns: str) -> str:
    """Return SQL for all raw records with the Silver columns, ``inside``, ``is_valid`` and ``t`` (epoch seconds)."""
    return f"""
    SELECT r.*,
        coalesce(latitud BETWEEN 14 AND 33 AND longitud BETWEEN -119 AND -86 AND profundidad_km BETWEEN 0 AND 700,
            false) AS inside,
        inside AND fecha_local IS NOT NULL AS is_valid,
        coalesce(s.estado, 'DESCONOCIDO') AS estado,
        coalesce(s.region_sismica, 'Desconocida') AS region_sismica,
        coalesce(s.zona_geografica, 'Desconocida') AS zona_geografica,
        magnitud IS NOT NULL AS magnitud_disponible,
        {MAGNITUDE_CLASS_SQL} AS clasificacion_magnitud,
        year(fecha_local)::INT AS anio, month(fecha_local)::INT AS mes, day(fecha_local)::INT AS dia,
        coalesce(local_seconds // 3600, -1)::INT AS hora_del_dia,
        dayname(fecha_local) AS dia_semana,
        ['Invierno', 'Primavera', 'Verano', 'Otono', 'Invierno'][1 + mes // 3] AS estacion,
        (anio // 10 * 10)::INT AS decada,
        (fecha_utc - DATE '1970-01-01') * 86400 + {time_sql("hora_utc")} AS t,
        round({distance_sql("latitud", "longitud", "19.4326", "-99.1332")}, 2) AS distancia_cdmx_km,
        coalesce(magnitud >= 7 AND s.region_sismica IN ('Costa', 'Pacifico'), false) AS tsunami_probable
    FROM (
        SELECT {order_columns}, fecha AS fecha_texto, {date_sql("fecha")} AS fecha_local, hora AS hora_local,
            {time_sql("hora")} AS local_seconds, {date_sql("fecha_utc")} AS fecha_utc, hora_utc,
            {number_sql("magnitud")} AS magnitud, {number_sql("profundidad")} AS profundidad_km,
            {number_sql("latitud")} AS latitud, {number_sql("longitud")} AS longitud,
            referencia_de_localizacion AS referencia, estatus,
            if(contains(referencia, ','), {strip_sql("split_part(referencia, ',', -1)")}, NULL) AS sufijo
        FROM {source_table}
    ) r
    LEFT JOIN (FROM estados WHERE regexp_full_match(codigo, '[A-ZÑ]{{2,4}}')) s ON s.codigo = r.sufijo"""


def gold_sql(events_table: str, prefix: str = "") -> str:
    """Return CTEs for the five Gold tables over ``events_table``, each named ``prefix`` plus its short name."""
    return f"""
{prefix}regional AS (SELECT {REGIONAL_COLUMNS} FROM {events_table} GROUP BY ALL),
{prefix}temporal AS (SELECT hora_del_dia, dia_semana, mes, estacion, {ACTIVITY_AGGREGATES} FROM {events_table} GROUP BY ALL),
{prefix}annual AS (SELECT anio, decada, {ACTIVITY_AGGREGATES}, {STRONG_EVENT_COUNTS} FROM {events_table} GROUP BY ALL),
{prefix}monthly AS (SELECT anio, mes, {ACTIVITY_AGGREGATES} FROM {events_table} GROUP BY ALL),
{prefix}significant AS (
    SELECT fecha_local, hora_local, magnitud, clasificacion_magnitud, latitud, longitud, profundidad_km,
        estado, region_sismica, zona_geografica, distancia_cdmx_km, tsunami_probable, estatus, anio
    FROM {events_table} WHERE magnitud >= 5
)"""


def gold_totals_sql(prefix: str = "") -> str:
    """Return SQL for the control totals of the tables defined by ``gold_sql``."""
    totals = """count(*) AS filas, coalesce(sum(total_sismos), 0)::BIGINT AS eventos,
    sum(magnitud_maxima) AS suma_magnitud"""
    return f"""SELECT 'gold_sismicidad_regional' AS tabla, {totals} FROM {prefix}regional
UNION ALL SELECT 'gold_patrones_temporales', {totals} FROM {prefix}temporal
UNION ALL SELECT 'gold_sismos_significativos', count(*), count(*), sum(magnitud) FROM {prefix}significant
UNION ALL SELECT 'gold_evolucion_historica_anual', {totals} FROM {prefix}annual
UNION ALL SELECT 'gold_evolucion_historica_mensual', {totals} FROM {prefix}monthly"""


def _layers_sql(source_table: str, order_columns: str) -> str:
    return f"""
records AS MATERIALIZED ({_records_sql(source_table, order_columns)}),
silver AS (FROM records WHERE is_valid QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY {order_columns}) = 1),
{gold_sql("silver")}"""


def events_sql(source_table: str) -> str:
    """Return SQL for the valid, deduplicated events in a table of raw records."""
    return f"""FROM ({_records_sql(source_table, "fila")})
    WHERE is_valid QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY fila) = 1"""


CATALOG_CTE = _layers_sql("sismos_raw", "fila")

NOTICES_CTE = f"""
delivered AS MATERIALIZED ({_records_sql("avisos", "id_aviso, emitido")}),
notices AS (SELECT DISTINCT * FROM delivered WHERE is_valid)"""

EXPORTS_CTE = rf"""
texts AS MATERIALIZED (
    SELECT id_archivo, hex(contenido) AS bytes, coalesce(array_to_string(
        list_transform(regexp_extract_all(bytes, '..'), lambda pair: chr(('0x' || pair)::INT)), ''), '') AS body
    FROM archivos
),
lines AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda part: if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part)) AS fields
    FROM (
        SELECT id_archivo, unnest(parts) AS line, generate_subscripts(parts, 1)::BIGINT AS linea
        FROM (
            SELECT id_archivo, regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
            FROM texts WHERE body <> ''
        )
    )
),
accepted AS (
    SELECT id_archivo FROM lines
    WHERE linea = 5 AND list_transform(fields, lambda part: replace({strip_sql("part")}, ' ', '_')) = [
        'Fecha', 'Hora', 'Magnitud', 'Latitud', 'Longitud', 'Profundidad', 'Referencia_de_localizacion',
        'Fecha_UTC', 'Hora_UTC', 'Estatus']
),
body AS (
    SELECT *, regexp_full_match(line, '[ \t]*') AS blank FROM lines JOIN accepted USING (id_archivo) WHERE linea > 5
),
bronze AS (
    SELECT id_archivo, linea, f[1] AS fecha, f[2] AS hora, f[3] AS magnitud, f[4] AS latitud, f[5] AS longitud,
        f[6] AS profundidad, f[7] AS referencia_de_localizacion, f[8] AS fecha_utc, f[9] AS hora_utc, f[10] AS estatus
    FROM (
        SELECT *, list_transform(fields, lambda part: if(list_contains(
            ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'], part), NULL, part)) AS f
        FROM body WHERE NOT blank
    )
)"""

EXPORTED_CATALOG_CTE = f"{EXPORTS_CTE}, {_layers_sql('bronze', 'id_archivo, linea')}"

# Apply the dashboard's default filter to the layers in CATALOG_CTE.
FILTERED_CTE = f"""{CATALOG_CTE},
shown AS (FROM significant WHERE anio >= 2000 AND magnitud <= 8.5),
shown_regional AS (FROM regional WHERE anio >= 2000 AND region_sismica IN (SELECT region_sismica FROM significant))"""
