"""Parse, validate and deduplicate raw text records into Silver events.

The order of the steps matters: records are validated before deduplication, so that a rejected record never
displaces a valid one with the same key.

Throughout the library, *events* are Silver rows with two extra columns: a unique row ID ``fila``, and the event time
``t`` in whole epoch seconds, which is null if the UTC date or time cannot be parsed.
"""

import math
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import (
    DEFAULT_SETTINGS,
    UNKNOWN_LABEL,
    UNKNOWN_NUMBER,
    UNKNOWN_STATE,
    BoundingBox,
    Settings,
)
from quakehouse.functions.dates import calendar_columns
from quakehouse.functions.magnitude import band_name, is_significant
from quakehouse.functions.parsing import (
    naive_epoch_seconds,
    parse_date,
    parse_hour,
    parse_number,
)
from quakehouse.functions.places import code_key, state_code
from quakehouse.operators.relational import (
    broadcast_if_small,
    first_per_key,
    min_row_per_key,
)
from quakehouse.schemas import (
    CATALOG_ORDER_COLUMNS,
    EVENT_KEY,
    EXPORT_FIELDS,
    EXPORT_ORDER_COLUMNS,
    LOCATION_FIELDS,
    RAW_FIELDS,
)

RECORDS_PER_BUCKET = 1_000_000

_SAMPLES_PER_BUCKET = 1000
_UNKNOWN_LOCATION = {
    "estado": UNKNOWN_STATE,
    "region_sismica": UNKNOWN_LABEL,
    "zona_geografica": UNKNOWN_LABEL,
}


def bronze_to_raw_records(bronze: DataFrame) -> DataFrame:
    """Convert Bronze rows to raw records, keeping the ordering columns and the ten text fields but not the lineage."""
    return bronze.select(*EXPORT_ORDER_COLUMNS, *EXPORT_FIELDS).toDF(
        *EXPORT_ORDER_COLUMNS, *RAW_FIELDS
    )


def prefilter_years(
    raw: DataFrame,
    spans: Iterable[tuple[int, int]],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop records that cannot fall in any of the inclusive year ranges, before parsing.

    Dates that start with the year can be compared as strings, so the filter is pushed down and skips whole row groups.
    """
    if settings.date_format:
        return raw
    date_str = F.col("fecha")
    predicates = (
        date_str.between(f"{start_year:04d}-", f"{min(end_year, 9999):04d}.")
        for start_year, end_year in spans
    )
    return raw.where(reduce(or_, predicates, F.lit(False)))


@cache
def _is_inside_box(box: BoundingBox) -> Column:
    """Check the bounding box. Never null, so a record with a missing coordinate is rejected, not silently dropped."""
    return F.coalesce(
        F.col("latitud").between(*box.latitude)
        & F.col("longitud").between(*box.longitude)
        & F.col("profundidad_km").between(*box.depth_km),
        F.lit(False),
    )


@cache
def _typed_columns(date_format: str | None) -> tuple[Column, ...]:
    validation_fields = F.struct(
        parse_date(F.col("fecha"), date_format).alias("fecha_local"),
        parse_number(F.col("latitud")).alias("latitud"),
        parse_number(F.col("longitud")).alias("longitud"),
        parse_number(F.col("profundidad")).alias("profundidad_km"),
    )
    utc_date = parse_date(F.col("fecha_utc"), date_format)
    location = F.col("referencia_de_localizacion")
    return (
        # The generator blocks predicate pushdown. Without it, each bounds check would parse its field again.
        F.inline(F.array(validation_fields)),
        F.col("hora").alias("hora_local"),
        utc_date.alias("fecha_utc"),
        naive_epoch_seconds(utc_date, F.col("hora_utc")).alias("t"),
        parse_number(F.col("magnitud")).alias("magnitud"),
        location.alias("referencia"),
        code_key(state_code(location)).alias("code_key"),
    )


def parse_records(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Parse the dates and numbers of every raw record, and add the event time ``t`` and the ``en_rango`` flag.

    Columns other than the ten text fields pass through, and ``fecha`` keeps the original date string.
    """
    passthrough_cols = [name for name in raw.columns if name not in RAW_FIELDS]
    records = raw.select(
        *passthrough_cols,
        "fecha",
        "hora_utc",
        "estatus",
        *_typed_columns(settings.date_format),
    )
    return records.withColumn("en_rango", _is_inside_box(settings.box))


def is_undated() -> Column:
    """Match records inside the bounding box with no parseable date. These are neither kept nor quarantined."""
    return F.col("en_rango") & F.col("fecha_local").isNull()


def is_valid() -> Column:
    """Match records that have a date and are inside the bounding box."""
    return F.col("en_rango") & F.col("fecha_local").isNotNull()


def filter_valid(records: DataFrame) -> DataFrame:
    """Return the parsed records that have a date and are inside the bounding box."""
    return records.where(is_valid()).drop("en_rango", "fecha")


def rejected(
    records: DataFrame, position_cols: Sequence[str] = CATALOG_ORDER_COLUMNS
) -> DataFrame:
    """Return the parsed records outside the bounding box, with the columns needed to trace them to the source."""
    return records.where(~F.col("en_rango")).select(
        *position_cols,
        F.col("fecha").alias("Fecha"),
        F.col("hora_local").alias("Hora"),
        "latitud",
        "longitud",
        "profundidad_km",
        "referencia",
    )


def with_state_columns(records: DataFrame, states: DataFrame) -> DataFrame:
    """Replace each record's state code with its state, seismic region and geographic zone."""
    lookup = broadcast_if_small(
        states.select(code_key(F.col("codigo")).alias("code_key"), *LOCATION_FIELDS)
    )
    return (
        records.join(lookup, "code_key", "left")
        .drop("code_key")
        .fillna(_UNKNOWN_LOCATION)
    )


@cache
def _derived_columns() -> dict[str, Column]:
    magnitude = F.col("magnitud")
    return {
        "magnitud_disponible": magnitude.isNotNull(),
        "clasificacion_magnitud": band_name(magnitude),
        "hora_del_dia": F.coalesce(
            parse_hour(F.col("hora_local")), F.lit(UNKNOWN_NUMBER)
        ),
        **calendar_columns(F.col("fecha_local")),
    }


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Add the magnitude class and the calendar columns, which are based on the local date and time."""
    return records.withColumns(_derived_columns())


def clean_records(
    records: DataFrame,
    states: DataFrame,
    order_by: Sequence[str | Column] = CATALOG_ORDER_COLUMNS,
) -> DataFrame:
    """Build Silver rows from parsed records, keeping the first valid record per event key in the given order."""
    return with_derived_columns(
        with_state_columns(
            first_per_key(filter_valid(records), EVENT_KEY, order_by), states
        )
    )


def clean_records_by_year(
    raw: DataFrame,
    states: DataFrame,
    order_by: Sequence[str | Column] = CATALOG_ORDER_COLUMNS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply the ``clean_records`` logic to raw records, using one shuffle to both deduplicate and partition by year.

    Each year is hashed by event key into as many buckets as its size requires. A year is deduplicated in a separate
    shuffle first only if duplicates of one event would skew a bucket. Bucket counts and skew are estimated from a
    sample, which affects only the partitioning, not which rows are returned.
    """
    year = F.year("fecha_local")
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, RECORDS_PER_BUCKET)
    key_counts = (
        filter_valid(
            parse_records(
                raw.sample(samples_per_bucket / RECORDS_PER_BUCKET, seed=0), settings
            )
        )
        .groupBy(*EVENT_KEY)
        .count()
    )
    year_stats = key_counts.groupBy(year).agg(F.sum("count"), F.max("count")).collect()
    is_skewed = year.isin(
        [
            yr
            for yr, _, max_key_count in year_stats
            if max_key_count > samples_per_bucket / 10
        ]
    )
    bucket_counts = (
        F.when(year == yr, math.ceil(total / samples_per_bucket))
        for yr, total, _ in year_stats
        if total > samples_per_bucket
    )
    partition_cols = {
        "anio": year,
        "bucket": F.pmod(F.xxhash64(*EVENT_KEY), F.coalesce(*bucket_counts, F.lit(1))),
    }

    records = filter_valid(parse_records(raw, settings))
    records = records.where(~is_skewed).unionByName(
        first_per_key(records.where(is_skewed), EVENT_KEY, order_by)
    )
    events = first_per_key(
        records.withColumns(partition_cols).repartition(*partition_cols),
        [*partition_cols, *EVENT_KEY],
        order_by,
    )
    # Keep the existing ``anio`` column: rows are already sorted by it, and recomputing it would make the writer re-sort.
    derived_cols = {
        name: column for name, column in _derived_columns().items() if name != "anio"
    }
    return with_state_columns(events, states).withColumns(derived_cols).drop("bucket")


def catalog_events(
    catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build events from a raw catalogue without persisting Silver. Use ``with_state_columns`` to add their state."""
    return with_derived_columns(
        min_row_per_key(
            filter_valid(parse_records(catalog, settings)), EVENT_KEY, "fila"
        )
    )


def significant_events(
    catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``catalog_events`` of magnitude 5 or more.

    A record below the threshold may be the first report of an event later reported above it, so the filter must run
    after deduplication. Such records only need their key and ``fila``; their other fields are not parsed or shuffled.
    """
    records = filter_valid(parse_records(catalog, settings))
    meets_threshold = is_significant(F.col("magnitud"))
    payload = {
        name: F.when(meets_threshold, F.col(name))
        for name in records.columns
        if name not in (*EVENT_KEY, "fila")
    }
    return with_derived_columns(
        min_row_per_key(records.withColumns(payload), EVENT_KEY, "fila").where(
            meets_threshold
        )
    )


def with_event_time(silver: DataFrame) -> DataFrame:
    """Add the event time ``t``, which is not stored in Silver."""
    return silver.withColumn(
        "t", naive_epoch_seconds(F.col("fecha_utc"), F.col("hora_utc"))
    )
