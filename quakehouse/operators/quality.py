"""Data quality metrics: Silver completeness, and the records that cleaning dropped or could not parse."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import (
    DEFAULT_SETTINGS,
    SIGNIFICANT_MAGNITUDE,
    UNKNOWN_NUMBER,
    UNKNOWN_STATE,
    Settings,
)
from quakehouse.functions.magnitude import count_at_least, is_significant
from quakehouse.functions.parsing import (
    naive_epoch_seconds,
    parse_date,
    parse_number,
    parse_time,
)
from quakehouse.functions.places import suffix
from quakehouse.operators import silver as cleaning
from quakehouse.operators.relational import skew_join, union_all
from quakehouse.schemas import EVENT_KEY, EXPORT_FIELDS, RAW_FIELDS
from quakehouse.sources.lookups import create_literal_df
from quakehouse.sources.scratch import stage


def _percent(condition: Column) -> Column:
    return F.try_divide(100 * F.count_if(condition), F.count("*"))


def _has_state() -> Column:
    return F.col("estado") != UNKNOWN_STATE


def silver_profile(silver: DataFrame) -> DataFrame:
    """Return one row with Silver's row count, magnitude and state coverage, and year range."""
    return silver.agg(
        F.count("*").alias("total"),
        F.count("magnitud").alias("con_magnitud"),
        _percent(F.col("magnitud").isNotNull()).alias("pct_magnitud"),
        F.count_if(_has_state()).alias("estados_ok"),
        _percent(_has_state()).alias("pct_estados"),
        F.min("anio").alias("anio_min"),
        F.max("anio").alias("anio_max"),
    )


def field_completeness(silver: DataFrame) -> DataFrame:
    """Return the percentage of events populated for each of magnitude, state, coordinates and date."""
    coverage = silver.agg(
        _percent(F.col("magnitud").isNotNull()).alias("Magnitud"),
        _percent(_has_state()).alias("Estado"),
        _percent(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()).alias(
            "Coordenadas"
        ),
        _percent(F.col("fecha_local").isNotNull()).alias("Fecha"),
    )
    return coverage.unpivot([], coverage.columns, "campo", "cobertura_pct")


def magnitude_histogram(silver: DataFrame, num_bins: int = 40) -> DataFrame:
    """Count events in equal-width magnitude bins, including empty bins. Returns a single bin if min equals max.

    Events are scanned once into a count per magnitude, from which both the range and the bins are derived.
    """
    magnitude = F.col("magnitud")
    min_magnitude = F.col("least")
    max_magnitude = F.col("greatest")
    counts = stage(silver.where(magnitude.isNotNull()).groupBy("magnitud").count())
    bounds = {
        "least": counts.agg(F.min(magnitude)).scalar(),
        "greatest": counts.agg(F.max(magnitude)).scalar(),
    }

    bin_index = F.coalesce(
        F.floor(
            F.try_divide(
                num_bins * (magnitude - min_magnitude), max_magnitude - min_magnitude
            )
        ),
        F.lit(0),
    )
    binned = counts.withColumns(bounds).withColumn(
        "bin", F.least(bin_index, F.lit(num_bins - 1)).cast("int") + 1
    )
    all_bins = F.explode(F.sequence(F.lit(1), F.col("bin")))
    zero_counts = binned.where(magnitude == max_magnitude).select(
        all_bins.alias("bin"), min_magnitude, max_magnitude, F.lit(0).alias("count")
    )

    def bin_edge(index: Column) -> Column:
        return F.round(
            min_magnitude + index * (max_magnitude - min_magnitude) / num_bins, 9
        )

    return (
        union_all([binned, zero_counts])
        .groupBy("bin", min_magnitude, max_magnitude)
        .agg(F.sum("count").alias("count"))
        .select(
            "bin",
            bin_edge(F.col("bin") - 1).alias("lo"),
            bin_edge(F.col("bin")).alias("hi"),
            "count",
        )
        .orderBy("bin")
    )


def reconcile_row_counts(records: DataFrame) -> DataFrame:
    """Count rejected, duplicate, undated and retained typed records per year. The four counts sum to the Bronze total."""
    in_range = F.col("en_rango")
    has_date = F.col("fecha_local").isNotNull()
    record_count = F.col("count")
    # Rejected records are not deduplicated, so null their key to let partial aggregation combine them before the shuffle.
    dedup_key = [
        F.when(in_range, F.col(name)).alias(name)
        for name in EVENT_KEY
        if name != "fecha_local"
    ]
    return (
        records.groupBy(in_range, "fecha_local", *dedup_key)
        .count()
        .groupBy(
            F.coalesce(F.year("fecha_local"), F.lit(UNKNOWN_NUMBER)).alias(
                "anio_evento"
            )
        )
        .agg(
            F.sum(record_count).alias("bronze"),
            F.sum(F.when(in_range, 0).otherwise(record_count)).alias("rechazados"),
            F.sum(F.when(in_range, record_count - 1).otherwise(0)).alias("duplicados"),
            F.count_if(in_range & ~has_date).alias("sin_fecha"),
            F.count_if(in_range & has_date).alias("silver"),
        )
    )


def reconcile_manifest(
    manifest: DataFrame, accepted_files: DataFrame, data_lines: DataFrame
) -> DataFrame:
    """Compare expected and actual record counts per file, and link duplicate files to the first with the same checksum.

    ``accepted_files`` lists the files with a valid header, and ``data_lines`` the lines after it with their ``field_count``.
    """
    field_count = F.col("field_count")
    expected_field_count = len(EXPORT_FIELDS)
    line_counts = (
        union_all(
            [
                data_lines.select("id_archivo", field_count),
                accepted_files.select("id_archivo"),
            ]
        )
        .groupBy("id_archivo")
        .agg(
            F.lit(True).alias("cabecera_ok"),
            F.count_if(field_count > 0).alias("cargados"),
            F.count_if(field_count.between(1, expected_field_count - 1)).alias(
                "cortos"
            ),
            F.count_if(field_count > expected_field_count).alias("largos"),
            F.count_if(field_count == 0).alias("en_blanco"),
        )
    )
    first_file_by_hash = stage(
        manifest.groupBy("hash_sha256").agg(F.min("id_archivo").alias("original"))
    )
    count_columns = ["cargados", "cortos", "largos", "en_blanco"]
    return (
        skew_join(manifest, first_file_by_hash, ["hash_sha256"])
        .join(line_counts, "id_archivo", "left")
        .fillna({"cabecera_ok": False} | dict.fromkeys(count_columns, 0))
        .withColumn("copia_de", F.nullif("original", "id_archivo"))
        .select(
            "id_archivo",
            "registros_esperados",
            "cabecera_ok",
            *count_columns,
            "copia_de"
        )
    )


def summarize_export_contributions(records: DataFrame) -> DataFrame:
    """Count each export's typed Bronze records by validation outcome, with the date range of the valid ones.

    An event counts as ``aportados`` for the first export that reports it, so an export with none adds no new events.
    """
    valid_date = F.when(cleaning.is_valid(), F.col("fecha_local"))
    export_stats = records.groupBy("id_archivo").agg(
        F.count("*").alias("registros"),
        F.count_if(~F.col("en_rango")).alias("rechazados"),
        F.count_if(cleaning.is_undated()).alias("sin_fecha"),
        F.count(valid_date).alias("validos"),
        F.min(valid_date).alias("desde"),
        F.max(valid_date).alias("hasta"),
    )
    first_export_by_event = (
        cleaning.filter_valid(records)
        .groupBy(*EVENT_KEY)
        .agg(F.min("id_archivo").alias("id_archivo"))
    )
    new_event_counts = first_export_by_event.groupBy("id_archivo").agg(
        F.count("*").alias("aportados")
    )
    return export_stats.join(new_event_counts, "id_archivo", "left").fillna(
        0, "aportados"
    )


def profile_raw_fields(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each raw string field: null count, distinct count, maximum length and unparseable values.

    Values are aggregated first, so each distinct value is parsed and measured only once.
    """
    field = F.col("campo")
    value = F.col("texto")
    frequency = F.col("count")
    is_unparseable = value.isNotNull() & (
        F.when(
            field.isin("fecha", "fecha_utc"),
            parse_date(value, settings.date_format).isNull(),
        )
        .when(field.isin("hora", "hora_utc"), parse_time(value).isNull())
        .when(
            field.isin("magnitud", "latitud", "longitud", "profundidad"),
            parse_number(value).isNull(),
        )
        .otherwise(False)
    )
    value_counts = (
        raw.unpivot([], list(RAW_FIELDS), "campo", "texto")
        .groupBy(field, value)
        .count()
    )
    zero_count_rows = [(name, 0) for name in RAW_FIELDS]
    all_fields = create_literal_df(
        raw.sparkSession, zero_count_rows, {"campo": "string", "count": "bigint"}
    )
    most_frequent_first = F.struct((-frequency).alias("rarity"), value)
    return (
        union_all([value_counts, all_fields])
        .withColumn("unreadable", is_unparseable)
        .groupBy(field)
        .agg(
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("nulos"),
            F.count(value).alias("distintos"),
            F.max(F.length(value)).alias("largo_max"),
            F.sum(F.when(F.col("unreadable"), frequency).otherwise(0)).alias(
                "ilegibles"
            ),
            F.min(F.when(F.col("unreadable"), most_frequent_first))["texto"].alias(
                "ilegible_comun"
            ),
        )
    )


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Find events with several valid records, and flag those whose dropped duplicates conflict with the retained record."""

    def has_conflict(name: str) -> Column:
        return ~F.min(name).eqNullSafe(F.max(name)) | ~F.count(name).isin(
            F.lit(0), F.count("*")
        )

    return (
        cleaning.filter_valid(records)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("copias"),
            F.min("fila").alias("fila"),
            F.min_by("magnitud", "fila").alias("magnitud"),
            F.min("magnitud").alias("mag_min"),
            F.max("magnitud").alias("mag_max"),
            (has_conflict("magnitud") | has_conflict("profundidad_km")).alias(
                "en_conflicto"
            ),
        )
        .where(F.col("copias") > 1)
        .withColumn(
            "significativo_perdido",
            is_significant(F.col("mag_max")) & ~is_significant(F.col("magnitud")),
        )
    )


def respelled_duplicates(events: DataFrame) -> DataFrame:
    """Find duplicates left in Silver because the event key treats time formats like ``7:5:9`` and ``07:05:09`` as distinct."""
    return (
        events.groupBy(
            "fecha_local",
            parse_time(F.col("hora_local")).alias("seconds"),
            "latitud",
            "longitud",
        )
        .agg(
            F.count("*").alias("copias"),
            F.min("fila").alias("fila"),
            F.min("magnitud").alias("mag_min"),
            F.max("magnitud").alias("mag_max"),
        )
        .where(F.col("seconds").isNotNull() & (F.col("copias") > 1))
        .withColumnRenamed("seconds", "segundo_del_dia")
    )


def unknown_state_suffixes(events: DataFrame) -> DataFrame:
    """Count events with an unknown state by location suffix, with the first example of each suffix."""
    return (
        events.where(~_has_state())
        .groupBy(suffix(F.col("referencia")).alias("sufijo"))
        .agg(
            F.count("*").alias("eventos"),
            count_at_least(SIGNIFICANT_MAGNITUDE).alias("significativos"),
            F.min_by("referencia", "fila").alias("ejemplo"),
        )
    )


def utc_offsets(events: DataFrame) -> DataFrame:
    """Count events by year and offset between UTC and local time, with each offset's percentage of the year's events."""
    offset = F.col("t") - naive_epoch_seconds(F.col("fecha_local"), F.col("hora_local"))
    counts = stage(
        events.groupBy("anio", offset.alias("desfase_segundos")).agg(
            F.count("*").alias("eventos")
        )
    )
    yearly_totals = counts.groupBy("anio").agg(F.sum("eventos").alias("in_year"))
    return counts.join(yearly_totals, "anio").select(
        *counts.columns, (100 * F.col("eventos") / F.col("in_year")).alias("pct")
    )


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with a table's row count, event count and magnitude sum (null if it has no magnitudes)."""
    event_count = (
        F.zeroifnull(F.sum("total_sismos"))
        if "total_sismos" in df.columns
        else F.count("*")
    )
    magnitude_sums = [
        F.sum(name) for name in ("magnitud", "magnitud_maxima") if name in df.columns
    ]
    return df.select(
        F.lit(table_name).alias("tabla"),
        F.count("*").alias("filas"),
        event_count.alias("eventos"),
        F.coalesce(*magnitude_sums, F.lit(None).cast("double")).alias("suma_magnitud"),
    )


def measure_staleness(
    stored: DataFrame, expected: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Compare a stored table with the expected one, and return one row counting missing, extra, stale and matching keys.

    Comparisons are null-safe. Doubles may differ by ``tolerance`` times the larger absolute value (at least 1), because
    the summation order of floating-point averages is non-deterministic.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*key).alias("key"), F.struct(*stored.columns).alias(alias)
        )

    def column_matches(name: str, dtype: str) -> Column:
        stored_value = F.col("stored")[name]
        expected_value = F.col("expected")[name]
        if dtype != "double":
            return stored_value.eqNullSafe(expected_value)
        is_close = F.abs(stored_value - expected_value) <= tolerance * F.greatest(
            F.lit(1.0), F.abs(stored_value), F.abs(expected_value)
        )
        return F.coalesce(is_close, stored_value.eqNullSafe(expected_value))

    in_both = F.isnotnull("stored") & F.isnotnull("expected")
    is_match = in_both & reduce(
        and_, (column_matches(*column) for column in stored.dtypes)
    )
    joined = to_keyed_struct(stored, "stored").join(
        to_keyed_struct(expected, "expected"), "key", "full"
    )
    return joined.agg(
        F.count_if(F.isnull("stored")).alias("faltantes"),
        F.count_if(F.isnull("expected")).alias("sobrantes"),
        F.count_if(in_both & ~is_match).alias("distintas"),
        F.count_if(is_match).alias("iguales"),
        (F.count_if(~is_match) == 0).alias("al_dia"),
    )
