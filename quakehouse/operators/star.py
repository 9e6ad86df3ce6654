"""The star schema: one fact row per event, with location, time and magnitude-class dimensions.

Surrogate keys are derived from the natural keys. Loading the fact table therefore needs no global sequence and no
shuffle on the location string, which a single earthquake swarm can skew heavily.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.dates import calendar_columns
from quakehouse.functions.magnitude import band_id
from quakehouse.operators.relational import skew_join, broadcast_if_small, union_all
from quakehouse.schemas import DIM_LOCATION, DIM_TIME, FACTS, LOCATION_FIELDS, SILVER
from quakehouse.sources.scratch import stage

# Event columns required to build the star schema.
EVENT_COLUMNS = (
    "fila",
    *(name for name in FACTS if name in SILVER),
    "referencia",
    *LOCATION_FIELDS,
    "hora_del_dia",
)

_TEXTS_PER_HASH = 256
_LOCATION_HASH_BUCKETS = 2**55
_HOUR_SLOTS = 25


class StarSchema(NamedTuple):
    """The fact table and its three dimensions."""

    facts: DataFrame
    locations: DataFrame
    times: DataFrame
    classes: DataFrame


class TableConstraints(NamedTuple):
    """A table's primary key and the maximum length of each of its string columns."""

    table: str
    key: str
    widths: dict[str, int]


# Primary key and maximum string lengths of each table, in ``StarSchema`` field order.
CONSTRAINTS = (
    TableConstraints(
        "fact_sismos", "id_sismo", {"hora_local": 8, "hora_utc": 8, "estatus": 20}
    ),
    TableConstraints(
        "dim_ubicacion",
        "id_ubicacion",
        {
            "referencia_original": 200,
            "estado": 50,
            "region_sismica": 50,
            "zona_geografica": 50,
        },
    ),
    TableConstraints("dim_tiempo", "id_tiempo", {"dia_semana": 12, "estacion": 10}),
    TableConstraints(
        "dim_clasificacion_magnitud",
        "id_clasificacion",
        {"categoria": 20, "descripcion": 100},
    ),
)


def _hashed_location_key(location: Column, hashes: int) -> Column:
    return F.pmod(F.xxhash64(location), F.lit(hashes)) * _TEXTS_PER_HASH


def _time_key(date: Column, hour: Column) -> Column:
    """Return the hourly slot number since 0001-01-01. Each day starts with an extra slot for an unknown hour."""
    return F.datediff(date, F.lit("0001-01-01").cast("date")) * _HOUR_SLOTS + hour + 1


def build_location_dimension(
    events: DataFrame, hashes: int = _LOCATION_HASH_BUCKETS
) -> DataFrame:
    """Build one row per location string. Hash collisions get consecutive keys, so keys stay unique at any scale."""
    location = F.col("referencia_original")
    base_key = _hashed_location_key(location, hashes)
    surrogate_key = (
        base_key
        + F.row_number().over(Window.partitionBy(base_key).orderBy(location))
        - 1
    )
    locations = events.select(
        F.col("referencia").alias("referencia_original"), *LOCATION_FIELDS
    ).distinct()
    return locations.withColumn("id_ubicacion", surrogate_key).select(*DIM_LOCATION)


def build_time_dimension(events: DataFrame) -> DataFrame:
    """Build one row per local date and hour that has an event."""
    date = F.col("fecha")
    return (
        events.select(F.col("fecha_local").alias("fecha"), "hora_del_dia")
        .distinct()
        .withColumns(
            {
                "id_tiempo": _time_key(date, F.col("hora_del_dia")),
                **calendar_columns(date),
            }
        )
        .select(*(F.col(name).cast(dtype) for name, dtype in DIM_TIME.items()))
    )


def build_fact_table(
    events: DataFrame, locations: DataFrame, hashes: int = _LOCATION_HASH_BUCKETS
) -> DataFrame:
    """Build one fact row per event, keyed by ``fila``. Only location keys offset by a hash collision are looked up."""
    collisions = locations.where(F.col("id_ubicacion") % _TEXTS_PER_HASH > 0).drop(
        *LOCATION_FIELDS
    )
    location = F.col("referencia")
    keys = {
        "id_sismo": F.col("fila"),
        "id_ubicacion": F.coalesce(
            "id_ubicacion", _hashed_location_key(location, hashes)
        ),
        "id_tiempo": _time_key(F.col("fecha_local"), F.col("hora_del_dia")),
        "id_clasificacion": band_id(F.col("magnitud")),
    }
    join_condition = location.eqNullSafe(F.col("referencia_original"))
    return (
        events.join(broadcast_if_small(stage(collisions)), join_condition, "left")
        .withColumns(keys)
        .select(*FACTS)
    )


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join the facts to their dimensions to add the location string, state and hour."""
    hours = star.times.select("id_tiempo", F.col("hora_del_dia").cast("int"))
    with_hour = skew_join(star.facts, hours, ["id_tiempo"], "left")
    with_location = skew_join(with_hour, star.locations, ["id_ubicacion"], "left")
    return with_location.select(*FACTS, "referencia_original", "estado", "hora_del_dia")


def band_totals(star: StarSchema) -> DataFrame:
    """Return the event count, distinct state count and year range of every magnitude class.

    Facts are pre-aggregated by class and location before joining the location dimension, which grows with the data.
    """
    per_location = (
        skew_join(star.facts, star.times.select("id_tiempo", "anio"), ["id_tiempo"])
        .groupBy("id_clasificacion", "id_ubicacion")
        .agg(
            F.count("*").alias("eventos"),
            F.min("anio").alias("anio_min"),
            F.max("anio").alias("anio_max"),
        )
    )
    per_class = (
        per_location.join(star.locations, "id_ubicacion")
        .groupBy("id_clasificacion")
        .agg(
            F.sum("eventos").alias("eventos"),
            F.count_distinct("estado").alias("estados"),
            F.min("anio_min").cast("int").alias("anio_min"),
            F.max("anio_max").cast("int").alias("anio_max"),
        )
    )
    totals = star.classes.join(per_class, "id_clasificacion", "left")
    return totals.fillna(0, ["eventos", "estados"]).orderBy("id_clasificacion")


def violations(star: StarSchema) -> DataFrame:
    """Count the rows that violate each primary key, foreign key and length constraint. Parquet enforces none of them."""
    checks = []
    for df, (table, key, max_lengths) in zip(star, CONSTRAINTS):
        null_or_duplicate_keys = (
            df.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
        )
        checks.append(_count_key_violations(f"pk_{table}", null_or_duplicate_keys))
        if df is not star.facts:
            referenced_keys = (
                star.facts.where(F.col(key).isNotNull()).groupBy(key).count()
            )
            checks.append(
                _count_key_violations(
                    f"fk_{key}", referenced_keys.join(df, key, "left_anti")
                )
            )
        checks.append(_count_length_violations(df, max_lengths))
    return union_all(checks)


def _count_key_violations(check_name: str, invalid_keys: DataFrame) -> DataFrame:
    row_count = F.coalesce(F.sum("count"), F.lit(0))
    return invalid_keys.select(
        F.lit(check_name).alias("check_name"), row_count.alias("violations")
    )


def _count_length_violations(df: DataFrame, max_lengths: dict[str, int]) -> DataFrame:
    counts = df.agg(
        *(
            F.count_if(F.length(name) > max_length).alias(f"width_{name}")
            for name, max_length in max_lengths.items()
        )
    )
    return counts.unpivot([], counts.columns, "check_name", "violations")
