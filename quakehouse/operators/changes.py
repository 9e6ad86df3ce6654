"""Change data capture between two full catalogue snapshots, including detection of relocated events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.geo import haversine_km
from quakehouse.functions.places import code_key, state_code
from quakehouse.operators import silver
from quakehouse.operators.grid import CELL_COLUMNS, Grid
from quakehouse.operators.relational import skew_join, broadcast_if_small, union_all
from quakehouse.schemas import EVENT_KEY, SILVER
from quakehouse.sources.scratch import stage

ADDED = "agregado"
REMOVED = "eliminado"
REVISED = "revisado"
COMPARED_COLUMNS = (
    "magnitud",
    "profundidad_km",
    "fecha_utc",
    "hora_utc",
    "referencia",
    "estatus",
)

_BEFORE, _AFTER = "antes", "despues"
_REPORTED_COLUMNS = ("fila", *COMPARED_COLUMNS)


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per added, removed or revised event, with its before and after values.

    Each input holds valid records or events. A single aggregation deduplicates both snapshots, keeping the lowest
    ``fila`` per event, and matches them on the event key. ``campos`` lists the changed fields of a revised event.
    """
    snapshots = {_BEFORE: old_df, _AFTER: new_df}
    records = union_all(
        [
            df.select(*EVENT_KEY, F.struct(*_REPORTED_COLUMNS).alias(side))
            for side, df in snapshots.items()
        ]
    )
    events = records.groupBy(*EVENT_KEY).agg(
        *(F.min(side).alias(side) for side in snapshots)
    )
    before, after = F.col(_BEFORE), F.col(_AFTER)
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~before[name].eqNullSafe(after[name]), name)
            for name in COMPARED_COLUMNS
        ),
    )
    change_type = (
        F.when(before.isNull(), ADDED)
        .when(after.isNull(), REMOVED)
        .when(changed_fields != "", REVISED)
    )
    return events.where(change_type.isNotNull()).select(
        *EVENT_KEY,
        change_type.alias("cambio"),
        F.when(change_type == REVISED, changed_fields).alias("campos"),
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for name in _REPORTED_COLUMNS
            for side in snapshots
        ),
    )


def count_changes_by_year(changes: DataFrame) -> DataFrame:
    """Count changes by type and year. Years without changes are omitted."""
    counts = (
        F.count_if(F.col("cambio") == change_type).alias(f"{change_type}s")
        for change_type in (ADDED, REMOVED, REVISED)
    )
    return changes.groupBy(F.year("fecha_local").alias("anio")).agg(*counts)


def _select_side(changes: DataFrame, side: str) -> DataFrame:
    return changes.select(
        *EVENT_KEY, *(F.col(f"{name}_{side}").alias(name) for name in _REPORTED_COLUMNS)
    )


def applied(events: DataFrame, changes: DataFrame, states: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes in a staged change table to Silver rows."""
    changed_keys = broadcast_if_small(
        changes.select(F.struct(*EVENT_KEY).alias("changed"))
    )
    unchanged_df = events.join(
        changed_keys, F.struct(*EVENT_KEY) == F.col("changed"), "left_anti"
    )
    upserts_df = _select_side(changes.where(F.col("cambio") != REMOVED), _AFTER)
    enriched_df = silver.with_state_columns(
        upserts_df.withColumn("code_key", code_key(state_code(F.col("referencia")))),
        states,
    )
    return unchanged_df.select(*SILVER).unionByName(
        silver.with_derived_columns(enriched_df).select(*SILVER)
    )


def _distinct_origins(changes: DataFrame, change_type: str, side: str) -> DataFrame:
    """Deduplicate one change type by origin time and epicentre. Only the lowest ``fila`` in each can be a best match."""
    events = silver.with_event_time(
        _select_side(changes.where(F.col("cambio") == change_type), side)
    )
    origin_key = ("t", "latitud", "longitud")
    first_record_aggs = F.min("fila").alias("fila"), F.min_by("magnitud", "fila").alias(
        "magnitud"
    )
    per_origin = events.where(F.col("t").isNotNull()).groupBy(*origin_key)
    return per_origin.agg(
        F.struct(*origin_key, *first_record_aggs, F.count("*").alias("events")).alias(
            side
        )
    )


def find_relocations(
    changes: DataFrame, seconds: int = 30, radius_km: float = 50.0
) -> DataFrame:
    """Find relocated events in a staged change table: removed and added events that are mutual best matches.

    Candidates lie within ``seconds`` and ``radius_km``, and are ranked by time difference, then distance in whole metres,
    then lowest ``fila``. A pair is flagged ``ambiguo`` if either event has another candidate. Candidates are joined on
    spatiotemporal grid cells and reduced to each event's best match before the shuffle.
    """
    grid = Grid(1.0, 4 * seconds + 1)
    before = F.col(_BEFORE)
    after = F.col(_AFTER)
    time_range = {"start": F.col("t") - seconds, "end": F.col("t") + seconds}
    queries = grid.spread(
        _distinct_origins(changes, REMOVED, _BEFORE).withColumns(time_range),
        F.lit(radius_km),
    )
    added = stage(
        grid.place(_distinct_origins(changes, ADDED, _AFTER)).select(
            *CELL_COLUMNS, _AFTER
        )
    )
    time_diff = after.t - before.t
    distance = haversine_km(
        before.latitud, before.longitud, after.latitud, after.longitud
    )
    in_range = (F.abs(time_diff) <= seconds) & (distance <= radius_km)
    candidates = skew_join(
        queries.select(*CELL_COLUMNS, _BEFORE), added, CELL_COLUMNS
    ).where(in_range)

    def rank_match(side: str, other: Column) -> Column:
        rank = F.struct(
            F.abs(time_diff).alias("apart"),
            F.round(1000 * distance).alias("metres"),
            other.fila.alias("fila"),
        )
        return F.struct(
            F.lit(side).alias("side"),
            F.col(side).fila.alias("fila"),
            rank.alias("rank"),
            other.events.alias("rivals"),
        )

    ranked = candidates.select(
        _BEFORE,
        _AFTER,
        F.inline(F.array(rank_match(_BEFORE, after), rank_match(_AFTER, before))),
    )
    best_matches = ranked.groupBy("side", "fila").agg(
        F.min_by(F.struct(_BEFORE, _AFTER), "rank").alias("pair"),
        F.sum("rivals").alias("rivals"),
    )
    pair_counts = best_matches.groupBy(f"pair.{_BEFORE}", f"pair.{_AFTER}").agg(
        F.count("*").alias("votes"), (F.max("rivals") > 1).alias("ambiguo")
    )
    return pair_counts.where(F.col("votes") == 2).select(
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for name in ("fila", "magnitud")
            for side in (_BEFORE, _AFTER)
        ),
        time_diff.alias("desfase_segundos"),
        distance.alias("distancia_km"),
        "ambiguo",
    )
