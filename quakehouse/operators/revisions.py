"""Upsert revision notices into events and build each event's version history (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.magnitude import band_name, is_significant
from quakehouse.operators.relational import (
    broadcast_if_small,
    fits_broadcast,
    find_frequent_keys,
    may_match,
    union_all,
)
from quakehouse.schemas import EVENT_KEY, NOTICE_ORDER_COLUMNS, REVISED_SILVER
from quakehouse.sources.scratch import stage

INSERTED = "insertado"
UPDATED = "actualizado"
UNTOUCHED = "intacto"
VERSIONED_COLUMNS = ("magnitud", "profundidad_km", "referencia", "estatus")


def latest_first_order() -> list[Column]:
    """Return sort columns that put the latest notice first. Rows that did not come from a notice sort last."""
    return [F.desc_nulls_last(name) for name in NOTICE_ORDER_COLUMNS]


def merged(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert staged Silver rows derived from notices into ``target``. Each side must have at most one row per event.

    Each target row records its source notice, so the merge is idempotent and order-independent. ``accion``
    distinguishes events inserted by a notice from updates to events already in the catalogue.
    """
    revised_keys = revisions.select(F.struct(*EVENT_KEY).alias("revised"))
    if not fits_broadcast(revised_keys):
        return latest_per_event(target, revisions)
    # Broadcast the revised keys so that only the matching target rows are shuffled and sorted.
    is_revised = F.struct(*EVENT_KEY) == F.col("revised")
    matched = target.join(F.broadcast(revised_keys), is_revised, "left_semi")
    unmatched = target.join(F.broadcast(revised_keys), is_revised, "left_anti")
    return latest_per_event(matched, revisions).unionByName(unmatched)


def latest_per_event(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest row for each event. Equivalent to ``merged``, but shuffles both sides in full, once."""
    event_window = Window.partitionBy(*EVENT_KEY).orderBy(*latest_first_order())
    from_notice = F.col("id_aviso").isNotNull()
    in_catalog = F.max(~from_notice | F.col("accion").eqNullSafe(UPDATED)).over(
        event_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    action = F.when(from_notice, F.when(in_catalog, UPDATED).otherwise(INSERTED))
    ranked = union_all([target, revisions]).withColumns(
        {"accion": action, "place": F.row_number().over(event_window)}
    )
    return ranked.where(F.col("place") == 1).select(*REVISED_SILVER)


def build_version_history(events: DataFrame, notices: DataFrame) -> DataFrame:
    """Return every version, with its validity interval, of each event that has a valid notice.

    The original catalogue record, if any, is the first version. Notices that change nothing do not create a version.
    """
    event_key = F.struct(*EVENT_KEY).alias("event")
    values = F.struct(*VERSIONED_COLUMNS).alias("values")
    # Adding zero normalizes -0.0 to 0.0, so that equal notices have an identical representation.
    notices = notices.withColumns(
        {name: F.col(name) + 0.0 for name, dtype in notices.dtypes if dtype == "double"}
    )
    notice_records = stage(
        notices.select(
            *EVENT_KEY, values, *NOTICE_ORDER_COLUMNS, F.lit(True).alias("is_notice")
        )
    )
    # The Bloom filter drops nearly all events without a notice on read, even if the notices are too large to broadcast.
    catalog_records = may_match(events, notice_records, EVENT_KEY).select(
        *EVENT_KEY, values
    )
    hot_keys = find_frequent_keys(notice_records, EVENT_KEY)
    if hot_keys.isEmpty():
        return _build_versions(union_all([notice_records, catalog_records]))
    records = union_all([notice_records, stage(catalog_records)]).select("*", event_key)
    hot_keys = broadcast_if_small(hot_keys.select(event_key))
    hot_records = (
        records.join(hot_keys, "event", "left_semi")
        .select("event", "values", *NOTICE_ORDER_COLUMNS)
        .distinct()
    )
    return _build_versions(records.join(hot_keys, "event", "left_anti")).unionByName(
        _build_versions_chunked(hot_records)
    )


def magnitude_drift(versions: DataFrame) -> DataFrame:
    """Summarize how much revisions change magnitudes, grouped by the initially reported magnitude class.

    ``versions`` is the output of ``build_version_history``. ``suben`` and ``bajan`` count the events that were revised
    up and down, respectively, across the significance threshold.
    """
    first_mag = F.col("first")
    last_mag = F.col("last")
    return (
        versions.groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("magnitud", "version").alias("first"),
            F.max_by("magnitud", "version").alias("last"),
        )
        .where(F.col("versions") > 1)
        .groupBy(band_name(first_mag).alias("clasificacion_inicial"))
        .agg(
            F.count("*").alias("revisados"),
            F.avg(last_mag - first_mag).alias("cambio_medio"),
            F.avg(F.abs(last_mag - first_mag)).alias("cambio_absoluto_medio"),
            F.count_if(is_significant(last_mag) & ~is_significant(first_mag)).alias(
                "suben"
            ),
            F.count_if(is_significant(first_mag) & ~is_significant(last_mag)).alias(
                "bajan"
            ),
        )
    )


def _build_versions(records: DataFrame) -> DataFrame:
    """Build the version history in a single shuffle, dropping duplicate notices and events that have no notice."""
    event_window = Window.partitionBy(*EVENT_KEY).orderBy(
        *NOTICE_ORDER_COLUMNS, "is_notice", "values"
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_changed = ~F.col("values").eqNullSafe(F.lag("values").over(event_window))
    return (
        records.withColumn(
            "is_version", has_changed & F.max("is_notice").over(unbounded_window)
        )
        .where("is_version")
        .select(
            *EVENT_KEY,
            F.row_number().over(event_window).alias("version"),
            "id_aviso",
            "values.*",
            F.col("emitido").alias("valido_desde"),
            F.lead("emitido").over(event_window).alias("valido_hasta"),
        )
    )


def _build_versions_chunked(records: DataFrame) -> DataFrame:
    """Build the version history for events that have too many notices for one task."""
    changes = _deduplicate_within_chunks(records)
    return (
        changes.join(_compute_chunk_context(changes), ["event", "chunk"])
        .where(F.col("place") > F.col("repeated"))
        .select(
            "event.*",
            (F.col("versions_before") + F.col("place") - F.col("repeated"))
            .cast("int")
            .alias("version"),
            "id_aviso",
            "values.*",
            F.col("emitido").alias("valido_desde"),
            F.coalesce("next_in_chunk", "next_after_chunk").alias("valido_hasta"),
        )
    )


def _deduplicate_within_chunks(records: DataFrame) -> DataFrame:
    """Range-partition the records into evenly sized chunks and drop consecutive duplicates within each chunk.

    A window partitioned by event alone would send all records of a heavily revised event to a single task.
    """
    chunk_window = Window.partitionBy("event", "chunk").orderBy(*NOTICE_ORDER_COLUMNS)
    return stage(
        records.repartitionByRange("event", *NOTICE_ORDER_COLUMNS)
        .withColumn("chunk", F.spark_partition_id())
        .withColumn(
            "changed", ~F.col("values").eqNullSafe(F.lag("values").over(chunk_window))
        )
        .where("changed")
        .withColumns(
            {
                "place": F.row_number().over(chunk_window),
                "next_in_chunk": F.lead("emitido").over(chunk_window),
            }
        )
    )


def _compute_chunk_context(changes: DataFrame) -> DataFrame:
    """Compute each chunk's version offset and the start time of the event's next version after the chunk.

    ``repeated`` is 1 if the chunk's first record duplicates the previous chunk's last, and so is not a new version.
    """
    chunks = changes.groupBy("event", "chunk").agg(
        F.count("*").alias("entries"),
        F.min_by(F.struct("values", "emitido", "next_in_chunk"), "place").alias("head"),
        F.max_by("values", "place").alias("last_values"),
    )
    event_window = Window.partitionBy("event").orderBy("chunk")
    later_chunks_window = (
        Window.partitionBy("event")
        .orderBy(F.desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_duplicate = F.col("head.values").eqNullSafe(
        F.lag("last_values").over(event_window)
    )
    version_count = F.col("entries") - F.col("repeated")
    first_valid_from = F.when(
        F.col("repeated") == 1, F.col("head.next_in_chunk")
    ).otherwise(F.col("head.emitido"))
    return chunks.withColumn("repeated", is_duplicate.cast("int")).select(
        "event",
        "chunk",
        "repeated",
        (F.sum(version_count).over(event_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_valid_from).over(later_chunks_window).alias("next_after_chunk"),
    )
