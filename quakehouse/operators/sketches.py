"""Approximate aggregations using mergeable sketches, whose size does not depend on the number of events."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.config import UNKNOWN_NUMBER
from quakehouse.functions.dates import decade
from quakehouse.functions.places import place_name

LOCATION_SKETCH_SCHEMA = {"anio": "int", "eventos": "bigint", "resumen": "binary"}

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_NUM_MERGE_TASKS = 256


def regional_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 of magnitude and depth per region and decade, with rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx("valor", list(_QUANTILES.values()), accuracy)
    return (
        silver.unpivot(
            ["region_sismica", "decada"],
            ["magnitud", "profundidad_km"],
            "medida",
            "valor",
        )
        .where(F.col("valor").isNotNull())
        .groupBy("region_sismica", "decada", "medida")
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_location_sketches(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Return each year's event count and HyperLogLog sketch of location strings. Precision 14 gives about 0.8% error."""
    location = F.col("referencia")
    # Hash the value first, because the sketch ignores empty strings.
    location_hash = F.when(location.isNotNull(), F.xxhash64(location))
    return silver.groupBy("anio").agg(
        F.count("*").alias("eventos"),
        F.hll_sketch_agg(location_hash, precision).alias("resumen"),
    )


def distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct location strings per year, per decade and overall from the yearly sketches."""
    year = F.col("anio")
    periods = {"anio": year, "decada": decade(year), "total": F.lit(UNKNOWN_NUMBER)}
    levels = F.array(
        *(
            F.struct(F.lit(name).alias("nivel"), value.alias("periodo"))
            for name, value in periods.items()
        )
    )
    return (
        sketches.select(F.inline(levels), "eventos", "resumen")
        .groupBy("nivel", "periodo")
        .agg(
            F.sum("eventos").alias("eventos"),
            F.hll_sketch_estimate(F.hll_union_agg("resumen")).alias("ubicaciones"),
        )
    )


def frequent_places(
    silver: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return every place named in at least ``share`` of the events, with counts accurate to ``error`` of the total.

    Places less than ``2 * error`` below ``share`` may also be included. The per-task frequent-items sketches are
    merged in two stages, so that no single task reads all of them.
    """
    max_items_tracked = math.ceil(4 / error)
    top_k = math.ceil(1 / (share - 2 * error))
    place_sketch = F.call_function(
        "approx_top_k_accumulate",
        place_name(F.col("referencia")),
        F.lit(max_items_tracked),
    )
    partial_sketches = (
        silver.where(F.col("referencia").isNotNull())
        .withColumn("merger", F.pmod(F.spark_partition_id(), F.lit(_NUM_MERGE_TASKS)))
        .groupBy("merger")
        .agg(F.count("*").alias("total"), place_sketch.alias("sketch"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    return (
        # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketches to merge.
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .select(
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
            ),
            "total",
        )
        .where(F.col("count") >= (share - error) * F.col("total"))
        .select(F.col("item").alias("lugar"), F.col("count").alias("eventos"), "total")
    )
