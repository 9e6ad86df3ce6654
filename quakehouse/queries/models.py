"""Approximate queries and fitted models. Results have error bounds, not exact values, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.operators import forecast, sketches, surfaces, triggering, zoning
from quakehouse.queries.common import events, load_events_with_state, summary_only
from quakehouse.sources.lake import Lake


def regional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of magnitude and depth per region and decade."""
    return sketches.regional_quantiles(load_events_with_state(spark, data_dir))


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly sketches of the location texts and use them to estimate distinct counts per period."""
    sketch_table = Lake.temporary(spark).table(
        "gold/resumen_ubicaciones", sketches.LOCATION_SKETCH_SCHEMA
    )
    sketch_table.replace(sketches.build_location_sketches(events(spark, data_dir)))
    return sketches.distinct_locations(sketch_table.read())


def frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places referenced by at least 0.5% of events, with approximate counts."""
    return sketches.frequent_places(events(spark, data_dir))


def epicentre_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the epicentres into 12 compact zones, as an alternative to the state-based regions."""
    return zoning.epicentre_zones(events(spark, data_dir))


def suggested_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's state from its epicentre, including events whose location text has no state."""
    return surfaces.fit_states(load_events_with_state(spark, data_dir)).predictions


def expected_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted depth at each epicentre and the event's residual."""
    return surfaces.fit_depths(events(spark, data_dir)).predictions


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly event counts per region for the last full year, training on earlier years."""
    return forecast.monthly_forecast(load_events_with_state(spark, data_dir))


@summary_only
def aftershock_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the triggering model and return each event's background rate, triggered rate and aftershock probability."""
    return triggering.fit_triggering(events(spark, data_dir)).events


@summary_only
def triggering_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted triggering kernel: expected aftershocks per event by magnitude, distance and time lag."""
    return triggering.fit_triggering(events(spark, data_dir)).kernel
