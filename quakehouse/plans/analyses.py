"""Run analyses on the Silver layer and write their results to the lake."""

from pyspark.sql import DataFrame

from quakehouse.operators import (
    aftershocks,
    forecast,
    maps,
    quality,
    seismicity,
    sequences,
    sketches,
    surfaces,
    towns,
    triggering,
    zoning,
)
from quakehouse.plans.layers import read_silver_events
from quakehouse.schemas import EVENT_KEY
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import scratch_scope
from quakehouse.sources.table import Table

# Analyses that take only the events DataFrame.
ANALYSES = {
    "frequency_magnitude_fit": seismicity.frequency_magnitude_fit,
    "energy_release": seismicity.energy_release,
    "recurrence_intervals": seismicity.recurrence_intervals,
    "activity_spikes": seismicity.activity_spikes,
    "source_zones": seismicity.source_zones,
    "aftershock_counts": aftershocks.aftershock_counts,
    "aftershock_decay": aftershocks.decay_fit,
    "decluster": aftershocks.decluster,
    "independent_activity": aftershocks.independent_activity,
    "sequences": sequences.sequences,
    "regional_quantiles": sketches.regional_quantiles,
    "distinct_locations": lambda events: sketches.distinct_locations(
        sketches.build_location_sketches(events)
    ),
    "frequent_places": sketches.frequent_places,
    "stratified_sample": maps.stratified_sample,
    "epicentre_zones": zoning.epicentre_zones,
    "suggested_states": lambda events: surfaces.fit_states(events).predictions,
    "expected_depths": lambda events: surfaces.fit_depths(events).predictions,
    "monthly_forecast": forecast.monthly_forecast,
    "aftershock_probabilities": lambda events: triggering.fit_triggering(events).events,
    "respelled_duplicates": quality.respelled_duplicates,
    "unknown_state_suffixes": quality.unknown_state_suffixes,
    "utc_offsets": quality.utc_offsets,
}

# Analyses that take the events DataFrame and a gazetteer of towns.
TOWN_ANALYSES = {
    "nearest_town": lambda events, gazetteer: towns.nearest_town(
        events, gazetteer, towns.compute_bounding_box(events)
    ),
    "town_exposure": towns.exposure,
    "misplaced_events": towns.misplaced_events,
}


def run_analysis(lake: Lake, name: str, gazetteer: DataFrame | None = None) -> Table:
    """Run one analysis and overwrite ``analyses/<name>`` with its result.

    Event-level results also get the event key, because the row ID ``fila`` changes when Silver is rewritten.
    """
    if name in TOWN_ANALYSES and gazetteer is None:
        raise ValueError(f"The analysis {name} needs a table of towns")
    events = read_silver_events(lake)
    with scratch_scope(lake.spark):
        result = (
            TOWN_ANALYSES[name](events, gazetteer)
            if name in TOWN_ANALYSES
            else ANALYSES[name](events)
        )
        if "fila" in result.columns:
            result = events.select("fila", *EVENT_KEY).join(
                result.drop(*EVENT_KEY), "fila"
            )
        table = lake.table(f"analyses/{name}", dict(result.dtypes))
        table.replace(result)
    return table
