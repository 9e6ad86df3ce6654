"""Write and read the lake's star schema."""

from pyspark.sql import DataFrame

from quakehouse.operators import star
from quakehouse.session import run_concurrently
from quakehouse.sources.lake import Lake
from quakehouse.sources.lookups import build_magnitude_classes_df
from quakehouse.sources.scratch import scratch_scope


def write_star_schema(lake: Lake, events: DataFrame) -> star.StarSchema:
    """Overwrite the fact table and its three dimension tables, and return them read back from the lake.

    ``events`` holds Silver rows with a unique ``fila``. It is scanned three times, so it should be materialized.
    """

    def write_locations_and_facts() -> None:
        lake.locations.replace(star.build_location_dimension(events))
        lake.facts.replace(star.build_fact_table(events, lake.locations.read()))

    with scratch_scope(lake.spark):
        run_concurrently(
            lake.spark,
            write_locations_and_facts,
            lambda: lake.times.replace(star.build_time_dimension(events)),
            lambda: lake.classes.replace(
                build_magnitude_classes_df(lake.spark).hint("rebalance")
            ),
        )
    return read_star_schema(lake)


def read_star_schema(lake: Lake) -> star.StarSchema:
    """Read the fact table and its three dimension tables."""
    return star.StarSchema(
        lake.facts.read(), lake.locations.read(), lake.times.read(), lake.classes.read()
    )
