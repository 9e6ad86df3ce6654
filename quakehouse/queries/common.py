"""Data loaders and lake setup helpers shared by the queries."""

import hashlib
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quakehouse.operators import gold, silver
from quakehouse.plans import layers
from quakehouse.sources.inputs import InputReader
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import stage_result


def summary_only(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to materialize its result and clean up its intermediate data.

    Intended for queries that stage far more data than they return. Row order is not preserved.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return stage_result(spark, lambda: query(spark, *args, **kwargs))

    return wrapper


def load_typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalogue records, parsed into typed columns but not yet validated."""
    return silver.parse_records(InputReader(spark, data_dir).catalog())


def _load_raw_catalog(
    spark: SparkSession, data_dir: str, year_ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    catalog_df = InputReader(spark, data_dir).catalog()
    return (
        silver.prefilter_years(catalog_df, year_ranges) if year_ranges else catalog_df
    )


def events(
    spark: SparkSession, data_dir: str, *year_ranges: tuple[int, int]
) -> DataFrame:
    """Load catalogue events without state columns, optionally prefiltered by ``year_ranges``."""
    return silver.catalog_events(_load_raw_catalog(spark, data_dir, year_ranges))


def load_events_with_state(
    spark: SparkSession, data_dir: str, *year_ranges: tuple[int, int]
) -> DataFrame:
    """Load catalogue events enriched with state, region and zone."""
    return silver.with_state_columns(
        events(spark, data_dir, *year_ranges), InputReader(spark, data_dir).states()
    )


def load_significant_events(
    spark: SparkSession, data_dir: str, *year_ranges: tuple[int, int]
) -> DataFrame:
    """Load events of magnitude 5 or more, without state columns."""
    return silver.significant_events(_load_raw_catalog(spark, data_dir, year_ranges))


def regional(
    spark: SparkSession, data_dir: str, *year_ranges: tuple[int, int]
) -> DataFrame:
    """Compute the regional Gold table without writing any layer."""
    return gold.regional(load_events_with_state(spark, data_dir, *year_ranges))


def significant(
    spark: SparkSession, data_dir: str, *year_ranges: tuple[int, int]
) -> DataFrame:
    """Compute the Gold table of significant events without writing any layer."""
    states_df = InputReader(spark, data_dir).states()
    return gold.significant(
        silver.with_state_columns(
            load_significant_events(spark, data_dir, *year_ranges), states_df
        )
    )


def load_full_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as ``load_events_with_state``, using a plan that is faster when most columns are needed."""
    return silver.clean_records(
        load_typed_catalog(spark, data_dir), InputReader(spark, data_dir).states()
    )


def get_persistent_lake(
    spark: SparkSession, data_dir: str, label: str, location: str | None
) -> Lake:
    """Return the lake at ``location``, defaulting to a deterministic warehouse path for ``label`` and ``data_dir``."""
    dir_name = (
        f"quakehouse-{label}-{hashlib.sha256(str(data_dir).encode()).hexdigest()[:16]}"
    )
    return Lake(
        spark, location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{dir_name}"
    )


def create_lake_with_landed_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake containing the landed export files and their manifest."""
    lake = Lake.temporary(spark)
    layers.build_manifest(lake, InputReader(spark, data_dir).path("archivos"))
    return lake


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the cleaned catalogue events in its Silver table."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.temporary(spark)
    lake.silver.replace(
        silver.clean_records_by_year(inputs.catalog(), inputs.states()), laid_out=True
    )
    return lake
