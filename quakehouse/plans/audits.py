"""Audit and document the tables in a lake. Neither job modifies Bronze, Silver or Gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.config import DEFAULT_SETTINGS, Settings
from quakehouse.dictionary import COLUMN_DOCS
from quakehouse.operators import quality
from quakehouse.operators.relational import union_all
from quakehouse.plans.layers import get_gold_specs
from quakehouse.schemas import DATA_DICTIONARY
from quakehouse.sources.lake import Lake
from quakehouse.sources.lookups import create_literal_df


def audit_gold_staleness(
    lake: Lake, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each Gold table's missing, extra, stale and matching rows against a recomputation from Silver."""
    events, reports = lake.silver.read(), []
    for name, spec in get_gold_specs(settings).items():
        counts = quality.measure_staleness(
            lake.gold[name].read(), spec.compute(events), spec.key
        )
        reports.append(counts.select(F.lit(lake.gold[name].name).alias("tabla"), "*"))
    return union_all(reports)


def build_data_dictionary(lake: Lake) -> DataFrame:
    """Write and return the data dictionary for Bronze, Silver and Gold, with each column's type and null count."""
    tables = {
        lake.label(table): table
        for table in (lake.bronze, lake.silver, *lake.gold.values())
    }
    dfs = {label: table.read() for label, table in tables.items()}
    counts = [
        df.select(F.lit(label), F.count("*"), F.array(*map(F.count, df.columns))).toDF(
            "label", "total", "filled"
        )
        for label, df in dfs.items()
    ]
    entries = [
        (
            label,
            name,
            position,
            dtype,
            name in tables[label].partition_by,
            total,
            total - non_null,
            *COLUMN_DOCS[name],
        )
        for label, total, non_null_counts in union_all(counts).collect()
        for position, ((name, dtype), non_null) in enumerate(
            zip(dfs[label].dtypes, non_null_counts), start=1
        )
    ]
    lake.dictionary.replace(
        create_literal_df(lake.spark, entries, DATA_DICTIONARY).coalesce(1)
    )
    return lake.dictionary.read()
