"""Test scalability properties that results on small inputs cannot reveal: query plans and scratch data location."""

import os
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from quakehouse.functions.parsing import _NUMBER_PATTERN, _PLAIN_NUMBER_PATTERN
from quakehouse.operators import aftershocks, dashboard, gold, relational, silver
from quakehouse.queries import common, geography, reports, revisions, seismology
from quakehouse.queries import dashboard as dashboard_queries
from quakehouse.queries import layers as layer_queries
from quakehouse.session import run_concurrently
from quakehouse.sources import scratch
from quakehouse.sources.inputs import InputReader
from tests import builders
from tests.brute_force import km
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_data_file_mtimes,
)
from tests.workloads import make_dense_events, count_shuffled_rows


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def too_large_to_broadcast(monkeypatch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", -1)


@pytest.mark.parametrize(
    "query",
    [
        reports.top_states,
        reports.strongest,
        dashboard_queries.headline_by_filter,
        dashboard_queries.significant_by_filter,
        geography.nearest_town,
        geography.town_exposure,
    ],
)
def test_plans_have_no_python_udfs_or_cartesian_joins(spark, odd_dir, plan, query):
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoop",
        plan(query(spark, odd_dir)),
    )


def test_report_prunes_columns_and_parses_each_once(spark, odd_dir, plan):
    plan_text = plan(reports.by_decade(spark, odd_dir))
    scanned_columns = re.findall(
        r"(\w+):\w+", re.search("ReadSchema: struct<(.*)>", plan_text)[1]
    )
    assert scanned_columns == [
        "fila",
        "fecha",
        "hora",
        "magnitud",
        "latitud",
        "longitud",
        "profundidad",
    ]
    assert Counter(re.findall(r"RLIKE\(latitud#\d+, (.*?\\z)", plan_text)) == {
        _PLAIN_NUMBER_PATTERN: 1,
        _NUMBER_PATTERN: 1,
    }


def test_events_are_partially_deduplicated_before_shuffle(spark, odd_dir, states, plan):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan(silver.clean_records(common.load_typed_catalog(spark, odd_dir), states)),
    )
    report_plan = plan(reports.top_states(spark, odd_dir))
    assert "partial_min_by" in report_plan
    assert "SortAggregate" not in report_plan


def test_silver_is_shuffled_once_before_write(spark, odd_dir, states, plan):
    events_df = silver.clean_records_by_year(
        InputReader(spark, odd_dir).catalog(), states
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan(events_df), re.MULTILINE)) == 1


def test_skewed_year_is_split_and_hot_key_is_deduplicated_before_shuffle(
    spark, lake, states, plan, as_if_large, monkeypatch
):
    monkeypatch.setattr(silver, "RECORDS_PER_BUCKET", 100)
    duplicates = [builders.record(fecha="1999-01-01", magnitud=i) for i in range(300)]
    raw_df = builders.catalog(
        spark,
        [
            *duplicates,
            *map(builders.after, range(600)),
            builders.record(fecha="2005-01-01"),
        ],
    )
    events_df = silver.clean_records_by_year(raw_df, states)
    assert re.search(r"row_number\(\), 1, Partial", plan(events_df))
    lake.silver.replace(events_df, laid_out=True)
    assert_rows_equal(
        lake.silver.read(),
        silver.clean_records(silver.parse_records(raw_df), states)
        .select(*lake.silver.schema)
        .collect(),
    )
    file_counts = Counter(
        path.parent.name for path in get_data_file_mtimes(lake.silver.path)
    )
    assert (
        file_counts["anio=2005"]
        == file_counts["anio=1999"]
        == 1
        < file_counts["anio=2020"]
    )


def test_significant_events_deduplicate_before_filtering_by_magnitude(spark):
    weak = builders.record(fecha="2017-09-07", hora=None, magnitud=4.9)
    strong = builders.record(magnitud=5)
    records = [
        weak,
        weak | {"fecha": "2017-9-7", "magnitud": "5"},
        strong,
        strong | {"magnitud": None},
    ]
    significant_df = silver.significant_events(builders.catalog(spark, records))
    assert_rows_equal(
        significant_df.select("fila", "magnitud", "estatus"), [(3, 5.0, "revisado")]
    )


def test_significant_events_use_one_scan_and_one_shuffle_at_any_size(
    spark, odd_dir, plan, any_size
):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        plan(common.load_significant_events(spark, odd_dir)),
        re.MULTILINE,
    )
    assert [name for name in operators if re.search("Scan|Exchange|Join", name)] == [
        "Scan",
        "Exchange",
    ]


def test_filters_are_pushed_down_to_silver_scan(spark, lake, plan):
    lake.silver.replace(builders.events(spark, [builders.record()]))
    assert re.search(
        r"PartitionFilters: .*anio#\d+ >= 2000",
        plan(dashboard.filter_temporal(lake.silver.read())),
    )
    assert "GreaterThanOrEqual(magnitud,5.0)" in plan(
        gold.significant(lake.silver.read())
    )


def test_table_over_size_limit_gets_no_broadcast_hint(states, monkeypatch):
    assert relational.broadcast_if_small(states) is not states
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 100)
    assert relational.broadcast_if_small(states) is states


def test_small_files_over_row_limit_are_not_broadcast(spark):
    low_cardinality_df = scratch.stage(
        spark.range(3 * relational.BROADCAST_LIMIT_ROWS).select(
            F.pmod(F.hash("id"), 200)
        )
    )
    assert (
        sum(
            os.path.getsize(urlparse(file).path)
            for file in low_cardinality_df.inputFiles()
        )
        < 4_000_000
    )
    assert not relational.fits_broadcast(low_cardinality_df)


def test_skew_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    left_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).when(F.col("id") < 2900, F.col("id"))
    )
    right_df = scratch.stage(
        spark.range(5000).select(
            F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("value")
        )
    )
    joined_df = relational.skew_join(left_df, right_df, ["key"], "left")
    assert_rows_equal(joined_df, left_df.join(right_df, "key", "left").collect())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("hot_rows", [2, 60])
def test_many_to_many_join_spreads_right_side_hot_key_across_partitions(
    spark, as_if_large, set_conf, hot_rows
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    id_col = F.col("id")
    left_df = spark.range(700).withColumn(
        "key", F.when(id_col < hot_rows, 0).when(id_col < 690, id_col)
    )
    values_df = spark.range(800).select(
        F.when(id_col < 600, 0).otherwise(id_col), id_col
    )
    right_df = scratch.stage(values_df.toDF("key", "value"))
    joined_df = relational.many_to_many_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(
    ("query", "rows"),
    [(revisions.revision_history, 20), (revisions.magnitude_drift, 1)],
)
def test_events_without_notices_are_not_shuffled(
    spark, tmp_path, too_large_to_broadcast, query, rows
):
    records = [builders.record(hora=None), *map(builders.after, range(3000))]
    notices = [
        builders.make_notice(i, 0, fields | {"magnitud": "4"})
        for i, fields in enumerate(records[:10])
    ]
    data_dir = builders.write_tables(tmp_path, records, notices)
    result = []
    assert (
        count_shuffled_rows(
            spark, lambda: result.extend(query(spark, data_dir).collect())
        )
        < 300
    )
    assert len(result) == rows


@pytest.mark.parametrize(
    ("query", "rows"),
    [(revisions.revision_history, 2000), (revisions.magnitude_drift, 1)],
)
def test_notices_are_shuffled_once(
    spark, tmp_path, too_large_to_broadcast, query, rows
):
    payloads = [
        builders.after(i % 200, magnitud=3 + i // 200 / 10) for i in range(2000)
    ]
    notices = [builders.make_notice(i, i, fields) for i, fields in enumerate(payloads)]
    data_dir = builders.write_tables(tmp_path, [], notices)
    result = []
    assert (
        count_shuffled_rows(
            spark, lambda: result.extend(query(spark, data_dir).collect())
        )
        < 1.5 * 2000
    )
    assert len(result) == rows


def test_revision_history_handles_skewed_keys_when_prefilter_drops_no_rows(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("quakehouse.operators.revisions.may_match", lambda df, *_: df)
    records = [builders.record(hora=None), *map(builders.after, range(1, 30))]
    payloads = [records[0] | {"magnitud": str(i // 7 % 3)} for i in range(100)]
    payloads += [
        *records[1:5],
        *(fields | {"magnitud": "6"} for fields in records[3:9]),
    ]
    notices = [
        builders.make_notice(i, i // 2, fields) for i, fields in enumerate(payloads)
    ]
    data_dir = builders.write_tables(
        tmp_path, records, [*notices, *notices[::3], *[notices[-1]] * 50]
    )
    assert_matches_sql(
        revisions.revision_history(spark, data_dir),
        connect_duckdb(data_dir),
        revisions.REVISION_HISTORY_SQL,
    )


def test_prefilter_on_ten_million_keys_has_no_false_negatives_and_few_false_positives(
    spark,
):
    filtered_df = relational.may_match(
        spark.range(-100_000, 100_000), spark.range(10_000_000), ["id"]
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") >= 0), F.count_if(F.col("id") < 0)
    ).first()
    assert true_positives == 100_000
    assert false_positives < 500


@pytest.mark.parametrize(
    "analysis", [aftershocks.decluster, aftershocks.independent_activity]
)
def test_aftershock_windows_are_not_shuffled_per_overlapping_cell(
    spark, too_large_to_broadcast, analysis
):
    events_df = make_dense_events(spark, 2000, strong_every=1).withColumn(
        "estado", F.lit("OAXACA")
    )
    assert count_shuffled_rows(spark, lambda: analysis(events_df).collect()) < 25 * 2000


def test_declustering_shuffles_each_event_once(spark, too_large_to_broadcast):
    events_df = make_dense_events(spark, 20_000, strong_every=200)
    result = []
    assert (
        count_shuffled_rows(
            spark, lambda: result.extend(aftershocks.decluster(events_df).collect())
        )
        < 1.25 * 20_000
    )
    assert sorted(row.fila for row in result) == list(range(20_000))


def test_declustering_picks_strongest_mainshock_across_tiles_when_many_windows_overlap(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 5)
    events_df = make_dense_events(spark, 600, strong_every=2)
    rows = events_df.collect()
    mainshocks = sorted(
        (row for row in rows if row.magnitud >= 5),
        key=lambda row: (-row.magnitud, row.t, row.fila),
    )

    def is_aftershock(mainshock, row) -> bool:
        magnitude = mainshock.magnitud
        window_days = 10 ** (
            0.5409 * magnitude - 0.547
            if magnitude < 6.5
            else 0.032 * magnitude + 2.7389
        )
        in_window = 0 < row.t - mainshock.t <= window_days * 86400 and km(
            mainshock, row
        ) <= 10 ** (0.1238 * magnitude + 0.983)
        return in_window and row.magnitud < magnitude

    mainshock_ids = [
        next(
            (
                mainshock.fila
                for mainshock in mainshocks
                if is_aftershock(mainshock, row)
            ),
            None,
        )
        for row in rows
    ]
    expected = [
        (row.fila, row.magnitud, mainshock_id is not None, mainshock_id)
        for row, mainshock_id in zip(rows, mainshock_ids)
    ]
    assert_rows_equal(aftershocks.decluster(events_df), expected)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    outer_file = get_first_input_file(scratch.stage(spark.range(3)))
    with scratch.scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(scratch.stage(spark.range(3)))
        )
        assert scoped_file.is_relative_to(
            scratch.get_shared_folder(spark).removeprefix("file:")
        )
        assert scoped_file.exists()
    assert outer_file.exists()
    assert not scoped_file.exists()


@pytest.mark.parametrize(
    "query",
    [
        layer_queries.layer_counts,
        seismology.aftershock_counts,
        seismology.seismic_sequences,
        geography.town_exposure,
    ],
)
def test_summary_queries_clean_up_intermediate_tables(spark, odd_dir, query):
    with scratch.scratch_scope(spark):
        result_dir = Path(
            query(spark, odd_dir).inputFiles()[0].removeprefix("file:")
        ).parent
        assert list(result_dir.parent.iterdir()) == [result_dir]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
