"""Test that streaming results are independent of batch boundaries, arrival order, restarts and replayed batches."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quakehouse import schemas
from quakehouse.queries import streams
from quakehouse.queries.common_sql import NOTICES_CTE
from quakehouse.queries.layers import bronze_ingest
from quakehouse.sources import landing
from quakehouse.streaming import job as streaming
from quakehouse.streaming.job import read_notice_stream
from quakehouse.streaming.layers import BronzeIngest, FirstReports
from quakehouse.streaming.monitors import DailyActivity, FeedHealth, SignificantAlerts
from quakehouse.streaming.shocks import AftershockMonitor, SwarmSessions
from tests import builders
from tests.builders import after, make_notice
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_data_file_mtimes,
)
from tests.failures import crash_in_mid_swap

SQL_BY_JOB = {
    FirstReports: streams.FIRST_REPORTS_SQL,
    SignificantAlerts: streams.SIGNIFICANT_ALERTS_SQL,
    DailyActivity: streams.DAILY_ACTIVITY_SQL,
    FeedHealth: streams.FEED_HEALTH_SQL,
    SwarmSessions: streams.SWARM_SESSIONS_SQL,
    AftershockMonitor: streams.AFTERSHOCK_WATCH_SQL,
}
HOUR_SECONDS = 3600


def backdate(path: Path, days: int) -> None:
    """Set a file's modification time to ``days`` days ago, simulating a backfill with ``mv`` or ``rsync``."""
    os.utime(path, (time.time() - days * 24 * HOUR_SECONDS,) * 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file of notices, dated 30 days before the previous one, and returns the stream."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def write_notices(notices: list[dict]):
        file_index = len(list(feed_dir.iterdir()))
        pq.write_table(
            builders.make_arrow_table(notices, schemas.NOTICES),
            feed_dir / f"{file_index}.parquet",
        )
        backdate(feed_dir / f"{file_index}.parquet", 30 * file_index)
        return read_notice_stream(spark, str(feed_dir))

    return write_notices


def crash_before_commit(job, stream_df) -> None:
    """Fail a micro-batch after it writes all its output but before it is committed to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("power cut")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_stream_matches_batch_result_despite_backdated_files_restarts_and_crash(
    lake, odd_dir, deliver, job
):
    notices = pq.read_table(f"{odd_dir}/avisos.parquet").to_pylist()
    midpoint = len(notices) // 2
    job(lake).catch_up(deliver(notices[:midpoint]))
    stream_df = deliver(notices[midpoint:])
    crash_before_commit(job(lake), stream_df)
    connection = connect_duckdb(odd_dir)
    assert_matches_sql(job(lake).catch_up(stream_df), connection, SQL_BY_JOB[job])
    if job is FirstReports:
        out_of_bounds_ids = connection.sql(
            f"WITH {NOTICES_CTE} SELECT DISTINCT id_aviso FROM delivered WHERE NOT inside"
        ).fetchall()
        assert_rows_equal(
            job(lake).quarantine.read().select("id_aviso"), out_of_bounds_ids
        )


@pytest.mark.parametrize(
    ("job", "journal"), [(DailyActivity, "versions"), (SignificantAlerts, "alerts")]
)
def test_compaction_bounds_files_read_per_batch(
    spark, lake, tmp_path, monkeypatch, job, journal
):
    monkeypatch.setattr(streaming, "FOLDERS_PER_PERIOD", 3)
    notices = [
        make_notice(i, i, after(days=i % 3, magnitud=5 + i / 10)) for i in range(9)
    ]
    job_instance, file_counts = job(lake), []
    for batch_id, notice in enumerate(notices):
        batch_df = job_instance.prepare(
            builders.make_df(spark, [notices[0], notice], schemas.NOTICES)
        )
        if batch_id == 5:
            with crash_in_mid_swap():
                job_instance.apply(batch_df, batch_id)
        job_instance.apply(batch_df, batch_id)
        file_counts.append(len(getattr(job_instance, journal).read().inputFiles()))
    assert max(file_counts) == 3
    assert_matches_sql(
        job_instance.result(),
        connect_duckdb(builders.write_tables(tmp_path, notices=notices)),
        SQL_BY_JOB[job],
    )


def test_revision_reassigns_event_without_rewriting_other_partitions(lake, deliver):
    event = after(magnitud=6.0)
    old_event = after(days=-400)
    job = DailyActivity(lake)
    job.catch_up(deliver([make_notice(1, 0, old_event)]))
    mtimes_before = get_data_file_mtimes(job.totals.path)
    job.catch_up(deliver([make_notice(2, 0, event)]))
    totals_df = job.catch_up(
        deliver(
            [
                make_notice(
                    3,
                    5,
                    event | {"magnitud": "4", "referencia_de_localizacion": "X, SON"},
                )
            ]
        )
    )
    assert_rows_equal(
        totals_df.select("region_sismica", "magnitud_maxima"),
        [("Costa", 3.5), ("Norte", 4.0)],
    )
    assert get_data_file_mtimes(job.totals.path).items() > mtimes_before.items()


def test_late_event_merges_sessions_across_period_boundary(lake, deliver):
    events = [
        after(seconds)
        for seconds in (6 * HOUR_SECONDS, 18 * HOUR_SECONDS, 24 * HOUR_SECONDS + 1)
    ]
    job = SwarmSessions(lake, period_days=1)
    assert job.catch_up(
        deliver([make_notice(i, 0, event) for i, event in enumerate(events)])
    ).isEmpty()
    swarms_df = job.catch_up(
        deliver(
            [
                make_notice(8, 0, after(12 * HOUR_SECONDS)),
                make_notice(9, 0, events[0] | {"magnitud": "5"}),
            ]
        )
    )
    assert_rows_equal(
        swarms_df,
        [(66, -394, datetime(2020, 6, 1, 18), datetime(2020, 6, 2, 6), 3, 5.0)],
    )


def test_monitor_counts_next_period_aftershocks_regardless_of_arrival_order(
    lake, deliver
):
    job = AftershockMonitor(lake, period_days=1)
    job.catch_up(
        deliver(
            [
                make_notice(1, 0, after(20 * HOUR_SECONDS)),
                make_notice(2, 0, after(magnitud=6.0)),
            ]
        )
    )
    late_events = [
        after(24 * HOUR_SECONDS, magnitud=4.4),
        after(24 * HOUR_SECONDS + 1, magnitud=5.9),
        after(20 * HOUR_SECONDS, latitud=17.41),
    ]
    result_df = job.catch_up(
        deliver(
            [make_notice(i, 0, event) for i, event in enumerate(late_events, start=3)]
        )
    )
    assert_rows_equal(result_df, [(2, builders.START_TIME, 6.0, 2, 4.4)])


def test_notice_is_late_only_when_delay_exceeds_one_day(lake, deliver):
    delays = [timedelta(days=1), timedelta(days=1, microseconds=1)]
    notices = [
        {"id_aviso": i, "emitido": builders.START_TIME + delay} | after()
        for i, delay in enumerate(delays)
    ]
    assert_rows_equal(
        FeedHealth(lake).catch_up(deliver(notices)),
        [(datetime(2020, 6, 2, 12), 2, 2, 0, 0, 1)],
    )


def test_bronze_stream_ingests_each_file_exactly_once_regardless_of_order(
    spark, lake, odd_dir
):
    exports_df = landing.deliveries(spark, f"{odd_dir}/archivos.parquet")

    def land_files(condition, days_old=0):
        for row in landing.land(
            exports_df.where(condition), lake.landing, "2026-01-01T00:00:00"
        ).collect():
            backdate(Path(row.ruta.removeprefix("file:")), days_old)
        return BronzeIngest(lake).landed_lines()

    assert BronzeIngest(lake).catch_up(BronzeIngest(lake).landed_lines()).isEmpty()
    BronzeIngest(lake).catch_up(land_files(F.col("id_archivo") > 10))
    stream_df = land_files(F.col("id_archivo") <= 10, days_old=30)
    crash_before_commit(BronzeIngest(lake), stream_df)

    job = BronzeIngest(lake)
    assert_rows_equal(
        job.catch_up(stream_df).drop("ingesta_ts"),
        bronze_ingest(spark, odd_dir).drop("ingesta_ts").collect(),
    )
    assert_rows_equal(lake.set_aside.read().select("id_archivo"), [(11,), (32,)])
    assert Path(lake.bronze.path, "anio_evento=2020").is_dir()
