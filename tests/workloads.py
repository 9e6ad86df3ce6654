"""Helpers for generating dense synthetic catalogues and measuring Spark shuffle volume."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def make_dense_events(
    spark: SparkSession,
    num_events: int,
    days: int = 400,
    strong_every: int | None = None,
) -> DataFrame:
    """Generate events uniformly distributed over a 2x2 degree area. Strong events have magnitudes from 6 to 7."""

    def random_uniform(seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10**6)) / 10**6

    is_strong = F.col("id") % strong_every == 0 if strong_every else F.lit(False)
    return spark.range(num_events, numPartitions=2).select(
        F.col("id").alias("fila"),
        F.when(is_strong, F.round(6 + random_uniform(0), 1))
        .otherwise(3.0)
        .alias("magnitud"),
        (15 + 2 * random_uniform(1)).alias("latitud"),
        (-97 + 2 * random_uniform(2)).alias("longitud"),
        F.floor(days * 86400 * random_uniform(3)).alias("t"),
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of shuffle records written by its jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stage_infos = (sc.statusTracker().getStageInfo(stage_id) for stage_id in stage_ids)
    executed_stage_ids = [
        info.stageId for info in stage_infos if info and info.numCompletedTasks
    ]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in executed_stage_ids
    )
