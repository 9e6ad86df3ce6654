"""Spark session setup and helpers for running jobs."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single load compiles more than the default 100 classes, and evicted classes have to warm up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# In local mode, file listing is fast and the data is too small to use all cores at the default partition sizes.
LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying library defaults to unset options. The defaults do not affect results."""
    builder = SparkSession.builder.appName("quakehouse").config(
        map={**STARTUP_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    context = spark.sparkContext
    defaults = dict(SESSION_DEFAULTS)
    if context.master.startswith("local"):
        defaults |= LOCAL_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(context.defaultParallelism)
        }
    explicit_conf = dict(context.getConf().getAll()) | dict(conf or {})
    for key in defaults.keys() - explicit_conf.keys():
        spark.conf.set(key, defaults[key])
    return spark


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all jobs to finish, then returns their results or raises the error of the first failed job.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
