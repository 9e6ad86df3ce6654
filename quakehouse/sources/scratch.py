"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage like a checkpoint and outlives any executor. Unlike a checkpoint it is read column by
column, and Spark plans the next join with its real size. Everything goes into one new folder per application, and
that folder and its contents are the only things that the library ever removes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quakehouse.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quakehouse-"))
    return context.getCheckpointDir()


def _make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        folder = _make_unique_path(get_shared_folder(spark), "quakehouse-scratch")
        file_system, hadoop_path = files.resolve_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the application, exits."""
    return _make_unique_path(
        _scope_folder.get() or _get_application_folder(spark), prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit, so long-running jobs do not accumulate scratch data."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = files.resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to scratch storage and return a DataFrame that reads it back."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "stage"))


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage a job's result and delete any intermediate tables the job staged."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _write_and_reload(job(), path)
