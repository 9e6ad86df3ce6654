"""Copy source exports unchanged to the landing folder and compute their checksums.

Spark has no sink that copies a file byte for byte, and its hash functions need the whole file in memory. This is
therefore the only load step that runs Python on executors: Spark distributes the files across tasks, and each file is
streamed in fixed-size blocks.
"""

import hashlib
import shutil
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakehouse import schemas
from quakehouse.config import DEFAULT_SETTINGS, Settings
from quakehouse.session import register_pickle_by_value
from quakehouse.sources import files

register_pickle_by_value(__name__)

_BLOCK_BYTES = 1024 * 1024
# Estimated cost of opening and renaming a file, expressed as the bytes that could be copied in the same time.
_FILE_OPEN_COST_BYTES = 256 * 1024
_LANDED_FILE_SCHEMA = schemas.select_fields(
    schemas.MANIFEST,
    "id_archivo",
    "archivo",
    "ruta",
    "tamano_bytes",
    "hash_md5",
    "hash_sha256",
    "total_lineas_archivo",
)


def require_source(spark: SparkSession, source_path: str) -> None:
    """Raise ``FileNotFoundError`` if the source path does not exist."""
    if not files.exists(spark, source_path):
        raise FileNotFoundError(f"There are no catalogue exports at {source_path}")


def deliveries(spark: SparkSession, source_path: str, first_id: int = 1) -> DataFrame:
    """Return one row per source export, with its ``id_archivo`` and file name.

    The source is a ``.parquet`` table with each file's bytes in ``contenido``, a CSV file, or a folder of CSV files.
    CSV files are assigned IDs from ``first_id`` in path order, and their paths are returned in ``origen``.
    """
    require_source(spark, source_path)
    if source_path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.to_ddl(schemas.SOURCE_FILES)).parquet(
            source_path
        )
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # These unpartitioned windows sort only paths and sizes, which Spark's file index already holds on one node.
    path_window = Window.orderBy("origen")
    cost = F.zeroifnull("length") + _FILE_OPEN_COST_BYTES
    numbered_df = _list_source_files(spark, source_path).select(
        (F.row_number().over(path_window).cast("bigint") + (first_id - 1)).alias(
            "id_archivo"
        ),
        F.substring_index("origen", "/", -1).alias("archivo"),
        "origen",
        (
            num_tasks
            * (F.sum(cost).over(path_window) - cost)
            / F.sum(cost).over(Window.partitionBy())
        )
        .cast("int")
        .alias("task"),
    )
    return numbered_df.repartitionById(num_tasks, "task").drop("task")


def _list_source_files(spark: SparkSession, source_path: str) -> DataFrame:
    """List each file's path (``origen``) and ``length``. Spark's scan skips empty files, so their length is null."""
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source_path)
    )
    decoded_path = F.url_decode(F.replace(F.col("uri"), F.lit("+"), F.lit("%2B")))
    normalized_path = F.regexp_replace(decoded_path, r"^(\w+):///", "$1:/").alias(
        "origen"
    )
    lengths_df = binary_df.select(
        F.col("_metadata.file_path").alias("uri"), "length"
    ).select(normalized_path, "length")
    return (
        files.list_input_files(binary_df)
        .select(normalized_path)
        .join(lengths_df, "origen", "left")
    )


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a qualified Hadoop path to a PyArrow file system and path."""
    scheme, rest = path.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def fingerprint(stream: pa.NativeFile, block_bytes: int = _BLOCK_BYTES) -> dict:
    """Compute a stream's size, checksums and line count. Lines end at LF, CRLF, CR or the end of the file."""
    md5 = hashlib.md5(usedforsecurity=False)
    sha256 = hashlib.sha256()
    size, newline_count, last_byte = 0, 0, b"\n"
    while block := stream.read(block_bytes):
        md5.update(block)
        sha256.update(block)
        size += len(block)
        newline_count += (
            block.count(b"\n") + block.count(b"\r") - (last_byte + block).count(b"\r\n")
        )
        last_byte = block[-1:]
    return {
        "tamano_bytes": size,
        "hash_md5": md5.hexdigest(),
        "hash_sha256": sha256.hexdigest(),
        "total_lineas_archivo": newline_count + (last_byte not in b"\r\n"),
    }


def _open_source_file(batch: pa.RecordBatch, row_index: int) -> pa.NativeFile:
    if "contenido" in batch.schema.names:
        return pa.BufferReader(batch["contenido"][row_index].as_buffer())
    file_system, path = _resolve_arrow_path(batch["origen"][row_index].as_py())
    return file_system.open_input_stream(path, compression=None)


def _copy_batches_to_landing(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each file to a hidden temporary path and rename it, so readers and task retries never see a partial file."""
    file_system, root = _resolve_arrow_path(folder)
    for batch in batches:
        landed_files = []
        for row_index, file_info in enumerate(
            batch.select(["id_archivo", "archivo"]).to_pylist()
        ):
            file_name = f"{file_info['id_archivo']}.csv"
            temp_path = f"{root}/.{uuid.uuid4().hex}.part"
            final_path = f"{root}/{file_name}"
            with _open_source_file(
                batch, row_index
            ) as source_file, file_system.open_output_stream(temp_path) as target_file:
                shutil.copyfileobj(source_file, target_file, _BLOCK_BYTES)
            file_system.move(temp_path, final_path)
            with file_system.open_input_stream(final_path) as target_file:
                landed_files.append(
                    file_info
                    | {"ruta": f"{folder}/{file_name}"}
                    | fingerprint(target_file)
                )
        yield from pa.Table.from_pylist(landed_files).to_batches()


def land(
    exports_df: DataFrame,
    folder: str,
    run_time: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return manifest rows for the exports. Evaluating a row copies its file to ``<id_archivo>.csv`` in ``folder``.

    The copy is idempotent, so failed tasks are safe to retry.
    """
    spark = exports_df.sparkSession
    files.make_folder(spark, folder)
    landed_df = exports_df.mapInArrow(
        partial(_copy_batches_to_landing, files.qualify_path(spark, folder)),
        schemas.to_ddl(_LANDED_FILE_SCHEMA),
    )
    return landed_df.withColumns(
        {
            "fecha_ingesta": F.lit(run_time),
            "lineas_header_omitidas": F.lit(settings.preamble_lines),
            "registros_esperados": F.col("total_lineas_archivo") - settings.header_line,
            "fuente": F.lit(settings.source_label),
            "doi": F.lit(settings.doi),
        }
    ).select(*schemas.MANIFEST)
