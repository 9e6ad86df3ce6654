"""Shared helpers for reading documents, processing them with NumPy in bounded blocks, and joining results back."""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quakehouse.operators.relational import skew_join, fits_broadcast

KEY_SCHEMA = "key struct<doc_id: long, version: long>"
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

# The Bloom filter is fixed at 4 MB. Beyond roughly ten million keys, it only produces more false positives.
_BLOOM_FILTER_WORDS = 1 << 19


def clean_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """Build a null-safe document join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ).alias("key")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(row_key(), clean_text().alias("text"))


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select each document's ``key`` and pack its columns into a ``row`` struct to avoid column name collisions."""
    return docs_df.select(row_key(), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it, since a task holds several copies of each batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` of text. Texts are never split, so the longest bounds task memory."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows, sized by the ``text`` column. It must return output columns by name."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], block_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[block]), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _with_bloom_flag(df: DataFrame, staged_df: DataFrame, join_key: str) -> DataFrame:
    """Add a Bloom filter flag ``maybe``, which is false only if the key is definitely absent from ``staged_df``."""
    key_hash = F.xxhash64(join_key)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    bloom_df = staged_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    probed_df = df.withColumn("sieve_word", word_index).join(
        F.broadcast(bloom_df), "sieve_word", "left"
    )
    return probed_df.select(
        *df.columns,
        F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe")
    )


def bloom_inner_join(df: DataFrame, staged_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join a large DataFrame with a staged table that matches few of its rows.

    Unless the table can be broadcast, a Bloom filter drops non-matching rows before the shuffle, and hot keys among
    the remaining rows are salted.
    """
    if fits_broadcast(staged_df):
        return df.join(F.broadcast(staged_df), join_key)
    return skew_join(
        _with_bloom_flag(df, staged_df, join_key).where("maybe").drop("maybe"),
        staged_df,
        [join_key],
    )


def bloom_left_join(
    df: DataFrame, staged_df: DataFrame, join_key: str = "key"
) -> DataFrame:
    """Left join documents with a staged table of results. Rows that the Bloom filter rejects skip the shuffle."""
    if fits_broadcast(staged_df):
        return df.join(F.broadcast(staged_df), join_key, "left")
    flagged_df = _with_bloom_flag(df, staged_df, join_key)
    joined_df = flagged_df.where("maybe").join(
        staged_df.hint("merge"), join_key, "left"
    )
    return joined_df.unionByName(
        flagged_df.where("NOT maybe"), allowMissingColumns=True
    ).drop("maybe")
