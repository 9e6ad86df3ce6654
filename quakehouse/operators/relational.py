"""Skew-tolerant relational operators for data in which one key holds a large share of the rows."""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.sources.scratch import stage

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000
ROWS_PER_SALT = 100_000
ROWS_PER_TASK = 500_000

_SKIP_COUNT_MAX_BYTES = 1024 * 1024
_SAMPLES_PER_SALT = 100
# The Bloom filter grows with the key count, in 64-word blocks, up to 32 MB. Beyond that, only false positives increase.
_FILTER_BLOCKS = 2**16
_WORDS_PER_BLOCK = 64
_KEYS_PER_BLOCK = 128
_FILTER_SHIFTS = (32, 38, 44, 50)
_WORD_SHIFT = 56


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the table's file size, scaled to the selected columns."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored, staged or literal table is small enough to broadcast.

    Repetitive data compresses very well, so the row count is also checked for all but the smallest files.
    """
    size = estimate_size_in_bytes(df)
    return size <= BROADCAST_LIMIT_BYTES and (
        size <= _SKIP_COUNT_MAX_BYTES or df.count() <= BROADCAST_LIMIT_ROWS
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored, staged or literal table if it is within the broadcast limits.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skew.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join potentially skewed ``rows`` to a stored or staged table.

    A small table is broadcast. Otherwise each hot key is salted in proportion to its row count, and the table's rows
    are replicated for each salt. Salts are row hashes, so they are deterministic across task retries.
    """
    key = list(key)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it might broadcast the larger side.
    table = table.hint("merge")
    hot_keys = stage(_estimate_hot_keys(rows, key))
    if hot_keys.isEmpty():
        return rows.join(table, key, how)
    rows, table = _salt_join_sides(rows, table, hot_keys, key, "salt")
    return rows.join(table, [*key, "salt"], how).drop("salt")


def many_to_many_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run an inner ``skew_join`` where the table may be skewed too. Keys hot on both sides are salted on both."""
    key = list(key)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key)
    hot_keys = stage(_estimate_hot_keys(table, key))
    if hot_keys.isEmpty():
        return skew_join(rows, table, key)
    table, rows = _salt_join_sides(table, rows, hot_keys, key, "table_salt")
    return skew_join(rows, stage(table), [*key, "table_salt"]).drop("table_salt")


class TiledJoinInputs(NamedTuple):
    """Join inputs co-partitioned by ``key``. If ``repeated``, records in ``rows`` may be replicated across tiles."""

    rows: DataFrame
    table: DataFrame
    key: list[str]
    repeated: bool


def partition_into_tiles(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> TiledJoinInputs:
    """Salt and co-partition two staged inputs for a ``many_to_many_join``.

    The caller can then join and aggregate them without another shuffle. The partition count scales with the row
    count, which bounds how much each task has to sort or group.
    """
    key = list(key)
    num_partitions = max(
        rows.count() // ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    table_hot_keys = stage(_estimate_hot_keys(table, key))
    is_replicated = not table_hot_keys.isEmpty()
    if is_replicated:
        table, rows = _salt_join_sides(table, rows, table_hot_keys, key, "table_salt")
        key = [*key, "table_salt"]
    row_hot_keys = stage(_estimate_hot_keys(rows, key))
    if not row_hot_keys.isEmpty():
        rows, table = _salt_join_sides(rows, table, row_hot_keys, key, "salt")
        key = [*key, "salt"]
    return TiledJoinInputs(
        rows.repartition(num_partitions, *key),
        table.repartition(num_partitions, *key),
        key,
        is_replicated,
    )


def may_match(rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter built from ``lookup_keys``, without shuffling ``rows``.

    False positives are possible, so an exact join must follow. Key types must match on both sides, and nulls compare
    equal. Spark pushes the filter below an aggregation on the same key. ``lookup_keys`` is read twice, so it should
    be stored or staged.
    """
    key_hash = F.xxhash64(*key)
    block = F.pmod(
        key_hash.bitwiseAND(2**31 - 1),
        F.lit(min(lookup_keys.count() // _KEYS_PER_BLOCK + 1, _FILTER_BLOCKS)),
    )
    word = F.pmod(F.shiftright(key_hash, _WORD_SHIFT), F.lit(_WORDS_PER_BLOCK)).cast(
        "int"
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _FILTER_SHIFTS
    )
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_BLOCK - 1))
    word_array = F.transform(
        word_indices,
        lambda index: F.coalesce(F.try_element_at("words", index), F.lit(0)),
    )
    bloom_filter = (
        lookup_keys.groupBy(block.alias("filter_block"), word.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("filter_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
        .select("filter_block", word_array.alias("filter_words"))
    )
    might_contain = (block == F.col("filter_block")) & (
        F.bitwise_not(F.get("filter_words", word)).bitwiseAND(mask) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def find_frequent_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sample a stored or staged table and return the keys estimated to have too many rows for one task."""
    return stage(_estimate_hot_keys(df, key).select(*key))


def _salt_join_sides(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: DataFrame,
    key: list[str],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``skewed_df`` and repeat each row of ``replicated_df`` for all its key's salts."""
    hot_keys = broadcast_if_small(hot_keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn(name, salt).drop("salts")

    num_salts = F.coalesce("salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*skewed_df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return add_salt(skewed_df, row_salt), add_salt(replicated_df, all_salts)


def _estimate_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that need multiple ``salts``. Sampling error affects only partitioning, not the join result."""
    samples_per_salt = min(_SAMPLES_PER_SALT, ROWS_PER_SALT)
    sampled = rows.select(*key).sample(
        fraction=samples_per_salt / ROWS_PER_SALT, seed=0
    )
    return (
        sampled.groupBy(*key)
        .agg(F.ceil(F.count("*") / samples_per_salt).alias("salts"))
        .where(F.col("salts") > 1)
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order; ``dropDuplicates`` would keep an arbitrary one.

    Spark applies the window group limit both before and after the shuffle, so each task emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") == 1).drop("place")


def min_row_per_key(
    rows: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Deduplicate by key with an aggregation, keeping the row with the lowest value of the unique ``order_column``.

    Unused columns are pruned, and no sort is needed if the remaining ones are numeric. This makes it faster than
    ``first_per_key`` for analytical queries, but slower for full rows.
    """
    aggregates = [
        F.min_by(name, order_column).alias(name)
        for name in rows.columns
        if name not in (*key, order_column)
    ]
    return rows.groupBy(*key).agg(F.min(order_column).alias(order_column), *aggregates)


def isin_integers(column: str, values: Collection[int]) -> Column:
    """Build an ``isin`` predicate for many integers, avoiding one JVM call per value."""
    in_list = ", ".join(f"{value:d}" for value in sorted(values))
    return F.expr(f"{column} IN ({in_list})") if values else F.lit(False)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined, *others = dfs
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row. They run in parallel and need no join."""
    unioned = union_all(aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
