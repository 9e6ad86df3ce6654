"""Benchmark decontamination using a MinHash containment search, partitioned by benchmark item size.

A short item inside a long document has near-zero Jaccard similarity with it, so a single signature per document would
miss it. Items are therefore partitioned by size in powers of two, and for each partition the documents are split into
blocks no larger than its items. Under a given permutation, an item's MinHash collides with that of some block with a
probability of at least half its containment, regardless of document length or block boundaries. Each partition uses as
many single-row LSH bands as that probability requires, and every candidate is verified against the document's full
shingle set.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    Lists,
    TokenizedBlock,
    sizes_to_offsets,
    isin_sorted,
    permutation_multipliers,
)
from quakehouse.llm.corpus import (
    KEY_SCHEMA,
    bloom_left_join,
    select_keyed_rows,
    select_keyed_texts,
    map_blocks,
    row_key,
    clean_text,
)
from quakehouse.operators.relational import union_all
from quakehouse.sources.scratch import stage, stage_result

_MAX_BLOCK_SIZE = 256


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's distinct shingles. The
    default allows for small edits: changing one word of a 20-word item alters a third of its shingles. ``miss`` is the
    false negative probability for an item exactly at the threshold. The index is broadcast in shards of about
    ``shard_shingles`` shingles, at roughly 40 bytes per shingle, and each shard requires one pass over the documents.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    miss: float = 1e-6
    shard_shingles: int = 4_000_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss < 1
            and min(self.shingle_words, self.shard_shingles) > 0
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a miss in (0, 1) and positive sizes"
            )

    def bands(self, min_item_size: int, block_size: int) -> int:
        """Return the number of bands needed to keep the false negative rate within ``miss``. Sizes are in shingles."""
        collision_prob = (
            self.threshold * min_item_size / (min_item_size + block_size - 1)
        )
        return (
            1
            if min_item_size == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )


def _build_partition_indexes(
    shingle_sets: Lists, config: ContainmentConfig
) -> Iterator[tuple]:
    """Yield each size partition's block size, sorted MinHashes and item indices per band, and bitmap prefilter."""
    block_sizes = np.minimum(
        1 << np.log2(shingle_sets.sizes).astype(int), _MAX_BLOCK_SIZE
    )
    for block_size in np.unique(block_sizes).tolist():
        items = np.flatnonzero(block_sizes == block_size).astype(np.int32)
        positions = Lists.ranges(shingle_sets.bounds[items], shingle_sets.sizes[items])
        hashes32 = shingle_sets.values[positions.values].astype(np.uint32)
        multipliers = permutation_multipliers(
            config.bands(int(positions.sizes.min()), block_size)
        )
        minhashes = np.stack(
            [
                positions.holding(hashes32 * multiplier).reduce(np.minimum)
                for multiplier in multipliers
            ]
        )
        bitmap = np.zeros(max(1 << (8 * minhashes.size).bit_length(), 1 << 18), bool)
        bitmap[minhashes & (len(bitmap) - 1)] = True
        order = np.argsort(minhashes)
        yield block_size, np.take_along_axis(minhashes, order, 1), items[order], bitmap


def _find_band_collisions(
    shingles: Lists,
    block_size: int,
    minhashes: np.ndarray,
    items: np.ndarray,
    bitmap: np.ndarray,
) -> np.ndarray:
    """Return the (text, item) index pairs that collide in any band of a partition, packed as ``text << 32 | item``."""
    starts = Lists.ranges(
        shingles.bounds[:-1], -(-shingles.sizes // block_size), step=block_size
    )
    positions = np.minimum(
        starts.values + np.arange(block_size)[:, None],
        starts.spread(shingles.bounds[1:]) - 1,
    )
    block_hashes = shingles.values.astype(np.uint32)[positions]
    text_indices = starts.owners
    collisions = []
    for multiplier, band_minhashes, band_items in zip(
        permutation_multipliers(len(minhashes)), minhashes, items
    ):
        block_minhashes = (block_hashes * multiplier).min(axis=0)
        candidate_blocks = np.flatnonzero(bitmap[block_minhashes & (len(bitmap) - 1)])
        hits = np.unique(
            text_indices[candidate_blocks] << 32 | block_minhashes[candidate_blocks]
        )
        left, right = (
            np.searchsorted(band_minhashes, hits.astype(np.uint32), side)
            for side in ("left", "right")
        )
        matches = Lists.ranges(left, right - left)
        collisions.append(matches.spread(hits >> 32 << 32) | band_items[matches.values])
    return np.unique(np.concatenate(collisions))


def _search_shard(
    texts: DataFrame, shard: pa.Table, config: ContainmentConfig
) -> DataFrame:
    """Match the texts against one shard of benchmark items and return the staged result."""
    shingle_sets = Lists.of_hashes(shard["shingles"].combine_chunks())
    partitions = list(_build_partition_indexes(shingle_sets, config))
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (
            shard["item_id"].combine_chunks(),
            shingle_sets.values,
            shingle_sets.bounds,
            partitions,
        )
    )

    def find_contained_items(batch: pa.RecordBatch) -> dict:
        item_ids, item_shingles, item_offsets, size_partitions = broadcast_index.value
        shingles = TokenizedBlock(batch["text"], PUNCTUATION_SPLIT_TABLE).shingles(
            config.shingle_words
        )
        pairs = np.sort(
            np.concatenate(
                [
                    _find_band_collisions(shingles, *partition)
                    for partition in size_partitions
                ]
            )
        )
        rows, items = pairs >> 32, pairs & 0xFFFFFFFF
        candidates = Lists(
            items, sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        )
        containment = candidates.holding(np.zeros(len(items)))
        for row in np.unique(rows):
            starts = item_offsets[candidates[row]]
            ends = item_offsets[candidates[row] + 1]
            positions = Lists.ranges(starts, ends - starts)
            is_present = isin_sorted(
                item_shingles[positions.values], np.sort(shingles[row])
            )
            containment[row][:] = (
                positions.holding(is_present.astype(int)).reduce(np.add)
                / positions.sizes
            )
        is_match = containment.values >= config.threshold
        return {
            "key": batch["key"].take(rows[is_match]),
            "item_id": item_ids.take(items[is_match]),
            "containment": containment.values[is_match],
        }

    try:
        return stage(
            map_blocks(
                texts,
                find_contained_items,
                f"{KEY_SCHEMA}, item_id long, containment double",
            )
        )
    finally:
        broadcast_index.destroy()


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    def shingle_items(batch: pa.RecordBatch) -> dict:
        shingle_sets = (
            TokenizedBlock(batch["text"], PUNCTUATION_SPLIT_TABLE)
            .shingles(config.shingle_words)
            .distinct()
        )
        return {"item_id": batch["item_id"], "shingles": shingle_sets.to_arrow()}

    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    items = stage(
        map_blocks(
            distinct_items, shingle_items, "item_id long, shingles array<long>"
        ).where(F.size("shingles") > 0)
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.size("shingles"))).first()[0] or 0) / config.shard_shingles
    )
    texts = select_keyed_texts(docs)
    match_dfs = [
        texts.select("key", F.expr("0L AS item_id"), F.expr("0D AS containment")).where(
            F.lit(False)
        )
    ]
    for shard_id in range(n_shards):
        if shard := items.where(
            F.pmod(F.xxhash64("item_id", "shingles"), F.lit(n_shards)) == shard_id
        ).toArrow():
            match_dfs.append(_search_shard(texts, shard, config))
    return union_all(match_dfs).distinct()


def find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its exact ``containment``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items with no text or fewer words than one shingle never
    match. Duplicate documents and items are counted once, and null IDs are passed through.
    """
    return _find_matches(docs, benchmark, config).select(
        "key.doc_id", "item_id", "containment"
    )


def _aggregate_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    agg_exprs = F.count("*").alias("n_items"), F.max("containment").alias("containment")
    return stage_result(
        docs.sparkSession,
        lambda: _find_matches(docs, benchmark, config).groupBy("key").agg(*agg_exprs),
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count (``n_items``) and maximum ``containment``.

    Both metrics are 0 for rows with no matches, including when the text is null or the benchmark is empty. Only
    ``doc_id`` and ``text`` are read from ``docs``.
    """
    return bloom_left_join(
        docs.select(row_key()), _aggregate_matches(docs, benchmark, config)
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return the documents that match no benchmark item."""
    return (
        bloom_left_join(
            select_keyed_rows(docs), _aggregate_matches(docs, benchmark, config)
        )
        .where("n_items IS NULL")
        .select("row.*")
    )
