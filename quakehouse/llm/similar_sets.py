"""Cluster similar word spans (documents or paragraphs) using min-max hashing, LSH banding and exact verification.

Two spans share an edge if they collide in a band and the Jaccard similarity of their full shingle sets meets the
threshold. Clusters are the connected components of that graph, computed without an all-pairs comparison:

1. Identical sets are deduplicated, so each appears only once per bucket.
2. Each bucket member is compared with the bucket's leader, which connects a cluster of any size in linear time.
3. A bucket that still spans multiple components may contain a missed edge. Its members go through an exact prefix
   filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): two similar sets must share
   one of their rarest shingles. Variants of a text mostly share only frequent shingles, so few pairs need comparing.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.llm.arrays import (
    Lists,
    TokenizedBlock,
    isin_sorted,
    splitmix64,
    permutation_multipliers,
)
from quakehouse.llm.corpus import KEY_SCHEMA, bloom_inner_join, map_blocks
from quakehouse.operators.components import connected_components, map_to_components
from quakehouse.operators.relational import skew_join, union_all
from quakehouse.sources.scratch import stage

SKETCH_SCHEMA = f"{KEY_SCHEMA}, begin int, end int, size long, fingerprint struct<low: long, high: long>, bands array<long>"
TILE_ROWS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold, shingle size and LSH banding parameters.

    ``miss`` is the false negative rate: the probability that a pair exactly at the threshold shares no band. The rate
    drops quickly for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a miss in (0, 1) and positive sizes"
            )

    @property
    def bands(self) -> int:
        """The smallest even number of bands that satisfies ``miss``. Half use minima and half use maxima."""
        collision_prob = self.threshold**self.band_rows
        return (
            2
            if collision_prob == 1
            else 2 * math.ceil(math.log(self.miss) / math.log1p(-collision_prob) / 2)
        )

    def reached_by(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` shingles meet the threshold.

        Uses exact integer arithmetic and accepts scalars, arrays or columns.
        """
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap * (ratio.numerator + ratio.denominator)
            >= (size + other_size) * ratio.numerator
        )


def min_max_signatures(sets: Lists, length: int) -> np.ndarray:
    """Return each set's minima under ``length / 2`` permutations, followed by its maxima under the same permutations.

    The minima of two sets match with probability equal to their Jaccard similarity, as do the maxima, so each hash
    evaluation yields two unbiased samples. These come from different shingles, so the variance is lower than that of a
    MinHash signature of the same length.
    """
    hashes32 = sets.values.astype(np.uint32)
    signatures = np.empty((len(sets), 2, length // 2), np.uint32)
    for i, multiplier in enumerate(permutation_multipliers(length // 2)):
        permuted = sets.holding(hashes32 * multiplier)
        signatures[:, 0, i] = permuted.reduce(np.minimum)
        signatures[:, 1, i] = permuted.reduce(np.maximum)
    return signatures.reshape(len(sets), length)


def sketch(
    keys: pa.Array,
    words: TokenizedBlock,
    text_indices: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
    similarity: SimilarityConfig,
) -> dict:
    """Compute the ``SKETCH_SCHEMA`` columns for word spans in a block, given the index of each span's text."""
    sets = words.shingle_sets(begins, ends, similarity.shingle_words)
    n_bands = similarity.bands
    band_rows = similarity.band_rows
    bands = splitmix64(np.tile(np.arange(n_bands), len(sets)))
    for row in min_max_signatures(sets, n_bands * band_rows).reshape(-1, band_rows).T:
        bands = splitmix64(bands + row)
    fingerprint_parts = [
        hashes.reduce(np.add).view(np.int64)
        for hashes in (sets, sets.holding(splitmix64(sets.values)))
    ]
    return {
        "key": keys.take(text_indices),
        "begin": begins - words.hashes.bounds[text_indices],
        "end": ends - words.hashes.bounds[text_indices],
        "size": sets.sizes,
        "fingerprint": pa.StructArray.from_arrays(fingerprint_parts, ["low", "high"]),
        "bands": Lists(bands, np.arange(len(sets) + 1) * n_bands).to_arrow(),
    }


def assign_item_ids(sketches: DataFrame) -> DataFrame:
    """Add a unique ``item`` ID to each sketch and stage the result, so the IDs stay stable if an executor is lost."""
    return stage(sketches.withColumn("item", F.monotonically_increasing_id()))


def cluster_similar_sets(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sketches that are similar to another, with their cluster's lowest doc_id as ``first_doc_id``.

    ``sketches`` must come from ``assign_item_ids``, and ``texts`` are the keyed texts they were computed from. Spans
    that are empty or have a null doc_id never match.
    """
    sketches = sketches.where((F.col("size") > 0) & F.col("key.doc_id").isNotNull())
    edges = [
        _exact_duplicate_edges(sketches),
        *_near_duplicate_edges(texts, _get_bucket_members(sketches), similarity),
    ]
    components = connected_components(union_all(edges)).withColumnRenamed(
        "node", "item"
    )
    clustered = bloom_inner_join(
        sketches.select("item", "key", "begin", "end"), components, "item"
    )
    first_doc_ids = stage(
        clustered.groupBy("component").agg(F.min("key.doc_id").alias("first_doc_id"))
    )
    return skew_join(clustered, first_doc_ids, ["component"]).drop("component")


def varied(rows: DataFrame, key: str, value: str, *measures: Column) -> DataFrame:
    """Return a staged table of the keys with more than one distinct value, plus any aggregates in ``measures``."""
    per_key = rows.groupBy(key).agg(
        (F.min(value) != F.max(value)).alias("varied"), *measures
    )
    return stage(per_key.where("varied").drop("varied"))


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    per_fingerprint = sketches.groupBy("fingerprint").agg(
        F.min("item").alias("a"), F.count("*").alias("copies")
    )
    duplicates = stage(per_fingerprint.where(F.col("copies") > 1).drop("copies"))
    return bloom_inner_join(
        sketches.select("fingerprint", F.col("item").alias("b")),
        duplicates,
        "fingerprint",
    ).select("a", "b")


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per bucket and distinct set, for buckets that contain more than one distinct set."""
    origin = F.struct("key", "begin", "end").alias("origin")
    entries = sketches.select(
        "item", "fingerprint", "size", origin, F.explode("bands").alias("bucket")
    )
    collisions = bloom_inner_join(
        entries, varied(entries, "bucket", "fingerprint.low"), "bucket"
    )
    min_aggs = (F.min(name).alias(name) for name in ("item", "origin"))
    return stage(
        collisions.groupBy("bucket", "fingerprint", "size").agg(
            *min_aggs, F.count("*").alias("copies")
        )
    )


def _near_duplicate_edges(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    if members.isEmpty():
        return []
    sets = _compute_shingle_sets(texts, members, similarity.shingle_words)
    # The most duplicated set is the likeliest original. Ties break pseudo-randomly, which favors the largest cluster.
    leaders = stage(
        members.groupBy("bucket").agg(
            F.max_by("item", F.struct("copies", "fingerprint")).alias("leader")
        )
    )
    with_leaders = skew_join(
        members.select("bucket", "item", "size"), leaders, ["bucket"]
    )
    followers = with_leaders.where(F.col("item") != F.col("leader"))
    leader_edges = _verified(
        followers.select(F.col("leader").alias("a"), F.col("item").alias("b")),
        sets,
        similarity,
    )

    unresolved = _find_unresolved_members(
        followers.drop("leader"), connected_components(leader_edges)
    )
    if unresolved.isEmpty():
        return [leader_edges]
    pairs = _find_remaining_pairs(
        _compute_prefix_shingles(
            bloom_inner_join(sets, unresolved, "item"), similarity
        ),
        similarity,
    )
    if pairs.isEmpty():
        return [leader_edges]
    candidate_items = stage(
        pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
    )
    return [
        leader_edges,
        _verified(pairs, bloom_inner_join(sets, candidate_items, "item"), similarity),
    ]


def _compute_shingle_sets(
    texts: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Compute each member's full shingle set, re-tokenizing only the texts that contain a member."""
    span = F.struct("item", "origin.begin", "origin.end")
    spans_by_key = stage(
        members.groupBy(F.col("origin.key").alias("key")).agg(
            F.collect_set(span).alias("runs")
        )
    )

    def extract_shingles(block: pa.RecordBatch) -> dict:
        words = TokenizedBlock(block["text"])
        spans = pc.list_flatten(block["runs"])
        text_offsets = np.repeat(
            words.hashes.bounds[:-1], pc.list_value_length(block["runs"]).to_numpy()
        )
        begins, ends = (
            text_offsets + spans.field(name).to_numpy() for name in ("begin", "end")
        )
        return {
            "item": spans.field("item"),
            "shingles": words.shingle_sets(begins, ends, width).to_arrow(),
        }

    sets = map_blocks(
        bloom_inner_join(texts, spans_by_key, "key"),
        extract_shingles,
        "item long, shingles array<long>",
    )
    return stage(sets.dropDuplicates(["item"]))


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``(a, b)`` pairs whose full sets meet the threshold. ``a`` can be a hot key, so its join is salted."""

    @F.arrow_udf("boolean")
    def is_similar(a_sets: pa.Array, b_sets: pa.Array) -> pa.Array:
        left = Lists.of_hashes(a_sets)
        right = Lists.of_hashes(b_sets)
        overlaps = np.array(
            [
                np.count_nonzero(isin_sorted(left[row], right[row]))
                for row in range(len(left))
            ]
        )
        return pa.array(
            similarity.reached_by(overlaps, left.sizes, right.sizes), pa.bool_()
        )

    def join_shingle_sets(rows: DataFrame, item_col: str) -> DataFrame:
        return rows.join(sets.toDF(item_col, f"{item_col}_set").hint("merge"), item_col)

    n_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(n_salts)))
    skewed_side = join_shingle_sets(salted.select("a", "salt").distinct(), "a").hint(
        "merge"
    )
    joined = join_shingle_sets(salted.distinct(), "b").join(skewed_side, ["a", "salt"])
    return stage(
        joined.where(is_similar.asNondeterministic()("a_set", "b_set")).select("a", "b")
    )


def _find_unresolved_members(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return followers in multi-component buckets, with their ``component`` and those buckets' ``least_size``."""
    labelled = map_to_components(
        followers.withColumn("component", F.col("item")), "component", components
    )
    unresolved_buckets = varied(
        labelled, "bucket", "component", F.min("size").alias("least_size")
    )
    per_item = bloom_inner_join(labelled, unresolved_buckets, "bucket").groupBy(
        "item", "component", "size"
    )
    return stage(per_item.agg(F.min("least_size").alias("least_size")))


def _compute_prefix_shingles(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest shared with a similar set in another component.

    ``room`` counts the set's shingles that are at least as frequent as this one and occur in another component. It is
    an upper bound on the size of any overlap in which this shingle is the rarest.
    """
    shingles = sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_shingles = bloom_inner_join(
        shingles,
        varied(shingles, "shingle", "component", F.count("*").alias("holders")),
        "shingle",
    )
    frequency_window = Window.partitionBy("item").orderBy(F.desc("holders"), "shingle")
    ranked = shared_shingles.withColumn(
        "room", F.row_number().over(frequency_window).cast("long")
    )
    in_prefix = similarity.reached_by(
        F.col("room"), F.col("size"), F.greatest("least_size", "room")
    )
    return stage(
        ranked.where(in_prefix).select("shingle", "item", "component", "size", "room")
    )


def _find_remaining_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs of sets from different components that share a prefix shingle and could still meet the threshold.

    A shingle's largest component is never joined with itself, and frequent shingles are split into tiles to limit skew.
    """
    component_counts = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("members")
    )
    shared_shingles = varied(
        component_counts,
        "shingle",
        "component",
        F.max_by("component", "members").alias("largest"),
        F.ceil(F.sum("members") / TILE_ROWS).alias("tiles"),
    )
    members = bloom_inner_join(prefixes, shared_shingles, "shingle")
    outside_largest = (F.col("component") != F.col("largest")).alias("outside")
    member = F.struct("item", "component", "size", "room", outside_largest)

    def build_join_side(rows: DataFrame, name: str, tile: Column) -> DataFrame:
        return rows.select("shingle", tile.alias("tile"), member.alias(name))

    replicated_side = build_join_side(
        members.where(outside_largest),
        "a",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
    )
    tiled_side = build_join_side(members, "b", F.pmod(F.xxhash64("item"), "tiles"))
    is_canonical_pair = ~F.col("b.outside") | (
        F.col("a.component") < F.col("b.component")
    )
    can_meet_threshold = similarity.reached_by(
        F.least("a.room", "b.room"), F.col("a.size"), F.col("b.size")
    )
    pairs = replicated_side.join(tiled_side.hint("merge"), ["shingle", "tile"]).where(
        is_canonical_pair & can_meet_threshold
    )
    return stage(
        pairs.select(F.col("a.item").alias("a"), F.col("b.item").alias("b")).distinct()
    )
