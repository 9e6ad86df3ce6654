"""Near-duplicate detection using LSH banding of min-max hash signatures, verified against the full shingle sets.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single shingle,
and a text with no words has no shingles and never matches. Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.arrays import TokenizedBlock
from quakehouse.llm.corpus import (
    bloom_left_join,
    select_keyed_rows,
    select_keyed_texts,
    map_blocks,
)
from quakehouse.llm.similar_sets import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    assign_item_ids,
    cluster_similar_sets,
    sketch,
)
from quakehouse.operators.relational import first_per_key
from quakehouse.sources.scratch import stage_result


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_documents(batch: pa.RecordBatch) -> dict:
        tokens = TokenizedBlock(batch["text"])
        offsets = tokens.hashes.bounds
        return sketch(
            batch["key"],
            tokens,
            np.arange(len(batch)),
            offsets[:-1],
            offsets[1:],
            config,
        )

    return assign_item_ids(map_blocks(texts, sketch_documents, SKETCH_SCHEMA))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest ``doc_id`` in the row's connected component, and that document is the one kept. Rows
    with a null ``doc_id`` are never matched, get a null component and are kept. Duplicate rows get the same result, and
    empty input produces empty output. Only ``doc_id`` and ``text`` are read from ``docs``.
    """

    def assign_components() -> DataFrame:
        texts = select_keyed_texts(docs)
        sketches = _compute_sketches(texts, config)
        clusters = cluster_similar_sets(texts, sketches, config).select(
            "item", "first_doc_id"
        )
        return (
            sketches.select("item", "key.doc_id", "size")
            .join(clusters.hint("merge"), "item", "left")
            .drop("item")
        )

    component_id = F.coalesce("first_doc_id", "doc_id")
    return stage_result(docs.sparkSession, assign_components).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate the documents, keeping the row with the lowest ``doc_id`` in each near-duplicate cluster.

    Exactly one row is kept per cluster, even if several share that ID. Rows with no words or a null ``doc_id`` belong
    to no cluster and are all kept.
    """

    def build_clusters() -> DataFrame:
        texts = select_keyed_texts(docs)
        clusters = cluster_similar_sets(texts, _compute_sketches(texts, config), config)
        key_counts = clusters.groupBy("key", "first_doc_id").agg(
            F.count("*").alias("copies")
        )
        return key_counts.withColumn(
            "leads", F.col("key.doc_id") == F.col("first_doc_id")
        )

    clusters = stage_result(docs.sparkSession, build_clusters)
    rows = bloom_left_join(select_keyed_rows(docs), clusters)
    tied_clusters = (
        clusters.where("leads")
        .groupBy("first_doc_id")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    if tied_clusters.isEmpty():
        return rows.where("leads IS NOT FALSE").select("row.*")
    representatives = first_per_key(
        rows.where("leads"), ["first_doc_id"], [F.col("row").cast("string")]
    )
    return rows.where("leads IS NULL").unionByName(representatives).select("row.*")
