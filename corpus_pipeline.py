"""Training corpus pipeline: quality filtering, near-deduplication, substring deduplication, decontamination, encoding.

Each stage consumes the output of the previous one. All but the last preserve the input columns, whatever the schema.
Empty input yields empty output, and null text is treated as empty but remains null.
"""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.llm import bpe
from quakehouse.llm.decontamination import drop_contaminated
from quakehouse.llm.near_duplicates import drop_near_duplicates
from quakehouse.llm.quality_classifier import filter_by_quality
from quakehouse.llm.queries import train_quality_model, table
from quakehouse.llm.repeated_passages import cut_repeated_passages
from quakehouse.sources.scratch import stage_result


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic or low-quality rows using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8, keeping the lowest id. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove paragraphs and passages found under a lower id, and drop emptied rows. Rows with no id are kept."""
    return cut_repeated_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning its ``doc_id``, ``n_tokens``, token ``ids`` and decoded ``text``."""
    return bpe.encode_and_decode(docs, bpe.load_vocabulary()).withColumnRenamed(
        "decoded", "text"
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the stages and materialize the result as Parquet. Each write releases the previous stage's table."""
    if not stages:
        return table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage_fn) = stages
    return stage_result(
        spark,
        lambda: stage_fn(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir),
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing intermediate results through the shared directory."""
    return _run_stages(spark, sf_dir, STAGES)
