"""Queries that run each operator on a full table in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.llm import bpe, context_mixing, quality_classifier, unigrams, url_filter
from quakehouse.llm.chat_format import ChatTemplate
from quakehouse.llm.decontamination import flag_contamination
from quakehouse.llm.license_scan import scan_licenses
from quakehouse.llm.near_duplicates import find_near_duplicates
from quakehouse.llm.quality_rules import build_rule_report
from quakehouse.llm.repeated_passages import find_repeated_passages
from quakehouse.llm.similar_sets import SimilarityConfig
from quakehouse.llm.url_filter import ALLOW, BLOCK, UrlRule
from quakehouse.sources.inputs import InputReader

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(InputReader(spark, data_dir).path(name))


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded text."""
    round_trip_df = bpe.encode_and_decode(
        table(spark, data_dir, "documents"), bpe.load_vocabulary()
    )
    return round_trip_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50 or more words that already appear in an earlier document."""
    return find_repeated_passages(table(spark, data_dir, "documents"))


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models of the crawl's suspect and normal URLs."""
    pages = table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages,
        URL_RULES,
        url_filter.fit(url_filter.generate_weak_labels(pages, URL_RULES)),
    )


def find_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.OrdinalModel:
    """Train a classifier on the labelled documents to predict the grades toxic, poor and good."""
    ratings = quality_classifier.ratings_from_labels(table(spark, data_dir, "labels"))
    return quality_classifier.fit(table(spark, data_dir, "documents"), ratings)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document, and keep those that are more likely good than toxic or poor."""
    return quality_classifier.classify(
        table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted parts of each conversation and return digests of its turns and its loss text.

    SHA-256 digests of parts cannot be merged, so unlike formatting, this step collects each conversation into one row.
    """

    def concat_parts(name: str) -> Column:
        return F.array_join(F.col("parts")[name], "")

    formatted = F.col("formatted")
    newline = F.lit("\n")
    turns_text = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
        ),
        "",
    )
    loss_text = template.loss_text(formatted, F.col("loss_spans"))
    part = F.struct(
        F.isnull("part").alias("last"),
        "part",
        turns_text.alias("said"),
        loss_text.alias("loss"),
    )
    per_conversation = chats.withColumn("turns", template.parse(formatted)).groupBy(
        "conv_id"
    )
    return per_conversation.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    ).select(
        "conv_id",
        "n_turns",
        F.sha2(concat_parts("said"), 256).alias("turns_sha256"),
        F.length(concat_parts("loss")).cast("long").alias("loss_chars"),
        F.sha2(concat_parts("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics for each document and flag those that pass both the base and prose rules as ``kept``."""
    return build_rule_report(table(spark, data_dir, "documents"))


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of the five-word shingles of any benchmark item."""
    return flag_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def score_with_language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline, both trained with a 1/7 holdout."""
    docs = table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_df = docs.where(~held_out)
    mixing_scores = context_mixing.score(
        docs, context_mixing.fit(train_df)
    ).dropDuplicates(["key"])
    all_scores = unigrams.score(docs, unigrams.count_tokens(train_df)).join(
        mixing_scores.hint("merge"), "key"
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
    return all_scores.select("doc_id", held_out.alias("held_out"), *metric_cols)


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and notices that match all or part of each document."""
    return scan_licenses(table(spark, data_dir, "documents"))
