"""An exact unigram model with add-one (Laplace) smoothing, used as the baseline for other language models.

Text is split on ASCII whitespace with A-Z lowercased, and one end-of-text token is appended. The vocabulary is
unbounded and its most frequent words are hot keys, so a capped number of them is broadcast and only rare words are
joined. That join is salted, since a word that is too long to broadcast, or rare only in training, can still cause skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.arrays import Lists, sizes_to_offsets
from quakehouse.llm.corpus import KEY_SCHEMA, select_keyed_texts, map_blocks, clean_text
from quakehouse.operators.relational import skew_join
from quakehouse.sources.scratch import stage

MAX_COMMON_WORDS = 250_000

_MAX_COMMON_WORD_BYTES = 64
_BLOCK_BYTES = 8 << 20
_END_TOKEN = " "


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, along with each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(word_lists)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        Lists(non_empty, sizes_to_offsets(pc.list_value_length(word_lists).to_numpy()))
        .where(non_empty)
        .bounds,
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a staged table of each ``token`` and its ``count``. The end-of-text token is a single space."""

    def count_block_tokens(block: pa.RecordBatch) -> dict:
        words, counts = pc.value_counts(_tokenize(block["text"])[0]).flatten()
        tokens = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
        return {"token": tokens, "count": np.append(counts.to_numpy(), len(block))}

    partial_counts = map_blocks(
        docs.select(clean_text().alias("text")),
        count_block_tokens,
        "token string, count long",
        _BLOCK_BYTES,
    )
    return stage(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))


def _summarize_counts(counts: DataFrame, common_words: int) -> tuple[int, int, int]:
    """Return the total token count, the vocabulary size, and a count threshold met by at most ``common_words`` tokens."""
    log2_histogram = counts.groupBy(F.floor(F.log2("count"))).agg(
        F.max("count"), F.count("*"), F.sum("count")
    )
    total_tokens = 0
    vocab_size = 0
    min_common_count = 0
    for _, max_count, n_distinct, occurrences in sorted(
        log2_histogram.collect(), reverse=True
    ):
        total_tokens = total_tokens + occurrences
        vocab_size = vocab_size + n_distinct
        if vocab_size > common_words:
            min_common_count = max(min_common_count, max_count + 1)
    return total_tokens, vocab_size, min_common_count


def score(
    docs: DataFrame, counts: DataFrame, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return each row's ``key``, ``n_tokens``, ``n_known``, the model's ``train_tokens`` and the ``base_score``.

    The score is the sum of ``log10((count + 1) / (train_tokens + vocab_size + 1))`` over the row's tokens.
    """
    total_tokens, vocab_size, min_common_count = _summarize_counts(counts, common_words)
    token, count = F.col("token"), F.col("count")
    is_common = (count >= min_common_count) & (
        F.octet_length(token) <= _MAX_COMMON_WORD_BYTES
    ) | (token == _END_TOKEN)
    common_counts = counts.where(is_common).toArrow()
    end_token_count = sum(
        common_counts.filter(pc.equal(common_counts["token"], _END_TOKEN))[
            "count"
        ].to_pylist()
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (
            common_counts["token"].combine_chunks(),
            np.append(np.log10(common_counts["count"].to_numpy() + 1), 0),
        )
    )

    def score_common_words(block: pa.RecordBatch) -> dict:
        (words, offsets), (tokens, log_counts) = (
            _tokenize(block["text"]),
            broadcast_vocab.value,
        )
        token_ids = Lists(pc.index_in(words, tokens).fill_null(-1).to_numpy(), offsets)
        rare_tokens = token_ids.where(token_ids.values < 0)
        return {
            "key": block["key"],
            "n_tokens": token_ids.sizes + 1,
            "n_known": token_ids.sizes - rare_tokens.sizes + (end_token_count > 0),
            "logs": token_ids.holding(log_counts[token_ids.values]).reduce(np.add)
            + math.log10(end_token_count + 1),
            "rare": pa.ListArray.from_arrays(
                rare_tokens.bounds.astype(np.int32), words.filter(token_ids.values < 0)
            ),
        }

    schema = (
        f"{KEY_SCHEMA}, n_tokens long, n_known long, logs double, rare array<string>"
    )
    partial_scores = map_blocks(
        select_keyed_texts(docs), score_common_words, schema, _BLOCK_BYTES
    )
    partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    broadcast_vocab.destroy()
    rare_counts = skew_join(
        partial_scores.select("row", F.explode("rare").alias("token")),
        counts.where(~is_common),
        ["token"],
    )
    rare_scores = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(count + 1)).alias("rare_logs")
    )
    log_count_sum = F.col("logs") + F.zeroifnull("rare_logs")
    return partial_scores.join(rare_scores.hint("merge"), "row", "left").select(
        "key",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
