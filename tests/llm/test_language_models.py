"""Test the unigram baseline against reference counts, and context mixing for normalisation and held-out loss."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from quakehouse.llm import context_mixing, queries, unigrams
from quakehouse.llm.context_mixing import MixingConfig
from tests.builders import make_arrow_table
from tests.comparison import assert_rows_equal
from tests.llm.texts import documents, make_edge_case_rows, generate_text, split_words

SMALL_DESIGN = MixingConfig(table_bits=18)
TRAINING_DOCS = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(300)]


def compute_base_scores(rows: list[tuple], training_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text in training_rows for token in [*split_words(text), None]
    )
    total, scores = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        scores.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return scores


def bits_per_byte(spark, model, *texts) -> list[float]:
    scored = context_mixing.score(documents(spark, enumerate(texts)), model)
    return [row.bits_per_byte for row in sorted(scored.collect())]


@pytest.fixture(scope="module")
def model(spark) -> context_mixing.ContextMixingModel:
    return context_mixing.fit(documents(spark, TRAINING_DOCS), SMALL_DESIGN)


@pytest.mark.parametrize(("common_words", "trained_on"), [(0, 30), (200, 30), (200, 0)])
def test_base_scores_do_not_depend_on_which_words_are_broadcast(
    spark, common_words, trained_on
):
    rows = [*make_edge_case_rows(), *TRAINING_DOCS[:40]]
    counts = unigrams.count_tokens(documents(spark, rows[:trained_on]))
    scores = unigrams.score(documents(spark, rows), counts, common_words)
    assert_rows_equal(
        scores.select("key.doc_id", *scores.columns[1:]),
        compute_base_scores(rows, rows[:trained_on]),
    )


def test_skewed_non_broadcast_words_are_fully_counted(spark, as_if_large):
    training_rows = [*TRAINING_DOCS[:5], (5, f"{'long' * 20} seldom")]
    rows = [
        (doc_id, f"{'long' * 20} seldom seldom {generate_text(doc_id, 3)}")
        for doc_id in range(150)
    ]
    scores = unigrams.score(
        documents(spark, rows),
        unigrams.count_tokens(documents(spark, training_rows)),
        common_words=3,
    )
    assert_rows_equal(
        scores.select("key.doc_id", *scores.columns[1:]),
        compute_base_scores(rows, training_rows),
    )


def test_query_holds_out_one_seventh_and_scores_every_row(spark, tmp_path):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = [*make_edge_case_rows(), *TRAINING_DOCS[:40]]
    schema = {"doc_id": "bigint", "text": "string"}
    pq.write_table(
        make_arrow_table((dict(zip(schema, row)) for row in rows), schema),
        tmp_path / "documents.parquet",
    )
    expected = compute_base_scores(
        rows, [row for row in rows if not is_held_out(row[0])]
    )
    scores = queries.score_with_language_models(spark, str(tmp_path))
    actual = scores.selectExpr(*scores.columns[:6], "score BETWEEN -1e9 AND 0")
    assert_rows_equal(
        actual,
        [(doc_id, is_held_out(doc_id), *rest, True) for doc_id, *rest in expected],
    )


def test_next_byte_probabilities_sum_to_one(model):
    cost_cache = context_mixing._NgramCostCache(
        model.design, model.counts, model.weights
    )
    for context in (b"\xff\xff\xff\xff", b" bak", b"\0\0\0\0"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
            np.uint64,
        )
        for _ in range(2):
            assert np.exp2(-cost_cache(ngrams)).sum() == pytest.approx(1)


def test_held_out_bits_per_byte_is_close_to_source_entropy(spark, model):
    text = generate_text("unseen", 3000)
    entropy = (2 + 3.5 * math.log2(20)) * 3000 / len(text.encode())
    in_domain_bpb, reformatted_bpb, out_of_domain_bpb = bits_per_byte(
        spark, model, text, text.replace(" b", "\n B"), "Quite other words."
    )
    (initial_weights_bpb,) = bits_per_byte(
        spark, replace(model, weights=SMALL_DESIGN.initial_weights()), text
    )
    assert entropy < in_domain_bpb < min(1.04 * entropy, initial_weights_bpb)
    assert (
        reformatted_bpb == pytest.approx(in_domain_bpb)
        and out_of_domain_bpb > 3 * in_domain_bpb
    )


def test_model_is_partition_invariant_and_stable_under_sharding(
    spark, model, monkeypatch
):
    shuffled_df = documents(spark, TRAINING_DOCS[::-1]).repartition(5)
    refit_model = context_mixing.fit(shuffled_df, SMALL_DESIGN)
    assert np.array_equal(refit_model.counts, model.counts) and np.allclose(
        refit_model.weights, model.weights
    )
    monkeypatch.setattr(context_mixing, "VISITS_PER_SHARD", 10_000)
    sharded_bpb, unsharded_bpb = (
        bits_per_byte(spark, candidate, generate_text(-1, 999))
        for candidate in (context_mixing.fit(shuffled_df, SMALL_DESIGN), model)
    )
    assert sharded_bpb != unsharded_bpb and sharded_bpb == pytest.approx(
        unsharded_bpb, rel=0.03
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = context_mixing.fit(documents(spark, []), SMALL_DESIGN)
    scored = context_mixing.score(
        documents(spark, [(1, None), (2, " É  b\n"), (3, "ab " * 200_000)]),
        untrained_model,
    )
    assert_rows_equal(
        scored.select("n_bytes", "bits"), [(1, 8.0), (5, 40.0), (600_000, 4_800_000.0)]
    )
    assert context_mixing.score(documents(spark, []), untrained_model).isEmpty()
