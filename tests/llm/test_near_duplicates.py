"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from quakehouse.llm import queries, similar_sets
from quakehouse.llm.arrays import Lists, splitmix64
from quakehouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from quakehouse.llm.similar_sets import SimilarityConfig, min_max_signatures
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    replace_words,
    expected_cluster_ids,
    make_edge_case_rows,
    generate_text,
    shingle_set,
)


def make_near_duplicate_docs() -> list[tuple]:
    """Build exact duplicates, a transitive chain with disjoint ends, near-threshold variants, and boundary pairs."""
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    texts = [generate_text(3, 40)] * 15 + [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [
        replace_words(base_text, *rng.sample(range(5, 120, 12), rng.randint(2, 5)))
        for _ in range(70)
    ]
    texts += [
        generate_text(4, 104),
        generate_text(4, 89),
        generate_text(5, 104),
        generate_text(5, 88),
        generate_text(6, 104),
        generate_text(6, 83),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -20), *make_edge_case_rows()]


def expected_components(rows: list[tuple], threshold: str) -> list[tuple]:
    cluster_ids = expected_cluster_ids(rows, threshold)
    return [
        (doc_id, len(shingle_set(text)), cluster_id, cluster_id == doc_id)
        for (doc_id, text), cluster_id in zip(rows, cluster_ids)
    ]


def test_components_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(similar_sets, "TILE_ROWS", 4)
    rows = make_near_duplicate_docs()
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(0.85)),
        expected_components(rows, "0.85"),
    )


def test_query_uses_85_percent_similarity_threshold(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert_rows_equal(
        queries.find_duplicate_components(spark, sample_dir),
        expected_components(rows, "0.85"),
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_near_duplicate_docs()
    docs = documents(spark, rows)
    representatives = {
        row
        for row, cluster_id in zip(rows, expected_cluster_ids(rows, "0.8"))
        if row[0] == cluster_id
    }
    deduped_df = drop_near_duplicates(docs)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [*representatives, (None, generate_text("nameless", 60))],
    )
    assert_columns_preserved(deduped_df, docs)


def test_large_clusters_and_templates_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = similar_sets._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similar_sets, "_verified", verify_spy)
    similar_texts = [
        replace_words(generate_text(1, 150), i % 150, by=f"v{i}") for i in range(600)
    ]
    templated_texts = [
        replace_words(generate_text(2, 40), 20, by=f"name{i}") for i in range(600)
    ]
    result = find_near_duplicates(
        documents(
            spark,
            enumerate(
                [*similar_texts, *templated_texts, *[generate_text(3, 30)] * 600]
            ),
        )
    )
    assert_rows_equal(
        result.where("kept").select("doc_id"),
        [(0,), *((doc_id,) for doc_id in range(600, 1201))],
    )
    assert sum(pair_counts) < 10 * 1200


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_min_max_signatures_give_unbiased_jaccard_estimate():
    hashes = splitmix64(np.arange(300 * 20)).reshape(300, 20)
    left, right = (
        Lists(subset.ravel(), np.arange(301) * 15)
        for subset in (hashes[:, :15], hashes[:, 5:])
    )
    min_matches, max_matches = np.split(
        min_max_signatures(left, 400) == min_max_signatures(right, 400), 2, axis=1
    )
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.01
    )
    assert np.corrcoef(min_matches.ravel(), max_matches.ravel())[0, 1] < -0.03


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(0.85), SimilarityConfig(0.5, band_rows=3, miss=0.01)],
)
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    band_miss_probability = 1 - similarity.threshold**similarity.band_rows
    assert (
        band_miss_probability**similarity.bands
        <= similarity.miss
        < band_miss_probability ** (similarity.bands - 2)
    )
