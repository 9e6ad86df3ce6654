"""Test the containment search against brute-force containment of every benchmark item in every document."""

import random
import re

import pytest

from quakehouse.llm.decontamination import (
    ContainmentConfig,
    flag_contamination,
    drop_contaminated,
    find_leaked_items,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    table,
    sliding_windows,
)

BENCHMARK_ITEMS = [
    (length, generate_text(f"item {length}", length))
    for length in (5, 6, 8, 11, 14, 20, 35, 36, 70, 140, 700)
]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "One"),
    BENCHMARK_ITEMS[5],
    (None, generate_text("unnumbered", 12)),
    (4, generate_text("nameless", 30)),
]


def benchmark(spark, items):
    return table(spark, items, item_id="bigint", text="string")


def shingles(text: str | None) -> set[tuple]:
    return set(
        sliding_windows(
            re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()), 5
        )
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build short and long documents containing verbatim, reformatted, edited, truncated and split benchmark items."""
    rng, texts = random.Random(0), []
    for _, item in [*BENCHMARK_ITEMS, EDGE_CASE_ITEMS[4]]:
        words = item.split()
        truncated_items = [
            " ".join(words[: round(len(words) * fraction)])
            for fraction in (0.4, 0.55, 0.65, 0.8)
        ]
        split_item = " ".join(
            [
                *words[: len(words) // 2],
                generate_text(item, 500),
                *words[len(words) // 2 :],
            ]
        )
        for variant in (
            item,
            ",\n".join(words).replace("k", "K"),
            replace_words(item, len(words) // 2),
            split_item,
            *truncated_items,
        ):
            prefix, suffix = (
                generate_text(rng.random(), rng.choice([0, 3, 40, 3000]))
                for _ in range(2)
            )
            texts.append(f"{prefix} ({variant}) {suffix}")
    return [
        *enumerate(texts),
        (-1, " ".join(item for _, item in BENCHMARK_ITEMS)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def leaks(rows) -> dict[tuple, dict]:
    item_shingles = {
        item_id: shingles(text)
        for item_id, text in [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS]
        if shingles(text)
    }
    leaks_by_row = {}
    for row in rows:
        doc_shingles = shingles(row[1])
        leaks_by_row[row] = {
            item_id: containment
            for item_id, item in item_shingles.items()
            if (containment := len(item & doc_shingles) / len(item)) >= 0.5
        }
    return leaks_by_row


def test_finds_all_leaked_items_with_sharded_index(spark, rows, leaks):
    result = find_leaked_items(
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        ContainmentConfig(shard_shingles=400),
    )
    assert_rows_equal(
        result,
        [
            (row[0], *leak)
            for row, row_leaks in leaks.items()
            for leak in row_leaks.items()
        ],
    )


def test_reports_contamination_for_every_row(spark, rows, leaks):
    expected = [
        (
            row[0],
            bool(leaks[row]),
            len(leaks[row]),
            max(leaks[row].values(), default=0.0),
        )
        for row in rows
    ]
    assert_rows_equal(
        flag_contamination(
            documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
        ),
        expected,
    )


def test_drops_only_contaminated_documents(spark, rows, leaks, as_if_large):
    docs = documents(spark, rows)
    clean_df = drop_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [row for row in rows if not leaks[row]]
    )
    assert_columns_preserved(clean_df, docs)


def test_handles_empty_documents_or_benchmark(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert_rows_equal(
        flag_contamination(documents(spark, [(1, "text")]), benchmark(spark, [])),
        [(1, False, 0, 0.0)],
    )
