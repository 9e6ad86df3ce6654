"""Test repeated-passage removal against a brute-force comparison of all paragraph pairs and word windows."""

import pytest

from quakehouse.llm.repeated_passages import (
    cut_repeated_passages,
    find_repeated_passages,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    replace_words,
    expected_cluster_ids,
    make_edge_case_rows,
    generate_text,
    sliding_windows,
    split_words,
)

PASSAGE = generate_text("passage", 50)
PARAGRAPH = generate_text("paragraph", 90)
REFORMATTED_PASSAGE = PASSAGE.replace(" ", "\n", 30).replace("b", "B")

# (input text, expected text after removal), where None means the text is unchanged.
CASES = [
    (f"añó {PASSAGE} end\n{PARAGRAPH}", None),
    (
        f"{generate_text(1, 80)} {PASSAGE} {generate_text(2, 80)}",
        f"{generate_text(1, 80)} {generate_text(2, 80)}",
    ),
    (f"😀 head {REFORMATTED_PASSAGE}\n\ntail\n", "😀 head\n\ntail\n"),
    (f"  {PASSAGE}  ", ""),
    (f"{PASSAGE} {generate_text(4, 30)} {PASSAGE}", generate_text(4, 30)),
    (f"{generate_text(5, 30)} {PASSAGE.rsplit(' ', 1)[0]} differs", None),
    (f"title\n{replace_words(PARAGRAPH, 45)}\nfooter", "title\nfooter"),
    (f"title\n{replace_words(PARAGRAPH, 20, 45)}", "title"),
    (replace_words(PARAGRAPH, 10, 30, 55, 75), None),
    (f"{generate_text(3, 60)}\n{generate_text(3, 60)}", None),
]


def expected_remaining_words(rows: list[tuple]) -> list[tuple]:
    non_null_rows = sorted(row for row in rows if None not in row)
    lines = [
        (doc_id, line)
        for doc_id, text in non_null_rows
        for line in text.split("\n")
        if len(split_words(line)) >= 50
    ]
    repeated_lines = {
        line
        for line, cluster_id in zip(lines, expected_cluster_ids(lines, "0.8"))
        if cluster_id < line[0]
    }
    min_doc_id_by_window = {
        window: doc_id
        for doc_id, text in non_null_rows[::-1]
        for window in sliding_windows(split_words(text), 50)
    }
    expected = []
    for doc_id, text in rows:
        removal_mask = [
            (doc_id, line) in repeated_lines
            for line in (text or "").split("\n")
            for _ in split_words(line)
        ]
        for start, window in enumerate(sliding_windows(split_words(text), 50)):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removal_mask[start : start + 50] = [True] * 50
        expected.append(
            (
                doc_id,
                [
                    word
                    for word, is_removed in zip(split_words(text), removal_mask)
                    if not is_removed
                ],
                sum(removal_mask),
            )
        )
    return expected


@pytest.mark.usefixtures("as_if_large")
def test_removes_only_repeated_words_and_reports_spans(spark):
    shared_passage_rows = [
        (
            100 + seed,
            f"{generate_text(seed + 50, seed)} {generate_text('common', 63)} {generate_text(-seed, 5)}x",
        )
        for seed in range(40)
    ]
    rows = [
        *enumerate(text for text, _ in CASES),
        *shared_passage_rows,
        *make_edge_case_rows(),
        (None, PASSAGE),
        (1, CASES[1][0]),
    ]
    result = find_repeated_passages(documents(spark, rows)).collect()
    actual = [(row.doc_id, split_words(row.text), row.removed_words) for row in result]
    assert sorted(actual, key=repr) == sorted(expected_remaining_words(rows), key=repr)

    for row in result:
        assert row.changed == bool(row.spans) == ((row.doc_id, row.text) not in rows)
        if row.changed:
            text = dict(rows)[row.doc_id]
            assert row.removed_chars == len(text) - len(row.text)
            for start, end in reversed(row.spans):
                text = text[:start] + text[end:]
            assert text == row.text


def test_passage_removal_preserves_line_breaks_and_columns(spark):
    docs = documents(
        spark, [*enumerate(text for text, _ in CASES), (77, None), (78, "")]
    )
    docs = docs.selectExpr("*", "-1L AS n_chars")
    result = cut_repeated_passages(docs)
    expected = [
        (doc_id, remaining or text, len(remaining) if remaining else -1)
        for doc_id, (text, remaining) in enumerate(CASES)
    ]
    del expected[3]
    assert_rows_equal(
        result.select("doc_id", "text", "n_chars"),
        [*expected, (77, None, -1), (78, "", -1)],
    )
    assert_columns_preserved(result, docs)


def test_empty_input_returns_empty_result(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()
