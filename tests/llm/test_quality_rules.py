"""Test quality metrics against a pure-Python reference, and the rule cascade's ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql import functions as F

from quakehouse.llm import quality_rules as rules
from quakehouse.llm.quality_rules import RuleProfile, QualityRule
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python,
    sliding_windows,
    split_words,
)

GOOD_TEXT = generate_text(0, 60)

# Synthetic low-quality texts, each keyed by the only rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 19),
    "repeated_windows": f"{GOOD_TEXT} {generate_text(0, 11)}",
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "capitals": GOOD_TEXT.upper(),
    "exclamations": GOOD_TEXT.replace(" ", "!! "),
    "digits": " ".join(map(str, range(1000, 1030))),
    "garbled": GOOD_TEXT.replace("ü", "\N{REPLACEMENT CHARACTER}"),
    "word_length": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "duplicate_lines": "".join(
        f"{generate_text(0, 4)}\n{generate_text(line, 2)}\n" for line in range(1, 9)
    ),
}


def expected_quality_metrics(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "a ", "A\n", "#😀\r\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    boundary_texts = [
        f"{generate_text(1, 15)} {generate_text(2, length)} {generate_text(1, 15)}"
        for length in (69, 70)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *boundary_texts,
                "a " * 8,
                "a " * 9,
                "a " * 30_000,
                generate_text(0, 20),
            ]
        ),
        *make_edge_case_rows(),
    ]
    report = rules.build_rule_report(documents(spark, rows))
    assert_rows_equal(
        report.drop("kept"),
        [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows],
    )
    assert not uses_python(report)


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    docs = documents(spark, enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()]))
    for cascade in (rules.DEFAULT_RULES, rules.DEFAULT_RULES[::-1]):
        assert_rows_equal(
            docs.select("doc_id", rules.first_failed_rule(F.col("text"), cascade)),
            enumerate([None, *LOW_QUALITY_TEXTS]),
        )
    assert_rows_equal(
        rules.build_rule_report(docs).where("kept").select("doc_id"), [(0,)]
    )
    filtered_df = rules.filter_by_rules(docs)
    assert_rows_equal(filtered_df.select("text"), [(GOOD_TEXT,)])
    assert_columns_preserved(filtered_df, docs)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    stub_rules = [
        QualityRule(name, F.isnull) for name in ("dear", "cheap", "redundant", "idle")
    ]
    profiles = [
        RuleProfile((False, True, True, False), 40, (4000, 40, 80, 4)),
        RuleProfile((True, False, False, False), 10, (1000, 10, 20, 1)),
        RuleProfile((False, False, False, False), 50, (5000, 50, 100, 5)),
    ]
    assert [
        rule.name for rule in rules.order_rules_by_efficiency(stub_rules, profiles)
    ] == ["cheap", "dear", "idle", "redundant"]


def test_plan_cascade_puts_faster_equivalent_rule_first(spark):
    def slow_predicate(text):
        return F.exists(
            F.sequence(F.lit(0), F.length(text) * 2000), lambda x: x < 0
        ) | text.startswith("b")

    slow_rule = QualityRule("slow", slow_predicate)
    fast_rule = QualityRule("quick", lambda text: text.startswith("b"))
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 3)) for doc_id in range(300)]
    )
    assert rules.plan_cascade(docs, [slow_rule, fast_rule]) == [fast_rule, slow_rule]


def test_cascade_short_circuits_after_first_failed_rule(spark):
    cascade = [
        QualityRule("first", lambda text: text == "junk"),
        QualityRule("second", lambda text: F.raise_error(text).isNull()),
    ]
    docs = documents(spark, [(1, "junk")]).repartition(2)
    assert_rows_equal(
        docs.select(rules.first_failed_rule(F.col("text"), cascade)), [("first",)]
    )


def test_empty_input_returns_empty_report(spark):
    assert rules.build_rule_report(documents(spark, [])).isEmpty()
