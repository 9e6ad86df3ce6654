"""Heuristic quality rules applied as a short-circuit cascade, using built-in Spark functions and no shuffle of text.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule is profiled on a sample, and
the one with the most rejections per unit of cost runs first. Each subsequent rule is chosen based on the remaining
documents, because rules that reject the same documents are largely redundant.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.corpus import let, clean_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, "")).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ).cast("long")


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows of ``WINDOW_WORDS`` words, including each first occurrence."""

    def build_windows(tokens: Column) -> Column:
        first_words = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - (WINDOW_WORDS - 1), F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: F.concat_ws(
                " ", word, *(tokens[i + offset] for offset in range(1, WINDOW_WORDS))
            ),
        )

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def matches_neighbor(entry: Column, i: Column) -> Column:
            return (entry.words == F.get(sorted_entries, i - 1).words) | (
                entry.words == F.get(sorted_entries, i + 1).words
            )

        return F.sort_array(F.filter(sorted_entries, matches_neighbor).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(windows: Column) -> Column:
        entries = F.transform(
            windows, lambda window, i: F.struct(window.alias("words"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(entries), find_repeated_starts), count_covered_words)
        )

    return let(let(words, build_windows), count_repeats).cast("long")


class QualityRule(NamedTuple):
    """A named rejection predicate on a non-null text column. The text passes if the predicate evaluates to null."""

    name: str
    rejects: Callable[[Column], Column]


def _is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("long")


def char_ratio_above(pattern: str, threshold: float) -> Callable[[Column], Column]:
    """Build a predicate that checks whether the fraction of characters matching ``pattern`` exceeds ``threshold``."""
    return lambda text: F.regexp_count(text, F.lit(pattern)) > threshold * F.length(
        text
    )


def _has_abnormal_word_length(words: Column) -> Column:
    return ~F.try_divide(_total_length(words), F.size(words)).between(2, 20)


def _has_excess_duplicate_lines(lines: Column) -> Column:
    return _total_length(F.array_distinct(lines)) < 0.7 * _total_length(lines)


BASE_RULES = (
    QualityRule("too_short", lambda text: _is_too_short(F.size(split_words(text)))),
    QualityRule(
        "repeated_windows",
        lambda text: let(
            split_words(text),
            lambda words: _is_too_repetitive(
                count_repeated_words(words), F.size(words)
            ),
        ),
    ),
)
PROSE_RULES = (
    QualityRule("symbols", char_ratio_above(SYMBOL_PATTERN, 0.04)),
    QualityRule("capitals", char_ratio_above(r"\p{Lu}", 0.4)),
    QualityRule("exclamations", char_ratio_above("[!?]", 0.08)),
    QualityRule("digits", char_ratio_above("[0-9]", 0.4)),
    QualityRule("garbled", char_ratio_above(r"[\x00-\x08\x0E-\x1F\x{FFFD}]", 0.01)),
    QualityRule(
        "word_length", lambda text: let(split_words(text), _has_abnormal_word_length)
    ),
    QualityRule(
        "duplicate_lines",
        lambda text: let(_non_blank_lines(text), _has_excess_duplicate_lines),
    ),
)
DEFAULT_RULES = BASE_RULES + PROSE_RULES


class RuleProfile(NamedTuple):
    """Statistics for sampled documents with identical rule results: their count and the nanoseconds spent per rule."""

    rejected: Sequence[bool]
    documents: int
    costs: Sequence[int]


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2000
) -> list[RuleProfile]:
    """Run and time every rule on a random sample of approximately ``sample_rows`` documents."""

    def time_rule(rule: QualityRule) -> Column:
        def run_trial(text: Column) -> Column:
            start, end = (
                F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
                for _ in range(2)
            )
            return F.struct(
                start.alias("start"),
                rule.rejects(text).eqNullSafe(True).alias("no"),
                end.alias("end"),
            )

        # Inside a lambda, struct fields are evaluated in order and no subexpressions are shared with other rules.
        return let(F.col("text"), run_trial)

    sample_df = docs.select(clean_text().alias("text")).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    trials = F.col("trials")
    costs = F.array(
        *(F.sum(trials[i].end - trials[i].start) for i in range(len(rules)))
    )
    trials_df = sample_df.select(F.array(*map(time_rule, rules)).alias("trials"))
    return [
        RuleProfile(*row)
        for row in trials_df.groupBy(trials.no).agg(F.count("*"), costs).collect()
    ]


def order_rules_by_efficiency(
    rules: Sequence[QualityRule], profiles: Sequence[RuleProfile]
) -> list[QualityRule]:
    """Greedily order rules by rejections per unit cost on the remaining documents, breaking ties by lowest cost."""

    def compute_efficiency(rule_index: int) -> tuple[float, int]:
        cost = sum(profile.costs[rule_index] for profile in profiles)
        return (
            sum(
                profile.documents
                for profile in profiles
                if profile.rejected[rule_index]
            )
            / max(cost, 1),
            -cost,
        )

    remaining, ordered = list(range(len(rules))), []
    while remaining:
        best = max(remaining, key=compute_efficiency)
        remaining.remove(best)
        ordered.append(rules[best])
        profiles = [profile for profile in profiles if not profile.rejected[best]]
    return ordered


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> list[QualityRule]:
    """Profile and order the rules for ``docs``. Timing noise can change the order, but not which documents pass."""
    return order_rules_by_efficiency(rules, profile_rules(docs, rules)) if rules else []


def first_failed_rule(text: Column, cascade: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return F.coalesce(
        *(F.when(rule.rejects(text), rule.name) for rule in cascade),
        F.lit(None).cast("string")
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the documents that pass every rule. The default rules reject null or empty text as too short."""
    return docs.where(
        first_failed_rule(clean_text(), plan_cascade(docs, rules)).isNull()
    )


def build_rule_report(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, basic text metrics, whether it fails ``BASE_RULES``, and whether it is ``kept``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, all 0 for null
    or empty text. They are computed for every row, so ``base_failed`` adds no cost and is checked before the cascade.
    Rows are evaluated independently, and only ``doc_id`` and ``text`` are read.
    """
    text, words = F.col("text"), F.col("words")
    tokenized_df = docs.select("doc_id", clean_text().alias("text")).withColumn(
        "words", split_words(text)
    )
    metrics_df = tokenized_df.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": _total_length(words),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": duplicate_lines(text),
            "n_repeat_words": count_repeated_words(words),
        }
    )
    base_failed = _is_too_short(F.col("n_words")) | _is_too_repetitive(
        F.col("n_repeat_words"), F.col("n_words")
    )
    passes_all_rules = (
        ~base_failed & first_failed_rule(text, plan_cascade(docs, rules)).isNull()
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": passes_all_rules}
    ).drop("text", "words")
