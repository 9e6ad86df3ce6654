"""Test URL rules on hand-written cases, and the model against a reference and on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quakehouse.llm import url_filter
from quakehouse.llm.queries import URL_RULES
from tests.comparison import assert_rows_equal
from tests.llm.texts import generate_words, table, uses_python, with_clashing_columns

LONG_PATH = "/en/" + "😀x" * 20_000
CASES = [
    (
        "http://A.Example.NET/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    (
        "http://example.com/de/://other.org/fr/",
        "example.com",
        "/de/://other.org/fr/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com?/de/", "example.com", "", None, "allow"),
    (
        f"http://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
HOST_WORDS_BY_LABEL = {
    "allow": ["library", "museum", "school", "news"],
    "block": ["casino", "bets", "pills", "win", "news"],
}


def pages(spark, rows):
    return with_clashing_columns(table(spark, rows, page_id="bigint", url="string"))


def make_labelled_urls(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    labels = rng.choices(list(HOST_WORDS_BY_LABEL), [3, 1], k=count)
    return [
        (
            f"http://{'-'.join(rng.choices(HOST_WORDS_BY_LABEL[label], k=2))}.test/{rng.randrange(999)}",
            label,
        )
        for label in labels
    ]


@pytest.fixture(scope="module")
def training(spark):
    return table(
        spark,
        [*make_labelled_urls(0, 1500), ("http://unrated.test/", None)],
        url="string",
        verdict="string",
    )


@pytest.fixture(scope="module")
def model(training) -> url_filter.UrlModel:
    return url_filter.fit(training)


def test_longest_matching_rule_applies_and_untrained_model_allows_unmatched_urls(spark):
    untrained_model = url_filter.fit(
        url_filter.label_by_rules(pages(spark, []), URL_RULES)
    )
    rows = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    classified_df = url_filter.classify_urls(
        pages(spark, [(page_id, case[0]) for page_id, case in rows]),
        URL_RULES,
        untrained_model,
    )
    assert_rows_equal(
        classified_df.drop("ratio", "block_probability"),
        [(page_id, *case[1:]) for page_id, case in rows],
    )
    assert not uses_python(classified_df)
    assert url_filter.classify_urls(pages(spark, []), [], untrained_model).isEmpty()


def test_classifies_held_out_urls_with_calibrated_probabilities(spark, model):
    urls = make_labelled_urls(1, 1000)
    predictions = url_filter.classify_urls(
        pages(spark, enumerate(url for url, _ in urls)), [], model, certainty=0.5
    ).collect()
    assert sum(row.verdict == urls[row.page_id][1] for row in predictions) > 960
    blocked_count = sum(label == "block" for _, label in urls)
    assert sum(row.block_probability for row in predictions) == pytest.approx(
        blocked_count, rel=0.1
    )


def test_weak_labels_block_suspect_hosts_and_leave_rule_blocked_urls_unlabelled(spark):
    labels = [
        ("http://Best-CASINO24.test/", "block"),
        ("http://poker.example.net/en/", "block"),
        ("http://roads.alphabet.test/casino", "allow"),
        ("http://betón.test/", "allow"),
        ("http://news.example.net/en/", "allow"),
        ("http://news.example.com/de/", None),
        ("casino.test", None),
    ]
    crawl_df = pages(spark, enumerate([*(url for url, _ in labels), None]))
    assert_rows_equal(
        url_filter.generate_weak_labels(crawl_df, URL_RULES), [*labels, ("", None)]
    )
    assert (
        url_filter.generate_weak_labels(crawl_df, [], suspect_words=[])
        .where("verdict = 'block'")
        .isEmpty()
    )


def test_weakly_supervised_model_blocks_host_variants_without_generalising_block_rules(
    spark,
):
    rng = random.Random(2)
    suspect_subdomains = [
        f"{rng.choice(['lucky', 'royal'])}-{rng.choice(['casino', 'poker'])}"
        for _ in range(100)
    ]
    crawl_urls = [
        f"http://{subdomain}.example.{rng.choice(['com', 'org', 'net'])}/{rng.choice(['de', 'en', 'fr'])}/{i}"
        for i, subdomain in enumerate([*generate_words(0, 1200), *suspect_subdomains])
    ]
    trained_model = url_filter.fit(
        url_filter.generate_weak_labels(pages(spark, enumerate(crawl_urls)), URL_RULES)
    )
    expected_by_subdomain = dict.fromkeys(
        generate_words(1, 50), "allow"
    ) | dict.fromkeys(["royalcasino", "lucky-pokers"], "block")
    held_out_df = pages(
        spark,
        enumerate(
            f"http://{subdomain}.example.com/en/7"
            for subdomain in expected_by_subdomain
        ),
    )
    classified_df = url_filter.classify_urls(held_out_df, URL_RULES, trained_model)
    assert_rows_equal(
        classified_df.select("page_id", "verdict"),
        list(enumerate(expected_by_subdomain.values())),
    )


def test_log_likelihood_ratios_match_reference_witten_bell_models(
    spark, training, model
):
    def extract_ngrams(address: str) -> list[tuple]:
        padded = f"^^^^{address}$"
        return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]

    addresses = (
        training.select(F.substring("url", 8, 99).alias("address"), "verdict")
        .dropna()
        .distinct()
    )
    counts_by_context = {}
    for address, label in addresses.where(
        F.pmod(F.xxhash64("address"), F.lit(5)) > 0
    ).collect():
        for context, character in extract_ngrams(address):
            for length in range(5):
                counts_by_context.setdefault((label, context[4 - length :]), Counter())[
                    character
                ] += 1

    def log_probability(label: str, context: str, character: str) -> float:
        probability = 1 / 256
        for counts in (
            counts_by_context.get((label, context[4 - length :]), Counter())
            for length in range(5)
        ):
            if counts.total() >= 2:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    def expected_ratio(address: str) -> float:
        log_ratios = [
            log_probability("block", *ngram) - log_probability("allow", *ngram)
            for ngram in extract_ngrams(address)
        ]
        return sum(log_ratios) / len(log_ratios)

    test_addresses = ["casino-win.test/12", "museum.test/", "😀.other/ñ"]
    ratios = model.ratios(table(spark, zip(test_addresses), address="string"))
    assert_rows_equal(
        ratios,
        [(address, expected_ratio(address)) for address in test_addresses],
        tolerance=1e-7,
    )
