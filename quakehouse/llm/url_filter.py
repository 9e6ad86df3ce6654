"""URL-based page filtering with built-in Spark functions: explicit rules, then a character-level language model.

One Markov model is trained on allowed URLs and one on blocked URLs. Each predicts a character from the longest context
that meets a minimum count, interpolated with shorter contexts using Witten-Bell smoothing (1991). A URL's *ratio* is
the mean per-character log-likelihood ratio of the two models. A fifth of the labelled URLs is held out to calibrate the
ratio into a block probability.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.corpus import clean_text
from quakehouse.operators.relational import skew_join
from quakehouse.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Words in a host name that suggest gambling, pornography, drug selling, advertising or spam.
SUSPECT_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder"),
    *("payday", "spam", "warez"),
)

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5
_MIN_VARIANCE = 1e-4
# Sum log-likelihoods as fixed-point integers so that verdicts do not depend on row order.
_FIXED_POINT_SCALE = 1e9


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is no match."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Empty if there is no match."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_url(url: Column) -> Column:
    """Reduce a URL to host and path for the models. Scheme, query and fragment carry little signal and are dropped."""
    return F.translate(
        F.concat(extract_host(url), extract_path(url)), _START + _END, ""
    ).alias("address")


def _grams(order: int) -> Column:
    """Explode ``address`` into n-grams: each character and the end marker, with the ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), "address", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Expand each n-gram to one row per context ``length``, with that ``context`` and the final ``character``."""
    length = F.col("length")
    return ngrams.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns(
        {
            "context": F.substring("gram", order + 1 - length, length),
            "character": F.substring("gram", order + 1, 1),
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Staged n-gram counts for both models, and the linear calibration from ratio to log-odds of blocking."""

    order: int
    min_context_count: int
    events: DataFrame
    contexts: DataFrame
    slope: float = 0.0
    intercept: float = -math.inf

    def _probability(self, verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            distinct_chars = level[f"{verdict}_kinds"]
            smoothed = (
                F.coalesce(level[verdict], F.lit(0)) + distinct_chars * lower_order_prob
            ) / (total + distinct_chars)
            return F.when(total >= self.min_context_count, smoothed).otherwise(
                lower_order_prob
            )

        return F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    def ratios(self, addresses: DataFrame) -> DataFrame:
        """Deduplicate the rows and add the log-likelihood ``ratio`` of each ``address``. Positive values favour blocking."""
        ngrams = addresses.distinct().select("*", _grams(self.order))
        levels = _explode_contexts(ngrams.select("gram").distinct(), self.order)
        levels = skew_join(levels, self.contexts, ["context"], "left")
        levels = skew_join(levels, self.events, ["context", "character"], "left")
        level = F.struct("length", ALLOW, BLOCK, *self.contexts.drop("context").columns)
        per_ngram = levels.groupBy("gram").agg(
            F.sort_array(F.collect_list(level)).alias("levels")
        )
        log_ratio = F.log(self._probability(BLOCK) / self._probability(ALLOW))
        log_ratios = stage(
            per_ngram.select(
                "gram",
                F.round(log_ratio * _FIXED_POINT_SCALE)
                .cast("long")
                .alias("difference"),
            )
        )
        per_address = skew_join(ngrams, log_ratios, ["gram"]).groupBy(
            *addresses.columns
        )
        return per_address.agg(
            (F.sum("difference") / F.count("*") / _FIXED_POINT_SCALE).alias("ratio")
        )

    def rejection_probability(self, ratio: Column) -> Column:
        return 1 / (1 + F.exp(-(self.intercept + self.slope * ratio)))


def _calibrate(model: UrlModel, holdout_df: DataFrame) -> UrlModel:
    """Fit a Gaussian to each class's ratios with a pooled variance, which makes the log-odds linear in the ratio."""
    moments = (
        model.ratios(holdout_df)
        .groupBy("verdict")
        .agg(F.count("*"), F.avg("ratio"), F.var_pop("ratio"))
    )
    by_verdict = {verdict: stats for verdict, *stats in moments.collect()}
    if len(by_verdict) < 2:
        return model
    (n_allow, allow_mean, allow_var), (n_block, block_mean, block_var) = (
        by_verdict[ALLOW],
        by_verdict[BLOCK],
    )
    pooled_var = max(
        (n_allow * allow_var + n_block * block_var) / (n_allow + n_block), _MIN_VARIANCE
    )
    slope = max(block_mean - allow_mean, 0) / pooled_var
    intercept = math.log(n_block / n_allow) - slope * (allow_mean + block_mean) / 2
    return replace(model, slope=round(slope, 6), intercept=round(intercept, 6))


def fit(labelled_df: DataFrame, order: int = 4, min_context_count: int = 2) -> UrlModel:
    """Train and calibrate the models on all rows with a ``url`` and a ``verdict`` of allow or block.

    Other rows are ignored and addresses are deduplicated. If the holdout set is missing either class, calibration is
    skipped and the model blocks nothing.
    """
    verdict, labels = F.col("verdict"), (ALLOW, BLOCK)
    examples = stage(
        labelled_df.where(verdict.isin(*labels))
        .select(_normalize_url(clean_text("url")), verdict)
        .distinct()
    )
    is_holdout = F.pmod(F.xxhash64("address"), F.lit(_NUM_FOLDS)) == 0
    ngrams = examples.where(~is_holdout).select(verdict, _grams(order))
    counts = _explode_contexts(
        ngrams.groupBy("gram").agg(
            *(F.count_if(verdict == v).alias(v) for v in labels)
        ),
        order,
    )
    char_counts = stage(
        counts.groupBy("context", "character").agg(*(F.sum(v).alias(v) for v in labels))
    )
    totals = (F.sum(v).alias(f"{v}_total") for v in labels)
    distinct_chars = (F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in labels)
    context_counts = stage(char_counts.groupBy("context").agg(*totals, *distinct_chars))
    return _calibrate(
        UrlModel(order, max(min_context_count, 1), char_counts, context_counts),
        examples.where(is_holdout),
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host`` and ``path``, with the matching ``rule`` and its ``verdict``."""
    url = clean_text("url")
    parsed_df = pages.select(
        "page_id",
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    match = match_rule(F.col("host"), F.col("path"), rules)
    return parsed_df.withColumn("match", match).select(*parsed_df.columns, "match.*")


def generate_weak_labels(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Return each page's ``url`` and a heuristic ``verdict`` to train ``fit`` on when no manual labels exist.

    A host containing a suspect word as a whole alphabetic token is labelled block, and the bulk of the crawl is labelled
    allow. Pages blocked only by a rule, and pages without a host, get a null verdict. A rule identifies a specific site
    rather than a content category, so training on it would cause false positives on harmless sites with similar URLs.
    """
    keywords = F.lit([word.lower() for word in suspect_words]).cast("array<string>")
    is_suspect = F.arrays_overlap(F.split("host", r"\P{L}+"), keywords)
    is_allowed = (F.col("host") != "") & ~F.col("verdict").eqNullSafe(BLOCK)
    return label_by_rules(pages, rules).select(
        "url", F.when(is_suspect, BLOCK).when(is_allowed, ALLOW).alias("verdict")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, certainty: float = 0.9
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``block_probability``.

    A matching rule takes precedence. Otherwise the page is blocked if its block probability is at least ``certainty``.
    A null URL, or one without ``://``, has an empty host and path, is not scored and is allowed. URLs are never
    truncated. Duplicate rows are preserved, empty input gives empty output, and only ``page_id`` and ``url`` are read.
    """
    labelled_df = (
        label_by_rules(pages, rules)
        .select("*", _normalize_url(F.col("url")))
        .drop("url")
    )
    ratios = stage(
        model.ratios(labelled_df.select("address").where(F.col("address") != ""))
    )
    probability = model.rejection_probability(F.col("ratio"))
    verdict = F.coalesce(
        "verdict", F.when(probability >= certainty, BLOCK), F.lit(ALLOW)
    )
    return skew_join(labelled_df, ratios, ["address"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "ratio",
        probability.alias("block_probability"),
    )
