"""Document quality classification using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature and are separated by ordered thresholds:
``P(grade > k) = sigmoid(score - threshold[k])``. This gives each document an expected grade and a tail probability of
reaching a target grade, which is used for filtering.

Features are binary and indicate either that a word is present or that a word class exceeds a given fraction of the
text. Training uses an L1 (lasso) penalty, so the thousands of uninformative words in a long text get zero weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    Lists,
    TokenizedBlock,
    splitmix64,
)
from quakehouse.llm.corpus import blocks, map_blocks, clean_text

FEATURE_BITS = 24

_RATIO_THRESHOLDS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
# Character class of each byte: lowercase (including non-ASCII), uppercase or digit. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_STUTTERED, _REPEATED = 1 << 16, 2 << 16

_MAX_EXPANSIONS = 12
_FEATURES_PER_EXPANSION = 100
_SWEEPS_PER_EXPANSION = 8


def _count_word_classes(
    tokens: TokenizedBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices, word classes and counts.

    A word's class is defined by the character classes of its first and last bytes. Two additional classes count
    consecutive duplicate words (``_STUTTERED``) and repeated trigrams (``_REPEATED``).
    """
    data = np.frombuffer(tokens.data, np.uint8)
    hashes = tokens.hashes
    class_keys = (
        hashes.owners << 16
        | _BYTE_CLASSES[data[tokens.starts]] << 8
        | _BYTE_CLASSES[data[tokens.ends - 1]]
    )
    class_keys, counts = np.unique(class_keys, return_counts=True)
    bigrams = tokens.windows(2)
    trigrams = tokens.shingles(3)
    text_indices = np.arange(len(hashes))
    consecutive_repeats = bigrams.where(
        hashes.values[bigrams.values] == hashes.values[bigrams.values + 1]
    ).sizes
    return (
        np.concatenate([class_keys >> 16, text_indices, text_indices]),
        np.concatenate(
            [class_keys & 0xFFFF, np.repeat([_STUTTERED, _REPEATED], len(text_indices))]
        ),
        np.concatenate(
            [counts, consecutive_repeats, trigrams.sizes - trigrams.distinct().sizes]
        ),
    )


def extract_features(texts: pa.Array) -> Lists:
    """Return the sorted, distinct feature IDs of each text."""
    word_hashes = TokenizedBlock(texts, PUNCTUATION_SPLIT_TABLE).hashes
    whitespace_tokens = TokenizedBlock(texts)
    text_indices, word_classes, counts = _count_word_classes(whitespace_tokens)
    ratio_features = Lists.ranges(
        word_classes * len(_RATIO_THRESHOLDS),
        np.searchsorted(
            _RATIO_THRESHOLDS,
            counts / whitespace_tokens.hashes.sizes[text_indices].clip(1),
        ),
    )
    hashes = np.concatenate([word_hashes.values, splitmix64(ratio_features.values)])
    text_indices = np.concatenate(
        [word_hashes.owners, ratio_features.spread(text_indices)]
    )
    packed = np.sort(
        text_indices << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
    )
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return Lists(
        packed & ((1 << FEATURE_BITS) - 1),
        np.searchsorted(packed, np.arange(len(texts) + 1) << FEATURE_BITS),
    )


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model with nonzero weights by feature ID and ascending thresholds between grades 0, 1, ..."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def score(self, text: Column) -> Column:
        feature_ids = list(self.weights)
        weights = list(self.weights.values())

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
            dense_weights[feature_ids] = weights
            for texts in batches:
                for block in blocks(texts):
                    features = extract_features(texts[block])
                    yield pa.array(
                        features.holding(
                            dense_weights[features.values].astype(float)
                        ).reduce(np.add)
                    )

        return quality_score(text)

    def tail_probability(self, score: Column, grade: int | None = None) -> Column:
        """Return the probability of reaching at least ``grade``, which defaults to the highest grade."""
        grade = len(self.thresholds) if grade is None else grade
        return (
            1 / (1 + F.exp(self.thresholds[grade - 1] - score))
            if grade > 0
            else F.lit(1.0)
        )

    def expected_grade(self, score: Column) -> Column:
        return sum(
            self.tail_probability(score, grade + 1)
            for grade in range(len(self.thresholds))
        )


class _CoordinateDescent:
    """Coordinate descent solver that minimizes the negative log-likelihood using clipped Newton steps."""

    def __init__(self, grades: np.ndarray, n_grades: int, penalty: float):
        # Featureless pseudo-observations keep the thresholds finite and distinct, with a bias toward the highest grade.
        self.grades = np.concatenate(
            [grades, np.arange(n_grades - 1), np.full(n_grades, n_grades - 1)]
        )
        self.scores = np.zeros(len(self.grades))
        self.counts = np.bincount(self.grades)
        cumulative_counts = np.cumsum(self.counts)[:-1]
        self.cuts = np.concatenate(
            [
                [-np.inf],
                np.log(cumulative_counts / (len(self.grades) - cumulative_counts)),
                [np.inf],
            ]
        )
        self.penalty = penalty

    @property
    def thresholds(self) -> tuple[float, ...]:
        return tuple(self.cuts[1:-1].tolist())

    def _cumulative(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return ``P(grade < g)`` and ``P(grade <= g)`` for each row's observed grade ``g``."""
        grades = self.grades[rows]
        scores = self.scores[rows]
        return tuple(
            (1 + np.tanh((self.cuts[grades + offset] - scores) / 2)) / 2
            for offset in (0, 1)
        )

    def slopes(
        self, rows: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each row's loss with respect to its score."""
        lower, upper = self._cumulative(rows)
        return 1 - lower - upper, lower * (1 - lower) + upper * (1 - upper)

    def step_weight(self, weight: float, rows: np.ndarray) -> float:
        gradient, hessian = (derivative.sum() for derivative in self.slopes(rows))
        scaled_target = weight * (hessian + 1e-6) - gradient
        target = (
            np.sign(scaled_target)
            * max(abs(scaled_target) - self.penalty, 0)
            / (hessian + 1e-6)
        )
        new_weight = min(max(target, weight - 1), weight + 1)
        self.scores[rows] += new_weight - weight
        return float(new_weight)

    def step_thresholds(self) -> None:
        for k in range(1, len(self.cuts) - 1):
            lower, upper = self._cumulative(slice(None))
            p_above = 1 - upper[self.grades == k - 1]
            p_below = lower[self.grades == k]
            gaps = np.diff(self.cuts[k - 1 : k + 2])
            counts = self.counts[k - 1 : k + 1]
            gap_terms = 1 / np.expm1(gaps)
            gradient = p_below.sum() - p_above.sum() + np.diff(counts * gap_terms)[0]
            hessian = (
                np.sum(p_below * (1 - p_below))
                + np.sum(p_above * (1 - p_above))
                + counts @ (gap_terms * (1 + gap_terms))
            )
            self.cuts[k] += np.clip(
                -gradient / (hessian + 1e-6), -min(gaps[0] / 2, 1), min(gaps[1] / 2, 1)
            )


def _fit_sample(
    features: Lists, grades: np.ndarray, n_grades: int, penalty: float
) -> OrdinalModel:
    """Fit the model on an active set of features, repeatedly adding those with the highest estimated gain."""
    entries = np.sort(features.values.view(np.int64) << 32 | features.owners)
    starts = np.flatnonzero(np.diff(entries >> 32, prepend=-1))
    feature_ids = entries[starts] >> 32
    rows_by_feature = Lists(entries.astype(np.int32), np.append(starts, len(entries)))
    solver, weights = _CoordinateDescent(grades, n_grades, penalty), {}
    for _ in range(_MAX_EXPANSIONS):
        gradient, hessian = (
            rows_by_feature.holding(derivative[rows_by_feature.values]).reduce(np.add)
            for derivative in solver.slopes()
        )
        gain = np.maximum(np.abs(gradient) - penalty, 0) ** 2 / (hessian + 1)
        gain[list(weights)] = 0
        candidates = np.flatnonzero(gain)
        weights |= dict.fromkeys(
            candidates[
                np.argsort(-gain[candidates], kind="stable")[:_FEATURES_PER_EXPANSION]
            ],
            0.0,
        )
        for _ in range(_SWEEPS_PER_EXPANSION):
            new_weights = {
                column: solver.step_weight(weight, rows_by_feature[column])
                for column, weight in weights.items()
            }
            weights = {
                column: weight for column, weight in new_weights.items() if weight
            }
            solver.step_thresholds()
    weights_by_id = {
        int(feature_ids[column]): weight for column, weight in weights.items()
    }
    return OrdinalModel(weights_by_id, solver.thresholds)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a grade: 0 (toxic), 1 (poor), 2 (good) or null (undetermined)."""
    toxic, quality = F.col("toxic"), F.col("quality")
    grade = (
        F.when(toxic == 1, 0)
        .when(quality == 0, 1)
        .when((quality == 1) & (toxic == 0), 2)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int = 3,
    penalty: float = 1.0,
    max_rows: int = 20_000,
    max_features: int = 4_000_000,
) -> OrdinalModel:
    """Fit the model on a sample of the documents labeled in ``ratings`` (``doc_id``, zero-based ``grade``).

    Documents are sampled by ID hash and capped at ``max_rows`` documents or ``max_features`` total features, so that
    training fits in a single task. Ratings with a null ID, no matching document or a null or out-of-range grade are
    ignored. Duplicate IDs are counted once, using the lowest grade. With no ratings, the model keeps every document.
    """
    valid_ratings = ratings.where(
        F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1)
    )
    min_grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("long").alias("grade")
    )
    sampled_ratings = (
        min_grades.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", clean_text().alias("text"))
        .join(F.broadcast(sampled_ratings), "doc_id")
        .drop("doc_id")
    )

    def featurize(batch: pa.RecordBatch) -> dict:
        return {
            "draw": batch["draw"],
            "grade": batch["grade"],
            "features": extract_features(batch["text"]).to_arrow(),
        }

    def train_model(sample: pa.Table) -> pa.Table:
        sorted_sample = sample.sort_by("draw")
        features = Lists.of_hashes(sorted_sample["features"].combine_chunks())
        model = _fit_sample(
            features, sorted_sample["grade"].to_numpy(), n_grades, penalty
        )
        weights = pa.array([model.weights], pa.map_(pa.int64(), pa.float64()))
        return pa.table({"weights": weights, "thresholds": [model.thresholds]})

    examples = map_blocks(
        texts, featurize, "draw long, grade long, features array<long>"
    )
    examples = examples.groupBy("draw", "grade").agg(
        F.min("features").alias("features")
    )
    within_limit = (
        F.sum(F.size("features")).over(Window.orderBy("draw")) <= max_features
    ).alias("fits")
    sample = examples.select("*", within_limit).where("fits").groupBy("fits")
    if models := sample.applyInArrow(
        train_model, "weights map<long, double>, thresholds array<double>"
    ).collect():
        return OrdinalModel(models[0].weights, tuple(models[0].thresholds))
    return OrdinalModel(
        {}, _CoordinateDescent(np.empty(0, int), n_grades, penalty).thresholds
    )


def classify(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` flag.

    ``tail_probability`` is the probability of reaching at least ``min_grade``, which defaults to the highest grade. A
    row is kept if that probability is at least ``min_probability``. Null or empty text scores 0. Rows are processed
    independently, and only ``doc_id`` and ``text`` are read from ``docs``.
    """
    score = F.col("score")
    tail_prob = model.tail_probability(score, min_grade)
    return docs.select("doc_id", model.score(clean_text()).alias("score")).withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }
    )


def filter_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the documents that ``classify`` marks as kept, in a single pass with no shuffle."""
    return docs.where(
        model.tail_probability(model.score(clean_text()), min_grade) >= min_probability
    )
