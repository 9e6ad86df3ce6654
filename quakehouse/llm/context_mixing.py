"""Score text in bits per byte with logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Text is normalized by lowercasing A-Z, joining words with single spaces and appending an end-of-text byte. Each bit is
predicted from several contexts of preceding bytes, whose zero and one counts share a single hash table. A mixer sums
their log-odds, using weights that a gate selects by bit position and context confidence. An adaptive probability map
(APM) then refines the result.

The mixer and APM are trained by online gradient descent on the log loss. A prediction depends only on a byte and the
few before it (its *n-gram*), so training runs on the corpus's n-grams weighted by frequency. This covers all the text
regardless of partitioning. Shards of n-grams are trained in parallel, and their weights are averaged.
Scoring does not update the model, so a document's score is independent of other documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.arrays import (
    Lists,
    sizes_to_offsets,
    sliding_uint64,
    splitmix64,
    to_utf8_bytes,
)
from quakehouse.llm.corpus import blocks, map_blocks, row_key, clean_text
from quakehouse.sources.scratch import scratch_scope, stage

VISITS_PER_SHARD = 300_000

# This byte never occurs in valid UTF-8, so it can mark both the start and the end of a text.
_PADDING_BYTE = b"\xff"
_COUNTED_BYTES = 3 << 20
_SCORED_BYTES = 1 << 18
_PREDICTED_GRAMS = 2048
_CACHE_BITS = 21
_PRIOR_COUNT = 0.4
_CONFIDENCE_LEVELS = 12
_MAP_KNOTS, _MAP_RANGE = 25, 12.0
_GRAMS_PER_STEP, _LEARNING_RATE = 256, 0.1


@dataclass(frozen=True)
class MixingConfig:
    """Model hyperparameters: the contexts, each a tuple of byte lookback distances, and the count table size."""

    contexts: tuple[tuple[int, ...], ...] = (
        (),
        (1,),
        (1, 2),
        (1, 2, 3),
        (1, 2, 3, 4),
        (2, 3, 4),
    )
    table_bits: int = 22

    def __post_init__(self):
        if not self.contexts or any(
            not 1 <= distance <= 7 for context in self.contexts for distance in context
        ):
            raise ValueError(
                "There must be a context, and each may look 1 to 7 bytes back"
            )

    @property
    def order(self) -> int:
        return max(max(context, default=0) for context in self.contexts)

    @property
    def mixer_size(self) -> int:
        return 8 * (len(self.contexts) + 1) * len(self.contexts) * _CONFIDENCE_LEVELS

    def initial_weights(self) -> np.ndarray:
        """Return the initial mixer weights (a uniform average) followed by the initial APM weights (all zero)."""
        return np.r_[
            np.full(self.mixer_size, 1 / len(self.contexts)), np.zeros(256 * _MAP_KNOTS)
        ].astype(np.float32)

    def grams(self, texts: pa.Array, batch_size: int) -> Iterator[Lists]:
        """Yield the n-gram ending at each byte of each text, in batches. The most significant byte is the target."""
        normalized = [
            b" ".join(text.lower().split()) + _PADDING_BYTE
            for text in to_utf8_bytes(texts)
        ]
        windows = sliding_uint64((_PADDING_BYTE * self.order).join([b"", *normalized]))
        offsets = sizes_to_offsets([len(text) for text in normalized])
        padding = self.order * np.arange(len(normalized))
        for start in range(0, offsets[-1], batch_size):
            batch_offsets = offsets.clip(start, start + batch_size)
            positions = Lists.ranges(
                batch_offsets[:-1] + padding, np.diff(batch_offsets)
            )
            yield positions.holding(
                windows[positions.values] & (256 ** (self.order + 1) - 1)
            )

    def decisions(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's eight target bits, their bit prefixes (with a leading 1) and each context's slots."""
        byte = (ngrams >> 8 * self.order).astype(np.int32)[:, None] | 256
        bits = byte >> np.arange(7, -1, -1) & 1
        prefixes = byte >> np.arange(8, 0, -1)
        masks = np.array(
            [
                sum(255 << 8 * (self.order - lag) for lag in context)
                for context in self.contexts
            ],
            "u8",
        )
        base_slots = (
            splitmix64((ngrams[:, None] & masks) ^ splitmix64(masks))
            >> (64 - self.table_bits)
        ).view(np.int64)
        return (
            bits,
            prefixes,
            (base_slots[:, None, :] + prefixes[:, :, None]) & (2**self.table_bits - 1),
        )


def _mixer_inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gate-selected weight index and the log-odds for each context of each bit."""
    totals, n_contexts = zeros + ones, zeros.shape[-1]
    gate = np.arange(8) * (n_contexts + 1) + np.count_nonzero(totals, axis=-1)
    confidence = np.minimum((np.frexp(totals)[1] + 1) // 2, _CONFIDENCE_LEVELS - 1)
    weight_indices = (
        gate[:, :, None] * n_contexts + np.arange(n_contexts)
    ) * _CONFIDENCE_LEVELS + confidence
    return weight_indices, np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))


def _apm_inputs(
    mixer_logits: np.ndarray, prefixes: np.ndarray, weight_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the two APM knots around each mixer output, and their interpolation coefficients."""
    fraction, knot = np.modf(
        (mixer_logits / _MAP_RANGE + 1).clip(0, 1.999) * (_MAP_KNOTS - 1) / 2
    )
    lower_index = weight_offset + prefixes * _MAP_KNOTS + knot.astype(np.int64)
    return np.stack([lower_index, lower_index + 1], -1), np.stack(
        [1 - fraction, fraction], -1
    )


def _predict(
    config: MixingConfig,
    counts: np.ndarray,
    weights: np.ndarray,
    ngrams: np.ndarray,
    counted: bool,
) -> tuple[np.ndarray, list[tuple]]:
    """Run a forward pass, returning the target bits and (weight indices, inputs, logits) for the mixer and the APM.

    If ``counted`` is true, each bit is subtracted from its own counts (leave-one-out). Otherwise the mixer would
    overfit to contexts seen only once.
    """
    bits, prefixes, slots = config.decisions(ngrams)
    zeros, ones = np.moveaxis(counts.take(slots, axis=0), -1, 0)
    if counted:
        targets = bits[:, :, None].astype(np.float32)
        zeros = zeros - (1 - targets)
        ones = ones - targets
    weight_indices, context_logits = _mixer_inputs(zeros, ones)
    mixer_logits = np.einsum("gbc,gbc->gb", weights[weight_indices], context_logits)
    knot_indices, coefficients = _apm_inputs(mixer_logits, prefixes, config.mixer_size)
    apm_logits = mixer_logits + np.einsum(
        "gbk,gbk->gb", weights[knot_indices], coefficients
    )
    return bits, [
        (weight_indices, context_logits, mixer_logits),
        (knot_indices, coefficients, apm_logits),
    ]


def _train_adagrad(
    config: MixingConfig,
    counts: np.ndarray,
    ngrams: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple:
    """Run one AdaGrad epoch over the n-grams and return the weights and each weight's accumulated gradient norm."""
    weights = config.initial_weights()
    grad_sq_sum = np.zeros(len(weights))
    for start in range(0, len(ngrams), _GRAMS_PER_STEP):
        batch = slice(start, start + _GRAMS_PER_STEP)
        bits, layers = _predict(config, counts, weights, ngrams[batch], counted=True)
        gradient = np.zeros(len(weights))
        for indices, inputs, logits in layers:
            error = ((1 + np.tanh(logits / 2)) / 2 - bits) * sample_weights[batch, None]
            gradient += np.bincount(
                indices.ravel(), (inputs * error[:, :, None]).ravel(), len(weights)
            )
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum + 1)
    return weights, np.sqrt(grad_sq_sum + 1)


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model: zero and one counts per slot, and learned weights. Their sizes depend only on ``design``."""

    design: MixingConfig
    counts: np.ndarray
    weights: np.ndarray


def _count_ngrams(docs_df: DataFrame, config: MixingConfig) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> dict:
        batch_counts = [
            np.unique(batch.values, return_counts=True)
            for batch in config.grams(block["text"], _COUNTED_BYTES)
        ]
        ngrams, counts = map(np.concatenate, zip(*batch_counts))
        return {"gram": ngrams.view(np.int64), "count": counts}

    partial_counts_df = map_blocks(
        docs_df.select(clean_text().alias("text")),
        count_block,
        "gram long, count long",
        _COUNTED_BYTES,
    )
    return stage(partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")))


def _count_bits(ngrams_df: DataFrame, config: MixingConfig) -> np.ndarray:
    n_cells = 2 << config.table_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_cells, np.int64)
        for batch in batches:
            bits, _, slots = config.decisions(batch["gram"].to_numpy().view(np.uint64))
            counts = batch["count"].to_numpy().repeat(8 * len(config.contexts))
            np.add.at(table, (2 * slots + bits[:, :, None]).ravel(), counts)
        nonzero_cells = np.flatnonzero(table)
        yield pa.record_batch({"cell": nonzero_cells, "count": table[nonzero_cells]})

    by_cell = ngrams_df.mapInArrow(count_partition, "cell long, count long").groupBy(
        F.col("cell").cast("int").alias("cell")
    )
    totals = by_cell.agg(F.sum("count").cast("float").alias("count")).toArrow()
    table = np.zeros(n_cells, np.float32)
    table[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return table.reshape(-1, 2)


def _fit_weights(
    ngrams_df: DataFrame, config: MixingConfig, counts: np.ndarray
) -> np.ndarray:
    # Split each frequent n-gram's count across several training samples to avoid oversized gradient steps.
    n_visits = F.floor(F.log2("count")) + 1
    n_shards = math.ceil(
        (ngrams_df.agg(F.sum(n_visits)).first()[0] or 1) / VISITS_PER_SHARD
    )
    visit = F.explode(F.sequence(F.lit(1), n_visits)).alias("visit")
    samples_df = ngrams_df.select(
        "gram", (F.col("count") / n_visits).alias("importance"), visit
    )
    samples_df = samples_df.select(
        "gram", "importance", F.xxhash64("gram", "visit").alias("draw")
    )
    broadcast_counts = ngrams_df.sparkSession.sparkContext.broadcast(counts)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        ngrams = shard["gram"].to_numpy().view(np.uint64)
        weights, grad_norms = _train_adagrad(
            config, broadcast_counts.value, ngrams, shard["importance"].to_numpy()
        )
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "weight": weights,
                "evidence": grad_norms,
            }
        )

    by_shard = samples_df.withColumn("shard", F.pmod("draw", F.lit(n_shards))).groupBy(
        "shard"
    )
    by_weight_index = by_shard.applyInArrow(
        train_shard, "place long, weight float, evidence double"
    ).groupBy("place")
    weighted_mean = F.sum(F.col("weight") * F.col("evidence")) / F.sum("evidence")
    averaged = by_weight_index.agg(weighted_mean.alias("weight")).toArrow()
    weights = config.initial_weights()
    broadcast_counts.destroy()
    weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return weights


def fit(
    docs_df: DataFrame, config: MixingConfig = MixingConfig()
) -> ContextMixingModel:
    """Fit a model on the full text of every row, including duplicates. Empty input gives eight bits per byte."""
    with scratch_scope(docs_df.sparkSession):
        ngrams_df = _count_ngrams(docs_df, config)
        counts = _count_bits(ngrams_df, config)
        return ContextMixingModel(
            config, counts, _fit_weights(ngrams_df, config, counts)
        )


class _NgramCostCache:
    """A fixed-size, direct-mapped cache of n-gram costs in bits, which saves work because most n-grams recur."""

    def __init__(self, config: MixingConfig, counts: np.ndarray, weights: np.ndarray):
        self._model = config, counts, weights
        self._grams = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._costs = np.repeat(self._predicted(self._grams[:1]), 1 << _CACHE_BITS)

    def _predicted(self, ngrams: np.ndarray) -> np.ndarray:
        bits, (_, (_, _, logits)) = _predict(*self._model, ngrams, counted=False)
        return np.logaddexp(0, np.where(bits, -logits, logits).astype(float)).sum(
            axis=1
        ) / math.log(2)

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        slots = (splitmix64(ngrams) >> (64 - _CACHE_BITS)).view(np.int64)
        costs = self._costs[slots]
        misses = np.flatnonzero(self._grams[slots] != ngrams)
        new_ngrams, first_indices, inverse = np.unique(
            ngrams[misses], return_index=True, return_inverse=True
        )
        new_costs = np.concatenate(
            list(
                map(
                    self._predicted,
                    np.array_split(new_ngrams, len(new_ngrams) // _PREDICTED_GRAMS + 1),
                )
            )
        )
        costs[misses] = new_costs[inverse]
        insert_slots, insert_indices = np.unique(
            slots[misses[first_indices]], return_index=True
        )
        self._grams[insert_slots], self._costs[insert_slots] = (
            new_ngrams[insert_indices],
            new_costs[insert_indices],
        )
        return costs


def score(docs_df: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, modeled ``n_bytes``, ``bits``, ``bits_per_byte`` and ``score``.

    The score is the log10 probability of the text. The end-of-text byte is counted, so null or empty text has one byte
    and a finite score. Rows are scored independently, and only ``doc_id`` and ``text`` are read.
    """
    config = model.design
    broadcast_params = docs_df.sparkSession.sparkContext.broadcast(
        (model.counts, model.weights)
    )

    @F.arrow_udf("n_bytes long, bits double")
    def compute_code_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cost_cache = _NgramCostCache(config, *broadcast_params.value)
        for texts in (batch[block] for batch in batches for block in blocks(batch)):
            n_bytes = np.zeros(len(texts), np.int64)
            bits = np.zeros(len(texts))
            for ngrams in config.grams(texts, _SCORED_BYTES):
                n_bytes += ngrams.sizes
                bits += ngrams.holding(cost_cache(ngrams.values)).reduce(np.add)
            yield pa.StructArray.from_arrays([n_bytes, bits], ["n_bytes", "bits"])

    code_lengths_df = docs_df.select(
        row_key(), "doc_id", compute_code_length(clean_text()).alias("code")
    ).select("key", "doc_id", "code.*")
    bits = F.col("bits")
    return code_lengths_df.withColumns(
        {"bits_per_byte": bits / F.col("n_bytes"), "score": -bits * math.log10(2)}
    )
