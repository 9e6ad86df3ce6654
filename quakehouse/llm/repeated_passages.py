"""Remove paragraphs and passages that already appear in a document with a lower ID.

A *paragraph* is a single line. Candidates are found with MinHash LSH and verified by exact Jaccard similarity. Each
connected component of similar paragraphs is kept only in its earliest document.

A *passage* copied into the middle of a paragraph does not make the paragraphs similar, so no LSH tuning would detect
it. Instead, each sliding window of words is bucketed by its *anchor* (minimizer), the minimum hash of the long shingles
it contains. Identical windows always collide, and adjacent windows usually share an anchor, so each text has few
anchors. Only windows whose anchor occurs in multiple documents are then compared, by a 64-bit hash of all their words.

Text is split into words on ASCII whitespace, with A-Z lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quakehouse.llm.arrays import Lists, TokenizedBlock
from quakehouse.llm.corpus import (
    KEY_SCHEMA,
    bloom_left_join,
    blocks,
    select_keyed_rows,
    select_keyed_texts,
    bloom_inner_join,
    map_blocks,
    clean_text,
)
from quakehouse.llm.similar_sets import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    assign_item_ids,
    cluster_similar_sets,
    sketch,
    varied,
)
from quakehouse.sources.scratch import stage, stage_result

MIN_WORDS = 50
PARAGRAPH_SIMILARITY = SimilarityConfig(
    threshold=0.8, shingle_words=5, band_rows=4, miss=1e-3
)

_REMOVAL_SCHEMA = (
    "text string, removed_words long, spans array<struct<start: long, end: long>>"
)


def _find_repeated_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return, per ``key``, the word ranges of ``paragraphs`` whose cluster first appears in an earlier document."""

    def sketch_paragraphs(block: pa.RecordBatch) -> dict:
        words = TokenizedBlock(block["text"])
        begins, ends = words.lines()
        is_long = ends - begins >= min_words
        text_indices = (
            np.searchsorted(words.hashes.bounds, begins[is_long], side="right") - 1
        )
        return sketch(
            block["key"],
            words,
            text_indices,
            begins[is_long],
            ends[is_long],
            similarity,
        )

    clusters = cluster_similar_sets(
        texts,
        assign_item_ids(map_blocks(texts, sketch_paragraphs, SKETCH_SCHEMA)),
        similarity,
    )
    duplicates = clusters.where(F.col("key.doc_id") > F.col("first_doc_id"))
    return duplicates.groupBy("key").agg(
        F.collect_set(F.struct("begin", "end")).alias("paragraphs")
    )


def _compute_minimizers(words: TokenizedBlock, windows: Lists, width: int) -> Lists:
    """Compute each window's anchor. Shingles are a third of the window width, so accidental collisions are rare."""
    covered_words = max(width // 3, 1)
    positions = np.arange(len(words.starts) - covered_words + 1)
    min_hashes = words.run_hashes(positions, positions + covered_words)
    n_shingles = 1
    while covered_words < width:
        step = min(n_shingles, width - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_shingles = n_shingles + step
        covered_words = covered_words + step
    return windows.holding(min_hashes[windows.values])


def _find_candidate_windows(
    words: TokenizedBlock, shared_anchors: pa.Array, width: int
) -> tuple[np.ndarray, Lists]:
    """Return the start position and hash of each window whose anchor also occurs in another document."""
    windows = words.windows(width)
    windows = windows.where(
        _compute_minimizers(words, windows, width).among(
            Lists.of_hashes(shared_anchors)
        )
    )
    return windows.values, windows.holding(
        words.run_hashes(windows.values, windows.values + width)
    )


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return, per ``key``, its shared ``anchors`` and the candidate windows that first occur in it (``owns``).

    First occurrences are found with one aggregation, so even a passage in a third of all documents causes no skew.
    """

    def extract_anchors(block: pa.RecordBatch) -> dict:
        words = TokenizedBlock(block["text"])
        return {
            "key": block["key"],
            "anchors": _compute_minimizers(words, words.windows(width), width)
            .distinct()
            .to_arrow(),
        }

    def hash_candidate_windows(block: pa.RecordBatch) -> dict:
        _, hashes = _find_candidate_windows(
            TokenizedBlock(block["text"]), block["anchors"], width
        )
        doc_ids = block["key"].field("doc_id").to_numpy()
        return {
            "window": hashes.values.view(np.int64),
            "doc_id": hashes.spread(doc_ids),
        }

    def find_shared_anchors() -> DataFrame:
        anchors_per_text = stage(
            map_blocks(texts, extract_anchors, f"{KEY_SCHEMA}, anchors array<long>")
        )
        anchors = anchors_per_text.select("key", F.explode("anchors").alias("anchor"))
        collisions = bloom_inner_join(
            anchors, varied(anchors, "anchor", "key.doc_id"), "anchor"
        )
        return collisions.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))

    shared_anchors = stage_result(texts.sparkSession, find_shared_anchors)
    windows = map_blocks(
        bloom_inner_join(texts, shared_anchors, "key"),
        hash_candidate_windows,
        "window long, doc_id long",
    )
    first_occurrences = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    original_windows = first_occurrences.groupBy("doc_id").agg(
        F.collect_list("window").alias("owns")
    )
    return (
        shared_anchors.withColumn("doc_id", F.col("key.doc_id"))
        .join(original_windows.hint("merge"), "doc_id", "left")
        .drop("doc_id")
    )


def _build_repeat_mask(
    words: TokenizedBlock, matches: pa.StructArray, width: int
) -> Lists:
    """Return a boolean mask per text, marking the words inside a repeated paragraph or window."""
    anchors, original_windows, paragraphs = (
        pc.struct_field(matches, name) for name in ("anchors", "owns", "paragraphs")
    )
    positions, hashes = _find_candidate_windows(words, anchors, width)
    duplicate_starts = positions[~hashes.among(Lists.of_hashes(original_windows))]
    text_offsets = np.repeat(
        words.hashes.bounds[:-1],
        pc.list_value_length(paragraphs).fill_null(0).to_numpy(),
    )
    begins, ends = (
        text_offsets + pc.list_flatten(paragraphs).field(name).to_numpy()
        for name in ("begin", "end")
    )
    begin_counts = np.bincount(
        np.concatenate([begins, duplicate_starts]), minlength=len(words.starts) + 1
    )
    end_counts = np.bincount(
        np.concatenate([ends, duplicate_starts + width]),
        minlength=len(words.starts) + 1,
    )
    return words.hashes.holding(np.cumsum(begin_counts - end_counts)[:-1] > 0)


def _remove_repeated_words(
    words: TokenizedBlock, text_index: int, repeat_mask: np.ndarray
) -> dict:
    """Remove the masked words from one text, keeping the whitespace on whichever side of a span has more newlines."""
    first_word, end_word = words.hashes.bounds[text_index : text_index + 2]
    data = words.data
    position = words.text_bounds[text_index]
    text_end = words.text_bounds[text_index + 1] - 1
    segments, spans, char_offset = [], [], 0
    for begin, end in first_word + np.flatnonzero(
        np.diff(repeat_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        start = words.ends[begin - 1] if begin > first_word else position
        stop = words.starts[end] if end < end_word else text_end
        if first_word < begin and end < end_word:
            if data.count(b"\n", start, words.starts[begin]) >= data.count(
                b"\n", words.ends[end - 1], stop
            ):
                start = words.starts[begin]
            else:
                stop = words.ends[end - 1]
        segments.append(data[position:start].decode())
        char_offset += len(segments[-1])
        spans.append(
            {"start": char_offset, "end": char_offset + len(data[start:stop].decode())}
        )
        position, char_offset = stop, spans[-1]["end"]
    segments.append(data[position:text_end].decode())
    return {
        "text": "".join(segments),
        "removed_words": int(repeat_mask.sum()),
        "spans": spans,
    }


def _with_removals(
    docs: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's original ``row`` and its removal result ``cut``, which is null if nothing is repeated."""
    spark = docs.sparkSession
    removal_type = to_arrow_type(StructType.fromDDL(_REMOVAL_SCHEMA))
    texts = select_keyed_texts(docs.where(F.col("doc_id").isNotNull()))

    def find_matches() -> DataFrame:
        paragraphs = stage_result(
            spark, lambda: _find_repeated_paragraphs(texts, min_words, similarity)
        )
        joined = _find_repeated_windows(texts, min_words).join(
            paragraphs, "key", "full"
        )
        return joined.select(
            "key", F.struct("anchors", "owns", "paragraphs").alias("findings")
        )

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text, matches in batches:
            for block in blocks(text):
                words = TokenizedBlock(text[block])
                repeat_mask = _build_repeat_mask(words, matches[block], min_words)
                removals = [None] * len(repeat_mask)
                for i in np.flatnonzero(repeat_mask.reduce(np.logical_or)):
                    removals[i] = _remove_repeated_words(words, i, repeat_mask[i])
                yield pa.array(removals, removal_type)

    candidate_text = F.when(
        F.col("findings").isNotNull(), clean_text("row.text")
    ).otherwise("")
    rows = bloom_left_join(select_keyed_rows(docs), stage_result(spark, find_matches))
    return rows.select("row", remove_repeats(candidate_text, "findings").alias("cut"))


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``changed``, ``removed_words``, ``removed_chars`` and ``spans``.

    Only paragraphs and passages of at least ``min_words`` words are considered. A span's ``start`` (inclusive) and
    ``end`` (exclusive) are zero-based code point offsets into the original text. Repetition within a doc_id is
    preserved, so duplicate rows get the same result. Rows with a null doc_id are excluded from matching, null text
    stays null, and only ``doc_id`` and ``text`` are read.
    """
    spans = F.coalesce("cut.spans", F.array())
    return _with_removals(docs, min_words, similarity).select(
        "row.doc_id",
        F.coalesce("cut.text", "row.text").alias("text"),
        F.col("cut.text").isNotNull().alias("changed"),
        F.coalesce("cut.removed_words", F.lit(0)).alias("removed_words"),
        F.aggregate(
            spans, F.expr("0L"), lambda acc, span: acc + span.end - span.start
        ).alias("removed_chars"),
        spans.alias("spans"),
    )


def cut_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Replace each text with the output of ``find_repeated_passages``, dropping documents that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for the modified texts.
    """
    row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    # Avoid a filter here: it would be pushed below the projection and evaluate the UDF twice.
    retained_rows = F.when(~F.col("cut.text").eqNullSafe(""), F.array(row))
    return _with_removals(docs, min_words, similarity).select(F.inline(retained_rows))
