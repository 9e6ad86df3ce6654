"""Streaming byte-level BPE encoder and decoder whose output matches the ``tokenizers`` library.

Later input can change earlier tokens, but only through a chain of merges of increasing rank. The merge list therefore
bounds how far back a change can propagate (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder emits every token outside this lookahead, so its state stays bounded even within an arbitrarily long word.
"""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from quakehouse.llm.arrays import sizes_to_offsets
from quakehouse.llm.corpus import blocks, limit_arrow_batch_size, clean_text

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
CHUNK_SIZE = 16_384

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32


def compute_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change when more text is appended.

    ``max_distance`` tracks how far from the end a token can start while it is the leftmost unstable token. Each merge
    propagates instability from its right token to its left token and the merged token, and later merges extend it.
    """
    max_distance: dict[bytes, int] = {}
    for left, right in merges:
        max_distance[left] = max_distance[left + right] = max(
            max_distance.get(left, 0), len(left) + max_distance.get(right, 0)
        )
    return max(max_distance.values(), default=0)


class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges as (left, right, merged) ids in rank order, and special tokens."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int, int]],
        special_tokens: dict[str, int],
        piece_pattern: str,
    ):
        self.tokens = tokens
        self.specials = special_tokens
        self.piece_pattern = piece_pattern
        self.lookahead = compute_lookahead(
            (tokens[left], tokens[right]) for left, right, _ in merges
        )
        self.window = 2 * self.lookahead + max(map(len, tokens))
        self._byte_ids = [tokens.index(bytes([byte])) for byte in range(256)]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._products = [merged_id for _, _, merged_id in merges]

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a short, complete piece, applying the lowest-ranked merge first and breaking ties leftmost first."""
        get_rank = self._ranks.get
        sentinel_rank = len(self._products)
        ids = [self._byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, sentinel_rank) for pair in pairwise(ids)]
        while ranks and (rank := min(ranks)) < sentinel_rank:
            i = ranks.index(rank)
            ids[i] = merged_id = self._products[rank]
            del ids[i + 1], ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((ids[i - 1], merged_id), sentinel_rank)
            if i < len(ranks):
                ranks[i] = get_rank((merged_id, ids[i + 1]), sentinel_rank)
        return ids

    def settle(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the leading token ids that later input cannot change, and the remaining bytes (under one window)."""
        stable_ids, start = [], 0
        while len(data) - start >= self.window:
            limit = start + self.window - self.lookahead
            for token_id in self.merge(data[start : start + self.window]):
                if start + len(self.tokens[token_id]) > limit:
                    break
                stable_ids.append(token_id)
                start += len(self.tokens[token_id])
        return stable_ids, data[start:]


@cache
def _build_pretokenizer_pattern() -> str:
    """Build the byte-level pre-tokenizer regex, which splits text into pieces that are merged independently.

    Character classes depend on the Unicode version, so they are derived from ``tokenizers`` to match its behavior.
    Characters outside the Basic Multilingual Plane (BMP) are slow to match, so they get separate classes.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )

    def build_char_classes(excluded: str) -> list[str]:
        remove_excluded = normalizers.Replace(Regex(f"{excluded}+"), "").normalize_str
        included = "".join(
            remove_excluded(all_chars[i : i + CHUNK_SIZE])
            for i in range(0, len(all_chars), CHUNK_SIZE)
        )
        code_points = np.frombuffer(included.encode("utf-32-le"), "<u4")
        runs = np.split(
            code_points,
            np.flatnonzero((np.diff(code_points) > 1) | (code_points[1:] == 0x10000))
            + 1,
        )
        planes = (
            [run for run in runs if run[0] <= 0xFFFF],
            [run for run in runs if run[0] > 0xFFFF],
        )
        return [
            "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in plane) + "]"
            for plane in planes
        ]

    def build_run_pattern(excluded: str) -> str:
        bmp, non_bmp = build_char_classes(excluded)
        return rf" ?(?:{bmp}++|(?=[\U00010000-\U0010ffff]){non_bmp})++"

    space, _ = build_char_classes(r"\S")
    run_patterns = "|".join(
        map(build_run_pattern, (r"\P{L}", r"\P{N}", r"[\s\p{L}\p{N}]"))
    )
    return rf"'(?:s|t|re|ve|m|ll|d)|{run_patterns}|{space}+(?={space}|\Z)|{space}"


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Visible bytes represent themselves; others are numbered from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                config.get("normalizer"),
                pre_tokenizer.get("add_prefix_space"),
                *map(model.get, unsupported_options),
            ]
        )
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(
            token is not other and token["content"] in other["content"]
            for token in added_tokens
            for other in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space or token options"
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_VOCABULARY_FILE`` in the ``TOKENIZER_DIR`` directory.

    The vocabulary is serialized with the tasks, so executors need neither the file nor the ``tokenizers`` library.
    """
    config = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        ).read_bytes()
    )
    _validate_byte_level_bpe(config)
    byte_decoder = _build_byte_decoder()
    token_to_id = config["model"]["vocab"]
    merges, known_tokens = [], set(byte_decoder)
    for merge in config["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order, so its lookahead is unknown"
            )
        known_tokens.add(left + right)
        merges.append(
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
        )
    special_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    id_to_bytes = {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    id_to_bytes |= {
        token_to_id[token]: bytes(map(byte_decoder.get, token))
        for token in token_to_id.keys() - special_tokens.keys()
    }
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return Vocabulary(tokens, merges, special_tokens, _build_pretokenizer_pattern())


class _PieceCache(dict):
    """A size-bounded cache that memoizes a function's results for short pieces."""

    def __init__(self, encode_fn: Callable[[bytes], bytes]):
        self._function = encode_fn

    def __missing__(self, piece: str) -> bytes:
        result = self._function(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = result
        return result


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _encode_piece(vocabulary: Vocabulary, data: bytes) -> bytes:
    stable_ids, remainder = vocabulary.settle(data)
    return _pack_ids(stable_ids + vocabulary.merge(remainder))


class StreamingEncoder:
    """Incrementally encodes text chunks of any size into token ids.

    The state consists of two buffers: ``held``, the trailing characters whose piece boundaries may still change, and
    ``unsettled``, the preceding bytes of an incomplete piece whose tokens may still change.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.held, self.unsettled = "", b""
        self._vocabulary = vocabulary
        self._pieces = re.compile(vocabulary.piece_pattern).findall
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, vocabulary.specials)) or '(?!)'})"
        ).split
        # A piece boundary depends on the next two characters, and on whether they start a special token.
        self._margin = 2 + max(map(len, vocabulary.specials), default=0)
        self._whole_pieces = _PieceCache(partial(_encode_piece, vocabulary))

    def _emit(self, pieces: list[str]) -> bytes:
        prefix = b""
        if pieces and self.unsettled:
            prefix, self.unsettled = (
                _encode_piece(
                    self._vocabulary, self.unsettled + pieces.pop(0).encode()
                ),
                b"",
            )
        return prefix + b"".join(map(self._whole_pieces.__getitem__, pieces))

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Consume a chunk and return the newly stable ids. ``final`` ends the text and flushes all buffered state."""
        *segments, tail = self._around_specials(self.held + chunk)
        output = []
        for segment, special_token in batched(segments, 2):
            output += self._emit(self._pieces(segment)), _pack_ids(
                [self._vocabulary.specials[special_token]]
            )
        pieces, self.held = self._pieces(tail), ""
        while pieces and not final and len(self.held) < self._margin:
            self.held = pieces.pop() + self.held
        output.append(self._emit(pieces))
        # Encode long pieces incrementally, keeping a suffix that the regex will still match as the same kind of piece.
        if (excess := len(self.held) - self._margin - 2) > 0:
            stable_ids, self.unsettled = self._vocabulary.settle(
                self.unsettled + self.held[:excess].encode()
            )
            self.held = self.held[excess:]
            output.append(_pack_ids(stable_ids))
        return np.frombuffer(b"".join(output), np.int32)


class StreamingDecoder:
    """Incrementally decodes token ids into text, buffering up to three bytes of a partial character in ``pending``.

    Unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.pending = b""
        self._tokens = np.array(vocabulary.tokens, object)

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        data = self.pending + b"".join(
            self._tokens[ids[(ids >= 0) & (ids < len(self._tokens))]].tolist()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[consumed:]
        return text


def _feed_in_chunks(
    codec: StreamingEncoder | StreamingDecoder, sequence: str | np.ndarray
) -> Iterator:
    for start in range(0, len(sequence) + 1, CHUNK_SIZE):
        yield codec.feed(
            sequence[start : start + CHUNK_SIZE],
            final=start + CHUNK_SIZE > len(sequence),
        )


def _encode_batch(encoder: StreamingEncoder, texts: pa.Array) -> pa.Array:
    encoded = [
        np.concatenate(list(_feed_in_chunks(encoder, text)))
        for text in texts.to_pylist()
    ]
    offsets = sizes_to_offsets([len(ids) for ids in encoded]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int32), *encoded])
    )


def _decode_batch(decoder: StreamingDecoder, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.fill_null(-1).to_numpy()
    bounds = pairwise(id_lists.offsets.to_pylist())
    return pa.array(
        ["".join(_feed_in_chunks(decoder, ids[start:end])) for start, end in bounds],
        pa.string(),
    )


def _encode_blocks(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    encoder = StreamingEncoder(vocabulary)
    return (
        _encode_batch(encoder, texts[block])
        for texts in batches
        for block in blocks(texts)
    )


def encode(text_col: str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids. Null text yields no tokens, and special token strings map to their ids."""

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_blocks(vocabulary, batches)

    return token_ids(clean_text(text_col))


def decode(ids_col: str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids, including special tokens. Null arrays and null or unknown ids produce no text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamingDecoder(vocabulary)
        return (_decode_batch(decoder, id_lists) for id_lists in batches)

    return decoded(F.coalesce(ids_col, F.array()))


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text, in a single pass without a shuffle.

    Null text yields no tokens and decodes to an empty string. Rows are processed independently, and only ``doc_id``
    and ``text`` are read.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamingDecoder(vocabulary)
        for ids in _encode_blocks(vocabulary, batches):
            yield pa.StructArray.from_arrays(
                [ids, _decode_batch(decoder, ids)], ["ids", "decoded"]
            )

    limit_arrow_batch_size(docs_df.sparkSession)
    result_df = docs_df.select("doc_id", round_trip(clean_text()).alias("trip"))
    return result_df.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        "trip.ids",
        "trip.decoded",
    )
