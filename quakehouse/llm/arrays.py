"""Vectorized word and shingle hashing: blocks of texts become flat NumPy arrays, so tasks never loop over words."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd 32-bit multipliers, each defining a pseudorandom permutation of well-mixed 32-bit hashes."""
    return splitmix64(np.arange(count)).astype(np.uint32) | 1


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at every offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> "Lists":
        """Build one integer range per start, with the given size and step."""
        bounds = sizes_to_offsets(sizes)
        return cls(
            np.arange(0, bounds[-1] * step, step)
            + np.repeat(starts - bounds[:-1] * step, sizes),
            bounds,
        )

    @classmethod
    def of_hashes(cls, column: pa.Array) -> "Lists":
        """Build from a Spark ``array<long>`` column, treating nulls as empty lists."""
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(column).to_numpy().view(np.uint64), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.Array:
        """Convert lists of hashes to an Arrow array for a Spark ``array<long>`` column."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_list_values: np.ndarray) -> np.ndarray:
        """Repeat each per-list value once for every element of that list."""
        return np.repeat(per_list_values, self.sizes)

    def holding(self, values: np.ndarray) -> "Lists":
        """Return lists with the same offsets and the given values."""
        return Lists(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each list to one value, returning 0 for empty lists."""
        non_empty = self.sizes > 0
        result = np.zeros(len(self), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        return result

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.bounds] = True
        return self.holding(values).where(is_first_occurrence[:-1])

    def among(self, other: "Lists") -> np.ndarray:
        """Return a mask of the hashes that also appear in the corresponding list of ``other``."""
        left_keys, right_keys = (
            lists.values + lists.spread(splitmix64(np.arange(len(lists))))
            for lists in (self, other)
        )
        return pc.is_in(pa.array(left_keys), pa.array(right_keys)).to_numpy(
            zero_copy_only=False
        )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values present in ``sorted_values``, which must be sorted and non-empty."""
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class TokenizedBlock:
    """A block of texts tokenized into words, which are indexed across the whole block.

    ``data`` holds the concatenated texts, each followed by a newline. ``text_bounds``, ``starts`` and ``ends`` are byte
    offsets into it. ``hashes`` holds one list of word hashes per text.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ):
        encoded_texts = to_utf8_bytes(texts)
        self.data = b"\n".join([*encoded_texts, b""])
        self.text_bounds = sizes_to_offsets([len(text) + 1 for text in encoded_texts])
        normalized = self.data.translate(translation_table)
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != 32, prepend=False)
        )
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.hashes = Lists(
            self._hash_words(sliding_uint64(normalized)),
            np.searchsorted(self.starts, self.text_bounds),
        )
        # Polynomial rolling hash: prefix sums give the hash of any word span in constant time.
        powers, self._inverse_powers = (
            np.cumprod(
                np.full(
                    len(self.starts), pow(_GOLDEN_GAMMA, exponent, 1 << 64), np.uint64
                )
            )
            for exponent in (1, -1)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes.values * powers)]
        )

    def _hash_words(self, byte_windows: np.ndarray) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = splitmix64(
            (byte_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        chunk_offsets = Lists.ranges(
            self.starts[long_word_indices] + 8,
            (lengths[long_word_indices] - 1) // 8,
            step=8,
        )
        remaining_bytes = (
            chunk_offsets.spread(self.ends[long_word_indices]) - chunk_offsets.values
        )
        chunk_hashes = splitmix64(
            (
                byte_windows[chunk_offsets.values]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            + splitmix64(remaining_bytes)
        )
        hashes[long_word_indices] = splitmix64(
            hashes[long_word_indices]
            + chunk_offsets.holding(chunk_hashes).reduce(np.add)
        )
        return hashes

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) word indices of every line."""
        ends = np.searchsorted(
            self.starts, np.flatnonzero(np.frombuffer(self.data, np.uint8) == 10)
        )
        return np.concatenate([[0], ends])[:-1], ends

    def run_hashes(self, span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each word span."""
        return splitmix64(
            (self._sums[span_ends] - self._sums[span_starts])
            * self._inverse_powers[span_starts]
        )

    def windows(self, width: int) -> Lists:
        """Return the start word index of every sliding window of ``width`` words, per text."""
        return Lists.ranges(
            self.hashes.bounds[:-1], np.maximum(self.hashes.sizes - width + 1, 0)
        )

    def shingles(self, width: int) -> Lists:
        """Return the hashes of each text's ``width``-word shingles, in order."""
        windows = self.windows(width)
        return windows.holding(self.run_hashes(windows.values, windows.values + width))

    def shingle_sets(
        self, span_starts: np.ndarray, span_ends: np.ndarray, width: int
    ) -> Lists:
        """Return each span's sorted, distinct shingle hashes. A non-empty span shorter than ``width`` is one shingle."""
        shingle_starts = Lists.ranges(
            span_starts,
            np.maximum(span_ends - span_starts - width + 1, span_ends > span_starts),
        )
        shingle_ends = np.minimum(
            shingle_starts.values + width, shingle_starts.spread(span_ends)
        )
        return shingle_starts.holding(
            self.run_hashes(shingle_starts.values, shingle_ends)
        ).distinct()
