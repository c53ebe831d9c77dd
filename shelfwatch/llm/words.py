"""Split a text column into words and word shingles, stored as flat arrays."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the new values and offsets. Reorders ``values`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray | bytes,
    offsets: np.ndarray,
    data_type: pa.DataType = pa.large_binary(),
) -> pa.Array:
    """Build an Arrow array of the values between consecutive byte ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def make_lowercase_table(separators: bytes = b"") -> bytes:
    """Build a translation table for ``Words.split`` that lowercases ASCII letters and maps ``separators`` to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    The vocabulary may also contain the empty string, which no code refers to.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_table: bytes) -> "Words":
        """Translate texts with ``byte_table``, then split on ASCII whitespace. Null texts produce no words."""
        data, text_offsets = flatten_bytes(texts)
        parts = pc.ascii_split_whitespace(
            array_from_bytes(
                data.tobytes().translate(byte_table), text_offsets, pa.large_string()
            )
        )
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words remaining in the text at each position, including the current word."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word, truncated at the end of the text."""
        hashes = self._word_hashes.copy()
        weighted = self._word_hashes
        for distance in range(1, width):
            weighted = weighted[1:] * _GOLDEN_RATIO
            hashes[:-distance] += weighted * (self.remaining[:-distance] > distance)
        return hashes

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]
