"""Vectorized word splitting for blocks of texts, so that downstream work runs once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
_SPLIT_BLOCK_BYTES = 256 << 10

# Fixed per-row overhead, so that a byte limit also bounds the number of empty texts.
ROW_BYTES = 64

WHITE_SPACE = b" \t\n\v\f\r"
_NON_ASCII = bytes(range(128, 256))
_LETTERS = string.ascii_letters.encode() + _NON_ASCII
_ALPHANUMERIC = _LETTERS + string.digits.encode()

# Lookup tables that map each byte to a class. A word is a run of bytes of the same class; class 0 is a delimiter.
WHITE_SPACE_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTER_BYTE_CLASSES = bytes(byte in _LETTERS for byte in range(256))
WORD_PUNCTUATION_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte in _ALPHANUMERIC else 2
    for byte in range(256)
)

# 2^64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    binary_texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert the texts to a NumPy array of Python `bytes`."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes` each. An oversized text gets its own block."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the hashes of each sequence's first and second parts into one 64-bit hash."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    mixed += second
    return mixed


@dataclass(frozen=True)
class TokenizedBlock:
    """Dictionary-encoded words of a block of texts.

    `ids` holds the words in order as indices into `distinct`, and `lengths` holds the word count per text.
    """

    distinct: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct)),
            np.uint64,
            len(self.distinct),
        )


def split_words(
    texts: pa.Array, byte_classes: bytes, lower_ascii: bool = False
) -> TokenizedBlock:
    """Split the texts into words using one of the `*_BYTE_CLASSES` tables, optionally lowercasing ASCII letters."""
    parts = [
        _split_block(texts[block], byte_classes, lower_ascii)
        for block in blocks(texts, _SPLIT_BLOCK_BYTES)
    ]
    encoded = (
        pa.chunked_array([words for words, _ in parts])
        .dictionary_encode()
        .combine_chunks()
    )
    return TokenizedBlock(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate([lengths for _, lengths in parts]),
    )


def _split_block(
    texts: pa.Array, byte_classes: bytes, lower_ascii: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the words and the word count per text. Peak memory usage is many times the input size."""
    data, offsets = concat_text_bytes(texts)
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [
        None,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data.lower() if lower_ascii else data),
    ]
    runs = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
    word_runs = np.flatnonzero(classes.take(boundaries[:-1]) != 0)
    return runs.take(word_runs), np.diff(
        np.searchsorted(word_runs, np.searchsorted(boundaries, offsets))
    )


class WordCache:
    """Caches the per-word results of an expensive function, using up to about `max_bytes` of memory."""

    def __init__(self, value_type: pa.DataType, max_bytes: int = 32 << 20):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values_of(
        self, distinct_words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each distinct word, passing only cache misses to `compute`."""
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        self._values = pa.concat_arrays([self._values, compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            # Evict the newest entries, because frequent words tend to be seen first.
            n_retained = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
        return values
