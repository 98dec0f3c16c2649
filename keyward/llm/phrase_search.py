"""Exact phrase search for items and excerpts that are too short for approximate matching.

A phrase matches wherever a text contains the same words, ignoring case and the punctuation between them. In scripts
written without spaces, a match may start and end at any character. A single-word item must match an entire line,
since a sentence that merely uses the word is not quoting the item.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from keyward.llm.qgram_search import NormalizedTexts, MatchRule
from keyward.llm.words import lengths_to_offsets

# Boundary levels between a character and the previous one, from weakest to strongest.
_NOTHING, _WORD, _SPACE, _LINE = range(4)
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)
# 2^64 divided by the golden ratio. It is odd, so it has a multiplicative inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HITS_AT_ONCE = 1 << 15


@cache
def _classify_boundary(point: int) -> int:
    char = chr(point)
    if char.isspace():
        return _SPACE if char.splitlines() == [char] else _LINE
    is_word_char = char.isalnum() or unicodedata.category(char).startswith("M")
    return (
        _NOTHING
        if is_word_char and not unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
        else _WORD
    )


class _HashedText(NormalizedTexts):
    """Normalized texts with a polynomial rolling hash that is sensitive to word boundaries.

    `breaks` holds the boundary level before each character.
    """

    def __init__(self, texts: pa.Array):
        super().__init__(texts, gap=1)
        level_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
        level_lookup[self._points] = 1
        distinct_points = np.flatnonzero(level_lookup != 0)
        level_lookup[distinct_points] = [
            _classify_boundary(point) for point in distinct_points.tolist()
        ]
        levels = level_lookup.take(self._points)
        preceding_levels = np.roll(np.maximum.reduceat(levels, self._sources), 1)
        is_alnum = self.codes != 0
        self.breaks = np.full(len(self.codes), _LINE, np.uint8)
        self.breaks[is_alnum] = np.maximum(preceding_levels, levels[self._sources])
        self.breaks[self.starts] = _LINE
        self.word_starts = np.flatnonzero(is_alnum & (self.breaks >= _WORD))
        self.marked = 2 * self.codes + (self.breaks >= _WORD)

        self._sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            np.full(len(self.codes), _HASH_BASE, np.uint64).cumprod() * self.marked,
            out=self._sums[1:],
        )
        self._inverses = np.full(
            len(self.codes), pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums.take(starts + lengths, mode="clip") - self._sums[starts]
        return sums * self._inverses[starts] * np.uint64(_HASH_BASE)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


class PhraseIndex:
    """Hash index for searching blocks of texts for exact phrases.

    Indexes every short item, plus the shortest qualifying excerpt that starts at each word of any item.
    """

    def __init__(self, items: pa.Array, rule: MatchRule):
        hashed = _HashedText(items)
        starts, lengths, min_boundaries = map(
            np.concatenate,
            zip(
                _find_short_item_spans(hashed, rule), _find_excerpt_spans(hashed, rule)
            ),
        )
        hashes = hashed.hashes(starts, lengths)
        order = np.argsort(hashes)
        self._marked = hashed.marked
        self._hashes = hashes[order]
        self._edges = min_boundaries[order].astype(np.uint8)
        self._starts = starts[order].astype(np.int32)
        self._lengths = lengths[order].astype(np.int32)
        self._items = hashed.text_at(self._starts).astype(np.int32)

        # Index each phrase's longest power-of-two prefix, so one lookup per word rules out many phrase lengths.
        prefix_lengths = 1 << np.log2(lengths).astype(np.int64)
        self._lengths_by_head = {
            prefix_length: np.unique(lengths[prefix_lengths == prefix_length]).tolist()
            for prefix_length in np.unique(prefix_lengths).tolist()
        }
        slot_bits = min(24, len(starts).bit_length() + 6)
        self._shift = np.uint64(64 - slot_bits)
        self._is_used = np.zeros(1 << slot_bits, bool)
        self._is_used[
            np.append(hashes, hashed.hashes(starts, prefix_lengths)) >> self._shift
        ] = True

    def matches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of `(text, item, start, end, edits)` rows in the same format as `PassageIndex.matches`."""
        hashed = _HashedText(texts)
        for prefix_length, lengths in self._lengths_by_head.items():
            starts = self._filter(hashed, hashed.word_starts, prefix_length)
            for length in lengths:
                for positions, phrase_idx in self._occurrences(
                    hashed, self._filter(hashed, starts, length), length
                ):
                    text_idx = hashed.text_at(positions)
                    span = (
                        hashed.source_position(text_idx, positions),
                        hashed.source_position(text_idx, positions + length - 1) + 1,
                    )
                    yield np.column_stack(
                        [
                            text_idx,
                            self._items[phrase_idx],
                            *span,
                            np.zeros_like(text_idx),
                        ]
                    )

    def _filter(
        self, hashed: _HashedText, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the start positions where an indexed phrase or prefix of this length may occur."""
        return starts[self._is_used[hashed.hashes(starts, length) >> self._shift]]

    def _occurrences(
        self, hashed: _HashedText, starts: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of positions and phrase indices for matches of this length, verified character by character."""
        hashes = hashed.hashes(starts, length)
        lower_bounds = np.searchsorted(self._hashes, hashes)
        hit_offsets = lengths_to_offsets(
            np.searchsorted(self._hashes, hashes, "right") - lower_bounds
        )
        for batch_start in range(0, hit_offsets[-1], _HITS_AT_ONCE):
            hits = np.arange(
                batch_start, min(batch_start + _HITS_AT_ONCE, hit_offsets[-1])
            )
            candidate_idx = np.searchsorted(hit_offsets, hits, "right") - 1
            positions = starts[candidate_idx]
            phrase_idx = lower_bounds[candidate_idx] + hits - hit_offsets[candidate_idx]
            text_codes = hashed.marked.take(
                positions[:, None] + np.arange(length), mode="clip"
            )
            phrase_codes = self._marked.take(
                self._starts[phrase_idx, None] + np.arange(length), mode="clip"
            )
            boundaries = np.minimum(
                hashed.breaks[positions],
                hashed.breaks.take(positions + length, mode="clip"),
            )
            is_equal = (text_codes == phrase_codes).all(axis=1) & (
                self._lengths[phrase_idx] == length
            )
            is_match = is_equal & (boundaries >= self._edges[phrase_idx])
            yield positions[is_match], phrase_idx[is_match]


def _find_short_item_spans(
    items: _HashedText, rule: MatchRule
) -> tuple[np.ndarray, ...]:
    """Return each short item's start, length and the minimum boundary level required on both sides."""
    is_short = (items.lengths > 0) & (items.lengths < rule.min_chars)
    starts = items.starts[is_short]
    lengths = items.lengths[is_short]
    n_words = np.searchsorted(items.word_starts, starts + lengths) - np.searchsorted(
        items.word_starts, starts
    )
    return starts, lengths, np.where(n_words > 1, _WORD, _LINE)


def _find_excerpt_spans(items: _HashedText, rule: MatchRule) -> tuple[np.ndarray, ...]:
    """Return each excerpt's start, length and minimum boundary level. Words are counted by splitting on whitespace."""
    starts = items.word_starts
    whitespace_breaks = np.flatnonzero(items.breaks >= _SPACE)
    end_break_idx = np.searchsorted(whitespace_breaks, starts) + rule.excerpt_words
    ends = np.minimum(
        np.append(whitespace_breaks, len(items.codes)).take(end_break_idx, mode="clip"),
        starts + rule.excerpt_chars,
    )
    in_bounds = ends <= (items.starts + items.lengths)[items.text_at(starts)]
    return (
        starts[in_bounds],
        (ends - starts)[in_bounds],
        np.minimum(items.breaks[ends[in_bounds]], _WORD),
    )
