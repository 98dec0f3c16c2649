"""Approximate passage search based on the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

A substring within k edits of a passage of n characters shares at least n + 1 - (k + 1) q of the passage's q-grams,
and these lie on k + 1 adjacent diagonals of the alignment matrix. The diagonals are split into bands that overlap
by k, so a single band contains them all. Only bands that reach this threshold are aligned, with no false negatives.

Texts are compared case-insensitively, using only their alphanumeric characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyward.llm.words import lengths_to_offsets, concat_ranges, concat_text_bytes

_ASCII_CASEFOLD_TABLE = np.array(
    [ord(chr(code).lower()) if chr(code).isalnum() else 0 for code in range(129)],
    np.uint32,
)
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that define a match. All lengths count alphanumeric characters only.

    An item is split into passages of `passage_chars` characters, one every `stride` characters plus one aligned to
    its end. A shorter item is a single passage. A passage of n characters allows up to `n * edit_rate` edits, but
    always fewer than `n // q`, so at least one q-gram stays intact.

    Phrases too short to allow edits must match exactly: items under `min_chars`, and excerpts of any item that
    start at a word boundary and span `excerpt_words` words or `excerpt_chars` characters.
    """

    passage_chars: int = 64
    stride: int = 8
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    excerpt_words: int = 13
    excerpt_chars: int = 50

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and self.stride >= 1
            and 0 <= self.edit_rate < 0.5
        ):
            raise ValueError(
                "a rule needs 1 <= q <= min_chars <= passage_chars, a stride, and an edit rate below 0.5"
            )
        if min(self.excerpt_words, self.excerpt_chars) < 1:
            raise ValueError("an excerpt needs at least one word and one character")

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.minimum(
            np.floor(length * self.edit_rate).astype(np.int64), length // self.q - 1
        )


class NormalizedTexts:
    """Case-folded alphanumeric characters of the texts, concatenated in `codes` with `gap` zeros around each text."""

    def __init__(self, texts: pa.Array, gap: int):
        self._points = code_points = np.frombuffer(
            concat_text_bytes(texts)[0].decode().encode("utf-32-le"), "<u4"
        )
        folded = _ASCII_CASEFOLD_TABLE.take(code_points, mode="clip")
        non_ascii_idx = np.flatnonzero(code_points > 127)
        distinct_points, inverse = np.unique(
            code_points[non_ascii_idx], return_inverse=True
        )
        chars = map(chr, distinct_points.tolist())
        folded[non_ascii_idx] = np.array(
            [ord(char.casefold()[0]) * char.isalnum() for char in chars], np.uint32
        )[inverse]

        self._sources = np.flatnonzero(folded != 0)
        self._source_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self._gap = gap
        offsets = np.searchsorted(self._sources, self._source_starts)
        self.codes = np.insert(folded[self._sources], np.repeat(offsets, gap), 0)
        self.lengths = np.diff(offsets)
        self.starts = offsets[:-1] + gap * np.arange(1, len(offsets))

    def source_position(self, text: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Map a position in `codes` to its offset in the original text, clamping it to that text's bounds."""
        clamped = position.clip(
            self.starts[text], self.starts[text] + self.lengths[text] - 1
        )
        return (
            self._sources[clamped - self._gap * (text + 1)] - self._source_starts[text]
        )


class PassageIndex:
    """Inverted q-gram index for searching blocks of texts for approximate matches of item passages."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        self._rule = rule
        self._overlap = int(rule.budget(rule.passage_chars))
        self._band_bits = max(3, self._overlap.bit_length() + 1)
        self._width = (1 << self._band_bits) + self._overlap
        normalized = NormalizedTexts(items, gap=0)
        self._codes = normalized.codes

        eligible_idx = np.flatnonzero(normalized.lengths >= rule.min_chars)
        item_starts = normalized.starts[eligible_idx]
        item_lengths = normalized.lengths[eligible_idx]
        lengths = np.minimum(item_lengths, rule.passage_chars)
        n_passages = -((lengths - item_lengths) // rule.stride) + 1
        passage_offsets = (
            concat_ranges(np.zeros_like(n_passages), n_passages) * rule.stride
        )
        last_starts = np.repeat(item_starts + item_lengths - lengths, n_passages)
        self._items = np.repeat(eligible_idx, n_passages)
        self._starts = np.minimum(
            np.repeat(item_starts, n_passages) + passage_offsets, last_starts
        )
        self._ends = self._starts + np.repeat(lengths, n_passages)

        n_qgrams = item_lengths - rule.q + 1
        positions = concat_ranges(item_starts, n_qgrams)
        self._needed = np.zeros(len(self._codes), np.int32)
        self._needed[positions] = np.repeat(
            lengths + 1 - (rule.budget(lengths) + 1) * rule.q, n_qgrams
        )
        self._slot_bits = min(23, len(positions).bit_length() + 3)
        slots = self._slots(self._codes)[positions]
        self._postings = positions[np.argsort(slots)].astype(np.int32)
        self._posting_starts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._posting_starts) > 0

    def matches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of `(text, item, start, end, edits)` rows, with spans in code points of the original text.

        Each occurrence of a passage produces at least one row, and spans may overlap.
        """
        normalized = NormalizedTexts(texts, gap=self._overlap + 1)
        for bands, passages in self._filter(normalized.codes):
            for batch_start in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
                passage_idx, start, end, edits = self._align(
                    normalized.codes, bands[batch], passages[batch]
                )
                text_idx = (
                    np.searchsorted(
                        normalized.starts,
                        (start + end - 1) // 2 + self._overlap // 2,
                        "right",
                    )
                    - 1
                )
                span = (
                    normalized.source_position(text_idx, start),
                    normalized.source_position(text_idx, end - 1) + 1,
                )
                yield np.column_stack(
                    [text_idx, self._items[passage_idx], *span, edits]
                )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash table slot of the q-gram at each position. Collisions can only inflate hit counts."""
        hashes = np.zeros(max(0, len(codes) - self._rule.q + 1), np.uint32)
        for offset in range(self._rule.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._slot_bits)

    def _filter(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate `(band, passage)` pairs that reach the q-gram threshold, one chunk of text at a time."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[positions].astype(np.intp)
        posting_starts = self._posting_starts[slots]
        n_hits = self._posting_starts[slots + 1] - posting_starts
        hit_offsets, start = lengths_to_offsets(n_hits), 0
        while start < len(positions):
            # Bound the number of hits per chunk, then extend the chunk to cover any match that starts inside it.
            hit_limit_idx = np.searchsorted(
                hit_offsets, hit_offsets[start] + _HITS_AT_ONCE
            )
            stop = min(
                len(positions), max(hit_limit_idx, start + self._rule.passage_chars)
            )
            max_match_end = (
                positions[stop - 1] + self._rule.passage_chars + self._overlap
            )
            chunk = slice(start, np.searchsorted(positions, max_match_end))
            item_positions = self._postings[
                concat_ranges(posting_starts[chunk], n_hits[chunk])
            ]
            yield self._dense_bands(
                np.repeat(positions[chunk], n_hits[chunk]), item_positions
            )
            start = stop

    def _dense_bands(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count shared q-grams per band and passage, and return the distinct pairs that reach the threshold."""
        diagonals = text_positions - item_positions
        hits = (diagonals >> self._band_bits << 32) + item_positions
        overlaps_previous_band = (
            diagonals & ((1 << self._band_bits) - 1)
        ) < self._overlap
        hits = np.sort(
            np.concatenate([hits, hits.compress(overlaps_previous_band) - (1 << 32)])
        )

        # Hits are sorted, so a band reaches threshold t for a passage if the first and last of t consecutive hits lie in it.
        last_hit_idx = np.arange(len(hits)) + self._needed[hits & 0xFFFFFFFF] - 1
        distances = hits.take(last_hit_idx, mode="clip") - hits
        dense_idx = np.flatnonzero(
            (distances <= self._rule.passage_chars - self._rule.q)
            & (last_hit_idx < len(hits))
        )
        bands = hits[dense_idx] >> 32
        positions = hits[dense_idx] & 0xFFFFFFFF
        first_passages = np.searchsorted(
            self._ends, positions + distances[dense_idx] + self._rule.q
        )
        n_passages = (
            np.searchsorted(self._starts, positions, "right") - first_passages
        ).clip(0)
        pairs = np.sort(
            (np.repeat(bands, n_passages) << 32)
            + concat_ranges(first_passages, n_passages)
        )
        pairs = pairs[np.diff(pairs, prepend=pairs[:1] - 1) != 0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _align(
        self, codes: np.ndarray, bands: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return `(passage, start, end, edits)` for the best alignment in each band, if within the edit budget.

        The banded edit distance is vectorized across all pairs, one matrix row at a time. Each cell stores its edit
        count times the band width, plus the diagonal on which its alignment started.
        """
        starts = self._starts[passages]
        lengths = self._ends[passages] - self._starts[passages]
        band_starts = (bands << self._band_bits) + starts
        edit_cost = self._width
        passage_codes = self._codes.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        text_codes = codes.take(
            band_starts + np.arange(lengths.max() + self._width)[:, None], mode="clip"
        )
        diagonals = np.arange(self._width, dtype=np.int32)[:, None]
        costs = final_costs = np.repeat(diagonals, len(bands), axis=1)
        for row, row_codes in enumerate(passage_codes):
            prev_costs = costs
            costs = costs + np.int32(edit_cost) * (
                text_codes[row : row + self._width] != row_codes
            )
            np.minimum(costs[:-1], prev_costs[1:] + edit_cost, out=costs[:-1])
            costs = (
                np.minimum.accumulate(costs - diagonals * edit_cost)
                + diagonals * edit_cost
            )
            final_costs = np.where(lengths == row + 1, costs, final_costs)
        edits, start_diagonals = np.divmod(final_costs.min(axis=0), edit_cost)
        alignments = (
            passages,
            band_starts + start_diagonals,
            band_starts + lengths + final_costs.argmin(axis=0),
            edits,
        )
        return tuple(
            values[edits <= self._rule.budget(lengths)] for values in alignments
        )
