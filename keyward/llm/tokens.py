"""Encode blocks of texts as token ids using a `tokenizers` definition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyward.llm.words import (
    WHITE_SPACE_BYTE_CLASSES,
    WordCache,
    blocks,
    lengths_to_offsets,
    split_words,
)

_WORD_BLOCK_BYTES = 32 << 10
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_PLAIN_WORD_REGEX = f"^[{_LATIN_LETTERS}]+[[:punct:]]*$"
_PROBE_TEXT = "It's ONE  line,\nand\tthen (another) 12 34.\r\n\nThe Été!! end' "


class BlockTokenizer:
    """Batch encoder that produces the wrapped tokenizer's ids, without special tokens, truncation or padding.

    Many tokenizers discard whitespace, ignore case and split punctuation from words. For these, each distinct word
    is encoded once and cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(pa.list_(pa.uint32()))
        self._works_by_word = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._encode(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if self._works_by_word:
            return self._encode_by_word(texts)
        ids_by_text = [
            np.array(self._encode(text), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(ids_by_text), np.array([len(ids) for ids in ids_by_text])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITE_SPACE_BYTE_CLASSES)
        word_parts = pa.concat_arrays(
            _split_trailing_punctuation(words.distinct)
        ).dictionary_encode()
        interleaved_indices = word_parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids_by_part = self._cache.values_of(
            word_parts.dictionary, self._encode_words
        ).take(interleaved_indices)
        ids_by_word = pa.ListArray.from_arrays(
            ids_by_part.offsets[::2], ids_by_part.values
        ).take(words.ids)
        return ids_by_word.values.to_numpy(), np.diff(
            ids_by_word.offsets.to_numpy()[lengths_to_offsets(words.lengths)]
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.uint32()))]
        for block in blocks(words, _WORD_BLOCK_BYTES):
            block_words = words[block].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                block_words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = lengths_to_offsets(
                np.bincount(
                    np.array(encoding.word_ids, int), minlength=len(block_words)
                )
            )
            encoded.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
                )
            )
        return pa.concat_arrays(encoded)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split plain words into lowercase letters and trailing punctuation. Other words are kept with an empty suffix."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_REGEX)
    stems = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    return [pc.if_else(is_plain, stems, words), pc.if_else(is_plain, suffixes, "")]
