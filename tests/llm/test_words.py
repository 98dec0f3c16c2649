"""Test the vectorized array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keyward.llm import words
from keyward.llm.ngram_counts import pack_ints, unique_with_inverse, unpack
from keyward.llm.optimize import minimize

TEXTS = st.lists(st.text("aB é1,.\n\t\v\u00a0灯", max_size=12), min_size=1, max_size=6)
TOKENIZER_CASES = [
    (words.WHITE_SPACE_BYTE_CLASSES, r"[^ \t-\r]+"),
    (words.LETTER_BYTE_CLASSES, r"[A-Za-z\x80-\uffff]+"),
    (words.WORD_PUNCTUATION_BYTE_CLASSES, r"[A-Za-z0-9\x80-\uffff]+|[,.]+"),
]


@settings(deadline=None)
@given(TEXTS, st.sampled_from(TOKENIZER_CASES))
def test_split_words_matches_regex(texts, tokenizer_case):
    actual = words.split_words(pa.array(["skipped", *texts])[1:], tokenizer_case[0])
    expected = [re.findall(tokenizer_case[1], text) for text in texts]
    assert actual.lengths.tolist() == list(map(len, expected))
    assert actual.distinct.take(actual.ids).to_pylist() == sum(expected, [])


def test_blocks_cover_all_texts_and_only_oversized_text_exceeds_limit():
    texts = pa.array(["a" * length for length in (10, 10, 500, 0, 0, 0, 0)])
    assert [(block.start, block.stop) for block in words.blocks(texts, 200)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(new_words):
        cache_misses.extend(new_words.to_pylist())
        return pa.array([len(word) for word in new_words.to_pylist()], pa.int64())

    cache = words.WordCache(pa.int64(), max_bytes=100)
    long_word = "d" * 99
    for batch in (["a", "bb"], ["bb", "ccc", "a"], [long_word], ["a", long_word]):
        assert cache.values_of(pa.array(batch), compute_lengths).to_pylist() == list(
            map(len, batch)
        )
    assert cache_misses == ["a", "bb", "ccc", long_word, long_word]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_ints_round_trips(values):
    assert (
        unpack(pack_ints(np.array(values, np.uint64))).view(np.uint64).tolist()
        == values
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1), min_size=1))
def test_unique_with_inverse_handles_hashes_differing_only_in_low_bits(values):
    distinct, inverse = unique_with_inverse(np.array(values, np.uint64))
    assert (distinct.tolist(), distinct[inverse].tolist()) == (
        sorted(set(values)),
        values,
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 10_000.0])
    solution = minimize(
        lambda x: ((scales * (x - 3) ** 2).sum(), 2 * scales * (x - 3)), np.zeros(3)
    )
    assert np.allclose(solution, 3)
