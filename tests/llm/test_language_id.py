"""Test the forward algorithm against brute-force segmentation, and language identification on unseen texts."""

import math
import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from keyward.llm import jobs, language_id
from keyward.llm.lattice import Lattice, PieceTrie
from keyward.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    BLANK_TEXTS,
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    collect_sorted,
    random_text,
    read_rows,
)

PIECES = sorted(
    {bytes([byte]) for byte in range(256)}
    | {b"ab", b"ba", b"aba", b"bb", b"abab", "é".encode(), b"aaaaa"}
)
WORDS = ["a", "abab", "babbaba", "aéb", "xyz", "aaaaaaa"]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    return [
        [n, *rest]
        for n, piece in enumerate(PIECES)
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 80, lang), lang, None, None)
        for n in range(20)
        for lang in SYLLABLES
    ]
    rows += [(1, "unlabelled", None, None, None), (2, "42", "digits", None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    return language_id.train_language_models(
        docs, language_id.read_pieces(resolve_tokenizer_path(jobs.PIECE_VOCABULARY))
    )


def test_likelihoods_sum_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2)
    actual = Lattice(PieceTrie(PIECES), pa.array(WORDS)).log_likelihoods(np.log(probs))
    expected = [
        [
            sum(math.prod(row[seg]) for seg in enumerate_segmentations(word.encode()))
            for word in WORDS
        ]
        for row in probs
    ]
    assert np.allclose(actual, np.log(expected))


def test_expected_counts_average_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    expected = np.zeros(len(PIECES))
    for word in WORDS:
        segmentations = enumerate_segmentations(word.encode())
        for seg in segmentations:
            np.add.at(
                expected,
                seg,
                math.prod(probs[seg])
                / sum(math.prod(probs[candidate]) for candidate in segmentations),
            )
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    posteriors = lattice.posteriors(np.log(probs)[lattice.pieces])
    assert np.allclose(np.bincount(lattice.pieces, posteriors, len(PIECES)), expected)


def test_trains_normalized_models_only_for_languages_with_words(models):
    assert models.languages == ["de", "en", "ru"]
    assert np.allclose(np.exp(models.log_probabilities).sum(axis=1), 1)


def test_prediction_uses_full_text_regardless_of_case_and_spacing(spark, models):
    rng = random.Random(3)
    mostly_german = f"{random_text(rng, 2_000, 'en')} {random_text(rng, 20_000, 'de')}"
    texts = [
        random_text(rng, 8, "ru").upper(),
        random_text(rng, 3_000, "en").replace(" ", ""),
        mostly_german,
        "1 + 1 = 2 🙂",
    ]
    predictions = collect_sorted(
        language_id.identify_languages(documents(spark, texts + BLANK_TEXTS), models)
    )
    assert [row.lang_pred for row in predictions] == [
        "ru",
        "en",
        "de",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in predictions] == pytest.approx([1, 1, 1, 0, 0, 0, 0])


def test_filter_drops_texts_without_letters_or_in_unseen_script(spark, models):
    docs = documents(
        spark,
        [
            random_text(random.Random(4), 20),
            "今天的天气很好我们一起去公园散步",
            "12",
            None,
        ],
    )
    assert language_id.filter_identified_languages(docs, models).collect() == docs.take(
        1
    )
    untrained_models = language_id.LanguageModels(
        [], models.pieces, np.zeros((0, len(models.pieces)))
    )
    assert collect_sorted(
        language_id.filter_identified_languages(docs, untrained_models)
    ) == docs.take(2)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in labels
    }
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.98
    )
