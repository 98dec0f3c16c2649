"""Test the distributed language model against an in-memory n-gram reference model."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from keyward.llm import interpolation, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, read_rows

START, END = 0, 1


def tokenize(text):
    return [
        *re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        END,
    ]


def extract_trigrams(text):
    padded = [START, START, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceModel:
    def __init__(self, texts, n_types):
        self.counts = Counter(
            gram[skip:]
            for text in texts
            for gram in extract_trigrams(text)
            for skip in range(3)
        )
        self.contexts = Counter(gram[:-1] for gram in self.counts.elements())
        self.n_types = n_types

    def estimate(self, trigram, level):
        gram = trigram[2 - level :]
        return (
            self.counts[gram] / max(self.contexts[gram[:-1]], 1),
            self.contexts[gram[:-1]].bit_length(),
        )

    def probability(self, trigram, weights):
        prob = 1 / (self.n_types + 1)
        for level, bucket_weights in enumerate(weights):
            estimate, bucket = self.estimate(trigram, level)
            prob = (
                bucket_weights[bucket] * estimate + (1 - bucket_weights[bucket]) * prob
            )
        return prob


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    phrases = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(3))
        for _ in range(120)
    ]
    return EDGE_CASE_TEXTS * 2 + [
        " ".join(rng.choices(phrases, k=rng.randrange(12))) + f" u{n % 300}"
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def training(texts):
    return [text for doc_id, text in enumerate(texts) if doc_id % 5]


@pytest.fixture(scope="module")
def scored(spark, texts):
    return score(spark, texts)


def score(spark, texts, **kwargs):
    docs = documents(spark, texts)
    is_training = F.col("doc_id") % 5 > 0
    scores, mixture = interpolation.score_texts(
        docs, is_training, deleted_one_in=4, block_bytes=1_500, **kwargs
    )
    return collect_sorted(scores), mixture


def test_scores_are_independent_of_fan_out(spark, texts, scored):
    assert score(spark, texts, fan_out=3)[0] == scored[0]


def test_scores_match_reference_model(texts, training, scored):
    rows, mixture = scored
    unigrams = Counter(token for text in training for token in tokenize(text))
    model = ReferenceModel(training, len(unigrams))
    assert (mixture.n_docs, mixture.n_tokens, mixture.n_types) == (
        len(training),
        unigrams.total(),
        len(unigrams),
    )
    for row, text in zip(rows, texts, strict=True):
        base_score = sum(
            math.log10((unigrams[token] + 1) / (unigrams.total() + len(unigrams) + 1))
            for token in tokenize(text)
        )
        interpolated_score = sum(
            math.log10(model.probability(gram, mixture.weights))
            for gram in extract_trigrams(text)
        )
        n_known = sum(token in unigrams for token in tokenize(text))
        assert row[2:] == pytest.approx(
            (len(tokenize(text)), n_known, base_score, interpolated_score)
        )


def test_probabilities_sum_to_one_per_context(training, scored):
    mixture = scored[1]
    model = ReferenceModel(training, mixture.n_types)
    vocabulary = {token for text in training for token in tokenize(text)}
    for context in ((START, START), ("w1", "w1"), ("never", "w2"), ("never", "seen")):
        probs = (
            model.probability((*context, word), mixture.weights)
            for word in (*vocabulary, "unknown")
        )
        assert sum(probs) == pytest.approx(1)


def test_weights_are_em_fixed_point_on_deleted_split(training, scored):
    mixture = scored[1]
    is_deleted = lambda text: xxhash.xxh64_intdigest((text or "").encode(), 42) % 4 == 0
    retained_model = ReferenceModel(
        [text for text in training if not is_deleted(text)], mixture.n_types
    )
    for level, weights in enumerate(mixture.weights):
        posteriors = defaultdict(list)
        for gram in (
            gram
            for text in filter(is_deleted, training)
            for gram in extract_trigrams(text)
        ):
            estimate, bucket = retained_model.estimate(gram, level)
            posteriors[bucket].append(
                weights[bucket]
                * estimate
                / retained_model.probability(gram, mixture.weights[: level + 1])
            )
        for bucket in posteriors.keys() - {0}:
            assert weights[bucket] == pytest.approx(
                (sum(posteriors[bucket]) + 0.5) / (len(posteriors[bucket]) + 1),
                abs=0.003,
            )


def test_scores_are_zero_without_training_data(spark):
    scores, _ = interpolation.score_texts(
        documents(spark, ["a b", None]), F.lit(False), order=1
    )
    assert [tuple(row) for row in collect_sorted(scores)] == [
        (0, False, 3, 0, 0, 0),
        (1, False, 1, 0, 0, 0),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = jobs.language_model_scores(spark, sample_dir).collect()
    token_counts = {
        row["doc_id"]: len(tokenize(row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in token_counts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    assert {row.doc_id: (row.held_out, row.n_tokens) for row in rows} == {
        n: (n in held_out, token_counts[n]) for n in token_counts
    }
    assert {row.train_tokens for row in rows} == {
        sum(token_counts[doc_id] for doc_id in token_counts.keys() - held_out)
    }
    assert sum(row.score for row in rows if row.held_out) > 0.95 * sum(
        row.base_score for row in rows if row.held_out
    )
