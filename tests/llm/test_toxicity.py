"""Test that the toxicity model flags toxic texts and not benign ones, including texts unseen in training."""

import random
import string
import zlib
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pytest

from keyward.llm import jobs, toxicity
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    collect_sorted,
    random_text,
    read_rows,
    write_corpus,
)

# Synthetic insults, and a benign word that contains one of them as a substring.
INSULTS = ["blorgwit", "snivvle", "grummox"]
LOOK_ALIKE = "snivvleton"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    benign = [
        f"{random_text(rng, 40)} {LOOK_ALIKE * (n % 9 == 0)} {random_text(rng, rng.randrange(400))}"
        for n in range(240)
    ]
    toxic = [
        f"{random_text(rng, 40)} {rng.choice(INSULTS)} {random_text(rng, rng.randrange(400))}"
        for _ in range(60)
    ]
    docs = documents(spark, benign + toxic)
    return toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 240) AS toxic")
    )


def test_windows_contain_every_word_exactly_once():
    windows, counts = toxicity.split_into_windows(
        pa.array(["A b, c d e f g h É j", "", "k"])
    )
    assert counts.tolist() == [2, 0, 1]
    assert [b" ".join(window.split(b"  ")[1:-1]).decode() for window in windows] == [
        "a b c d e",
        "f g h é j",
        "k",
    ]


def test_only_insults_compress_better_with_toxic_dictionary(model):
    windows, _ = toxicity.split_into_windows(
        pa.array([f"on the {word} and" for word in (*INSULTS, LOOK_ALIKE, "nothing")])
    )
    assert (model.dictionaries.gains(windows) > 0).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_detects_insults_regardless_of_position_and_case(spark, model):
    long_text = random_text(random.Random(10), 5_000)
    texts = [
        f"{long_text} BLORGWIT!! {random_text(random.Random(1), 20)} grummox",
        "grummox",
        long_text,
        *BLANK_TEXTS,
    ]
    scores = [
        row.score
        for row in collect_sorted(
            toxicity.score_toxicity(documents(spark, texts), model)
        )
    ]
    assert [score >= 0.3 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert all(0 <= score <= 1 for score in scores)


def test_learns_stem_from_words_that_each_occur_once(spark):
    rng = random.Random(20)
    docs = documents(
        spark,
        [
            f"{random_text(rng, 30)} {f'zarg{chr(97 + n)}x' * (n < 20)}"
            for n in range(200)
        ],
    )
    trained_model = toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 20) AS toxic")
    )
    assert (
        toxicity.score_toxicity(
            documents(spark, [f"{random_text(rng, 30)} zargling"]), trained_model
        )
        .first()
        .score
        > 0.3
    )


def test_training_deduplicates_heavily_repeated_toxic_text(spark):
    rng = random.Random(21)
    benign = [random_text(rng, 60) for _ in range(240)]
    toxic = [
        f"{random_text(rng, 30)} {INSULTS[n % 3]} {random_text(rng, 30)}"
        for n in range(60)
    ]
    duplicated_text = f"{random_text(rng, 400)} {INSULTS[0]}"

    def train(n_copies):
        docs = documents(spark, benign + toxic + [duplicated_text] * n_copies)
        return toxicity.train_toxicity_model(
            docs, docs.selectExpr("doc_id", "int(doc_id >= 240) AS toxic"), 301
        )

    baseline_model = train(1)
    duplicates_model = train(150)
    assert duplicates_model.dictionaries == baseline_model.dictionaries
    assert duplicates_model.calibration.tolist() == baseline_model.calibration.tolist()
    unseen_df = documents(
        spark, [f"{random_text(rng, 60)} {word}" for word in (*INSULTS, "")]
    )
    assert [
        row.score >= 0.3
        for row in collect_sorted(toxicity.score_toxicity(unseen_df, duplicates_model))
    ] == [True, True, True, False]


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    rng = random.Random(25)
    toxic = [f"{random_text(rng, 60)} {INSULTS[n % 3]}" for n in range(60)]
    benign_text = random_text(rng, 400)
    near_duplicates = [
        f"{benign_text} {INSULTS[0]} {random_text(rng, 3)}" for _ in range(150)
    ]
    docs = documents(
        spark, [random_text(rng, 60) for _ in range(240)] + toxic + near_duplicates
    )
    trained_model = toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 240) AS toxic")
    )
    unseen_df = documents(
        spark, [*(f"{random_text(rng, 60)} {word}" for word in INSULTS), benign_text]
    )
    assert [
        row.score >= 0.3
        for row in collect_sorted(toxicity.score_toxicity(unseen_df, trained_model))
    ] == [True, True, True, False]


def test_learns_all_insults_that_always_co_occur(spark):
    # The insults are synthetic.
    rng = random.Random(22)
    insults = [*INSULTS, "quaffjig", "plimzok", "vuxxamp", "kribbalf"]
    docs = documents(
        spark,
        [f"{random_text(rng, 30)} {' '.join(insults) * (n < 20)}" for n in range(200)],
    )
    trained_model = toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 20) AS toxic")
    )
    windows, _ = toxicity.split_into_windows(
        pa.array([f"on the {word} and" for word in insults])
    )
    assert trained_model.dictionaries.gains(windows).all()


def random_words(rng, n_words):
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(n_words)]


def test_large_toxic_vocabulary_retains_every_word_and_stem(spark):
    rng = random.Random(23)
    insults = random_words(rng, 2_100)
    toxic = [
        f"{' '.join(rng.sample(insults, 700))} zarg{suffix}"
        for suffix in random_words(rng, 100)
    ]
    docs = documents(spark, toxic + [random_text(rng, 1_000) for _ in range(400)])
    trained_model = toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 100) AS toxic")
    )
    windows, _ = toxicity.split_into_windows(
        pa.array([f"on the {word} and" for word in ("zargling", *insults)])
    )
    assert trained_model.dictionaries.gains(windows).all()


def test_first_entries_of_large_dictionary_still_match():
    insults = random_words(random.Random(24), 50_000)
    dictionaries = toxicity.CompressionDictionaries(
        "\1".join(f"  {word}  " for word in insults).encode(), b""
    )
    windows, _ = toxicity.split_into_windows(
        pa.array([f"on the {word} and" for word in insults[:200]])
    )
    assert dictionaries.gains(windows).all()


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = documents(spark, ["fine", "grummox"])
    benign_only_model = toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "0 AS toxic")
    )
    assert [
        row.score for row in toxicity.score_toxicity(docs, benign_only_model).collect()
    ] == [0, 0]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out_rows = [
        row
        for row in jobs.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert fmean(row.predicted for row in held_out_rows if labels[row.doc_id]) > 0.85
    assert (
        fmean(row.predicted for row in held_out_rows if not labels[row.doc_id]) < 0.025
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    docs, labels = (
        [tuple(row.values()) for row in read_rows(sample_dir, name)]
        for name in ("documents", "labels")
    )
    flipped_labels = [
        (n, quality, 1 - toxic if zlib.crc32(b"%d" % n) % 4 == 2 else toxic)
        for n, quality, toxic in labels
    ]
    data_dirs = sample_dir, write_corpus(tmp_path, docs, flipped_labels)
    before, after = (
        collect_sorted(jobs.toxicity_scores(spark, data_dir)) for data_dir in data_dirs
    )
    assert before == after
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in after
    )
