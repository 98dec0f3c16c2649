"""Test that rule-based counts are exact and that both quality models classify unseen documents correctly."""

import math
import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from keyward.llm import jobs, ordinal_quality, quality_rules
from keyward.llm.rows import sample_labelled_docs
from keyward.llm.tables import read_corpus_table
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    read_rows,
)


def counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    ngram_counts = Counter(
        tuple(words[start : start + 5]) for start in range(len(words) - 4)
    )
    repeated_positions = {
        i + n
        for i in range(len(words) - 4)
        if ngram_counts[tuple(words[i : i + 5])] > 1
        for n in range(5)
    }
    n_dup_lines = sum(
        bool(re.search(r"[^ \t-\r]", line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_and_thresholds_at_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(45)]
    boundary_cases = [
        distinct_words[:9],
        distinct_words[:10],
        distinct_words + distinct_words[:5],
        distinct_words[1:] + distinct_words[1:6],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a a a a a",
        "x\n\nx\n \n \nx\r\nX\nx",
        "<#*$%&|>@",
    ]
    rows = collect_sorted(
        quality_rules.apply_quality_rules(documents(spark, texts), np.zeros(16))
    )
    assert [
        tuple(row[name] for name in quality_rules.COUNT_COLUMNS) for row in rows
    ] == [counts(t or "") for t in texts]
    assert [row.base_failed for row in rows[:7]] == [
        True,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert all(row.kept != row.base_failed for row in rows)


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    def ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    texts = ["the cat sat, the end", "the dog sat", "buy!! buy!! the now!!"]
    n_buckets = 1 << 16
    docs = documents(spark, texts)
    ratios = quality_rules.fit_log_ratios(
        docs, docs.where("doc_id < 2"), n_buckets, smoothing=1
    )
    target, raw = (
        Counter(ngram for text in subset for ngram in ngrams(text))
        for subset in (texts[:2], texts)
    )
    scale = raw.total() / target.total()

    def log_ratio(ngram):
        raw_prob = (raw[ngram] + scale) / (raw.total() + scale * n_buckets)
        return math.log((target[ngram] + 1) / (target.total() + n_buckets) / raw_prob)

    rows = collect_sorted(quality_rules.apply_quality_rules(docs, ratios))
    assert [row.log_ratio for row in rows] == pytest.approx(
        [fmean(map(log_ratio, ngrams(text))) for text in texts]
    )


def test_quality_verdicts_on_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    assert {doc_id: tuple(row[1:6]) for doc_id, row in rows_by_id.items()} == {
        n: counts(text) for n, text in texts.items()
    }
    labelled_rows = [
        (row["quality"], rows_by_id[row["doc_id"]])
        for row in read_rows(sample_dir, "labels")
    ]
    assert (
        fmean(
            row.kept
            for is_good, row in labelled_rows
            if is_good and not row.base_failed
        )
        > 0.99
    )
    assert (
        fmean(
            row.kept
            for is_good, row in labelled_rows
            if not is_good and not row.base_failed
        )
        < 0.15
    )


def test_ordinal_model_selects_good_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    ratings = ordinal_quality.ratings_from_labels(labels.where("doc_id % 3 > 0"))
    model = ordinal_quality.train_ordinal_model(docs, ratings)
    held_out_df = ordinal_quality.grade_documents(docs, model, min_grade=1).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    predictions = held_out_df.select("quality", "kept").collect()
    assert fmean(is_kept for is_good, is_kept in predictions if is_good) > 0.97
    assert fmean(is_kept for is_good, is_kept in predictions if not is_good) < 0.2


def test_ordinal_model_learns_order_of_five_grades(spark):
    rng = random.Random(5)
    grades = [1, 2, 3, 5, 8] * 60
    levels = {grade: level for level, grade in enumerate(grades[:5])}
    docs = documents(
        spark,
        [f"{random_text(rng, 30)}{' fine' * 3 ** levels[grade]}" for grade in grades]
        + BLANK_TEXTS,
    )
    ratings = spark.createDataFrame(
        [*enumerate(grades[:200]), (250, None), (None, 1)], "doc_id BIGINT, grade INT"
    )
    model = ordinal_quality.train_ordinal_model(docs, ratings)
    assert model.grades.tolist() == [1, 2, 3, 5, 8]
    assert (np.diff(model.thresholds) > 0).all()
    rows = collect_sorted(ordinal_quality.grade_documents(docs, model, min_grade=3))
    means = [
        fmean(row.expected_grade for row in rows[200 + level : 300 : 5])
        for level in range(5)
    ]
    assert means == sorted(means) and means[0] < 2.5 and means[-1] > 5
    assert fmean(row.kept == (grades[row.doc_id] >= 3) for row in rows[200:300]) > 0.75
    assert {
        (row.expected_grade, row.tail_probability, row.kept) for row in rows[300:]
    } == {(1, 0, False)}


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (None, None, True)), ([(0, 4)], (4, 1, True))]
)
def test_ordinal_model_with_fewer_than_two_grades(spark, grades, expected):
    docs = documents(spark, ["some words"])
    model = ordinal_quality.train_ordinal_model(
        docs, spark.createDataFrame(grades, "doc_id BIGINT, grade INT")
    )
    assert (
        ordinal_quality.grade_documents(docs, model, min_grade=1).first()[-3:]
        == expected
    )


@pytest.mark.parametrize(
    ("max_docs", "max_bytes", "n_sampled"),
    [(500, 10_000, 200), (30, 10_000, 30), (30, 125, 12)],
)
def test_training_sample_respects_document_and_byte_limits(
    spark, max_docs, max_bytes, n_sampled
):
    docs = documents(spark, ["ten  bytes"] * 200)
    labels = docs.selectExpr("doc_id", "1 AS good")
    assert (
        sample_labelled_docs(
            docs.union(docs), labels.union(labels), "good", max_docs, max_bytes
        ).count()
        == n_sampled
    )
