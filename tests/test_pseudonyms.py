"""Tests that pseudonymization masks names and preserves access decisions. All accounts and secrets are fictitious."""

import hmac
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyward.operators.pseudonyms import token
from keyward.plans.access import pseudonymize_access_log
from tests.helpers import (
    at,
    to_multiset,
    make_identities,
    make_request,
    read_output,
    write_tables,
)

SECRET = "made up"
RULES = [(1, "open", False, ["read"], []), (2, "priv", True, [], ["read", "write"])]


def compute_expected_token(text, secret=SECRET):
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()[:32]


def test_tokens_match_standard_hmac_for_short_and_long_secrets(spark):
    texts = ["", " a", "A", "é", "é", "😀" * 100]
    secrets = ["s", "é" * 32, "x" * 65]
    texts_df = spark.createDataFrame(
        [(text,) for text in [None, *texts]], "text STRING"
    )
    tokens_df = texts_df.select(*(token(F.col("text"), secret) for secret in secrets))
    assert to_multiset(tokens_df) == to_multiset(
        [
            [None] * 3,
            *(
                [compute_expected_token(text, secret) for secret in secrets]
                for text in texts
            ),
        ]
    )
    with pytest.raises(ValueError):
        token(F.col("text"), "")


def test_masking_preserves_only_policy_roots_and_key_structure(
    spark, tmp_path, output_dir
):
    ann_token = compute_expected_token("ann")
    priv_token = compute_expected_token("priv")
    cases = [
        ("ann", "priv/ann/priv", ann_token, f"priv/{ann_token}/{priv_token}", True),
        ("ann", "open//", ann_token, "open//", True),
        ("ann", "open/../.", ann_token, "open/../.", False),
        ("ann", "/priv", ann_token, f"/{priv_token}", False),
        (
            "ann",
            "Open/...",
            ann_token,
            f"{compute_expected_token('Open')}/{compute_expected_token('...')}",
            False,
        ),
        ("", "open", compute_expected_token(""), "open", False),
        (None, None, None, None, False),
    ]
    requests = [
        make_request(request_id, 0, caller, "read", key)
        for request_id, (caller, key, *_) in enumerate(cases)
    ] * 2
    data_dir = write_tables(
        tmp_path,
        access_rules=RULES,
        identities=make_identities("ann", "ann", ""),
        requests=requests,
    )
    assert to_multiset(
        pseudonymize_access_log(spark, data_dir, output_dir, SECRET)
    ) == to_multiset(
        (request_id, at(0), caller, "read", key, None, allowed)
        for request_id, (*_, caller, key, allowed) in enumerate(cases)
    )
    assert read_output(spark, output_dir, "known_tokens").collect() == [(ann_token,)]
    assert read_output(spark, output_dir, "verified").collect() == [(7, 2)]
    assert {path.name for path in Path(output_dir).iterdir()} == {
        "masked_requests",
        "known_tokens",
        "verified",
    }


def test_verification_fails_when_masking_changes_a_decision(
    spark, tmp_path, output_dir
):
    token_collision_rules = [(1, compute_expected_token("closed"), False, ["read"], [])]
    requests = [make_request(1, 0, "ann", "read", "closed/a")]
    data_dir = write_tables(
        tmp_path,
        access_rules=token_collision_rules,
        identities=make_identities("ann"),
        requests=requests,
    )
    with pytest.raises(RuntimeError, match="request 1"):
        pseudonymize_access_log(spark, data_dir, output_dir, SECRET)
    assert not Path(output_dir, "verified").exists()
