"""Pseudonymize the access log with HMAC tokens while preserving every access decision.

A decision depends only on a key's root, its structure and whether its owner segment equals the caller. Tokenization
is deterministic, so it preserves all three. It does not hide how often a name occurs, or when.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.operators.access import authorize_requests
from keyward.operators.identities import get_known_identities
from keyward.policy import Policy

TOKEN_DIGITS = 32

# The block size of SHA-256 and the inner and outer pads of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def token(text: Column, secret: str) -> Column:
    """Return the truncated hex HMAC-SHA-256 of `text` keyed by `secret`, both UTF-8 encoded; null if `text` is null.

    The padded secret appears as a literal in the query plan, so Spark event logs are as sensitive as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in _HMAC_PADS
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.substring(F.sha2(F.concat(outer, inner_hash), 256), 1, TOKEN_DIGITS)


def masked_key(key: Column, policy: Policy, secret: str) -> Column:
    """Tokenize each segment of the key, except empty segments, dot segments and a leading rule root."""

    def mask_segment(segment: Column, index: Column) -> Column:
        is_root = (index == 0) & segment.isin([rule.root for rule in policy.rules])
        return F.when(is_root | segment.isin("", ".", ".."), segment).otherwise(
            token(segment, secret)
        )

    return F.array_join(F.transform(F.split(key, "/"), mask_segment), "/")


def mask_requests(
    requests: DataFrame, identities: DataFrame, policy: Policy, secret: str
) -> DataFrame:
    """Deduplicate requests, replace the caller and key with `identity_token` and `masked_key`, and add `allowed`."""
    deduplicated = requests.select(
        "request_id", "ts", "identity_id", "action", "object_key", "size_bytes"
    ).distinct()
    return authorize_requests(deduplicated, identities, policy).select(
        "request_id",
        "ts",
        token(F.col("identity_id"), secret).alias("identity_token"),
        "action",
        masked_key(F.col("object_key"), policy, secret).alias("masked_key"),
        "size_bytes",
        "allowed",
    )


def known_tokens(identities: DataFrame, secret: str) -> DataFrame:
    """Return only the `identity_token` of each known identity."""
    return get_known_identities(identities).select(
        token(F.col("identity_id"), secret).alias("identity_token")
    )


def find_decision_mismatches(
    masked_requests: DataFrame, tokens: DataFrame, policy: Policy
) -> DataFrame:
    """Re-authorize masked requests with `tokens` as the user directory and return the `request_id` of each mismatch."""
    renames = {
        "identity_token": "identity_id",
        "masked_key": "object_key",
        "allowed": "stated",
    }
    decisions = authorize_requests(
        masked_requests.withColumnsRenamed(renames),
        tokens.withColumnsRenamed(renames),
        policy,
    )
    return decisions.where(~F.col("allowed").eqNullSafe(F.col("stated"))).select(
        "request_id"
    )
