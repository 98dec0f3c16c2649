"""Test SimHash near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from keyward.llm import bk_tree, jobs, simhash
from tests.helpers import to_multiset, session_settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    read_rows,
)


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hash_bits)
        ),
        2,
    )


def reference_components(values, edges):
    """Map each value to the smallest value in its connected component."""
    components = {value: {value} for value in values}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {value: min(members) for value, members in components.items()}


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(n):
    """Generate fingerprints by random walks of a few bit flips, concentrated in one block to skew the shards."""
    rng, values = random.Random(1), {0, -1}
    while len(values) < n:
        value = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 4)):
            value ^= 1 << rng.randrange(rng.choice([20, 63]))
        values.add(value)
    return sorted(values)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    nodes = np.array(make_clustered_fingerprints(300))
    probes, matches = bk_tree.BkTree(nodes, *bk_tree.build_tree_arrays(nodes)).within(
        nodes, radius
    )
    assert Counter(zip(nodes[probes].tolist(), nodes[matches].tolist())) == Counter(
        find_pairs_within_radius(nodes.tolist(), radius)
    )


def test_bk_tree_siblings_have_distinct_distances_to_parent():
    parents, distances = bk_tree.build_tree_arrays(
        np.array(make_clustered_fingerprints(300))
    )
    assert len(set(zip(parents, distances))) == 300


@pytest.mark.parametrize(("radius", "tree_nodes"), [(2, 32_768), (2, 60), (3, 200)])
def test_components_match_brute_force_regardless_of_sharding(spark, radius, tree_nodes):
    values = make_clustered_fingerprints(900)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint BIGINT"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, radius, tree_nodes
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = reference_components(
        fingerprints.values(), find_pairs_within_radius(set(fingerprints.values()), 2)
    )
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(jobs.simhash_groups(spark, sample_dir)) == to_multiset(expected)


def test_handles_short_blank_and_edge_case_texts(spark):
    rows = collect_sorted(
        simhash.find_near_duplicate_groups(
            documents(spark, [*EDGE_CASE_TEXTS, "two words", "a b c d"])
        )
    )
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(fingerprint, [*EDGE_CASE_TEXTS, "two words", "a b c d"])
    )
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 4, 9]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(
    spark, broadcast_bytes
):
    a, b, c, d = (random_text(random.Random(seed), 40) for seed in range(4))
    pairs = [
        *[(5, a)] * 3,
        (None, a),
        (9, a.upper()),
        (5, b),
        (None, c),
        (None, c),
        (9, d),
        (2, None),
        (1, ""),
    ]
    docs = spark.createDataFrame(
        [(*pair, None, None, None) for pair in pairs], DOCUMENTS_SCHEMA
    )
    with session_settings(spark, {"spark.keyward.broadcastBytes": broadcast_bytes}):
        deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(5, a), (5, b), (None, c), (9, d), (1, "")]
    )
