"""Test that sequence packing preserves every document's tokens and matches naive best-fit decreasing."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyward.llm import jobs, packing
from keyward.llm.tables import resolve_tokenizer_path
from keyward.llm.tokens import BlockTokenizer
from tests.brute_force import group_by
from tests.helpers import to_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


def encode(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def assert_gapless(pieces, window):
    for sequence in group_by(pieces, lambda piece: piece.sequence_id).values():
        ends = np.cumsum(
            [piece.length for piece in sorted(sequence, key=lambda piece: piece.offset)]
        )
        assert sorted(piece.offset for piece in sequence) == [0, *ends[:-1]]
        assert ends[-1] <= window


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    window, lengths = case
    expected = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (load for load in expected if load + length <= window), default=None
        )
        expected.append(
            length + (expected.pop(expected.index(best_fit)) if best_fit else 0)
        )
    bin_loads = {}
    for (bin_id, offset), length in sorted(
        zip(packing.best_fit_decreasing(lengths, window), lengths)
    ):
        assert offset == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + length
    assert sorted(bin_loads.values()) == sorted(expected)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_block_tokenizer_matches_reference_tokenizer(name):
    rng = random.Random(6)
    parts = [
        *"aAsStTéÉßÿİΣ灯1.,'!<|> \n\u00a0\u0301\u0338",
        "'re",
        "<|endoftext|>",
        "ENDOFTEXT",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(parts, k=9)) for _ in range(3_000)
    ]
    ids, lengths = BlockTokenizer(
        Tokenizer.from_file(resolve_tokenizer_path(name)).to_str()
    ).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == encode(
        resolve_tokenizer_path(name), texts
    )


def test_documents_round_trip_across_groups_regardless_of_input_order(
    spark, tokenizer_path
):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(random_text(rng, rng.randrange(90)) for _ in range(150)),
    ]
    docs = documents(spark, texts)
    packed, repacked = (
        packing.pack_documents(
            df, tokenizer_path, end_id=2, window=64, group_bytes=10_000
        ).collect()
        for df in (docs, docs.orderBy("text").repartition(3))
    )
    assert to_multiset(packed) == to_multiset(repacked)
    assert_gapless(packed, 64)
    by_doc = group_by(
        sorted(packed, key=lambda piece: piece.start), lambda piece: piece.doc_id
    )
    for doc_id, ids in enumerate(encode(tokenizer_path, texts)):
        assert [
            token for piece in by_doc[doc_id] for token in decode_token_ids(piece)
        ] == [*ids, 2]
        assert [(piece.start, piece.doc_tokens) for piece in by_doc[doc_id]] == [
            (start, len(ids) + 1) for start in range(0, len(ids) + 1, 64)
        ]


def test_duplicate_rows_are_all_packed_without_group_skew(spark, tokenizer_path):
    docs = spark.createDataFrame(
        [(None, "same", None, None, None)] * 600, DOCUMENTS_SCHEMA
    )
    pieces = packing.pack_documents(
        docs, tokenizer_path, end_id=2, window=64, group_bytes=4_000
    ).collect()
    assert len(pieces) == 600
    assert (
        max(map(len, group_by(pieces, lambda piece: piece.sequence_id >> 32).values()))
        < 120
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer_path):
    ((a,),) = encode(tokenizer_path, ["a"])
    pieces = packing.pack_documents(
        documents(spark, ["a a a", "a a", "a a", ""]),
        tokenizer_path,
        end_id=2,
        window=5,
    )
    sequences = packing.assemble_sequences(pieces, pad_id=9, window=5).collect()
    assert to_multiset(
        (row.boundaries, decode_token_ids(row)) for row in sequences
    ) == to_multiset(
        [([0, 4], [a, a, a, 2, 2]), ([0], [a, a, 2, 9, 9]), ([0], [a, a, 2, 9, 9])]
    )
    assert decode_token_ids(
        packing.assemble_sequences(
            pieces.where("length = 4"), pad_id=9, window=5
        ).first()
    ) == [a, a, a, 2]


def test_sample_documents_pack_into_near_minimal_window_count(
    spark, sample_dir, tokenizer_path
):
    rows = read_rows(sample_dir, "documents")
    ids_by_doc = {
        row["doc_id"]: [*ids, 2]
        for row, ids in zip(rows, encode(tokenizer_path, [row["text"] for row in rows]))
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert to_multiset(
        (piece.doc_id, piece.start, piece.ids_crc32) for piece in pieces
    ) == to_multiset(
        (doc_id, start, zlib.crc32(np.array(ids[start : start + 4096], "<u4")))
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    )
    assert_gapless(pieces, 4096)
    assert (
        len({piece.sequence_id for piece in pieces})
        <= math.ceil(sum(map(len, ids_by_doc.values())) / 4096) + 1
    )
