"""Tests for lossless token ID round trips in sequence packing and Hilbert curve ordering."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import packing, queries, tokens
from orderloom.llm.hilbert import hilbert_keys
from orderloom.llm.tables import tokenizer_path
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)


def compute_reference_token_ids(texts, path=None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path or tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_pieces_are_contiguous(pieces, sequence_length):
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokens.Encoder(path)
    texts = [text for _, text in make_edge_case_documents()]
    for batch in (texts[7:], texts, [None], texts[:4]):
        encoded = encoder.encode(pa.array(batch, pa.string()))
        assert [
            encoded[i].tolist() for i in range(len(batch))
        ] == compute_reference_token_ids(batch, path)


def test_sample_pieces_contain_every_token_exactly_once(spark, sample):
    doc_ids, texts = zip(*read_rows(sample))
    tokens_by_doc = {
        doc_id: [*token_ids, 2]
        for doc_id, token_ids in zip(doc_ids, compute_reference_token_ids(texts))
    }
    pieces = (
        queries.packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    )
    assert_pieces_are_contiguous(pieces, 4096)
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in pieces:
        expected = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_and_heavily_duplicated_rows_round_trip_through_sequences(spark):
    rows = make_edge_case_documents() + [(77, "the same row")] * 200
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    packed_df = packing.pack_documents(
        docs_df, tokenizer_path(), end_id=70_000, sequence_length=1000
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert_pieces_are_contiguous(pieces, 1000)
    sequences = (
        packing.assemble_sequences(packed_df, 5, 1000).orderBy("sequence_id").collect()
    )
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    restored = [
        (
            piece.doc_id,
            *token_stream[piece.sequence_id * 1000 + piece.offset :][
                : piece.doc_tokens
            ],
        )
        for piece in pieces
        if piece.start == 0
    ]
    expected = zip(rows, compute_reference_token_ids(text for _, text in rows))
    assert count_row_occurrences(restored) == count_row_occurrences(
        (doc_id, *token_ids, 70_000) for (doc_id, _), token_ids in expected
    )
    assert len(token_stream) == 1000 * len(sequences)
    assert set(token_stream[sum(piece.length for piece in pieces) :]) == {5}


def test_documents_on_same_topic_are_packed_together(spark):
    rng = np.random.default_rng(0)
    topics = [
        "river boat fish water net",
        "court judge law trial case",
        "oven salt bread egg pan",
    ]
    rows = [(n, " ".join(rng.choice(topics[n % 3].split(), 200))) for n in range(150)]
    first_pieces_df = packing.pack_documents(
        make_dataframe(spark, rows), tokenizer_path(), 2
    ).filter("start = 0")
    topic_order = [
        row.doc_id % 3
        for row in first_pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(previous != current for previous, current in pairwise(topic_order)) <= 10
