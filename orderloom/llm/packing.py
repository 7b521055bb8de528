"""Pack documents into training sequences, ordered by a space-filling curve.

Each document's hashed token counts are projected to a low-dimensional space, and its Hilbert index
in that space is used as the sort key. The sorted documents are concatenated into one token stream
and split at every multiple of the sequence length. As a result, similar documents share a context
window and only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    RaggedArray,
    as_bytes,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    broadcast_with_class,
)
from orderloom.llm.hilbert import hilbert_keys
from orderloom.llm.ordering import RunningTotals
from orderloom.llm.tokens import Encoder
from orderloom.sources.scratch import Scratch

SEQUENCE_LENGTH = 4096
SLOT_BITS = 10
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece within a sequence.

    Each document is encoded as its token ids followed by `end_id`, for a total of `doc_tokens`
    tokens, so a null or empty text yields only `end_id`. A piece contains `length` tokens beginning
    at `start`, stored as little-endian 32-bit `ids`, and is placed at `offset` in sequence
    `sequence_id`. All rows are packed, including duplicates. Ties on the Hilbert index are broken
    by document id. The tokenizer file is read once on the driver, so executors do not need a copy.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path)
    # Store and shuffle token ids using the narrowest dtype that fits the vocabulary.
    storage_dtype = np.dtype(
        "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    )
    doc_id_ddl = f"doc_id {docs.select('doc_id').dtypes[0][1]}"
    encoded_df = docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(
        partial(
            _encode,
            encoder=broadcast_with_class(spark, encoder),
            end_id=end_id,
            stored=storage_dtype,
        ),
        f"{doc_id_ddl}, curve_key long, doc_tokens long, ids binary",
    )
    # `copy` is a tiebreaker that is stable once written and lets identical rows span multiple ranges.
    materialized = Scratch(spark, "tokens").save(
        encoded_df.withColumn("copy", F.monotonically_increasing_id()),
        tokens=F.sum("doc_tokens"),
    )
    running_totals = RunningTotals(
        materialized.rows,
        ("curve_key", "doc_id", "copy"),
        {"tokens_before": F.col("doc_tokens")},
        (materialized.measures["tokens"] or 0) * storage_dtype.itemsize,
    )
    split_batches = partial(
        _split_into_pieces, sequence_length=sequence_length, stored=storage_dtype
    )
    return running_totals.add_to(materialized.rows).mapInArrow(
        split_batches, f"{doc_id_ddl}, {_PIECE_SCHEMA}"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the `ids` of each `sequence_id` and list its piece offsets in `boundaries`.

    Short sequences are padded with `pad_id` unless their length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        sequence_length
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("boundaries"),
        F.rpad(
            ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


def curve_keys(documents: RaggedArray) -> np.ndarray:
    """Compute the Hilbert index of each token list, based only on its token counts."""
    buckets = (documents.values * np.uint32(0x9E3779B1)) >> (32 - SLOT_BITS)
    flat_indices = documents.owners << SLOT_BITS | buckets
    counts = np.bincount(flat_indices, minlength=len(documents) << SLOT_BITS).reshape(
        len(documents), -1
    )
    vectors = np.sqrt(counts / np.maximum(documents.lengths, 1)[:, None])
    projection = np.random.default_rng(0).standard_normal(
        (1 << SLOT_BITS, CURVE_DIMENSIONS)
    )
    # Centre the projection to remove the component all count vectors share by being non-negative.
    points = vectors @ (projection - projection.mean(axis=0))
    # The logistic function spreads the roughly normal coordinates evenly over the grid.
    return hilbert_keys(
        ((1 << CURVE_BITS) - 1) / (1 + np.exp(-1.7 * points)), CURVE_BITS
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _encode(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast[Encoder],
    end_id: int,
    stored: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        tokens = encoder.value.encode(batch["text"])
        ids = np.insert(tokens.values.astype(stored), tokens.offsets[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": curve_keys(tokens),
                "doc_tokens": tokens.lengths + 1,
                "ids": _to_binary_array(ids, lengths_to_offsets(tokens.lengths + 1)),
            }
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], sequence_length: int, stored: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "ids"):
        doc_starts = batch["tokens_before"].to_numpy()
        doc_lengths = batch["doc_tokens"].to_numpy()
        first_sequence_ids = doc_starts // sequence_length
        piece_counts = (
            (doc_starts + doc_lengths - 1) // sequence_length - first_sequence_ids + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
        piece_starts = np.maximum(
            sequence_ids * sequence_length, doc_starts[doc_indices]
        )
        piece_ends = np.minimum(
            (sequence_ids + 1) * sequence_length,
            (doc_starts + doc_lengths)[doc_indices],
        )
        ids = np.frombuffer(b"".join(as_bytes(batch["ids"])), stored).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_ends - piece_starts,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": _to_binary_array(
                    ids, lengths_to_offsets(piece_ends - piece_starts)
                ),
            }
        )
