"""Array helpers for processing Arrow batches of text in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Approximate number of bytes a task processes at a time. Each row adds a fixed overhead to its
# text size, which also limits the number of rows per chunk.
CHUNK_BYTES = 4 << 20
ROW_BYTES = 1 << 10


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedArray:
    """Lists of numbers in one flat array; list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def shaped_like(cls, list_array: pa.Array, values: pa.Array) -> RaggedArray:
        """Group `values` by the list lengths of an Arrow list array; null lists count as empty."""
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(values.to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def substitute(self, lookup: RaggedArray) -> RaggedArray:
        """Flat-map each list, replacing every value `v` with the values of `lookup[v]`."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on ASCII whitespace and return each text's word indices and the vocabulary.

    Dictionary encoding lets per-word computations run once per distinct word.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return RaggedArray.shaped_like(words, encoded.indices), encoded.dictionary


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def _chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    return pairwise([*starts.tolist(), len(texts)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks that exceed `CHUNK_BYTES` by at most one row."""
    for batch in batches:
        for start, end in _chunk_bounds(batch[column]):
            yield batch[start:end]


def map_texts(
    text: Column, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `kernel`, which returns one value per text, to bounded chunks of a text column."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[start:end]) for start, end in _chunk_bounds(texts)]
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in a filter on its result.
    return apply_in_chunks.asNondeterministic()(text)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_class(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object with its class definition; each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
