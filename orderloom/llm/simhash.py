"""Near-duplicate detection using SimHash and pivot-based filtering.

Each distinct fingerprint gets a vector of Hamming distances to 64 pivot fingerprints. By the
triangle inequality, the largest element-wise difference between two vectors is a lower bound on
the distance between their fingerprints. Pairs whose bound exceeds the radius are pruned, and the
remaining candidates are verified by exact Hamming distance.

Pivot distances concentrate around 32, which makes them unsuitable as partition keys. Instead,
fingerprints are replicated into small cells (buckets) so that every pair within the radius shares
at least one cell. Neither step introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import as_bytes, map_texts, run_starts
from orderloom.llm.rows import ROW_KEY, join_findings, row_key, row_struct
from orderloom.operators.graph import connected_components
from orderloom.operators.shaping import union_by_name
from orderloom.operators.skew import lookup_join
from orderloom.sources.scratch import Scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
CELL_SIZE = 512

# The 64 Walsh codewords. They are orthogonal, so the distance vectors of two fingerprints at
# Hamming distance d differ by at least sqrt(d) in some coordinate.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(64))
        for row in range(64)
    ],
    np.uint64,
)

_CELL_KEY = ("mask", "bits")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, or null if all its ids are null. Texts without
    words have fingerprint 0 and are matched like any other.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by text hash. If both id and hash are equal, an arbitrary row is kept.
    """
    row_counts_df = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group", "doc_id", *ROW_KEY)
        .count()
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", *ROW_KEY, "count")
    canonical_df = (
        row_counts_df.groupBy("group")
        .agg(F.min(sort_key).alias("best"))
        .select("best.*")
    )
    has_duplicates = F.col("count") > 1
    canonical_keys = Scratch(docs.sparkSession, "survivors").save(
        canonical_df.select(*ROW_KEY, "count"), repeated=F.count_if(has_duplicates)
    )
    joined_df = join_findings(docs, canonical_keys.rows, row_struct())
    deduped_df = joined_df.filter(~has_duplicates)
    if canonical_keys.measures["repeated"]:
        deduped_df = deduped_df.union(
            joined_df.filter(has_duplicates).dropDuplicates(list(ROW_KEY))
        )
    return deduped_df.select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a word shingle counts. A text shorter than
    `shingle_words` is treated as a single shingle.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
        )
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_texts(
        text,
        lambda texts: pa.array(map(compute_simhash, as_bytes(texts)), "int64"),
        "long",
    )


def hamming_components(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Map each `fingerprint` that has a neighbour to its `group`, the minimum of its component.

    `cell_size` trades shuffle volume against pairwise comparisons and does not affect the result.
    """
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    with Scratch(fingerprints_df.sparkSession, "cells") as scratch:
        edges_df = (
            _partition_into_cells(distinct_df, max_distance, cell_size, scratch)
            .repartition(*_CELL_KEY)
            .sortWithinPartitions(*_CELL_KEY)
            .mapInArrow(
                partial(_link_cells, radius=max_distance), "source long, target long"
            )
        )
        return connected_components(edges_df).toDF("fingerprint", "group")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    hashed = Scratch(docs.sparkSession, "simhash").save(
        docs.select("doc_id", *row_key(), fingerprint_col)
    )
    grouped_df = lookup_join(
        hashed.rows, hamming_components(hashed.rows, max_distance), "fingerprint"
    )
    return grouped_df.withColumn("group", F.coalesce("group", "fingerprint"))


def _partition_into_cells(
    distinct_df: DataFrame, radius: int, cell_size: int, scratch: Scratch
) -> DataFrame:
    """Replicate fingerprints into bounded-size cells whose members match under a bit mask.

    If the unmasked bits are divided into `radius + 1` blocks, two fingerprints within the radius
    match on at least one block (pigeonhole principle). Oversized cells are therefore split
    recursively, once per block. This handles both large corpora and huge near-duplicate clusters.
    """
    # A cell with more distinct members than this has at least one unmasked bit per block.
    max_cell_size = max(cell_size, 2**radius)
    pending_df = distinct_df.withColumn("mask", F.lit(0).cast("long"))
    completed_dfs = []
    while True:
        split_df = pending_df.mapInArrow(
            partial(_split_cells, shares=radius + 1), pending_df.schema
        )
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
        cells_df = scratch.save(split_df).rows.withColumn("bits", masked_bits)
        oversized = scratch.save(
            cells_df.groupBy(*_CELL_KEY).count().filter(F.col("count") > max_cell_size)
        )
        if not oversized.row_count:
            return union_by_name([*completed_dfs, cells_df])
        completed_dfs.append(
            lookup_join(cells_df, oversized.rows, _CELL_KEY, "left_anti")
        )
        pending_df = lookup_join(
            cells_df, oversized.rows, _CELL_KEY, "left_semi"
        ).select("fingerprint", "mask")


def _split_cells(
    batches: Iterator[pa.RecordBatch], shares: int
) -> Iterator[pa.RecordBatch]:
    def get_child_masks(mask: int) -> list[int]:
        unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        return [mask | sum(unmasked_bits[block::shares]) for block in range(shares)]

    for batch in batches:
        masks, mask_indices = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        child_masks = np.array(
            [get_child_masks(mask) for mask in masks.tolist()], np.uint64
        ).view(np.int64)
        replicated = np.repeat(batch["fingerprint"].to_numpy(), shares)
        yield pa.record_batch(
            {"fingerprint": replicated, "mask": child_masks[mask_indices].ravel()}
        )


def _link_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each cell's matches, so output size is bounded by input size."""
    for fingerprints, cell_ids in _iter_complete_cells(batches):
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), cell_ids, radius
        ):
            _union_sets(roots, left, right)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "source": fingerprints[is_non_root],
                "target": fingerprints[roots[is_non_root]],
            }
        )


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and cell ids from sorted rows, buffering cells that span batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [buffered, [batch[name].to_numpy() for name in ("fingerprint", *_CELL_KEY)]]
        )
        starts = run_starts(columns[1], columns[2])
        yield columns[0, : starts[-1]], np.repeat(starts[:-1], np.diff(starts))
        buffered = columns[:, starts[-1] :]
    yield buffered[0], np.zeros(buffered.shape[1], np.int64)


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with a row per fingerprint and a column per pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)


def find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all same-cell pairs within Hamming distance `radius`."""
    distances = pivot_distances(fingerprints)
    # Sort by distance to the first pivot, so a row's scan stops once that gap exceeds the radius.
    order = np.lexsort((distances[:, 0], cell_ids))
    fingerprints = fingerprints[order]
    cell_ids = cell_ids[order]
    distances = distances[order]
    active_rows = np.arange(len(fingerprints))
    for offset in count(1):
        active_rows = active_rows[active_rows + offset < len(fingerprints)]
        paired_rows = active_rows + offset
        within_radius = distances[paired_rows, 0] - distances[active_rows, 0] <= radius
        active_rows = active_rows[
            within_radius & (cell_ids[paired_rows] == cell_ids[active_rows])
        ]
        if not len(active_rows):
            return
        lower_bounds = np.abs(
            distances[active_rows] - distances[active_rows + offset]
        ).max(axis=1)
        candidates = active_rows[lower_bounds <= radius]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        yield order[matches], order[matches + offset]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place; `roots` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
