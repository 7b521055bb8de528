"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderloom.llm import queries, simhash
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def compute_reference_groups(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset[int]]:
    groups, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                candidate
                for candidate in unvisited
                if (member ^ candidate).bit_count() <= radius
            }
            unvisited -= neighbours
            members.extend(neighbours)
        groups |= dict.fromkeys(members, frozenset(members))
    return groups


def compute_reference_result(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = compute_reference_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        )
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def test_sample_matches_reference(spark, sample):
    expected = count_row_occurrences(compute_reference_result(read_rows(sample)))
    assert count_row_occurrences(queries.near_duplicates(spark, sample)) == expected


def test_edge_cases_match_reference(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        (20, generate_text(13, 120).upper()),
        (21, generate_text(6, 29_990)),
    ]
    result_df = queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    assert count_row_occurrences(result_df) == count_row_occurrences(
        compute_reference_result(rows)
    )


@pytest.mark.parametrize("radius", [1, 4])
def test_splitting_oversized_cells_preserves_connected_components(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(63) for _ in range(30)]
    for _ in range(500):
        flipped_bits = rng.sample(range(63), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints[29:60]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    groups = compute_reference_groups(set(fingerprints), radius)
    expected = {
        fingerprint: min(group)
        for fingerprint, group in groups.items()
        if len(group) > 1
    }
    assert (
        dict(
            simhash.hamming_components(fingerprints_df, radius, cell_size=16).collect()
        )
        == expected
    )


def test_pivot_lower_bound_is_valid_and_prunes_all_distant_pairs():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 200, np.uint64)
    fingerprints[100:] = fingerprints[:100] ^ fingerprints[100:] >> np.uint64(54)
    pivot_distances = simhash.pivot_distances(fingerprints).astype(int)
    lower_bounds = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    assert (lower_bounds <= distances).all() and (lower_bounds**2 >= distances).all()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    hot_key_rows = [(doc_id, generate_text(1, 300)) for doc_id in range(100, 400)]
    expected_rows = [
        (7, generate_text(1, 299)),
        (8, generate_text(2, 60)),
        (8, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (1, ""),
    ]
    duplicate_rows = [
        *hot_key_rows,
        (8, generate_text(2, 60)),
        (None, generate_text(4, 60)),
        (None, generate_text(3, 60)),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, duplicate_rows + expected_rows)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_occurrences(deduplicated_df) == count_row_occurrences(
        with_conflicting_columns(make_dataframe(spark, expected_rows))
    )
