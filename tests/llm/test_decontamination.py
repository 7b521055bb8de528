"""Tests for BM25 retrieval and benchmark leak detection. All benchmark items are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from orderloom.llm import bm25, decontamination, queries
from orderloom.llm.batches import RaggedArray, lengths_to_offsets
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

QUESTION = generate_text(201, 30)
ANSWER = generate_text(202, 12)
LONG_QUESTION = generate_text(203, 400)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, None),
    (3, generate_text(204, 14), "42"),
    (None, None, generate_text(205, 20)),
    (5, "One", ""),
    (6, None, None),
]


def as_lists(lists) -> RaggedArray:
    return RaggedArray(
        np.concatenate(lists), lengths_to_offsets([len(values) for values in lists])
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
def test_wand_search_matches_exhaustive_bm25(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "BOUNDS_AT_A_TIME", 1000)
    rng = np.random.default_rng(5)
    entries = [rng.zipf(1.3, rng.integers(1, 20)) % 200 for _ in range(101)]
    query_terms = [
        np.unique(rng.zipf(1.2, rng.integers(0, 150)) % 200) for _ in range(200)
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(1 + (101.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query, terms in enumerate(query_terms):
            score = sum(weights.get(term, 0) for term in terms) / sum(weights.values())
            if round(score, 9) >= threshold:
                expected[query, entry_id] = pytest.approx(score)
    query, entry, score = bm25.Bm25Index(as_lists(entries), 200, threshold).search(
        as_lists(query_terms)
    )
    assert len(query) == len(expected) > 0
    assert dict(zip(zip(query, entry), score)) == expected


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = read_rows(sample, "benchmark")
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id, item in items if item.lower() in text.lower()
        )
        for doc_id, text in read_rows(sample)
    }
    actual = queries.benchmark_leaks(spark, sample).collect()
    assert {row.doc_id: row["items"] for row in actual} == expected
    assert all(row.contaminated == bool(row["items"]) for row in actual)


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000])
def test_detects_injected_items_across_positions_and_variants(spark, index_bytes):
    edited_words = [
        word if i % 10 != 9 else "other" for i, word in enumerate(QUESTION.split())
    ]
    contaminated_texts = {
        **{
            100
            + n: f"{generate_text(n, n)} {QUESTION} {ANSWER} {generate_text(n, n % 7)}"
            for n in range(70)
        },
        20: f"{generate_text(1, 30_000)} {QUESTION}",
        21: QUESTION.title().replace("Ss", "ß").replace(" ", ",\n"),
        22: f"{generate_text(2, 99)} {' '.join(edited_words)} {generate_text(3, 99)}",
        23: f"{generate_text(4, 99)} {ANSWER}",
        24: f"Q:{generate_text(204, 14)}? A: 42. {LONG_QUESTION}",
        25: generate_text(205, 20),
        26: generate_text(203, 100),
    }
    clean_rows = [
        *make_edge_case_documents(),
        (30, " ".join(sorted(QUESTION.split()))),
        (31, generate_text(201, 10)),
        (32, generate_text(203, 12)),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [*contaminated_texts.items(), *clean_rows])
    )
    items_df = make_dataframe(spark, BENCHMARK_ITEMS, "items")
    criteria = replace(decontamination.LeakCriteria(), index_bytes=index_bytes)
    actual = {
        row.doc_id: [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in decontamination.find_leaks(docs_df, items_df, criteria).collect()
        if row.leaks
    }
    assert actual == {
        **{100 + n: [(1, 1.0, 1.0)] for n in range(70)},
        20: [(1, 1.0, 0.0)],
        21: [(1, 1.0, 0.0)],
        22: [(1, 0.9, 0.0)],
        23: [(1, 0.0, 1.0)],
        24: [(2, 1.0, 0.0), (3, 1.0, 1.0)],
        25: [(None, 0.0, 1.0)],
        26: [(2, 0.25, 0.0)],
    }
    decontaminated_df = decontamination.drop_contaminated(docs_df, items_df, criteria)
    assert decontaminated_df.columns == docs_df.columns
    assert count_row_occurrences(decontaminated_df) == count_row_occurrences(
        with_conflicting_columns(make_dataframe(spark, clean_rows))
    )


def test_flags_13_gram_but_not_12_gram_overlap_at_any_item_offset(spark):
    question = generate_text(206, 150)
    answer = generate_text(207, 70)
    terms = f"{question} {answer}".split()
    rows = [
        (
            length,
            f"{'before ' * (start % 71)}{' '.join(terms[start : start + length])}{' after' * (start % 3)}",
        )
        for length in (12, 13)
        for start in range(len(terms) - length + 1)
    ]
    items_df = make_dataframe(
        spark, [(1, question, answer), (2, question, answer)], "items"
    )
    actual = decontamination.find_leaks(make_dataframe(spark, rows), items_df).collect()
    assert count_row_occurrences(
        (row.doc_id, *(leak.item_id for leak in row.leaks)) for row in actual
    ) == {
        (12,): 209,
        (13, 1, 2): 208,
    }
    assert all(0 < leak.score < 1 for row in actual for leak in row.leaks)


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    decontaminated_df = decontamination.drop_contaminated(
        docs_df, make_dataframe(spark, [], "items")
    )
    assert count_row_occurrences(decontaminated_df) == count_row_occurrences(docs_df)


def test_split_items_uses_last_sentence_or_line_as_answer(spark):
    texts = ["Why? Because. So.", "What is 1.5 + 1\n2.5\n", "All question?", "", None]
    items_df = decontamination.split_items(
        make_dataframe(spark, enumerate(texts), "benchmark")
    )
    assert [row[1:] for row in items_df.collect()] == [
        ("Why? Because. ", "So."),
        ("What is 1.5 + 1\n", "2.5\n"),
        ("All question?", ""),
        ("", ""),
        (None, None),
    ]
