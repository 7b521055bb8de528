"""Tests for repeated passage removal against brute-force n-gram counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, substrings
from orderloom.sources.scratch import Scratch
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def compute_reference_result(rows, window):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), *(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def test_sample_matches_reference_sql(spark, sample):
    result_df = queries.repeated_passages(spark, sample)
    assert_matches_sql(result_df, queries.REPEATED_PASSAGES_SQL, sample)


def test_edge_cases_match_reference_sql(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        *(
            (
                100 + n,
                f"{generate_text(n, n % 40)} {generate_text(999, 50)} {generate_text(n + 500, 9)}",
            )
            for n in range(90)
        ),
        (
            30,
            f"{generate_text(300, 20)} {generate_text(301, 34)} x {generate_text(302, 35)}",
        ),
        (31, f"{generate_text(301, 34)} y {generate_text(302, 35)} z"),
        (32, "again " * 35),
        (33, "more " * 36),
        (34, "to and fro " * 500),
    ]
    corpus_path = write_corpus(tmp_path, documents=rows)
    result_df = queries.repeated_passages(spark, corpus_path)
    assert_matches_sql(result_df, queries.REPEATED_PASSAGES_SQL, corpus_path)


@pytest.mark.parametrize(("window", "edge_words"), [(12, 2), (12, 6), (9, 11)])
def test_heavily_branching_graph_matches_reference(spark, window, edge_words):
    rng = random.Random(edge_words)
    texts = [rng.choices("abc", k=200)]
    for _ in range(80):
        shared_passage = rng.choice(texts)[rng.randrange(40) :][: rng.randrange(60)]
        prefix, suffix = (rng.choices("aabcd", k=rng.randrange(50)) for _ in range(2))
        texts.append(prefix + shared_passage + suffix)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    result_rows = substrings.remove_repeated_spans(
        docs_df, window, edge_words
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in result_rows
    )
    assert count_row_occurrences(actual) == count_row_occurrences(
        compute_reference_result(rows, window)
    )


def test_span_removal_preserves_remaining_whitespace(spark):
    rows = [(1, "Title\n\none two three\tend\n"), (2, "one  two\nthree"), (3, None)]
    result_df = substrings.remove_repeated_spans(
        make_dataframe(spark, rows), window=3
    ).orderBy("doc_id")
    assert [
        (row.text, list(map(tuple, row.removed))) for row in result_df.collect()
    ] == [
        ("Title\n\nend\n", [(1, 4)]),
        ("", [(0, 3)]),
        (None, []),
    ]


def test_text_deduplication_preserves_all_rows_and_columns(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_edge_case_documents())
    )
    docs_df = docs_df.withColumns({"paths": F.lit(1), "refuted": F.lit(2)})
    deduplicated_df = substrings.with_deduplicated_text(docs_df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_row_occurrences(
        (row[0], *row[2:]) for row in actual
    ) == count_row_occurrences(docs_df.drop("text"))
    expected = (
        (doc_id, *remaining_words)
        for doc_id, _, _, *remaining_words in compute_reference_result(
            make_edge_case_documents(), 35
        )
    )
    assert count_row_occurrences(
        (row.doc_id, *split_words(row.text)) for row in actual
    ) == count_row_occurrences(expected)
    assert sum(row.text is None for row in actual) == 2


def test_long_shared_passage_compacts_into_single_path(spark):
    docs_df = make_dataframe(
        spark,
        [
            (1, generate_text(1, 5000)),
            (2, generate_text(1, 5000)),
            (3, generate_text(2, 5000)),
        ],
    )
    paths_df = substrings.find_repeated_paths(docs_df, 35, 11, Scratch(spark, "test"))
    paths = paths_df.select("key_id", F.inline("paths")).collect()
    assert sorted((p.key_id, p.first_window, p.last_window) for p in paths) == [
        (1, 0, 4965),
        (2, 0, 4965),
    ]
    assert paths[0].node == paths[1].node
