"""Tests for quality rules and scores: exact statistics and accuracy on held-out labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import quality_classifier, quality_rules, queries
from orderloom.llm.decision_list import Condition, Rule, learn_rules
from orderloom.llm.rows import sample_labelled_docs
from orderloom.llm.tables import read_documents, read_table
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


def compute_reference_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference(spark, sample, tmp_path):
    rows = [
        *read_rows(sample)[:300],
        *make_edge_case_documents(),
        (40, "a a a"),
        (41, "a a a a"),
        (42, "x <y>\n\n \nx <y>\r\nx <y>\n \n"),
        (43, f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 50)}"),
        (44, f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 49)}"),
    ]
    actual = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert count_row_occurrences(row[:7] for row in actual) == count_row_occurrences(
        compute_reference_statistics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_learned_rules_are_accurate_on_held_out_labels(spark, sample):
    docs_df = read_documents(spark, sample)
    labels_df = read_table(spark, sample, "labels")
    rules = quality_rules.learn_quality_rules(
        docs_df, labels_df.filter(F.col("doc_id") % 3 != 0)
    )
    held_out_df = labels_df.filter(F.col("doc_id") % 3 == 0)
    evaluated_rows = (
        quality_rules.evaluate_quality(docs_df, rules)
        .join(held_out_df, "doc_id")
        .collect()
    )
    base_passed_rows = [row for row in evaluated_rows if not row.base_failed]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == quality
                    for row in base_passed_rows
                    if row.quality == quality
                ]
            )
            > 0.95
        )


def test_sequential_covering_learns_conjunction_and_second_rule_despite_noise():
    rng = np.random.default_rng(3)
    examples = np.rec.fromarrays(rng.random((3, 3000)), names="a,b,c")
    true_labels = (examples.a > 0.6) & (examples.b <= 0.5) | (examples.c > 0.9)
    rules = learn_rules(examples, true_labels ^ (rng.random(3000) < 0.02))
    learned_conditions = {
        frozenset(
            (c.statistic, c.is_above, round(c.threshold, 1)) for c in rule.conditions
        )
        for rule in rules
    }
    assert learned_conditions == {
        frozenset({("a", True, 0.6), ("b", False, 0.5)}),
        frozenset({("c", True, 0.9)}),
    }


@pytest.mark.parametrize("is_target", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_learns_no_rules_from_constant_features(is_target):
    examples = np.ones(len(is_target), [("a", float)])
    assert learn_rules(examples, np.array(is_target, bool)) == []


def test_rejects_on_first_matching_rule_and_preserves_columns(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, threshold),), 9, 1.0)
        for threshold in (1.5, 0.5)
    ]
    clean_rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (None, generate_text(2, 60)),
    ]
    low_quality_rows = [
        (4, generate_text(3, 60).replace(" ", "# ")),
        (5, generate_text(3, 60).replace(" ", "## ")),
        (6, None),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, clean_rows + low_quality_rows)
    )
    rejected_df = (
        quality_rules.evaluate_quality(docs_df, rules)
        .filter("NOT kept")
        .select("doc_id", "rule")
    )
    assert dict(rejected_df.collect()) == {4: str(rules[1]), 5: str(rules[0]), 6: None}
    filtered_df = quality_rules.drop_low_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert count_row_occurrences(filtered_df) == count_row_occurrences(
        with_conflicting_columns(make_dataframe(spark, clean_rows))
    )


def test_training_sample_excludes_null_conflicting_and_unmatched_labels(spark):
    docs_df = make_dataframe(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (4, None),
        (None, 1),
        (9, 0),
    ]
    sample_df = sample_labelled_docs(
        docs_df, make_dataframe(spark, labels, "labels"), limit=2
    )
    assert count_row_occurrences(sample_df) == count_row_occurrences(
        [(1, "a", 1), (4, "d", 0)]
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_are_accurate_on_held_out_labels_without_leakage(
    spark, sample, tmp_path
):
    labels = dict(read_rows(sample, "labels"))
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scores.items())
    for quality in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id in labels
            if is_held_out(doc_id) and labels[doc_id] == quality
        ]
        assert (
            np.mean([scores[doc_id].predicted == quality for doc_id in held_out_ids])
            > 0.9
        )

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    corpus_path = write_corpus(
        tmp_path, documents=read_rows(sample), labels=flipped_labels
    )
    for row in queries.quality_scores(spark, corpus_path).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-5)


def test_blockwise_knn_voting_matches_brute_force_on_edge_cases(spark):
    # Simulate low-quality text by inserting symbols; a few labels are deliberately wrong.
    rows = [
        (n, generate_text(n, 60).replace(" ", "## " if n % 2 else " "))
        for n in range(100, 160)
    ]
    labels_df = make_dataframe(
        spark, [(n, int(n % 2 == 0 or n % 7 == 0)) for n, _ in rows], "labels"
    )
    rows += make_edge_case_documents()
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    model = quality_classifier.fit_neighbours(
        docs_df, labels_df, max_examples=50, neighbours=5
    )
    assert len(model.labels) == 50

    expected = []
    for similarities in (
        model.embed(pa.array([text for _, text in rows])) @ model.vectors.T
    ):
        nearest = np.argsort(-similarities)[:5]
        weights = similarities[nearest].clip(0)
        weighted_vote = (
            weights @ model.labels[nearest] / weights.sum() if weights.any() else None
        )
        expected.append(model.labels.mean() if weighted_vote is None else weighted_vote)
    scores = [
        row.score for row in quality_classifier.score_quality(docs_df, model).collect()
    ]
    assert scores == pytest.approx(expected, abs=1e-4)


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    result_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=make_edge_case_documents())
    )
    assert [row.score for row in result_df.collect()] == [0.5] * len(
        make_edge_case_documents()
    )
