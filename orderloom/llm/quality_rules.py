"""Filter documents by quality using interpretable rules learned from labelled examples.

Statistics and quality flags are computed per row with Spark built-in expressions, so the corpus is
not shuffled and no Python runs on executors. Only rule fitting happens outside Spark, using the
statistics of a bounded sample.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.decision_list import Rule, first_match, learn_rules
from orderloom.llm.rows import (
    limit_distinct_examples,
    sample_labelled_docs,
    text_or_empty,
    row_struct,
)
from orderloom.llm.spans import bind
from orderloom.operators.shaping import with_columns_no_pushdown

# In Java regex, this matches only space and the characters from tab to carriage return.
WHITESPACE = r"\s"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_EXAMPLES = 20_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules, as ratio name -> (numerator column, denominator column).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_marks", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents whose `quality` in `labels` is 0.

    Trains on at most `max_examples` labelled documents, sampled by id hash. Returns no rules
    unless both classes are present.
    """
    sample_df = _with_statistics(
        sample_labelled_docs(docs, labels, max_examples), "doc_id", "label"
    )
    rows = limit_distinct_examples(
        sample_df.select("doc_id", "label", *RATIOS), max_examples
    ).collect()
    features = np.array([row[2:] for row in rows], [(name, float) for name in RATIOS])
    return learn_rules(features, np.array([row.label == 0 for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `rule` and `RATIOS` for each row.

    `base_failed` flags texts that are too short (including null and empty ones) or mostly
    repetition. `rule` is the first matching learned rule. A document is kept if neither applies.
    """
    flagged_df = _with_quality_flags(docs, rules, "doc_id")
    return flagged_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule", *RATIOS
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return only the rows that `evaluate_quality` marks as `kept`."""
    return _with_quality_flags(docs, rules, row_struct()).filter("kept").select("row.*")


def _with_quality_flags(
    docs: DataFrame, rules: Sequence[Rule], passthrough_col: Column | str
) -> DataFrame:
    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )
    return (
        _with_statistics(docs, passthrough_col)
        .withColumns({"base_failed": base_failed, "rule": first_match(rules)})
        .withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))
    )


def _with_statistics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    intermediate_cols = {
        "words": F.array_remove(F.split("text", f"[{WHITESPACE}]+"), ""),
        "lines": F.filter(
            F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
        ),
        # Prose is mostly a-z and whitespace; strip those so character counts scan a short string.
        "unusual": F.regexp_replace("text", f"[a-z{WHITESPACE}]+", ""),
    }

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"[^{char_class}]+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
        "n_marks": count_chars(r"\p{P}\p{S}"),
    }
    parsed_df = with_columns_no_pushdown(
        docs.select(*passthrough_cols, text_or_empty().alias("text")), intermediate_cols
    )
    counts_df = with_columns_no_pushdown(
        parsed_df, {name: count.cast("long") for name, count in counts.items()}
    )
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return counts_df.drop("text", *intermediate_cols).withColumns(ratios)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""
    ngram_count = F.size(words) - (REPEAT_WINDOW - 1)
    # Use one flat struct per n-gram because nested structs are much slower to compare.
    field_names = [f"word_{offset}" for offset in range(REPEAT_WINDOW)]
    shifted_words = (
        F.slice(words, position, ngram_count).alias(name)
        for position, name in enumerate(field_names, 1)
    )
    ngrams = F.arrays_zip(
        *shifted_words, F.sequence(F.lit(0), ngram_count - 1).alias("start")
    )

    def are_equal(left: Column, right: Column) -> Column:
        return reduce(
            operator.and_,
            (left[name].eqNullSafe(right[name]) for name in field_names[::-1]),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return are_equal(ngram, prev_ngram) | are_equal(ngram, next_ngram)

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    covered_positions = F.transform(
        bind(F.sort_array(ngrams), find_duplicate_starts),
        lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1)),
    )
    return F.when(
        ngram_count > 1, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)
