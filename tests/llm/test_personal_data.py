"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import re

import pytest

from orderloom.llm import personal_data, queries
from orderloom.llm.personal_data import Policy
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain_spans import (
    extract_base_report,
    generate_fuzz_documents,
    build_reference_report,
)


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


SPAN_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}

# Two surnames almost always co-occur with one email address. Many other words start with k, none with q.
EMAIL_DOCUMENTS = [
    (n, f"{generate_text(n, 3)} write to Quill and Kestrel at ann@example.com")
    for n in range(4)
]
CORPUS = [
    *EMAIL_DOCUMENTS,
    (4, "Only Kestrel here"),
    *[(5, "Zebra owns 10.0.0.1")] * 5,
    *((n, f"write to {generate_text(n, 30)} and at") for n in range(10, 200)),
]


def test_pii_spans_match_reference_patterns(spark, sample, tmp_path):
    fragments = [
        *"a _ @ . . - + ( ) 1 25 256 007 1.2 b.c 😀".split(),
        " ",
        "4111 1111",
        "11111111",
    ]
    rows = [
        *read_rows(sample),
        *(row for row in make_edge_case_documents() if row[0] != 7),
        *generate_fuzz_documents(fragments, 3000),
        (
            50,
            "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4 4111 1111 1111 1111 +1 (202) 555-0100.",
        ),
    ]
    actual = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = count_row_occurrences(
        build_reference_report(*row, SPAN_PATTERNS) for row in rows
    )
    assert (
        count_row_occurrences(extract_base_report(row, SPAN_PATTERNS) for row in actual)
        == expected
    )


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "x" * 500_000,
        "7" * 500_000,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "a@b.c " * 10_000,
    ]
    result_df = personal_data.find_personal_data(
        make_dataframe(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert [len(row.spans) for row in result_df.collect()] == [0, 0, 0, 1, 10_000]


def test_disclosure_scores_use_corpus_wide_document_frequencies(spark):
    actual = personal_data.compute_disclosure_scores(
        make_dataframe(spark, CORPUS)
    ).collect()
    assert {row.entity for row in actual} == {"email:ann@example.com"}
    disclosure = {row.term: row.disclosure for row in actual}
    for term, doc_freq in {"quill": 4, "q*": 4, "kestrel": 5, "write": 194}.items():
        assert disclosure[term] == pytest.approx(
            math.log(200 / doc_freq) / math.log(200 / 4)
        )
    assert disclosure["k*"] < 0.1 and "ann" not in disclosure


def test_quasi_identifiers_are_generalised_with_fallback_to_removal(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [*CORPUS, (None, None), (None, "")])
    )
    sanitised_df = personal_data.sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    expected = [
        *(
            (n, f"{generate_text(n, 3)} write to [REMOVED] and k* at [EMAIL]")
            for n in range(4)
        ),
        (4, "Only k* here"),
        *((n, text.replace("10.0.0.1", "[IP]")) for n, text in CORPUS[5:]),
        (None, None),
        (None, ""),
    ]
    assert count_row_occurrences(sanitised_df) == count_row_occurrences(
        with_conflicting_columns(make_dataframe(spark, expected))
    )


def test_quasi_identifiers_are_detected_in_documents_without_entities(spark, tmp_path):
    rows = [*CORPUS, *[(None, "😀 QUILL, quill")] * 2]
    result_df = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert count_row_occurrences(
        result_df.filter("n_email + n_ip = 0 AND spans != ''")["doc_id", "spans"]
    ) == {
        (4, "generalised:5:12"): 1,
        (None, "removed:2:7,removed:9:14"): 2,
    }


def test_policy_supports_protected_terms_and_corpus_wide_sanitisation(spark):
    policy = Policy(protected_terms=("zebra owns", "c++"), everywhere=True)
    texts = dict(
        personal_data.sanitise(make_dataframe(spark, CORPUS), policy)[
            "doc_id", "text"
        ].collect()
    )
    assert (texts[4], texts[5]) == ("Only k* here", "[PROTECTED] [IP]")
