"""Tests for secret detection and masking. All keys, passwords and hosts are fake."""

from __future__ import annotations

from orderloom.llm import credentials, queries
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain_spans import (
    extract_base_report,
    generate_fuzz_documents,
    build_reference_report,
)

SPAN_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0/" * 5


def test_strong_matches_agree_with_reference_patterns(spark, sample, tmp_path):
    fragments = "token Secret API_KEY passwd = = : ' \" AKIA ABCDEFG12 0123abcd 😀 é - \n\n".split(
        " "
    )
    rows = [
        *read_rows(sample),
        *make_edge_case_documents(),
        *generate_fuzz_documents([*fragments, " "], 1500),
        (50, "é0123456789abcdef " * 20_000),
        (51, "token=secret = abcdefghijklmnop"),
    ]
    actual = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = count_row_occurrences(
        build_reference_report(*row, SPAN_PATTERNS) for row in rows
    )
    assert (
        count_row_occurrences(extract_base_report(row, SPAN_PATTERNS) for row in actual)
        == expected
    )


def test_weak_candidates_require_complementary_match_in_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "password: tulip": [],
        "user=ann host=db.example.com": [],
        f"pwd=tulip {FAKE_SECRET_KEY}": [],
        "see https://example.com/docs": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_SECRET_KEY}\n{FAKE_ACCESS_KEY_ID}": ["opaque", "access"],
        f"{FAKE_ACCESS_KEY_ID}\n \r\n{FAKE_SECRET_KEY}": ["access"],
        "[a]\nuser=ann\n[b]\npwd=tulip": [],
        "[a]\nuser=ann\npwd=tulip\n[b]\nuser=bob": ["account", "password"],
        "Server=db.example.com:1433;Uid=ann;Pwd=tulip": ["host", "account", "password"],
        "postgres://ann:tulip@db.example.com:5432/shop": ["url_login", "url_host"],
        "https://api.example.com token=madeUpMadeUp": ["url_host", "assign"],
        f"user=ann{' ' * 200}pwd=tulip": ["account", "password"],
        f"user=ann{' ' * 201}pwd=tulip": [],
        f"{'é ' * 333}pwd=tulip{' ' * 200}user=ann": ["password", "account"],
    }
    rows = [*enumerate(cases), (99, "user=ann"), (99, "          pwd=tulip")]
    actual = (
        credentials.find_secrets(make_dataframe(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in actual] == [
        *cases.values(),
        [],
        [],
    ]
    for text, row in zip(cases, actual):
        assert all(text[span.start : span.end] == span.value for span in row.spans)


def test_masking_preserves_labels_clean_texts_and_other_columns(spark):
    cases = [
        (1, f'😀 token = "{"0f" * 20}" end', '😀 token = "[SECRET]" end'),
        (2, f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}", "[SECRET] [SECRET]"),
        (2, f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}", "[SECRET] [SECRET]"),
        (2, FAKE_SECRET_KEY, FAKE_SECRET_KEY),
        (None, "user=ann password=madeUpMadeUp!#x", "user=[SECRET] password=[SECRET]"),
        (None, "db://ann:tulip@example.com/a", "db://[SECRET]@[SECRET]/a"),
        (5, "", ""),
        (6, None, None),
        (7, "é0123456789abcdef " * 20_000, "é[SECRET] " * 20_000),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, [(doc_id, text) for doc_id, text, _ in cases])
    )
    expected = with_conflicting_columns(
        make_dataframe(spark, [(doc_id, text) for doc_id, _, text in cases])
    )
    masked = credentials.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert count_row_occurrences(masked) == count_row_occurrences(expected)
