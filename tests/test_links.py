"""Tests for auditing and repairing documentation links."""

from __future__ import annotations

import pytest

from orderloom import Sources
from orderloom.errors import BrokenLinksError
from orderloom.operators import link_repair, links
from orderloom.plans.link_audit import audit_links
from orderloom.queries import documents
from tests.builders import make_dataframe, collect_sorted_rows


def _make_doc_files(spark, pages: dict[str, str]):
    rows = [
        {"path": f"docs/{path}", "area": path.split("/")[0], "text": text}
        for path, text in pages.items()
    ]
    return make_dataframe(spark, "doc_file", rows)


def _extract_links(docs_df):
    return links.extract_links(links.filter_markdown_pages(docs_df))


def test_skips_inline_code_and_code_blocks_until_valid_closing_fence(spark):
    lines = [
        "[a](1) `[b](2)` ![c](3)",
        "````md",
        "```",
        "[d](4)",
        "```` x",
        "`````\r",
        "[e](5)",
    ]
    docs_df = _make_doc_files(
        spark, {"how-to/a.md": "\n".join([*lines, "~~~", "[f](6)"])}
    )
    actual = collect_sorted_rows(_extract_links(docs_df), "line", "link_no", "target")
    assert actual == [(1, 1, "1"), (1, 2, "3"), (7, 1, "5")]


def test_extracts_link_at_end_of_very_long_page(spark):
    text = (
        "```\n"
        + "[in](code)\n" * 100_000
        + "```\n"
        + "[" * 200_000
        + "] [last](end.md)"
    )
    docs_df = _make_doc_files(spark, {"how-to/a.md": text})
    assert collect_sorted_rows(_extract_links(docs_df), "line", "target") == [
        (100_003, "end.md")
    ]


def test_audit_fails_on_broken_links_but_not_on_warnings(spark, tmp_path):
    docs_df = _make_doc_files(
        spark,
        {
            "how-to/a.md": "# Top {#start}\n[a](#start) [b](#end)\n[c](../../../../../../x.md)",
            "tutorial/b.md": "## 2.5 Größe\n[a](#25-grosse) [b](#Größe) [c](/how-to/a.md#end)",
        },
    )
    assert audit_links(docs_df, tmp_path, area="tutorial").passed

    audit = audit_links(docs_df, tmp_path)
    with pytest.raises(BrokenLinksError, match="2 broken links"):
        audit.raise_if_broken()
    assert collect_sorted_rows(
        spark.read.json(f"{audit.location}/findings"), "finding", "path", "line"
    ) == [
        ("broken", "docs/how-to/a.md", 2),
        ("broken", "docs/how-to/a.md", 3),
        ("deep_path", "docs/how-to/a.md", 3),
        ("warning", "docs/tutorial/b.md", 2),
    ]
    summary_df = spark.read.json(f"{audit.location}/summary")
    success_rates = dict(collect_sorted_rows(summary_df, "name", "success_rate"))
    assert success_rates == {"all": 66, "how-to": 33, "tutorial": 100}


def test_applies_each_repair_type_and_preserves_code_blocks(spark):
    text = "[a](B.md#top) [b](c.md)\r\n[c $1](gone+.md) [d](old/b.md)\n```\n[a](B.md#top)\n```\n"
    docs_df = _make_doc_files(
        spark, {"how-to/a.md": text, "how-to/b.md": "", "tutorial/c.md": ""}
    )
    repairs_df = link_repair.suggest_link_repairs(
        _extract_links(docs_df), docs_df, renames={"old/": "./"}
    )
    assert collect_sorted_rows(repairs_df, "target", "repair") == [
        ("B.md#top", "case"),
        ("c.md", "moved"),
        ("gone+.md", "todo"),
        ("old/b.md", "renamed"),
    ]
    expected_text = (
        "[a](/how-to/b.md#top) [b](/tutorial/c.md)\r\n"
        "c $1 (TODO: to create) [d](./b.md)\n"
        "```\n[a](B.md#top)\n```\n"
    )
    repaired_df = link_repair.repaired_documents(docs_df, repairs_df)
    assert collect_sorted_rows(repaired_df) == [
        ("docs/how-to/a.md", 3, 1, expected_text)
    ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_repairs_leave_no_links_to_missing_pages(spark, request, tables):
    location = request.getfixturevalue(tables)
    original_df = Sources(spark, location)["doc_file"]
    pages = {row.path: row.asDict() for row in original_df.collect()}
    repaired_rows = documents.repaired_documents(spark, location).collect()
    assert sum(row.relinked for row in repaired_rows) > 0
    for row in repaired_rows:
        assert row.text.count("\n") == pages[row.path]["text"].count("\n")
        pages[row.path]["text"] = row.text

    repaired_df = make_dataframe(spark, "doc_file", list(pages.values()))
    assert (
        collect_sorted_rows(
            link_repair.suggest_link_repairs(_extract_links(repaired_df), repaired_df)
        )
        == []
    )
    removed_count = sum(row.marked_todo for row in repaired_rows)
    assert (
        _extract_links(repaired_df).count()
        == _extract_links(original_df).count() - removed_count
    )


def test_repairs_apply_only_at_matching_link_positions(spark):
    todo = link_repair.TODO_NOTE
    expected_by_line = {
        "[x](gone.md) and write `[x](gone.md)`": f"x {todo} and write `[x](gone.md)`",
        "- [ todo [y](gone.md)": f"- [ todo y {todo}",
        "![pic](gone.md)": f"pic {todo}",
        "[`a[0]`](gone.md)": f"`a[0]` {todo}",
        "😀 `é` [e]() [ok](a.md) ![`b`](A.md) `": "😀 `é` [e]() [ok](a.md) ![`b`](/how-to/a.md) `",
    }
    docs_df = _make_doc_files(spark, {"how-to/a.md": "\n".join(expected_by_line)})
    repairs_df = link_repair.suggest_link_repairs(
        _extract_links(docs_df), docs_df, renames={"gone": "also-gone"}
    )
    repaired_df = link_repair.repaired_documents(docs_df, repairs_df)
    assert collect_sorted_rows(repaired_df) == [
        ("docs/how-to/a.md", 1, 4, "\n".join(expected_by_line.values()))
    ]

    modified_docs_df = _make_doc_files(spark, {"how-to/a.md": "[x](a.md)"})
    repaired_df = link_repair.repaired_documents(modified_docs_df, repairs_df)
    assert collect_sorted_rows(repaired_df) == [("docs/how-to/a.md", 0, 0, "[x](a.md)")]
