"""Repair broken links to pages that were moved, renamed or never created.

Repairs are returned as rows for review. Documents are never modified in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import to_indicator, sum_or_zero
from orderloom.functions.markdown import CODE_MASK, MASKED_LINK, mask_inline_code
from orderloom.operators.links import LINK_COLUMNS, resolve_links
from orderloom.operators.shaping import with_columns_no_pushdown
from orderloom.operators.skew import lookup_join
from orderloom.sources.adapters import DOCS_ROOT

# Appended to the link text when a link is removed because its target page does not exist.
TODO_NOTE = "(TODO: to create)"


def suggest_link_repairs(
    links: DataFrame, doc_file: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each broken page link with the first matching `repair` and its `new_target`.

    Repairs are tried in this order:

    - 'renamed': applying the `renames` substitutions to the target yields an existing file.
    - 'case': exactly one file matches the path case-insensitively.
    - 'moved': exactly one file matches the file name case-insensitively.
    - 'todo': no repair was found, so `new_target` is null.
    """
    resolved_path = F.col("resolved_path")
    target = F.col("target")
    page_links = resolve_links(links).filter(
        resolved_path.rlike(r"(?i)\.md\z") & ~target.contains("://")
    )
    files = doc_file.select(F.col("path").alias("resolved_path"))
    broken_links = lookup_join(page_links, files, "resolved_path", "left_anti")
    join_keys = {
        "case": F.lower(resolved_path),
        "moved": F.lower(F.substring_index(resolved_path, "/", -1)),
    }
    for repair, join_key in join_keys.items():
        candidates = files.groupBy(join_key.alias("spelling")).agg(
            F.when(F.count("*") == 1, F.min(resolved_path)).alias(repair)
        )
        broken_links = lookup_join(
            broken_links.withColumn("spelling", join_key), candidates, "spelling"
        )

    renamed_target = target
    for old, new in (renames or {}).items():
        renamed_target = F.replace(renamed_target, F.lit(old), F.lit(new))
    new_targets = {
        repair: _build_relative_target(F.col(repair)) for repair in join_keys
    }
    if renames:
        renamed_links = resolve_links(
            broken_links.withColumns({"written": target, "target": renamed_target})
        )
        checked_links = lookup_join(
            renamed_links, files.withColumn("is_file", F.lit(True)), "resolved_path"
        )
        broken_links = checked_links.withColumns(
            {"renamed": F.when(F.col("is_file"), target), "target": F.col("written")}
        )
        new_targets = {"renamed": F.col("renamed"), **new_targets}
    repair_labels = (
        F.when(new_target.isNotNull(), repair)
        for repair, new_target in new_targets.items()
    )
    return broken_links.select(
        *LINK_COLUMNS,
        F.coalesce(*repair_labels, F.lit("todo")).alias("repair"),
        F.coalesce(*new_targets.values()).alias("new_target"),
    )


def _build_relative_target(file_path: Column) -> Column:
    """Build the relative link target for `file_path`, preserving the original anchor."""
    docs_relative = F.substr(file_path, F.lit(len(DOCS_ROOT) + 1))
    page_relative = F.concat(
        F.repeat(F.lit("../"), F.regexp_count("path", F.lit("/"))), file_path
    )
    link_path = F.when(file_path.startswith(f"{DOCS_ROOT}/"), docs_relative).otherwise(
        page_relative
    )
    return F.concat(link_path, F.regexp_extract("target", "(?s)#.*", 0))


def repaired_documents(doc_file: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply `suggest_link_repairs` output and return each affected page's text and edit counts.

    Links are matched by position and edited only if they still have the broken target. Rows are
    grouped by page or by line, so no group is larger than a single input row.
    """
    edit = F.struct("link_no", F.struct("target", "new_target"))
    edits_per_line = repairs.groupBy("path", "line").agg(
        F.map_from_entries(F.collect_set(edit)).alias("edits")
    )
    lines = (
        doc_file.join(repairs, "path", "left_semi")
        .select("path", F.posexplode(F.split("text", "\n")).alias("index", "text"))
        .withColumn("line", F.col("index") + 1)
        .join(edits_per_line, ["path", "line"], "left")
    )
    masked = F.when(F.isnotnull("edits"), mask_inline_code(F.col("text")))
    segments = {
        "gaps": F.split("masked", MASKED_LINK),
        "links": F.regexp_extract_all("masked", F.lit(MASKED_LINK), 0),
    }
    lines = with_columns_no_pushdown(
        with_columns_no_pushdown(lines, {"masked": masked}), segments
    )
    lines = with_columns_no_pushdown(lines, {"edited": _apply_line_edits()}).select(
        "path",
        "line",
        F.coalesce("edited.text", "text").alias("text"),
        "edited.relinked",
        "edited.marked_todo",
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))["text"]
    return lines.groupBy("path").agg(
        sum_or_zero("relinked").alias("relinked"),
        sum_or_zero("marked_todo").alias("marked_todo"),
        F.array_join(sorted_lines, "\n").alias("text"),
    )


def _apply_line_edits() -> Column:
    """Rebuild a line's `text` from its alternating `gaps` and `links`, applying its `edits`."""

    def slice_text(start: Column, length: Column | None = None) -> Column:
        return F.substr("text", start + 1, length)

    def append_link(acc: Column, link: Column) -> Column:
        start = acc["position"] + F.length(F.get("gaps", acc["links"]))
        open_pos = F.instr(link, "[")
        close_pos = F.instr(link, "]")
        edit = F.try_element_at("edits", acc["links"] + 1)
        current_target = F.replace(F.substr(link, close_pos + 1), F.lit(CODE_MASK))
        target_matches = current_target.eqNullSafe(
            F.concat(F.lit("("), edit["target"], F.lit(")"))
        )
        should_relink = target_matches & edit["new_target"].isNotNull()
        new_link = F.concat(
            slice_text(start, close_pos), F.lit("("), edit["new_target"], F.lit(")")
        )
        label = slice_text(start + open_pos, close_pos - open_pos - 1)
        replacement = (
            F.when(should_relink, new_link)
            .when(target_matches, F.concat(label, F.lit(f" {TODO_NOTE}")))
            .otherwise(slice_text(start, F.length(link)))
        )
        preceding_text = slice_text(acc["position"], start - acc["position"])
        return F.struct(
            F.concat(acc["text"], preceding_text, replacement).alias("text"),
            (start + F.length(link)).alias("position"),
            (acc["links"] + 1).alias("links"),
            (acc["relinked"] + to_indicator(should_relink)).alias("relinked"),
            (acc["marked_todo"] + to_indicator(target_matches & ~should_relink)).alias(
                "marked_todo"
            ),
        )

    def append_tail(acc: Column) -> Column:
        return acc.withField("text", F.concat(acc["text"], slice_text(acc["position"])))

    counters = (
        F.lit(0).alias(name)
        for name in ("position", "links", "relinked", "marked_todo")
    )
    return F.aggregate(
        "links", F.struct(F.lit("").alias("text"), *counters), append_link, append_tail
    )
