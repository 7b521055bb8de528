"""Extract, resolve, validate and count links in a Markdown documentation tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import markdown
from orderloom.functions.basics import to_indicator, sum_or_zero, coalesce_zero
from orderloom.operators.graph import shortest_path_lengths
from orderloom.operators.shaping import union_by_name, with_columns_no_pushdown
from orderloom.operators.skew import lookup_join
from orderloom.sources.adapters import DOCS_ROOT
from orderloom.sources.literals import create_literal_df

ENTRY_AREA = "entry-points"

# Remote URLs are counted but never fetched.
_REMOTE_URL_PATTERN = r"\A(?:https?://|ftp://|mailto:)"

# Links that traverse more parent directories than this are flagged as fragile.
MAX_PARENT_LEVELS = 5

LINK_COLUMNS = ("path", "line", "link_no", "target")


def _is_page() -> Column:
    return F.col("path").endswith(".md")


def filter_markdown_pages(doc_file: DataFrame, area: str | None = None) -> DataFrame:
    """Return the Markdown pages in a documentation area, or in all areas if `area` is None."""
    in_scope = F.isnotnull("area") if area is None else F.col("area") == area
    return doc_file.filter(_is_page() & in_scope & F.isnotnull("text"))


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per link outside code, with its page's `area`; flag remote URLs `skipped`."""
    lines = pages.select(
        "path",
        "area",
        F.posexplode(markdown.extract_prose_lines(F.col("text"))).alias(
            "index", "prose"
        ),
    )
    links = lines.filter(F.col("prose").contains("]")).select(
        "path",
        "area",
        (F.col("index") + 1).alias("line"),
        F.posexplode(markdown.extract_link_targets(F.col("prose"))).alias(
            "position", "target"
        ),
    )
    return links.select(
        "path",
        "area",
        "line",
        (F.col("position") + 1).alias("link_no"),
        "target",
        to_indicator(F.col("target").rlike(_REMOTE_URL_PATTERN)).alias("skipped"),
    )


def _extract_anchors(doc_file: DataFrame) -> DataFrame:
    text = F.col("text")
    extracted = doc_file.filter(text.isNotNull()).select(
        "path",
        markdown.extract_heading_titles(text).alias("title"),
        markdown.extract_id_attributes(text).alias("attribute"),
    )
    anchor_names = F.array_append(
        markdown.extract_heading_anchors(F.col("title")), F.col("attribute")
    )
    raw_anchors = extracted.select(
        "path", F.inline(F.arrays_zip("title", "attribute"))
    ).select("path", F.explode(anchor_names).alias("name"))
    anchors = with_columns_no_pushdown(
        raw_anchors.dropna(), {"anchor": markdown.slugify(F.col("name"))}
    )
    return anchors.filter(F.col("anchor") != "").drop("name")


def build_anchor_index(doc_file: DataFrame) -> DataFrame:
    """Return each file's distinct anchors from headings, explicit heading ids and id attributes."""
    return _extract_anchors(doc_file).distinct()


def resolve_links(links: DataFrame) -> DataFrame:
    """Add the `resolved_path` that each local link points to; null for remote links."""
    target, path = F.col("target"), F.col("path")
    target_path = F.regexp_replace(target, r"#[^#]*+\z", "")
    base_dir = F.when(target.startswith("/"), DOCS_ROOT).otherwise(
        F.concat(path, F.lit("/.."))
    )
    resolved_path = F.when(target.startswith("#"), path).otherwise(
        markdown.normalize_path(F.concat(base_dir, F.lit("/"), target_path))
    )
    return with_columns_no_pushdown(
        links, {"resolved_path": F.when(F.col("skipped") == 0, resolved_path)}
    )


def _with_anchor(links: DataFrame) -> DataFrame:
    target = F.col("target")
    anchor = markdown.slugify(F.substr(target, F.instr(target, "#") + 1))
    return with_columns_no_pushdown(
        links, {"anchor": F.when(target.contains("#"), anchor)}
    )


def validate_links(links: DataFrame, doc_file: DataFrame) -> DataFrame:
    """Classify each link as 'valid', 'warning' or 'broken'; remote links get a null status.

    A missing anchor breaks a same-page link. For a cross-page link it is only a warning, since
    the target page may be in the middle of an edit.
    """
    anchor_variant = F.explode(markdown.anchor_variants(F.col("anchor")))
    anchors = (
        _extract_anchors(doc_file)
        .select(F.col("path").alias("resolved_path"), anchor_variant.alias("anchor"))
        .filter(F.col("anchor") != "")
        .distinct()
        .withColumn("has_anchor", F.lit(True))
    )
    files = doc_file.select(
        F.col("path").alias("resolved_path"), F.lit(True).alias("has_file")
    )
    # Most pages link to the same index page, so both join keys are skewed.
    joined = lookup_join(_with_anchor(resolve_links(links)), files, "resolved_path")
    joined = lookup_join(joined, anchors, ["resolved_path", "anchor"])

    target = F.col("target")
    resolved_path = F.col("resolved_path")
    anchor_missing = (F.col("anchor") != "") & F.isnull("has_anchor")
    status = (
        F.when(
            F.isnull("has_file") | (anchor_missing & target.startswith("#")), "broken"
        )
        .when(anchor_missing, "warning")
        .otherwise("valid")
    )
    is_local = F.col("skipped") == 0
    in_area = resolved_path.startswith(F.concat(F.lit(f"{DOCS_ROOT}/"), "area"))
    return joined.select(
        *LINK_COLUMNS,
        "resolved_path",
        F.when(is_local, status).alias("status"),
        (1 - to_indicator(in_area)).alias("is_external"),
        to_indicator(
            is_local & (F.regexp_count(target, F.lit(r"\.\./")) > MAX_PARENT_LEVELS)
        ).alias("is_deep"),
        to_indicator(resolved_path.contains("/archive/")).alias("is_archive"),
        "area",
        "skipped",
    )


def build_link_report(pages: DataFrame, validated_links: DataFrame) -> DataFrame:
    """Aggregate link counts per file, per area and overall. Warnings count as valid links."""
    status = F.col("status")
    measures = {
        "files": F.count("is_file"),
        "links": F.count(status),
        "valid_links": F.count_if(status != "broken"),
        "broken_links": F.count_if(status == "broken"),
        "warnings": F.count_if(status == "warning"),
        "deep_paths": sum_or_zero("is_deep"),
        "skipped_urls": sum_or_zero("skipped"),
    }
    per_file = (
        union_by_name(
            [
                pages.select("path", "area", F.lit(True).alias("is_file")),
                validated_links,
            ]
        )
        .groupBy("path", "area")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    group_keys = {"file": F.col("path"), "area": F.col("area"), "total": F.lit("all")}
    levels = [
        F.struct(F.lit(level).alias("level"), key.alias("name"))
        for level, key in group_keys.items()
    ]
    total_placeholder = create_literal_df(
        pages.sparkSession,
        [{"level": "total", "name": "all"}],
        "level string, name string",
    )
    return (
        union_by_name(
            [per_file.select(F.inline(F.array(*levels)), *measures), total_placeholder]
        )
        .groupBy("level", "name")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .withColumn(
            "success_rate", F.expr("int(100 * valid_links div greatest(links, 1))")
        )
    )


def build_page_edges(doc_file: DataFrame) -> DataFrame:
    """Return distinct page-to-page edges without self-loops. Links to missing anchors count too."""
    links = resolve_links(extract_links(filter_markdown_pages(doc_file)))
    edges = links.select(
        F.col("path").alias("source"), F.col("resolved_path").alias("target")
    )
    pages = doc_file.filter(_is_page()).select(F.col("path").alias("target"))
    return lookup_join(edges.distinct(), pages, "target", "left_semi").filter(
        F.col("source") != F.col("target")
    )


def compute_doc_reachability(doc_file: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each page's in-degree and minimum hops from an entry page (null if unreachable)."""
    pages = doc_file.filter(_is_page()).select("path", "area")
    entry_nodes = pages.filter(F.col("area") == ENTRY_AREA).select(
        F.col("path").alias("node")
    )
    hops = shortest_path_lengths(edges, entry_nodes).withColumnRenamed("node", "path")
    in_degrees = edges.groupBy(F.col("target").alias("path")).count()
    return (
        pages.join(in_degrees, "path", "left")
        .join(hops, "path", "left")
        .select("path", "area", coalesce_zero("count").alias("inbound_pages"), "hops")
    )
