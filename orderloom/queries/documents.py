"""Link checks on the documentation tree."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import links
from orderloom.operators.skew import repartition_if_few_files
from orderloom.plans.link_audit import audit_links, find_repairs, repair_links
from orderloom.sources.readers import Sources
from orderloom.sources.scratch import Scratch, new_scratch_location


def _read_doc_file(spark: SparkSession, location: str) -> DataFrame:
    return repartition_if_few_files(Sources(spark, location)["doc_file"])


def extract_links(spark: SparkSession, location: str) -> DataFrame:
    """Every link of the scanned pages, leaving out examples in fenced and inline code."""
    return links.extract_links(
        links.filter_markdown_pages(_read_doc_file(spark, location))
    ).drop("area")


def anchor_index(spark: SparkSession, location: str) -> DataFrame:
    """Every anchor that a link could point to."""
    return links.build_anchor_index(_read_doc_file(spark, location))


def validate_links(spark: SparkSession, location: str) -> DataFrame:
    """Every local link with the file it resolves to, marked valid, warning or broken."""
    files = _read_doc_file(spark, location)
    local = links.extract_links(links.filter_markdown_pages(files)).filter(
        F.col("skipped") == 0
    )
    return links.validate_links(local, files).drop("area", "skipped")


def link_audit(
    spark: SparkSession, location: str, area: str | None = None
) -> DataFrame:
    """Audit one area or all, and return the link counts per file, per area and overall."""
    return audit_links(
        _read_doc_file(spark, location), new_scratch_location(spark, "audit"), area
    ).report


def doc_reachability(spark: SparkSession, location: str) -> DataFrame:
    """How many clicks each page is from the entry pages, and which cannot be reached."""
    files = _read_doc_file(spark, location)
    edges = Scratch(spark, "page-links").save(links.build_page_edges(files)).rows
    return links.compute_doc_reachability(files, edges)


def link_repairs(
    spark: SparkSession, location: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Each link to a missing page, with the page that was probably meant."""
    return find_repairs(_read_doc_file(spark, location), renames)


def repaired_documents(
    spark: SparkSession, location: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """The pages with dead links, rewritten so that each is relinked or marked as to do."""
    return repair_links(_read_doc_file(spark, location), renames)
