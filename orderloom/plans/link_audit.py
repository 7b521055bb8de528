"""Audit the links in a documentation tree without modifying documents or fetching URLs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import BrokenLinksError
from orderloom.operators import link_repair, links
from orderloom.plans.store import run_concurrently
from orderloom.sources.scratch import Scratch, write_with_metrics


@dataclass(frozen=True)
class LinkAuditResult:
    """The result of a link audit, with its output files under `location`.

    `report` is Parquet, `summary` is JSON Lines per area and overall, and `findings` is JSON
    Lines partitioned by finding type: broken links, warnings and deep paths.
    """

    location: str
    report: DataFrame
    broken_links: int

    @property
    def passed(self) -> bool:
        """Whether no links are broken. Warnings alone do not fail an audit."""
        return self.broken_links == 0

    def raise_if_broken(self) -> None:
        if not self.passed:
            raise BrokenLinksError(
                f"{self.broken_links} broken links, see {self.location}/findings"
            )


def audit_links(
    doc_file: DataFrame, output_location: str, area: str | None = None
) -> LinkAuditResult:
    """Validate the links in one area, or in all pages, and write the results to a new subfolder.

    Links are always resolved against the whole tree.
    """
    spark = doc_file.sparkSession
    location = f"{str(output_location).rstrip('/')}/audit-{uuid4().hex}"
    pages = links.filter_markdown_pages(doc_file, area)
    with Scratch(spark, "links") as scratch:
        validated_links = scratch.save(
            links.validate_links(links.extract_links(pages), doc_file),
            broken=F.count_if(F.col("status") == "broken"),
        )
        link_counts = links.build_link_report(pages, validated_links.rows)
        findings_writer = _extract_findings(validated_links.rows).write.partitionBy(
            "finding"
        )
        run_concurrently(
            spark,
            lambda: write_with_metrics(link_counts, f"{location}/report"),
            lambda: findings_writer.json(f"{location}/findings"),
        )
    report = spark.read.schema(link_counts.schema).parquet(f"{location}/report")
    report.filter(F.col("level") != "file").write.json(f"{location}/summary")
    return LinkAuditResult(location, report, validated_links.measures["broken"])


def _extract_findings(validated_links: DataFrame) -> DataFrame:
    status = F.col("status")
    finding_types = F.array(
        F.when(status != "valid", status), F.when(F.col("is_deep") == 1, "deep_path")
    )
    return validated_links.select(
        F.explode(finding_types).alias("finding"),
        "path",
        "line",
        "target",
        "resolved_path",
    ).filter(F.isnotnull("finding"))


def find_repairs(
    doc_file: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Suggest a repair for each broken link; `renames` maps old parts of targets to new ones."""
    extracted_links = links.extract_links(links.filter_markdown_pages(doc_file))
    return link_repair.suggest_link_repairs(extracted_links, doc_file, renames)


def repair_links(
    doc_file: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply the repairs from `find_repairs` and return the updated text of the affected pages."""
    repairs = Scratch(doc_file.sparkSession, "link-repairs").save(
        find_repairs(doc_file, renames)
    )
    return link_repair.repaired_documents(doc_file, repairs.rows)
