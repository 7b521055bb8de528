"""Order lineage: versions of an order linked by corrections and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.facts import is_active
from orderloom.operators.graph import connected_components, find_roots
from orderloom.operators.skew import lookup_join


def resolve_correction_chains(order_doc: DataFrame) -> DataFrame:
    """Resolve each correction to its original order, flagging cycles and dangling references."""
    corrections = order_doc.filter(F.col("correction_id") > 0).select(
        "order_id", "correction_id"
    )
    roots = find_roots(corrections.toDF("node", "target")).withColumnRenamed(
        "node", "order_id"
    )
    existing_ids = order_doc.select(
        F.col("order_id").alias("target"), F.lit(True).alias("resolved")
    )
    is_resolved = F.col("resolved")
    outcome = (
        F.when(is_resolved, "resolved")
        .when(F.isnull("target"), "cycle")
        .otherwise("dangling")
    )
    return corrections.join(
        lookup_join(roots, existing_ids, "target"), "order_id", "left"
    ).select(
        "order_id",
        "correction_id",
        outcome.alias("outcome"),
        F.when(is_resolved, F.col("target")).alias("root_order_id"),
        F.when(is_resolved, F.col("steps").cast("int")).alias("depth"),
    )


def find_version_families(order_doc: DataFrame) -> DataFrame:
    """Group orders linked by corrections or replacements into families (connected components).

    Each row includes its family's size, active version count and latest active order ID.
    """
    references = order_doc.select(
        F.col("order_id").alias("source"),
        F.explode(F.array("correction_id", "order_id_deleted")).alias("target"),
    ).filter(F.col("target") > 0)
    existing_ids = order_doc.select(F.col("order_id").alias("target"))
    edges = lookup_join(references, existing_ids, "target", "left_semi")
    members = connected_components(edges).toDF("order_id", "family_id")
    family_stats = (
        members.join(order_doc.select("order_id", "deleted"), "order_id")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"),
            F.count_if(is_active()).alias("live_versions"),
            F.max(F.when(is_active(), F.col("order_id"))).alias("latest_live_id"),
        )
    )
    return lookup_join(members, family_stats, "family_id", "inner").select(
        "order_id", *family_stats.columns
    )
