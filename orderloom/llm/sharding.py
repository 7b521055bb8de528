"""Shard a corpus by Hilbert curve order over its metadata columns.

Each dimension is quantised by rank, so skewed and categorical columns use the whole grid. Rows are
sorted by the Hilbert index of their grid cell and split into contiguous ranges of equal weight.
Each range is clustered in every dimension, so Parquet min/max statistics enable data skipping for
filters on any of them. A hot value or a heavily duplicated row is spread across several shards
and tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderloom.llm.hilbert import KEY_BITS, hilbert_keys
from orderloom.llm.ordering import RunningTotals, StepFunction, max_range_bytes
from orderloom.llm.rows import ROW_KEY, row_key, text_or_empty, row_struct
from orderloom.operators.shaping import with_columns_no_pushdown
from orderloom.sources.scratch import Scratch

GRID_BITS = 10
ROW_OVERHEAD_BYTES = 8


def document_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], shard_count: int, balance: str = "bytes"
) -> DataFrame:
    """Add a zero-based `shard` and `slot` (position in the shard), and order the rows by them.

    With `balance="bytes"`, each shard's size differs from the mean by at most the size of the
    largest document; with `"rows"`, row counts differ by at most one. Nulls sort first in each
    dimension. Rows in the same grid cell are ordered by id, and duplicate rows get distinct slots.
    Small inputs may leave some shards empty. Existing `shard` or `slot` columns are overwritten.
    `docs` is read twice and must be deterministic.
    """
    if balance not in ("bytes", "rows") or shard_count < 1 or not dimensions:
        raise ValueError(
            "Shards need a dimension, a positive count and 'bytes' or 'rows'"
        )
    points = F.array(
        *(_encode_dimension(docs, name, axis) for axis, name in enumerate(dimensions))
    )
    size = document_size()
    weight = size if balance == "bytes" else F.lit(1).cast("long")
    annotated_df = docs.select(
        row_struct(),
        *row_key(),
        points.alias("points"),
        size.alias("size"),
        weight.alias("weight"),
    )
    with Scratch(docs.sparkSession, "shards") as scratch:
        metadata = scratch.save(
            annotated_df.drop("row"), size=F.sum("size"), weight=F.sum("weight")
        )
        table_bytes = metadata.measures["size"] or 0
        add_curve_key = _build_curve_key_transform(
            metadata.rows, metadata.row_count, len(dimensions), scratch
        )
        add_salt = _build_salting_transform(annotated_df, metadata.rows, table_bytes)
        keys_df = scratch.save(add_curve_key(add_salt(metadata.rows))).rows
        running_totals = RunningTotals(
            keys_df,
            ("curve_key", *ROW_KEY, "copy"),
            {"rows_before": F.lit(1), "weight_before": F.col("weight")},
            table_bytes,
        )
        # Assign each row to the shard containing the midpoint of its cumulative weight range.
        twice_midpoint = (2 * F.col("weight_before") + F.col("weight")).cast(
            "decimal(20,0)"
        )
        twice_total = F.lit(2 * (metadata.measures["weight"] or 1))
        shard = F.call_function("div", twice_midpoint * shard_count, twice_total).cast(
            "int"
        )
        shard_bounds = StepFunction.collect(
            running_totals.add_to(keys_df)
            .groupBy(shard.alias("shard"))
            .agg(F.min("rows_before").alias("lower"))
        )
    ordered_df = running_totals.add_to(add_curve_key(add_salt(annotated_df)))
    bound, rank = F.col("run"), F.col("rows_before")
    sharded_row = (
        F.col("row")
        .withField("shard", bound["shard"])
        .withField("slot", rank - bound["lower"])
    )
    assigned_df = ordered_df.withColumn(
        "run", shard_bounds.at(shard_bounds.index_of(rank))
    )
    return assigned_df.select(sharded_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, location: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory partitioned by shard and read it back.

    Each file holds a contiguous range of the curve. Large shards are written by multiple tasks.
    """
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.parquet(location, compression="zstd")
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        location
    )
    return written_df.to(sharded_df.schema.toNullable())


def _encode_dimension(docs: DataFrame, name: str, axis: int) -> Column:
    """Encode a column as an order-preserving struct with the same schema for every dimension."""
    is_numeric = isinstance(docs.select(name).schema[0].dataType, NumericType)
    number, label = (
        (F.col(name), F.lit(None)) if is_numeric else (F.lit(None), F.col(name))
    )
    return F.struct(
        F.lit(axis).alias("axis"),
        number.cast("double").alias("number"),
        label.cast("string").alias("label"),
    )


def _build_salting_transform(
    full_df: DataFrame, metadata_df: DataFrame, table_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds a `copy` salt so duplicate rows can span range partitions.

    The transform accepts either full or metadata-only rows. Duplicates are indistinguishable
    across reads, so groups larger than a range partition are materialised once with a unique salt
    per row. There are fewer such groups than partitions, which bounds the broadcast size.
    """
    scratch = Scratch(full_df.sparkSession, "copies")
    hot_keys = scratch.save(
        metadata_df.groupBy(*ROW_KEY)
        .agg(F.count("*").alias("count"), F.sum("size").alias("size"))
        .filter((F.col("count") > 1) & (F.col("size") > max_range_bytes(table_bytes)))
        .select(*ROW_KEY)
    )
    default_salt = F.lit(0).cast("long")
    if not hot_keys.row_count:
        return lambda df: df.withColumn("copy", default_salt)
    hot_keys_df = F.broadcast(hot_keys.rows)
    skewed_df = full_df.join(hot_keys_df, list(ROW_KEY), "left_semi")
    salted = scratch.save(skewed_df.withColumn("copy", F.monotonically_increasing_id()))

    def add_salt(df: DataFrame) -> DataFrame:
        non_skewed_df = df.join(hot_keys_df, list(ROW_KEY), "left_anti").withColumn(
            "copy", default_salt
        )
        return non_skewed_df.union(salted.rows.select(*non_skewed_df.columns))

    return add_salt


def _build_curve_key_transform(
    metadata_df: DataFrame, row_count: int, axis_count: int, scratch: Scratch
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that replaces `points` with a Hilbert `curve_key` on a rank-based grid."""
    bits = min(GRID_BITS, KEY_BITS // axis_count)
    point_cols = ("axis", "number", "label")
    counts_df = scratch.save(
        metadata_df.select(F.inline("points")).groupBy(*point_cols).count()
    ).rows
    ranked_df = RunningTotals(counts_df, point_cols, {"before": F.col("count")}).add_to(
        counts_df
    )
    mid_rank = (
        F.col("before") - F.col("axis").cast("long") * row_count + F.col("count") / 2
    )
    cell = F.floor(mid_rank * (1 << bits) / max(row_count, 1))
    grid = StepFunction.collect(
        ranked_df.groupBy("axis", cell.alias("cell")).agg(
            F.min(F.struct(*point_cols)).alias("lower")
        )
    )

    @F.arrow_udf("long")
    def compute_curve_key(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_keys(np.asarray(cells.flatten()).reshape(-1, axis_count), bits)
        )

    def add_curve_key(df: DataFrame) -> DataFrame:
        cells = F.transform(
            "points", lambda value: grid.at(grid.index_of(value))["cell"]
        )
        quantised_df = with_columns_no_pushdown(df, {"points": cells})
        return quantised_df.withColumn("curve_key", compute_curve_key("points")).drop(
            "points"
        )

    return add_curve_key
