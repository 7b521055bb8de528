"""Compute globally ordered running totals without moving the table to a single partition."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RANGE_BYTES = 32 << 20
# Caps the range lookup table embedded in the query plan. Past this limit, ranges grow in size.
MAX_RANGES = 100_000


def max_range_bytes(table_bytes: int) -> int:
    """Return the maximum target size of a range partition, in bytes."""
    return max(RANGE_BYTES, math.ceil(table_bytes / MAX_RANGES))


@dataclass(frozen=True)
class StepFunction:
    """A small lookup table embedded in the query plan, keyed by an inclusive `lower` bound."""

    rows: Column
    count: int

    @classmethod
    def collect(cls, steps: DataFrame) -> StepFunction:
        """Collect `steps` to the driver as a literal. The caller must bound its size."""
        sorted_steps = F.sort_array(
            F.collect_list(F.struct("lower", *steps.drop("lower").columns))
        )
        aggregated_df = steps.agg(sorted_steps.alias("steps"))
        steps_json, count = aggregated_df.select(
            F.to_json("steps"), F.size("steps")
        ).first()
        schema = ArrayType(aggregated_df.schema["steps"].dataType.elementType)
        return cls(F.from_json(F.lit(steps_json), schema), count)

    def index_of(self, value: Column) -> Column:
        """Return the index of the last step with `lower <= value`, using binary search."""

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(self.rows, index + stride)["lower"] <= value
            return F.when(can_advance, index + stride).otherwise(index)

        strides = [1 << power for power in range(self.count.bit_length(), -1, -1)]
        return F.aggregate(F.lit(strides), F.lit(0), advance)

    def at(self, index: Column) -> Column:
        return F.get(self.rows, index)


class RunningTotals:
    """Exclusive prefix sums of weight columns over a global sort order.

    Range boundaries and per-range offsets are computed from only the narrow `order` and weight
    columns. The boundaries are then fixed, so wide rows are shuffled only once and a retried
    task receives the same rows.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        order: Sequence[str],
        weights: Mapping[str, Column],
        table_bytes: int = 0,
    ):
        self._order, self._weights = order, weights
        parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(parallelism, math.ceil(table_bytes / max_range_bytes(table_bytes))),
            MAX_RANGES,
        )
        sums = (F.sum(weight).alias(name) for name, weight in weights.items())
        ranges_df = (
            keys_df.repartitionByRange(num_partitions, *order)
            .withColumn("_range", F.spark_partition_id())
            .groupBy("_range")
            .agg(F.min(F.struct(*order)).alias("lower"), *sums)
        )
        running_window = Window.orderBy("_range")
        offsets = (
            (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in weights
        )
        self._ranges = StepFunction.collect(ranges_df.select("lower", *offsets))

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Range-sort `rows` (the rows of `keys_df` plus any extra columns) and add the totals."""
        ranges, range_id = self._ranges, F.col("_range")
        running_window = (
            Window.partitionBy(range_id)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals = {
            name: ranges.at(range_id)[name]
            + F.sum(weight).over(running_window)
            - weight
            for name, weight in self._weights.items()
        }
        return (
            rows.withColumn("_range", ranges.index_of(F.struct(*self._order)))
            .repartitionById(max(ranges.count, 1), range_id)
            .withColumns(totals)
            .drop("_range")
        )
