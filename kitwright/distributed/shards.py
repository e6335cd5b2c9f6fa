"""Co-partition tables into numbered shards so that subsequent joins and aggregations avoid a shuffle.

A join, aggregation or window needs no extra shuffle as long as ``SHARD_COLUMN`` is one of its keys. The shard count
scales with the data size, which keeps per-task memory bounded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_COLUMN = "_shard"


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that limits each task to about ``rows_per_task`` rows, with at least one task per core."""
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class Shards:
    """A fixed number of shards, each processed by one task."""

    count: int

    def of(self, id_column: str) -> Column:
        """Hash an id column to a shard number."""
        return F.pmod(
            F.xxhash64(F.col(id_column).cast("long")), F.lit(self.count)
        ).cast("int")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` using ``SHARD_COLUMN`` as the partition id."""
        return df.repartitionById(self.count, SHARD_COLUMN)
