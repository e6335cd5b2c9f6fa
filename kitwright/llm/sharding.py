"""K-d tree partitioning of documents into shards of near-equal byte size, clustered by metadata.

Each node is split along the dimension with the widest range, at the point that divides its bytes in proportion to
the shard counts of its two children (the weighted median if the counts are equal). All nodes at the same depth are
split together. The medians are exact and computed from running totals over balanced range partitions, so large
nodes and skewed values are never handled by a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import (
    advance,
    lean_scratch,
    materialize,
    materialize_with_metrics,
    release,
)
from kitwright.distributed.sequences import Sequences
from kitwright.llm.frames import pack_columns, unpack_columns


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    size: str,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    id: str = "doc_id",
    group: str | None = None,
) -> DataFrame:
    """Add a 0-based ``shard`` id and ``slot``, the 0-based row number within the shard, ordered by id.

    Every row gets its own slot, including duplicates. Null and non-finite coordinates sort first and do not affect
    ranges. Ties are broken by group and id, so shards stay balanced even if rows have identical metadata.
    A size that is null or below 1 counts as 1. Rows and groups are never split, so a shard exceeds the target by at
    most the largest of them. A row or group larger than the target counts as a full shard, and the other shards share
    the remaining bytes. Empty input gives an empty result. Existing ``shard`` and ``slot`` columns are replaced.

    Args:
        dimensions: Columns to split along. Numbers, dates and timestamps are used directly; other types are hashed.
            Each node's ranges are normalized by those of the whole table.
        size: The column holding each row's size in bytes.
        target_bytes: The target shard size. Specify either this or ``shards``.
        shards: The number of leaf nodes. The target shard size is the total bytes divided by this number.
        group: Rows with the same non-null value in this column are co-located in one shard, regardless of group size.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and either a positive target_bytes or a positive shards"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    coordinates = dict(
        zip(axes, map(_to_coordinate, dimensions, docs.select(*dimensions).schema))
    )
    packed = pack_columns(
        docs,
        serial=F.monotonically_increasing_id(),
        id=F.col(id),
        size=F.greatest(F.col(size).cast("long"), F.lit(1)),
        group=(
            F.when(F.col(group).isNotNull(), F.xxhash64(group))
            if group
            else F.lit(None).cast("long")
        ),
        **coordinates,
    )
    with lean_scratch():
        ranges = {axis: F.max(axis) - F.min(axis) for axis in axes}
        packed, metrics = materialize_with_metrics(
            packed, bytes=F.sum("size"), **ranges
        )
        total_bytes = metrics["bytes"] or 1
        shards = shards or math.ceil(total_bytes / target_bytes)
        members = materialize(_with_units(packed, axes))
        min_exprs = [F.min(name).alias(name) for name in ("group", "id", *axes)]
        units = _build_root_node(
            members.groupBy("unit").agg(F.sum("size").alias("size"), *min_exprs),
            shards,
            total_bytes,
        )
        for _ in range((shards - 1).bit_length()):
            units = _split_nodes(units, {axis: metrics[axis] or 1.0 for axis in axes})
        assignments = skew_join(
            members.select("serial", "id", "size", "unit"),
            units.select("unit", "shard"),
            "unit",
        )
        numbered = Sequences.of(assignments, ["shard"], ["id", "size", "serial"]).scan(
            totals={"count": F.lit(1)}
        )
    sharded = packed.join(numbered.rows.select("serial", "shard", "count"), "serial")
    return unpack_columns(
        sharded, {"shard": F.col("shard"), "slot": F.col("count") - 1}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, as one Parquet file per shard sorted by slot."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _to_coordinate(name: str, field: StructField) -> Column:
    value = F.col(name)
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(field.dataType, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _with_units(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Give each row its group's coordinates and add ``unit``, the id of the unsplittable group or ungrouped row."""
    min_exprs = [F.min(name).alias(name) for name in ("serial", *axes)]
    groups = (
        df.filter(F.col("group").isNotNull())
        .groupBy("group")
        .agg(F.struct(F.count("*").alias("rows"), *min_exprs).alias("shared"))
    )
    group_stats = F.col("shared")
    return skew_join(
        df, groups.filter(group_stats["rows"] > 1), "group", "left"
    ).select(
        "serial",
        "id",
        "size",
        "group",
        F.coalesce(group_stats["serial"], "serial").alias("unit"),
        *[F.coalesce(group_stats[axis], axis).alias(axis) for axis in axes],
    )


def _build_root_node(units: DataFrame, shards: int, total_bytes: int) -> DataFrame:
    """Materialize the units as the root node, capping each unit's size at the shard size to avoid empty leaves."""
    size = F.col("size")
    target_bytes = math.ceil(total_bytes / shards)
    root = units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    units, metrics = materialize_with_metrics(root, largest=F.max(size))
    if (metrics["largest"] or 0) <= target_bytes:
        return units
    num_oversized, prev_oversized = 0, -1
    while prev_oversized < num_oversized < shards:
        prev_oversized, (num_oversized, remaining_bytes) = (
            num_oversized,
            units.agg(
                F.count_if(size > target_bytes),
                F.sum(F.when(size <= target_bytes, size)),
            ).first(),
        )
        target_bytes = math.ceil(
            (remaining_bytes or 1) / max(shards - num_oversized, 1)
        )
    return advance(units, units.withColumn("size", F.least(size, F.lit(target_bytes))))[
        0
    ]


def _split_nodes(units: DataFrame, global_ranges: dict[str, float]) -> DataFrame:
    """Assign the materialized units to child nodes, each identified by its first ``shard`` and count of ``leaves``."""
    normalized_ranges = F.array(
        *[
            (F.max(axis) - F.min(axis)) / global_range
            for axis, global_range in global_ranges.items()
        ]
    )
    split_axis = F.array_position(
        normalized_ranges, F.array_max(normalized_ranges)
    ).cast("int")
    nodes = materialize(
        units.groupBy("shard").agg(
            split_axis.alias("widest"), F.sum("size").alias("bytes")
        )
    )
    coordinate = F.element_at(F.array(*global_ranges), F.col("widest"))
    projected = skew_join(units, nodes, "shard").withColumn("value", coordinate)
    ordered = Sequences.of(
        projected, ["shard"], ["value", "group", "id", "size", "unit"]
    )

    leaves = F.col("leaves")
    left_leaves = F.shiftright("leaves", 1)
    is_left = (F.col("end") - F.col("size") / 2) / F.col("bytes") < left_leaves / leaves
    children = ordered.scan(totals={"end": F.col("size")}).rows.withColumns(
        {
            "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
            "leaves": F.when(is_left, left_leaves).otherwise(leaves - left_leaves),
        }
    )
    next_level = materialize(children.select(units.columns))
    release(units, nodes, ordered.stored)
    return next_level
