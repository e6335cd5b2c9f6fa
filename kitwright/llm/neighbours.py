"""Pair each document with the next one in id order, without an unpartitioned window over the whole table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitwright.distributed.scratch import lean_scratch, materialize

# The low bits of monotonically_increasing_id hold the row number within a partition.
_ROW_BITS = 33
_BLOCK_BITS = 7


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by descending id, wrapping from the last row to the first.

    Null texts become empty strings, and null ids sort last. The sorted rows are split into small blocks, and each
    block's first row is copied to the previous block, so window partitions are bounded by the block size.
    """
    sort_keys = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select("doc_id", F.ifnull("text", F.lit("")).alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with lean_scratch():
        rows = materialize(
            sorted_texts.withColumn("place", F.monotonically_increasing_id())
        )

    row_id = F.col("place")
    is_partition_start = row_id % (1 << _ROW_BITS) == 0
    is_block_start = row_id % (1 << _BLOCK_BITS) == 0
    # There is only one row per partition, so the unpartitioned windows below stay small.
    partition_bounds = rows.groupBy(F.shiftright(row_id, _ROW_BITS)).agg(
        F.min(row_id).alias("place"), F.max(row_id).alias("last")
    )
    previous_row_id = F.coalesce(
        F.lag("last").over(Window.orderBy(row_id)),
        F.max("last").over(Window.partitionBy()),
    )
    partition_starts = rows.filter(is_partition_start).join(
        partition_bounds.select(row_id, previous_row_id.alias("after")), "place"
    )
    block_starts = rows.filter(is_block_start & ~is_partition_start).withColumn(
        "after", row_id - 1
    )
    overlap_rows = partition_starts.unionByName(block_starts).withColumn(
        "is_guest", F.lit(True)
    )

    block_window = Window.partitionBy(F.shiftright("after", _BLOCK_BITS)).orderBy(
        "after", "is_guest"
    )
    with_overlap = rows.withColumns(
        {"after": row_id, "is_guest": F.lit(False)}
    ).unionByName(overlap_rows)
    paired = with_overlap.withColumn("next_text", F.lead("text").over(block_window))
    return paired.filter(~F.col("is_guest")).select("doc_id", "text", "next_text")
