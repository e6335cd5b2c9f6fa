"""Rank rows by ascending id within each group, using compressed bitmaps instead of a sort.

Each id sets one bit in a 64-bit *word*. Words are merged map-side before the shuffle, and only non-zero words are
stored. Up to 64 adjacent words form a *container*, with a summary word marking which are present and a prefix count of
the set bits before each. A radix tree over the containers provides the prefix count for each container. Computing a
rank then takes two population counts and a lookup. Containers and nodes hold a bounded number of entries regardless of
group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import materialize, materialize_with_metrics
from kitwright.distributed.sequences import Sequences
from kitwright.llm.frames import let, alias_columns, hint_shuffle_join, record

_WORD_BITS = 6
_NODE_BITS = 7


def with_ranks(df: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a 0-based ``rank`` and ``group_rows`` to a materialized DataFrame with non-null ``group`` and long ``id`` columns.

    One bit cannot represent multiple rows. When a group has a duplicate id, only the rows in that id's word are
    range-partitioned and sorted, by id and then by the ``tiebreakers`` columns, which must make the order unique.
    """
    # Flipping the sign bit preserves id order under an unsigned interpretation.
    word_no = F.shiftrightunsigned(F.col("id").bitwiseXOR(F.lit(-(2**63))), _WORD_BITS)
    indexed_df = df.withColumn("word_no", word_no).withColumn(
        "node", F.shiftright("word_no", _WORD_BITS)
    )
    bits = F.bit_or(_bit_mask(F.col("id")))
    words_df, metrics = materialize_with_metrics(
        indexed_df.groupBy("group", "node", "word_no").agg(
            *alias_columns(bits=bits, repeats=F.count("*") - F.bit_count(bits))
        ),
        repeats=F.sum("repeats"),
        differing=F.min("node").bitwiseXOR(F.max("node")),
    )
    containers_df = _with_offsets(
        materialize(_build_containers(words_df)),
        (metrics["differing"] or 0).bit_length(),
    )

    positioned_df = indexed_df.withColumn("in_word", F.lit(None).cast("long"))
    if metrics["repeats"]:
        join_keys = ["group", "word_no"]
        collision_words_df = words_df.filter("repeats > 0").select(join_keys)
        sequences = Sequences.of(
            skew_join(indexed_df, collision_words_df, join_keys, "left_semi"),
            join_keys,
            ["id", *tiebreakers],
        )
        numbered_df = sequences.scan(totals={"in_word": F.lit(1)}).rows.withColumn(
            "in_word", F.col("in_word") - 1
        )
        positioned_df = skew_join(
            positioned_df, collision_words_df, join_keys, "left_anti"
        ).unionByName(numbered_df)

    word = F.col("words")[_count_bits_below(F.col("summary"), F.col("word_no"))]
    rank = (
        F.col("before")
        + word["before"]
        + F.coalesce("in_word", _count_bits_below(word["bits"], F.col("id")))
    )
    joined_df = skew_join(
        positioned_df, hint_shuffle_join(containers_df), ["group", "node"]
    )
    return joined_df.select(*df.columns, rank.alias("rank"), "group_rows")


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the low six bits of ``position``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def _count_bits_below(word: Column, position: Column) -> Column:
    high_mask = F.call_function(
        "shiftleft", F.lit(-1).cast("long"), position.bitwiseAND(63).cast("int")
    )
    return F.bit_count(word.bitwiseAND(F.bitwise_not(high_mask)))


def _count_rows_before(entry: Column, entries: Column) -> Column:
    """Sum ``rows`` over the entries whose ``number`` is less than that of ``entry``."""
    preceding_entries = F.filter(entries, lambda x: x["number"] < entry["number"])
    return F.aggregate(
        preceding_entries, F.lit(0).cast("long"), lambda acc, x: acc + x["rows"]
    )


def _build_containers(words_df: DataFrame) -> DataFrame:
    """Build one container per group and ``node``, with its ``rows``, ``summary``, and ordered ``words`` with row offsets."""
    row_count = F.bit_count("bits") + F.col("repeats")
    entries = F.col("entries")
    entry = record(number=F.col("word_no"), bits=F.col("bits"), rows=row_count)
    containers_df = words_df.groupBy("group", "node").agg(
        *alias_columns(
            summary=F.bit_or(_bit_mask(F.col("word_no"))),
            rows=F.sum(row_count),
            entries=F.collect_list(entry),
        )
    )
    words_by_slot = F.map_from_arrays(
        F.transform(
            entries, lambda x: _count_bits_below(F.col("summary"), x["number"])
        ),
        F.transform(
            entries,
            lambda x: record(bits=x["bits"], before=_count_rows_before(x, entries)),
        ),
    )
    return containers_df.select(
        "group",
        "node",
        "rows",
        "summary",
        slot_map_to_array(words_by_slot).alias("words"),
    )


def slot_map_to_array(slot_map: Column) -> Column:
    """Convert a map with consecutive 0-based keys to an array of its values in key order."""
    return let(
        slot_map,
        lambda mapping: F.transform(
            F.sequence(F.lit(0), F.size(mapping) - 1), lambda slot: mapping[slot]
        ),
    )


def _with_offsets(nodes_df: DataFrame, num_bits: int) -> DataFrame:
    """Add the in-group row offset ``before`` and ``group_rows`` to materialized nodes that differ only in the low ``num_bits`` bits."""
    if num_bits <= 0:
        return nodes_df.withColumns({"before": F.lit(0), "group_rows": F.col("rows")})
    children = F.col("children")
    parents_df = nodes_df.groupBy(
        "group", F.shiftright("node", _NODE_BITS).alias("node")
    ).agg(
        *alias_columns(
            rows=F.sum("rows"),
            children=F.collect_list(record(number=F.col("node"), rows=F.col("rows"))),
        )
    )
    parent_offset = F.col("before")
    child_offsets = F.transform(
        children,
        lambda child: record(
            node=child["number"],
            before=parent_offset + _count_rows_before(child, children),
        ),
    )
    offsets_df = _with_offsets(materialize(parents_df), num_bits - _NODE_BITS).select(
        "group", "group_rows", F.inline(child_offsets)
    )
    return nodes_df.join(hint_shuffle_join(offsets_df), ["group", "node"])
