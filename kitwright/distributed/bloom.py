"""A blocked Bloom filter for pre-filtering rows before a shuffle when the key set is too large to broadcast.

The filter is a small table with one row per block of eight 64-bit words. A key's hash selects a block, a word and a few
bits in that word. Building the filter takes one aggregation, and probing it takes one broadcast join lookup per row.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.scratch import materialize

# 64 MB of bits. The false positive rate is under 1% up to 33 million keys, 16% at 130 million and 60% at 500 million.
MAX_BLOCKS = 1 << 20
_BITS_PER_KEY = 16
_WORDS_PER_BLOCK = 8
_MAX_PROBES = 6


def possibly_matching(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    key_count: int,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return all rows whose ``column`` is in ``keys`` (a single column of the same type), plus some false positives.

    The filter grows with ``key_count`` up to ``max_blocks``, which caps the broadcast size. Beyond that, the false
    positive rate rises.
    """
    return sift(rows, column, keys, key_count, max_blocks)[0]


def sift(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    key_count: int,
    max_blocks: int = MAX_BLOCKS,
    stored: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see ``possibly_matching``) and definite non-matches.

    If ``stored`` is true, the filter is materialized eagerly instead of being rebuilt whenever either result is read.
    """
    num_blocks = min(
        key_count * _BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1, max_blocks
    )
    num_probes = min(
        max(
            round(math.log(2) * num_blocks * _WORDS_PER_BLOCK * 64 / max(key_count, 1)),
            1,
        ),
        _MAX_PROBES,
    )
    block_index, word_index, mask = _locate_key_bits(column, num_blocks, num_probes)

    words = F.array(
        *[
            F.bit_or(F.when(word_index == i, mask).otherwise(0))
            for i in range(_WORDS_PER_BLOCK)
        ]
    )
    bloom_df = (
        keys.toDF(column)
        .groupBy(block_index.alias("_block"))
        .agg(words.alias("_words"))
    )
    if stored:
        bloom_df = materialize(bloom_df)
    has_all_bits = F.col("_words")[word_index].bitwiseAND(mask) == mask
    is_hit = (block_index == F.col("_block")) & has_all_bits
    return rows.join(F.broadcast(bloom_df), is_hit, "left_semi"), rows.join(
        F.broadcast(bloom_df), is_hit, "left_anti"
    )


def _locate_key_bits(
    key_col: str, num_blocks: int, num_probes: int
) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index and bit mask, derived from disjoint bits of a single hash."""
    key_hash = F.xxhash64(key_col)
    bit_positions = [
        F.shiftright(key_hash, 3 + 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(num_probes)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    block = F.shiftrightunsigned(key_hash, 3 + 6 * num_probes) % num_blocks
    return (
        block,
        key_hash.bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int"),
        reduce(lambda acc, x: acc.bitwiseOR(x), bits),
    )
