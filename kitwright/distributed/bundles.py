"""Left joins that collect each key's right-side rows into an array (a bundle), which is exploded without a shuffle.

A key that exceeds the size limit gets an empty array instead, and only its left rows go through a fallback join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import tiled_left_join


def collect_bundle(columns: Sequence[str], size_col: str, max_size: int) -> Column:
    """Aggregate a group's rows into an array of structs, or an empty array if the group exceeds ``max_size``.

    Every row must carry its group's size in ``size_col``.
    """
    return F.collect_list(F.when(F.col(size_col) <= max_size, F.struct(*columns)))


def is_oversized_bundle(bundle_col: str) -> Column:
    """Return whether the key exceeded the bundle size limit. False for a null bundle, which marks an unmatched key."""
    return F.array_size(bundle_col).eqNullSafe(0)


def explode_bundles(
    df: DataFrame, bundle_col: str, keys: list[str], right: DataFrame | None
) -> DataFrame:
    """Explode bundles into one row per matching right row. Unmatched rows appear once, padded with nulls.

    Args:
        bundle_col: Name of the array column that holds the bundles.
        right: Materialized right side, including all rows omitted from oversized bundles. May be ``None`` only if no
            rows were omitted.
    """
    exploded_df = (
        df.filter(~is_oversized_bundle(bundle_col))
        .select("*", F.inline_outer(bundle_col))
        .drop(bundle_col)
    )
    if right is None:
        return exploded_df
    return tiled_left_join(
        df.filter(is_oversized_bundle(bundle_col)).drop(bundle_col), right, keys
    ).unionByName(exploded_df)
