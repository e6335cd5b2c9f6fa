"""Skew-tolerant equi-joins that always let Spark split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.bloom import possibly_matching, sift
from kitwright.distributed.scratch import materialize, materialize_counted

JoinKeys = str | Sequence[str]

MAX_BROADCAST_IDS = 2_000_000
MAX_LOOKUP_ROWS = 500_000


def skew_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on keys that may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but not when one side
    is already partitioned by an aggregation, or when the next operator would reuse the join's
    partitioning. Both are common with pre-aggregated inputs. A redundant null-safe equality on one
    key leaves the result unchanged but forces dedicated shuffles for the join, so the split is
    always allowed. Spark still switches to a broadcast join if one side turns out to be small.

    Only inner joins can be split on the right side, so for other join types it should have no hot keys.
    """
    right_aliases = {
        key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    equalities = [f"`{key}` = `{alias}`" for key, alias in right_aliases.items()]
    condition = " AND ".join([*equalities, equalities[0].replace(" = ", " <=> ")])
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*right_aliases.values())
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, block_rows: int = 128
) -> DataFrame:
    """Perform a salted inner join for keys that may be hot on both sides.

    AQE cannot detect skew caused by many-to-many fan-out. Each side of a key is therefore hashed into blocks
    according to its row count, and the block pairs are distributed over a fixed number of partitions. Both sides
    are read twice, so they should be materialized, and neither should contain many fully identical rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salt_cols = {"_left_block": "_left_blocks", "_right_block": "_right_blocks"}
    left_block_counts, right_block_counts = [
        side.groupBy(keys).agg(F.ceil(F.count("*") / block_rows).alias(count_col))
        for side, count_col in zip((left, right), salt_cols.values())
    ]
    block_counts = left_block_counts.join(right_block_counts, keys)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, own_salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            skew_join(rows, block_counts, keys)
            .withColumn(
                own_salt_col, F.pmod(F.xxhash64(*rows.columns), salt_cols[own_salt_col])
            )
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(salt_cols[other_salt_col]) - 1)),
            )
            .drop(*salt_cols.values())
            .repartition(num_partitions, *keys, *salt_cols)
        )

    return (
        add_salt(left, *salt_cols)
        .join(add_salt(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def tiled_left_join(
    left: DataFrame, right: DataFrame, keys: list[str], block_rows: int = 128
) -> DataFrame:
    """Perform a left join for keys that may be hot on both sides, such as a seal shared by many kits and packs.

    Only keys with more than ``block_rows`` right rows incur the extra shuffles of ``tiled_join``. The rest have a
    fan-out of at most ``block_rows`` and use ``skew_join``. The right side should be materialized.
    """
    key_counts = (
        right.dropna(subset=keys).groupBy(keys).agg(F.count("*").alias("_rows"))
    )
    hot_keys, count = materialize_counted(
        key_counts.filter(F.col("_rows") > block_rows).select(keys)
    )
    if not count:
        return skew_join(left, right, keys, "left")
    sides = materialize(left), right
    cold_dfs, hot_dfs = (
        [lookup_join(df, hot_keys, keys, how, count) for df in sides]
        for how in ("left_anti", "left_semi")
    )
    return tiled_join(*hot_dfs, keys, block_rows).unionByName(
        skew_join(*cold_dfs, keys, "left")
    )


def semi_join(rows: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in ``right``. Either side may have hot keys."""
    return skew_join(rows, right.select(on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key is null or absent from ``right``. Either side may have hot keys."""
    return skew_join(rows, right.select(on).distinct(), on, "left_anti")


def with_match_flag(
    rows: DataFrame, right: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's join key exists in ``right``."""
    right_keys = right.select(on).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, right_keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str, table_rows: int
) -> DataFrame:
    """Join a narrow lookup table of known row count: broadcast it if small enough, otherwise use ``skew_join``."""
    return (
        skew_join(rows, table, on, how)
        if table_rows > MAX_LOOKUP_ROWS
        else rows.join(F.broadcast(table), on, how)
    )


def prefilter_by_ids(
    rows: DataFrame, id_col: str, ids: DataFrame, id_count: int
) -> DataFrame:
    """Before a shuffle, drop rows whose ``id_col`` is not in ``ids``, a single ``bigint`` column.

    This is only an optimization for a subsequent join. If there are too many ids to broadcast, a size-capped Bloom
    filter is used instead, so the result may contain false positives.
    """
    if id_count > MAX_BROADCAST_IDS:
        return possibly_matching(rows, id_col, ids, id_count)
    return rows.join(F.broadcast(ids.toDF(id_col)), id_col, "left_semi")


def exclude_ids(
    rows: DataFrame, id_col: str, ids: DataFrame, id_count: int
) -> DataFrame:
    """Return exactly the rows whose ``id_col`` is not in ``ids``, a single ``bigint`` column.

    Reading the result does not shuffle any rows. Large id sets use a Bloom filter: only possible matches are joined
    with the ids, once, and the false positives are materialized. ``rows`` should therefore be cheap to rescan.
    """
    ids = ids.toDF(id_col)
    if id_count <= MAX_LOOKUP_ROWS:
        return rows.join(F.broadcast(ids), id_col, "left_anti")
    candidates_df, unmatched_df = sift(rows, id_col, ids, id_count, stored=True)
    return unmatched_df.unionByName(
        materialize(skew_join(candidates_df, ids, id_col, "left_anti"))
    )
