from functools import partial

import pytest
from pyspark.sql import functions as F

from kitwright.distributed import joins
from kitwright.distributed.bloom import possibly_matching, sift
from kitwright.distributed.joins import (
    MAX_BROADCAST_IDS,
    anti_join,
    with_match_flag,
    semi_join,
    skew_join,
    prefilter_by_ids,
    tiled_join,
    tiled_left_join,
)
from tests.support import to_multiset, get_final_plan, make_df

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled, in which a partition of a few thousand rows counts as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_matches_plain_join(spark, how):
    left = make_df(
        spark,
        "a int, b string, x int",
        [(1, "", 1), (1, "", 1), (0, "b", 2), (None, "b", 3), (2, None, 4)],
    )
    right = make_df(
        spark,
        "a long, b string, y int",
        [(1, "", 5), (1, "", 6), (None, "b", 7), (2, None, 8)],
    )

    assert to_multiset(skew_join(left, right, ["a", "b"], how)) == to_multiset(
        left.join(right, ["a", "b"], how)
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_splits_hot_key_when_plain_join_does_not(without_broadcasts, how):
    df = without_broadcasts.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    key_counts_df = df.filter("key % 2 = 0").groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("key")
            .agg(F.max(F.xxhash64(*joined_df.columns)).alias("top"))
            .agg(F.min("top"))
        )

    assert "skew=true" not in get_aggregation_plan(df.join(key_counts_df, "key", how))
    assert "skew=true" in get_aggregation_plan(skew_join(df, key_counts_df, "key", how))


def test_existence_joins_ignore_duplicate_keys_and_never_match_null(spark):
    left = make_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    right = make_df(spark, "key int", [(1,), (1,), (None,)])

    assert to_multiset(semi_join(left, right, "key")) == to_multiset([(1,), (1,)])
    assert to_multiset(anti_join(left, right, "key")) == to_multiset([(2,), (None,)])
    assert to_multiset(with_match_flag(left, right, "key", "found")) == to_multiset(
        [(1, True), (1, True), (2, False), (None, False)]
    )


def test_prefilter_switches_to_bloom_filter_above_broadcast_limit(spark):
    df = spark.range(5).toDF("kit")
    ids_df = spark.range(2)

    broadcast_df = prefilter_by_ids(df, "kit", ids_df, 2)
    bloom_df = prefilter_by_ids(df, "kit", ids_df, MAX_BROADCAST_IDS + 1)

    assert (
        to_multiset(broadcast_df) == to_multiset(bloom_df) == to_multiset([(0,), (1,)])
    )
    assert "bit_or" not in get_final_plan(broadcast_df) and "bit_or" in get_final_plan(
        bloom_df
    )


def test_prefilter_avoids_shuffle_above_broadcast_limit(without_broadcasts):
    id_count = MAX_BROADCAST_IDS + 100_000
    df = without_broadcasts.range(10 * id_count).toDF("kit")

    filtered_df = prefilter_by_ids(
        df, "kit", without_broadcasts.range(0, 10 * id_count, 10), id_count
    )

    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("kit") % 10 == 0), F.count_if(F.col("kit") % 10 > 0)
    ).first()
    assert true_positives == id_count and false_positives < 0.01 * 9 * id_count
    assert (
        "BroadcastHashJoin"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(("bits_per_key", "passing"), [(4, 0.18), (1, 0.66)])
def test_saturated_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, bits_per_key, passing
):
    df = spark.range(102_400).select(
        F.xxhash64("id").alias("kit"), (F.col("id") % 2 == 0).alias("is_wanted")
    )
    keys_df = df.filter("is_wanted").select("kit")

    filtered_df = possibly_matching(
        df, "kit", keys_df, 51_200, max_blocks=100 * bits_per_key
    )

    counts = dict(filtered_df.groupBy("is_wanted").count().collect())
    assert counts[True] == 51_200 and counts[False] < passing * 51_200


@pytest.mark.parametrize("lookup_rows", [1000, 0])
def test_exclude_ids_is_exact_and_avoids_shuffle(
    without_broadcasts, monkeypatch, lookup_rows
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", lookup_rows)
    monkeypatch.setattr(joins, "sift", partial(sift, max_blocks=1))
    rows = [(kit, n) for kit in (*range(900), None) for n in range(2)]
    df = make_df(without_broadcasts, "kit long, n int", rows)

    filtered_df = joins.exclude_ids(
        df, "kit", without_broadcasts.range(0, 1200, 3), 400
    )

    assert to_multiset(filtered_df) == to_multiset(
        [row for row in rows if row[0] is None or row[0] % 3]
    )
    assert "hashpartitioning" not in get_final_plan(filtered_df)


def test_tiled_join_matches_plain_join(spark):
    left = make_df(
        spark,
        "key int, x int",
        [(key, x) for key, n in [(1, 9), (3, 4), (None, 2)] for x in range(n)],
    )
    right = make_df(
        spark,
        "key int, y int",
        [(key, y % 5) for key, n in [(1, 7), (2, 8), (None, 1)] for y in range(n)],
    )

    assert to_multiset(tiled_join(left, right, "key", block_rows=2)) == to_multiset(
        left.join(right, "key")
    )


@pytest.mark.parametrize(("block_rows", "lookup_rows"), [(2, 10), (2, 0), (128, 10)])
def test_tiled_left_join_matches_plain_left_join(
    spark, monkeypatch, block_rows, lookup_rows
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", lookup_rows)
    left = make_df(
        spark,
        "key int, x int",
        [(key, x % 3) for key in (1, 3, 4, None) for x in range(5)],
    )
    key_counts = [(1, 7), (2, 8), (3, 2), (None, 4)]
    right = make_df(
        spark,
        "key int, y int",
        [(key, y % 5) for key, n in key_counts for y in range(n)],
    )

    assert to_multiset(
        tiled_left_join(left, right, ["key"], block_rows=block_rows)
    ) == to_multiset(left.join(right, "key", "left"))
