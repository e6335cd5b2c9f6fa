import math
import random

import pytest
from pyspark.sql import functions as F

from kitwright.llm.queries import find_nearest_vectors, read_table
from kitwright.llm.search import TilingConfig, find_nearest_neighbours, search
from kitwright.llm.sql import NEAREST_VECTORS_SQL
from tests.llm.corpus import write_input_folder, query_duckdb, with_conflicting_columns
from tests.support import to_multiset, make_df

INTEGERS = "vec_id long, embedding array<long>"
FLOATS = "vec_id long, embedding array<float>"


def reference_search(rows, is_query, k):
    results = []
    for index, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = rows[:index] + rows[index + 1 :]
            top_k = sorted(
                (-sum(a * b for a, b in zip(query, vector)), id)
                for id, vector in candidates
            )[:k]
            results += [
                (query_id, rank, id, -negated_score)
                for rank, (negated_score, id) in enumerate(top_k, 1)
            ]
    return results


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(side_values=100, fan_in=3)]
)
def test_tiled_search_matches_brute_force_with_ties_and_duplicates(spark, tiling):
    rng = random.Random(1)
    rows = [
        (id, [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 3, 3]))])
        for id in range(-150, 150)
    ]
    rows += rows[:20] + [(0, [9, 9, 9])]
    rng.shuffle(rows)
    vectors_df = with_conflicting_columns(
        make_df(spark, INTEGERS, rows), "query_id", "rank", "score"
    )

    result_df = find_nearest_neighbours(
        vectors_df, F.col("vec_id") % 5 == 0, 7, tiling=tiling
    )

    assert to_multiset(result_df) == to_multiset(
        reference_search(rows, lambda id: id % 5 == 0, 7)
    )


@pytest.mark.parametrize("large", [2**28, 2**31])
def test_scores_are_exact_beyond_double_precision(spark, large):
    rows = [(0, [large, 1]), (1, [large, 1]), (2, [large, 2]), (3, [-large, 3])]

    result_df = find_nearest_neighbours(
        make_df(spark, INTEGERS, rows), F.col("vec_id") == 0, 10
    )

    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 2, large**2 + 2), (0, 2, 1, large**2 + 1), (0, 3, 3, 3 - large**2)]
    )


def test_search_accepts_separate_query_table_of_float_vectors(spark):
    candidates_df = make_df(
        spark, FLOATS, [(1, [0.5, 0.0]), (2, [0.25, 1.0]), (3, [-1.0, 0.0])]
    )

    assert to_multiset(
        search(make_df(spark, FLOATS, [(1, [1.0, 0.5])]), candidates_df, 2)
    ) == to_multiset([(1, 1, 2, 0.75), (1, 2, 1, 0.5)])


def test_query_matches_reference_sql_with_edge_case_vectors(spark, data_root, tmp_path):
    sample_df = read_table(spark, str(data_root / "sf0.01"), "embeddings").select(
        "vec_id", "embedding"
    )
    edge_cases = [
        (1000, None),
        (1100, [1.0, None]),
        (1200, [math.nan]),
        (1300, [-math.inf]),
        (None, [9.0]),
        (-100, [-0.0001]),
    ]
    embeddings_df = sample_df.union(make_df(spark, FLOATS, edge_cases)).union(
        sample_df.filter("vec_id < 2")
    )

    rows = find_nearest_vectors(
        spark, write_input_folder(tmp_path, embeddings=embeddings_df)
    ).collect()

    assert to_multiset(rows) == to_multiset(
        query_duckdb(NEAREST_VECTORS_SQL, embeddings=embeddings_df)
    )
    assert {row.query_id for row in rows} == {-100, 0, 100, 200, 300, 400}


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            make_df(spark, INTEGERS, rows), F.lit(True), 3
        ).collect()
        == []
    )
