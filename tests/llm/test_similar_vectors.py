import math
from itertools import combinations_with_replacement

import numpy as np
import pytest

from kitwright.llm.grid_order import Grid, IntervalJoin, to_unit_vectors
from kitwright.llm.queries import read_table, find_similar_vector_groups
from kitwright.llm.similar_vectors import (
    group_similar_vectors,
    find_nearby_interval_pairs,
)
from kitwright.llm.sql import SIMILAR_VECTOR_GROUPS_SQL
from tests.llm.corpus import query_duckdb, with_conflicting_columns
from tests.support import to_multiset, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_groups(vectors, min_cosine=0.95):
    """Return each vector's degree and component ID (lowest reachable index) from the full cosine similarity matrix."""
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        updated_ids := np.where(adjacency, component_ids, len(component_ids)).min(
            axis=1
        ),
        component_ids,
    ):
        component_ids = updated_ids
    return (adjacency.sum(axis=1) - 1).tolist(), component_ids.tolist()


def generate_clustered_vectors(seed, n_rows, dimensions, n_clusters, noise):
    rng = np.random.default_rng(seed)
    centroids = to_unit_vectors(rng.normal(size=(n_clusters, dimensions)))
    return (
        centroids[rng.integers(n_clusters, size=n_rows)]
        + rng.normal(size=(n_rows, dimensions)) * noise
    )


def sort_by_grid_cell(vectors, grid):
    return vectors[
        np.lexsort(
            np.floor(grid.positions(to_unit_vectors(vectors)) / grid.epsilon).T[::-1]
        )
    ]


@pytest.mark.parametrize(
    ("dimensions", "noise", "min_cosine"),
    [(3, 0.02, 0.999), (16, 0.06, 0.95), (64, 0.2, 0.4)],
)
def test_interval_join_matches_brute_force(dimensions, noise, min_cosine):
    grid = Grid(np.eye(dimensions)[:, :8], min_cosine)
    vectors = sort_by_grid_cell(
        generate_clustered_vectors(1, 700, dimensions, 30, noise), grid
    )
    join = IntervalJoin(vectors, np.ones(700, np.int64), grid, leaf_rows=16)

    join.join(range(700), range(700))

    assert (
        join.links.tolist(),
        join.roots(np.arange(700)).tolist(),
    ) == reference_groups(vectors, min_cosine)


def test_distant_intervals_are_pruned():
    grid = Grid(np.eye(4), 0.999)
    vectors = sort_by_grid_cell(np.random.default_rng(2).normal(size=(20_000, 4)), grid)
    join = IntervalJoin(vectors, np.ones(20_000, np.int64), grid, leaf_rows=128)

    join.join(range(20_000), range(20_000))

    assert 0 < join.compared < 0.15 * 20_000**2 / 2


def test_dense_cluster_is_connected_without_pairwise_comparisons():
    join = IntervalJoin(
        generate_clustered_vectors(3, 50_000, 8, 1, 0.001),
        np.full(50_000, 2),
        Grid(np.eye(8), 0.95),
    )

    join.join(range(50_000), range(50_000))

    assert (
        join.compared == 0
        and set(join.links) == {2 * 49_999}
        and not join.roots(np.arange(50_000)).any()
    )


def test_pairs_only_nearby_blocks_across_interval_levels(spark):
    boxes = [
        (2, number, [number / 10, number % 2 * 0.2], [number / 10 + 0.05, 0.2])
        for number in range(300)
    ]
    blocks_df = make_df(
        spark,
        "length int, number long, low array<double>, high array<double>",
        [*boxes, (3, *boxes[0][1:])],
    )

    pairs_df = find_nearby_interval_pairs(blocks_df, axes=2, count=300, epsilon=0.3)

    nearby_pairs = [
        (2, *pair)
        for pair in combinations_with_replacement(range(300), 2)
        if pair[1] - pair[0] <= 3
    ]
    assert to_multiset(pairs_df) == to_multiset([*nearby_pairs, (3, 0, 0)])


def test_duplicates_clusters_and_chains_across_blocks_match_brute_force(scattered):
    angles = np.arange(0, 3, 0.25)
    chain = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((len(angles), 10))]
    )
    loose_clusters = generate_clustered_vectors(4, 500, 12, 60, 0.07)
    vectors = np.vstack(
        [
            loose_clusters,
            chain,
            generate_clustered_vectors(5, 400, 12, 1, 0.01),
            loose_clusters[[7] * 200],
        ]
    )
    vectors = np.random.default_rng(6).permutation(vectors)
    vectors_df = make_df(scattered, VECTOR_SCHEMA, enumerate(vectors.tolist()))

    result_df = group_similar_vectors(vectors_df, sample_rows=200, block_rows=50)

    degrees, component_ids = reference_groups(vectors)
    assert to_multiset(result_df) == to_multiset(
        [
            (id, degrees[id], component_ids[id], component_ids[id] == id)
            for id in range(len(vectors))
        ]
    )


def test_handles_edge_case_vectors_and_ids(spark):
    long_vector = [1.0] * 20_000
    cases = [
        *[
            ((id, vector), (0, id))
            for id, vector in enumerate(
                [None, [], [0.0, -0.0], [0.0, -0.0], [3.0, None, 4.0]]
            )
        ],
        *[
            ((id, [value, 1.0]), (0, id))
            for id, value in enumerate([math.nan, math.nan, math.inf, -math.inf], 5)
        ],
        *[
            ((id, [3 * scale, 4 * scale]), (5, 10))
            for id, scale in [(10, 1), (10, 1), (None, 2), (12, 1e300)]
        ],
        *[((id, [3e-300, 4e-300]), (5, 10)) for id in (13, 2**63 - 1)],
        ((13, [-3.0, -4.0]), (0, 13)),
        ((None, [4.0, -3.0]), (0, None)),
        ((14, [3.0, 4.0, 0.0]), (0, 14)),
        # The first two have a cosine similarity of exactly 19 / 20; the third is just below that threshold.
        ((20, [1.0, 0.0, 0.0, 0.0, 0.0]), (1, 20)),
        ((21, [19.0, 6.0, 1.0, 1.0, 1.0]), (1, 20)),
        ((22, [19.0, -6.0, -1.0, -1.0, -1.00000001]), (0, 22)),
        ((30, long_vector), (1, 30)),
        ((31, [2.0, *long_vector[1:]]), (1, 30)),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, [row for row, _ in cases]),
        "n_links",
        "kept",
        "node",
        "length",
    )

    result_df = group_similar_vectors(vectors_df)

    assert to_multiset(result_df) == to_multiset(
        [
            (id, degree, component_id, id == component_id)
            for (id, _), (degree, component_id) in cases
        ]
    )


def test_query_matches_reference_sql(spark, data_root):
    input_dir = str(data_root / "sf0.01")

    result_df = find_similar_vector_groups(spark, input_dir)

    assert to_multiset(result_df) == to_multiset(
        query_duckdb(
            SIMILAR_VECTOR_GROUPS_SQL,
            embeddings=read_table(spark, input_dir, "embeddings"),
        )
    )
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(make_df(spark, VECTOR_SCHEMA, [])).collect() == []
