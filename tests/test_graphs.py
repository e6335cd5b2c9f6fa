import random
from collections import defaultdict
from functools import cache

import pytest

from kitwright.distributed import graphs
from tests.support import to_multiset, make_df

EDGE_SCHEMA = "source long, target long"
CHAIN = [(node, node + 1) for node in range(500)]


def random_edges(seed, nodes=60, edges=70):
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *range(nodes - 2)]
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(edges)]


def find_reachable_nodes(edges):
    """Return the transitive closure, mapping each source to the nodes reachable through one or more edges."""
    closure = defaultdict(set)
    while any(
        not ({target} | closure[target]) <= closure[source] for source, target in edges
    ):
        for source, target in edges:
            closure[source] |= {target} | closure[target]
    return closure


@pytest.fixture
def passes(monkeypatch):
    """Spy on `materialize_counted` and return a list with one entry per materialized iteration."""
    calls, original = [], graphs.materialize_counted
    monkeypatch.setattr(
        graphs, "materialize_counted", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_chain_roots_match_sequential_traversal(spark, passes):
    rng = random.Random(1)
    parents = dict(CHAIN) | {
        node: rng.randrange(1000, 1060) for node in range(1000, 1050)
    }
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2}

    def find_root(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    actual = graphs.find_chain_roots(
        make_df(spark, "node long, parent long", parents.items())
    )

    assert to_multiset(actual) == to_multiset(
        [(node, *find_root(node)) for node in parents]
    )
    assert len(passes) <= 12


def test_connected_components_match_transitive_closure(scattered):
    edges = random_edges(2, edges=45)
    closure = find_reachable_nodes(
        edges + [(target, source) for source, target in edges]
    )

    actual = graphs.find_connected_components(make_df(scattered, EDGE_SCHEMA, edges))

    assert to_multiset(actual) == to_multiset(
        [
            (node, min(group), len(group))
            for node, group in closure.items()
            if len(group) > 1
        ]
    )


def test_connected_components_converge_quickly_on_long_chain(spark, passes):
    actual = graphs.find_connected_components(make_df(spark, EDGE_SCHEMA, CHAIN))

    assert to_multiset(actual) == to_multiset([(node, 0, 501) for node in range(501)])
    assert len(passes) <= 10


def test_hot_key_does_not_cause_pair_explosion(spark):
    members = spark.range(200_000).selectExpr("id", "'same' AS value")

    actual = graphs.find_components_by_shared_keys(members, "id", ["value"])

    assert to_multiset(actual.groupBy("group_id", "group_size").count()) == to_multiset(
        [(0, 200_000, 200_000)]
    )


@pytest.mark.parametrize("acyclic", [False, True])
def test_longest_paths_match_recursive_search(spark, acyclic):
    edges = [
        tuple(sorted(edge)) if acyclic else edge
        for edge in random_edges(3, edges=110 if acyclic else 70)
    ]
    closure = find_reachable_nodes(edges)

    @cache
    def get_longest_path_length(node):
        if any(descendant in closure[descendant] for descendant in closure[node]):
            return None
        return max(
            (
                get_longest_path_length(target) + 1
                for source, target in edges
                if source == node
            ),
            default=0,
        )

    actual = graphs.compute_longest_path_lengths(make_df(spark, EDGE_SCHEMA, edges))

    assert to_multiset(actual) == to_multiset(
        {(source, get_longest_path_length(source)) for source, _ in edges}
    )


def test_longest_paths_converge_quickly_on_long_chain_with_leaf_at_every_level(
    spark, passes
):
    actual = graphs.compute_longest_path_lengths(
        make_df(spark, EDGE_SCHEMA, CHAIN + [(node, -1) for node in range(500)])
    )

    assert to_multiset(actual) == to_multiset(
        [(node, 500 - node) for node in range(500)]
    )
    assert len(passes) <= 12


def test_cycle_detection_excludes_nodes_between_cycles(spark):
    bridged_cycles = [
        (101, 102),
        (102, 101),
        (102, 103),
        (103, 104),
        (104, 105),
        (105, 106),
        (106, 105),
        (107, 107),
    ]
    edges = random_edges(4, edges=85) + bridged_cycles
    closure = find_reachable_nodes(edges)

    actual = {
        row.node
        for row in graphs.find_cycle_nodes(make_df(spark, EDGE_SCHEMA, edges)).collect()
    }

    assert actual == {node for node, reachable in closure.items() if node in reachable}
    assert actual & set(range(100, 110)) == {101, 102, 105, 106, 107}
