"""Iterative graph algorithms built from joins and aggregations.

There is no depth limit. Each iteration materializes its result and releases the previous one, so losing an executor
costs at most one iteration. Only a count is returned to the driver to check convergence. Nodes are ``bigint`` ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import (
    advance,
    materialize,
    materialize_counted,
    release,
)

# Path lengths within a cycle double on every iteration. No real path is this long, so clamping does not affect results.
_INFINITE_LENGTH = 2**61


def _hash_order_key(node: str) -> Column:
    """Return a sort key that gives nodes a pseudo-random total order, so long chains contract evenly."""
    return F.struct(F.xxhash64(node).alias("draw"), F.col(node).alias("id"))


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each (source, target) edge into two (node, neighbour, forward) rows, one per direction."""
    return edges.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (node, neighbour, forward)"
    )


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve each node to its root by following (node, parent) links. Each node must have at most one parent.

    Uses pointer jumping, so a chain of n links takes about log2(n) iterations.

    Returns:
        ``node``, ``end`` (the root) and ``steps``; the last two are null if the chain leads into a cycle.
    """
    is_unfinished = ~F.col("finished")
    initial_df = links.select(
        "node",
        F.col("parent").alias("end"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("finished"),
    )
    chains, active_count = materialize_counted(initial_df)
    while active_count:
        next_hops = chains.toDF("end", "next_end", "next_steps", "next_finished")
        extended_df = skew_join(
            chains.filter(is_unfinished), next_hops, "end", "left"
        ).select(
            "node",
            F.coalesce("next_end", "end").alias("end"),
            (F.col("steps") + F.zeroifnull("next_steps")).alias("steps"),
            F.coalesce("next_finished", F.lit(True)).alias("finished"),
        )
        chains, new_active_count = advance(
            chains, chains.filter("finished").union(extended_df), is_unfinished
        )
        # Each iteration resolves the shortest unfinished chain that has a root, so no progress implies cycles.
        active_count = new_active_count if new_active_count < active_count else 0
    return chains.select(
        "node",
        *[F.when(F.col("finished"), F.col(c)).alias(c) for c in ("end", "steps")],
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph, treating (source, target) edges as undirected.

    Each iteration contracts the graph by merging nodes into neighbours and dropping the resulting self-loops. The
    graph shrinks by a constant factor each time, so the total cost is a small multiple of the first iteration.

    Returns:
        ``node``, ``group_id`` (the component's minimum node id) and ``group_size``, for each node that has an
        edge to another node.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    edges, edge_count = materialize_counted(edges.filter(is_not_self_loop).distinct())
    merge_mappings = [] if edge_count else [edges.toDF("node", "merged")]
    while edge_count:
        merge_mappings.append(materialize(_find_merge_targets(edges)))
        remapped_df = edges
        for endpoint in ("source", "target"):
            remapped_df = skew_join(
                remapped_df,
                merge_mappings[-1].toDF(endpoint, f"new_{endpoint}"),
                endpoint,
            )
        endpoints = ("new_source", "new_target")
        contracted_df = remapped_df.select(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        edges, edge_count = advance(
            edges, contracted_df.filter(is_not_self_loop).distinct()
        )

    members = merge_mappings.pop()
    while merge_mappings:
        composed_df = skew_join(
            merge_mappings.pop(), members.toDF("merged", "final"), "merged", "left"
        )
        members = composed_df.select(
            "node", F.coalesce("final", "merged").alias("merged")
        )
    components = members.groupBy("merged").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, components, "merged").drop("merged")


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    """Point each node at the hash-order minimum of itself and its neighbours, then follow two hops to its target."""
    min_node = F.least(_hash_order_key("node"), F.min(_hash_order_key("neighbour")))
    pointers = (
        _to_bidirectional_edges(edges).groupBy("node").agg(min_node["id"].alias("via"))
    )
    return skew_join(pointers, pointers.toDF("via", "merged"), "via").select(
        "node", "merged"
    )


def build_star_edges(
    memberships: DataFrame, node: str, key_cols: list[str]
) -> DataFrame:
    """Link each node to the minimum node with the same ``key_cols`` values, giving n - 1 edges per group of n."""
    hubs = (
        memberships.groupBy(key_cols)
        .agg(F.min(node).alias("target"), F.max(node).alias("highest"))
        .filter(F.col("target") < F.col("highest"))
    )
    edges = skew_join(memberships, hubs, key_cols).select(
        F.col(node).alias("source"), "target"
    )
    return edges.filter(F.col("source") != F.col("target"))


def find_components_by_shared_keys(
    memberships: DataFrame, node: str, key_cols: list[str]
) -> DataFrame:
    """Run ``find_connected_components`` on nodes linked by equal values in ``key_cols``."""
    return find_connected_components(
        build_star_edges(memberships, node, key_cols)
    ).withColumnRenamed("node", node)


def compute_longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Compute the number of edges on the longest path from each ``source`` node of a directed graph.

    The state holds (source, target, length) paths, with a null target once a path has terminated.
    Each iteration extends paths through nodes that have at most one remaining successor. This never adds
    rows, resolves at least one level of the graph, and halves every chain.

    Returns:
        ``node`` and ``length``, which is null if a cycle is reachable from the node.
    """
    is_active = F.col("target").isNotNull()
    initial_df = (
        edges.select("source", "target")
        .distinct()
        .withColumn("length", F.lit(1).cast("long"))
    )
    paths, active_count = materialize_counted(initial_df)
    while active_count:
        paths, new_active_count = advance(paths, _extend_paths(paths), is_active)
        # A path to a resolved node always terminates, so no progress means all active paths lead into cycles.
        active_count = new_active_count if new_active_count < active_count else 0
    return paths.groupBy(F.col("source").alias("node")).agg(
        F.when(~F.bool_or(is_active), F.max("length")).alias("length")
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    target, length = F.col("target"), F.col("length")
    next_hops = paths.groupBy("source").agg(
        F.max(F.when(target.isNull(), length)).alias("to_end"),
        F.max(F.when(target.isNotNull(), length)).alias("to_next"),
        F.min(target).alias("next"),
        (F.min(target) < F.max(target)).alias("forks"),
    )

    def build_path(dst: Column, distance: Column) -> Column:
        return F.struct(
            dst.alias("target"),
            F.least(length + distance, F.lit(_INFINITE_LENGTH)).alias("length"),
        )

    terminated_path = build_path(F.lit(None).cast("long"), F.zeroifnull("to_end"))
    extended_paths = (
        F.when(F.col("forks"), F.array(build_path(target, F.lit(0))))
        .when(
            F.col("next").isNotNull(),
            F.array(terminated_path, build_path(F.col("next"), F.col("to_next"))),
        )
        .otherwise(F.array(terminated_path))
    )
    return (
        skew_join(
            paths.filter(target.isNotNull()),
            next_hops.withColumnRenamed("source", "target"),
            "target",
            "left",
        )
        .select("source", F.inline(extended_paths))
        .unionByName(paths.filter(target.isNull()))
        .groupBy("source", "target")
        .agg(F.max(length).alias("length"))
    )


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return the ``node`` ids that lie on a cycle of the directed (source, target) graph.

    Each node is labelled with its minimum downstream and upstream node in hash order. Nodes on the same cycle
    share both labels, so edges between nodes with different labels are pruned. If both labels are the same node,
    the edge lies on a cycle through that node. The process repeats on the unresolved edges.
    """
    cycle_nodes = edges.filter(F.col("source") == F.col("target")).select("source")
    edges, unresolved_count = materialize_counted(
        edges.filter(F.col("source") != F.col("target")).distinct()
    )
    is_on_cycle = F.col("downstream") == F.col("upstream")
    while unresolved_count:
        labels = _propagate_min_labels(edges)
        node_labels = labels.groupBy("node").agg(
            F.max(F.when(F.col("forward"), F.col("label"))).alias("downstream"),
            F.max(F.when(~F.col("forward"), F.col("label"))).alias("upstream"),
        )
        labelled_edges = skew_join(
            edges, node_labels.withColumnRenamed("node", "source"), "source"
        )
        same_label_edges = skew_join(
            labelled_edges,
            node_labels.withColumnRenamed("node", "target"),
            ["target", "downstream", "upstream"],
        )
        same_label_edges, unresolved_count = materialize_counted(
            same_label_edges, ~is_on_cycle
        )
        release(labels)
        cycle_nodes = cycle_nodes.union(
            same_label_edges.filter(is_on_cycle).select("source")
        )
        edges = same_label_edges.filter(~is_on_cycle).select("source", "target")
    return cycle_nodes.distinct().toDF("node")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Compute a ``label`` per ``node`` and direction: the minimum reachable node in hash order, including itself."""
    adjacency_df = _to_bidirectional_edges(edges)
    self_loops = adjacency_df.select(
        "node", F.col("node").alias("neighbour"), F.explode(F.lit([True, False]))
    )
    min_id = F.min(_hash_order_key("neighbour"))["id"]
    labels, changed_count = materialize_counted(
        adjacency_df.union(self_loops)
        .groupBy("node", "forward")
        .agg(min_id.alias("label"))
    )
    while changed_count:
        # Each node pulls labels from its neighbours and, to shortcut long chains, from its current label node.
        shortcuts = labels.select(
            "node",
            F.col("label").alias("neighbour"),
            "forward",
            F.col("label").alias("old"),
        )
        augmented_edges = adjacency_df.unionByName(shortcuts, allowMissingColumns=True)
        neighbour_labels = labels.select(
            F.col("node").alias("neighbour"), "forward", "label"
        )
        new_labels = (
            skew_join(augmented_edges, neighbour_labels, ["neighbour", "forward"])
            .groupBy("node", "forward")
            .agg(
                F.min(_hash_order_key("label"))["id"].alias("label"),
                F.max("old").alias("old"),
            )
        )
        labels, changed_count = advance(
            labels, new_labels, F.col("label") != F.col("old")
        )
    return labels
