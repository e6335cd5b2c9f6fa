"""Hierarchies and graphs of arbitrary depth: bills of materials, containers, product aliases and piece exchanges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed import graphs
from kitwright.distributed.joins import with_match_flag, semi_join, skew_join
from kitwright.distributed.scratch import advance, materialize, materialize_counted
from kitwright.functions.predicates import in_bin, in_stock_row
from kitwright.operators.fill import get_all_kits, get_valid_bom_lines
from kitwright.operators.tags import reads_in_kits, tags_in_kits
from kitwright.warehouse import Warehouse


def build_bom_graph(product_component: DataFrame) -> DataFrame:
    """Return one edge per assembly (``source``) and component (``target``), with the total ``quantity``."""
    return (
        get_valid_bom_lines(product_component)
        .groupBy(
            F.col("product_id").alias("source"),
            F.col("component_product_id").alias("target"),
        )
        .agg(F.sum("quantity").alias("quantity"))
    )


def compute_build_order(product_component: DataFrame) -> DataFrame:
    """Compute each product's ``build_level`` (0 for leaf components), or flag it as on or reaching a cycle."""
    edges = materialize(build_bom_graph(product_component).drop("quantity"))
    levels = materialize(graphs.compute_longest_path_lengths(edges))
    unresolved_nodes = levels.filter(F.isnull("length"))
    cycle_nodes = graphs.find_cycle_nodes(
        semi_join(edges, unresolved_nodes.withColumnRenamed("node", "target"), "target")
    )
    leaf_nodes = (
        edges.selectExpr("target AS node").distinct().join(levels, "node", "left_anti")
    )
    products = levels.unionByName(leaf_nodes.withColumn("length", F.lit(0)))
    outcome = (
        F.when(F.col("on_loop"), "ON_LOOP")
        .when(F.isnull("length"), "REACHES_LOOP")
        .otherwise("OK")
    )
    return with_match_flag(products, cycle_nodes, "node", "on_loop").select(
        F.col("node").alias("product_id"),
        outcome.alias("outcome"),
        F.col("length").cast("int").alias("build_level"),
    )


def explode_boms(product_component: DataFrame) -> DataFrame:
    """Compute the total quantity of each leaf component per product, excluding products that reach a cycle.

    Each iteration replaces every sub-assembly with its current expansion, doubling the depth covered.
    Paths with the same endpoints are aggregated in each iteration, so cost does not grow with the path count.
    """
    edges = materialize(build_bom_graph(product_component))
    acyclic_nodes = (
        graphs.compute_longest_path_lengths(edges)
        .filter(F.isnotnull("length"))
        .selectExpr("node AS source")
    )
    lines = with_match_flag(
        semi_join(edges, acyclic_nodes, "source"),
        acyclic_nodes.toDF("target"),
        "target",
        "nested",
    )
    is_nested = F.col("nested")
    expansion, nested_count = materialize_counted(
        lines.withColumns({"fewest": F.lit(1), "most": F.lit(1)}), is_nested
    )
    while nested_count:
        child_lines = expansion.select(
            F.col("source").alias("target"), F.struct("*").alias("inner")
        )
        expanded_lines = skew_join(
            expansion.filter(is_nested), child_lines, "target"
        ).selectExpr(
            "source",
            "inner.target AS target",
            "quantity * inner.quantity AS quantity",
            "inner.nested AS nested",
            "fewest + inner.fewest AS fewest",
            "most + inner.most AS most",
        )
        next_expansion = (
            expansion.filter(~is_nested)
            .unionByName(expanded_lines)
            .groupBy("source", "target", "nested")
            .agg(
                F.sum("quantity").alias("quantity"),
                F.min("fewest").alias("fewest"),
                F.max("most").alias("most"),
            )
        )
        expansion, nested_count = advance(expansion, next_expansion, is_nested)
    return expansion.selectExpr(
        "source AS product_id",
        "target AS leaf_product_id",
        "quantity AS total_quantity",
        "fewest AS min_depth",
        "most AS max_depth",
    )


def resolve_root_containers(stock: DataFrame) -> DataFrame:
    """Resolve each stock row's root container and that container's bin.

    The ``outcome`` is ``ROOTED``, ``DANGLING`` (broken parent reference) or ``LOOP`` (cycle). Only parent
    rows are traversed iteratively; the far more numerous leaf rows are resolved with one final join.
    """
    is_nested = F.coalesce(in_stock_row(), F.lit(False))
    nodes = stock.select(
        "id",
        is_nested.alias("nested"),
        F.when(is_nested, F.col("container_id")).alias("parent"),
        F.when(in_bin(), F.col("container_id")).alias("bin_id"),
    )
    children = nodes.filter("nested").select("id", "parent")
    top_level_nodes = nodes.filter(~F.col("nested"))
    parents = materialize(
        nodes.join(children.selectExpr("parent AS id").distinct(), "id", "left_semi")
    )

    chains = graphs.find_chain_roots(
        parents.selectExpr("id AS node", "parent").dropna()
    )
    chain_ends = chains.union(
        parents.filter(F.isnull("parent")).selectExpr("id", "id", "0")
    )
    roots = parents.filter(~F.col("nested")).selectExpr(
        "id AS end", "id AS root_stock_id", "bin_id"
    )
    parent_roots = skew_join(chain_ends, roots, "end", "left").selectExpr(
        "node AS parent", "end IS NULL AS loops", "root_stock_id", "steps", "bin_id"
    )
    has_root = F.isnotnull("root_stock_id")
    resolved_children = skew_join(children, parent_roots, "parent", "left").select(
        F.col("id").alias("stock_id"),
        F.when(has_root, "ROOTED")
        .when(F.col("loops"), "LOOP")
        .otherwise("DANGLING")
        .alias("outcome"),
        "root_stock_id",
        F.when(has_root, F.col("steps") + 1).cast("int").alias("depth"),
        "bin_id",
    )
    return resolved_children.unionByName(
        top_level_nodes.selectExpr(
            "id AS stock_id",
            "'ROOTED' AS outcome",
            "id AS root_stock_id",
            "0 AS depth",
            "bin_id",
        )
    )


def find_alias_groups(product: DataFrame) -> DataFrame:
    """Assign each product to a connected component, linking products that share a product number or EDI number."""
    identifiers = product.selectExpr(
        "id AS product_id", "product_number", "edi_number"
    ).unpivot("product_id", ["product_number", "edi_number"], "kind", "name")
    alias_groups = graphs.find_components_by_shared_keys(
        identifiers.dropna(), "product_id", ["kind", "name"]
    )
    return (
        product.selectExpr("id AS product_id")
        .join(alias_groups, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
        .fillna(1, "group_size")
    )


def find_exchange_groups(warehouse: Warehouse, reads: DataFrame) -> DataFrame:
    """Find connected components of kits, linked by tags recorded or read in more than one kit."""
    tag_kit_pairs = tags_in_kits(warehouse.rfid_tag).union(
        reads_in_kits(reads).select("tag_number", "kit_stock_id")
    )
    # Most tags appear in only one kit. Filter them out with one aggregation to keep the later steps small.
    shared_tags = (
        tag_kit_pairs.groupBy("tag_number")
        .agg((F.min("kit_stock_id") < F.max("kit_stock_id")).alias("travelled"))
        .filter("travelled")
    )
    shared_tag_pairs = materialize(
        skew_join(tag_kit_pairs, shared_tags, "tag_number", "left_semi").distinct()
    )
    valid_pairs = skew_join(
        shared_tag_pairs,
        get_all_kits(warehouse).select("kit_stock_id"),
        "kit_stock_id",
        "left_semi",
    )
    return graphs.find_components_by_shared_keys(
        valid_pairs, "kit_stock_id", ["tag_number"]
    )
