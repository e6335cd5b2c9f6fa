"""Hierarchy, graph and similarity queries over bills of materials (BOMs), containers, products and kits."""

from pyspark.sql import DataFrame, SparkSession

from kitwright.operators import similarity, structure
from kitwright.sources.inputs import InputFolder


def explode_nested_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multi-level BOMs into the total quantity of each leaf component."""
    return structure.explode_boms(InputFolder(spark, data_dir).product_component)


def bill_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's build level in topological order (sub-assemblies first) and identify cyclic BOMs."""
    return structure.compute_build_order(InputFolder(spark, data_dir).product_component)


def similar_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with near-identical BOMs, as candidates for converting one kit into another."""
    return similarity.find_similar_boms(InputFolder(spark, data_dir).product_component)


def outermost_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root container and physical bin of each stock row."""
    return structure.resolve_root_containers(InputFolder(spark, data_dir).stock)


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products linked by a shared product or EDI number, the two keys on which the status job conflates them."""
    return structure.find_alias_groups(InputFolder(spark, data_dir).product)


def kit_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group kits that exchanged tagged pieces, so that a recount or recall covers them all."""
    inputs = InputFolder(spark, data_dir)
    return structure.find_exchange_groups(inputs, inputs.table("tag_read"))
