"""Actual kit shortages and surpluses, and replenishment planning from shelf stock."""

from pyspark.sql import DataFrame, SparkSession

from kitwright.operators import (
    allocation,
    co_shortage,
    consolidation,
    fill,
    requirements_plan,
    supply,
)
from kitwright.sources.inputs import InputFolder


def kit_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing components and quantities for every kit across all sites."""
    warehouse = InputFolder(spark, data_dir)
    return fill.compute_shortages(warehouse, fill.get_all_kits(warehouse))


def kit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each kit's completeness in pieces, without double counting or offsetting shortages with surpluses."""
    warehouse = InputFolder(spark, data_dir)
    return fill.compute_completeness(warehouse, fill.get_all_kits(warehouse))


def surplus_kit_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pieces that exceed a kit's bill of materials and could be returned to shelf stock."""
    return fill.find_surplus_contents(InputFolder(spark, data_dir))


def top_missing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten components that are missing from the most kits at each site."""
    return fill.top_missing_components(InputFolder(spark, data_dir))


def fill_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates by site and kit product, with site subtotals and a grand total."""
    return fill.compute_fill_rate_rollup(InputFolder(spark, data_dir))


def components_missing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of components that tend to be missing from the same kits."""
    return co_shortage.find_co_shortage_pairs(InputFolder(spark, data_dir))


def net_component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each site's shortages against its shelf stock to get the quantities to order."""
    return supply.compute_net_demand(InputFolder(spark, data_dir))


def replenishment_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pick list of components and source bins for replenishing short kits."""
    return supply.build_pick_list(InputFolder(spark, data_dir))


def completable_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag short kits that could be completed from their site's shelf stock, evaluating each kit independently."""
    return supply.flag_completable_kits(InputFolder(spark, data_dir))


def buildable_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new kits of each product that a site could build from shelf stock, with the limiting component."""
    return supply.count_buildable_kits(InputFolder(spark, data_dir))


def cross_site_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan shipments from sites with surplus shelf stock to sites that cannot cover their shortages."""
    return supply.plan_rebalancing(InputFolder(spark, data_dir))


def allocate_whole_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select which short kits to complete when they compete for limited shelf stock."""
    return allocation.allocate_whole_kits(InputFolder(spark, data_dir))


def consolidate_short_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan piece moves among short kits of the same site and product, to complete the most kits without shelf stock."""
    return consolidation.plan_consolidation_moves(InputFolder(spark, data_dir))


def material_requirements_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute what each site must build and buy to complete its kits, net of shelf stock at every BOM level."""
    return requirements_plan.compute_material_requirements(InputFolder(spark, data_dir))
