"""Material requirements planning (MRP): net kit demand against shelf stock, one BOM level at a time from the top."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.graphs import compute_longest_path_lengths
from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import materialize, materialize_with_metrics, release
from kitwright.operators.structure import build_bom_graph
from kitwright.operators.supply import compute_shelf_levels, compute_site_demand
from kitwright.warehouse import Warehouse

_ITEM_KEY = ["location_id", "product_id"]
_QUANTITY_COLUMNS = ["kit_demand", "assembly_demand", "shelf_quantity"]


def compute_material_requirements(warehouse: Warehouse) -> DataFrame:
    """Compute kit demand, assembly demand, shelf stock and the net requirement per site and product with demand.

    ``supply`` is ``SHELF`` if the net requirement is zero, ``BUILD`` for a product with a BOM, and ``BUY`` otherwise.
    A product whose BOM leads to a cycle cannot be built and is treated as having no BOM.
    """
    edges = materialize(build_bom_graph(warehouse.product_component))
    levels = materialize(
        compute_longest_path_lengths(edges).toDF("product_id", "level").dropna()
    )
    bom_lines = skew_join(
        edges.withColumnRenamed("source", "product_id"),
        levels,
        "product_id",
        "left_semi",
    )

    demand = compute_site_demand(warehouse).selectExpr(
        "location_id",
        "component_product_id AS product_id",
        "missing_quantity AS kit_demand",
    )
    inputs = materialize(
        demand.unionByName(
            compute_shelf_levels(warehouse).drop("shelf_rows"), allowMissingColumns=True
        )
    )
    dependent_demand = _compute_dependent_demand(
        _compute_net_assembly_demand(inputs, bom_lines, levels), bom_lines
    ).withColumnRenamed("need", "assembly_demand")
    items = (
        inputs.unionByName(dependent_demand, allowMissingColumns=True)
        .groupBy(_ITEM_KEY)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in _QUANTITY_COLUMNS])
        .filter("kit_demand > 0 OR assembly_demand > 0")
        .selectExpr(
            "*",
            "greatest(kit_demand + assembly_demand - shelf_quantity, 0) AS net_quantity",
        )
    )
    supply = (
        F.when(F.col("net_quantity") == 0, "SHELF")
        .when(F.isnotnull("level"), "BUILD")
        .otherwise("BUY")
    )
    return skew_join(items, levels, "product_id", "left").select(
        *items.columns, supply.alias("supply")
    )


def _compute_dependent_demand(assemblies: DataFrame, bom_lines: DataFrame) -> DataFrame:
    """Explode each assembly's positive ``need`` into the ``need`` for its direct components."""
    return skew_join(assemblies.filter("need > 0"), bom_lines, "product_id").selectExpr(
        "location_id", "target AS product_id", "need * quantity AS need"
    )


def _compute_net_assembly_demand(
    inputs: DataFrame, bom_lines: DataFrame, levels: DataFrame
) -> DataFrame:
    """Compute total demand minus shelf stock, as ``need``, for products that have a BOM.

    A product's net demand is final once all higher levels have propagated theirs. Each iteration processes the highest
    remaining level with a shortage. Leaf components, which make up most products, are excluded from the loop.
    """
    need, level = F.col("need"), F.col("level")
    deltas = inputs.select(
        *_ITEM_KEY,
        (F.zeroifnull("kit_demand") - F.zeroifnull("shelf_quantity")).alias("need")
    )
    materialized, is_pending = [], F.lit(True)
    while True:
        demand = skew_join(deltas, levels, "product_id")
        demand = demand.unionByName(materialized[0]) if materialized else demand
        totals = demand.groupBy(*_ITEM_KEY, level).agg(F.sum(need).alias("need"))
        net_demand, metrics = materialize_with_metrics(
            totals, level=F.max(F.when(is_pending & (need > 0), level))
        )
        release(*materialized)
        if metrics["level"] is None:
            return net_demand
        deltas = _compute_dependent_demand(
            net_demand.filter(level == metrics["level"]), bom_lines
        )
        materialized = [net_demand]
        is_pending = level < metrics["level"]
