"""Consolidate incomplete kits by moving components between them when no shelf stock is available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import materialize
from kitwright.distributed.sequences import Sequences, allocate_fifo
from kitwright.operators.fill import compute_bom_balances, get_site_kits
from kitwright.warehouse import Warehouse

_POOL_KEY = ["location_id", "kit_product_id"]
_PRIORITY_COLUMNS = ["missing_pieces", "kit_stock_id"]


def plan_consolidation_moves(warehouse: Warehouse) -> DataFrame:
    """Plan component moves between incomplete kits to complete as many of them as possible.

    Kits are pooled by site and product. Each pool has as many receivers as its combined stock can complete, chosen by
    fewest missing pieces, then lowest id. Receivers donate only their surplus; other kits can donate all they hold.
    The emptiest kits donate first. Pools of any size are distributed across tasks.
    """
    balances = materialize(compute_bom_balances(warehouse, get_site_kits(warehouse)))
    incomplete_kits = materialize(
        balances.groupBy("kit_stock_id", *_POOL_KEY)
        .agg(F.sum("missing_quantity").alias("missing_pieces"))
        .filter(F.col("missing_pieces") > 0)
    )
    receiver_counts = (
        skew_join(balances, incomplete_kits, "kit_stock_id", "left_semi")
        .groupBy(*_POOL_KEY, "component_product_id", "required_quantity")
        .agg(F.expr("sum(held_quantity) div required_quantity").alias("enough_for"))
        .groupBy(_POOL_KEY)
        .agg(F.min("enough_for").alias("receivers"))
    )
    by_priority = Sequences.of(
        skew_join(incomplete_kits, receiver_counts.filter("receivers > 0"), _POOL_KEY),
        _POOL_KEY,
        _PRIORITY_COLUMNS,
    )
    ranked_kits = by_priority.scan(totals={"turn": F.lit(1)}).rows
    kit_roles = ranked_kits.selectExpr(
        "kit_stock_id", "turn", "turn <= receivers AS receives"
    )
    bom_lines = materialize(skew_join(balances, kit_roles, "kit_stock_id"))

    allocation_key = [*_POOL_KEY, "component_product_id"]

    def build_allocation_input(order_expr: str, quantity_expr: str) -> DataFrame:
        party_expr = f"struct({order_expr} AS turn, kit_stock_id AS id) AS party"
        return bom_lines.selectExpr(
            *allocation_key, party_expr, f"{quantity_expr} AS quantity"
        ).filter("quantity > 0")

    demand = build_allocation_input("turn", "if(receives, missing_quantity, 0)")
    supply = build_allocation_input(
        "-turn", "held_quantity - if(receives, required_quantity, 0)"
    )
    return allocate_fifo(demand, supply, allocation_key).selectExpr(
        "giver.id AS from_kit_stock_id",
        "taker.id AS to_kit_stock_id",
        "component_product_id",
        *_POOL_KEY,
        "quantity",
    )
