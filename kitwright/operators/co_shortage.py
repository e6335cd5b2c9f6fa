"""Find components that are frequently missing from the same kits, which suggests a common cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join, tiled_join
from kitwright.distributed.scratch import materialize, materialize_counted
from kitwright.distributed.sets import fingerprint
from kitwright.operators.fill import get_all_kits, compute_bom_balances
from kitwright.warehouse import Warehouse


def find_co_shortage_pairs(warehouse: Warehouse, min_kits: int = 3) -> DataFrame:
    """Return component pairs that are both short in at least ``min_kits`` partially filled kits, with their lift.

    Three optimizations shrink the input to pair generation without changing the result. Kits with the same
    shortage set are collapsed into one weighted kit. Components below the minimum support are pruned. The
    ``min_kits - 1`` kits with the largest shortage sets are excluded from the self-join, since any qualifying
    pair also occurs in another kit; their counts are added back afterwards.
    """
    balances = materialize(
        compute_bom_balances(warehouse, get_all_kits(warehouse)).selectExpr(
            "kit_stock_id",
            "if(missing_quantity > 0, component_product_id, NULL) AS lack",
            "held_quantity > 0 AS holds_some",
        )
    )
    partial_kits, partial_kit_count = materialize_counted(
        balances.groupBy("kit_stock_id")
        .agg(
            fingerprint("lack").alias("lacks"),
            F.bool_or("holds_some").alias("holds_some"),
        )
        .filter("holds_some AND lacks.size > 0")
    )
    largest_shortage_kit_ids = [
        row.kit_stock_id
        for row in partial_kits.orderBy(F.desc("lacks.size")).take(min_kits - 1)
    ]
    deferred_kit_id = F.when(
        F.col("kit_stock_id").isin(largest_shortage_kit_ids), F.col("kit_stock_id")
    ).alias("set_aside")
    patterns = partial_kits.groupBy("lacks", deferred_kit_id).agg(
        F.min("kit_stock_id").alias("kit_stock_id"), F.count("*").alias("weight")
    )
    shortages = skew_join(
        balances.filter(F.isnotnull("lack")), patterns, "kit_stock_id"
    )
    support = (
        shortages.groupBy("lack")
        .agg(F.sum("weight").alias("kits"), F.collect_set("set_aside").alias("aside"))
        .filter(F.col("kits") >= min_kits)
    )
    frequent_shortages = skew_join(
        shortages.filter(F.isnull("set_aside")), support, "lack"
    )
    pairs = _count_component_pairs(
        materialize(
            frequent_shortages.select("kit_stock_id", "weight", "lack", "kits", "aside")
        )
    )
    lift = (
        F.col("kits_both")
        * float(partial_kit_count)
        / (F.col("kits_a").cast("double") * F.col("kits_b"))
    )
    return pairs.filter(F.col("kits_both") >= min_kits).select(
        "component_a",
        "component_b",
        "kits_both",
        "kits_a",
        "kits_b",
        lift.alias("lift"),
    )


def _count_component_pairs(shortages: DataFrame) -> DataFrame:
    left = shortages.selectExpr(
        "kit_stock_id",
        "weight",
        "lack AS component_a",
        "kits AS kits_a",
        "aside AS aside_a",
    )
    right = shortages.selectExpr(
        "kit_stock_id", "lack AS component_b", "kits AS kits_b", "aside AS aside_b"
    )
    deferred_kit_count = F.size(F.array_intersect("aside_a", "aside_b"))
    return (
        tiled_join(left, right, "kit_stock_id")
        .filter("component_a < component_b")
        .groupBy("component_a", "component_b", "kits_a", "kits_b")
        .agg((F.sum("weight") + F.max(deferred_kit_count)).alias("kits_both"))
    )
