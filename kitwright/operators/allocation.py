"""Allocate scarce shelf stock to kits on an all-or-nothing basis, so no stock goes to a kit that stays incomplete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import anti_join, with_match_flag, skew_join
from kitwright.distributed.scratch import (
    advance,
    materialize,
    materialize_counted,
    release,
)
from kitwright.distributed.sequences import Sequences
from kitwright.operators.fill import SITE_COMPONENT_KEY
from kitwright.operators.supply import site_shortages, with_shelf_quantity
from kitwright.warehouse import Warehouse


def allocate_whole_kits(warehouse: Warehouse) -> DataFrame:
    """Return every incomplete kit at a site, with its ``missing_pieces`` and a ``chosen`` allocation flag.

    The allocation is deterministic, fits the available stock and is maximal: no other kit could be added.
    Kits with the fewest missing pieces have priority.

    Each iteration resolves many kits. Kits first compete for their scarcest component only. Those it cannot cover
    are skipped for that iteration, so they do not reserve shared components. Each remaining candidate is allocated
    if stock covers it and all higher-priority candidates. A kit is dropped once the remaining stock cannot cover it.
    """
    demand = materialize(
        with_shelf_quantity(site_shortages(warehouse), warehouse).selectExpr(
            "kit_stock_id",
            *SITE_COMPONENT_KEY,
            "missing_quantity",
            "shelf_quantity AS remaining"
        )
    )
    kits = demand.groupBy("kit_stock_id", "location_id").agg(
        F.sum("missing_quantity").alias("missing_pieces"),
        F.bool_and(F.col("missing_quantity") <= F.col("remaining")).alias("possible"),
    )
    # Break ties by hash to keep dependency chains between kits short.
    priorities = kits.filter("possible").select(
        "kit_stock_id", "missing_pieces", F.xxhash64("kit_stock_id").alias("draw")
    )
    pending_demand, pending_count = materialize_counted(
        skew_join(demand, priorities, "kit_stock_id")
    )
    allocated_kits = kits.select("kit_stock_id").limit(0)
    while pending_count:
        scarcity_key = F.struct(
            F.col("remaining") / F.col("missing_quantity"), "component_product_id"
        )
        bottleneck_demand = (
            pending_demand.groupBy("kit_stock_id")
            .agg(F.min_by(F.struct("*"), scarcity_key).alias("need"))
            .select("need.*")
        )
        candidate_kits = _find_covered_kits(bottleneck_demand)
        newly_allocated_kits = _find_covered_kits(
            skew_join(pending_demand, candidate_kits, "kit_stock_id", "left_semi")
        )
        release(candidate_kits)
        allocated_kits = allocated_kits.union(newly_allocated_kits)
        flagged_demand = with_match_flag(
            pending_demand, newly_allocated_kits, "kit_stock_id", "certain"
        )
        pending_demand, pending_count = advance(
            pending_demand, _get_pending_demand(flagged_demand)
        )
    return kits.join(
        allocated_kits.withColumn("chosen", F.lit(True)), "kit_stock_id", "left"
    ).select(
        "kit_stock_id",
        "location_id",
        "missing_pieces",
        F.isnotnull("chosen").alias("chosen"),
    )


def _find_covered_kits(demand: DataFrame) -> DataFrame:
    """Return the materialized ids of kits whose ``demand`` is fully covered after serving all higher-priority kits."""
    queues = Sequences.of(
        demand, SITE_COMPONENT_KEY, ["missing_pieces", "draw", "kit_stock_id"]
    )
    covered_kits = materialize(
        queues.scan(totals={"claimed": F.col("missing_quantity")})
        .rows.groupBy("kit_stock_id")
        .agg(F.bool_and(F.col("claimed") <= F.col("remaining")).alias("covered"))
        .filter("covered")
        .select("kit_stock_id")
    )
    release(queues.stored)
    return covered_kits


def _get_pending_demand(demand: DataFrame) -> DataFrame:
    """Deduct newly allocated stock and return the demand of unallocated kits that can still be completed."""
    allocated_quantities = (
        demand.filter("certain")
        .groupBy(SITE_COMPONENT_KEY)
        .agg(F.sum("missing_quantity").alias("taken"))
    )
    unallocated_demand = (
        skew_join(
            demand.filter(~F.col("certain")),
            allocated_quantities,
            SITE_COMPONENT_KEY,
            "left",
        )
        .withColumn("remaining", F.col("remaining") - F.zeroifnull("taken"))
        .drop("certain", "taken")
    )
    return anti_join(
        unallocated_demand,
        unallocated_demand.filter(F.col("missing_quantity") > F.col("remaining")),
        "kit_stock_id",
    )
