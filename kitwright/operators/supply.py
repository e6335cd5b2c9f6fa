"""Supply planning from shelf stock: order quantities, pick lists, completable and buildable kits, and rebalancing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import materialize
from kitwright.distributed.sequences import allocate_fifo
from kitwright.operators.fill import (
    SITE_COMPONENT_KEY,
    get_required_quantities,
    compute_shortages,
    get_site_kits,
)
from kitwright.operators.inventory import get_shelf_rows
from kitwright.warehouse import Warehouse


def site_shortages(warehouse: Warehouse) -> DataFrame:
    """Compute component shortages for kits located at a site."""
    return compute_shortages(warehouse, get_site_kits(warehouse))


def compute_shelf_levels(warehouse: Warehouse) -> DataFrame:
    """Compute the shelf pack count and total quantity per site and non-null ``product_id``."""
    return (
        get_shelf_rows(warehouse)
        .filter(F.isnotnull("product_id"))
        .groupBy("location_id", "product_id")
        .agg(
            F.count("*").alias("shelf_rows"),
            F.sum("quantity_available").alias("shelf_quantity"),
        )
    )


def _get_shelf_supply(warehouse: Warehouse) -> DataFrame:
    return compute_shelf_levels(warehouse).selectExpr(
        "location_id", "product_id AS component_product_id", "shelf_quantity"
    )


def with_shelf_quantity(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``shelf_quantity`` for each row's site and component, defaulting to 0."""
    return skew_join(
        df, _get_shelf_supply(warehouse), SITE_COMPONENT_KEY, "left"
    ).fillna(0, "shelf_quantity")


def compute_site_demand(warehouse: Warehouse) -> DataFrame:
    """Count kits with shortages and sum their missing quantity per site and component."""
    return (
        site_shortages(warehouse)
        .groupBy(SITE_COMPONENT_KEY)
        .agg(
            F.count("*").alias("short_kits"),
            F.sum("missing_quantity").alias("missing_quantity"),
        )
    )


def compute_net_demand(warehouse: Warehouse) -> DataFrame:
    """Compute the quantity to order per site and missing component, net of shelf stock."""
    return (
        compute_site_demand(warehouse)
        .join(_get_shelf_supply(warehouse), SITE_COMPONENT_KEY, "left")
        .fillna(0, "shelf_quantity")
        .withColumn(
            "order_quantity",
            F.greatest(F.col("missing_quantity") - F.col("shelf_quantity"), F.lit(0)),
        )
    )


def flag_completable_kits(warehouse: Warehouse) -> DataFrame:
    """Flag whether the site's shelf stock covers each incomplete kit's shortages, ignoring demand from other kits."""
    return (
        with_shelf_quantity(site_shortages(warehouse), warehouse)
        .groupBy("kit_stock_id", "location_id")
        .agg(
            F.count("*").alias("short_components"),
            F.count_if(F.col("missing_quantity") <= F.col("shelf_quantity")).alias(
                "covered_components"
            ),
        )
        .withColumn(
            "completable", F.col("short_components") == F.col("covered_components")
        )
    )


def count_buildable_kits(warehouse: Warehouse) -> DataFrame:
    """Count the additional kits buildable from shelf stock per site and product, and find the limiting component."""
    site_products = (
        get_site_kits(warehouse).select("location_id", "kit_product_id").distinct()
    )
    requirements = with_shelf_quantity(
        skew_join(site_products, get_required_quantities(warehouse), "kit_product_id"),
        warehouse,
    )
    build_limit = F.struct(
        F.expr("shelf_quantity div required_quantity").alias("buildable"),
        F.col("component_product_id").alias("limiting_component_id"),
    )
    return (
        requirements.groupBy("location_id", "kit_product_id")
        .agg(F.min(build_limit).alias("tightest"))
        .select("location_id", "kit_product_id", "tightest.*")
    )


def build_pick_list(warehouse: Warehouse) -> DataFrame:
    """Allocate shelf packs to kits, both in ascending stock id order, and return each pick's bin and quantity."""
    # Demand and supply need the same ``party`` struct schema, so kits get a null bin_id.
    demand = site_shortages(warehouse).selectExpr(
        *SITE_COMPONENT_KEY,
        "struct(kit_stock_id AS id, bigint(NULL) AS bin_id) AS party",
        "missing_quantity AS quantity"
    )
    packs = get_shelf_rows(warehouse).filter(F.isnotnull("product_id"))
    supply = packs.selectExpr(
        "location_id",
        "product_id AS component_product_id",
        "struct(id, container_id AS bin_id) AS party",
        "quantity_available AS quantity",
    )
    # Range partitioning scans the input twice, and shortages are far cheaper to materialize than to recompute.
    return allocate_fifo(materialize(demand), supply, SITE_COMPONENT_KEY).selectExpr(
        "taker.id AS kit_stock_id",
        "giver.id AS shelf_stock_id",
        *SITE_COMPONENT_KEY,
        "giver.bin_id AS bin_id",
        "quantity"
    )


def plan_rebalancing(warehouse: Warehouse) -> DataFrame:
    """Plan shipments from surplus sites to deficit sites, matching the largest surpluses and deficits first."""
    balance = F.col("balance")
    balances = materialize(
        compute_site_demand(warehouse)
        .join(_get_shelf_supply(warehouse), SITE_COMPONENT_KEY, "full")
        .select(
            *SITE_COMPONENT_KEY,
            (F.zeroifnull("shelf_quantity") - F.zeroifnull("missing_quantity")).alias(
                "balance"
            )
        )
    )

    def to_allocation_input(site_balances: DataFrame) -> DataFrame:
        sort_key = F.struct((-F.abs(balance)).alias("urgency"), "location_id")
        return site_balances.select(
            "component_product_id",
            sort_key.alias("party"),
            F.abs(balance).alias("quantity"),
        )

    deficits = to_allocation_input(balances.filter(balance < 0))
    surpluses = to_allocation_input(balances.filter(balance > 0))
    return allocate_fifo(deficits, surpluses, ["component_product_id"]).selectExpr(
        "component_product_id",
        "giver.location_id AS from_location_id",
        "taker.location_id AS to_location_id",
        "quantity",
    )
