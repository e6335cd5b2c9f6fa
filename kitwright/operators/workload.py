"""Workload reports: watchlist progress, assembly backlog, holds and recalls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.config import Config
from kitwright.distributed.joins import with_match_flag, semi_join, skew_join
from kitwright.distributed.scratch import materialize
from kitwright.functions.labels import hold_name
from kitwright.functions.predicates import (
    at_site,
    is_kit,
    is_on_hold,
    is_recent_open_inbound,
)
from kitwright.operators.fill import (
    get_all_kits,
    compute_subset_completeness,
    get_contained_components,
    get_site_kits,
)
from kitwright.operators.inventory import with_bin
from kitwright.operators.watchlist import (
    KIT_NUMBER_COLUMN,
    PAIR_KEY,
    KIT_SERIAL_COLUMN,
    filter_watched_rows,
)
from kitwright.warehouse import Warehouse

MILESTONES = ("watched", "stocked", "on_site", "complete", "put_away")


def compute_watchlist_progress(
    warehouse: Warehouse, watchlist: DataFrame, config: Config
) -> DataFrame:
    """Count the watched serials that have reached each of the ``MILESTONES``, per kit number.

    A serial with multiple bookings uses the highest milestone among them.
    """
    pairs = materialize(watchlist.select(PAIR_KEY).distinct())
    watched_kits = filter_watched_rows(
        warehouse.stock.filter(is_kit()).drop("hold_note"), warehouse, pairs
    )
    kits = materialize(with_bin(watched_kits, warehouse))
    site_completeness = compute_subset_completeness(
        warehouse,
        kits.filter(at_site(config.site)).withColumnRenamed("id", "kit_stock_id"),
    )
    milestone = (
        F.when(F.isnull("state"), MILESTONES.index("stocked"))
        .when(F.col("state") != "COMPLETE", MILESTONES.index("on_site"))
        .when(F.col("bin_label") != config.assembly_bin, MILESTONES.index("put_away"))
        .otherwise(MILESTONES.index("complete"))
    )
    max_milestones = (
        kits.join(
            site_completeness.selectExpr("kit_stock_id AS id", "state"), "id", "left"
        )
        .groupBy(PAIR_KEY)
        .agg(F.max(milestone).alias("milestone"))
    )
    reached_milestone = F.when(
        F.isnotnull(KIT_SERIAL_COLUMN), F.zeroifnull("milestone")
    )
    return (
        pairs.join(max_milestones, PAIR_KEY, "left")
        .groupBy(KIT_NUMBER_COLUMN)
        .agg(
            *[
                F.count_if(reached_milestone >= index).alias(name)
                for index, name in enumerate(MILESTONES)
            ]
        )
    )


def compute_assembly_backlog(warehouse: Warehouse, config: Config) -> DataFrame:
    """Count kits in assembly bins per site and product, and how many are empty or have a recent open inbound transfer."""
    join_key = ["location_id", "kit_product_id", "serial_id"]
    inbound_transfers = (
        warehouse.stock_transfer.filter(is_recent_open_inbound(config))
        .withColumnsRenamed(
            {"to_kit_product_id": "kit_product_id", "to_kit_serial_id": "serial_id"}
        )
        .groupBy(join_key)
        .agg(F.min("created_date").alias("first_inbound"))
    )
    assembly_kits = with_bin(get_site_kits(warehouse), warehouse).filter(
        F.col("bin_label") == config.assembly_bin
    )
    flagged_kits = with_match_flag(
        assembly_kits, get_contained_components(warehouse), "kit_stock_id", "started"
    )
    return (
        skew_join(flagged_kits, inbound_transfers, join_key, "left")
        .groupBy("location_id", "kit_product_id")
        .agg(
            F.count("*").alias("waiting_kits"),
            F.count_if(~F.col("started")).alias("untouched_kits"),
            F.count("first_inbound").alias("supplied_kits"),
            F.min("first_inbound").alias("oldest_inbound"),
        )
    )


def summarise_holds(warehouse: Warehouse) -> DataFrame:
    """Count kits on hold and their pieces per site and hold type, with their share of the site's kits."""
    kit_quantities = (
        get_contained_components(warehouse)
        .groupBy("kit_stock_id")
        .agg(F.sum("quantity_available").alias("pieces"))
    )
    hold_label = F.when(
        is_on_hold(),
        F.coalesce(hold_name(F.col("hold_reason")), F.lit(codes.UNNAMED_HOLD)),
    )
    # The window runs over the aggregate, which has at most nine rows per site.
    site_total = F.sum("held_kits").over(Window.partitionBy("location_id"))
    return (
        get_site_kits(warehouse)
        .join(kit_quantities, "kit_stock_id", "left")
        .groupBy("location_id", hold_label.alias("hold_name"))
        .agg(
            F.count("*").alias("held_kits"),
            F.sum(F.zeroifnull("pieces")).alias("locked_pieces"),
        )
        .withColumn("share_of_site", F.col("held_kits") / site_total)
        .filter(F.isnotnull("hold_name"))
    )


def trace_lot_recall(warehouse: Warehouse) -> DataFrame:
    """Find kits containing pieces from a lot that has any stock row on quality hold."""
    quality_hold_stock = warehouse.stock.filter(
        F.col("hold_reason") == codes.QUALITY_HOLD
    )
    affected_contents = (
        semi_join(get_contained_components(warehouse), quality_hold_stock, "lot_id")
        .groupBy("lot_id", "kit_stock_id")
        .agg(F.sum("quantity_available").alias("quantity"))
    )
    kits = get_all_kits(warehouse).select(
        "kit_stock_id", "location_id", is_on_hold().alias("kit_on_hold")
    )
    lots = warehouse.product_lot.withColumnRenamed("id", "lot_id")
    return skew_join(
        skew_join(affected_contents, kits, "kit_stock_id"), lots, "lot_id", "left"
    ).select(
        "lot_id", "kit_stock_id", "lot_number", "location_id", "quantity", "kit_on_hold"
    )
