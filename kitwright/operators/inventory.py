"""The five warehouse views that the status job reconciles.

They are bills of materials (BOMs), physical kits, tagged contents, shelf stock and inbound transfers. All except
the BOMs include ``location_id``, so the same code supports single-site and all-site runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.config import Config
from kitwright.distributed.joins import semi_join, lookup_join, skew_join
from kitwright.distributed.shards import SHARD_COLUMN, Shards
from kitwright.functions.labels import NO_BIN, bin_label
from kitwright.functions.predicates import (
    at_site,
    has_location,
    in_stock_row,
    is_excluded,
    is_kit,
    is_kit_content,
    is_loose_pack,
    is_recent_open_inbound,
)
from kitwright.operators.watchlist import KIT_NUMBER_COLUMN, PAIR_KEY, with_identity
from kitwright.warehouse import Warehouse

IDENTITY_KEY = ["location_id", *PAIR_KEY]
"""The status job identifies kits by site, product number and serial, not by stock id."""


def get_site_kit_bookings(identified_stock: DataFrame, config: Config) -> DataFrame:
    """Return stock rows matching a site kit's number and serial, with the pair's lowest id as ``first_booking``."""
    pair_window = Window.partitionBy(PAIR_KEY)
    has_kit = F.bool_or(is_kit() & at_site(config.site)).over(pair_window)
    flagged = identified_stock.withColumns(
        {"first_booking": F.min("id").over(pair_window), "has_kit": has_kit}
    )
    return flagged.filter("has_kit").drop("has_kit")


@dataclass(frozen=True)
class ShardedHolders:
    """Units sharded by their first booking, which co-locates all units with the same number and serial.

    Nearly every unit is its own first booking, so the shard of its contents follows from their container id alone.

    Attributes:
        stored: The units, each with its ``first_booking``.
        count: The total number of units.
        rebooked: The number of units that are not their own first booking.
    """

    stored: DataFrame
    count: int
    rebooked: int
    shards: Shards

    @property
    def units(self) -> DataFrame:
        """The units with ``SHARD_COLUMN`` added."""
        return self.stored.withColumn(
            SHARD_COLUMN, self.shards.of("first_booking")
        ).drop("first_booking")

    def gather(self, df: DataFrame) -> DataFrame:
        """Shard rows by ``container_id``, replicating them to the shard of its first booking if that differs."""
        rebooked_shards = (
            self.stored.filter("first_booking <> kit_stock_id")
            .groupBy(F.col("kit_stock_id").alias("container_id"))
            .agg(F.collect_set(self.shards.of("first_booking")).alias("elsewhere"))
        )
        own_shard = F.array(self.shards.of("container_id"))
        routed = lookup_join(df, rebooked_shards, "container_id", "left", self.rebooked)
        sharded = routed.withColumn(
            SHARD_COLUMN,
            F.explode(F.coalesce(F.array_union(own_shard, "elsewhere"), own_shard)),
        )
        return self.shards.gather(sharded.drop("elsewhere"))


def _alias_product_columns(warehouse: Warehouse, prefix: str) -> DataFrame:
    return warehouse.product.selectExpr(
        f"id AS {prefix}_product_id",
        f"product_number AS {prefix}_product_number",
        f"edi_number AS {prefix}_edi_number",
        f"description AS {prefix}_description",
    )


def _with_component(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the component's id, numbers and description by ``product_id``. All are null for an unknown product."""
    components = _alias_product_columns(warehouse, "component").withColumn(
        "product_id", F.col("component_product_id")
    )
    return skew_join(df, components, "product_id", "left")


def with_bin(stock: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``bin_label`` and ``zone`` to stock rows. Both are null unless the row is in a known bin."""
    bins = warehouse.storage_bin.select(
        F.lit(codes.BIN_CONTAINER_TYPE).alias("container_type"),
        F.col("id").alias("container_id"),
        bin_label().alias("bin_label"),
        "zone",
    )
    return skew_join(stock, bins, ["container_type", "container_id"], "left")


def to_units(
    identified_stock: DataFrame,
    warehouse: Warehouse,
    config: Config,
    *extra_columns: str,
) -> DataFrame:
    """Add bins to stock rows that already have a number and serial, and project to the status job's unit schema.

    ``is_site_kit`` distinguishes kits at the site from rows that can only be containers for the site's contents.
    """
    return with_bin(identified_stock, warehouse).select(
        "location_id",
        F.col("id").alias("kit_stock_id"),
        "kit_product_number",
        "kit_serial_id",
        "kit_serial_number",
        F.coalesce("bin_label", F.lit(NO_BIN)).alias("kit_bin"),
        F.col("container_id").alias("kit_container_id"),
        "hold_reason",
        *extra_columns,
        (is_kit() & at_site(config.site)).alias("is_site_kit"),
    )


def get_stocked_products(warehouse: Warehouse) -> DataFrame:
    """Return the products stocked as a kit at any location, with their numbers and descriptions."""
    stocked_ids = warehouse.stock.filter(is_kit()).selectExpr(
        "product_id AS kit_product_id"
    )
    return _alias_product_columns(warehouse, "kit").join(
        stocked_ids.distinct(), "kit_product_id", "left_semi"
    )


def get_included_kit_products(warehouse: Warehouse, config: Config) -> DataFrame:
    """Return the products from ``get_stocked_products`` whose number is not excluded."""
    return get_stocked_products(warehouse).filter(
        ~is_excluded(KIT_NUMBER_COLUMN, config)
    )


def get_bom_lines(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Return the distinct BOM lines of the given kit products, with component details.

    A product without a BOM gets one row with null component columns.
    ``resolved`` is 1 if the component is a known product with a number, and 0 otherwise.
    """
    bom_lines = warehouse.product_component.selectExpr(
        "product_id AS kit_product_id",
        "component_product_id AS product_id",
        "quantity AS required_quantity",
    )
    without_bom = products.join(
        bom_lines.select("kit_product_id").distinct(), "kit_product_id", "left_anti"
    )
    lines = skew_join(bom_lines, products, "kit_product_id").unionByName(
        without_bom, allowMissingColumns=True
    )
    return (
        _with_component(lines, warehouse)
        .drop("product_id")
        .withColumn(
            "resolved", F.col("component_product_number").isNotNull().cast("int")
        )
        .distinct()
    )


def kit_instances(warehouse: Warehouse, config: Config) -> DataFrame:
    """Return one row per physical kit at the site, with its serial, bin and hold details."""
    units = to_units(
        with_identity(warehouse.stock, warehouse), warehouse, config, "hold_note"
    )
    return units.filter("is_site_kit").drop("is_site_kit")


def get_contained_stock(
    warehouse: Warehouse, config: Config, holders: ShardedHolders | None = None
) -> DataFrame:
    """Return the site's components booked inside another stock row, summed per container, product and lot.

    The container may be of any type and at any location, but must have a product number. If ``holders`` is
    given, only those containers are included, and the result stays partitioned by their shards.
    """
    contents = warehouse.stock.filter(is_kit_content() & at_site(config.site))
    lots = warehouse.product_lot.toDF("lot_id", "component_lot_number")
    container_columns = ["kit_stock_id AS container_id", *PAIR_KEY, "kit_bin"]
    group_key = [*IDENTITY_KEY, "kit_bin", "container_id", "product_id", "lot_id"]
    quantity = F.sum("quantity_available").alias("quantity")

    def enrich(df: DataFrame) -> DataFrame:
        return skew_join(_with_component(df, warehouse), lots, "lot_id", "left")

    if holders:
        # Join the lookups first, while the rows are narrow, to avoid reshuffling the container's string columns.
        units = holders.shards.gather(
            holders.units.selectExpr(SHARD_COLUMN, *container_columns)
        )
        contained = holders.gather(enrich(contents)).join(
            units, [SHARD_COLUMN, "container_id"]
        )
        return contained.groupBy(
            SHARD_COLUMN, *group_key, "component_edi_number", "component_lot_number"
        ).agg(quantity)
    containers = warehouse.stock.join(
        contents.selectExpr("container_id AS id").distinct(), "id", "left_semi"
    )
    units = to_units(with_identity(containers, warehouse), warehouse, config).filter(
        F.isnotnull(KIT_NUMBER_COLUMN)
    )
    return enrich(
        skew_join(contents, units.selectExpr(container_columns), "container_id")
        .groupBy(group_key)
        .agg(quantity)
    )


def get_tagged_contents(
    warehouse: Warehouse, config: Config, holders: ShardedHolders | None = None
) -> DataFrame:
    """Return the kit contents confirmed by both bookings and RFID tags, one row per tag.

    A booking counts once for every tag row of its lot that was last seen in the same container. Each tag
    therefore reports its lot's full quantity, and untagged bookings are dropped.
    """
    tags = warehouse.rfid_tag.filter(
        in_stock_row("last_known_container_type")
    ).selectExpr(
        "last_known_container_id AS container_id",
        "product_lot_id AS lot_id",
        "tag_number",
    )
    bookings = get_contained_stock(warehouse, config, holders)
    join_key = ["container_id", "lot_id"]
    group_key = [
        *IDENTITY_KEY,
        "kit_bin",
        "component_edi_number",
        "component_lot_number",
        "tag_number",
    ]
    if holders:
        grouped = bookings.join(
            holders.gather(tags), [SHARD_COLUMN, *join_key]
        ).groupBy(SHARD_COLUMN, *group_key)
    else:
        grouped = skew_join(bookings, tags, join_key).groupBy(group_key)
    return grouped.agg(F.sum("quantity").alias("quantity"))


def get_shelf_rows(warehouse: Warehouse, site: int | None = None) -> DataFrame:
    """Return the stock rows for loose packs in a bin at their own site, with ``component_bin``."""
    bins = warehouse.storage_bin.select(
        F.col("id").alias("container_id"),
        "location_id",
        bin_label().alias("component_bin"),
    )
    packs = warehouse.stock.filter(is_loose_pack() & has_location(site))
    return skew_join(packs, bins, ["container_id", "location_id"])


def shelf_stock(warehouse: Warehouse, config: Config) -> DataFrame:
    """Return the site's loose packs with product details, one row per pack."""
    return _with_component(
        get_shelf_rows(warehouse, config.site), warehouse
    ).selectExpr(
        "location_id",
        "id AS stock_id",
        "component_product_id",
        "component_product_number",
        "quantity_available AS quantity",
        "component_bin",
    )


def get_recent_transfers(warehouse: Warehouse, config: Config) -> DataFrame:
    """Return the site's recent open inbound transfers, with the target's ``product_id`` and ``serial_id``."""
    return warehouse.stock_transfer.filter(
        is_recent_open_inbound(config) & has_location(config.site)
    ).selectExpr(
        "location_id",
        "to_kit_product_id AS product_id",
        "to_kit_serial_id AS serial_id",
        "created_date",
    )


def count_transfers_by_serial(warehouse: Warehouse, config: Config) -> DataFrame:
    """Count recent open inbound transfers per site and serial id, for kits located at that site.

    The target must be in ``get_included_kit_products``, whether or not it is watched. It is matched to the kit's
    product by product number, not by product id.
    """
    targets = get_included_kit_products(warehouse, config).selectExpr(
        "kit_product_id AS product_id", KIT_NUMBER_COLUMN
    )
    transfers = skew_join(
        get_recent_transfers(warehouse, config), targets, "product_id"
    )
    product_numbers = warehouse.product.selectExpr(
        "id AS product_id", f"product_number AS {KIT_NUMBER_COLUMN}"
    )
    kits = skew_join(
        warehouse.stock.filter(is_kit() & at_site(config.site)),
        product_numbers,
        "product_id",
    )
    return (
        semi_join(transfers, kits, ["location_id", KIT_NUMBER_COLUMN, "serial_id"])
        .groupBy("location_id", F.col("serial_id").alias("kit_serial_id"))
        .agg(F.count("*").alias("number_of_transfers_in"))
    )


def with_transfer_counts(
    identified_stock: DataFrame, warehouse: Warehouse, config: Config
) -> DataFrame:
    """Add ``number_of_transfers_in`` to stock rows.

    The serial id is the only join key, so rows coming straight from the serial lookup need no further shuffle.
    """
    by_site = F.map_from_entries(
        F.collect_list(F.struct("location_id", "number_of_transfers_in"))
    ).alias("by_site")
    counts = (
        count_transfers_by_serial(warehouse, config)
        .groupBy(F.col("kit_serial_id").alias("serial_id"))
        .agg(by_site)
    )
    site_transfer_count = F.zeroifnull(F.try_element_at("by_site", "location_id"))
    joined = skew_join(identified_stock, counts, "serial_id", "left")
    return joined.withColumn("number_of_transfers_in", site_transfer_count).drop(
        "by_site"
    )


def inbound_transfer_counts(warehouse: Warehouse, config: Config) -> DataFrame:
    """Return the counts from ``count_transfers_by_serial`` for known serial ids only."""
    known_serials = warehouse.product_serial.selectExpr("id AS kit_serial_id")
    return skew_join(
        count_transfers_by_serial(warehouse, config),
        known_serials,
        "kit_serial_id",
        "left_semi",
    )
