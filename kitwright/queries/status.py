"""The kit status job and its intermediate stages, exposed to help trace how a kit's status was derived."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kitwright.config import Config
from kitwright.distributed.scratch import materialize
from kitwright.operators import inventory
from kitwright.operators.status import Reconciliation
from kitwright.operators.watchlist import Scope
from kitwright.queries.common import (
    EXTRACT_CONFIG,
    reconcile_watched,
    load_saved_watchlist,
)
from kitwright.sources.inputs import InputFolder


def kit_status(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return the health and all applicable next actions for each watched kit at the site."""
    return reconcile_watched(spark, data_dir, config).status().drop("location_id")


def kit_status_all_sites(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Compute the status of every kit at every site in one pass, without a watchlist filter."""
    return Reconciliation(
        InputFolder(spark, data_dir), Scope(), replace(config, site=None)
    ).status()


def kit_bom_lines(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return the bill of materials (BOM) lines, with descriptions, for every kit product stocked at any location."""
    warehouse = InputFolder(spark, data_dir)
    return inventory.get_bom_lines(
        warehouse, inventory.get_included_kit_products(warehouse, config)
    ).select(
        "kit_product_id",
        "kit_product_number",
        "kit_edi_number",
        "kit_description",
        "component_product_id",
        "component_product_number",
        "component_edi_number",
        "component_description",
        "required_quantity",
        "resolved",
    )


def kit_instances(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return the physical kits at the site, with their serial, bin and hold details."""
    return inventory.kit_instances(InputFolder(spark, data_dir), config).drop(
        "location_id"
    )


def booked_kit_contents(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """What each kit holds according to the stock records alone, before untagged pieces are discounted."""
    return inventory.get_contained_stock(
        InputFolder(spark, data_dir), config
    ).selectExpr(
        "container_id AS kit_stock_id",
        "kit_product_number",
        "kit_serial_number",
        "kit_bin",
        "product_id AS component_product_id",
        "component_edi_number",
        "lot_id",
        "component_lot_number",
        "quantity",
    )


def tagged_kit_contents(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return each kit's contents according to both the stock records and the RFID tags."""
    return inventory.get_tagged_contents(InputFolder(spark, data_dir), config).drop(
        "location_id"
    )


def shelf_stock(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return the site's loose shelf stock that is available for kits."""
    return inventory.shelf_stock(InputFolder(spark, data_dir), config).drop(
        "location_id"
    )


def inbound_transfer_counts(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Count the recent open inbound transfers for each kit at the site."""
    return inventory.inbound_transfer_counts(InputFolder(spark, data_dir), config).drop(
        "location_id"
    )


def expected_contents(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return the expected BOM lines for each watched kit."""
    inputs = InputFolder(spark, data_dir)
    lines = Reconciliation(
        inputs, Scope.of(materialize(load_saved_watchlist(inputs))), config
    ).expected_contents()
    return lines.select(
        "kit_stock_id",
        "kit_product_id",
        "kit_product_number",
        "kit_serial_id",
        "kit_serial_number",
        "kit_bin",
        "hold_reason",
        "component_product_id",
        "component_edi_number",
        "required_quantity",
        "resolved",
    )


def reconciled_lines(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return each expected BOM line joined to its tags and shelf stock, with kit-level totals."""
    lines = reconcile_watched(spark, data_dir, config).lines()
    return lines.select(
        "kit_stock_id",
        "kit_product_id",
        "kit_product_number",
        "kit_serial_number",
        "kit_bin",
        "hold_reason",
        "component_product_id",
        "required_quantity",
        "resolved",
        "component_lot_number",
        "tag_number",
        "component_qty_in_kit",
        "component_qty_on_shelf",
        "component_bin",
        "number_of_transfers_in",
        "line_count",
        "pieces_missing",
    )


def kit_health(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return each watched kit's health state and the metrics it is derived from."""
    health = reconcile_watched(spark, data_dir, config).health()
    return health.select(
        "kit_stock_id",
        "kit_product_id",
        "line_count",
        "kit_bin",
        "pieces_missing",
        "number_of_transfers_in",
        "kit_health",
    ).distinct()


def component_detail(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return the status drill-down per kit and component: lots, tags, shelf locations, health and hold details."""
    detail = reconcile_watched(spark, data_dir, config).component_detail()
    return detail.select(
        "kit_stock_id",
        "kit_product_id",
        "kit_name",
        "kit_bin",
        "component_product_id",
        "component_product_number",
        "component_description",
        "required_quantity",
        "component_lot_number",
        "tags",
        "component_qty_in_kit",
        "component_qty_on_shelf",
        "component_bin",
        "total_pieces_in_kit",
        "pieces_missing",
        "kit_health",
        "hold_reason_description",
        "hold_note",
    )
