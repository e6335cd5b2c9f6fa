"""Filter predicates for the warehouse tables. All are simple comparisons that support predicate pushdown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.config import Config
from kitwright.functions.times import timestamp_literal


def is_kit() -> Column:
    """Match stock rows that are kits."""
    return F.col("stock_type").isin(*codes.KIT_STOCK_TYPES) & (
        F.col("inventory_type") == codes.KIT_INVENTORY_TYPE
    )


def has_location(site: int | None = None) -> Column:
    """Match rows with the given location id, or with any non-null location id if ``site`` is omitted."""
    location_id = F.col("location_id")
    return location_id.isNotNull() if site is None else location_id == site


def at_site(site: int | None = None) -> Column:
    """Match stock rows at the given site, or at any site if omitted, excluding stock on loan."""
    return (F.col("location_type") == codes.SITE_LOCATION_TYPE) & has_location(site)


def in_bin(container_type_column: str = "container_type") -> Column:
    """Match rows whose container is a storage bin."""
    return F.col(container_type_column) == codes.BIN_CONTAINER_TYPE


def in_stock_row(container_type_column: str = "container_type") -> Column:
    """Match rows whose container is a stock row, usually a kit."""
    return F.col(container_type_column) == codes.STOCK_ROW_CONTAINER_TYPE


def is_kit_content() -> Column:
    """Match stock rows that are components contained in another stock row."""
    return (F.col("stock_type") == codes.CONTENT_STOCK_TYPE) & in_stock_row()


def has_pieces() -> Column:
    """Match stock rows with a positive available quantity."""
    return F.col("quantity_available") > 0


def is_loose_pack() -> Column:
    """Match stock rows that are non-empty component packs stored in a bin."""
    return F.col("stock_type").isin(*codes.SHELF_STOCK_TYPES) & has_pieces() & in_bin()


def is_on_hold() -> Column:
    """Match stock rows blocked by a hold. Never evaluates to null."""
    return F.coalesce(F.col("hold_reason") > 0, F.lit(False))


def is_placement() -> Column:
    """Match stock changes that insert a component row with a non-null container id."""
    return (
        (F.col("op") == codes.INSERT)
        & is_kit_content()
        & F.col("container_id").isNotNull()
    )


def is_excluded(kit_number_column: str, config: Config) -> Column:
    """Match kit numbers with the prefix excluded from status reporting. Null if the kit number is null."""
    return F.col(kit_number_column).startswith(config.excluded_prefix)


def is_inbound() -> Column:
    """Match transfers that move pieces into a kit."""
    return F.col("transfer_type").isin(*codes.INBOUND_TRANSFER_TYPES)


def is_open_inbound() -> Column:
    """Match inbound transfers that are neither completed nor cancelled."""
    return is_inbound() & F.col("status").isin(*codes.OPEN_STATUSES)


def is_recent_open_inbound(config: Config) -> Column:
    """Match open inbound transfers created strictly after the cutoff, including future-dated ones."""
    return is_open_inbound() & (
        F.col("created_date") > timestamp_literal(config.transfer_cutoff)
    )
