"""Business rules that derive a kit's health state and recommended action from its totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitwright.functions.labels import hold_name

# Health states. Stored snapshots and their consumers depend on these exact spellings.
VALID = "VALID"
INVALID = "INVALID"
EMPTY = "EMPTY"
REPLENISHMENT = "REPLENISHMENT"
NEW_KIT_BUILD = "NEW_KIT_BUILD"
AWAITING_STOCK = "AWAITING_STOCK"
AWAITING_PUTAWAY = "AWAITING_PUTAWAY"
INVESTIGATE = "MANUEL_INVESTIGATION_REQUIRED"

# Actions. Hold names and some health states are also used directly as actions.
STOCK_AVAILABLE = "STOCK_AVAILABLE"
COMPLETE_NEW_KIT_BUILD = "COMPLETE_NEW_KIT_BUILD"
COMPLETE_REPLENISHMENTS = "COMPLETE_REPLENISHMENTS"
NO_STOCK_AVAILABLE = "NO_STOCK_AVAILABLE"
NO_ACTION_REQUIRED = "NO_ACTION_REQUIRED"
COMPLETE_PUTAWAY = "COMPLETE_PUTAWAY"

ACTION_PREFERENCE = (
    STOCK_AVAILABLE,
    COMPLETE_NEW_KIT_BUILD,
    COMPLETE_REPLENISHMENTS,
    NO_STOCK_AVAILABLE,
    NO_ACTION_REQUIRED,
    COMPLETE_PUTAWAY,
)


def classify_health(
    missing: Column, lines: Column, transfers: Column, in_assembly: Column
) -> Column:
    """Classify a kit into one of the eight health states.

    Args:
        missing: The number of pieces missing from the kit; may be null or negative.
        lines: The kit's line count. A kit is considered empty when ``missing`` equals ``lines``.
        transfers: The number of open inbound transfers for the kit.
        in_assembly: Whether the kit is in an assembly bin.
    """
    is_empty = missing == lines
    has_transfers = transfers > 0
    assembly_health = (
        F.when(is_empty & has_transfers, NEW_KIT_BUILD)
        .when(is_empty, AWAITING_STOCK)
        .when((missing >= 0) & (missing < lines) & ~has_transfers, AWAITING_PUTAWAY)
    )
    storage_health = (
        F.when(missing == 0, VALID)
        .when(is_empty, EMPTY)
        .when((missing > 0) & has_transfers, REPLENISHMENT)
        .when((missing > 0) & (missing < lines), INVALID)
    )
    return F.coalesce(
        F.when(in_assembly, assembly_health).otherwise(storage_health),
        F.lit(INVESTIGATE),
    )


def recommend_action(
    health: Column, missing: Column, shelf_quantity: Column, hold_reason: Column
) -> Column:
    """Recommend an action for a kit, given the quantity in one shelf pack of one of its components (0 if none).

    Stock counts as available only when the pack quantity exactly equals the kit's missing quantity. A hold
    code without a name yields null.
    """
    return (
        F.when((shelf_quantity > 0) & (shelf_quantity == missing), STOCK_AVAILABLE)
        .when(health == NEW_KIT_BUILD, COMPLETE_NEW_KIT_BUILD)
        .when(health == REPLENISHMENT, COMPLETE_REPLENISHMENTS)
        .when(health == VALID, NO_ACTION_REQUIRED)
        .when(
            (shelf_quantity == 0) | health.isin(INVALID, AWAITING_STOCK),
            NO_STOCK_AVAILABLE,
        )
        .when(health == AWAITING_PUTAWAY, COMPLETE_PUTAWAY)
        .when(hold_reason > 0, hold_name(hold_reason))
        .otherwise(health)
    )


def status_sort_order() -> list[Column]:
    """Return the sort expressions that rank a kit's status rows. The snapshot keeps the first row."""
    action = F.col("potential_action_on_kit")
    priority = F.nullif(
        F.array_position(F.lit(list(ACTION_PREFERENCE)), action), F.lit(0)
    )
    return [
        column.asc_nulls_last()
        for column in (priority, action, F.col("kit_barcode"), F.col("kit_health"))
    ]
