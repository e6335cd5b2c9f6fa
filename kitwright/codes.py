"""The warehouse system's numeric codes."""

# stock_type and inventory_type
KIT_STOCK_TYPES = (3, 4)
KIT_INVENTORY_TYPE = 3
CONTENT_STOCK_TYPE = 2
SHELF_STOCK_TYPES = (1, 2)

# location_type
SITE_LOCATION_TYPE = 1

# container_type
BIN_CONTAINER_TYPE = 1
STOCK_ROW_CONTAINER_TYPE = 2

# transfer_type and status
INBOUND_TRANSFER_TYPES = (1, 13)
OPEN_STATUSES = (0, 1)
DONE_STATUS = 2
CANCELLED_STATUS = 3

# op of a stock change record
INSERT = "I"
UPDATE = "U"
DELETE = "D"

# hold_reason; null and 0 mean no hold, and codes above those listed are unnamed
HOLD_NAMES = {
    1: "CORPORATE_HOLD",
    2: "AWAITING_QC_CHECK",
    3: "INVENTORY_STAGING",
    4: "MISSING_ITEMS",
    5: "PICK_SHORTAGE",
    6: "CYCLE_COUNT_IN_PROGRESS",
    7: "NOT_FOUND_DURING_CYCLE_COUNT",
}
QUALITY_HOLD = 2
UNNAMED_HOLD = "UNNAMED_HOLD"
