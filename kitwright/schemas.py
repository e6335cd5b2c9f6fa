"""Schemas of the input tables, and schemas and constraints of the two output tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STOCK_ATTRIBUTES = {
    "product_id": BIGINT,
    "serial_id": BIGINT,
    "lot_id": BIGINT,
    "stock_type": INT,
    "inventory_type": INT,
    "location_type": INT,
    "location_id": BIGINT,
    "container_type": INT,
    "container_id": BIGINT,
    "quantity_available": BIGINT,
    "hold_reason": INT,
    "hold_note": TEXT,
}

WAREHOUSE_SCHEMAS = {
    "stock": schema_of(id=BIGINT, **STOCK_ATTRIBUTES),
    "product": schema_of(
        id=BIGINT, product_number=TEXT, edi_number=TEXT, description=TEXT
    ),
    "product_component": schema_of(
        product_id=BIGINT, component_product_id=BIGINT, quantity=BIGINT
    ),
    "product_serial": schema_of(id=BIGINT, serial_number=BIGINT),
    "product_lot": schema_of(id=BIGINT, lot_number=TEXT),
    "storage_bin": schema_of(
        id=BIGINT, zone=TEXT, position=TEXT, shelf=TEXT, location_id=BIGINT
    ),
    "rfid_tag": schema_of(
        tag_number=TEXT,
        product_lot_id=BIGINT,
        last_known_container_type=INT,
        last_known_container_id=BIGINT,
    ),
    "stock_transfer": schema_of(
        id=BIGINT,
        to_kit_product_id=BIGINT,
        to_kit_serial_id=BIGINT,
        transfer_type=INT,
        location_id=BIGINT,
        created_date=TIME,
        status=INT,
    ),
}

INPUT_SCHEMAS = {
    **WAREHOUSE_SCHEMAS,
    "manifest_file": schema_of(file_name=TEXT, written_at=TIME, body=TEXT),
    "watch_registry": schema_of(file_name=TEXT, body=TEXT),
    "stock_change": schema_of(
        change_id=BIGINT, changed_at=TIME, op=TEXT, stock_id=BIGINT, **STOCK_ATTRIBUTES
    ),
    "tag_read": schema_of(
        read_id=BIGINT,
        read_at=TIME,
        tag_number=TEXT,
        product_lot_id=BIGINT,
        container_type=INT,
        container_id=BIGINT,
    ),
}


@dataclass(frozen=True)
class OutputSpec:
    """The schema of an output table and the constraints a row must satisfy to be loaded."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    key: str = "kit_stock_id"
    max_text_length: int = 128

    @property
    def text_columns(self) -> list[str]:
        return [column.name for column in self.schema if column.dataType == TEXT]

    @property
    def rejects_schema(self) -> StructType:
        return StructType([*self.schema, StructField("reject_reason", TEXT)])


TRACKED_KITS = OutputSpec(
    name="tracked_kits",
    schema=schema_of(
        kit_product_number=TEXT,
        kit_serial_number=BIGINT,
        kit_product_id=BIGINT,
        kit_serial_id=BIGINT,
        kit_stock_id=BIGINT,
    ),
    required=("kit_product_number",),
)

STATUS_SNAPSHOT = OutputSpec(
    name="status_snapshot",
    schema=schema_of(
        kit_barcode=TEXT,
        kit_product_number=TEXT,
        kit_serial_number=BIGINT,
        kit_bin=TEXT,
        kit_health=TEXT,
        potential_action_on_kit=TEXT,
        kit_container_id=BIGINT,
        kit_serial_id=BIGINT,
        kit_product_id=BIGINT,
        kit_stock_id=BIGINT,
    ),
    required=("kit_barcode", "kit_product_number", "kit_serial_number", "kit_bin"),
)
