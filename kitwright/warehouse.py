"""Storage-independent access to the eight warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from kitwright.schemas import WAREHOUSE_SCHEMAS


def _table(name: str) -> property:
    return property(lambda warehouse: warehouse.table(name), doc=f"The {name} table.")


class Warehouse:
    """Loads each table lazily, so a job only requires the tables it reads.

    Args:
        read_table: Function that returns the named table with its declared schema.
    """

    stock = _table("stock")
    product = _table("product")
    product_component = _table("product_component")
    product_serial = _table("product_serial")
    product_lot = _table("product_lot")
    storage_bin = _table("storage_bin")
    rfid_tag = _table("rfid_tag")
    stock_transfer = _table("stock_transfer")

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(read_table)

    def verify(self) -> None:
        """Load all eight tables to fail fast on a missing table or column, before anything is modified."""
        for name in WAREHOUSE_SCHEMAS:
            self.table(name)

    def with_tables(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with the given tables overridden, e.g. stock after applying a week of changes."""
        return Warehouse(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )
