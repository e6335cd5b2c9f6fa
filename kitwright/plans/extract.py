"""Land a typed copy of the warehouse in folders, and update it from the change feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.distributed.scratch import map_concurrently
from kitwright.functions.predicates import at_site, has_location
from kitwright.operators.changes import apply_changes, stock_differences
from kitwright.operators.tags import apply_reads
from kitwright.schemas import WAREHOUSE_SCHEMAS
from kitwright.sources.folders import FolderTable, SitePartitionedTable
from kitwright.sources.inputs import empty_strings_to_null, conform_to_schema
from kitwright.warehouse import Warehouse


class Extract:
    """A stored copy of the warehouse, with one versioned folder per table.

    Stock, transfers and bins are partitioned by site, so a single-site run can prune most data from other sites.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def table(self, name: str) -> FolderTable:
        table_args = self._spark, f"{self._path}/{name}", WAREHOUSE_SCHEMAS[name]
        partition_args = {
            "stock": (at_site(), "stock_type"),
            "stock_transfer": (has_location(), "created_date"),
            "storage_bin": (has_location(), "id"),
        }
        return (
            SitePartitionedTable(*table_args, *partition_args[name])
            if name in partition_args
            else FolderTable(*table_args)
        )

    def warehouse(self) -> Warehouse:
        """Return the copy as a ``Warehouse`` for other jobs to read."""
        return Warehouse(lambda name: self.table(name).read())

    def land(self, source: Warehouse) -> None:
        """Overwrite the copy with a full load of the source, converting empty strings to null.

        Every table is opened before any is written, so a missing table or column leaves the copy unchanged.
        """
        tables = {
            name: conform_to_schema(source.table(name), schema, name)
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }
        map_concurrently(
            self._spark,
            lambda name: self.table(name).replace(empty_strings_to_null(tables[name])),
            tables,
        )

    def merge_stock_changes(
        self, changes: DataFrame, base: Warehouse | None = None
    ) -> DataFrame:
        """Merge changes into the stock table and return it. Start from ``base`` if no copy is stored yet."""
        stock = self.table("stock")
        stock.replace(apply_changes(self._current("stock", base), changes))
        return stock.read()

    def merge_tag_reads(
        self, reads: DataFrame, base: Warehouse | None = None
    ) -> DataFrame:
        """Merge reads into the tag table and return it. Start from ``base`` if no copy is stored yet."""
        tags = self.table("rfid_tag")
        tags.replace(apply_reads(self._current("rfid_tag", base), reads))
        return tags.read()

    def profile(self) -> DataFrame:
        """Return the row count and null count for every column of the stored copy."""
        return reduce(DataFrame.union, map(self._profile_of, WAREHOUSE_SCHEMAS))

    def _current(self, name: str, base: Warehouse | None) -> DataFrame:
        stored_table = self.table(name)
        return (
            stored_table.read()
            if base is None or stored_table.exists()
            else base.table(name)
        )

    def _profile_of(self, name: str) -> DataFrame:
        columns = WAREHOUSE_SCHEMAS[name].names
        counts = (
            self.table(name)
            .read()
            .selectExpr(
                "count(*) AS row_count",
                *[f"count_if({column} IS NULL) AS {column}" for column in columns],
            )
        )
        return counts.unpivot("row_count", columns, "column_name", "null_count").select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "null_count"
        )


def store_stock_differences(old: DataFrame, new: DataFrame, store: str) -> DataFrame:
    """Overwrite the ``stock_differences`` table with the diff of two stock extracts, and return the stored rows.

    The diff serves as a change feed for sources that do not provide one.
    """
    schema = WAREHOUSE_SCHEMAS["stock"]
    differences = stock_differences(
        conform_to_schema(old, schema, "the old extract"),
        conform_to_schema(new, schema, "the new extract"),
    )
    table = FolderTable(
        old.sparkSession, f"{store}/stock_differences", differences.schema
    )
    table.replace(differences)
    return table.read()
