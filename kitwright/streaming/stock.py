"""Streaming jobs that apply stock changes on top of a warehouse extract."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.config import Config
from kitwright.distributed.joins import semi_join, prefilter_by_ids, exclude_ids
from kitwright.distributed.lookups import SMALL_PAGE_OPTIONS, build_pushdown_filter
from kitwright.distributed.scratch import (
    lean_scratch,
    materialize,
    materialize_counted,
    run_concurrently,
)
from kitwright.operators.changes import change_order, deciding_changes, rows_after
from kitwright.operators.impact import affected_kit_numbers, bearing_on_status
from kitwright.operators.inventory import get_shelf_rows
from kitwright.operators.status import Reconciliation
from kitwright.operators.supply import compute_shelf_levels
from kitwright.operators.validation import get_snapshot_rows
from kitwright.operators.watchlist import KIT_NUMBER_COLUMN, Scope
from kitwright.schemas import BIGINT, INPUT_SCHEMAS, STATUS_SNAPSHOT, schema_of
from kitwright.sources.folders import FolderTable, KeyedTable, create_if_not_exists
from kitwright.streaming.job import StreamJob
from kitwright.warehouse import Warehouse


class StockChangeTracker(StreamJob):
    """Tracks the latest change per stock ID, including deletes, so a late-arriving older change never overwrites it.

    The extract's stock table is read once to write a sorted copy of its relevant rows. Batches read only that copy,
    and apply the changes on top of it without shuffling unchanged rows.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
        super().__init__(spark, folder)
        self.warehouse = warehouse
        self.deciding = KeyedTable(
            spark,
            f"{folder}/deciding_changes",
            INPUT_SCHEMAS["stock_change"],
            ["stock_id"],
        )

    @abstractmethod
    def relevant(self, stock_df: DataFrame) -> DataFrame:
        """Select the stock rows and values that the output depends on. Other changes trigger no recomputation."""

    @abstractmethod
    def react(self, diff_df: DataFrame, stock_df: DataFrame, batch_id: int) -> None:
        """Update the output table.

        Args:
            diff_df: The relevant rows that the batch removed (``sign`` -1) or added (``sign`` 1).
            stock_df: All relevant rows after the batch. Not materialized, so each use rescans the extract copy.
        """

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort the relevant rows for writing to the extract copy."""
        return df.orderBy("id")

    def extracted(self) -> DataFrame:
        """Read the copy of the extract's relevant rows, writing it on the first call."""
        relevant_df = self.relevant(self.warehouse.stock)
        extract_table = FolderTable(
            self.spark, f"{self.folder}/extracted_stock", relevant_df.schema
        )
        if not extract_table.exists():
            extract_table.publish(
                self.in_order(relevant_df).write.options(**SMALL_PAGE_OPTIONS).parquet
            )
        return extract_table.read()

    @lean_scratch()
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        create_if_not_exists(self.deciding)
        incoming_df = deciding_changes(batch_df)
        if self.deciding.latest().parts:
            incoming_df = materialize(incoming_df)
        previous_df = self.deciding.read(incoming_df).select(
            "stock_id", change_order().alias("known"), F.struct("*").alias("earlier")
        )
        updates_df, update_count = materialize_counted(
            incoming_df.join(previous_df, "stock_id", "left").filter(
                F.isnull("known") | (change_order() > F.col("known"))
            )
        )
        if not update_count:
            return
        extract_df = self.extracted()
        unseen_ids_df = updates_df.filter(F.isnull("known")).selectExpr(
            "stock_id AS id"
        )
        candidates_df = prefilter_by_ids(
            extract_df.filter(build_pushdown_filter(unseen_ids_df)),
            "id",
            unseen_ids_df,
            update_count,
        )
        original_df = candidates_df.join(unseen_ids_df, "id", "left_semi")
        before_df = original_df.unionByName(
            self.relevant(rows_after(updates_df.select("earlier.*")))
        )
        diff_df, diff_count = materialize_counted(
            _compute_signed_diff(before_df, self.relevant(rows_after(updates_df)))
        )
        if diff_count:
            retained_df = self.deciding.read().join(updates_df, "stock_id", "left_anti")
            latest_changes_df = retained_df.unionByName(
                updates_df.select(retained_df.columns)
            )
            unchanged_df = exclude_ids(
                extract_df,
                "id",
                latest_changes_df.select("stock_id"),
                latest_changes_df.count(),
            )
            self.react(
                diff_df,
                unchanged_df.unionByName(self.relevant(rows_after(latest_changes_df))),
                batch_id,
            )
        # Upsert the changes last, so that a batch replayed after a failure still treats them as new.
        self.deciding.upsert(updates_df, batch_id=batch_id)


class ShelfInventory(StockChangeTracker):
    """Maintains shelf pack and piece counts per site and product by subtracting old rows and adding new ones.

    Each batch looks up only the keys it affects.
    """

    KEY = ["location_id", "product_id"]

    def __init__(self, spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
        super().__init__(spark, folder, warehouse)
        schema = schema_of(
            location_id=BIGINT,
            product_id=BIGINT,
            shelf_rows=BIGINT,
            shelf_quantity=BIGINT,
        )
        self.table = KeyedTable(spark, f"{folder}/shelf_levels", schema, self.KEY)

    def initialize(self) -> None:
        levels_df = compute_shelf_levels(self.warehouse)
        run_concurrently(
            self.spark, self.extracted, lambda: self.table.upsert(levels_df)
        )

    def relevant(self, stock_df: DataFrame) -> DataFrame:
        packs_df = get_shelf_rows(self.warehouse.with_tables(stock=stock_df)).filter(
            F.isnotnull("product_id")
        )
        return packs_df.select("id", *self.KEY, "quantity_available")

    def react(self, diff_df: DataFrame, stock_df: DataFrame, batch_id: int) -> None:
        quantity_delta = F.sum(F.col("sign") * F.col("quantity_available")).alias(
            "more_pieces"
        )
        deltas_df = diff_df.groupBy(self.KEY).agg(
            F.sum("sign").alias("more_rows"), quantity_delta
        )
        levels_df = deltas_df.join(self.table.read(diff_df), self.KEY, "left").select(
            *self.KEY,
            (F.zeroifnull("shelf_rows") + F.col("more_rows")).alias("shelf_rows"),
            (F.zeroifnull("shelf_quantity") + F.col("more_pieces")).alias(
                "shelf_quantity"
            ),
        )
        self.table.upsert(
            levels_df.filter("shelf_rows > 0"),
            levels_df.filter("shelf_rows = 0"),
            batch_id,
        )


class StatusSnapshot(StockChangeTracker):
    """Keeps the validated snapshot up to date. ``table.read()`` always returns one complete version.

    Each batch reconciles only the affected kit numbers and writes only the rows that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        watchlist_df: DataFrame,
        config: Config,
    ) -> None:
        super().__init__(spark, folder, warehouse)
        self._watchlist = materialize(watchlist_df)
        self._config = config
        self.table = KeyedTable(
            spark,
            f"{folder}/status_snapshot",
            STATUS_SNAPSHOT.schema,
            [STATUS_SNAPSHOT.key],
        )

    @lean_scratch()
    def initialize(self) -> None:
        def publish_snapshot() -> None:
            self.table.upsert(self._snapshot_of(self.warehouse, self._watchlist))

        self.warehouse.verify()
        run_concurrently(self.spark, self.extracted, publish_snapshot)

    def relevant(self, stock_df: DataFrame) -> DataFrame:
        return bearing_on_status(stock_df, self._config)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort within partitions. The status job scans by stock and container type, so this suffices for data skipping."""
        return df.sortWithinPartitions("stock_type", "container_type", "id")

    def react(self, diff_df: DataFrame, stock_df: DataFrame, batch_id: int) -> None:
        current_warehouse = self.warehouse.with_tables(stock=stock_df)
        affected_df = affected_kit_numbers(current_warehouse, diff_df, self._config)
        kit_numbers_df, count = materialize_counted(
            semi_join(affected_df, self._watchlist, KIT_NUMBER_COLUMN)
        )
        if not count:
            return
        published_df = semi_join(self.table.read(), kit_numbers_df, KIT_NUMBER_COLUMN)
        status_diff_df, count = materialize_counted(
            _compute_signed_diff(
                published_df, self._snapshot_of(current_warehouse, kit_numbers_df)
            )
        )
        if count:
            self.table.upsert(
                status_diff_df.filter("sign > 0"),
                status_diff_df.filter("sign < 0"),
                batch_id,
            )

    def _snapshot_of(self, warehouse: Warehouse, numbers: DataFrame) -> DataFrame:
        return get_snapshot_rows(
            Reconciliation(
                warehouse, Scope(numbers, self._watchlist), self._config
            ).status()
        )


def _compute_signed_diff(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return removed rows with ``sign`` -1 and added rows with ``sign`` 1. Neither input may contain duplicates."""
    signed_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
        after_df.withColumn("sign", F.lit(1))
    )
    return (
        signed_df.groupBy(after_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )
