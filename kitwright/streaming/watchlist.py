"""Streaming jobs that incrementally update the watchlist and tracked kits tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.distributed.scratch import materialize
from kitwright.operators import validation
from kitwright.operators.changes import change_order, is_upsert
from kitwright.operators.manifests import announced_pairs, refused_manifests
from kitwright.operators.watchlist import PAIR_KEY, filter_watched_rows
from kitwright.schemas import BIGINT, BOOLEAN, INT, TEXT, TIME, TRACKED_KITS, schema_of
from kitwright.sources.folders import KeyedTable
from kitwright.streaming.job import EventLog, StreamJob
from kitwright.warehouse import Warehouse


class ManifestWatchlist(StreamJob):
    """Consumes manifests, tracking the manifest count and earliest write time per product/serial pair.

    Rejected files are logged to ``refused`` with a reason and do not stop the stream.
    """

    def __init__(
        self, spark: SparkSession, folder: str, saved_watchlist: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._saved = saved_watchlist
        watchlist_schema = schema_of(
            kit_product_number=TEXT,
            kit_serial_number=BIGINT,
            in_registry=BOOLEAN,
            manifests=BIGINT,
            first_written_at=TIME,
        )
        rejected_schema = schema_of(
            file_name=TEXT, written_at=TIME, reason=TEXT, line_no=INT
        )
        self.table = KeyedTable(
            spark, f"{folder}/watchlist", watchlist_schema, PAIR_KEY
        )
        self.refused = EventLog(
            spark, f"{folder}/refused_files", rejected_schema, "file_name", "written_at"
        )

    def initialize(self) -> None:
        initial_values = {
            "in_registry": F.lit(True),
            "manifests": F.lit(0),
            "first_written_at": F.lit(None),
        }
        self.table.upsert(
            self._saved.select(PAIR_KEY).dropna().distinct().withColumns(initial_values)
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.refused.record(refused_manifests(batch))
        pair_stats = materialize(
            announced_pairs(batch)
            .groupBy(PAIR_KEY)
            .agg(F.count("*").alias("files"), F.min("written_at").alias("earliest"))
        )
        merged = pair_stats.join(self.table.read(pair_stats), PAIR_KEY, "left").select(
            *PAIR_KEY,
            F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
            (F.zeroifnull("manifests") + F.col("files")).alias("manifests"),
            F.least("first_written_at", "earliest").alias("first_written_at"),
        )
        self.table.upsert(merged, batch_id=batch_id)


class TrackedKits(StreamJob):
    """Consumes stock changes, keeping the earliest change that matches the watchlist for each stock ID."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        watchlist: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self._warehouse = warehouse
        self._watchlist = materialize(
            watchlist.filter(validation.is_within_max_length(PAIR_KEY[0], TRACKED_KITS))
        )
        column_types = {field.name: field.dataType for field in TRACKED_KITS.schema}
        schema = schema_of(**column_types, changed_at=TIME, change_id=BIGINT)
        self.table = KeyedTable(
            spark, f"{folder}/tracked_kits", schema, ["kit_stock_id"]
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes.filter(is_upsert() & F.isnotnull("serial_id")).selectExpr(
            "stock_id AS kit_stock_id",
            "product_id",
            "serial_id",
            "changed_at",
            "change_id",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        first_changes = materialize(
            filter_watched_rows(batch, self._warehouse, self._watchlist)
            .groupBy("kit_stock_id")
            .agg(
                F.min_by(F.struct(*self.table.schema.names), change_order()).alias(
                    "first"
                )
            )
            .select("first.*")
        )
        existing = self.table.read(first_changes).select(
            "kit_stock_id", change_order().alias("known")
        )
        is_new_or_earlier = F.isnull("known") | (change_order() < F.col("known"))
        self.table.upsert(
            first_changes.join(existing, "kit_stock_id", "left").filter(
                is_new_or_earlier
            ),
            batch_id=batch_id,
        )
