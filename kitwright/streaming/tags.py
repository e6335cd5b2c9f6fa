"""Streaming jobs that process RFID tag reads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.distributed.joins import semi_join, skew_join
from kitwright.distributed.scratch import materialize
from kitwright.functions.times import timestamp_literal
from kitwright.operators import tags
from kitwright.schemas import BIGINT, TEXT, TIME, schema_of
from kitwright.sources.folders import KeyedTable
from kitwright.streaming.job import EventLog, Events, StreamJob

_KIT_READ_SCHEMA = schema_of(
    read_id=BIGINT, read_at=TIME, tag_number=TEXT, kit_stock_id=BIGINT, lot_id=BIGINT
)


class ScanSessions(StreamJob):
    """Sessionizes tag reads per kit. A late-arriving read may extend a session or merge two."""

    def __init__(
        self, spark: SparkSession, folder: str, session_gap: timedelta = tags.SCAN_PAUSE
    ) -> None:
        super().__init__(spark, folder)
        self._pause = session_gap
        schema = schema_of(
            kit_stock_id=BIGINT,
            first_read_at=TIME,
            last_read_at=TIME,
            read_count=BIGINT,
            distinct_tags=BIGINT,
        )
        self.table = KeyedTable(
            spark, f"{folder}/scan_sessions", schema, ["kit_stock_id", "first_read_at"]
        )
        self.reads = EventLog(
            spark, f"{folder}/reads", _KIT_READ_SCHEMA, "read_id", "read_at"
        )

    def prepare(self, reads: DataFrame) -> DataFrame:
        return tags.reads_in_kits(tags.usable_reads(reads))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if new_reads := self.reads.record(batch):
            cutoffs = self._reopened(new_reads)

            def filter_since_cutoff(df: DataFrame, time_col: str) -> DataFrame:
                recent_rows = df.filter(
                    F.col(time_col) >= timestamp_literal(cutoffs.earliest)
                )
                return skew_join(recent_rows, cutoffs.rows, "kit_stock_id").filter(
                    F.col(time_col) >= F.col("since")
                )

            sessions = tags.scan_sessions(
                filter_since_cutoff(self.reads.read(), "read_at"), self._pause
            )
            self.table.upsert(
                sessions,
                filter_since_cutoff(self.table.read(), "first_read_at"),
                batch_id,
            )

    def _reopened(self, new_reads: Events) -> Events:
        """For each kit with new reads, return the cutoff (``since``) from which to recompute its sessions."""
        first_new_reads = new_reads.rows.groupBy("kit_stock_id").agg(
            F.min("read_at").alias("first_new")
        )
        is_affected = F.col("last_read_at") >= F.col("first_new") - F.lit(self._pause)
        cutoff = F.least(
            F.min("first_new"), F.min(F.when(is_affected, F.col("first_read_at")))
        )
        recent_sessions = self.table.read().filter(
            F.col("last_read_at")
            >= timestamp_literal(new_reads.earliest) - F.lit(self._pause)
        )
        candidates = semi_join(recent_sessions, new_reads.rows, "kit_stock_id")
        cutoffs = (
            first_new_reads.join(candidates, "kit_stock_id", "left")
            .groupBy("kit_stock_id")
            .agg(cutoff.alias("since"))
        )
        return Events.of(cutoffs, "since")


class PlacementConfirmations(StreamJob):
    """Consumes stock changes and tag reads, and counts the confirming reads for each placement."""

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = tags.CONFIRM_WITHIN
    ) -> None:
        super().__init__(spark, folder)
        self._within = window
        schema = schema_of(
            change_id=BIGINT,
            kit_stock_id=BIGINT,
            lot_id=BIGINT,
            changed_at=TIME,
            confirming_reads=BIGINT,
            first_read_at=TIME,
        )
        self.table = KeyedTable(
            spark, f"{folder}/placement_confirmations", schema, ["change_id"]
        )
        self.reads = EventLog(
            spark, f"{folder}/reads", _KIT_READ_SCHEMA, "read_id", "read_at"
        )

    def prepare(self, changes: DataFrame, reads: DataFrame) -> DataFrame:
        reads_with_lot = tags.reads_in_kits(reads).filter(F.isnotnull("lot_id"))
        return tags.placements(changes).unionByName(
            reads_with_lot, allowMissingColumns=True
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        placements = batch.filter(F.isnotnull("change_id")).select(
            "change_id", *tags.KIT_LOT, "changed_at"
        )
        if new_reads := self.reads.record(
            batch.filter(F.isnotnull("read_id")).select(_KIT_READ_SCHEMA.names)
        ):
            candidates = self.table.read().filter(
                new_reads.spans("changed_at", self._within)
            )
            placements = placements.union(
                semi_join(candidates, new_reads.rows, tags.KIT_LOT).select(
                    placements.columns
                )
            )
        if affected := Events.of(placements.distinct(), "changed_at"):
            candidates = self.reads.read().filter(
                affected.spans("read_at", self._within)
            )
            reads = semi_join(candidates, affected.rows, tags.KIT_LOT)
            self.table.upsert(
                tags.confirm_placements(affected.rows, reads, self._within),
                batch_id=batch_id,
            )


class MisplacedTagAlerts(StreamJob):
    """Appends an alert each time a known tag is read in a kit other than the one it is recorded in."""

    def __init__(self, spark: SparkSession, folder: str, rfid_tag: DataFrame) -> None:
        super().__init__(spark, folder)
        self._recorded = materialize(tags.tags_in_kits(rfid_tag).distinct())
        schema = schema_of(
            read_id=BIGINT,
            read_at=TIME,
            tag_number=TEXT,
            seen_in_stock_id=BIGINT,
            recorded_stock_id=BIGINT,
        )
        self.table = EventLog(
            spark, f"{folder}/stray_tag_alerts", schema, "read_id", "read_at"
        )

    def prepare(self, reads: DataFrame) -> DataFrame:
        return tags.reads_in_kits(tags.usable_reads(reads))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.table.record(
            tags.stray_reads(batch, semi_join(self._recorded, batch, "tag_number"))
        )
