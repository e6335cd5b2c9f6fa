"""Shared components for streaming jobs: directory layout, lifecycle and event history."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kitwright.distributed.scratch import materialize_with_metrics, scratch_scope
from kitwright.functions.times import timestamp_literal
from kitwright.sources.folders import FolderTable, KeyedTable, create_if_not_exists
from kitwright.sources.inputs import validate_new_files


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output ``table`` in one directory.

    Restart it on the same directory to resume. Spark then replays the in-flight micro-batch, so
    ``absorb`` must be idempotent, even if that batch was partially written.
    """

    table: FolderTable | KeyedTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def initialize(self) -> None:
        """Publish the initial output table before the first batch. Called only if the table does not exist."""
        self.table.create()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to ``absorb``. Filters here are pushed down to the file scan."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or by default process available files and stop."""

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for stream_df in streams:
                validate_new_files(stream_df)
            self.absorb(batch_df, batch_id)

        if not self.table.exists():
            with scratch_scope():
                self.initialize()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(*streams).awaitTermination()
        return self.table.read()


@dataclass(frozen=True)
class Events:
    """Materialized events and their time range, which lets scans of historical rows skip most files."""

    rows: DataFrame
    earliest: str | None
    latest: str | None

    @classmethod
    def of(cls, rows: DataFrame, time_col: str) -> Events:
        range_exprs = {
            "earliest": F.min(time_col).cast("string"),
            "latest": F.max(time_col).cast("string"),
        }
        materialized_df, metrics = materialize_with_metrics(rows, **range_exprs)
        return cls(materialized_df, **metrics)

    def __bool__(self) -> bool:
        return self.earliest is not None

    def spans(self, time_col: str, margin: timedelta = timedelta()) -> Column:
        """Return a predicate for ``time_col`` being in these events' time range, extended by ``margin`` on both sides."""
        return F.col(time_col).between(
            timestamp_literal(self.earliest) - F.lit(margin),
            timestamp_literal(self.latest) + F.lit(margin),
        )


class EventLog(FolderTable):
    """An append-only table that deduplicates redelivered or replayed events."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        time_col: str,
    ) -> None:
        super().__init__(spark, path, schema, sort_by=time_col)
        self._key = key
        self._time = time_col

    def record(self, rows: DataFrame) -> Events:
        """Append the rows not yet in the log. Return all input rows, deduplicated."""
        create_if_not_exists(self)
        events = Events.of(rows.distinct(), self._time)
        if events:
            # Redelivered events are exact duplicates, so only the same time range needs to be checked.
            existing_df = (
                self.read()
                .filter(events.spans(self._time))
                .join(events.rows, self._key, "left_semi")
            )
            self.append(events.rows.join(existing_df, self._key, "left_anti"))
        return events
