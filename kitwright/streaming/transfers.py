"""Streaming jobs that process transfer requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kitwright.config import Config
from kitwright.distributed.joins import semi_join
from kitwright.operators import transfers
from kitwright.schemas import BIGINT, DATE, INT, TIME, schema_of
from kitwright.sources.folders import FolderTable, KeyedTable
from kitwright.streaming.job import EventLog, StreamJob


class OpenTransferWindows(StreamJob):
    """Aggregates each site's open inbound transfers over sliding windows that end at each midnight.

    Spark's state store holds one row per site and day, regardless of the number of transfers. The
    overlapping windows are rolled up from those daily aggregates.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, days: int = Config.look_back.days
    ) -> None:
        super().__init__(spark, folder)
        self._days = days
        schema = schema_of(
            location_id=BIGINT,
            window_end=DATE,
            open_transfers=BIGINT,
            oldest_created=TIME,
        )
        self.table = FolderTable(spark, f"{folder}/open_transfer_windows", schema)

    def prepare(self, requests: DataFrame) -> DataFrame:
        return transfers.aggregate_open_transfers_by_day(requests)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace(transfers.aggregate_sliding_windows(batch, self._days))


class DuplicateTransfers(StreamJob):
    """Flags requests that duplicate the previous one. Late-arriving requests are ordered by event time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: timedelta = transfers.DUPLICATE_WINDOW,
    ) -> None:
        super().__init__(spark, folder)
        self._within = window
        duplicate_schema = schema_of(
            transfer_id=BIGINT, previous_transfer_id=BIGINT, gap_seconds=BIGINT
        )
        request_schema = schema_of(
            id=BIGINT,
            to_kit_product_id=BIGINT,
            to_kit_serial_id=BIGINT,
            transfer_type=INT,
            location_id=BIGINT,
            created_date=TIME,
        )
        self.table = KeyedTable(
            spark, f"{folder}/repeated_transfers", duplicate_schema, ["transfer_id"]
        )
        self.requests = EventLog(
            spark, f"{folder}/requests", request_schema, "id", "created_date"
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return transfers.filter_comparable_requests(requests)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if new_requests := self.requests.record(batch):
            requests_in_window = self.requests.read().filter(
                new_requests.spans("created_date", self._within)
            )
            candidates = semi_join(
                requests_in_window, new_requests.rows, transfers.REQUEST_KEY
            )
            # A new request can only shorten a gap, so flagged duplicates never need to be retracted.
            self.table.upsert(
                transfers.find_duplicate_transfers(candidates, self._within),
                batch_id=batch_id,
            )
