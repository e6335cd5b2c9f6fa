"""Entry points that run each streaming job until it has processed all available files.

Rerunning a job with the same ``store`` resumes it. To run a job continuously, use its ``start`` method.
"""

from pyspark.sql import DataFrame, SparkSession

from kitwright.config import Config
from kitwright.queries.common import (
    EXTRACT_CONFIG,
    load_saved_watchlist,
    get_or_create_store,
)
from kitwright.sources.inputs import InputFolder
from kitwright.streaming.stock import ShelfInventory, StatusSnapshot
from kitwright.streaming.tags import (
    PlacementConfirmations,
    ScanSessions,
    MisplacedTagAlerts,
)
from kitwright.streaming.transfers import OpenTransferWindows, DuplicateTransfers
from kitwright.streaming.watchlist import ManifestWatchlist, TrackedKits


def stream_manifest_watchlist(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Add kit-serial pairs from incoming manifests to the watchlist, recording when each was first announced."""
    inputs = InputFolder(spark, data_dir)
    job = ManifestWatchlist(
        spark, get_or_create_store(spark, store), load_saved_watchlist(inputs)
    )
    return job.catch_up(inputs.feed("manifest_file"))


def stream_tracked_kits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track each watched kit from its first appearance in the stock change feed."""
    inputs = InputFolder(spark, data_dir)
    job = TrackedKits(
        spark, get_or_create_store(spark, store), inputs, load_saved_watchlist(inputs)
    )
    tracked_kits = job.catch_up(inputs.feed("stock_change"))
    return tracked_kits.withColumnRenamed("changed_at", "first_seen_at").drop(
        "change_id"
    )


def stream_status_snapshot(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Update the status snapshot from the stock change feed."""
    inputs = InputFolder(spark, data_dir)
    job = StatusSnapshot(
        spark,
        get_or_create_store(spark, store),
        inputs,
        load_saved_watchlist(inputs),
        config,
    )
    return job.catch_up(inputs.feed("stock_change"))


def stream_shelf_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the shelf quantity per site and component from the stock change feed."""
    inputs = InputFolder(spark, data_dir)
    return ShelfInventory(spark, get_or_create_store(spark, store), inputs).catch_up(
        inputs.feed("stock_change")
    )


def stream_open_transfer_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate each site's open inbound transfers over a 14-day sliding window with a one-day slide."""
    job = OpenTransferWindows(spark, get_or_create_store(spark, store))
    return job.catch_up(InputFolder(spark, data_dir).feed("stock_transfer"))


def stream_repeated_transfers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag duplicate transfer requests entered for the same kit within minutes, which inflate its inbound count."""
    job = DuplicateTransfers(spark, get_or_create_store(spark, store))
    return job.catch_up(InputFolder(spark, data_dir).feed("stock_transfer"))


def stream_kit_scan_sessions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionize tag reads by kit and count the tags in each scan session."""
    job = ScanSessions(spark, get_or_create_store(spark, store))
    return job.catch_up(InputFolder(spark, data_dir).feed("tag_read"))


def stream_placement_confirmations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Join pieces booked into kits with tag reads to identify unconfirmed placements."""
    inputs = InputFolder(spark, data_dir)
    job = PlacementConfirmations(spark, get_or_create_store(spark, store))
    return job.catch_up(inputs.feed("stock_change"), inputs.feed("tag_read"))


def stream_stray_tag_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit an alert when a known tag is read in a kit other than the one on record."""
    inputs = InputFolder(spark, data_dir)
    job = MisplacedTagAlerts(spark, get_or_create_store(spark, store), inputs.rfid_tag)
    return job.catch_up(inputs.feed("tag_read"))
