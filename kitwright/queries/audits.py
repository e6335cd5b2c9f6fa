"""Data quality checks for issues that cause the status job to drop, add or misidentify kits."""

from pyspark.sql import DataFrame, SparkSession

from kitwright.config import Config
from kitwright.operators import audits, sampling, similarity
from kitwright.operators.changes import apply_changes
from kitwright.operators.validation import get_snapshot_rows
from kitwright.queries.common import (
    EXTRACT_CONFIG,
    load_merged_watchlist,
    reconcile_watched,
    load_saved_watchlist,
    get_or_create_store,
    get_or_load_output,
)
from kitwright.queries.outputs import track_watched_kits
from kitwright.schemas import TRACKED_KITS
from kitwright.sources.inputs import InputFolder


def unreported_watched_pairs(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Find watched pairs that are missing from the status output, with the reason for each."""
    inputs = InputFolder(spark, data_dir)
    return audits.find_unreported_pairs(inputs, load_saved_watchlist(inputs), config)


def unwatched_kits_in_scope(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Find kits that get a status only because kit numbers and serials are matched independently, not as pairs."""
    inputs = InputFolder(spark, data_dir)
    return audits.find_unwatched_kits_in_scope(
        inputs, load_saved_watchlist(inputs), config
    )


def mistyped_kit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find announced kit numbers that are missing from the catalogue, and suggest the most likely correction."""
    inputs = InputFolder(spark, data_dir)
    return audits.find_mistyped_numbers(inputs, load_merged_watchlist(inputs))


def misjudged_kits(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Find kits misclassified in the snapshot: marked valid but missing pieces, or marked short but complete."""
    snapshot = get_snapshot_rows(reconcile_watched(spark, data_dir, config).status())
    return audits.find_misclassified_kits(InputFolder(spark, data_dir), snapshot)


def stale_tracked_kits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find tracked kits whose stock row has since been deleted or relabelled. Tracked rows are never updated."""
    inputs, store = InputFolder(spark, data_dir), get_or_create_store(spark, store)
    stock = apply_changes(inputs.stock, inputs.table("stock_change"))
    tracked = get_or_load_output(
        spark, store, TRACKED_KITS, lambda: track_watched_kits(spark, data_dir, store)
    )
    return audits.find_stale_tracked_kits(tracked, stock)


def duplicate_kit_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kit-serial pairs that appear on multiple stock rows."""
    return audits.find_duplicate_identities(InputFolder(spark, data_dir))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and dangling foreign keys in each table."""
    return audits.count_dangling_references(InputFolder(spark, data_dir))


def tag_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked pieces against tags per kit and lot, to find untagged pieces and stale tags."""
    return audits.audit_tag_counts(InputFolder(spark, data_dir))


def conflicting_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tag numbers, which inflate quantities or assign a piece to two locations."""
    return audits.find_conflicting_tags(InputFolder(spark, data_dir))


def location_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock whose booked location differs from that of its bin or parent kit."""
    return audits.find_location_mismatches(InputFolder(spark, data_dir))


def identify_unlabelled_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely product from the contents of each kit whose product id is missing or unknown."""
    return similarity.identify_unlabelled_kits(InputFolder(spark, data_dir))


def cycle_count_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of kits for a manual cycle count, oversampling kits on hold."""
    return sampling.draw_cycle_count_sample(InputFolder(spark, data_dir), seed)
