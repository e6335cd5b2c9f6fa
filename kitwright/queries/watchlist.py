"""Read, update, export and audit the watchlist."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.config import Config
from kitwright.distributed.scratch import materialize
from kitwright.operators import manifests, milestones, registry, watchlist, workload
from kitwright.plans.watchlist_update import export_registry, update_registry
from kitwright.queries.common import (
    EXTRACT_CONFIG,
    load_timestamped_pairs,
    load_merged_watchlist,
    load_saved_watchlist,
    get_or_create_store,
)
from kitwright.sources.folders import FolderTable
from kitwright.sources.inputs import InputFolder
from kitwright.sources.registry_folder import RegistryFolder
from kitwright.sources.sheets import SortedCsvTable

log = logging.getLogger(__name__)


def _run_registry_update(
    spark: SparkSession, data_dir: str, store: str
) -> RegistryFolder:
    inputs = InputFolder(spark, data_dir)
    folder = RegistryFolder(
        spark, f"{store}/watch_registry", seed=inputs.path_of("watch_registry")
    )
    update_registry(folder, inputs.table("manifest_file"))
    return folder


def read_watch_registry(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the saved watchlist as kit-serial pairs and write the names of unreadable documents to the store."""
    registry_rows = materialize(
        registry.parse_registry_rows(
            InputFolder(spark, data_dir).table("watch_registry")
        )
    )
    unreadable_docs = registry.select_unreadable_documents(registry_rows)
    report = FolderTable(
        spark,
        f"{get_or_create_store(spark, store)}/unreadable_documents",
        unreadable_docs.schema,
    )
    report.replace(unreadable_docs)
    if count := report.read().count():
        log.warning(
            "%d registry documents are unreadable; their file names are in %s",
            count,
            report.path,
        )
    return watchlist.deduplicate_watchlist(registry.select_pairs(registry_rows))


def update_watchlist(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the manifests into the registry and return the stored serials for each kit number."""
    updated_registry = _run_registry_update(
        spark, data_dir, get_or_create_store(spark, store)
    ).read()
    return watchlist.collect_serial_sets(
        registry.parse_registry_pairs(updated_registry)
    )


def export_watchlist(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the manifests, export the watchlist as CSV for planners, and return the exported rows."""
    store = get_or_create_store(spark, store)
    exported = export_registry(
        _run_registry_update(spark, data_dir, store),
        SortedCsvTable(spark, f"{store}/watchlist_sheet"),
    )
    return exported.toDF("kit_number", "serial_numbers")


def manifest_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report for senders of accepted, superseded and rejected manifest lines, and of rejected files."""
    return manifests.line_audit(InputFolder(spark, data_dir).table("manifest_file"))


def registry_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry documents that are unreadable, are not normalized, or have lists inconsistent with their data."""
    return registry.audit_consistency(
        InputFolder(spark, data_dir).table("watch_registry")
    )


def watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist size before (``saved``) and after (``merged``) merging the manifests."""
    inputs = InputFolder(spark, data_dir)

    def compute_size(stage: str, pairs: DataFrame) -> DataFrame:
        return watchlist.compute_watchlist_size(pairs).select(
            F.lit(stage).alias("stage"), "*"
        )

    return compute_size("saved", load_saved_watchlist(inputs)).union(
        compute_size("merged", load_merged_watchlist(inputs))
    )


def watchlist_progress(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Count the announced serials that are stocked, on site, complete and put away, per kit number."""
    inputs = InputFolder(spark, data_dir)
    return workload.compute_watchlist_progress(
        inputs, load_merged_watchlist(inputs), config
    )


def new_kit_milestones(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Return when each watched kit was announced, and when it was first stocked, on site, complete and put away."""
    inputs = InputFolder(spark, data_dir)
    return milestones.compute_kit_milestones(
        inputs, inputs.table("stock_change"), load_timestamped_pairs(inputs), config
    )
