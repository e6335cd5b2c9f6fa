"""Reports on the status snapshot and on outstanding work."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.config import Config
from kitwright.distributed.scratch import materialize, map_concurrently
from kitwright.operators import reports, transfers, workload
from kitwright.operators.changes import apply_changes
from kitwright.operators.impact import bearing_on_status
from kitwright.operators.registry import parse_registry_pairs
from kitwright.operators.status import Reconciliation
from kitwright.operators.tags import apply_reads
from kitwright.operators.validation import get_snapshot_rows
from kitwright.operators.watchlist import Scope, deduplicate_watchlist
from kitwright.plans.watchlist_update import retire_finished, get_retired_pairs_table
from kitwright.queries.common import (
    EXTRACT_CONFIG,
    load_merged_watchlist,
    reconcile_watched,
    get_or_create_store,
    get_or_load_output,
)
from kitwright.queries.outputs import publish_status_snapshot
from kitwright.schemas import STATUS_SNAPSHOT
from kitwright.sources.inputs import InputFolder
from kitwright.sources.registry_folder import RegistryFolder


def _get_or_load_snapshot(
    spark: SparkSession, data_dir: str, config: Config, store: str | None
) -> DataFrame:
    store = get_or_create_store(spark, store)
    publish = partial(publish_status_snapshot, spark, data_dir, config, store)
    return get_or_load_output(spark, store, STATUS_SNAPSHOT, publish)


def action_report(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """List serials by kit and required action from the stored snapshot, publishing one first if none exists."""
    return reports.action_report(_get_or_load_snapshot(spark, data_dir, config, store))


def action_report_lines(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Build the action report with one row per serial, for kit numbers with too many serials to fit in one cell."""
    return reports.build_action_report_lines(
        _get_or_load_snapshot(spark, data_dir, config, store)
    )


def retire_finished_kits(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Archive watchlist pairs marked valid in the stored snapshot, and return both the remaining and retired pairs."""
    store = get_or_create_store(spark, store)
    seed_path = InputFolder(spark, data_dir).path_of("watch_registry")
    registry = RegistryFolder(spark, f"{store}/watch_registry", seed_path)
    retire_finished(registry, _get_or_load_snapshot(spark, data_dir, config, store))
    watchlist = deduplicate_watchlist(parse_registry_pairs(registry.read())).withColumn(
        "retired", F.lit(False)
    )
    return watchlist.union(
        get_retired_pairs_table(registry).read().withColumn("retired", F.lit(True))
    )


def health_action_totals(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Count the snapshot's kits by health and action, including actions excluded from the action report."""
    return reports.compute_health_action_totals(
        get_snapshot_rows(reconcile_watched(spark, data_dir, config).status())
    )


def status_changes_between_runs(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Find kits whose snapshot row changes after the manifests, stock changes and tag reads are applied."""
    inputs = InputFolder(spark, data_dir)
    updated_inputs = inputs.with_tables(
        stock=materialize(
            bearing_on_status(
                apply_changes(inputs.stock, inputs.table("stock_change")), config
            )
        ),
        rfid_tag=apply_reads(inputs.rfid_tag, inputs.table("tag_read")),
    )
    runs = [
        reconcile_watched(spark, data_dir, config),
        Reconciliation(
            updated_inputs, Scope.of(materialize(load_merged_watchlist(inputs))), config
        ),
    ]
    return reports.diff_status_snapshots(
        *map_concurrently(
            spark, lambda run: materialize(get_snapshot_rows(run.status())), runs
        )
    )


def assembly_backlog(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Compute the backlog of kits in each site's assembly bins, and how many have inbound pieces."""
    return workload.compute_assembly_backlog(InputFolder(spark, data_dir), config)


def hold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kits on hold, and the pieces they contain, per site and hold type."""
    return workload.summarise_holds(InputFolder(spark, data_dir))


def lot_recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every kit that contains pieces from a lot under quality hold."""
    return workload.trace_lot_recall(InputFolder(spark, data_dir))


def open_transfer_aging(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Report open inbound transfers by age, identifying those too old for the status job or with no target kit."""
    return transfers.open_transfer_aging(InputFolder(spark, data_dir), config)
