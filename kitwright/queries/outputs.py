"""Load the tracked kits and the status snapshot, and simulate their lifecycle across multiple runs."""

from contextlib import suppress
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kitwright import cli
from kitwright.config import Config
from kitwright.distributed.scratch import materialize
from kitwright.functions.rules import VALID
from kitwright.operators.changes import apply_changes
from kitwright.operators.watchlist import resolve_watchlist
from kitwright.plans.delivery import ingest_delivery
from kitwright.plans.outputs import Output, Outputs
from kitwright.plans.refresh import append_new, refresh, replace_snapshot
from kitwright.queries.common import (
    EXTRACT_CONFIG,
    create_metrics_df,
    load_merged_watchlist,
    reconcile_watched,
    load_saved_watchlist,
    get_or_create_store,
)
from kitwright.schemas import INT, STATUS_SNAPSHOT, TRACKED_KITS
from kitwright.sources.inputs import InputFolder


class _SimulatedFailure(Exception):
    """Raised to abort a refresh deliberately and exercise recovery."""


def _load_snapshot_output(
    spark: SparkSession, data_dir: str, config: Config, store: str | None
) -> Output:
    output = Output.in_folder(spark, get_or_create_store(spark, store), STATUS_SNAPSHOT)
    replace_snapshot(reconcile_watched(spark, data_dir, config).status(), output)
    return output


def track_watched_kits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append the stock rows of watched pairs that are not tracked yet, and return the tracked kits."""
    inputs = InputFolder(spark, data_dir)
    output = Output.in_folder(spark, get_or_create_store(spark, store), TRACKED_KITS)
    append_new(
        resolve_watchlist(inputs, materialize(load_saved_watchlist(inputs))), output
    )
    return output.table.read()


def publish_status_snapshot(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Replace the stored snapshot with one valid status row per kit, and return it."""
    return _load_snapshot_output(spark, data_dir, config, store).table.read()


def publish_delivery(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Validate every warehouse table file, replace the snapshot only if all pass, and return a summary per batch."""
    delivery = InputFolder(spark, data_dir)
    return ingest_delivery(
        spark,
        delivery,
        load_saved_watchlist(delivery),
        get_or_create_store(spark, store),
        config,
    )


def snapshot_load_rejects(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Load the snapshot, and return the quarantined status rows with their rejection reasons."""
    return _load_snapshot_output(spark, data_dir, config, store).rejects.read()


def refresh_outputs(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Refresh both outputs and return row counts for each load. A second run shows that the refresh is idempotent."""
    inputs = InputFolder(spark, data_dir)
    outputs = Outputs.in_folder(spark, get_or_create_store(spark, store))
    metrics = [
        {"run": run, **asdict(stats)}
        for run in range(1, runs + 1)
        for stats in refresh(inputs, load_saved_watchlist(inputs), outputs, config)
    ]
    schema = "run INT, target STRING, offered LONG, rejected LONG, skipped LONG, inserted LONG, stored LONG"
    return create_metrics_df(spark, metrics, schema)


def run_commands(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Run the ``update``, ``clear`` and ``run`` CLI commands, and return the kits then stored in either output."""
    inputs = InputFolder(spark, data_dir)
    store = get_or_create_store(spark, store)
    inputs.verify()
    options = {
        "store": store,
        "warehouse": data_dir,
        "manifests": inputs.path_of("manifest_file"),
        "seed-registry": inputs.path_of("watch_registry"),
    }
    arguments = [
        "update",
        "clear",
        "run",
        *[f"--{name}={value}" for name, value in options.items()],
    ]
    cli.execute(spark, cli.parse_arguments(arguments), config)
    return Outputs.in_folder(spark, store).stored_kits()


def reset_outputs(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Recreate, load and truncate both outputs, showing that truncation removes the rows but preserves the schema."""
    inputs = InputFolder(spark, data_dir)
    inputs.verify()
    watchlist = load_saved_watchlist(inputs)
    outputs = Outputs.in_folder(spark, get_or_create_store(spark, store))
    outputs.create()
    load_stats = refresh(inputs, watchlist, outputs, config)
    cleared = outputs.clear()
    metrics = [
        {
            "target": stats.target,
            "rows_before": stats.stored,
            "rows_after": output.table.read().count(),
            "column_names": output.table.read().columns,
            "cleared": cleared[stats.target],
        }
        for output, stats in zip(outputs.both, load_stats)
    ]
    schema = "target STRING, rows_before LONG, rows_after LONG, column_names ARRAY<STRING>, cleared BOOLEAN"
    return create_metrics_df(spark, metrics, schema)


def track_kits_across_runs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track kits before and after applying the manifests and stock changes, recording which run added each row."""
    inputs = InputFolder(spark, data_dir)
    spec = replace(
        TRACKED_KITS,
        schema=StructType([*TRACKED_KITS.schema, StructField("added_in_run", INT)]),
    )
    output = Output.in_folder(spark, get_or_create_store(spark, store), spec)
    updated_inputs = inputs.with_tables(
        stock=apply_changes(inputs.stock, inputs.table("stock_change"))
    )
    runs = [
        (inputs, load_saved_watchlist(inputs)),
        (updated_inputs, load_merged_watchlist(inputs)),
    ]
    for run, (warehouse, watchlist) in enumerate(runs, start=1):
        append_new(
            resolve_watchlist(warehouse, watchlist).withColumn(
                "added_in_run", F.lit(run)
            ),
            output,
        )
    return output.table.read()


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Simulate failure recovery, and return the row counts at the ``before``, ``stopped`` and ``resumed`` stages.

    The second refresh is aborted after its snapshot files are written but before they are published.
    The counts reflect what is visible to readers at each stage.
    """
    inputs = InputFolder(spark, data_dir)
    store = get_or_create_store(spark, store)

    def simulate_failure(_staged_df: DataFrame) -> None:
        raise _SimulatedFailure

    attempts = {
        "before": (load_saved_watchlist(inputs), None),
        "stopped": (load_merged_watchlist(inputs), simulate_failure),
        "resumed": (load_merged_watchlist(inputs), None),
    }
    metrics = []
    for stage, (watchlist, audit) in attempts.items():
        outputs = Outputs.in_folder(spark, store)
        with suppress(_SimulatedFailure):
            refresh(inputs, watchlist, outputs, config, audit)
        snapshot_counts = outputs.status_snapshot.table.read().agg(
            F.count("*").alias("snapshot_rows"),
            F.count_if(F.col("kit_health") == VALID).alias("valid_kits"),
        )
        tracked_rows = outputs.tracked_kits.table.read().count()
        metrics.append(
            {
                "stage": stage,
                "tracked_rows": tracked_rows,
                **snapshot_counts.first().asDict(),
            }
        )
    return create_metrics_df(
        spark,
        metrics,
        "stage STRING, tracked_rows LONG, snapshot_rows LONG, valid_kits LONG",
    )
