"""Defaults and input helpers shared across queries."""

from collections.abc import Callable, Sequence
from datetime import datetime

import pyarrow
from pyspark.sql import DataFrame, SparkSession

from kitwright.config import Config
from kitwright.distributed.scratch import (
    new_scratch_path,
    materialize,
    run_concurrently,
)
from kitwright.operators.manifests import announced_pairs
from kitwright.operators.registry import parse_registry_pairs
from kitwright.operators.status import Reconciliation
from kitwright.operators.watchlist import Scope, union_pairs
from kitwright.plans.outputs import Output
from kitwright.schemas import OutputSpec
from kitwright.sources.inputs import InputFolder

EXTRACT_CONFIG = Config(as_of=datetime(2024, 1, 31))
"""Default config: the main site as of the standard extract. Pass a different ``Config`` for another site or time."""


def get_or_create_store(spark: SparkSession, store: str | None) -> str:
    return store or new_scratch_path(spark, "store")


def load_saved_watchlist(inputs: InputFolder) -> DataFrame:
    return parse_registry_pairs(inputs.table("watch_registry"))


def load_merged_watchlist(inputs: InputFolder) -> DataFrame:
    return union_pairs(
        load_saved_watchlist(inputs), announced_pairs(inputs.table("manifest_file"))
    )


def load_timestamped_pairs(inputs: InputFolder) -> DataFrame:
    """Load the merged watchlist's pairs with each manifest's ``written_at``, which is null for saved pairs."""
    return announced_pairs(inputs.table("manifest_file")).unionByName(
        load_saved_watchlist(inputs), allowMissingColumns=True
    )


def reconcile_watched(
    spark: SparkSession, data_dir: str, config: Config
) -> Reconciliation:
    inputs = InputFolder(spark, data_dir)
    watchlist, _ = run_concurrently(
        spark, lambda: materialize(load_saved_watchlist(inputs)), inputs.verify
    )
    return Reconciliation(inputs, Scope.of(watchlist), config)


def get_or_load_output(
    spark: SparkSession, store: str, spec: OutputSpec, load: Callable[[], DataFrame]
) -> DataFrame:
    """Read an output from the store, calling ``load`` only if it has never been published there."""
    table = Output.in_folder(spark, store, spec).table
    return table.read() if table.exists() else load()


def create_metrics_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of job metrics."""
    return spark.createDataFrame(pyarrow.Table.from_pylist(rows), schema)
