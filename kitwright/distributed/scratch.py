"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kitwright.sources.files import HadoopPath

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kitwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/kitwright-{purpose}-{uuid.uuid4().hex}"


class _ScratchDir(HadoopPath):
    """A scratch directory with a unique generated name. This library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


_scoped_dirs: ContextVar[list[_ScratchDir] | None] = ContextVar(
    "scratch_folders", default=None
)
_write_options: ContextVar[dict[str, str]] = ContextVar("scratch_options")
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, _ScratchDir] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediates written inside the block when it exits, rather than at application exit.

    Use for jobs that write out their results and return no DataFrame that depends on those intermediates.
    """
    scratch_dirs: list[_ScratchDir] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def lean_scratch() -> Iterator[None]:
    """Compress intermediates written inside the block with zstd, to save space in jobs with large intermediates."""
    token = _write_options.set({"compression": "zstd"})
    try:
        yield
    finally:
        _write_options.reset(token)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so the cluster is not idle while a small job finishes.

    The jobs inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run zero-argument jobs with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    scratch_dir = _ScratchDir(spark)
    scratch_dirs = _scoped_dirs.get()
    try:
        rows.write.options(**_write_options.get({})).parquet(str(scratch_dir))
    finally:
        if scratch_dirs is None:
            scratch_dir.remove_on_exit()
        else:
            scratch_dirs.append(scratch_dir)
    materialized_df = spark.read.schema(rows.schema).parquet(str(scratch_dir))
    _scratch_dir_by_df[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics during the same write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return materialize(observed_df), observation.get


def materialize_counted(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them (or only those matching ``where``) during the same write."""
    df, metrics = materialize_with_metrics(
        rows, count=F.count("*") if where is None else F.count_if(where)
    )
    return df, metrics["count"]


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in materialized_dfs:
        _scratch_dir_by_df.pop(df).remove()


def advance(
    previous_df: DataFrame, rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the next iteration's state with ``materialize_counted``, then release the previous state."""
    materialized_df, count = materialize_counted(rows, where)
    release(previous_df)
    return materialized_df, count


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file that all executors can read until the application exits, and return its path."""
    scratch_dir = _ScratchDir(spark)
    (scratch_dir / name).create_whole(content)
    scratch_dir.remove_on_exit()
    return str(scratch_dir / name)
