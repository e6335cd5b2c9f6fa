"""Ingest a delivery of the warehouse tables: validate every file first, and publish only if all pass."""

import logging

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitwright.config import Config
from kitwright.distributed.scratch import (
    materialize,
    materialize_counted,
    scratch_scope,
)
from kitwright.operators.status import Reconciliation
from kitwright.operators.watchlist import Scope
from kitwright.plans.outputs import Output
from kitwright.plans.refresh import replace_snapshot
from kitwright.schemas import STATUS_SNAPSHOT, WAREHOUSE_SCHEMAS
from kitwright.sources import footers
from kitwright.sources.files import HadoopPath
from kitwright.sources.folders import FolderTable
from kitwright.sources.inputs import InputFolder

log = logging.getLogger(__name__)

NO_FILES = "NO_FILES"


def get_delivery_findings_table(spark: SparkSession, store: str) -> FolderTable:
    """Return the table of validation findings for the latest delivery, with one row per file, column and reason."""
    return FolderTable(
        spark,
        f"{store}/delivery_findings",
        StructType([*footers.FILE_AUDIT_SCHEMA[:2], *footers.FINDING_SCHEMA]),
    )


def audit_delivery(spark: SparkSession, delivery: InputFolder) -> DataFrame:
    """Audit the files of all eight tables in one job, returning ``FILE_AUDIT_SCHEMA`` rows.

    A table with no files gets a single row with a ``NO_FILES`` finding.
    """
    paths = {name: delivery.path_of(name) for name in WAREHOUSE_SCHEMAS}
    files = {
        name: (
            footers.list_table_files(spark, path, name)
            if HadoopPath(spark, path).exists()
            else []
        )
        for name, path in paths.items()
    }
    audit = footers.audit_files(
        spark, [file for table_files in files.values() for file in table_files]
    )
    if missing_tables := [
        {"table_name": name, "findings": [footers.SchemaFinding(NO_FILES)]}
        for name in files
        if not files[name]
    ]:
        table = pyarrow.Table.from_pylist(
            missing_tables, to_arrow_schema(footers.FILE_AUDIT_SCHEMA)
        )
        return audit.union(spark.createDataFrame(table, footers.FILE_AUDIT_SCHEMA))
    return audit


def ingest_delivery(
    spark: SparkSession,
    delivery: InputFolder,
    watchlist: DataFrame,
    store: str,
    config: Config,
) -> DataFrame:
    """Write the delivery's validation findings, and replace the status snapshot only if every file is valid.

    A file is valid if it is readable, is in a path that scans pick up, and has each of its table's columns exactly
    once with exactly the declared type. Extra columns are reported but do not fail validation.

    Returns:
        The result of ``summarise_batches``, plus ``snapshot_rows``, the stored snapshot's row count after the run.
    """
    audit, invalid_count = materialize_counted(
        audit_delivery(spark, delivery), ~_is_valid_file()
    )
    report = get_delivery_findings_table(spark, store)
    snapshot = Output.in_folder(spark, store, STATUS_SNAPSHOT)
    report.replace(audit.select("table_name", "file_name", F.inline("findings")))
    if invalid_count:
        log.warning(
            "refused a delivery with %d unsound files or absent tables; see %s",
            invalid_count,
            report.path,
        )
    else:
        with scratch_scope():
            replace_snapshot(
                Reconciliation(
                    delivery, Scope.of(materialize(watchlist)), config
                ).status(),
                snapshot,
            )
    snapshot_row_count = snapshot.table.read().count() if snapshot.table.exists() else 0
    return summarise_batches(audit).withColumn(
        "snapshot_rows", F.lit(snapshot_row_count).cast("long")
    )


def summarise_batches(audit: DataFrame) -> DataFrame:
    """Return the row count, the missing, mistyped and extra columns, and a ``sound`` flag per table and ``batch``.

    A table may arrive in several batches, in folders named ``batch=1`` and so on. Other files belong to batch 0.
    A batch is flagged ``sound`` if all of its files are valid.
    """
    batch = F.zeroifnull(
        F.regexp_extract("file_name", r"/batch=(\d+)/[^/]*\z", 1).try_cast("int")
    ).alias("batch")
    reasons = {
        "missing_columns": footers.MISSING,
        "mistyped_columns": footers.MISTYPED,
        "extra_columns": footers.EXTRA,
    }

    def collect_column_names(reason: str) -> Column:
        return F.sort_array(
            F.collect_set(
                F.when(F.col("finding.reason") == reason, F.col("finding.column_name"))
            )
        )

    return (
        audit.select("*", F.posexplode_outer("findings").alias("place", "finding"))
        .groupBy("table_name", batch)
        .agg(
            F.zeroifnull(
                F.sum(F.when(F.zeroifnull("place") == 0, F.col("row_count")))
            ).alias("row_count"),
            *[
                collect_column_names(reason).alias(name)
                for name, reason in reasons.items()
            ],
            F.every(_is_valid_file()).alias("sound"),
        )
    )


def _is_valid_file() -> Column:
    return F.forall("findings", lambda finding: finding["reason"] == footers.EXTRA)
