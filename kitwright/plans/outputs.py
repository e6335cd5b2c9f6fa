"""The two output tables, and the quarantine tables for their rejected rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.operators.watchlist import KIT_NUMBER_COLUMN, PAIR_KEY
from kitwright.schemas import STATUS_SNAPSHOT, TRACKED_KITS, OutputSpec
from kitwright.sources.database import Database, DatabaseTable
from kitwright.sources.folders import FolderTable, Table
from kitwright.sources.inputs import MissingInputError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """An output table, its spec, and the table of rows rejected by its latest load."""

    spec: OutputSpec
    table: Table
    rejects: Table

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str, spec: OutputSpec) -> Output:
        return cls(
            spec,
            FolderTable(
                spark, f"{path}/{spec.name}", spec.schema, sort_by=KIT_NUMBER_COLUMN
            ),
            FolderTable(spark, f"{path}/{spec.name}_rejects", spec.rejects_schema),
        )


@dataclass(frozen=True)
class Outputs:
    """The append-only table of tracked kits, and the status snapshot that each run replaces."""

    tracked_kits: Output
    status_snapshot: Output

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> Outputs:
        return cls(
            Output.in_folder(spark, path, TRACKED_KITS),
            Output.in_folder(spark, path, STATUS_SNAPSHOT),
        )

    @classmethod
    def in_database(
        cls, database: Database, rejects_path: str, prefix: str = ""
    ) -> Outputs:
        """Return database-backed outputs. Rejected rows may violate the table schemas, so they go to a folder."""
        return cls(
            *[
                replace(
                    output,
                    table=DatabaseTable(
                        database, prefix + output.spec.name, output.spec.schema
                    ),
                )
                for output in cls.in_folder(database.spark, rejects_path).both
            ]
        )

    @property
    def both(self) -> tuple[Output, Output]:
        return self.tracked_kits, self.status_snapshot

    def create(self) -> None:
        """Drop both tables, if they exist, and create them empty."""
        for output in self.both:
            output.table.create()

    def clear(self) -> dict[str, bool]:
        """Truncate both tables and return a success flag per table name. A failure on one does not stop the other."""
        cleared = {}
        for output in self.both:
            try:
                output.table.clear()
            except (MissingInputError, OSError, Py4JError, PySparkException) as error:
                log.error("could not empty %s: %s", output.spec.name, error)
                cleared[output.spec.name] = False
            else:
                cleared[output.spec.name] = True
        log.info("emptied %d of %d tables", sum(cleared.values()), len(cleared))
        return cleared

    def stored_kits(self) -> DataFrame:
        """Return one row per stock id in either table, with a presence flag for each table and the kit's status."""
        tracked = self.tracked_kits.table.read().alias("t")
        snapshot = self.status_snapshot.table.read().alias("s")
        return tracked.join(snapshot, "kit_stock_id", "full").select(
            "kit_stock_id",
            *[F.coalesce(f"t.{name}", f"s.{name}").alias(name) for name in PAIR_KEY],
            F.isnotnull(f"t.{KIT_NUMBER_COLUMN}").alias("tracked"),
            F.isnotnull(f"s.{KIT_NUMBER_COLUMN}").alias("in_snapshot"),
            "kit_health",
            "potential_action_on_kit",
        )
