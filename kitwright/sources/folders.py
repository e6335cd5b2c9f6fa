"""Versioned output folders with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new
subfolder of ``data/`` (a part), and a small metadata file in ``_versions/`` then lists the parts that
make up the output. Readers use the latest version file, so they never see a partial write.
Nothing is ever deleted, and each output assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kitwright.distributed.lookups import SMALL_PAGE_OPTIONS, build_pushdown_filter
from kitwright.schemas import BIGINT, BOOLEAN, schema_of
from kitwright.sources.files import HadoopPath
from kitwright.sources.inputs import MissingInputError, conform_to_schema

NO_PARTS = slice(0)
ALL_PARTS = slice(None)
_PARTS_PER_MERGE = 16

Audit = Callable[[DataFrame], None]
"""A write-audit-publish callback that validates staged rows and raises to prevent them from being published."""


class Table(Protocol):
    """A table stored in a folder or a database. Columns are matched by name."""

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def create(self) -> None:
        """Create an empty table with the declared schema, replacing any existing table."""

    def clear(self) -> None:
        """Truncate an existing table."""

    def read(self) -> DataFrame:
        """Return the stored rows."""

    def append(self, df: DataFrame) -> None:
        """Append the rows atomically."""

    def replace(self, df: DataFrame, audit: Audit | None = None) -> None:
        """Overwrite the table atomically. ``df`` may be derived from the table itself."""


@dataclass(frozen=True)
class Version:
    """A published snapshot: its 1-based version number, its parts, and the ID of the micro-batch that wrote it."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    batch_id: int | None = None

    @property
    def file_name(self) -> str:
        return f"{self.number:012d}.json"


class VersionedFolder:
    """A folder of files in any format, published as versioned snapshots."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = HadoopPath(spark, f"{self.path}/_versions")
        self._last_seen = Version()

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been published.

        The version files are listed only if the cached version no longer exists or has been superseded.
        """
        cached = self._last_seen
        next_version = Version(self._last_seen.number + 1)
        if (
            not (self._versions / cached.file_name).exists()
            or (self._versions / next_version.file_name).exists()
        ):
            name = (self._versions / "*.json").last_match()
            self._last_seen = (
                Version(**json.loads((self._versions / name).read_text()))
                if name
                else Version()
            )
        return self._last_seen

    def exists(self) -> bool:
        return self.latest().number > 0

    def create(self) -> None:
        """Publish an empty version, superseding any existing data."""
        self.publish(None)

    def current_paths(self) -> list[str]:
        """Return the paths of the parts in the latest version."""
        version = self.latest()
        if not version.number:
            raise MissingInputError(f"nothing has been published in {self.path}")
        return [self._path_of(part) for part in version.parts]

    def superseded_paths(self) -> list[str]:
        """Return paths left by older versions and aborted writes, for a retention job to delete between runs."""
        latest = self.latest()
        referenced = {"data": latest.parts, "_versions": [latest.file_name]}
        return [
            f"{self.path}/{folder}/{name}"
            for folder, names in referenced.items()
            for name in sorted(
                set(HadoopPath(self.spark, f"{self.path}/{folder}").children())
                - set(names)
            )
        ]

    def publish(
        self,
        writer: Callable[[str], None] | None,
        keep: slice = NO_PARTS,
        batch_id: int | None = None,
    ) -> None:
        """Commit a version with the current parts selected by ``keep``, followed by any new part from ``writer``."""
        base_version = self.latest()
        parts = base_version.parts[keep]
        if writer is not None:
            parts.append(uuid.uuid4().hex)
            writer(self._path_of(parts[-1]))
        version = Version(base_version.number + 1, parts, batch_id)
        (self._versions / version.file_name).create_whole(json.dumps(asdict(version)))
        self._last_seen = version

    def _path_of(self, part: str) -> str:
        return f"{self.path}/data/{part}"


def _scan_parquet(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    if not paths:
        return (
            spark.range(0)
            .select([F.lit(None).cast(c.dataType).alias(c.name) for c in schema])
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*paths)


class FolderTable(VersionedFolder):
    """A Parquet table in a versioned folder.

    Args:
        sort_by: Column to sort each file by, so that lookups on it can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self._sort_by = sort_by

    def clear(self) -> None:
        if not self.exists():
            raise MissingInputError(f"nothing has been published in {self.path}")
        self.create()

    def read(self) -> DataFrame:
        return self._read(self.current_paths())

    def append(self, df: DataFrame) -> None:
        """Append the rows atomically, with tiered compaction.

        Every 16th version compacts the 15 preceding small parts, every 256th also compacts the 15 larger
        ones, and so on. The part count therefore grows logarithmically with the number of appends.
        """
        latest = self.latest()
        num_retained, quotient = len(latest.parts), latest.number + 1
        while quotient % _PARTS_PER_MERGE == 0:
            num_retained, quotient = (
                max(num_retained - (_PARTS_PER_MERGE - 1), 0),
                quotient // _PARTS_PER_MERGE,
            )
        to_compact = self._read(
            [self._path_of(part) for part in latest.parts[num_retained:]]
        )
        self.publish(
            lambda path: self._write(self._conformed(df).union(to_compact), path),
            keep=slice(num_retained),
        )

    def replace(self, df: DataFrame, audit: Audit | None = None) -> None:
        def write_and_audit(path: str) -> None:
            self._write(self._conformed(df), path)
            if audit is not None:
                audit(self._read([path]))

        self.publish(write_and_audit)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema, f"the load into {self.path}")

    def _read(self, paths: list[str]) -> DataFrame:
        return _scan_parquet(self.spark, self.schema, paths)

    def _write(self, df: DataFrame, path: str) -> None:
        (df.sortWithinPartitions(self._sort_by) if self._sort_by else df).write.parquet(
            path
        )


class SitePartitionedTable(FolderTable):
    """A table partitioned by site, so that a filter on one ``location_id`` prunes the other sites' partitions.

    Field locations are numerous and small, so all non-site rows share one additional partition. Its files are
    sorted by location, so that the same filter can skip row groups.

    Args:
        is_at_site: Predicate for rows whose ``location_id`` is a site.
        sort_by: Column to sort by within each location, so that filters on it can also skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        is_at_site: Column,
        sort_by: str,
    ) -> None:
        super().__init__(spark, path, schema, sort_by)
        self._is_at_site = is_at_site

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("site", BIGINT)])
        site = F.col("site")
        parts = [_scan_parquet(self.spark, schema, [path]) for path in paths] or [
            _scan_parquet(self.spark, schema, [])
        ]
        # True for every row, but lets the optimizer propagate a query's location_id constant for partition pruning.
        return (
            reduce(DataFrame.union, parts)
            .filter(site.isNull() | (site == F.col("location_id")))
            .drop("site")
        )

    def _write(self, df: DataFrame, path: str) -> None:
        by_site = df.withColumn(
            "site", F.when(self._is_at_site, F.col("location_id"))
        ).hint("rebalance", "site")
        by_site.sortWithinPartitions(
            "site", "location_id", self._sort_by
        ).write.partitionBy("site").parquet(path)


class KeyedTable(VersionedFolder):
    """A merge-on-read Parquet table with one row per non-null ``key``, for frequent small upserts.

    Each upsert writes only a delta, which ``read`` merges with the older rows. Once there are more than
    ``max_updates`` deltas, they are compacted into one. They are merged into the base only when they reach a
    quarter of its size, so the cost of an upsert does not grow with the table. Files are sorted by key for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: list[str],
        max_updates: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self._key = key
        self._max_updates = max_updates
        self._update_schema = StructType(
            [*schema, *schema_of(_version=BIGINT, _present=BOOLEAN)]
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``keys`` is given, filter to those keys before any shuffle."""
        paths = self.current_paths()
        base, updates = _scan_parquet(
            self.spark, self.schema, paths[:1]
        ), _scan_parquet(self.spark, self._update_schema, paths[1:])
        if paths and keys is not None:
            pushdown_filter = build_pushdown_filter(keys.select(self._key))
            base, updates = (
                df.filter(pushdown_filter).join(keys, self._key, "left_semi")
                for df in (base, updates)
            )
        base = base.select(self.schema.names)
        if paths[1:]:
            latest_updates = self._newest(updates)
            unchanged = base.join(latest_updates, self._key, "left_anti")
            return (
                latest_updates.filter("_present")
                .select(self.schema.names)
                .unionByName(unchanged)
            )
        return base

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Remove the ``deleted`` keys, then upsert the rows of ``df``. Replaying the latest batch is a no-op."""
        latest = self.latest()
        if batch_id is not None and batch_id == latest.batch_id:
            return
        update = df.select(*self.schema.names, F.lit(True).alias("_present"))
        if deleted is not None and latest.parts:
            tombstones = deleted.select(*self._key, F.lit(False).alias("_present"))
            update = update.unionByName(tombstones, allowMissingColumns=True)
        update = conform_to_schema(
            update.withColumn("_version", F.lit(latest.number)),
            self._update_schema,
            self.path,
        )
        self.publish(
            self._as_update(update) if latest.parts else self._as_base(update),
            ALL_PARTS,
            batch_id,
        )
        if len(latest.parts) > self._max_updates:
            self._compact(batch_id)

    def _compact(self, batch_id: int | None) -> None:
        base_path, *update_paths = [
            HadoopPath(self.spark, path) for path in self.current_paths()
        ]
        if (
            4 * sum(update_path.size() for update_path in update_paths)
            >= base_path.size()
        ):
            self.publish(self._as_base(self.read()), batch_id=batch_id)
        else:
            merged = self._newest(
                _scan_parquet(
                    self.spark, self._update_schema, list(map(str, update_paths))
                )
            )
            self.publish(self._as_update(merged), slice(1), batch_id)

    def _newest(self, updates: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), F.struct("_version", "_present"))
        return updates.groupBy(self._key).agg(latest_row.alias("row")).select("row.*")

    def _as_base(self, df: DataFrame) -> Callable[[str], None]:
        return (
            df.select(self.schema.names)
            .orderBy(self._key)
            .write.options(**SMALL_PAGE_OPTIONS)
            .parquet
        )

    def _as_update(self, df: DataFrame) -> Callable[[str], None]:
        return (
            df.sortWithinPartitions(self._key)
            .write.options(**SMALL_PAGE_OPTIONS)
            .parquet
        )


def create_if_not_exists(table: Table | VersionedFolder) -> None:
    """Create the table if it does not already exist."""
    if not table.exists():
        table.create()
