"""Validate the columns of each Parquet file in a table against the declared schema.

Spark fills missing columns with nulls and infers a schema from either one file or the union of all files, so only the
individual footers show whether a table is complete. Tasks read just those few kilobytes per file. Spark also silently
skips files in the wrong directory, so those are reported too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import ArrayType

from kitwright.distributed.shipping import ship_library
from kitwright.schemas import BIGINT, BOOLEAN, INPUT_SCHEMAS, INT, TEXT, schema_of
from kitwright.sources.files import HadoopPath, input_files
from kitwright.sources.task_files import resolve_uri, path_of, tasks_can_open

MISSING = "MISSING"
MISTYPED = "MISTYPED"
EXTRA = "EXTRA"
REPEATED = "REPEATED"
UNREADABLE = "UNREADABLE"
MISPLACED = "MISPLACED"

# Reading up to this many footers on the driver is faster than launching a Spark job.
MAX_DRIVER_AUDIT_FILES = 16
_MAGIC = b"PAR1"
_TRAILER_BYTES = 8
# Most footers fit in this size, so they need only one object store request.
_FIRST_READ_BYTES = 1 << 15


class TableFile(NamedTuple):
    """A file of an input table. ``depth`` is the depth of the table root, which may contain ``column=value`` directories.

    If it does, ``is_partitioned`` is true and scans read only those directories. Otherwise they read only the root.
    """

    table_name: str
    file_name: str
    depth: int
    is_partitioned: bool = False

    @property
    def folders(self) -> list[str]:
        return path_of(self.file_name).split("/")[self.depth + 1 : -1]

    @property
    def folder_columns(self) -> set[str]:
        return {
            unquote(folder.partition("=")[0]).lower()
            for folder in self.folders
            if "=" in folder
        }

    @property
    def is_scanned(self) -> bool:
        return bool(self.folder_columns) if self.is_partitioned else not self.folders


class SchemaFinding(NamedTuple):
    """A single mismatch between a file and its table's schema. Column names are lowercase."""

    reason: str
    column_name: str | None = None
    expected_type: str | None = None
    found_type: str | None = None


_TABLE_FILE_SCHEMA = schema_of(
    table_name=TEXT, file_name=TEXT, depth=INT, is_partitioned=BOOLEAN
)
FINDING_SCHEMA = schema_of(**dict.fromkeys(SchemaFinding._fields, TEXT))
FILE_AUDIT_SCHEMA = schema_of(
    table_name=TEXT,
    file_name=TEXT,
    row_count=BIGINT,
    findings=ArrayType(FINDING_SCHEMA),
)

TailReader = Callable[[str, int], bytes]
"""Returns the last N bytes of a file, or the whole file if it is shorter."""


def open_table(
    spark: SparkSession, path: str, table: str, schema: str | None = None
) -> tuple[DataFrame, list[TableFile]]:
    """Return a DataFrame for the path and all files under it, scanned or not. Uses the declared schema by default."""
    reader = spark.read.schema(schema or INPUT_SCHEMAS[table])
    depth = HadoopPath(spark, path).depth()
    files: set[TableFile] = set()
    # Recursive lookup finds every file but disables partition discovery, so its DataFrame only suits a flat table.
    for is_recursive in (True, False):
        df = reader.parquet(path, recursiveFileLookup=is_recursive)
        files.update(TableFile(table, name, depth) for name in input_files(df))
        if not any(file.folders for file in files):
            break
    is_partitioned = any(file.folder_columns for file in files)
    return df, [file._replace(is_partitioned=is_partitioned) for file in sorted(files)]


def list_table_files(spark: SparkSession, path: str, table: str) -> list[TableFile]:
    """List the files that ``open_table`` finds."""
    return open_table(spark, path, table)[1]


def audit_files(spark: SparkSession, files: Sequence[TableFile]) -> DataFrame:
    """Return one ``FILE_AUDIT_SCHEMA`` row per file, including empty files. Column case and order are ignored.

    Falls back to reading footers on the driver if tasks cannot access the file system directly.
    """
    if not files or not tasks_can_open(files[0].file_name):
        return spark.createDataFrame(
            _to_arrow_table(_audit_on_driver(spark, files)), FILE_AUDIT_SCHEMA
        )
    ship_library(spark)
    file_listing = pa.Table.from_pylist(
        [file._asdict() for file in files], to_arrow_schema(_TABLE_FILE_SCHEMA)
    )
    return spark.createDataFrame(file_listing, _TABLE_FILE_SCHEMA).mapInArrow(
        _audit_on_executor, FILE_AUDIT_SCHEMA
    )


def summarize_schema_errors(
    spark: SparkSession, files: Sequence[TableFile]
) -> dict[SchemaFinding, tuple[int, str]]:
    """Map each finding, except extra columns, to the number of affected files and the first file name.

    The result has at most a few entries per declared column, regardless of the number of files.
    """
    if len(files) > MAX_DRIVER_AUDIT_FILES:
        errors_df = (
            audit_files(spark, files)
            .select("file_name", F.inline("findings"))
            .where(F.col("reason") != EXTRA)
        )
        summary_rows = (
            errors_df.groupBy(*SchemaFinding._fields)
            .agg(F.count("*"), F.min("file_name"))
            .collect()
        )
        return {
            SchemaFinding(*finding): (count, first_file)
            for *finding, count, first_file in summary_rows
        }
    audits = _audit_on_driver(spark, sorted(files, reverse=True))
    errors = [
        (finding, audit["file_name"])
        for audit in audits
        for finding in audit["findings"]
        if finding.reason != EXTRA
    ]
    counts = Counter(finding for finding, _ in errors)
    return {finding: (counts[finding], name) for finding, name in errors}


def _audit_on_driver(spark: SparkSession, files: Sequence[TableFile]) -> list[dict]:
    return [
        _audit_file(
            file, lambda name, num_bytes: HadoopPath(spark, name).read_end(num_bytes)
        )
        for file in files
    ]


def _audit_on_executor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_tail(name: str, num_bytes: int) -> bytes:
        fs, path = resolve_uri(name)
        with fs.open_input_file(path) as file:
            return file.read_at(
                min(num_bytes, file.size()), max(file.size() - num_bytes, 0)
            )

    for batch in batches:
        yield from _to_arrow_table(
            [_audit_file(TableFile(**row), read_tail) for row in batch.to_pylist()]
        ).to_batches()


def _to_arrow_table(audits: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(audits, to_arrow_schema(FILE_AUDIT_SCHEMA))


def _audit_file(file: TableFile, read_tail: TailReader) -> dict:
    footer = _footer(file.file_name, read_tail)
    findings = (
        [SchemaFinding(UNREADABLE)] if footer is None else _compare_schema(file, footer)
    )
    return {
        "table_name": file.table_name,
        "file_name": file.file_name,
        "row_count": None if footer is None else footer.num_rows,
        "findings": (
            findings if file.is_scanned else [SchemaFinding(MISPLACED), *findings]
        ),
    }


def _footer(name: str, read_tail: TailReader) -> pq.FileMetaData | None:
    """Read the Parquet footer. Return None unless the file ends with a valid footer, its length and the magic bytes."""
    tail = read_tail(name, _FIRST_READ_BYTES)
    trailer = tail[-_TRAILER_BYTES:]
    if trailer[4:] != _MAGIC:
        return None
    if (required_bytes := int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES) > len(
        tail
    ):
        tail = read_tail(name, required_bytes)
    try:
        return pq.read_metadata(pa.BufferReader(tail))
    except (pa.ArrowException, OSError):
        return None


def _compare_schema(file: TableFile, footer: pq.FileMetaData) -> list[SchemaFinding]:
    expected = {
        column.name: column.dataType.simpleString()
        for column in INPUT_SCHEMAS[file.table_name]
    }
    actual = _get_column_types(footer)
    name_counts = Counter(name for name, _ in actual)
    present_columns = name_counts.keys() | file.folder_columns
    return [
        *[
            SchemaFinding(MISSING, name, dtype)
            for name, dtype in expected.items()
            if name not in present_columns
        ],
        *[
            SchemaFinding(MISTYPED, name, expected[name], dtype)
            for name, dtype in actual
            if expected.get(name, dtype) != dtype
        ],
        *[
            SchemaFinding(REPEATED, name, dtype)
            for name, dtype in expected.items()
            if name_counts[name] > 1
        ],
        *[
            SchemaFinding(EXTRA, name, None, dtype)
            for name, dtype in actual
            if name not in expected
        ],
    ]


def _get_column_types(footer: pq.FileMetaData) -> list[tuple[str, str]]:
    """Return each column's lowercase name and Spark type, or its Arrow type if Spark has no equivalent."""
    # Arrow reads legacy INT96 timestamps as timezone-naive, while Spark reads them as timezone-aware.
    int96_columns = {
        column.path for column in footer.schema if column.physical_type == "INT96"
    }

    def get_type_name(column: pa.Field) -> str:
        try:
            return from_arrow_type(
                column.type, prefer_timestamp_ntz=column.name not in int96_columns
            ).simpleString()
        except PySparkTypeError:
            return str(column.type)

    return [
        (column.name.lower(), get_type_name(column))
        for column in footer.schema.to_arrow_schema()
    ]
