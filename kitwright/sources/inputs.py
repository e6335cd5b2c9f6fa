"""Readers for input tables, manifest and registry files, and input streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitwright.schemas import INPUT_SCHEMAS, TEXT, TIME, WAREHOUSE_SCHEMAS
from kitwright.sources import footers
from kitwright.sources.files import HadoopPath
from kitwright.sources.footers import (
    TableFile,
    open_table,
    list_table_files,
    summarize_schema_errors,
)
from kitwright.sources.texts import read_numbered_lines, read_whole_text_files
from kitwright.warehouse import Warehouse

# Maps each declared type to the stored types that Spark can read as that type without a cast.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int", "void"},
    "int": {"tinyint", "smallint", "void"},
    "string": {"binary"},
    "timestamp_ntz": {"timestamp"},
}
_ERROR_TEMPLATES = {
    footers.MISSING: "no column {column_name}",
    footers.MISTYPED: "{column_name} as {found_type} instead of {expected_type}",
    footers.REPEATED: "several columns named {column_name}",
    footers.UNREADABLE: "no readable Parquet footer",
    footers.MISPLACED: "rows that scans would pass over, for the folder they lie in,",
}

_stream_validators: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


class MissingInputError(LookupError):
    """Raised when a required file, table or column is missing or unreadable."""


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the schema's columns by name, ignoring case and order, and cast them to the declared types."""
    if df.schema == schema:
        return df
    source_columns = {column.lower(): column for column in df.columns}
    missing = [column for column in schema.names if column not in source_columns]
    if missing:
        raise MissingInputError(f"{source_name} lacks the columns {', '.join(missing)}")
    return df.select(
        [F.col(source_columns[c.name]).cast(c.dataType).alias(c.name) for c in schema]
    )


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the behavior of the warehouse database."""
    string_columns = [column.name for column in df.schema if column.dataType == TEXT]
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_columns})


def _require_path(spark: SparkSession, path: str) -> HadoopPath:
    location = HadoopPath(spark, path)
    if not location.exists():
        raise MissingInputError(f"{path} does not exist")
    return location


def _validate_files(
    spark: SparkSession, path: str, files: Sequence[TableFile], convert: bool = False
) -> dict[str, str]:
    """Raise unless every file is readable with its table's schema. Return the stored types of the columns to cast."""
    stored_types, errors = {}, []
    for finding, (count, first_file) in summarize_schema_errors(spark, files).items():
        if finding.found_type in _COMPATIBLE_TYPES.get(finding.expected_type, ()):
            continue
        if convert and finding.reason == footers.MISTYPED and count == len(files):
            # An all-null (void) column is physically stored as integers.
            stored_types[finding.column_name] = (
                "int" if finding.found_type == "void" else finding.found_type
            )
        else:
            message = _ERROR_TEMPLATES[finding.reason].format(**finding._asdict())
            errors.append(
                f"{message} in {count} of {len(files)} files, such as {first_file}"
            )
    if errors:
        raise MissingInputError(f"{path} has {'; '.join(sorted(errors))}")
    return stored_types


def read_parquet(
    spark: SparkSession, path: str, table: str, convert: bool = False
) -> DataFrame:
    """Read an input table from a Parquet file or directory, using its declared schema.

    Raises if any file is unreadable, is in a directory that scans skip, or has a missing, duplicate or mistyped column.
    Also raises if a warehouse table has no files. The returned DataFrame reads only the validated files.

    Args:
        convert: Cast a column stored as a different type, provided all files use that same type.
    """
    _require_path(spark, path)
    schema = INPUT_SCHEMAS[table]
    df, files = open_table(spark, path, table)
    if table in WAREHOUSE_SCHEMAS and not any(file.is_scanned for file in files):
        raise MissingInputError(f"{path} holds no Parquet file")
    if stored_types := _validate_files(spark, path, files, convert):
        ddl_fields = [
            f"{c.name} {stored_types.get(c.name, c.dataType.simpleString())}"
            for c in schema
        ]
        df, current_files = open_table(spark, path, table, ", ".join(ddl_fields))
        if current_files != files:
            raise MissingInputError(f"{path} changed while it was being opened")
    return conform_to_schema(df, schema, path)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read manifests or registry documents as one row per file with its full text, including hidden files.

    Args:
        path: A table path ending in ``.parquet``, or a text file, a directory of text files or a glob pattern.
        table: ``manifest_file`` or ``watch_registry``.
    """
    if _is_parquet_path(path):
        return read_parquet(spark, path, table, convert=True)
    return conform_to_schema(
        read_whole_text_files(spark, _require_path(spark, path)),
        INPUT_SCHEMAS[table],
        path,
    )


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read manifests like ``read_documents``, but load text files as numbered lines to support any file size."""
    if _is_parquet_path(path):
        return read_documents(spark, path, "manifest_file")
    return read_numbered_lines(spark, _require_path(spark, path)).withColumn(
        "written_at", F.col("written_at").cast(TIME)
    )


def read_input_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in a directory, or from a single file.

    Raises if an existing file is invalid. Use ``validate_new_files`` to check files that arrive later.
    """
    validated_files: set[TableFile] = set()

    def check_new_files() -> None:
        new_files = [
            file
            for file in list_table_files(spark, path, table)
            if file not in validated_files
        ]
        _validate_files(spark, path, new_files)
        validated_files.update(new_files)

    pattern = path
    if _require_path(spark, path).is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        folder, slash, name = path.rpartition("/")
        pattern = f"{folder}{slash}{{{name}}}"
    check_new_files()
    stream_df = (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
    _stream_validators[stream_df] = check_new_files
    return stream_df


def validate_new_files(stream_df: DataFrame) -> None:
    """Raise if an invalid file has arrived for a stream from ``read_input_stream``. Other streams are not checked."""
    if stream_df in _stream_validators:
        _stream_validators[stream_df]()


class InputFolder(Warehouse):
    """A directory that stores each input table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str, convert: bool = False) -> None:
        super().__init__(
            lambda name: read_parquet(spark, self.path_of(name), name, convert)
        )
        self._spark = spark
        self._path = path.rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self._path}/{name}.parquet"

    def feed(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return read_input_stream(self._spark, self.path_of(name), name)
