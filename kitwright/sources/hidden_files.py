"""Read text files whose names start with ``_`` or ``.``, which all Spark readers silently skip.

The driver only lists the file names, as it does for any scan, and writes that listing to the shared scratch directory.
Tasks fetch the file metadata, split large files into line-aligned blocks, and read them.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.distributed.scratch import write_scratch_file
from kitwright.distributed.shipping import ship_library
from kitwright.sources.files import HadoopPath
from kitwright.sources.task_files import resolve_uri, tasks_can_open

# Marker and checksum files that writers create alongside their data files.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_\d+|\..+\.crc|.+\._COPYING_"
)
_COMPRESSED_EXTENSIONS = (".bz2", ".gz", ".lz4", ".zst")
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_SEARCH_BYTES = 1 << 16
_BLOCK_SCHEMA = "file_name string, modified long, block long, length long"


def read_hidden_files(
    spark: SparkSession, location: HadoopPath, block_bytes: int | None = None
) -> DataFrame | None:
    """Read the hidden files that a path matches or contains, excluding marker files. Return None if there are none.

    Returns:
        The ``file_name``, ``written_at`` and ``body`` of each file. With ``block_bytes``, one row per block of about
        that size: ``block`` is its offset and ``body`` holds the lines that start in it, without a byte-order mark.
    """
    paths = [
        path
        for path in location.hidden_paths()
        if not _MARKER_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    ]
    first_file = next(
        (path for path in paths if HadoopPath(spark, path).is_file()), None
    )
    if first_file is None:
        return None
    if not tasks_can_open(first_file):
        raise OSError(
            f"Spark skips {first_file} for its name, and Arrow cannot open its file system; rename the file"
        )

    ship_library(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    listing_path = write_scratch_file(
        spark, "hidden-files.txt", "\0".join(paths).encode()
    )
    return (
        spark.read.text(listing_path, lineSep="\0")
        .repartition(num_partitions, "value")
        .mapInArrow(
            lambda batches: _split_into_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
        .repartition(num_partitions, "file_name", "block")
        .mapInArrow(
            lambda batches: _read(batches, block_bytes is not None),
            f"{_BLOCK_SCHEMA}, body binary",
        )
        .select(
            "file_name",
            F.timestamp_millis("modified").alias("written_at"),
            "block",
            F.col("body").cast("string"),
        )
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the block offsets and lengths for each listed file. A ``length`` of 0 means the whole file."""
    for uri in (uri for batch in batches for uri in batch["value"].to_pylist()):
        fs, path = resolve_uri(uri)
        file_info = fs.get_file_info(path)
        if file_info.type == FileType.NotFound:
            raise FileNotFoundError(uri)
        if file_info.is_file:
            length = 0 if uri.endswith(_COMPRESSED_EXTENSIONS) else block_bytes or 0
            metadata = {"file_name": uri, "modified": file_info.mtime_ns // 10**6}
            offsets = range(0, max(file_info.size, 1), length) if length else [0]
            yield pa.RecordBatch.from_pylist(
                [{**metadata, "block": offset, "length": length} for offset in offsets]
            )


def _read(
    batches: Iterator[pa.RecordBatch], strip_bom: bool
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        fs, path = resolve_uri(block["file_name"])
        if block["length"]:
            with fs.open_input_file(path) as file:
                start, end = (
                    _find_line_start(file, block["block"] + delta)
                    for delta in (0, block["length"])
                )
                body = file.read_at(end - start, start)
        else:
            with fs.open_input_stream(path) as stream:
                body = stream.read()
        if strip_bom and not block["block"]:
            body = body.removeprefix(BOM_UTF8)
        if body:
            yield pa.RecordBatch.from_pylist([{**block, "body": body}])


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for position in range(offset - 1, file.size(), _SEARCH_BYTES):
        # Read one extra byte to distinguish a trailing CR from a CRLF.
        if match := _LINE_END.search(
            file.read_at(min(_SEARCH_BYTES + 1, file.size() - position), position)
        ):
            return position + match.end()
    return file.size()
