"""Read text files as one row per file, or as numbered lines that tasks can read in parallel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import materialize
from kitwright.sources.files import HadoopPath
from kitwright.sources.hidden_files import read_hidden_files

_FILE_METADATA_COLUMNS = [
    "_metadata.file_path AS file_name",
    "_metadata.file_modification_time AS written_at",
]
_BLOCK_KEYS = ["file_name", "block"]
_LINE_END = r"\r\n|\r|\n"


def split_lines(df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per line, with the zero-based line index in ``place``.

    Lines end at LF, CRLF or CR. A trailing terminator adds no line, and an empty body produces no rows.
    """
    lines = F.split(F.regexp_replace("body", rf"(?:{_LINE_END})\z", ""), _LINE_END)
    return (
        df.filter(F.col("body") != "")
        .select("*", F.posexplode(lines).alias("place", "line"))
        .drop("body")
    )


def read_whole_text_files(spark: SparkSession, location: HadoopPath) -> DataFrame:
    """Read the files a path matches or contains, including hidden ones, as ``file_name``, ``written_at`` and ``body``."""
    files_df = spark.read.text(str(location), wholetext=True).selectExpr(
        *_FILE_METADATA_COLUMNS, "value AS body"
    )
    hidden_df = read_hidden_files(spark, location)
    return (
        files_df if hidden_df is None else files_df.unionByName(hidden_df.drop("block"))
    )


def read_numbered_lines(
    spark: SparkSession, location: HadoopPath, hidden_block_bytes: int = 16 << 20
) -> DataFrame:
    """Read text files, including hidden ones, as ``file_name``, ``written_at``, one-based ``line_no`` and ``line``.

    Large files are read in blocks by separate tasks. A line's number is its position in its block plus the line count
    of the preceding blocks, so no task needs to read a whole file. A byte-order mark is stripped from the first line.
    """
    lines_df = spark.read.text(str(location)).selectExpr(
        *_FILE_METADATA_COLUMNS,
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    hidden_df = read_hidden_files(spark, location, hidden_block_bytes)
    # The generated IDs keep increasing across a task's blocks. Materialize so that both uses below see the same IDs.
    lines_df = materialize(
        lines_df if hidden_df is None else lines_df.unionByName(split_lines(hidden_df))
    )

    # Each window partition holds only one row per block of a file.
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines_df.groupBy(_BLOCK_KEYS)
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .select(
            *_BLOCK_KEYS,
            (
                F.zeroifnull(F.sum("lines").over(preceding_blocks)) + 1 - F.col("first")
            ).alias("shift"),
        )
    )
    return skew_join(lines_df, offsets_df, _BLOCK_KEYS).selectExpr(
        "file_name", "written_at", "int(place + shift) AS line_no", "line"
    )
