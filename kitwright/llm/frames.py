"""DataFrame helpers that let operators use internal column names without colliding with the caller's columns."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ["id_key", "text_key"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_previous_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct whose fields are named after the keyword arguments."""
    return F.struct(*alias_columns(**fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), body)[0]


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build the ``DOCUMENT_KEY`` columns used to join per-text results back to the input rows.

    The join keys are never null and distinguish different texts with the same ID. Including the ID avoids skew from
    duplicate texts.
    """
    id_key = F.coalesce(
        F.col(id_col).cast("string").try_cast("long"), F.xxhash64(id_col)
    )
    return {"id_key": id_key, "text_key": F.xxhash64(text_col)}


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a DataFrame that grows with the corpus is never broadcast.

    Spark would otherwise decide to broadcast based on its compressed size, but it is 20 times larger in memory.
    """
    return df.hint("merge")


def pack_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select the given columns alongside it."""
    return rows.select(*alias_columns(row=F.struct("*"), **columns))


def unpack_columns(rows: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and add ``result_cols``, replacing columns of the same name."""
    temp_col = _temp_column_name()
    # Compute the results first: in a single projection, the caller's columns would shadow same-named internal ones.
    result_df = rows.select("row", record(**result_cols).alias(temp_col))
    return _flatten_struct(result_df.select("row.*", temp_col), temp_col, result_cols)


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns, replacing columns of the same name."""
    temp_col = _temp_column_name()
    return _flatten_struct(rows.withColumn(temp_col, struct), temp_col, field_names)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(
    rows: DataFrame, struct_col: str, field_names: Iterable[str]
) -> DataFrame:
    return rows.withColumns(
        {name: F.col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def explode_block_ids(num_blocks: Column) -> Column:
    """Generate one row per block ID from 0 to ``num_blocks`` - 1."""
    return F.explode(F.sequence(F.lit(0), (num_blocks - 1).cast("int")))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step is materialised, so a job only needs disk for its largest step.

    The config is session-wide, so this is meant for whole jobs and no operator uses it. Contexts may overlap: the
    original value is restored when the last one exits.
    """
    with _settings_lock:
        _previous_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _previous_settings[spark].pop())
