"""Run user-supplied, parameterized SQL against the warehouse tables."""

import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from functools import cache

import pyarrow
from pyspark.sql import DataFrame, SparkSession

from kitwright.distributed.scratch import materialize_counted
from kitwright.schemas import INPUT_SCHEMAS, WAREHOUSE_SCHEMAS
from kitwright.sources.files import HadoopPath
from kitwright.sources.inputs import MissingInputError
from kitwright.warehouse import Warehouse

# The longest IN list that every database accepts in a pushed-down filter.
MAX_BOUND_VALUES = 1000

_LIST_TYPES = (list, tuple, set, frozenset, range, DataFrame)
_COMMENT = r"--[^\r\n]*(?![^\r\n])|/\*(?:[^*]|\*(?!/))*\*/"
_QUOTED = r"""\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_GAP = rf"(?:\s|{_COMMENT})*"
_COLUMN = r"(?:[\w.]|`[^`]*`)++"
_COLUMN_NOT = (
    rf"(?P<opening>\b(?:WHERE|AND|OR)\b|\(){_GAP}(?P<column>{_COLUMN}){_GAP}NOT{_GAP}"
)
_PARAMETER_MARKER = rf"\({_GAP}:(?P<enclosed>\w+){_GAP}\)|:(?P<bare>\w+)"
# Match comments and quoted text too, so that anything resembling an IN list inside them is skipped.
_IN_LIST = re.compile(
    rf"{_COMMENT}|{_QUOTED}|(?:{_COLUMN_NOT})?\bIN{_GAP}(?:{_PARAMETER_MARKER})",
    re.DOTALL | re.IGNORECASE,
)


def run_sql(
    spark: SparkSession,
    warehouse: Warehouse,
    query: str,
    parameters: Mapping[str, object] | None = None,
    tables: Iterable[str] = tuple(WAREHOUSE_SCHEMAS),
    max_bound_values: int = MAX_BOUND_VALUES,
) -> DataFrame:
    """Run a Spark SQL query, binding values to ``:name`` parameter markers to prevent SQL injection.

    In ``IN (:name)``, ``IN :name`` and their negations, the value may be a list or single-column DataFrame of any size.
    Up to ``max_bound_values`` distinct values are bound individually to allow predicate pushdown. Larger lists are
    joined as a table, with the same result. An empty list matches nothing. Elsewhere, a list is bound as an array.

    To exclude a list of any size, write ``column NOT IN (:name)`` in a ``WHERE`` clause. For other negations, such as
    on a computed expression, Spark broadcasts the whole list to every executor.

    Each of ``tables`` is registered as a session-scoped temporary view with the same name.
    """
    parameters = parameters or {}
    bound_args: dict[str, object] = {}
    view_names: dict[str, str] = {}

    @cache
    def bind_in_list(name: str) -> str:
        values = _to_list_or_dataframe(spark, parameters[name], max_bound_values)
        prefix = f"{name}_{uuid.uuid4().hex}"
        if isinstance(values, DataFrame):
            values.toDF(prefix).createTempView(prefix)
            view_names[name] = prefix
            cleanup_stack.callback(spark.catalog.dropTempView, prefix)
            return f"SELECT * FROM {prefix}"
        markers = {f"{prefix}_{index}": value for index, value in enumerate(values)}
        bound_args.update(markers)
        return (
            ", ".join(f":{marker}" for marker in markers) or "SELECT NULL WHERE false"
        )

    def expand_in_predicate(match: re.Match) -> str:
        name = match["enclosed"] or match["bare"]
        column = match["column"]
        if not isinstance(parameters.get(name), _LIST_TYPES):
            return match[0]
        in_clause = f"IN ({bind_in_list(name)})"
        if not column:
            return in_clause
        predicate = (
            _build_not_in_predicate(view_names[name], column)
            if name in view_names
            else f"{column} NOT {in_clause}"
        )
        return f"{match['opening']} {predicate}"

    for name in tables:
        warehouse.table(name).createOrReplaceTempView(name)
    with ExitStack() as cleanup_stack:
        query = _IN_LIST.sub(expand_in_predicate, query)
        marker_names = set(
            re.findall(r":(\w+)", re.sub(f"(?is){_COMMENT}|{_QUOTED}", " ", query))
        )
        return spark.sql(
            query,
            args=bound_args
            | {name: parameters[name] for name in marker_names & parameters.keys()},
        )


def run_sql_file(
    spark: SparkSession,
    warehouse: Warehouse,
    path: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run the query in a UTF-8 file with ``run_sql``, registering the input tables it references.

    Raises if the file or a parameter is missing.
    """
    file = HadoopPath(spark, path)
    if not file.is_file():
        raise MissingInputError(f"{path} does not exist")
    query = file.read_text().removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    tokens = set(re.findall(r"\w+", query.lower()))
    return run_sql(
        spark,
        warehouse,
        query,
        parameters,
        [name for name in INPUT_SCHEMAS if name in tokens],
    )


def _build_not_in_predicate(view: str, column: str) -> str:
    """Build an equivalent of ``NOT IN``, including null semantics, for a non-empty view with one column named after it.

    Spark plans this as a regular anti join, which it can shuffle and split. ``NOT IN`` itself always broadcasts the view.
    """
    has_no_nulls = (
        f"{column} IS NOT NULL AND (SELECT count(*) = count({view}) FROM {view})"
    )
    return f"(NOT EXISTS (SELECT 1 FROM {view} WHERE {view} = {column}) AND IF({has_no_nulls}, true, NULL))"


def _to_list_or_dataframe(
    spark: SparkSession, values: Iterable | DataFrame, max_size: int
) -> list | DataFrame:
    """Return the distinct values as a list if there are at most ``max_size``, otherwise as a DataFrame."""
    if isinstance(values, DataFrame):
        distinct_df, count = materialize_counted(values.toDF("member").distinct())
        return (
            distinct_df
            if count > max_size
            else [row.member for row in distinct_df.collect()]
        )
    distinct = list(dict.fromkeys(values))
    return (
        spark.createDataFrame(pyarrow.table({"member": distinct}))
        if len(distinct) > max_size
        else distinct
    )
