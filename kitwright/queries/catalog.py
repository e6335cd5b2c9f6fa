"""Mapping of query names to query functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kitwright.queries import (
    audits,
    estimates,
    history,
    outputs,
    planning,
    reports,
    status,
    streams,
    structure,
    tables,
    watchlist,
)

_QUERY_MODULES = (
    watchlist,
    status,
    outputs,
    reports,
    planning,
    audits,
    tables,
    history,
    structure,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
