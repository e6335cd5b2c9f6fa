"""Point lookups on large Parquet tables using predicate pushdown.

Parquet stores min/max statistics for each page. If files are sorted by the key and use small pages, each lookup reads
one page, regardless of table size.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PUSHDOWN_KEYS = 256
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate matching ``keys`` that enables page skipping. Matches all rows above ``MAX_PUSHDOWN_KEYS``.

    ``IN`` is avoided because page statistics are compared only with the minimum and maximum of its value list.
    """
    key_rows = keys.head(MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    columns = [
        (F.col(field.name), field.dataType.simpleString()) for field in keys.schema
    ]
    predicates = [
        [col == F.lit(value).cast(dtype) for (col, dtype), value in zip(columns, row)]
        for row in key_rows
    ]
    return _balanced_or([reduce(and_, equalities) for equalities in predicates])


def _balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates with OR as a balanced tree to limit expression depth."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    return _balanced_or(predicates[::2]) | _balanced_or(predicates[1::2])
