"""The watchlist: (``kit_product_number``, ``kit_serial_number``) pairs identifying the kits to track.

A null serial means the kit number is watched without any serial.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import anti_join, semi_join, skew_join
from kitwright.functions.labels import format_serials, collect_sorted_set
from kitwright.schemas import TRACKED_KITS
from kitwright.warehouse import Warehouse

KIT_NUMBER_COLUMN = "kit_product_number"
KIT_SERIAL_COLUMN = "kit_serial_number"
PAIR_KEY = [KIT_NUMBER_COLUMN, KIT_SERIAL_COLUMN]


def union_pairs(*sources: DataFrame) -> DataFrame:
    """Union the pairs from all sources without deduplicating; every watchlist operator tolerates duplicates."""
    return reduce(DataFrame.union, [source.select(PAIR_KEY) for source in sources])


def deduplicate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping a null serial only for kit numbers that have no non-null serial."""
    pairs = watchlist.select(PAIR_KEY).distinct()
    pairs_with_serial = pairs.filter(F.col(KIT_SERIAL_COLUMN).isNotNull())
    return pairs_with_serial.unionByName(
        anti_join(
            pairs.filter(F.col(KIT_SERIAL_COLUMN).isNull()),
            pairs_with_serial,
            KIT_NUMBER_COLUMN,
        )
    )


def collect_serial_sets(watchlist: DataFrame) -> DataFrame:
    """Collect each kit number's distinct ``serials`` in ascending order. For display; jobs use the long format."""
    return watchlist.groupBy(KIT_NUMBER_COLUMN).agg(
        collect_sorted_set(KIT_SERIAL_COLUMN).alias("serials")
    )


def build_planner_sheet(watchlist: DataFrame) -> DataFrame:
    """Return one row per kit number with its serials as text, using the column headers planners expect."""
    return collect_serial_sets(watchlist).select(
        F.col(KIT_NUMBER_COLUMN).alias("KIT_NUMBER"),
        format_serials(F.col("serials")).alias("SERIAL_NUMBERS"),
    )


def compute_watchlist_size(watchlist: DataFrame) -> DataFrame:
    """Return one row of exact distinct counts: ``kit_numbers``, ``pairs`` and ``distinct_serials``."""
    return watchlist.agg(
        F.count_distinct(KIT_NUMBER_COLUMN).alias("kit_numbers"),
        F.count_distinct(*PAIR_KEY).alias("pairs"),
        F.count_distinct(KIT_SERIAL_COLUMN).alias("distinct_serials"),
    )


@dataclass(frozen=True)
class Scope:
    """A kit filter with independent allowlists for kit ``numbers`` and ``serials``.

    Watching (A, 1) and (B, 2) therefore also matches (A, 2). ``None`` allows any non-null value.
    """

    numbers: DataFrame | None = None
    serials: DataFrame | None = None

    @classmethod
    def of(cls, watchlist: DataFrame) -> Scope:
        return cls(
            watchlist.select(KIT_NUMBER_COLUMN), watchlist.select(KIT_SERIAL_COLUMN)
        )


def filter_allowed(
    df: DataFrame, allowlist: DataFrame | None, column: str
) -> DataFrame:
    """Keep rows whose ``column`` value is in a ``Scope`` allowlist. ``None`` allows any non-null value."""
    return (
        df.filter(F.col(column).isNotNull())
        if allowlist is None
        else semi_join(df, allowlist, column)
    )


def with_identity(
    df: DataFrame, warehouse: Warehouse, scope: Scope | None = None
) -> DataFrame:
    """Look up the kit number and serial number by ``product_id`` and ``serial_id``.

    Also adds ``kit_product_id`` and ``kit_serial_id``, which are null where a lookup has no match. With a
    scope, only in-scope rows are kept, and both lookup tables are filtered before the join.
    """
    numbers = warehouse.product.selectExpr(
        "id AS product_id",
        "id AS kit_product_id",
        f"product_number AS {KIT_NUMBER_COLUMN}",
    )
    serials = warehouse.product_serial.selectExpr(
        "id AS serial_id",
        "id AS kit_serial_id",
        f"serial_number AS {KIT_SERIAL_COLUMN}",
    )
    if scope is not None:
        numbers = filter_allowed(numbers, scope.numbers, KIT_NUMBER_COLUMN)
        serials = filter_allowed(serials, scope.serials, KIT_SERIAL_COLUMN)
    join_type = "inner" if scope else "left"
    return skew_join(
        skew_join(df, numbers, "product_id", join_type), serials, "serial_id", join_type
    )


def filter_watched_rows(
    df: DataFrame, warehouse: Warehouse, watchlist: DataFrame
) -> DataFrame:
    """Keep rows whose ``product_id`` and ``serial_id`` resolve to an exact watchlist pair."""
    return semi_join(
        with_identity(df, warehouse, Scope(numbers=watchlist)), watchlist, PAIR_KEY
    )


def resolve_watchlist(warehouse: Warehouse, watchlist: DataFrame) -> DataFrame:
    """Return the warehouse ids of all stock rows matching a watchlist pair, regardless of site or type."""
    stock = warehouse.stock.withColumnRenamed("id", "kit_stock_id")
    return filter_watched_rows(stock, warehouse, watchlist).select(
        TRACKED_KITS.schema.names
    )
