"""Extract the warehouse tables, apply incremental updates to the extract, and run SQL queries."""

from collections.abc import Iterable, Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from kitwright import codes
from kitwright.config import Config
from kitwright.distributed.scratch import materialize
from kitwright.operators.registry import parse_registry_pairs
from kitwright.operators.status import Reconciliation
from kitwright.operators.watchlist import KIT_NUMBER_COLUMN, KIT_SERIAL_COLUMN, Scope
from kitwright.plans.extract import Extract
from kitwright.queries.common import (
    EXTRACT_CONFIG,
    load_saved_watchlist,
    get_or_create_store,
)
from kitwright.sources.folders import FolderTable
from kitwright.sources.inputs import InputFolder
from kitwright.sources.registry_folder import RegistryFolder
from kitwright.sources.stored_query import run_sql, run_sql_file

KITS_IN_ZONE_SQL = """
    SELECT product.product_number AS kit_product_number,
           product_serial.serial_number AS kit_serial_number,
           product.id AS kit_product_id,
           product_serial.id AS kit_serial_id,
           stock.id AS kit_stock_id
    FROM stock
    JOIN storage_bin ON storage_bin.id = stock.container_id AND startswith(storage_bin.zone, :zone_prefix)
    LEFT JOIN product ON product.id = stock.product_id
    LEFT JOIN product_serial ON product_serial.id = stock.serial_id
    WHERE stock.container_type = 1
      AND stock.stock_type IN (3, 4) AND stock.inventory_type = 3
      AND stock.location_type = 1 AND stock.location_id = :site
"""
DEFAULT_ZONE_PARAMS = {"site": Config.site, "zone_prefix": "Fitter's Row"}

TRANSFERS_FILE = "recent_transfers.sql"
OPEN_INBOUND_PARAMS = {
    "site": Config.site,
    "cutoff": str(EXTRACT_CONFIG.transfer_cutoff),
    "transfer_types": list(codes.INBOUND_TRANSFER_TYPES),
    "statuses": list(codes.OPEN_STATUSES),
}

WATCHED_STOCK_FILE = "watched_stock_places.sql"
KIT_TYPE_PARAMS = {"stock_types": list(codes.KIT_STOCK_TYPES)}


def _run_file(
    spark: SparkSession,
    data_dir: str,
    sql_file: str | None,
    default_file: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    with resources.as_file(resources.files(__package__) / default_file) as default_path:
        return run_sql_file(
            spark,
            InputFolder(spark, data_dir),
            sql_file or f"file://{default_path}",
            parameters,
        )


def extract_warehouse(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write a typed extract of the eight warehouse tables and return row and null counts per column."""
    extract = Extract(spark, get_or_create_store(spark, store))
    extract.land(InputFolder(spark, data_dir, convert=True))
    return extract.profile()


def kit_status_from_extract(
    spark: SparkSession,
    data_dir: str,
    config: Config = EXTRACT_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Write the site-partitioned extract and compute one site's ``kit_status`` from it."""
    inputs = InputFolder(spark, data_dir, convert=True)
    extract = Extract(spark, get_or_create_store(spark, store))
    extract.land(inputs)
    scope = Scope.of(materialize(load_saved_watchlist(inputs)))
    return (
        Reconciliation(extract.warehouse(), scope, config).status().drop("location_id")
    )


def apply_stock_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored stock table and return the updated table."""
    inputs = InputFolder(spark, data_dir)
    extract = Extract(spark, get_or_create_store(spark, store))
    return extract.merge_stock_changes(inputs.table("stock_change"), base=inputs)


def apply_tag_reads(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge each tag's latest read into the stored table of last known locations and return the updated table."""
    inputs = InputFolder(spark, data_dir)
    extract = Extract(spark, get_or_create_store(spark, store))
    return extract.merge_tag_reads(inputs.table("tag_read"), base=inputs)


def run_stored_query(
    spark: SparkSession,
    data_dir: str,
    text: str = KITS_IN_ZONE_SQL,
    parameters: Mapping[str, object] = DEFAULT_ZONE_PARAMS,
    tables: Iterable[str] = ("stock", "product", "product_serial", "storage_bin"),
) -> DataFrame:
    """Run parameterized SQL over the named tables. By default, look up the kits in one zone."""
    return run_sql(spark, InputFolder(spark, data_dir), text, parameters, tables)


def run_query_file(
    spark: SparkSession,
    data_dir: str,
    sql_file: str | None = None,
    parameters: Mapping[str, object] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run a parameterized SQL file and overwrite the stored result. By default, list recent open transfers."""
    if parameters is None:
        parameters = {} if sql_file else OPEN_INBOUND_PARAMS
    result = _run_file(spark, data_dir, sql_file, TRANSFERS_FILE, parameters)
    target = FolderTable(
        spark, f"{get_or_create_store(spark, store)}/query_result", result.schema
    )
    target.replace(result)
    return target.read()


def run_watchlist_query(
    spark: SparkSession,
    data_dir: str,
    sql_file: str | None = None,
    parameters: Mapping[str, object] = KIT_TYPE_PARAMS,
    store: str | None = None,
) -> DataFrame:
    """Run a SQL file with list parameters bound from the saved watchlist. By default, locate the watched stock.

    The query may use ``IN (:watched_numbers)`` and ``IN (:watched_serials)`` with lists of any length. The watchlist
    is read from the store, falling back to the input tables.
    """
    seed_path = InputFolder(spark, data_dir).path_of("watch_registry")
    registry = RegistryFolder(
        spark, f"{get_or_create_store(spark, store)}/watch_registry", seed_path
    )
    pairs = materialize(parse_registry_pairs(registry.read()))
    list_params = {
        "watched_numbers": pairs.select(KIT_NUMBER_COLUMN),
        "watched_serials": pairs.select(KIT_SERIAL_COLUMN).dropna(),
    }
    return _run_file(
        spark, data_dir, sql_file, WATCHED_STOCK_FILE, {**parameters, **list_params}
    )
