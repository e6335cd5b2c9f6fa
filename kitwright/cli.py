"""Keep the watchlist and the two output tables up to date.

Commands can be passed in any order, but always run in this order:

  check    verify that all warehouse and output files can be opened (read-only)
  extract  copy the warehouse into the store, by site, and record stock changes
  update   merge the manifests into the registry
  export   export the watchlist as CSV for planners
  create   drop and recreate both output tables
  clear    empty both output tables
  run      append the newly resolved kits, then replace the status snapshot
  report   export the action report for the stored snapshot as CSV

Without a warehouse or a source database, "check" and "run" read the extract in the store.
A command whose input is missing is skipped, with a warning, and the exit status is 1.
"""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from kitwright.config import Config
from kitwright.distributed.scratch import scratch_scope
from kitwright.operators.registry import parse_registry_pairs
from kitwright.operators.reports import action_report
from kitwright.plans.extract import Extract, store_stock_differences
from kitwright.plans.outputs import Outputs
from kitwright.plans.refresh import refresh, refresh_from_database
from kitwright.plans.watchlist_update import (
    RejectedFilesError,
    export_registry,
    update_registry,
)
from kitwright.session import build_session
from kitwright.sources.database import Database
from kitwright.sources.folders import create_if_not_exists
from kitwright.sources.inputs import InputFolder, MissingInputError, read_manifests
from kitwright.sources.registry_folder import RegistryFolder
from kitwright.sources.sheets import SortedCsvTable
from kitwright.warehouse import Warehouse

log = logging.getLogger(__name__)

COMMANDS = ("check", "extract", "update", "export", "create", "clear", "run", "report")


def add_run_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the ``Config`` options and the log level option to the parser."""
    add_argument = parser.add_argument
    add_argument(
        "--site",
        type=int,
        default=Config.site,
        help="location id of the site (default: %(default)s)",
    )
    add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time of the run (default: now)",
    )
    add_argument(
        "--look-back-days",
        type=int,
        default=Config.look_back.days,
        help="default: %(default)s",
    )
    add_argument(
        "--excluded-prefix", default=Config.excluded_prefix, help="default: %(default)s"
    )
    add_argument(
        "--assembly-bin", default=Config.assembly_bin, help="default: %(default)s"
    )
    add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )


def build_config(args: argparse.Namespace) -> Config:
    look_back = timedelta(days=args.look_back_days)
    return Config(
        args.site, args.as_of, look_back, args.excluded_prefix, args.assembly_bin
    )


def configure_logging(args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kitwright").setLevel(args.log_level)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="kitwright",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_argument = parser.add_argument
    add_argument("commands", nargs="+", choices=COMMANDS, metavar="command")
    add_argument(
        "--store",
        required=True,
        help="folder for the registry, the outputs, rejected rows and sheets",
    )
    add_argument("--manifests", help="manifest text files, or a .parquet table of them")
    add_argument(
        "--strict",
        action="store_true",
        help="merge nothing if any manifest or registry document is faulty",
    )
    add_argument(
        "--seed-registry",
        help="registry JSON files, or a .parquet table, to use until the first update",
    )
    add_argument(
        "--warehouse", help="folder with the warehouse tables as <name>.parquet"
    )
    add_argument(
        "--source-database",
        type=Path,
        help="connection file of a database to read in place of --warehouse",
    )
    add_argument(
        "--target-database",
        type=Path,
        help="connection file of a database to hold the two outputs",
    )
    add_run_arguments(parser)
    return parser.parse_args(argv)


def _load_connection_settings(path: Path) -> dict:
    if not path.is_file():
        raise MissingInputError(f"{path} does not exist")
    return json.loads(path.read_text(encoding="utf-8"))


class CommandFailed(RuntimeError):
    """Raised when a command only partially completes."""


class Commands:
    """CLI command handlers, bound to the configured sources and targets."""

    def __init__(
        self, spark: SparkSession, args: argparse.Namespace, config: Config
    ) -> None:
        self._spark = spark
        self._arguments = args
        self._config = config
        self._registry = RegistryFolder(
            spark, f"{args.store}/watch_registry", args.seed_registry
        )
        self._extract = Extract(spark, f"{args.store}/extract")

    def check(self) -> None:
        self._warehouse().verify()
        existing_outputs = [
            output.spec.name for output in self._outputs().both if output.table.exists()
        ]
        log.info(
            "all warehouse tables are readable; existing outputs: %s",
            ", ".join(existing_outputs) or "none",
        )

    def extract(self) -> None:
        stock_table = self._extract.table("stock")
        previous_stock_df = stock_table.read() if stock_table.exists() else None
        self._extract.land(self._source())
        if previous_stock_df is not None:
            store_stock_differences(
                previous_stock_df, stock_table.read(), self._arguments.store
            )

    @scratch_scope()
    def update(self) -> None:
        update_registry(
            self._registry,
            read_manifests(self._spark, self._given("manifests")),
            self._arguments.strict,
        )

    def export(self) -> None:
        export_registry(self._registry, self._sheet("watchlist_sheet"))

    def create(self) -> None:
        self._outputs().create()

    def clear(self) -> None:
        outputs = self._outputs()
        for output in outputs.both:
            create_if_not_exists(output.table)
        if not all(outputs.clear().values()):
            raise CommandFailed("not every table was emptied")

    def run(self) -> None:
        job = refresh_from_database if self._arguments.source_database else refresh
        job(
            self._warehouse(),
            parse_registry_pairs(self._registry.read()),
            self._outputs(),
            self._config,
        )

    def report(self) -> None:
        self._sheet("action_report").replace(
            action_report(self._outputs().status_snapshot.table.read())
        )

    def _given(self, name: str) -> str:
        value = getattr(self._arguments, name)
        if value is None:
            raise MissingInputError(f"--{name} was not given")
        return value

    def _sheet(self, name: str) -> SortedCsvTable:
        return SortedCsvTable(self._spark, f"{self._arguments.store}/{name}")

    def _warehouse(self) -> Warehouse:
        has_source = self._arguments.warehouse or self._arguments.source_database
        return self._source() if has_source else self._extract.warehouse()

    def _source(self) -> Warehouse:
        if not self._arguments.source_database:
            return InputFolder(self._spark, self._given("warehouse"), convert=True)
        connection_settings = _load_connection_settings(self._arguments.source_database)
        table_names = connection_settings.pop("tables", None)
        return Database(self._spark, **connection_settings).warehouse(table_names)

    def _outputs(self) -> Outputs:
        if not self._arguments.target_database:
            return Outputs.in_folder(self._spark, self._arguments.store)
        connection_settings = _load_connection_settings(self._arguments.target_database)
        prefix = connection_settings.pop("prefix", "")
        return Outputs.in_database(
            Database(self._spark, **connection_settings), self._arguments.store, prefix
        )


def execute(
    spark: SparkSession, args: argparse.Namespace, config: Config
) -> dict[str, bool]:
    """Run the selected commands in ``COMMANDS`` order and return whether each one succeeded."""
    commands = Commands(spark, args, config)
    succeeded = {name: False for name in COMMANDS if name in args.commands}
    for name in succeeded:
        try:
            getattr(commands, name)()
        except MissingInputError as error:
            log.warning("skipped %s: %s", name, error)
        except (CommandFailed, RejectedFilesError) as error:
            log.error("%s failed: %s", name, error)
        else:
            succeeded[name] = True
    return succeeded


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    configure_logging(args)
    succeeded = execute(build_session(), args, build_config(args))
    return 0 if all(succeeded.values()) else 1
