"""Run one query by name, and show its first rows or write all of them to a new folder."""

import argparse
import inspect
import json
from collections.abc import Sequence

from kitwright.cli import add_run_arguments, build_config, configure_logging
from kitwright.queries.catalog import QUERIES
from kitwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="kitwright-query",
        description=__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    parser.add_argument("--to", help="folder to create for the result, as Parquet")
    parser.add_argument(
        "--store",
        help="folder for what the query keeps between runs, if it keeps anything",
    )
    parser.add_argument(
        "--sql-file",
        help="file with the Spark SQL for run_query_file or run_watchlist_query",
    )
    parser.add_argument(
        "--parameters",
        type=json.loads,
        help="JSON object with a value or list for each :name in it",
    )
    parser.add_argument(
        "--days", type=int, help="how many dates from --as-of on a history covers"
    )
    add_run_arguments(parser)
    arguments = parser.parse_args(argv)
    configure_logging(arguments)

    query = QUERIES[arguments.query]
    options = {"config": build_config(arguments), **vars(arguments)}
    query_kwargs = {
        name: options[name]
        for name in inspect.signature(query).parameters
        if options.get(name) is not None
    }
    result = query(build_session(), arguments.data, **query_kwargs)
    if arguments.to:
        result.write.parquet(arguments.to)
    else:
        result.show()
