import csv
import json

from kitwright import cli
from kitwright.queries.runner import main as run_query
from tests.support import to_multiset, run_reference_query


def execute(spark, *arguments):
    parsed = cli.parse_arguments([*arguments, "--as-of=2024-01-31"])
    return cli.execute(spark, parsed, cli.build_config(parsed))


def test_commands_with_missing_input_are_skipped_and_write_nothing(
    spark, odd_dir, tmp_path, caplog
):
    arguments = [
        "update",
        "run",
        "report",
        f"--store={tmp_path}",
        f"--warehouse={odd_dir}",
        "--manifests=absent.txt",
    ]

    assert execute(spark, *arguments) == {
        "update": False,
        "run": False,
        "report": False,
    }
    assert "skipped update: absent.txt does not exist" in caplog.text
    assert list(tmp_path.iterdir()) == []
    assert cli.main(arguments) == 1


def test_missing_connection_file_skips_command(spark, tmp_path):
    assert execute(
        spark, "clear", f"--store={tmp_path}", f"--target-database={tmp_path}/absent"
    ) == {"clear": False}


def test_runs_query_by_name_and_writes_to_new_directory(spark, odd_dir, tmp_path):
    run_query(
        [
            "open_transfer_aging",
            f"--data={odd_dir}",
            f"--to={tmp_path}/result",
            "--as-of=2024-01-31",
        ]
    )

    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        run_reference_query(odd_dir, "open_transfer_aging")
    )
