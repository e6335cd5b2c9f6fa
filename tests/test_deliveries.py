"""Tests for per-file input validation, with footers read on executors or the driver. All faults are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from kitwright.plans.outputs import Outputs
from kitwright.schemas import INPUT_SCHEMAS
from kitwright.sources import footers
from kitwright.sources.files import HadoopPath
from kitwright.sources.inputs import MissingInputError, read_input_stream, read_parquet
from kitwright.streaming.tags import ScanSessions
from tests.support import make_arrow_table, to_multiset, make_df


def write(path, table):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.table(table), path)
    return Path(path)


@pytest.fixture
def snapshot(spark, tmp_path):
    """Return a snapshot table seeded with one sentinel row that no run would produce."""
    table = Outputs.in_folder(spark, f"{tmp_path}/store").status_snapshot.table
    table.replace(make_df(spark, table.schema, [{"kit_stock_id": 99}]))
    return table


@pytest.mark.parametrize("place", ["tasks", "session"])
def test_audit_reports_findings_per_file(spark, tmp_path, monkeypatch, place):
    valid_file = write(
        tmp_path / "whole 100%+.parquet", {"id": [1, 2], "lot_number": ["a", "b"]}
    )
    write(
        tmp_path / "shouting",
        {
            "LOT_NUMBER": pyarrow.array(["c"]).dictionary_encode(),
            "ID": [3],
            "Note": [[1]],
        },
    )
    write(tmp_path / "no rows", {"id": pyarrow.array([], "uint64")})
    write(tmp_path / "twice", {"id": [4], "ID": [5], "lot_number": ["d"]})
    large_table = pyarrow.table({"id": range(500), "lot_number": ["e"] * 500})
    pyarrow.parquet.write_table(large_table, tmp_path / "long footer", row_group_size=1)
    (tmp_path / "cut off").write_bytes(valid_file.read_bytes()[:-5])
    (tmp_path / "garbled").write_bytes(b"PAR1" + b"\xff" * 40 + b"\x20\0\0\0PAR1")
    (tmp_path / "empty").touch()
    if place == "tasks":
        monkeypatch.setattr(
            HadoopPath,
            "read_end",
            lambda *_: pytest.fail("a footer was read outside the tasks"),
        )
    else:
        monkeypatch.setattr(footers, "tasks_can_open", lambda _: False)

    audit = footers.audit_files(
        spark, footers.list_table_files(spark, str(tmp_path), "product_lot")
    ).collect()

    assert {
        Path(row.file_name).name: (row.row_count, *map(tuple, row.findings))
        for row in audit
    } == {
        "whole 100%+.parquet": (2,),
        "shouting": (1, ("EXTRA", "note", None, "array<bigint>")),
        "no rows": (
            0,
            ("MISSING", "lot_number", "string", None),
            ("MISTYPED", "id", "bigint", "uint64"),
        ),
        "twice": (1, ("REPEATED", "id", "bigint", None)),
        "long footer": (500,),
        **dict.fromkeys(
            ["cut off", "garbled", "empty"], (None, ("UNREADABLE", None, None, None))
        ),
    }


@pytest.mark.parametrize(
    ("scanned", "passed_over"),
    [
        (["rows"], ["late/rows", "late/later/rows"]),
        (["batch=1/rows", "batch=2/resent/rows"], ["rows"]),
    ],
)
def test_only_files_skipped_by_scan_are_flagged_misplaced(
    spark, tmp_path, scanned, passed_over
):
    for name in [*scanned, *passed_over]:
        write(tmp_path / name, {"id": [1], "lot_number": [name]})

    audit = footers.audit_files(
        spark, footers.list_table_files(spark, str(tmp_path), "product_lot")
    ).collect()

    assert (
        sorted(row.lot_number for row in spark.read.parquet(str(tmp_path)).collect())
        == scanned
    )
    reasons = {
        row.file_name.partition(f"{tmp_path}/")[2]: [
            finding.reason for finding in row.findings
        ]
        for row in audit
    }
    assert reasons == dict.fromkeys(scanned, []) | dict.fromkeys(
        passed_over, ["MISPLACED"]
    )


def test_partition_columns_are_discovered_only_below_table_root(spark, tmp_path):
    file = write(tmp_path / "lots/LOT_NUMBER=L-1/rows", {"id": [1]})

    assert to_multiset(
        read_parquet(spark, f"{tmp_path}/lots", "product_lot")
    ) == to_multiset([(1, "L-1")])
    with pytest.raises(MissingInputError, match="lot_number"):
        read_parquet(spark, str(file.parent), "product_lot")


def test_mismatched_types_are_cast_only_if_requested_and_consistent_across_files(
    spark, tmp_path
):
    def read(convert):
        return to_multiset(
            read_parquet(spark, str(tmp_path), "product_serial", convert)
        )

    write(
        tmp_path / "a",
        {"id": pyarrow.array([1], "int32"), "serial_number": [Decimal("7.0")]},
    )
    write(tmp_path / "b", {"id": [2], "serial_number": [Decimal("8.0")]})
    assert read(convert=True) == to_multiset([(1, 7), (2, 8)])
    with pytest.raises(
        MissingInputError, match=r"serial_number as decimal\(2,1\) instead of bigint"
    ):
        read(convert=False)

    write(tmp_path / "c", {"id": [3], "serial_number": [9]})
    with pytest.raises(MissingInputError, match="in 2 of 3 files"):
        read(convert=True)


def test_newly_arrived_invalid_file_fails_stream_until_fixed(spark, tmp_path):
    reads = make_arrow_table(
        INPUT_SCHEMAS["tag_read"],
        [(id, datetime(2024, 2, 1), "t", 1, 2, id) for id in (1, 2)],
    )
    write(tmp_path / "reads/first", reads[:1])
    job = ScanSessions(spark, f"{tmp_path}/store")
    stream = read_input_stream(spark, f"{tmp_path}/reads", "tag_read")

    write(tmp_path / "reads/second", reads[1:].drop_columns("container_id"))
    with pytest.raises(StreamingQueryException, match="no column container_id"):
        job.catch_up(stream)
    assert job.table.read().count() == 0

    write(tmp_path / "reads/second", reads[1:])
    assert job.catch_up(stream).count() == 2
