"""Test that each stream converges to its reference SQL result, regardless of arrival order or failure point."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.dataset
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from kitwright.queries.catalog import QUERIES
from kitwright.sources.folders import VersionedFolder
from kitwright.sources.inputs import read_input_stream
from kitwright.streaming.stock import ShelfInventory, StatusSnapshot
from kitwright.streaming.tags import ScanSessions
from tests.support import (
    CONFIG,
    to_multiset,
    make_content,
    run_reference_query,
    make_df,
    make_kit,
    make_pack,
    make_warehouse,
    make_watchlist,
    write_rows,
)

FEEDS = {
    "stream_status_snapshot": ["stock_change"],
    "stream_placement_confirmations": ["stock_change", "tag_read"],
    "stream_manifest_watchlist": ["manifest_file"],
    "stream_tracked_kits": ["stock_change"],
    "stream_shelf_levels": ["stock_change"],
    "stream_open_transfer_windows": ["stock_transfer"],
    "stream_repeated_transfers": ["stock_transfer"],
    "stream_kit_scan_sessions": ["tag_read"],
    "stream_stray_tag_alerts": ["tag_read"],
}
# For each input batch, the number of tables published before a failure is injected (None for no failure).
STOPS = (None, 1, 2)


@pytest.fixture(scope="module")
def fuses():
    """Yield a mapping from folder to the number of publish calls remaining before an injected failure."""
    remaining = {}
    original_publish = VersionedFolder.publish

    def publish_and_maybe_fail(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        folder = str(Path(table.path).parent)
        if remaining.get(folder):
            remaining[folder] -= 1
            if not remaining[folder]:
                raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_and_maybe_fail)
        yield remaining


@pytest.fixture(scope="module")
def outcomes(spark, odd, fuses, tmp_path_factory):
    def run_stream_with_restarts(name, folder):
        store, restart_count = f"{folder}/store", 0
        for table in odd.keys() - FEEDS[name]:
            write_rows(folder / f"{table}.parquet", table, odd[table])
        for batch_index, fail_after in enumerate(STOPS):
            for table in FEEDS[name]:
                shuffled = random.Random(0).sample(odd[table], len(odd[table]))
                write_rows(
                    folder / f"{table}.parquet/{batch_index}.parquet",
                    table,
                    shuffled[batch_index :: len(STOPS)],
                )
            fuses[store] = fail_after
            try:
                result_df = QUERIES[name](spark, str(folder), store=store)
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
                restart_count += 1
                result_df = QUERIES[name](spark, str(folder), store=store)
        return to_multiset(result_df), restart_count

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_stream_with_restarts, name, tmp_path_factory.mktemp(name)
            )
            for name in FEEDS
        }


@pytest.mark.parametrize("name", FEEDS)
def test_stream_matches_reference_despite_out_of_order_input_and_restarts(
    outcomes, odd_dir, name
):
    rows, restart_count = outcomes[name].result()

    assert restart_count > 0
    assert rows and rows == to_multiset(run_reference_query(odd_dir, name))


def test_irrelevant_changes_do_not_trigger_recomputation(spark, tmp_path):
    rows = [
        make_pack(1, 1, 9, 5),
        make_pack(2, 1, 9, 5),
        make_pack(3, 1, 9, 5, location_id=371),
    ]
    warehouse = make_warehouse(spark, stock=rows, storage_bin=[(1, "A", "1", "1", 370)])
    status_job = StatusSnapshot(
        spark, f"{tmp_path}/status", warehouse, make_watchlist(spark), CONFIG
    )

    def make_updates(day, *overrides):
        changes = [
            {**row, **override, "stock_id": row["id"]}
            for row, override in zip(rows, overrides)
        ]
        cdc_fields = {"change_id": day, "changed_at": datetime(2024, 2, day), "op": "U"}
        return make_df(
            spark, "stock_change", [change | cdc_fields for change in changes]
        )

    for job in (status_job, ShelfInventory(spark, f"{tmp_path}/levels", warehouse)):
        job.react = Mock()

        job.absorb(
            make_updates(
                1,
                {"hold_note": "dented"},
                {"lot_id": 4, "hold_reason": 2},
                {"quantity_available": 1},
            ),
            0,
        )
        assert not job.react.called and job.deciding.read().count() == 3

        job.absorb(make_updates(2, {"quantity_available": 4}), 1)
        assert to_multiset(
            job.react.call_args.args[0].select("sign", "quantity_available")
        ) == to_multiset([(-1, 5), (1, 4)])


def test_rows_written_per_batch_are_independent_of_extract_size(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(pyarrow.dataset.dataset(path).count_rows())

    def count_rows_written(num_kits):
        """Count the rows written by a batch that decrements the shelf pack quantity for 100 watchlisted kits.

        Each kit has its own product, content row and pack.
        """
        ids = range(num_kits)
        stock = [make_kit(id, product_id=id, serial_id=1) for id in ids] + [
            make_content(10_000 + id, id, -id) for id in ids
        ]
        warehouse = make_warehouse(
            spark,
            stock=stock + [make_pack(20_000 + id, 1, -id, 5) for id in ids],
            product=[(id, f"K-{id}") for id in ids],
            product_component=[(id, -id, 2) for id in ids],
            product_serial=[(1, 1)],
            storage_bin=[(1, "A", "1", "1", 370)],
        )
        watchlist = make_watchlist(spark, *[(f"K-{id}", 1) for id in range(100)])
        cdc_fields = {"change_id": 1, "changed_at": datetime(2024, 2, 1), "op": "U"}
        batch_df = make_df(
            spark,
            "stock_change",
            [
                make_pack(0, 1, -id, 4, stock_id=20_000 + id, **cdc_fields)
                for id in range(100)
            ],
        )
        inventory_job = ShelfInventory(
            spark, f"{tmp_path}/levels-{num_kits}", warehouse
        )
        status_job = StatusSnapshot(
            spark, f"{tmp_path}/status-{num_kits}", warehouse, watchlist, CONFIG
        )
        inventory_job.initialize()
        status_job.extracted()
        status_job.table.create()
        row_counts.clear()
        for job in (inventory_job, status_job):
            job.absorb(batch_df, 0)
        assert status_job.table.read().count() == 100
        return sum(row_counts)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)

    assert count_rows_written(2000) == count_rows_written(200)


def test_batch_publishes_only_changed_snapshot_rows(spark, tmp_path):
    """All 50 kits share a product number, so all are recomputed. One is moved, one deleted and one relabelled."""
    kits = [make_kit(id, product_id=1, serial_id=id) for id in range(50)]
    warehouse = make_warehouse(
        spark,
        stock=kits,
        product=[(1, "K-1"), (2, "K-2")],
        product_serial=[(id, id) for id in range(50)],
        storage_bin=[(1, "A", "1", "1", 370)],
    )
    watchlist = make_watchlist(spark, ("K-2", 0), *[("K-1", id) for id in range(50)])
    job = StatusSnapshot(spark, str(tmp_path), warehouse, watchlist, CONFIG)

    def apply_changes(batch_id, *changes):
        cdc_fields = {
            "change_id": batch_id,
            "changed_at": datetime(2024, 2, 1),
            "op": "U",
        }
        job.absorb(
            make_df(
                spark,
                "stock_change",
                [
                    {**cdc_fields, **change, "stock_id": change["id"]}
                    for change in changes
                ],
            ),
            batch_id,
        )
        return {
            row.kit_stock_id: (row.kit_product_number, row.kit_container_id)
            for row in job.table.read().collect()
        }

    job.initialize()
    # Empty the source stock table so the job must rely on its own copy.
    job.warehouse = warehouse.with_tables(stock=make_df(spark, "stock", []))
    moved = kits[0] | {"container_type": 1, "container_id": 1}
    relabelled = kits[2] | {"product_id": 2}
    expected = {0: ("K-1", 1), 2: ("K-2", None)} | dict.fromkeys(
        range(3, 50), ("K-1", None)
    )

    assert apply_changes(0, moved, {"id": 1, "op": "D"}, relabelled) == expected
    _, update_path = paths = job.table.current_paths()
    assert set(
        pyarrow.dataset.dataset(update_path).to_table()["kit_stock_id"].to_pylist()
    ) == {0, 1, 2}

    assert apply_changes(1, make_kit(99, product_id=1, location_id=371)) == expected
    assert job.table.current_paths() == paths


def test_late_tag_read_merges_two_sessions_in_running_stream(spark, tmp_path):
    def to_ts(minutes):
        return datetime(2024, 2, 1) + timedelta(minutes=minutes)

    def ingest_reads(*minutes):
        write_rows(
            tmp_path / "draft",
            "tag_read",
            [(m, to_ts(m), "T", 1, 2, 7) for m in minutes],
        )
        (tmp_path / "draft").rename(tmp_path / f"feed/{minutes[0]}.parquet")
        query.processAllAvailable()
        return to_multiset(
            job.table.read().select("first_read_at", "last_read_at", "read_count")
        )

    (tmp_path / "feed").mkdir()
    job = ScanSessions(spark, f"{tmp_path}/store")
    query = job.start(
        read_input_stream(spark, f"{tmp_path}/feed", "tag_read"),
        every="100 milliseconds",
    )
    try:
        assert ingest_reads(0, 20, 24, 34) == to_multiset(
            [
                (to_ts(0), to_ts(0), 1),
                (to_ts(20), to_ts(24), 2),
                (to_ts(34), to_ts(34), 1),
            ]
        )
        assert ingest_reads(29, 34) == to_multiset(
            [(to_ts(0), to_ts(0), 1), (to_ts(20), to_ts(34), 4)]
        )
    finally:
        query.stop()
