"""Check which columns the large jobs shuffle by inspecting their plans with auto-broadcast disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kitwright.distributed import joins
from kitwright.operators import status as status_job
from kitwright.queries.catalog import QUERIES
from tests.support import to_multiset, run_reference_query


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.debug.maxToStringFields", "100")
    return session


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the DataFrame's plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.fixture
def run(session, odd_dir, monkeypatch):
    """Provide a runner that executes a query and checks its result against the reference query.

    The runner returns a function that counts the shuffles containing all the given columns.
    """
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, path):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, path)

    def run_query(name):
        df = QUERIES[name](session, odd_dir)
        shuffles.extend(get_shuffle_columns(df))
        assert to_multiset(df) == to_multiset(run_reference_query(odd_dir, name))
        return lambda *columns: sum(set(columns) <= shuffle for shuffle in shuffles)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return run_query


def test_status_job_shuffles_tags_once_regardless_of_shard_count(run, monkeypatch):
    monkeypatch.setattr(status_job, "UNITS_PER_SHARD", 5)

    count_shuffles = run("kit_status")

    assert count_shuffles("tag_number") == 1
    assert count_shuffles("kit_serial_number", "component_lot_number") == 0


def test_shelf_lookup_does_not_duplicate_kits_per_component(run):
    count_shuffles = run("kit_status_all_sites")

    assert count_shuffles("kit_serial_number", "component_product_id") == 0
    assert count_shuffles("kit_serial_number", "required_quantity") == 1


def test_component_detail_skips_tiling_for_unskewed_components(run):
    count_shuffles = run("component_detail")

    assert count_shuffles("_left_block") == 0
    assert count_shuffles("kit_health", "tags") == 1


def test_publishing_snapshot_shuffles_status_rows_once(run):
    assert run("publish_status_snapshot")("potential_action_on_kit") == 1


def test_status_stream_shuffles_tags_once_at_startup_and_once_per_batch(run):
    assert run("stream_status_snapshot")("tag_number") == 2


@pytest.mark.parametrize(("few_ids", "moves"), [(100_000, 2), (0, 3)])
def test_status_stream_shuffles_only_potentially_affected_stock_rows(
    run, monkeypatch, few_ids, moves
):
    """Rows are shuffled for lookup and for comparison. A Bloom filter adds a shuffle to separate false positives."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", few_ids)
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", few_ids)

    assert run("stream_status_snapshot")("id", "lot_id") == moves


def test_reconciled_lines_are_shuffled_once_after_tag_join(run):
    assert run("reconciled_lines")("line_count", "tag_number") == 1


@pytest.mark.parametrize("name", ["reconciled_lines", "component_detail"])
def test_contents_stay_in_shard_until_joined_to_bom_lines(run, name):
    count_shuffles = run(name)

    assert count_shuffles("kit_serial_number", "component_qty_in_kit") == 1
    assert count_shuffles("kit_serial_number", "tag_rows") == 0


@pytest.mark.parametrize("name", ["reconciled_lines", "component_detail"])
def test_bundle_overflow_preserves_all_tags_and_packs(run, monkeypatch, name):
    monkeypatch.setattr(status_job, "CONTENTS_PER_BUNDLE", 1)
    monkeypatch.setattr(status_job, "PACKS_PER_BUNDLE", 1)

    assert run(name)("_right_kit_serial_number", "component_qty_in_kit") > 1
