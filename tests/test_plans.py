"""Check that predicate pushdown and column pruning reach the scans, even through joins."""

import re
from functools import partial
from unittest.mock import Mock

import pytest

from kitwright.distributed import bloom, joins
from kitwright.queries.catalog import QUERIES
from tests.support import to_multiset, run_reference_query, get_final_plan


@pytest.fixture(scope="module")
def plan_of(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return lambda name: get_final_plan(QUERIES[name](session, odd_dir))


def find_table_scans(plan, table):
    return re.findall(rf"FileScan parquet .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize(
    ("name", "table", "pushed", "unread"),
    [
        (
            "kit_instances",
            "stock",
            ["In(stock_type, [3,4])", "EqualTo(location_id,370)"],
            "lot_id",
        ),
        ("kit_instances", "product", [], "description"),
        (
            "shelf_stock",
            "stock",
            ["GreaterThan(quantity_available,0)", "EqualTo(location_id,370)"],
            "hold_note",
        ),
        ("shelf_stock", "storage_bin", ["EqualTo(location_id,370)"], None),
        (
            "tagged_kit_contents",
            "rfid_tag",
            ["EqualTo(last_known_container_type,2)"],
            None,
        ),
        (
            "inbound_transfer_counts",
            "stock_transfer",
            ["GreaterThan(created_date,2024-01-17T00:00)"],
            None,
        ),
        ("run_watchlist_query", "stock", ["In(stock_type, [3,4])"], "hold_note"),
        ("run_watchlist_query", "product", ["In(product_number, ["], "description"),
        ("run_watchlist_query", "product_serial", ["In(serial_number, ["], None),
        ("kit_shortages", "stock", ["(stock_type,"], "hold_note"),
    ],
)
def test_scans_are_filtered_and_pruned(plan_of, name, table, pushed, unread):
    scans = find_table_scans(plan_of(name), table)

    assert scans
    for scan in scans:
        filters, _, columns = scan.partition("PushedFilters")[2].partition("ReadSchema")
        assert [predicate for predicate in pushed if predicate not in filters] == []
        assert unread is None or unread not in columns


def test_top_components_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("top_missing_components")
    )


def test_status_is_unaffected_by_bloom_filter_false_positives(
    spark, odd_dir, monkeypatch
):
    bloom_filter_spy = Mock(side_effect=partial(bloom.possibly_matching, max_blocks=1))
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(joins, "possibly_matching", bloom_filter_spy)

    assert to_multiset(QUERIES["kit_status"](spark, odd_dir)) == to_multiset(
        run_reference_query(odd_dir, "kit_status")
    )
    filtered_columns = {call.args[1] for call in bloom_filter_spy.call_args_list}
    assert filtered_columns == {"container_id", "last_known_container_id"}
