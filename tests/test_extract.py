"""Tests for the warehouse extract: partitioning by site and diffing two extracts."""

import re

import pytest
from pyspark.sql import functions as F

from kitwright.operators.changes import merge_latest_changes
from kitwright.plans.extract import store_stock_differences
from tests.support import to_multiset, make_df, make_kit


def test_merging_diff_into_old_extract_reproduces_new_extract(spark, tmp_path):
    unchanged = [{"id": 1}, make_kit(2, hold_note="a")]
    old = make_df(
        spark,
        "stock",
        [
            *unchanged,
            {"id": 3},
            {"id": 4, "lot_id": 5},
            {"id": 5, "hold_note": "a"},
            {"id": 6},
        ],
    )
    changed = [
        {"id": 3, "hold_reason": 0, "hold_note": ""},
        {"id": 4, "serial_id": 5},
        {"id": 5, "hold_note": "A"},
    ]
    new = make_df(spark, "stock", [*unchanged, *changed, {"id": 7}])

    differences = store_stock_differences(old, new, str(tmp_path))

    assert to_multiset(
        differences.select("stock_id", "op", "changed_columns")
    ) == to_multiset(
        [
            (3, "U", ["hold_reason", "hold_note"]),
            (4, "U", ["serial_id", "lot_id"]),
            (5, "U", ["hold_note"]),
            (6, "D", []),
            (7, "I", []),
        ]
    )
    assert to_multiset(merge_latest_changes(old, differences)) == to_multiset(new)
    assert (
        store_stock_differences(
            new, new.withColumn("remark", F.lit(1)), str(tmp_path)
        ).collect()
        == []
    )
