import math
import random
import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

import pyarrow.parquet
import pytest

from kitwright.llm.queries import read_table, assign_document_shards
from kitwright.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import preserves_input_columns, with_conflicting_columns
from tests.support import to_multiset, make_df

POINT_SCHEMA = "doc_id long, size long, x double, y double, kind string, day date"


def has_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    return to_multiset([(row.shard, row.slot) for row in rows]) == to_multiset(
        [(shard, slot) for shard in counts for slot in range(counts[shard])]
    )


def get_shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size or 1
    return sizes


def test_nodes_split_at_weighted_median_of_widest_dimension(scattered, tmp_path):
    # The root splits on x. Its left child is widest in y and splits on y; its right child barely varies in y.
    left = [
        (1, 30, 0.0, 90.0),
        (2, 10, 1.0, 0.0),
        (3, 10, 2.0, 10.0),
        (4, 10, 0.5, 20.0),
    ]
    right = [(5, 15, 50.0, 41.0), (6, 30, 99.0, 40.0), (7, 15, 10.0, 42.0)]
    points_df = with_conflicting_columns(
        make_df(scattered, POINT_SCHEMA, left + right), "shard", "slot"
    )

    sharded_df = assign_shards(points_df, ["x", "y"], "size", target_bytes=30)
    write_shards(sharded_df, f"{tmp_path}/out")

    tables = [
        pyarrow.parquet.ParquetFile(path).read()
        for path in sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ]
    assert [table["doc_id"].to_pylist() for table in tables] == [
        [2, 3, 4],
        [1],
        [5, 7],
        [6],
    ]
    assert preserves_input_columns(sharded_df.collect())


def test_oversized_group_is_not_split_and_ties_and_edge_cases_are_balanced(scattered):
    rows = [(7, 10, 1.0, 1.0, "huge", date(2024, 1, 1))] * 300 + [
        (None, None, None, None, None, None)
    ] * 5
    rows += [
        (id, 10, [math.nan, math.inf, None, 2.0][id % 4], 1.0, f"pair {id // 2}", None)
        for id in range(200)
    ]

    result = assign_shards(
        make_df(scattered, POINT_SCHEMA, rows),
        ["x", "y", "day"],
        "size",
        shards=5,
        group="kind",
    ).collect()

    assert len(result) == len(rows) and has_contiguous_slots(result)
    assert len({(row.kind, row.shard) for row in result if row.kind}) == 101
    assert sorted(get_shard_sizes(result).values()) == pytest.approx(
        [501, 501, 501, 501, 3000], abs=30
    )


def test_rows_with_identical_metadata_produce_balanced_shards(scattered):
    rows = [(7, 10, 1.0, 1.0, None, date(2024, 1, 1))] * 300 + [
        (id, 10, None, 1.0) for id in range(200)
    ]

    result = assign_shards(
        make_df(scattered, POINT_SCHEMA, rows),
        ["x", "y", "day"],
        "size",
        shards=2,
        group="kind",
    ).collect()

    assert has_contiguous_slots(result) and get_shard_sizes(result) == {
        0: 2500,
        1: 2500,
    }


def test_grouped_shards_match_reference_kd_tree(scattered):
    rng = random.Random(1)
    groups = [
        (rng.random(), rng.random() ** 3, rng.choice([1, 1, 2, 30]), n)
        for n in range(90)
    ]
    rows = [
        (100 * n + copy, 10, x, y, str(n))
        for x, y, copies, n in groups
        for copy in range(copies)
    ]

    def get_width(node, axis):
        return max(group[axis] for group in node) - min(group[axis] for group in node)

    def split(node, n_leaves):
        if n_leaves == 1:
            return [node]
        axis = max(
            (0, 1), key=lambda axis: get_width(node, axis) / get_width(groups, axis)
        )
        node = sorted(node, key=lambda group: group[axis])
        end_offsets = list(accumulate(group[2] for group in node))
        split_index = sum(
            (end - group[2] / 2) / end_offsets[-1] < n_leaves // 2 / n_leaves
            for end, group in zip(end_offsets, node)
        )
        return split(node[:split_index], n_leaves // 2) + split(
            node[split_index:], n_leaves - n_leaves // 2
        )

    result = assign_shards(
        make_df(scattered, POINT_SCHEMA, rows),
        ["x", "y"],
        "size",
        shards=7,
        group="kind",
    ).collect()

    expected = {
        (str(group[3]), shard)
        for shard, leaf in enumerate(split(groups, 7))
        for group in leaf
    }
    assert {(row.kind, row.shard) for row in result} == expected


def test_sample_data_gets_sixteen_balanced_shards_with_duplicates_colocated(
    spark, data_root
):
    input_dir = str(data_root / "sf0.01")
    texts = {
        row.doc_id: row.text.encode() for row in read_table(spark, input_dir).collect()
    }

    rows = assign_document_shards(spark, input_dir).collect()

    expected = [
        (id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for id, text in texts.items()
    ]
    assert to_multiset([(*row[:4], row.grown_shard) for row in rows]) == to_multiset(
        expected
    )
    assert has_contiguous_slots(rows) and sorted(get_shard_sizes(rows)) == list(
        range(16)
    )
    assert list(get_shard_sizes(rows).values()) == pytest.approx(
        [get_shard_sizes(rows).total() / 16] * 16, rel=0.1
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_edge_case_documents_are_all_assigned_slots(spark, corpus, corpus_dir):
    rows = assign_document_shards(spark, corpus_dir).collect()

    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(id, len((text or "").encode()) + 1) for id, text, *_ in corpus]
    )
    assert has_contiguous_slots(rows) and set(get_shard_sizes(rows)) <= set(range(16))


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            make_df(spark, POINT_SCHEMA, []), ["x"], "size", shards=2
        ).collect()
        == []
    )


@pytest.mark.parametrize("goal", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}])
def test_requires_exactly_one_positive_sizing_option(spark, goal):
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, POINT_SCHEMA, []), ["x"], "size", **goal)
