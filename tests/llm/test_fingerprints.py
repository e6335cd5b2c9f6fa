import re

import pytest
import xxhash
from pyspark.sql import functions as F

from kitwright.llm.fingerprints import (
    NUM_CELLS,
    compare_versions,
    fingerprint,
    subtract_fingerprints,
)
from tests.llm.corpus import preserves_input_columns, with_conflicting_columns
from tests.support import get_final_plan, make_df

VERSION_PAIR_SCHEMA = "old string, new string"


def make_paragraphs(*numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def hash_lines(text):
    lines = set((text or "").split("\n")) - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), "big", signed=True)
        for line in lines
    }


def reference_changes(old, new):
    return sorted(hash_lines(old) - hash_lines(new)), sorted(
        hash_lines(new) - hash_lines(old)
    )


def test_recovers_diffs_of_any_size(spark):
    pairs = [
        (
            make_paragraphs(*range(n * 100, n * 100 + 60)),
            make_paragraphs(*range(n * 101, n * 102 + 60)),
        )
        for n in range(70)
    ]
    pairs += [
        (None, None),
        (None, ""),
        ("a", None),
        ("a\n\nb\na", "b\na"),
        ("a", "b"),
        ("a", "b"),
        ("x" * 10**6, "x"),
    ]
    pairs += [
        (make_paragraphs(*range(30_000)), make_paragraphs(*range(20_000, 40_000)))
    ]
    diffs = compare_versions(
        with_conflicting_columns(
            make_df(spark, VERSION_PAIR_SCHEMA, pairs), "likeness"
        ),
        "old",
        "new",
    )

    rows = diffs.collect()

    assert [(row.removed, row.added) for row in rows] == [
        reference_changes(*pair) for pair in pairs
    ]
    hash_pairs = [(hash_lines(old), hash_lines(new)) for old, new in pairs]
    assert [row.likeness for row in rows] == pytest.approx(
        [len(a & b) / len(a | b) if a | b else 1 for a, b in hash_pairs]
    )
    assert [row.old_fingerprint == row.new_fingerprint for row in rows] == [
        a == b for a, b in hash_pairs
    ]
    assert preserves_input_columns(rows, "removed")


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (make_paragraphs(*range(5000)), make_paragraphs(*range(num_removed, 5000)))
        for num_removed in (1, 100, 1000)
    ]

    small, medium, large = compare_versions(
        make_df(spark, VERSION_PAIR_SCHEMA, pairs), "old", "new"
    ).collect()

    assert small.cells == NUM_CELLS < medium.cells < large.cells < 10 * 1000
    assert len(small.old_fingerprint.split(",")) == NUM_CELLS


def test_recovers_small_diffs_from_stored_fingerprints(spark):
    pairs = [
        (make_paragraphs(*range(300)), make_paragraphs(*range(1, 302))),
        ("", "a"),
        ("", ""),
        (make_paragraphs(*range(300)), ""),
    ]
    stored = (
        make_df(spark, VERSION_PAIR_SCHEMA, pairs)
        .select(*map(fingerprint, map(F.col, ["old", "new"])))
        .collect()
    )

    fingerprints = make_df(
        spark, VERSION_PAIR_SCHEMA, [*map(tuple, stored), (None, stored[0][0])]
    )
    rows = fingerprints.select(
        subtract_fingerprints(F.col("old"), F.col("new"))
    ).collect()

    assert [row[0] and tuple(row[0]) for row in rows] == [
        *(reference_changes(*pair) for pair in pairs[:3]),
        None,
        None,
    ]


def test_plan_has_no_python_udf_or_shuffle(spark):
    texts = spark.range(3).select(
        F.col("id").cast("string").alias("old"), F.lit("1").alias("new")
    )

    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_final_plan(compare_versions(texts, "old", "new")),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_versions(
            make_df(spark, VERSION_PAIR_SCHEMA, []), "old", "new"
        ).collect()
        == []
    )
