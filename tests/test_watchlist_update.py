import json
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kitwright.operators.registry import build_registry_documents, parse_registry_pairs
from kitwright.plans.watchlist_update import (
    RejectedFilesError,
    UpdateStats,
    export_registry,
    get_rejected_files_table,
    update_registry,
)
from kitwright.sources.inputs import MissingInputError, read_documents
from kitwright.sources.registry_folder import RegistryFolder
from kitwright.sources.sheets import SortedCsvTable
from tests.support import to_multiset, make_df, make_watchlist


def make_seeded_registry(spark, folder, data):
    Path(folder, "seed.json").write_text(json.dumps({"data": data}, indent=4))
    return RegistryFolder(spark, f"{folder}/registry", seed=f"{folder}/*.json")


def read_registry_documents(registry):
    return [
        json.loads(path.read_bytes())
        for path in Path(registry.current_paths()[0]).glob("*.json")
    ]


def test_text_manifests_are_merged_into_json_registry(spark, tmp_path):
    registry = make_seeded_registry(spark, tmp_path, {"K-1": [10, 2], "K-0": []})
    # Both malformed files are synthetic test data.
    (tmp_path / "cut-off.json").write_text('{"data": {"K-8": [1]}')
    (tmp_path / "bad.txt").write_text("K-9   serials 1\nK-9 serials 2\n")
    (tmp_path / "good.txt").write_bytes(b"K-1   serials 9,010\r\nK-2   serials 2\r\n")
    manifests_df = read_documents(spark, f"{tmp_path}/*.txt", "manifest_file")
    expected = {
        "data": {"K-0": [], "K-1": [2, 9, 10], "K-2": [2]},
        "kits": ["K-0", "K-1", "K-2"],
        "serials": [2, 9, 10],
    }

    with pytest.raises(RejectedFilesError):
        update_registry(registry, manifests_df, strict=True)
    assert not registry.exists()

    assert update_registry(registry, manifests_df) == UpdateStats(3, 4, 3, 1, 1)
    assert read_registry_documents(registry) == [expected]
    rejected_df = (
        get_rejected_files_table(registry)
        .read()
        .withColumn("file_name", F.substring_index("file_name", "/", -1))
    )
    assert sorted(rejected_df.collect()) == [
        ("bad.txt", "manifest", "MALFORMED", 2),
        ("cut-off.json", "registry", "INVALID_JSON", None),
    ]

    update_registry(registry, manifests_df)
    assert read_registry_documents(registry) == [expected]


def test_document_with_long_key_is_skipped_only_when_truncated(spark, tmp_path):
    kit_number = "K" * 70_000
    registry = make_seeded_registry(spark, tmp_path, {kit_number: [1]})
    # The truncated JSON is synthetic test data.
    (tmp_path / "cut-off.json").write_text(json.dumps({"data": {kit_number: [2]}})[:-1])

    assert update_registry(
        registry, make_df(spark, "manifest_file", [])
    ) == UpdateStats(1, 1, 1, 0, 1)
    assert to_multiset(parse_registry_pairs(registry.read())) == to_multiset(
        [(kit_number, 1)]
    )


def test_kit_with_many_serials_is_split_across_documents(spark, tmp_path):
    registry = make_seeded_registry(
        spark, tmp_path, {"HOT": list(range(40_000)), "K": [1]}
    )

    update_registry(
        registry, make_df(spark, "manifest_file", []), pairs_per_document=5_000
    )

    assert (
        max(len(document["serials"]) for document in read_registry_documents(registry))
        < 12_000
    )
    assert to_multiset(parse_registry_pairs(registry.read())) == to_multiset(
        [("K", 1), *[("HOT", serial) for serial in range(40_000)]]
    )


def test_update_handles_document_with_over_ten_million_serials(spark, tmp_path):
    serials = range(2**32, 2**32 + 10_500_000)
    (tmp_path / "seed.json").write_text(
        f'{{"data": {{"HOT": [{",".join(map(str, serials))}], "K": [1]}}}}'
    )
    registry = RegistryFolder(
        spark, f"{tmp_path}/registry", seed=f"{tmp_path}/seed.json"
    )

    stats = update_registry(registry, make_df(spark, "manifest_file", []))

    assert stats == UpdateStats(2, len(serials) + 1, len(serials) + 1, 0, 0)
    assert (
        parse_registry_pairs(registry.read()).agg(F.sum("kit_serial_number")).first()[0]
        == sum(serials) + 1
    )


@pytest.mark.parametrize(
    ("path", "found"),
    [
        ("in", "a _b .c _d"),
        ("in/*.txt", "a _b .c"),
        ("i*/", "a _b .c _d"),
        ("in/_b.txt", "_b"),
    ],
)
def test_reads_hidden_files_but_skips_marker_files(spark, tmp_path, path, found):
    (tmp_path / "in/_temporary").mkdir(parents=True)
    for name in (
        "a.txt",
        "_b.txt",
        ".c.txt",
        "_d.log",
        "_SUCCESS",
        "_committed_1",
        ".e.txt.crc",
        "_temporary/f.txt",
    ):
        (tmp_path / "in" / name).write_text(name[:-4])

    rows = read_documents(spark, f"{tmp_path}/{path}", "manifest_file").collect()

    assert sorted(row.body for row in rows) == sorted(found.split())
    assert all(row.file_name[:-4].endswith(f"/in/{row.body}") for row in rows)


def test_failed_write_preserves_existing_registry(spark, tmp_path):
    registry = RegistryFolder(spark, str(tmp_path))
    registry.replace(build_registry_documents(make_watchlist(spark, ("K", 1)), 1))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "map('L', array(if(id = 3, raise_error('disk full'), id))) AS data"
    )

    with pytest.raises(Exception, match="disk full"):
        registry.replace(failing_df)

    assert to_multiset(parse_registry_pairs(registry.read())) == to_multiset([("K", 1)])


def test_missing_registry_writes_no_output(spark, tmp_path):
    registry = RegistryFolder(
        spark, f"{tmp_path}/registry", seed=f"{tmp_path}/absent.json"
    )

    with pytest.raises(MissingInputError):
        update_registry(registry, make_df(spark, "manifest_file", []))

    assert list(tmp_path.iterdir()) == []


EDGE_CASE_KIT_NUMBERS = [
    "",
    " ",
    " K ",
    '"',
    'a,"b"',
    "a\\",
    "\\N",
    "a\r\nb",
    "a\rb",
    "#1",
    "null",
    "﻿K",
    "a\0b",
    "😀",
]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text(), st.lists(st.integers(-(2**63), 2**63 - 1), max_size=4), min_size=10
    )
)
@example(
    {
        kit_number: [10, 9] * (i % 2)
        for i, kit_number in enumerate(EDGE_CASE_KIT_NUMBERS)
    }
)
def test_watchlist_round_trips_through_registry_and_csv_export(
    spark, tmp_path_factory, data
):
    folder = tmp_path_factory.mktemp("export")
    registry = RegistryFolder(spark, f"{folder}/registry")
    pairs = [
        (kit_number, serial)
        for kit_number, serials in data.items()
        for serial in serials or [None]
    ]
    registry.replace(build_registry_documents(make_watchlist(spark, *pairs), 2))

    exported_df = export_registry(registry, SortedCsvTable(spark, f"{folder}/sheet"))

    assert to_multiset(exported_df) == to_multiset(
        [
            (kit_number, ", ".join(map(str, sorted(set(s)))))
            for kit_number, s in data.items()
        ]
    )
    assert (
        next(folder.glob("sheet/data/*/*.csv"))
        .read_text()
        .startswith('"KIT_NUMBER","SERIAL_NUMBERS"\n')
    )
