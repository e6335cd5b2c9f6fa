"""Test that executors read text manifests of any size or name, matching a whole-file read's lines and validation results."""

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F
from kitwright.sources import hidden_files, texts
from kitwright.sources.files import HadoopPath
from kitwright.sources.inputs import read_documents, read_manifests
from tests.support import to_multiset, get_final_plan


def file_basename():
    return F.substring_index("file_name", "/", -1)


@pytest.fixture(scope="module")
def small_blocks(spark):
    """Return a session that reads files in 997-byte splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    session.conf.set("spark.sql.files.maxPartitionNum", "12")
    return session


def test_line_numbers_are_preserved_across_split_boundaries(
    small_blocks, tmp_path, monkeypatch
):
    rng, materialized_dfs = random.Random(1), []
    # A CRLF straddles the first split boundary, and one line spans several splits.
    body = (
        "x" * 996
        + "\r\n"
        + "é" * 2000
        + "".join(rng.choices(["\r", "\n", "\r\n", "a", "箱"], k=15_000))
    )
    for name in ("plain.txt", "_hidden.txt"):
        (tmp_path / name).write_bytes(body.encode("utf-8-sig"))
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(body.encode()))
    original_materialize = texts.materialize
    monkeypatch.setattr(
        texts,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[0],
    )

    lines_df = texts.read_numbered_lines(
        small_blocks, HadoopPath(small_blocks, str(tmp_path)), hidden_block_bytes=997
    )

    expected = [
        (file.name, *line)
        for file in tmp_path.iterdir()
        for line in enumerate(body.splitlines(), start=1)
    ]
    assert to_multiset(
        lines_df.select(file_basename(), "line_no", "line")
    ) == to_multiset(expected)
    task_counts = dict(
        materialized_dfs[0]
        .groupBy(file_basename())
        .agg(F.count_distinct("_metadata.file_name"))
        .collect()
    )
    assert task_counts["plain.txt"] > 1 and task_counts["_hidden.txt"] > 1


def test_hidden_files_are_read_lazily_and_not_embedded_in_plan(spark, tmp_path):
    files = [tmp_path / f"_manifest-{i}" for i in range(40)]
    for file in files:
        file.write_text("when the plan was made")
    documents_df = read_documents(spark, str(tmp_path), "manifest_file")
    for file in files:
        file.write_text(file.name)

    assert to_multiset(documents_df.select(file_basename(), "body")) == to_multiset(
        (file.name, file.name) for file in files
    )
    assert not re.search("_manifest-|LocalTableScan", get_final_plan(documents_df))


def test_marker_files_and_hidden_folders_do_not_start_python_workers(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    for name in ("_SUCCESS", "a.txt"):
        (tmp_path / name).write_text("text")

    assert "Arrow" not in get_final_plan(
        read_documents(spark, str(tmp_path), "manifest_file")
    )


def test_raises_when_executors_cannot_open_hidden_file(spark, tmp_path, monkeypatch):
    (tmp_path / "_manifest").write_text("K   serials 1")
    monkeypatch.setattr(hidden_files, "tasks_can_open", lambda _: False)

    with pytest.raises(OSError, match="_manifest"):
        read_manifests(spark, str(tmp_path))
