import random

import pytest

from kitwright.plans.extract import Extract
from kitwright.schemas import BIGINT, WAREHOUSE_SCHEMAS, schema_of
from kitwright.sources.files import HadoopPath
from kitwright.sources.folders import FolderTable, KeyedTable
from kitwright.sources.inputs import InputFolder, MissingInputError
from tests.support import to_multiset, run_reference_query, make_df, make_warehouse

SCHEMA = schema_of(key=BIGINT, value=BIGINT)


def test_replace_accepts_rows_derived_from_same_table(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, 1)]))
    old_snapshot = table.read()
    old_paths = table.current_paths()

    table.replace(table.read().selectExpr("key", "value + 1 AS value"))

    assert to_multiset(table.read()) == to_multiset([(1, 2)])
    assert to_multiset(old_snapshot) == to_multiset([(1, 1)])
    assert table.superseded_paths() == [
        *old_paths,
        f"{tmp_path}/_versions/000000000001.json",
    ]


def test_repeated_appends_are_compacted(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), SCHEMA)

    for key in range(18):
        table.append(make_df(spark, SCHEMA, [(key, 0)]))

    assert to_multiset(table.read()) == to_multiset([(key, 0) for key in range(18)])
    assert len(table.current_paths()) == 3


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), SCHEMA)

    with pytest.raises(FileExistsError):
        table.replace(
            make_df(spark, SCHEMA, [(1, 1)]),
            audit=lambda _: table.append(make_df(spark, SCHEMA, [(2, 2)])),
        )

    assert to_multiset(table.read()) == to_multiset([(2, 2)])


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_updates=2),
        {},
        random.Random(1),
    )
    for batch_id in range(7):
        deleted = rng.sample(range(8), 3)
        rows = {key: rng.choice([batch_id, None]) for key in rng.sample(range(8), 3)}
        expected = {
            key: value for key, value in expected.items() if key not in deleted
        } | rows

        table.upsert(
            make_df(spark, SCHEMA, rows.items()),
            make_df(spark, SCHEMA, zip(deleted)),
            batch_id,
        )
        table.upsert(make_df(spark, SCHEMA, [(99, 99)]), batch_id=batch_id)

        assert to_multiset(table.read()) == to_multiset(expected.items())
        assert len(table.current_paths()) <= 3


def test_point_lookup_reads_one_parquet_page_per_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(session, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        session.range(300_000).repartition(4).selectExpr("id AS key", "-id AS value")
    )
    keys = [7, 150_000, 299_999]

    actual = table.read(make_df(session, "key int", zip(keys)))

    assert to_multiset(actual) == to_multiset([(key, -key) for key in keys])
    scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(keys) <= scan.metrics().apply("numOutputRows").value() <= 256 * len(keys)


def test_small_updates_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_updates=2)
    table.upsert(spark.range(50_000).selectExpr("id AS key", "-id AS value"))
    [base] = table.current_paths()

    for value in (1, 2, 3):
        table.upsert(
            make_df(spark, SCHEMA, [(0, value)]),
            deleted=make_df(spark, "key long", [(value,)]),
        )

    assert table.current_paths()[:-1] == [base]
    assert to_multiset(table.read().filter("key < 5")) == to_multiset([(0, 3), (4, -4)])


def test_versions_are_listed_only_after_external_write(spark, tmp_path, monkeypatch):
    table, other_writer = [FolderTable(spark, str(tmp_path), SCHEMA) for _ in range(2)]
    table.create()
    with monkeypatch.context() as patch:
        patch.delattr(HadoopPath, "last_match")
        table.create()

    other_writer.create()

    assert table.latest().number == 3


def test_extract_matches_columns_case_insensitively_and_converts_empty_strings_to_null(
    spark, tmp_path
):
    lots = make_df(
        spark, "Lot_Number string, ID int", [("", 1), (" a\n", 2), (" a\n", 2)]
    )
    extract = Extract(spark, str(tmp_path))

    extract.land(make_warehouse(spark, product_lot=[(9, "older")]))
    extract.land(make_warehouse(spark).with_tables(product_lot=lots))

    assert to_multiset(extract.warehouse().product_lot) == to_multiset(
        [(1, None), (2, " a\n"), (2, " a\n")]
    )


def test_extract_writes_nothing_if_last_table_is_missing_a_column(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/source/stock_transfer.parquet")
    source = InputFolder(spark, f"{tmp_path}/source")
    valid_tables = {
        name: make_df(spark, name, [])
        for name in WAREHOUSE_SCHEMAS
        if name != "stock_transfer"
    }

    with pytest.raises(MissingInputError, match="to_kit_product_id"):
        Extract(spark, f"{tmp_path}/copy").land(source.with_tables(**valid_tables))
    with pytest.raises(MissingInputError, match="stock.parquet"):
        Extract(spark, f"{tmp_path}/copy").land(source)

    assert not (tmp_path / "copy").exists()


def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path):
    inputs = InputFolder(spark, odd_dir)
    extract = Extract(spark, str(tmp_path))
    changes = inputs.table("stock_change")
    reads = inputs.table("tag_read")
    extract.merge_stock_changes(changes, base=inputs)
    extract.merge_tag_reads(reads, base=inputs)

    assert to_multiset(extract.merge_stock_changes(changes)) == to_multiset(
        run_reference_query(odd_dir, "apply_stock_changes")
    )
    assert to_multiset(extract.merge_tag_reads(reads)) == to_multiset(
        run_reference_query(odd_dir, "apply_tag_reads")
    )
