import json
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kitwright.queries import tables
from kitwright.queries.runner import main
from kitwright.schemas import BIGINT, schema_of
from kitwright.sources.folders import FolderTable
from kitwright.sources.inputs import InputFolder, MissingInputError
from kitwright.sources.stored_query import run_sql, run_sql_file
from tests.support import (
    to_multiset,
    get_final_plan,
    make_df,
    make_warehouse,
    write_rows,
)

# The SQL injection payload is synthetic test data.
KIT_NUMBERS = ["K-1", "KÖ-2", "x\\') OR true -- ${env:HOME} :numbers"]


def test_parameter_binding_prevents_sql_injection(spark):
    # The SQL injection payload is synthetic test data.
    payload = "x' OR '1' = '1"
    warehouse = make_warehouse(spark, product=[(1, "K-1"), (2, payload)])

    result_df = run_sql(
        spark,
        warehouse,
        "SELECT id AS found FROM product WHERE product_number = :n",
        {"n": payload},
    )

    assert (result_df.columns, to_multiset(result_df)) == (
        ["found"],
        to_multiset([(2,)]),
    )


@pytest.mark.parametrize("max_bound_values", [0, 1000])
@pytest.mark.parametrize("as_table", [False, True])
def test_list_parameter_follows_sql_semantics_when_bound_or_joined(
    spark, as_table, max_bound_values
):
    params = {
        "many": [*KIT_NUMBERS[1:] * 2, "a,b", "{}"],
        "one": KIT_NUMBERS[:1],
        "none": [],
        "unsure": ["K-1", None],
    }
    if as_table:
        params = {
            name: make_df(spark, "number string", zip(values))
            for name, values in params.items()
        }
    predicates = [
        "IN (:many)",
        "not in(/* it's */ :many -- )\n)",
        "IN :one",
        "IN (:none)",
        "NOT IN :none",
        "NOT IN :unsure",
    ]
    sql = " UNION ALL ".join(
        f"SELECT {n}, id FROM product WHERE product_number {predicate}"
        for n, predicate in enumerate(predicates)
    )
    warehouse = make_warehouse(spark, product=list(enumerate([*KIT_NUMBERS, None])))

    result_df = run_sql(spark, warehouse, sql, params, ["product"], max_bound_values)

    assert to_multiset(result_df) == to_multiset(
        [(0, 1), (0, 2), (1, 0), (2, 0), (4, 0), (4, 1), (4, 2), (4, 3)]
    )
    assert spark.catalog.listTables(pattern="many_*") == []


def test_list_parameters_are_expanded_only_for_in_predicates(spark):
    sql = r"""SELECT 'it\'s IN (:ids)' AS `IN (:ids)`, r'\', 1 IN (:ids), 2 IN (:two), size(:ids) -- IN (:unused)"""

    result_df = run_sql(
        spark,
        make_warehouse(spark),
        sql,
        {"ids": [1, 5], "two": 2, "unused": spark.range(1)},
        [],
    )

    assert (result_df.columns[0], to_multiset(result_df)) == (
        "IN (:ids)",
        to_multiset([("it's IN (:ids)", "\\", True, True, 2)]),
    )


def test_large_list_parameter_is_not_truncated(spark):
    sql = "SELECT count(*) FROM range(300000) WHERE id IN (:ids)"

    assert (
        run_sql(
            spark, make_warehouse(spark), sql, {"ids": range(0, 400_000, 2)}, []
        ).first()[0]
        == 150_000
    )


def test_large_not_in_list_uses_anti_join_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = make_warehouse(
        session,
        stock=[{"id": id, "lot_id": lot} for id, lot in enumerate([7, 5000, None])],
    )
    sql = "SELECT id FROM stock s WHERE s.`lot_id` NOT IN (:lots)"

    result_df = run_sql(session, warehouse, sql, {"lots": range(2000)}, ["stock"])

    assert to_multiset(result_df) == to_multiset([(1,)])
    assert "LeftAnti" in get_final_plan(
        result_df
    ) and "Broadcast" not in get_final_plan(result_df)


@pytest.mark.parametrize("lots", [[1, 2], [1, None]])
@pytest.mark.parametrize(
    "text",
    [
        "SELECT id, (lot_id NOT IN (:lots)) FROM stock",
        "SELECT id FROM stock WHERE NOT (lot_id NOT IN :lots) OR id = 2",
        "SELECT id FROM stock WHERE id = 0 OR lot_id NOT IN (:lots)",
        "SELECT id FROM stock WHERE id > 0 AND 4 - lot_id NOT IN (:lots)",
        "SELECT id FROM stock WHERE NOT lot_id IN (:lots)",
        "SELECT max(id) FROM stock GROUP BY lot_id HAVING count(*) > 0 AND lot_id NOT IN (:lots)",
        "SELECT a.id, b.id FROM stock a LEFT JOIN stock b ON a.id = b.id AND b.lot_id NOT IN (:lots)",
    ],
)
def test_bound_and_joined_not_in_are_equivalent_in_any_clause(spark, text, lots):
    warehouse = make_warehouse(
        spark,
        stock=[{"id": id, "lot_id": lot} for id, lot in enumerate([1, 2, 3, None])],
    )

    joined_df, bound_df = (
        run_sql(spark, warehouse, text, {"lots": lots}, ["stock"], bind_limit)
        for bind_limit in (0, 1000)
    )

    assert to_multiset(joined_df) == to_multiset(bound_df)


def test_transfer_query_pushes_down_both_in_filters(spark, odd_dir):
    session = spark.newSession()
    path = Path(tables.__file__).with_name(tables.TRANSFERS_FILE)
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")

    plan = get_final_plan(
        run_sql_file(
            session,
            InputFolder(session, odd_dir),
            str(path),
            tables.OPEN_INBOUND_PARAMS,
        )
    )

    assert re.search(
        r"PushedFilters: .*In\(transfer_type, \[1,13\]\), In\(status, \[0,1\]\)", plan
    )


@pytest.fixture
def submit(spark, tmp_path):
    write_rows(tmp_path / "product.parquet", "product", list(enumerate(KIT_NUMBERS)))
    sql = "-- Für Planer\nSELECT id AS Found\nFROM product\nWHERE product_number IN (:numbers);\n"
    (tmp_path / "query.sql").write_text(sql, encoding="utf-8-sig")

    def run(file="query.sql", **parameters):
        options = [
            f"--data={tmp_path}",
            f"--store={tmp_path}/store",
            f"--parameters={json.dumps(parameters)}",
        ]
        main(["run_query_file", f"--sql-file={tmp_path}/{file}", *options])
        return to_multiset(
            FolderTable(
                spark, f"{tmp_path}/store/query_result", schema_of(Found=BIGINT)
            ).read()
        )

    return run


def test_query_file_accepts_any_list_length_and_overwrites_previous_result(submit):
    assert submit(numbers=KIT_NUMBERS[1:] * 600) == to_multiset([(1,), (2,)])
    assert submit(numbers=["K-1"]) == to_multiset([(0,)])
    assert submit(numbers=[]) == to_multiset([])


def test_missing_file_or_parameter_writes_no_output(submit, tmp_path):
    with pytest.raises(MissingInputError):
        submit("absent.sql", numbers=[])
    with pytest.raises(AnalysisException, match="numbers"):
        submit(other=1)

    assert not (tmp_path / "store").exists()
