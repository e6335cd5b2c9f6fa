import json

import pytest

from kitwright.operators.registry import (
    audit_consistency,
    parse_documents,
    parse_registry_pairs,
    find_unreadable_documents,
)
from kitwright.operators.watchlist import deduplicate_watchlist
from tests.support import to_multiset, generate_corrupted_texts, get_final_plan, make_df

# Synthetic documents, including the corrupt ones. Maps each body to its expected entries or error code.
DOCUMENTS = {
    ' {"data": {"B": [2, 1, 2], "A": []}}\n': {"A": [], "B": [2, 1, 2]},
    '{"data": {}}': {},
    '{"data": {"K\\u00d6 ": [1], "": [-9223372036854775808]}}': {
        "KÖ ": [1],
        "": [-(2**63)],
    },
    '{"data": {"K": [1], "L": [5], "\\u004b": [2]}}': {"K": [2], "L": [5]},
    '{"data": {"K": "overruled", "K": [2]}}': {"K": [2]},
    '{"data": {"A": {"x": 1, "x": 2}, "A": [1]}}': {"A": [1]},
    '{"data": {"a\\" \\u0022": [ -0 ,\n1 ]}}': {'a" "': [0, 1]},
    '{"data": {"K": [2]}, "data": "{}"}': "INVALID_DATA",
    '{"data": 1, "data": {"K": [2]}}': {"K": [2]},
    '{"kits": {"x": [1]}, "serials": "none", "data": {"K": [1]}}': {"K": [1]},
    '{"kits": {"x": 1, "x": 2}, "data": {"K": [1]}, "seal": "x"}': {"K": [1]},
    '{"data": {"K": [2]}, "data": 1}': "INVALID_DATA",
    '{"data": {"K": [1], "L": [1.0]}}': "INVALID_DATA",
    '{"data": {"K": [1e2]}}': "INVALID_DATA",
    '{"data": {"K": ["1"]}}': "INVALID_DATA",
    '{"data": {"K": [true]}}': "INVALID_DATA",
    '{"data": {"K": [1, null]}}': "INVALID_DATA",
    '{"data": {"K": [[1]]}}': "INVALID_DATA",
    '{"data": {"K": [9223372036854775808]}}': "INVALID_DATA",
    '{"data": {"K": null}}': "INVALID_DATA",
    '{"data": {"K": "[1]"}}': "INVALID_DATA",
    '{"data": "{\\"K\\": [1]}"}': "INVALID_DATA",
    '{"data": []}': "INVALID_DATA",
    '{"Data": {"K": [1]}}': "INVALID_DATA",
    '{"data": {"K": [1]}, "kits": ["K"': "INVALID_JSON",
    '{"data": {"K": [1]}} and more': "INVALID_JSON",
    '{"data": {"K": [1]}}]}': "INVALID_JSON",
    '{"data": {"K": [1]}}, {"data": {}}': "INVALID_JSON",
    '{"data": {"K": [01]}}': "INVALID_JSON",
    '{"data": {"K": [1,]}}': "INVALID_JSON",
    '{"data": {"K": [1]}, "other": NaN}': "INVALID_JSON",
    "{'data': {'K': [1]}}": "INVALID_JSON",
    '[{"data": {"K": [1]}}]': "INVALID_JSON",
    "null": "INVALID_JSON",
    "": "INVALID_JSON",
}


def make_registry_documents(spark, bodies):
    return make_df(spark, "watch_registry", [(body, body) for body in bodies])


@pytest.fixture(scope="module")
def readings(spark):
    documents_df = make_registry_documents(spark, DOCUMENTS)
    entries_by_file = {
        row.file_name: [
            (entry.kit_product_number, entry.serials) for entry in row.entries
        ]
        for row in parse_documents(documents_df).filter("fault IS NULL").collect()
    }
    return entries_by_file | {
        row.file_name: row.reason
        for row in find_unreadable_documents(documents_df).collect()
    }


@pytest.mark.parametrize("body", DOCUMENTS)
def test_document_is_fully_parsed_or_rejected(readings, body):
    expected = DOCUMENTS[body]

    assert readings[body] == (
        sorted(expected.items()) if isinstance(expected, dict) else expected
    )


def test_corrupted_document_parsing_matches_strict_parser(spark):
    valid_body = '{"kits": ["A"], "data": {"A": [1, 20], "B": [], "C": [922337203685477580]}, "serials": [1]}'
    bodies = generate_corrupted_texts(
        valid_body, [*'{}[],:"-09.e \n\t\\', "null", '"A": [7],', '"data": {},'], 4000
    )

    def parse_expected_entries(body):
        try:
            data = json.loads(body)["data"].items()
        except (ValueError, KeyError, TypeError, AttributeError):
            return []
        if all(
            type(serials) is list and all(type(n) is int and n < 2**63 for n in serials)
            for _, serials in data
        ):
            return [(body, product_number, serials) for product_number, serials in data]
        return []

    entries_df = (
        parse_documents(make_registry_documents(spark, bodies))
        .selectExpr("file_name", "inline(entries)")
        .drop("place")
    )

    assert to_multiset(entries_df) == to_multiset(
        row for body in bodies for row in parse_expected_entries(body)
    )


def test_accepts_deep_nesting_and_long_numbers_outside_data_field(spark):
    bodies = [
        f'{{"other": {value}, "data": {{"K": [1]}}}}'
        for value in ("[" * 1500 + "]" * 1500, "1" * 5000)
    ]

    assert to_multiset(
        parse_registry_pairs(make_registry_documents(spark, bodies))
    ) == to_multiset([("K", 1)] * 2)


@pytest.mark.parametrize("length", [9_999, 10_000, 30_000, 60_000])
def test_long_keys_do_not_affect_document_validity(spark, length):
    key = ('K"😀\\' * length)[:length]
    plain = json.dumps(key, ensure_ascii=False)
    escaped = json.dumps(key)
    filler = "K" * length
    # The corruption in these documents is synthetic.
    expected = {
        f'{{"data": {{{plain} : [1], "{filler}": [2]}}, "{filler}": {plain}}}': {
            key: [1],
            filler: [2],
        },
        f'{{"data": {{{plain}: [1], {escaped}: [2]}}}}': {key: [2]},
        f'{{"data": {{"{filler}": {plain}}}}}': "INVALID_DATA",
        f'{{"data": {{"{filler}": [1]}}, "kits": [': "INVALID_JSON",
        f'{{"data": {{"{filler}": [1], "{filler}': "INVALID_JSON",
        f'{{"data": {{"{filler}\\x": [1]}}}}': "INVALID_JSON",
        f'{{"data": {{"{filler}\n": [1]}}}}': "INVALID_JSON",
        f'{{"data": {{"{filler}" "{filler}": [1]}}}}': "INVALID_JSON",
    }

    parsed = parse_documents(make_registry_documents(spark, expected)).collect()

    actual = {
        row.file_name: row.fault
        or {entry.kit_product_number: entry.serials for entry in row.entries}
        for row in parsed
    }
    assert [actual[body] == result for body, result in expected.items()] == [
        True
    ] * len(expected)


def test_keeps_null_serial_only_for_products_without_serials(spark):
    bodies = [
        '{"data": {"A": [], "B": [], "C": [1, 1]}}',
        '{"data": {"A": [], "B": [1], "C": [1]}}',
    ]
    documents_df = make_registry_documents(spark, bodies)

    assert to_multiset(
        deduplicate_watchlist(parse_registry_pairs(documents_df))
    ) == to_multiset([("A", None), ("B", 1), ("C", 1)])


def test_audit_requires_exact_sorted_lists(spark):
    expected = {
        '{"data": {"b": [2, 10], "B": [2]}, "kits": ["B", "b"], "serials": [2, 10]}': (
            True,
            True,
            True,
            True,
        ),
        '{"data": {"😀": [], "\\uffee": []}, "kits": ["\\uffee", "😀"], "serials": []}': (
            True,
            True,
            True,
            True,
        ),
        '{"data": {"b": [2, 2], "B": [1]}, "kits": ["b", "B"], "serials": [2, 1]}': (
            True,
            False,
            False,
            False,
        ),
        '{"data": {"1": [1]}, "kits": [1], "serials": [1.0]}': (
            True,
            True,
            False,
            False,
        ),
        '{"data": {}, "kits": [null]}': (True, True, False, False),
        '{"kits": [], "serials": []}': (False, None, None, None),
    }

    assert {
        row[0]: tuple(row[1:])
        for row in audit_consistency(make_registry_documents(spark, expected)).collect()
    } == expected


def test_intermediate_parse_columns_are_pruned_after_use(spark):
    documents_df = make_registry_documents(spark, ['{"data": {"K": [1]}}'])

    plan_nodes = get_final_plan(parse_documents(documents_df)).splitlines()

    # One plan node produces the columns and one consumes them.
    assert sum("sealed#" in node or "marked#" in node for node in plan_nodes) == 2
