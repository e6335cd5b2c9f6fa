import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kitwright.distributed.joins import tiled_join
from kitwright.operators import co_shortage
from kitwright.operators.audits import find_mistyped_numbers
from kitwright.operators.co_shortage import find_co_shortage_pairs
from kitwright.operators.similarity import identify_unlabelled_kits, find_similar_boms
from kitwright.queries.audits import mistyped_kit_numbers
from kitwright.sources.inputs import InputFolder
from tests.support import (
    to_multiset,
    make_content,
    run_reference_query,
    make_df,
    make_kit,
    make_warehouse,
    make_watchlist,
)

SEAL = -1


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_boms_match_brute_force_comparison(scattered, threshold):
    rng = random.Random(1)
    base_boms = [rng.sample(range(60), size) for size in (1, 3, 4, 5, 8, 9, 10, 14, 25)]

    def make_bom_variant(extra_count):
        return {
            SEAL,
            *[c for c in rng.choice(base_boms) if rng.random() < 0.9],
            *rng.sample(range(200), extra_count),
        }

    boms = {
        product: make_bom_variant(extra_count=product % 2) for product in range(150)
    }
    expected = [
        (a, b, len(boms[a] & boms[b]), len(boms[a] & boms[b]) / len(boms[a] | boms[b]))
        for a, b in combinations(boms, 2)
        if Fraction(len(boms[a] & boms[b]), len(boms[a] | boms[b])) >= threshold
    ]
    bom_lines_df = make_df(
        scattered,
        "product_component",
        [(product, c, 1) for product, bom in boms.items() for c in bom],
    )

    assert to_multiset(find_similar_boms(bom_lines_df, threshold)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("common_from", [1, 4])
def test_best_bom_match_is_independent_of_common_component_threshold(
    spark, odd_dir, common_from
):
    matches_df = identify_unlabelled_kits(InputFolder(spark, odd_dir), common_from)

    assert to_multiset(matches_df) == to_multiset(
        run_reference_query(odd_dir, "identify_unlabelled_kits")
    )


def test_component_shared_by_all_boms_does_not_cause_join_explosion(spark):
    """Joining 40,000 BOMs or kits on the shared seal component would produce over a billion rows."""
    size = 40_000
    warehouse = make_warehouse(
        spark,
        product_component=[
            (product, component, 1)
            for product in range(size)
            for component in (SEAL, product // 2)
        ],
        stock=[
            row
            for n in range(size)
            for row in (
                make_kit(n),
                make_content(size + n, n, SEAL),
                make_content(2 * size + n, n, n),
            )
        ],
    )

    assert find_similar_boms(warehouse.product_component).count() == size // 2
    assert to_multiset(identify_unlabelled_kits(warehouse)) == to_multiset(
        [(n, 2 * n, 1.0) if n < size // 2 else (n, 0, 1 / 3) for n in range(size)]
    )


def test_counts_two_large_kits_without_enumerating_their_shortage_pairs(spark):
    """Kits 0 and 1 are each missing 40,000 components, and every other kit is missing two of those."""
    size, large_product_id = 40_000, -5
    small_product_ids = range(2, size // 2)
    bom_lines = [(large_product_id, c, 1) for c in [SEAL, *range(size)]] + [
        (p, c, 1) for p in small_product_ids for c in (SEAL, 2 * p, 2 * p + 1)
    ]
    kits = [
        make_kit(0, product_id=large_product_id),
        make_kit(1, product_id=large_product_id),
        *[make_kit(p, product_id=p) for p in small_product_ids],
    ]
    seals = [make_content(size + row["id"], row["id"], SEAL) for row in kits]

    pairs_df = find_co_shortage_pairs(
        make_warehouse(spark, product_component=bom_lines, stock=kits + seals)
    )

    assert to_multiset(pairs_df) == to_multiset(
        [(2 * p, 2 * p + 1, 3, 3, 3, len(kits) / 3) for p in small_product_ids]
    )


def test_shortage_pairs_are_distributed_across_tasks_with_more_than_two_large_kits(
    spark, monkeypatch
):
    size, join_results = 900, []
    monkeypatch.setattr(
        co_shortage,
        "tiled_join",
        lambda *args: join_results.append(tiled_join(*args)) or join_results[0],
    )
    stock = [
        row
        for kit_id in range(5)
        for row in (
            make_kit(kit_id, product_id=1),
            make_content(10 + kit_id, kit_id, SEAL),
        )
    ]
    warehouse = make_warehouse(
        spark, product_component=[(1, c, 1) for c in [SEAL, *range(size)]], stock=stock
    )

    pairs_df = find_co_shortage_pairs(warehouse)

    assert to_multiset(pairs_df.groupBy("kits_both").count()) == to_multiset(
        [(5, size * (size - 1) // 2)]
    )
    partition_sizes = [
        count
        for _, count in join_results[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_identical_bom_pairs_are_distributed_across_tasks(scattered):
    bom_count = 3000
    bom_lines_df = make_df(
        scattered,
        "product_component",
        [(product, SEAL, 1) for product in range(bom_count)],
    )

    partition_sizes = [
        row["count"]
        for row in find_similar_boms(bom_lines_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]

    assert sum(partition_sizes) == bom_count * (bom_count - 1) // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_suggests_product_numbers_within_one_edit(spark):
    catalogue = [
        "KE-80471-538",
        "KE-80471-538",
        "KF-12345-678",
        "KF-12345-679",
        "KÖ-1",
        None,
    ]
    expected = {
        "KE-80471-538X": ("KE-80471-538", 1, 1),
        "KE-8047-538": ("KE-80471-538", 1, 1),
        "KE-8O471-538": ("KE-80471-538", 1, 1),
        "KE-84071-538": ("KE-80471-538", 1, 1),
        "kf 12345.679": ("KF-12345-679", 1, 0),
        "KF-12345-67": ("KF-12345-678", 2, 1),
        "ÖK-1": ("KÖ-1", 1, 1),
        "KE-84701-538": (None, 0, None),
        "KE-80471-5": (None, 0, None),
        "": (None, 0, None),
    }
    watchlist = make_watchlist(
        spark, ("KÖ-1", 1), *[(product_number, 1) for product_number in expected]
    )

    suggestions_df = find_mistyped_numbers(
        make_warehouse(spark, product=list(enumerate(catalogue))), watchlist
    )

    assert to_multiset(suggestions_df) == to_multiset(
        [(product_number, 1, *result) for product_number, result in expected.items()]
    )


def test_suggests_catalogue_number_for_extra_trailing_character_in_large_sample(
    spark, data_root
):
    catalogue = {
        row[0]
        for row in InputFolder(spark, f"{data_root}/sf0.1")
        .product.select("product_number")
        .collect()
    }

    rows = mistyped_kit_numbers(spark, f"{data_root}/sf0.1").collect()

    suffixed_rows = [
        row
        for row in rows
        if row.kit_product_number[:-1] in catalogue and row.typos != 0
    ]
    assert len(suffixed_rows) >= 49
    assert [row.suggestion for row in suffixed_rows] == [
        row.kit_product_number[:-1] for row in suffixed_rows
    ]
