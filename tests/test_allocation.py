import random
from collections import Counter, defaultdict

from kitwright.distributed.scratch import advance
from kitwright.operators import allocation
from kitwright.operators.allocation import allocate_whole_kits
from kitwright.sources.inputs import InputFolder
from tests.support import (
    to_multiset,
    run_reference_query,
    make_kit,
    make_pack,
    make_warehouse,
)


def assert_feasible_and_maximal(result, demand, supply):
    rows = result.collect()
    assert sorted(row.kit_stock_id for row in rows) == sorted(demand)
    assert all(row.missing_pieces == demand[row.kit_stock_id].total() for row in rows)
    assert {row.chosen for row in rows} == {True, False}
    allocated = sum((demand[row.kit_stock_id] for row in rows if row.chosen), Counter())
    assert allocated <= supply
    remaining = supply - allocated
    assert all(
        row.chosen
        or any(
            n > remaining[component]
            for component, n in demand[row.kit_stock_id].items()
        )
        for row in rows
    )


def test_allocation_on_edge_case_tables(spark, odd_dir):
    demand = defaultdict(Counter)
    for kit_id, component, _, site, _, _, _, missing, _ in run_reference_query(
        odd_dir, "site_shortages"
    ):
        demand[kit_id][site, component] = missing
    supply = Counter(
        {
            (site, component): pieces
            for site, component, _, pieces in run_reference_query(
                odd_dir, "shelf_supply"
            )
        }
    )

    assert_feasible_and_maximal(
        allocate_whole_kits(InputFolder(spark, odd_dir)), demand, supply
    )


def test_allocation_when_all_kits_compete_for_one_component(scattered):
    rng = random.Random(1)
    boms = {
        p: {0: 1, **{c: rng.randint(1, 3) for c in rng.sample(range(1, 9), 2)}}
        for p in range(40)
    }
    supply = {0: 150, **{component: rng.randint(20, 160) for component in range(1, 9)}}
    warehouse = make_warehouse(
        scattered,
        product_component=[
            (product, c, quantity)
            for product, bom in boms.items()
            for c, quantity in bom.items()
        ],
        storage_bin=[(1, "A", "1", "1", 370)],
        stock=[make_kit(id, product_id=id % 40) for id in range(400)]
        + [
            make_pack(1000 + component, 1, component, pieces)
            for component, pieces in supply.items()
        ],
    )
    demand = {id: Counter(boms[id % 40]) for id in range(400)}

    assert_feasible_and_maximal(allocate_whole_kits(warehouse), demand, Counter(supply))


def test_allocation_is_independent_of_partitioning(spark, scattered, odd_dir):
    expected, actual = [
        to_multiset(allocate_whole_kits(InputFolder(session, odd_dir)))
        for session in (spark, scattered)
    ]

    assert expected == actual


def test_unfillable_kits_do_not_delay_convergence(spark, monkeypatch):
    """Each of 200 products has 201 empty kits and enough of its own component for only one. All kits share one component."""
    products = range(1, 201)
    shared_component = 0
    iterations = []
    monkeypatch.setattr(
        allocation, "advance", lambda *dfs: iterations.append(1) or advance(*dfs)
    )
    demand = {
        1000 * product + n: Counter({shared_component: 1, product: product})
        for product in products
        for n in range(201)
    }
    supply = Counter(
        {shared_component: 200, **{product: product for product in products}}
    )
    warehouse = make_warehouse(
        spark,
        product_component=[
            line for p in products for line in [(-p, shared_component, 1), (-p, p, p)]
        ],
        storage_bin=[(1, "A", "1", "1", 370)],
        stock=[make_kit(id, product_id=-(id // 1000)) for id in demand]
        + [make_pack(c, 1, c, n) for c, n in supply.items()],
    )

    assert_feasible_and_maximal(allocate_whole_kits(warehouse), demand, supply)
    assert len(iterations) <= 2


def test_empty_warehouse_returns_no_rows(spark):
    assert allocate_whole_kits(make_warehouse(spark)).count() == 0
