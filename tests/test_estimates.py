from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil

import pytest

from kitwright.operators.sampling import draw_cycle_count_sample
from kitwright.queries import estimates
from tests.support import (
    to_multiset,
    query_duckdb,
    make_kit,
    make_warehouse,
    write_tables,
)


@pytest.fixture(scope="module", params=["large", "odd", "empty"])
def data_dir(request, data_root, odd_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {"large": str(data_root / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def assert_close(estimated, exact, keys):
    actual, expected = (
        {tuple(row[:keys]): row[keys:] for row in rows}
        for rows in (estimated.collect(), exact)
    )
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_site_variety_is_within_five_percent(spark, data_dir):
    _, exact = query_duckdb(
        data_dir,
        """SELECT if(location_id IS NULL, 'ALL', 'SITE'), location_id, count(*),
                  count(DISTINCT product_id), count(DISTINCT lot_id), count(DISTINCT serial_id)
           FROM stock WHERE location_type = 1 AND location_id IS NOT NULL
           GROUP BY ROLLUP (location_id) HAVING count(*) > 0""",
    )

    assert_close(estimates.approx_site_variety(spark, data_dir), exact, keys=3)


def test_tag_coverage_is_within_five_percent(spark, data_dir):
    _, exact = query_duckdb(
        data_dir,
        """SELECT day, count(DISTINCT tag_number),
                  (SELECT count(DISTINCT tag_number) FROM tag_read WHERE read_at::DATE <= day)
           FROM (SELECT read_at::DATE AS day, tag_number FROM tag_read WHERE tag_number IS NOT NULL)
           GROUP BY day""",
    )

    assert_close(estimates.approx_tag_coverage(spark, data_dir), exact, keys=1)


def test_age_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    _, exact = query_duckdb(
        data_dir,
        """SELECT location_id, list_sort(list((epoch_us(TIMESTAMP '2024-01-31') - epoch_us(created_date)) // 1000000))
           FROM stock_transfer
           WHERE transfer_type IN (1, 13) AND status IN (0, 1) AND location_id IS NOT NULL
             AND created_date <= TIMESTAMP '2024-01-31'
           GROUP BY location_id""",
    )

    actual = {
        row[0]: row[1:]
        for row in estimates.approx_transfer_age_quantiles(spark, data_dir).collect()
    }

    assert {site: row[0] for site, row in actual.items()} == {
        site: len(ages) for site, ages in exact
    }
    for site, ages in exact:
        for quantile, age in zip([0.5, 0.9, 0.99], actual[site][1:]):
            assert age in ages
            assert bisect_right(ages, age) >= (quantile - 0.005) * len(ages)
            assert bisect_left(ages, age) <= (quantile + 0.005) * len(ages)


def test_stratified_sample_meets_exact_quotas_regardless_of_partitioning(
    spark, scattered, odd
):
    strata = {
        row["id"]: (row["location_id"], (row["hold_reason"] or 0) > 0)
        for row in odd["stock"]
        if row["stock_type"] in (3, 4) and row["inventory_type"] == 3
        if row["location_type"] == 1 and row["location_id"] is not None
    }
    sizes = Counter(strata.values())
    quotas = {
        stratum: ceil(size / (5 if stratum[1] else 20))
        for stratum, size in sizes.items()
    }

    sample = draw_cycle_count_sample(
        make_warehouse(spark, stock=odd["stock"])
    ).collect()

    assert Counter(strata[id] for id in {row.kit_stock_id for row in sample}) == quotas
    for id, *stratum_fields in sample:
        assert stratum_fields == [
            *strata[id],
            sizes[strata[id]],
            sizes[strata[id]] / quotas[strata[id]],
        ]
    assert to_multiset(
        draw_cycle_count_sample(make_warehouse(scattered, stock=odd["stock"][::-1]))
    ) == to_multiset(sample)


def test_sample_is_uniform_over_ids_and_varies_with_seed(scattered):
    warehouse = make_warehouse(
        scattered, stock=[make_kit(id, hold_reason=1) for id in range(20_000)]
    )

    first, second = (
        {row[0] for row in draw_cycle_count_sample(warehouse, seed).collect()}
        for seed in (1, 2)
    )

    for bucket_fn in (lambda id: id // 2000, lambda id: id % 10):
        assert sorted(Counter(map(bucket_fn, first)).values()) == pytest.approx(
            [400] * 10, abs=70
        )
    assert len(first & second) == pytest.approx(800, abs=90)
