"""Evaluate the models on held-out data and check for target leakage."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pandas
import pytest
from pyspark.sql import functions as F

from kitwright.models.cancellation import predict_cancellation_risk
from kitwright.models.classifier import fit_and_score
from kitwright.models.depletion import predict_depletion_risk
from kitwright.models.families import kit_families
from kitwright.models.forecast import forecast_inbound
from kitwright.queries import estimates
from kitwright.sources.inputs import InputFolder
from tests.support import (
    CONFIG,
    to_multiset,
    make_df,
    query_duckdb,
    make_kit,
    make_warehouse,
    write_tables,
)

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def area_under_curve(scores, labels):
    ranks = pandas.Series(scores).rank()
    positives = sum(labels)
    return (
        (ranks[list(labels)].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_predicts_cancellations_for_held_out_month(spark, data_dir):
    _, transfers = query_duckdb(
        data_dir,
        "SELECT id, status FROM stock_transfer WHERE created_date >= '2024-01-01'",
    )

    scores = dict(estimates.predict_transfer_cancellation(spark, data_dir).collect())

    assert sorted(scores) == sorted(transfer_id for transfer_id, _ in transfers)
    assert all(0 < score < 1 for score in scores.values())
    assert (
        area_under_curve(
            *zip(
                *[
                    (scores[transfer_id], status == 3)
                    for transfer_id, status in transfers
                    if status in (2, 3)
                ]
            )
        )
        >= 0.65
    )


def test_scored_transfer_status_does_not_leak_into_scores(spark, odd_dir):
    inputs = InputFolder(spark, odd_dir)
    all_cancelled_df = inputs.stock_transfer.withColumn(
        "status", F.expr("if(created_date >= '2024-01-01', 3, status)")
    )

    scores = dict(predict_cancellation_risk(inputs, NEW_YEAR).collect())

    assert len(set(scores.values())) > 1
    rescored_df = predict_cancellation_risk(
        inputs.with_tables(stock_transfer=all_cancelled_df), NEW_YEAR
    )
    assert dict(rescored_df.collect()) == pytest.approx(scores)


def test_predicts_depletion_for_held_out_kits(spark, data_dir):
    _, outcomes = query_duckdb(
        data_dir,
        """SELECT kit.id, count(*) FILTER (op = 'D' OR change.quantity_available < piece.quantity_available) > 0
           FROM stock AS kit
           JOIN stock AS piece ON piece.container_id = kit.id AND piece.container_type = 2 AND piece.stock_type = 2
           LEFT JOIN stock_change AS change ON change.stock_id = piece.id
           WHERE kit.stock_type IN (3, 4) AND kit.inventory_type = 3
           GROUP BY kit.id""",
    )

    ids, depleted, risks = zip(
        *estimates.predict_kit_depletion(spark, data_dir).collect()
    )

    assert to_multiset(zip(ids, depleted)) == to_multiset(outcomes)
    assert all(0 < risk < 1 for risk in risks)
    assert area_under_curve(risks, depleted) >= 0.65


def test_kit_label_does_not_leak_into_its_risk_score(spark, odd_dir):
    inputs = InputFolder(spark, odd_dir)
    changes_df = inputs.table("stock_change")
    before = (
        predict_depletion_risk(inputs, changes_df, CONFIG).where("depleted").first()
    )
    content_ids_df = inputs.stock.where(
        F.col("container_id") == before.kit_stock_id
    ).selectExpr("id AS stock_id")

    risks_df = predict_depletion_risk(
        inputs, changes_df.join(content_ids_df, "stock_id", "left_anti"), CONFIG
    )

    after = risks_df.where(F.col("kit_stock_id") == before.kit_stock_id).first()
    assert (after.depleted, after.risk) == (False, pytest.approx(before.risk))


def test_single_class_training_data_returns_smoothed_rate(spark):
    df = make_df(spark, "site int, lost boolean", [(1, False), (None, False)])

    assert to_multiset(
        fit_and_score(df, df, ["site"], "lost", "risk").select("risk")
    ) == to_multiset([(0.25,), (0.25,)])


def test_forecast_outperforms_site_mean_baseline(spark, data_dir):
    _, daily_counts = query_duckdb(
        data_dir,
        """SELECT location_id, created_date::DATE, count(*) FROM stock_transfer
           WHERE transfer_type IN (1, 13) AND location_id IS NOT NULL AND created_date >= '2023-08-02' GROUP BY ALL""",
    )
    counts = {(site, day): count for site, day, count in daily_counts}
    means = defaultdict(float)
    for (site, day), count in counts.items():
        if day < date(2024, 1, 17):
            means[site] += count / 168
    forecast_keys = [
        (site, date(2024, 1, day)) for site in means for day in range(17, 31)
    ]

    rows = estimates.forecast_inbound_transfers(spark, data_dir).collect()

    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(*key, counts.get(key, 0)) for key in forecast_keys]
    )
    error = sum(abs(row.actual - row.forecast) for row in rows)
    assert error <= 0.9 * sum(abs(row.actual - means[row.location_id]) for row in rows)


def test_forecast_extrapolates_trend_and_ignores_future_data(spark):
    # One, two and three transfers on consecutive Mondays, then fifty on the Monday being forecast.
    mondays = [
        NEW_YEAR + timedelta(weeks=week)
        for week, count in enumerate([1, 2, 3, 50])
        for _ in range(count)
    ]
    transfers_df = make_df(
        spark,
        "stock_transfer",
        [
            (transfer_id, 1, 1, 1, 370, day, 2)
            for transfer_id, day in enumerate(mondays)
        ],
    )

    forecast_df = forecast_inbound(
        transfers_df, date(2024, 1, 22), days=2, training_weeks=3
    )

    assert to_multiset(forecast_df) == to_multiset(
        [(370, date(2024, 1, 22), 50, 4.0), (370, date(2024, 1, 23), 0, 0.0)]
    )


def test_recovers_synthetic_families_despite_component_shared_by_all_kits(spark):
    rng, seal = random.Random(1), -1
    family_sizes = [1, 1, 2, 2, 3, 3, 5, 8, 13, 40]
    family_by_product = {
        family * 100 + member: family
        for family, size in enumerate(family_sizes)
        for member in range(size)
    }
    bom_lines = [
        (product, component, 1)
        for product, family in family_by_product.items()
        for component in [
            seal,
            10_000 + product,
            *rng.sample(range(family * 10, family * 10 + 7), 6),
        ]
    ]
    stock = [
        make_kit(product, product_id=product) for product in [*family_by_product, 5000]
    ] + [make_kit(6000)]

    families_df = kit_families(
        make_warehouse(spark, stock=stock, product_component=bom_lines)
    )

    expected = [
        (product, family * 100, family_sizes[family])
        for product, family in family_by_product.items()
    ]
    assert to_multiset(families_df) == to_multiset([*expected, (5000, 5000, 1)])


def test_families_match_brute_force_bom_clustering(spark):
    """Product 0 shares its three components with every other product but is similar to none of them."""
    rng = random.Random(2)
    common_components = {-1, -2, -3}
    boms = {0: common_components} | {
        product: common_components | set(rng.sample(range(400), 5))
        for product in range(1, 300)
    }
    family_by_product = {product: {product} for product in boms}
    for a, b in combinations(boms, 2):
        if 5 * len(boms[a] & boms[b]) >= 2 * len(boms[a] | boms[b]):
            merged = family_by_product[a] | family_by_product[b]
            family_by_product.update(dict.fromkeys(merged, merged))
    bom_lines = [
        (product, component, 1) for product, bom in boms.items() for component in bom
    ]

    families_df = kit_families(
        make_warehouse(
            spark,
            stock=[make_kit(p, product_id=p) for p in boms],
            product_component=bom_lines,
        )
    )

    assert family_by_product[0] == {0} and max(map(len, family_by_product.values())) > 2
    assert to_multiset(families_df) == to_multiset(
        [
            (product, min(family), len(family))
            for product, family in family_by_product.items()
        ]
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.predict_transfer_cancellation,
        estimates.predict_kit_depletion,
        estimates.forecast_inbound_transfers,
        estimates.cluster_kit_families,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).count() == 0
