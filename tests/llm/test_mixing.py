import random
from collections import Counter

import pytest

from kitwright.llm.mixing import RakingConfig, TargetShares, TemperedShares, calibrate
from kitwright.llm.queries import sample_mixture
from kitwright.llm.tokens import Vocabulary, encode
from tests.llm.corpus import (
    documents,
    preserves_input_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset

UNIFORM_MIX = {"source": TemperedShares(0), "lang": TemperedShares(0)}


def sum_by_column(rows, column, value_fn):
    sums = Counter()
    for row in rows:
        sums[row[column]] += value_fn(row)
    return dict(sums)


def test_raking_two_by_two_table_matches_known_solution(spark):
    # Raking preserves the odds ratio of 4, so uniform marginals of 135 tokens give cells of 90, 45, 45 and 90.
    cells = [
        (1, "", "en", "a", 400),
        (2, "", "de", "a", 100),
        (3, "", "en", "b", 200),
        (4, "", "de", "b", 200),
    ]
    docs = with_conflicting_columns(documents(spark, cells), "probability", "selected")

    rows = calibrate(docs, UNIFORM_MIX, "n_chars", 0.3).orderBy("doc_id").collect()

    assert [row.probability for row in rows] == pytest.approx(
        [90 / 400, 45 / 100, 45 / 200, 90 / 200], rel=1e-5
    )
    assert preserves_input_columns(rows)


def test_sample_meets_target_marginals_with_saturated_cells(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "spam", None], [10, 3, 2, 1], k=20_000)
    rows = [
        (id, "", rng.choice(["en", "en", "de"]), source, rng.randint(1, 99))
        for id, source in enumerate(sources)
    ]
    targets = {
        "source": TargetShares({"web": 5, "books": 4, None: 1, "absent": 7}),
        "lang": TemperedShares(0),
    }

    result = calibrate(documents(spark, rows), targets, "n_chars", 0.4).collect()

    budget = 0.4 * sum(row.n_chars for row in result)
    assert max(row.probability for row in result) == 1
    shares = {
        "source": {"web": 0.5, "books": 0.4, None: 0.1, "spam": 0},
        "lang": {"en": 0.5, "de": 0.5},
    }
    for column, expected in shares.items():
        assert sum_by_column(
            result, column, lambda row: row.n_chars * row.probability / budget
        ) == pytest.approx(expected, rel=1e-4)
        assert sum_by_column(
            result, column, lambda row: row.n_chars * row.selected / budget
        ) == pytest.approx(expected, rel=0.06)


@pytest.mark.parametrize("max_local_cells", [0, 100], ids=["by joins", "in memory"])
def test_local_and_distributed_raking_converge_to_reference(
    spark, caplog, max_local_cells
):
    sizes = {
        ("en", "a"): 900,
        (None, "a"): 400,
        ("en", None): 270,
        (None, None): 100,
        ("en", "b"): 45,
        (None, "b"): 25,
    }
    weights = dict.fromkeys(sizes, 0.1)
    for axis in [0, 1] * 100:
        marginals = sum_by_column(
            sizes, axis, lambda cell: sizes[cell] * min(weights[cell], 1)
        )
        weights = {
            cell: weight * 174 / len(marginals) / marginals[cell[axis]]
            for cell, weight in weights.items()
        }
    docs = documents(
        spark, [(id, "", *cell, size) for id, (cell, size) in enumerate(sizes.items())]
    )

    rows = calibrate(
        docs,
        UNIFORM_MIX,
        "n_chars",
        0.1,
        raking=RakingConfig(1e-3, max_local_cells=max_local_cells),
    ).collect()

    expected = {cell: min(weight, 1) for cell, weight in weights.items()}
    assert {(row.lang, row.source): row.probability for row in rows} == pytest.approx(
        expected, rel=2e-3
    )
    assert all(row.on_target for row in rows) and "misses" not in caplog.text


def test_unconverged_raking_warns_and_matches_across_local_and_distributed_modes(
    spark, caplog
):
    cells = [
        (1, "", "en", "a", 900),
        (2, "", None, "a", 50),
        (3, "", "en", None, 70),
        (4, "", None, None, 20),
    ]
    docs = documents(spark, [*cells, (5, "", "en", "unwanted", 9)])
    targets = {**UNIFORM_MIX, "source": TargetShares({"a": 1, None: 1})}

    local_df = calibrate(
        docs, targets, "n_chars", 0.2, raking=RakingConfig(max_sweeps=3)
    )
    distributed_df = calibrate(
        docs.repartition(3),
        targets,
        "n_chars",
        0.2,
        raking=RakingConfig(max_sweeps=3, max_local_cells=0),
    )

    assert to_multiset(distributed_df) == to_multiset(local_df)
    rows = distributed_df.collect()
    targets_met = [
        all(
            row[f"{column}_reached"] == pytest.approx(row[f"{column}_goal"])
            for column in UNIFORM_MIX
        )
        for row in rows
    ]
    assert [row.on_target for row in rows] == targets_met and not all(targets_met)
    assert caplog.text.count("misses goals for source") == 2


def test_conflicting_targets_report_target_and_actual_shares(spark, caplog):
    docs = documents(
        spark, [(id, "", "en" if id else "de", f"site-{id}", 100) for id in range(10)]
    )

    rows = (
        calibrate(docs, dict.fromkeys(UNIFORM_MIX, TemperedShares(0.7)), "n_chars", 0.5)
        .orderBy("doc_id")
        .collect()
    )

    german_share = 1 / (1 + 9**0.7)
    shares = [
        rows[0][f"{column}_{suffix}"]
        for column in UNIFORM_MIX
        for suffix in ("goal", "reached")
    ]
    assert shares == pytest.approx([0.1, german_share, german_share, german_share])
    assert (
        not any(row.on_target for row in rows)
        and "misses goals for source;" in caplog.text
    )


def test_undersized_stratum_is_fully_sampled_and_shortfall_is_redistributed(spark):
    docs = documents(
        spark,
        [
            (1, "", "en", "a", 990),
            (2, "", "en", "b", 10),
            (3, "", "en", "c", -5),
            (4, "", "en"),
        ],
    )

    rows = (
        calibrate(docs, {"source": TemperedShares(0)}, "n_chars", 0.5)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.probability for row in rows] == pytest.approx([490 / 990, 1, 0, 0])


def test_production_mix_samples_half_the_tokens_with_tempered_shares(spark, data_root):
    rows = sample_mixture(spark, str(data_root / "sf0.01")).collect()

    budget = sum(row.n_tokens for row in rows) / 2
    for column in ("source", "lang", "topic"):
        available_tokens = sum_by_column(rows, column, lambda row: row.n_tokens)
        sampled_tokens = sum_by_column(
            rows, column, lambda row: row.n_tokens * row.probability
        )
        scale = max(
            sampled_tokens[value] / available_tokens[value] ** 0.7
            for value in available_tokens
        )
        assert sampled_tokens == pytest.approx(
            {value: min(n, scale * n**0.7) for value, n in available_tokens.items()},
            rel=1e-4,
        )
        assert sum(sampled_tokens.values()) == pytest.approx(budget, rel=1e-4)
        assert {
            row[column]: row[f"{column}_reached"] * budget for row in rows
        } == pytest.approx(sampled_tokens)
    assert (
        all(row.on_target for row in rows)
        and max(sum_by_column(rows, "topic", lambda _: 1).values()) < len(rows) / 3
    )


def test_edge_case_rows_get_valid_probabilities(spark, corpus, corpus_dir):
    rows = sample_mixture(spark, corpus_dir).collect()

    token_counts_df = encode(documents(spark, corpus), Vocabulary.load()).selectExpr(
        "doc_id", "size(token_ids)"
    )
    assert to_multiset([(row.doc_id, row.n_tokens) for row in rows]) == to_multiset(
        token_counts_df
    )
    assert all(0 <= row.probability <= 1 and row.selected is not None for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert calibrate(documents(spark, []), UNIFORM_MIX, "n_chars", 0.5).collect() == []
