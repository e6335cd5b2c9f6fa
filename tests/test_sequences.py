import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kitwright.distributed.sequences import Sequences, allocate_fifo, collapse_runs
from tests.support import to_multiset, make_df


def generate_skewed_rows(seed, values):
    """Generate (key, time, value) rows, most of which have key 5."""
    rng = random.Random(seed)
    return [
        (rng.choice([5, 5, rng.randrange(10)]), time, rng.choice(values))
        for time in range(600)
    ]


def group_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), lambda row: row[0])]


@pytest.mark.parametrize(
    "values", [[-1, 0, 2, None], [None] * 200 + [7]], ids=["dense", "nearly-all-null"]
)
def test_scan_matches_sequential_scan_per_key(scattered, values):
    rows = generate_skewed_rows(1, values)
    expected = []
    for sequence in group_by_key(rows):
        running_total = 0
        previous = None
        running_max = None
        for key, time, value in sequence:
            running_total += value or 0
            running_max = max({running_max, value} - {None}, default=None)
            expected.append((key, time, running_total, previous, running_max))
            previous = previous if value is None else value

    sequences = Sequences.of(
        make_df(scattered, "key int, time int, value int", rows), ["key"], ["time"]
    )
    value = F.col("value")
    scanned = sequences.scan(
        totals={"total": value}, previous={"previous": value}, maxima={"highest": value}
    )

    assert to_multiset(
        scanned.rows.select("key", "time", "total", "previous", "highest")
    ) == to_multiset(expected)


def test_hot_key_is_split_into_balanced_slices(scattered):
    df = make_df(
        scattered, "key int, time int, value int", generate_skewed_rows(2, [1])
    )

    slice_sizes_df = (
        Sequences.of(df, ["key"], ["time"]).sliced.groupBy("key", "_slice").count()
    )

    assert df.filter("key = 5").count() > 400
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize(
    "states",
    [["a", "a", "b", None], ["a"] * 300 + [None]],
    ids=["short", "longer-than-a-slice"],
)
def test_collapse_runs_groups_consecutive_states(scattered, states):
    rows = generate_skewed_rows(3, states)
    expected = []
    for sequence in group_by_key(rows):
        groups = [
            (state, [row[1] for row in group])
            for state, group in groupby(sequence, lambda row: row[2])
        ]
        end_times = [times[0] for _, times in groups[1:]] + [None]
        non_null_runs = [
            (state, times, end)
            for (state, times), end in zip(groups, end_times)
            if state is not None
        ]
        for run_no, (state, times, end) in enumerate(non_null_runs, start=1):
            expected.append(
                (sequence[0][0], run_no, state, times[0], times[-1], len(times), end)
            )

    runs_df = collapse_runs(
        make_df(scattered, "key int, time int, state string", rows),
        "key",
        ["time"],
        "state",
    )

    assert to_multiset(
        runs_df.select(
            "key", "run_no", "state", "first_at", "last_at", "row_count", "ended_at"
        )
    ) == to_multiset(expected)


def test_allocate_fifo_matches_unit_by_unit_allocation(scattered):
    demand = generate_skewed_rows(4, [1, 1, 2, 9]) + [(20, 0, 1)]
    supply = generate_skewed_rows(5, [1, 3, 40])[:120] + [(21, 0, 1)]

    def expand_to_units(rows, key):
        return [
            party
            for row_key, party, quantity in rows
            if row_key == key
            for _ in range(quantity)
        ]

    expected = Counter(
        (key, *pair)
        for key in range(22)
        for pair in zip(expand_to_units(demand, key), expand_to_units(supply, key))
    )
    schema = "key int, party int, quantity long"

    allocations_df = allocate_fifo(
        make_df(scattered, schema, demand), make_df(scattered, schema, supply), ["key"]
    )

    assert to_multiset(allocations_df) == to_multiset(
        [(*match, quantity) for match, quantity in expected.items()]
    )


def test_allocate_fifo_does_not_explode_quantities_into_units(spark):
    schema = "key int, party int, quantity long"
    demand_df = make_df(spark, schema, [(1, 1, 10**17), (1, 2, 5)])
    supply_df = make_df(spark, schema, [(1, 7, 10**17 + 1)])

    assert to_multiset(allocate_fifo(demand_df, supply_df, ["key"])) == to_multiset(
        [(1, 1, 7, 10**17), (1, 2, 7, 1)]
    )
