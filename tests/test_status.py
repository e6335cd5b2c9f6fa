"""Hand-computed test cases that catch bugs shared by the Spark implementation and the reference SQL."""

from collections import defaultdict
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone
from itertools import count

import pytest
from pyspark.sql import functions as F

from kitwright import Config
from kitwright.functions.rules import classify_health, recommend_action
from kitwright.operators.inventory import inbound_transfer_counts
from kitwright.operators.reports import REPORTED_ACTIONS, action_report
from kitwright.operators.status import Reconciliation
from kitwright.operators.validation import get_snapshot_rows
from kitwright.operators.watchlist import Scope, resolve_watchlist
from kitwright.schemas import STATUS_SNAPSHOT
from tests.support import (
    CONFIG,
    to_multiset,
    make_content,
    make_df,
    make_kit,
    make_pack,
    make_warehouse,
    make_watchlist,
)

MANUAL = "MANUEL_INVESTIGATION_REQUIRED"
NO_STOCK = "NO_STOCK_AVAILABLE"
NO_ACTION = "NO_ACTION_REQUIRED"
STOCK = "STOCK_AVAILABLE"
ASSEMBLY, RACK, OTHER_RACK = 1, 2, 3
BINS = [
    (ASSEMBLY, "New Kit Assembly", "0", "0", 370),
    (RACK, "A", "1", "1", 370),
    (OTHER_RACK, "A", "2", "1", 370),
]
AMPLE_STOCK = (("a", 5, RACK), ("b", 5, RACK))


@dataclass(frozen=True)
class KitScenario:
    """Test setup for a kit whose bill of materials defaults to one each of components a and b.

    ``holds`` has one component letter per piece in the kit, and ``tagged`` has one per RFID tag.
    """

    holds: str
    tagged: str | None = None
    bill: dict = field(default_factory=lambda: {"a": 1, "b": 1})
    shelf: tuple = ()
    bin_id: int = RACK
    transfers: int = 0
    hold: int | None = None


# Each case is (scenario, missing pieces, line count, health, actions). The snapshot's action is listed first.
CASES = {
    "whole": (KitScenario("ab"), 0, 2, "VALID", [NO_ACTION]),
    "exact pack": (
        KitScenario("a", shelf=(("b", 1, RACK),)),
        1,
        2,
        "INVALID",
        [STOCK, NO_STOCK],
    ),
    "larger pack": (
        KitScenario("a", shelf=(("b", 5, RACK),)),
        1,
        2,
        "INVALID",
        [NO_STOCK],
    ),
    "exact pack of the wrong part": (
        KitScenario("a", shelf=(("a", 1, RACK),)),
        1,
        2,
        "INVALID",
        [STOCK, NO_STOCK],
    ),
    "exact pack among others": (
        KitScenario("a", shelf=(("b", 1, RACK), ("b", 3, RACK), ("b", 9, RACK))),
        3,
        4,
        "INVALID",
        [STOCK, NO_STOCK],
    ),
    "only exact packs": (
        KitScenario("", shelf=(("a", 2, RACK), ("b", 2, RACK))),
        2,
        2,
        "EMPTY",
        [STOCK],
    ),
    "transfer coming": (
        KitScenario("a", transfers=1),
        1,
        2,
        "REPLENISHMENT",
        ["COMPLETE_REPLENISHMENTS"],
    ),
    "being built": (
        KitScenario("", bin_id=ASSEMBLY, transfers=1),
        2,
        2,
        "NEW_KIT_BUILD",
        ["COMPLETE_NEW_KIT_BUILD"],
    ),
    "waiting to be built": (
        KitScenario("", bin_id=ASSEMBLY),
        2,
        2,
        "AWAITING_STOCK",
        [NO_STOCK],
    ),
    "built": (
        KitScenario("ab", bin_id=ASSEMBLY, shelf=AMPLE_STOCK),
        0,
        2,
        "AWAITING_PUTAWAY",
        ["COMPLETE_PUTAWAY"],
    ),
    "built, shelves bare": (
        KitScenario("ab", bin_id=ASSEMBLY),
        0,
        2,
        "AWAITING_PUTAWAY",
        [NO_STOCK],
    ),
    "half built": (
        KitScenario("a", bin_id=ASSEMBLY, shelf=AMPLE_STOCK),
        1,
        2,
        "AWAITING_PUTAWAY",
        ["COMPLETE_PUTAWAY"],
    ),
    "built, more coming": (
        KitScenario("ab", bin_id=ASSEMBLY, transfers=1, shelf=AMPLE_STOCK),
        0,
        2,
        MANUAL,
        [MANUAL],
    ),
    "empty despite a transfer": (
        KitScenario("", transfers=1, shelf=AMPLE_STOCK),
        2,
        2,
        "EMPTY",
        ["EMPTY"],
    ),
    "empty and held": (
        KitScenario("", hold=1, shelf=AMPLE_STOCK),
        2,
        2,
        "EMPTY",
        ["CORPORATE_HOLD"],
    ),
    "hold without a name": (
        KitScenario("", hold=8, shelf=AMPLE_STOCK),
        2,
        2,
        "EMPTY",
        [None],
    ),
    "whole and held": (KitScenario("ab", hold=1), 0, 2, "VALID", [NO_ACTION]),
    "more pieces than lines": (
        KitScenario("", bill={"a": 3, "b": 1}),
        4,
        2,
        MANUAL,
        [NO_STOCK],
    ),
    "surplus hides a lack": (KitScenario("aa", tagged="a"), 0, 2, "VALID", [NO_ACTION]),
    "untagged piece": (KitScenario("ab", tagged="a"), 1, 2, "INVALID", [NO_STOCK]),
    "two packs repeat a line": (
        KitScenario("a", shelf=(("b", 5, RACK), ("b", 7, OTHER_RACK))),
        2,
        3,
        "INVALID",
        [NO_STOCK],
    ),
    "equal packs count once": (
        KitScenario("a", shelf=(("b", 5, RACK), ("b", 5, RACK))),
        1,
        2,
        "INVALID",
        [NO_STOCK],
    ),
    "two tags repeat a line": (
        KitScenario("aab", bill={"a": 3, "b": 1}),
        2,
        3,
        "INVALID",
        [NO_STOCK],
    ),
    "no bill": (KitScenario("", bill={}), None, 1, MANUAL, [NO_STOCK]),
}
UNKNOWN_COMPONENT = KitScenario("ab", bill={"a": 1, "b": 1, "z": 1})


def build_scenario_tables(scenarios):
    tables = defaultdict(list, storage_bin=BINS)
    ids = count(100)
    for kit_number, scenario in scenarios.items():
        kit_id = next(ids)
        part_ids = {letter: next(ids) for letter in "abz"}
        tables["product"] += [(kit_id, kit_number, None, None)] + [
            (part_ids[x], x, f"E{part_ids[x]}", None) for x in "ab"
        ]
        tables["product_serial"].append((kit_id, 1))
        tables["product_component"] += [
            (kit_id, part_ids[x], quantity) for x, quantity in scenario.bill.items()
        ]
        container = {"container_type": 1, "container_id": scenario.bin_id}
        tables["stock"] += [
            make_kit(
                kit_id,
                product_id=kit_id,
                serial_id=kit_id,
                hold_reason=scenario.hold,
                **container,
            ),
            *[
                make_content(
                    next(ids),
                    kit_id,
                    part_ids[x],
                    scenario.holds.count(x),
                    lot_id=part_ids[x],
                )
                for x in set(scenario.holds)
            ],
            *[
                make_pack(next(ids), bin_id, part_ids[x], quantity)
                for x, quantity, bin_id in scenario.shelf
            ],
        ]
        tables["rfid_tag"] += [
            (f"T{next(ids)}", part_ids[x], 2, kit_id)
            for x in scenario.tagged or scenario.holds
        ]
        tables["stock_transfer"] += [
            (next(ids), kit_id, kit_id, 1, 370, CONFIG.as_of, 0)
            for _ in range(scenario.transfers)
        ]
    return tables


@pytest.fixture(scope="module")
def outcome_of(spark):
    scenarios = {name: case[0] for name, case in CASES.items()} | {
        "unknown component": UNKNOWN_COMPONENT
    }
    reconciliation = Reconciliation(
        make_warehouse(spark, **build_scenario_tables(scenarios)), Scope(), CONFIG
    )
    status_df = reconciliation.status()
    results = [
        df.collect()
        for df in (reconciliation.health(), status_df, get_snapshot_rows(status_df))
    ]
    return lambda name: [
        [row for row in rows if row.kit_product_number == name] for rows in results
    ]


@pytest.mark.parametrize("name", CASES)
def test_scenario_has_expected_health_and_actions(outcome_of, name):
    _, pieces_missing, line_count, health, actions = CASES[name]
    health_rows, status_rows, snapshot_rows = outcome_of(name)

    assert [
        (row.pieces_missing, row.line_count, row.kit_health) for row in health_rows
    ] == [(pieces_missing, line_count, health)]
    assert to_multiset(
        [[row.potential_action_on_kit] for row in status_rows]
    ) == to_multiset([[action] for action in actions])
    assert [row.potential_action_on_kit for row in snapshot_rows] == actions[:1]


def test_unknown_component_produces_second_health_row(outcome_of):
    health_rows, _, snapshot_rows = outcome_of("unknown component")

    assert {(row.line_count, row.kit_health) for row in health_rows} == {
        (2, "INVALID"),
        (1, "EMPTY"),
    }
    assert [row.kit_health for row in snapshot_rows] == ["EMPTY"]


def test_classify_health_matches_decision_table(spark):
    # Keyed by missing pieces for a three-line kit. Columns: outside assembly, outside assembly with an
    # inbound transfer, in assembly, and in assembly with an inbound transfer.
    decision_table = {
        None: [MANUAL] * 4,
        -1: [MANUAL] * 4,
        0: ["VALID", "VALID", "AWAITING_PUTAWAY", MANUAL],
        2: ["INVALID", "REPLENISHMENT", "AWAITING_PUTAWAY", MANUAL],
        3: ["EMPTY", "EMPTY", "AWAITING_STOCK", "NEW_KIT_BUILD"],
        4: [MANUAL, "REPLENISHMENT", MANUAL, MANUAL],
    }
    cases = [
        (missing, i % 2, i > 1, health)
        for missing, row in decision_table.items()
        for i, health in enumerate(row)
    ]
    df = make_df(
        spark, "missing long, transfers long, assembly boolean, expected string", cases
    )

    health = classify_health(
        F.col("missing"), F.lit(3), F.col("transfers"), F.col("assembly")
    )

    assert to_multiset(df.withColumn("expected", health)) == to_multiset(cases)


def test_recommend_action_matches_decision_table(spark):
    # Keyed by health, with two pieces missing. Columns: no pack, a pack of two, and a pack of five.
    decision_table = {
        "NEW_KIT_BUILD": ["COMPLETE_NEW_KIT_BUILD", STOCK, "COMPLETE_NEW_KIT_BUILD"],
        "REPLENISHMENT": ["COMPLETE_REPLENISHMENTS", STOCK, "COMPLETE_REPLENISHMENTS"],
        "INVALID": [NO_STOCK, STOCK, NO_STOCK],
        "AWAITING_STOCK": [NO_STOCK, STOCK, NO_STOCK],
        "AWAITING_PUTAWAY": [NO_STOCK, STOCK, "COMPLETE_PUTAWAY"],
        "EMPTY": [NO_STOCK, STOCK, "EMPTY"],
        MANUAL: [NO_STOCK, STOCK, MANUAL],
    }
    hold_actions = [
        "EMPTY",
        "CORPORATE_HOLD",
        "AWAITING_QC_CHECK",
        "INVENTORY_STAGING",
        "MISSING_ITEMS",
        "PICK_SHORTAGE",
    ]
    hold_actions += ["CYCLE_COUNT_IN_PROGRESS", "NOT_FOUND_DURING_CYCLE_COUNT", None]
    cases = [
        (health, size, None, action)
        for health, row in decision_table.items()
        for size, action in zip([0, 2, 5], row)
    ]
    cases += [("EMPTY", 5, code, name) for code, name in enumerate(hold_actions)]
    df = make_df(spark, "health string, pack long, hold int, expected string", cases)

    action = recommend_action(F.col("health"), F.lit(2), F.col("pack"), F.col("hold"))

    assert to_multiset(df.withColumn("expected", action)) == to_multiset(cases)


@pytest.mark.parametrize(
    ("pairs", "with_status", "tracked"),
    [
        ([], set(), set()),
        ([("A", 1)], {1}, {1, 4}),
        ([("A", 1), ("B", 2), ("ZPB", 1)], {1, 2, 3}, {1, 2, 4, 5}),
        ([("A", None), ("X", 2)], {3}, set()),
    ],
)
def test_status_uses_number_serial_cross_product_but_tracking_uses_exact_pairs(
    spark, pairs, with_status, tracked
):
    kit_keys = [(1, 1, 370), (2, 2, 370), (1, 2, 370), (1, 1, 371), (3, 1, 370)]
    warehouse = make_warehouse(
        spark,
        product=[(1, "A"), (2, "B"), (3, "ZPB")],
        product_serial=[(1, 1), (2, 2)],
        stock=[
            make_kit(id, product_id=p, serial_id=s, location_id=site)
            for id, (p, s, site) in enumerate(kit_keys, 1)
        ],
    )
    watchlist = make_watchlist(spark, *pairs)

    status_df = Reconciliation(warehouse, Scope.of(watchlist), CONFIG).status()

    assert to_multiset(status_df.select("kit_stock_id", "kit_bin")) == to_multiset(
        [(id, "OTHER_BIN") for id in with_status]
    )
    assert {
        row.kit_stock_id for row in resolve_watchlist(warehouse, watchlist).collect()
    } == tracked


def test_counts_transfers_strictly_after_cutoff_at_configured_site(spark):
    config = replace(CONFIG, site=9, as_of=datetime(2024, 3, 31, 12))
    cutoff = datetime(2024, 3, 17, 12)
    timestamps = [
        cutoff,
        cutoff + timedelta(microseconds=1),
        datetime(2030, 1, 1),
        None,
    ]
    warehouse = make_warehouse(
        spark,
        product=[(1, "A")],
        product_serial=[(5, 1)],
        stock=[make_kit(1, product_id=1, serial_id=5, location_id=9)],
        stock_transfer=[
            (id, 1, 5, 13, 9, timestamp, 1) for id, timestamp in enumerate(timestamps)
        ],
    )

    assert to_multiset(inbound_transfer_counts(warehouse, config)) == to_multiset(
        [(9, 5, 2)]
    )


def test_finds_pack_matching_missing_quantity_for_small_and_large_sizes(spark):
    required_quantities = [1, 2, 61, 62, 63, 64, 65, 66, 126]
    pack_sizes = [1, 62, 63, 65, 500]
    warehouse = make_warehouse(
        spark,
        product=[(0, "seal", "E0"), *[(n, f"K{n}") for n in required_quantities]],
        product_component=[(n, 0, n) for n in required_quantities]
        + [(n, 999, -4 * n) for n in required_quantities],
        product_serial=[(1, 1)],
        storage_bin=BINS,
        stock=[make_kit(n, product_id=n, serial_id=1) for n in required_quantities]
        + [make_pack(1000 + n, RACK, 0, n) for n in pack_sizes],
    )

    status_df = Reconciliation(warehouse, Scope(), CONFIG).status()

    # The seal line is counted once per pack (5 * n) and the second line offsets it by -4 * n, leaving n missing.
    assert {
        row.kit_stock_id
        for row in status_df.collect()
        if row.potential_action_on_kit == STOCK
    } == {1, 62, 63, 65}


def make_kits_and_packs(spark, size):
    """Build a warehouse with ``size`` empty kits that each require a seal, and ``size`` distinct packs of seals."""
    return make_warehouse(
        spark,
        product=[(1, "K"), (2, "seal", "E2")],
        product_component=[(1, 2, 1)],
        product_serial=[(n, n) for n in range(size)],
        storage_bin=BINS,
        stock=[
            row
            for n in range(size)
            for row in (
                make_kit(n, product_id=1, serial_id=n),
                make_pack(size + n, RACK, 2, n + 9),
            )
        ],
    )


def test_status_avoids_join_explosion_between_kits_and_packs(spark):
    """Joining 30,000 kits to 30,000 distinct packs of their component would produce 900 million reconciled lines."""
    size = 30_000

    status_df = Reconciliation(
        make_kits_and_packs(spark, size), Scope(), CONFIG
    ).status()

    assert to_multiset(
        status_df.groupBy("potential_action_on_kit").count()
    ) == to_multiset([(STOCK, size), ("EMPTY", size)])


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    "drill_down", [Reconciliation.lines, Reconciliation.component_detail]
)
def test_skewed_component_lines_are_balanced_across_partitions(
    spark, drill_down, broadcast_threshold
):
    size, session = 2000, spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)

    lines_df = drill_down(
        Reconciliation(make_kits_and_packs(session, size), Scope(), CONFIG)
    )

    partition_sizes = [
        count for _, count in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size * size
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * size * size / 8


def test_high_fanout_line_joins_to_every_tag_and_pack(spark):
    """The first two kits are stock records for the same serial, so they share the 130 tags read in the second."""
    size = 130
    stock = [
        make_kit(1, product_id=1, serial_id=1),
        make_kit(2, product_id=1, serial_id=1),
        make_kit(3, product_id=1, serial_id=2),
    ]
    stock += [make_content(4, 2, 2, lot_id=1), make_content(5, 3, 2, lot_id=1)]
    warehouse = make_warehouse(
        spark,
        product=[(1, "K"), (2, "seal", "E2")],
        product_component=[(1, 2, 3)],
        product_serial=[(1, 1), (2, 2)],
        storage_bin=BINS,
        stock=stock + [make_pack(10 + n, RACK, 2, n + 1) for n in range(size)],
        rfid_tag=[(f"T{n}", 1, 2, 2) for n in range(size)] + [("lone", 1, 2, 3)],
    )

    lines_df = Reconciliation(warehouse, Scope(), CONFIG).lines()

    kit_tags = [
        (id, f"T{n}", 2 * size * size) for id in (1, 2) for n in range(size)
    ] + [(3, "lone", size)]
    expected = [
        (id, tag, line_count, 2 * line_count, n + 1)
        for id, tag, line_count in kit_tags
        for n in range(size)
    ]
    columns = [
        "kit_stock_id",
        "tag_number",
        "line_count",
        "pieces_missing",
        "component_qty_on_shelf",
    ]
    assert to_multiset(lines_df.select(columns)) == to_multiset(expected)


def test_config_rejects_timezone_aware_as_of():
    with pytest.raises(ValueError, match="time zone"):
        Config(as_of=datetime(2024, 1, 31, tzinfo=timezone.utc))


def test_report_total_is_null_unless_kit_has_all_ten_actions(spark):
    rows = [
        ("K", 10, STOCK),
        ("K", 9, STOCK),
        ("K", 9, STOCK),
        ("K", 3, NO_ACTION),
        ("K", 4, "MISSING_ITEMS"),
    ]
    rows += [
        ("ALL", serial, action) for serial, action in enumerate(REPORTED_ACTIONS)
    ] + [("NONE", 1, None)]
    columns = ["kit_product_number", "kit_serial_number", "potential_action_on_kit"]
    snapshot_df = make_df(
        spark, STATUS_SNAPSHOT.schema, [dict(zip(columns, row)) for row in rows]
    )

    report_df = action_report(snapshot_df).select(
        "kit_product_number",
        "total_count_or_serials",
        "stock_available",
        "count_of_stock_available",
        "empty",
    )

    assert to_multiset(report_df) == to_multiset(
        [
            ("K", None, "9, 10", 2, ""),
            ("ALL", 10, "0", 1, "7"),
            ("NONE", None, "", 0, ""),
        ]
    )
