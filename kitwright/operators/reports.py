"""Reports on the status snapshot."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.distributed.joins import skew_join
from kitwright.functions.labels import format_serials, collect_sorted_set
from kitwright.functions.rules import VALID
from kitwright.operators.watchlist import KIT_NUMBER_COLUMN, PAIR_KEY, KIT_SERIAL_COLUMN

# The actions that have a column in the action report, in column order.
REPORTED_ACTIONS = (
    "STOCK_AVAILABLE",
    "COMPLETE_NEW_KIT_BUILD",
    "NO_STOCK_AVAILABLE",
    "PICK_SHORTAGE",
    "COMPLETE_REPLENISHMENTS",
    "COMPLETE_PUTAWAY",
    "MANUEL_INVESTIGATION_REQUIRED",
    "EMPTY",
    "CORPORATE_HOLD",
    "NO_ACTION_REQUIRED",
)
ALL = "ALL"


def action_report(snapshot: DataFrame) -> DataFrame:
    """List and count the serials that need each reported action, per kit number.

    ``total_count_or_serials`` is the sum of the ten counts, but is null unless all ten are positive.
    """
    action = F.col("potential_action_on_kit")
    action_columns = [name.lower() for name in REPORTED_ACTIONS]
    serials_by_action = snapshot.groupBy(KIT_NUMBER_COLUMN).agg(
        *[
            collect_sorted_set(
                F.when(action == name.upper(), F.col(KIT_SERIAL_COLUMN))
            ).alias(name)
            for name in action_columns
        ]
    )
    total = reduce(
        operator.add, [F.nullifzero(F.size(name)) for name in action_columns]
    )
    columns = [F.col(KIT_NUMBER_COLUMN), total.alias("total_count_or_serials")]
    for name in action_columns:
        columns += [
            format_serials(F.col(name)).alias(name),
            F.size(name).alias(f"count_of_{name}"),
        ]
    return serials_by_action.select(columns)


def build_action_report_lines(snapshot: DataFrame) -> DataFrame:
    """Return one row per kit number, reported action and serial, with the serial count per kit number and action."""
    key = [KIT_NUMBER_COLUMN, "potential_action_on_kit"]
    lines = (
        snapshot.filter(F.col(key[1]).isin(*REPORTED_ACTIONS))
        .select(*key, KIT_SERIAL_COLUMN)
        .distinct()
    )
    return skew_join(
        lines, lines.groupBy(key).agg(F.count("*").alias("count_of_serials")), key
    )


def get_finished_pairs(snapshot: DataFrame) -> DataFrame:
    """Return the (kit number, serial) pairs in the snapshot whose rows are all valid."""
    is_valid = F.col("kit_health").eqNullSafe(VALID)
    return (
        snapshot.groupBy(PAIR_KEY)
        .agg(F.bool_and(is_valid).alias("finished"))
        .filter("finished")
        .select(PAIR_KEY)
    )


def compute_health_action_totals(snapshot: DataFrame) -> DataFrame:
    """Count kits by health and action, with subtotals under ``ALL``. Includes actions that the action report omits."""
    action = F.coalesce("potential_action_on_kit", F.lit(codes.UNNAMED_HOLD)).alias(
        "action"
    )
    totals = (
        snapshot.groupBy("kit_health", action, KIT_NUMBER_COLUMN)
        .count()
        .cube("kit_health", "action")
        .agg(
            F.sum("count").alias("kits"),
            F.count_distinct(KIT_NUMBER_COLUMN).alias("kit_numbers"),
        )
        .fillna(ALL, ["kit_health", "action"])
    )
    # With only eight states and sixteen actions, the totals can safely be collected into one row with the grand total.
    return (
        totals.agg(
            F.max("kits").alias("all_kits"),
            F.collect_list(F.struct("*")).alias("totals"),
        )
        .select("all_kits", F.inline("totals"))
        .select(*totals.columns, (F.col("kits") / F.col("all_kits")).alias("share"))
    )


def diff_status_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Return the kits that were added or removed between snapshots, or whose health, action or bin changed."""
    diff_columns = {
        "health": "kit_health",
        "action": "potential_action_on_kit",
        "bin": "kit_bin",
    }

    def select_state(snapshot: DataFrame, alias: str) -> DataFrame:
        return snapshot.select(
            "kit_stock_id", F.struct(*diff_columns.values()).alias(alias)
        )

    change_type = (
        F.when(F.isnull("old"), "ADDED")
        .when(F.isnull("new"), "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        select_state(old_snapshot, "old")
        .join(select_state(new_snapshot, "new"), "kit_stock_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "kit_stock_id",
            change_type.alias("change"),
            *[
                F.col(s)[column].alias(f"{s}_{name}")
                for name, column in diff_columns.items()
                for s in ("old", "new")
            ],
        )
    )
