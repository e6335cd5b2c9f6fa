"""Delivery quality metrics and stock movements derived from the feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import semi_join, skew_join
from kitwright.distributed.scratch import materialize
from kitwright.distributed.sequences import Sequences
from kitwright.functions.predicates import at_site, has_pieces
from kitwright.functions.times import seconds_between
from kitwright.operators.changes import is_upsert

LATENESS_BANDS = {
    "IN_ORDER": timedelta(),
    "MINUTE": timedelta(minutes=1),
    "HOUR": timedelta(hours=1),
    "DAY": timedelta(days=1),
}
_LEDGER_KEY = ["location_id", "product_id"]


def compute_lateness_profile(deliveries: DataFrame) -> DataFrame:
    """Compute the record count, duplicate deliveries and maximum lateness per feed and lateness band.

    Expects ``feed``, ``id`` and ``time`` columns. Ids increase in arrival order, so a record's lateness is
    how far its event time lags behind the maximum event time up to its id.
    """
    records = deliveries.groupBy("feed", "id").agg(
        F.min("time").alias("time"), F.count("*").alias("deliveries")
    )
    event_time = F.col("time")
    max_event_time = F.col("newest")
    bands = [
        F.when(max_event_time - event_time <= F.lit(limit), name)
        for name, limit in LATENESS_BANDS.items()
    ]
    return (
        Sequences.of(records, ["feed"], ["id"])
        .scan(maxima={"newest": event_time})
        .rows.groupBy("feed", F.coalesce(*bands, F.lit("LONGER")).alias("band"))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("deliveries") - 1).alias("repeated_deliveries"),
            F.max(seconds_between(event_time, max_event_time)).alias(
                "max_late_seconds"
            ),
        )
    )


def build_movement_ledger(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Return opening, inbound, outbound and closing quantities per site, product and date with stock movement.

    Each change is compared with the previous state of its stock row, so moves within a site are not counted.
    """
    initial_states = stock.select(
        F.col("id").alias("stock_id"), _stock_position(F.lit(True))
    )
    changed_states = changes.select(
        "stock_id", "changed_at", "change_id", _stock_position(is_upsert())
    ).distinct()
    states = semi_join(initial_states, changes, "stock_id").unionByName(
        changed_states, allowMissingColumns=True
    )
    current = F.col("held")
    previous = F.col("before")
    quantity = F.col("quantity")
    transitions = (
        Sequences.of(states, ["stock_id"], ["changed_at", "change_id"])
        .scan(previous={"before": current})
        .rows
    )

    is_same_key = current.dropFields("quantity") == previous.dropFields("quantity")
    movements = F.when(
        is_same_key,
        F.array(
            current.withField("quantity", current["quantity"] - previous["quantity"])
        ),
    ).otherwise(F.array(current, previous.withField("quantity", -previous["quantity"])))
    daily_movements = materialize(
        transitions.filter(F.isnotnull("change_id"))
        .select(
            F.col("changed_at").cast("date").alias("movement_date"), F.inline(movements)
        )
        .filter(quantity != 0)
        .groupBy(*_LEDGER_KEY, "movement_date")
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("quantity_in"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("quantity_out"),
        )
    )
    net_change = F.col("quantity_in") - F.col("quantity_out")
    running_totals = (
        Sequences.of(daily_movements, _LEDGER_KEY, ["movement_date"])
        .scan(totals={"moved": net_change})
        .rows
    )
    initial_balances = (
        initial_states.select("held.*")
        .filter(quantity > 0)
        .groupBy(_LEDGER_KEY)
        .agg(F.sum(quantity).alias("initial"))
    )
    closing_balance = F.zeroifnull("initial") + F.col("moved")
    return skew_join(running_totals, initial_balances, _LEDGER_KEY, "left").select(
        *_LEDGER_KEY,
        "movement_date",
        (closing_balance - net_change).alias("opening_quantity"),
        "quantity_in",
        "quantity_out",
        closing_balance.alias("closing_quantity"),
    )


def _stock_position(row_exists: Column) -> Column:
    """Return a stock row's (site, product, quantity) struct, with quantity 0 if it is excluded from the ledger."""
    is_counted = row_exists & at_site() & has_pieces() & F.isnotnull("product_id")
    return F.struct(
        *_LEDGER_KEY,
        F.when(is_counted, F.col("quantity_available")).otherwise(0).alias("quantity"),
    ).alias("held")
