"""Per-key running totals and lagged values that never require a whole key to fit in one task.

A window partitioned by key sends all rows of a hot key to one task. Here the rows are first
range-partitioned by key and order into evenly sized slices, so a hot key spans many slices. Windows run
within each slice, and a carry-over table passes state to the next slice. That table has at most one row
per slice, so it is safe to broadcast. Slices are materialized so that retried tasks see the same
boundaries. The boundaries affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitwright.distributed.scratch import materialize_counted


@dataclass(frozen=True)
class Sequences:
    """Rows forming one ascending sequence per key. ``stored`` can be released once the rows have been read."""

    stored: DataFrame
    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Range-partition and materialize ``df``. Keys must be non-null, and ``order`` must be unique per key."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        stored_df, rows_after_first_slice = materialize_counted(
            partitioned_df, F.col("_slice") > 0
        )
        # Only the last key of a slice can continue into the next, and none can if there is a single slice.
        boundary_keys_df = (
            stored_df.filter(F.lit(rows_after_first_slice > 0))
            .groupBy("_slice")
            .agg(F.max(F.struct(*keys)).alias("last"))
            .selectExpr("_slice", "last.*", "true AS _continues")
        )
        return cls(
            stored_df,
            stored_df.join(F.broadcast(boundary_keys_df), [*keys, "_slice"], "left"),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows plus any columns added by ``scan``."""
        return self.sliced.drop("_slice", "_continues")

    def scan(
        self,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> Sequences:
        """Add columns computed from the preceding rows of each sequence.

        Args:
            totals: Maps output column names to values for a running sum, including the current row.
            previous: Maps output column names to values to lag, skipping nulls.
            maxima: Maps output column names to values for a running maximum, including the current row.
        """
        totals, previous, maxima = totals or {}, previous or {}, maxima or {}
        slice_window = Window.partitionBy(*self.keys, "_slice", "_continues").orderBy(
            *self.order
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        columns = {
            name: F.zeroifnull(F.sum(value).over(running_window))
            + F.zeroifnull(_carried_column_name(name))
            for name, value in totals.items()
        } | {
            name: F.coalesce(
                F.last(value, ignorenulls=True).over(preceding_window),
                _carried_column_name(name),
            )
            for name, value in previous.items()
        }
        columns |= {
            name: F.greatest(
                F.max(value).over(running_window), _carried_column_name(name)
            )
            for name, value in maxima.items()
        }
        carry_over_df = F.broadcast(self._carry_over(totals, previous, maxima))
        scanned_df = self.sliced.join(
            carry_over_df, [*self.keys, "_slice"], "left"
        ).withColumns(columns)
        return replace(
            self, sliced=scanned_df.drop(*map(_carried_column_name, columns))
        )

    def _carry_over(
        self,
        totals: Mapping[str, Column],
        previous: Mapping[str, Column],
        maxima: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the initial state of each slice, with at most one row per slice."""
        sort_key = F.struct(*self.order)
        grouped_by_slice = self.sliced.filter("_continues").groupBy(
            *self.keys, "_slice"
        )
        slice_aggregates_df = grouped_by_slice.agg(
            *[F.sum(value).alias(name) for name, value in totals.items()],
            *[
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in previous.items()
            ],
            *[F.max(value).alias(name) for name, value in maxima.items()],
        )
        running_window = Window.partitionBy(*self.keys).orderBy("_slice")
        # Every range boundary is an existing row, so intermediate slices are never empty.
        return slice_aggregates_df.select(
            *self.keys,
            (F.col("_slice") + 1).alias("_next"),
            *[
                F.sum(name).over(running_window).alias(_carried_column_name(name))
                for name in totals
            ],
            *[
                F.last(name, ignorenulls=True)
                .over(running_window)
                .alias(_carried_column_name(name))
                for name in previous
            ],
            *[
                F.max(name).over(running_window).alias(_carried_column_name(name))
                for name in maxima
            ],
        ).withColumnRenamed("_next", "_slice")


def _carried_column_name(name: str) -> str:
    return f"_carried_{name}"


def collapse_runs(
    df: DataFrame, key: str, order: Sequence[str], state_column: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into runs (gaps and islands).

    ``order`` must start with the time column, where nulls sort first. A row with a null state belongs
    to no run but ends the preceding one.

    Returns:
        The key, a 1-based ``run_no``, the state, ``first_at``, ``last_at``, ``row_count``, and
        ``ended_at``, which is the time of the first row after the run.
    """
    time_column = order[0]
    current_state = F.col(state_column)
    previous_state = F.col("_before")[state_column]
    run_no = F.col("run_no")
    state_changed = ~current_state.eqNullSafe(previous_state)
    run_start_flag = (state_changed & current_state.isNotNull()).cast("long")
    numbered_df = (
        Sequences.of(df, [key], order)
        .scan(previous={"_before": F.struct(state_column)})
        .scan(totals={"run_no": run_start_flag})
        .rows
    )
    # Each row counts toward its own run and, on a state change, also marks the end of the previous run.
    run_member = F.struct(run_no, F.lit(True).alias("_member"))
    end_marker = F.struct(
        (run_no - run_start_flag).alias("run_no"), F.lit(False).alias("_member")
    )
    run_entries = F.array(
        F.when(current_state.isNotNull(), run_member),
        F.when(state_changed & previous_state.isNotNull(), end_marker),
    )
    is_member = F.col("_member")
    return (
        numbered_df.select(key, time_column, state_column, F.inline(run_entries))
        .filter(run_no.isNotNull())
        .groupBy(key, run_no.cast("int").alias("run_no"))
        .agg(
            F.min(F.when(is_member, F.struct(time_column, state_column))).alias(
                "_first"
            ),
            F.max(F.when(is_member, F.col(time_column))).alias("last_at"),
            F.count_if(is_member).alias("row_count"),
            F.max(F.when(~is_member, F.col(time_column))).alias("ended_at"),
        )
        .withColumns(
            {
                state_column: F.col("_first")[state_column],
                "first_at": F.col("_first")[time_column],
            }
        )
        .drop("_first")
    )


def allocate_fifo(
    demand_df: DataFrame, supply_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate supply to demand in FIFO order per key, until either side is exhausted.

    Both inputs need the keys, a positive ``quantity``, and a ``party`` of the same type, whose ascending
    order sets the allocation order. Each row covers an interval of its side's cumulative quantity, and
    matches start where intervals do, so the cost is linear in the row count regardless of quantities.

    Returns:
        The keys, the demand party as ``taker``, the supply party as ``giver``, and the allocated ``quantity``.
    """
    is_demand = F.col("takes")
    combined_df = demand_df.withColumn("takes", F.lit(True)).unionByName(
        supply_df.withColumn("takes", F.lit(False))
    )
    intervals_df = (
        Sequences.of(combined_df, [*keys, "takes"], ["party"])
        .scan(totals={"end": F.col("quantity")})
        .rows.withColumn("start", F.col("end") - F.col("quantity"))
    )
    current_interval = F.struct("party", "end")
    matched_df = (
        Sequences.of(intervals_df, keys, ["start", "takes"])
        .scan(
            previous={
                "open_demand": F.when(is_demand, current_interval),
                "open_supply": F.when(~is_demand, current_interval),
            }
        )
        .rows
    )
    demand_interval = F.when(is_demand, current_interval).otherwise(
        F.col("open_demand")
    )
    supply_interval = F.when(is_demand, F.col("open_supply")).otherwise(
        current_interval
    )
    overlap = F.least(demand_interval["end"], supply_interval["end"]) - F.col("start")
    return matched_df.filter(
        demand_interval.isNotNull() & supply_interval.isNotNull() & (overlap > 0)
    ).select(
        *keys,
        demand_interval["party"].alias("taker"),
        supply_interval["party"].alias("giver"),
        overlap.alias("quantity"),
    )
