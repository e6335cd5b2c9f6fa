"""Lifecycle milestone timestamps for watched kits, derived from the change feed.

No point-in-time stock snapshots are built. Each row's history is split into validity intervals, content quantities are
added at the start of an interval and subtracted at its end, and running totals show when all BOM lines are satisfied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.config import Config
from kitwright.distributed.joins import semi_join, skew_join
from kitwright.distributed.scratch import materialize
from kitwright.distributed.sequences import Sequences
from kitwright.functions.predicates import at_site, is_kit, is_kit_content
from kitwright.functions.times import to_epoch_micros, timestamp_literal
from kitwright.operators.changes import deciding_changes, is_upsert
from kitwright.operators.fill import (
    KIT_COMPONENT_KEY,
    get_contained_components,
    get_required_quantities,
)
from kitwright.operators.inventory import with_bin
from kitwright.operators.watchlist import PAIR_KEY, filter_watched_rows
from kitwright.warehouse import Warehouse

# The key includes the product because a relabelled stock row is checked against a different BOM.
_KIT_BOM_KEY = ["kit_stock_id", "kit_product_id"]


def compute_kit_milestones(
    warehouse: Warehouse, changes: DataFrame, watched: DataFrame, config: Config
) -> DataFrame:
    """Compute when each watched pair was first announced, stocked, on site, complete and put away.

    The extract is treated as the state at ``config.as_of``, and earlier changes are clamped to that time.
    ``lead_seconds`` is the time from announcement to putaway, and is null for kits put away by ``config.as_of``.

    Args:
        watched: The watched pairs, each with a manifest's ``written_at`` or null.
    """
    start = timestamp_literal(config.as_of)
    pairs = materialize(
        watched.dropna(subset=PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(F.min("written_at").alias("announced_at"))
    )
    baseline = warehouse.stock.withColumnRenamed("id", "stock_id").withColumn(
        "op", F.lit(codes.INSERT)
    )
    versions = baseline.unionByName(changes, allowMissingColumns=True).drop(
        "lot_id", "hold_reason", "hold_note"
    )
    kit_ids = materialize(
        filter_watched_rows(versions.filter(is_kit()), warehouse, pairs)
        .select("stock_id")
        .distinct()
    )
    contents = skew_join(
        versions.filter(is_kit_content()),
        kit_ids.toDF("container_id"),
        "container_id",
        "left_semi",
    )
    relevant_versions = semi_join(
        versions, kit_ids.union(contents.select("stock_id")), "stock_id"
    )
    intervals = _build_validity_intervals(
        relevant_versions.withColumn("since", F.greatest("changed_at", start))
    )

    kits = materialize(
        with_bin(
            filter_watched_rows(intervals.filter(is_kit()), warehouse, pairs), warehouse
        ).select(
            F.col("stock_id").alias("kit_stock_id"),
            "kit_product_id",
            *PAIR_KEY,
            "since",
            "until",
            at_site(config.site).alias("is_on_site"),
            (F.col("bin_label") != config.assembly_bin).alias("is_shelved"),
        )
    )
    since = F.col("since")
    arrivals = kits.groupBy(PAIR_KEY).agg(
        F.min(since).alias("stocked_at"),
        F.min(F.when(F.col("is_on_site"), since)).alias("on_site_at"),
    )
    completions = (
        _find_completion_events(
            kits.filter("is_on_site"), warehouse.with_tables(stock=intervals)
        )
        .groupBy(PAIR_KEY)
        .agg(
            F.min(since).alias("complete_at"),
            F.min(F.when(F.col("is_shelved"), since)).alias("put_away_at"),
        )
    )
    put_away_at = F.col("put_away_at")
    lead_seconds = F.floor(
        (put_away_at - F.col("announced_at")).cast("decimal(20, 6)")
    ).cast("long")
    milestones = pairs.join(arrivals, PAIR_KEY, "left").join(
        completions, PAIR_KEY, "left"
    )
    return milestones.withColumn(
        "lead_seconds", F.when(put_away_at > start, lead_seconds)
    )


def _build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Materialize stock row versions valid from ``since`` to ``until``, which is null for current versions."""
    effective_changes = deciding_changes(versions, ["stock_id", "since"]).withColumn(
        "age", -to_epoch_micros(F.col("since"))
    )
    newest_first = Sequences.of(effective_changes, ["stock_id"], ["age"])
    return materialize(
        newest_first.scan(previous={"until": F.col("since")}).rows.filter(is_upsert())
    )


def _find_completion_events(kits: DataFrame, history: Warehouse) -> DataFrame:
    """Return each kit's pair and ``is_shelved`` at every timestamp (``since``) when a change leaves it complete."""
    required = materialize(
        skew_join(
            kits.select(_KIT_BOM_KEY).distinct(),
            get_required_quantities(history),
            "kit_product_id",
        )
    )
    deltas = (
        get_contained_components(history)
        .selectExpr(
            *KIT_COMPONENT_KEY,
            "stack(2, since, quantity_available, until, -quantity_available) AS (since, more)",
        )
        .dropna()
        .groupBy(*KIT_COMPONENT_KEY, "since")
        .agg(F.sum("more").alias("more"))
    )
    lines = Sequences.of(
        skew_join(deltas, required, KIT_COMPONENT_KEY),
        [*_KIT_BOM_KEY, "component_product_id"],
        ["since"],
    )
    line_transitions = lines.scan(totals={"held": F.col("more")}).rows.selectExpr(
        *_KIT_BOM_KEY,
        "since",
        "int(held >= required_quantity) - int(held - more >= required_quantity) AS newly_met",
    )
    kits_with_bom = skew_join(
        kits,
        required.groupBy(_KIT_BOM_KEY).agg(F.count("*").alias("lines")),
        _KIT_BOM_KEY,
    )
    starts = kits_with_bom.select(
        *_KIT_BOM_KEY,
        "since",
        F.struct(*PAIR_KEY, "until", "is_shelved", "lines").alias("begun"),
    )
    events = (
        line_transitions.filter("newly_met != 0")
        .unionByName(starts, allowMissingColumns=True)
        .groupBy(*_KIT_BOM_KEY, "since")
        .agg(F.sum("newly_met").alias("newly_met"), F.max("begun").alias("begun"))
    )
    return (
        Sequences.of(events, _KIT_BOM_KEY, ["since"])
        .scan(totals={"met": F.col("newly_met")}, previous={"earlier": F.col("begun")})
        .rows.withColumn("span", F.coalesce("begun", "earlier"))
        .filter("met = span.lines AND (span.until IS NULL OR since < span.until)")
        .select("since", "span.*")
    )
