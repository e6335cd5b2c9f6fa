"""Change data capture (CDC) for the stock table: apply changes or reconstruct history.

Changes are ordered by timestamp, then id. Arrival order and duplicate deliveries do not affect the result.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.distributed.joins import semi_join, skew_join
from kitwright.distributed.sequences import collapse_runs
from kitwright.distributed.shards import compute_task_count
from kitwright.functions.predicates import has_pieces, is_kit, is_kit_content
from kitwright.functions.times import timestamp_literal
from kitwright.operators.fill import (
    KIT_COMPONENT_KEY,
    get_all_kits,
    fill_state,
    get_required_quantities,
)
from kitwright.schemas import STOCK_ATTRIBUTES
from kitwright.warehouse import Warehouse

KIT_LOCATION_COLUMNS = ["location_id", "container_type", "container_id", "hold_reason"]
STOCK_ROWS_PER_TASK = 250_000


def change_order() -> Column:
    """Return the sort key for a stock row's changes; the highest key is the latest change."""
    return F.struct("changed_at", "change_id")


def is_upsert() -> Column:
    """Return whether the change is an insert or update rather than a delete."""
    return F.col("op") != codes.DELETE


def deciding_changes(
    changes: DataFrame, group_by: Sequence[str] = ("stock_id",)
) -> DataFrame:
    """Return the latest change per key (stock id by default). Partial aggregation keeps hot keys cheap."""
    return (
        changes.groupBy(*group_by)
        .agg(F.max_by(F.struct("*"), change_order()).alias("latest"))
        .select("latest.*")
    )


def rows_after(changes: DataFrame) -> DataFrame:
    """Return the post-images of inserts and updates as stock rows."""
    return changes.filter(is_upsert()).selectExpr("stock_id AS id", *STOCK_ATTRIBUTES)


def merge_latest_changes(stock: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge changes into the stock table. Expects at most one change per id; updating an unknown id inserts it."""
    unchanged_rows = stock.join(
        latest_changes.selectExpr("stock_id AS id"), "id", "left_anti"
    )
    return unchanged_rows.unionByName(rows_after(latest_changes))


def apply_changes(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a feed of inserts, updates and deletes to the stock table."""
    return merge_latest_changes(stock, deciding_changes(changes))


def stock_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two stock tables by id and return the inserts, updates and deletes that turn ``old`` into ``new``.

    Each row has ``stock_id``, ``op``, ``changed_columns`` (for updates) and the new values. Comparisons are null-safe.
    """
    op = (
        F.when(F.isnull("old.id"), codes.INSERT)
        .when(F.isnull("new.id"), codes.DELETE)
        .otherwise(codes.UPDATE)
    )
    changed_columns = [
        F.when(F.expr(f"old.id = new.id AND NOT old.{name} <=> new.{name}"), name)
        for name in STOCK_ATTRIBUTES
    ]
    return (
        old.alias("old")
        .join(new.alias("new"), F.expr("old.id = new.id"), "full")
        .filter((op != codes.UPDATE) | F.coalesce(*changed_columns).isNotNull())
        .select(
            F.coalesce("old.id", "new.id").alias("stock_id"),
            op.alias("op"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
            *[f"new.{name}" for name in STOCK_ATTRIBUTES],
        )
    )


def build_kit_location_history(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of kit locations and holds. Versions from the extract have a null ``valid_from``."""
    location = F.struct(*KIT_LOCATION_COLUMNS)
    all_kit_ids = (
        stock.filter(is_kit())
        .selectExpr("id AS stock_id")
        .union(changes.filter(is_kit()).select("stock_id"))
    )
    changed_states = (
        semi_join(changes, all_kit_ids, "stock_id")
        .groupBy("stock_id", "changed_at")
        .agg(
            F.max_by(F.when(is_kit() & is_upsert(), location), "change_id").alias(
                "place"
            )
        )
    )
    initial_states = stock.filter(is_kit()).select(
        F.col("id").alias("stock_id"), location.alias("place")
    )
    states = changed_states.unionByName(initial_states, allowMissingColumns=True)
    return collapse_runs(states, "stock_id", ["changed_at"], "place").selectExpr(
        "stock_id AS kit_stock_id",
        "run_no AS version",
        "place.*",
        "first_at AS valid_from",
        "ended_at AS valid_to",
    )


def build_daily_versions(
    stock: DataFrame, changes: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Return start-of-day stock row versions, each valid for the zero-based day range ``[from_day, to_day)``."""
    last_day_start = datetime.combine(first_day + timedelta(days=days - 1), time())
    effective_day = F.greatest(
        F.datediff(F.col("changed_at").cast("date"), F.lit(first_day)) + 1, F.lit(0)
    )
    dated_changes = changes.filter(
        F.col("changed_at") < timestamp_literal(last_day_start)
    ).withColumn("from_day", effective_day)
    # Changes are deduplicated per id and day, so each window partition has at most `days` rows.
    superseded_on = F.lead("from_day", 1, days).over(
        Window.partitionBy("stock_id").orderBy("from_day")
    )
    changed_versions = (
        deciding_changes(dated_changes, ["stock_id", "from_day"])
        .withColumn("to_day", superseded_on)
        .filter(is_upsert())
        .selectExpr("stock_id AS id", *STOCK_ATTRIBUTES, "from_day", "to_day")
    )
    first_changes = dated_changes.groupBy(F.col("stock_id").alias("id")).agg(
        F.min("from_day").alias("to_day")
    )
    initial_versions = (
        stock.join(first_changes, "id", "left")
        .fillna(days, "to_day")
        .withColumn("from_day", F.lit(0))
    )
    return initial_versions.unionByName(changed_versions)


def compute_daily_completeness(
    warehouse: Warehouse, changes: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Count kits and missing pieces per fill state as of the start of each of ``days`` dates.

    Daily values are stored in array columns, so the stock is joined once rather than once per day. Each task keeps
    aggregation state per day, kit and component, so the partition count scales with the size of the stock.
    """

    def is_valid_on(day: int | Column) -> Column:
        return (F.col("from_day") <= day) & (F.col("to_day") > day)

    num_partitions = compute_task_count(
        changes.sparkSession,
        warehouse.stock.count() + changes.count(),
        STOCK_ROWS_PER_TASK,
    )
    versions = build_daily_versions(warehouse.stock, changes, first_day, days)
    held_quantities = (
        versions.filter(is_kit_content() & has_pieces())
        .withColumnsRenamed(
            {"container_id": "kit_stock_id", "product_id": "component_product_id"}
        )
        .repartition(num_partitions, *KIT_COMPONENT_KEY)
        .groupBy(KIT_COMPONENT_KEY)
        .agg(
            F.array(
                *[
                    F.sum(F.when(is_valid_on(d), F.col("quantity_available")))
                    for d in range(days)
                ]
            ).alias("held")
        )
    )
    version_key = ["kit_stock_id", "from_day", "to_day"]
    kits = get_all_kits(warehouse.with_tables(stock=versions)).select(
        *version_key, "kit_product_id"
    )
    requirements = skew_join(
        kits, get_required_quantities(warehouse), "kit_product_id"
    ).repartition(num_partitions, *KIT_COMPONENT_KEY)
    bom_lines = requirements.join(held_quantities, KIT_COMPONENT_KEY, "left")
    required = F.zeroifnull("required_quantity")
    daily_shortages = [
        F.sum(F.greatest(required - F.zeroifnull(F.get("held", d)), F.lit(0)))
        for d in range(days)
    ]
    # Add a row with no required quantity for each kit so that kits without a BOM are retained.
    return (
        bom_lines.unionByName(kits, allowMissingColumns=True)
        .groupBy(version_key)
        .agg(
            F.sum(required).alias("required"), F.array(*daily_shortages).alias("lacks")
        )
        .select("*", F.posexplode("lacks").alias("day", "missing"))
        .filter(is_valid_on(F.col("day")))
        .groupBy(
            F.date_add(F.lit(first_day), "day").alias("as_of_date"),
            fill_state(F.col("required"), F.col("missing")).alias("state"),
        )
        .agg(F.count("*").alias("kits"), F.sum("missing").alias("missing_pieces"))
    )
