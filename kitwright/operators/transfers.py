"""Transfer request aging, lead times and duplicate detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.config import Config
from kitwright.distributed.joins import with_match_flag, semi_join, skew_join
from kitwright.distributed.sequences import Sequences
from kitwright.functions.predicates import (
    has_location,
    is_kit,
    is_open_inbound,
    is_placement,
)
from kitwright.functions.times import (
    to_epoch_micros,
    timestamp_literal,
    seconds_between,
)
from kitwright.warehouse import Warehouse

TARGET_KEY = ["to_kit_product_id", "to_kit_serial_id"]
REQUEST_KEY = [*TARGET_KEY, "transfer_type", "location_id"]
AGE_BAND_DAYS = (14, 30, 90)
DUPLICATE_WINDOW = timedelta(minutes=10)


def get_target_kits(warehouse: Warehouse) -> DataFrame:
    """Return kits at any location, with product and serial ids renamed to match the transfer join key."""
    return warehouse.stock.filter(is_kit()).withColumnsRenamed(
        dict(zip(["product_id", "serial_id"], TARGET_KEY))
    )


def open_transfer_aging(warehouse: Warehouse, config: Config) -> DataFrame:
    """Count open inbound transfers per location and age band, and how many have no target kit at any location."""
    created_date = F.col("created_date")
    age_band = F.when(created_date.isNull(), "UNDATED").when(
        created_date > timestamp_literal(config.as_of), "FUTURE"
    )
    for days in AGE_BAND_DAYS:
        age_band = age_band.when(
            created_date > timestamp_literal(config.as_of - timedelta(days=days)),
            f"UNDER_{days}",
        )
    transfers = warehouse.stock_transfer.filter(is_open_inbound())
    return (
        with_match_flag(transfers, get_target_kits(warehouse), TARGET_KEY, "has_kit")
        .groupBy("location_id", age_band.otherwise("OLDER").alias("age_band"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(~F.col("has_kit")).alias("without_kit"),
            F.min(created_date).alias("oldest_created"),
        )
    )


def compute_lead_times(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Compute the time from each open inbound transfer to the next placement of a piece in its target kit.

    Transfers and placements are unioned into one timeline per kit and scanned in reverse, avoiding a many-to-many join.
    """
    kits = (
        get_target_kits(warehouse)
        .selectExpr("id AS container_id", *TARGET_KEY)
        .dropna()
    )
    requests = warehouse.stock_transfer.filter(
        is_open_inbound() & F.isnotnull("created_date")
    )
    transfers = semi_join(requests, kits, TARGET_KEY).selectExpr(
        *TARGET_KEY, "id AS transfer_id", "created_date"
    )
    placements = skew_join(changes.filter(is_placement()), kits, "container_id").select(
        *TARGET_KEY, "changed_at"
    )
    timeline = transfers.unionByName(
        placements.distinct(), allowMissingColumns=True
    ).withColumn(
        "backwards", -to_epoch_micros(F.coalesce("created_date", "changed_at"))
    )
    # A placement has a null transfer_id, so it sorts before, and is matched to, a transfer with the same timestamp.
    return (
        Sequences.of(timeline, TARGET_KEY, ["backwards", "transfer_id"])
        .scan(previous={"first_placed_at": F.col("changed_at")})
        .rows.filter(F.isnotnull("transfer_id"))
        .select(
            "transfer_id",
            "created_date",
            "first_placed_at",
            seconds_between(F.col("created_date"), F.col("first_placed_at")).alias(
                "wait_seconds"
            ),
        )
    )


def filter_comparable_requests(transfers: DataFrame) -> DataFrame:
    """Keep transfers with all the fields needed for duplicate detection: target, type, site and creation time."""
    return transfers.select("id", *REQUEST_KEY, "created_date").dropna()


def find_duplicate_transfers(
    transfers: DataFrame, max_gap: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Find transfers created at most ``max_gap`` after the previous one with the same target, type and site."""
    created_date = F.col("created_date")
    previous_transfer = F.col("before")
    return (
        Sequences.of(
            filter_comparable_requests(transfers), REQUEST_KEY, ["created_date", "id"]
        )
        .scan(previous={"before": F.struct("id", "created_date")})
        .rows.filter(created_date - previous_transfer["created_date"] <= F.lit(max_gap))
        .select(
            F.col("id").alias("transfer_id"),
            previous_transfer["id"].alias("previous_transfer_id"),
            seconds_between(previous_transfer["created_date"], created_date).alias(
                "gap_seconds"
            ),
        )
    )


def aggregate_open_transfers_by_day(transfers: DataFrame) -> DataFrame:
    """Aggregate open inbound transfers by site and ``closing_day``, the first midnight at or after their creation."""
    adjusted_timestamp = F.col("created_date") - F.lit(timedelta(microseconds=1))
    return (
        transfers.filter(
            is_open_inbound() & has_location() & F.isnotnull("created_date")
        )
        .groupBy(
            "location_id",
            F.date_add(adjusted_timestamp.cast("date"), 1).alias("closing_day"),
        )
        .agg(
            F.count("*").alias("open_transfers"),
            F.min("created_date").alias("oldest_created"),
        )
    )


def aggregate_sliding_windows(daily_totals: DataFrame, window_days: int) -> DataFrame:
    """Roll up daily totals into sliding windows of ``window_days`` days, one ending at each midnight."""
    window_ends = F.sequence("closing_day", F.date_add("closing_day", window_days - 1))
    return (
        daily_totals.withColumn("window_end", F.explode(window_ends))
        .groupBy("location_id", "window_end")
        .agg(
            F.sum("open_transfers").alias("open_transfers"),
            F.min("oldest_created").alias("oldest_created"),
        )
    )
