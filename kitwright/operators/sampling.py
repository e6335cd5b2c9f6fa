"""Reproducible stratified sampling of kits for manual cycle counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.sequences import Sequences
from kitwright.functions.predicates import is_on_hold
from kitwright.operators.fill import get_site_kits
from kitwright.warehouse import Warehouse

STRATUM_KEY = ["location_id", "held"]


def draw_cycle_count_sample(
    warehouse: Warehouse, seed: int = 0, held_one_in: int = 5, others_one_in: int = 20
) -> DataFrame:
    """Draw an exact-size sample stratified by site and hold status, with at least one kit per stratum.

    Kits are ranked by a hash of the seed and their id, so the sample is independent of row order and task retries.
    ``weight`` is the number of kits that each sampled kit represents.
    """
    kits = get_site_kits(warehouse).select(
        "kit_stock_id",
        "location_id",
        is_on_hold().alias("held"),
        F.xxhash64(F.lit(seed).cast("long"), "kit_stock_id").alias("draw"),
    )
    hash_ordered = Sequences.of(kits, STRATUM_KEY, ["draw", "kit_stock_id"])
    inverse_rate = F.when(F.col("held"), held_one_in).otherwise(others_one_in)
    quotas = (
        hash_ordered.rows.groupBy(STRATUM_KEY)
        .agg(F.count("*").alias("stratum_size"))
        .withColumn("quota", F.ceil(F.col("stratum_size") / inverse_rate))
    )
    return (
        skew_join(
            hash_ordered.scan(totals={"rank": F.lit(1)}).rows, quotas, STRATUM_KEY
        )
        .filter(F.col("rank") <= F.col("quota"))
        .select(
            "kit_stock_id",
            *STRATUM_KEY,
            "stratum_size",
            (F.col("stratum_size") / F.col("quota")).alias("weight")
        )
    )
