"""Approximate metrics from fixed-size sketches, trading a little accuracy for a single cheap pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitwright.config import Config
from kitwright.functions.predicates import at_site, has_location, is_open_inbound
from kitwright.functions.times import timestamp_literal, seconds_between

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
AGE_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def _distinct_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_site_cardinality(stock: DataFrame) -> DataFrame:
    """Estimate the number of distinct products, lots and serials per site and across all sites."""
    id_columns = {"products": "product_id", "lots": "lot_id", "serials": "serial_id"}
    site_sketches = (
        stock.filter(at_site())
        .groupBy("location_id")
        .agg(
            F.count("*").alias("stock_rows"),
            *[
                _distinct_sketch(column).alias(name)
                for name, column in id_columns.items()
            ],
        )
    )
    return (
        site_sketches.rollup("location_id")
        .agg(
            F.sum("stock_rows").alias("stock_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ],
        )
        .select(
            F.when(F.isnull("location_id"), "ALL").otherwise("SITE").alias("level"), "*"
        )
    )


def estimate_tag_coverage(reads: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct tags read."""
    # Hash the tag numbers first because the sketch ignores empty strings.
    daily_sketches = (
        reads.filter(F.isnotnull("tag_number"))
        .groupBy(F.col("read_at").cast("date").alias("read_date"))
        .agg(_distinct_sketch(F.xxhash64("tag_number")).alias("sketch"))
    )
    # The unpartitioned window holds only one sketch of a few kilobytes per calendar day.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("read_date"))
    return daily_sketches.select(
        "read_date",
        F.hll_sketch_estimate("sketch").alias("tags_that_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("tags_so_far"),
    )


def estimate_transfer_age_quantiles(transfers: DataFrame, config: Config) -> DataFrame:
    """Estimate age quantiles of open inbound transfers per site, excluding future-dated transfers."""
    created = F.col("created_date")
    as_of = timestamp_literal(config.as_of)
    quantiles = F.percentile_approx(
        seconds_between(created, as_of), list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        transfers.filter(is_open_inbound() & has_location() & (created <= as_of))
        .groupBy("location_id")
        .agg(
            F.count("*").alias("open_transfers"),
            *[quantiles[i].alias(name) for i, name in enumerate(AGE_QUANTILES)],
        )
    )
