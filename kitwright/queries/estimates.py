"""Approximate aggregations and machine learning queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kitwright.config import Config
from kitwright.models.cancellation import predict_cancellation_risk
from kitwright.models.depletion import predict_depletion_risk
from kitwright.models.families import kit_families
from kitwright.models.forecast import forecast_inbound
from kitwright.operators import estimates
from kitwright.queries.common import EXTRACT_CONFIG
from kitwright.sources.inputs import InputFolder


def approx_site_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products, lots and serials per site and across all sites."""
    return estimates.estimate_site_cardinality(InputFolder(spark, data_dir).stock)


def approx_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct tags read."""
    return estimates.estimate_tag_coverage(
        InputFolder(spark, data_dir).table("tag_read")
    )


def approx_transfer_age_quantiles(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Estimate the median and upper quantiles of open inbound transfer age per site."""
    return estimates.estimate_transfer_age_quantiles(
        InputFolder(spark, data_dir).stock_transfer, config
    )


def predict_transfer_cancellation(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Predict the cancellation probability of each transfer in the current month, training on earlier months."""
    return predict_cancellation_risk(
        InputFolder(spark, data_dir), datetime(config.as_of.year, config.as_of.month, 1)
    )


def predict_kit_depletion(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG
) -> DataFrame:
    """Predict each kit's probability of losing pieces in the week after the extract, alongside the actual outcome."""
    inputs = InputFolder(spark, data_dir)
    return predict_depletion_risk(inputs, inputs.table("stock_change"), config)


def forecast_inbound_transfers(
    spark: SparkSession, data_dir: str, config: Config = EXTRACT_CONFIG, days: int = 14
) -> DataFrame:
    """Backtest a forecast of each site's daily inbound transfers against actuals for the last ``days`` days."""
    first_day = config.as_of.date() - timedelta(days=days)
    return forecast_inbound(
        InputFolder(spark, data_dir).stock_transfer, first_day, days
    )


def cluster_kit_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster kit products into families by their shared components."""
    return kit_families(InputFolder(spark, data_dir))
