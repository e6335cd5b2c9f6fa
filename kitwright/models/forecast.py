"""Forecast daily inbound transfers per site, for staffing kit assembly."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.scratch import materialize
from kitwright.functions.predicates import has_location, is_inbound

DAYS_PER_WEEK = 7


def forecast_inbound(
    transfers: DataFrame, start_date: date, days: int = 14, training_weeks: int = 24
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` inbound transfer counts per site and date, from ``start_date`` onwards.

    Weekly volume is extrapolated from a linear trend fitted to the preceding weeks' totals across all sites,
    then split by each weekday's and each site's historical share. Pooling the trend and weekly seasonality
    avoids overfitting to noise at small sites with only one or two transfers a day.
    """
    day, count = F.col("day"), F.col("count")
    daily_counts = materialize(
        transfers.filter(is_inbound() & has_location())
        .select(
            "location_id",
            F.datediff(F.col("created_date").cast("date"), F.lit(start_date)).alias(
                "day"
            ),
        )
        .filter(day.between(-DAYS_PER_WEEK * training_weeks, days - 1))
        .groupBy("location_id", "day")
        .count()
    )
    history = daily_counts.filter(day < 0)

    # Closed-form least squares. Weeks without rows implicitly count as zero, so no gap filling is needed.
    centred_week = F.floor(day / DAYS_PER_WEEK) + (training_weeks + 1) / 2
    total, moment = history.agg(F.sum(count), F.sum(count * centred_week)).first()
    variance = (training_weeks**2 - 1) / 12
    growth_rate = moment / total / variance if total and variance else 0.0

    weekday = F.pmod(day, F.lit(DAYS_PER_WEEK)).alias("weekday")
    weekday_shares = history.groupBy(weekday).agg(
        (F.sum(count) / F.lit(total)).alias("weekday_share")
    )
    site_means = history.groupBy("location_id").agg(
        (F.sum(count) / training_weeks).alias("mean_week")
    )
    forecast = (
        F.col("mean_week")
        * F.greatest(1 + growth_rate * centred_week, F.lit(0.0))
        * F.zeroifnull("weekday_share")
    )
    return (
        site_means.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("weekday", weekday)
        .join(weekday_shares, "weekday", "left")
        .join(daily_counts, ["location_id", "day"], "left")
        .select(
            "location_id",
            F.date_add(F.lit(start_date), day).alias("forecast_date"),
            F.zeroifnull(count).alias("actual"),
            forecast.alias("forecast"),
        )
    )
