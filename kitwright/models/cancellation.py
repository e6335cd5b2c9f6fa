"""Predict which new transfer requests will be cancelled before reaching their target kit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.distributed.joins import skew_join
from kitwright.functions.predicates import is_on_hold
from kitwright.functions.times import timestamp_literal
from kitwright.models.classifier import fit_and_score
from kitwright.operators.transfers import TARGET_KEY, get_target_kits
from kitwright.warehouse import Warehouse

FEATURES = ("transfer_type", "location_id", "weekday", "quarter_of_day", "kit_on_hold")


def predict_cancellation_risk(warehouse: Warehouse, score_from: datetime) -> DataFrame:
    """Train on closed transfers created before ``score_from`` and score all transfers created at or after it."""
    kit_holds = (
        get_target_kits(warehouse)
        .groupBy(TARGET_KEY)
        .agg(F.bool_or(is_on_hold()).alias("kit_on_hold"))
    )
    transfers = skew_join(
        warehouse.stock_transfer, kit_holds, TARGET_KEY, "left"
    ).withColumns(
        {
            "weekday": F.weekday("created_date"),
            "quarter_of_day": F.floor(F.hour("created_date") / 6),
        }
    )
    is_new = F.col("created_date") >= timestamp_literal(score_from)
    closed_transfers = transfers.filter(
        ~is_new & F.col("status").isin(codes.DONE_STATUS, codes.CANCELLED_STATUS)
    )
    training_df = closed_transfers.withColumn(
        "cancelled", F.col("status") == codes.CANCELLED_STATUS
    )
    new_transfers = transfers.filter(is_new).drop("status")
    predictions = fit_and_score(
        training_df, new_transfers, FEATURES, "cancelled", "cancel_probability"
    )
    return predictions.selectExpr("id AS transfer_id", "cancel_probability")
