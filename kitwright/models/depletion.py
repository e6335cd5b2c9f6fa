"""Predict which kits are likely to be depleted, so that replenishment can be planned ahead."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.config import Config
from kitwright.distributed.scratch import materialize, map_concurrently
from kitwright.functions.predicates import at_site, is_kit_content, is_on_hold
from kitwright.models.classifier import fit_and_score
from kitwright.operators.fill import get_all_kits
from kitwright.operators.inventory import with_bin
from kitwright.warehouse import Warehouse

FEATURES = (
    "stock_type",
    "location_type",
    "site",
    "container_type",
    "on_hold",
    "in_assembly",
    "size_class",
)


def _build_depletion_labels(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return each container's content row count and whether a change deleted any row or reduced its quantity."""
    change_summary = changes.groupBy(F.col("stock_id").alias("id")).agg(
        F.bool_or(F.col("op") == codes.DELETE).alias("deleted"),
        F.min("quantity_available").alias("lowest"),
    )
    is_depleted = F.col("deleted") | (F.col("lowest") < F.col("quantity_available"))
    return (
        warehouse.stock.filter(is_kit_content())
        .join(change_summary, "id", "left")
        .groupBy(F.col("container_id").alias("kit_stock_id"))
        .agg(
            F.count("*").alias("content_rows"),
            (F.count_if(is_depleted) > 0).alias("depleted"),
        )
    )


def predict_depletion_risk(
    warehouse: Warehouse, changes: DataFrame, config: Config, num_folds: int = 3
) -> DataFrame:
    """Return each non-empty kit with a ``depleted`` label from the changes and a ``risk`` predicted from the extract.

    Predictions are out-of-fold to avoid label leakage: kits are hashed into folds, and each fold is scored
    by a model trained on the others.
    """
    labelled_kits = with_bin(get_all_kits(warehouse), warehouse).join(
        _build_depletion_labels(warehouse, changes), "kit_stock_id"
    )
    kits = materialize(
        labelled_kits.withColumns(
            {
                "site": F.when(at_site(), F.col("location_id")),
                "on_hold": is_on_hold(),
                "in_assembly": F.col("bin_label").eqNullSafe(config.assembly_bin),
                "size_class": F.floor(F.log2("content_rows")),
                "fold": F.pmod(F.xxhash64("kit_stock_id"), F.lit(num_folds)),
            }
        ).select("kit_stock_id", "depleted", "fold", *FEATURES)
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        return fit_and_score(
            kits.filter(~is_held_out),
            kits.filter(is_held_out),
            FEATURES,
            "depleted",
            "risk",
        )

    fold_predictions = map_concurrently(kits.sparkSession, score_fold, range(num_folds))
    return reduce(DataFrame.union, fold_predictions).select(
        "kit_stock_id", "depleted", "risk"
    )
