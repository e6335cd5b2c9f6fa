"""A logistic regression on categories, shared by the risk scores."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.scratch import materialize_with_metrics

NUM_HASHED_FEATURES = 1 << 12
# The precision of the normal prior on each coefficient. It tames rare categories and fades as data grows.
PRIOR_PRECISION = 4.0


def fit_and_score(
    training: DataFrame,
    scored: DataFrame,
    features: Sequence[str],
    label: str,
    score: str,
) -> DataFrame:
    """Add to ``scored`` the probability of the boolean ``label``, as learned from ``training``.

    Every feature is a category. Categories are hashed, so null and unseen ones need no dictionary and
    simply carry no weight. Equal training rows are folded into one weighted row before fitting. With
    only one label, or none, to learn from, every row gets the smoothed base rate.
    """
    cells, seen = materialize_with_metrics(
        training.groupBy(*features, F.col(label).cast("double").alias("label")).count(),
        rows=F.zeroifnull(F.sum("count")),
        positives=F.zeroifnull(F.sum(F.when(F.col("label") == 1, F.col("count")))),
    )
    if seen["positives"] in (0, seen["rows"]):
        return scored.withColumn(
            score, F.lit((seen["positives"] + 1) / (seen["rows"] + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / seen["rows"],
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(cells))
    return (
        hasher.transform(scored)
        .withColumn(score, _build_probability_expr(model))
        .drop("features")
    )


def _build_probability_expr(model: LogisticRegressionModel) -> Column:
    """The model's formula over the sparse ``features`` column.

    ``model.transform`` would ship the training summary to the tasks, and with it the session, which
    cannot be serialized once it has observed a metric.
    """
    coefficients = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda at, value: F.get(coefficients, at) * value,
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(
                terms, F.lit(model.intercept), lambda total, term: total + term
            )
        )
    )
