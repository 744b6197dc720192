"""Repeat-purchase propensity model."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    when,
)

from starmill.functions.numbers import total
from starmill.plans.layers import Source
from starmill.plans.star import Star, open_star
from starmill.storage.scratch import materialize

# Maps each feature to the prior scale of its coefficient. Recency is regularized least, so with little training
# data the model ranks by recency instead of overfitting.
FEATURES = {
    "days_since_last": 1,
    "days_since_first": 0.2,
    "order_days": 0.2,
    "recent_order_days": 0.2,
    "revenue": 0.1,
}
# Minimum magnitude of the negative recency coefficient, so longer inactivity always lowers the odds.
MIN_RECENCY_EFFECT = 0.1


def build_customer_features(
    star: Star, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Compute point-in-time ``FEATURES`` for each ``cutoff`` and each customer with an earlier order.
    The ``bought`` label marks a purchase within the ``horizon_days`` starting on the cutoff date.
    """
    daily_sales = star.lines.groupBy("customer", "order_date").agg(
        F.sum("sales").alias("sales")
    )
    days_ago = datediff("cutoff", "order_date")
    prior_order_age = when(days_ago > 0, days_ago)
    features = (
        daily_sales.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("customer", "cutoff")
        .agg(
            F.min(prior_order_age).alias("days_since_last"),
            F.max(prior_order_age).alias("days_since_first"),
            count(prior_order_age).alias("order_days"),
            count_if(prior_order_age <= horizon_days).alias("recent_order_days"),
            total(when(days_ago > 0, col("sales"))).alias("revenue"),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought"),
        )
    )
    return star.of_known_customers(features.filter("order_days > 0"))


def fit_purchase_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression on log-transformed features and return the probability as a column expression.

    Falls back to a constant only if all ``examples`` have the same label (that label) or there are none (0.5).
    """
    positives, negatives = examples.selectExpr(
        "count_if(bought)", "count_if(NOT bought)"
    ).first()
    if not (positives and negatives):
        return lit(
            positives / (positives + negatives) if positives + negatives else 0.5
        )
    features = [
        scale * log1p(greatest(name, lit(0))) for name, scale in FEATURES.items()
    ]
    train_df = examples.select(
        array_to_vector(array(features)).alias("features"),
        expr("double(bought) AS label"),
    )
    upper_bounds = Matrices.dense(
        1, len(features), [-MIN_RECENCY_EFFECT] + [math.inf] * (len(features) - 1)
    )
    model = LogisticRegression(
        regParam=1 / (positives + negatives),
        standardization=False,
        upperBoundsOnCoefficients=upper_bounds,
    ).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        value * weight for value, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + exp(-log_odds))


def score_repeat_purchases(
    spark: SparkSession,
    source: Source,
    learn_at: date = date(2024, 4, 1),
    score_at: date = date(2024, 10, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Return each customer's ``probability`` of buying within ``horizon_days`` of ``score_at``, and the true label.

    Training labels come from the horizon starting at ``learn_at``. No data on or after ``score_at`` leaks into
    the model.
    """
    if (score_at - learn_at).days < horizon_days:
        raise ValueError(
            "the outcomes to learn from must be known by the day of scoring"
        )
    features = materialize(
        build_customer_features(
            open_star(spark, source), [learn_at, score_at], horizon_days
        )
    )
    train_df, scoring_df = (
        features.filter(col("cutoff") == lit(cutoff)) for cutoff in (learn_at, score_at)
    )
    return scoring_df.select(
        "customer_id", "bought", fit_purchase_probability(train_df).alias("probability")
    )
