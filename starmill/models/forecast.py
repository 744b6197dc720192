"""Monthly revenue forecasts per category, using a linear trend and yearly seasonality."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, explode, expr, lit, sequence, sin

from starmill.functions.dates import month_index
from starmill.functions.numbers import total
from starmill.plans.layers import Source
from starmill.plans.star import open_star
from starmill.storage.audit import DEFAULT_AS_OF
from starmill.storage.scratch import materialize

# Separating seasonality from trend requires at least a year of history.
MIN_MONTHS = 12
_RADIANS_PER_MONTH = 2 * math.pi / 12


def _regression_terms(t: Column) -> list[Column]:
    return [lit(1.0), t, sin(t * _RADIANS_PER_MONTH), cos(t * _RADIANS_PER_MONTH)]


def _inverse_gram_matrix(num_months: int) -> list[list[float]]:
    """Return (X'X)^-1 for the design matrix of ``num_months`` consecutive months, with time centered on zero."""
    t = np.arange(num_months) - (num_months - 1) / 2
    design = np.column_stack(
        [
            np.ones(num_months),
            t,
            np.sin(t * _RADIANS_PER_MONTH),
            np.cos(t * _RADIANS_PER_MONTH),
        ]
    )
    return np.linalg.inv(design.T @ design).tolist()


def _dot(vector: Column, weights: list[Column] | list[float]) -> Column:
    return sum(vector[index] * weight for index, weight in enumerate(weights))


def forecast_revenue(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, horizon: int = 6
) -> DataFrame:
    """Forecast revenue per category by least squares for the ``horizon`` months after the last month with sales.

    Only orders before ``as_of`` are used, and months without sales count as 0. All categories span the
    same months and share one 4x4 Gram matrix, so each fit only needs four sums.
    """
    star = open_star(spark, source)
    lines = star.joined("order_date", "sales", product=["category"]).filter(
        col("order_date") < lit(as_of)
    )
    by_month = lines.groupBy("category", month_index("order_date").alias("month"))
    monthly = materialize(by_month.agg(total("sales").alias("revenue")))
    first_month, last_month = monthly.selectExpr(
        "coalesce(min(month), 0)", "coalesce(max(month), 0)"
    ).first()
    num_months = last_month - first_month + 1
    terms = _regression_terms(col("month") - (first_month + last_month) / 2)

    moments = array(*(F.sum(col("revenue") * term) for term in terms)).alias("moments")
    coeffs = array(
        *(
            _dot(col("moments"), row)
            for row in _inverse_gram_matrix(max(num_months, MIN_MONTHS))
        )
    )
    fits = (
        monthly.filter(lit(num_months >= MIN_MONTHS))
        .groupBy("category")
        .agg(moments)
        .withColumn("fit", coeffs)
    )
    return fits.withColumn(
        "month", explode(sequence(lit(last_month + 1), lit(last_month + horizon)))
    ).select(
        "category",
        expr("make_date(month div 12, month % 12 + 1, 1)").alias("forecast_month"),
        _dot(col("fit"), terms).alias("forecast"),
        col("fit")[1].alias("monthly_trend"),
    )
