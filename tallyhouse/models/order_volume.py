"""Forecast daily order volume to provide seasonal row-count thresholds."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    date_add,
    datediff,
    greatest,
    lit,
    sin,
    sqrt,
    weekday,
)

from tallyhouse.session import cut_lineage

YEAR_DAYS = 365.25
YEARLY_HARMONICS = 2
# Anscombe transform: sqrt(count + offset) has roughly constant variance regardless of the mean.
_ANSCOMBE_OFFSET = 3 / 8


def order_volume_bands(
    orders: DataFrame,
    first_day: date,
    learn_until: date,
    last_day: date,
    z_threshold: float = 2,
) -> DataFrame:
    """Return actual and expected order counts, with bounds, for each day after ``learn_until``.

    Fits a trend with weekly and yearly seasonality to the square root of the daily counts up to
    ``learn_until``. The bounds lie ``z_threshold`` standard errors on either side of that fit.
    """
    daily_df = cut_lineage(
        _daily_counts(orders, first_day, last_day).withColumns(
            {
                "features": _calendar_features(first_day, learn_until),
                "label": sqrt(col("actual_rows") + _ANSCOMBE_OFFSET),
            }
        )
    )
    is_training = col("order_date") <= learn_until
    model = LinearRegression(solver="normal").fit(daily_df.filter(is_training))
    margin = z_threshold * model.summary.rootMeanSquaredError

    def to_count(offset: float) -> Column:
        sqrt_count = greatest(col("prediction") + offset, lit(0.0))
        return greatest(sqrt_count * sqrt_count - _ANSCOMBE_OFFSET, lit(0.0))

    return model.transform(daily_df.filter(~is_training)).select(
        "order_date",
        "actual_rows",
        to_count(0).alias("expected_rows"),
        to_count(-margin).alias("lower_bound"),
        to_count(margin).alias("upper_bound"),
        (~col("actual_rows").between(to_count(-margin), to_count(margin))).alias(
            "anomalous"
        ),
    )


def _daily_counts(orders: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return ``actual_rows`` for every day in the range, with 0 for days without orders."""
    date_spine = orders.sparkSession.range(
        (last_day + timedelta(1) - first_day).days
    ).select(
        date_add(lit(first_day), col("id").cast("int")).alias("order_date"),
        lit(0).alias("rows"),
    )
    orders_in_range = orders.filter(col("order_date").between(first_day, last_day))
    combined = date_spine.union(orders_in_range.select("order_date", lit(1)))
    return combined.groupBy("order_date").agg(F.sum("rows").alias("actual_rows"))


def _calendar_features(first_day: date, learn_until: date) -> Column:
    elapsed_years = datediff("order_date", lit(first_day)) / YEAR_DAYS
    weekday_dummies = [
        (weekday("order_date") == day).cast("double") for day in range(1, 7)
    ]
    # Separating yearly seasonality from the trend requires at least a year of history.
    harmonics = YEARLY_HARMONICS if (learn_until - first_day).days >= YEAR_DAYS else 0
    fourier_terms = [
        trig_fn(2 * math.pi * harmonic * elapsed_years)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (sin, cos)
    ]
    return array_to_vector(array(elapsed_years, *weekday_dummies, *fourier_terms))
