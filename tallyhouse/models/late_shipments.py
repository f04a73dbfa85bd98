"""Predict at order time whether an order will ship after its due date."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    datediff,
    exp,
    floor,
    lit,
    log,
    log2,
    map_from_arrays,
    month,
    signum,
    try_element_at,
    weekday,
    when,
)

from tallyhouse.operators.keyed import lookup
from tallyhouse.session import cut_lineage, cut_lineage_with_metrics

# Lead times are bucketed by day below this limit, and on a log2 scale from it upwards.
DAILY_LEAD_LIMIT = 32
# Pseudo-count of orders used to smooth each level's late rate towards the overall rate.
PRIOR_ORDERS = 10

_CALENDAR_FACTORS = ("lead_days", "weekday", "month")


def is_late() -> Column:
    """Return whether an order shipped after its due date."""
    return F.col("shipped_date") > F.col("required_date")


@dataclass(frozen=True)
class LateShipmentModel:
    """A logistic regression on target-encoded store, lead time, weekday and month.

    A level's *effect* is its smoothed log-odds of shipping late minus the overall log-odds, or 0
    for an unseen level. Store cardinality is unbounded, so store effects stay in a DataFrame; the
    calendar factors have only about a hundred levels in total.
    """

    late_share: float
    store_effects: DataFrame | None = None
    calendar_effects: dict[str, dict[int, float]] | None = None
    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a ``late_probability`` column to ``orders``."""
        if not self.weights:
            return orders.withColumn("late_probability", lit(self.late_share))
        encoded = _with_effects(
            _with_factors(orders), self.store_effects, self.calendar_effects
        )
        terms = [
            F.col("effects")[index] * weight
            for index, weight in enumerate(self.weights)
        ]
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return encoded.select(*orders.columns, probability.alias("late_probability"))


def fit_late_shipments(orders: DataFrame) -> LateShipmentModel:
    """Fit the model on orders with non-null order, required and shipped dates.

    Orders are scanned once and counted per factor combination; the fit iterates over those counts.
    """
    dated_orders = orders.dropna(subset=["order_date", "required_date", "shipped_date"])
    factor_counts, totals = cut_lineage_with_metrics(
        _with_factors(dated_orders)
        .groupBy("store_id", *_CALENDAR_FACTORS)
        .agg(count("*").alias("orders"), count_if(is_late()).alias("late")),
        orders=F.sum("orders"),
        late=F.sum("late"),
    )
    late_share = totals["late"] / totals["orders"] if totals.get("orders") else 0.5
    if not totals.get("orders") or late_share in (0, 1):
        return LateShipmentModel(late_share)

    late = F.sum("late") + PRIOR_ORDERS * late_share
    on_time = F.sum("orders") + PRIOR_ORDERS - late
    effect = (log(late / on_time) - math.log(late_share / (1 - late_share))).alias(
        "effect"
    )
    store_effects = cut_lineage(factor_counts.groupBy("store_id").agg(effect))
    calendar_effects = {factor: {} for factor in _CALENDAR_FACTORS}
    levels = factor_counts.unpivot(
        ["orders", "late"], list(_CALENDAR_FACTORS), "factor", "level"
    )
    for row in levels.groupBy("factor", "level").agg(effect).collect():
        calendar_effects[row.factor][row.level] = row.effect

    training_df = _with_effects(factor_counts, store_effects, calendar_effects).select(
        array_to_vector("effects").alias("features"),
        (F.col("late") / F.col("orders")).alias("label"),
        "orders",
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="orders", regParam=1e-4, tol=1e-3, maxIter=15
    )
    model = regression.fit(cut_lineage(training_df))
    weights = tuple(model.coefficients.toArray().tolist())
    return LateShipmentModel(
        late_share, store_effects, calendar_effects, weights, model.intercept
    )


def _with_factors(orders: DataFrame) -> DataFrame:
    lead_days = datediff("required_date", "order_date")
    abs_days = F.abs(lead_days)
    log_bucket = DAILY_LEAD_LIMIT + floor(log2(abs_days / DAILY_LEAD_LIMIT))
    level = (
        signum(lead_days)
        * when(abs_days < DAILY_LEAD_LIMIT, abs_days).otherwise(log_bucket)
    ).cast("int")
    return orders.withColumns(
        {
            "lead_days": level,
            "weekday": weekday("order_date"),
            "month": month("order_date"),
        }
    )


def _with_effects(
    df: DataFrame,
    store_effects: DataFrame,
    calendar_effects: dict[str, dict[int, float]],
) -> DataFrame:
    effects = [F.col("effect")]
    for factor, levels in calendar_effects.items():
        effect_by_level = map_from_arrays(lit(list(levels)), lit(list(levels.values())))
        effects.append(try_element_at(effect_by_level, F.col(factor)))
    joined = lookup(df, store_effects, "store_id", null_safe=True)
    return joined.withColumn(
        "effects", array(*[coalesce(col, lit(0.0)) for col in effects])
    )
