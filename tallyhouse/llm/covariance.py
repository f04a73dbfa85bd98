"""Distributed minimum covariance determinant (MCD) estimation per group, without sampling.

The MCD estimate is the mean and covariance of the subset of a group's points whose covariance has
the smallest determinant. It is computed with concentration steps (Rousseeuw and Van Driessen,
1999): select the points closest to the current estimate, then refit. Each step is one aggregation
that sums the points' moments by distance bin, so no task has to hold a whole group in memory.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    percentile_approx,
    struct,
    var_pop,
)

from tallyhouse.llm.tasks import map_groups
from tallyhouse.operators.keyed import union_all
from tallyhouse.session import attach_observation
from tallyhouse.sources.workspace import Workspace

_ESTIMATE_SCHEMA = (
    "group string, start int, n_rows long, location array<double>, precision array<double>,"
    " log_determinant double, settled boolean"
)
_BINS_PER_LOG_UNIT = 32
# An estimate has converged once a step reduces its determinant by less than about 1%.
_TOLERANCE = 0.01


def fit_robust_covariance(
    work: Workspace,
    points: DataFrame,
    floors: Sequence[float],
    coverage: float = 0.75,
    min_rows: int = 30,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate the ``location`` and row-major ``precision`` matrix of each ``group``.

    ``points`` has a ``group`` column and a ``point`` array column. Groups with fewer than
    ``min_rows`` points are skipped. ``floors`` sets a minimum standard deviation per coordinate,
    which keeps the covariance invertible when most points are identical. Up to ``1 - coverage`` of
    a group can be arbitrary outliers. The fit is initialised from both the medians and the means,
    and the result with the smaller determinant is returned.
    """
    n_dims = len(floors)
    estimates = work.store(_starts(points, floors, min_rows))
    step_results = []
    for step in range(1, max_steps + 1):
        updated = map_groups(
            _moments_by_distance(points, estimates, n_dims),
            ["group", "start"],
            _concentration_step,
            _ESTIMATE_SCHEMA,
            floors=np.array(floors),
            coverage=coverage,
            tolerance=_TOLERANCE if step < max_steps else math.inf,
        )
        updated, observation = attach_observation(
            updated, moving=count_if(~col("settled"))
        )
        step_results.append(work.store(updated))
        estimates = step_results[-1].filter(~col("settled"))
        if not observation.get["moving"]:
            break
    best = F.min(struct("log_determinant", "location", "precision")).alias("best")
    converged = union_all(step_results).filter("settled")
    return (
        converged.groupBy("group")
        .agg(best)
        .select("group", "best.location", "best.precision")
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``location`` and ``precision``."""
    terms = [
        f"{1 + (i != j)} * (point[{i}] - location[{i}]) * (point[{j}] - location[{j}])"
        f" * precision[{i * n_dims + j}]"
        for i, j in itertools.combinations_with_replacement(range(n_dims), 2)
    ]
    return expr(f"greatest({' + '.join(terms)}, 0)")


def chi_squared_cdf(value: float, degrees: int) -> float:
    """Compute the chi-squared CDF using the power series of the lower incomplete gamma function."""
    half = value / 2
    shapes = (degrees / 2 + term for term in range(int(value) + 100))
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes)


@functools.cache
def chi_squared_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(40):
        middle = (low + high) / 2
        is_below = chi_squared_cdf(middle, degrees) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _starts(points: DataFrame, floors: Sequence[float], min_rows: int) -> DataFrame:
    """Build two initial diagonal estimates per group: one from quartiles, one from moments."""
    axes = range(len(floors))
    summaries = points.groupBy("group").agg(
        count("*").alias("n_rows"),
        *(
            percentile_approx(col("point")[i], [0.25, 0.5, 0.75]).alias(f"q{i}")
            for i in axes
        ),
        *(avg(col("point")[i]).alias(f"mean{i}") for i in axes),
        *(var_pop(col("point")[i]).alias(f"variance{i}") for i in axes),
    )

    def build_estimate(
        start_id: int, centre_template: str, variance_template: str
    ) -> Column:
        diagonal = [
            f"1 / ({variance_template.format(i)} + {floors[i] ** 2}D)" for i in axes
        ]
        matrix = [diagonal[i] if i == j else "0D" for i in axes for j in axes]
        return struct(
            lit(start_id).alias("start"),
            expr(f"array({', '.join(centre_template.format(i) for i in axes)})").alias(
                "location"
            ),
            expr(f"array({', '.join(matrix)})").alias("precision"),
            lit(math.inf).alias("log_determinant"),
        )

    # The interquartile range of a normal distribution is 1.349 standard deviations.
    initial_estimates = array(
        build_estimate(0, "q{0}[1]", "pow((q{0}[2] - q{0}[0]) / 1.349, 2)"),
        build_estimate(1, "mean{0}", "variance{0}"),
    )
    return summaries.filter(col("n_rows") >= min_rows).select(
        "group", inline(initial_estimates)
    )


def _moments_by_distance(
    points: DataFrame, estimates: DataFrame, n_dims: int
) -> DataFrame:
    distance_bin = floor(
        _BINS_PER_LOG_UNIT * log1p(squared_mahalanobis_distance(n_dims))
    ).alias("bin")
    pairs = itertools.combinations_with_replacement(range(n_dims), 2)
    sums = [
        "count(*)",
        *(f"sum(point[{i}])" for i in range(n_dims)),
        *(f"sum(point[{i}] * point[{j}])" for i, j in pairs),
    ]
    # Grouping by the join key itself would force each group into one task. An equivalent expression
    # lets Spark split a skewed group in the join and partially aggregate before the shuffle.
    group_key = greatest("group", "group").alias("group")
    return (
        points.join(estimates, "group")
        .groupBy(group_key, "start", "log_determinant", distance_bin)
        .agg(expr(f"array({', '.join(sums)})").alias("moments"))
    )


def _concentration_step(
    bins: pa.Table, floors: np.ndarray, coverage: float, tolerance: float
) -> pa.Table:
    """Refit on the closest ``coverage`` fraction of points, giving the cutoff bin partial weight."""
    n_dims = len(floors)
    moments = np.array(bins.sort_by("bin")["moments"].to_pylist())
    counts = moments[:, 0]
    support_size = coverage * counts.sum()
    means = (
        np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
        @ moments
        / support_size
    )
    location = means[1 : n_dims + 1]
    products = np.zeros((n_dims, n_dims))
    products[np.triu_indices(n_dims)] = means[n_dims + 1 :]
    covariance = products + np.triu(products, 1).T - np.outer(location, location)
    # Consistency correction: trimmed normal data retains only this fraction of its variance.
    variance_fraction = (
        chi_squared_cdf(chi_squared_quantile(coverage, n_dims), n_dims + 2) / coverage
    )
    covariance = covariance / variance_fraction + np.diag(floors**2)
    log_determinant = np.linalg.slogdet(covariance).logabsdet
    return pa.table(
        {
            "group": bins["group"][:1],
            "start": bins["start"][:1],
            "n_rows": [int(counts.sum())],
            "location": [location],
            "precision": [np.linalg.inv(covariance).ravel()],
            "log_determinant": [log_determinant],
            "settled": [
                bins["log_determinant"][0].as_py() - log_determinant <= tolerance
            ],
        }
    )
