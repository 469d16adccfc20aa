"""Minimum covariance determinant (MCD) estimation for many groups at once. Built-in functions only.

A group's estimate is the mean and covariance of its h-subset: the half of its points whose covariance has the smallest
determinant (Rousseeuw and Van Driessen, 1999). A concentration step (C-step) refits on the half closest to the current
estimate. Here each step is a single pass over all points of all groups: tasks pre-aggregate moments into narrow
distance bins (the ``ring`` column), and the h-subset is built from the nearest bins, with a fractional weight on the
last one. A single task therefore receives only a few hundred partial sums for a group, regardless of its size.

The h-subset's covariance can be singular, so a small regularization term (the ``guard_i`` columns) is added to its
diagonal. The term is derived from each feature's robust scale within the group, and is negligible unless half of the
points have the same value for that feature.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escheat.operators.joins import skew_join, union_all
from escheat.scratch import materialize

_DISTANCE_BINS_PER_LOG_UNIT = 32
_REWEIGHTED_SHARE = 0.975
_SCOPES_PER_FILE = 1_000
# Regularization as a fraction of a feature's scale. It increases the variance by about 0.1%.
_REGULARIZATION = 0.03
# Width of the shortest interval containing 45% of a normal distribution, in standard deviations.
_NORMAL_SCALE_FACTOR = 1.1955


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the CDF of the chi-square distribution with ``dof`` degrees of freedom at ``value``."""
    half_value, shape = value / 2, dof / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(600)
    )


def chi_square_quantile(share: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance that contains ``share`` of a multivariate normal."""
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def _consistency_factor(share: float, dof: int) -> float:
    """Return the factor that corrects a covariance estimated from the central ``share`` of a normal distribution."""
    return share / chi_square_cdf(chi_square_quantile(share, dof), dof + 2)


def _feature_index_pairs(features: Sequence[str]) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(features)), 2))


def squared_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance between a point and the estimate joined to its row."""
    deviations = [f"({name} - mean_{i})" for i, name in enumerate(features)]
    terms = [
        f"{1 + (i != j)} * precision_{i}_{j} * {deviations[i]} * {deviations[j]}"
        for i, j in _feature_index_pairs(features)
    ]
    return F.expr(" + ".join(terms))


def _moment_aggregates(features: Sequence[str]) -> dict[str, str]:
    """Return the SQL aggregates needed to compute a mean and covariance, keyed by output column name."""
    sums = {f"sum_{i}": f"sum({name})" for i, name in enumerate(features)}
    products = {
        f"sum_{i}_{j}": f"sum({features[i]} * {features[j]})"
        for i, j in _feature_index_pairs(features)
    }
    return {"n": "double(count(*))", **sums, **products}


def _regularization_columns(features: Sequence[str]) -> list[str]:
    return [f"guard_{i}" for i in range(len(features))]


def _add_covariances(
    moments: DataFrame, features: Sequence[str], factor: float = 1.0
) -> DataFrame:
    """Add the means as ``mean_i`` and the covariance entries, scaled by ``factor``, as ``cell_i_j``."""
    with_means = moments.selectExpr(
        "*", *(f"sum_{i} / n AS mean_{i}" for i in range(len(features)))
    )
    cells = (
        f"{factor}d * (sum_{i}_{j} / n - mean_{i} * mean_{j}) AS cell_{i}_{j}"
        for i, j in _feature_index_pairs(features)
    )
    return with_means.selectExpr("*", *cells)


def _invert_covariances(covariances: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the inverse and ``log_det`` of each regularized covariance matrix using the sweep operator."""
    pairs = _feature_index_pairs(features)
    means = [f"mean_{i}" for i in range(len(features))]
    passthrough_columns = [
        "scope",
        "start",
        "last_log_det",
        *_regularization_columns(features),
        *means,
    ]

    def cell(i: int, j: int) -> str:
        return f"cell_{min(i, j)}_{max(i, j)}"

    def sweep_cell(i: int, j: int, k: int) -> str:
        if k not in (i, j):
            return f"{cell(i, j)} - {cell(i, k)} * {cell(k, j)} / {cell(k, k)}"
        return f"{-1 if i == j else cell(i, j)} / {cell(k, k)}"

    cells = [
        f"{cell(i, j)} + {int(i == j)} * guard_{i} * guard_{i} AS {cell(i, j)}"
        for i, j in pairs
    ]
    matrix = covariances.selectExpr(*passthrough_columns, "0d AS log_det", *cells)
    for k in range(len(features)):
        cells = [f"{sweep_cell(i, j, k)} AS {cell(i, j)}" for i, j in pairs]
        matrix = matrix.selectExpr(
            *passthrough_columns, f"log_det + ln({cell(k, k)}) AS log_det", *cells
        )
    return matrix.selectExpr(
        *passthrough_columns,
        "log_det",
        *(f"-{cell(i, j)} AS precision_{i}_{j}" for i, j in pairs),
    )


def _initial_estimates(
    points: DataFrame, features: Sequence[str], min_scale: float, seeded_starts: int
) -> DataFrame:
    """Build the initial estimates: start -2 is classical, -1 uses medians and robust scales, and the rest are seeded."""
    moment_aggs = [
        F.expr(f"{agg_sql} AS {name}")
        for name, agg_sql in _moment_aggregates(features).items()
    ]
    # Rounding limits the number of distinct values that the exact percentile aggregate has to buffer.
    rounding_step = min_scale / 10
    probabilities = [n / 20 for n in range(21)]
    quantiles = [
        F.percentile(
            F.rint(F.col(name) / rounding_step) * rounding_step, probabilities
        ).alias(name)
        for name in features
    ]
    classical = _add_covariances(
        points.groupBy("scope").agg(*moment_aggs, *quantiles), features
    )
    scales = [
        F.array_min(
            F.zip_with(F.slice(name, 10, 12), name, lambda high, low: high - low)
        )
        / _NORMAL_SCALE_FACTOR
        for name in features
    ]
    robust = {f"mean_{i}": F.col(name)[10] for i, name in enumerate(features)}
    robust |= {
        f"cell_{i}_{j}": scales[i] ** 2 if i == j else F.lit(0.0)
        for i, j in _feature_index_pairs(features)
    }
    columns = {
        name: F.when(F.col("start") == -1, value).otherwise(F.col(name))
        for name, value in robust.items()
    }
    columns |= {
        name: F.greatest(_REGULARIZATION * scale, min_scale - scale)
        for name, scale in zip(_regularization_columns(features), scales)
    }
    starts = classical.withColumn("start", F.explode(F.lit([-2, -1]))).withColumns(
        columns
    )
    if seeded_starts:
        candidates = points.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.lit(seeded_starts - 1)))
        )
        rank = F.row_number().over(
            Window.partitionBy("scope", "start").orderBy(F.xxhash64("start", *features))
        )
        simplices = candidates.withColumn("place", rank).filter(
            F.col("place") <= len(features) + 1
        )
        seeded = _add_covariances(
            simplices.groupBy("scope", "start").agg(*moment_aggs), features
        )
        regularization = starts.filter("start = -1").select(
            "scope", *_regularization_columns(features)
        )
        starts = union_all([starts, seeded.join(regularization, "scope")])
    starts = _invert_covariances(
        starts.withColumn("last_log_det", F.lit(math.inf)), features
    )
    return starts.withColumn("log_det", F.lit(math.inf))


def _refit_estimates(
    points: DataFrame,
    estimates: DataFrame,
    features: Sequence[str],
    bin_weight: Column,
    share: float,
) -> DataFrame:
    """Refit from distance bins weighted by ``bin_weight``, which covers about ``share`` of a normally distributed scope."""
    moments = _moment_aggregates(features)
    group_keys = ["scope", "start", "log_det", *_regularization_columns(features)]
    distance_bin = F.floor(
        _DISTANCE_BINS_PER_LOG_UNIT
        * F.log1p(F.greatest(squared_distance(features), F.lit(0.0)))
    )
    bins = skew_join(points, estimates, ["scope"]).groupBy(
        *group_keys, distance_bin.alias("ring")
    )
    bins = bins.agg(
        *(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in moments.items())
    ).withColumn("taken", bin_weight)
    weighted_moments = bins.groupBy(*group_keys).agg(
        *(F.expr(f"sum(taken * {name}) AS {name}") for name in moments)
    )
    covariances = _add_covariances(
        weighted_moments, features, _consistency_factor(share, len(features))
    )
    return _invert_covariances(
        covariances.withColumnRenamed("log_det", "last_log_det"), features
    )


def materialize_per_scope(df: DataFrame, n_scopes: int) -> DataFrame:
    """Materialize a DataFrame with one or two rows per scope into a small number of files.

    Many small files would inflate Spark's size estimate and prevent a broadcast join.
    """
    return materialize(df.coalesce(n_scopes // _SCOPES_PER_FILE + 1))


def _h_subset_weight(features: Sequence[str]) -> Column:
    """Return the fraction of a distance bin in the h-subset: the (n + p + 1) div 2 nearest of n points with p features."""
    fit_window = Window.partitionBy("scope", "start")
    subset_size = F.floor((F.sum("n").over(fit_window) + len(features) + 1) / 2)
    n_closer = F.sum("n").over(fit_window.orderBy("ring")) - F.col("n")
    return F.least(
        F.greatest((subset_size - n_closer) / F.col("n"), F.lit(0.0)), F.lit(1.0)
    )


def run_concentration_steps(
    points: DataFrame,
    features: Sequence[str],
    n_scopes: int,
    min_scale: float = 0.02,
    seeded_starts: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the raw MCD estimate for each ``scope``. ``points`` must be materialized and its ``features`` finite.

    Each start runs C-steps until its log determinant decreases by less than ``tolerance``, and is then excluded from
    further iterations. Regularization bounds the determinant from below, which guarantees convergence. There are two
    fixed starts, plus ``seeded_starts`` initialized from simplices of points, which help small groups with many local
    optima. A feature with the same value for half of the points gets a scale of ``min_scale``. ``n_scopes`` is only
    used to size tasks, so an upper bound is sufficient.

    Returns:
        ``scope``, ``log_det``, and the ``mean_i`` and ``precision_i_j`` columns used by ``squared_distance``.
    """
    if min(tolerance, min_scale) <= 0:
        raise ValueError("the tolerance and the least spread must be positive")
    n_fits = n_scopes * (1 + seeded_starts)
    subset_weight = _h_subset_weight(features)
    is_improving = (
        F.nanvl(F.col("last_log_det") - F.col("log_det"), F.lit(0.0)) >= tolerance
    )
    active = materialize_per_scope(
        _initial_estimates(points, features, min_scale, seeded_starts), n_fits
    )
    converged = []
    while not converged or not active.isEmpty():
        estimates = materialize_per_scope(
            _refit_estimates(points, active, features, subset_weight, share=0.5), n_fits
        )
        converged.append(estimates.filter(~is_improving))
        active = estimates.filter(is_improving)

    rank = F.row_number().over(
        Window.partitionBy("scope").orderBy(F.round("log_det", 9), "start")
    )
    return materialize_per_scope(
        union_all(converged)
        .withColumn("place", rank)
        .filter("place = 1")
        .drop("place"),
        n_scopes,
    )


def fit_mcd(
    points: DataFrame, features: Sequence[str], n_scopes: int, **options: float
) -> DataFrame:
    """Compute reweighted MCD estimates by refitting each ``run_concentration_steps`` estimate on its inliers."""
    raw_estimates = run_concentration_steps(points, features, n_scopes, **options)
    max_inlier_bin = _DISTANCE_BINS_PER_LOG_UNIT * math.log1p(
        chi_square_quantile(_REWEIGHTED_SHARE, len(features))
    )
    inlier_weight = F.when(F.col("ring") <= max_inlier_bin, 1.0).otherwise(
        _h_subset_weight(features)
    )
    return _refit_estimates(
        points, raw_estimates, features, inlier_weight, _REWEIGHTED_SHARE
    ).drop("start", "last_log_det", *_regularization_columns(features))
