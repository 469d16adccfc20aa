"""Distributed regularised quadratic discriminant analysis (Friedman, 1989) for binary classification.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance, then towards a multiple
of the overall feature variances. Training takes two passes and shuffles only partial sums: the first computes the
moments of each fold and class, and the second computes the held-out loss of each shrinkage setting.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 4
_MIN_VARIANCE = 1e-9
# Clip the per-row loss so that a few mislabelled rows cannot dominate the choice of shrinkage.
_MAX_LOG_LOSS = -math.log(1e-3)


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking a class covariance towards the ``pooled`` covariance, then the ``diagonal`` target."""

    pooled: float
    diagonal: float


SHRINKAGE_GRID = tuple(
    Shrinkage(*weights)
    for weights in product((0.0, 0.1, 0.3, 0.6, 0.9), (0.003, 0.03, 0.1, 0.3))
)


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution. The inverse Cholesky factor is precomputed, so a distance is one triangular product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    @staticmethod
    def of(mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        return Gaussian(
            mean,
            np.tril(np.linalg.inv(np.linalg.cholesky(covariance))),
            math.log(prior),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        # Use einsum because a regular matrix product would start one thread per core in every task.
        whitened = np.einsum("ij,nj->ni", self.inverse_factor, points - self.mean)
        return (
            self.log_prior
            + np.log(self.inverse_factor.diagonal()).sum()
            - (whitened**2).sum(1) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted binary classifier, with ``classes`` holding the Gaussians for labels 0 and 1.

    If either label has no training rows, ``classes`` is empty and every prediction is ``prior``, the class 1 prior.
    """

    classes: tuple[Gaussian, ...]
    prior: float
    shrinkage: Shrinkage

    @staticmethod
    def of(moments: np.ndarray, shrinkage: Shrinkage) -> "Discriminant":
        """Fit from each class's summed outer products of (1, x), which hold its count, sums and sums of products."""
        counts = moments[:, 0, 0]
        total_moments = moments.sum(0)
        if not counts.all():
            return Discriminant(
                (), float(counts[1] + 1) / float(counts.sum() + 2), shrinkage
            )
        means = moments[:, 0, 1:] / counts[:, None]
        priors = counts / counts.sum()
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        variances = np.maximum(
            total_moments.diagonal()[1:] / counts.sum() - (priors @ means) ** 2,
            _MIN_VARIANCE,
        )
        classes = []
        for mean, covariance, prior in zip(means, covariances, priors):
            blended = (
                1 - shrinkage.pooled
            ) * covariance + shrinkage.pooled * np.tensordot(priors, covariances, 1)
            # Floor the scale so that a class with one row or identical rows gets the variance one outlier would add.
            scale = max(np.mean(blended.diagonal() / variances), 1 / counts.sum())
            shrunk = (
                1 - shrinkage.diagonal
            ) * blended + shrinkage.diagonal * scale * np.diag(variances)
            classes.append(Gaussian.of(mean, shrunk, prior))
        return Discriminant(tuple(classes), float(priors[1]), shrinkage)

    def log_odds(self, points: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(points), math.log(self.prior / (1 - self.prior)))
        return self.classes[1].log_density(points) - self.classes[0].log_density(points)

    def log_odds_of(self, features: Column) -> Column:
        """Return the log-odds of class 1 for a column of non-null feature arrays."""

        @F.arrow_udf("double")
        def log_odds(vectors: pa.Array) -> pa.Array:
            return pa.array(self.log_odds(_to_feature_matrix(vectors)))

        return log_odds(features)


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sum_by_fold_and_label(
    examples: DataFrame, shape: tuple[int, ...], statistic_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum ``statistic_fn(points, fold, label)`` over all batches, grouped by fold and label."""
    totals = np.zeros((N_FOLDS, 2, *shape))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((N_FOLDS, 2, *shape))
        for batch in batches:
            points = _to_feature_matrix(batch["features"])
            folds = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            for fold, label in np.ndindex(N_FOLDS, 2):
                partial_sums[fold, label] += statistic_fn(
                    points[(folds == fold) & (labels == label)], fold, label
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sums),
                "value": partial_sums[partial_sums != 0],
            }
        )

    for cell, value in (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        totals.flat[cell] = value
    return totals


def fit_discriminant(
    examples: DataFrame,
    n_features: int,
    shrinkages: Sequence[Shrinkage] = SHRINKAGE_GRID,
) -> Discriminant:
    """Fit a classifier on a materialized table of ``features`` (finite, non-null) and ``label`` (0 or 1).

    Selects the entry of ``shrinkages`` with the lowest cross-validated log loss, taking the first on ties. Duplicate
    rows are assigned to the same fold.
    """
    with_folds = examples.select(
        "features",
        "label",
        F.pmod(F.xxhash64("features"), F.lit(N_FOLDS)).alias("fold"),
    )

    def sum_outer_products(points: np.ndarray, fold: int, label: int) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(points)), points])
        return np.einsum("ni,nj->ij", augmented, augmented)

    moments = _sum_by_fold_and_label(
        with_folds, (n_features + 1, n_features + 1), sum_outer_products
    )
    train_moments = [np.delete(moments, fold, axis=0).sum(0) for fold in range(N_FOLDS)]
    candidates = [
        [Discriminant.of(fold_moments, shrinkage) for shrinkage in shrinkages]
        for fold_moments in train_moments
    ]

    def sum_log_losses(points: np.ndarray, fold: int, label: int) -> np.ndarray:
        negative_margins = np.array(
            [
                (1 - 2 * label) * candidate.log_odds(points)
                for candidate in candidates[fold]
            ]
        )
        return np.minimum(np.logaddexp(0, negative_margins), _MAX_LOG_LOSS).sum(1)

    best_idx = np.argmin(
        _sum_by_fold_and_label(with_folds, (len(shrinkages),), sum_log_losses)
        .sum((0, 1))
        .round(6)
    )
    return Discriminant.of(moments.sum(0), shrinkages[best_idx])
