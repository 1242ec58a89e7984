"""A quality classifier: regularised discriminant analysis (Friedman, JASA 1989) of text statistics.

Each class is modelled as a multivariate normal distribution. Its covariance is shrunk towards the
pooled covariance and then towards a spherical one, with weights selected by cross-validation. A
text is scored by the difference between its two class log densities.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagemill.llm.arrays import list_array_to_matrix, matrix_to_list_array
from wagemill.llm.passes import passes_over
from wagemill.llm.selection import KeyFilter
from wagemill.llm.tasks import map_batches, map_texts
from wagemill.llm.text_statistics import STATISTICS, compute_text_statistics
from wagemill.relational.keyed import lookup, summarize
from wagemill.sources.scratch import materialize

NUM_FOLDS = 4

# Grid of (pooled, spherical) covariance weights to search. Ties go to the earliest entry.
SHRINKAGE_GRID = tuple(product((0.5, 0.1, 0.8), (0.1, 0.01, 0.3)))

_MOMENT_MATRIX_DIM = 1 + len(STATISTICS)


class ClassDensity(NamedTuple):
    """A prior-weighted normal density. ``whitening`` is the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_height: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            (statistics - self.mean) @ self.whitening.T
        ).sum(axis=1)
        return self.log_height - squared_mahalanobis / 2


class QualityModel(NamedTuple):
    poor: ClassDensity
    good: ClassDensity

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the ``good`` class for each row."""
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on all ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Only aggregated sums are collected to the driver. Duplicate labels count once; ids with
    conflicting labels, null ids and other label values are ignored. If either class has no
    examples, all texts get the same score, which is 0.5 if both are empty.
    """
    valid_labels = labels.filter("quality IN (0, 1)")
    label_ranges = summarize(
        valid_labels,
        ["doc_id"],
        "int(min(quality)) AS label",
        "max(quality) AS highest",
    )
    with passes_over(docs):
        consistent_labels = materialize(
            label_ranges.filter("label = highest").drop("highest")
        )
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        features = map_texts(
            KeyFilter(consistent_labels.select("doc_id"), "doc_id").inside(texts),
            _featurize_batch,
            "doc_id long, statistics array<double>",
        )
        fold_expr = f"pmod(xxhash64(statistics), {NUM_FOLDS}) AS fold"
        examples = materialize(
            lookup(features, consistent_labels, ["doc_id"], "inner").selectExpr(
                "*", fold_expr
            )
        )
        moments = _sum_over_batches(
            examples,
            _compute_moments,
            (NUM_FOLDS, 2, _MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM),
        )
        return _fit_from_moments(
            moments.sum(axis=0), *_select_shrinkage(examples, moments)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    A null text is scored as an empty string, whose statistics are all zero. Empty input gives an
    empty result.
    """

    def score_batch(rows: pa.RecordBatch) -> list:
        return [rows["doc_id"], model.scores(compute_text_statistics(rows["text"]))]

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_texts(texts, score_batch, "doc_id long, score double")


def _featurize_batch(rows: pa.RecordBatch) -> list:
    return [rows["doc_id"], matrix_to_list_array(compute_text_statistics(rows["text"]))]


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable, shape: Sequence[int]
) -> np.ndarray:
    """Sum ``batch_fn(statistics, labels, folds)``, an array of ``shape``, over all batches."""

    def compute_partial_sums(rows: pa.RecordBatch) -> list:
        labels = rows["label"].to_numpy()
        folds = rows["fold"].to_numpy()
        values = batch_fn(
            list_array_to_matrix(rows["statistics"]), labels, folds
        ).ravel()
        return [np.arange(len(values)), values]

    partial_sums = map_batches(
        examples, compute_partial_sums, "cell long, value double"
    )
    sums = np.zeros(shape)
    for flat_index, value in summarize(partial_sums, ["cell"], "sum(value)").collect():
        sums.flat[flat_index] = value
    return sums


def _compute_moments(
    statistics: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of ``[1, statistics]`` for each fold and class."""
    design_matrix = np.column_stack([np.ones(len(labels)), statistics])
    groups = (
        design_matrix[folds * 2 + labels == group] for group in range(NUM_FOLDS * 2)
    )
    return np.array([group.T @ group for group in groups])


def _select_shrinkage(examples: DataFrame, moments: np.ndarray) -> tuple[float, float]:
    """Return the shrinkage weights with the lowest cross-validated squared error."""
    train_moments = moments.sum(axis=0) - moments
    models = [
        [_fit_from_moments(split, *shrinkage) for shrinkage in SHRINKAGE_GRID]
        for split in train_moments
    ]

    def compute_squared_errors(
        statistics: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        errors = np.zeros(len(SHRINKAGE_GRID))
        for fold, candidates in enumerate(models):
            scores = [model.scores(statistics[folds == fold]) for model in candidates]
            errors += np.square(scores - labels[folds == fold]).sum(axis=1)
        return errors

    return SHRINKAGE_GRID[
        _sum_over_batches(examples, compute_squared_errors, [len(SHRINKAGE_GRID)])
        .round(6)
        .argmin()
    ]


def _fit_from_moments(
    moments: np.ndarray, pooled_weight: float, spherical_weight: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    identity = np.eye(len(STATISTICS))
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(ClassDensity(identity[0], 0 * identity, p) for p in log_priors)
        )

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # The target is spherical after standardising by within-class plus between-class variance.
    spherical_cov = np.diag(np.diag(pooled_cov) + np.var(means, axis=0) + 1e-4)
    densities = []
    for mean, class_cov, log_prior in zip(means, covariances, log_priors):
        blended_cov = (1 - pooled_weight) * class_cov + pooled_weight * pooled_cov
        scale = max(np.mean(np.diag(blended_cov) / np.diag(spherical_cov)), 1e-2)
        cholesky_factor = np.linalg.cholesky(
            (1 - spherical_weight) * blended_cov
            + spherical_weight * scale * spherical_cov
        )
        log_height = log_prior - np.log(np.diag(cholesky_factor)).sum()
        densities.append(ClassDensity(mean, np.linalg.inv(cholesky_factor), log_height))
    return QualityModel(*densities)
