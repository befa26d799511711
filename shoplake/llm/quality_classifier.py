"""Calibrated quality scoring from text statistics using kernel ridge regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the
model linear. Each task computes partial sums of the normal equations, so all labels are used and
only one small matrix per fold is collected to the driver. Isotonic regression on the out-of-fold
predictions then calibrates raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    log1p,
    pmod,
    stddev_pop,
    xxhash64,
)

from shoplake.llm.frames import alias_columns, store
from shoplake.llm.text_statistics import (
    COUNT_COLUMNS,
    RATIO_FEATURES,
    feature,
    join_quality_labels,
)
from shoplake.tasks import Batches, map_batches, register_pickle_by_value

NUM_FOLDS = 4
# Bin width for calibration. Raw scores are clipped to [-1, 2], so outliers fall in the edge bins.
CALIBRATION_STEP = 0.002
BATCH_SIZE = 4096
# Lower bound on feature scale, so a near-constant ratio cannot dominate the kernel distance.
MIN_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatureMap:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel, plus a bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, components: int, seed: int
    ) -> FourierFeatureMap:
        """Sample a random feature map for the kernel exp(-|(x - y) / length_scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), components))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, components))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        features = np.cos(vectors @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(vectors))])

    def in_chunks(self, vectors: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Transform ``vectors`` in batches, yielding each batch's row slice and Fourier features."""
        matrix = vectors.flatten().to_numpy().reshape(-1, len(self.frequencies))
        for start in range(0, len(matrix), BATCH_SIZE):
            rows = slice(start, start + BATCH_SIZE)
            yield rows, self(matrix[rows])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` over Fourier features, with isotonic calibration.

    The calibration curve maps ``raw_scores`` to the probabilities in ``chances``.
    """

    mapping: FourierFeatureMap
    weights: np.ndarray
    raw_scores: np.ndarray
    chances: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the quality label is 1, to the output of ``add_text_statistics``.

        The score depends only on the row's full, untruncated text, so duplicate rows score the same
        and nulls in other columns have no effect. Null and empty texts are scored with all-zero
        statistics. An existing ``score`` column is overwritten, and empty input returns an empty
        DataFrame.
        """

        def predict_proba(vectors: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    features @ self.weights
                    for _, features in self.mapping.in_chunks(vectors)
                ]
            )
            # Round because floating-point error in the matrix product depends on a row's position in its batch.
            return pa.array(np.interp(scores.round(9), self.raw_scores, self.chances))

        register_pickle_by_value()
        return doc_stats.withColumn(
            "score", arrow_udf(predict_proba, "double")(_feature_vector())
        )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    components: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on every row of ``doc_stats`` that has a ``quality`` label.

    ``bandwidth`` is the kernel width in standard deviations of each feature. Null and conflicting
    labels are ignored, and duplicate rows count once. With no labels, every score is 0.5.
    """
    fold = pmod(xxhash64(lit(seed), *COUNT_COLUMNS), lit(NUM_FOLDS))
    examples = store(
        join_quality_labels(doc_stats, labels).select(
            "quality", *alias_columns(point=_feature_vector(), fold=fold)
        )
    )
    stddevs = examples.agg(
        *(stddev_pop(col("point")[i]) for i in range(len(RATIO_FEATURES) + 1))
    ).first()
    scales = np.maximum([round(stddev or 0.0, 6) for stddev in stddevs], MIN_SCALE)
    feature_map = FourierFeatureMap.draw(bandwidth * scales, components, seed)

    equations = _compute_normal_equations(examples, feature_map)
    total = equations.sum(axis=0)
    oof_weights = np.array(
        [_solve_ridge(total - fold_equations, ridge) for fold_equations in equations]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total, ridge),
        *_calibrate(examples, feature_map, oof_weights),
    )


def fit_isotonic_regression(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending ``scores`` and return each pool's mean score and rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, rates * counts, counts]):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, rate_sums, sizes = np.array(pools).T
    return score_sums / sizes, np.clip(rate_sums / sizes, 0, 1)


def _feature_vector() -> Column:
    """Build the kernel's input vector, log-transformed so outliers do not dominate the feature scale."""
    return array(*map(log1p, [col("n_words"), *map(feature, RATIO_FEATURES)]))


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Compute the matrix Z'[Z y] for each fold, where Z holds its Fourier features and y its labels."""
    dim = len(feature_map.phases) + 1

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((NUM_FOLDS, dim, dim + 1))
        for batch in batches:
            for rows, features in feature_map.in_chunks(batch["point"]):
                augmented = np.column_stack(
                    [features, batch["quality"][rows].to_numpy()]
                )
                for fold in range(NUM_FOLDS):
                    fold_matrix = augmented[batch["fold"][rows].to_numpy() == fold]
                    sums[fold] += (fold_matrix.T @ fold_matrix)[:-1]
        yield pa.record_batch(
            {
                "line": np.arange(NUM_FOLDS * dim),
                "sums": list(sums.reshape(-1, dim + 1)),
            }
        )

    partial_sums = map_batches(
        examples, compute_partial_sums, "line long, sums array<double>"
    )
    totals = partial_sums.groupBy("line").agg(
        vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
    )
    table = totals.toArrow()
    equations = np.zeros((NUM_FOLDS * dim, dim + 1))
    equations[table["line"].to_numpy()] = (
        table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dim + 1)
    )
    return equations.reshape(NUM_FOLDS, dim, dim + 1)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, feature_map: FourierFeatureMap, oof_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve that maps out-of-fold scores to the positive label rate."""

    def predict_out_of_fold(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (
            (features * oof_weights[folds[rows].to_numpy()]).sum(1)
            for rows, features in feature_map.in_chunks(vectors)
        )
        return pa.array(
            np.rint(np.concatenate(list(scores)).clip(-1, 2) / CALIBRATION_STEP)
            * CALIBRATION_STEP
        )

    register_pickle_by_value()
    scored = examples.withColumn(
        "raw", arrow_udf(predict_out_of_fold, "double")("point", "fold")
    )
    score_bins = sorted(scored.groupBy("raw").agg(avg("quality"), count("*")).collect())
    return fit_isotonic_regression(*np.array(score_bins or [(0.0, 0.5, 1)]).T)
