"""Support vector classification and regression with a linear, RBF or polynomial kernel.

An exact kernel SVM compares all pairs of rows. This module instead compares each row with a fixed number of
landmark rows (the Nystroem method, Williams and Seeger 2001) and fits a linear model to the resulting features
on all rows. The hinge loss is smoothed so that Newton's method applies (Chapelle 2007), and the smoothing
width is reduced in stages until the solution converges to that of the exact hinge loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldcraft.models.base import Learner, Predictor, Trainer, Trial, with_model_output
from foldcraft.models.blocks import (
    BlockTrainer,
    BlockReader,
    mean_and_std,
    apply_matrix_udf,
    power_sums,
    reader,
)
from foldcraft.models.newton import (
    OptimisationProblem,
    class_probabilities,
    log_loss,
    minimise,
    with_intercept,
)
from foldcraft.runtime import map_concurrently

KERNELS = ("linear", "rbf", "poly")
FIT_TOLERANCE = 1e-3
# Half-widths of the hinge's smoothed region. The last one changes a row's loss by at most a quarter of that half-width.
ROUNDINGS = (0.5, 0.15, 0.04, 0.01)
# Curvature floor for rows on the linear part of the loss, so that the Newton step is always defined.
MIN_CURVATURE = 1e-3
# Above this row count, the summed curvature floor makes steps too small to converge, so the damping decays each step.
MAX_STEADILY_DAMPED_ROWS = 25_000
DAMPING_DECAY = 0.25
# Batch size at which the kernel values fit in the CPU cache.
ROWS_PER_STEP = 192
MIN_EIGENVALUE_SHARE = 1e-10


@dataclass(eq=False, kw_only=True)
class SupportVectorMachine(Learner):
    """Support vector machine with regularisation parameter ``c``.

    Attributes:
        gamma: the kernel coefficient; defaults to 1 / (number of features * variance of all feature values).
        degree: the degree of the ``poly`` kernel.
        epsilon: for regression, the largest error that incurs no loss, measured on the standardised label.
        landmarks: the number of rows used to approximate the kernel.
    """

    kernel: str = "rbf"
    c: float = 1.0
    gamma: float | None = None
    degree: int = 3
    epsilon: float = 0.1
    landmarks: int = 256

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.kernel!r}; choose from {', '.join(KERNELS)}."
            )

    def trainer(self, rows: DataFrame) -> Trainer:
        return SupportVectorTrainer(self, rows)


def _integer_power(values: np.ndarray, degree: int) -> np.ndarray:
    """Raise ``values`` to ``degree`` by repeated multiplication, which is much faster than NumPy's general power."""
    if not isinstance(degree, int) or degree < 2:
        return values**degree
    result = values * values
    for _ in range(degree - 2):
        result *= values
    return result


@dataclass(frozen=True)
class KernelMap:
    """Maps rows to features whose dot products approximate the kernel."""

    kernel: str
    gamma: float
    degree: int
    landmarks: np.ndarray
    whitening: np.ndarray | None = None

    @classmethod
    def through(
        cls, landmarks: np.ndarray, kernel: str, gamma: float, degree: int
    ) -> KernelMap:
        if kernel == "linear":
            return cls(kernel, gamma, degree, landmarks[:0])
        eigvals, eigvecs = np.linalg.eigh(
            cls(kernel, gamma, degree, landmarks).similarities(landmarks)
        )
        mask = eigvals > MIN_EIGENVALUE_SHARE * eigvals.max()
        return cls(
            kernel, gamma, degree, landmarks, eigvecs[:, mask] / np.sqrt(eigvals[mask])
        )

    def similarities(self, features: np.ndarray) -> np.ndarray:
        return np.vstack(
            [kernel_values for _, kernel_values in self._in_steps(features)]
        )

    def _in_steps(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and its kernel values against the landmarks."""
        left, right = features, self.landmarks
        if self.kernel == "rbf":
            left = np.column_stack(
                [2 * left, -(left**2).sum(axis=1), np.ones(len(left))]
            )
            right = np.column_stack(
                [right, np.ones(len(right)), -(right**2).sum(axis=1)]
            )
        right = np.ascontiguousarray(self.gamma * right.T)
        for start in range(0, max(len(left), 1), ROWS_PER_STEP):
            rows = slice(start, start + ROWS_PER_STEP)
            products = left[rows] @ right
            if self.kernel == "rbf":
                products[products > 0] = 0
                yield rows, np.exp(products, out=products)
            else:
                yield rows, _integer_power(products, self.degree)

    def times(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute ``self(features) @ weights``, whitening the small weight matrix instead of every row."""
        if self.whitening is None:
            return features @ weights
        landmark_weights = self.whitening @ weights
        return np.vstack(
            [
                kernel_values @ landmark_weights
                for _, kernel_values in self._in_steps(features)
            ]
        )

    def weighted_sum(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ self(features)``, whitening the sum instead of every row."""
        if self.whitening is None:
            return weights @ features
        return (
            sum(
                weights[rows] @ kernel_values
                for rows, kernel_values in self._in_steps(features)
            )
            @ self.whitening
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (
            features
            if self.whitening is None
            else self.similarities(features) @ self.whitening
        )


def _smoothed_hinge(violation: np.ndarray, sign: np.ndarray, rounding: float) -> tuple:
    """Return the total loss and derivatives of ``max(violation, 0)``, made quadratic within ``rounding`` of 0."""
    slope = ((violation + rounding) / (2 * rounding)).clip(0, 1)
    curvature = np.where(np.abs(violation) < rounding, 1 / (2 * rounding), 0.0)
    return (
        (slope * (violation + rounding * (1 - slope))).sum(),
        (slope * sign)[:, None],
        lambda i, j: curvature,
    )


def _hinge_loss(
    margins: np.ndarray, labels: np.ndarray, positive: int, rounding: float
) -> tuple:
    signed_labels = np.where(labels == positive, 1.0, -1.0)
    return _smoothed_hinge(1 - signed_labels * margins[:, 0], -signed_labels, rounding)


def _epsilon_insensitive_loss(
    margins: np.ndarray,
    labels: np.ndarray,
    centre: float,
    spread: float,
    epsilon: float,
    rounding: float,
) -> tuple:
    errors = margins[:, 0] - (labels - centre) / spread
    return _smoothed_hinge(
        np.abs(errors) - epsilon,
        np.sign(errors),
        min(rounding, max(epsilon, ROUNDINGS[-1])),
    )


def _read_mapped_block(
    block: np.ndarray, read: BlockReader, mapping: Callable
) -> tuple[np.ndarray, np.ndarray]:
    features, labels = read(block)
    return mapping(features), labels


def _margins(
    features: np.ndarray, kernel_map: KernelMap, weights: np.ndarray
) -> np.ndarray:
    return kernel_map.times(features, weights[:, :-1].T) + weights[:, -1]


def _hinge_derivatives(
    features: np.ndarray,
    labels: np.ndarray,
    points: Sequence[tuple],
    kernel_map: KernelMap,
    floor: float,
) -> Iterator[tuple]:
    """Yield the loss, gradient and Hessian at each point.

    Only rows in the smoothed region are fully kernel-mapped. The damping term supplies every row's curvature ``floor``.
    """
    margins = _margins(
        features, kernel_map, np.vstack([weights for _, weights in points])
    )
    for point_margins, (loss, _) in zip(margins.T, points):
        total_loss, slopes, curvature = loss(point_margins[:, None], labels)
        support_idx = np.flatnonzero(slopes)
        smoothed_idx = np.flatnonzero(curvature(0, 0))
        gradient = np.append(
            kernel_map.weighted_sum(features[support_idx], slopes[support_idx, 0]),
            slopes.sum(),
        )
        design = with_intercept(kernel_map(features[smoothed_idx]))
        design *= np.sqrt(curvature(0, 0)[smoothed_idx, None] - floor)
        yield total_loss, gradient, design.T @ design


def _gram_matrices(
    blocks: Iterator[np.ndarray], read: BlockReader, kernel_map: KernelMap
) -> Iterator[np.ndarray]:
    for block in blocks:
        design = with_intercept(kernel_map(read(block)[0]))
        yield design.T @ design


def _margins_and_probabilities(
    features: np.ndarray, margins_of: Callable, calibration: np.ndarray
) -> np.ndarray:
    margins = margins_of(features)
    return np.column_stack(
        [margins, class_probabilities(with_intercept(margins) @ calibration.T)]
    )


def _summarise_partition(
    blocks: Iterator[np.ndarray], read: BlockReader, quota: int
) -> Iterator[tuple]:
    """Yield power sums for the feature and label variances, and the partition's first ``quota`` rows.

    The rows are in random order, so the first ones are a random sample.
    """
    for block in blocks:
        features, labels = read(block)
        yield power_sums(features), power_sums(labels), features[:quota]
        quota -= len(features[:quota])


@dataclass(eq=False, kw_only=True)
class SupportVectorModel(Predictor):
    """Fitted SVM. Classifiers predict from the margins and add ``margin``, the last class's one-vs-rest margin.

    ``calibration`` is a logistic model that converts margins to probabilities (Platt 1999).
    """

    kernel_map: KernelMap
    weights: np.ndarray
    calibration: np.ndarray | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins_of = partial(_margins, kernel_map=self.kernel_map, weights=self.weights)
        if self.classes is None:
            return with_model_output(
                dataset, "prediction", apply_matrix_udf(margins_of, self.columns)[0]
            )
        score_fn = partial(
            _margins_and_probabilities,
            margins_of=margins_of,
            calibration=self.calibration,
        )
        n_margins = len(self.weights)
        scored_df = with_model_output(
            dataset, "_outputs", apply_matrix_udf(score_fn, self.columns)
        )
        prediction_sql = self.classes.with_highest(
            "array(0D, _outputs[0])"
            if n_margins == 1
            else f"slice(_outputs, 1, {n_margins})"
        )
        return (
            self._with_decision(
                scored_df, f"slice(_outputs, {n_margins + 1}, {len(self.classes)})"
            )
            .withColumns(
                {
                    "margin": expr(f"_outputs[{n_margins - 1}]"),
                    "prediction": expr(prediction_sql),
                }
            )
            .drop("_outputs")
        )


class SupportVectorTrainer(BlockTrainer):
    """Samples the landmarks, fits the weights and, for a classifier, calibrates the probabilities."""

    def fit_one(self, trial: Trial) -> SupportVectorModel:
        return self.fit([trial])[0]

    def fit(self, trials: Sequence[Trial]) -> list[SupportVectorModel]:
        """Fit one model per trial. Trials with the same kernel share their passes over the data."""
        groups = [
            group
            for kernel in KERNELS
            if (group := [t for t in trials if t.learner.kernel == kernel])
        ]
        models = dict(
            zip(
                chain(*groups),
                chain(*map_concurrently(self.spark, self._fit_together, groups)),
            )
        )
        return [models[trial] for trial in trials]

    def _fit_together(self, trials: Sequence[Trial]) -> list[SupportVectorModel]:
        trial_setups = map_concurrently(
            self.spark, self._pose, trials, self.fits_at_once
        )
        solutions = iter(
            self._narrowing(
                [problem for _, _, problems in trial_setups for problem in problems]
            )
        )
        models = []
        for trial, (kernel_map, (centre, spread), problems) in zip(
            trials, trial_setups
        ):
            weights = np.vstack(list(islice(solutions, len(problems)))) * spread
            weights[:, -1] += centre
            model_kwargs = {"columns": trial.columns, "classes": self.classes_of(trial)}
            models.append(
                SupportVectorModel(
                    kernel_map=kernel_map, weights=weights, **model_kwargs
                )
            )
        return self._calibrated(trials, models) if self.is_classifier else models

    def _pose(
        self, trial: Trial
    ) -> tuple[KernelMap, tuple[float, float], list[OptimisationProblem]]:
        """Return a trial's kernel map, its output offset and scale, and one optimisation problem per margin."""
        learner = trial.learner
        classes = self.classes_of(trial)
        read = reader(trial.folds, trial.columns)
        n_landmarks = learner.landmarks
        feature_sums, label_sums, landmarks = self.aggregate(
            partial(
                _summarise_partition,
                read=read,
                quota=math.ceil(n_landmarks / self.tasks),
            ),
            lambda left, right: (
                left[0] + right[0],
                left[1] + right[1],
                np.vstack([left[2], right[2]])[:n_landmarks],
            ),
        )
        gamma = learner.gamma or 1 / (
            landmarks.shape[1] * mean_and_std(feature_sums)[1] ** 2
        )
        kernel_map = KernelMap.through(landmarks, learner.kernel, gamma, learner.degree)
        make_problem = partial(
            OptimisationProblem,
            read,
            width=kernel_map(landmarks).shape[1],
            l2=1 / learner.c,
            derivatives=partial(
                _hinge_derivatives, kernel_map=kernel_map, floor=MIN_CURVATURE
            ),
            damping=MIN_CURVATURE
            * self.aggregate(partial(_gram_matrices, read=read, kernel_map=kernel_map)),
            damping_decay=(
                DAMPING_DECAY if label_sums[0] > MAX_STEADILY_DAMPED_ROWS else 1.0
            ),
        )
        if classes is None:
            centre, spread = mean_and_std(label_sums)
            loss = partial(
                _epsilon_insensitive_loss,
                centre=centre,
                spread=spread,
                epsilon=learner.epsilon,
            )
            return kernel_map, (centre, spread), [make_problem(loss)]
        class_indices = self.class_numbers(classes.labels)
        positive_classes = (
            class_indices[1:] if len(class_indices) == 2 else class_indices
        )
        return (
            kernel_map,
            (0.0, 1.0),
            [make_problem(partial(_hinge_loss, positive=k)) for k in positive_classes],
        )

    def _narrowing(self, problems: list[OptimisationProblem]) -> list[np.ndarray]:
        """Return one row of weights per problem, warm-starting each smoothing width from the previous solution."""
        solutions = [None] * len(problems)
        for rounding in ROUNDINGS:
            smoothed_problems = [
                replace(
                    p,
                    loss=partial(p.loss, rounding=rounding),
                    start=start,
                    tolerance=FIT_TOLERANCE * rounding,
                )
                for p, start in zip(problems, solutions)
            ]
            solutions = minimise(self, smoothed_problems)
        return solutions

    def _calibrated(
        self, trials: Sequence[Trial], models: Sequence[SupportVectorModel]
    ) -> list[SupportVectorModel]:
        problems = []
        for trial, model in zip(trials, models):
            margins_of = partial(
                _margins, kernel_map=model.kernel_map, weights=model.weights
            )
            read_margins = partial(
                _read_mapped_block,
                read=reader(trial.folds, trial.columns),
                mapping=margins_of,
            )
            loss = partial(log_loss, classes=self.class_numbers(model.classes.labels))
            n_margins = len(model.weights)
            problems.append(
                OptimisationProblem(
                    read_margins,
                    loss,
                    width=n_margins,
                    outputs=n_margins,
                    l2=1.0,
                    tolerance=FIT_TOLERANCE,
                )
            )
        calibrations = minimise(self, problems)
        for calibration in calibrations:
            if len(calibration) == 1:
                calibration[0, 0] = max(calibration[0, 0], 0.0)
        return [
            replace(model, calibration=calibration)
            for model, calibration in zip(models, calibrations)
        ]
