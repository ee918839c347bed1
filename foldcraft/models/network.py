"""Feed-forward networks for classification and regression, trained data-parallel across partitions.

In each epoch, every task starts from the global weights and runs Adam on its own partition. The results are then
averaged, weighted by row count (McMahan et al. 2017), so only model state crosses the network, once per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from foldcraft.models.base import Learner, Predictor, Trainer, Trial, with_model_output
from foldcraft.models.blocks import (
    BlockTrainer,
    BlockReader,
    mean_and_std,
    apply_matrix_udf,
    power_sums,
    reader,
)
from foldcraft.models.newton import class_probabilities

ACTIVATIONS = ("relu", "tanh")
# Adam's decay rates for the first and second moment estimates (Kingma and Ba 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
# Weights of inactive units decay toward 0. Gradient magnitudes are floored here, as denormal arithmetic is very slow.
NEGLIGIBLE_GRADIENT = 1e-15


@dataclass(eq=False, kw_only=True)
class NeuralNetwork(Learner):
    """A multilayer perceptron trained on log loss or squared error.

    Features should be standardised by the caller. Regression labels are standardised internally.

    Attributes:
        hidden: the number of units in each hidden layer.
        passes: the maximum number of epochs. The learning rate decays linearly to 0 over them.
        patience: stop early after this many epochs without a relative improvement of ``tolerance`` in the
            training loss; ``None`` disables early stopping. Every epoch trains on every row.
        batch_size: the number of rows per mini-batch.
        l2: the L2 penalty applied per mini-batch.
        dropout: the fraction of hidden units dropped for each training row.
    """

    hidden: Sequence[int] = (100, 50)
    activation: str = "relu"
    passes: int = 500
    patience: int | None = 3
    tolerance: float = 0.02
    learning_rate: float = 0.001
    batch_size: int = 200
    l2: float = 0.0001
    dropout: float = 0.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"Unknown activation {self.activation!r}; choose from {', '.join(ACTIVATIONS)}."
            )

    def trainer(self, df: DataFrame) -> Trainer:
        return NetworkTrainer(self, df)


@dataclass(frozen=True)
class NetworkLayout:
    """The architecture of a network whose weights are stored in one flat array.

    A regression network has one output, which ``predict`` rescales to the label's original units.
    """

    sizes: Sequence[int]
    activation: str
    centre: float = 0.0
    spread: float = 1.0

    def layers(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        """Return a view of each layer's weight matrix, with the biases as the last row."""
        shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(self.sizes)]
        parts = np.split(
            flat_weights, np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def initial_weights(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        layers = (
            rng.uniform(-1, 1, (i + 1) * o) * math.sqrt(6 / (i + o))
            for i, o in pairwise(self.sizes)
        )
        return np.concatenate(list(layers)).astype(np.float32)

    def forward(
        self, layers: list, features: np.ndarray, masks: Sequence = ()
    ) -> tuple[list, list]:
        """Return the activations from input to output, and the activation derivatives of each hidden layer."""
        activations = [features.astype(layers[0].dtype)]
        derivatives = []
        for layer_idx, layer in enumerate(layers[:-1]):
            pre_activation = activations[-1] @ layer[:-1]
            pre_activation += layer[-1]
            if self.activation == "relu":
                derivative = (pre_activation > 0).astype(pre_activation.dtype)
                if masks:
                    derivative *= masks[layer_idx]
                hidden = np.multiply(pre_activation, derivative, out=pre_activation)
            else:
                hidden = np.tanh(pre_activation)
                derivative = 1 - hidden**2
                if masks:
                    hidden = hidden * masks[layer_idx]
                    derivative = derivative * masks[layer_idx]
            activations.append(hidden)
            derivatives.append(derivative)
        return [
            *activations,
            activations[-1] @ layers[-1][:-1] + layers[-1][-1],
        ], derivatives

    def loss_and_gradient(
        self,
        layers: list,
        features: np.ndarray,
        targets: np.ndarray,
        masks: Sequence = (),
    ) -> tuple[float, np.ndarray]:
        """Return the total log loss, or half the sum of squared errors, and its gradient as a flat array."""
        (*inputs, output), derivatives = self.forward(layers, features, masks)
        if self.sizes[-1] == 1:
            predictions = output
            loss = ((output - targets) ** 2).sum() / 2
        else:
            predictions = class_probabilities(output)
            loss = -(
                targets * np.log(predictions.clip(min=np.finfo(output.dtype).tiny))
            ).sum()
        error = (predictions - targets).astype(output.dtype)
        gradients = []
        for layer_idx in reversed(range(len(layers))):
            gradients += [error.sum(axis=0), (inputs[layer_idx].T @ error).ravel()]
            if layer_idx:
                error = error.dot(layers[layer_idx][:-1].T)
                error *= derivatives[layer_idx - 1]
        return float(loss), np.concatenate(gradients[::-1])

    def predict(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        output = self.forward(self.layers(weights.astype(float)), features)[0][-1]
        return (
            output * self.spread + self.centre
            if self.sizes[-1] == 1
            else class_probabilities(output)
        )


@dataclass(frozen=True)
class _LocalEpoch:
    """One training epoch on one partition. The state has three rows: the weights and Adam's two moment estimates."""

    layout: NetworkLayout
    read: BlockReader
    classes: np.ndarray | None
    batch_size: int
    l2: float
    dropout: float

    def _examples(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features, labels = self.read(block)
        labels = labels[:, None]
        targets = (
            (labels - self.layout.centre) / self.layout.spread
            if self.classes is None
            else labels == self.classes
        )
        return features.astype(np.float32), targets

    def batches(
        self, blocks: Iterator[np.ndarray], rng: np.random.Generator
    ) -> Iterator[tuple]:
        """Yield each row once, shuffled within its block, in batches of ``batch_size``. The last may be smaller."""
        remainder = None
        for block in blocks:
            examples = self._examples(block)
            features, targets = (
                examples
                if remainder is None
                else map(np.concatenate, zip(remainder, examples))
            )
            *full_batches, partial_batch = np.split(
                rng.permutation(len(targets)),
                range(self.batch_size, len(targets) + 1, self.batch_size),
            )
            yield from ((features[batch], targets[batch]) for batch in full_batches)
            remainder = (
                (features[partial_batch], targets[partial_batch])
                if len(partial_batch)
                else None
            )
        if remainder is not None:
            yield remainder

    def _masks(self, rng: np.random.Generator, n_rows: int) -> list[np.ndarray]:
        keep_prob = np.float32(1 - self.dropout)
        samples = (
            rng.random((n_rows, n_units), np.float32)
            for n_units in self.layout.sizes[1:-1]
            if keep_prob < 1
        )
        return [
            (sample < keep_prob).astype(np.float32) * (1 / keep_prob)
            for sample in samples
        ]

    def run(
        self,
        blocks: Iterator[np.ndarray],
        state: np.ndarray,
        steps: float,
        rate: float,
        seed: list,
    ) -> Iterator:
        """Yield the row count, the new state and step count (both weighted by row count), and the total loss."""
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        new_state = state.copy()
        weights, first_moment, second_moment = new_state
        layers = self.layout.layers(weights)
        n_rows = 0
        total_loss = 0.0
        for features, targets in self.batches(blocks, rng):
            loss, gradient = self.layout.loss_and_gradient(
                layers, features, targets, self._masks(rng, len(targets))
            )
            gradient = (gradient + self.l2 * weights) / self.batch_size
            gradient[np.abs(gradient) < NEGLIGIBLE_GRADIENT] = NEGLIGIBLE_GRADIENT
            n_rows = n_rows + len(targets)
            total_loss = total_loss + loss
            steps = steps + 1
            first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
            second_moment += (1 - ADAM_BETA2) * (gradient**2 - second_moment)
            bias_correction = math.sqrt(1 - ADAM_BETA2**steps) / (1 - ADAM_BETA1**steps)
            weights -= (
                rate * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
        yield n_rows, new_state.astype(float) * n_rows, steps * n_rows, total_loss


@dataclass(eq=False, kw_only=True)
class NetworkModel(Predictor):
    """A trained network that scores one Arrow batch at a time.

    ``steps`` is the total number of optimiser steps per task, averaged over tasks by row count.
    """

    layout: NetworkLayout
    weights: np.ndarray
    passes: int
    rows_per_pass: int
    steps: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = apply_matrix_udf(
            partial(self.layout.predict, weights=self.weights), self.columns
        )
        if self.classes is None:
            return with_model_output(dataset, "prediction", outputs[0])
        return self._with_decision(
            dataset.withColumn("probabilities", outputs), "probabilities"
        )


class NetworkTrainer(BlockTrainer):
    """Runs one Spark job per epoch and averages the weights and optimiser state across tasks."""

    def _layout(self, trial: Trial, read: BlockReader) -> NetworkLayout:
        learner = trial.learner
        classes = self.classes_of(trial)
        sizes = [
            self.width if trial.columns is None else len(trial.columns),
            *learner.hidden,
        ]
        if classes is not None:
            return NetworkLayout([*sizes, len(classes)], learner.activation)
        label_sums = self.aggregate(
            lambda blocks: (power_sums(labels) for _, labels in map(read, blocks))
        )
        return NetworkLayout([*sizes, 1], learner.activation, *mean_and_std(label_sums))

    def fit_one(self, trial: Trial) -> NetworkModel:
        learner = trial.learner
        classes = self.classes_of(trial)
        read = reader(trial.folds, trial.columns)
        layout = self._layout(trial, read)
        class_codes = None if classes is None else self.class_numbers(classes.labels)
        local_epoch = _LocalEpoch(
            layout, read, class_codes, learner.batch_size, learner.l2, learner.dropout
        )

        weights = layout.initial_weights(learner.seed)
        state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
        steps = 0.0
        best_loss, best_epoch = math.inf, 0
        for epoch in range(learner.passes):
            rate = learner.learning_rate * (1 - epoch / learner.passes)
            run_epoch = partial(
                local_epoch.run,
                state=state,
                steps=steps,
                rate=rate,
                seed=[learner.seed, epoch],
            )
            n_rows, state_sum, steps_sum, loss = self.aggregate(run_epoch)
            state = (state_sum / n_rows).astype(np.float32)
            steps = steps_sum / n_rows
            if loss < best_loss * (1 - learner.tolerance):
                best_loss, best_epoch = loss, epoch
            elif (
                learner.patience is not None and epoch - best_epoch >= learner.patience
            ):
                break
        stats = {"passes": epoch + 1, "rows_per_pass": n_rows, "steps": steps}
        return NetworkModel(
            layout=layout,
            weights=state[0],
            columns=trial.columns,
            classes=classes,
            **stats,
        )
