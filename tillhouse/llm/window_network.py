"""A small feed-forward network that predicts a class from the context window around a masked position."""

from __future__ import annotations

from math import prod
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import offsets_to_row_indices

BATCH_SIZE = 1024
_LEARNING_RATE = 0.1


class NetworkShape(NamedTuple):
    """Network dimensions: vocabulary size, number of classes, context radius, embedding size and hidden size."""

    symbols: int = 2048
    classes: int = 48
    radius: int = 2
    embedding: int = 8
    hidden: int = 24

    def layers(self) -> list[tuple[int, int]]:
        input_dim = 2 * self.radius * self.embedding
        return [
            (self.symbols, self.embedding),
            (self.hidden, input_dim),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


def build_context_windows(
    symbols: np.ndarray, offsets: np.ndarray, radius: int, edge: int
) -> np.ndarray:
    """Return each symbol's left and right context, excluding the symbol itself. Rows are padded with ``edge``."""
    positions = np.arange(len(symbols)) + radius * (offsets_to_row_indices(offsets) + 1)
    padded = np.full(len(symbols) + radius * len(offsets), edge, symbols.dtype)
    padded[positions] = symbols
    return np.stack(
        [padded[positions + shift] for shift in range(-radius, radius + 1) if shift],
        axis=1,
    )


class WindowNetwork:
    """Concatenated embeddings, one ReLU hidden layer and a softmax output. All weights are views of ``parameters``."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape, self.parameters = shape, parameters
        self._squared_gradients = np.full_like(parameters, 1e-6)
        flat_weights = np.split(
            parameters,
            np.cumsum([prod(layer_shape) for layer_shape in shape.layers()])[:-1],
        )
        (
            self._embeddings,
            self._inner,
            self._inner_bias,
            self._outer,
            self._outer_bias,
        ) = (
            weights.reshape(layer_shape)
            for weights, layer_shape in zip(flat_weights, shape.layers())
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_log_priors: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the class priors for every input."""
        n_parameters = sum(map(prod, shape.layers()))
        network = cls(
            shape,
            np.random.default_rng(seed).normal(0, 0.1, n_parameters).astype(np.float32),
        )
        network._outer[:], network._outer_bias[:, 0] = 0, class_log_priors
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        log_probs = np.empty(len(targets), self.parameters.dtype)
        for start in range(0, len(targets), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            logits = self._forward(contexts[batch])[-1]
            target_logits = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def train(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one epoch of Adagrad. Mini-batches are strided so that each samples evenly across the documents."""
        n_batches = -(-len(targets) // BATCH_SIZE)
        for step in range(n_batches):
            gradient = self.gradient(
                contexts[step::n_batches], targets[step::n_batches]
            )
            self._squared_gradients += gradient * gradient
            self.parameters -= (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss with respect to ``parameters``."""
        inputs, hidden, logits = self._forward(contexts)
        d_logits = np.exp(logits, out=logits)
        d_logits *= 1 / (d_logits.sum(axis=0) * len(targets))
        d_logits[targets, np.arange(len(targets))] -= 1 / len(targets)
        d_hidden = (self._outer.T @ d_logits) * (hidden > 0)
        d_inputs = (self._inner.T @ d_hidden).reshape(
            -1, self.shape.embedding, len(targets)
        )
        symbols = contexts.T.ravel().astype(np.intp)
        d_embeddings = [
            np.bincount(symbols, grad.ravel(), self.shape.symbols)
            for grad in d_inputs.swapaxes(0, 1)
        ]
        gradients = (
            np.stack(d_embeddings, 1),
            d_hidden @ inputs,
            d_hidden.sum(1),
            d_logits @ hidden.T,
            d_logits.sum(1),
        )
        return np.concatenate(
            [layer_grad.ravel() for layer_grad in gradients],
            dtype=self.parameters.dtype,
        )

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded inputs (one row per example), hidden activations and logits (one column per example)."""
        inputs = self._embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.maximum(self._inner @ inputs.T + self._inner_bias, 0)
        logits = self._outer @ hidden
        logits += self._outer_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
