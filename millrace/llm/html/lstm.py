"""A small bidirectional LSTM in NumPy that predicts a probability for each time step of a sequence.

All sequences are concatenated into one matrix. They are processed together, sorted by descending length, so
variable-length sequences need no padding or truncation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from millrace.llm.arrays import sizes_to_offsets, sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("ahead", "back")
_BETAS = (0.9, 0.99)
_WEIGHT_DECAY = 0.05


class BiLSTM:
    """A dense embedding layer, forward and backward LSTMs, and a sigmoid output over the concatenation of all three."""

    def __init__(self, n_features: int, hidden_size: int, rng: np.random.Generator):
        def init_matrix(n_inputs: int, n_outputs: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(n_inputs), (n_inputs, n_outputs))

        weights = {
            "embed": init_matrix(n_features, hidden_size),
            "embed_bias": np.zeros(hidden_size),
        }
        weights |= {
            "out": init_matrix(3 * hidden_size, 1)[:, 0],
            "out_bias": np.zeros(1),
        }
        for direction in _DIRECTIONS:
            # Gate order: input, forget, output, candidate.
            weights |= {
                direction: init_matrix(2 * hidden_size, 4 * hidden_size),
                f"{direction}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size),
            }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def predict(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._forward(features, lengths)[0]

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        n_updates: int,
        rng: np.random.Generator,
        batch_size: int = 24,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on sequences with binary labels, using Adam with weight decay and a learning rate decaying to zero."""
        moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in self.weights.items()
        }
        for step in range(1, n_updates + 1):
            features, labels = zip(
                *(
                    examples[index]
                    for index in rng.integers(len(examples), size=batch_size)
                )
            )
            lengths = np.array([len(sequence_labels) for sequence_labels in labels])
            step_size = learning_rate * min(1.0, 2 * (1 - (step - 1) / n_updates))
            for name, grad in self.gradients(
                np.concatenate(features), lengths, np.concatenate(labels)
            ).items():
                for moment, beta, value in zip(
                    moments[name], _BETAS, (grad, grad * grad)
                ):
                    moment += (1 - beta) * (value - moment)
                m_hat, v_hat = (
                    moment / (1 - beta**step)
                    for moment, beta in zip(moments[name], _BETAS)
                )
                self.weights[name] -= step_size * (
                    m_hat / (np.sqrt(v_hat) + 1e-6) + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean log loss by backpropagation through time."""
        caches = {direction: [] for direction in _DIRECTIONS}
        probabilities, concat_states = self._forward(features, lengths, caches)
        d_logits = (probabilities - labels) / len(labels)
        grads = {
            "out": d_logits @ concat_states,
            "out_bias": d_logits.sum(keepdims=True),
        }
        d_embedded, *d_states = np.split(
            np.outer(d_logits, self.weights["out"]), 3, axis=1
        )
        for direction, d_hidden in zip(_DIRECTIONS, d_states):
            grads |= self._backward(direction, caches[direction], d_hidden, d_embedded)
        d_embedded *= 1 - concat_states[:, : d_embedded.shape[1]] ** 2
        return grads | {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
        }

    def _forward(
        self, features: np.ndarray, lengths: np.ndarray, caches: dict | None = None
    ) -> tuple[np.ndarray, ...]:
        embedded = np.tanh(
            features @ self.weights["embed"] + self.weights["embed_bias"]
        )
        hidden_size = embedded.shape[1]
        offsets = sizes_to_offsets(lengths)
        order = np.argsort(-lengths)
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        states = [embedded]
        for direction, start_rows, stride in zip(
            _DIRECTIONS, (offsets[order], offsets[order + 1] - 1), (1, -1)
        ):
            states.append(np.empty_like(embedded))
            hidden = cell = np.zeros((len(lengths), hidden_size), embedded.dtype)
            for time_step, batch_size in enumerate(batch_sizes):
                rows = start_rows[:batch_size] + stride * time_step
                prev_cell = cell[:batch_size]
                inputs = np.concatenate([embedded[rows], hidden[:batch_size]], axis=1)
                preact = (
                    inputs @ self.weights[direction] + self.weights[f"{direction}_bias"]
                )
                gates = sigmoid(preact[:, : 3 * hidden_size])
                candidate = np.tanh(preact[:, 3 * hidden_size :])
                cell = (
                    gates[:, :hidden_size] * candidate
                    + gates[:, hidden_size : 2 * hidden_size] * prev_cell
                )
                tanh_cell = np.tanh(cell)
                states[-1][rows] = hidden = gates[:, 2 * hidden_size :] * tanh_cell
                if caches:
                    caches[direction].append(
                        (rows, inputs, gates, candidate, prev_cell, tanh_cell)
                    )
        concat_states = np.concatenate(states, axis=1)
        return (
            sigmoid(concat_states @ self.weights["out"] + self.weights["out_bias"]),
            concat_states,
        )

    def _backward(
        self, direction: str, cache: list, d_states: np.ndarray, d_embedded: np.ndarray
    ) -> Weights:
        """Return one direction's weight gradients and accumulate its input gradients into ``d_embedded`` in place."""
        hidden_size = d_states.shape[1]
        d_hidden, d_cell = np.zeros((2, len(cache[0][0]), hidden_size), d_states.dtype)
        d_preact_steps = []
        for rows, _, gates, candidate, prev_cell, tanh_cell in reversed(cache):
            batch_size = len(rows)
            d_out = d_states[rows] + d_hidden[:batch_size]
            d_cell_total = d_cell[:batch_size] + d_out * gates[:, 2 * hidden_size :] * (
                1 - tanh_cell**2
            )
            d_gates = np.concatenate(
                [d_cell_total * candidate, d_cell_total * prev_cell, d_out * tanh_cell],
                axis=1,
            )
            d_candidate = d_cell_total * gates[:, :hidden_size] * (1 - candidate**2)
            d_preact_steps.append(
                np.concatenate([d_gates * gates * (1 - gates), d_candidate], axis=1)
            )
            d_inputs = d_preact_steps[-1] @ self.weights[direction].T
            d_embedded[rows] += d_inputs[:, :hidden_size]
            d_hidden[:batch_size], d_cell[:batch_size] = (
                d_inputs[:, hidden_size:],
                d_cell_total * gates[:, hidden_size : 2 * hidden_size],
            )
        inputs = np.concatenate([entry[1] for entry in reversed(cache)])
        d_preact = np.concatenate(d_preact_steps)
        return {
            direction: inputs.T @ d_preact,
            f"{direction}_bias": d_preact.sum(axis=0),
        }
