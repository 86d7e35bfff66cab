"""A gated recurrent network (Cho et al., EMNLP 2014) that predicts the next unit of a sequence.

The output is factored as P(class | state) * P(unit | class, state) (Goodman, ICASSP 2001). With as
many classes as units per class, a prediction costs twice the square root of the number of units.
Unit 0 ends a sequence: it resets the hidden state, and is the input used to predict the first unit.

Sequences are processed in batches. The batch dimension is the last axis of every array, so that
each NumPy call works on long contiguous rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

END_UNIT = 0
BACKPROPAGATION_STEPS = 16

_TRAINING_BATCH_SIZE = 256
_MIN_UPDATES_PER_PASS = 64
_SCORING_WINDOW_UNITS = 4096


@np.errstate(over="ignore")
def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid in place. Overflow in the exponential is harmless and correctly gives 0."""
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    np.reciprocal(values, out=values)


def _softmax_inplace(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the log-probability of its target row."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    np.exp(logits, out=logits)
    totals = logits.sum(axis=0)
    logits /= totals
    return target_logits - np.log(totals)


def _flatten(activations: np.ndarray) -> np.ndarray:
    """Reshape (step, feature, batch) to (feature, step * batch)."""
    return activations.transpose(1, 0, 2).reshape(activations.shape[1], -1)


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass activations saved for backpropagation, each of shape (step, feature, batch)."""

    embedded: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    candidates: np.ndarray
    states: np.ndarray


class Gru:
    """A GRU whose parameters are named views of one flat vector, so they are easy to average and update."""

    def __init__(
        self, classes: int, hidden_size: int, vector: np.ndarray | None = None
    ):
        self.classes, self.width = classes, hidden_size
        shapes = [
            (hidden_size, classes * classes),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, 1),
            (classes, hidden_size),
            (classes, 1),
            (classes, classes, hidden_size),
            (classes, classes, 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.vector = np.zeros(ends[-1], np.float32) if vector is None else vector
        views = [
            part.reshape(shape)
            for part, shape in zip(
                np.split(self.vector, ends[:-1]), shapes, strict=True
            )
        ]
        self.embeddings, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.to_class, self.class_bias, self.to_member, self.member_bias = views[4:]

    def __reduce__(self) -> tuple:
        return Gru, (self.classes, self.width, self.vector)

    def with_vector(self, vector: np.ndarray) -> Gru:
        return Gru(self.classes, self.width, vector)

    @classmethod
    def untrained(
        cls, unit_weights: np.ndarray, hidden_size: int, seed: int = 0
    ) -> Gru:
        """Initialise a network that predicts units in proportion to their weights. The unit count must be a square."""
        model = cls(math.isqrt(len(unit_weights)), hidden_size)
        rng = np.random.default_rng(seed)
        model.embeddings[:] = rng.normal(0, 0.1, model.embeddings.shape)
        for matrix in (model.from_input, model.from_state):
            matrix[:] = rng.normal(0, hidden_size**-0.5, matrix.shape)
        # Spread the update gate biases so that the state captures both short and long time scales.
        model.gate_bias[:hidden_size, 0] = np.linspace(-1, 3, hidden_size)
        by_class = unit_weights.reshape(model.classes, model.classes)
        model.class_bias[:, 0], model.member_bias[:, :, 0] = np.log(
            by_class.sum(axis=1)
        ), np.log(by_class)
        return model

    def _advance(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        """Run the forward pass over a window of (step, batch) inputs, starting from the given hidden state."""
        hidden_size, (steps, batch_size) = self.width, inputs.shape
        embedded = self.embeddings.take(inputs, axis=1).transpose(1, 0, 2)
        prev_states, candidates, states = np.empty(
            (3, steps, hidden_size, batch_size), state.dtype
        )
        gates = np.empty((steps, 3 * hidden_size, batch_size), state.dtype)
        state_mask = (inputs != END_UNIT).astype(state.dtype)
        for step in range(steps):
            input_proj = self.from_input @ embedded[step]
            input_proj += self.gate_bias
            prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
            gate = np.matmul(self.from_state, prev_state, out=gates[step])
            gate[: 2 * hidden_size] += input_proj[: 2 * hidden_size]
            _sigmoid_inplace(gate[: 2 * hidden_size])
            candidate = np.multiply(
                gate[hidden_size : 2 * hidden_size],
                gate[2 * hidden_size :],
                out=candidates[step],
            )
            candidate += input_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= gate[:hidden_size]
            state += candidate
        return _ForwardCache(embedded, prev_states, gates, candidates, states)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Gru | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities and, if given a ``gradient`` to fill, the loss gradient for each state.

        Targets are sorted by class, so that each class's softmax is one matrix product.
        """
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        inverse = np.empty_like(order)
        inverse[order] = columns = np.arange(len(order))
        states, (class_ids, member_ids) = states.take(order, axis=1), np.divmod(
            targets[order], self.classes
        )
        offsets = np.searchsorted(class_ids, np.arange(self.classes + 1)).tolist()
        spans = [
            (class_id, slice(*span))
            for class_id, span in enumerate(pairwise(offsets))
            if span[0] < span[1]
        ]

        class_scores = self.to_class @ states
        class_scores += self.class_bias
        member_scores = np.repeat(self.member_bias[:, :, 0].T, np.diff(offsets), axis=1)
        for class_id, span in spans:
            member_scores[:, span] += self.to_member[class_id] @ states[:, span]
        log_probs = (
            _softmax_inplace(class_scores, class_ids)
            + _softmax_inplace(member_scores, member_ids)
        )[inverse]
        if gradient is None:
            return log_probs, None

        class_scores[class_ids, columns] -= 1
        member_scores[member_ids, columns] -= 1
        gradient.to_class[:], gradient.class_bias[:, 0] = (
            class_scores @ states.T,
            class_scores.sum(axis=1),
        )
        d_states = self.to_class.T @ class_scores
        for class_id, span in spans:
            d_logits = member_scores[:, span]
            gradient.to_member[class_id] = d_logits @ states[:, span].T
            gradient.member_bias[class_id, :, 0] = d_logits.sum(axis=1)
            d_states[:, span] += self.to_member[class_id].T @ d_logits
        return log_probs, d_states.take(inverse, axis=1)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Gru, np.ndarray]:
        """Return a window's negative log-likelihood, its gradient truncated to the window, and the final state."""
        hidden_size, (steps, batch_size) = self.width, inputs.shape
        cache = self._advance(inputs, state)
        gradient = self.with_vector(np.zeros_like(self.vector))
        log_probs, d_states = self._predict(
            _flatten(cache.states), targets.ravel(), gradient
        )
        d_states = d_states.reshape(hidden_size, steps, batch_size)

        state_mask = (inputs != END_UNIT).astype(state.dtype)
        d_gates = np.empty((3 * hidden_size, batch_size), state.dtype)
        d_embedded = np.empty_like(d_states)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        d_recurrent = np.zeros_like(state)
        ones = np.ones((batch_size, 1), state.dtype)
        for step in reversed(range(steps)):
            gate = cache.gates[step]
            candidate = cache.candidates[step]
            prev_state = cache.previous[step]
            update = gate[:hidden_size]
            reset = gate[hidden_size : 2 * hidden_size]
            state_proj = gate[2 * hidden_size :]
            d_state = d_recurrent + d_states[:, step]
            d_skip = d_state * update
            d_state -= d_skip
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, cache.states[step] - candidate, out=d_update)
            d_state_proj = d_candidate * reset
            np.multiply(d_state_proj * state_proj, 1 - reset, out=d_reset)
            gradient.from_input += d_gates @ cache.embedded[step].T
            gradient.gate_bias += d_gates @ ones
            d_embedded[:, step] = self.from_input.T @ d_gates

            d_candidate[:] = d_state_proj
            gradient.from_state += d_gates @ prev_state.T
            d_recurrent = (d_skip + self.from_state.T @ d_gates) * state_mask[step]
        units = inputs.ravel()
        for row, values in zip(
            gradient.embeddings, d_embedded.reshape(hidden_size, -1), strict=True
        ):
            row[:] = np.bincount(units, values, len(row))
        return -float(log_probs.sum()), gradient, cache.states[-1]

    def _gradients(self, units: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
        """Yield each window's mean gradient for one epoch of truncated BPTT: only the state carries across windows."""
        seq_len = math.ceil(len(units) / batch_size)
        # Pad the batch by wrapping around to the first units, so that no unit is dropped.
        inputs, targets = (
            np.resize(array, (batch_size, seq_len)).T
            for array in (np.roll(units, 1), units)
        )
        state = np.zeros((self.width, batch_size), np.float32)
        for start in range(0, seq_len, BACKPROPAGATION_STEPS):
            window = slice(start, start + BACKPROPAGATION_STEPS)
            window_inputs, window_targets = (
                array[window].astype(np.intp, order="C") for array in (inputs, targets)
            )
            _, gradient, state = self.backpropagate(
                window_inputs, window_targets, state
            )
            yield gradient.vector / (batch_size * BACKPROPAGATION_STEPS)

    def train(self, units: np.ndarray, epochs: int, learning_rate: float) -> None:
        """Train on concatenated sequences using Adam with gradient clipping and linear learning rate decay."""
        batch_size = min(
            math.ceil(len(units) / (BACKPROPAGATION_STEPS * _MIN_UPDATES_PER_PASS)),
            _TRAINING_BATCH_SIZE,
        )
        total_steps = epochs * math.ceil(
            math.ceil(len(units) / batch_size) / BACKPROPAGATION_STEPS
        )
        # Smaller batches give noisier gradients, so scale the learning rate down.
        learning_rate *= math.sqrt(batch_size / _TRAINING_BATCH_SIZE)
        first_moment, second_moment = np.zeros((2, len(self.vector)), np.float32)
        gradients = (
            gradient
            for _ in range(epochs)
            for gradient in self._gradients(units, batch_size)
        )
        for step, gradient in enumerate(gradients, 1):
            gradient /= max(float(np.linalg.norm(gradient)), 1.0)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * (1 - (step - 1) / total_steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            self.vector -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural-log probability of each sequence delimited by ``offsets``, without truncation.

        Sequences are batched longest first, and each keeps its hidden state from one window to the next.
        """
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), 2 * _TRAINING_BATCH_SIZE):
            seq_ids = longest_first[
                batch_start : batch_start + 2 * _TRAINING_BATCH_SIZE
            ]
            state = np.zeros((self.width, len(seq_ids)), self.vector.dtype)
            start = 0
            while len(seq_ids := seq_ids[lengths[seq_ids] > start]):
                stop = min(
                    start + _SCORING_WINDOW_UNITS // len(seq_ids), lengths[seq_ids[0]]
                )
                steps = np.arange(start, stop)[:, None]
                targets = units.take(offsets[seq_ids] + steps, mode="clip").astype(
                    np.intp
                )
                inputs = np.where(
                    steps > 0,
                    units.take(offsets[seq_ids] + steps - 1, mode="clip"),
                    END_UNIT,
                ).astype(np.intp)
                states = self._advance(inputs, state[:, : len(seq_ids)]).states
                scores, _ = self._predict(_flatten(states), targets.ravel())
                totals[seq_ids] += scores.reshape(targets.shape).sum(
                    axis=0, where=steps < lengths[seq_ids], dtype=float
                )
                state, start = states[-1], stop
        return totals
