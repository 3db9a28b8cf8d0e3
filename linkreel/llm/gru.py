"""A gated recurrent unit (GRU) language model (Cho et al., 2014), as NumPy kernels for one task.

The output is class-factored (Goodman, 2001): one softmax predicts the class of the next symbol, and
a second predicts the symbol within that class. Arrays keep the batch dimension in their last axis,
so that every operation runs over contiguous memory.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkreel.llm import arrays

# End-of-document symbol. As an input it resets the hidden state, so it also starts the next document.
END_SYMBOL = 0
PAD_SYMBOL = -1
_MAX_BATCH_SIZE = 256
# Short streams use a smaller batch size so that they still get about this many optimizer steps.
_MIN_UPDATES = 48


@dataclass(frozen=True)
class Architecture:
    """Network dimensions and the ``window`` length for truncated backpropagation through time."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 24

    @property
    def symbols(self) -> int:
        """Vocabulary size."""
        return self.classes * self.class_size

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter. Gates are stacked as reset, update and candidate.

        The output layers take the hidden state and a constant 1, so their last column is the bias.
        """
        return {
            "embedding": (self.symbols, self.hidden),
            "from_input": (3 * self.hidden, self.hidden),
            "from_state": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            "to_class": (self.classes, self.hidden + 1),
            "to_member": (self.classes, self.class_size, self.hidden + 1),
        }

    def named(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into views keyed by parameter name."""
        offsets = arrays.lengths_to_offsets(
            [math.prod(shape) for shape in self.shapes.values()]
        )
        parts = zip(self.shapes.items(), np.split(vector, offsets[1:-1]))
        return {name: part.reshape(shape) for (name, shape), part in parts}


class _ForwardCache(NamedTuple):
    """A window's activations, cached for the backward pass. The first axis is the time step."""

    embedded: np.ndarray
    gates: np.ndarray
    recurrent: np.ndarray
    before: np.ndarray
    after: np.ndarray


class _Softmax:
    """Column-wise softmax with the log probabilities of the targets. Overwrites ``logits``."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self.picked = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(0)
        target_logits = logits.take(self.picked)
        self.powers = np.exp(logits, out=logits)
        self.totals = self.powers.sum(0)
        self.log_chances = target_logits - np.log(self.totals)

    def into_errors(self) -> np.ndarray:
        """Return the gradient of the loss with respect to the logits. Overwrites ``powers``."""
        self.powers *= 1 / self.totals
        self.powers.reshape(-1)[self.picked] -= 1
        return self.powers


class _Prediction(NamedTuple):
    """Output layer results for a window's targets, sorted by class."""

    places: np.ndarray
    states: np.ndarray
    class_spans: list[tuple[int, slice]]
    of_class: _Softmax
    of_member: _Softmax
    log_chances: np.ndarray


class Gru:
    """A GRU with its parameters stored in the flat ``vector``, which training updates in place."""

    def __init__(self, architecture: Architecture, vector: np.ndarray):
        self.architecture = architecture
        self.vector = vector
        self.weights = architecture.named(vector)

    @classmethod
    def from_frequencies(
        cls, architecture: Architecture, frequencies: np.ndarray
    ) -> "Gru":
        """Initialize an untrained network that predicts symbols in proportion to their frequency."""
        num_params = sum(map(math.prod, architecture.shapes.values()))
        noise = np.random.default_rng(0).normal(
            0, 0.5 / math.sqrt(architecture.hidden), num_params
        )
        network = cls(architecture, noise.astype(np.float32))
        weights = network.weights
        freqs_by_class = frequencies.reshape(architecture.classes, -1)
        weights["to_class"][:] = weights["to_member"][:] = weights["gate_bias"][:] = 0
        weights["to_class"][..., -1] = np.log(freqs_by_class.sum(1) / frequencies.sum())
        weights["to_member"][..., -1] = np.log(
            freqs_by_class / freqs_by_class.sum(1, keepdims=True)
        )
        # Initialize the update gate biases for memory timescales of two to twenty steps.
        weights["gate_bias"].reshape(3, -1)[1] = np.linspace(0, 3, architecture.hidden)
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document, which must end with `END_SYMBOL`.

        Documents are batched by length and processed one window at a time. The hidden state carries
        over between windows, so the result does not depend on the window size.
        """
        totals = np.zeros(len(offsets) - 1)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        for batch_start in range(0, len(totals), _MAX_BATCH_SIZE):
            doc_indices = longest_first[batch_start : batch_start + _MAX_BATCH_SIZE]
            state = self.empty_state(len(doc_indices))
            for inputs, targets in self.windows(
                symbols, offsets[doc_indices], offsets[doc_indices + 1]
            ):
                num_active = inputs.shape[1]
                states = self._forward(inputs, state[:, :num_active]).after
                prediction = self._predict(states, targets)
                window_totals = np.bincount(
                    prediction.places % num_active, prediction.log_chances, num_active
                )
                totals[doc_indices[:num_active]] += window_totals
                state = states[-1]
        return totals

    def windows(self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        """Yield the inputs and targets of each window, shaped (steps, batch).

        Sequences must be sorted longest first. Finished sequences are dropped from the batch.
        """
        steps = np.arange(self.architecture.window)[:, None]
        for window_start in range(0, stops[0] - starts[0], len(steps)):
            num_active = np.count_nonzero(stops - starts > window_start)
            positions = starts[:num_active] + window_start + steps
            targets = np.where(
                positions < stops[:num_active],
                symbols.take(positions, mode="clip"),
                PAD_SYMBOL,
            )
            yield np.where(
                positions > 0, symbols.take(positions - 1, mode="clip"), END_SYMBOL
            ), targets

    def empty_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.architecture.hidden, batch_size), self.vector.dtype)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's loss, gradient (truncated at the window start) and final hidden state."""
        cache = self._forward(inputs, state)
        prediction = self._predict(cache.after, targets)
        gradient = np.zeros_like(self.vector)
        grads = self.architecture.named(gradient)
        d_states_flat = np.zeros(
            (inputs.size, self.architecture.hidden), gradient.dtype
        )
        d_states_flat[prediction.places] = self._backward_output(prediction, grads)
        d_states = d_states_flat.reshape(*inputs.shape, -1).mT
        self._backward_recurrence(inputs, cache, d_states, grads)
        return -float(prediction.log_chances.sum()), gradient, cache.after[-1]

    @np.errstate(over="ignore")
    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, (num_steps, batch_size) = self.weights, inputs.shape
        embedded = weights["embedding"].take(inputs, axis=0)
        gates = weights["from_input"] @ embedded.mT
        gates += weights["gate_bias"]
        gates = gates.reshape(num_steps, 3, -1, batch_size)
        recurrent = np.empty_like(gates)
        prev_states, next_states = np.empty((2, num_steps, *state.shape), gates.dtype)
        state_mask = (inputs != END_SYMBOL).astype(gates.dtype)
        for step, (step_gates, step_recurrent) in enumerate(zip(gates, recurrent)):
            prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
            np.matmul(
                weights["from_state"],
                prev_state,
                out=step_recurrent.reshape(-1, batch_size),
            )
            sigmoid_gates = step_gates[:2]
            candidate = step_gates[2]
            sigmoid_gates += step_recurrent[:2]
            _scaled_sigmoid_inplace(sigmoid_gates, 1)
            candidate += step_gates[0] * step_recurrent[2]
            _scaled_sigmoid_inplace(candidate, 2)
            candidate -= 1
            state = np.subtract(prev_state, candidate, out=next_states[step])
            state *= step_gates[1]
            state += candidate
        return _ForwardCache(embedded, gates, recurrent, prev_states, next_states)

    def _predict(self, hidden_states: np.ndarray, targets: np.ndarray) -> _Prediction:
        weights = self.weights
        class_size = self.architecture.class_size
        targets = targets.ravel()
        class_order = np.argsort(
            (targets // class_size).astype(np.int16), kind="stable"
        )
        positions = class_order[np.count_nonzero(targets == PAD_SYMBOL) :]
        classes, members = np.divmod(targets[positions], class_size)
        augmented = np.ones(
            (len(hidden_states), hidden_states.shape[2], hidden_states.shape[1] + 1),
            hidden_states.dtype,
        )
        augmented[..., :-1] = hidden_states.mT
        states = augmented.reshape(len(targets), -1).take(positions, axis=0)
        offsets = np.searchsorted(
            classes, np.arange(self.architecture.classes + 1)
        ).tolist()
        spans = [
            (i, slice(lo, hi))
            for i, (lo, hi) in enumerate(zip(offsets, offsets[1:]))
            if lo < hi
        ]

        class_logits = weights["to_class"] @ states.T
        member_logits = np.empty((class_size, len(positions)), hidden_states.dtype)
        for class_id, span in spans:
            np.matmul(
                weights["to_member"][class_id],
                states[span].T,
                out=member_logits[:, span],
            )
        class_softmax = _Softmax(class_logits, classes)
        member_softmax = _Softmax(member_logits, members)
        log_probs = class_softmax.log_chances + member_softmax.log_chances
        return _Prediction(
            positions, states, spans, class_softmax, member_softmax, log_probs
        )

    def _backward_output(
        self, output: _Prediction, grads: dict[str, np.ndarray]
    ) -> np.ndarray:
        d_class_logits = output.of_class.into_errors()
        d_member_logits = output.of_member.into_errors()
        grads["to_class"][:] = d_class_logits @ output.states
        d_states = np.empty(
            (len(output.states), self.architecture.hidden), d_class_logits.dtype
        )
        for class_id, span in output.class_spans:
            d_logits = d_member_logits[:, span]
            np.matmul(d_logits, output.states[span], out=grads["to_member"][class_id])
            np.matmul(
                d_logits.T,
                self.weights["to_member"][class_id, :, :-1],
                out=d_states[span],
            )
        d_states += d_class_logits.T @ self.weights["to_class"][:, :-1]
        return d_states

    def _backward_recurrence(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: dict[str, np.ndarray],
    ) -> None:
        weights, (num_steps, batch_size) = self.weights, inputs.shape
        d_gates, d_recurrent = np.empty((2, *cache.gates.shape), cache.gates.dtype)
        state_mask = (inputs != END_SYMBOL).astype(cache.gates.dtype)
        d_next_state = self.empty_state(batch_size)
        for step in reversed(range(num_steps)):
            reset, update, candidate = cache.gates[step]
            d_state = d_next_state + d_states[step]
            d_candidate = d_state * (1 - update)
            d_gates[step, 2] = d_candidate_preact = d_candidate * (
                1 - candidate * candidate
            )
            d_recurrent[step, 2] = d_candidate_recurrent = d_candidate_preact * reset
            d_recurrent[step, 1] = (
                d_candidate * update * (cache.before[step] - candidate)
            )
            d_recurrent[step, 0] = (
                d_candidate_recurrent * (1 - reset) * cache.recurrent[step, 2]
            )
            d_state_via_gates = weights["from_state"].T @ d_recurrent[step].reshape(
                -1, batch_size
            )
            d_next_state = (d_state * update + d_state_via_gates) * state_mask[step]

        d_gates[:, :2] = d_recurrent[:, :2]
        d_gates, d_recurrent = (
            grad.reshape(num_steps, -1, batch_size) for grad in (d_gates, d_recurrent)
        )
        grads["from_state"][:] = (d_recurrent @ cache.before.mT).sum(0)
        grads["from_input"][:] = (d_gates @ cache.embedded).sum(0)
        grads["gate_bias"][:, 0] = d_gates.sum(0).sum(1)
        d_embedded = weights["from_input"].T @ d_gates
        input_ids = inputs.ravel().astype(np.intp)
        for dim, column in enumerate(grads["embedding"].T):
            column[:] = np.bincount(input_ids, d_embedded[:, dim].ravel(), len(column))


class Trainer:
    """Truncated backpropagation through time, with the Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(self, network: Gru, learning_rate: float):
        self.network = network
        self.learning_rate = learning_rate
        self.mean, self.square = np.zeros(
            (2, len(network.vector)), network.vector.dtype
        )
        self.updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over a document stream, split into a batch of equal-length sequences."""
        window = self.network.architecture.window
        batch_size = min(
            _MAX_BATCH_SIZE, math.ceil(len(symbols) / (window * _MIN_UPDATES))
        )
        starts = np.arange(0, len(symbols), math.ceil(len(symbols) / batch_size))
        stops = np.append(starts[1:], len(symbols))
        state = self.network.empty_state(len(starts))
        for inputs, targets in self.network.windows(symbols, starts, stops):
            _, gradient, state = self.network.gradient(
                inputs, targets, state[:, : inputs.shape[1]]
            )
            self._update(gradient / inputs.size)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        self.updates += 1
        # The 1e-20 terms keep the moments of zero-gradient parameters from decaying into subnormal
        # floats, which are slow.
        self.mean += 0.1 * (gradient + 1e-20 - self.mean)
        self.square += 0.01 * (gradient * gradient + 1e-20 - self.square)
        step_size = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self.updates)
            / (1 - 0.9**self.updates)
        )
        self.network.vector -= step_size * self.mean / (np.sqrt(self.square) + 1e-4)


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Compute ``scale * sigmoid(scale * x)`` in place.

    With ``scale=2`` this equals ``tanh(x) + 1``, at half the cost.
    """
    values *= -scale
    np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)
