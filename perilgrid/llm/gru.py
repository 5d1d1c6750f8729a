"""A bidirectional GRU that classifies every byte of a window (Cho et al., 2014).

Windows are the columns of a ``(steps, windows)`` byte array, padded at the end with ``PAD``. Each
time step is vectorised over both directions and all windows, so it takes few array operations.
Gates and candidates use the softsign activation ``x / (1 + |x|)`` (Glorot and Bengio, 2010),
because the exponentials in sigmoid and tanh would account for half of the runtime per byte.
"""

from collections.abc import Callable

import numpy as np

# Padding has zero input weights, so the backward state stays zero until the window's last byte.
PAD = 256

_VOCAB_SIZE = PAD + 1
_UPDATE, _RESET, _CANDIDATE = range(3)
_MOMENT_DECAY = 0.9
_SQUARE_DECAY = 0.99
_LARGEST_GRADIENT = 1.0


class ByteGru:
    """Byte-level bidirectional GRU, with weights indexed by gate and direction."""

    def __init__(self, classes: int, hidden: int, seed: int = 0, dtype=np.float32):
        rng = np.random.default_rng(seed)
        weights = {
            "input": rng.normal(0, 0.5, (3, 2 * _VOCAB_SIZE, hidden)),
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3, 2, hidden, hidden)),
            "output": rng.normal(0, 0.1, (2, classes, hidden)),
            "bias": np.zeros((classes, 1)),
        }
        # Initialise update gates near zero so gradients propagate over many steps from the start.
        weights["input"][_UPDATE] -= 3
        weights["input"][:, PAD::_VOCAB_SIZE] = 0
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape ``(steps, classes, windows)``, zero at padding."""
        return self._probabilities(
            self._states(_build_bidirectional_inputs(windows)), windows
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _build_bidirectional_inputs(windows)
        cache = []
        states = self._states(input_ids, cache)
        grad_logits = self._probabilities(states, windows)
        valid_mask = windows != PAD
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= valid_mask.sum()
        grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_by_direction.swapaxes(2, 3) @ self.weights["output"]

        grad_recurrent = np.zeros_like(self.weights["recurrent"])
        recurrent_transposed = self.weights["recurrent"].swapaxes(2, 3).copy()
        grad_gates = np.empty((3, *grad_from_output.shape), states.dtype)
        grad_from_next = 0
        for step in reversed(range(len(input_ids))):
            (update, reset, candidate), hidden_proj = cache[step]
            prev_state = states[step]
            grad_state = grad_from_next + grad_from_output[step]
            grad_candidate = grad_state * update * (1 - np.abs(candidate)) ** 2
            grad_update = (
                grad_state * (candidate - prev_state) * _gate_derivative(update)
            )
            grad_reset = grad_candidate * hidden_proj * _gate_derivative(reset)
            grad_gates[:, step] = grad_hidden_proj = np.array(
                [grad_update, grad_reset, grad_candidate]
            )
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_hidden_proj
            grad_from_next = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        grad_input = np.zeros_like(self.weights["input"])
        flat_indices = (
            input_ids[..., None] * grad_input.shape[2] + np.arange(grad_input.shape[2])
        ).ravel()
        for grad_weights, grad_gate in zip(grad_input, grad_gates):
            grad_weights.flat = np.bincount(
                flat_indices, grad_gate.ravel(), grad_weights.size
            )
        grad_input[:, PAD::_VOCAB_SIZE] = 0
        return {
            "input": grad_input,
            "recurrent": grad_recurrent,
            "output": (grad_by_direction @ states[1:]).sum(axis=0),
            "bias": grad_logits.sum(axis=(0, 2))[:, None],
        }

    def fit(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float,
    ) -> None:
        """Train with Adam, gradient clipping and a learning rate that decays linearly to zero."""
        first_moments = dict.fromkeys(self.weights, 0)
        second_moments = dict.fromkeys(self.weights, 0)
        for step in range(1, steps + 1):
            gradients = self.gradients(*next_batch())
            norm = (
                float(sum(np.square(grad).sum() for grad in gradients.values())) ** 0.5
            )
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (
                1 - _MOMENT_DECAY**step
            )
            step_size = learning_rate * (1 - (step - 1) / steps) * bias_correction
            for name, grad in gradients.items():
                grad /= max(1, norm / _LARGEST_GRADIENT)
                first_moments[name] = (
                    _MOMENT_DECAY * first_moments[name] + (1 - _MOMENT_DECAY) * grad
                )
                second_moments[name] = (
                    _SQUARE_DECAY * second_moments[name] + (1 - _SQUARE_DECAY) * grad**2
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states of shape ``(steps + 1, 2, windows, hidden)``; the first is zero."""
        input_weights = self.weights["input"]
        recurrent_weights = self.weights["recurrent"]
        states = np.empty(
            (len(input_ids) + 1, *input_ids.shape[1:], input_weights.shape[2]),
            input_weights.dtype,
        )
        states[0] = 0
        for step_ids, prev_state, next_state in zip(input_ids, states, states[1:]):
            activations = input_weights.take(step_ids, axis=1)
            hidden_proj = prev_state @ recurrent_weights
            (update, reset, candidate), gates = activations, activations[:_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            _softsign(gates)
            gates *= 0.5
            gates += 0.5
            candidate += reset * hidden_proj[_CANDIDATE]
            _softsign(candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= update
            next_state += prev_state
            if cache is not None:
                cache.append((activations, hidden_proj[_CANDIDATE]))
        return states

    def _probabilities(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits_by_direction = self.weights["output"] @ states[1:].swapaxes(2, 3)
        logits = (
            logits_by_direction[:, 0]
            + logits_by_direction[::-1, 1]
            + self.weights["bias"]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PAD) / exp_logits.sum(axis=1))[:, None]


def _build_bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights for each time step and direction."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _softsign(values: np.ndarray) -> None:
    """Apply softsign in place, mapping values into (-1, 1)."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    """Compute the derivative of a gate (softsign rescaled to (0, 1)) from its output."""
    return 2 * np.minimum(gate, 1 - gate) ** 2
