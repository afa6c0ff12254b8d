"""Forward and backward passes of a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014), and the pooling follows Raffel and Ellis (2016). Arrays have
the batch as their last axis, and both directions are computed together at each step.
"""

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters.

    ``inputs``, ``recurrent`` and ``bias`` have shape (directions, 3 * units, fan-in), with the
    units stacked in reset, update, candidate order.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def draw(cls, input_size: int, units: int, rng: np.random.Generator) -> "Weights":
        def sample_normal(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) / shape[-1] ** 0.5

        # Initialize attention from the output weights, so it favours states that raise the logit.
        output = 2 * sample_normal(2 * units)
        return cls(
            sample_normal(2, 3 * units, input_size),
            sample_normal(2, 3 * units, units),
            np.zeros((2, 3 * units, 1), np.float32),
            output.copy(),
            output,
            np.zeros(1, np.float32),
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over windows of shape (steps, inputs, batch), giving one logit per window.

    The ``margin`` steps at each end are context only: they feed the GRU but are masked out of
    attention.
    """

    def __init__(self, weights: Weights, windows: np.ndarray, margin: int) -> None:
        self._weights = weights
        self._units = units = weights.recurrent.shape[2]
        self._windows = np.stack([windows, windows[::-1]], axis=1)
        self._steps = []
        state = np.zeros((2, units, windows.shape[2]), windows.dtype)
        self._states = np.empty(
            (len(windows), 2 * units, windows.shape[2]), windows.dtype
        )
        for step, inputs in enumerate(self._windows):
            input_proj = weights.inputs @ inputs + weights.bias
            hidden_proj = weights.recurrent @ state
            gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
            reset = gates[:, :units]
            update = gates[:, units:]
            hidden_proj = hidden_proj[:, 2 * units :]
            candidate = np.tanh(input_proj[:, 2 * units :] + reset * hidden_proj)
            self._steps.append((state, reset, update, hidden_proj, candidate))
            state = state + update * (candidate - state)
            self._states[step, :units], self._states[-1 - step, units:] = state

        scores = weights.attention @ self._states
        scores[:margin] = scores[len(scores) - margin :] = -np.inf
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights.output @ self._states
        self.logits = (self._attention * self._votes).sum(axis=0) + weights.output_bias

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the gradients for the weights and input windows."""
        weights, units = self._weights, self._units
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - self.logits + weights.output_bias)
        d_states = d_step_logits[:, None] * weights.output[:, None]
        d_states += d_scores[:, None] * weights.attention[:, None]
        d_states = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

        d_state = 0
        d_recurrent = np.zeros_like(weights.recurrent)
        d_input_projs = []
        for d_step_output, step_cache in zip(d_states[::-1], reversed(self._steps)):
            state, reset, update, hidden_proj, candidate = step_cache
            d_state = d_state + d_step_output
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_input_projs.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_recurrent += d_hidden_proj @ state.mT
            d_state = d_state * (1 - update) + weights.recurrent.mT @ d_hidden_proj

        d_input_proj = np.stack(d_input_projs[::-1])
        d_weights = Weights(
            (d_input_proj @ self._windows.mT).sum(axis=0),
            d_recurrent,
            d_input_proj.sum(axis=(0, 3))[..., None],
            np.einsum("sub,sb->u", self._states, d_scores),
            np.einsum("sub,sb->u", self._states, d_step_logits),
            d_logits.sum(keepdims=True),
        )
        d_windows = weights.inputs.mT @ d_input_proj
        return d_weights, d_windows[:, 0] + d_windows[::-1, 1]
