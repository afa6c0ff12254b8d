"""The Adam optimizer (Kingma and Ba, 2015)."""

import numpy as np

# Decay rates of the first and second moment estimates, and an epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7


class Adam:
    """Applies Adam updates to an array of weights in place.

    ``state`` packs the step count and both moment estimates into one vector, which is also updated
    in place. If omitted, the optimizer starts from a zero state.
    """

    def __init__(
        self, weights: np.ndarray, learning_rate: float, state: np.ndarray | None = None
    ) -> None:
        self._weights = weights
        self._learning_rate = learning_rate
        self._memory = (
            np.zeros(1 + 2 * weights.size, weights.dtype) if state is None else state
        )

    def step(self, gradient: np.ndarray) -> None:
        self._memory[0] += 1
        steps = float(self._memory[0])
        first_moment, second_moment = self._memory[1:].reshape(2, *self._weights.shape)
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        bias_correction = (1 - _SQUARE_DECAY**steps) ** 0.5 / (1 - _MEAN_DECAY**steps)
        self._weights -= (
            self._learning_rate
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + _EPSILON)
        )
