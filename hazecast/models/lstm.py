"""Batched forward and backward passes for a single LSTM layer.

A layer's weights form one matrix, with the kernel, recurrent kernel and bias stacked row-wise.
The columns form four blocks, for the input, forget, candidate and output gates.
Each time step is laid out as (feature, sample), which keeps each gate contiguous in memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

GATES = 4


class Step(NamedTuple):
    """The output of one forward time step and the activations cached for the backward pass."""

    output: np.ndarray
    operands: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray


def forward(
    weights: np.ndarray, inputs: Iterable[np.ndarray], batch_size: int
) -> Iterator[Step]:
    """Run the forward pass from a zero state, using the dtype of the weights.

    Steps are yielded lazily, so stacked layers stay within the CPU cache if no steps are retained.
    """
    units = weights.shape[1] // GATES
    # sigmoid(a) = (1 + tanh(a / 2)) / 2, so a single tanh call covers all four gates.
    scaled_weights = (
        weights * np.repeat(np.array([0.5, 0.5, 1.0, 0.5], weights.dtype), units)
    ).T
    bias_input = np.ones((1, batch_size), weights.dtype)
    output = cell = np.zeros((units, batch_size), weights.dtype)
    for x_t in inputs:
        operands = np.concatenate([x_t, output, bias_input])
        preactivations = scaled_weights @ operands
        gates = np.tanh(preactivations, out=preactivations).reshape(
            GATES, units, batch_size
        )
        for sigmoid_gate in (gates[:2], gates[3]):
            sigmoid_gate += 1
            sigmoid_gate *= 0.5
        input_gate, forget_gate, candidate, output_gate = gates
        previous_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        output = output_gate * tanh_cell
        yield Step(output, operands, gates, previous_cell, tanh_cell)


def backward(
    weights: np.ndarray,
    steps: Sequence[Step],
    d_outputs: Sequence[np.ndarray],
    needs_input_grad: bool = True,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the loss gradients for the weights and inputs, given those for the last outputs.

    The first layer has no earlier layer to backpropagate to, so it can disable ``needs_input_grad``.
    """
    units = weights.shape[1] // GATES
    backprop_weights = weights[:-1] if needs_input_grad else weights[-units - 1 : -1]
    d_weights, d_inputs = np.zeros_like(weights), []
    d_cell = d_recurrent = 0.0
    for step, d_upstream in zip_longest(reversed(steps), reversed(d_outputs)):
        input_gate, forget_gate, candidate, output_gate = step.gates
        d_output = d_recurrent if d_upstream is None else d_upstream + d_recurrent
        d_cell = d_cell + d_output * (output_gate - step.output * step.squashed_cell)

        d_gates = 1 - step.gates
        d_gates *= step.gates
        d_gates[0] *= candidate
        d_gates[1] *= step.previous_cell
        np.multiply(input_gate, 1 - candidate * candidate, out=d_gates[2])
        d_gates[:3] *= d_cell
        d_gates[3] *= d_output * step.squashed_cell
        d_cell *= forget_gate

        d_preactivations = d_gates.reshape(weights.shape[1], -1)
        d_weights += step.operands @ d_preactivations.T
        d_operands = backprop_weights @ d_preactivations
        d_recurrent = d_operands[-units:]
        if needs_input_grad:
            d_inputs.append(d_operands[:-units])
    return d_weights, d_inputs[::-1]
