"""Mini-batch forward and backward passes for two small networks, with weights as NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


class Dense:
    """Fully connected ReLU layers with one linear output."""

    def __init__(self, inputs: int, hidden_sizes: Sequence[int]) -> None:
        layers = pairwise([inputs, *hidden_sizes, 1])
        self.shapes = [shape for dims in layers for shape in (dims, dims[1:])]

    def forward(
        self, weights: list[np.ndarray], x: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Return the outputs and the layer inputs cached for :meth:`backward`."""
        inputs = []
        for kernel, bias in zip(weights[::2], weights[1::2]):
            inputs.append(np.maximum(x, 0) if inputs else x)
            x = inputs[-1] @ kernel + bias
        return x[:, 0], inputs

    def backward(
        self, weights: list[np.ndarray], inputs: list, d_output: np.ndarray
    ) -> list:
        """Return the weight gradients, given the loss gradient with respect to each output."""
        gradients, d_output = [], d_output[:, None]
        for kernel, layer_input in zip(weights[-2::-2], reversed(inputs)):
            gradients = [layer_input.T @ d_output, d_output.sum(axis=0), *gradients]
            d_output = (d_output @ kernel.T) * (layer_input > 0)
        return gradients


class Lstm:
    """One LSTM layer with a linear head on the last hidden state. Inputs are in time step order."""

    def __init__(self, inputs: int, hidden_size: int, steps: int) -> None:
        self.steps, self.hidden = steps, hidden_size
        self.shapes = [
            (inputs // steps + hidden_size, 4 * hidden_size),
            (4 * hidden_size,),
            (hidden_size, 1),
            (1,),
        ]

    def forward(
        self, weights: list[np.ndarray], x: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the outputs and the activations cached for :meth:`backward`."""
        cell_kernel, cell_bias, out_kernel, out_bias = weights
        h = c = np.zeros((len(x), self.hidden))
        step_caches = []
        for x_t in np.hsplit(x, self.steps):
            xh = np.hstack([x_t, h])
            *gates, candidate = np.hsplit(np.tanh(xh @ cell_kernel + cell_bias), 4)
            forget_gate, input_gate, output_gate = [(gate + 1) / 2 for gate in gates]
            c_prev = c
            c = forget_gate * c + input_gate * candidate
            tanh_c = np.tanh(c)
            h = output_gate * tanh_c
            step_caches.append(
                (xh, forget_gate, input_gate, output_gate, candidate, c_prev, tanh_c)
            )
        return (h @ out_kernel + out_bias)[:, 0], (step_caches, h)

    def backward(
        self, weights: list[np.ndarray], cache: tuple, d_output: np.ndarray
    ) -> list:
        """Return the weight gradients, given the loss gradient with respect to each output."""
        (step_caches, h), d_output = cache, d_output[:, None]
        cell_kernel, _, out_kernel, _ = weights
        d_kernel = 0
        d_bias = 0
        d_h = d_output @ out_kernel.T
        d_c = 0
        for (
            xh,
            forget_gate,
            input_gate,
            output_gate,
            candidate,
            c_prev,
            tanh_c,
        ) in reversed(step_caches):
            d_c = d_c + d_h * output_gate * (1 - tanh_c**2)
            upstream_grads = (d_c * c_prev, d_c * candidate, d_h * tanh_c)
            d_gates = [
                2 * g * (1 - g) * grad
                for g, grad in zip(
                    (forget_gate, input_gate, output_gate), upstream_grads
                )
            ]
            d_preact = np.hstack([*d_gates, d_c * input_gate * (1 - candidate**2)])
            d_kernel = d_kernel + xh.T @ d_preact
            d_bias = d_bias + d_preact.sum(axis=0)
            d_h = d_preact @ cell_kernel[-self.hidden :].T
            d_c = d_c * forget_gate
        return [d_kernel, d_bias, h.T @ d_output, d_output.sum(axis=0)]


Network = Dense | Lstm


def initial_weights(network: Network, seed: int) -> np.ndarray:
    """Return a flat parameter vector with zero biases and random weights scaled by fan-in."""
    rng = np.random.default_rng(seed)
    arrays = [
        rng.normal(0, shape[0] ** -0.5, shape) if len(shape) == 2 else np.zeros(shape)
        for shape in network.shapes
    ]
    return flatten(arrays)


def flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays])


def unflatten(network: Network, vector: np.ndarray) -> list[np.ndarray]:
    """Split a flat vector into weight arrays. These are views, so they reflect in-place updates."""
    end_offsets = np.cumsum([np.prod(shape) for shape in network.shapes])
    return [
        chunk.reshape(shape)
        for chunk, shape in zip(np.split(vector, end_offsets), network.shapes)
    ]


class Adam:
    """Adam optimizer for mean squared error with L2 regularisation of strength ``penalty``."""

    def __init__(
        self, network: Network, start: np.ndarray, step_size: float, penalty: float
    ):
        self.network, self.vector = network, start.copy()
        self.step_size, self.penalty = step_size, penalty
        self._weights = unflatten(network, self.vector)
        self._mean = self._square = 0.0
        self._steps = 0

    def step(self, x: np.ndarray, y: np.ndarray) -> None:
        outputs, cache = self.network.forward(self._weights, x)
        gradient = flatten(
            self.network.backward(self._weights, cache, (outputs - y) / len(y))
        )
        gradient += self.penalty * self.vector
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        denom = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self.vector -= self.step_size * self._mean / (1 - 0.9**self._steps) / denom
