"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

The cell follows Cho et al. (2014) and the pooling follows Yang et al., "Hierarchical Attention
Networks for Document Classification" (2016). Arrays are laid out as (step, direction, feature,
window), so that both directions are computed together and every gate is a contiguous block.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape)

    weights = {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "state": sample_normal(2, 3 * n_hidden, n_hidden),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "key": sample_normal(n_hidden, 2 * n_hidden),
        "query": sample_normal(n_hidden),
        "output": sample_normal(2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over ``inputs`` of shape (step, feature, window).

    ``attention_mask`` is true for words and false for padding. ``logits`` holds one output per
    window. Computing gradients requires ``for_training``, which caches the gate activations.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        attention_mask: np.ndarray,
        for_training: bool = False,
    ):
        n_steps, _, batch_size = inputs.shape
        n_hidden = weights["state"].shape[-1]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((n_steps + 1, 2, n_hidden, batch_size), inputs.dtype)
        self._gates = []
        for step in range(n_steps):
            state = self._states[step]
            input_proj = weights["input"] @ self._inputs[step]
            input_proj += weights["gate_bias"]
            hidden_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
            )
            np.add(candidate, update * (state - candidate), out=self._states[step + 1])
            if for_training:
                self._gates.append(
                    (reset, update, candidate, hidden_proj[:, -n_hidden:])
                )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["key"] @ self._outputs)
        scores = np.where(attention_mask, weights["query"] @ self._keys, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._attention, self._outputs)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients for the weights and inputs."""
        weights = self._weights
        step_logits = weights["output"] @ self._outputs
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (
            step_logits - weights["output"] @ self._pooled
        )
        grad_keys = (
            grad_scores[:, None] * weights["query"][:, None] * (1 - self._keys**2)
        )
        grad_outputs = (
            grad_step_logits[:, None] * weights["output"][:, None]
            + weights["key"].T @ grad_keys
        )
        grad_fwd, grad_bwd = np.split(grad_outputs, 2, axis=1)
        grad_input_proj, grad_hidden_proj = self._through_time(
            np.stack([grad_fwd, grad_bwd[::-1]], axis=1)
        )
        grad_weights = {
            "input": _sum_outer_products(grad_input_proj, self._inputs),
            "state": _sum_outer_products(grad_hidden_proj, self._states[:-1]),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "key": _sum_outer_products(grad_keys, self._outputs),
            "query": np.einsum("sw,sfw->f", grad_scores, self._keys),
            "output": self._pooled @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].swapaxes(1, 2) @ grad_input_proj
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    def _through_time(self, grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_input_proj = []
        grad_hidden_proj = []
        grad_next = 0
        for step in reversed(range(len(grad_states))):
            reset, update, candidate, hidden_proj = self._gates[step]
            grad_state = grad_states[step] + grad_next
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (self._states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_reset, grad_update, grad_candidate * reset], axis=1
                )
            )
            grad_next = (
                grad_state * update
                + self._weights["state"].swapaxes(1, 2) @ grad_hidden_proj[-1]
            )
        return np.stack(grad_input_proj[::-1]), np.stack(grad_hidden_proj[::-1])


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)
