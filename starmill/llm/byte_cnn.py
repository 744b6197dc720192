"""A byte-level convolutional neural network (based on Kim, EMNLP 2014), with training and inference in numpy.

Filters of several widths slide over a window of one-hot encoded bytes, followed by max pooling, ReLU and a softmax
layer that outputs class probabilities. On one-hot input a convolution reduces to a sum of table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmill.llm.tasks import flatten_bytes

WINDOW_SIZE = 128
KERNEL_WIDTHS = (2, 3, 4)
# Windows overlap so that every kernel-sized byte sequence is fully contained in at least one window.
STRIDE = WINDOW_SIZE - max(KERNEL_WIDTHS) + 1
# This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF
# Windows per batch, small enough for the convolutions to fit in the CPU cache.
BATCH_SIZE = 64
LEARNING_RATE = 0.02
# Number of noise windows added to each training batch.
NOISE_PER_BATCH = 8


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows (at least one per text), each window's text index and its fraction of that text."""
    data, bounds = flatten_bytes(texts)
    sizes = np.maximum(np.diff(bounds), 1)
    counts = -(-sizes // STRIDE)
    text_indices = np.repeat(np.arange(len(sizes)), counts)
    starts = (
        bounds[text_indices]
        + (np.arange(len(text_indices)) - (counts.cumsum() - counts)[text_indices])
        * STRIDE
    )
    remaining_bytes = bounds[text_indices + 1] - starts
    padded = np.concatenate([data, np.full(WINDOW_SIZE, PAD_BYTE, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_SIZE)[starts]
    windows[np.arange(WINDOW_SIZE) >= remaining_bytes[:, None]] = PAD_BYTE
    return (
        windows,
        text_indices,
        np.clip(remaining_bytes, 1, STRIDE) / sizes[text_indices],
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class ByteConvNet:
    """A byte-level CNN classifier. ``kernels`` has one array per width, indexed by offset, byte and filter."""

    kernels: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, num_filters: int, rng: np.random.Generator
    ) -> ByteConvNet:
        """Initialize a network with ``num_filters`` filters per kernel width and small random weights."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.05, shape).astype(np.float32)

        num_features = num_filters * len(KERNEL_WIDTHS)
        kernels = [init_weights(width, 256, num_filters) for width in KERNEL_WIDTHS]
        return cls(
            kernels,
            init_weights(num_features),
            init_weights(num_features, num_classes),
            init_weights(num_classes),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [*self.kernels, self.filter_bias, self.weights, self.class_bias]

    def _convolutions(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature map per kernel width, indexed by position, window and filter."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        for kernel in self.kernels:
            num_positions = WINDOW_SIZE - len(kernel) + 1
            feature_map = kernel[0].take(columns[:num_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    columns[offset : offset + num_positions], axis=0
                )
            yield feature_map

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the class logits for each window."""
        batches = (
            windows[start : start + BATCH_SIZE]
            for start in range(0, len(windows), BATCH_SIZE)
        )
        pooled = np.vstack(
            [
                np.hstack([fmap.max(axis=0) for fmap in self._convolutions(batch)])
                for batch in batches
            ]
        )
        # Unlike matmul, einsum uses the same summation order regardless of the number of windows.
        return (
            np.einsum(
                "wf,fc->wc", np.maximum(pooled + self.filter_bias, 0), self.weights
            )
            + self.class_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        feature_maps = list(self._convolutions(windows))
        hidden = np.maximum(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps]) + self.filter_bias, 0
        )
        logits_grad = softmax(hidden @ self.weights + self.class_bias)
        logits_grad[np.arange(len(labels)), labels] -= 1
        logits_grad /= len(labels)
        pooled_grad = (logits_grad @ self.weights.T) * (hidden > 0)
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, fmap, upstream_grad in zip(
            kernel_grads,
            feature_maps,
            np.hsplit(pooled_grad, len(kernel_grads)),
            strict=True,
        ):
            max_positions = fmap.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(upstream_grad.shape[1])),
                    upstream_grad,
                )
        return [
            *kernel_grads,
            pooled_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]


def _generate_noise_windows(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate windows of random characters, cycling through printable ASCII, alphabet and larger-script blocks."""
    start_ranges = [(33, 34), (0x370, 0x7A0), (0x800, 0xD7A0)] * (count // 3)
    texts = (
        "".join(map(chr, rng.integers(*bounds) + rng.integers(94, size=WINDOW_SIZE)))
        for bounds in start_ranges
    )
    return np.array(
        [np.frombuffer(text.encode()[:WINDOW_SIZE], np.uint8) for text in texts]
    )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    num_filters: int,
    steps: int,
) -> ByteConvNet:
    """Train a network with Adam on random mini-batches, decaying the learning rate to zero. Training is deterministic.

    An extra noise class is appended last to absorb the probability of out-of-distribution text. Every fourth
    window is truncated so that the network also learns to classify inputs of only one or two words.
    """
    rng = np.random.default_rng(0)
    noise = _generate_noise_windows(1500, rng)
    network = ByteConvNet.untrained(num_classes + 1, num_filters, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=BATCH_SIZE)
        batch = np.vstack([windows[batch_indices], rng.choice(noise, NOISE_PER_BATCH)])
        truncated = batch[::4]
        truncated[
            np.arange(WINDOW_SIZE) >= rng.geometric(1 / 16, (len(truncated), 1))
        ] = PAD_BYTE
        targets = np.append(labels[batch_indices], [num_classes] * NOISE_PER_BATCH)
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradients(batch, targets)
        for param, grad, m, v in zip(
            network.parameters, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return network
