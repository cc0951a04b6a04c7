"""A small convolutional classifier for byte windows (based on Kim, EMNLP 2014), implemented in NumPy.

The network applies a byte embedding, convolutions of several widths, global max pooling and a softmax
output layer. Narrow filters are zero-padded to the maximum width, so that a single
matrix multiplication applies them all.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

# Pads short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

_BATCH_WINDOWS = 48
_LEARNING_RATE = 0.02
_ADAM_DECAYS = (0.9, 0.99)
_MIN_CROP_BYTES = 8


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        max_responses = np.empty((len(windows), self.filters.shape[1]), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            max_responses[batch] = self._responses(self._patches(windows[batch])).max(
                axis=0
            )
        return self._classified(max_responses)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients by parameter name. Only each filter's argmax position contributes."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))
        responses = self._responses(patches)
        argmax_pos = responses.argmax(axis=0)
        pooled, logits_grad = self._classified(responses.max(axis=0))
        logits_grad[rows, labels] -= 1
        logits_grad /= len(windows)
        pooled_grad = (logits_grad @ self.output.T) * (pooled > 0)

        embedding_grad = np.zeros_like(self.embedding)
        argmax_bytes = windows[
            rows[:, None, None], argmax_pos[:, :, None] + np.arange(MAX_FILTER_WIDTH)
        ]
        kernels = self.filters.T.reshape(-1, MAX_FILTER_WIDTH, EMBEDDING_SIZE)
        np.add.at(embedding_grad, argmax_bytes, pooled_grad[:, :, None, None] * kernels)
        return {
            "embedding": embedding_grad,
            "filters": np.einsum(
                "wfp,wf->pf", patches[argmax_pos, rows[:, None]], pooled_grad
            )
            * _filter_mask(),
            "filter_bias": pooled_grad.sum(axis=0),
            "output": pooled.T @ logits_grad,
            "output_bias": logits_grad.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches spanning `MAX_FILTER_WIDTH` bytes, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1
        )[:, ::EMBEDDING_SIZE]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classified(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_byte_network(
    windows: np.ndarray, labels: np.ndarray, n_steps: int, seed: int = 0
) -> ByteNetwork:
    """Train a network with Adam on windows labeled 0, 1, ..., using random truncation to handle short texts."""
    rng = np.random.default_rng(seed)
    mask = _filter_mask()
    n_filters = mask.shape[1]
    n_classes = labels.max() + 1
    network = ByteNetwork(
        embedding=0.5 * rng.standard_normal((256, EMBEDDING_SIZE), np.float32),
        filters=rng.standard_normal(mask.shape, np.float32)
        * mask
        / np.sqrt(mask.sum(axis=0)),
        filter_bias=np.zeros(n_filters, np.float32),
        output=0.1 * rng.standard_normal((n_filters, n_classes), np.float32),
        output_bias=np.zeros(n_classes, np.float32),
    )
    beta1, beta2 = _ADAM_DECAYS
    moments = {
        name: np.zeros((2, *param.shape), np.float32)
        for name, param in vars(network).items()
    }
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        lengths = rng.integers(
            _MIN_CROP_BYTES, 2 * WINDOW_BYTES, size=(_BATCH_WINDOWS, 1)
        )
        cropped = np.where(
            np.arange(WINDOW_BYTES) < lengths,
            windows[batch_indices],
            np.uint8(PADDING_BYTE),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for name, gradient in network.gradients(cropped, labels[batch_indices]).items():
            first_moment, second_moment = moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            getattr(network, name)[...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
    return network


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    ).astype(np.float32)
