"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer. The chunk logits are averaged to produce one
probability per text.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
OVERLAP_BYTES = 8
FILTER_WIDTH = 5
EMBEDDING_DIM = 8
NUM_FILTERS = 32
HIDDEN_DIM = 32
# This byte never occurs in UTF-8, so it can safely pad texts shorter than one chunk.
PADDING_BYTE = 0xFF
_CHUNKS_PER_BATCH = 64


def chunks_of(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, one per row, with the last aligned to its end."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, bytes([PADDING_BYTE])), np.uint8)
    last_offset = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        [*range(0, last_offset, CHUNK_BYTES - OVERLAP_BYTES), last_offset]
    ]


class ByteNetwork(NamedTuple):
    """Network weights. The hidden layer takes a chunk's padding fraction as an extra feature."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float) -> "ByteNetwork":
        """Initialise a network that predicts the probability ``prior`` for every text."""
        fan_in = FILTER_WIDTH * EMBEDDING_DIM
        weights = (
            rng.normal(size=(256, EMBEDDING_DIM)) / 2,
            rng.normal(size=(fan_in, NUM_FILTERS)) / np.sqrt(fan_in),
            rng.normal(size=(NUM_FILTERS + 1, HIDDEN_DIM)) / np.sqrt(NUM_FILTERS),
            np.zeros(HIDDEN_DIM),
            np.zeros(HIDDEN_DIM),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probability(self, text: bytes) -> float:
        """Predict the probability of label 1 using all chunks of the text."""
        chunks, logit_sum = chunks_of(text), 0.0
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            *_, activations = self._forward(chunks[start : start + _CHUNKS_PER_BATCH])
            logit_sum += float(activations.sum(0) @ self.output)
        return float(_sigmoid(logit_sum / len(chunks) + float(self.output_bias[0])))

    def gradient(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean log loss over a batch of chunked texts."""
        chunks = np.concatenate(texts)
        sizes = np.array([len(text) for text in texts])
        patches, feature_maps, pooled, activations = self._forward(chunks)
        logits = (
            np.add.reduceat(activations @ self.output, np.cumsum(sizes) - sizes) / sizes
        )
        grad_logits = (_sigmoid(logits + self.output_bias) - labels) / len(texts)
        grad_chunks = np.repeat(grad_logits / sizes, sizes).astype(self.output.dtype)
        grad_hidden = np.outer(grad_chunks, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden[:NUM_FILTERS].T

        # Max pooling propagates the gradient only to each filter's argmax position.
        max_pos = feature_maps.argmax(0)
        chunk_idx = np.arange(len(chunks))[:, None]
        byte_ids = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            chunk_idx, max_pos
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        return ByteNetwork(
            embedding=np.stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_embedded.T], axis=1
            ),
            filters=np.einsum("cft,cf->tf", patches[max_pos, chunk_idx], grad_pooled),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(0),
            output=grad_chunks @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _forward(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each layer's output. The first two are indexed by position, then by chunk."""
        positions = np.arange(CHUNK_BYTES - FILTER_WIDTH + 1)[:, None] + np.arange(
            FILTER_WIDTH
        )
        patches = self.embedding.take(chunks[:, positions].swapaxes(0, 1), axis=0)
        patches = patches.reshape(len(positions), len(chunks), -1)
        feature_maps = patches @ self.filters
        padding_fraction = (chunks == PADDING_BYTE).mean(
            1, keepdims=True, dtype=feature_maps.dtype
        )
        pooled = np.hstack([feature_maps.max(0) - 1, padding_fraction])
        return (
            patches,
            feature_maps,
            pooled,
            np.maximum(pooled @ self.hidden + self.hidden_bias, 0),
        )


def fit_network(
    lengths: Sequence[int],
    labels: np.ndarray,
    read_chunks: Callable[[set[tuple[int, int]]], dict[tuple[int, int], bytes]],
    steps: int,
    seed: int = 0,
    batch_size: int = 48,
    chunks_per_text: int = 3,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train the network with Adam, sampling a new mini-batch of texts and chunks for each step.

    Chunks are sampled from the full texts using only their byte ``lengths``. ``read_chunks`` maps
    the sampled (text index, offset) pairs to their bytes.

    Training requires both classes. Otherwise the returned network predicts the smoothed positive
    rate for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return network
    text_ids = rng.integers(len(lengths), size=(steps, batch_size)).tolist()
    offsets = [
        [_sample_chunk_offsets(lengths[i], chunks_per_text, rng) for i in batch_ids]
        for batch_ids in text_ids
    ]
    chunks = read_chunks(
        {
            (i, start)
            for step in zip(text_ids, offsets)
            for i, starts in zip(*step)
            for start in starts
        }
    )
    moments = [np.zeros((2, *weight.shape)) for weight in network]
    for step, (batch_ids, batch_offsets) in enumerate(zip(text_ids, offsets), 1):
        batch = [
            _pad_and_stack([chunks[i, start] for start in starts])
            for i, starts in zip(batch_ids, batch_offsets)
        ]
        grads = network.gradient(batch, labels[batch_ids])
        lr = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for weight, grad, (mean, mean_sq) in zip(network, grads, moments):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            weight -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _sample_chunk_offsets(
    length: int, count: int, rng: np.random.Generator
) -> list[int]:
    """Sample up to ``count`` distinct `chunks_of` offsets for a text of ``length`` bytes."""
    last_offset = max(length - CHUNK_BYTES, 0)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    num_chunks = len(range(0, last_offset, stride)) + 1
    indices = rng.choice(num_chunks, min(count, num_chunks), replace=False)
    return np.minimum(indices * stride, last_offset).tolist()


def _pad_and_stack(chunks: list[bytes]) -> np.ndarray:
    padded = b"".join(
        chunk.ljust(CHUNK_BYTES, bytes([PADDING_BYTE])) for chunk in chunks
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)


def _sigmoid(logit):
    return np.exp(-np.logaddexp(0, -logit))
