"""A small byte-level CNN for binary text classification, with backpropagation and a training loop.

Each text is split into overlapping chunks, which pass through a byte embedding, a 1D convolution and max pooling.
The hidden layer follows the pooling, so it can also detect features that are absent from a chunk. Its activations
are max- and mean-pooled across chunks to produce one probability per text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from forgelake.llm.kernels.arrays import (
    TextBuffer,
    flatten_texts,
    leading_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

CHUNK_SIZE = 128
STRIDE = 120
KERNEL_WIDTH = 5
EMBEDDING_DIM = 8
NUM_FILTERS = 48
HIDDEN_DIM = 24

# The vocabulary is 256 bytes plus two special symbols. `_ECHO` replaces a byte that starts a recently seen 8-gram.
# It only masks repeated content, and lets narrow filters detect the repetition of any word.
_PADDING, _ECHO, _SYMBOLS = 256, 257, 258
_REPEAT_LOOKBACK = 24

_CHUNK_BATCH_SIZE = 24


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_network(rng: np.random.Generator) -> Network:
    def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (rows, columns)).astype(np.float32)

    hidden = init_weights(NUM_FILTERS, HIDDEN_DIM, NUM_FILTERS**-0.5)
    return Network(
        init_weights(_SYMBOLS, EMBEDDING_DIM, 1),
        init_weights(
            KERNEL_WIDTH * EMBEDDING_DIM,
            NUM_FILTERS,
            (KERNEL_WIDTH * EMBEDDING_DIM) ** -0.5,
        ),
        hidden - hidden.mean(axis=0),
        np.zeros(HIDDEN_DIM, np.float32),
        np.zeros(2 * HIDDEN_DIM, np.float32),
        np.zeros(1, np.float32),
    )


def _encode_symbols(texts: TextBuffer) -> np.ndarray:
    data, offsets = texts
    ngrams = leading_bytes(data, slice(None), 8)
    is_repeat = np.zeros(len(data), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
    head_lengths = np.minimum(np.diff(offsets), _REPEAT_LOOKBACK)
    tail_lengths = np.minimum(np.diff(offsets), 7)
    is_repeat[concat_ranges(offsets[:-1], head_lengths)] = is_repeat[
        concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
    ] = False
    return np.where(is_repeat, np.uint16(_ECHO), data)


def chunk_texts(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks and per-text chunk offsets. Every `KERNEL_WIDTH`-byte window fits in some chunk.

    The last chunk is aligned to the end of its text. Short or empty texts are padded to one full chunk.
    """
    lengths = np.diff(texts.offsets)
    counts = 1 + (np.maximum(lengths - CHUNK_SIZE, 0) + STRIDE - 1) // STRIDE
    last_starts = texts.offsets[:-1] + np.maximum(lengths - CHUNK_SIZE, 0)
    starts = np.minimum(
        concat_ranges(texts.offsets[:-1], counts, STRIDE),
        np.repeat(last_starts, counts),
    )
    chunks = sliding_window_view(
        np.append(_encode_symbols(texts), np.zeros(CHUNK_SIZE, np.uint16)), CHUNK_SIZE
    )[starts]
    offsets = lengths_to_offsets(counts)
    short_ids = np.flatnonzero(lengths < CHUNK_SIZE)
    chunks[offsets[short_ids]] = np.where(
        np.arange(CHUNK_SIZE) < lengths[short_ids, None],
        chunks[offsets[short_ids]],
        _PADDING,
    )
    return chunks, offsets


def _convolve(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution activations with shape `(positions, chunks, filters)`."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, KERNEL_WIDTH * EMBEDDING_DIM, axis=1)[
        :, ::EMBEDDING_DIM
    ].transpose(1, 0, 2)
    return (
        windows.reshape(-1, KERNEL_WIDTH * EMBEDDING_DIM) @ network.filters
    ).reshape(-1, len(chunks), NUM_FILTERS)


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNK_BATCH_SIZE]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    ]


def _head(
    network: Network, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the classification head, returning per-chunk hidden activations and per-text features and probabilities."""
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    means = (
        np.add.reduceat(hidden, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    features = np.hstack([np.maximum.reduceat(hidden, offsets[:-1]), means])
    return (
        hidden,
        features,
        0.5 + 0.5 * np.tanh(0.5 * (features @ network.output + network.output_bias)),
    )


def predict_proba(network: Network, texts: TextBuffer) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunks, offsets = chunk_texts(texts)
    pooled = np.concatenate(
        [_convolve(network, batch).max(axis=0) for batch in _batch_chunks(chunks)]
    )
    return _head(network, pooled, offsets)[2]


def compute_gradients(
    network: Network, texts: TextBuffer, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to the argmax positions."""
    chunks, offsets = chunk_texts(texts)
    pooled, argmax = [], []
    for batch in _batch_chunks(chunks):
        activations = _convolve(network, batch)
        pooled.append(activations.max(axis=0))
        argmax.append(
            (
                (activations == pooled[-1])
                * np.arange(len(activations), dtype=np.uint8)[:, None, None]
            ).max(axis=0)
        )
    pooled = np.concatenate(pooled)
    argmax = np.concatenate(argmax)
    text_ids = offsets_to_segment_ids(offsets)
    hidden, features, probabilities = _head(network, pooled, offsets)

    d_logit = (probabilities - labels) / len(labels)
    is_max = hidden == features[text_ids, :HIDDEN_DIM]
    max_weights = (
        is_max / np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)[text_ids]
    )
    logit_jacobian = (
        max_weights * network.output[:HIDDEN_DIM]
        + network.output[HIDDEN_DIM:] / np.diff(offsets)[text_ids, None]
    )
    d_hidden = (d_logit[text_ids, None] * logit_jacobian * (hidden > 0)).astype(
        pooled.dtype
    )
    d_pooled = d_hidden @ network.hidden.T

    # Accumulate the gradient per (symbol, filter) pair for each kernel tap.
    positions = argmax + np.arange(len(chunks))[:, None] * CHUNK_SIZE
    pair_indices = (
        chunks.take(positions + tap).astype(np.int64) * NUM_FILTERS
        + np.arange(NUM_FILTERS)
        for tap in range(KERNEL_WIDTH)
    )
    d_taps = np.stack(
        [
            np.bincount(indices.ravel(), d_pooled.ravel(), _SYMBOLS * NUM_FILTERS)
            for indices in pair_indices
        ]
    )
    d_taps = d_taps.reshape(KERNEL_WIDTH, -1, NUM_FILTERS).astype(pooled.dtype)
    return Network(
        (
            d_taps
            @ network.filters.reshape(
                KERNEL_WIDTH, EMBEDDING_DIM, NUM_FILTERS
            ).transpose(0, 2, 1)
        ).sum(axis=0),
        (network.embedding.T @ d_taps).reshape(-1, NUM_FILTERS),
        pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        features.T @ d_logit,
        d_logit.sum(keepdims=True),
    )


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 16,
    learning_rate: float = 0.02,
) -> Network:
    """Train a network with Adam on class-balanced batches, then correct the output bias for the class prior.

    If either class is missing, training is skipped and the network always predicts the smoothed rate of label 1.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if all(map(len, class_indices)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        examples = flatten_texts(
            pa.array([texts[index] for index in batch_indices], pa.large_binary())
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = compute_gradients(network, examples, labels[batch_indices])
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    network.output_bias[0] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
