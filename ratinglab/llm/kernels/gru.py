"""A bidirectional GRU that predicts language probabilities for every byte.

Texts are split into windows, which are processed in batches. Activations use the last axis for
windows and an axis of length two for the forward and backward directions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.kernels.arrays import to_list_array
from ratinglab.llm.kernels.spellings import compute_trigram_coverage
from ratinglab.llm.kernels.words import MEBIBYTE, map_in_chunks

WINDOW_BYTES = 64
WINDOWS_PER_PASS = 512
UNDETERMINED = "und"


class Weights(NamedTuple):
    """GRU parameters. Per direction, `inputs` and `recurrent` map the byte and previous state to
    the update gate, reset gate and candidate state, and `outputs` maps the state to language
    logits. `bias` is per language."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class Windows(NamedTuple):
    """Lowercased texts as fixed-width rows of bytes. Each text's last row is padded with spaces."""

    data: np.ndarray
    is_text: np.ndarray
    owners: np.ndarray


def texts_to_windows(texts: pa.Array) -> Windows:
    """Lowercase `texts` and split them into byte windows."""
    return bytes_to_windows(pc.utf8_lower(texts))


def bytes_to_windows(values: pa.Array) -> Windows:
    """Split the raw bytes of `values` into padded windows."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    counts = -(-lengths // WINDOW_BYTES)
    padded = b"".join(map(bytes.ljust, encoded, (counts * WINDOW_BYTES).tolist()))
    valid_lengths = np.full(counts.sum(), WINDOW_BYTES)
    valid_lengths[np.cumsum(counts)[counts > 0] - 1] = (
        lengths[counts > 0] - 1
    ) % WINDOW_BYTES + 1
    return Windows(
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        np.arange(WINDOW_BYTES) < valid_lengths[:, None],
        np.repeat(np.arange(len(values)), counts),
    )


def init_weights(n_hidden: int, n_languages: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights with small random values and the bias with zeros."""
    shapes = (
        (2, 256, 3 * n_hidden),
        (2, 3 * n_hidden, n_hidden),
        (2, n_languages, n_hidden),
    )
    matrices = (rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
    return Weights(*matrices, np.zeros((n_languages, 1), np.float32))


def forward(
    weights: Weights, windows: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Run the forward pass and return probabilities with shape (position, language, window).

    If given, `activations` collects each step's values for backpropagation. Otherwise they are
    discarded after each step, which keeps the working set in the CPU cache.
    """
    n_hidden = weights.recurrent.shape[2]
    n_steps = windows.shape[1]
    embeddings = weights.inputs.reshape(-1, 3 * n_hidden)
    state = np.zeros((2, n_hidden, len(windows)), embeddings.dtype)
    logits = np.tile(weights.bias, (n_steps, 1, len(windows)))
    for step, rows in enumerate(_input_indices(windows)):
        inputs = np.ascontiguousarray(embeddings.take(rows, axis=0).transpose(0, 2, 1))
        prev_state = state
        hidden_proj = weights.recurrent @ state
        gates = _isru(inputs[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        gates += 1
        gates *= 0.5
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate = reset * hidden_proj[:, 2 * n_hidden :]
        candidate += inputs[:, 2 * n_hidden :]
        state = _isru(candidate) - prev_state
        state *= update
        state += prev_state
        forward_logits, backward_logits = weights.outputs @ state
        logits[step] += forward_logits
        logits[-1 - step] += backward_logits
        if activations is not None:
            activations.append(
                (prev_state, gates, candidate, hidden_proj[:, 2 * n_hidden :], state)
            )
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis=1, keepdims=True)
    return probs


def compute_gradients(
    weights: Weights, windows: np.ndarray, is_text: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    n_hidden = weights.recurrent.shape[2]
    activations = []
    d_logits = forward(weights, windows, activations)
    d_logits[:, labels, np.arange(len(windows))] -= 1
    d_logits *= is_text.T[:, None] / is_text.sum()
    d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = weights.outputs.mT @ d_step_logits

    d_inputs = np.empty(
        (len(activations), 2, 3 * n_hidden, len(windows)), d_logits.dtype
    )
    d_recurrent, d_outputs, d_state = 0, 0, 0
    for step, (prev_state, gates, candidate, hidden_proj, state) in reversed(
        list(enumerate(activations))
    ):
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        d_outputs += d_step_logits[step] @ state.mT
        d_state += d_states[step]
        d_candidate = d_state * update * _isru_derivative(candidate)
        d_gates = np.concatenate(
            [d_state * (candidate - prev_state), d_candidate * hidden_proj], axis=1
        )
        d_gates *= _isru_derivative(2 * gates - 1) / 2
        d_inputs[step] = np.concatenate([d_gates, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_state = d_state * (1 - update) + weights.recurrent.mT @ d_hidden_proj

    rows = _input_indices(windows).ravel()
    unit_grads = [
        np.bincount(rows, d_inputs[:, :, unit].ravel(), 512)
        for unit in range(3 * n_hidden)
    ]
    d_embeddings = np.stack(unit_grads, axis=1).reshape(weights.inputs.shape)
    return Weights(
        d_embeddings, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    windows: Windows,
    labels: np.ndarray,
    n_hidden: int,
    n_steps: int,
    batch_size: int,
    seed: int,
) -> Weights:
    """Train with Adam and linear learning rate decay.

    Languages are sampled in proportion to the square root of their window count, so rare ones are
    learned without letting a mislabelled example take over a common language's predictions.
    """
    rng = np.random.default_rng(seed)
    sample_weights = np.bincount(labels)[labels] ** -0.5
    weights = init_weights(n_hidden, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    batches = rng.choice(
        len(labels), (n_steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches, start=1):
        grads = compute_gradients(
            weights, windows.data[batch], windows.is_text[batch], labels[batch]
        )
        step_size = (
            0.04
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights


def classify(
    texts: pa.Array,
    weights: Weights | None,
    languages: Sequence[str],
    spellings: np.ndarray,
) -> pa.Array:
    """Return each text's top language by mean probability, that mean and its trigram coverage."""
    names = np.array([*languages, UNDETERMINED], dtype=object)

    def classify_chunk(chunk: pa.Array) -> dict:
        sums = np.zeros((len(chunk), len(names)))
        windows = texts_to_windows(chunk)
        if languages:
            pooled = [
                probs.sum(axis=0).T for probs in _predict_in_batches(weights, windows)
            ]
            np.add.at(sums[:, :-1], windows.owners, np.concatenate(pooled))
        has_letter = pc.match_substring_regex(chunk, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_known = has_letter & bool(languages)
        scores = sums.max(axis=1) / np.where(is_known, sums.sum(axis=1), np.inf)
        preds = names[np.where(is_known, sums.argmax(axis=1), -1)]
        coverage = (
            compute_trigram_coverage(
                windows.data, windows.owners, len(chunk), spellings
            )
            * is_known
        )
        return {
            "lang_pred": pa.array(preds, pa.string()),
            "score": scores,
            "familiarity": coverage,
        }

    return map_in_chunks(texts, MEBIBYTE, classify_chunk)


def label_bytes(texts: pa.Array, weights: Weights) -> pa.Array:
    """Return the index of the most probable language for every byte of each text."""

    def label_chunk(chunk: pa.Array) -> dict:
        windows = texts_to_windows(chunk)
        preds = np.concatenate(
            [probs.argmax(axis=1).T for probs in _predict_in_batches(weights, windows)]
        )
        lengths = np.bincount(windows.owners, windows.is_text.sum(axis=1), len(chunk))
        return {
            "byte_labels": to_list_array(
                preds[windows.is_text].astype(np.int16), lengths
            )
        }

    return map_in_chunks(texts, MEBIBYTE, label_chunk)


def _predict_in_batches(weights: Weights, windows: Windows) -> Iterator[np.ndarray]:
    """Yield `forward` probabilities for bounded batches of windows, with padding masked to zero."""
    for start in range(0, max(len(windows.data), 1), WINDOWS_PER_PASS):
        rows = slice(start, start + WINDOWS_PER_PASS)
        yield forward(weights, windows.data[rows]) * windows.is_text[rows].T[:, None]


def _isru(values: np.ndarray) -> np.ndarray:
    """Apply ISRU, x / sqrt(1 + x^2), in place. It resembles tanh at less than half the cost."""
    scale = values * values
    scale += 1
    values /= np.sqrt(scale, out=scale)
    return values


def _isru_derivative(outputs: np.ndarray) -> np.ndarray:
    complement = np.maximum(1 - outputs**2, 0)
    return complement * np.sqrt(complement)


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the stacked input embeddings, shaped (step, direction, window)."""
    steps = windows.T.astype(np.intp)
    return np.stack([steps, steps[::-1] + 256], axis=1)
