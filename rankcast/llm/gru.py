"""A GRU language model over symbols, with a class-factored output softmax.

A symbol's probability is P(class) * P(symbol | class). Symbols are ordered by descending frequency,
and class sizes grow as 1, 3, 5 and so on, which minimises the cost of the within-class softmax
under Zipf's law. The last symbol has its own class. The ``END`` symbol terminates a text and resets
the hidden state. Hidden states are stored as columns, one per sequence in the batch.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from rankcast.llm.words import expand_group_indices, sizes_to_offsets, find_run_starts

END = 0

Weights = dict[str, np.ndarray]

# States lie within +-1, so clipping the output weights bounds the logits and exp() can't overflow.
_MAX_LOGIT = 64
_SCORED_AT_ONCE = 32_768
_LOGITS_AT_ONCE = 50_000
_UPDATE_BLOCK_SIZE = 32_768
_HALF = np.array(0.5, np.float32)

# Adding this to a float32 leaves its nearest integer in the low mantissa bits.
_ROUNDING_BIAS = np.float32(1.5 * 2**23)

# The quartic fit to 2 ** x on [-1/2, 1/2] has two conjugate pairs of roots; keep one of each pair.
_FRACTIONS = np.cos(np.linspace(0, np.pi, 64)) / 2
_ROOTS = np.sort_complex(np.roots(np.polyfit(_FRACTIONS, 2**_FRACTIONS, 4)))[
    ::2
].tolist()


def class_bounds(symbols: int, classes: int) -> np.ndarray:
    """Return the start offset of each class, followed by the end offset of the last one."""
    return symbols * np.arange(classes + 1) ** 2 // classes**2


def init_weights(prior: np.ndarray, classes: int, hidden: int, seed: int) -> Weights:
    """Initialise weights that predict symbols in proportion to ``prior``, regardless of context."""
    rng = np.random.default_rng(seed)
    prior = np.maximum(prior / prior.sum(), 1e-18)
    bounds = class_bounds(len(prior) - 1, classes)
    class_prior = np.add.reduceat(prior, bounds)
    weights = {
        "embedding": rng.normal(0, 0.3, (len(prior), hidden)),
        "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "recurrent": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "gate_bias": np.zeros((3 * hidden, 1)),
        "of_class": np.zeros((classes + 1, hidden + 1)),
        "in_class": np.zeros((len(prior) - 1, hidden + 1)),
    }
    # Spread the update gates over a range of timescales. Output matrices end with a bias column.
    weights["gate_bias"][:hidden, 0] = np.linspace(-3, 1, hidden)
    weights["of_class"][:, -1] = np.log(class_prior)
    weights["in_class"][:, -1] = np.log(
        prior[:-1] / np.repeat(class_prior[:-1], np.diff(bounds))
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each ``END``-terminated text in ``symbols``.

    All texts run as one batch, sorted longest first, one window of time steps at a time. The hidden
    state carries over between windows, so every symbol is conditioned on its text's full prefix.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = sizes_to_offsets(lengths)[longest_first]
    step_offsets = sizes_to_offsets(batch_sizes)
    embedding = weights["embedding"]
    state = np.zeros((embedding.shape[1], len(lengths)), embedding.dtype)
    totals = np.zeros(len(lengths))
    window_bounds = [
        *find_run_starts(step_offsets[:-1] // _SCORED_AT_ONCE),
        len(batch_sizes),
    ]
    for start, end in zip(window_bounds, window_bounds[1:]):
        step_idx, seq_idx = expand_group_indices(batch_sizes[start:end])
        positions = starts[seq_idx] + start + step_idx
        embedded = embedding.take(symbols[positions - 1], axis=0)
        states = []
        offset = 0
        for n_active in batch_sizes[start:end].tolist():
            state = _gru_step(
                weights, embedded[offset : offset + n_active], state[:, :n_active]
            )[0]
            states.append(state)
            offset += n_active
        log_probs, _ = _predict(weights, np.hstack(states), symbols[positions])
        totals[longest_first] += np.bincount(seq_idx, log_probs, len(lengths))
    return totals


def window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the summed loss, gradients and final state for a window of shape (time, batch).

    Backpropagation through time is truncated at the window's initial state.
    """
    hidden = len(state)
    embedded = weights["embedding"].take(inputs, axis=0)
    state_mask = (inputs != END).astype(state.dtype)
    states = np.empty((hidden, *inputs.shape), state.dtype)
    activations = []
    for step in range(len(inputs)):
        prev_state = state * state_mask[step]
        state, *intermediates = _gru_step(weights, embedded[step], prev_state)
        states[:, step] = state
        activations.append((prev_state, *intermediates))

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    log_probs, d_outputs = _predict(
        weights, states.reshape(hidden, -1), targets.ravel(), grads
    )
    d_outputs = d_outputs.reshape(states.shape)
    d_state = np.zeros_like(state)
    d_embedded = np.empty_like(embedded)
    d_gates = np.tile(d_state, (3, 1))
    ones = np.ones_like(state[0])
    d_update, d_reset, d_candidate = np.split(d_gates, 3)
    for step in reversed(range(len(activations))):
        prev_state, update, reset, gated_recurrent, candidate, delta = activations[step]
        d_state += d_outputs[:, step]
        gated_d_state = d_state * update
        d_state -= gated_d_state
        np.multiply(d_state, delta, out=d_update)
        np.multiply(gated_d_state, 1 - np.square(candidate), out=d_candidate)
        d_recurrent = d_candidate * reset
        np.multiply(d_candidate - d_recurrent, gated_recurrent, out=d_reset)
        grads["input"] += d_gates.dot(embedded[step])
        grads["gate_bias"][:, 0] += d_gates.dot(ones)
        np.matmul(d_gates.T, weights["input"], out=d_embedded[step])
        d_candidate[:] = d_recurrent
        grads["recurrent"] += d_gates.dot(prev_state.T)
        d_state += weights["recurrent"].T @ d_gates
        d_state *= state_mask[step]
    _scatter_add_rows(grads["embedding"], inputs.ravel(), d_embedded)
    return -log_probs.sum(), grads, state


def train(
    weights: Weights, streams: Iterable[np.ndarray], window: int, learning_rate: float
) -> tuple[Weights, int]:
    """Run one epoch of Adam over streams of whole texts. Return the new weights and step count."""
    # A plain copy of an unpickled array keeps a dtype object that misses NumPy's fast paths.
    weights = {
        name: values.astype(np.float32, order="C") for name, values in weights.items()
    }
    means = {name: np.zeros_like(values) for name, values in weights.items()}
    mean_sqs = {name: np.zeros_like(values) for name, values in weights.items()}
    hidden, steps = weights["embedding"].shape[1], 0
    for symbols in streams:
        # Split the stream into a batch of equal-length sequences. The last one wraps around.
        batch_size = int(np.clip(len(symbols) // (32 * window), 1, 768))
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs = np.resize(np.roll(symbols, 1), shape).T.copy()
        targets = np.resize(symbols, shape).T.copy()
        state = np.zeros((hidden, batch_size), np.float32)
        for window_start in range(0, len(inputs), window):
            span = slice(window_start, window_start + window)
            _, grads, state = window_gradients(
                weights, inputs[span], targets[span], state
            )
            steps += 1
            step_size = learning_rate * (1 - 0.99**steps) ** 0.5 / (1 - 0.9**steps)
            for name, grad in grads.items():
                flat = list(
                    map(np.ravel, (weights[name], grad, means[name], mean_sqs[name]))
                )
                for start in range(0, grad.size, _UPDATE_BLOCK_SIZE):
                    _adam_step(
                        *(x[start : start + _UPDATE_BLOCK_SIZE] for x in flat),
                        step_size,
                    )
            for output in (weights["of_class"], weights["in_class"]):
                biases = output[:, -1].copy()
                np.clip(output, -_MAX_LOGIT / hidden, _MAX_LOGIT / hidden, out=output)
                output[:, -1] = biases
    return weights, steps


def _adam_step(
    values: np.ndarray,
    grad: np.ndarray,
    mean: np.ndarray,
    mean_sq: np.ndarray,
    step_size: float,
) -> None:
    # The small constants keep zero-gradient moments from decaying into slow subnormal floats.
    grad += 1e-15
    mean *= 0.9
    mean += grad
    mean_sq *= 0.99
    mean_sq += np.square(grad, out=grad)
    mean_sq += 1e-4
    update = np.divide(mean, np.sqrt(mean_sq, out=grad), out=grad)
    values -= np.multiply(update, step_size, out=update)


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, amounts: np.ndarray
) -> None:
    """Add ``amounts`` to ``rows`` in place by flat index, as NumPy only scatters fast in 1-D."""
    width = matrix.shape[1]
    flat_indices = width * rows.astype(np.intp)[:, None] + np.arange(width)
    np.add.at(matrix.ravel(), flat_indices.ravel(), amounts.ravel())


def _gru_step(
    weights: Weights, embedded: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state, update and reset gates, gated recurrent term, candidate and delta."""
    hidden = len(state)
    input_proj = weights["input"] @ embedded.T
    recurrent_proj = weights["recurrent"] @ state
    input_proj += weights["gate_bias"]
    gates = recurrent_proj[: 2 * hidden]
    gated_recurrent = recurrent_proj[2 * hidden :]
    # Compute the sigmoid in place via tanh, which can't overflow.
    gates += input_proj[: 2 * hidden]
    gates *= _HALF
    np.tanh(gates, out=gates)
    gates *= _HALF
    gates += _HALF
    update, reset = gates[:hidden], gates[hidden:]
    gated_recurrent *= reset
    candidate = np.tanh(gated_recurrent + input_proj[2 * hidden :])
    delta = candidate - state
    delta *= update
    return state + delta, update, reset, gated_recurrent, candidate, delta


def _scaled_exp2(logits: np.ndarray, rough: bool) -> np.ndarray:
    """Compute ``2 ** logits`` up to a constant factor. May overwrite ``logits``.

    Many CPUs have no vectorised ``exp``, so the integer part is written to the exponent bits and a
    quartic approximates the fractional part to six digits. ``rough`` uses a linear approximation
    instead, which is within 6% and accurate enough for gradients.
    """
    if logits.dtype != np.float32:
        return np.exp2(logits)
    if rough:
        # Just above 512, a float32's low bits hold its integer part and 14 fractional bits.
        logits += 512 + 127
        bits = logits.view(np.int32)
        bits <<= 9
        return logits
    rounded = logits + _ROUNDING_BIAS
    powers = rounded - _ROUNDING_BIAS
    logits -= powers
    for factor, root in zip((powers, logits), _ROOTS):
        np.square(np.subtract(logits, root.real, out=factor), out=factor)
        factor += root.imag**2
    powers *= logits
    bits = powers.view(np.int32)
    exponents = rounded.view(np.int32)
    exponents <<= 23
    bits += exponents
    return powers


def _predict(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    grads: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log probabilities, plus state gradients when accumulating into ``grads``."""
    bounds = class_bounds(len(weights["in_class"]), len(weights["of_class"]) - 1)
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    class_starts = np.searchsorted(targets, bounds)
    classes = np.repeat(
        np.arange(len(bounds)), np.diff(class_starts, append=len(order))
    )
    features = np.ones((len(states) + 1, len(order)), states.dtype)
    states.take(order, axis=1, out=features[:-1], mode="clip")
    log_probs = np.zeros(len(order))
    d_states = np.zeros_like(states) if grads else None

    def accumulate_softmax(
        name: str, labels: np.ndarray, rows: Sequence, columns: Sequence
    ) -> None:
        matrix, (blocks, flat_indices) = weights[name], _blocks(labels, rows, columns)
        base2_weights = matrix * math.log2(math.e)
        ones = np.ones(len(matrix), matrix.dtype)
        numerators, denominators = np.empty((2, len(labels)), matrix.dtype)
        for top, bottom, left, right in blocks:
            inputs = features[:, left:right]
            target_indices = flat_indices[left:right]
            exp_logits = _scaled_exp2(
                base2_weights[top:bottom] @ inputs, rough=bool(grads)
            )
            numerators[left:right] = target_exp = exp_logits.take(target_indices)
            denominators[left:right] = sum_exp = ones[top:bottom].dot(exp_logits)
            if grads:
                exp_logits.put(target_indices, target_exp - sum_exp)
                grads[name][top:bottom] += exp_logits @ (inputs / sum_exp).T
                d_states[:, left:right] += (
                    matrix[top:bottom, :-1].T @ exp_logits / sum_exp
                )
        log_probs[: len(labels)] += np.log(
            np.divide(numerators, denominators, dtype=np.float64)
        )

    accumulate_softmax("of_class", classes, (0, len(bounds)), (0, len(order)))
    accumulate_softmax(
        "in_class", targets[: class_starts[-1]], bounds.tolist(), class_starts.tolist()
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return log_probs[inverse_order], (
        d_states.take(inverse_order, axis=1) if grads else None
    )


def _blocks(
    labels: np.ndarray, rows: Sequence, columns: Sequence
) -> tuple[list, np.ndarray]:
    """Split the logits within the given row and column bounds into blocks that fit the CPU cache.

    Return each block's bounds and, for each column, the flat index of its label within its block.
    """
    blocks = []
    for (top, bottom), (left, right) in zip(pairwise(rows), pairwise(columns)):
        split_points = [
            *range(left, right, 1 + _LOGITS_AT_ONCE // (bottom - top)),
            right,
        ]
        blocks += [(top, bottom, *span) for span in pairwise(split_points)]
    top, _, left, right = np.array(blocks, np.intp).reshape(-1, 4).T
    width = right - left
    offsets = np.arange(len(labels)) - np.repeat(top * width + left, width)
    return blocks, labels * np.repeat(width, width) + offsets
