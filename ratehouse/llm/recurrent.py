"""A gated recurrent network over symbols, with a class-factored softmax, for use inside tasks.

Symbol 0 ends a document and is also the input before its first symbol. Arrays hold one column per
token, so that each gate is a contiguous block and a softmax sums whole rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

END = 0
TOKENS_PER_SCORING_WINDOW = 16_384
MAX_LANES = 512
MIN_UPDATES = 120
ADAM_DECAYS = (0.9, 0.99)


class Weights(NamedTuple):
    """Views of a flat vector of parameters. Matrices that act on a state end in a bias column."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class Network:
    """The shape of a network for symbols with these training ``counts``; parameters are passed in.

    Neighbouring symbols form classes of equal root frequency, so frequent symbols have small ones.
    A prediction costs one softmax over the classes and one within a class, not one over all.
    """

    def __init__(self, counts: np.ndarray, hidden: int, classes: int) -> None:
        self.hidden = hidden
        self._counts = counts + 0.5
        roots = np.sqrt(self._counts)
        shares = ((np.cumsum(roots) - roots) / roots.sum() * classes).astype(int)
        _, firsts, class_of = np.unique(shares, return_index=True, return_inverse=True)
        self._class_of = class_of.astype(np.uint16)
        self._class_bounds = np.append(firsts, len(counts))
        self._shapes = Weights(
            embedding=(len(counts), hidden),
            from_input=(3 * hidden, hidden),
            from_state=(3 * hidden, hidden + 1),
            to_class=(len(firsts), hidden + 1),
            to_symbol=(len(counts), hidden + 1),
        )
        self._ends = np.cumsum([rows * columns for rows, columns in self._shapes])

    def initial_parameters(self, seed: int = 0) -> np.ndarray:
        """Random recurrent weights under an output layer that starts as the unigram model."""
        random = np.random.default_rng(seed)
        parameters = random.normal(0, self.hidden**-0.5, self._ends[-1]).astype(
            np.float32
        )
        weights = self._weights(parameters)
        weights.from_state[:, -1] = 0
        weights.to_class[:] = weights.to_symbol[:] = 0
        in_class = np.bincount(self._class_of, self._counts)
        weights.to_class[:, -1] = np.log(in_class / in_class.sum())
        weights.to_symbol[:, -1] = np.log(self._counts / in_class[self._class_of])
        return parameters

    def log_likelihoods(
        self, parameters: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """The natural log probability of each document ``symbols[bounds[i] : bounds[i + 1]]``."""
        weights = self._weights(parameters)
        per_token = np.zeros(len(symbols), parameters.dtype)
        for places, states in self._windows_of_states(weights, symbols, bounds):
            per_token[places] = self._predict(weights, states, symbols[places])
        return np.add.reduceat(per_token, bounds[:-1], dtype=np.float64)

    def train(
        self, parameters: np.ndarray, symbols: np.ndarray, window: int, rate: float
    ) -> np.ndarray:
        """The parameters after one pass of Adam over documents that lie end to end.

        The text is folded into parallel lanes. Each lane's state carries over from one window of
        steps to the next, but gradients stop at the window's start.
        """
        lanes = int(np.clip(len(symbols) // (window * MIN_UPDATES), 1, MAX_LANES))
        steps = -(-len(symbols) // lanes)
        # The last lane is filled up from the start of the text.
        inputs, targets = (
            np.resize(text, (lanes, steps)).T.copy()
            for text in (np.roll(symbols, 1), symbols)
        )
        parameters = parameters.copy()
        mean = np.zeros_like(parameters)
        square = np.zeros_like(parameters)
        state = self.blank_states(lanes, parameters.dtype)
        for update, first in enumerate(range(0, steps, window), 1):
            part = slice(first, first + window)
            _, slope, state = self.backpropagate(
                parameters, state, inputs[part], targets[part]
            )
            mean += (1 - ADAM_DECAYS[0]) * (slope - mean)
            square += (1 - ADAM_DECAYS[1]) * (slope * slope - square)
            unbiased = (1 - ADAM_DECAYS[1] ** update) ** 0.5 / (
                1 - ADAM_DECAYS[0] ** update
            )
            parameters -= (
                rate * (1 - first / steps) * unbiased * mean / (np.sqrt(square) + 1e-3)
            )
        return parameters

    def blank_states(self, lanes: int, dtype: np.dtype) -> np.ndarray:
        """The state before a document, for each lane: zeros, and a 1 that picks up the biases."""
        states = np.zeros((self.hidden + 1, lanes), dtype)
        states[-1] = 1
        return states

    def backpropagate(
        self,
        parameters: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss of a window (steps by lanes), its gradient, and the state after the window."""
        gradient = np.zeros_like(parameters)
        weights = self._weights(parameters)
        slopes = self._weights(gradient)
        size = self.hidden
        trace, states = [], []
        for symbols in inputs:
            before = state.copy()
            before[:size, symbols == END] = 0
            state, *inner = self._step(weights, before, symbols)
            trace.append((symbols, before, *inner))
            states.append(state)

        outputs = np.concatenate(states, axis=1)
        d_outputs = np.empty_like(outputs)
        loss = -self._predict(
            weights, outputs, targets.ravel(), slopes, d_outputs
        ).sum()

        d_state, d_embedded = 0, []
        for d_output in reversed(np.split(d_outputs[:size], len(inputs), axis=1)):
            symbols, before, embedded, gates, recalled, proposal = trace.pop()
            d_state = d_state + d_output
            d_moved = d_state * gates[:size]
            d_proposal = d_moved * (1 - proposal * proposal)
            d_sums = np.concatenate(
                [
                    d_state * (proposal - before[:size]),
                    d_proposal * recalled,
                    d_proposal,
                ]
            )
            d_sums[: 2 * size] *= gates * (1 - gates)
            slopes.from_input[:] += d_sums @ embedded
            d_embedded.append(weights.from_input.T @ d_sums)
            d_sums[2 * size :] *= gates[size:]
            slopes.from_state[:] += d_sums @ before.T
            d_state += weights.from_state[:, :size].T @ d_sums - d_moved
            d_state[:, symbols == END] = 0

        read = inputs[::-1].ravel().astype(np.intp)
        for axis, values in enumerate(np.concatenate(d_embedded, axis=1)):
            slopes.embedding[:, axis] = np.bincount(read, values, len(slopes.embedding))
        return float(loss), gradient, state

    def _weights(self, parameters: np.ndarray) -> Weights:
        parts = np.split(parameters, self._ends[:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def _step(self, weights: Weights, before: np.ndarray, symbols: np.ndarray) -> tuple:
        """The next state, followed by the values on the way to it that the gradient needs."""
        size = self.hidden
        embedded = weights.embedding.take(symbols, axis=0)
        heard = weights.from_input @ embedded.T
        recalled = weights.from_state @ before
        gates = heard[: 2 * size]
        gates += recalled[: 2 * size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        proposal = np.tanh(heard[2 * size :] + gates[size:] * recalled[2 * size :])
        state = before.copy()
        state[:size] += gates[:size] * (proposal - before[:size])
        return state, embedded, gates, recalled[2 * size :], proposal

    def _windows_of_states(
        self, weights: Weights, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Read all documents side by side, and yield token positions with the states before them.

        Longer documents take the first lanes, so those still running are always the leading ones.
        """
        lengths = np.diff(bounds)
        starts = bounds[np.argsort(-lengths, kind="stable")]
        running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        inputs = np.roll(symbols, 1)
        state = self.blank_states(len(lengths), weights.embedding.dtype)
        places, states, held = [], [], 0
        for step, lanes in enumerate(running.tolist()):
            places.append(starts[:lanes] + step)
            state = self._step(weights, state[:, :lanes], inputs[places[-1]])[0]
            states.append(state)
            held += lanes
            if held >= TOKENS_PER_SCORING_WINDOW or step == len(running) - 1:
                yield np.concatenate(places), np.concatenate(states, axis=1)
                places, states, held = [], [], 0

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        slopes: Weights | None = None,
        d_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """``log P(class) + log P(symbol | class)``. Fills in the loss's gradients if given any."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        targets = targets[order]
        states = states.take(order, axis=1)
        learning = slopes is not None
        log_p, errors = _softmax(weights.to_class @ states, classes, learning)
        if learning:
            slopes.to_class[:] = errors @ states.T
            d_sorted = weights.to_class.T @ errors

        runs = pairwise(
            np.searchsorted(classes, np.arange(len(self._class_bounds))).tolist()
        )
        for (low, high), (first, end) in zip(
            pairwise(self._class_bounds.tolist()), runs
        ):
            if first == end or high - low == 1:
                continue
            layer = weights.to_symbol[low:high]
            own = states[:, first:end]
            within, errors = _softmax(layer @ own, targets[first:end] - low, learning)
            log_p[first:end] += within
            if learning:
                slopes.to_symbol[low:high] = errors @ own.T
                d_sorted[:, first:end] += layer.T @ errors

        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if learning:
            d_sorted.take(back, axis=1, out=d_states, mode="clip")
        return log_p[back]


def _softmax(
    logits: np.ndarray, chosen: np.ndarray, with_errors: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Each column's log probability of its ``chosen`` row, and the loss's slope in the logits."""
    cells = chosen.astype(np.intp) * len(chosen) + np.arange(len(chosen))
    logits -= logits.max(axis=0)
    picked = logits.take(cells)
    totals = np.exp(logits, out=logits).sum(axis=0)
    if with_errors:
        logits *= 1 / totals
        logits.ravel()[cells] -= 1
    return picked - np.log(totals), logits if with_errors else None
