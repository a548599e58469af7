"""A gated recurrent network over symbols, with a class-factored softmax, for use inside tasks.

Sequences run side by side in *lanes*: arrays are indexed by step and then by lane. Every text ends
with the symbol ``END``, and reading that symbol resets the lane's state.
"""

import heapq
import math
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

import numpy as np

from meander.llm.words import sizes_to_offsets
from meander.session import pickle_modules_by_value

END = 0

_MAX_LANES = 384
_MIN_UPDATES = 100
_SCORING_BATCH_SYMBOLS = 16_384
_MAX_SAFE_LOGIT = 75


class _Layers(NamedTuple):
    """Views of a flat vector. Gates are update, reset and proposal; outputs end with their bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class _ForwardCache(NamedTuple):
    """What a window computed at each step, as far as backpropagation needs it."""

    fresh_lanes: list[list[int]]
    before: list[np.ndarray]
    gates: np.ndarray
    recalled: list[np.ndarray]
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    """P(symbol | past) = P(its class | state) * P(symbol | class, state).

    Class ``c`` holds the symbols from ``class_bounds[c]`` up to ``class_bounds[c + 1]``.
    """

    class_bounds: np.ndarray
    hidden: int
    weights: np.ndarray

    @property
    def layers(self) -> _Layers:
        return self._layers(self.weights)

    @classmethod
    def untrained(cls, counts: np.ndarray, hidden: int, seed: int) -> "Network":
        """A network that predicts each symbol about in proportion to its positive count.

        Classes are equal in the square roots of their counts, so frequent symbols are in small
        classes and the cheapest to predict (Mikolov and others, 2011).
        """
        mass = sizes_to_offsets(np.sqrt(counts))
        cuts = np.linspace(0, mass[-1], int(np.sqrt(len(counts))) + 1)
        bounds = np.unique(np.searchsorted(mass, cuts))
        size = sum(map(math.prod, _layer_shapes(bounds, hidden)))
        network = cls(
            bounds,
            hidden,
            np.random.default_rng(seed).normal(0, 0.1, size).astype("f4"),
        )
        network.layers.classes[:, -1] = np.log(np.add.reduceat(counts, bounds[:-1]))
        network.layers.symbols[:, -1] = np.log(counts)
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log of the probability of each of the texts, which are laid end to end.

        A text stays in one lane, whose state is carried from window to window until the text ends.
        """
        lanes, starts = _assign_lanes(lengths)
        places = [
            np.s_[start:end, lane]
            for start, end, lane in zip(starts, starts + lengths, lanes)
        ]
        grid = np.full(
            ((starts + lengths).max() + 1, lanes.max() + 1), END, symbols.dtype
        )
        read, predicted = grid[:-1], grid[1:]
        for place, (first, last) in zip(
            places, pairwise(sizes_to_offsets(lengths)), strict=True
        ):
            predicted[place] = symbols[first:last]

        scores = np.empty(predicted.shape, self.weights.dtype)
        state = self._blank_state(grid.shape[1])
        steps = _SCORING_BATCH_SYMBOLS // grid.shape[1]
        for first in range(0, len(read), steps):
            window = slice(first, first + steps)
            states = self._unroll(read[window], state).states
            scores[window] = self._predict(states, predicted[window])[0]
            state = states[-1]
        return np.array([scores[place].sum(dtype=np.float64) for place in places])

    def trained_on(
        self, symbols: np.ndarray, steps: int, learning_rate: float
    ) -> "Network":
        """One pass of Adam, with backpropagation cut off at windows of so many steps."""
        lanes = int(np.clip(len(symbols) // (steps * _MIN_UPDATES), 1, _MAX_LANES))
        shape = lanes, -(-len(symbols) // lanes)
        read, predicted = (
            np.resize(np.roll(symbols, by), shape).T.copy() for by in (1, 0)
        )

        network = replace(self, weights=self.weights.copy())
        mean = np.zeros_like(self.weights)
        square = np.zeros_like(self.weights)
        state = self._blank_state(lanes)
        for update, first in enumerate(range(0, len(read), steps), 1):
            window = slice(first, first + steps)
            gradient, state = network.gradient(read[window], predicted[window], state)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            rate = learning_rate * (1 - 0.99**update) ** 0.5 / (1 - 0.9**update)
            network.weights[:] -= rate * mean / (np.sqrt(square) + 1e-6)
        return network

    def gradient(
        self, read: np.ndarray, predicted: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's mean negative log-likelihood, and the state after it."""
        flat = np.zeros_like(self.weights)
        slopes = self._layers(flat)
        trace = self._unroll(read, state)
        _, by_state = self._predict(trace.states, predicted, slopes)

        backward = self.layers.recurrent.transpose(0, 2, 1).copy()
        by_gates = np.empty_like(trace.gates)
        carried = np.zeros_like(state)
        for step, fresh in reversed(list(enumerate(trace.fresh_lanes))):
            before, (update, reset, proposal) = trace.before[step], trace.gates[step]
            by_update, by_reset, by_recalled = by_mixed = by_gates[step]
            carried += by_state[step]
            by_proposal = carried * update
            carried -= by_proposal
            by_proposal *= 1 - proposal * proposal
            np.multiply(carried, trace.states[step] - before, out=by_update)
            np.multiply(by_proposal, reset, out=by_recalled)
            np.multiply(by_proposal - by_recalled, trace.recalled[step], out=by_reset)
            slopes.recurrent[:] += before.T @ by_mixed
            for part in by_mixed @ backward:
                carried += part
            carried[fresh] = 0
            by_gates[step, 2] = by_proposal

        # Two numbers at a time, as the parts of a complex one, halve the cost of scattering.
        pair = flat.dtype if self.hidden % 2 else np.result_type(flat, np.complex64)
        tables = slopes.inputs.view(pair)
        changes = by_gates.view(pair)
        cells = (
            np.arange(tables[0].size)
            .reshape(tables[0].shape)
            .take(read, axis=0)
            .ravel()
        )
        for gate, table in enumerate(tables):
            np.add.at(table.ravel(), cells, changes[:, gate].ravel())
        return flat / read.size, trace.states[-1]

    def _unroll(self, read: np.ndarray, state: np.ndarray) -> _ForwardCache:
        """Run a window. This loop is most of the work, so it computes in place."""
        inputs, recurrent, *_ = self.layers
        rows = read[:, None] + inputs.shape[1] * np.arange(3)[:, None]
        gates = inputs.reshape(-1, self.hidden).take(rows, axis=0)
        states = np.empty_like(gates[:, 0])
        trace = _ForwardCache([[] for _ in read], [], gates, [], states)
        for step, lane in np.argwhere(read == END).tolist():
            trace.fresh_lanes[step].append(lane)

        steps = zip(trace.fresh_lanes, gates[:, :2], gates[:, 2], states, strict=True)
        for fresh, switches, proposal, after in steps:
            if fresh:
                state = state.copy()
                state[fresh] = 0
            mixed = state @ recurrent
            switches += mixed[:2]
            _sigmoid_in_place(switches)
            recalled = switches[1] * mixed[2]
            proposal += recalled
            np.subtract(np.tanh(proposal, out=proposal), state, out=after)
            after *= switches[0]
            after += state
            trace.before.append(state)
            trace.recalled.append(recalled)
            state = after
        return trace

    def _predict(
        self, states: np.ndarray, predicted: np.ndarray, slopes: _Layers | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probabilities. Given ``slopes``, fill in the outputs' and also return the states'."""
        order = np.argsort(predicted.ravel(), kind="stable")
        unsorted = np.empty_like(order)
        unsorted[order] = np.arange(len(order))
        symbols = predicted.take(order).astype(int)
        features = np.ones((len(order), self.hidden + 1), states.dtype)
        features[:, :-1] = states.reshape(-1, self.hidden).take(order, axis=0)

        layers = self.layers
        cuts = np.searchsorted(symbols, self.class_bounds)
        classes = np.arange(len(layers.classes)).repeat(np.diff(cuts))
        among = _GroupedSoftmax(
            layers.classes, [0, len(layers.classes)], features, [0, len(order)], classes
        )
        within = _GroupedSoftmax(
            layers.symbols, self.class_bounds.tolist(), features, cuts.tolist(), symbols
        )
        scores = (among.scores + within.scores).take(unsorted).reshape(predicted.shape)
        if not slopes:
            return scores, None
        by_state = among.backward(slopes.classes)
        by_state += within.backward(slopes.symbols)
        return scores, by_state.take(unsorted, axis=0).reshape(states.shape)

    def _blank_state(self, lanes: int) -> np.ndarray:
        return np.zeros((lanes, self.hidden), self.weights.dtype)

    def _layers(self, flat: np.ndarray) -> _Layers:
        shapes = _layer_shapes(self.class_bounds, self.hidden)
        parts = (
            flat[a:b]
            for a, b in pairwise(accumulate(map(math.prod, shapes), initial=0))
        )
        return _Layers(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )


class _GroupedSoftmax:
    """Several softmaxes at once: each run of ``features`` chooses among its own run of ``weights``.

    All logits share one buffer, so that only the matrix products are made run by run.
    """

    def __init__(
        self,
        weights: np.ndarray,
        output_bounds: list[int],
        features: np.ndarray,
        row_bounds: list[int],
        chosen: np.ndarray,
    ) -> None:
        sizes = np.diff(row_bounds)
        offsets = sizes_to_offsets(np.diff(output_bounds) * sizes)
        origins = offsets[:-1] - output_bounds[:-1] * sizes - row_bounds[:-1]
        self._hits = (
            origins.repeat(sizes)
            + chosen * sizes.repeat(sizes)
            + np.arange(len(chosen))
        )
        self._weights, self._features = weights, features
        self._odds = np.empty(offsets[-1], features.dtype)
        self._totals = np.empty(len(features), features.dtype)
        slices = (
            starmap(slice, pairwise(cuts))
            for cuts in (output_bounds, row_bounds, offsets)
        )
        self._runs = [
            (outputs, rows, self._odds[cells].reshape(outputs.stop - outputs.start, -1))
            for outputs, rows, cells in zip(*slices, strict=True)
        ]

        # Features lie between -1 and 1, so the weights tell whether a logit can get out of range.
        may_overflow = np.abs(weights).sum(axis=1).max() > _MAX_SAFE_LOGIT
        for outputs, rows, logits in self._runs:
            np.matmul(weights[outputs], features[rows].T, out=logits)
            if may_overflow:
                logits -= logits.max(axis=0)
        self.scores = self._odds.take(self._hits)
        np.exp(self._odds, out=self._odds)
        for _, rows, odds in self._runs:
            np.add.reduce(odds, out=self._totals[rows])
        self.scores -= np.log(self._totals)

    def backward(self, by_weights: np.ndarray) -> np.ndarray:
        """Fill in the loss's slopes by the weights, and return those by the states."""
        self._odds[self._hits] -= self._totals
        shares = 1 / self._totals
        weights = self._weights[:, :-1]
        by_state = np.empty((len(shares), weights.shape[1]), shares.dtype)
        for outputs, rows, errors in self._runs:
            errors *= shares[rows]
            np.matmul(errors, self._features[rows], out=by_weights[outputs])
            np.matmul(errors.T, weights[outputs], out=by_state[rows])
        return by_state


def _sigmoid_in_place(values: np.ndarray) -> None:
    half = values.dtype.type(0.5)
    values *= half
    np.tanh(values, out=values)
    values *= half
    values += half


def _layer_shapes(class_bounds: np.ndarray, hidden: int) -> list[tuple[int, ...]]:
    symbols = int(class_bounds[-1])
    classes = len(class_bounds) - 1
    return [
        (3, symbols, hidden),
        (3, hidden, hidden),
        (classes, hidden + 1),
        (symbols, hidden + 1),
    ]


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's lane and first step; the longest go first, each to the least filled lane."""
    filled = [
        (0, lane) for lane in range(min(lengths.sum() // lengths.max(), _MAX_LANES))
    ]
    lanes, starts = np.empty((2, len(lengths)), np.int32)
    for text in np.argsort(-lengths, kind="stable"):
        starts[text], lanes[text] = start, lane = filled[0]
        heapq.heapreplace(filled, (start + int(lengths[text]), lane))
    return lanes, starts


pickle_modules_by_value(__name__)
