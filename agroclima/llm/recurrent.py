"""A gated recurrent network over sequences of symbols, in numpy.

It predicts each symbol from all before it. The output is factored: a softmax over classes of
symbols, then one over the members of the right class. Training goes along many sequences at
once in windows; gradients stop at a window's start, the state does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Symbols are ``CLASSES`` classes of ``MEMBERS`` each; one more input marks a beginning.
CLASSES = MEMBERS = 16
SYMBOLS = CLASSES * MEMBERS
HIDDEN = 24
WINDOW = 16
MAX_LANES = 256
LEARNING_RATE = 0.01

_SHAPES = {
    "symbol": (SYMBOLS + 1, 3 * HIDDEN),
    "state": (HIDDEN, 3 * HIDDEN),
    "class": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "member": (CLASSES, HIDDEN, MEMBERS),
    "member_bias": (CLASSES, MEMBERS),
}
PARAMETERS = sum(int(np.prod(s)) for s in _SHAPES.values())

Weights = dict[str, np.ndarray]


def split(flat: np.ndarray) -> Weights:
    """Views of one vector as the network's weights."""
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def initial(seed: int = 11) -> np.ndarray:
    flat = np.random.default_rng(seed).normal(0, 0.1, PARAMETERS).astype(np.float32)
    split(flat)["class_bias"][:] = 0
    split(flat)["member_bias"][:] = 0
    return flat


def lanes(first: np.ndarray) -> list[list[int]]:
    """Deal sequences (given by their bounds) to lanes of about equal length."""
    size = np.diff(first)
    n = int(np.clip(size.sum() // max(size.max(initial=1), 1), 1, MAX_LANES))
    order = np.argsort(-size, kind="stable")
    out: list[list[int]] = [[] for _ in range(n)]
    # Back and forth over the lanes, longest sequences first.
    for at in range(0, len(order), n):
        row = order[at : at + n]
        for lane, i in zip(out if (at // n) % 2 == 0 else out[::-1], row):
            lane.append(int(i))
    return out


def windows(symbols: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut lanes of whole sequences into windows.

    Yields the lanes still going on, and per step and lane the symbol before, the symbol,
    its place in ``symbols`` and whether there is one.
    """
    dealt = lanes(first)
    size = np.diff(first)
    length = np.array([size[lane].sum() for lane in dealt])
    order = np.argsort(-length, kind="stable")
    places = np.full((length.max(initial=0), len(dealt)), -1, dtype=np.int64)
    for column, lane in enumerate(order):
        runs = [np.arange(first[i], first[i + 1]) for i in dealt[lane]]
        places[: length[lane], column] = np.concatenate(runs) if runs else []
    before = np.concatenate([[SYMBOLS], symbols[:-1]]).astype(np.int16)
    before[first[:-1][size > 0]] = SYMBOLS
    for start in range(0, len(places), WINDOW):
        at = places[start : start + WINDOW]
        at = at[:, : int((at[0] >= 0).sum())]
        real = at >= 0
        at = np.where(real, at, 0)
        yield before[at], symbols[at], at, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _forward(w: Weights, state: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """States after each step, the last state, and what going back needs.

    A column is a lane everywhere, so gates are whole blocks of memory.
    """
    steps, n = before.shape
    states = np.empty((HIDDEN, steps, n), dtype=np.float32)
    kept = []
    given = np.ascontiguousarray(w["symbol"][before].transpose(0, 2, 1))
    onward = np.ascontiguousarray(w["state"].T)
    for t in range(steps):
        starts = before[t] == SYMBOLS
        if starts.any():
            state = np.where(starts, np.float32(0), state)
        own = onward @ state
        gates = _sigmoid(given[t, : 2 * HIDDEN] + own[: 2 * HIDDEN])
        keep, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = reset * own[2 * HIDDEN :]
        new += given[t, 2 * HIDDEN :]
        np.tanh(new, out=new)
        kept.append((state, own[2 * HIDDEN :], keep, reset, new, starts))
        state = state - new
        state *= keep
        state += new
        states[:, t] = state
    return states, state, kept


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities down each column, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def _predict(
    w: Weights, states: np.ndarray, symbols: np.ndarray, real: np.ndarray, grad: Weights | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Places of the real symbols, the probability of each, and the gradient of the states.

    Symbols are taken in order, so a class is a run of columns. Without ``grad``, to which the
    weights' gradients are added, the states have none either.
    """
    at = np.flatnonzero(real)
    at = at[np.argsort(symbols.ravel()[at], kind="stable")]
    symbol = symbols.ravel()[at].astype(np.int64)
    group, member, columns = symbol // MEMBERS, symbol % MEMBERS, np.arange(len(at))
    cuts = np.searchsorted(group, np.arange(CLASSES + 1))
    runs = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
    states_at = np.take(states.reshape(HIDDEN, -1), at, axis=1)
    classes = _softmax(w["class"].T @ states_at + w["class_bias"][:, None])
    members = np.empty((MEMBERS, len(at)), dtype=np.float32)
    for k, run in runs:
        members[:, run] = w["member"][k].T @ states_at[:, run] + w["member_bias"][k][:, None]
    _softmax(members)
    probability = classes[group, columns].astype(np.float64) * members[member, columns]
    if grad is None:
        return at, probability, None
    classes[group, columns] -= 1
    members[member, columns] -= 1
    grad["class"] += states_at @ classes.T
    grad["class_bias"] += classes.sum(axis=1)
    back = w["class"] @ classes
    for k, run in runs:
        grad["member"][k] += states_at[:, run] @ members[:, run].T
        grad["member_bias"][k] += members[:, run].sum(axis=1)
        back[:, run] += w["member"][k] @ members[:, run]
    wanted = np.zeros_like(states)
    wanted.reshape(HIDDEN, -1)[:, at] = back
    return at, probability, wanted


def log10_probabilities(flat: np.ndarray, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 of the probability of each whole sequence ``symbols[first[i]:first[i + 1]]``."""
    w = split(flat)
    each = np.zeros(len(symbols))
    state = np.zeros((HIDDEN, MAX_LANES), dtype=np.float32)
    for before, symbol, places, real in windows(symbols, first):
        states, state, _ = _forward(w, state[:, : before.shape[1]], before)
        at, probability, _ = _predict(w, states, symbol, real)
        each[places.ravel()[at]] = np.log10(np.maximum(probability, 1e-30))
    sums = np.concatenate([[0.0], np.cumsum(each)])
    return sums[first[1:]] - sums[first[:-1]]


class Trainer:
    """Adam along truncated windows, starting from given weights."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat.astype(np.float32).copy()
        self.mean = np.zeros_like(self.flat)
        self.square = np.zeros_like(self.flat)
        self.steps = 0
        self.seen = 0

    def learn(self, symbols: np.ndarray, first: np.ndarray) -> None:
        """Go through whole sequences once."""
        w = split(self.flat)
        state = np.zeros((HIDDEN, MAX_LANES), dtype=np.float32)
        for before, symbol, _, real in windows(symbols, first):
            flat_grad = np.zeros_like(self.flat)
            grad = split(flat_grad)
            states, state, kept = _forward(w, state[:, : before.shape[1]], before)
            at, _, wanted = _predict(w, states, symbol, real, grad)
            self._back(w, grad, before, kept, wanted)
            self._step(flat_grad / len(at))
            self.seen += len(at)

    @staticmethod
    def _back(w: Weights, grad: Weights, before: np.ndarray, kept: list, wanted: np.ndarray) -> None:
        later = np.zeros_like(wanted[:, 0])
        given = np.empty((len(kept), 3 * HIDDEN, before.shape[1]), dtype=np.float32)
        for t in range(len(kept) - 1, -1, -1):
            state, own, keep, reset, new, starts = kept[t]
            d = wanted[:, t] + later
            d_keep = d * keep
            d_new = (d - d_keep) * (1 - new * new)
            through = np.empty_like(given[t])
            through[:HIDDEN] = d_keep * (1 - keep) * (state - new)
            through[HIDDEN : 2 * HIDDEN] = d_new * own * reset * (1 - reset)
            through[2 * HIDDEN :] = d_new
            given[t] = through
            through[2 * HIDDEN :] *= reset
            grad["state"] += state @ through.T
            later = w["state"] @ through
            later += d_keep
            if starts.any():
                later[:, starts] = 0
        # Sum the rows of equal symbols.
        flat, rows = before.ravel(), given.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        order = np.argsort(flat, kind="stable")
        begins = np.flatnonzero(np.diff(flat[order], prepend=-1))
        grad["symbol"][flat[order][begins]] += np.add.reduceat(rows[order], begins, axis=0)

    def _step(self, grad: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (grad - self.mean)
        self.square += 0.01 * (grad * grad - self.square)
        rate = LEARNING_RATE * min(1.0, self.steps / 20) / (1 + self.steps / 500)
        size = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6
        self.flat -= rate * (self.mean / (1 - 0.9**self.steps)) / size
