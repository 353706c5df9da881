"""A small gated recurrent language model in numpy with a class-factored softmax."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
#: Steps of truncated backpropagation, and stretches of text trained side by side.
WINDOW, LANES = 16, 256
#: Up to so many multiplications BLAS works on a single thread. More threads only wait for each other here.
SMALL = 1 << 18


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` by small blocks of rows."""
    rows = max(1, SMALL // b.size)
    even = len(a) // rows * rows
    out = np.empty((len(a), b.shape[1]), np.result_type(a, b))
    np.matmul(a[:even].reshape(-1, rows, a.shape[1]), b, out=out[:even].reshape(-1, rows, b.shape[1]))
    np.matmul(a[even:], b, out=out[even:])
    return out


def _crossed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` by small blocks of rows."""
    rows = max(1, SMALL // (a.shape[1] * b.shape[1]))
    even = len(a) // rows * rows
    blocks = np.matmul(a[:even].reshape(-1, rows, a.shape[1]).transpose(0, 2, 1), b[:even].reshape(-1, rows, b.shape[1]))
    return blocks.sum(axis=0) + a[even:].T @ b[even:]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of entry ``at`` of each row; e to the power of all entries, and its sum. ``x`` is overwritten."""
    x -= x.max(axis=1, keepdims=True)
    row = np.arange(len(x))
    chosen = x[row, at]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    return chosen - np.log(total), x, total


def _slope(x: np.ndarray, total: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Gradient of the loss over ``size`` predictions, from what :func:`_softmax` returned."""
    x *= (1 / (total * size))[:, None]
    x[np.arange(len(x)), at] -= x.dtype.type(1 / size)
    return x


def _add_rows(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to row ``at`` of ``out``; positions may repeat."""
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    out[at[order[first]]] += np.add.reduceat(rows[order], first, axis=0)


class GatedModel:
    """Predicts token t + 1 from tokens up to t. Token 0 starts a text.

    Tokens 0 .. size - 1 are dealt to classes of ``width`` neighbours; a
    prediction is that of the class times that of the token within it. Before
    any training it predicts about the shares that ``counts`` has.
    """

    def __init__(self, counts: np.ndarray, seed: int = 7):
        size = len(counts)
        self.width = max(2, int(np.ceil(np.sqrt(size))))
        self.classes = -(-size // self.width)
        draw = np.random.default_rng(seed)
        h = HIDDEN
        self.p = {"x": draw.normal(0, 0.1, (size, 3 * h)), "u": draw.normal(0, h ** -0.5, (h, 3 * h)), "b": np.zeros(h),
                  "c": draw.normal(0, 0.1, (h, self.classes)), "cb": np.zeros(self.classes),
                  "w": draw.normal(0, 0.1, (self.classes, self.width, h)), "wb": np.zeros((self.classes, self.width))}
        spare = self.classes * self.width - size
        if spare:
            self.p["wb"][-1, self.width - spare:] = -1e9
        share = np.zeros(self.classes * self.width)
        share[:size] = (counts + 0.1) / (counts + 0.1).sum()
        share = share.reshape(self.classes, self.width)
        self.p["cb"] += np.log(share.sum(axis=1))
        self.p["wb"] += np.log(np.maximum(share, 1e-30) / share.sum(axis=1, keepdims=True))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.moments = [{k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2)]
        self.turn = 0

    def weights(self) -> np.ndarray:
        """All weights as one array."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def load(self, weights: np.ndarray) -> None:
        """Take over weights as :meth:`weights` returns them."""
        at = 0
        for k, v in self.p.items():
            self.p[k] = weights[at:at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size

    def step(self, token: np.ndarray, state: np.ndarray):
        """New state, and what the backward pass needs."""
        h, x, u = HIDDEN, self.p["x"][token], _product(state, self.p["u"])
        gate = _sigmoid(x[:, :2 * h] + u[:, :2 * h])
        z, r, inner = gate[:, :h], gate[:, h:], u[:, 2 * h:] + self.p["b"]
        new = np.tanh(x[:, 2 * h:] + r * inner)
        return new + z * (state - new), (token, state, z, r, inner, new)

    def log_chance(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target after each state."""
        kind, place = targets // self.width, targets % self.width
        order = np.argsort(kind, kind="stable")
        states, kind, place = states[order], kind[order], place[order]
        found = _softmax(_product(states, self.p["c"]) + self.p["cb"], kind)[0]
        ends = np.searchsorted(kind, np.arange(self.classes + 1))
        for k in np.flatnonzero(np.diff(ends)):
            own = slice(ends[k], ends[k + 1])
            found[own] += _softmax(_product(states[own], self.p["w"][k].T) + self.p["wb"][k], place[own])[0]
        out = np.empty_like(found)
        out[order] = found
        return out

    def gradient(self, tokens: np.ndarray, targets: np.ndarray, state: np.ndarray):
        """Gradient of the mean loss over one window (steps, lanes), the loss, and the state to carry on."""
        p, h = self.p, HIDDEN
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        kept, states = [], []
        for token in tokens:
            state, cache = self.step(token, np.where((token == 0)[:, None], 0, state).astype(np.float32))
            kept.append(cache)
            states.append(state)
        goal = targets.ravel()
        order = np.argsort(goal, kind="stable")
        flat, goal = np.concatenate(states)[order], goal[order]
        kind, place = goal // self.width, goal % self.width
        found, *by_class = _softmax(_product(flat, p["c"]) + p["cb"], kind)
        loss = -found.sum()
        d_class = _slope(*by_class, kind, goal.size)
        grad["c"], grad["cb"] = _crossed(flat, d_class), d_class.sum(axis=0)
        d_flat = _product(d_class, p["c"].T)
        ends = np.searchsorted(kind, np.arange(self.classes + 1))
        for k in np.flatnonzero(np.diff(ends)):
            own = slice(ends[k], ends[k + 1])
            found, *within = _softmax(_product(flat[own], p["w"][k].T) + p["wb"][k], place[own])
            loss -= found.sum()
            d_within = _slope(*within, place[own], goal.size)
            grad["w"][k], grad["wb"][k] = _crossed(d_within, flat[own]), d_within.sum(axis=0)
            d_flat[own] += _product(d_within, p["w"][k])
        d_states = np.empty_like(d_flat)
        d_states[order] = d_flat
        d_states = d_states.reshape(len(tokens), -1, h)
        d_inputs = []
        later = np.zeros_like(state)
        for (token, before, z, r, inner, new), d in zip(reversed(kept), d_states[::-1]):
            d = d + later
            d_new = d * (1 - z) * (1 - new ** 2)
            d_gate = np.concatenate([d * (before - new) * z * (1 - z), d_new * inner * r * (1 - r)], axis=1)
            d_u = np.concatenate([d_gate, d_new * r], axis=1)
            grad["b"] += (d_new * r).sum(axis=0)
            grad["u"] += _crossed(before, d_u)
            d_inputs.append(np.concatenate([d_gate, d_new], axis=1))
            later = np.where((token == 0)[:, None], 0, d * z + _product(d_u, p["u"].T))
        _add_rows(grad["x"], tokens[::-1].ravel(), np.concatenate(d_inputs))
        return grad, loss / goal.size, state

    def fit(self, stream: np.ndarray, rate: float) -> list[float]:
        """One pass of Adam over a token stream in which every text begins with token 0.

        The stream is cut into ``LANES`` stretches of equal length; the last
        one is filled up from the start of the stream. Returns the losses.
        """
        length = -(-(len(stream) - 1) // LANES)
        stream = np.resize(stream, LANES * length + 1)
        tokens, targets = stream[:-1].reshape(LANES, length).T, stream[1:].reshape(LANES, length).T
        state = np.zeros((LANES, HIDDEN), np.float32)
        first, second = self.moments
        losses = []
        for at in range(0, length, WINDOW):
            grad, loss, state = self.gradient(tokens[at:at + WINDOW], targets[at:at + WINDOW], state)
            losses.append(float(loss))
            self.turn += 1
            pace, scale = rate / (1 - 0.9 ** self.turn), 1 / (1 - 0.99 ** self.turn)
            for k, g in grad.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= pace * first[k] / (np.sqrt(second[k] * scale) + 1e-6)
        return losses

    def score(self, tokens: np.ndarray, bounds: np.ndarray, block: int = 16_384) -> np.ndarray:
        """Natural log-probability of every text and its end; text i is ``tokens[bounds[i]:bounds[i + 1]]``.

        Texts run side by side, the longest first. The state is carried
        through each whole text; predictions are scored a block at a time.
        """
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        start, length = bounds[:-1][order], length[order]
        total = np.zeros(len(order))
        state = np.zeros((len(order), HIDDEN), np.float32)
        token = np.zeros(len(order), np.int64)
        active = np.searchsorted(-length, -np.arange(length.max(initial=0) + 1), side="right")
        held, size = [], 0
        for t, lanes in enumerate(active.tolist()):
            state = self.step(token[:lanes], state[:lanes])[0]
            more = length[:lanes] > t
            token = np.where(more, tokens[np.minimum(start[:lanes] + t, len(tokens) - 1)] if len(tokens) else 0, 0)
            held.append((state, token, lanes))
            size += lanes
            if size >= block or t == len(active) - 1:
                lane = np.concatenate([np.arange(n) for _, _, n in held])
                chance = self.log_chance(np.concatenate([s for s, _, _ in held]), np.concatenate([g for _, g, _ in held]))
                total += np.bincount(lane, chance, len(total))
                held, size = [], 0
        out = np.zeros(len(order))
        out[order] = total
        return out
