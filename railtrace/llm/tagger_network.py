"""A small character tagger in numpy: bidirectional LSTM emissions with CRF transitions."""

from __future__ import annotations

import numpy as np


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


class Lstm:
    """One direction over batches of symbol numbers (rows, time)."""

    def __init__(self, symbols: int, hidden: int, random: np.random.Generator):
        self.hidden = hidden
        self.weights = {
            "x": random.normal(0, 0.3, (symbols, 4 * hidden)),
            "h": random.normal(0, hidden**-0.5, (hidden, 4 * hidden)),
        }
        self.weights["x"][:, hidden : 2 * hidden] += 1.0  # remember by default

    def forward(self, x: np.ndarray, keep: bool = False):
        """States (rows, time, hidden); with ``keep`` also what the backward pass needs."""
        n, size = self.hidden, len(x)
        h, c = np.zeros((size, n)), np.zeros((size, n))
        states, kept = np.empty((*x.shape, n)), []
        for t in range(x.shape[1]):
            z = self.weights["x"][x[:, t]] + h @ self.weights["h"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, last = c, h
            c = f * c + i * new
            bent = np.tanh(c)
            h = o * bent
            states[:, t] = h
            if keep:
                kept.append((i, f, o, new, before, bent, last))
        return states, kept

    def backward(self, x: np.ndarray, kept: list, out: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given the gradient ``out`` of the states."""
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        dh, dc = np.zeros_like(out[:, 0]), np.zeros_like(out[:, 0])
        for t in range(x.shape[1] - 1, -1, -1):
            i, f, o, new, before, bent, last = kept[t]
            dh = dh + out[:, t]
            dc = dc + dh * o * (1 - bent**2)
            dz = np.concatenate(
                [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], 1
            )
            np.add.at(grads["x"], x[:, t], dz)
            grads["h"] += last.T @ dz
            dh, dc = dz @ self.weights["h"].T, dc * f
        return grads


def marginals(emit: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities (rows, time, tags) and expected moves (tags, tags) per row, by forward-backward."""
    emit = np.exp(emit - emit.max(2, keepdims=True))
    matrix = np.exp(moves)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, emit.shape[1]):
        a = ahead[:, t - 1] @ matrix * emit[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    for t in range(emit.shape[1] - 2, -1, -1):
        b = (back[:, t + 1] * emit[:, t + 1]) @ matrix.T
        back[:, t] = b / b.sum(1, keepdims=True)
    tags = ahead * back
    tags /= tags.sum(2, keepdims=True)
    if emit.shape[1] < 2:
        return tags, np.zeros((len(emit), *moves.shape))
    pairs = ahead[:, :-1, :, None] * matrix * (emit * back)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return tags, pairs.sum(1)


class CharacterTagger:
    """Emissions from both directions; ``fit`` follows the gradient of the CRF likelihood."""

    def __init__(self, symbols: int, tags: int, hidden: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        self.sides = [Lstm(symbols, hidden, random), Lstm(symbols, hidden, random)]
        self.out = random.normal(0, 0.3, (2 * hidden, tags))
        self.bias = np.zeros(tags)
        self.moves = np.zeros((tags, tags))

    def _states(self, x: np.ndarray, keep: bool = False):
        (ahead, kept_a), (back, kept_b) = self.sides[0].forward(x, keep), self.sides[1].forward(x[:, ::-1], keep)
        return np.concatenate([ahead, back[:, ::-1]], 2), (kept_a, kept_b)

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return self._states(x)[0] @ self.out + self.bias

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 96, rate: float = 0.02, seed: int = 7):
        """Adam over random batches of equally long windows ``x`` with tags ``y``."""
        random = np.random.default_rng(seed)
        n_tags, hidden = len(self.bias), self.sides[0].hidden
        values = [*(w for side in self.sides for w in side.weights.values()), self.out, self.bias, self.moves]
        momentum = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step in range(1, steps + 1):
            pick = random.integers(0, len(x), min(batch, len(x)))
            xs, ys = x[pick], y[pick]
            states, (kept_a, kept_b) = self._states(xs, keep=True)
            tags, pairs = marginals(states @ self.out + self.bias, self.moves)
            wrong = (tags - np.eye(n_tags)[ys]) / len(xs)
            moved = pairs.sum(0)
            np.subtract.at(moved, (ys[:, :-1].ravel(), ys[:, 1:].ravel()), 1)
            out = wrong @ self.out.T
            grads = [
                *self.sides[0].backward(xs, kept_a, out[:, :, :hidden]).values(),
                *self.sides[1].backward(xs[:, ::-1], kept_b, out[:, ::-1, hidden:]).values(),
                np.tensordot(states, wrong, ((0, 1), (0, 1))),
                wrong.sum((0, 1)),
                moved / len(xs),
            ]
            for value, grad, (m, v) in zip(values, grads, momentum):
                grad = np.clip(grad, -5, 5)
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self
