"""Character tagger: a bidirectional LSTM under a conditional random field, in numpy.

Windows are batches of equal length, shape (batch, time).  Both directions run
in one loop, as the first axis of every array.  The field's forward and backward
sums are kept as scaled probabilities, so no logarithms are taken per step.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    """Weights of the network; ``tags`` includes tag 0, outside."""

    def __init__(self, symbols: int, tags: int, embedding: int = 12, hidden: int = 20, seed: int = 7):
        rng = np.random.default_rng(seed)

        def drawn(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            "embed": drawn(symbols, embedding) * np.float32(np.sqrt(symbols / embedding)),
            "inner": drawn(2, embedding, 4 * hidden), "again": drawn(2, hidden, 4 * hidden),
            "bias": np.zeros((2, 1, 4 * hidden), np.float32), "out": drawn(2 * hidden, tags),
            "level": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32),
        }
        self.weights["bias"][..., hidden:2 * hidden] = 1  # remember by default

    def _run(self, symbols: np.ndarray) -> tuple[np.ndarray, dict]:
        """Tag scores (time, batch, tag), and what the way back needs."""
        w, h = self.weights, self.hidden
        batch, time = symbols.shape
        both = np.stack([symbols.T, symbols.T[::-1]])  # direction, time, batch
        x = w["embed"][both]
        into = (x.reshape(2, -1, x.shape[-1]) @ w["inner"] + w["bias"]).reshape(2, time, batch, 4 * h)
        gates = np.empty_like(into)
        cells = np.zeros((2, time + 1, batch, h), np.float32)
        states = np.zeros((2, time + 1, batch, h), np.float32)
        for t in range(time):
            z = into[:, t] + states[:, t] @ w["again"]
            g = gates[:, t]
            g[..., :3 * h], g[..., 3 * h:] = _sigmoid(z[..., :3 * h]), np.tanh(z[..., 3 * h:])
            cells[:, t + 1] = g[..., h:2 * h] * cells[:, t] + g[..., :h] * g[..., 3 * h:]
            states[:, t + 1] = g[..., 2 * h:3 * h] * np.tanh(cells[:, t + 1])
        seen = np.concatenate([states[0, 1:], states[1, :0:-1]], axis=-1)
        return seen @ w["out"] + w["level"], {"both": both, "x": x, "gates": gates, "cells": cells, "states": states, "seen": seen}

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tag probabilities, scaled forward and backward sums, and emission factors."""
        move = np.exp(self.weights["move"])
        factor = np.exp(scores - scores.max(axis=-1, keepdims=True))
        ahead, back = np.empty_like(factor), np.ones_like(factor)
        ahead[0] = factor[0] / factor[0].sum(axis=-1, keepdims=True)
        for t in range(1, len(factor)):
            a = (ahead[t - 1] @ move) * factor[t]
            ahead[t] = a / a.sum(axis=-1, keepdims=True)
        for t in range(len(factor) - 2, -1, -1):
            b = (back[t + 1] * factor[t + 1]) @ move.T
            back[t] = b / b.sum(axis=-1, keepdims=True)
        both = ahead * back
        return both / both.sum(axis=-1, keepdims=True), ahead, back, factor

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood of ``tags`` per window."""
        w, h = self.weights, self.hidden
        scores, kept = self._run(symbols)
        chance, ahead, back, factor = self._sums(scores)
        time, batch, kinds = scores.shape
        gold = np.eye(kinds, dtype=np.float32)[tags.T]
        d_scores = (chance - gold) / batch
        # Expected moves between neighbouring tags, less the observed ones.
        after = back[1:] * factor[1:]
        scale = np.einsum("tbi,ij,tbj->tb", ahead[:-1], np.exp(w["move"]), after, optimize=True)
        moves = np.einsum("tbi,tbj->ij", ahead[:-1] / scale[..., None], after, optimize=True) * np.exp(w["move"])
        observed = np.einsum("tbi,tbj->ij", gold[:-1], gold[1:], optimize=True)
        out = {"move": (moves - observed) / batch, "level": d_scores.sum(axis=(0, 1)),
               "out": np.tensordot(kept["seen"], d_scores, ((0, 1), (0, 1)))}
        d_seen = d_scores @ w["out"].T
        d_states = np.stack([d_seen[..., :h], d_seen[::-1, :, h:]])
        gates, cells, states = kept["gates"], kept["cells"], kept["states"]
        d_into = np.empty_like(gates)
        d_h, d_c = np.zeros_like(states[:, 0]), np.zeros_like(cells[:, 0])
        for t in range(time - 1, -1, -1):
            i, f, o, g = (gates[:, t, :, k * h:(k + 1) * h] for k in range(4))
            d_h = d_h + d_states[:, t]
            bent = np.tanh(cells[:, t + 1])
            d_c = d_c + d_h * o * (1 - bent ** 2)
            z = d_into[:, t]
            z[..., :h], z[..., h:2 * h] = d_c * g * i * (1 - i), d_c * cells[:, t] * f * (1 - f)
            z[..., 2 * h:3 * h], z[..., 3 * h:] = d_h * bent * o * (1 - o), d_c * i * (1 - g ** 2)
            d_h, d_c = z @ w["again"].transpose(0, 2, 1), d_c * f
        flat = d_into.reshape(2, -1, 4 * h)
        out["bias"] = flat.sum(axis=1, keepdims=True)
        out["inner"] = kept["x"].reshape(2, -1, kept["x"].shape[-1]).transpose(0, 2, 1) @ flat
        out["again"] = states[:, :-1].reshape(2, -1, h).transpose(0, 2, 1) @ flat
        d_x = flat @ w["inner"].transpose(0, 2, 1)
        out["embed"] = np.zeros_like(w["embed"])
        np.add.at(out["embed"], kept["both"].ravel(), d_x.reshape(-1, d_x.shape[-1]))
        return out

    def train(self, symbols: np.ndarray, tags: np.ndarray, steps: int = 240, batch: int = 64, rate: float = 0.02,
              seed: int = 1) -> Tagger:
        """Fit to labelled windows by Adam with a falling rate; the same input gives the same weights."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(symbols), min(batch, len(symbols)))
            found = self.gradient(symbols[rows], tags[rows])
            size = np.sqrt(sum(float((g ** 2).sum()) for g in found.values()))
            for k, g in found.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g ** 2 - spread[k])
                move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-7)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
        return self

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each window, and each of its tags' probability."""
        scores, _ = self._run(symbols)
        chance = self._sums(scores)[0]
        move, best = self.weights["move"], scores[0]
        came = np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + move
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        path = np.empty(scores.shape[:2], np.int64)
        path[-1] = best.argmax(axis=-1)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = np.take_along_axis(came[t], path[t][:, None], 1)[:, 0]
        return path.T, np.take_along_axis(chance, path[..., None], 2)[..., 0].T
