"""A character tagger: bidirectional LSTM with a conditional random field.

Plain numpy, for windows of fixed length.  Characters are bytes of ISO 8859-1,
those above ASCII as one class.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
_CLASSES, _LETTERS, _HIDDEN = 128, 10, 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Tags each character of a window with 0 (none) to ``tags - 1``."""

    def __init__(self, tags: int, seed: int = 1):
        draw = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"letters": normal(_CLASSES, _LETTERS) * 4, "out": normal(2 * _HIDDEN, tags),
                  "out_bias": np.zeros(tags, np.float32),
                  "moves": np.zeros((tags, tags), np.float32)}
        for way in ("ahead", "back"):
            self.p |= {f"{way}_in": normal(_LETTERS, 4 * _HIDDEN),
                       f"{way}_own": normal(_HIDDEN, 4 * _HIDDEN),
                       f"{way}_bias": np.repeat(np.float32([0, 1, 0, 0]), _HIDDEN)}

    def _lstm(self, way: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, unit) and what the backward pass needs."""
        table = self.p["letters"] @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
        own, h = self.p[f"{way}_own"], np.zeros((codes.shape[1], _HIDDEN), np.float32)
        c, states, kept = h, np.empty((*codes.shape, _HIDDEN), np.float32), []
        for t in range(len(codes)):
            gates = table[codes[t]] + h @ own
            ifo, u = _sigmoid(gates[:, :3 * _HIDDEN]), np.tanh(gates[:, 3 * _HIDDEN:])
            i, f, o = np.split(ifo, 3, axis=1)
            before, c = c, f * c + i * u
            squashed = np.tanh(c)
            kept.append((h, before, i, f, o, u, squashed))
            h = states[t] = o * squashed
        return states, kept

    def _emissions(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        codes = np.minimum(windows, _CLASSES - 1).T
        ahead, kept_ahead = self._lstm("ahead", codes)
        back, kept_back = self._lstm("back", codes[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.p["out"] + self.p["out_bias"], (codes, both, kept_ahead, kept_back)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """How well each tag fits each character of windows: (character, window, tag)."""
        return self._emissions(windows)[0]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window for itself."""
        return self.best_tags(self.scores(windows))

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags of stretches of text, by Viterbi, from :meth:`scores` of any length."""
        best, came = scores[0], []
        for now in scores[1:]:
            options = best[:, :, None] + self.p["moves"]
            came.append(options.argmax(1))
            best = options.max(1) + now
        tags = np.empty((scores.shape[1], len(scores)), np.uint8)
        each = np.arange(len(tags))
        tags[:, -1] = last = best.argmax(1)
        for t in range(len(came) - 1, -1, -1):
            tags[:, t] = last = came[t][each, last]
        return tags

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of ``tags``."""
        scores, (codes, both, kept_ahead, kept_back) = self._emissions(windows)
        steps, n, kinds = scores.shape
        right = tags.T
        # Marginals by the forward-backward algorithm, rescaled at each step.
        weight = np.exp(scores - scores.max(2, keepdims=True))
        moves = np.exp(self.p["moves"])
        ahead, behind = np.empty_like(weight), np.ones_like(weight)
        ahead[0] = weight[0] / weight[0].sum(1, keepdims=True)
        for t in range(1, steps):
            ahead[t] = (ahead[t - 1] @ moves) * weight[t]
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        grad_moves = np.zeros_like(moves)
        for t in range(steps - 2, -1, -1):
            onward = weight[t + 1] * behind[t + 1]
            joint = ahead[t][:, :, None] * moves * onward[:, None, :]
            grad_moves += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            behind[t] = onward @ moves.T
            behind[t] /= behind[t].sum(1, keepdims=True)
        np.subtract.at(grad_moves, (right[:-1].ravel(), right[1:].ravel()), 1)
        d = ahead * behind
        d /= d.sum(2, keepdims=True)
        np.subtract.at(d, (np.arange(steps)[:, None], np.arange(n), right), 1)
        d /= n
        grads = {"moves": grad_moves / n, "out_bias": d.sum((0, 1)),
                 "out": np.einsum("tnh,tnk->hk", both, d), "letters": np.zeros_like(
                     self.p["letters"])}
        d_both = d @ self.p["out"].T
        self._lstm_gradient("ahead", codes, kept_ahead, d_both[:, :, :_HIDDEN], grads)
        self._lstm_gradient("back", codes[::-1], kept_back, d_both[::-1, :, _HIDDEN:], grads)
        return grads

    def _lstm_gradient(self, way: str, codes: np.ndarray, kept: list, d_states: np.ndarray,
                       grads: dict[str, np.ndarray]) -> None:
        own = self.p[f"{way}_own"]
        d_own, d_table = np.zeros_like(own), np.zeros((_CLASSES, 4 * _HIDDEN), np.float32)
        d_h = d_c = np.zeros_like(d_states[0])
        for t in range(len(codes) - 1, -1, -1):
            h, before, i, f, o, u, squashed = kept[t]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * o * (1 - squashed ** 2)
            d_gates = np.concatenate([d_c * u * i * (1 - i), d_c * before * f * (1 - f),
                                      d_h * squashed * o * (1 - o), d_c * i * (1 - u ** 2)], 1)
            d_own += h.T @ d_gates
            np.add.at(d_table, codes[t], d_gates)
            d_h, d_c = d_gates @ own.T, d_c * f
        grads[f"{way}_own"], grads[f"{way}_bias"] = d_own, d_table.sum(0)
        grads[f"{way}_in"] = self.p["letters"].T @ d_table
        grads["letters"] += d_table @ self.p[f"{way}_in"].T

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64,
            rate: float = 0.01, seed: int = 1) -> Tagger:
        """Train on labelled windows by Adam, on random batches."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = draw.integers(len(windows), size=batch)
            grads = self.gradient(windows[rows], tags[rows])
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1, 5 / (norm + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g ** 2 - square[k])
                self.p[k] = (self.p[k] - rate * (1 - 0.9 * step / steps) * mean[k]
                             / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step))
                                                    + 1e-6)).astype(np.float32)
        return self
