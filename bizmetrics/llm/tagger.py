"""A character tagger: a bidirectional LSTM whose scores a chain of tags (CRF) decodes."""

from __future__ import annotations

import numpy as np

HIDDEN, INPUT = 20, 10


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags each character of windows of text; fitted by Adam on labelled windows."""

    def __init__(self, tags: int, seed: int = 3):
        random = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.random = random
        self.p = {"embed": random.normal(0, 0.5, (256, INPUT)).astype(np.float32), "out": normal(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32), "chain": np.zeros((tags, tags), np.float32)}
        for way in ("ahead", "back"):
            self.p[way] = normal(INPUT + HIDDEN, 4 * HIDDEN)
            self.p[way + "_bias"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)

    @staticmethod
    def codes(text: str) -> np.ndarray:
        """Characters as numbers below 256; all beyond Latin-1 are one."""
        return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 255).astype(np.int64)

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over ``x`` (step, window, input), and what made them."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, made = [], []
        for now in x:
            joined = np.concatenate((now, h), 1)
            z = joined @ self.p[way] + self.p[way + "_bias"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, f * c + i * g
            t = np.tanh(c)
            h = o * t
            states.append(h)
            made.append((joined, i, f, o, g, before, t))
        return np.stack(states), made

    def _unrun(self, way: str, made: list, grad: np.ndarray, out: dict) -> np.ndarray:
        """Gradients of one direction from those of its hidden states."""
        dh = dc = np.zeros_like(grad[0])
        dx = np.empty((*grad.shape[:2], INPUT), np.float32)
        for step in range(len(made) - 1, -1, -1):
            joined, i, f, o, g, before, t = made[step]
            dh = dh + grad[step]
            dc = dc + dh * o * (1 - t * t)
            dz = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)), 1)
            out[way] += joined.T @ dz
            out[way + "_bias"] += dz.sum(0)
            back = dz @ self.p[way].T
            dx[step], dh, dc = back[:, :INPUT], back[:, INPUT:], dc * f
        return dx

    def _states(self, codes: np.ndarray) -> tuple:
        x = self.p["embed"][codes.T]
        ahead, made_ahead = self._run("ahead", x)
        back, made_back = self._run("back", x[::-1])
        return np.concatenate((ahead, back[::-1]), 2), made_ahead, made_back

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Scores (window, step, tag) of windows of equal length."""
        return (self._states(codes)[0] @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def _chain_gradient(self, s: np.ndarray, tags: np.ndarray, out: dict) -> np.ndarray:
        """Gradient of the chain's negative log-likelihood by the scores (step, window, tag)."""
        chain, steps = self.p["chain"], len(s)
        ahead, back = [s[0]], [np.zeros_like(s[0])]
        for t in range(1, steps):
            ahead.append(_log_sum(ahead[-1][:, :, None] + chain, 1) + s[t])
            back.append(_log_sum(chain + (s[steps - t] + back[-1])[:, None, :], 2))
        back.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        grad = np.exp(np.stack(ahead) + np.stack(back) - total)
        for t in range(1, steps):
            pair = ahead[t - 1][:, :, None] + chain + (s[t] + back[t])[:, None, :] - total[:, :, None]
            out["chain"] += np.exp(pair).sum(0)
            np.subtract.at(out["chain"], (tags[t - 1], tags[t]), 1)
        np.put_along_axis(grad, tags[:, :, None], np.take_along_axis(grad, tags[:, :, None], 2) - 1, 2)
        return grad

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> Tagger:
        """Learn from windows (window, step) and the tags of their characters."""
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            order = self.random.permutation(len(codes))
            for rows in np.split(order, range(batch, len(order), batch)):
                step += 1
                out = {k: np.zeros_like(v) for k, v in self.p.items()}
                states, made_ahead, made_back = self._states(codes[rows])
                grad = self._chain_gradient(states @ self.p["out"] + self.p["bias"], tags[rows].T, out) / len(rows)
                out["chain"] /= len(rows)
                out["out"] += np.tensordot(states, grad, ((0, 1), (0, 1)))
                out["bias"] += grad.sum((0, 1))
                hidden = grad @ self.p["out"].T
                dx = self._unrun("ahead", made_ahead, hidden[:, :, :HIDDEN], out)
                dx = dx + self._unrun("back", made_back, hidden[::-1, :, HIDDEN:], out)[::-1]
                np.add.at(out["embed"], codes[rows].T, dx)
                for k, g in out.items():
                    g = np.clip(g, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    slow = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                    self.p[k] = (self.p[k] - rate * first[k] / (1 - 0.9**step) / slow).astype(np.float32)
        return self

    def decode(self, s: np.ndarray) -> np.ndarray:
        """The best chain of tags for the scores (step, tag) of one stretch of text."""
        best = s[0].astype(np.float64)
        came = np.zeros(s.shape, np.uint8)
        for step in range(1, len(s)):
            paths = best[:, None] + self.p["chain"]
            came[step] = paths.argmax(0)
            best = paths.max(0) + s[step]
        tags = np.full(len(s), best.argmax())
        for step in range(len(s) - 1, 0, -1):
            tags[step - 1] = came[step, tags[step]]
        return tags
