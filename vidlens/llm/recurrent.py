"""A small gated recurrent network over word numbers, in numpy.

The state after each word predicts the next one in two steps: its class, then the word within its
class. Words are numbered by falling frequency and a class holds neighbouring numbers, so both steps
compare about as many choices as the square root of the vocabulary.

Most of the time goes into small steps over large arrays. So numbers that are worked on together lie together: states and
choices are columns, with a place for each text or word in a row, and long arrays are taken in blocks that stay in the cache.
"""

from __future__ import annotations

import numpy as np

STATE = 24
PADDING = -1
BLOCK, WEIGHT_BLOCK = 2048, 1 << 14  # words, and weights, that are worked on at once


def squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def choose(weight: np.ndarray, bias: np.ndarray, states: np.ndarray, chosen: np.ndarray, found: np.ndarray,
           back: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> None:
    """Add to ``found`` the log probability of the ``chosen`` one of the choices (rows of ``weight``) after each state.

    ``back`` has the gradients of the negative by weight, bias and states, to which this adds.
    """
    for at in range(0, len(chosen), BLOCK):
        part = slice(at, at + BLOCK)
        own, picked = states[part], (chosen[part], np.arange(len(chosen[part])))
        logits = weight @ own.T
        logits += bias[:, None]
        logits -= logits.max(axis=0)
        found[part] += logits[picked]
        np.exp(logits, out=logits)
        total = logits.sum(axis=0)
        found[part] -= np.log(total)
        if back is not None:
            logits *= 1 / total
            logits[picked] -= 1
            back[0][...] += logits @ own
            back[1][...] += logits.sum(axis=1)
            back[2][part] += logits.T @ weight


class RecurrentModel:
    """``counts``: how often each word number occurs; the untrained model predicts just that."""

    def __init__(self, counts: np.ndarray, state: int = STATE, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.state, self.width = state, max(1, int(np.ceil(np.sqrt(len(counts)))))
        classes = -(-len(counts) // self.width)
        whole = np.zeros(classes * self.width)
        whole[:len(counts)] = counts + 0.1
        by_class = whole.reshape(classes, self.width)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        with np.errstate(divide="ignore"):
            in_class = np.maximum(np.log(by_class / by_class.sum(axis=1, keepdims=True)), -1e4)
        self.weights = {
            "word_in": draw(len(whole), 3 * state), "state_in": draw(state, 3 * state),
            "class_out": draw(state, classes), "class_bias": np.log(by_class.sum(axis=1) / whole.sum()).astype(np.float32),
            "word_out": 0 * draw(classes, self.width, state), "word_bias": in_class.astype(np.float32),
        }

    def advance(self, state: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The states (columns) after reading one word each, and what the way back needs. ``given``: what the words put in."""
        n = self.state
        own = self.weights["state_in"].T @ state
        gates = squash(given[:2 * n] + own[:2 * n])
        keep, reset, recalled = gates[:n], gates[n:], own[2 * n:]
        fresh = reset * recalled
        fresh += given[2 * n:]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= keep
        after += fresh
        return after, (keep, reset, fresh, recalled)

    def predict(self, states: np.ndarray, words: np.ndarray, back: dict | None = None) -> np.ndarray:
        """Log probability of each word after its state (a row). ``back`` collects gradients of the negative."""
        w = self.weights
        kind = (words // self.width).astype(np.int16)
        order = np.argsort(kind, kind="stable")
        kind, place, states = kind[order], (words % self.width)[order], states[order]
        edges = np.searchsorted(kind, np.arange(len(w["class_bias"]) + 1))
        found, slopes = np.zeros(len(words), np.float32), None
        if back is not None:
            slopes = np.zeros_like(states)
            for name in ("class_out", "class_bias", "word_out", "word_bias"):
                back.setdefault(name, np.zeros_like(w[name]))
        choose(w["class_out"].T, w["class_bias"], states, kind, found, back and (back["class_out"].T, back["class_bias"], slopes))
        for c in np.flatnonzero(np.diff(edges)):
            at = slice(edges[c], edges[c + 1])
            choose(w["word_out"][c], w["word_bias"][c], states[at], place[at], found[at],
                   back and (back["word_out"][c], back["word_bias"][c], slopes[at]))
        if back is not None:
            back["states"] = np.empty_like(slopes)
            back["states"][order] = slopes
        out = np.empty_like(found)
        out[order] = found
        return out

    def log_probabilities(self, texts: list[np.ndarray], block: int = 40_000) -> np.ndarray:
        """Natural log probability of each whole text. The state runs on from its first word to its last.

        Texts advance side by side, longest first, so that those still running stay together.
        """
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        flat, lengths = np.concatenate(texts), lengths[order]
        state, total = np.zeros((self.state, len(texts)), np.float32), np.zeros(len(texts))
        at = 0
        while at < lengths[0]:
            running = int(np.searchsorted(-lengths, -at))
            steps = min(int(lengths[0]) - at, max(1, block // running))
            sizes = [int(np.searchsorted(-lengths, -t)) for t in range(at, at + steps)]
            states, words = np.empty((sum(sizes), self.state), np.float32), np.empty(sum(sizes), np.int64)
            done = 0
            for t, size in enumerate(sizes, at):
                part = slice(done, done + size)
                state = state[:, :size]
                states[part] = state.T
                words[part] = flat[starts[:size] + t]
                state, _ = self.advance(state, self.weights["word_in"][words[part]].T)
                done += size
            found, done = self.predict(states, words), 0
            for size in sizes:
                total[:size] += found[done:done + size]
                done += size
            at += steps
        out = np.empty(len(texts))
        out[order] = total
        return out

    def train(self, runs: np.ndarray, window: int = 16, batch: int = 256, rate: float = 0.01) -> None:
        """One pass over equally long ``runs`` of words (padded with ``PADDING``), by Adam.

        Gradients go back through one window; the state is carried into the next one.
        """
        values, n, step = self.flat(), self.state, 0
        self.set_flat(values)  # the weights are parts of it from here on, and so are their gradients of ``slopes``
        slopes, mean, square = np.zeros_like(values), np.zeros_like(values), np.zeros_like(values)
        for first in range(0, len(runs), batch):
            state = np.zeros((n, len(runs[first:first + batch])), np.float32)
            for at in range(0, runs.shape[1], window):
                words = runs[first:first + batch, at:at + window].T
                real = words != PADDING
                if not real.any():
                    break
                read, tapes = np.maximum(words, 0), []
                states = np.empty((*read.shape, n), np.float32)
                for t, w in enumerate(read):
                    states[t] = state.T
                    state, tape = self.advance(old := state, np.ascontiguousarray(self.weights["word_in"][w].T))
                    tapes.append((old, *tape))
                slopes.fill(0)
                back = self.parts(slopes)
                self.predict(states[real], words[real], back)
                on_states = np.zeros_like(states)
                on_states[real] = back["states"]
                later = np.zeros_like(state)
                given, own = np.empty((3 * n, *read.shape), np.float32), np.empty((3 * n, *read.shape), np.float32)
                on = np.empty((3 * n, len(read[0])), np.float32)
                for t in range(len(read) - 1, -1, -1):
                    old, keep, reset, fresh, recalled = tapes[t]
                    on_keep, on_reset, on_fresh = on[:n], on[n:2 * n], on[2 * n:]
                    kept = later * keep
                    np.subtract(later, kept, out=on_fresh)
                    np.subtract(old, fresh, out=on_keep)
                    on_keep *= kept
                    on_keep *= 1 - keep
                    fresh *= fresh
                    on_fresh *= 1 - fresh
                    np.multiply(on_fresh, recalled, out=on_reset)
                    on_reset *= reset
                    on_reset *= 1 - reset
                    given[:, t] = on
                    on_fresh *= reset
                    own[:, t] = on
                    later = self.weights["state_in"] @ on
                    later += kept
                    later += on_states[t].T
                back["state_in"][...] = states.reshape(-1, n).T @ own.reshape(3 * n, -1).T
                spots = read.reshape(-1)
                for column, slope in zip(back["word_in"].T, given.reshape(3 * n, -1)):
                    column[...] = np.bincount(spots, slope, len(column))
                step += 1
                slow, share = rate * min(1.0, step / 20) / (1 - 0.9**step), np.float32(1 / real.sum())
                for start in range(0, len(values), WEIGHT_BLOCK):
                    value, slope, m, s = (x[start:start + WEIGHT_BLOCK] for x in (values, slopes, mean, square))
                    slope *= share
                    np.clip(slope, -0.1, 0.1, out=slope)
                    m *= 0.9
                    m += 0.1 * slope
                    slope *= slope
                    slope *= 0.01
                    s *= 0.99
                    s += slope
                    change = np.sqrt(s)
                    change *= (1 - 0.99**step) ** -0.5
                    change += 1e-6
                    np.divide(m, change, out=change)
                    change *= slow
                    value -= change

    def parts(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """``values`` as arrays of the weights' names and shapes, without copying."""
        ends = np.cumsum([x.size for x in self.weights.values()])
        return {name: values[end - x.size:end].reshape(x.shape) for (name, x), end in zip(self.weights.items(), ends)}

    def flat(self) -> np.ndarray:
        return np.concatenate([x.reshape(-1) for x in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        self.weights = self.parts(values.astype(np.float32, copy=False))
