"""Label every line of a document good or bad with a linear-chain random field.

The chain has two states. A line's own features and those of its neighbours give
its score, and the states of adjacent lines depend on each other. Forward and
backward messages of all documents of a block come from one prefix product of
2x2 matrices: the first matrix of a document has equal rows, which wipes out
whatever stood before it, so documents need no separate passes and a document of
a million lines costs twenty vector steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ripple.llm.texts import Hashes, Texts, line_bounds, sums, word_bounds

SYMBOLS = b"#*$%&|<>{}[]\\^~=_+@/"
KINDS = {
    "symbols": SYMBOLS,
    "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "marks": b"!?;:",
    "stops": b".,",
    "bars": b"|",
}
#: Own features of a line; each line also gets those of the line before and after.
FEATURES = [*KINDS, "repeats", "length", "short", "empty"]


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with its neighbours', line lengths in bytes, and each text's first line."""
    opens, closes, firsts = line_bounds(texts)
    length = closes - opens
    size = np.maximum(length, 1)
    columns = []
    for members in KINDS.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(np.sqrt(sums(table[texts.data], opens, closes) / size))
    starts, ends, _ = word_bounds(texts)
    words = Hashes(texts.data).of(starts, ends)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    a, b = np.searchsorted(starts, opens), np.searchsorted(starts, closes)
    columns.append(sums(again, a, b) / np.maximum(b - a, 1))
    columns += [np.log1p(length) / 8, length < 20, length == 0]
    own = np.stack(columns, axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[firsts[:-1]] = after[firsts[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1), length, firsts


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = np.empty_like(left)
    for i in (0, 1):
        for j in (0, 1):
            out[i, j] = left[i, 0] * right[0, j] + left[i, 1] * right[1, j]
    return out / np.maximum(np.maximum(out[0, 0], out[0, 1]), np.maximum(out[1, 0], out[1, 1]))


def _prefix(matrices: np.ndarray, longest: int) -> np.ndarray:
    """Product of each matrix with the ``longest`` before it, at least."""
    step = 1
    while step < longest:
        matrices = np.concatenate(
            [matrices[:, :, :step], _product(matrices[:, :, :-step], matrices[:, :, step:])], axis=2
        )
        step *= 2
    return matrices


@dataclass
class Chain:
    """Weights of a line being good, and scores of the pairs (state before, state)."""

    weights: np.ndarray
    bias: float
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of states with the line before it."""
        score = np.clip(features @ self.weights + self.bias, -30, 30)
        lines, longest = len(score), int(np.diff(firsts).max(initial=1))
        heads, tails = firsts[:-1], firsts[1:] - 1
        state = np.stack([np.exp(-np.maximum(score, 0)), np.exp(np.minimum(score, 0))])
        into = np.exp(self.pairs)[:, :, None] * state[None]
        into[:, :, heads] = state[None][:, :, heads]
        forward = _prefix(into, longest)[0]
        out_of = np.ones((2, 2, lines))
        out_of[:, :, :-1] = into[:, :, 1:]
        out_of[:, :, tails] = 1
        # The reversed chain of transposed matrices has the backward messages as its rows.
        backward = _prefix(out_of[:, :, ::-1].transpose(1, 0, 2), longest)[0][:, ::-1]
        both = forward * backward
        pair = np.zeros((2, 2, lines))
        pair[:, :, 1:] = forward[:, None, :-1] * into[:, :, 1:] * backward[None, :, 1:]
        pair[:, :, heads] = 0
        return both[1] / both.sum(axis=0), pair / np.maximum(pair.sum(axis=(0, 1)), 1e-300)


def fit(features: np.ndarray, firsts: np.ndarray, good: np.ndarray, steps: int = 150, penalty: float = 1e-5) -> Chain:
    """Maximise the likelihood of the line labels ``good`` by gradient steps of adaptive size."""
    width = features.shape[1]
    theta, mean, spread = np.zeros(width + 5), np.zeros(width + 5), np.zeros(width + 5)
    state = good.astype(int)
    seen = np.zeros((2, 2))
    inner = np.ones(len(good), bool)
    inner[firsts[:-1]] = False
    later = np.flatnonzero(inner)
    np.add.at(seen, (state[later - 1], state[later]), 1)
    for step in range(1, steps + 1):
        chain = Chain(theta[:width], theta[width], theta[width + 1 :].reshape(2, 2))
        chance, pairs = chain.marginals(features, firsts)
        error = good - chance
        slope = np.concatenate([error @ features, [error.sum()], (seen - pairs.sum(axis=2)).ravel()]) / len(good)
        slope -= penalty * theta
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope * slope
        theta = theta + 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Chain(theta[:width], float(theta[width]), theta[width + 1 :].reshape(2, 2))


def document_share(chance: np.ndarray, length: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Mean probability of a text's lines being good, weighted by their lengths plus one."""
    return sums(chance * (length + 1), firsts) / sums(length + 1, firsts)

