"""A small linear-chain conditional random field over binary features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class ChainCrf:
    """``emit`` scores (feature, label), ``step`` scores (label, next label)."""

    features: dict[str, int]
    emit: np.ndarray
    step: np.ndarray

    def scores(self, chain: list[set[str]]) -> np.ndarray:
        """Score of each label at each place; unknown features count for nothing."""
        return np.array([self.emit[[self.features[f] for f in at if f in self.features]].sum(axis=0) for at in chain]).reshape(-1, self.emit.shape[1])

    def decode(self, chain: list[set[str]]) -> list[int]:
        """The best label sequence (Viterbi)."""
        if not chain:
            return []
        rows = self.scores(chain)
        best, back = rows[0], []
        for row in rows[1:]:
            paths = best[:, None] + self.step
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        labels = [int(best.argmax())]
        for came in reversed(back):
            labels.append(int(came[labels[-1]]))
        return labels[::-1]


def train_crf(chains: list[tuple[list[set[str]], list[int]]], labels: int = 2, rounds: int = 150, ridge: float = 1e-3) -> ChainCrf:
    """Maximum-likelihood weights by Adam on the whole (small) training set."""
    names = sorted({f for chain, _ in chains for at in chain for f in at})
    index = {f: i for i, f in enumerate(names)}
    count, length = len(chains), max(len(c) for c, _ in chains)
    x = np.zeros((count, length, len(names)))
    y, real = np.zeros((count, length, labels)), np.zeros((count, length), bool)
    for i, (chain, truth) in enumerate(chains):
        for t, (at, label) in enumerate(zip(chain, truth)):
            x[i, t, [index[f] for f in at]] = 1
            y[i, t, label], real[i, t] = 1, True
    seen_steps = np.einsum("ita,itb->ab", y[:, :-1], y[:, 1:])
    emit, step = np.zeros((len(names), labels)), np.zeros((labels, labels))
    means = [np.zeros_like(emit), np.zeros_like(step)]
    squares = [np.zeros_like(emit), np.zeros_like(step)]
    for n in range(1, rounds + 1):
        rows = x @ emit
        ahead, behind = np.empty_like(rows), np.zeros_like(rows)
        ahead[:, 0] = rows[:, 0]
        for t in range(1, length):
            moved = _logsum(ahead[:, t - 1, :, None] + step, 1) + rows[:, t]
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        whole = _logsum(ahead[:, -1], 1)
        for t in range(length - 2, -1, -1):
            moved = _logsum(step + (rows[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], moved, 0)
        likely = np.exp(ahead + behind - whole[:, None, None]) * real[:, :, None]
        pairs = ahead[:, :-1, :, None] + step + (rows + behind)[:, 1:, None, :] - whole[:, None, None, None]
        expected = (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        slopes = [np.einsum("itf,ita->fa", x, y - likely) / count - ridge * emit, (seen_steps - expected) / count - ridge * step]
        for weights, slope, mean, square in zip((emit, step), slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights += 0.1 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return ChainCrf(index, emit, step)
