"""A small linear-chain conditional random field on numpy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class Crf:
    """Labels for sequences of items that are described by sets of features.

    Each sequence is framed by the first label (``outside``) on both sides.
    """

    def __init__(self, labels: Sequence[str]) -> None:
        self.labels = list(labels)
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((len(labels), len(labels)))

    def scores(self, features: Sequence[str]) -> np.ndarray:
        """What the features of one item say for each label."""
        known = [self.weights[f] for f in features if f in self.weights]
        return np.sum(known, axis=0) if known else np.zeros(len(self.labels))

    def train(self, sequences: Sequence[tuple[list[list[str]], list[str]]], rounds: int = 150, penalty: float = 0.02, pace: float = 0.5) -> None:
        """Maximise the penalised log-likelihood of labelled sequences by
        adaptive gradient steps."""
        number = {f: i for i, f in enumerate(dict.fromkeys(f for items, _ in sequences for fs in items for f in fs))}
        wanted = {label: i for i, label in enumerate(self.labels)}
        data = [([[number[f] for f in fs] for fs in items], [wanted[y] for y in ys]) for items, ys in sequences if items]
        w, moves = np.zeros((len(number), len(self.labels))), np.zeros_like(self.moves)
        past_w, past_moves = np.full_like(w, 1e-8), np.full_like(moves, 1e-8)
        for _ in range(rounds):
            dw, dmoves = -penalty * w, -penalty * moves
            for items, ys in data:
                emit = np.array([w[fs].sum(axis=0) for fs in items])
                ahead, back = np.empty_like(emit), np.zeros_like(emit)
                ahead[0] = moves[0] + emit[0]
                for t in range(1, len(emit)):
                    ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + moves, axis=0) + emit[t]
                back[-1] = moves[:, 0]
                for t in range(len(emit) - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(moves + emit[t + 1] + back[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1] + back[-1])
                share = np.exp(ahead + back - total)
                for t, fs in enumerate(items):
                    dw[fs] -= share[t]
                    dw[fs, ys[t]] += 1
                    if t:
                        dmoves -= np.exp(ahead[t - 1][:, None] + moves + emit[t] + back[t] - total)
                        dmoves[ys[t - 1], ys[t]] += 1
                dmoves[0] -= share[0]
                dmoves[:, 0] -= share[-1]
                dmoves[0, ys[0]] += 1
                dmoves[ys[-1], 0] += 1
            past_w += dw**2
            past_moves += dmoves**2
            w += pace * dw / np.sqrt(past_w)
            moves += pace * dmoves / np.sqrt(past_moves)
        self.weights, self.moves = dict(zip(number, w, strict=True)), moves

    def decode(self, sequences: Sequence[Sequence[Sequence[str]]], scores: Callable[[Sequence[str]], np.ndarray] | None = None) -> list[np.ndarray]:
        """The best label numbers of each sequence (Viterbi).  All sequences of
        one length are decoded together."""
        scores = scores or self.scores
        found: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(sequences)
        lengths = np.fromiter(map(len, sequences), dtype=np.int64, count=len(sequences))
        for n in np.unique(lengths[lengths > 0]).tolist():
            which = np.flatnonzero(lengths == n)
            emit = np.array([[scores(item) for item in sequences[i]] for i in which])
            best, came = self.moves[0] + emit[:, 0], []
            for t in range(1, n):
                step = best[:, :, None] + self.moves
                came.append(step.argmax(axis=1))
                best = step.max(axis=1) + emit[:, t]
            path = np.empty((len(which), n), dtype=np.int64)
            path[:, -1] = (best + self.moves[:, 0]).argmax(axis=1)
            for t in range(n - 2, -1, -1):
                path[:, t] = came[t][np.arange(len(which)), path[:, t + 1]]
            for i, labels in zip(which.tolist(), path, strict=True):
                found[i] = labels
        return found
