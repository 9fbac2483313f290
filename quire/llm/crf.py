"""A linear-chain conditional random field over token shapes, trained and decoded with NumPy."""

from __future__ import annotations

import re

import numpy as np

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")
REACH = 2  # features look at so many tokens to either side


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def shape(token: str, words: frozenset[str]) -> str:
    """Digits by their number, listed words as they are, other letters by case, signs as they are."""
    if token[0].isdigit():
        return "9" * min(len(token), 6)
    if token.lower() in words:
        return token.lower()
    if token[0].isalpha():
        return "Xx" if token[0].isupper() else "x"
    return token


class ChainField:
    """Labels for token sequences.

    A token's score for a label sums a weight for the shape at each place around it; a
    weight for each pair of neighbouring labels links them.  Training maximises the
    likelihood of the labelled rows with a quadratic penalty.
    """

    def __init__(self, rows: list[list[tuple[str, str]]], words: frozenset[str], rounds: int = 400):
        self.words = words
        self.labels = ["O", *sorted({label for row in rows for _, label in row} - {"O"})]
        shapes = sorted({shape(token, words) for row in rows for token, _ in row})
        self._shape_ids = {s: i + 2 for i, s in enumerate(shapes)}  # 0: outside the text, 1: never seen
        self._places = np.zeros((2 * REACH + 1, len(shapes) + 2, len(self.labels)))
        self._links = np.zeros((len(self.labels), len(self.labels)))
        self._fit(rows, rounds)

    def _ids(self, tokens: list[str]) -> list[int]:
        return [self._shape_ids.get(shape(t, self.words), 1) for t in tokens]

    def _padded(self, rows: list[list[int]]) -> np.ndarray:
        ids = np.zeros((len(rows), max(map(len, rows)) + 2 * REACH), np.int64)
        for i, row in enumerate(rows):
            ids[i, REACH : REACH + len(row)] = row
        return ids

    def _scores(self, ids: np.ndarray) -> np.ndarray:
        length = ids.shape[1] - 2 * REACH
        return sum(self._places[j][ids[:, j : j + length]] for j in range(2 * REACH + 1))

    def _fit(self, rows: list[list[tuple[str, str]]], rounds: int) -> None:
        ids = self._padded([self._ids([t for t, _ in row]) for row in rows])
        length = ids.shape[1] - 2 * REACH
        real = np.arange(length) < np.array([len(row) for row in rows])[:, None]
        gold = np.zeros((len(rows), length), np.int64)
        for i, row in enumerate(rows):
            gold[i, : len(row)] = [self.labels.index(label) for _, label in row]
        one_hot = np.eye(len(self.labels))
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self._places, self._links)]
        for step in range(1, rounds + 1):
            scores = self._scores(ids)
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, length):
                reached = _logsum(ahead[:, t - 1, :, None] + self._links, 1) + scores[:, t]
                ahead[:, t] = np.where(real[:, t, None], reached, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                left = _logsum(self._links + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
                back[:, t] = np.where(real[:, t + 1, None], left, 0)
            total = _logsum(ahead[:, -1], 1)[:, None, None]
            expected = np.exp(ahead + back - total) * real[:, :, None]
            missing = one_hot[gold] * real[:, :, None] - expected
            d_places = -0.02 * self._places
            for j in range(2 * REACH + 1):
                np.add.at(d_places[j], ids[:, j : j + length], missing)
            pair = ahead[:, :-1, :, None] + self._links + (scores + back)[:, 1:, None] - total[..., None]
            pair = np.exp(pair) * real[:, 1:, None, None]
            seen = one_hot[gold][:, :-1, :, None] * one_hot[gold][:, 1:, None] * real[:, 1:, None, None]
            d_links = (seen - pair).sum((0, 1)) - 0.02 * self._links
            for weights, slope, (mean, power) in zip((self._places, self._links), (d_places, d_links), moments):
                mean += 0.1 * (slope - mean)
                power += 0.01 * (slope**2 - power)
                weights += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)

    def decode(self, rows: list[list[str]]) -> list[list[str]]:
        """The most likely labels of each row (Viterbi), in batches of rows of similar length."""
        out: list[list[str]] = [[] for _ in rows]
        order = sorted((i for i, row in enumerate(rows) if row), key=lambda i: len(rows[i]))
        for start in range(0, len(order), 256):
            batch = order[start : start + 256]
            scores = self._scores(self._padded([self._ids(rows[i]) for i in batch]))
            lengths = np.array([len(rows[i]) for i in batch])
            best, origin = scores[:, 0], np.zeros(scores.shape, np.int8)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self._links
                goes_on = (t < lengths)[:, None]
                origin[:, t] = np.where(goes_on, ways.argmax(1), np.arange(len(self.labels)))
                best = np.where(goes_on, ways.max(1) + scores[:, t], best)
            label = best.argmax(1)
            path = np.zeros(scores.shape[:2], np.int64)
            for t in range(scores.shape[1] - 1, -1, -1):
                path[:, t] = label
                label = origin[np.arange(len(batch)), t, label]
            for i, labels in zip(batch, path):
                out[i] = [self.labels[k] for k in labels[: len(rows[i])]]
        return out
