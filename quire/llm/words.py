"""Words of many texts as 64-bit hashes, computed over whole byte buffers with NumPy."""

from __future__ import annotations

import numpy as np

from quire.worker import kept

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    room = 1 << max(20, int(size).bit_length())
    values = kept(("powers", int(base), room), lambda: np.cumprod(np.append(np.uint64(1), np.full(room - 1, base))))
    return values[:size]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and the number of words of each text.

    Words are runs of anything but ASCII white space; A to Z count as a to z.  A word's
    hash is the difference of a running polynomial at its ends, moved to a common place.
    """
    raw = [(text or "").encode() for text in texts]
    data = np.frombuffer((b" " + b" ".join(raw) + b" ").lower(), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    values = kept("byte values", lambda: mixed(np.arange(1, 257, dtype=np.uint64)))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=running[1:])
    hashes = (running[stops] - running[starts]) * _powers(_INVERSE, len(data))[starts]
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return mixed(hashes + (stops - starts).astype(np.uint64)), np.diff(np.searchsorted(starts, begins))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order."""
    count = max(len(words) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mixed(out * _BASE + words[i : i + count])
    return out
