"""Words of a text and 64-bit hashes of runs of them."""

from __future__ import annotations

import os

import numpy as np

#: Odd multiplier of the rolling hash, its inverse modulo 2**64, and a mixing constant.
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than the six ASCII white-space ones, with A-Z in lower case if asked."""
    encoded = (text or "").encode()
    return (encoded.translate(LOWER) if lower else encoded).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Python's own hashes, which agree in all workers because Spark starts them with one seed."""
    if "PYTHONHASHSEED" not in os.environ:
        raise RuntimeError("PYTHONHASHSEED must be set for the Python workers")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` word hashes, in order; equal runs have equal hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    if len(_powers[0]) < len(words):
        for i, step in enumerate((STEP, STEP_BACK)):
            steps = np.full(2 * len(words), step, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers[0][: len(words)], out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * _powers[1][: len(words) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    return hashes ^ (hashes >> np.uint64(29))
