"""Hashed sets of word shingles, computed on the bytes of many texts at once."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SLICE = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``width``-word shingles.

    Words stand between ASCII white space, and A-Z count as a-z.  A text of fewer words is one
    shingle; without words (or null) the set is empty.
    """
    sets: list[np.ndarray] = []
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= SLICE:
            sets += _sets(held, width)
            held, size = [], 0
    return sets + (_sets(held, width) if held else [])


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    data = LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)]
    space = SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    # a word's hash is the difference of running sums, shifted back to where the word starts
    running = np.cumsum(BYTE_VALUE[data] * powers(BASE, len(data)))
    words = mixed((running[ends - 1] - running[starts - 1]) * powers(BASE_INVERSE, len(data))[starts])
    text_starts = np.cumsum([1, *[len(text) + 1 for text in texts]])
    first = np.searchsorted(starts, text_starts)
    rolled = words[:max(0, len(words) - width + 1)].copy()
    for i in range(1, width):
        rolled = rolled * BASE ^ words[i:len(rolled) + i]
    rolled = mixed(rolled)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= width:
            sets.append(np.unique(rolled[begin:end - width + 1]))
        elif end > begin:
            whole = np.array([end - begin], dtype=np.uint64)
            for word in words[begin:end]:
                whole = whole * BASE ^ word
            sets.append(mixed(whole))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
