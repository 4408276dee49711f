"""Hashes of the words of many texts at once.

A word is a run of letters and digits; every byte outside ASCII counts as a letter.  Case
is ignored.  Words are hashed with running sums over the bytes, so that the hash of any
stretch, such as a word's beginning, follows from two sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SEGMENT = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VALUE = np.random.default_rng(61).integers(1, 1 << 63, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def word_hashes(texts: Sequence[str], beginnings: Sequence[int] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start.

    The first array holds whole words; one more follows for each length in
    ``beginnings``: the hash of the word's first bytes, or 0 where it is no longer than
    that.  The words of text ``i`` are ``[bounds[i], bounds[i + 1])``.
    """
    data = np.frombuffer("\n".join([*(t.lower() for t in texts), ""]).encode(), np.uint8)
    sizes = np.fromiter((len(t.lower().encode()) + 1 for t in texts), np.int64, len(texts))
    found: list[list[np.ndarray]] = [[] for _ in range(1 + len(beginnings))]
    places = []
    at = 0
    up = down = np.ones(1, np.uint64)
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data) and _LETTER[data[end - 1]]:  # a segment ends between words
            gap = np.flatnonzero(~_LETTER[data[end : end + SEGMENT]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + SEGMENT, len(data))
        part = data[at:end]
        if len(up) <= len(part):
            up, down = _powers(BASE, len(part) + 1), _powers(INVERSE, len(part) + 1)
        edges = np.flatnonzero(np.diff(_LETTER[part], prepend=False, append=False))
        start, stop = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[part] * up[: len(part)])])
        shift = down[start]
        found[0].append(mixed((sums[stop] - sums[start]) * shift))
        for k, length in enumerate(beginnings, 1):
            cut = np.minimum(start + length, stop)
            found[k].append(np.where(cut < stop, mixed((sums[cut] - sums[start]) * shift + np.uint64(length)), np.uint64(0)))
        places.append(start + at)
        at = end
    starts = np.concatenate([[0], np.cumsum(sizes)])
    joined = [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in found]
    return joined, np.searchsorted(np.concatenate(places) if places else np.zeros(0, np.int64), starts)
