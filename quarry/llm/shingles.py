"""Hashed word shingles of a text, computed with prefix sums over its bytes."""

from __future__ import annotations

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    for _ in range(2):
        x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


#: White space as the words' separators: space and the control characters 9 to 13.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=U) * U(BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[SPACE] = values[ord(" ")]
    return values


VALUES = _byte_values()


class Powers:
    """Powers of ``base`` modulo 2**64, extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, U)

    def upto(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = pow(self.base, len(self.known), 1 << 64)
            self.known = np.concatenate([self.known, self.known * U(step)])
        return self.known[:n]


UP, DOWN = Powers(BASE), Powers(INVERSE)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words of ``text``, A-Z lower-cased.

    A text of fewer words is one shingle; null or wordless text has none.  The hash of a
    stretch of bytes is a difference of two prefix sums, so no word is handled by itself.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, U)
    space = SPACE[data]
    kept = ~space
    kept[1:] |= ~space[:-1]  # words, and one separator after each
    if not kept.all():
        data, space = data[kept], space[kept]
    ends = np.flatnonzero(space)
    if len(data) and not space[-1]:
        ends = np.append(ends, len(data))
    if not len(ends):
        return np.empty(0, U)
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(VALUES[data] * UP.upto(len(data)), out=sums[1:])
    starts = np.concatenate([[0], ends[:-1] + 1])
    run = min(words, len(ends))
    first, last = starts[:len(ends) - run + 1], ends[run - 1:]
    hashes = np.sort(mixed((sums[last] - sums[first]) * DOWN.upto(len(data) + 1)[first]))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
