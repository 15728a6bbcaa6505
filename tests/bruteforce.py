"""Plain-Python versions of the hashed TF-IDF jobs, used as independent checks."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, returned as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(term: str, n: int) -> int:
    return murmur3_32(term.encode("utf-8")) % n


def jvm_split(value: str, sep_regex: str) -> list[str]:
    if value == "":
        return [""]
    parts = re.split(sep_regex, value)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def hashed_tfidf(docs: dict, n_buckets: int, n_docs: int) -> dict:
    """docs: key -> list of terms.  Returns (key, bucket) -> (tf, weight)."""
    tf = {}
    for key, terms in docs.items():
        for b, c in Counter(bucket(t, n_buckets) for t in terms).items():
            tf[(key, b)] = c
    df = defaultdict(int)
    for (_, b) in tf:
        df[b] += 1
    return {kb: (c, c * math.log((n_docs + 1) / (df[kb[1]] + 1))) for kb, c in tf.items()}
