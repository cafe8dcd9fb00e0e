"""Word shingles of many texts at once, as 64-bit hashes computed on the texts' own UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# white space ends a word; A to Z count as a to z
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)[_LOWER]
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text array in order, and where each text's words begin (one entry more than texts).

    A word's hash is the difference of a running polynomial over the bytes,
    divided by the power at which the word starts, so it doesn't depend on where the word stands.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
    bounds = offsets - first
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    begins[edges] = inside[edges]  # a word never runs on into the next text
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.cumsum(_CODES[raw] * _powers(_BASE, len(raw)))
    words = (total[end] - np.where(start > 0, total[start - 1], np.uint64(0))) * _powers(_INVERSE, len(raw))[start]
    return _mix(words + (end - start).astype(np.uint64)), np.searchsorted(start, bounds)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: every run of ``words`` words, or all words where there are fewer."""
    hashes, bounds = word_hashes(texts)
    if len(hashes) < words:
        joined = np.empty(0, np.uint64)
    else:
        joined = np.zeros(len(hashes) - words + 1, np.uint64)
        for i in range(words):
            joined = _mix(joined * _BASE + hashes[i:len(hashes) - words + 1 + i])
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            own = np.sort(joined[a:b - words + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = _mix(short * _BASE + hashes[i:i + 1])
            out.append(short)
        else:
            out.append(np.empty(0, np.uint64))
    return out
