"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. All functions work on
many texts at once: one byte array and the offset at which each text begins, so that no Python loop
runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the arrays below to some 25 MB. A longer single text is one slice.
SLICE_BYTES = 1 << 19
SHINGLE_WORDS = 5

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUES = (np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93)) ^ _U(0xA0761D6478BD642F)
_PLACES = np.array([pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=_U)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> _U(33))
    h *= _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(33)
    h *= _U(0xC4CEB9FE1A85EC53)
    h ^= h >> _U(33)
    return h


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=_U)
        steps[0] = 1
        table = np.cumprod(steps, dtype=_U)
        if n > SLICE_BYTES + 1:
            return table
        _powers[name] = table
    return _powers[name][:n]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, bounds) for runs of whole rows with at most `slice_bytes` of text, or one longer row.

    Text i is bytes[bounds[i]:bounds[i + 1]]; a null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column), "")
        if isinstance(text, pa.ChunkedArray):
            text = text.combine_chunks()
        width = np.int64 if pa.types.is_large_string(text.type) else np.int32
        _, offsets, data = text.buffers()
        bounds = np.frombuffer(offsets, dtype=width)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1
            last = min(max(last, first + 1), len(text))
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last
        del text, data, offsets
        pa.default_memory_pool().release_unused()


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run never crosses a bound."""
    n = len(inside)
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    edges = bounds[bounds < n]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty span, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, _U)
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_VALUES[data] * _power(_BASE, "base", len(data)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power(_INVERSE, "inverse", len(data))[starts]
    return mix(h ^ ((ends - starts).astype(_U) * _U(0x8CB92BA72F3D8DD7)))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and the index of each text's first word."""
    folded = _LOWER[data]
    starts, ends = runs(~SPACE[folded], bounds)
    return span_hashes(folded, starts, ends), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of one text's five-word shingles; fewer words count as one shingle."""
    if not len(words):
        return np.zeros(0, _U)
    k = min(SHINGLE_WORDS, len(words))
    n = len(words) - k + 1
    h = np.full(n, k, dtype=_U)
    for j in range(k):
        h += words[j:j + n] * _PLACES[j]
    return np.unique(mix(h))


def run_shingles(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`shingle_hashes` of many runs of five words or more: one run's after another, and the bounds of each."""
    if not len(starts):
        return np.zeros(0, _U), np.zeros(1, np.int64)
    n = len(words) - SHINGLE_WORDS + 1
    h = np.full(n, SHINGLE_WORDS, dtype=_U)
    for j in range(SHINGLE_WORDS):
        h += words[j:j + n] * _PLACES[j]
    sizes = ends - starts - SHINGLE_WORDS + 1
    run = np.repeat(np.arange(len(starts)), sizes)
    h = mix(h[np.arange(len(run)) + (starts - np.cumsum(sizes) + sizes)[run]])
    h = h[np.lexsort((h, run))]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (run[1:] != run[:-1])
    return h[new], np.searchsorted(run[new], np.arange(len(starts) + 1))
