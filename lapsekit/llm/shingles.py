"""Word shingles of whole texts as 64-bit hashes, computed over Arrow string buffers.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z in lower case.  A
document's shingles are its runs of five words; a shorter document has one shingle,
its whole word sequence, and a document without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
SEGMENT = 1 << 20  # bytes hashed at once, which bounds the temporary arrays

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RATIO = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_RATIO, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = mix(np.arange(1, 257, dtype=_U))[_LOWER]
_PLACE = mix(np.arange(1001, 1001 + WORDS, dtype=_U)) | _U(1)
_powers = {_RATIO: np.ones(1, _U), _INVERSE: np.ones(1, _U)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SEGMENT + 4096), base, _U)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each document the index of its first word."""
    solid = ~_SPACE[data]
    begin, stop = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    stop[:-1] &= ~solid[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begin[edges] = solid[edges]
    stop[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(stop) + 1
    hashes, i = np.empty(len(starts), _U), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SEGMENT)))
        low, high = starts[i], ends[j - 1]
        sums = np.zeros(high - low + 1, _U)
        np.cumsum(_BYTE[data[low:high]] * _power(_RATIO, high - low), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mix((sums[b] - sums[a]) * _power(_INVERSE, high - low)[a] + (b - a).astype(_U))
        i = j
    return hashes, np.searchsorted(starts, bounds)


def _shingle_hashes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and for each document the index of its first shingle."""
    n_words = np.diff(first)
    n = np.where(n_words >= WORDS, n_words - WORDS + 1, n_words > 0)
    ends = np.cumsum(n)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - n), n)
    width = np.repeat(np.minimum(n_words, WORDS), n)
    total = width.astype(_U)
    padded = np.concatenate([words, np.zeros(WORDS, _U)])
    short = width < WORDS
    for k in range(WORDS):
        part = padded[at + k] * _PLACE[k]
        part[short & (width <= k)] = 0
        total += part
    return mix(total), np.concatenate([[0], ends])


def shingle_sets(texts: pa.Array, batch_bytes: int = 4 * SEGMENT) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for null or wordless texts."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + batch_bytes, "right")) - 1)
        part = data[offsets[i] : offsets[j]]
        hashes, first = _shingle_hashes(*_word_hashes(part, offsets[i : j + 1] - offsets[i]))
        for k in range(j - i):
            yield np.unique(hashes[first[k] : first[k + 1]])
        i = j
