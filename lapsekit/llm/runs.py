"""Find words that repeat periodically in texts, and drop the repetitions.

A run is a stretch of consecutive words in which words ``period`` apart are equal, with the
smallest such period, at least ``MIN_PERIODS`` periods and ``MIN_LENGTH`` words long, which
no neighbouring word extends.  Each of its words occurs at least ``MIN_PERIODS`` times in it.
Texts are therefore split at words that occur less often, and the parts again by their own
counts, until nothing changes.  Ordinary prose falls apart completely; only what survives is
compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_LENGTH = 6  # words
WORDS = 2_000_000  # words searched at once; a longer text is searched whole
MIXER = 0x9E3779B97F4A7C15  # odd 64-bit constant that spreads hashes of blocks

RUN = "struct<start: bigint, length: bigint, period: bigint>"
FOUND = f"doc_id bigint, n_words bigint, runs array<{RUN}>, collapsed binary"


def surviving_stretches(words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) in which every word occurs often enough for a run.

    ``words`` are numbers of words and ``texts`` the texts they belong to, in order.
    """
    place, part = np.arange(len(words)), texts
    while len(place):
        key = part.astype(np.int64) * (int(words.max()) + 1) + words[place]
        _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        keep = counts[inverse] >= MIN_PERIODS
        kept, old = place[keep], part[keep]
        part = np.cumsum(np.concatenate([[0], (np.diff(kept) > 1) | (np.diff(old) > 0)])) if len(kept) else old
        sizes = np.bincount(part, minlength=1)
        long = sizes[part] >= MIN_LENGTH
        if keep.all() and long.all():
            ends = np.cumsum(sizes)
            yield from zip(kept[ends - sizes].tolist(), (kept[ends - 1] + 1).tolist())
            return
        place, part = kept[long], part[long]


def _extent(words: np.ndarray, start: int, end: int, lag: int) -> tuple[int, int]:
    """How far equality at ``lag`` reaches around the stretch from start to end."""
    step = 64
    while start > 0:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(other):
            start = low + int(other[-1]) + 1
            break
        start, step = low, 2 * step
    step = 64
    while end < len(words):
        high = min(len(words), end + step)
        other = np.flatnonzero(words[end:high] != words[end - lag : high - lag])
        if len(other):
            end += int(other[0])
            break
        end, step = high, 2 * step
    return start, end


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a stretch, by start and period.

    A run of period q covers at least MIN_PERIODS - 1 whole blocks of q words that start at
    multiples of q.  They are equal, so for each lag it is enough to compare hashes of such
    blocks: n / q of them, and n log n over all lags.
    """
    n, blocks = len(words), MIN_PERIODS - 1
    powers, sums = np.full(n + 1, MIXER, np.uint64), np.zeros(n + 1, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
    runs, reach = [], np.zeros(n + 1, np.int64)  # the farthest end of a run that has begun
    for lag in range(1, n // MIN_PERIODS + 1):
        hashes = np.diff(sums[:: lag])
        same = hashes[:-1] * powers[lag] == hashes[1:]
        hits = same[: len(same) - blocks + 2].copy()
        for k in range(1, blocks - 1):
            hits &= same[k : len(hits) + k]
        # blocks inside a run of smaller period have that period too
        at = np.flatnonzero(hits) * lag
        for start in at[reach[at] < at + blocks * lag].tolist():
            if reach[start] >= start + blocks * lag or not np.array_equal(words[start : start + (blocks - 1) * lag], words[start + lag : start + blocks * lag]):
                continue
            first, last = _extent(words, start, start + blocks * lag, lag)
            if last - first >= max(MIN_LENGTH, MIN_PERIODS * lag):
                runs.append((first, last - first, lag))
            np.maximum(reach[first:last], last, out=reach[first:last])
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        start = 0
        while start < len(texts):
            split, held, end = [], 0, start
            while end < len(texts) and (held < WORDS or end == start):
                split.append(texts[end].split())  # bytes split at ASCII white space only
                held, end = held + len(split[-1]), end + 1
            yield _searched(ids[start:end], split)
            start = end


def _searched(ids: list, split: list[list[bytes]]) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(word, len(numbers)) for own in split for word in own), np.int64)
    sizes = np.array([len(own) for own in split])
    owner, offsets = np.repeat(np.arange(len(split)), sizes), np.cumsum(sizes) - sizes
    found: list[list[dict]] = [[] for _ in split]
    dropped: dict[int, np.ndarray] = {}
    for start, end in surviving_stretches(words, owner):
        text = int(owner[start])
        shift = start - int(offsets[text])
        for first, length, period in runs_of(words[start:end]):
            found[text].append({"start": first + shift, "length": length, "period": period})
            dropped.setdefault(text, np.zeros(sizes[text], bool))[first + shift + period : first + shift + length] = True
    for text, gone in dropped.items():
        split[text] = [split[text][k] for k in np.flatnonzero(~gone).tolist()]
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                            pa.array(found, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
                            pa.array([b" ".join(own) for own in split], pa.binary())],
                           ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` is sorted by start
    and period.  ``collapsed`` is the text, in UTF-8 and with single blanks, without the words
    that a run repeats; only its first period stays.  A null or empty text has no words, no
    runs and an empty result.  Repeated rows and ids are kept.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.encode(text, "UTF-8").alias("text"))
    return rows.mapInArrow(_find, FOUND)


def longest_run(runs: str = "runs"):
    """The run of greatest length, or of the smallest start, then period, among equals; null without runs."""
    order = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    return F.array_min(order)
