"""Pack documents into training sequences of several lengths.

Each document goes to the shortest context size (tier) that holds it, after the full
windows of long documents are cut off.  Tiers are packed from the longest down: a window
starts with one document, its gap is filled with the largest documents of shorter tiers
that fit, and the last of them is cut to end exactly with the window.  Sequences of a
tier are dealt to steps so that the steps' attention costs are alike.

Each task packs the documents it reads, some millions of tokens at a time, so nothing is
shuffled and no task holds more than one such batch.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tokens import encoder

TIERS = (4096, 2048, 1024, 512, 256)  # powers of two, so that full sequences need no padding
END = 2  # id that closes each document
BATCH = 4_000_000  # tokens packed at once
STEP = 1 << 16  # tokens of one training step

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "capacity long, step_id long")


def _windows(lengths: list[int], tiers: tuple[int, ...]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """(capacity, pieces) of each sequence; a piece is (document, start, length)."""
    longest, pool = tiers[0], []
    for doc, n in enumerate(lengths):
        full = n - n % longest
        for start in range(0, full, longest):
            yield longest, [(doc, start, longest)]
        if n > full:
            pool.append((n - full, doc, full))
    pool.sort()
    while pool:
        length, doc, start = pool.pop()
        capacity = min(t for t in tiers if t >= length)
        pieces, gap = [(doc, start, length)], capacity - length
        while gap and pool:
            fits = bisect_right(pool, (gap, len(lengths), 0)) - 1
            length, doc, start = pool.pop(max(fits, 0))
            pieces.append((doc, start, min(length, gap)))
            if length > gap:
                insort(pool, (length - gap, doc, start + gap))
            gap -= min(length, gap)
        if not gap:
            yield capacity, pieces
            continue
        # the last documents of a batch fill shorter windows as far as they go
        for tier in (*tiers, 0):
            while pieces and sum(p[2] for p in pieces) >= max(tier, 1):
                own, room = [], tier or longest
                while pieces and room:
                    doc, start, length = pieces.pop(0)
                    own.append((doc, start, min(length, room)))
                    if length > room:
                        pieces.insert(0, (doc, start + room, length - room))
                    room -= own[-1][2]
                yield tier or longest, own


def _steps(sequences: list[tuple[int, list]], step_tokens: int) -> list[int]:
    """A step for each sequence: equal lengths in a step, and costs dealt there and back."""
    steps, used = [0] * len(sequences), 0
    by_size: dict[int, list[int]] = {}
    for k, (capacity, _) in enumerate(sequences):
        by_size.setdefault(capacity, []).append(k)
    for capacity, own in by_size.items():
        own.sort(key=lambda k: -sum(p[2] ** 2 for p in sequences[k][1]))
        n = -(-len(own) * capacity // step_tokens)
        for i, k in enumerate(own):
            lap, place = divmod(i, n)
            steps[k] = used + (n - 1 - place if lap % 2 else place)
        used += n
    return steps


def _pack(tokenizer_path: str, end: int, tiers: tuple[int, ...], batch_tokens: int, step_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = encoder(tokenizer_path), np.array([end], "<u4").tobytes()
        next_sequence = next_step = TaskContext.get().partitionId() << 33
        docs, texts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence, next_step
            sequences = list(_windows([len(x) // 4 for x in texts], tiers))
            steps, rows = _steps(sequences, step_tokens), []
            for k, (capacity, pieces) in enumerate(sequences):
                offset = 0
                for doc, start, length in pieces:
                    ids = memoryview(texts[doc])[4 * start : 4 * (start + length)]
                    rows.append((docs[doc], start, length, zlib.crc32(ids), len(texts[doc]) // 4,
                                 next_sequence + k, offset, capacity, next_step + steps[k]))
                    offset += length
            next_sequence, next_step = next_sequence + len(sequences), next_step + max(steps) + 1
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc_id)
                texts.append(encode(text.as_py() or "") + closing)
                held += len(texts[-1]) // 4
                if held >= batch_tokens:
                    yield packed()
                    docs, texts, held = [], [], 0
        if docs:
            yield packed()

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end: int = END, tiers: tuple[int, ...] = TIERS,
                   batch_tokens: int = BATCH, step_tokens: int = STEP,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    Every token of every document, its end id included, lies in exactly one piece.  A
    sequence is as long as its ``capacity``; only the last few of a batch are shorter and
    need padding.  A null or empty text is its end id alone.  Repeated rows and ids are
    packed as often as they occur.  ``sequence_id`` and ``step_id`` are unique, not dense.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_pack(tokenizer_path, end, tiers, batch_tokens, step_tokens), PIECES)
