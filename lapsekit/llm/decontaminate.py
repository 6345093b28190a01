"""Find benchmark items in documents, a few edits apart, by exact pieces and edit distance.

With at most k edits, one of an item's k + 1 pieces occurs unchanged.  An automaton finds
all pieces of all items in one pass over a text; around each hit, Myers' bit-parallel
algorithm finds the least edit distance.  Short items must occur unchanged, as whole words
where the script has spaces between words.  Texts are compared in lower case, with runs of
white space as one blank.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE = 0.08  # edits allowed, as a share of an item's characters
LEAST_PIECE = 12  # characters; shorter pieces occur by chance
LEAST_ITEM = 25  # characters; shorter items may not be edited
LEAST_BYTES = 25  # of an item in UTF-8; less is no reason to remove a document
ITEMS = 20_000  # items searched for at once

# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters: words follow one another without spaces
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")

FOUND = "doc_id long, item_id long, edits int, begin int, end int"


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def within_word(text: str, at: int) -> bool:
    """Whether a word goes on from the character before ``at`` to the one there."""
    sides = text[max(0, at - 1) : at + 1] if at else ""
    return len(sides) == 2 and all(unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in sides)


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edits between ``item`` and any part of ``text``, and where the first such part ends."""
    n = len(item)
    full, top, places = (1 << n) - 1, 1 << (n - 1), {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    more, less, edits = full, 0, n
    best = (n, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = same | less
        down = (((same & more) + more) ^ more) | same
        up, low = less | (full & ~(down | more)), more & down
        edits += bool(up & top) - bool(low & top)
        up, low = up << 1 & full, low << 1 & full
        more, less = low | (full & ~(across | up)), up & across
        if edits < best[0]:
            best = (edits, end)
    return best


def pieces(item: str, rate: float = RATE) -> tuple[int, list[tuple[int, str]]]:
    """The error budget of an item, and its pieces with their offsets."""
    budget = max(0, min(int(rate * len(item)), len(item) // LEAST_PIECE - 1)) if len(item) >= LEAST_ITEM else 0
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return budget, [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def _search(items: list[tuple[int, str]], rate: float, keep: bool = False):
    """The matches in each document; with ``keep``, the rows of all documents without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners: dict[str, list[tuple[int, int]]] = {}
        budgets = []
        for k, (_, item) in enumerate(items):
            budget, parts = pieces(item, rate)
            budgets.append(budget)
            for start, piece in parts:
                owners.setdefault(piece, []).append((k, start))
        automaton = ahocorasick.Automaton()
        for piece, own in owners.items():
            automaton.add_word(piece, (len(piece), own))
        automaton.make_automaton()
        for batch in batches:
            rows, clean = [], np.ones(batch.num_rows, bool)
            for place, (doc_id, value) in enumerate(zip(batch.column("doc_id"), batch.column("text"))):
                text = value.as_py()
                if not text or not items:
                    continue
                plain = normalised(text)
                done: set[tuple[int, int]] = set()  # items and where they were compared
                best: dict[int, tuple[int, int, int]] = {}
                for last, (size, own) in automaton.iter(plain):
                    for k, start in own:
                        item, budget = items[k][1], budgets[k]
                        low = max(0, last + 1 - size - start - budget)
                        high = low + len(item) + 2 * budget
                        if (k, low) in done or best.get(k, (1,))[0] == 0:
                            continue
                        if len(item) < LEAST_ITEM:
                            if not within_word(plain, low) and not within_word(plain, last + 1):
                                best[k] = (0, low, last + 1)
                            continue
                        done.add((k, low))
                        edits, end = best_match(item, plain[low:high])
                        if edits <= budget and edits < best.get(k, (budget + 1,))[0]:
                            back = best_match(item[::-1], plain[max(0, low + end - len(item) - budget) : low + end][::-1])[1]
                            best[k] = (edits, low + end - back, low + end)
                clean[place] = not best
                if best and not keep:
                    words = [m.span() for m in re.finditer(r"\S+", text)]
                    for k, (edits, begin, end) in best.items():
                        first, last = plain.count(" ", 0, begin), plain.count(" ", 0, end - 1)
                        rows.append((doc_id.as_py(), items[k][0], edits, words[first][0], words[last][1]))
            if keep:
                yield batch.filter(pa.array(clean))
                continue
            names = [x.split()[0] for x in FOUND.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return run


def _blocks(benchmark: DataFrame, at_once: int, least_bytes: int = 1) -> Iterator[list[tuple[int, str]]]:
    """The items to search for, in shares of bounded size; one empty share if there are none."""
    items = benchmark.where(F.octet_length("text") >= least_bytes).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, math.ceil(items.count() / at_once))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [(r.item_id, plain) for r in sorted(own, key=str) if len((plain := normalised(r.text)).encode()) >= least_bytes]


def without_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = RATE, at_once: int = ITEMS, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The rows that hold no benchmark item; each is judged by its own text, whatever its id.

    Items of fewer than ``least_bytes`` bytes don't count, as common phrases are that short.  Bytes
    measure what an item says better than characters: a Chinese character is about half a word.
    """
    for own in _blocks(benchmark, at_once, least_bytes):
        docs = docs.mapInArrow(_search(own, rate, keep=True), docs.schema)
    return docs


def find_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = RATE, at_once: int = ITEMS) -> DataFrame:
    """``doc_id, item_id, edits, begin, end``: the best match of each item in each document that holds it.

    ``begin`` and ``end`` are character offsets of the words that hold the match.  Null and
    empty texts hold nothing; items that are null or blank are left out.
    Items with equal texts are all reported.  A repeated document is reported as often as it
    occurs.  A large benchmark is searched for in several passes, each with a bounded share of its items.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for own in _blocks(benchmark, at_once):
        hits = docs.mapInArrow(_search(own, rate), FOUND)
        found = hits if found is None else found.unionByName(hits)
    return found
