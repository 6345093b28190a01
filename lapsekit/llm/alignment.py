"""Align the tokens of two tokenizers over the same bytes.

Each text's token ends under tokenizer A and under tokenizer B are two sorted lists.  Merging
them gives all overlaps: one between every two neighbouring ends.  The merge path is cut at
equal distances; a binary search along the diagonal tells how many ends of each list lie before
a cut, so pieces hold equal work and are merged independently, however long a text is.  Groups of
tokens close where both lists end; a group that spans a cut is put together afterwards.

How often two ids overlap is counted over all texts.  Texts are read once and never shuffled:
each one's pairs of ids are stored and counted from there.  The counts of frequent pairs, whose
number is bounded, go to all tasks; those of rarer pairs are looked up by a join.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.byte_bpe import PATTERN
from lapsekit.llm.tokens import _LETTERS
from lapsekit.session import work_path

PIECE = 1 << 16  # ends merged at once
CHARACTERS = 2_000_000  # of the texts aligned at once
FREQUENT = 1 << 18  # pairs whose counts go to all tasks, at most
BLANK = "▁"  # stands for a blank in sentence pieces


class _Tokenizers:
    """Both tokenizers, with the sizes of their tokens in bytes."""

    def __init__(self, path_a: str, path_b: str):
        vocabulary = json.loads(Path(path_a).read_text())["model"]["vocab"]
        letters = {letter: byte for byte, letter in _LETTERS.items()}
        special = {x["content"] for x in json.loads(Path(path_a).read_text())["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): k for token, k in vocabulary.items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(BLANK, " ").encode() for k, p in enumerate(pieces)]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes_b = np.array([len(piece) for piece in self.bytes_b], np.int64)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a blank and each text under A and B; none if B's bytes differ from these.  A keeps all bytes."""
        none = np.zeros(0, np.int32)
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            text = " " + text
            if b and b"".join(map(self.bytes_b.__getitem__, b)) == text.encode():
                yield self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int32), np.array(b, np.int32)
            else:
                yield none, none


@functools.cache
def _tokenizers(path_a: str, path_b: str) -> _Tokenizers:
    return _Tokenizers(path_a, path_b)


def split_point(a: np.ndarray, b: np.ndarray, diagonal: int) -> tuple[int, int]:
    """How many items of each sorted list are among the first ``diagonal`` of both; equal ones stay together."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    i, j = low, diagonal - low
    if i and j < len(b) and a[i - 1] == b[j]:
        j += 1
    return i, j


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, piece: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Indices (a, b) of tokens that overlap, and whether both end there, piece by piece.

    Both lists hold increasing ends of tokens over the same bytes and have the same last end.
    """
    i = j = 0
    for diagonal in [*range(piece, len(ends_a) + len(ends_b), piece), len(ends_a) + len(ends_b)]:
        next_i, next_j = split_point(ends_a, ends_b, diagonal)
        own_a, own_b = ends_a[i:next_i], ends_b[j:next_j]
        ends = np.sort(np.concatenate([own_a, own_b]), kind="stable")
        last = np.append(ends[1:] != ends[:-1], True)[: len(ends)]
        both = ~np.append(True, last[:-1])[last] if len(ends) else last
        ends = ends[last]
        yield np.searchsorted(own_a, ends) + i, np.searchsorted(own_b, ends) + j, both
        i, j = next_i, next_j


class Aligned:
    """The tokens of some texts, their overlaps and the groups between common ends."""

    def __init__(self, tokenizers: _Tokenizers, texts: list[str]):
        ids = list(zip(*tokenizers.encode(texts)))
        self.a, self.b = (np.concatenate(own) for own in ids)
        self.n_a, self.n_b = (np.array([len(x) for x in own], np.int64) for own in ids)
        found = list(overlaps(np.cumsum(tokenizers.sizes_a[self.a]), np.cumsum(tokenizers.sizes_b[self.b])))
        self.link_a, self.link_b, self.closes = (np.concatenate([piece[k] for piece in found]) for k in range(3))
        self.text = np.repeat(np.arange(len(texts)), self.n_a)[self.link_a]

    def pairs(self) -> pa.ListArray:
        """Each text's different pairs of ids, as one number with B's first, and how often they overlap."""
        keys, inverse = np.unique(self.b[self.link_b].astype(np.int64) << 32 | self.a[self.link_a], return_inverse=True)
        found, times = np.unique(self.text * len(keys) + inverse, return_counts=True)
        text, key = np.divmod(found, max(1, len(keys)))
        starts = np.searchsorted(text, np.arange(len(self.n_a) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays([pa.array(keys[key]), pa.array(times)], ["pair", "times"]))

    def groups(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = self.link_a[self.closes], self.link_b[self.closes]
        ends_a, ends_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        ends_a[last_a] = ends_b[last_b] = True
        group_a, group_b = (np.cumsum(ends) - ends for ends in (ends_a, ends_b))
        # a group's tokens of A stand before those of B
        before_b = np.concatenate([[0], last_b + 1])[group_a]
        place_a, place_b = np.arange(len(self.a)) + before_b, np.arange(len(self.b)) + (last_a + 1)[group_b]
        cells = np.zeros((len(self.a) + len(self.b), 11), np.uint8)
        for place, ids, ends, sign in ((place_a, self.a, ends_a, b"|"), (place_b, self.b, ends_b, b";")):
            digits = np.char.mod("%d", np.arange(int(ids.max()) + 1)).astype("S10") if len(ids) else np.zeros(0, "S10")
            cells[place, :10] = digits[ids].view(np.uint8).reshape(-1, 10)
            cells[place, 10] = np.where(ends, sign[0], ord(","))
        sizes = np.count_nonzero(cells, axis=1)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])].tolist()
        signs = cells[cells != 0].tobytes()
        return [signs[start : max(start, end - 1)] for start, end in zip(ends, ends[1:])]


ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<struct<pair: bigint, times: bigint>>")


def _align(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, row = _tokenizers(path_a, path_b), TaskContext.get().partitionId() << 33

        def aligned(ids: list, texts: list[str]) -> pa.RecordBatch:
            own, n = Aligned(tokenizers, texts), len(texts)
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in own.groups()]
            columns = [np.arange(row, row + n), pa.array(ids, pa.int64()), own.n_a, own.n_b,
                       np.bincount(own.text[own.closes], minlength=n), np.bincount(own.text, minlength=n), pa.array(digests), own.pairs()]
            return pa.record_batch(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

        for batch in batches:
            ids, texts, start, held = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0, 0
            for k, text in enumerate(texts, 1):
                held += len(text)
                if held >= CHARACTERS or k == len(texts):
                    yield aligned(ids[start:k], texts[start:k])
                    row, start, held = row + k - start, k, 0

    return run


def align_tokens(docs: DataFrame, path_a: str, path_b: str, frequent: int = FREQUENT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of A and B lie over each other in every document, and how usual their pairs are.

    ``path_a`` names a byte-level ``.json`` file of tokenizers whose ids follow the order of its merges, ``path_b`` a ``.model`` file of
    sentencepiece.  Both get a blank before the text.  A text that is null or empty, or whose
    bytes one of them doesn't keep, has no tokens: its numbers are 0 and its digest is ''.
    ``n_best`` counts overlaps of pairs that are the most frequent for their id of B, ties
    included, and ``count_sum`` adds up all overlaps' counts.  Repeated rows and ids are kept.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "token-pairs")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    rows.mapInArrow(_align(path_a, path_b), ALIGNED).write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")
    own = aligned.select("row", F.inline("pairs"))
    own.groupBy("pair").agg(F.sum("times").alias("links")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts").withColumn("b", F.shiftright("pair", 32))
    most = F.broadcast(counts.groupBy("b").agg(F.max("links").alias("most")))  # one row for each id of B
    counts = counts.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))
    # no more than ``frequent`` pairs can reach this share of all overlaps
    least = (counts.agg(F.sum("links")).first()[0] or 0) // frequent + 1
    usual, rare = F.broadcast(counts.where(F.col("links") >= least)), counts.where(F.col("links") < least)
    known = own.join(usual, "pair").unionByName(own.join(usual, "pair", "left_anti").join(rare.hint("shuffle_merge"), "pair"))
    sums = known.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.drop("pairs").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
