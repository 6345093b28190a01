"""Byte-level BPE: token ids of whole texts and back, by queries in each partition.

A text is split into words by the vocabulary's pattern.  The bytes of all words not met before become
rows (word, position, token) of a table, and a recursive DuckDB query joins neighbours with the
merge table and contracts each word's lowest-ranked pair, until no word has one left.
Texts are put together again by an aggregate over their tokens in order.  Nothing is shuffled.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, then runs of letters, digits or other signs with a blank before them, then white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SHORT = 64  # bytes up to which a word merges one pair at a time
ROWS = 200_000  # bytes of new words in one query
REMEMBERED = 250_000  # words met last whose ids a Python process keeps, and as many met before them
CHARACTERS = 2_000_000  # encoded at once
TOKENS = 1_000_000  # decoded at once

# Rows know their right neighbour.  A token that is merged into the one before it stays as a row without an id.
MERGE_ONE = """
WITH RECURSIVE state(word, pos, id, next_pos, next_id) USING KEY (word, pos) AS (
  SELECT word, pos, id, lead(pos) OVER w, lead(id) OVER w FROM letters WINDOW w AS (PARTITION BY word ORDER BY pos)
  UNION ALL
  (WITH least AS (
     SELECT word, min(struct_pack(merged := merged, pos := pos, gone := next_pos)) AS pair
     FROM state s JOIN merges m ON s.id = m.first AND s.next_id = m.second GROUP BY word),
   pairs AS (
     SELECT s.word, pair.merged, pair.pos AS start, pair.gone, s.next_pos AS pos_behind, s.next_id AS id_behind
     FROM least JOIN state s ON s.word = least.word AND s.pos = pair.gone)
   SELECT word, pos, CASE pos WHEN start THEN merged WHEN gone THEN NULL ELSE id END,
          CASE pos WHEN start THEN pos_behind ELSE next_pos END,
          CASE WHEN pos = start THEN id_behind WHEN next_pos = start THEN merged ELSE next_id END
   FROM state JOIN pairs USING (word) WHERE id IS NOT NULL))
SELECT word, list(id ORDER BY pos) AS ids FROM state WHERE id IS NOT NULL GROUP BY word ORDER BY word"""

# The same result for long words in fewer steps: all equal pairs of lowest rank are merged at once, every
# other one where they overlap.  If a merged token has a pair of still lower rank, that comes before the rest.
MERGE_EQUAL = """
WITH RECURSIVE state(word, pos, id) USING KEY (word, pos) AS (
  SELECT word, pos, id FROM letters
  UNION ALL
  (WITH places AS (
     SELECT *, lag(id) OVER w AS id_before, lead(id) OVER w AS next_id, lead(id, 2) OVER w AS id_behind, row_number() OVER w AS place
     FROM state WHERE id IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY pos)),
   pairs AS (
     SELECT p.*, m.doubles, min(m.merged) OVER (PARTITION BY word) AS least, m.merged IS NOT DISTINCT FROM least AS hit
     FROM places p LEFT JOIN merges m ON p.id = m.first AND p.next_id = m.second),
   stretches AS (
     SELECT *, place - row_number() OVER (PARTITION BY word, hit ORDER BY pos) AS stretch
     FROM pairs WHERE least IS NOT NULL),
   starts AS (
     SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, stretch ORDER BY pos) % 2 = 1 AS starts
     FROM stretches),
   chosen AS (
     SELECT s.*, min(CASE WHEN starts AND (doubles OR a.first IS NOT NULL OR b.first IS NOT NULL) THEN place END)
                 OVER (PARTITION BY word) AS last_place
     FROM starts s
     LEFT JOIN lower_pairs a ON a.first = id_before AND a.second = least
     LEFT JOIN lower_pairs b ON b.first = least AND b.second = id_behind),
   merged AS (SELECT word, pos, id, least, starts AND place <= coalesce(last_place, place) AS starts FROM chosen)
   SELECT word, pos, CASE WHEN starts THEN least
                          WHEN NOT lag(starts, 1, false) OVER (PARTITION BY word ORDER BY pos) THEN id END
   FROM merged))
SELECT word, list(id ORDER BY pos) AS ids FROM state WHERE id IS NOT NULL GROUP BY word ORDER BY word"""

JOIN_TOKENS = "SELECT coalesce(string_agg(letters, '' ORDER BY pos), '') FROM tokens JOIN vocabulary USING (id)"
END, END_LETTER = -1, "\u0100"  # between two texts; bytes are the letters below it


class _Vocabulary:
    """A file of ranks as DuckDB tables, and the words encoded so far."""

    def __init__(self, ranks_path: str):
        lines = (line.split() for line in Path(ranks_path).read_bytes().splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        inside = np.zeros((256, 256), bool)  # neighbouring bytes that some token holds
        merges = []
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                inside[token[k - 1], token[k]] = True
                pair = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if None not in pair:
                    merges.append((*pair, rank))
        self.inside = inside
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        lower = {(a, b) for a, b, rank in merges if rank < max(a, b)}  # pairs that merge before one of their parts would arise
        self._store("merges", first=first, second=second, merged=merged, doubles=[(rank, rank) in lower for *_, rank in merges])
        self._store("lower_pairs", **{name: pa.array(column, pa.int32()) for name, column in zip(("first", "second"), zip(*lower))})
        self._store("vocabulary", id=pa.array([END, *self.ranks.values()], pa.int32()),
                    letters=[END_LETTER, *(token.decode("latin-1") for token in self.ranks)])

    def _store(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        result = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return result

    def _merge(self, sql: str, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word."""
        sizes = np.array([len(word) for word in words])
        letters = np.frombuffer(b"".join(words), np.uint8)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self._query(sql, "letters", word=np.repeat(np.arange(len(words), dtype=np.int32), sizes),
                          pos=(np.arange(len(letters)) - start).astype(np.int32), id=self.byte_ids[letters])["ids"].combine_chunks()
        flat, ends = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy()
        return [flat[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _parts(self, word: bytes) -> list[bytes]:
        """The word, cut between bytes that no token holds side by side: no merge spans these places."""
        letters = np.frombuffer(word, np.uint8)
        cuts = np.flatnonzero(~self.inside[letters[:-1], letters[1:]]) + 1
        return [word[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)])]

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet."""
        cut, ids = {}, {}
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                self.words[word] = np.array([self.ranks[raw]], "<u4").tobytes()
            else:
                cut[word] = [raw] if len(raw) <= SHORT else self._parts(raw)
        parts = sorted(set().union(*cut.values()), key=len)
        for sql, own in ((MERGE_ONE, [p for p in parts if len(p) <= SHORT]), (MERGE_EQUAL, [p for p in parts if len(p) > SHORT])):
            for stretch in _slices([len(part) for part in own], ROWS):
                ids.update(zip(own[stretch], self._merge(sql, own[stretch])))
        self.words.update((word, b"".join(map(ids.__getitem__, own))) for word, own in cut.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.words) > REMEMBERED:
            self.words, self.older_words = {}, self.words
        split = [PATTERN.findall(text) for text in texts]
        new = set().union(*split) - self.words.keys()
        known = new & self.older_words.keys()
        self.words.update((word, self.older_words[word]) for word in known)
        self.learn(new - known)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes of each text's packed ids."""
        ids = np.frombuffer(np.array([END], "<i4").tobytes().join(texts), "<i4")
        letters = []
        for k in range(0, len(ids), TOKENS):
            own = ids[k : k + TOKENS]
            letters += self._query(JOIN_TOKENS, "tokens", pos=np.arange(len(own), dtype=np.int32), id=own)[0].to_pylist()
        return [text.encode("latin-1") for text in "".join(letters).split(END_LETTER)]


@functools.cache
def _vocabulary(ranks_path: str) -> _Vocabulary:
    return _Vocabulary(ranks_path)


def _slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Stretches of rows that hold ``most`` or so together."""
    start = held = 0
    for k, size in enumerate(sizes, 1):
        held += size
        if held >= most or k == len(sizes):
            yield slice(start, k)
            start, held = k, 0


def _encode(ranks_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for own in _slices([len(text) for text in texts], CHARACTERS):
                ids = vocabulary.encode(texts[own])
                yield pa.record_batch([batch.column(0)[own], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _decode(ranks_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_path)
        for batch in batches:
            ids = batch.column(1).to_pylist()
            for own in _slices([len(x) // 4 for x in ids], TOKENS):
                texts = pa.array(vocabulary.decode(ids[own]), pa.binary())
                yield pa.record_batch([batch.column(0)[own], batch.column(1)[own], texts], ["doc_id", "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids``: every whole text's token ids, packed as little-endian 32-bit values.

    ``ranks_path`` names a file with a token in base64 and its rank on each line.  A null or
    empty text has no tokens.  Repeated rows and ids are kept; other columns are left out.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(_encode(ranks_path), "doc_id long, ids binary")


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes of each row's ids.

    They are a text in UTF-8 if the ids are a whole text's.  Null counts as no ids; ids that the
    vocabulary lacks stand for no bytes.
    """
    rows = tokens.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("ids", F.lit(b"")).alias("ids"))
    return rows.mapInArrow(_decode(ranks_path), "doc_id long, ids binary, decoded binary")
