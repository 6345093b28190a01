"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least the
threshold.  The join works on distinct sets, so copies cost one row:

1. Tasks sort the shingles of many documents at once and ask, by range of hash values,
   which of them occur elsewhere.  They first ask for about a third of each set only: those
   with the least hashes, of which two similar sets share several.  Most sets share too few and are out.
2. For what is left they ask for all shingles.  Those that only one set holds can't be
   shared, and a set that shares too few is out.
3. Under any one order of all shingles, two similar sets share one of their first few (the
   prefix).  Unshared shingles come first and frequent ones last, so that passages which many
   documents quote seldom count.  With a longer prefix they share several, so sets that have
   only a short passage in common stay apart.  Sets that share enough form families.
4. Within a family, two sets are candidates only if their prefixes meet under each of
   several orders.  What is left is verified by counting the common shingles.  Large
   families are dealt out in pairs of blocks.
5. Verified links give the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.components import connected_components
from lapsekit.llm.shingles import mix, shingle_sets
from lapsekit.session import cut_lineage

PERCENT = 75  # least similarity in per cent
ORDERS = 3  # orders under which the prefixes must meet
SPARE = 10  # a set is first asked for a tenth more of its shingles than one common shingle needs
PART = 2_000_000  # shingles sorted by one task at a time
WORDS = 1 << 20  # of 64 bits, which tell likely sets from others, at most
FREQUENT = 1_000_000  # shingles that are told apart by their frequency, at most
CROWD = 30  # sets with a common shingle in their prefixes that are compared in pairs; more form a family as they are
BLOCK = 1_000  # sets of a family compared by one task at a time

_U = np.uint64
_SHIFT = _U(16)  # shingles travel as 48 bits: 4 and 2 bytes
_PACKED = "part long, owners binary, sizes binary, owner binary, low binary, high binary"


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=_U) + _U(len(shingles))], _U)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids = [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                              ["doc_id", "n_shingles", "set_id"])


def _packed(part: int, owners: np.ndarray, sizes: np.ndarray, owner: np.ndarray, shingles: np.ndarray) -> dict:
    """One row for many (set, shingle) pairs; owner holds positions in owners."""
    used, owner = np.unique(owner, return_inverse=True)
    return {"part": part, "owners": owners[used].tobytes(), "sizes": sizes[used].astype("<u4").tobytes(),
            "owner": owner.astype("<u2" if len(used) <= 65_536 else "<u4").tobytes(),
            "low": shingles.astype("<u4").tobytes(), "high": (shingles >> _U(32)).astype("<u2").tobytes()}


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set ids, set sizes and shingles of all pairs in the rows."""
    ids, sizes, shingles = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, _U)]
    for row in rows.itertuples(index=False):
        low = np.frombuffer(row.low, "<u4")
        owner = np.frombuffer(row.owner, "<u2" if len(row.owner) == 2 * len(low) else "<u4")
        ids.append(np.frombuffer(row.owners, np.int64)[owner])
        sizes.append(np.frombuffer(row.sizes, "<u4").astype(np.int64)[owner])
        shingles.append(low.astype(_U) | np.frombuffer(row.high, "<u2").astype(_U) << _U(32))
    return np.concatenate(ids), np.concatenate(sizes), np.concatenate(shingles)


def _by_set(ids: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, parts: int) -> Iterator[dict]:
    """Pack shared shingles for the tasks that gather sets; their parts are numbered from -1 down."""
    to = (ids.view(_U) % _U(parts)).astype(np.int64)
    for part in np.unique(to):
        own = to == part
        owners, first, owner = np.unique(ids[own], return_index=True, return_inverse=True)
        yield _packed(-1 - int(part), owners, sizes[own][first], owner, shingles[own])


def _least(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The least shingles of a sorted set, renamed so that they spread over all values."""
    size = len(shingles)
    return np.sort(mix(shingles[: _prefix_length(size, size, percent) + size // SPARE]))


def _least_common(size: int, percent: int) -> int:
    """How many of its least shingles a set shares with any similar one, which may be smaller."""
    return 1 + -(-percent * size // 100) // SPARE


class Likely:
    """A set of ids in few bits: it holds all ids that it was made of, and may seem to hold others."""

    def __init__(self, ids: DataFrame, count: int):
        size = min(WORDS, 1 << (count // 4).bit_length())  # 16 bits an id or more, below the limit
        found = ids.groupBy(F.expr(f"pmod(shiftright(set_id, 6), {size})").alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(pmod(set_id, 64) AS int)))").alias("bits")).toPandas()
        self.words = np.zeros(size, np.int64)
        self.words[found.word.to_numpy(np.int64)] = found.bits.to_numpy(np.int64)

    def __contains__(self, set_id: int) -> bool:
        return bool(int(self.words[(set_id >> 6) % len(self.words)]) >> (set_id & 63) & 1)


def _ask(parts: int, percent: int, likely: Broadcast | None = None):
    """Deal out shingles by range of values; those seen twice here are known to be shared.

    Without ``likely``, only the least shingles of each set are dealt out, else all of the likely sets.
    """

    def flush(sets: dict[int, tuple[int, np.ndarray]]) -> pd.DataFrame:
        ids, sizes = np.fromiter(sets, np.int64, len(sets)), np.array([size for size, _ in sets.values()])
        shingles = np.concatenate([x for _, x in sets.values()]) >> _SHIFT
        owner = np.repeat(np.arange(len(ids)), [len(x) for _, x in sets.values()])
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        same = shingles[1:] == shingles[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        rows = list(_by_set(ids[owner[shared]], sizes[owner[shared]], shingles[shared], parts))
        # one set speaks for all that hold a shared shingle; two entries say that it is shared
        again = np.insert(same, 0, False)
        speaks = ~again | ~np.insert(again[:-1], 0, False)
        shingles, owner = shingles[speaks], owner[speaks]
        cut = np.searchsorted(shingles, [(part << 48) // parts for part in range(parts + 1)])
        rows += [_packed(part, ids, sizes, owner[a:b], shingles[a:b]) for part, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
        return pd.DataFrame(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = {}, 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                if len(shingles) and (key := _set_id(shingles)) not in sets and (likely is None or key in likely.value):
                    sets[key] = len(shingles), shingles if likely else _least(shingles, percent)
                    held += len(sets[key][1])
                    if held >= PART:
                        yield pa.RecordBatch.from_pandas(flush(sets), preserve_index=False)
                        sets, held = {}, 0
        if sets:
            yield pa.RecordBatch.from_pandas(flush(sets), preserve_index=False)

    return run


def _answer(parts: int):
    """Keep the shingles that several sets hold."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return rows
        ids, sizes, shingles = _unpacked(rows)
        order = np.argsort(shingles)
        same = np.diff(shingles[order]) == 0
        order = order[np.append(same, False) | np.insert(same, 0, False)]
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        order = np.lexsort((ids, shingles))
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        new = np.insert((np.diff(ids) != 0) | (np.diff(shingles) != 0), 0, True)[: len(ids)]
        ids, sizes, shingles = ids[new], sizes[new], shingles[new]
        same = np.diff(shingles) == 0
        shared = (np.append(same, False) | np.insert(same, 0, False))[: len(ids)]
        return pd.DataFrame(list(_by_set(ids[shared], sizes[shared], shingles[shared], parts)), columns=list(rows.columns))

    return run


class Orders:
    """Several orders of all shingles: by magnitude of their frequency, then by a hash of their own."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        order = np.argsort(frequent)
        self.frequent, self.magnitude = frequent[order], np.log2(counts[order]).astype(np.uint8)

    def rank(self, shingles: np.ndarray, k: int) -> np.ndarray:
        rank = mix(shingles ^ mix(np.array([k + 1], _U))) >> _U(6)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
            rank |= np.where(self.frequent[at] == shingles, self.magnitude[at], 0).astype(_U) << _U(58)
        return rank


def _by_range(parts: int):
    """Deal out the shingles of sets by range of values, many in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), _U) for x in batch.column(0)] or [np.empty(0, _U)]))
            cut = np.searchsorted(shingles, [(part << 48) // parts for part in range(parts + 1)])
            rows = [(part, shingles[a:b].tobytes()) for part, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["part", "shingles"])

    return run


def _often(least: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        shingles, counts = np.unique(np.concatenate([np.frombuffer(x, _U) for x in rows.shingles]), return_counts=True)
        often = counts >= least
        return pd.DataFrame({"shingle": shingles[often].view(np.int64), "n": counts[often]})

    return run


def _orders(sets: DataFrame, part: int) -> Orders:
    """Count all shingles of the sets; no more than FREQUENT can reach the least count."""
    total = sets.agg(F.sum(F.octet_length("shingles") / 8)).first()[0] or 0
    parts = max(1, math.ceil(total / part))
    found = sets.select("shingles").mapInArrow(_by_range(parts), "part long, shingles binary").groupBy("part").applyInPandas(
        _often(max(4, math.ceil(total / FREQUENT))), "shingle long, n long").toPandas()
    return Orders(found.shingle.to_numpy(np.int64).view(_U), found.n.to_numpy(np.int64))


def _prefixes(orders: Broadcast, percent: int):
    """The first shingles of each set, and how many of them it shares with any similar one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, least, out = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for set_id, size, shingles in zip(*map(pa.Array.to_pylist, batch.columns)):
                own = np.frombuffer(shingles, _U)
                common = _least_common(size, percent)
                length = _prefix_length(size, len(own), percent) + common - 1
                out.append(own[np.argsort(orders.value.rank(own, 0))[:length]].view(np.int64))
                ids.append(np.full(len(out[-1]), set_id))
                least.append(np.full(len(out[-1]), common))
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in (ids, out, least)], ["set_id", "shingle", "common"])

    return run


def _meetings(prefixes: DataFrame) -> DataFrame:
    """``a, b``: sets whose prefixes share enough shingles, and crowds with a common one, linked with their least set."""
    same = Window.partitionBy("shingle")
    before = F.collect_list(F.struct("set_id", "common")).over(same.orderBy("set_id").rowsBetween(-CROWD, -1))
    crowd = F.array(F.struct(F.min("set_id").over(same).alias("set_id"), F.lit(0).cast("long").alias("common")))
    met = prefixes.select("set_id", "common", F.when(F.count("*").over(same) > CROWD, crowd).otherwise(before).alias("others"))
    pairs = met.select("set_id", "common", F.explode("others").alias("other")).groupBy(F.col("set_id").alias("a"), F.col("other.set_id").alias("b")).agg(
        F.count("*").alias("n"), F.min(F.least("common", "other.common")).alias("common"))
    return pairs.where("n >= common").select("a", "b")


def _prefix_length(size: int, shared: int, percent: int) -> int:
    """How many shared shingles belong to the prefix; the unshared ones come first."""
    return size - -(-percent * size // 100) + 1 - (size - shared)


def _gather(percent: int):
    """The sets that share enough shingles to be similar to any other set."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, shingles = _unpacked(rows)
        order = np.argsort(ids, kind="stable")
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        cut = np.flatnonzero(np.insert(np.diff(ids) != 0, 0, True)[: len(ids)])
        found = []
        for a, b in zip(cut, np.append(cut[1:], len(ids))):
            own = np.unique(shingles[a:b])
            if _prefix_length(int(sizes[a]), len(own), percent) > 0:
                found.append((int(ids[a]), int(sizes[a]), own.tobytes()))
        return pd.DataFrame(found, columns=["set_id", "size", "shingles"])

    return run


def _count(percent: int):
    """The sets that share enough of their least shingles to be similar to any other set."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, shingles = _unpacked(rows)
        order = np.lexsort((shingles, ids))
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        new = np.insert((np.diff(ids) != 0) | (np.diff(shingles) != 0), 0, True)[: len(ids)]
        ids, first, shared = np.unique(ids[new], return_index=True, return_counts=True)
        found = pd.DataFrame({"set_id": ids, "size": sizes[new][first]})
        return found[shared >= _least_common(found["size"].to_numpy(), percent)]

    return run


def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])


def _similar(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], side: np.ndarray, orders: Orders, percent: int) -> list[tuple[int, int]]:
    """Links that span the components of one family, or those between two of its blocks."""
    codes, starts = _flat(sets)
    values, codes = np.unique(codes, return_inverse=True)
    flag = np.zeros(len(values), bool)
    own = np.split(codes, starts[1:])
    prefixes = []
    for k in range(ORDERS):
        rank = orders.rank(values, k)
        prefixes.append([c[np.argsort(rank[c])[: _prefix_length(int(n), len(c), percent)]] for c, n in zip(own, sizes)])
    flat = [_flat(p) for p in prefixes]
    label, links = np.arange(len(ids)), []
    across = side.min() != side.max()

    for x in range(len(ids)):
        open_ = label != label[x]
        open_ &= (side > side[x]) if across else (np.arange(len(ids)) > x)
        for prefix, (every, at) in zip(prefixes, flat):
            if open_.any():
                flag[prefix[x]] = True
                open_ &= np.logical_or.reduceat(flag[every], at)
                flag[prefix[x]] = False
        flag[own[x]] = True
        for y in np.flatnonzero(open_):
            if label[y] != label[x]:
                both = np.count_nonzero(flag[own[y]])
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    label[label == label[y]] = label[x]
                    links.append((int(ids[x]), int(ids[y])))
        flag[own[x]] = False
    return links


def _verify(orders: Broadcast, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, own in rows.groupby("family", sort=False):
            sets = [np.frombuffer(x, _U) for x in own.shingles]
            links += _similar(own.set_id.to_numpy(), own["size"].to_numpy(), sets, own.side.to_numpy(), orders.value, percent)
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def similar_sets(texts: DataFrame, n_shingles: int, percent: int = PERCENT, part: int = PART, block: int = BLOCK) -> DataFrame:
    """``a, b``: links between set ids that span all components; n_shingles sizes the work."""
    context = texts.sparkSession.sparkContext
    parts = max(1, math.ceil(n_shingles * ((100 - percent) / 100 + 1 / SPARE) / part))
    asked = texts.mapInArrow(_ask(parts, percent), _PACKED)
    likely = cut_lineage(asked.groupBy("part").applyInPandas(_answer(parts), _PACKED).groupBy("part").applyInPandas(
        _count(percent), "set_id long, size long"))
    count, n_shingles = likely.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = max(1, math.ceil(n_shingles / part))
    asked = texts.mapInArrow(_ask(parts, percent, context.broadcast(Likely(likely, count))), _PACKED)
    shared = asked.groupBy("part").applyInPandas(_answer(parts), _PACKED)
    sets = cut_lineage(shared.groupBy("part").applyInPandas(
        _gather(percent), "set_id long, size long, shingles binary"))
    orders = context.broadcast(_orders(sets, part))
    met = sets.select("set_id", "size", "shingles").mapInArrow(_prefixes(orders, percent), "set_id long, shingle long, common long")
    families = connected_components(_meetings(met))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    counts = families.groupBy("component").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    placed = families.join(counts, "component").select(
        F.col("node").alias("set_id"), F.col("component").alias("family"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("side"))
    bins = max(1, math.ceil(sets.count() / block))
    # a family of one block shares its task with others; larger ones have a task for each pair of blocks
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = sets.select("set_id", "size", "shingles").join(placed, "set_id").select("*", other).select(
        "set_id", "size", "shingles", "family", "side",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.col("family")).alias("task"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least("side", "other")).alias("i"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("side", "other")).alias("j"))
    return dealt.groupBy("task", "i", "j").applyInPandas(_verify(orders, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    The component is the smallest id that can be reached by links, the document's own
    included.  Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat an id are kept as they are, and rows with a null id join a component
    without naming it.  Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = cut_lineage(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long"))
    links = similar_sets(docs.select("text"), rows.agg(F.sum("n_shingles")).first()[0] or 0, percent)
    groups = connected_components(links)
    sets = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    sets = sets.join(groups, sets.set_id == groups.node, "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component"))
    # only sets with links need to look beyond their own copies
    named = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    sets = sets.join(named, "component").select("set_id", "component_id")
    return rows.join(sets, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
