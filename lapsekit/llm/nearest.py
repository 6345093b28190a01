"""Nearest neighbours from balanced posting lists.

A bounded sample is split again and again until the parts are small; their means are the
lists' centres.  Every vector goes to the list of its nearest centre, and to those that
are hardly farther.  Centres are found through a graph of their neighbours, held in memory.
A query reads the nearest share of all lists: where vectors lie in all directions alike,
its neighbours are spread over that much of the table, however large it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000  # vectors that the centres are fitted on, at most about
LIST = 128  # vectors in a list, as far as the sample allows
LEAST_SAMPLED = 8  # sampled vectors behind a centre
COPIES = 4  # lists that a vector may be in
COPY_RATIO = 1.15  # of its distance to the nearest centre
READ = 48  # lists that a query reads at least, if there are as many
READ_SHARE = 1 / 6  # of all lists that a query reads, where that is more
TASK = 4_000  # vectors compared by one task at a time
ASKED = 32  # queries compared with them at once
LINKS = 12  # neighbours of a centre in the graph
BEAM = 64  # centres kept during a search


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of rows, up to rounding."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * (x @ y.T) + (y**2).sum(1)[None], 0)


def _halves(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Two parts of equal size: which rows are nearer to the second of two means."""
    centres = x[rng.choice(len(x), 2, replace=False)]
    for _ in range(8):
        lean = x @ (centres[1] - centres[0])
        second = np.zeros(len(x), bool)
        second[np.argsort(lean, kind="stable")[len(x) // 2 :]] = True
        centres = np.array([x[~second].mean(0), x[second].mean(0)])
    return second


@dataclass
class Centres:
    points: np.ndarray
    near: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, most: int, seed: int = 0) -> Centres:
        rng, parts, done = np.random.default_rng(seed), [sample], []
        while parts:
            part = parts.pop()
            if len(part) <= most:
                done.append(part.mean(0))
            else:
                second = _halves(part, rng)
                parts += [part[~second], part[second]]
        points = np.array(done, np.float32)
        links = min(LINKS, len(points) - 1)
        near = np.empty((len(points), links + 2), int)
        for a in range(0, len(points), 1_000):
            near[a : a + 1_000, :links] = np.argsort(_distances(points[a : a + 1_000], points), axis=1)[:, 1 : links + 1]
        # two far links for each centre keep the graph in one piece
        near[:, links] = (np.arange(len(points)) + 1) % len(points)
        near[:, links + 1] = rng.permutation(len(points))
        return cls(points, near, rng.choice(len(points), min(BEAM, len(points)), replace=False))

    def search(self, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found for each row, nearest first, and their squared distances."""
        if k > BEAM:  # the graph would lead to most centres anyway
            far = _distances(x, self.points)
            found = np.argsort(far, axis=1, kind="stable")[:, :k]
            return found, np.take_along_axis(far, found, axis=1)
        size = max(k, min(BEAM, len(self.points)))
        own = np.arange(len(x))[:, None]
        found = np.broadcast_to(self.entries[:size], (len(x), min(size, len(self.entries)))).copy()
        far = _distances(x, self.points[self.entries[:size]])
        seen = np.zeros((len(x), len(self.points)), bool)
        seen[own, found] = True
        opened = np.zeros_like(seen)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :size]
            found, far = found[own, order], far[own, order]
            wait = ~opened[own, found]
            wait &= np.cumsum(wait, axis=1) <= 8  # the nearest that aren't opened yet
            if not wait.any():
                return found[:, :k], far[:, :k]
            row, place = np.nonzero(wait)
            opened[row, found[row, place]] = True
            fresh = np.zeros_like(seen)
            fresh[np.repeat(row, self.near.shape[1]), self.near[found[row, place]].ravel()] = True
            fresh &= ~seen
            seen |= fresh
            row, point = np.nonzero(fresh)
            counts = np.bincount(row, minlength=len(x))
            column = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            more = np.full((len(x), counts.max(initial=0)), np.inf, np.float32)
            points = np.zeros(more.shape, int)
            more[row, column] = ((x[row] - self.points[point]) ** 2).sum(1)
            points[row, column] = point
            found, far = np.hstack([found, points]), np.hstack([far, more])


def _lists(centres: Centres, most: int, ratio: float | None = None):
    """Send vectors to their nearest lists; with a ratio, only to those hardly farther than the first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 1_000):
                own = batch.iloc[a : a + 1_000]
                found, far = centres.search(np.vstack(own.embedding.to_numpy()).astype(np.float32), min(most, len(centres.points)))
                chosen = np.isfinite(far)
                if ratio is not None:
                    chosen &= far <= ratio**2 * far[:, :1]
                row, place = np.nonzero(chosen)
                out = own.iloc[row].copy()
                out["list"] = found[row, place]
                yield out

    return run


def _compare(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            points, ids = np.vstack(rows.embedding.to_numpy()).astype(float), rows.vec_id.to_numpy()
            asked, names = np.vstack(queries.embedding.to_numpy()).astype(float), queries.vec_id.to_numpy()
            last, slack = min(k, len(points) - 1), 1e-9 * (points**2).sum(1).max()
            for a in range(0, len(asked), ASKED):
                x, own = asked[a : a + ASKED], names[a : a + ASKED]
                far = _distances(x, points)
                # the query itself may be among the k + 1 nearest; slack keeps all ties for the exact scores
                least = np.partition(far, last, axis=1)[:, last, None]
                row, place = np.nonzero(far <= least + slack + 1e-9 * (x**2).sum(1)[:, None])
                row, place = row[other := ids[place] != own[row]], place[other]
                scores = np.sqrt(((points[place] - x[row]) ** 2).sum(1))
                order = np.lexsort((ids[place], scores, row))
                row, place, scores = row[order], place[order], scores[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                out.append(pd.DataFrame({"query_id": own[row[best]], "vec_id": ids[place[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def usable(embedding: Column) -> Column:
    """Neither null, empty or zero, nor with components that are null or not finite."""
    odd = F.exists(embedding, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(embedding) > 0) & ~odd & F.exists(embedding, lambda v: v != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest vectors found for each query, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which of them are queries.
    Scores are exact; ties go to the smaller id.  Vectors that aren't usable, and those of
    another length than most, take no part.  Repeated rows count once.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    size, count = sizes
    vectors = vectors.where(F.size("embedding") == size)
    place = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    taken = vectors.where(place < sample / count).orderBy("vec_id").select("embedding").toPandas()
    taken = taken if len(taken) else vectors.limit(1).select("embedding").toPandas()
    points = np.vstack(taken.embedding.to_numpy()).astype(np.float32)
    centres = Centres.fit(points, max(LEAST_SAMPLED, LIST * len(points) // count))
    kinds = "vec_id long, embedding array<float>, list int"
    stored = vectors.mapInPandas(_lists(centres, COPIES, COPY_RATIO), kinds)
    read = max(READ, math.ceil(READ_SHARE * len(centres.points)))
    asked = vectors.where(is_query).mapInPandas(_lists(centres, read), kinds)
    # long lists, such as those of repeated vectors, are compared part by part
    parts = stored.groupBy("list").agg(F.ceil(F.count("*") / TASK).cast("int").alias("parts"))
    stored = stored.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    asked = asked.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = asked.groupBy("list", "part").cogroup(stored.groupBy("list", "part")).applyInPandas(
        _compare(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
