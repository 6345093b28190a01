"""Boosted trees for many training sets and learners in the same passes over the data.

Rows are cut into bins once and stay in memory as blocks, one set of rows after another.  Sets of up to
ROWS_ALONE rows have a partition each, and every model of such a set grows in a task of its own.  Larger sets
are spread: each Spark job then adds one level to the current tree of every model, as tasks sum gradients
per node and bin and pick the best splits, and only these reach the driver.  Only the first and the latest
state of the blocks stay in memory, whatever the number of trees.
"""

from __future__ import annotations

import heapq
import json
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BINS = 64  # quantiles of a feature that can split it
ROWS_ALONE = 500_000  # a set of so many rows has one partition; four times the rows take twice the partitions
BLOCK_ROWS = 100_000
ROWS_PER_COMBINATION = 128  # features are counted together while a block has so many rows for each combination of their bins
ROUNDING = 1e-10  # what remains of a sum after all its parts are taken away is less than this
REDUCERS = 16  # tasks that add up sums, at most
RESTART_ROUNDS = 25  # rounds after which log-odds are summed anew from all trees, which keeps lineages short


@dataclass(frozen=True)
class Boosting:
    """Settings of a learner.  ``row_sample`` and ``feature_sample`` are drawn anew for each tree."""

    rounds: int = 100
    rate: float = 0.1
    depth: int = 5
    leaves: int | None = None  # trees grow by their best split first, up to this many leaves
    row_sample: float = 1.0
    feature_sample: float = 1.0
    least_rows: int = 1  # in a leaf
    least_weight: float = 1.0  # sum of second derivatives in a leaf
    penalty: float = 1.0  # on squared leaf values
    seed: int = 42


@dataclass
class _Growing:
    """A model in training: its bins, finished trees and the tree that grows now.

    Node k has the children 2k + 1 and 2k + 2.  A node's feature is -1 while it doesn't split.
    """

    settings: Boosting
    edges: list[np.ndarray]
    positive_weight: float
    base: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def __post_init__(self):
        self.starts = np.cumsum([0, *(len(edges) + 1 for edges in self.edges)])
        self.feature_of = np.repeat(np.arange(len(self.edges)), np.diff(self.starts))

    def begin(self) -> None:
        size = 2 ** (self.settings.depth + 1) - 1
        self.feature, self.cell, self.gain = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size)
        self.value, self.open = np.zeros(size), np.array([0])  # the nodes of the next level
        draw = np.random.default_rng([self.settings.seed, len(self.trees)])
        count = max(1, round(self.settings.feature_sample * len(self.edges)))
        self.allowed = np.isin(self.feature_of, draw.choice(len(self.edges), count, replace=False))
        self.allowed[self.starts[1:] - 1] = False  # nothing lies behind a feature's last bin

    def grow(self, gain: np.ndarray, best: np.ndarray, left: np.ndarray, whole: np.ndarray) -> None:
        """Split the open nodes, given each one's best split and the sums to the left of it and in all."""
        if self.open[0] == 0:
            self.value[0] = self._leaf(whole[:, 0])
        right = whole - left
        for k, (node, cell) in enumerate(zip(self.open.tolist(), best.tolist())):
            if gain[k] > 1e-9:
                self.feature[node], self.cell[node], self.gain[node] = self.feature_of[cell], cell, gain[k]
                self.value[2 * node + 1], self.value[2 * node + 2] = self._leaf(left[:, k]), self._leaf(right[:, k])
        split = self.open[self.feature[self.open] >= 0]
        self.open = np.sort(np.concatenate([2 * split + 1, 2 * split + 2]))

    def _leaf(self, sums: np.ndarray) -> float:
        return float(-self.settings.rate * sums[0] / (sums[1] + self.settings.penalty + 1e-12))

    def finish(self) -> None:
        """Keep the best splits that the number of leaves allows, and store the tree."""
        if self.settings.leaves:
            kept, waiting = np.full_like(self.feature, -1), [(-self.gain[0], 0)]
            for _ in range(self.settings.leaves - 1):
                while waiting and self.feature[waiting[0][1]] < 0:
                    heapq.heappop(waiting)
                if not waiting:
                    break
                node = heapq.heappop(waiting)[1]
                kept[node] = self.feature[node]
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-self.gain[child], child))
            self.feature = kept
        self.trees.append((self.feature, self.cell, self.value))

    def model(self) -> dict:
        """The trees with thresholds in the features' own units."""
        cells = np.concatenate([np.append(edges, np.inf) for edges in self.edges])
        return {"base": self.base, "feature": [f.tolist() for f, _, _ in self.trees],
                "threshold": [np.where(f < 0, 0.0, cells[c]).tolist() for f, c, _ in self.trees],
                "value": [v.tolist() for _, _, v in self.trees]}


def reached(columns: np.ndarray, size: int, rows: np.ndarray, feature: np.ndarray, bound: np.ndarray, child: np.ndarray, levels: int,
            node: np.ndarray | None = None) -> np.ndarray:
    """The node that each row reaches after some levels of a tree, from its root or given nodes.

    ``columns`` holds the features one after another, ``size`` values each.  A row goes to its node's child, or
    to the node after that if its value is above the bound.  A leaf is its own child, with a bound above all values.
    """
    node, start = np.zeros(len(rows), np.int64) if node is None else node, feature.astype(np.int64) * size
    for _ in range(levels):
        node = look_up(child, node) + (look_up(columns, look_up(start, node) + rows) > look_up(bound, node))
    return node


def look_up(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Values at places that all exist; numpy is several times faster if it needn't raise errors."""
    return values.take(at, mode="clip")


def _nodes(feature: np.ndarray, cell: np.ndarray, cells: np.ndarray, levels: int, node: np.ndarray | None = None) -> np.ndarray:
    """The node that each row reaches after some levels of a boosted tree, from its root or given nodes."""
    leaf, own = feature < 0, np.arange(len(feature))
    return reached(cells.ravel(order="F"), len(cells), np.arange(len(cells)), np.where(leaf, 0, feature),
                   np.where(leaf, np.iinfo(np.int64).max, cell), np.where(leaf, own, 2 * own + 1), levels, node)


def uniform(rows: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on the rows' keys and not on where they lie."""
    mixed = rows.astype(np.uint64) ^ np.uint64((seed * 1_000_003 + tree * 7_919) % 2**63)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):  # multipliers of the splitmix64 generator
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) / 2.0**53


@dataclass
class _Columns:
    """Features with few values between them, counted as one: each row's combination of bins, and the bins of each combination."""

    codes: np.ndarray
    bins: np.ndarray

    def sums(self, node: np.ndarray, own: np.ndarray, values: Sequence[np.ndarray | None], found: np.ndarray) -> None:
        """Add up values per node and bin."""
        size, count = len(self.bins), found.shape[1]
        at, spread, first, last = node * size + look_up(self.codes, own), None, int(self.bins.min()), int(self.bins.max()) + 1
        if self.bins.shape[1] > 1:
            spread = np.zeros((size, last - first))
            spread[np.arange(size)[:, None], self.bins - first] = 1.0
        sums = np.stack([np.bincount(at, x, count * size) for x in values]).reshape(-1, size)
        found[:, :, first:last] = (sums if spread is None else sums @ spread).reshape(len(values), count, -1)


def _columns(cells: np.ndarray, starts: np.ndarray) -> list[_Columns]:
    """Neighbouring features together, as long as they have few combinations of bins."""
    found: list[_Columns] = []
    most = max(BINS, len(cells) // ROWS_PER_COMBINATION)
    for f, (start, stop) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        own, bins = cells[:, f].astype(np.int64) - start, np.arange(start, stop)[:, None]
        if found and stop - start < BINS // 2 and len(found[-1].bins) <= most:
            pairs, codes = np.unique(found[-1].codes.astype(np.int64) * (stop - start) + own, return_inverse=True)
            if len(pairs) <= most:
                last = found.pop()
                own, bins = codes, np.hstack([last.bins[pairs // (stop - start)], bins[pairs % (stop - start)]])
        found.append(_Columns(own.astype(np.min_scalar_type(len(bins))), bins))
    return found


@dataclass
class _Block:
    """Rows of one training set: their bins, and every learner's current log-odds."""

    set: int
    rows: np.ndarray
    cells: np.ndarray
    label: np.ndarray
    train: np.ndarray
    margins: np.ndarray
    columns: list[_Columns]  # of sets in several partitions; a task that has all rows of a set finds them itself


@dataclass
class _Task:
    """What tasks need to know of a model to add a level to its tree."""

    learner: int
    settings: Boosting
    weight: float
    tree: int
    level: int
    starts: np.ndarray
    allowed: np.ndarray
    feature: np.ndarray
    cell: np.ndarray
    nodes: np.ndarray

    def sums(self, block: _Block) -> np.ndarray:
        """Gradients, second derivatives and rows per open node and bin."""
        s, n, size = self.settings, len(self.nodes), int(self.starts[-1])
        place = np.full(2 ** (self.level + 1) - 1, -1)
        place[self.nodes] = np.arange(n)
        node = place[_nodes(self.feature, self.cell, block.cells, self.level)]
        drawn = block.train if s.row_sample >= 1 else block.train & (uniform(block.rows, s.seed, self.tree) < s.row_sample)
        own = np.flatnonzero((node >= 0) & drawn)
        node, label, p = node[own], block.label[own], 1 / (1 + np.exp(-block.margins[self.learner, own]))
        w = np.where(label > 0, self.weight, 1.0)
        values, found = (w * (p - label), w * p * (1 - p), None), np.zeros((3, n, size))
        for columns in block.columns:
            columns.sums(node, own, values, found)
        return found

    def best(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each open node's best split: its gain and bin, and the sums to the left of it and in all."""
        s, running = self.settings, np.cumsum(sums, axis=2, dtype=np.float64)
        before = np.concatenate([np.zeros((*running.shape[:2], 1)), running], axis=2)[:, :, self.starts[:-1]]
        left = running - np.repeat(before, np.diff(self.starts), axis=2)
        whole = running[:, :, self.starts[1] - 1][:, :, None]
        right = whole - left

        def score(part: np.ndarray) -> np.ndarray:
            return part[0] ** 2 / (part[1] + s.penalty + 1e-12)

        gain = score(left) + score(right) - score(whole)
        fits = np.minimum(left[1], right[1]) >= s.least_weight
        if len(sums) > 2:  # rows are counted
            fits &= np.minimum(left[2], right[2]) >= s.least_rows
        gain[~(fits & self.allowed)] = 0.0
        cell, node = gain.argmax(axis=1), np.arange(len(gain))
        return gain[node, cell], cell, left[:, node, cell], whole[:, :, 0]


def _longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of BLOCK_ROWS or so, as each costs some time at every level of a tree."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _blocks(edges: dict[int, list[np.ndarray]], learners: int, spread: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _longer(batches):
            sets, rows, label, train = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("set", "row", "label", "train"))
            for k in np.unique(sets).tolist():
                own, start = sets == k, 0
                values = batch.column("features").filter(pa.array(own)).flatten().to_numpy().reshape(own.sum(), -1)
                cells = np.zeros(values.shape, np.min_scalar_type(sum(len(cuts) + 1 for cuts in edges[k])), order="F")
                for f, cuts in enumerate(edges[k]):
                    cells[:, f] = start + np.searchsorted(cuts, values[:, f])
                    start += len(cuts) + 1
                starts = np.cumsum([0, *(len(cuts) + 1 for cuts in edges[k])])
                block = _Block(k, rows[own], cells, label[own], train[own], np.zeros((learners, own.sum())), _columns(cells, starts) if spread else [])
                yield pa.record_batch([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    return run


def _edges(rows: DataFrame) -> dict[int, list[np.ndarray]]:
    """Quantiles of each training set's features, from its training rows alone."""
    steps = [k / BINS for k in range(BINS)]
    values = rows.where("train").select("set", F.posexplode("features").alias("feature", "value"))
    found = values.groupBy("set", "feature").agg(F.percentile_approx("value", steps, 1000).alias("cuts")).collect()
    edges: dict[int, list] = {}
    for row in sorted(found, key=lambda r: (r["set"], r["feature"])):
        edges.setdefault(row["set"], []).append(np.unique(row["cuts"]))
    return edges


@dataclass
class Packed:
    """Training sets cut into bins, as blocks in memory, each set in up to ``parts`` partitions."""

    spark: SparkSession
    blocks: RDD
    edges: dict[int, list[np.ndarray]]
    counts: dict[int, Row]  # rows, those for training (n) and the positive ones of these
    parts: int


def pack(rows: DataFrame, learners: int) -> Packed:
    """Cut the features of all training sets into bins.

    ``rows`` has the columns set, row (a key, a long), features (an array of doubles), label and train.
    Rows of a set that aren't for training are only scored.
    """
    rows = rows.select(F.col("set").cast("int").alias("set"), F.col("row").cast("long").alias("row"), "features",
                       F.col("label").cast("double").alias("label"), "train").persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["set"]: r for r in rows.groupBy("set").agg(
        F.count("row").alias("rows"), F.count(F.when(F.col("train"), 1)).alias("n"),
        F.sum(F.when(F.col("train"), F.col("label"))).alias("positive")).collect()}
    edges = _edges(rows)
    parts = {k: math.ceil(math.sqrt(count["rows"] / ROWS_ALONE)) or 1 for k, count in counts.items()}
    first_part = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    own, start = (F.create_map(*[F.lit(x) for pair in of.items() for x in pair])[F.col("set")] for of in (parts, first_part))
    placed = rows.repartitionById(max(1, sum(parts.values())), (start + F.pmod(F.xxhash64("row"), own)).cast("int"))
    packed = placed.sortWithinPartitions("set", "row").mapInArrow(_blocks(edges, learners, max(parts.values()) > 1), "block binary")
    blocks = packed.rdd.map(lambda r: pickle.loads(r["block"])).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    rows.unpersist()
    return Packed(rows.sparkSession, blocks, edges, counts, max(parts.values()))


def fit_boosted(rows: DataFrame, learners: Sequence[Boosting]) -> tuple[dict[tuple[int, int], dict], DataFrame]:
    """Fit every learner on every training set of ``rows``, which are as ``pack`` takes them."""
    return grow_boosted(pack(rows, len(learners)), learners)


def grow_boosted(packed: Packed, learners: Sequence[Boosting]) -> tuple[dict[tuple[int, int], dict], DataFrame]:
    """Fit every learner on every training set.

    Positive rows weigh as much as all negative ones of their set.  Returns the models by (set, learner) and
    the scores ``set, row, learner, probability`` of the rows that weren't for training.
    """
    models, first = {}, packed.blocks
    for k, count in packed.counts.items():
        weight = (count["n"] - count["positive"]) / count["positive"] if count["positive"] else 1.0
        for m, settings in enumerate(learners):
            models[k, m] = _Growing(settings, packed.edges[k], weight, 0.0)  # from even odds, as the classes weigh the same
    if packed.parts == 1:
        models = _grown_alone(packed, models, len(learners))
        blocks = _advance(first.map(_held), {key: (model, model.trees) for key, model in models.items()})
        held = packed.spark.createDataFrame(blocks.flatMap(_scores), "set int, row long, learner int, probability double")
        return {key: model.model() for key, model in models.items()}, held
    blocks = before = first
    for tree in range(max(s.rounds for s in learners)):
        active = {key: model for key, model in models.items() if tree < model.settings.rounds}
        for model in active.values():
            model.begin()
        for level in range(max(model.settings.depth for model in active.values())):
            growing = {key: model for key, model in active.items() if level < model.settings.depth and len(model.open)}
            for key, found in _level(blocks, growing, tree, level, packed.parts):
                growing[key].grow(*found)
            if before not in (first, blocks):  # the level has read the new state, so the last one is of no more use
                before.unpersist()
                before = blocks
        for model in active.values():
            model.finish()
        before = blocks
        if tree % RESTART_ROUNDS == RESTART_ROUNDS - 1:
            blocks = _advance(first, {key: (model, model.trees) for key, model in models.items()})
        else:
            blocks = _advance(blocks, {key: (model, model.trees[-1:]) for key, model in active.items()})
    scores = blocks.flatMap(_scores)
    held = packed.spark.createDataFrame(scores, "set int, row long, learner int, probability double")
    return {key: model.model() for key, model in models.items()}, held


def _grown_alone(packed: Packed, models: dict, learners: int) -> dict:
    """Grow models whose sets lie in one partition each, every model in a task: its trees need no sums from elsewhere."""
    context = packed.spark.sparkContext

    def grow(own: Iterator[tuple]) -> Iterator[tuple]:
        sets: dict[tuple[int, int], list[_Block]] = {}
        for block, learner in own:
            sets.setdefault((block.set, learner), []).append(block)
        for key, blocks in sets.items():
            train = np.concatenate([b.train for b in blocks])
            cells, rows, label = (np.concatenate([getattr(b, name) for b in blocks])[train] for name in ("cells", "rows", "label"))
            _grow_here(models[key], key[1], np.asfortranarray(cells), rows, label)
            yield key, models[key]

    return dict(packed.blocks.cartesian(context.parallelize(range(learners), learners)).mapPartitions(grow).collect())


def _grow_here(model: _Growing, learner: int, cells: np.ndarray, rows: np.ndarray, label: np.ndarray) -> None:
    """Grow all trees of a model from the training rows in memory.

    Of two sibling nodes only the one with fewer rows is added up; the other has what remains of their parent.
    """
    s, columns, margins = model.settings, _columns(cells, model.starts), np.zeros(len(rows))
    weight = np.where(label > 0, model.positive_weight, 1.0)
    counted = s.least_rows > 1 or s.least_weight <= 0  # else a side with enough weight has a row

    def summed(nodes: np.ndarray) -> np.ndarray:
        places = np.full(2 ** (s.depth + 1) - 1, -1)
        places[nodes] = np.arange(len(nodes))
        place = look_up(places, node)
        if out is not None:
            place[out] = -1
        own = np.flatnonzero(place >= 0)
        found, place = np.zeros((len(values), len(nodes), int(model.starts[-1]))), look_up(place, own)
        drawn = [x if x is None else look_up(x, own) for x in values]
        for together in columns:
            together.sums(place, own, drawn, found)
        return found

    for tree in range(s.rounds):
        model.begin()
        p = 1 / (1 + np.exp(-margins))
        values = [weight * (p - label), weight * p * (1 - p)] + [None] * counted
        out = np.flatnonzero(uniform(rows, s.seed, tree) >= s.row_sample) if s.row_sample < 1 else None
        node = np.zeros(len(rows), np.int64)
        sums = summed(model.open)
        for level in range(s.depth):
            nodes, best = model.open, _task(learner, model, tree, level).best(sums.astype(np.float32))
            model.grow(*best)
            node = _nodes(model.feature, model.cell, cells, 1, node)
            if not len(model.open) or level == s.depth - 1:
                break
            split = np.flatnonzero(model.feature[nodes] >= 0)
            fewer = 2 * np.arange(len(split)) + (2 * best[2][-1, split] > best[3][-1, split])  # places of the smaller siblings
            parents, sums = sums[:, split], np.empty((len(values), len(model.open), sums.shape[2]))
            sums[:, fewer] = summed(model.open[fewer])
            rest = parents - sums[:, fewer]
            rest[np.abs(rest) < ROUNDING] = 0.0
            sums[:, fewer ^ 1] = rest
        model.finish()
        feature, _, value = model.trees[-1]
        reach = value.copy()
        for child in range(1, len(reach)):  # rows below a split that the number of leaves didn't allow
            if feature[(child - 1) // 2] < 0:
                reach[child] = reach[(child - 1) // 2]
        margins += look_up(reach, node)


def _task(learner: int, x: _Growing, tree: int, level: int) -> _Task:
    return _Task(learner, x.settings, x.positive_weight, tree, level, x.starts, x.allowed, x.feature, x.cell, x.open)


def _level(blocks: RDD, growing: dict, tree: int, level: int, parts: int) -> list[tuple[tuple[int, int], tuple]]:
    """The best splits of every growing model, whose rows lie in up to ``parts`` partitions."""
    if not growing:
        return []
    tasks = {(k, m): _task(m, x, tree, level) for (k, m), x in growing.items()}

    def partial(own: Iterator[_Block]) -> Iterator[tuple]:
        found: dict = {}
        for block in own:
            for key, task in tasks.items():
                if key[0] == block.set:
                    sums = task.sums(block)
                    found[key] = found[key] + sums if key in found else sums
        return ((key, sums.astype(np.float32)) for key, sums in found.items())  # half as much to send

    sums = blocks.mapPartitions(partial)
    if parts > 1:
        sums = sums.reduceByKey(lambda a, b: np.add(a, b, dtype=np.float64), min(len(tasks), REDUCERS), lambda key: key[0] * 31 + key[1])
    return sums.map(lambda found: (found[0], tasks[found[0]].best(found[1]))).collect()


def _advance(blocks: RDD, grown: dict) -> RDD:
    """Add trees to every row's log-odds."""
    given: dict[int, list] = {}
    for (k, m), (x, trees) in grown.items():
        given.setdefault(k, []).append((m, x.settings.depth, trees))

    def add(block: _Block) -> _Block:
        for m, depth, trees in given.get(block.set, []):
            for feature, cell, value in trees:
                block.margins[m] += value[_nodes(feature, cell, block.cells, depth)]
        return block

    return blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK)


def _held(block: _Block) -> _Block:
    """The rows that aren't for training."""
    own = np.flatnonzero(~block.train)
    return _Block(block.set, block.rows[own], np.asfortranarray(block.cells[own]), block.label[own], block.train[own], block.margins[:, own], [])


def _scores(block: _Block) -> Iterator[tuple]:
    held = np.flatnonzero(~block.train)
    for m, margins in enumerate(block.margins):
        for row, p in zip(block.rows[held].tolist(), (1 / (1 + np.exp(-margins[held]))).tolist()):
            yield block.set, row, m, p


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Scores a vector of features with fitted trees."""

    trees = Param(Params._dummy(), "trees", "fitted trees as JSON", TypeConverters.toString)
    inputCol = Param(Params._dummy(), "inputCol", "vector of features", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "probability of class 1", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees=None, inputCol="features", outputCol="churn_probability"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="churn_probability")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault(self.trees))
        feature, threshold, value = (np.array(fitted[name]) for name in ("feature", "threshold", "value"))
        base, depth, tree = fitted["base"], int(np.log2(feature.shape[1] + 1)) - 1, np.arange(len(feature))

        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=float)
            values = np.stack(features.to_numpy())
            rows, node = np.arange(len(values))[:, None], np.zeros((len(values), len(tree)), np.int64)
            for _ in range(depth):
                own = feature[tree, node]
                node = np.where(own < 0, node, 2 * node + 1 + (values[rows, own] > threshold[tree, node]))
            return pd.Series(1 / (1 + np.exp(-base - value[tree, node].sum(axis=1))))

        return df.withColumn(self.getOrDefault(self.outputCol), probability(vector_to_array(F.col(self.getOrDefault(self.inputCol)))))
