"""Random forests for many training sets, grown in the same passes over the data.

Tasks take the rows of a training set and some of its trees, count both classes per node and bin, and pick
the best splits.  A set that lies in one partition needs no more than that.  The counts of larger sets are
added up in a shuffle, one job for each level of all trees, and only the splits reach the driver.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.boosting import REDUCERS, Packed, look_up, reached, uniform

DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])  # how often a tree draws a row: Poisson of mean 1
POSITIVE = 2.0**26  # a count of rows holds its positive ones in units of this, so both take one sum
TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Forest:
    """Settings of a forest.  ``features`` is how many are tried at each node, by name, share or number."""

    trees: int = 200
    depth: int = 10
    least_rows: int = 1  # on either side of a split
    features: str = "sqrt"
    balanced: bool = True  # both classes weigh the same
    seed: int = 42

    def tried(self, count: int) -> int:
        named = {"sqrt": math.sqrt(count), "auto": math.sqrt(count), "log2": math.log2(max(count, 2)), "onethird": count / 3, "all": count}
        if self.features in named:
            return max(1, math.ceil(named[self.features]))
        return min(count, int(self.features) if self.features.isdigit() else max(1, math.ceil(float(self.features) * count)))


@dataclass
class _Tree:
    """Nodes in the order of their levels.  Rows go to ``child``, or the node after it if their cell is higher; a leaf is its own child."""

    feature: np.ndarray
    cell: np.ndarray
    child: np.ndarray
    value: np.ndarray  # share of the positive class
    gain: np.ndarray
    open: int = 0  # the first node of the last level

    def grow(self, gain: np.ndarray, feature: np.ndarray, cell: np.ndarray, left: np.ndarray, right: np.ndarray, own: np.ndarray) -> None:
        """Split nodes of the last level, given the positive shares on both sides and their own."""
        if not self.open and len(self.value) == 1:
            self.value[0] = own[0]
        size, split = len(self.feature), np.flatnonzero(gain > 1e-9)
        at = self.open + split
        self.feature[at], self.cell[at], self.gain[at] = feature[split], cell[split], gain[split]
        self.child[at] = size + 2 * np.arange(len(split))
        more = 2 * len(split)
        self.feature = np.append(self.feature, np.zeros(more, self.feature.dtype))
        self.cell = np.append(self.cell, np.full(more, np.iinfo(self.cell.dtype).max, self.cell.dtype))
        self.child = np.append(self.child, np.arange(size, size + more, dtype=self.child.dtype))
        self.value = np.append(self.value, np.stack([left[split], right[split]], 1).ravel())
        self.gain, self.open = np.append(self.gain, np.zeros(more)), size


def _root() -> _Tree:
    return _Tree(np.zeros(1, np.int16), np.full(1, np.iinfo(np.int32).max, np.int32), np.zeros(1, np.int32), np.zeros(1), np.zeros(1))


def _draw(rows: np.ndarray, label: np.ndarray, number: int, s: Forest) -> tuple[np.ndarray, np.ndarray]:
    """The places of the rows that a tree draws, and how often, positive ones in units of POSITIVE too."""
    times = np.searchsorted(DRAWS, uniform(rows, s.seed, number))
    drawn = np.flatnonzero(times)
    return drawn, times[drawn] * (1 + POSITIVE * (label[drawn] > 0))


def _counts(cells: np.ndarray, size: int, drawn: np.ndarray, weight: np.ndarray, node: np.ndarray, starts: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Rows, and positive ones, per bin of each tried feature of each open node: first all nodes' first features, then their second ones."""
    found = []
    for feature in tried.T:
        ends = np.cumsum(np.diff(starts)[feature])
        place = look_up(np.append(0, ends[:-1]) - starts[feature], node)
        place += look_up(cells, look_up(feature * size, node) + drawn)
        found.append(np.bincount(place, weight, ends[-1]))
    counts = np.concatenate(found)
    positive = np.floor(counts / POSITIVE)
    return np.stack([counts - POSITIVE * positive, positive]).astype(np.int32)


def _tried(starts: np.ndarray, tree: _Tree, number: int, level: int, s: Forest) -> np.ndarray:
    """The features that each open node of a tree tries."""
    count = len(starts) - 1
    draw = np.random.default_rng([s.seed, number, level]).random((len(tree.feature) - tree.open, count))
    return np.argsort(draw, axis=1)[:, : s.tried(count)]


def _best(found: np.ndarray, starts: np.ndarray, weights: tuple[float, float], tried: np.ndarray, s: Forest) -> tuple[np.ndarray, ...]:
    """Each open node's best split by Gini impurity, as ``_Tree.grow`` takes it."""
    widths = np.diff(starts)[tried.T].ravel()
    ends = np.cumsum(widths)
    first = ends - widths
    running = np.cumsum(found, axis=1, dtype=np.float64)
    before = np.where(first > 0, running[:, first - 1], 0.0)
    rows, positive = running - np.repeat(before, widths, axis=1)
    one, both = weights[1] * positive, weights[1] * positive + weights[0] * (rows - positive)
    all_one, all_both, all_rows = one[ends - 1], both[ends - 1], rows[ends - 1]

    def purity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a**2 + (b - a) ** 2) / np.maximum(b, 1e-12)

    gain = purity(one, both) + purity(np.repeat(all_one, widths) - one, np.repeat(all_both, widths) - both) - np.repeat(purity(all_one, all_both), widths)
    gain[np.minimum(rows, np.repeat(all_rows, widths) - rows) < max(1, s.least_rows)] = 0.0
    most = np.maximum.reduceat(gain, first)
    highest, node = np.flatnonzero(gain == np.repeat(most, widths)), np.arange(len(tried))
    k = most.reshape(-1, len(tried)).argmax(axis=0)
    own = k * len(tried) + node
    at, feature = highest[np.searchsorted(highest, first[own])], tried[node, k]
    a, b, whole, total = one[at], both[at], all_one[own], all_both[own]
    return (gain[at], feature.astype(np.int16), (starts[feature] + at - first[own]).astype(np.int32),
            a / np.maximum(b, 1e-12), (whole - a) / np.maximum(total - b, 1e-12), whole / np.maximum(total, 1e-12))


def _training_rows(own: Iterator[tuple]) -> Iterator[tuple]:
    """Each set and group of trees in a partition, with the cells (feature by feature), keys and labels of its training rows."""
    blocks: dict[tuple[int, int], list] = {}
    for block, group in own:
        blocks.setdefault((block.set, group), []).append(block)
    for (k, group), found in blocks.items():
        train = np.concatenate([b.train for b in found])
        cells, rows, label = (np.concatenate([getattr(b, name) for b in found])[train] for name in ("cells", "rows", "label"))
        yield k, group, cells.ravel(order="F"), rows, label


def grow_forests(packed: Packed, s: Forest) -> tuple[dict[int, dict], DataFrame]:
    """Fit a forest on every training set.

    Returns the models by set and the scores ``set, row, probability`` of the rows that weren't for training.
    """
    context = packed.spark.sparkContext
    starts = {k: np.cumsum([0, *(len(edges) + 1 for edges in cuts)]) for k, cuts in packed.edges.items()}
    weights = {k: (c["n"] / max(1, 2 * (c["n"] - c["positive"])), c["n"] / max(1, 2 * c["positive"])) if s.balanced else (1.0, 1.0)
               for k, c in packed.counts.items() if c["n"]}
    groups = min(s.trees, math.ceil(TASKS_PER_CORE * context.defaultParallelism / packed.blocks.getNumPartitions()))
    shares = packed.blocks.cartesian(context.parallelize(range(groups), groups))

    def whole(own: Iterator[tuple]) -> Iterator[tuple]:
        for k, group, cells, rows, label in _training_rows(own):
            for t in range(group, s.trees, groups) if len(rows) else ():
                tree, (drawn, weight) = _root(), _draw(rows, label, t, s)
                node = np.zeros(len(drawn), np.int64)
                for level in range(s.depth):
                    tried = _tried(starts[k], tree, t, level, s)
                    tree.grow(*_best(_counts(cells, len(rows), drawn, weight, node - tree.open, starts[k], tried), starts[k], weights[k], tried, s))
                    node = reached(cells, len(rows), drawn, tree.feature, tree.cell, tree.child, 1, node)
                    going = node >= tree.open  # the others have come to a leaf
                    drawn, weight, node = drawn[going], weight[going], node[going]
                    if not len(node):
                        break
                yield (k, t), tree

    if packed.parts == 1:  # no counts are needed from elsewhere
        trees = dict(shares.mapPartitions(whole).collect())
    else:
        trees = _grown_by_level(packed, shares, groups, starts, weights, s)
    forests = {k: [trees[k, t] for t in range(s.trees)] for k in weights}
    given = context.broadcast(forests)

    def scores(block) -> Iterator[tuple]:
        held = np.flatnonzero(~block.train)
        if len(held) and block.set in given.value:
            total, columns = np.zeros(len(held)), block.cells[held].ravel(order="F")
            for tree in given.value[block.set]:
                total += tree.value[reached(columns, len(held), np.arange(len(held)), tree.feature, tree.cell, tree.child, s.depth)]
            yield from zip([block.set] * len(held), block.rows[held].tolist(), (total / s.trees).tolist())

    held = packed.spark.createDataFrame(packed.blocks.flatMap(scores), "set int, row long, probability double")
    return {k: _model(forest, packed.edges[k], s) for k, forest in forests.items()}, held


def _grown_by_level(packed: Packed, shares: RDD, groups: int, starts: dict, weights: dict, s: Forest) -> dict[tuple[int, int], _Tree]:
    """Grow the trees of sets that lie in several partitions, whose counts are added up for each level."""
    trees = {(k, t): _root() for k in weights for t in range(s.trees)}
    for level in range(s.depth):
        given = packed.spark.sparkContext.broadcast({key: tree for key, tree in trees.items() if tree.open < len(tree.feature)})
        if not given.value:
            break

        def partial(own: Iterator[tuple], level=level, given=given) -> Iterator[tuple]:
            for k, group, cells, rows, label in _training_rows(own):
                for t in range(group, s.trees, groups):
                    if (k, t) in given.value:
                        tree, (drawn, weight) = given.value[k, t], _draw(rows, label, t, s)
                        node = reached(cells, len(rows), drawn, tree.feature, tree.cell, tree.child, level) - tree.open
                        going = node >= 0
                        yield (k, t), _counts(cells, len(rows), drawn[going], weight[going], node[going], starts[k], _tried(starts[k], tree, t, level, s))

        def best(found: tuple, level=level, given=given) -> tuple:
            (k, t), counts = found
            return (k, t), _best(counts, starts[k], weights[k], _tried(starts[k], given.value[k, t], t, level, s), s)

        counts = shares.mapPartitions(partial).reduceByKey(np.add, REDUCERS * packed.parts, lambda key: key[0] * 31 + key[1])
        for key, split in counts.map(best).collect():
            trees[key].grow(*split)
        given.unpersist()
    return trees


def _model(forest: list[_Tree], edges: list[np.ndarray], s: Forest) -> dict:
    """The trees with bounds in the features' own units, and how much each feature adds to their purity."""
    cells = np.concatenate([np.append(cuts, np.inf) for cuts in edges])
    gains = np.array([np.bincount(t.feature, t.gain, len(edges)) for t in forest])
    gains = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-12)).sum(axis=0)
    whole = {name: np.concatenate([getattr(t, name) for t in forest]) for name in ("feature", "child", "value")}
    bound = np.concatenate([np.where(t.child == np.arange(len(t.child)), np.inf, cells[np.minimum(t.cell, len(cells) - 1)]) for t in forest])
    return {**whole, "bound": bound, "sizes": np.array([len(t.feature) for t in forest]), "depth": np.array(s.depth),
            "importance": gains / max(gains.sum(), 1e-12)}


def packed_text(model: dict) -> str:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **model)
    return base64.b64encode(buffer.getvalue()).decode()


class ForestTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Scores a vector of features with the mean of a fitted forest's trees."""

    trees = Param(Params._dummy(), "trees", "fitted trees, as compressed arrays in base64", TypeConverters.toString)
    inputCol = Param(Params._dummy(), "inputCol", "vector of features", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "probability of class 1", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees=None, inputCol="features", outputCol="churn_probability"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="churn_probability")
        self._set(**self._input_kwargs)

    def arrays(self) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.trees)))))

    def _transform(self, df: DataFrame) -> DataFrame:
        fitted = self.arrays()
        ends, depth = np.cumsum(fitted["sizes"])[:-1], int(fitted["depth"])
        trees = list(zip(*[np.split(fitted[name], ends) for name in ("feature", "bound", "child", "value")]))

        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=float)
            columns, rows, total = np.stack(features.to_numpy()).ravel(order="F"), np.arange(len(features)), np.zeros(len(features))
            for feature, bound, child, value in trees:
                total += value[reached(columns, len(rows), rows, feature, bound, child, depth)]
            return pd.Series(total / len(trees))

        return df.withColumn(self.getOrDefault(self.outputCol), probability(vector_to_array(F.col(self.getOrDefault(self.inputCol)))))
