"""Churn learners on MLlib.

A fitted churn model is always a ``PipelineModel`` whose first stage is the
fitted :class:`~lapsekit.operators.prepare.ChurnPreparationModel`, so
preparation learned on training rows travels with the model and nothing is
refitted at scoring time.  It saves and loads like any MLlib model.

Independent fits (folds, learners, trials) are submitted from a small thread
pool: each is a distributed Spark job, and running several at once keeps the
executors busy when a single fit is too small to use them all.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.boosting import BoostedTrees, Boosting, fit_boosted, pack
from lapsekit.operators.forests import Forest, ForestTrees, grow_forests, packed_text
from lapsekit.operators.prepare import ChurnPreparation
from lapsekit.operators.small import collect_bounded
from lapsekit.sources.schemas import KEY

SEED = 42
LABEL = "label"
WEIGHT = "weight"
FEATURES = "features"

# Learner presets: the sizes used for the production churn model.
PRESETS: dict[str, dict] = {
    "logistic": {"C": 1.0, "maxIter": 5000},
    "tree": {"maxDepth": 5},
    "forest": {"numTrees": 200, "maxDepth": 10, "min_samples_split": 5, "featureSubsetStrategy": "sqrt"},
    "boosted": {"maxIter": 200, "stepSize": 0.05, "maxDepth": 5, "subsamplingRate": 0.9,
                "featureSubsetStrategy": "0.9"},
    "leafcapped": {"maxIter": 200, "stepSize": 0.05, "maxDepth": 5, "num_leaves": 31, "subsamplingRate": 1.0,
                   "featureSubsetStrategy": "0.9", "minInstancesPerNode": 20},
}

# How each learner weights the classes: balanced n / (2 n_c), or n_neg / n_pos on positives.
WEIGHTING = {"logistic": "balanced", "tree": "balanced", "forest": "balanced", "boosted": "boost",
             "leafcapped": "boost", "advice": "none", "plain": "none"}

BASE_LEARNERS = ["forest", "boosted", "leafcapped"]
BOOSTED = {"boosted", "leafcapped"}  # fitted together, by lapsekit.operators.boosting


class UnknownSetting(ValueError):
    """An unknown learner, strategy, split or tuning name."""


def _check(name: str, allowed) -> str:
    if name not in allowed:
        raise UnknownSetting(f"unknown setting {name!r}; expected one of {', '.join(sorted(allowed))}")
    return name


def leaf_capped_depth(max_depth: int, num_leaves: int) -> int:
    """Deepest binary tree that can never exceed ``num_leaves`` leaves."""
    return max(1, min(int(max_depth), int(math.floor(math.log2(max(2, num_leaves))))))


def classifier(kind: str, params: dict | None = None, prefix: str = "", seed: int = SEED,
               weighted: bool = True, sum_weight: float | None = None, features: str = FEATURES,
               preset: bool = True):
    """An MLlib classifier for a learner kind, with its output columns prefixed.

    ``params`` override the learner's preset; with ``preset=False`` anything
    not in ``params`` keeps MLlib's own default (as a search space requires).
    """
    p = dict(PRESETS.get(kind, {})) if preset else {}
    p.update(params or {})
    est = _classifier(kind, p, seed, sum_weight, {"featuresCol": features, "labelCol": LABEL,
                                                  **({"weightCol": WEIGHT} if weighted else {})})
    return (est.setPredictionCol(f"{prefix}prediction").setProbabilityCol(f"{prefix}probability")
            .setRawPredictionCol(f"{prefix}raw"))


def _classifier(kind: str, p: dict, seed: int, sum_weight: float | None, out: dict):
    if kind == "logistic":
        c = float(p.pop("C", 1.0))
        reg = 1.0 / (c * sum_weight) if sum_weight else 0.0
        return LogisticRegression(maxIter=int(p.pop("maxIter", 100)), regParam=reg, elasticNetParam=0.0,
                                  standardization=False, tol=1e-6, **out)
    if kind == "tree":
        return DecisionTreeClassifier(seed=seed, maxDepth=int(p.get("maxDepth", 5)), **out)
    if kind == "forest":
        split = int(p.pop("min_samples_split", 2))
        return RandomForestClassifier(numTrees=int(p.get("numTrees", 20)), maxDepth=int(p.get("maxDepth", 5)),
                                      minInstancesPerNode=math.ceil(split / 2),
                                      featureSubsetStrategy=p.get("featureSubsetStrategy", "auto"),
                                      cacheNodeIds=True, seed=seed, **out)
    if kind in ("boosted", "leafcapped", "advice", "plain_boosted"):
        depth = int(p.get("maxDepth", 5))
        if "num_leaves" in p:
            depth = leaf_capped_depth(depth, int(p["num_leaves"]))
        return GBTClassifier(maxIter=int(p.get("maxIter", 20)), stepSize=float(p.get("stepSize", 0.1)),
                             maxDepth=depth, subsamplingRate=float(p.get("subsamplingRate", 1.0)),
                             featureSubsetStrategy=str(p.get("featureSubsetStrategy", "all")),
                             minInstancesPerNode=int(p.get("minInstancesPerNode", 1)),
                             minInfoGain=float(p.get("minInfoGain", 0.0)), seed=seed, **out)
    if kind == "plain_forest":
        return RandomForestClassifier(numTrees=int(p.get("numTrees", 20)), seed=seed, **out)
    raise UnknownSetting(f"unknown learner {kind!r}")


class VectorElement(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Copies one element of a vector column (e.g. the class-1 probability) into a double column."""

    inputCol = Param(Params._dummy(), "inputCol", "vector column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "double column", TypeConverters.toString)
    index = Param(Params._dummy(), "index", "element index", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="probability", outputCol="churn_probability", index=1):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(inputCol="probability", outputCol="churn_probability", index=1)

    def _transform(self, df: DataFrame) -> DataFrame:
        v = vector_to_array(F.col(self.getOrDefault(self.inputCol)))[self.getOrDefault(self.index)]
        return df.withColumn(self.getOrDefault(self.outputCol), v)


class WeightedVote(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Soft vote: weighted mean of probability columns, or hard vote: weighted majority of classes."""

    inputCols = Param(Params._dummy(), "inputCols", "probability columns", TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "one weight per column", TypeConverters.toListFloat)
    voting = Param(Params._dummy(), "voting", "soft or hard", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vote output", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, weights=None, voting="soft", outputCol="churn_probability"):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(voting="soft", outputCol="churn_probability")

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        ws = self.getOrDefault(self.weights)
        if self.getOrDefault(self.voting) == "soft":
            num = None
            for c, w in zip(cols, ws):
                t = F.lit(float(w)) * F.col(c)
                num = t if num is None else num + t
            out = num / F.lit(float(sum(ws)))
        else:
            votes = None
            for c, w in zip(cols, ws):
                t = F.when(F.col(c) > 0.5, F.lit(float(w))).otherwise(F.lit(0.0))
                votes = t if votes is None else votes + t
            out = (votes > F.lit(sum(ws) / 2.0)).cast("double")
        return df.withColumn(self.getOrDefault(self.outputCol), out)


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    rows = collect_bounded(df.groupBy(label).agg(F.count(F.lit(1)).alias("n")), 100, "classes")
    return {int(r[label]): int(r["n"]) for r in rows}


def weight_expr(kind: str, counts: dict[int, int]):
    n = sum(counts.values())
    neg, pos = counts.get(0, 0), counts.get(1, 0)
    if kind == "balanced":
        w0 = n / (2.0 * neg) if neg else 1.0
        w1 = n / (2.0 * pos) if pos else 1.0
    elif kind == "boost":
        w0, w1 = 1.0, (neg / pos if pos else 1.0)
    else:
        w0 = w1 = 1.0
    return F.when(F.col(LABEL) == 1, F.lit(w1)).otherwise(F.lit(w0)), w0 * neg + w1 * pos


ROWS_PER_PARTITION = 100_000
PARTITIONS = 24  # as many as small partitions go; larger sets have up to MOST_ROWS in each
MOST_ROWS = 1_000_000


def partitions(rows: int) -> int:
    """Partitions of a training set.  MLlib runs two stages for each level of each boosted tree, and every task reports to the driver."""
    return max(1, min(math.ceil(rows / ROWS_PER_PARTITION), PARTITIONS), math.ceil(rows / MOST_ROWS))


def placed(train: DataFrame, rows: int) -> DataFrame:
    """Training rows in a fixed order, dealt over as many partitions as their number asks for.

    Trees sample rows by their place in a partition.  Here a row's place follows from its
    values, so the same rows and seed give the same model, however the input was partitioned.
    """
    place = F.xxhash64(*sorted(train.columns))
    return train.repartition(partitions(rows), place).sortWithinPartitions(place)


def boosting(kind: str, params: dict | None = None, seed: int = SEED) -> Boosting:
    """Settings of a boosted learner; ``params`` override its preset."""
    p = {**PRESETS[kind], **(params or {})}
    share, capped = str(p.get("featureSubsetStrategy", "1.0")), kind == "leafcapped"
    return Boosting(rounds=int(p["maxIter"]), rate=float(p.get("stepSize", 0.1)), depth=int(p["maxDepth"]),
                    leaves=int(p["num_leaves"]) if capped else None, row_sample=float(p.get("subsamplingRate", 1.0)),
                    feature_sample=1.0 if share == "all" else float(share), least_rows=int(p.get("minInstancesPerNode", 1)),
                    least_weight=1e-3 if capped else 1.0, penalty=0.0 if capped else 1.0, seed=seed)


def forest(params: dict | None = None, seed: int = SEED) -> Forest:
    """Settings of the churn forest; ``params`` override its preset."""
    p = {**PRESETS["forest"], **(params or {})}
    return Forest(trees=int(p["numTrees"]), depth=int(p["maxDepth"]), least_rows=math.ceil(int(p["min_samples_split"]) / 2),
                  features=str(p["featureSubsetStrategy"]), seed=seed)


def fit_learner(train: DataFrame, kind: str, params: dict | None = None, seed: int = SEED,
                prep: ChurnPreparation | None = None, prefix: str = "") -> PipelineModel:
    """Fit preparation and one learner on ``train`` (which holds raw columns and ``label``)."""
    prep_model = (prep or ChurnPreparation()).fit(train)
    if kind in BOOSTED or kind == "forest":
        rows = prep_model.transform(train).select(F.lit(0).alias("set"), F.col(KEY).alias("row"), vector_to_array(FEATURES).alias("features"), LABEL, F.lit(True).alias("train"))
        if kind == "forest":
            packed = pack(rows, 0)
            fitted = grow_forests(packed, forest(params, seed))[0][0]
            packed.blocks.unpersist()
            return PipelineModel(stages=[prep_model, ForestTrees(trees=packed_text(fitted), outputCol=f"{prefix}churn_probability")])
        trees = fit_boosted(rows, [boosting(kind, params, seed)])[0][0, 0]
        return PipelineModel(stages=[prep_model, BoostedTrees(trees=json.dumps(trees), outputCol=f"{prefix}churn_probability")])
    counts = class_counts(train)
    wexpr, wsum = weight_expr(WEIGHTING.get(kind, "none"), counts)
    data = prep_model.transform(placed(train, sum(counts.values()))).select(
        FEATURES, F.col(LABEL).cast("double").alias(LABEL), wexpr.alias(WEIGHT)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clf = classifier(kind, params, prefix, seed, weighted=WEIGHTING.get(kind, "none") != "none",
                         sum_weight=wsum).fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[prep_model, clf, VectorElement(inputCol=f"{prefix}probability",
                                                                outputCol=f"{prefix}churn_probability")])


def fit_concurrency(rows: int, requested: int) -> int:
    """How many independent fits to run at once for a training set of ``rows`` rows.

    Small fits are bound by job latency and gain from running side by side;
    large fits already fill the cluster, so they run one or two at a time.
    """
    if rows <= 1_000_000:
        return requested
    if rows <= 100_000_000:
        return min(requested, 2)
    return 1


def run_parallel(tasks: Sequence[Callable], parallelism: int = 4) -> list:
    """Run independent Spark fits from a few driver threads; results keep task order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted churn model; adds ``churn_probability`` in [0, 1]."""
    out = model.transform(df)
    keep = [c for c in df.columns] + ["churn_probability"]
    return out.select(*keep)


MISSING = -1.0e9  # encodes a missing input so tree splits can route it apart from real values


class FeatureVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Builds a feature vector from named inputs, optionally adding the advice features first.

    Missing inputs become a far-out sentinel instead of an imputed value, so
    tree learners can separate them (the inputs stay unimputed).
    """

    inputCols = Param(Params._dummy(), "inputCols", "input columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)
    advice = Param(Params._dummy(), "advice", "derive the advice features", TypeConverters.toBoolean)
    missing = Param(Params._dummy(), "missing", "value for NULL or NaN inputs", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=FEATURES, advice=False, missing=MISSING):
        super().__init__()
        self._setDefault(outputCol=FEATURES, advice=False, missing=MISSING)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        from lapsekit.functions.features import advice_feature_columns

        derived = advice_feature_columns() if self.getOrDefault(self.advice) else {}
        miss = F.lit(float(self.getOrDefault(self.missing)))
        values = []
        for name in self.getOrDefault(self.inputCols):
            e = derived[name] if name in derived else F.col(name)
            e = e.cast("double")
            values.append(F.coalesce(F.nanvl(e, F.lit(None).cast("double")), miss))
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(F.array(*values)))


def fit_plain(train: DataFrame, inputs: Sequence[str], kind: str, params: dict, seed: int = SEED,
              advice: bool = False, weighting: str = "none", missing: float = MISSING) -> PipelineModel:
    """Fit a learner on named raw inputs (no preparation stage), e.g. the advice model."""
    fv = FeatureVector(inputCols=list(inputs), advice=advice, missing=missing)
    counts = class_counts(train)
    wexpr, wsum = weight_expr(weighting, counts)
    data = fv.transform(placed(train, sum(counts.values()))).select(
        FEATURES, F.col(LABEL).cast("double").alias(LABEL), wexpr.alias(WEIGHT)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clf = classifier(kind, params, "", seed, weighted=weighting != "none", sum_weight=wsum).fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[fv, clf, VectorElement(inputCol="probability", outputCol="churn_probability")])


def importances(model: PipelineModel) -> list[float]:
    clf = model.stages[1]
    return [float(v) for v in clf.featureImportances.toArray()]
