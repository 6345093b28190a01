"""Hyperparameter search jobs: forest grid, seeded random and adaptive boosted-tree search."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import learners as L
from lapsekit.operators import tuning as T
from lapsekit.operators.prepare import ChurnPreparation
from lapsekit.operators.split import stratified_kfold
from lapsekit.plans.modeling import labelled
from lapsekit.session import work_path
from lapsekit.sources.schemas import KEY


def _setup(spark: SparkSession, tables_dir: str):
    data = labelled(spark, tables_dir)
    return data, stratified_kfold(data.select(KEY, L.LABEL), label=L.LABEL)


def _refit(spark: SparkSession, data: DataFrame, kind: str, params: dict, name: str) -> PipelineModel:
    """Refit the winning setting on all customers (library defaults elsewhere) and save it."""
    prep = ChurnPreparation().fit(data)
    counts = L.class_counts(data)
    wkind = L.WEIGHTING[kind]
    wexpr, wsum = L.weight_expr(wkind, counts)
    rows = prep.transform(data).select(L.FEATURES, F.col(L.LABEL).cast("double").alias(L.LABEL), wexpr.alias(L.WEIGHT))
    clf = L.classifier(kind, T.to_estimator_params(kind, params), weighted=wkind != "none", sum_weight=wsum,
                       preset=False).fit(rows)
    model = PipelineModel(stages=[prep, clf, L.VectorElement()])
    model.write().overwrite().save(work_path(spark, name))
    return model


def _trial_table(spark, trials, scores, columns):
    best = T.best_index(scores)
    rows = [tuple([i + 1] + [conv(t[src]) for _, src, conv in columns] + [float(s), i == best])
            for i, (t, s) in enumerate(zip(trials, scores))]
    schema = "trial int, " + ", ".join(f"{name} {'int' if conv is int else 'double'}" for name, _, conv in columns)
    return spark.createDataFrame(rows, schema + ", mean_recall double, best boolean")


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, folds = _setup(spark, tables_dir)
    trials, scores = T.search(data, folds, "forest", "grid")
    best = T.best_index(scores)
    _refit(spark, data, "forest", trials[best], "grid-search-best")
    rows = [(t["numTrees"], t["maxDepth"], t["min_samples_split"], float(s), i == best)
            for i, (t, s) in enumerate(zip(trials, scores))]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, min_samples_split int, mean_recall double, "
                                       "best boolean")


def random_search(spark: SparkSession, tables_dir: str, time_budget_s: float | None = None) -> DataFrame:
    data, folds = _setup(spark, tables_dir)
    trials, scores = T.search(data, folds, "boosted", "random", 50, seed=42, time_budget_s=time_budget_s)
    _refit(spark, data, "boosted", trials[T.best_index(scores)], "random-search-best")
    cols = [("rounds", "maxIter", int), ("learning_rate", "stepSize", float), ("max_depth", "maxDepth", int)]
    return _trial_table(spark, trials, scores, cols)


def adaptive_search(spark: SparkSession, tables_dir: str,
                    time_budget_s: float | None = None) -> DataFrame:
    data, folds = _setup(spark, tables_dir)
    trials, scores = T.search(data, folds, "boosted", "adaptive", 50, seed=42, time_budget_s=time_budget_s)
    _refit(spark, data, "boosted", trials[T.best_index(scores)], "adaptive-search-best")
    cols = [("rounds", "maxIter", int), ("max_depth", "maxDepth", int), ("learning_rate", "stepSize", float),
            ("row_sample", "subsamplingRate", float), ("feature_sample", "feature_sample", float)]
    return _trial_table(spark, trials, scores, cols)


def tune_base_learners(spark: SparkSession, tables_dir: str, strategy: str = "adaptive", n_trials: int = 50,
                       time_budget_s: float | None = None, trials_path: str | None = None) -> DataFrame:
    """Tune forest, boosted and leafcapped independently for recall; writes every trial."""
    L._check(strategy, T.STRATEGIES)
    data, folds = _setup(spark, tables_dir)
    best_rows, trial_rows = [], []
    for kind in L.BASE_LEARNERS:
        trials, scores = T.search(data, folds, kind, strategy, n_trials, seed=42, time_budget_s=time_budget_s)
        b = T.best_index(scores)
        best_rows.append((kind, {k: float(v) for k, v in trials[b].items()}, float(scores[b])))
        trial_rows += [(kind, i + 1, {k: float(v) for k, v in t.items()}, float(s)) for i, (t, s) in
                       enumerate(zip(trials, scores))]
    spark.createDataFrame(trial_rows, "learner string, trial int, params map<string,double>, mean_recall double") \
        .write.mode("overwrite").parquet(trials_path or work_path(spark, "tuning-trials"))
    return spark.createDataFrame(best_rows, "learner string, params map<string,double>, mean_recall double")
