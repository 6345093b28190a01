"""Cross-validated training, the saved churn model, scoring and learner comparison."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.labels import churn_label
from lapsekit.operators import ensembles as E
from lapsekit.operators import learners as L
from lapsekit.operators import metrics as M
from lapsekit.operators import retention as R
from lapsekit.operators.experiments import with_scores
from lapsekit.operators.prepare import ChurnPreparation
from lapsekit.operators.small import collect_bounded
from lapsekit.operators.split import kfold, stratified_holdout, stratified_kfold
from lapsekit.plans.modeling import labelled
from lapsekit.session import checkpoint_root, cut_lineage, work_path
from lapsekit.sources.schemas import KEY
from lapsekit.sources.tables import newer_customers

FOLD_COLUMNS = ["fold", "accuracy", "roc_auc", "pr_auc", "f1", "recall", "precision"]
SPLITS = {"stratified_kfold", "kfold", "holdout"}
TUNINGS = {None, "none", "grid", "random", "adaptive"}
COMPARED = ["logistic", "tree", "forest", "boosted", "leafcapped"]


def make_folds(data: DataFrame, split: str = "stratified_kfold", k: int = 5, seed: int = 42, shuffle: bool = False) -> DataFrame:
    L._check(split, SPLITS)
    keys = data.select(KEY, L.LABEL)
    if split == "stratified_kfold":
        return stratified_kfold(keys, k, label=L.LABEL, shuffle=shuffle, seed=seed)
    if split == "kfold":
        return kfold(keys, k, shuffle=shuffle, seed=seed)
    held = stratified_holdout(keys, 0.2, seed, label=L.LABEL)
    return held.select(KEY, F.when(F.col("is_test"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("fold"))


def fold_table(predictions: DataFrame) -> DataFrame:
    preds = predictions.withColumn("run_id", F.lit(0).cast("long")).withColumn("learner", F.lit("model"))
    return M.fold_metrics(preds).select(*FOLD_COLUMNS)


def cross_validate(spark: SparkSession, tables_dir: str, learner: str = "stacking", params: dict | None = None,
                   model_dir: str | None = None) -> DataFrame:
    """Train and evaluate ``learner`` once per stratified fold; each fold's model is saved."""
    data, path = labelled(spark, tables_dir), model_dir or work_path(spark, f"cv-{learner}")
    predictions, models = E.cross_validate(data, make_folds(data), learner, params)
    _save_all(models, path)
    return fold_table(cut_lineage(predictions))


def _save_all(models: dict[int | None, PipelineModel], path: str) -> None:
    L.run_parallel([lambda i=i, m=m: m.write().overwrite().save(f"{path}/fold={i}") for i, m in models.items() if i is not None], E.PARALLEL)


def _train(spark: SparkSession, data: DataFrame, out: str, strategy: str, split: str, params: dict | None, seed: int = 42, shuffle: bool = False,
           **settings) -> tuple[DataFrame, dict[int | None, PipelineModel], DataFrame]:
    """Cross-validate and refit; save all models, metrics and their summary, and put the final model into use."""
    predictions, models = E.cross_validate(data, make_folds(data, split, seed=seed, shuffle=shuffle), strategy, params,
                                           validated={0} if split == "holdout" else None, final=True, **settings)
    _save_all(models, f"{out}/folds")
    predictions = cut_lineage(predictions)
    fold_table(predictions).write.mode("overwrite").parquet(f"{out}/fold_metrics")
    metrics = spark.read.parquet(f"{out}/fold_metrics")
    summary = M.cv_summary(metrics.withColumn("run_id", F.lit(0)).withColumn("learner", F.lit(strategy)))
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    save_in_use(spark, models[None], out)
    return metrics, models, predictions


def train_churn_model(spark: SparkSession, tables_dir: str, strategy: str = "stacking",
                      split: str = "stratified_kfold", tuning: str | None = None, params: dict | None = None,
                      output_dir: str | None = None, n_trials: int = 50) -> DataFrame:
    """Cross-validate, write per-fold metrics and their summary, refit on all customers and save.

    Preparation is fitted inside every training fold.  A holdout split has one fold, its test
    side.  The scoring jobs find the model where this job saves it by default.  Returns the per-fold metrics.
    """
    L._check(strategy, E.STRATEGIES)
    L._check(split, SPLITS)
    L._check(tuning, TUNINGS)
    data = labelled(spark, tables_dir)
    if tuning not in (None, "none"):
        from lapsekit.operators.tuning import tuned_base_params
        params = tuned_base_params(data, tuning, params, n_trials)
    return _train(spark, data, output_dir or default_model_dir(spark, tables_dir), strategy, split, params)[0]


def train_engineered_model(spark: SparkSession, tables_dir: str, engineer: bool = True, select: bool = True, shuffle: bool = True,
                           seed: int = 42, meta: Estimator | None = None, params: dict | None = None, output_dir: str | None = None) -> DataFrame:
    """Train the stacking model on derived and selected features over seeded, shuffled folds.

    Derivation and selection are part of each saved model, fitted on its training rows.  The model of the
    fold with the highest F1 is saved as ``best_fold``, the final one as the model in use of
    ``output_dir``.  ``meta`` replaces the logistic meta-learner.  Returns one row per fold.
    """
    data, out = labelled(spark, tables_dir), output_dir or work_path(spark, "engineered-model")
    prep = ChurnPreparation(engineer=engineer, select=select)
    metrics, models, predictions = _train(spark, data, out, "stacking", "stratified_kfold", params, seed, shuffle, prep=prep, meta=meta)
    rows = collect_bounded(metrics, 1000, "folds")
    best = min(rows, key=lambda r: (-(r["f1"] or 0.0), r["fold"]))["fold"]
    models[best].write().overwrite().save(f"{out}/best_fold")
    features = F.create_map(*[F.lit(x) for i, m in models.items() if i is not None for x in (i, len(m.stages[0].feature_names()))])
    sizes = predictions.groupBy("fold").agg(F.count(KEY).alias("customers"), F.sum("label").cast("long").alias("churned"))
    return metrics.join(sizes, "fold").select("fold", features[F.col("fold")].alias("features"), "customers", "churned", *FOLD_COLUMNS[1:],
                                              (F.col("fold") == best).alias("best"))


def retrain_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None, strategy: str = "stacking", params: dict | None = None) -> DataFrame:
    """Retrain on the newer export, and use that model if it does better on customers that neither has seen.

    The retrained model learns from customers whom the earlier export holds too; both models score the new
    ones.  It is put into use only if its meta score is higher.  Returns one row per model.
    """
    folder = model_dir or default_model_dir(spark, tables_dir)
    newer = newer_customers(spark, tables_dir).withColumn(L.LABEL, churn_label())
    earlier = labelled(spark, tables_dir).select(KEY)
    models = {"saved": PipelineModel.load(model_in_use(spark, folder)),
              "retrained": E.fit_model(newer.join(earlier, KEY, "left_semi"), strategy, params)}
    path = f"{folder}/retrained-{uuid.uuid4().hex[:12]}"
    models["retrained"].write().save(path)
    unseen = newer.join(earlier, KEY, "left_anti").cache()
    scored = [L.score(model, unseen).select(F.lit(0).alias("run_id"), F.lit(name).alias("learner"), F.lit(0).alias("fold"), KEY, L.LABEL,
                                            F.col("churn_probability").alias("probability")) for name, model in models.items()]
    predictions = cut_lineage(scored[0].unionByName(scored[1]))
    sizes = predictions.groupBy("learner").agg(F.count(KEY).alias("customers"), F.sum(L.LABEL).cast("long").alias("churned"))
    table = with_scores(M.fold_metrics(predictions)).join(sizes, "learner")
    found = {r["learner"]: r["meta_score"] for r in collect_bounded(table, 2, "models")}
    better = None not in (found.get("saved"), found.get("retrained")) and found["retrained"] > found["saved"]
    if better:
        put_in_use(spark, folder, path)
    return table.select(F.col("learner").alias("model"), "customers", "churned", *FOLD_COLUMNS[1:], "meta_score",
                        (F.col("learner") == ("retrained" if better else "saved")).alias("in_use"))


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    tag = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/lapsekit-models/churn-{tag}"


def put_in_use(spark: SparkSession, folder: str, path: str) -> None:
    """Make the model at ``path`` the one that jobs load from ``folder``: a new row in its list, so the change is one step."""
    spark.createDataFrame([(path, time.time())], "path string, since double").coalesce(1).write.mode("append").parquet(f"{folder}/in_use")


def model_in_use(spark: SparkSession, folder: str) -> str:
    return spark.read.parquet(f"{folder}/in_use").orderBy(F.col("since").desc()).first()["path"]


def save_in_use(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save a model beside earlier ones and put it into use."""
    path = f"{folder}/model-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    put_in_use(spark, folder, path)
    return path


def load_churn_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model that ``train_churn_model`` saved and nothing better has replaced; a missing or broken one is an error."""
    return PipelineModel.load(model_path or model_in_use(spark, default_model_dir(spark, tables_dir)))


def scored_customers(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Each customer's original, unimputed values with the saved model's churn probability."""
    return L.score(load_churn_model(spark, tables_dir, model_path), labelled(spark, tables_dir).drop(L.LABEL))


def score_customers(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model's churn probability next to each customer's original, unimputed values."""
    return scored_customers(spark, tables_dir, model_path).select(KEY, "Attrition_Flag", "Avg_Utilization_Ratio", "churn_probability")


def score_customer_base(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                        output_path: str | None = None) -> DataFrame:
    """Score every customer, add the risk tier and at-risk flag, and replace the scored table."""
    scored = R.with_risk(scored_customers(spark, tables_dir, model_path), "churn_probability").select(
        KEY, "Attrition_Flag", "churn_probability", "risk_tier", "at_risk")
    path = output_path or work_path(spark, "scored-customers")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_risk_segments(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Customers and churn rate per decile of the saved model's probability, card grade and income band."""
    return R.risk_segments(scored_customers(spark, tables_dir, model_path), "churn_probability")


def compare_learners(spark: SparkSession, tables_dir: str, learners=COMPARED, keep: int = 3) -> DataFrame:
    """Mean fold metrics of each learner on shared stratified folds; the best ``keep`` by ROC AUC are selected."""
    data = labelled(spark, tables_dir)
    scores = E.out_of_fold_scores(data, make_folds(data), learners)
    means = cut_lineage(M.fold_metrics(scores.withColumn("run_id", F.lit(0))).groupBy("learner").agg(*[F.avg(m).alias(m) for m in M.METRICS]))
    rows = collect_bounded(means, 1000, "learners")
    ranked = sorted(rows, key=lambda r: (-(r["roc_auc"] or 0.0), r["learner"]))
    chosen = {r["learner"] for r in ranked[:keep]}
    return means.withColumn("selected", F.col("learner").isin(*chosen)).select(
        "learner", *M.METRICS, "selected")


# Settings of the experiment sweep: strategy x tuning budget, and feature switches for stacking at 240 trials.
SWEEP_BUDGETS = list(range(30, 451, 30))
SWEEP_STRATEGIES = ["stacking", "voting"]
SWEEP_SWITCHES = [(0, 0), (0, 1), (1, 0), (1, 1)]
SWEEP_SWITCH_BUDGET = 240


def sweep_settings() -> list[tuple]:
    rows = [(s, float(n), None, None) for s in SWEEP_STRATEGIES for n in SWEEP_BUDGETS]
    rows += [("stacking", float(SWEEP_SWITCH_BUDGET), fs, fe) for fs, fe in SWEEP_SWITCHES]
    return rows


SWEEP_SCHEMA = ("ensemble_strategy string, n_trials double, feature_selection int, feature_engineering int, "
                "accuracy double, roc_auc double, pr_auc double, f1 double, recall double, precision double")


def experiment_sweep(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                     time_budget_per_learner_s: float | None = None) -> DataFrame:
    """Train and evaluate the churn model for every sweep setting, appending one row per setting.

    Finished settings already in the log are skipped, so a stopped sweep
    resumes where it left off.  Each setting tunes the base learners for
    recall with an adaptive search of ``n_trials`` trials, then reports the
    five-fold means of the six metrics (accuracy is left empty for the
    feature-switch rows, as in the log's layout).
    """
    from lapsekit.operators.tuning import tuned_base_params

    log_path = log_path or work_path(spark, "experiment-sweep")
    data = labelled(spark, tables_dir)
    try:
        done = {(r[0], r[1], r[2], r[3]) for r in collect_bounded(
            spark.read.parquet(log_path).select("ensemble_strategy", "n_trials", "feature_selection",
                                                "feature_engineering"), 100_000, "finished settings")}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        done = set()
    folds = make_folds(data)
    for setting in sweep_settings():
        if setting in done:
            continue
        strategy, n_trials, fs, fe = setting
        prep = ChurnPreparation(engineer=bool(fe), select=bool(fs))
        params = tuned_base_params(data, "adaptive", None, int(n_trials), time_budget_per_learner_s)
        preds = cut_lineage(E.cross_validate(data, folds, strategy, params, prep=prep)[0])
        m = collect_bounded(fold_table(preds).agg(*[F.avg(c).alias(c) for c in M.METRICS]), 1, "sweep row")[0]
        row = (strategy, n_trials, fs, fe, None if fs is not None else m["accuracy"], m["roc_auc"], m["pr_auc"],
               m["f1"], m["recall"], m["precision"])
        spark.createDataFrame([row], SWEEP_SCHEMA).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)
