"""Model jobs: out-of-fold scores, advice model, importances and holdout accuracy."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import scores as S
from lapsekit.functions.advice import action_plan, feedback
from lapsekit.functions.labels import churn_label
from lapsekit.operators import ensembles as E
from lapsekit.operators import learners as L
from lapsekit.operators.prepare import ChurnPreparation
from lapsekit.operators.selection import top_importances
from lapsekit.operators.split import random_holdout, stratified_kfold
from lapsekit.plans.requests import checked_requests
from lapsekit.session import work_path
from lapsekit.sources.schemas import KEY, NUMERIC_FEATURES
from lapsekit.sources.tables import customers

# The advice model's nine behaviour inputs: five stored columns and four derived features.
ADVICE_INPUTS = ["Customer_Age", "Total_Trans_Amt", "Total_Trans_Ct", "Avg_Utilization_Ratio",
                 "Total_Revolving_Bal", "Activity_Index", "Avg_Transaction_Amount", "Risk_Score", "Inactivity_Score"]

# Small boosted-tree advice model.  XGBoost's split gain (gamma = 3) is a sum over rows while
# MLlib's information gain is a per-row average, so the gain floor is divided by the row count.
ADVICE_PARAMS = {"maxIter": 120, "stepSize": 0.08, "maxDepth": 3, "subsamplingRate": 0.75,
                 "featureSubsetStrategy": "0.75", "minInstancesPerNode": 5}
ADVICE_GAMMA = 3.0

IMPORTANCE_FOREST = {"numTrees": 300}
IMPORTANCE_BOOSTED = {"maxIter": 300, "stepSize": 0.05, "maxDepth": 6, "subsamplingRate": 0.8,
                      "featureSubsetStrategy": "0.8"}


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers(spark, tables_dir).withColumn(L.LABEL, churn_label())


def out_of_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = labelled(spark, tables_dir)
    folds = stratified_kfold(c.select(KEY, L.LABEL), label=L.LABEL)
    return E.out_of_fold_scores(c, folds)


def fit_advice_model(train: DataFrame, seed: int = L.SEED) -> PipelineModel:
    rows = sum(L.class_counts(train).values())
    params = dict(ADVICE_PARAMS, minInfoGain=ADVICE_GAMMA / max(rows, 1))
    return L.fit_plain(train, ADVICE_INPUTS, "advice", params, seed, advice=True)


def train_advice_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the advice model on all customers, save it, and give each customer its in-sample probability."""
    c = labelled(spark, tables_dir)
    model = fit_advice_model(c)
    model.write().overwrite().save(model_path or work_path(spark, "advice-model"))
    return model.transform(c).select(KEY, F.col(L.LABEL).cast("int").alias("label"),
                                     F.col("churn_probability").alias("probability"))


def _advise(scored: DataFrame, *keys: str) -> DataFrame:
    """Rescaled probability, tier, feedback notes and actions from the advice model's probability."""
    raw = F.col("churn_probability")
    prob = F.lit(0.15) + F.lit(0.7) * raw
    tier = S.advice_tier(prob)
    return scored.select(*keys, raw.alias("raw_probability"), prob.alias("probability"), tier.alias("advice_tier"),
                         feedback(tier).alias("feedback"), action_plan(tier).alias("actions"))


def customer_advice(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Advice for every customer: rescaled probability, tier, feedback notes and actions."""
    c = labelled(spark, tables_dir)
    out = _advise(fit_advice_model(c).transform(c), KEY)
    out.write.mode("overwrite").parquet(output_path or work_path(spark, "customer-advice"))
    return out


def new_customer_advice(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                        quarantine_path: str | None = None, model: PipelineModel | None = None) -> DataFrame:
    """Advice for every valid scoring request, from the request's own inputs.

    Invalid requests go to the quarantine table with their reason; the advice is written and read back.
    """
    checked = checked_requests(spark, tables_dir)
    checked.where("not valid").write.mode("overwrite").parquet(quarantine_path or work_path(spark, "request-quarantine"))
    model = model or fit_advice_model(labelled(spark, tables_dir))
    path = output_path or work_path(spark, "request-advice")
    _advise(model.transform(checked.where("valid")), "request_id", KEY).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _numeric_zero_filled(c: DataFrame) -> DataFrame:
    return c.select(KEY, L.LABEL, *[F.coalesce(F.nanvl(F.col(x).cast("double"), F.lit(None).cast("double")),
                                               F.lit(0.0)).alias(x) for x in NUMERIC_FEATURES])


def _holdout_train(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    c = _numeric_zero_filled(labelled(spark, tables_dir))
    split = random_holdout(c.select(KEY))
    data = c.join(split, KEY)
    return data.where(~F.col("is_test")), data.where(F.col("is_test"))


def forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _holdout_train(spark, tables_dir)
    model = L.fit_plain(train, NUMERIC_FEATURES, "plain_forest", IMPORTANCE_FOREST)
    return top_importances(NUMERIC_FEATURES, L.importances(model), spark)


def boosted_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _holdout_train(spark, tables_dir)
    model = L.fit_plain(train, NUMERIC_FEATURES, "plain_boosted", IMPORTANCE_BOOSTED)
    return top_importances(NUMERIC_FEATURES, L.importances(model), spark)


def importance_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-15 prepared features by boosted-tree importance over all customers."""
    c = labelled(spark, tables_dir)
    prep = ChurnPreparation().fit(c)
    data = prep.transform(c)
    model = L.classifier("plain_boosted", {**IMPORTANCE_BOOSTED, "featureSubsetStrategy": "all"}, weighted=False).fit(
        data.select(L.FEATURES, F.col(L.LABEL).cast("double").alias(L.LABEL)))
    imp = [float(v) for v in model.featureImportances.toArray()]
    return top_importances(prep.feature_names(), imp, spark).select("feature", "importance", "rank")


def train_test_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _holdout_train(spark, tables_dir)
    model = L.fit_plain(train, NUMERIC_FEATURES, "plain_forest", IMPORTANCE_FOREST)

    def acc(df, name):
        pred = (F.col("churn_probability") > 0.5).cast("int")
        return model.transform(df).agg(F.count(F.lit(1)).alias("rows"),
                                        F.avg((pred == F.col(L.LABEL)).cast("double")).alias("accuracy")).select(
            F.lit(name).alias("split"), "rows", "accuracy")

    return acc(train, "train").unionByName(acc(test, "test"))


