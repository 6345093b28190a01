"""Model properties: saved models score the same, alone or in a batch, in batch or stream."""

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lapsekit.functions.labels import churn_label
from lapsekit.operators import learners as L
from lapsekit.operators.prepare import ChurnPreparation, ChurnPreparationModel
from lapsekit.operators.split import stratified_kfold
from lapsekit.plans.modeling import ADVICE_INPUTS
from lapsekit.sources.tables import customers, stream_source_path
from lapsekit.streaming import requests as SR
from tests.oracle import data_dir

# Small sizes keep these behaviour checks quick; the product presets are unchanged.
TINY = {"forest": {"numTrees": 5, "maxDepth": 4}, "boosted": {"maxIter": 3, "maxDepth": 3},
        "leafcapped": {"maxIter": 3, "maxDepth": 4, "num_leaves": 15}, "logistic": {"maxIter": 50}}


@pytest.fixture(scope="module")
def labelled(spark):
    return customers(spark, data_dir("sf0.001")).withColumn("label", churn_label()).cache()


def _probs(model, df):
    return {r.CLIENTNUM: r.churn_probability for r in L.score(model, df).select("CLIENTNUM", "churn_probability")
            .collect()}


def test_preparation_survives_save_and_load(spark, labelled):
    model = ChurnPreparation().fit(labelled)
    path = tempfile.mkdtemp(prefix="prep-") + "/m"
    model.write().overwrite().save(path)
    loaded = ChurnPreparationModel.load(path)
    a = model.transform(labelled).select("CLIENTNUM", "features").collect()
    b = loaded.transform(labelled).select("CLIENTNUM", "features").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert loaded.feature_names() == model.feature_names()


def test_learner_probabilities_and_persistence(spark, labelled):
    model = L.fit_learner(labelled, "forest", TINY["forest"])
    probs = _probs(model, labelled)
    assert all(0.0 <= p <= 1.0 for p in probs.values())
    path = tempfile.mkdtemp(prefix="forest-") + "/m"
    model.write().overwrite().save(path)
    assert _probs(PipelineModel.load(path), labelled) == probs


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_a_refit_does_not_depend_on_partitioning(spark, labelled, kind):
    first, second = [_probs(L.fit_learner(labelled.repartition(n, "Customer_Age"), kind, TINY[kind]), labelled) for n in (2, 7)]
    assert first == pytest.approx(second, abs=1e-9)


def test_a_customer_scores_the_same_alone(spark, labelled):
    model = L.fit_learner(labelled, "logistic", TINY["logistic"])
    batch = _probs(model, labelled)
    one = labelled.orderBy("CLIENTNUM").limit(1)
    key = one.collect()[0].CLIENTNUM
    assert _probs(model, one)[key] == pytest.approx(batch[key], abs=1e-12)


def test_request_stream_equals_batch_and_survives_restart(spark, labelled):
    d = data_dir("sf0.001")
    model = L.fit_plain(labelled, ADVICE_INPUTS, "advice", {"maxIter": 3, "maxDepth": 2}, advice=True)
    root = tempfile.mkdtemp(prefix="req-")
    src = stream_source_path(f"{d}/score_requests.parquet")
    args = (model, f"{root}/scored", f"{root}/quarantine", f"{root}/ckpt")
    SR.start_request_scoring(spark, src, *args).awaitTermination()
    streamed = sorted(map(tuple, SR.read_scored(spark, f"{root}/scored").collect()))
    batch = sorted(map(tuple, SR.score_request_batch(spark, d, model).collect()))
    assert streamed == batch
    SR.start_request_scoring(spark, src, *args).awaitTermination()
    assert sorted(map(tuple, SR.read_scored(spark, f"{root}/scored").collect())) == streamed
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_large_training_sets_have_few_partitions(spark):
    """Every task of every level of a boosted tree reports to the driver, so tasks don't multiply with the rows."""
    assert [L.partitions(rows) for rows in (0, 100_000, 1_000_001, 4_000_000, 24_000_000, 60_000_000)] == [1, 1, 11, 24, 24, 60]
    frame = spark.range(1000).withColumn("x", F.col("id") % 7)
    assert L.placed(frame, 20_000_000).rdd.getNumPartitions() == 24
