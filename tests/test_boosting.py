"""Boosted trees of many models: limits on their shape, agreement with single fits, and how well they rank."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit.functions.features import TRAINING_FEATURES
from lapsekit.functions.labels import churn_label
from lapsekit.operators import boosting
from lapsekit.operators.boosting import Boosting, fit_boosted
from lapsekit.operators.split import stratified_kfold
from lapsekit.plans import training
from lapsekit.sources.tables import customers
from tests.oracle import data_dir

SMALL = {"forest": {"numTrees": 10, "maxDepth": 5}, "boosted": {"maxIter": 15, "stepSize": 0.2}, "leafcapped": {"maxIter": 15, "stepSize": 0.2}}
TINY = {"forest": {"numTrees": 3, "maxDepth": 3}, "boosted": {"maxIter": 3, "maxDepth": 3}, "leafcapped": {"maxIter": 3, "maxDepth": 3}}
INPUTS = ["Total_Trans_Ct", "Total_Trans_Amt", "Total_Revolving_Bal", "Customer_Age"]


@pytest.fixture(scope="module")
def labelled(spark):
    return customers(spark, data_dir("sf0.01")).withColumn("label", churn_label()).cache()


def _rows(labelled, sets):
    features = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in INPUTS])
    parts = [labelled.select(F.lit(k).alias("set"), F.col("CLIENTNUM").alias("row"), features.alias("features"), "label",
                             (F.col("CLIENTNUM") % 5 != k).alias("train")) for k in sets]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _splits(model):
    return [sum(f >= 0 for f in tree) for tree in model["feature"]]


def test_models_fitted_together_equal_single_ones(labelled):
    learners = [Boosting(rounds=4, depth=4, row_sample=0.8, feature_sample=0.7), Boosting(rounds=3, depth=4, leaves=6, least_rows=20)]
    together, _ = fit_boosted(_rows(labelled, [0, 1]), learners)
    alone, scores = fit_boosted(_rows(labelled, [1]), learners[1:])
    assert [len(together[0, m]["feature"]) for m in (0, 1)] == [4, 3]
    for name in ("feature", "threshold"):
        assert together[1, 1][name] == alone[1, 0][name]
    assert np.allclose(together[1, 1]["value"], alone[1, 0]["value"])
    assert max(_splits(alone[1, 0])) == 5 < max(_splits(together[1, 0])) <= 15
    assert {r["row"] % 5 for r in scores.collect()} == {1}


def test_the_first_split_is_the_best_of_all(spark):
    """Made-up rows whose label changes at one value only."""
    rows = [(0, k, [float(k % 7), float(k)], int(k > 60), True) for k in range(100)]
    frame = spark.createDataFrame(rows, "set int, row long, features array<double>, label int, train boolean")
    model = fit_boosted(frame, [Boosting(rounds=1, depth=1)])[0][0, 0]
    assert model["feature"] == [[1, -1, -1]] and 58 <= model["threshold"][0][0] <= 60
    assert model["value"][0][1] < 0 < model["value"][0][2]


def test_rows_stay_in_memory_in_few_states_only(spark, labelled):
    persisted = spark.sparkContext._jsc.getPersistentRDDs
    known = set(persisted())
    fit_boosted(_rows(labelled, [0]), [Boosting(rounds=8, depth=2)])
    assert len(set(persisted()) - known) <= 3


def test_engineered_model_marks_its_best_fold(spark, tmp_path):
    table = training.train_engineered_model(spark, data_dir("sf0.001"), params=TINY, output_dir=f"{tmp_path}/m").toPandas()
    assert table.best.sum() == 1 and table.f1[table.best].iloc[0] == table.f1.max()
    assert table.customers.sum() == customers(spark, data_dir("sf0.001")).count()
    assert table.churned.max() - table.churned.min() <= 1 and (table.features > 10).all()
    names = training.PipelineModel.load(training.model_in_use(spark, f"{tmp_path}/m")).stages[0].feature_names()
    assert set(names) & set(TRAINING_FEATURES)


def test_the_driver_gets_splits_and_no_sums(spark, labelled, monkeypatch):
    """Sets that one partition holds need no shuffle; those dealt over several give the same trees."""
    learner, trees = [Boosting(rounds=3, depth=3)], []
    found, level = [], boosting._level
    monkeypatch.setattr(boosting, "_level", lambda *given: found.append(level(*given)) or found[-1])
    for alone in (500_000, 500):
        monkeypatch.setattr(boosting, "ROWS_ALONE", alone)
        trees.append(fit_boosted(_rows(labelled, [0, 1]), learner)[0])
    assert max(part.size for splits in found for _, best in splits for part in best) <= 3 * 2**2
    assert trees[0][1, 0]["feature"] == trees[1][1, 0]["feature"]
    assert np.allclose(trees[0][1, 0]["value"], trees[1][1, 0]["value"], atol=1e-5)


def test_each_level_adds_up_half_of_the_rows_at_most(monkeypatch):
    """Made-up rows: of two siblings only the one with fewer rows is added up, and the other's sums follow from their parent."""
    draw, added = np.random.default_rng(1), []
    cells = np.asfortranarray(np.stack([draw.integers(0, 40, 5000), draw.integers(40, 80, 5000)], 1).astype(np.uint16))
    label = (cells[:, 0] + draw.integers(0, 30, 5000) > cells[:, 1] - 30).astype(float)
    sums = boosting._Columns.sums
    monkeypatch.setattr(boosting._Columns, "sums", lambda self, node, own, *rest: added.append(len(own)) or sums(self, node, own, *rest))
    model = boosting._Growing(Boosting(rounds=1, depth=4, least_rows=5), [np.arange(39.0), np.arange(39.0)], 1.0, 0.0)
    boosting._grow_here(model, 0, cells, np.arange(5000), label)
    columns = len(boosting._columns(cells, model.starts))
    assert added[:columns] == [5000] * columns and len(added) == 4 * columns and max(added[columns:]) <= 2500
    feature, cell, value = model.trees[0]
    block = boosting._Block(0, np.arange(5000), cells, label, np.ones(5000, bool), np.zeros((1, 5000)), boosting._columns(cells, model.starts))
    whole = boosting._Growing(model.settings, model.edges, 1.0, 0.0)
    whole.begin()
    for level in range(4):
        task = boosting._task(0, whole, 0, level)
        whole.grow(*task.best(task.sums(block).astype(np.float32)))
    assert np.array_equal(whole.feature, feature) and np.array_equal(whole.cell, cell) and np.allclose(whole.value, value)
