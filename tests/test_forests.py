"""Forests of many training sets: the same trees however rows are spread, and no job for every level or tree."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lapsekit.operators import boosting
from lapsekit.operators.boosting import Boosting, fit_boosted, pack
from lapsekit.operators.forests import Forest, ForestTrees, grow_forests, packed_text


def _rows(spark):
    """Made-up rows of two sets, whose label depends on the first two features."""
    rows = spark.range(4000).select((F.col("id") % 2).alias("set"), F.col("id").alias("row"), F.array(
        *[(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(100))).cast("double") for k in range(5)]).alias("features"))
    return rows.withColumn("label", (F.col("features")[0] + F.col("features")[1] > 120).cast("int")).withColumn("train", F.col("row") % 5 != 0)


def test_spread_sets_give_the_same_forest(spark, monkeypatch):
    settings, found = Forest(trees=5, depth=6, least_rows=3), []
    for alone in (500_000, 500):
        monkeypatch.setattr(boosting, "ROWS_ALONE", alone)
        packed = pack(_rows(spark), 0)
        assert (packed.parts > 1) == (alone == 500)
        models, held = grow_forests(packed, settings)
        found.append((models, {(r["set"], r["row"]): r["probability"] for r in held.collect()}))
    (first, scores), (second, again) = found
    assert all(np.array_equal(first[k][name], second[k][name]) for k in (0, 1) for name in first[k])
    assert scores == again and len(scores) == 800
    assert first[0]["importance"][:2].sum() > 0.7 and first[0]["sizes"].max() > 15
    data = _rows(spark).where("not train and set = 0")
    model = ForestTrees(trees=packed_text(first[0]))
    loaded = model.transform(data.select("row", "label", array_to_vector("features").alias("features")))
    for row in loaded.collect():
        assert abs(row["churn_probability"] - scores[0, row["row"]]) < 1e-9
    assert np.mean([(r["churn_probability"] > 0.5) == r["label"] for r in loaded.collect()]) > 0.85


def test_small_sets_need_no_job_for_each_level(spark):
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("trees", "fit")
    try:
        grow_forests(pack(_rows(spark), 0), Forest(trees=10, depth=8))
        fit_boosted(_rows(spark), [Boosting(rounds=30, depth=4)])
        assert len(jobs.getJobIdsForGroup("trees")) < 30
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
