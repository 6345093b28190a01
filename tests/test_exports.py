"""Segments, outcomes, thresholds and request advice on small made-up rows and on the smallest tables."""

import pytest
from pyspark.sql import functions as F
from lapsekit.operators import learners as L
from lapsekit.operators import metrics as M
from lapsekit.operators import retention as R
from lapsekit.plans import modeling, requests
from lapsekit.sources.schemas import FORM_INPUTS

GONE = "Attrited Customer"


def test_segments_are_deciles_of_falling_probability(spark):
    for n in (7, 23, 40):
        rows = [(k, GONE if k % 3 == 0 else None, "Blue", None if k % 2 else "band", (k * 7 % n // 3) / n) for k in range(n)]
        scored = spark.createDataFrame(rows, "CLIENTNUM long, Attrition_Flag string, Card_Category string, Income_Category string, p double")
        order, at, want = sorted(rows, key=lambda r: (-r[4], r[0])), 0, {}
        for part in range(10):
            size = n // 10 + (part < n % 10)
            for r in order[at : at + size]:
                want.setdefault((part + 1, r[3]), []).append(r)
            at += size
        found = {(r.decile, r.Income_Category): r for r in R.risk_segments(scored, "p").collect()}
        assert set(found) == set(want)
        for key, own in want.items():
            r, churned = found[key], sum(x[1] == GONE for x in own)
            assert (r.customers, r.churned, r.churn_rate) == (len(own), churned, churned / len(own))
            assert (r.min_probability, r.max_probability) == (min(x[4] for x in own), max(x[4] for x in own))


def test_threshold_example(spark):
    rows = spark.createDataFrame([("a", 0, 0.1), ("a", 1, 0.3), ("a", 0, 0.4), ("a", 1, 0.8), ("b", 0, 0.2), ("b", 0, 0.4)],
                                 "run string, label int, probability double")
    a, b = M.best_threshold(rows, ["run"]).orderBy("run").collect()
    assert (a.threshold, a.flagged, a.recall, a.default_f2) == (0.3, 3, 1.0, pytest.approx(5 / 9)) and a.f2 == pytest.approx(10 / 11)
    assert (b.threshold, b.flagged, b.precision, b.recall, b.f2, b.default_f2) == (0.4, 1, 0, 0, 0, 0)


def test_requests_with_equal_inputs_get_equal_advice(spark, sf0001, tmp_path):
    data = modeling.labelled(spark, sf0001)
    model = L.fit_plain(data, modeling.ADVICE_INPUTS, "advice", {**modeling.ADVICE_PARAMS, "maxIter": 3}, advice=True)
    found = modeling.new_customer_advice(spark, sf0001, f"{tmp_path}/advice", f"{tmp_path}/bad", model)
    checked = requests.checked_requests(spark, sf0001)
    assert found.count() == checked.where("valid").count() == found.select("request_id").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/bad").where("reason is null").count() == 0
    same = found.join(checked, "request_id").groupBy(*FORM_INPUTS).agg(F.countDistinct("raw_probability", "advice_tier", "feedback").alias("n"))
    assert same.agg(F.max("n")).first()[0] == 1
    assert found.where("probability < 0.15 or probability > 0.85 or size(feedback) = 0 or size(actions) = 0").count() == 0
