"""Small hand-built inputs with answers worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsekit.functions import features as FE
from lapsekit.functions import scores as S
from lapsekit.functions.formatting import percent_one_decimal
from lapsekit.functions.labels import churn_label, strict_label
from lapsekit.operators import metrics as M
from lapsekit.operators import prepare as PR
from lapsekit.operators import profile as P
from lapsekit.operators import retention as R
from lapsekit.operators import split as SP
from lapsekit.operators.ordering import exact_quantiles, running_sums


def test_labels(spark):
    df = spark.createDataFrame([("Attrited Customer",), ("Existing Customer",), ("other",), (None,),
                                ("attrited customer ",)], "Attrition_Flag string")
    rows = df.select(churn_label().alias("a"), strict_label().alias("b")).collect()
    assert [r.a for r in rows] == [1, 0, 0, 0, 0]
    assert [r.b for r in rows] == [1, 0, None, None, None]


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "a"), (5, None)], "CLIENTNUM long, x string")
    out = {r.CLIENTNUM: r.x for r in PR.impute_mode(df, ["x"]).collect()}
    assert out[5] == "a"


def test_nonzero_mean(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, None)], "CLIENTNUM long, x long")
    out = {r.CLIENTNUM: r.x for r in PR.impute_nonzero_mean(df, ["x"]).collect()}
    assert out == {1: 1.5, 2: 1.0, 3: 2.0, 4: 1.5}
    zeros = spark.createDataFrame([(1, 0), (2, 0)], "CLIENTNUM long, x long")
    assert [r.x for r in PR.impute_nonzero_mean(zeros, ["x"]).collect()] == [None, None]


def test_drop_first_encoding_with_unseen_level(spark):
    fit = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "CLIENTNUM long, x string")
    _, levels = PR.fit_modes_and_levels(fit, ["x"])
    batch = spark.createDataFrame([(1, "a"), (2, "c"), (3, "z")], "CLIENTNUM long, x string")
    out = PR.one_hot_drop_first(batch, ["x"], levels=levels).collect()
    got = {(r.CLIENTNUM, r.feature): r.indicator for r in out}
    assert got == {(1, "x_b"): 0, (1, "x_c"): 0, (2, "x_b"): 0, (2, "x_c"): 1, (3, "x_b"): 0, (3, "x_c"): 0}


def test_utilization_risk_level_boundaries(spark):
    vals = [None, 0.0, 0.3, 0.31, 0.6, 0.61, 1.0, 1.1, float("nan"), -0.1]
    df = spark.createDataFrame([(v,) for v in vals], "Avg_Utilization_Ratio double")
    got = [r[0] for r in df.select(FE.utilization_risk_level()).collect()]
    assert got == [0, 0, 0, 1, 1, 2, 2, None, 0, None]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    m = {(r.feature_a, r.feature_b): r.correlation for r in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "b")] is None and m[("b", "b")] == pytest.approx(1.0)


def test_unknown_audit_counts_case_not_blanks(spark):
    df = spark.createDataFrame([("Unknown",), ("UNKNOWN",), ("x",), (None,), (" Unknown",)], "Gender string")
    r = P.unknown_audit(df, ["Gender"]).collect()[0]
    assert r.unknown_count == 2 and r.unknown_pct == pytest.approx(40.0)


def test_duplicate_rows(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0), (4, 6.0), (4, 6.0)], "CLIENTNUM long, v double")
    r = P.duplicate_rows(df).collect()[0]
    assert (r.duplicate_rows, r.repeated_rows) == (3, 1)


def _classes(spark, churned, retained):
    rows = [(1, float(v)) for v in churned] + [(0, float(v)) for v in retained]
    return spark.createDataFrame(rows, "Attrition_Binary int, x double")


def test_t_test_and_cohens_d(spark):
    df = _classes(spark, [1, 2, 3], [4, 5, 6])
    t = P.t_test(df, ["x"]).collect()[0]
    assert t.t_stat == pytest.approx(-3.674235, abs=1e-6)
    assert t.p_value == pytest.approx(0.021312, abs=1e-6)
    assert t.df == 4
    d = P.cohens_d(df, ["x"]).collect()[0]
    assert d.cohens_d == pytest.approx(-3.0)


def test_t_test_p_value_against_numeric_integration(spark):
    """Student's t tail probability checked by integrating its density numerically."""
    df = _classes(spark, [1, 2, 3, 7, 8], [4, 5, 6, 2, 9, 10, 1])
    t = P.t_test(df, ["x"]).collect()[0]
    nu = t.df
    c = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    a, n = abs(t.t_stat), 200000
    hi = 200.0
    h = (hi - a) / n
    tail = sum(c * (1 + ((a + (i + 0.5) * h) ** 2) / nu) ** (-(nu + 1) / 2) for i in range(n)) * h
    assert t.p_value == pytest.approx(2 * tail, abs=1e-5)


def test_iqr_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 100]], "x double")
    r = P.iqr_outliers(df, ["x"]).collect()[0]
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence, r.outliers) == (2.25, 4.75, -1.5, 8.5, 1)


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "Attrition_Binary int")
    w = {r.label: r for r in SP.class_weights(df).collect()}
    assert w[0].balanced_weight == 0.625 and w[1].balanced_weight == 2.5 and w[1].boost_weight == 4.0


def test_votes(spark):
    rows = [(1, lr, 0, 7, 1, p) for lr, p in [("forest", 0.1), ("boosted", 0.55), ("leafcapped", 0.55)]]
    preds = spark.createDataFrame(rows, "run_id long, learner string, fold int, CLIENTNUM long, label int, "
                                        "probability double")
    w = {"forest": 1, "boosted": 2, "leafcapped": 2}
    soft = M.soft_vote(preds, w).collect()[0]
    hard = M.hard_vote(preds, w).collect()[0]
    assert soft.probability == pytest.approx(0.46) and soft.prediction == 0 and hard.prediction == 1


def test_ranking_metrics_example(spark):
    rows = [(1, "m", 0, 0, 0.1), (1, "m", 0, 0, 0.4), (1, "m", 0, 1, 0.35), (1, "m", 0, 1, 0.8)]
    preds = spark.createDataFrame(rows, "run_id long, learner string, fold int, label int, probability double")
    r = M.ranking_metrics(preds).collect()[0]
    assert r.roc_auc == pytest.approx(0.75) and r.average_precision == pytest.approx(0.833333, abs=1e-6)


def test_ranking_metrics_single_class_is_null(spark):
    preds = spark.createDataFrame([(1, "m", 0, 0, 0.2)], "run_id long, learner string, fold int, label int, "
                                                        "probability double")
    r = M.ranking_metrics(preds).collect()[0]
    assert r.roc_auc is None and r.average_precision is None


def test_thousands_of_groups_are_evaluated(spark):
    preds = spark.range(15_000).selectExpr(
        "1L run_id", "'m' learner", "cast(id % 5000 as int) fold", "cast(id >= 10000 as int) label", "id / 15000 probability")
    rows = M.fold_metrics(preds).collect()
    assert len(rows) == 5000 and all(r.roc_auc == 1 and r.pr_auc == 1 for r in rows)


def test_fold_metrics_agree_with_row_counts(spark):
    # made-up predictions with ties, missing labels and missing probabilities
    rows = [(1, "m", i % 3, None if i % 17 == 0 else i % 2, None if i % 13 == 0 else (i * 7 % 10) / 10) for i in range(300)]
    preds = spark.createDataFrame(rows, "run_id long, learner string, fold int, label int, probability double")
    names = ["fold", "accuracy", "precision", "recall", "f1"]
    got = M.fold_metrics(preds.where("probability is not null")).select(names).orderBy("fold").collect()
    assert got == M.classification_metrics(preds.where("probability is not null")).select(names).orderBy("fold").collect()


def test_cv_summary_population_std(spark):
    df = spark.createDataFrame([(1, "m", 0, 0.8), (1, "m", 1, 1.0)], "run_id long, learner string, fold int, f1 double")
    r = M.cv_summary(df, names=["f1"]).collect()[0]
    assert r.mean == pytest.approx(0.9) and r.std == pytest.approx(0.1)


def test_risk_and_advice_scales(spark):
    df = spark.createDataFrame([(v,) for v in [0.39, 0.4, 0.6, 0.8, float("nan"), None]], "p double")
    assert [r[0] for r in df.select(S.risk_tier(F.col("p"))).collect()] == [
        "normal", "safe", "caution", "danger", "normal", "normal"]
    q = spark.createDataFrame([(v,) for v in [0.0, 0.5, 1.0, None]], "p double")
    got = [r[0] for r in q.select(S.rescale_probability(F.col("p"))).collect()]
    assert got[3] is None and got[:3] == pytest.approx([0.15, 0.5, 0.85])
    t = spark.createDataFrame([(v,) for v in [0.4, 0.7, 0.71]], "q double")
    assert [r[0] for r in t.select(S.advice_tier(F.col("q"))).collect()] == ["low", "medium", "high"]


def test_feedback_boundaries_give_headline_only(spark):
    df = spark.createDataFrame([(0.6, 3, 0.8, 3, 60)], "Avg_Utilization_Ratio double, Months_Inactive_12_mon long, "
                                                       "Total_Ct_Chng_Q4_Q1 double, Contacts_Count_12_mon long, "
                                                       "Total_Trans_Ct long")
    from lapsekit.functions.advice import feedback

    assert df.select(feedback(F.lit("low"))).collect()[0][0] == ["Relatively stable customer."]


def test_low_band_is_empty(spark):
    df = spark.createDataFrame([(i, i / 100) for i in range(100)], "CLIENTNUM long, p double")
    assert R.campaign_targets(df, "p", band="low").count() == 0


def test_blank_message_is_rejected(spark):
    with pytest.raises(R.BlankMessage):
        R.check_message("   ")


def test_percent_rounding_uses_the_stored_value(spark):
    vals = [0.8125, 0.8135, 0.285, 0.6, 1.0, 0.123456, 0.99999, 0.0005]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(percent_one_decimal(F.col("x"))).collect()]
    assert got == [f"{v * 100:.1f}%" for v in vals]


def test_running_sums_match_a_plain_window_with_many_ranges(spark):
    rows = [(["a", "b", None][i % 3], i * 7 % 1000, i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, x long").repartition(7)
    got = running_sums(df, ["k"], ["x"], ["g"], rows_per_range=50).collect()
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("x").over(w).alias("cum_x")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_exact_quantiles_match_percentile(spark):
    rows = [(i % 2, float((i * 37) % 101)) for i in range(2001)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}, rows_per_range=30).collect()
    want = df.groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", 0.25).alias("q1"),
                               F.percentile("v", 0.75).alias("q3")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_folds_do_not_depend_on_partitioning(spark):
    rows = [(k, int(k % 7 == 0)) for k in range(1000, 3000)]
    df = spark.createDataFrame(rows, "CLIENTNUM long, Attrition_Binary int")
    a = sorted(map(tuple, SP.stratified_kfold(df.repartition(3)).collect()))
    b = sorted(map(tuple, SP.stratified_kfold(df.repartition(11)).collect()))
    assert a == b
    counts = SP.stratified_kfold(df).groupBy("Attrition_Binary", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in counts if r.Attrition_Binary == c]
        assert max(sizes) - min(sizes) <= 1


def test_holdouts_hit_their_sizes(spark):
    rows = [(k, int(k % 6 == 0)) for k in range(1, 1003)]
    df = spark.createDataFrame(rows, "CLIENTNUM long, Attrition_Binary int")
    n = len(rows)
    assert SP.random_holdout(df).where("is_test").count() == math.ceil(0.2 * n)
    st = SP.stratified_holdout(df)
    assert st.where("is_test").count() == math.ceil(0.2 * n)
    for c in (0, 1):
        size = df.where(F.col("Attrition_Binary") == c).count()
        test = st.where(F.col("is_test") & (F.col("Attrition_Binary") == c)).count()
        assert abs(test - 0.2 * size) < 1


def test_campaign_log_time_has_no_zone(spark):
    df = spark.createDataFrame([(1, 0.9)], "CLIENTNUM long, p double")
    when = dt.datetime(2026, 3, 2, 9, 15, 30, 123456)
    r = R.campaign_log(df, "hi", when, "sent", "p").collect()[0]
    assert r.sent_time == when
