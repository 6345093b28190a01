"""Evaluation of churn probabilities for many runs, learners and folds at once.

All metrics take a prediction table and grouping columns, so one job scores
every fold of every model.  Threshold metrics are conditional counts.  The
exact ROC AUC and the step-wise average precision first count positives and
negatives per distinct probability (ties collapse for free), then use
bucketed running sums, so no group is ever sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.ordering import running_sums
from lapsekit.session import cut_lineage

GROUP = ["run_id", "learner", "fold"]
METRICS = ["accuracy", "roc_auc", "pr_auc", "f1", "recall", "precision"]


def _div(a: Column, b: Column) -> Column:
    """a / b, and 0 for a zero denominator."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def predicted(prob: str = "probability", threshold: float = 0.5) -> Column:
    return (F.col(prob) > threshold).cast("int")


def confusion(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label",
              prediction: Column | None = None) -> DataFrame:
    pred = predicted() if prediction is None else prediction
    y = F.col(label)
    return preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 1) & (y != 1)).alias("fp"),
        F.count_if((pred != 1) & (y != 1)).alias("tn"),
        F.count_if((pred != 1) & (y == 1)).alias("fn"),
    )


def _threshold_metrics(c: DataFrame, group: Sequence[str]) -> DataFrame:
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        *group, "rows",
        _div(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _div(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def classification_metrics(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label") -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 (zero denominators give 0)."""
    return _threshold_metrics(confusion(preds, group, label), group)


def classification_report(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label") -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    c = confusion(preds, group, label)
    p1 = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    r1 = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    p0 = _div(F.col("tn"), F.col("tn") + F.col("fn"))
    r0 = _div(F.col("tn"), F.col("tn") + F.col("fp"))
    def f(p, r):
        return _div(F.lit(2.0) * p * r, p + r)

    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    n = F.col("rows")
    f1, f0 = f(p1, r1), f(p0, r0)
    def wavg(a, b):
        return _div(a * s0 + b * s1, n)

    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    ]
    return c.select(
        *group,
        F.inline(F.array(*[
            F.struct(F.lit(k).alias("class"), p.alias("precision"), r.alias("recall"), ff.alias("f1"),
                     s.cast("long").alias("support"))
            for k, p, r, ff, s in rows
        ])),
    )


def _by_probability(preds: DataFrame, group: Sequence[str], label: str, prob: str = "probability") -> DataFrame:
    """Rows, positives and negatives per (group, probability), written once.

    All metrics follow from these counts, so the models behind ``preds`` score each row once.
    """
    return cut_lineage(preds.groupBy(*group, F.col(prob).alias("_s")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"),
    ))


def _ranking(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*group).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    run = running_sums(counts, ["_s"], ["_pos", "_neg"], group, descending=True, prefix="_cum")
    run = run.join(totals, group)
    neg_below = F.col("_N") - F.col("_cum_neg")
    auc_part = F.col("_pos") * (neg_below + F.lit(0.5) * F.col("_neg"))
    ap_part = F.try_divide(F.col("_pos").cast("double"), F.col("_P").cast("double")) * (
        F.col("_cum_pos") / (F.col("_cum_pos") + F.col("_cum_neg")))
    agg = run.groupBy(*group, "_P", "_N").agg(F.sum(auc_part).alias("_auc"), F.sum(ap_part).alias("_ap"))
    return agg.select(
        *group,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc") / (F.col("_P") * F.col("_N"))).alias("roc_auc"),
        F.when(F.col("_P") > 0, F.col("_ap")).alias("average_precision"),
    )


def _digits(part: Column, whole: Column, n: int = 3) -> list[Column]:
    """The first digits of ``part / whole`` to the base 2**30, which tell fractions apart that doubles can't."""
    found, base = [], F.lit(1 << 30)
    for _ in range(n):
        found.append(F.floor((part * base - F.pmod(part * base, whole)) / whole))
        part = F.pmod(part * base, whole)
    return found


def best_threshold(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label", prob: str = "probability") -> DataFrame:
    """The cut-off with the best F2 score per group, if rows at or above it are flagged; ties go to the higher one.

    ``default_f2`` is the score of the usual rule, a probability above 0.5.
    """
    counts = _by_probability(preds.where(F.col(prob).isNotNull()), group, label, prob)
    totals = counts.groupBy(*group).agg(F.sum("_pos").alias("_P"))
    run = running_sums(counts, ["_s"], ["_pos", "_rows"], group, descending=True, prefix="_cum").join(totals, group)
    hits, flagged = F.col("_cum_pos"), F.col("_cum_rows")
    whole = 4 * F.col("_P") + flagged  # 5 TP + 4 FN + FP
    f2 = 5.0 * hits / whole
    usual = F.max(F.when(F.col("_s") > 0.5, F.struct(flagged, f2.alias("f2"))))["f2"]
    best = run.groupBy(*group).agg(
        F.max_by(F.struct(F.col("_s").alias("threshold"), flagged.alias("flagged"), _div(hits, flagged).alias("precision"),
                          _div(hits, F.col("_P")).alias("recall"), f2.alias("f2")),
                 F.struct(*_digits(hits, whole), F.col("_s"))).alias("best"),
        F.coalesce(usual, F.lit(0.0)).alias("default_f2"))
    return best.select(*group, "best.*", "default_f2")


def ranking_metrics(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label",
                    prob: str = "probability") -> DataFrame:
    """Exact ROC AUC (ties count half) and step-wise average precision per group.

    Rows are first counted per (group, probability); a descending running sum
    over the distinct probabilities then gives, for each threshold, the
    positives and negatives at or above it.
    """
    return _ranking(_by_probability(preds, group, label, prob), group)


def roc_auc(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label") -> DataFrame:
    return ranking_metrics(preds, group, label).select(*group, "roc_auc")


def average_precision(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label") -> DataFrame:
    return ranking_metrics(preds, group, label).select(*group, "average_precision")


def fold_metrics(preds: DataFrame, group: Sequence[str] = GROUP, label: str = "label") -> DataFrame:
    """The six evaluation numbers per group; both inputs are one row per group."""
    group = list(group)
    counts = _by_probability(preds, group, label)
    above = F.col("_s") > 0.5

    def rows(n: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(n))), F.lit(0))

    cells = counts.groupBy(*group).agg(
        F.sum("_rows").alias("rows"), rows("_pos", above).alias("tp"), rows("_neg", above).alias("fp"),
        rows("_neg", ~above).alias("tn"), rows("_pos", ~above).alias("fn"))
    joined = _threshold_metrics(cells, group).join(_ranking(counts, group), group)
    return joined.select(*group, "accuracy", "roc_auc", F.col("average_precision").alias("pr_auc"),
                         "f1", "recall", "precision")


def cv_summary(metrics: DataFrame, group: Sequence[str] = ("run_id", "learner"),
               names: Sequence[str] = METRICS) -> DataFrame:
    """Mean and population std of each metric over folds with a non-null value."""
    group = list(group)
    long = metrics.select(*group, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])))
    return long.groupBy(*group, "metric").agg(
        F.count("value").alias("folds"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def best_fold(metrics: DataFrame, group: Sequence[str] = ("run_id", "learner")) -> DataFrame:
    """Fold with the highest F1 per group; ties go to the smaller fold number."""
    group = list(group)
    best = F.max_by(F.struct("fold", "f1"), F.struct(F.col("f1"), -F.col("fold")))
    return metrics.groupBy(*group).agg(best.alias("_b")).select(*group, "_b.fold", "_b.f1")


def learner_matrix(preds: DataFrame, learners: Sequence[str], key: str = "CLIENTNUM",
                   group: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per (group, key) with each learner's probability; keys lacking a learner are left out."""
    group = list(group)
    cols = [F.max(F.when(F.col("learner") == lr, F.col("probability"))).alias(f"p_{lr}") for lr in learners]
    wide = preds.groupBy(*group, key).agg(F.max("fold").alias("fold"), F.max("label").alias("label"), *cols)
    cond = None
    for lr in learners:
        c = F.col(f"p_{lr}").isNotNull()
        cond = c if cond is None else cond & c
    return wide.where(cond)


def soft_vote(preds: DataFrame, weights: dict[str, float], key: str = "CLIENTNUM",
              group: Sequence[str] = ("run_id",), threshold: float = 0.5) -> DataFrame:
    """Weighted mean probability of the learners and its class."""
    wide = learner_matrix(preds, list(weights), key, group)
    num = None
    for lr, w in weights.items():
        term = F.lit(float(w)) * F.col(f"p_{lr}")
        num = term if num is None else num + term
    prob = num / F.lit(float(sum(weights.values())))
    return wide.select(*group, key, "fold", "label", prob.alias("probability"),
                       (prob > threshold).cast("int").alias("prediction"))


def hard_vote(preds: DataFrame, weights: dict[str, float], key: str = "CLIENTNUM",
              group: Sequence[str] = ("run_id",), threshold: float = 0.5) -> DataFrame:
    """Weighted majority of the learners' classes; a tie goes to class 0."""
    wide = learner_matrix(preds, list(weights), key, group)
    votes = None
    for lr, w in weights.items():
        term = F.when(F.col(f"p_{lr}") > threshold, F.lit(float(w))).otherwise(F.lit(0.0))
        votes = term if votes is None else votes + term
    half = sum(weights.values()) / 2.0
    return wide.select(*group, key, "fold", "label", (votes > F.lit(half)).cast("int").alias("prediction"))
