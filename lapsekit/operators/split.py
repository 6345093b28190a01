"""Reproducible splits: holdouts, k folds and class weights.

Every split is a pure function of the keys, the labels and a seed: a
customer's side or fold is fixed by its position in a key order (or in a
seeded digest order), computed with the bucketed ranking of
:mod:`lapsekit.operators.ordering`.  Repartitioning never changes a split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.ordering import digest_order, positions
from lapsekit.operators.small import collect_bounded
from lapsekit.sources.schemas import KEY, LABEL


def _order_cols(df: DataFrame, key: str, shuffle: bool, seed: int) -> tuple[DataFrame, list[str]]:
    if not shuffle:
        return df, [key]
    return df.withColumn("_digest", digest_order(seed, key)), ["_digest", key]


def kfold(df: DataFrame, k: int = 5, key: str = KEY, shuffle: bool = False, seed: int = 42) -> DataFrame:
    """k contiguous blocks of near-equal size (the first n mod k get one more)."""
    work, order = _order_cols(df, key, shuffle, seed)
    ranked = positions(work, order)
    n = collect_bounded(df.agg(F.count(F.lit(1)).alias("n")), 1, "row count")[0]["n"]
    q, r = divmod(n, k)
    pos = F.col("position") - 1
    big = r * (q + 1)
    fold = F.when(pos < big, F.floor(pos / (q + 1))).otherwise(F.lit(r) + F.floor((pos - big) / max(q, 1)))
    return ranked.withColumn("fold", fold.cast("int")).drop("position", "_digest")


def stratified_kfold(df: DataFrame, k: int = 5, key: str = KEY, label: str = LABEL, shuffle: bool = False,
                     seed: int = 42) -> DataFrame:
    """Within each class, folds take turns, so class counts per fold differ by at most one."""
    work, order = _order_cols(df, key, shuffle, seed)
    ranked = positions(work, order, [label])
    return ranked.withColumn("fold", F.pmod(F.col("position") - 1, F.lit(k)).cast("int")).drop(
        "position", "_digest")


def random_holdout(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = KEY) -> DataFrame:
    """Exactly ceil(test_size * n) customers on the test side, chosen by a seeded digest."""
    ranked = positions(df.withColumn("_digest", digest_order(seed, key)), ["_digest", key])
    n = collect_bounded(df.agg(F.count(F.lit(1)).alias("n")), 1, "row count")[0]["n"]
    n_test = math.ceil(test_size * n - 1e-9)
    return ranked.withColumn("is_test", F.col("position") <= n_test).drop("position", "_digest")


def stratified_quota(class_sizes: dict, test_size: float) -> dict:
    """Per-class test counts summing to ceil(test_size * n), each within 1 of its share."""
    n = sum(class_sizes.values())
    total = math.ceil(test_size * n - 1e-9)
    base = {c: math.floor(test_size * s + 1e-9) for c, s in class_sizes.items()}
    extra = total - sum(base.values())
    order = sorted(class_sizes, key=lambda c: (-(test_size * class_sizes[c] - base[c]), c))
    for c in order[:extra]:
        base[c] += 1
    return base


def stratified_holdout(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = KEY,
                       label: str = LABEL) -> DataFrame:
    """A test side of ceil(test_size * n) customers that keeps the class ratio."""
    sizes = {r[label]: r["n"] for r in collect_bounded(
        df.groupBy(label).agg(F.count(F.lit(1)).alias("n")), 1000, "classes")}
    quota = stratified_quota(sizes, test_size)
    ranked = positions(df.withColumn("_digest", digest_order(seed, key)), ["_digest", key], [label])
    limit = None
    for c, t in quota.items():
        cond = F.col(label).eqNullSafe(F.lit(c))
        limit = F.when(cond, F.lit(t)) if limit is None else limit.when(cond, F.lit(t))
    return ranked.withColumn("is_test", F.col("position") <= limit).drop("position", "_digest")


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (2 * class size) and the boosted learners' positive weight n_neg / n_pos."""
    counts = collect_bounded(df.groupBy(label).agg(F.count(F.lit(1)).alias("count")), 1000, "classes")
    n = sum(r["count"] for r in counts)
    by = {r[label]: r["count"] for r in counts}
    rows = []
    for c, cnt in sorted(by.items()):
        boost = (by.get(0, 0) / by[1]) if c == 1 and by.get(1) else 1.0
        rows.append((int(c), int(cnt), n / (2.0 * cnt), float(boost)))
    return df.sparkSession.createDataFrame(rows, "label int, count long, balanced_weight double, boost_weight double")


def weight_column(df: DataFrame, weights: DataFrame, kind: str, label: str = LABEL, name: str = "weight") -> DataFrame:
    """Attach a per-row weight from :func:`class_weights` (a class-sized table, broadcast)."""
    col = {"balanced": "balanced_weight", "boost": "boost_weight", "none": None}[kind]
    if col is None:
        return df.withColumn(name, F.lit(1.0))
    w = {r["label"]: r[col] for r in collect_bounded(weights, 1000, "class weights")}
    expr = None
    for c, v in w.items():
        expr = F.when(F.col(label) == c, F.lit(v)) if expr is None else expr.when(F.col(label) == c, F.lit(v))
    return df.withColumn(name, expr.otherwise(F.lit(1.0)))
