"""Feature selection: near-constant features, label correlation and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.labels import churn_label
from lapsekit.functions.stats import safe_corr
from lapsekit.operators.prepare import ChurnPreparationModel
from lapsekit.operators.small import collect_bounded, small_table
from lapsekit.sources.schemas import LABEL


def prepared_long(customers: DataFrame, model: ChurnPreparationModel) -> DataFrame:
    """(feature, value, label) for every prepared feature of every customer."""
    cols = model.feature_columns()
    return customers.select(
        churn_label().alias(LABEL),
        F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), e.cast("double").alias("value")) for n, e in cols])),
    )


def feature_statistics(long: DataFrame) -> DataFrame:
    """Sample variance and label correlation per feature in one grouped pass."""
    return long.groupBy("feature").agg(
        F.var_samp("value").alias("variance"),
        safe_corr("value", LABEL).alias("correlation"),
    )


def variance_filter(stats: DataFrame, threshold: float = 1e-4) -> DataFrame:
    return stats.select("feature", "variance", (F.col("variance") <= threshold).alias("dropped"))


def target_corr_filter(stats: DataFrame, threshold: float = 0.01) -> DataFrame:
    dropped = F.coalesce(F.abs("correlation") < threshold, F.lit(False))
    return stats.select("feature", "correlation", dropped.alias("dropped"))


def select_features(stats: DataFrame, var_threshold: float = 1e-4, corr_threshold: float = 0.01) -> DataFrame:
    """Kept unless near-constant or (non-null and) nearly uncorrelated with the label."""
    low_var = F.coalesce(F.col("variance") <= var_threshold, F.lit(False))
    low_corr = F.coalesce(F.abs("correlation") < corr_threshold, F.lit(False))
    return stats.select("feature", "variance", "correlation", (~(low_var | low_corr)).alias("kept"))


def dropped_features(customers: DataFrame, model: ChurnPreparationModel) -> list[str]:
    """Names of the prepared features that ``select_features`` doesn't keep."""
    stats = select_features(feature_statistics(prepared_long(customers, model)))
    return sorted(r["feature"] for r in collect_bounded(stats.where(~F.col("kept")), 100_000, "dropped features"))


def top_importances(names: list[str], importances: list[float], spark, k: int = 15) -> DataFrame:
    """Rank features by importance (ties by name) and keep the top ``k``."""
    rows = [(n, float(v)) for n, v in zip(names, importances)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    df = small_table(df, 100_000, "importances")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance").where(
        F.col("rank") <= k)
