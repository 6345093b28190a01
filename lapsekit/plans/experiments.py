"""Experiment-log jobs: F2, meta score, leaderboards and per-strategy winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators import experiments as X
from lapsekit.session import work_path
from lapsekit.sources.schemas import EXPERIMENT_SCHEMA
from lapsekit.sources.tables import read_table, table_path


def scored_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.with_scores(read_table(spark, tables_dir, "experiment_runs"))


def f2_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_runs(spark, tables_dir).select("run_id", "f2")


def meta_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_runs(spark, tables_dir).select("run_id", "f2", "meta_score")


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.leaderboard(scored_runs(spark, tables_dir))


def best_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.best_experiment(scored_runs(spark, tables_dir))


def best_per_strategy(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Per-strategy winners, written sorted by strategy (one file) and read back."""
    best = X.best_per_strategy(scored_runs(spark, tables_dir))
    output_path = output_path or work_path(spark, "best-per-strategy")
    best.orderBy("ensemble_strategy").coalesce(1).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.score_trend(scored_runs(spark, tables_dir))


def rescore_log(spark: SparkSession, input_path: str, output_path: str, winners_path: str) -> DataFrame:
    """Read a log, validate it, score every run, write it elsewhere and write the winners."""
    if output_path.rstrip("/") == input_path.rstrip("/"):
        raise ValueError("the rescored log must be written to a path other than its input")
    log = X.validate_log(spark.read.schema(EXPERIMENT_SCHEMA).parquet(input_path))
    scored = X.with_scores(log)
    scored.write.mode("overwrite").parquet(output_path)
    written = spark.read.parquet(output_path)
    X.best_per_strategy(written).orderBy("ensemble_strategy").coalesce(1).write.mode("overwrite").parquet(
        winners_path)
    return written.select("run_id", "ensemble_strategy", "n_trials", "f2", "meta_score")


def rescore_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "rescored-experiments")
    return rescore_log(spark, table_path(tables_dir, "experiment_runs"), f"{out}/log", f"{out}/winners")


# ---------------------------------------------------------------- reference SQL

SCORED_CTE = """scored AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 5.0 * precision * recall / (4.0 * precision + recall) END AS f2
  FROM experiment_runs),
ms AS (SELECT *, CAST(0.5 AS DOUBLE) * f2 + CAST(0.3 AS DOUBLE) * pr_auc + CAST(0.2 AS DOUBLE) * roc_auc AS meta_score
       FROM scored)"""

F2_SCORE_SQL = f"WITH {SCORED_CTE} SELECT run_id, f2 FROM ms"
META_SCORE_SQL = f"WITH {SCORED_CTE} SELECT run_id, f2, meta_score FROM ms"

LEADERBOARD_SQL = f"""
WITH {SCORED_CTE}
SELECT CAST(rank AS INTEGER) AS rank, run_id, ensemble_strategy, n_trials, feature_selection, feature_engineering,
       roc_auc, pr_auc, f1, recall, precision, f2, meta_score
FROM (SELECT *, row_number() OVER (ORDER BY meta_score DESC NULLS LAST, run_id) AS rank FROM ms) WHERE rank <= 10
"""

BEST_EXPERIMENT_SQL = f"""
WITH {SCORED_CTE}
SELECT run_id, ensemble_strategy, CAST(round(n_trials) AS BIGINT) AS n_trials, meta_score
FROM ms ORDER BY meta_score DESC NULLS LAST, run_id LIMIT 1
"""

BEST_PER_STRATEGY_SQL = f"""
WITH {SCORED_CTE}
SELECT ensemble_strategy, run_id, n_trials, roc_auc, pr_auc, recall, precision, f2, meta_score FROM (
  SELECT *, row_number() OVER (PARTITION BY ensemble_strategy ORDER BY meta_score DESC, run_id) AS rn
  FROM ms WHERE ensemble_strategy IS NOT NULL) WHERE rn = 1
"""

SCORE_TREND_SQL = f"""
WITH {SCORED_CTE}
SELECT ensemble_strategy, n_trials, CAST(COUNT(*) AS BIGINT) AS runs, AVG(meta_score) AS mean_meta_score,
       MAX(meta_score) AS max_meta_score
FROM ms WHERE ensemble_strategy IS NOT NULL AND n_trials IS NOT NULL
          AND feature_selection IS NULL AND feature_engineering IS NULL
GROUP BY ensemble_strategy, n_trials
"""

RESCORE_EXPERIMENTS_SQL = f"WITH {SCORED_CTE} SELECT run_id, ensemble_strategy, n_trials, f2, meta_score FROM ms"

